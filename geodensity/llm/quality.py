"""Quality rules with thresholds that follow each language and source.

Fixed cut-offs fit one language and one kind of page. Here every document gets a few rates (word
length, symbols, capitals, repeated lines), the rates of each language and source go into mergeable
quantile sketches (counts in bins of equal relative width), and a document fails where a rate lies far outside
its group's middle half. The
group's quartiles are weighed against those of its language, which count as a few more documents: one
or two documents can't vouch for themselves, and no group size switches the rule. Two rules stay fixed:
too few words, and too many words in repeated passages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geodensity.llm.common import broadcast_if_small
from geodensity.llm.text import PLAIN_WORD, covered, mix, read_words, small_batches, span_hashes, windows
from geodensity.session import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

# The quartiles of a language weigh as much as this many documents of the group.
LANGUAGE_DOCS = 30
# Bins of the sketches: quantiles are right to half a hundredth of their value; smaller rates count as none.
BIN_RATIO = 1.01
LEAST_RATE = 1e-6
# A rate fails beyond the quartiles by this many times their distance ...
FENCE = 4.0
# ... or by this much, if the quartiles lie closer together.
LEAST_MARGIN = {"word_length": 1.5, "symbol_rate": 0.15, "capital_rate": 0.15, "dup_line_rate": 0.5}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines"]


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of :data:`COUNTS` for each text."""
    words = read_words(texts)
    data, begins, n = words.data, words.begins, len(texts)
    if not n:
        return {k: np.zeros(0, dtype=np.int64) for k in COUNTS}

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags, begins[:-1], dtype=np.int64)

    symbol = np.zeros(256, dtype=bool)
    symbol[list(SYMBOLS)] = True
    breaks = np.union1d(np.flatnonzero(data == 0x0A), begins[1:] - 1)
    line_starts = np.concatenate([[0], breaks[:-1] + 1])
    has_word = np.searchsorted(words.starts, breaks) > np.searchsorted(words.starts, line_starts)
    line_starts, breaks = line_starts[has_word], breaks[has_word]
    line_text = np.searchsorted(begins, line_starts, side="right") - 1
    lines = mix(span_hashes(data, line_starts, breaks) + mix(line_text.astype(np.uint64)))
    distinct = np.unique(lines, return_index=True)[1]
    n_lines = np.bincount(line_text, minlength=n)

    at, runs = windows(words, words.hashes(), REPEAT_WINDOW)
    runs = mix(runs + mix(words.texts[at].astype(np.uint64)))
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    repeated = np.zeros(len(at), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return {
        "n_words": words.counts,
        "word_chars": per_text(PLAIN_WORD[data] & (data & 0xC0 != 0x80)),
        "n_symbols": per_text(symbol[data]),
        "n_dup_lines": n_lines - np.bincount(line_text[distinct], minlength=n),
        "n_repeat_words": words.per_text(covered(at[repeated], REPEAT_WINDOW, len(words.starts))),
        "n_capitals": per_text((data >= 0x41) & (data <= 0x5A)),
        "n_lines": n_lines,
    }


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each document as a struct ``row`` of its own columns beside a struct ``measures`` of text counts."""
    at = docs.columns.index(text_col)

    def texts(batch: pa.RecordBatch) -> pa.Array:
        return batch.column("row").field(at)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, texts):
            counts = text_counts(texts(batch))
            measures = pa.StructArray.from_arrays([pa.array(counts[k], pa.int64()) for k in COUNTS], names=COUNTS)
            yield pa.RecordBatch.from_arrays([batch.column("row"), measures], names=["row", "measures"])

    counts = T.StructType([T.StructField(k, T.LongType()) for k in COUNTS])
    schema = T.StructType([T.StructField("row", docs.schema), T.StructField("measures", counts)])
    return docs.select(F.struct(*docs.columns).alias("row")).mapInArrow(measure, schema)


def _rates() -> dict[str, F.Column]:
    m, least_one = F.col("measures"), F.greatest(F.col("measures.n_words"), F.lit(1))
    return {
        "word_length": m["word_chars"] / least_one,
        "symbol_rate": m["n_symbols"] / least_one,
        "capital_rate": m["n_capitals"] / F.greatest(m["word_chars"], F.lit(1)),
        "dup_line_rate": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
    }


def _base_failed() -> F.Column:
    m = F.col("measures")
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def _quartiles(sketches: DataFrame, *groups: str) -> DataFrame:
    """Lower and upper quartile and number of rates of each group's sketch (``bin``, ``n``)."""
    rising = Window.partitionBy(*groups).orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    placed = sketches.withColumn("up_to", F.sum("n").over(rising)).withColumn("total", F.sum("n").over(Window.partitionBy(*groups)))
    rate = F.when(F.col("bin").isNull(), 0.0).otherwise(F.pow(F.lit(BIN_RATIO), F.col("bin") - 0.5))
    low, high = (F.min(F.when(F.col("up_to") > F.floor(share * (F.col("total") - 1)), rate)) for share in (0.25, 0.75))
    return placed.groupBy(*groups).agg(low.alias("low"), high.alias("high"), F.max("total").alias("total"))


def thresholds(measured: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Lowest and highest accepted rate for each language and source (columns ``for_lang``, ``for_source``).

    Sketches are counted per group before the shuffle and added up; a language's sketch is the sum of its groups'.
    Nothing is drawn by chance, so reruns agree. Documents that fail the fixed rules do not count. Nulls form a
    language or source of their own.
    """
    rates = F.explode(F.array(*[F.struct(F.lit(k).alias("rate"), value.alias("value")) for k, value in _rates().items()]))
    groups = [F.col("row")[lang_col].alias("for_lang"), F.col("row")[source_col].alias("for_source")]
    bins = F.when(F.col("of.value") > LEAST_RATE, F.ceil(F.log(F.col("of.value")) / math.log(BIN_RATIO))).alias("bin")
    sketches = measured.filter(~_base_failed()).select(*groups, rates.alias("of")).groupBy("for_lang", "for_source", "of.rate", bins).agg(F.count("*").alias("n"))
    sketches = materialize(sketches)
    own = _quartiles(sketches, "for_lang", "for_source", "rate")
    of_language = _quartiles(sketches.groupBy("for_lang", "rate", "bin").agg(F.sum("n").alias("n")), "for_lang", "rate")
    language = of_language.select(F.col("for_lang").alias("of_lang"), F.col("rate").alias("of_rate"), F.col("low").alias("all_low"), F.col("high").alias("all_high"))
    both = own.join(language, F.col("for_lang").eqNullSafe(F.col("of_lang")) & (F.col("rate") == F.col("of_rate")))

    def limits(k: str) -> F.Column:
        low, high = ((F.col("total") * F.col(q) + LANGUAGE_DOCS * F.col(f"all_{q}")) / (F.col("total") + LANGUAGE_DOCS) for q in ("low", "high"))
        margin = F.greatest(FENCE * (high - low), F.lit(LEAST_MARGIN[k]))
        return F.max(F.when(F.col("rate") == k, F.struct((low - margin).alias("low"), (high + margin).alias("high")))).alias(k)

    return both.groupBy("for_lang", "for_source").agg(*[limits(k) for k in LEAST_MARGIN])


def judge(measured: DataFrame, limits: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``; a group without limits is judged by the fixed rules alone."""
    inside = F.lit(True)
    for k, rate in _rates().items():
        inside &= F.coalesce(rate.between(F.col(f"{k}.low"), F.col(f"{k}.high")), F.lit(True))
    row = F.col("row")
    joined = measured.join(
        broadcast_if_small(limits), row[lang_col].eqNullSafe(F.col("for_lang")) & row[source_col].eqNullSafe(F.col("for_source")), "left"
    )
    return joined.select("row", "measures", _base_failed().alias("base_failed"), (~_base_failed() & inside).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.

    Texts are read twice (to learn the limits, then to judge) and never shuffled while the limits are few
    enough to send to every task. Null and empty texts have no words and go.
    """
    limits = thresholds(with_counts(docs.select("text", "lang", "source")))
    return judge(with_counts(docs), limits).filter("kept").select("row.*")
