"""Code length of texts by prediction by partial matching (PPM).

A trie of byte contexts says how often each byte followed the last few bytes. A byte that never followed
the longest context costs an escape to the next shorter one, where bytes that the longer context knows are
excluded; the last resort is all remaining bytes alike. The trie is trained once and then fixed, so every
byte's cost depends on its context alone. Spark prices each distinct byte with its context once, one branch of
the trie at a time, and hands the prices to the texts that need them.

Every text is lower-cased (A-Z) and ends with a byte that no text contains. Contexts do not reach into
the text before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geodensity.llm.lookups import KeyedModel, Lookup, with_scores
from geodensity.llm.text import LOWER, small_batches, sum_equal, text_bytes
from geodensity.session import materialize

ORDER = 5
BRANCH_GRAMS = 1_000_000
_END = 0xFF
_STEP = 1 << 17
_COUNTED_BYTES = 4 << 20


def _grams(data: np.ndarray, begins: np.ndarray, order: int) -> np.ndarray:
    """Each byte with the ``order`` bytes before it, the nearest in the next higher place."""
    data = LOWER[data]
    data[begins[1:] - 1] = _END
    wide = np.concatenate([np.full(order, _END, dtype=np.uint8), data]).astype(np.uint64)
    grams = wide[order:].copy()
    for k in range(1, order + 1):
        grams |= wide[order - k : len(wide) - k] << np.uint64(8 * k)
    # The first bytes of a text have nothing but ends before them.
    for k in range(order):
        at = begins[:-1][np.diff(begins) > k] + k
        grams[at] |= np.uint64((1 << 8 * (order + 1)) - (1 << 8 * (k + 1)))
    return grams


def count_contexts(docs: DataFrame, learn: Column | None = None, text_col: str = "text", order: int = ORDER) -> DataFrame:
    """``gram`` (a byte and its context) for all texts, and ``n``, how often it occurs in the texts marked ``learn``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        for batch in small_batches(batches, lambda b: b.column("text"), _COUNTED_BYTES):
            for learned in (True, False):
                texts = batch.column("text").filter(pc.equal(batch.column("learn"), learned))
                grams = np.sort(_grams(*text_bytes(texts), order))
                first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, dtype=np.int64)
                times = np.diff(np.append(first, len(grams))) * learned
                keys, counts = sum_equal(np.concatenate([keys, grams[first]]), np.concatenate([counts, times]))
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["gram", "n"])

    marked = F.lit(True) if learn is None else F.coalesce(learn, F.lit(False))
    counted = docs.select(F.col(text_col).alias("text"), marked.alias("learn")).mapInArrow(count, "gram bigint, n bigint")
    return counted.groupBy("gram").agg(F.sum("n").alias("n"))


class ContextTrie:
    """Fixed PPM model over contexts of up to ``order`` bytes; method C escapes, with exclusion.

    ``pairs`` are the counts of all bytes after one byte of context. ``grams`` may then be one branch of the trie:
    all grams with certain two nearest context bytes, which decide every longer context.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int, pairs: tuple[np.ndarray, np.ndarray]):
        self.order, self.levels = order, []
        below = None
        for k in range(order + 1):
            known, times = pairs if k < 2 else (grams, counts)
            keys, n = sum_equal(known & np.uint64((1 << 8 * (k + 1)) - 1), times)
            context = keys >> np.uint64(8)
            first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
            each = np.diff(np.append(first, len(keys)))
            total = np.add.reduceat(n, first) if len(keys) else n
            # How much of the next shorter context the bytes known here make up.
            shorter = below[1][np.searchsorted(below[0], keys & np.uint64((1 << 8 * k) - 1))] if below else np.ones(len(keys), dtype=np.int64)
            known = np.add.reduceat(shorter, first) if len(keys) else n
            self.levels.append((keys, n, context[first], total, each, known))
            below = (keys, n)

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """Log probability of each gram's last byte after the others."""
        out, rest = np.zeros(len(grams)), np.arange(len(grams))
        gone, gone_kinds = np.zeros(len(rest)), np.zeros(len(rest))
        for k in range(self.order, -1, -1):
            keys, n, contexts, total, each, known = self.levels[k]
            gram = grams[rest] & np.uint64((1 << 8 * (k + 1)) - 1)
            context = gram >> np.uint64(8)
            if not len(keys):
                continue
            c = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            g = np.minimum(np.searchsorted(keys, gram), len(keys) - 1)
            reached, found = contexts[c] == context, keys[g] == gram
            mass, kinds = total[c] - gone, each[c] - gone_kinds
            out[rest[found]] += np.log10(n[g[found]] / (mass + kinds)[found])
            escape = reached & ~found & (kinds > 0)
            out[rest[escape]] += np.log10(kinds[escape] / (mass + kinds)[escape])
            gone = np.where(reached, known[c], 0)[~found]
            gone_kinds = np.where(reached, each[c], 0)[~found]
            rest = rest[~found]
        out[rest] -= np.log10(256 - gone_kinds)
        return out


def context_costs(grams: DataFrame, order: int = ORDER, branch_grams: int = BRANCH_GRAMS) -> DataFrame:
    """``key`` and ``value``: the log10 probability of each gram's last byte after the others.

    ``grams`` comes from :func:`count_contexts`; those that were never learned are priced by escapes. The trie is
    built in branches of about ``branch_grams`` grams, and contexts keep their full length whatever its size.
    """
    grams = materialize(grams)
    pair = F.col("gram").bitwiseAND(F.lit(0xFFFF))
    # At most 65,536 rows, whatever the corpus.
    table = grams.filter("n > 0").groupBy(pair.alias("pair")).agg(F.sum("n").alias("n")).toArrow()
    pairs = (table["pair"].to_numpy().view(np.uint64), table["n"].to_numpy())
    context = F.shiftright("gram", 8).bitwiseAND(F.lit(0xFFFF))
    branch = F.pmod(F.xxhash64(context), F.lit(1 + grams.count() // branch_grams))

    def price(table: pa.Table) -> pa.Table:
        keys, n = table["gram"].to_numpy().view(np.uint64), table["n"].to_numpy()
        trie = ContextTrie(keys[n > 0], n[n > 0], order, pairs)
        costs = [trie.log10(keys[i : i + _STEP]) for i in range(0, len(keys), _STEP)]
        return pa.table({"key": keys.view(np.int64), "value": np.concatenate(costs)})

    return grams.groupBy(branch.alias("branch")).applyInArrow(price, "key bigint, value double")


def context_model(docs: DataFrame, learn: Column | None = None, text_col: str = "text", order: int = ORDER, branch_grams: int = BRANCH_GRAMS) -> KeyedModel:
    """The model that texts of ``docs`` marked ``learn`` (all, unless given) train, ready to score ``docs``."""

    def score(texts: pa.Array, costs: Lookup) -> tuple[np.ndarray]:
        data, begins = text_bytes(texts)
        grams, which = _grams(data, begins, order), np.repeat(np.arange(len(texts)), np.diff(begins))
        sums = np.zeros(len(texts))
        for i in range(0, len(grams), _STEP):
            sums += np.bincount(which[i : i + _STEP], costs(grams[i : i + _STEP]), len(sums))
        return (sums,)

    return KeyedModel(
        keys=lambda texts: _grams(*text_bytes(texts), order),
        values=context_costs(count_contexts(docs, learn, text_col, order), order, branch_grams),
        score=score,
        columns={"score": T.DoubleType()},
    )


def with_code_length(docs: DataFrame, learn: Column | None = None, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER) -> DataFrame:
    """``docs`` with ``score``, the log10 probability of each text; a null text is an empty one.

    The model learns from the texts marked ``learn``, all unless given; a null mark counts as false.
    """
    return with_scores(docs, [context_model(docs, learn, text_col, order)], id_col, text_col)
