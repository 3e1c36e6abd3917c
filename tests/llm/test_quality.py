"""Text counts against plain loops; limits that follow the group."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from geodensity.llm.quality import COUNTS, judge, keep_good, text_counts, thresholds, with_counts

from .corpora import ODD_TEXTS, documents, random_texts


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_counts_same_as_plain_loops():
    texts = random_texts(60, vocabulary=8) + ODD_TEXTS + ["a b\na b\n\n \na b \n#x", "| * |\r\n| * |", "1 2 3 4 5 6 7 8 9 " * 3]
    got = text_counts(pa.array(texts))
    assert [[int(got[k][i]) for k in COUNTS[:5]] for i in range(len(texts))] == [brute(t) for t in texts]


def test_limits_follow_language_and_source(spark):
    # Words of ten letters are usual in one source and far out in the other.
    long = [" ".join(["abcdefghij"] * 3 + [f"w{i}x{k}efghij" for k in range(30)]) for i in range(300)]
    rng = random.Random(2)
    short = [" ".join("".join(rng.choices("abcdefghij", k=2)) for _ in range(40)) for _ in range(300)]
    rows = [(i, t, "en", "long" if t in long else "short") for i, t in enumerate(long + short)]
    rows += [(1000, long[0], "en", "short"), (1001, short[0] + " | | | | | | | | | | | |" * 3, "en", "short"), (1002, long[1], None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    measured = with_counts(docs)
    kept = {r["row"]["doc_id"]: r["kept"] for r in judge(measured, thresholds(measured)).collect()}
    assert not kept[1000] and not kept[1001] and kept[1002]
    assert sum(kept.values()) == len(rows) - 2


def test_limits_are_near_the_quartiles_and_repeat(spark):
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=rng.randint(1, 30))) for _ in range(30)) for _ in range(400)]
    docs = spark.createDataFrame([(t, "en", None) for t in texts], "text string, lang string, source string")
    limits = thresholds(with_counts(docs)).collect()
    lengths = sorted(len(t.replace(" ", "")) / 30 for t in texts)
    low, high = lengths[99], lengths[299]
    assert abs(limits[0]["word_length"]["low"] - (low - max(1.5, 4 * (high - low)))) < 0.05 * high
    assert limits == thresholds(with_counts(docs.repartition(9))).collect()


def test_small_groups_have_limits_of_their_own(spark):
    def text(i, symbols):
        return " ".join(f"word{1000 + i}n{k:02}" + "#" * (k < symbols) for k in range(40))

    # Half as many symbols as words are usual in one source of 150 documents and in no other.
    rows = [(i, text(i, 0), "en", "prose") for i in range(600)] + [(i, text(i, 20), "en", "code") for i in range(600, 750)]
    rows += [(750, text(750, 20), "en", "prose"), (751, text(751, 20), "en", "single")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    assert {r["doc_id"] for r in keep_good(docs).collect()} == set(range(750))


def test_stage_keeps_columns_and_drops_failures(spark):
    docs = documents(spark, [*ODD_TEXTS, " ".join(f"good{i}" for i in range(40))]).withColumn("measures", F.lit(1)).withColumn("n", F.lit("x"))
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert [r["doc_id"] for r in kept.collect()] == [len(ODD_TEXTS)]
    assert keep_good(documents(spark, [])).count() == 0
