"""Removal of repeated passages against a search through all windows."""

import re

import pytest
from pyspark.sql import functions as F

from geodensity.llm.passages import remove_repeated_passages

from .corpora import ODD_TEXTS, documents, random_texts


def brute(texts, window):
    seen, out = set(), []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


@pytest.mark.parametrize(("window", "phrase", "block_bytes"), [(6, 3, 500), (5, 5, 1 << 20), (20, 8, 2000)])
def test_same_as_search_through_all_windows(spark, window, phrase, block_bytes):
    texts = random_texts(150, seed=window) + ODD_TEXTS + random_texts(20, seed=window) + ["again and " * 60]
    got = remove_repeated_passages(documents(spark, texts), window=window, phrase=phrase, block_bytes=block_bytes)
    rows = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in got.collect()}
    want = brute(texts, window)
    assert sum(w[1] for w in want) > 100
    assert [rows[i] for i in range(len(texts))] == want


def test_null_and_repeated_ids_and_own_columns(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    rows = [(None, passage, "x"), (7, passage, "y"), (7, passage + " more", "z"), (9, "w1 w2", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, block string").withColumn("n_words", F.lit("old"))
    got = sorted(remove_repeated_passages(docs).collect(), key=lambda r: (r["doc_id"] or 0, r["text"]))
    assert [(r["text"], r["block"], r["n_words"], r["n_removed"]) for r in got] == [
        (passage, "x", 25, 0),
        ("", "y", 25, 25),
        ("more", "z", 26, 25),
        ("w1 w2", None, 2, 0),
    ]


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, []), "doc_id").count() == 0
