"""Benchmark passages against a search for every window in every document."""

import random
import re

from geodensity.llm.decontaminate import find_benchmark_passages

from .corpora import ODD_TEXTS, documents, random_texts


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute(text, items, window=10):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        item = words_of(item)
        size = min(window, len(item))
        for s in range(len(item) - size + 1 if item else 0):
            for i in range(len(words) - size + 1):
                if words[i : i + size] == item[s : s + size]:
                    hit.update(range(i, i + size))
                    found.update([str(item_id)] if item_id is not None else [])
    return len(words), len(hit), sorted(found)


def test_same_as_search_for_every_window(spark):
    rng = random.Random(1)
    items = [(i, t) for i, t in enumerate(random_texts(12, seed=9, vocabulary=200, longest=40))]
    items += [(50, "Solo"), (51, "two words"), (52, None), (53, " .,"), (None, "has no id at all here"), (50, "Solo"), (3, "second text of three")]
    texts = random_texts(40) + ODD_TEXTS + ["SOLO, solo", "Two-words here", "it has no id at all here."]
    for i in range(30):
        item = re.sub("[a-z]", lambda m: m[0].upper(), items[i % 12][1]).split()
        start = rng.randint(0, max(0, len(item) - 9))
        texts.append("before, " + " . ".join(item[start : start + rng.randint(8, 30)]) + " after")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in find_benchmark_passages(documents(spark, texts), benchmark).collect()}
    want = [brute(t, items) for t in texts]
    assert sum(w[1] > 0 for w in want) > 15
    assert [got[i] for i in range(len(texts))] == want


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert find_benchmark_passages(documents(spark, []), benchmark).count() == 0
    clean = find_benchmark_passages(documents(spark, ["some words"]), benchmark).first()
    assert (clean["n_words"], clean["n_hit"], clean["items"]) == (2, 0, [])
