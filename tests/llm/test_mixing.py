"""Targets against repeated sharing; the mix against its budgets."""

import pytest

from geodensity.llm.mixing import mix_sources, source_targets

from .corpora import ODD_TEXTS, documents, random_texts


def brute_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free = {}, set(names)
    while free:
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] > most * sizes[s]}
        if not full:
            return target | share
        target |= {s: most * sizes[s] for s in full}
        free -= full
    return target


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 500, None: 3}, {"a": 5}, {"x": 0, "y": 40}, {c: 7 ** (i % 5) for i, c in enumerate("qwertzuiop")}])
def test_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    got = {r["source"]: r["target"] for r in source_targets(table).collect()}
    assert got == pytest.approx(brute_targets(sizes))


def test_mix_meets_targets_and_repeats(spark):
    docs = documents(spark, random_texts(600) + ODD_TEXTS)
    rows = mix_sources(docs).collect()
    assert len(rows) == 600 + len(ODD_TEXTS)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(own[0]["target"], abs=20)
        assert max(r["copies"] for r in own) - min(r["copies"] for r in own if r["size"]) <= 1
    assert max(r["copies"] for r in rows) <= 3
    again = {r["doc_id"]: r["copies"] for r in mix_sources(docs.repartition(7)).collect()}
    assert again == {r["doc_id"]: r["copies"] for r in rows}


def test_long_document_leaves_room_to_the_others(spark):
    # The long text is larger than what its source may give; a second source makes the budget smaller than the first.
    texts = [("a", "word " * 100)] * 300 + [("a", "word " * 30_000)] * 3 + [("b", "word " * 100)] * 900
    docs = spark.createDataFrame([(i, t, s) for i, (s, t) in enumerate(texts)], "doc_id int, text string, source string")
    for seed in range(1, 4):
        own = [r for r in mix_sources(docs, weights=(1, 20), seed=seed).collect() if r["source"] == "a"]
        open_words = own[0]["target"]
        taken = sum(r["size"] * r["copies"] for r in own)
        assert open_words < 30_000 and abs(taken - open_words) <= 100


def test_empty_table(spark):
    assert mix_sources(documents(spark, [])).count() == 0
