"""The pipeline from end to end on a small invented corpus."""

import corpus_pipeline

from .corpora import ODD_TEXTS, documents


def test_each_stage_takes_effect(spark, tmp_path):
    def prose(i, n=60):
        return " ".join(f"{'abcdefgh'[(i * 7 + k * k) % 8]}word{i}n{k}" for k in range(n))

    shared, leak = prose(900, 30), prose(901, 15)
    texts = [prose(i) for i in range(40)] + [prose(3), prose(41) + " " + shared, prose(42) + " " + shared, prose(43) + " " + leak, "too few words"]
    documents(spark, texts + ODD_TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, ids = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        ids.append({r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()})
    good, single, cut, clean, mixed = ids
    assert set(good) == set(range(44))
    assert set(single) == set(range(44)) - {40}
    assert cut[41] == texts[41] and cut[42] == prose(42)
    assert set(clean) == set(single) - {43}
    assert set(mixed) <= set(clean) and docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "copies"]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(mixed)


def test_rows_with_repeated_or_no_ids_are_judged_each(spark, tmp_path):
    def prose(i):
        return " ".join(f"{'abcdefgh'[(i * 7 + k * k) % 8]}word{i}n{k}" for k in range(60))

    rows = [(1, prose(1)), (1, prose(1)), (1, prose(2)), (None, prose(3)), (None, prose(3)), (None, prose(4)), (5, prose(4)), (6, ""), (6, prose(6))]
    spark.createDataFrame([(i, t, "en", "a") for i, t in rows], "doc_id bigint, text string, lang string, source string").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    single = sorted((r["doc_id"] or 0, r["text"]) for r in corpus_pipeline.near_copies(spark, docs, "").collect())
    assert single == sorted([(1, prose(1)), (1, prose(2)), (0, prose(3)), (5, prose(4)), (6, ""), (6, prose(6))])
    mixed = corpus_pipeline.source_mix(spark, docs, "").collect()
    assert len(mixed) == 8 and all(r["text"] for r in mixed)
