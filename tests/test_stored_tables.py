"""Stored tables and streams keep their address from run to run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from geodensity import jobs
from geodensity.sources.sinks import current_table, store_and_reload

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def tables(spark, tmp_path):
    spark.conf.set("spark.geodensity.tables.dir", str(tmp_path / "tables"))
    yield tmp_path / "tables"
    spark.conf.unset("spark.geodensity.tables.dir")


def test_second_run_replaces_the_first_for_readers(spark, tables):
    first = store_and_reload(spark.range(3), "numbers")
    assert current_table(spark, "numbers").count() == 3
    store_and_reload(spark.range(5), "numbers")
    assert current_table(spark, "numbers").count() == 5
    assert first.count() == 3


def test_state_stream_goes_on_with_new_files(spark, tables, tmp_path):
    feed, folder = spark.read.parquet(f"{DATA}/element_changes.parquet"), str(tmp_path / "element_changes.parquet")
    middle = feed.agg(F.percentile("seq", 0.5)).first()[0]
    for part in (feed.filter(F.col("seq") <= middle), feed.filter(F.col("seq") > middle)):
        part.coalesce(1).write.mode("append").parquet(folder)
        state = {(r.kind, r.id): r.version for r in jobs.stream_element_state(spark, str(tmp_path)).collect()}
        seen = spark.read.parquet(folder).groupBy("kind", "id").agg(F.max("version").alias("version"))
        assert state == {(r.kind, r.id): r.version for r in seen.collect()}
    (work,) = (tables / "element_state").iterdir()
    assert {"0", "1"} <= set(os.listdir(work / "checkpoint" / "commits"))
