"""The change-feed streams: a stop and restart gives the same state as one uninterrupted run."""

import os
import tempfile

from helpers import duckdb_query, rows_of, sf_dir
from pyspark.sql import functions as F

from geodensity.sources.tables import read_table
from geodensity.streaming import changes as CH
from geodensity.streaming.changes_sql import STREAM_ELEMENT_STATE_SQL


def test_element_state_survives_restart(spark):
    root = sf_dir("sf0.001")
    changes = read_table(spark, root, "element_changes")
    scratch = tempfile.mkdtemp(prefix="geodensity-stream-")
    feed = os.path.join(scratch, "feed")
    bounds = changes.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    cut = bounds.lo + (bounds.hi - bounds.lo) // 2
    changes.filter(F.col("seq") <= cut).write.parquet(os.path.join(feed, "part1"))
    first = CH.run_element_state(spark, os.path.join(feed, "*"), os.path.join(scratch, "work"))
    assert first.count() > 0
    changes.filter(F.col("seq") > cut).write.parquet(os.path.join(feed, "part2"))
    resumed = CH.run_element_state(spark, os.path.join(feed, "*"), os.path.join(scratch, "work"))
    fresh = CH.run_element_state(spark, os.path.join(feed, "*"), os.path.join(scratch, "work-fresh"))
    cols = ["kind", "id", "version", "action", "seq", "ts", "deleted"]
    assert rows_of(resumed.toPandas(), cols) == rows_of(fresh.toPandas(), cols)
    assert rows_of(resumed.toPandas(), cols) == rows_of(duckdb_query(root, STREAM_ELEMENT_STATE_SQL), cols)
