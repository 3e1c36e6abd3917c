"""Session-level helpers: where durable intermediate data goes.

Jobs cut long lineages by checkpointing to the folder the cluster names in
``spark.checkpoint.dir`` (shared, reliable storage), so a lost executor
never forces a recomputation from the raw extract. The setting is read from
the session; only a local session without one gets a fresh private folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local sessions that lack one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="geodensity-checkpoint-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder now and continue from the stored copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` parted by ``keys`` into as many tasks as ``spark.sql.shuffle.partitions`` names.

    Adaptive execution merges partitions whose stored bytes are few. It leaves these as they are, for steps that need
    far more time or memory than the compressed size of their input suggests.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def tables_dir(spark: SparkSession) -> str:
    """Where jobs keep what they store: the folder named in ``spark.geodensity.tables.dir``.

    Without that setting it is ``tables`` below the checkpoint folder.
    """
    named = spark.conf.get("spark.geodensity.tables.dir", None)
    return named or os.path.join(spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark), "tables")


def output_dir(spark: SparkSession, table: str) -> str:
    """A new, unique folder for one run's files; a run never writes into, or removes, another run's folder."""
    return os.path.join(tables_dir(spark), table, f"run-{uuid.uuid4().hex}")


def stream_dir(spark: SparkSession, stream: str, feed: str) -> str:
    """The lasting folder of a stream over one feed, so that a later run goes on where the last one ended."""
    return os.path.join(tables_dir(spark), stream, f"feed-{hashlib.sha256(feed.encode()).hexdigest()[:16]}")
