"""Stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodensity.session import output_dir, tables_dir


def save_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: tuple[str, ...] = ()) -> None:
    """Store ``df`` as Parquet at ``path``.

    ``mode`` is Spark's save mode: ``"errorifexists"`` (the default) refuses
    to touch an existing table, ``"append"`` adds files, and
    ``"overwrite"`` replaces the table at ``path``; choose it only for a
    path you own.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def store_and_reload(df: DataFrame, table: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Store ``df`` as the current version of a table and read it back.

    Later steps start from durable data rather than recomputing the plan.
    Each run writes a folder of its own and then records it as the newest, so
    readers see either the old version or the whole new one, and nothing is
    deleted. :func:`current_table` finds the newest version.
    """
    spark = df.sparkSession
    path = output_dir(spark, table)
    save_table(df, path, "errorifexists", partition_by)
    folder, version = os.path.split(path)
    record = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("stored_at"))
    save_table(record, os.path.join(folder, "versions"), "append")
    return spark.read.parquet(path)


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """The version of a stored table that was recorded last."""
    folder = os.path.join(tables_dir(spark), table)
    versions = spark.read.parquet(os.path.join(folder, "versions"))
    return spark.read.parquet(os.path.join(folder, versions.agg(F.max_by("version", "stored_at")).first()[0]))
