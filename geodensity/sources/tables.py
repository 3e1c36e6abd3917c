"""Declared schemas and readers for the map-data tables.

Every table is read with an explicit schema (no inference), so a malformed
file fails loudly and the column types of every job are fixed. Paths are
always passed in by the caller.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
LINE = T.ArrayType(POINT)
POLYGON = T.ArrayType(T.ArrayType(POINT))
TAGS = T.MapType(T.StringType(), T.StringType())
MEMBER = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("ref", T.LongType()),
        T.StructField("role", T.StringType()),
    ]
)
MEMBERS = T.ArrayType(MEMBER)

# The tag keys the importer turns into feature columns, in column order.
FEATURE_TAGS = ("admin_level", "boundary", "population", "name", "place")

_FEATURE_TAG_FIELDS = [T.StructField(k, T.StringType()) for k in FEATURE_TAGS]

SCHEMAS: dict[str, T.StructType] = {
    "osm_nodes": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("version", T.IntegerType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("uid", T.LongType()),
            T.StructField("lon", T.DoubleType()),
            T.StructField("lat", T.DoubleType()),
            T.StructField("tags", TAGS),
        ]
    ),
    "osm_ways": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("version", T.IntegerType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("uid", T.LongType()),
            T.StructField("refs", T.ArrayType(T.LongType())),
            T.StructField("tags", TAGS),
        ]
    ),
    "osm_relations": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("version", T.IntegerType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("uid", T.LongType()),
            T.StructField("members", MEMBERS),
            T.StructField("tags", TAGS),
        ]
    ),
    "element_changes": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("action", T.StringType()),
            T.StructField("kind", T.StringType()),
            T.StructField("id", T.LongType()),
            T.StructField("version", T.IntegerType()),
            T.StructField("uid", T.LongType()),
            T.StructField("lon", T.DoubleType()),
            T.StructField("lat", T.DoubleType()),
            T.StructField("refs", T.ArrayType(T.LongType())),
            T.StructField("members", MEMBERS),
            T.StructField("tags", TAGS),
        ]
    ),
    "boundary_polygons": T.StructType(
        [T.StructField("osm_id", T.LongType())]
        + _FEATURE_TAG_FIELDS
        + [
            T.StructField("z_order", T.IntegerType()),
            T.StructField("way_area", T.FloatType()),
            T.StructField("way", POLYGON),
        ]
    ),
    "place_points": T.StructType(
        [T.StructField("osm_id", T.LongType())]
        + _FEATURE_TAG_FIELDS
        + [T.StructField("z_order", T.IntegerType()), T.StructField("way", POINT)]
    ),
    "border_lines": T.StructType(
        [T.StructField("osm_id", T.LongType())]
        + _FEATURE_TAG_FIELDS
        + [T.StructField("z_order", T.IntegerType()), T.StructField("way", LINE)]
    ),
    "viewports": T.StructType(
        [
            T.StructField("view_id", T.LongType()),
            T.StructField("lon", T.DoubleType()),
            T.StructField("lat", T.DoubleType()),
            T.StructField("zoom", T.IntegerType()),
            T.StructField("width", T.IntegerType()),
            T.StructField("height", T.IntegerType()),
            T.StructField("scale", T.IntegerType()),
        ]
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of a table under a data folder: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the map-data tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Extract:
    """The tables of one data folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
