"""The minutely change feed: merging it into the extract, and streaming monitors.

* :func:`apply_changes` is a batch merge: every raw row and every change row
  is a candidate for its (kind, id); the highest version wins and a winning
  delete removes the element.
* :func:`changes_per_hour` reads the feed as a stream, drops repeated rows,
  and counts changes and distinct elements per event-time hour, kind and
  action. A 72-hour watermark bounds the state; late rows inside it count
  in their own hour.
* :func:`stream_element_state` keeps the latest version per element in
  streaming state (``applyInPandasWithState``); results go to a file sink,
  so a restarted query continues from its checkpoint without losing or
  repeating a change.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

from geodensity.operators.osm import boundary_relations, current_versions
from geodensity.sources.tables import SCHEMAS

LATENESS = "72 hours"

ELEMENT_COLUMNS = ["kind", "id", "version", "ts", "uid", "lon", "lat", "refs", "members", "tags"]


def _as_elements(df: DataFrame, kind: str) -> DataFrame:
    cols = {
        "kind": F.lit(kind),
        "id": F.col("id"),
        "version": F.col("version"),
        "ts": F.col("ts"),
        "uid": F.col("uid"),
        "lon": F.col("lon") if "lon" in df.columns else F.lit(None).cast("double"),
        "lat": F.col("lat") if "lat" in df.columns else F.lit(None).cast("double"),
        "refs": F.col("refs") if "refs" in df.columns else F.lit(None).cast("array<bigint>"),
        "members": F.col("members") if "members" in df.columns else F.lit(None).cast(SCHEMAS["osm_relations"]["members"].dataType),
        "tags": F.col("tags"),
    }
    return df.select(*[cols[c].alias(c) for c in ELEMENT_COLUMNS], F.lit(False).alias("deleted"))


def merged_elements(nodes: DataFrame, ways: DataFrame, relations: DataFrame, changes: DataFrame) -> DataFrame:
    """Latest state of every element after applying the changes (deleted ones left out).

    A filter on ``kind`` reaches the tables, so one kind can be merged without reading the others.
    """
    raw = _as_elements(nodes, "node").unionByName(_as_elements(ways, "way")).unionByName(
        _as_elements(relations, "relation")
    )
    delta = changes.select(
        *[F.col(c) for c in ELEMENT_COLUMNS], (F.col("action") == "delete").alias("deleted")
    ).select(
        "kind",
        "id",
        "version",
        "ts",
        "uid",
        F.when(F.col("kind") == "node", F.col("lon")).alias("lon"),
        F.when(F.col("kind") == "node", F.col("lat")).alias("lat"),
        F.when(F.col("kind") == "way", F.col("refs")).alias("refs"),
        F.when(F.col("kind") == "relation", F.col("members")).alias("members"),
        "tags",
        "deleted",
    )
    candidates = raw.unionByName(delta)
    latest = candidates.groupBy("kind", "id").agg(
        F.max_by(F.struct(*ELEMENT_COLUMNS[2:], "deleted"), F.col("version")).alias("_w")
    )
    return latest.select("kind", "id", "_w.*").filter(~F.col("deleted")).drop("deleted")


def element_tables(merged: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merged elements as node, way and relation tables in the raw extract's form.

    Nodes without coordinates and ways without references count as absent; missing tags and members are empty.
    """

    def table(kind: str) -> DataFrame:
        schema = SCHEMAS[f"osm_{kind}s"]
        empty = {"tags": F.create_map().cast(schema["tags"].dataType)}
        if kind == "relation":
            empty["members"] = F.array().cast(schema["members"].dataType)
        rows = merged.filter(F.col("kind") == kind).select(*[F.coalesce(c, empty[c]).alias(c) if c in empty else F.col(c) for c in schema.names])
        return rows.dropna(subset=[c for c in ("lon", "lat", "refs") if c in schema.names]) if kind != "relation" else rows

    return table("node"), table("way"), table("relation")


def changed_boundaries(ways: DataFrame, relations: DataFrame, changes: DataFrame) -> DataFrame:
    """Boundary relations touched by the feed directly, through a member way, or a node of one."""
    rels = boundary_relations(relations).select(F.col("id").alias("relation_id"), "members")
    rel_ways = (
        rels.select("relation_id", F.explode("members").alias("m"))
        .filter(F.col("m.type") == "way")
        .select("relation_id", F.col("m.ref").alias("way_id"))
        .distinct()
    )
    cur_ways = current_versions(ways.select("id", "version", "refs")).select(F.col("id").alias("way_id"), "refs")
    rel_nodes = rel_ways.join(cur_ways, "way_id").select("relation_id", F.explode("refs").alias("node_id")).distinct()
    touched = changes.select("kind", "id").distinct()

    def of(kind: str) -> DataFrame:
        return touched.filter(F.col("kind") == kind).select("id")

    direct = rels.select("relation_id").join(of("relation").withColumnRenamed("id", "relation_id"), "relation_id", "left_semi")
    via_ways = rel_ways.join(of("way").withColumnRenamed("id", "way_id"), "way_id", "left_semi")
    via_nodes = rel_nodes.join(of("node").withColumnRenamed("id", "node_id"), "node_id", "left_semi")
    hits = (
        direct.select("relation_id", F.lit(1).alias("r"), F.lit(None).cast("bigint").alias("w"), F.lit(None).cast("bigint").alias("n"))
        .unionByName(via_ways.select("relation_id", F.lit(0).alias("r"), F.col("way_id").alias("w"), F.lit(None).cast("bigint").alias("n")))
        .unionByName(via_nodes.select("relation_id", F.lit(0).alias("r"), F.lit(None).cast("bigint").alias("w"), F.col("node_id").alias("n")))
    )
    return hits.groupBy("relation_id").agg(
        (F.max("r") == 1).alias("relation_changed"),
        F.countDistinct("w").alias("n_changed_ways"),
        F.countDistinct("n").alias("n_changed_nodes"),
    )


# --- streaming ---------------------------------------------------------------------


def read_change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed read as a stream with the declared schema.

    ``path`` is a folder that receives feed files, or a single file. It is
    given as a pattern that only it matches, because a plain stream path has
    to be a folder.
    """
    reader = spark.readStream.schema(SCHEMAS["element_changes"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.parquet(f"{folder}/{{{name}}}")


def hourly_element_counts(stream: DataFrame) -> DataFrame:
    """Streaming plan: per (hour, kind, action, element) the number of distinct change rows.

    Copies share (kind, id, version) and hence ``ts``, so the dedupe key
    carries the event time and its state is evicted by the watermark.
    """
    deduped = stream.withWatermark("ts", LATENESS).dropDuplicates(["kind", "id", "version", "ts"])
    return deduped.groupBy(F.window("ts", "1 hour").alias("w"), "kind", "action", "id").agg(
        F.count(F.lit(1)).alias("n")
    )


def _sink_batches(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(
            os.path.join(out_dir, f"batch={batch_id}")
        )

    return write


def run_changes_per_hour(spark: SparkSession, changes_path: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the hourly monitor over everything available and return its final counts.

    The stream runs in update mode: each micro-batch writes the new running
    count of every (hour, kind, action, element) it touched into its own
    batch folder. The final table keeps, per key, the count from the latest
    batch. A batch retried after a failure may leave its rows twice in its
    folder; they carry the same count, so the result does not change.
    """
    out_dir = os.path.join(work_dir, "element_hours")
    query = (
        hourly_element_counts(read_change_stream(spark, changes_path, max_files_per_trigger))
        .writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .foreachBatch(_sink_batches(out_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return hourly_totals(spark.read.parquet(out_dir))


def hourly_totals(element_hours: DataFrame) -> DataFrame:
    """Final per-hour counts from the monitor's batch outputs."""
    latest = element_hours.groupBy(F.col("w.start").alias("window_start"), "kind", "action", "id").agg(
        F.max_by("n", "batch_id").alias("n")
    )
    return latest.groupBy("window_start", "kind", "action").agg(
        F.sum("n").cast("long").alias("n_changes"), F.count(F.lit(1)).alias("n_elements")
    )


_STATE_SCHEMA = T.StructType(
    [
        T.StructField("version", T.IntegerType()),
        T.StructField("action", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]
)
_LATEST_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("action", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("deleted", T.BooleanType()),
    ]
)


def _keep_latest(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    kind, elem_id = key
    best = state.get if state.exists else None
    improved = None
    for pdf in batches:
        top = pdf.sort_values(["version", "seq"], ascending=[False, True]).iloc[0]
        if best is None or int(top["version"]) > int(best[0]):
            best = (int(top["version"]), top["action"], int(top["seq"]), top["ts"])
            improved = best
    if improved is not None:
        state.update(improved)
        yield pd.DataFrame(
            {
                "kind": [kind],
                "id": [elem_id],
                "version": [improved[0]],
                "action": [improved[1]],
                "seq": [improved[2]],
                "ts": [improved[3]],
                "deleted": [improved[1] == "delete"],
            }
        )


def element_state_stream(stream: DataFrame) -> DataFrame:
    """Streaming plan: emit an element's row whenever a higher version arrives."""
    return (
        stream.select("kind", "id", "version", "action", "seq", "ts")
        .groupBy("kind", "id")
        .applyInPandasWithState(_keep_latest, _LATEST_SCHEMA, _STATE_SCHEMA, "append", "NoTimeout")
    )


def run_element_state(
    spark: SparkSession, changes_path: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run (or resume) the latest-state stream and return the latest row per element.

    Emitted rows go to a Parquet file sink, whose commit log makes each
    batch's output visible exactly once even across restarts; the state and
    the source offsets live in the checkpoint, so running again over a
    folder that has received new files continues where the last run ended.
    """
    out_dir = os.path.join(work_dir, "latest")
    query = (
        element_state_stream(read_change_stream(spark, changes_path, max_files_per_trigger))
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_states(spark.read.schema(_LATEST_SCHEMA).parquet(out_dir))


def latest_states(emitted: DataFrame) -> DataFrame:
    """The highest-version row per element among the stream's emitted rows."""
    return emitted.groupBy("kind", "id").agg(F.max_by(F.struct(*_LATEST_SCHEMA.names), "version").alias("_r")).select(
        "_r.*"
    )
