"""Global ranking without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition. :func:`global_rank` instead sorts with Spark's range-partitioned
sort (which samples the composite key, so even a heavily repeated leading
value is split across tasks), numbers rows inside each sorted partition,
and adds to each partition the number of rows in the partitions before it.
The per-partition count table has one row per partition, so broadcasting it
is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geodensity.session import materialize

# monotonically_increasing_id() keeps the partition index above bit 33.
_PARTITION_SHIFT = 33


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1, 2, ... following ``order`` over the whole frame.

    ``order`` must be a total order (ties broken by unique keys) for the
    ranks to be deterministic. The sorted, numbered rows are checkpointed
    before the offsets are computed, so both steps see the same partitioning
    even if a task is retried.
    """
    numbered = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _PARTITION_SHIFT)
    sizes = numbered.groupBy(part.alias("_pid")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        numbered.join(F.broadcast(offsets), part == F.col("_pid"))
        .withColumn(rank_col, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long"))
        .drop("_mid", "_pid", "_first", "_offset")
    )
