"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geodensity.session import materialize

BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Store ``df`` and mark it for broadcast if it has at most ``max_rows`` rows.

    A larger table keeps Spark's own choice of join, which shuffles both sides.
    """
    stored = materialize(df)
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def block_count(docs: DataFrame, text_col: str, block_bytes: int) -> int:
    """How many blocks of about ``block_bytes`` the texts of ``docs`` fill."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return 1 + total // block_bytes


def block_of(id_column: Column, n_blocks: int) -> Column:
    """The block that a document's id deals it to."""
    return F.pmod(F.xxhash64(id_column), F.lit(n_blocks)).cast("int")


def held_out(id_column: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part that models don't learn from, by a checksum of its id."""
    return F.coalesce(F.crc32(id_column.cast("string")) % parts == part, F.lit(False))
