"""Shared test helpers: data folders, DuckDB views and result comparison."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = (
    "boundary_polygons",
    "place_points",
    "border_lines",
    "viewports",
    "osm_nodes",
    "osm_ways",
    "osm_relations",
    "element_changes",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duckdb_query(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert(None) if v.tzinfo is not None else v
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(df: pd.DataFrame, columns: list[str], digits: int = 6) -> Counter:
    out: Counter = Counter()
    sub = df[columns].astype(object).where(df[columns].notna(), None)
    for rec in sub.itertuples(index=False, name=None):
        out[tuple(_norm(v, digits) for v in rec)] += 1
    return out


def assert_same_rows(spark_df, oracle: pd.DataFrame, columns: list[str] | None = None, digits: int = 6) -> None:
    """Compare a Spark result with an oracle frame as multisets, rounding doubles."""
    got = spark_df.toPandas()
    columns = columns or list(got.columns)
    a = rows_of(got, columns, digits)
    b = rows_of(oracle, columns, digits)
    missing = b - a
    extra = a - b
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
