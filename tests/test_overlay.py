"""Union areas by bands against closed-form areas, and the mask outside a country."""

import pytest
from pyspark.sql import functions as F

from geodensity.operators.overlay import MASK_FRAME, mask_outside, union_area

POLY = "array<array<struct<x:double,y:double>>>"


def square(x0, y0, s):
    pts = [(x0, y0), (x0 + s, y0), (x0 + s, y0 + s), (x0, y0 + s), (x0, y0)]
    return [[{"x": float(x), "y": float(y)} for x, y in pts]]


def test_union_of_overlapping_and_touching_parts(spark):
    rows = [
        ("a", square(0, 0, 10)),
        ("a", square(5, 5, 10)),
        ("b", square(0, 0, 10)),
        ("b", square(10, 0, 10)),
        ("c", square(0, 0, 10)),
        ("c", square(2, 2, 3)),
    ]
    df = spark.createDataFrame(rows, f"name string, way {POLY}")
    got = {r.group_key: r.area_m2 for r in union_area(df, F.col("name"), cell_m=3.0).collect()}
    assert got["a"] == pytest.approx(175.0)
    assert got["b"] == pytest.approx(200.0)
    assert got["c"] == pytest.approx(100.0)


def test_mask_area_and_missing_country(spark):
    df = spark.createDataFrame([(square(0, 0, 1e6), 0.0, 0.0, 1e6, 1e6)], f"way {POLY}, xmin double, ymin double, xmax double, ymax double")
    row = mask_outside(df, "Testland").first()
    frame = (MASK_FRAME[2] - MASK_FRAME[0]) * (MASK_FRAME[3] - MASK_FRAME[1])
    assert row.n_parts == 1
    assert row.area_m2 == pytest.approx(frame - 1e12, rel=1e-12)
    assert mask_outside(df.limit(0), "Testland").count() == 0
