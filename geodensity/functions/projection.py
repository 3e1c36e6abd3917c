"""Map projections as Spark column expressions.

Three coordinate systems are involved:

* EPSG:4326 longitude/latitude in degrees (input nodes, view centres),
* EPSG:3857 spherical Mercator metres (storage, containment, drawing),
* EPSG:3035 Lambert azimuthal equal-area on GRS80, used only to measure
  true areas (Mercator inflates areas by 1/cos^2(lat)).

Everything here builds native expressions (``transform`` over the nested
point arrays), so the work stays inside the JVM and is never shipped to
Python workers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spherical Mercator sphere radius (metres) and the half-width of the world
# in Mercator metres.
MERCATOR_R = 6378137.0
MERCATOR_HALF_WORLD = math.pi * MERCATOR_R  # 20037508.342789244

# GRS80 ellipsoid and the EPSG:3035 projection parameters.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
LAEA_LON0_DEG = 10.0
LAEA_LAT0_DEG = 52.0
LAEA_FALSE_EASTING = 4321000.0
LAEA_FALSE_NORTHING = 3210000.0


def _laea_constants() -> dict[str, float]:
    f = 1.0 / GRS80_INV_F
    e2 = 2 * f - f * f
    e = math.sqrt(e2)

    def q(sin_phi: float) -> float:
        return (1 - e2) * (
            sin_phi / (1 - e2 * sin_phi * sin_phi)
            - math.log((1 - e * sin_phi) / (1 + e * sin_phi)) / (2 * e)
        )

    qp = q(1.0)
    rq = GRS80_A * math.sqrt(qp / 2)
    phi0 = math.radians(LAEA_LAT0_DEG)
    beta0 = math.asin(q(math.sin(phi0)) / qp)
    d = GRS80_A * math.cos(phi0) / (
        math.sqrt(1 - e2 * math.sin(phi0) ** 2) * rq * math.cos(beta0)
    )
    return {
        "e2": e2,
        "e": e,
        "qp": qp,
        "rq": rq,
        "sin_b0": math.sin(beta0),
        "cos_b0": math.cos(beta0),
        "d": d,
        "lam0": math.radians(LAEA_LON0_DEG),
    }


LAEA = _laea_constants()


# ---------------------------------------------------------------------------
# Scalar forms (used for constants computed on the Spark driver, e.g. view frames)
# ---------------------------------------------------------------------------


def mercator_xy(lon: float, lat: float) -> tuple[float, float]:
    """Longitude/latitude degrees to spherical Mercator metres."""
    x = MERCATOR_R * math.radians(lon)
    y = MERCATOR_R * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))
    return x, y


def mercator_lonlat(x: float, y: float) -> tuple[float, float]:
    """Spherical Mercator metres back to longitude/latitude degrees."""
    return math.degrees(x / MERCATOR_R), math.degrees(math.atan(math.sinh(y / MERCATOR_R)))


def laea_from_mercator(x: float, y: float) -> tuple[float, float]:
    """EPSG:3035 easting/northing of a Mercator point (scalar version)."""
    c = LAEA
    lam = x / MERCATOR_R - c["lam0"]
    s = math.tanh(y / MERCATOR_R)
    q = (1 - c["e2"]) * (
        s / (1 - c["e2"] * s * s) - math.log((1 - c["e"] * s) / (1 + c["e"] * s)) / (2 * c["e"])
    )
    sb = q / c["qp"]
    cb = math.sqrt(max(0.0, 1 - sb * sb))
    b = c["rq"] * math.sqrt(2 / (1 + c["sin_b0"] * sb + c["cos_b0"] * cb * math.cos(lam)))
    east = LAEA_FALSE_EASTING + b * c["d"] * cb * math.sin(lam)
    north = LAEA_FALSE_NORTHING + (b / c["d"]) * (c["cos_b0"] * sb - c["sin_b0"] * cb * math.cos(lam))
    return east, north


# ---------------------------------------------------------------------------
# Column forms
# ---------------------------------------------------------------------------


def mercator_x(lon: Column) -> Column:
    return F.radians(lon) * F.lit(MERCATOR_R)


def mercator_y(lat: Column) -> Column:
    """Mercator northing; null at or beyond the poles instead of an error."""
    phi = F.radians(lat)
    return F.when(F.abs(lat) < 90, F.lit(MERCATOR_R) * F.log(F.tan(F.lit(math.pi / 4) + phi / 2)))


def mercator_point(lon: Column, lat: Column) -> Column:
    """``struct<x, y>`` in Mercator metres from degree columns."""
    return F.struct(mercator_x(lon).alias("x"), mercator_y(lat).alias("y"))


def lon_from_mercator(x: Column) -> Column:
    return F.degrees(x / F.lit(MERCATOR_R))


def lat_from_mercator(y: Column) -> Column:
    return F.degrees(F.atan(F.sinh(y / F.lit(MERCATOR_R))))


def laea_ring(ring: Column) -> Column:
    """Project a ring (``array<struct<x,y>>`` in Mercator) to EPSG:3035.

    Done in staged ``transform`` passes that carry intermediate terms, so no
    trigonometric term is evaluated twice per vertex.
    """
    c = LAEA
    stage1 = F.transform(
        ring,
        lambda p: F.struct(
            F.tanh(p["y"] / F.lit(MERCATOR_R)).alias("s"),
            (p["x"] / F.lit(MERCATOR_R) - F.lit(c["lam0"])).alias("lam"),
        ),
    )

    def q_of(s: Column) -> Column:
        e, e2 = F.lit(c["e"]), F.lit(c["e2"])
        return (F.lit(1.0) - e2) * (
            s / (F.lit(1.0) - e2 * s * s) - F.log((F.lit(1.0) - e * s) / (F.lit(1.0) + e * s)) / (F.lit(2.0) * e)
        )

    stage2 = F.transform(
        stage1,
        lambda p: F.struct(
            (q_of(p["s"]) / F.lit(c["qp"])).alias("sb"),
            F.sin(p["lam"]).alias("sl"),
            F.cos(p["lam"]).alias("cl"),
        ),
    )
    stage3 = F.transform(
        stage2,
        lambda p: F.struct(
            p["sb"].alias("sb"),
            F.sqrt(F.greatest(F.lit(0.0), F.lit(1.0) - p["sb"] * p["sb"])).alias("cb"),
            p["sl"].alias("sl"),
            p["cl"].alias("cl"),
        ),
    )
    return F.transform(
        stage3,
        lambda p: _laea_point(p),
    )


def _laea_point(p: Column) -> Column:
    c = LAEA
    b = F.lit(c["rq"]) * F.sqrt(
        F.lit(2.0) / (F.lit(1.0) + F.lit(c["sin_b0"]) * p["sb"] + F.lit(c["cos_b0"]) * p["cb"] * p["cl"])
    )
    return F.struct(
        (F.lit(LAEA_FALSE_EASTING) + b * F.lit(c["d"]) * p["cb"] * p["sl"]).alias("x"),
        (
            F.lit(LAEA_FALSE_NORTHING)
            + (b / F.lit(c["d"])) * (F.lit(c["cos_b0"]) * p["sb"] - F.lit(c["sin_b0"]) * p["cb"] * p["cl"])
        ).alias("y"),
    )


def laea_polygon(way: Column) -> Column:
    """Project every ring of a polygon to EPSG:3035."""
    return F.transform(way, laea_ring)
