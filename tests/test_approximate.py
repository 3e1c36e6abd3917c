"""Approximate summaries against exact brute-force answers from the same tables."""

import math

from helpers import sf_dir

from geodensity import jobs
from geodensity.plans.density import population_density
from geodensity.sources.tables import Extract


def test_density_quantiles_within_rank_tolerance(spark):
    root = sf_dir("sf0.01")
    got = {r.q: (r.value, r.n_values) for r in jobs.approx_density_quantiles(spark, root).collect()}
    ex = Extract(spark, root)
    values = sorted(
        r.population_per_km2
        for r in population_density(ex.boundary_polygons, ex.place_points).collect()
        if r.population_per_km2 is not None
    )
    n = len(values)
    for q, (value, n_values) in got.items():
        assert n_values == n
        lo, hi = max(1, math.floor(q * n - 0.01 * n)), min(n, math.ceil(q * n + 0.01 * n))
        assert value in values[lo - 1 : hi]


def test_distinct_names_within_five_percent(spark):
    root = sf_dir("sf0.01")
    got = {r.place: (r.approx_names, r.n_rows) for r in jobs.approx_distinct_place_names(spark, root).collect()}
    exact: dict = {}
    rows: dict = {}
    for r in Extract(spark, root).place_points.select("place", "name").collect():
        if r.place is None:
            continue
        rows[r.place] = rows.get(r.place, 0) + 1
        if r.name is not None:
            exact.setdefault(r.place, set()).add(r.name)
    assert set(got) == set(rows)
    for place, (approx, n_rows) in got.items():
        assert n_rows == rows[place]
        true = len(exact.get(place, ()))
        assert abs(approx - true) <= 0.05 * true
