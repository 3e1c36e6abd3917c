"""Population figures: which tag texts count, and density from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A usable figure is one or more ASCII digits and nothing else. \A and \z
# anchor at the true ends of the text, so a trailing newline does not pass
# (Java's $ would accept one).
VALID_POPULATION_PATTERN = r"\A[0-9]+\z"

# Place kinds whose nodes may lend their figure to an area of the same name.
SETTLEMENT_KINDS = ("municipality", "borough", "suburb", "city", "town", "village")


def is_valid_population(text: Column) -> Column:
    """True for digit-only texts that fit a signed 64-bit integer."""
    return F.coalesce(text.rlike(VALID_POPULATION_PATTERN) & text.try_cast("long").isNotNull(), F.lit(False))


def parse_population(text: Column) -> Column:
    """The figure as a long, or null for anything that is not a usable figure."""
    return F.when(text.rlike(VALID_POPULATION_PATTERN), text.try_cast("long"))


def density_per_km2(population: Column, area_km2: Column) -> Column:
    """Population over area, rounded to the nearest integer with halves to even.

    Null when the area is zero or unknown, or when the result exceeds 64 bits.
    """
    return F.when(area_km2 > 0, F.bround(population / area_km2, 0).try_cast("long"))
