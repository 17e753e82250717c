"""Column expressions built only from Spark's own functions (JVM side)."""

from lodestar.functions.coordinates import grid_cell, parse_decimal, planar_distance
from lodestar.functions.normal import monotone_popularity, normal_cdf, popularity_score
from lodestar.functions.text import normalize_place
from lodestar.functions.time import utc_date, utc_hour

__all__ = [
    "grid_cell",
    "parse_decimal",
    "planar_distance",
    "normal_cdf",
    "popularity_score",
    "monotone_popularity",
    "normalize_place",
    "utc_date",
    "utc_hour",
]
