"""Parsing and geometry of coordinates given as text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A coordinate is an optional sign, digits, an optional fraction and an
# optional exponent, after leading and trailing white space is removed.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# White space at either end of a value.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"

_MAX_DOUBLE = 1.7976931348623157e308


def strip_space(col: Column) -> Column:
    """Remove white space (spaces, tabs, CR, LF) at both ends of a string."""
    return F.regexp_replace(col, EDGE_SPACE_PATTERN, "")


# The same shape with the number captured and white space around it allowed,
# so one regular-expression pass both validates and strips.
DECIMAL_CAPTURE = r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*$"


def _finite(value: Column) -> Column:
    return F.when(F.abs(value) <= F.lit(_MAX_DOUBLE), value)


def decimal_text_value(col: Column) -> Column:
    """Text to double, without the finiteness check (see ``parse_decimal``)."""
    return F.regexp_extract(col, DECIMAL_CAPTURE, 1).try_cast("double")


def parse_decimal(col: Column | str) -> Column:
    """Text to double; NULL for missing, malformed or non-finite values.

    ``' 45.500'`` and ``'45.5'`` give the same value; ``'NaN'``, ``'n/a'``,
    ``'45,1203'`` and ``'1e400'`` (overflow to infinity) give NULL. For whole
    columns prefer ``parse_decimal_columns``, which parses each value once.
    """
    return _finite(decimal_text_value(F.col(col) if isinstance(col, str) else col))


def parse_decimal_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace text columns by their parsed doubles, one regex pass per value.

    The finiteness check reads the parsed value twice, so it sits in its own
    projection, which the optimizer keeps separate rather than parsing twice.
    """
    parsed = df.withColumns({n: decimal_text_value(F.col(n)) for n in names})
    return parsed.withColumns({n: _finite(F.col(n)) for n in names})


def planar_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Euclidean distance in degrees, ignoring earth curvature."""
    dlat = lat1 - lat2
    dlon = lon1 - lon2
    return F.sqrt(dlat * dlat + dlon * dlon)


# Coordinates beyond this many cells from the origin get no cell; they are
# handled by the exhaustive fallback instead of overflowing a long.
_MAX_CELL_INDEX = 1e12


def grid_cell(col: Column, cell_size: float) -> Column:
    """Index of the grid cell of side ``cell_size`` holding a coordinate."""
    scaled = col / F.lit(cell_size)
    return F.when(F.abs(scaled) < F.lit(_MAX_CELL_INDEX), F.floor(scaled).cast("long"))
