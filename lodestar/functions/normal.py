"""Standard normal distribution function and the popularity scores built on it.

Spark has no ``erf``. Phi is evaluated with the Taylor series of Marsaglia,
"Evaluating the Normal Distribution", J. Stat. Softw. 11(4), 2004:

    Phi(z) = 1/2 + phi(z) * z * (1 + z^2/3 * (1 + z^2/5 * (1 + ...)))

folded from the innermost term outwards inside one ``aggregate`` expression.
Beyond |z| = 8 the value is within 1e-15 of 0 or 1 and is returned as such.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIES_TERMS = 120
TAIL_CUTOFF = 8.0
_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def normal_cdf(z: Column) -> Column:
    """Phi(z) for a double column; NULL stays NULL."""
    z2 = z * z
    series = F.aggregate(
        F.sequence(F.lit(SERIES_TERMS), F.lit(1), F.lit(-1)),
        F.lit(1.0),
        lambda acc, k: F.lit(1.0) + acc * z2 / (k * 2 + 1),
    )
    body = F.lit(0.5) + F.exp(-z2 / 2) * F.lit(_INV_SQRT_2PI) * z * series
    return (
        F.when(z.isNull(), F.lit(None).cast("double"))
        .when(z < -TAIL_CUTOFF, F.lit(0.0))
        .when(z > TAIL_CUTOFF, F.lit(1.0))
        .otherwise(body)
    )


def popularity_score(z: Column) -> Column:
    """Split popularity score of a density z-score.

    ``-10 * Phi(z)`` below the mean, ``10 * (Phi(z) - 0.5)`` otherwise, rounded
    to two places. Values lie in (-5, 5) and are not monotone in z.
    """
    phi = normal_cdf(z)
    raw = F.when(z < 0, F.lit(-10.0) * phi).otherwise(F.lit(10.0) * (phi - F.lit(0.5)))
    return F.round(raw, 2)


def monotone_popularity(z: Column) -> Column:
    """Documented score ``20 * (Phi(z) - 0.5)``: in [-10, 10], rising with z."""
    return F.round(F.lit(20.0) * (normal_cdf(z) - F.lit(0.5)), 2)
