"""Per-POI distance statistics, outlier removal and density scores.

Statistics are plain grouped aggregates: partial aggregation runs before the
shuffle, so a POI that attracts a third of all requests still sends one
partial row per map task. Thresholds and density moments are tables with at
most one row per POI (per group), joined back by broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.normal import monotone_popularity, normal_cdf, popularity_score
from lodestar.session import broadcast_if_small

OUTLIER_SIGMAS = 3.0
STAT_COLUMNS = ("request_count", "radius", "mean_distance", "stddev_distance", "density")


def _density(count: F.Column, radius: F.Column) -> F.Column:
    """Requests per square degree of the circle of the given radius; NULL for radius 0."""
    area = F.lit(math.pi) * radius * radius
    return F.when(area > 0, count / area)


def poi_stats(labelled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count, radius, mean, sample deviation and density of distance per POI.

    Unlabelled rows form the NULL ``poi_id`` group, with count 0 and NULL
    statistics. ``by`` adds grouping columns (e.g. a day) before ``poi_id``.
    """
    keys = [*by, "poi_id"]
    agg = labelled.groupBy(*keys).agg(
        F.count("poi_id").alias("request_count"),
        F.max("distance").alias("radius"),
        F.avg("distance").alias("mean_distance"),
        F.stddev_samp("distance").alias("stddev_distance"),
    )
    return agg.select(*keys, *STAT_COLUMNS[:-1], _density(F.col("request_count"), F.col("radius")).alias("density"))


def outlier_thresholds(stats: DataFrame, by: Sequence[str] = (), sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Upper distance limit per POI: mean plus ``sigmas`` sample deviations."""
    threshold = F.col("mean_distance") + F.lit(sigmas) * F.col("stddev_distance")
    return stats.where(F.col("poi_id").isNotNull()).select(*by, "poi_id", threshold.alias("threshold"))


def _with_thresholds(labelled: DataFrame, thresholds: DataFrame, by: Sequence[str], row_bound: int | None) -> DataFrame:
    keys = [*by, "poi_id"]
    return labelled.where(F.col("poi_id").isNotNull()).join(
        broadcast_if_small(thresholds, row_bound), on=keys, how="inner"
    ).where(F.col("threshold").isNotNull())


def inlier_requests(labelled: DataFrame, thresholds: DataFrame, by: Sequence[str] = (),
                    row_bound: int | None = None) -> DataFrame:
    """Labelled rows whose distance is at most their POI's threshold."""
    joined = _with_thresholds(labelled, thresholds, by, row_bound)
    return joined.where(F.col("distance") <= F.col("threshold")).select(*labelled.columns)


def outlier_requests(labelled: DataFrame, thresholds: DataFrame, by: Sequence[str] = (),
                     row_bound: int | None = None) -> DataFrame:
    """Labelled rows beyond their POI's threshold, with the threshold."""
    joined = _with_thresholds(labelled, thresholds, by, row_bound)
    return joined.where(F.col("distance") > F.col("threshold")).select(
        "request_id", "request_ts", *by, "poi_id", "distance", "threshold"
    )


def trimmed_poi_stats(labelled: DataFrame, by: Sequence[str] = (), row_bound: int | None = None) -> DataFrame:
    """POI statistics after one upper-side removal of outliers.

    Both passes read one shuffle of narrow rows, so requests are labelled once. They
    are dealt by ``request_id``, which spreads a busy POI over all tasks. Rows without
    a distance have no part in either pass; both plans must drop them before the shuffle.
    """
    measured = labelled.where(F.col("poi_id").isNotNull() & F.col("distance").isNotNull())
    dealt = measured.select("request_id", *by, "poi_id", "distance").repartition("request_id")
    thresholds = outlier_thresholds(poi_stats(dealt, by), by)
    return poi_stats(inlier_requests(dealt, thresholds, by, row_bound), by)


def density_zscore(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each POI's density as a z-score against all POIs' densities (per ``by`` group).

    Moments are unweighted over rows with a density; the deviation is the
    sample one. Global moments are one row and broadcast; per-group moments
    are joined on the group keys.
    """
    moments = stats.groupBy(*by).agg(
        F.avg("density").alias("mean_density"), F.stddev_samp("density").alias("stddev_density")
    )
    if by:
        # One row per group (e.g. per day): small, but uncounted, so AQE decides.
        joined = stats.join(moments, on=list(by), how="left")
    else:
        # One row of global moments, broadcast to every POI row.
        joined = stats.crossJoin(F.broadcast(moments))
    sd = F.col("stddev_density")
    zscore = F.when(sd != 0, (F.col("density") - F.col("mean_density")) / sd)
    return joined.select(*by, "poi_id", "density", "mean_density", "stddev_density", zscore.alias("zscore"))


def with_normal_cdf(zscores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return zscores.select(*by, "poi_id", "zscore", normal_cdf(F.col("zscore")).alias("phi"))


def popularity(zscores: DataFrame, by: Sequence[str] = (), scale: str = "split") -> DataFrame:
    """Rounded popularity per POI.

    ``scale='split'``: ``-10*Phi(z)`` below the mean, else ``10*(Phi(z)-0.5)``
    (in (-5, 5), not monotone). ``scale='monotone'``: ``20*(Phi(z)-0.5)``.
    """
    if scale == "split":
        score = popularity_score(F.col("zscore"))
    elif scale == "monotone":
        score = monotone_popularity(F.col("zscore"))
    else:
        raise ValueError(f"scale must be 'split' or 'monotone', not {scale!r}")
    return zscores.select(*by, "poi_id", score.alias("popularity"))
