"""Geo queries over a folder holding ``geo_requests`` and ``poi_list``.

Each function reads the raw tables from ``root`` and composes operators; the
shared steps are factored into small builders so each query states only what
it adds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import activity, arrival, catchments, clusters, dedup, forecast, geo_reports, nearest, stats
from lodestar.session import scratch_path, shared_dir
from lodestar.sources.pois import parse_pois, read_raw_pois
from lodestar.sources.requests import parse_requests, quarantine_requests, read_raw_requests
from lodestar.sources.tables import table_path

REQUESTS = "geo_requests"
POIS = "poi_list"


# ---- shared builders -------------------------------------------------------

def raw_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_raw_requests(spark, table_path(root, REQUESTS))


def parsed_requests(spark: SparkSession, root: str) -> DataFrame:
    return parse_requests(raw_requests(spark, root))


def cleaned_requests(spark: SparkSession, root: str) -> DataFrame:
    return dedup.clean_requests(parsed_requests(spark, root))


def parsed_pois(spark: SparkSession, root: str) -> DataFrame:
    return parse_pois(read_raw_pois(spark, table_path(root, POIS)))


def unique_pois(spark: SparkSession, root: str) -> DataFrame:
    return dedup.dedup_pois(parsed_pois(spark, root))


def poi_index(spark: SparkSession, root: str) -> nearest.PoiIndex:
    return nearest.build_index(unique_pois(spark, root))


def labelled_requests(spark: SparkSession, root: str, ties: str = "all") -> tuple[DataFrame, int]:
    """Cleaned requests labelled with their nearest POI, and the POI count."""
    index = poi_index(spark, root)
    return nearest.label_nearest(cleaned_requests(spark, root), index, ties=ties), index.poi_count


def distinct_locations(spark: SparkSession, root: str) -> DataFrame:
    cleaned = cleaned_requests(spark, root)
    return cleaned.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "latitude", "longitude"
    ).distinct()


def _trimmed(spark: SparkSession, root: str, by: tuple[str, ...] = ()) -> DataFrame:
    labelled, poi_count = labelled_requests(spark, root)
    if by:
        labelled = geo_reports.with_day(labelled)
    return stats.trimmed_poi_stats(labelled, by, row_bound=None if by else poi_count)


def _zscores(spark: SparkSession, root: str) -> DataFrame:
    return stats.density_zscore(_trimmed(spark, root))


# ---- scans -------------------------------------------------------------------

def parse_requests_query(spark: SparkSession, root: str) -> DataFrame:
    return parsed_requests(spark, root)


def quarantine_requests_query(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_requests(raw_requests(spark, root))


def parse_pois_query(spark: SparkSession, root: str) -> DataFrame:
    return parsed_pois(spark, root)


# ---- cleaning ----------------------------------------------------------------

def clean_requests(spark: SparkSession, root: str) -> DataFrame:
    return cleaned_requests(spark, root)


def dedup_pois(spark: SparkSession, root: str) -> DataFrame:
    return unique_pois(spark, root)


def dedup_geo_time(spark: SparkSession, root: str) -> DataFrame:
    return dedup.dedup_geo_time(parsed_requests(spark, root))


# ---- labelling -----------------------------------------------------------------

def label_requests(spark: SparkSession, root: str) -> DataFrame:
    return labelled_requests(spark, root)[0]


def label_requests_first(spark: SparkSession, root: str) -> DataFrame:
    return labelled_requests(spark, root, ties="first")[0]


def min_distance_per_location(spark: SparkSession, root: str) -> DataFrame:
    index = poi_index(spark, root)
    near = nearest.nearest_ties(distinct_locations(spark, root), index)
    best = near.select("latitude", "longitude", F.get(F.col("nearest"), 0)["distance"].alias("distance"))
    return best.where(F.col("distance").isNotNull())


def nearest_poi(spark: SparkSession, root: str) -> DataFrame:
    index = poi_index(spark, root)
    near = nearest.nearest_ties(distinct_locations(spark, root), index)
    return near.select("latitude", "longitude", F.inline("nearest")).select(
        "latitude", "longitude", "poi_id", "distance"
    )


def k_nearest_pois(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    index = poi_index(spark, root)
    near = nearest.nearest_k(distinct_locations(spark, root), index, k)
    return near.select("latitude", "longitude", F.posexplode("nearest").alias("pos", "hit")).select(
        "latitude",
        "longitude",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("hit.poi_id").alias("poi_id"),
        F.col("hit.distance").alias("distance"),
    )


def request_poi_distances(spark: SparkSession, root: str) -> DataFrame:
    return geo_reports.request_poi_distances(cleaned_requests(spark, root), unique_pois(spark, root))


def poi_neighbor_distance(spark: SparkSession, root: str) -> DataFrame:
    return geo_reports.poi_neighbor_distance(unique_pois(spark, root))


def poi_radius_counts(spark: SparkSession, root: str, radius: float = 0.05) -> DataFrame:
    located = dedup.dedup_geo_time(parsed_requests(spark, root))
    return geo_reports.poi_radius_counts(located, unique_pois(spark, root), radius)


# ---- statistics ------------------------------------------------------------------

def poi_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.poi_stats(labelled_requests(spark, root)[0])


def outlier_thresholds(spark: SparkSession, root: str) -> DataFrame:
    return stats.outlier_thresholds(poi_stats(spark, root))


def inlier_requests(spark: SparkSession, root: str) -> DataFrame:
    labelled, poi_count = labelled_requests(spark, root)
    thresholds = stats.outlier_thresholds(stats.poi_stats(labelled))
    return stats.inlier_requests(labelled, thresholds, row_bound=poi_count)


def outlier_requests(spark: SparkSession, root: str) -> DataFrame:
    labelled, poi_count = labelled_requests(spark, root)
    thresholds = stats.outlier_thresholds(stats.poi_stats(labelled))
    return stats.outlier_requests(labelled, thresholds, row_bound=poi_count)


def poi_stats_trimmed(spark: SparkSession, root: str) -> DataFrame:
    return _trimmed(spark, root)


def density_zscore(spark: SparkSession, root: str) -> DataFrame:
    return _zscores(spark, root)


def normal_cdf(spark: SparkSession, root: str) -> DataFrame:
    return stats.with_normal_cdf(_zscores(spark, root))


def poi_popularity(spark: SparkSession, root: str) -> DataFrame:
    return stats.popularity(_zscores(spark, root)).orderBy("poi_id")


def poi_popularity_monotone(spark: SparkSession, root: str) -> DataFrame:
    return stats.popularity(_zscores(spark, root), scale="monotone").orderBy("poi_id")


def top_popular_pois(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return geo_reports.top_by_score(stats.popularity(_zscores(spark, root)), k)


# ---- daily and descriptive reports ---------------------------------------------------

def poi_stats_by_day(spark: SparkSession, root: str) -> DataFrame:
    labelled = geo_reports.with_day(labelled_requests(spark, root)[0]).where(F.col("poi_id").isNotNull())
    return stats.poi_stats(labelled, by=("day",)).select(
        "poi_id", "day", "request_count", "radius", "mean_distance", "stddev_distance", "density"
    )


def poi_popularity_by_day(spark: SparkSession, root: str) -> DataFrame:
    trimmed = _trimmed(spark, root, by=("day",))
    return stats.popularity(stats.density_zscore(trimmed, by=("day",)), by=("day",))


def poi_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    return geo_reports.poi_hourly_counts(labelled_requests(spark, root)[0])


def poi_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return geo_reports.poi_daily_trend(labelled_requests(spark, root)[0])


def poi_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each POI's requests a day for the coming week, and for the last known one as a check."""
    shared_dir(spark)
    return forecast.forecast_requests(poi_daily_trend(spark, root).select("poi_id", "day", "request_count").checkpoint())


def poi_distance_histogram(spark: SparkSession, root: str, bin_width: float = 0.01) -> DataFrame:
    return geo_reports.poi_distance_histogram(labelled_requests(spark, root)[0], bin_width)


def poi_distance_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return geo_reports.poi_distance_quantiles(labelled_requests(spark, root)[0])


def distinct_locations_per_poi_approx(spark: SparkSession, root: str) -> DataFrame:
    return geo_reports.distinct_locations_per_poi(labelled_requests(spark, root)[0])


def poi_share_by_city(spark: SparkSession, root: str) -> DataFrame:
    return geo_reports.poi_share_by_city(labelled_requests(spark, root)[0])


def requests_by_place(spark: SparkSession, root: str) -> DataFrame:
    return geo_reports.requests_by_place(dedup.dedup_geo_time(parsed_requests(spark, root)))


def request_grid_counts(spark: SparkSession, root: str) -> DataFrame:
    return geo_reports.request_grid_counts(dedup.dedup_geo_time(parsed_requests(spark, root)))


def request_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    return geo_reports.request_duplicate_groups(parsed_requests(spark, root))


def conflicting_request_ids(spark: SparkSession, root: str) -> DataFrame:
    return geo_reports.conflicting_request_ids(raw_requests(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    ordered = arrival.read_in_table_order(spark, table_path(root, REQUESTS))
    return arrival.late_arrival_report(ordered)


def request_clusters(spark: SparkSession, root: str, k: int = 24) -> DataFrame:
    located = dedup.dedup_geo_time(parsed_requests(spark, root))
    return clusters.request_clusters(located, poi_index(spark, root), k=k)


# ---- activity and catchments ----------------------------------------------------------

def request_sessions(spark: SparkSession, root: str) -> DataFrame:
    return activity.request_sessions(dedup_geo_time(spark, root))


def overused_locations(spark: SparkSession, root: str) -> DataFrame:
    return activity.overused_locations(dedup_geo_time(spark, root))


def private_heat_map(spark: SparkSession, root: str) -> DataFrame:
    return activity.private_heat_map(dedup_geo_time(spark, root))


def poi_closure_impact(spark: SparkSession, root: str) -> DataFrame:
    return catchments.closure_impact(cleaned_requests(spark, root), unique_pois(spark, root))


def poi_catchment_overlap(spark: SparkSession, root: str) -> DataFrame:
    found, poi_count = labelled_requests(spark, root)
    # Labelling costs more than writing what is needed of it, which is read twice.
    path = scratch_path(spark, "labelled_locations")
    found.where("poi_id is not null").select("poi_id", "latitude", "longitude", "distance").write.parquet(path)
    labelled = spark.read.parquet(path)
    inliers = stats.inlier_requests(labelled, stats.outlier_thresholds(stats.poi_stats(labelled)), row_bound=poi_count)
    return catchments.catchment_overlap(inliers, unique_pois(spark, root))
