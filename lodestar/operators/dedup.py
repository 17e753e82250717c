"""Removing repeated requests and repeated points of interest.

All three are one ``groupBy`` on the duplicate key with a ``min`` aggregate,
so Spark combines map-side before the shuffle and a key repeated a million
times costs one row per map task. NULL keys match each other, as grouping does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.sources.requests import PLACE_COLUMNS, REQUEST_COLUMNS

CONTENT_KEY = ("request_ts", *PLACE_COLUMNS, "latitude", "longitude")
PLACE_TIME_KEY = ("request_ts", "latitude", "longitude")


def clean_requests(parsed: DataFrame) -> DataFrame:
    """One row per distinct request content (all columns but the id), smallest id kept."""
    kept = parsed.groupBy(*CONTENT_KEY).agg(F.min("request_id").alias("request_id"))
    return kept.select(*REQUEST_COLUMNS)


def dedup_geo_time(parsed: DataFrame) -> DataFrame:
    """One row per (time, place), whatever the place text says.

    The kept row has the smallest id; among rows sharing that id, the smallest
    (country, province, city), NULLs first.
    """
    best = F.min(F.struct("request_id", *PLACE_COLUMNS)).alias("kept")
    kept = parsed.groupBy(*PLACE_TIME_KEY).agg(best)
    return kept.select(
        F.col("kept.request_id").alias("request_id"),
        "request_ts",
        *[F.col(f"kept.{c}").alias(c) for c in PLACE_COLUMNS],
        "latitude",
        "longitude",
    )


def dedup_pois(pois: DataFrame) -> DataFrame:
    """One POI per parsed place, the smallest id in text order."""
    kept = pois.groupBy("latitude", "longitude").agg(F.min("poi_id").alias("poi_id"))
    return kept.select("poi_id", "latitude", "longitude")
