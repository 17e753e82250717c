"""Located requests: raw schema, typed parsing and the quarantine of bad rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions.coordinates import parse_decimal_columns
from lodestar.sources.tables import read_table

RAW_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("request_ts", T.TimestampType()),
        T.StructField("country", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
    ]
)

PLACE_COLUMNS = ("country", "province", "city")
REQUEST_COLUMNS = ("request_id", "request_ts", *PLACE_COLUMNS, "latitude", "longitude")
LABELLED_SCHEMA = (
    "request_id long, request_ts timestamp, country string, province string, city string, "
    "latitude double, longitude double, poi_id string, distance double"
)


def read_raw_requests(spark: SparkSession, path: str) -> DataFrame:
    """Raw request rows, coordinates still text."""
    return read_table(spark, path, RAW_REQUEST_SCHEMA)


def parse_requests(raw: DataFrame) -> DataFrame:
    """One typed row per raw row: coordinates parsed once, the rest unchanged."""
    return parse_decimal_columns(raw.select(*REQUEST_COLUMNS), ("latitude", "longitude"))


def quarantine_requests(raw: DataFrame) -> DataFrame:
    """Raw rows whose coordinates cannot be used, with the reason.

    ``missing`` when a stored coordinate is NULL, else ``unparsable``.
    """
    both = raw.select(
        "request_id",
        "request_ts",
        F.col("latitude").alias("raw_latitude"),
        F.col("longitude").alias("raw_longitude"),
        F.col("latitude"),
        F.col("longitude"),
    )
    parsed = parse_decimal_columns(both, ("latitude", "longitude"))
    reason = F.when(F.col("raw_latitude").isNull() | F.col("raw_longitude").isNull(), F.lit("missing")).otherwise(
        F.lit("unparsable")
    )
    return parsed.where(F.col("latitude").isNull() | F.col("longitude").isNull()).select(
        "request_id", "request_ts", "raw_latitude", "raw_longitude", reason.alias("reason")
    )
