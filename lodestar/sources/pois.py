"""The reference list of points of interest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions.coordinates import parse_decimal_columns, strip_space
from lodestar.sources.tables import read_table

RAW_POI_SCHEMA = T.StructType(
    [
        T.StructField("poi_id", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
    ]
)


def read_raw_pois(spark: SparkSession, path: str) -> DataFrame:
    """Raw POI rows; header names are matched after trimming white space."""
    return read_table(spark, path, RAW_POI_SCHEMA, strip_names=True)


def parse_pois(raw: DataFrame) -> DataFrame:
    """Trimmed ids and numeric coordinates, one row per input row."""
    renamed = raw.toDF(*[c.strip() for c in raw.columns])
    trimmed = renamed.select(strip_space(F.col("poi_id")).alias("poi_id"), "latitude", "longitude")
    return parse_decimal_columns(trimmed, ("latitude", "longitude"))
