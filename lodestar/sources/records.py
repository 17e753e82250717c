"""JSON-like records and CSV files with headers, read into tables.

``read_json_records`` infers a schema from every record (no sampling), for
results exchanged as JSON lines; the records are written and read by
executors only. ``read_csv_table`` reads a
headered CSV with names trimmed and all values as text, or with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_json_records(df: DataFrame, path: str) -> None:
    """One JSON object per row, as text lines."""
    df.select(F.to_json(F.struct(*df.columns)).alias("value")).write.mode("overwrite").text(path)


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Records at ``path`` with a schema inferred from all of them."""
    return spark.read.option("samplingRatio", 1.0).option("primitivesAsString", False).json(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A CSV with a header row; column names stripped of surrounding white space.

    Without ``schema`` every column is text (no inference); with it, columns
    are matched by stripped name and cast with ``try_cast``.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    stripped = raw.toDF(*[c.strip() for c in raw.columns])
    if schema is None:
        return stripped
    missing = [f.name for f in schema.fields if f.name not in stripped.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks column(s): {', '.join(missing)}")
    return stripped.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
