"""Lateness of rows in table order, as a stream would see them.

Table order is files by path name, then row position in the file. The
largest earlier timestamp of every row is a prefix maximum, computed without
a global sort into one task: rows are cut into blocks of consecutive rows of
one file; the running maximum of whole blocks is a window over the small
block table, and within a block a window over at most ``BLOCK_ROWS`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.time import utc_date

BLOCK_ROWS = 1 << 20
LATE_AFTER_SECONDS = 6 * 3600


def read_in_table_order(spark: SparkSession, path: str, columns: tuple[str, ...] = ("request_ts",)) -> DataFrame:
    """Columns of a Parquet table with its order: ``_file`` (path) and ``_row`` (position)."""
    df = spark.read.parquet(path)
    return df.select(
        *columns, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )


def previous_max(ordered: DataFrame, column: str, out: str = "previous_max") -> DataFrame:
    """Add ``out``: the largest ``column`` over all rows before each row in table order."""
    with_block = ordered.withColumn("_block", (F.col("_row") / BLOCK_ROWS).cast("long"))
    blocks = with_block.groupBy("_file", "_block").agg(F.max(column).alias("_block_max"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select("_file", "_block", F.max("_block_max").over(before).alias("_before_block"))
    inside = Window.partitionBy("_file", "_block").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    within = with_block.withColumn("_within", F.max(column).over(inside))
    joined = within.join(prefix, on=["_file", "_block"], how="left")
    return joined.withColumn(out, F.greatest("_before_block", "_within")).drop("_block", "_within", "_before_block")


def late_arrival_report(ordered: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC day of request_ts: rows, rows more than the limit behind, worst lateness."""
    with_prev = previous_max(ordered, "request_ts")
    behind = (F.unix_micros("previous_max") - F.unix_micros("request_ts")) / F.lit(1e6)
    lateness = F.coalesce(F.greatest(behind, F.lit(0.0)), F.lit(0.0))
    rows = with_prev.select(utc_date(F.col("request_ts")).alias("day"), lateness.alias("lateness"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("lateness") > late_after_seconds, F.lit(1))).alias("late_count"),
        F.max("lateness").alias("max_lateness_seconds"),
    )
