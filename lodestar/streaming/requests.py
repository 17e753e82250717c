"""Streaming queries over the request table read as a stream of files.

Sinks are ``foreachBatch`` writers keyed by the micro-batch id: a batch
replayed after a restart overwrites its own folder, so with the checkpoint
every row is written exactly once. Event-time state is bounded by a 6-hour
watermark where lateness may drop rows; the POI list is a static, broadcast
side of stream-static joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestar.operators import dedup, nearest
from lodestar.plans import incremental, storage
from lodestar.sources.requests import LABELLED_SCHEMA, RAW_REQUEST_SCHEMA, parse_requests, quarantine_requests

LATENESS = "6 hours"
WINDOW = "1 hour"
WINDOW_COUNTS_SCHEMA = "poi_id string, window_start timestamp, request_count long"


def request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw requests as a stream, with the declared raw schema.

    ``path`` is a folder of Parquet files (new files are new rows) or a single
    Parquet file, which is streamed as the only file of its folder's listing.
    """
    reader = spark.readStream.schema(RAW_REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if storage.is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


# ---- ingest ----------------------------------------------------------------------

def start_ingest(raw_stream: DataFrame, out_dir: str, **run) -> StreamingQuery:
    """Append typed rows to ``out_dir/typed`` and bad rows to ``out_dir/quarantine``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parse_requests(batch).write.mode("overwrite").parquet(_batch_folder(f"{out_dir}/typed", batch_id))
        quarantine_requests(batch).write.mode("overwrite").parquet(_batch_folder(f"{out_dir}/quarantine", batch_id))

    return _run(raw_stream.writeStream.foreachBatch(write), f"{out_dir}/_checkpoint", **run)


def typed_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/typed").drop("batch")


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine").drop("batch")


# ---- de-duplication by place and time ----------------------------------------------

def start_dedup(raw_stream: DataFrame, out_dir: str, **run) -> StreamingQuery:
    """Drop repeated (request_ts, latitude, longitude) keys; state ends at the watermark."""
    parsed = parse_requests(raw_stream).withWatermark("request_ts", LATENESS)
    unique = parsed.dropDuplicates(list(dedup.PLACE_TIME_KEY))
    writer = unique.writeStream.format("parquet").option("path", f"{out_dir}/rows").outputMode("append")
    return _run(writer, f"{out_dir}/_checkpoint", **run)


def dedup_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/rows")


# ---- hourly counts per nearest POI ---------------------------------------------------

def start_window_counts(raw_stream: DataFrame, index: nearest.PoiIndex, out_dir: str, **run) -> StreamingQuery:
    """Hourly counts per nearest POI (smallest id on ties) by event time.

    A window is appended once, when the watermark has passed it and its count is
    final. Rows arriving behind the watermark are dropped.
    """
    parsed = parse_requests(raw_stream).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    labelled = nearest.label_nearest(parsed, index, ties="first").where(F.col("poi_id").isNotNull())
    counts = (
        labelled.withWatermark("request_ts", LATENESS)
        .groupBy(F.window("request_ts", WINDOW).alias("window"), "poi_id")
        .agg(F.count(F.lit(1)).alias("request_count"))
        .select("poi_id", F.col("window.start").alias("window_start"), "request_count")
    )

    writer = counts.writeStream.format("parquet").option("path", f"{out_dir}/final").outputMode("append")
    return _run(writer, f"{out_dir}/_checkpoint", **run)


def window_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final windows, and those still open with their counts so far.

    Open windows are read from the state of the query's last finished batch.
    """
    final = spark.read.schema(WINDOW_COUNTS_SCHEMA).parquet(f"{out_dir}/final")
    state = spark.read.format("statestore").load(f"{out_dir}/_checkpoint")
    still_open = state.select("key.poi_id", F.col("key.window.start").alias("window_start"), F.col("value.count").alias("request_count"))
    return final.unionByName(still_open)


# ---- labelled table kept current ------------------------------------------------------

def start_labelling(raw_stream: DataFrame, index: nearest.PoiIndex, out_dir: str, **run) -> StreamingQuery:
    """Upsert each batch into a cleaned table and keep its labelled table in step."""
    spark = raw_stream.sparkSession
    cleaned_dir, labelled_dir = f"{out_dir}/cleaned", f"{out_dir}/labelled"

    def write(batch: DataFrame, batch_id: int) -> None:
        incremental.merge_request_batch(
            spark,
            cleaned_dir,
            batch,
            f"{batch_id:012d}",
            derived=(labelled_dir, lambda rows: nearest.label_nearest(rows, index)),
        )

    return _run(raw_stream.writeStream.foreachBatch(write), f"{out_dir}/_checkpoint", **run)


def labelled_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(LABELLED_SCHEMA).parquet(f"{out_dir}/labelled").drop("day")


# ---- POI statistics kept current ------------------------------------------------------

def start_poi_stats(raw_stream: DataFrame, index: nearest.PoiIndex, out_dir: str, **run) -> StreamingQuery:
    """Per-POI statistics of the cleaned, labelled stream, without windows.

    Each batch is merged into a cleaned table, and the distance moments of the
    days it touched are worked out anew, so nothing is held in stream state and
    no row is dropped for lateness.
    """
    spark = raw_stream.sparkSession

    def moments(rows: DataFrame) -> DataFrame:
        return incremental.poi_moments(nearest.label_nearest(rows, index), by=("day",))

    def write(batch: DataFrame, batch_id: int) -> None:
        derived = (f"{out_dir}/moments", moments)
        incremental.merge_request_batch(spark, f"{out_dir}/cleaned", batch, f"{batch_id:012d}", derived=derived)

    return _run(raw_stream.writeStream.foreachBatch(write), f"{out_dir}/_checkpoint", **run)


def poi_stats_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Statistics over all batches written so far."""
    return incremental.stats_from_moments(spark.read.schema(incremental.STATE_COLUMNS).parquet(f"{out_dir}/moments"))


__all__ = [
    "request_stream",
    "start_ingest",
    "start_dedup",
    "start_window_counts",
    "start_labelling",
    "start_poi_stats",
    "typed_table",
    "quarantine_table",
    "dedup_table",
    "window_counts_table",
    "labelled_table",
    "poi_stats_table",
]
