"""Streaming queries run to the end of the request table, then read back.

Each function starts its query with an available-now trigger on a fresh
folder under the shared folder, waits for it, and returns the sink's table.
Starting the same query again on that folder resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.plans import geo
from lodestar.session import scratch_path
from lodestar.sources.tables import table_path
from lodestar.streaming import requests as streams


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _stream(spark: SparkSession, root: str) -> DataFrame:
    return streams.request_stream(spark, table_path(root, geo.REQUESTS))


def stream_ingest_requests(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "stream_ingest_requests")
    _finish(streams.start_ingest(_stream(spark, root), out))
    return streams.typed_table(spark, out)


def stream_dedup_requests(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "stream_dedup_requests")
    _finish(streams.start_dedup(_stream(spark, root), out))
    return streams.dedup_table(spark, out)


def stream_poi_window_counts(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "stream_poi_window_counts")
    _finish(streams.start_window_counts(_stream(spark, root), geo.poi_index(spark, root), out))
    return streams.window_counts_table(spark, out)


def stream_label_requests(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "stream_label_requests")
    _finish(streams.start_labelling(_stream(spark, root), geo.poi_index(spark, root), out))
    return streams.labelled_table(spark, out)


def stream_poi_stats(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "stream_poi_stats")
    _finish(streams.start_poi_stats(_stream(spark, root), geo.poi_index(spark, root), out))
    return streams.poi_stats_table(spark, out)
