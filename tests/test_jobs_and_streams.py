"""Jobs, restarts, incremental upkeep and streaming, on the smallest table set."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from lodestar.operators import nearest
from lodestar.plans import geo, jobs
from lodestar.sources.requests import parse_requests
from lodestar.sources.tables import table_path
from lodestar.streaming import requests as streams


@pytest.fixture(scope="module")
def root():
    from tests.conftest import data_root

    return os.path.join(data_root(), "sf0.001")


def _rows(df):
    """Rows as a multiset; doubles rounded, since summation order may differ."""
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def _orderings(df):
    return Counter((r.question_id, tuple(r.path), tuple(r.steps)) for r in df.collect())


def test_popularity_job_writes_every_stage(spark, root, tmp_dir):
    result = jobs.run_popularity_job(spark, table_path(root, "geo_requests"), table_path(root, "poi_list"), tmp_dir)
    assert [tuple(r) for r in result.collect()] == [tuple(r) for r in geo.poi_popularity(spark, root).collect()]
    assert _rows(jobs.popularity_stage(spark, tmp_dir, "labelled")) == _rows(geo.label_requests(spark, root))
    assert _rows(jobs.popularity_stage(spark, tmp_dir, "quarantine")) == _rows(geo.quarantine_requests_query(spark, root))


def test_popularity_job_missing_input_fails(spark, tmp_dir):
    with pytest.raises(Exception):
        jobs.run_popularity_job(spark, f"{tmp_dir}/nothing.parquet", f"{tmp_dir}/none.parquet", f"{tmp_dir}/out")


class _Stop(RuntimeError):
    pass


def test_stream_ingest_restart_writes_each_row_once(spark, root, tmp_dir):
    for _ in range(2):
        query = streams.start_ingest(streams.request_stream(spark, table_path(root, "geo_requests")), tmp_dir)
        query.awaitTermination()
    assert _rows(streams.typed_table(spark, tmp_dir)) == _rows(geo.parse_requests_query(spark, root))
    assert _rows(streams.quarantine_table(spark, tmp_dir)) == _rows(geo.quarantine_requests_query(spark, root))


def _late_flags(spark, root):
    raw = spark.read.parquet(table_path(root, "geo_requests")).select("request_ts").toPandas()
    micros = raw["request_ts"].astype("int64").to_numpy() // (1000 if raw["request_ts"].dt.unit == "ns" else 1)
    prev = np.maximum.accumulate(np.concatenate([[np.iinfo(np.int64).min], micros[:-1]]))
    return prev - micros > 6 * 3600 * 1_000_000


def test_stream_dedup_keeps_every_on_time_key_once(spark, root, tmp_dir):
    query = streams.start_dedup(streams.request_stream(spark, table_path(root, "geo_requests")), tmp_dir)
    query.awaitTermination()
    out = streams.dedup_table(spark, tmp_dir).collect()
    keys = Counter((r.request_ts, r.latitude, r.longitude) for r in out)
    assert max(keys.values()) == 1
    parsed = geo.parse_requests_query(spark, root).collect()
    late = _late_flags(spark, root)
    rows_by_key = {}
    for r, is_late in zip(parsed, late):
        rows_by_key.setdefault((r.request_ts, r.latitude, r.longitude), []).append((tuple(r), is_late))
    for key, rows in rows_by_key.items():
        if any(not is_late for _, is_late in rows):
            assert key in keys
    for r in out:
        assert tuple(r) in {row for row, _ in rows_by_key[(r.request_ts, r.latitude, r.longitude)]}


def _check_window_counts(table, labelled, late):
    """Every on-time row is counted, and no row more than once."""
    rows = table.collect()
    got = {(r.poi_id, r.window_start): r.request_count for r in rows}
    assert len(got) == len(rows)
    on_time, everything = Counter(), Counter()
    for r, is_late in zip(labelled, late, strict=True):
        if r.poi_id is not None:
            key = (r.poi_id, r.request_ts.replace(minute=0, second=0, microsecond=0))
            everything[key] += 1
            on_time[key] += not is_late
    assert got.keys() <= everything.keys()
    for key, n in on_time.items():
        assert n <= got.get(key, 0) <= everything[key]


def test_stream_window_counts_bounds(spark, root, tmp_dir):
    index = geo.poi_index(spark, root)
    query = streams.start_window_counts(streams.request_stream(spark, table_path(root, "geo_requests")), index, tmp_dir)
    query.awaitTermination()
    labelled = nearest.label_nearest(geo.parse_requests_query(spark, root), index, ties="first").collect()
    _check_window_counts(streams.window_counts_table(spark, tmp_dir), labelled, _late_flags(spark, root))


def test_stream_labels_and_stats_equal_batch(spark, root, tmp_dir):
    index = geo.poi_index(spark, root)
    source = table_path(root, "geo_requests")
    streams.start_labelling(streams.request_stream(spark, source), index, f"{tmp_dir}/label").awaitTermination()
    assert _rows(streams.labelled_table(spark, f"{tmp_dir}/label")) == _rows(geo.label_requests(spark, root))
    streams.start_poi_stats(streams.request_stream(spark, source), index, f"{tmp_dir}/stats").awaitTermination()
    got = {r.poi_id: (r.request_count, r.radius) for r in streams.poi_stats_table(spark, f"{tmp_dir}/stats").collect()}
    want = {r.poi_id: (r.request_count, r.radius) for r in geo.poi_stats(spark, root).collect()}
    assert got == want


def test_stateful_streams_restart_without_double_counting(spark, root, tmp_dir):
    index = geo.poi_index(spark, root)
    source = table_path(root, "geo_requests")
    counts, summary = f"{tmp_dir}/counts", f"{tmp_dir}/stats"
    streams.start_window_counts(streams.request_stream(spark, source), index, counts).awaitTermination()
    streams.start_poi_stats(streams.request_stream(spark, source), index, summary).awaitTermination()
    first_counts = _rows(streams.window_counts_table(spark, counts))
    first_stats = _rows(streams.poi_stats_table(spark, summary))
    streams.start_window_counts(streams.request_stream(spark, source), index, counts).awaitTermination()
    streams.start_poi_stats(streams.request_stream(spark, source), index, summary).awaitTermination()
    assert _rows(streams.window_counts_table(spark, counts)) == first_counts
    assert _rows(streams.poi_stats_table(spark, summary)) == first_stats


def test_streams_over_several_files_and_a_restart(spark, root, tmp_dir):
    """Four files read one at a time, with a stop in the middle; the last repeats rows of the first."""
    rows = pq.read_table(table_path(root, "geo_requests"))
    step = rows.num_rows // 3 + 1
    slices = [rows.slice(i * step, step) for i in range(3)] + [rows.slice(0, 200)]
    source = f"{tmp_dir}/requests"
    os.mkdir(source)
    index = geo.poi_index(spark, root)
    starts = {"counts": streams.start_window_counts, "labels": streams.start_labelling, "stats": streams.start_poi_stats}
    for n, part in enumerate(slices):
        pq.write_table(part, f"{source}/part-{n}.parquet")
        os.utime(f"{source}/part-{n}.parquet", (1_000_000_000 + n, 1_000_000_000 + n))  # files are taken by age
        if n in (1, 3):
            for name, start in starts.items():
                start(streams.request_stream(spark, source, max_files_per_trigger=1), index, f"{tmp_dir}/{name}").awaitTermination()
    assert _rows(streams.labelled_table(spark, f"{tmp_dir}/labels")) == _rows(geo.label_requests(spark, root))

    got = {r.poi_id: tuple(r)[1:] for r in streams.poi_stats_table(spark, f"{tmp_dir}/stats").collect()}
    want = {r.poi_id: tuple(r)[1:] for r in geo.poi_stats(spark, root).collect()}
    assert got.keys() == want.keys()
    for poi, values in want.items():
        for found, value in zip(got[poi], values, strict=True):
            assert found == value if value is None else found == pytest.approx(value, rel=1e-9, abs=1e-9)

    final = spark.read.parquet(f"{tmp_dir}/counts/final").groupBy("poi_id", "window_start").count()
    assert final.where("count > 1").isEmpty() and not final.isEmpty()
    labelled = []
    for n in range(len(slices)):
        part = parse_requests(spark.read.parquet(f"{source}/part-{n}.parquet"))
        labelled += nearest.label_nearest(part, index, ties="first").collect()
    times = np.array([r.request_ts.timestamp() for r in labelled])
    late = np.maximum.accumulate(times) - times > 6 * 3600
    _check_window_counts(streams.window_counts_table(spark, f"{tmp_dir}/counts"), labelled, late)
