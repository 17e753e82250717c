"""Labels kept current as POIs arrive, and requests withdrawn from finished tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lodestar.operators import dedup, nearest
from lodestar.plans import geo_sql, jobs, poi_upkeep, withdrawals
from lodestar.sources.pois import RAW_POI_SCHEMA, parse_pois
from lodestar.sources.requests import RAW_REQUEST_SCHEMA, parse_requests
from tests.oracle import _norm, assert_same


def _rows(df):
    return Counter(tuple(_norm(v, 9) for v in r) for r in df.collect())


def _requests(spark, places):
    """Made-up requests, one a minute, at the given coordinates."""
    rows = [(n, f"2026-03-01 00:{n:02d}:00", "CA", "ON", None, lat, lon) for n, (lat, lon) in enumerate(places)]
    texts = spark.createDataFrame(rows, "request_id long, ts string, country string, province string, city string, latitude string, longitude string")
    return texts.withColumn("request_ts", F.to_timestamp("ts")).select(*RAW_REQUEST_SCHEMA.fieldNames())


def test_poi_batches_equal_labelling_with_all_pois(spark, tmp_dir, monkeypatch):
    requests = dedup.clean_requests(parse_requests(_requests(spark, [
        ("1", "1"), ("1", "3"), ("1", "2"), ("40", "40"), ("-80", "170"), ("1e9", "2"), (None, "1"), ("1", "1"), ("41", "40"),
    ])))
    poi_upkeep.start_labelled_table(spark, tmp_dir, requests)
    batches = [
        [],
        [("b", "1", "1"), ("b", "40", "40"), ("broken", "?", "1")],  # one id at two places
        [("c", "1", " 3 "), ("z", "1", "1.0")],  # a tie at (1, 2); a known place under a larger id
        [("a", "1", "1"), ("c", "1", "3")],  # renames one place of b; repeats a POI
        [("d", "-80", "170")],
    ]
    seen, written = [], []
    for n, batch in enumerate(batches):
        raw = spark.createDataFrame(batch, RAW_POI_SCHEMA)
        if n == 2:  # a run that stops between staging and publishing is finished by the next
            def stop(*args, **kwargs):
                raise RuntimeError("stopped")
            with monkeypatch.context() as patch:
                patch.setattr(poi_upkeep, "overwrite_partitions", stop)
                with pytest.raises(RuntimeError):
                    poi_upkeep.merge_poi_batch(spark, tmp_dir, raw, str(n))
        written.append(poi_upkeep.merge_poi_batch(spark, tmp_dir, raw, str(n)))
        seen += batch
        index = nearest.build_index(dedup.dedup_pois(parse_pois(spark.createDataFrame(seen, RAW_POI_SCHEMA))))
        expected = _rows(nearest.label_nearest(requests, index))
        assert _rows(poi_upkeep.labelled_table(spark, tmp_dir)) == expected, n
        if n == 3:
            assert poi_upkeep.merge_poi_batch(spark, tmp_dir, raw, str(n)) == []
            assert _rows(poi_upkeep.labelled_table(spark, tmp_dir)) == expected
    # The last POI is near one request only, so no other area is written.
    assert written[0] == [] and len(written[1]) == 4 and written[4] == ["-16_34"]


def test_only_ties_and_renamed_places_search_all_pois(spark, tmp_dir, monkeypatch):
    requests = dedup.clean_requests(parse_requests(_requests(spark, [("1", "1"), ("1", "2"), ("40", "40")])))
    poi_upkeep.start_labelled_table(spark, tmp_dir, requests)
    searched, label = [], nearest.label_nearest

    def counting(rows, index):
        searched.append(rows.count())
        return label(rows, index)

    monkeypatch.setattr(nearest, "label_nearest", counting)
    for n, batch in enumerate([[("b", "1", "1"), ("d", "41", "40")], [("c", "1", "3"), ("e", "40", "40")], [("a", "1", "1")]]):
        poi_upkeep.merge_poi_batch(spark, tmp_dir, spark.createDataFrame(batch, RAW_POI_SCHEMA), str(n))
    # All are new, then one is tied and one is nearer, then a place of two requests is renamed.
    assert searched == [0, 1, 2]
    labels = poi_upkeep.labelled_table(spark, tmp_dir).select("longitude", "poi_id").collect()
    assert sorted(map(tuple, labels)) == [(1.0, "a"), (2.0, "a"), (2.0, "c"), (40.0, "e")]


TABLES = jobs.POPULARITY_STAGES


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_conflicting_ids_are_withdrawn(spark, odd, table_set):
    root = os.path.join(os.path.dirname(odd), table_set)
    assert_same(withdrawals.withdraw_conflicting_requests(spark, root), root, geo_sql.TRUSTED_LABELS_SQL)
