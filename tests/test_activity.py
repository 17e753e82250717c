"""Sessions, heat maps and catchments on small made-up tables with hand-worked results."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodestar.operators import activity, catchments

PLACED = "request_id long, ts string, country string, province string, city string, latitude double, longitude double"


def _requests(spark, rows):
    return spark.createDataFrame(rows, PLACED).withColumn("request_ts", F.to_timestamp("ts")).drop("ts")


def test_sessions_part_only_after_more_than_the_gap(spark):
    times = ["2026-03-01 23:45:00", "2026-03-02 00:15:00", "2026-03-02 00:45:00.001", "2026-03-02 00:59:00", "2026-03-02 01:00:00"]
    rows = [(n, t, "CA", None, " TORONTO" if n % 2 else "Toronto", None, None) for n, t in enumerate(times)]
    rows.append((9, times[0], "CA", "ON", "Toronto", None, None))  # another place
    found = activity.request_sessions(_requests(spark, rows)).orderBy("province", "session_start").collect()
    assert [(r.province, r.city, str(r.session_start)[11:], r.request_count) for r in found] == [
        (None, "toronto", "23:45:00", 2), (None, "toronto", "00:45:00.001000", 3), ("on", "toronto", "23:45:00", 1),
    ]
    assert found[0].session_end > found[0].session_start and found[2].session_end == found[2].session_start


def test_heat_map_passes_few_requests_to_the_cells_around(spark):
    near = [(0, None, None, None, None, 0.0001, 0.0001)] * 10  # shown at the finest level
    spread = [(0, None, None, None, None, 0.1 + n * 0.08, -0.7) for n in range(11)]  # shown once cells hold ten of them
    alone = [(0, None, None, None, None, 50.0, 50.0)] * 9 + [(0, None, None, None, None, 95.0, 1.0)] * 20
    found = activity.private_heat_map(_requests(spark, near + spread + alone))
    assert sorted(map(tuple, found.collect())) == [(0, 0, -1, 11), (10, 0, 0, 10)]


def test_closures_skip_other_places_of_the_same_id(spark):
    pois = spark.createDataFrame(
        [("a", 0.0, 0.0), ("a", 0.0, 1.0), ("a", 0.0, 2.0), ("b", 0.0, 9.0), ("c", 0.0, -9.0)], "poi_id string, latitude double, longitude double"
    )
    requests = _requests(spark, [(n, None, None, None, None, 0.0, lon) for n, lon in enumerate([0.0, 0.0, 2.0, 9.0])])
    found = {tuple(r) for r in catchments.closure_impact(requests, pois).collect()}
    assert found == {("a", "b", 3, 0.0, 25 / 3), ("b", "a", 1, 0.0, 7.0)}
    alone = catchments.closure_impact(requests, pois.where("poi_id = 'a'")).collect()
    assert [tuple(r) for r in alone] == [("a", None, 4, 7 / 4, None)]
    assert catchments.closure_impact(requests, pois.limit(0)).count() == 0


def test_overlaps_of_circles_of_very_different_size(spark):
    pois = [("big", 0.0, 0.0), ("far", 0.0, 30.0), ("in", 0.0, 1.0), ("point", 5.0, 0.0), ("twice", 0.0, 0.5), ("twice", 9.0, 9.0)]
    hits = [("big", 0.0, 10.0, 10.0), ("big", 0.0, 1.001, 1.001), ("far", 0.0, 20.0, 10.0), ("in", 0.0, 1.002, 0.002),
            ("point", 5.0, 0.0, 0.0), ("twice", 0.0, 0.6, 0.1)]
    found = catchments.catchment_overlap(
        spark.createDataFrame(hits, "poi_id string, latitude double, longitude double, distance double"),
        spark.createDataFrame(pois, "poi_id string, latitude double, longitude double"),
    )
    pairs = {(r.poi_a, r.poi_b): (round(r.distance, 6), r.share_a, r.share_b) for r in found.collect()}
    assert pairs == {("big", "in"): (1.0, 0.5, 1.0), ("big", "point"): (5.0, 0.0, 1.0)}
