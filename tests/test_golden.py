"""Hand-worked cases: labelling, statistics, scores and the sample task graph."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lodestar.functions.normal import normal_cdf, popularity_score
from lodestar.operators import dedup, graph, nearest, orderings, stats
from lodestar.sources.requests import parse_requests
from lodestar.sources.tasks import scan_edge_list, scan_questions, scan_task_list

RAW = "request_id bigint, request_ts timestamp, country string, province string, city string, latitude string, longitude string"


def _requests(spark, rows):
    import datetime as dt

    ts = dt.datetime(2026, 3, 1, 12, 0, 0)
    return spark.createDataFrame([(i, ts, "C", "P", "X", la, lo) for i, la, lo in rows], RAW)


def _pois(spark, rows):
    return spark.createDataFrame(rows, "poi_id string, latitude double, longitude double")


@pytest.fixture()
def small_case(spark):
    requests = _requests(spark, [(1, "3", "4"), (2, "3", "4"), (3, "0", "5"), (4, None, "1"), (5, "0", "1"), (6, "0", "8")])
    pois = _pois(spark, [("A", 0.0, 0.0), ("B", 0.0, 0.0), ("C", 0.0, 10.0)])
    cleaned = dedup.clean_requests(parse_requests(requests))
    index = nearest.build_index(dedup.dedup_pois(pois))
    return cleaned, index


def test_labels_keep_ties_and_unlabelled_rows(small_case):
    cleaned, index = small_case
    got = sorted(
        (r.request_id, r.poi_id, r.distance) for r in nearest.label_nearest(cleaned, index).collect()
    )
    assert got == [(1, "A", 5.0), (3, "A", 5.0), (3, "C", 5.0), (4, None, None), (5, "A", 1.0), (6, "C", 2.0)]


def test_first_label_breaks_ties_by_id(small_case):
    cleaned, index = small_case
    got = sorted((r.request_id, r.poi_id) for r in nearest.label_nearest(cleaned, index, ties="first").collect())
    assert got == [(1, "A"), (3, "A"), (4, None), (5, "A"), (6, "C")]


def test_stats_and_scores(small_case):
    cleaned, index = small_case
    labelled = nearest.label_nearest(cleaned, index)
    rows = {r.poi_id: r for r in stats.poi_stats(labelled).collect()}
    assert rows["A"].request_count == 3 and rows["C"].request_count == 2
    assert rows[None].request_count == 0 and rows[None].radius is None
    assert rows["A"].mean_distance == pytest.approx(11 / 3)
    assert rows["A"].stddev_distance == pytest.approx(2.309401, abs=1e-6)
    assert rows["A"].density == pytest.approx(3 / (math.pi * 25))
    scores = {r.poi_id: r.popularity for r in stats.popularity(stats.density_zscore(stats.poi_stats(labelled).where(F.col("poi_id").isNotNull()))).collect()}
    assert scores == {"A": 2.6, "C": -2.4}
    monotone = stats.popularity(stats.density_zscore(stats.poi_stats(labelled).where(F.col("poi_id").isNotNull())), scale="monotone")
    assert {r.poi_id: r.popularity for r in monotone.collect()} == {"A": 5.2, "C": -5.2}


def test_no_pois_leaves_every_request_unlabelled(spark):
    requests = dedup.clean_requests(parse_requests(_requests(spark, [(1, "1", "1"), (2, "2", "2")])))
    index = nearest.build_index(_pois(spark, []))
    got = [(r.poi_id, r.distance) for r in nearest.label_nearest(requests, index).collect()]
    assert got == [(None, None), (None, None)]


def test_far_requests_fall_back_to_every_poi(spark):
    # One request is thousands of degrees away: no grid level settles it.
    requests = dedup.clean_requests(parse_requests(_requests(spark, [(1, "5000", "5000"), (2, "0.01", "0.02")])))
    index = nearest.build_index(_pois(spark, [("P1", 0.0, 0.0), ("P2", 80.0, 170.0)]))
    got = sorted((r.request_id, r.poi_id) for r in nearest.label_nearest(requests, index).collect())
    assert got == [(1, "P2"), (2, "P1")]


def test_outlier_rule(spark):
    labelled = spark.createDataFrame(
        [(i, "P", 1.0) for i in range(10)] + [(10, "P", 100.0)], "request_id long, poi_id string, distance double"
    ).withColumn("request_ts", F.current_timestamp())
    trimmed = stats.trimmed_poi_stats(labelled).collect()
    assert trimmed[0].request_count == 10 and trimmed[0].radius == 1.0
    nine = labelled.where(F.col("request_id") != 0)
    kept = stats.trimmed_poi_stats(nine).collect()
    assert kept[0].request_count == 10


def test_normal_cdf_matches_erf(spark):
    zs = [-12.0, -8.5, -8.0, -5.0, -2.0, -1.0, -0.01, 0.0, 0.3, 1.0, 2.5, 7.9, 8.0, 9.0]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r.phi for r in df.select(normal_cdf(F.col("z")).alias("phi")).collect()]
    for z, phi in zip(zs, got):
        assert abs(phi - 0.5 * (1 + math.erf(z / math.sqrt(2)))) < 1e-12


def test_popularity_scale_values(spark):
    zs = [-2.0, -1.0, -0.01, 0.0, 1.0, 2.0]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r.s for r in df.select(popularity_score(F.col("z")).alias("s")).collect()]
    assert got == [-0.23, -1.59, -4.96, 0.0, 3.41, 4.77]


# Made up for these tests. Task 209 can be reached from 201 in two steps, through
# 204 or 205, and in three through 206 and 207; 210 and 211 need each other.
SMALL_TASKS = "201,202,203,204,205,206,207,208,209,210,211,212"
SMALL_EDGES = [
    "201->204", "202->204", "203->204", "201->205", "208->205", "201->206", "206->207",
    "204->209", "205->209", "207->209", "210->211", "211->210", "211->212", "212->212",
    "201->204", "no arrow", "205->",
]


def _small_graph(spark):
    tasks = scan_task_list(spark.createDataFrame([(0, SMALL_TASKS)], "list_id long, task_ids string"))
    edges = graph.clean_graph(tasks, scan_edge_list(spark.createDataFrame([(e,) for e in SMALL_EDGES], "relation string")))
    questions = scan_questions(spark.createDataFrame([(1, "starting task: 201\ngoal task: 209")], "question_id long, question_text string"))
    return tasks, edges, graph.valid_questions(questions, tasks)


def _prerequisites(edges):
    return edges.groupBy(F.col("dst").alias("task_id")).agg(F.array_sort(F.collect_set("src")).alias("prerequisites"))


def test_small_graph_paths_and_orderings(spark):
    _, edges, questions = _small_graph(spark)
    paths = graph.shortest_paths(edges, questions)
    assert sorted(tuple(r.path) for r in paths.collect()) == [(201, 204, 209), (201, 205, 209)]
    blocks = orderings.path_blocks(paths, _prerequisites(edges))
    rows = orderings.path_orderings(blocks).collect()
    # 204 has 3 prerequisites, 205 has 2 and 209 has 3: 3! * 3! and 2! * 3! orderings.
    assert Counter(tuple(r.path) for r in rows) == {(201, 204, 209): 36, (201, 205, 209): 12}
    assert len({(tuple(r.path), tuple(r.steps)) for r in rows}) == 48
    assert all(r.steps[-1] == 209 and set(r.steps[-4:-1]) == {204, 205, 207} for r in rows)
    assert orderings.step_width(blocks) == 13
    assert len(orderings.wide_steps(orderings.path_orderings(blocks)).columns) == 2 + 13


def test_cycles_and_levels(spark):
    tasks, edges, _ = _small_graph(spark)
    cycles = {r.task_id: r.cycle_id for r in graph.cycle_groups(edges).collect()}
    assert cycles == {210: 210, 211: 210, 212: 212}  # 212 needs itself
    core = graph.cyclic_core(edges)
    assert {r.task_id: r.cycle_id for r in graph.cycle_groups(core).collect()} == cycles
    levels = {r.task_id: r.level for r in graph.dependency_levels(tasks, edges).collect()}
    assert [levels[k] for k in range(201, 210)] == [0, 0, 0, 1, 1, 1, 2, 0, 3]
    assert levels[210] is None and levels[211] is None


def test_start_equals_goal(spark):
    _, edges, _ = _small_graph(spark)
    same = spark.createDataFrame([(7, 205, 205)], "question_id long, start_id long, goal_id long")
    paths = graph.shortest_paths(edges, same)
    assert [(r.hops, list(r.path)) for r in paths.collect()] == [(0, [205])]
    rows = orderings.path_orderings(orderings.path_blocks(paths, _prerequisites(edges))).collect()
    assert [list(r.steps) for r in rows] == [[205]]


def test_unreachable_and_too_long(spark):
    _, edges, _ = _small_graph(spark)
    asked = spark.createDataFrame([(1, 209, 201), (2, 201, 209)], "question_id long, start_id long, goal_id long")
    assert graph.shortest_paths(edges, asked, max_hops=1).count() == 0


def test_orders_beyond_counting(spark):
    """Too many orders to list is an error that names the task; counts of other paths still come out."""
    needs = spark.createDataFrame([(1, list(range(100, 121))), (2, [5, 6])], "task_id long, prerequisites array<long>")
    with pytest.raises(Exception, match="too many orders to list for task 1"):
        orderings.prerequisite_permutations(needs.select("task_id"), needs).collect()
    five = [list(range(5))] * 10
    blocks = spark.createDataFrame([(1, [0, 1], five), (2, [0, 2], [[5, 6]])], "question_id long, path array<long>, blocks array<array<long>>")
    assert {r.question_id: r.ordering_count for r in orderings.ordering_counts(blocks).collect()} == {1: None, 2: 2}
    with pytest.raises(Exception, match="too many orders to list for path 0->1"):
        orderings.path_orderings(blocks).collect()


def test_only_paths_over_the_required_tasks_are_expanded(spark):
    rows = [(1, [1, 3], [[1, 2]]), (1, [2, 3], [[1, 4]]), (2, [1, 3], [[1, 1]])]
    blocks = spark.createDataFrame(rows, "question_id long, path array<long>, blocks array<array<long>>")
    required = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 1), (2, 3)], "question_id long, task_id long")
    assert [(r.question_id, r.path) for r in orderings.possible_blocks(blocks, required).collect()] == [(1, [1, 3])]


@pytest.mark.parametrize("broadcast", [True, False])
@pytest.mark.parametrize("short_list", [nearest.SHORT_LIST, 0])
def test_far_and_near_places_find_their_nearest_pois(spark, monkeypatch, broadcast, short_list):
    """Near, far and enormous coordinates, two POIs at one distance, and more neighbours asked for than a rectangle holds."""
    monkeypatch.setattr(nearest, "SHORT_LIST", short_list)
    pois = [("A", 0.0, 0.0), ("B", 0.0, 0.4), ("C", 30.0, 0.0), ("D", -30.0, 0.0), ("E", 30.0, 0.0), ("F", 1e14, 5.0)]
    places = [(0.0, 0.01), (0.0, 0.2), (0.0, -90.0), (60.0, 0.0), (-900.0, 3.0), (15.0, 0.0), (9e13, 0.0), (12.5, -7.5)]
    index = replace(nearest.build_index(_pois(spark, pois)), broadcast_cells=broadcast)
    located = spark.createDataFrame([*places, (None, 1.0)], "latitude double, longitude double")

    def ranked(place):
        return sorted((math.sqrt((place[0] - la) ** 2 + (place[1] - lo) ** 2), name) for name, la, lo in pois)

    def found(df):
        return {(r.latitude, r.longitude): r.nearest and [tuple(hit) for hit in r.nearest] for r in df.collect()}

    ties = {place: [hit for hit in ranked(place) if hit[0] == ranked(place)[0][0]] for place in places}
    assert found(nearest.nearest_ties(located, index)) == ties | {(None, 1.0): None}
    for k in (1, 3, 10):
        assert found(nearest.nearest_k(located, index, k)) == {p: ranked(p)[:k] for p in places} | {(None, 1.0): None}


@pytest.mark.parametrize("k", [None, 1, 3])
def test_requests_measure_few_pois_however_closely_they_stand(spark, k):
    """A dense town of 3,000 POIs, with places inside it, at its edge and out of town."""
    draw = random.Random(5)
    pois = [(f"P{n}", draw.gauss(10.0, 0.05), draw.gauss(20.0, 0.05)) for n in range(3000)]
    spread = [0.03] * 60 + [0.3] * 30 + [1.0] * 10
    places = [(draw.gauss(10.0, s), draw.gauss(20.0, s)) for s in spread] + [pois[0][1:]]
    index = nearest.build_index(_pois(spark, pois))
    cells = nearest._split_cells(index, k or 1).select(F.size("candidates").alias("n"))
    assert cells.agg(F.sum("n")).first()[0] < 20 * len(pois)
    assert cells.agg(F.max("n")).first()[0] < len(pois) / 20

    located = spark.createDataFrame(places, "latitude double, longitude double")
    found = nearest.nearest_ties(located, index) if k is None else nearest.nearest_k(located, index, k)
    for row in found.collect():
        ranked = sorted((math.sqrt((row.latitude - la) ** 2 + (row.longitude - lo) ** 2), name) for name, la, lo in pois)
        assert [tuple(hit) for hit in row.nearest] == ranked[: k or 1]


@pytest.mark.parametrize("k", [None, 1, 3])
def test_requests_far_from_a_long_list_are_looked_up_in_one_pass(spark, monkeypatch, k):
    """Two towns of 60 POIs, mirrored so that places between them tie, and places from inside a town to beyond all cells."""
    monkeypatch.setattr(nearest, "SHORT_LIST", 0)
    draw = random.Random(3)
    town = [(draw.gauss(40.0, 0.5), draw.gauss(30.0, 0.5)) for _ in range(60)]
    pois = [(f"A{n}", *place) for n, place in enumerate(town)] + [(f"B{n}", la, -lo) for n, (la, lo) in enumerate(town)]
    places = [(draw.gauss(40.0, s), draw.gauss(30.0, s)) for s in (1.0, 5.0, 30.0, 300.0, 5000.0) for _ in range(12)]
    places += [(0.0, 0.0), (40.0, 0.0), (43.2, 0.0), (-999.0, -999.0), (-9999.0, -9999.0), (1e6, 0.0)]
    index = nearest.build_index(_pois(spark, pois))
    located = spark.createDataFrame(places, "latitude double, longitude double")
    found = nearest.nearest_ties(located, index) if k is None else nearest.nearest_k(located, index, k)
    assert "Union" not in found._jdf.queryExecution().optimizedPlan().toString()
    for row in found.collect():
        ranked = sorted((math.sqrt((row.latitude - la) ** 2 + (row.longitude - lo) ** 2), name) for name, la, lo in pois)
        expected = [hit for hit in ranked if hit[0] == ranked[0][0]] if k is None else ranked[:k]
        assert [tuple(hit) for hit in row.nearest] == expected
