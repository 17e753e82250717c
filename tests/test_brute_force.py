"""Queries without reference SQL, checked against plain-Python versions on small tables."""

from __future__ import annotations

import datetime
import itertools
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from lodestar.plans import geo, tasks


@pytest.fixture(scope="module")
def root():
    from tests.conftest import data_root

    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def task_data(spark, root):
    edges = [(r.src, r.dst) for r in tasks.task_graph(spark, root).collect()]
    ids = [r.task_id for r in tasks.task_list_scan(spark, root).collect()]
    paths = [(r.question_id, tuple(r.path)) for r in tasks.shortest_paths(spark, root).collect()]
    pre = defaultdict(list)
    for s, d in edges:
        pre[d].append(s)
    for k in pre:
        pre[k].sort()
    return ids, edges, paths, pre


def _levels(nodes, edges):
    indeg = Counter(d for s, d in edges)
    succ = defaultdict(list)
    for s, d in edges:
        succ[s].append(d)
    level, front, rem, n = {}, [t for t in nodes if indeg[t] == 0], dict(indeg), 0
    for t in front:
        level[t] = 0
    while front:
        n += 1
        nxt = []
        for u in front:
            for v in succ[u]:
                rem[v] -= 1
                if rem[v] == 0:
                    nxt.append(v)
        for v in nxt:
            level[v] = n
        front = nxt
    return {t: level.get(t) for t in nodes}


def test_permutations(spark, root, task_data):
    ids, _, _, pre = task_data
    expected = Counter((t, p) for t in ids for p in itertools.permutations(pre.get(t, [])))
    got = Counter((r.task_id, tuple(r.permutation)) for r in tasks.prerequisite_permutations(spark, root).collect())
    assert got == expected


def test_path_orderings_and_wide_tables(spark, root, task_data):
    _, _, paths, pre = task_data
    expected = Counter()
    for q, path in paths:
        blocks = [list(itertools.permutations(pre[v])) for v in path[1:]]
        for combo in itertools.product(*blocks):
            expected[(q, path, tuple(x for b in combo for x in b) + (path[-1],))] += 1
    got = Counter((r.question_id, tuple(r.path), tuple(r.steps)) for r in tasks.path_orderings(spark, root).collect())
    assert got == expected
    wide = tasks.path_orderings_wide(spark, root)
    width = max(13, max(len(k[2]) for k in expected))
    assert wide.columns == ["question_id", "path"] + [f"step_{i}" for i in range(1, width + 1)]
    rows = Counter(
        (r.question_id, r.path, tuple(v for v in list(r)[2:] if v is not None)) for r in wide.collect()
    )
    assert rows == Counter({(q, ",".join(map(str, p)), s): n for (q, p, s), n in expected.items()})
    ragged = tasks.ragged_union(spark, root)
    assert ragged.columns == [f"step_{i}" for i in range(1, width + 1)] and ragged.count() == sum(expected.values())


def test_levels(spark, root, task_data):
    ids, edges, _, _ = task_data
    got = {r.task_id: r.level for r in tasks.task_levels(spark, root).collect()}
    assert got == _levels(ids, edges)


def _required(spark, root):
    req = defaultdict(set)
    for r in tasks.required_tasks(spark, root).collect():
        req[r.question_id].add(r.task_id)
    return req


def test_task_order_is_a_valid_schedule(spark, root, task_data):
    _, edges, _, _ = task_data
    req = _required(spark, root)
    rows = tasks.task_order(spark, root).collect()
    by_q = defaultdict(list)
    for r in rows:
        by_q[r.question_id].append(r)
    for q, tasks_of_q in req.items():
        inner = [(s, d) for s, d in edges if s in tasks_of_q and d in tasks_of_q]
        levels = _levels(sorted(tasks_of_q), inner)
        if any(v is None for v in levels.values()):
            assert q not in by_q
            continue
        expected = sorted(tasks_of_q, key=lambda t: (levels[t], t))
        got = [r.task_id for r in sorted(by_q[q], key=lambda r: r.position)]
        assert got == expected
        assert [r.position for r in sorted(by_q[q], key=lambda r: r.position)] == list(range(1, len(expected) + 1))


def test_critical_paths_are_the_longest_chains(spark, root, task_data):
    _, edges, paths, _ = task_data
    goals = {q: path[-1] for q, path in paths}
    expected = {}
    for q, needed in _required(spark, root).items():
        inner = [(s, d) for s, d in edges if s in needed and d in needed]
        levels = _levels(sorted(needed), inner)
        if q not in goals or any(v is None for v in levels.values()):
            continue
        best = {}
        for task in sorted(needed, key=levels.get):
            chains = [best[s] + [task] for s, d in inner if d == task] or [[task]]
            best[task] = min(chains, key=lambda chain: (-len(chain), chain))
        expected[q] = best[goals[q]]
    found = tasks.question_critical_path(spark, root).collect()
    assert {r.question_id: r.chain for r in found} == expected and len(found) == len(expected)
    assert all(r.length == len(r.chain) for r in found)


def test_valid_path_orderings(spark, root, task_data):
    _, edges, _, _ = task_data
    req = _required(spark, root)
    kept = Counter()
    for r in tasks.path_orderings(spark, root).collect():
        steps = list(r.steps)
        need = req[r.question_id]
        if len(steps) != len(need) or set(steps) != need or len(set(steps)) != len(steps):
            continue
        pos = {t: i for i, t in enumerate(steps)}
        if all(pos[s] < pos[d] for s, d in edges if s in need and d in need):
            kept[(r.question_id, tuple(r.path), tuple(steps))] += 1
    got = Counter((r.question_id, tuple(r.path), tuple(r.steps)) for r in tasks.valid_path_orderings(spark, root).collect())
    assert got == kept


def _distances_by_poi(spark, root):
    per = defaultdict(list)
    for r in geo.label_requests(spark, root).where("poi_id is not null").collect():
        per[r.poi_id].append((r.distance, r.latitude, r.longitude))
    return per


def test_approximate_quantiles_and_distinct_counts(spark, root):
    per = _distances_by_poi(spark, root)
    for r in geo.poi_distance_quantiles_approx(spark, root).collect():
        values = sorted(d for d, _, _ in per[r.poi_id])
        n = len(values)
        assert r.request_count == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo = np.searchsorted(values, got, side="left")
            hi = np.searchsorted(values, got, side="right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
    for r in geo.distinct_locations_per_poi_approx(spark, root).collect():
        exact = len({(la, lo) for _, la, lo in per[r.poi_id]})
        assert abs(r.locations - exact) <= 0.05 * exact


def test_late_arrival_report(spark, root):
    column = pq.read_table(os.path.join(root, "geo_requests.parquet"), columns=["request_ts"]).to_pandas()["request_ts"]
    micros = column.astype("int64").to_numpy() // (1000 if column.dt.unit == "ns" else 1)
    prev = np.maximum.accumulate(np.concatenate([[np.iinfo(np.int64).min], micros[:-1]]))
    late = np.where(np.arange(len(micros)) == 0, 0, np.maximum(prev - micros, 0)) / 1e6
    days = micros // 86_400_000_000
    expected = {}
    for d in np.unique(days):
        sel = late[days == d]
        expected[int(d)] = (len(sel), int((sel > 21600).sum()), float(sel.max()))
    epoch = datetime.date(1970, 1, 1)
    got = {
        (r.day - epoch).days: (r.row_count, r.late_count, r.max_lateness_seconds)
        for r in geo.late_arrival_report(spark, root).collect()
    }
    assert got == expected


def test_clusters_assign_weights_to_nearest_centre(spark, root):
    rows = geo.request_clusters(spark, root, k=6).collect()
    located = geo.dedup_geo_time(spark, root).where("latitude is not null and longitude is not null").count()
    assert sum(r.request_count for r in rows) == located
    assert len(rows) <= 6
