"""Simple paths, longest chains and implied edges on random graphs, against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from lodestar.operators import graph


def _reach(edges, start):
    found, stack = set(), [start]
    while stack:
        node = stack.pop()
        for a, b in edges:
            if a == node and b not in found:
                found.add(b)
                stack.append(b)
    return found


@pytest.fixture(scope="module", params=[1, 2])
def edges(request):
    """Mostly forward edges; two of them go back and one is a loop, so some tasks lie on and between cycles."""
    rng = random.Random(request.param)
    forward = {tuple(sorted(rng.sample(range(18), 2))) for _ in range(34)}
    return sorted(forward | {(9, 7), (14, 12), (7, 9), (12, 13), (13, 14), (3, 3)})


@pytest.fixture(scope="module")
def edge_table(spark, edges):
    return spark.createDataFrame(edges, "src long, dst long")


def test_implied_edges(spark, edges, edge_table):
    reach = {n: _reach(edges, n) for n in range(18)}
    cyclic = {n for n in reach if n in reach[n]}
    follows = defaultdict(set)
    for a, b in edges:
        follows[a].add(b)
    implied = {
        (a, b) for a, b in edges
        if a not in cyclic and b not in cyclic and any(b in reach[c] for c in follows[a] - {b})
    }
    assert implied and cyclic
    left = graph.without_implied_edges(edge_table)
    assert sorted(map(tuple, left.collect())) == sorted(set(edges) - implied)


def test_simple_paths(spark, edges, edge_table):
    asked = [(n, a, b) for n, (a, b) in enumerate([(0, 17), (1, 15), (7, 7), (17, 0), (6, 14), (3, 16)])]
    expected = set()

    def walk(question, path, goal):
        if path[-1] == goal:
            expected.add((question, len(path) - 1, tuple(path)))
            return
        for a, b in edges:
            if a == path[-1] and b not in path:
                walk(question, [*path, b], goal)

    for question, start, goal in asked:
        walk(question, [start], goal)
    found = graph.simple_paths(edge_table, spark.createDataFrame(asked, "question_id long, start_id long, goal_id long"))
    rows = [(r.question_id, r.hops, tuple(r.path)) for r in found.collect()]
    assert sorted(rows) == sorted(expected)


def test_longest_chains_take_the_smallest_ids_of_equals(spark, edges):
    forward = [(a, b) for a, b in edges if a < b]
    best = {}
    for node in range(18):
        chains = [best[a] + [node] for a, b in forward if b == node] or [[node]]
        longest = max(map(len, chains))
        best[node] = min(c for c in chains if len(c) == longest)
    table = spark.createDataFrame(forward, "src long, dst long")
    nodes = spark.range(18).withColumnRenamed("id", "task_id")
    found = graph.longest_chains(graph.dependency_levels(nodes, table), table)
    assert {r.task_id: r.chain for r in found.collect()} == best


def _cycle_ids(edges):
    reach = {n: _reach(edges, n) for n in {n for e in edges for n in e}}
    return {n: min(m for m in reach[n] if n in reach[m]) for n in reach if n in reach[n]}


def test_cycles_are_found_and_broken_without_dropping_too_much(spark):
    rng = random.Random(1)
    # Three dense parts with few edges between them, a ring with mixed ids, and lone loops.
    edges = {(part + a, part + b) for part in (0, 10, 20) for a, b in (rng.choices(range(6), k=2) for _ in range(11))}
    edges |= {(rng.randrange(28), rng.randrange(28)) for _ in range(6)} | {(40, 40), (41, 40), (40, 42)}
    ring = rng.sample(range(50, 63), 13)
    edges |= set(zip(ring, ring[1:] + ring[:1], strict=True)) | {(ring[3], ring[9]), (ring[12], ring[2])}
    table = spark.createDataFrame(sorted(edges), "src long, dst long")
    cycles = _cycle_ids(edges)
    assert {r.task_id: r.cycle_id for r in graph.cycle_groups(table).collect()} == cycles

    rows = [tuple(r) for r in graph.cycle_breaks(table).collect()]
    dropped = {(a, b) for a, b, _ in rows}
    left = edges - dropped
    assert len(dropped) == len(rows) and dropped <= edges and not _cycle_ids(left)
    assert all(cycles[a] == cycles[b] == c for a, b, c in rows)
    assert all(a == b or a in _reach(left, b) for a, b in dropped)  # each would close a cycle again
    assert graph.cycle_breaks(table.where("src < dst")).count() == graph.cycle_breaks(table.limit(0)).count() == 0
