"""Laws: factorial expansion across blocks, idempotent cleaning, partition-independent labels."""

from __future__ import annotations

import itertools
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lodestar.operators import dedup, nearest, orderings
from lodestar.plans import geo


def test_permutations_span_blocks(spark):
    items = list(range(101, 108))
    tasks = spark.createDataFrame([(1,), (2,)], "task_id long")
    prereqs = spark.createDataFrame([(1, items), (2, [5, 9])], "task_id long, prerequisites array<bigint>")
    rows = orderings.prerequisite_permutations(tasks, prereqs).collect()
    got = Counter((r.task_id, tuple(r.permutation)) for r in rows)
    want = Counter([(1, p) for p in itertools.permutations(items)] + [(2, p) for p in itertools.permutations([5, 9])])
    assert got == want and len(rows) == 5040 + 2


def test_path_orderings_span_blocks(spark):
    blocks = spark.createDataFrame(
        [(1, [1, 2, 3], [[10, 11, 12], list(range(20, 27))])],
        "question_id long, path array<bigint>, blocks array<array<bigint>>",
    )
    rows = orderings.path_orderings(blocks).collect()
    want = Counter(
        (1, (1, 2, 3), a + b + (3,)) for a in itertools.permutations([10, 11, 12]) for b in itertools.permutations(range(20, 27))
    )
    assert Counter((r.question_id, tuple(r.path), tuple(r.steps)) for r in rows) == want
    assert orderings.ordering_counts(blocks).first().ordering_count == 6 * 5040


@pytest.fixture(scope="module")
def odd(spark):
    from tests.conftest import data_root

    return os.path.join(data_root(), "odd")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_cleaning_is_idempotent(spark, odd):
    once = geo.cleaned_requests(spark, odd)
    assert _rows(dedup.clean_requests(once)) == _rows(once)
    located = geo.dedup_geo_time(spark, odd)
    assert _rows(dedup.dedup_geo_time(located)) == _rows(located)
    pois = geo.unique_pois(spark, odd)
    assert _rows(dedup.dedup_pois(pois)) == _rows(pois)


def test_labels_ignore_partitioning(spark, odd):
    index = geo.poi_index(spark, odd)
    cleaned = geo.cleaned_requests(spark, odd)
    base = _rows(nearest.label_nearest(cleaned, index))
    for parts in (1, 7):
        assert _rows(nearest.label_nearest(cleaned.repartition(parts, F.col("city")), index)) == base


def test_stacking_step_tables_pads_by_position(spark):
    narrow = spark.createDataFrame([(1, 2)], "step_1 long, step_2 long")
    wide = spark.createDataFrame([(3, 4, 5), (3, 4, 5)], "step_1 long, step_2 long, step_3 long")
    stacked = orderings.stack_step_tables([narrow, wide])
    assert stacked.columns == ["step_1", "step_2", "step_3"]
    assert sorted(tuple(r) for r in stacked.collect()) == [(1, 2, None), (3, 4, 5), (3, 4, 5)]
    assert orderings.stack_step_tables([]) is None


def _python_parse(text):
    import math
    import re

    if text is None:
        return None
    stripped = re.sub(r"^\s+|\s+$", "", text)
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", stripped):
        return None
    value = float(stripped)
    return value if math.isfinite(value) else None


def test_coordinate_parsing_matches_python(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from lodestar.functions.coordinates import parse_decimal

    number = st.builds(
        lambda sign, whole, frac, exp, left, right: f"{left}{sign}{whole}{frac}{exp}{right}",
        st.sampled_from(["", "+", "-"]),
        st.text("0123456789", min_size=1, max_size=5),
        st.one_of(st.just(""), st.text("0123456789", min_size=1, max_size=4).map(lambda d: "." + d), st.just(".")),
        st.one_of(st.just(""), st.integers(-400, 400).map(lambda e: f"e{e}"), st.just("E+3")),
        st.sampled_from(["", " ", "\t", "  "]),
        st.sampled_from(["", " ", "\r", "\n"]),
    )
    junk = st.text(" 0123456789.,-+eEnaNA/?x", max_size=8)
    values = st.lists(st.one_of(number, junk, st.none()), min_size=1, max_size=200)

    @settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
    @given(values)
    def check(texts):
        df = spark.createDataFrame([(t,) for t in texts], "v string")
        got = [r.x for r in df.select(parse_decimal(F.col("v")).alias("x")).collect()]
        assert got == [_python_parse(t) for t in texts]

    check()
