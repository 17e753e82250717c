"""Plan shape: labelling is shuffle-free on the request side, Python stays out of hot paths."""

from __future__ import annotations

import os
import re

import pytest

from lodestar.operators import geo_reports, nearest, stats
from lodestar.plans import geo


@pytest.fixture(scope="module")
def root():
    from tests.conftest import data_root

    return os.path.join(data_root(), "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_labelling_adds_no_shuffle_and_no_python(spark, root):
    cleaned = geo.cleaned_requests(spark, root).checkpoint()
    plan = _plan(nearest.label_nearest(cleaned, geo.poi_index(spark, root)))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan
    assert "Exchange hashpartitioning" not in plan.split("BroadcastExchange")[0]
    assert "EvalPython" not in plan
    assert " aggregate(" not in plan and "(aggregate(" not in plan  # no interpreted fold over candidates


def test_statistics_use_partial_aggregation(spark, root):
    plan = _plan(geo.poi_stats(spark, root))
    assert "partial_" in plan and "EvalPython" not in plan


def test_trimmed_statistics_label_requests_once(spark):
    requests = spark.range(60).selectExpr(
        "id as request_id", "timestamp'2026-03-01' + make_interval(0, 0, 0, id % 3) as request_ts",
        "double(id % 7) as latitude", "double(id % 5) as longitude",
    )
    pois = spark.range(40).selectExpr("concat('P', id) as poi_id", "double(id % 8) as latitude", "double(id % 9) as longitude")
    labelled = geo_reports.with_day(nearest.label_nearest(requests, nearest.build_index(pois)))
    for by in ((), ("day",)):
        trimmed = stats.trimmed_poi_stats(labelled, by, row_bound=None if by else 40)
        assert trimmed.collect()
        run = _plan(trimmed).split("== Initial Plan ==")[0]
        assert re.search(r"ReusedExchange .*REPARTITION_BY_COL", run)


def test_lateness_report_reads_one_column(spark, root):
    plan = _plan(geo.late_arrival_report(spark, root))
    schemas = re.findall(r"ReadSchema: (struct<[^\]]*)", plan)
    assert schemas and all(s.startswith("struct<request_ts:timestamp") for s in schemas)
    assert not any(c in s for s in schemas for c in ("latitude", "longitude", "country", "request_id"))
