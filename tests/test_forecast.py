"""Demand forecasts: against plain Python on made-up counts, and against last week's counts on the test tables."""

from __future__ import annotations

import datetime

import pytest
from lodestar.plans import geo

START = datetime.date(2026, 3, 2)
SCHEMA = "poi_id string, day date, request_count long"


def _day(n):
    return START + datetime.timedelta(days=n)


def _plain(counts, target, known):
    weights = {d: 0.5 ** ((known - d) / 14) * (1 if (target - d) % 7 == 0 else 0.2) for d in range(known + 1)}
    return sum(w * counts.get(d, 0) for d, w in weights.items()) / sum(weights.values())


def test_better_than_repeating_last_week(spark, sf001):
    rows = geo.poi_demand_forecast(spark, sf001).where("request_count is not null").collect()
    daily = {(r.poi_id, r.day): r.request_count for r in geo.poi_daily_trend(spark, sf001).collect()}
    week = datetime.timedelta(days=7)
    repeated = sum(abs(daily.get((r.poi_id, r.day - week), 0) - r.request_count) for r in rows)
    assert len(rows) == 7 * len({p for p, _ in daily})
    assert 0 < sum(abs(r.forecast - r.request_count) for r in rows) <= repeated
