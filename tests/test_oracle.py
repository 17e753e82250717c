"""Every query with reference SQL matches it on the small and the odd table sets."""

from __future__ import annotations

import os

import pytest

from lodestar.plans import geo, geo_sql, tasks, tasks_sql
from tests.oracle import assert_same

GEO = [
    "parse_requests_query:PARSE_REQUESTS_SQL",
    "quarantine_requests_query:QUARANTINE_REQUESTS_SQL",
    "parse_pois_query:PARSE_POIS_SQL",
    "clean_requests:CLEAN_REQUESTS_SQL",
    "dedup_pois:DEDUP_POIS_SQL",
    "dedup_geo_time:DEDUP_GEO_TIME_SQL",
    "label_requests:LABEL_REQUESTS_SQL",
    "label_requests_first:LABEL_REQUESTS_FIRST_SQL",
    "request_poi_distances:REQUEST_POI_DISTANCES_SQL",
    "min_distance_per_location:MIN_DISTANCE_PER_LOCATION_SQL",
    "nearest_poi:NEAREST_POI_SQL",
    "k_nearest_pois:K_NEAREST_POIS_SQL",
    "poi_neighbor_distance:POI_NEIGHBOR_DISTANCE_SQL",
    "poi_radius_counts:POI_RADIUS_COUNTS_SQL",
    "poi_stats:POI_STATS_SQL",
    "outlier_thresholds:OUTLIER_THRESHOLDS_SQL",
    "inlier_requests:INLIER_REQUESTS_SQL",
    "outlier_requests:OUTLIER_REQUESTS_SQL",
    "poi_stats_trimmed:POI_STATS_TRIMMED_SQL",
    "density_zscore:DENSITY_ZSCORE_SQL",
    "normal_cdf:NORMAL_CDF_SQL",
    "poi_popularity:POI_POPULARITY_SQL",
    "poi_popularity_monotone:POI_POPULARITY_MONOTONE_SQL",
    "top_popular_pois:TOP_POPULAR_POIS_SQL",
    "poi_stats_by_day:POI_STATS_BY_DAY_SQL",
    "poi_popularity_by_day:POI_POPULARITY_BY_DAY_SQL",
    "poi_hourly_counts:POI_HOURLY_COUNTS_SQL",
    "poi_daily_trend:POI_DAILY_TREND_SQL",
    "poi_distance_histogram:POI_DISTANCE_HISTOGRAM_SQL",
    "request_grid_counts:REQUEST_GRID_COUNTS_SQL",
    "request_duplicate_groups:REQUEST_DUPLICATE_GROUPS_SQL",
    "conflicting_request_ids:CONFLICTING_REQUEST_IDS_SQL",
    "requests_by_place:REQUESTS_BY_PLACE_SQL",
    "poi_share_by_city:POI_SHARE_BY_CITY_SQL",
    "request_sessions:REQUEST_SESSIONS_SQL",
    "overused_locations:OVERUSED_LOCATIONS_SQL",
    "private_heat_map:PRIVATE_HEAT_MAP_SQL",
    "poi_closure_impact:POI_CLOSURE_IMPACT_SQL",
    "poi_catchment_overlap:POI_CATCHMENT_OVERLAP_SQL",
]

TASKS = [
    "task_list_scan",
    "edge_list_scan",
    "question_scan",
    "validate_task_relations",
    "task_graph",
    "direct_prerequisites",
    "task_ancestors",
    "cycle_tasks",
    "task_components",
    "shortest_paths",
    "path_vertices",
    "ordering_counts",
    "reachable_tasks",
    "required_tasks",
    "question_answers",
    "minimal_task_graph",
    "all_question_paths",
]


def _root(name: str) -> str:
    from tests.conftest import data_root

    return os.path.join(data_root(), name)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("pair", GEO)
def test_geo_query_matches_sql(spark, table_set, pair):
    fn_name, sql_name = pair.split(":")
    root = _root(table_set)
    assert_same(getattr(geo, fn_name)(spark, root), root, getattr(geo_sql, sql_name))


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", TASKS)
def test_task_query_matches_sql(spark, table_set, name):
    root = _root(table_set)
    assert_same(getattr(tasks, name)(spark, root), root, getattr(tasks_sql, name.upper() + "_SQL"))
