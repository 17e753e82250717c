"""End-to-end jobs that write their stage tables and can be rerun after a stop.

``popularity_job``: raw requests and POIs -> cleaned, quarantined, labelled,
statistics (with and without outliers) and popularity tables.

``orderings_job``: raw task lists, relations and questions -> relation
quarantine, saved search layers, the orderings table and the wide step table.

``repair_task_graph_job``: the same files -> the relations that circular
dependencies can do without, the graph without them, and a run order for every
question.

All take an output folder on shared storage. Rerunning with the same folder
reuses every stage that was completed and replaces any that was not, so a
stopped run finishes with exactly the tables of one clean run.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lodestar.operators import dedup, graph, graph_checks, nearest, orderings, stats
from lodestar.plans.stages import StageStore, latest_revision
from lodestar.plans.tasks import MAX_HOPS, prerequisites, required_by, required_levels
from lodestar.session import scratch_path
from lodestar.sources import tasks as task_sources
from lodestar.sources.pois import parse_pois, read_raw_pois
from lodestar.sources.requests import parse_requests, quarantine_requests, read_raw_requests
from lodestar.sources.tables import table_path

POPULARITY_STAGES = ("cleaned", "quarantine", "labelled", "poi_stats", "poi_stats_trimmed", "popularity")


def run_popularity_job(
    spark: SparkSession,
    requests_path: str,
    pois_path: str,
    out_dir: str,
    stages: Iterable[str] = POPULARITY_STAGES,
) -> DataFrame:
    """Run (or finish) the popularity job; returns the popularity table by poi_id.

    ``stages`` limits which stage tables are produced in this call; later
    stages read earlier ones from storage, never from a lineage in memory.
    """
    store = StageStore(spark, out_dir)
    wanted = set(stages)
    raw = read_raw_requests(spark, requests_path)
    raw_pois = read_raw_pois(spark, pois_path)

    def stage(name: str, build) -> None:
        if name in wanted and not store.is_complete(name):
            store.save(build(), name)

    stage("cleaned", lambda: dedup.clean_requests(parse_requests(raw)))
    stage("quarantine", lambda: quarantine_requests(raw))
    index = None

    def labelled() -> DataFrame:
        nonlocal index
        index = nearest.build_index(dedup.dedup_pois(parse_pois(raw_pois)))
        return nearest.label_nearest(store.read("cleaned"), index)

    stage("labelled", labelled)

    def poi_bound() -> int:
        return index.poi_count if index is not None else store.read("poi_stats").count()

    stage("poi_stats", lambda: stats.poi_stats(store.read("labelled")))

    def trimmed() -> DataFrame:
        thresholds = stats.outlier_thresholds(store.read("poi_stats"))
        inliers = stats.inlier_requests(store.read("labelled"), thresholds, row_bound=poi_bound())
        return stats.poi_stats(inliers)

    stage("poi_stats_trimmed", trimmed)
    stage("popularity", lambda: stats.popularity(stats.density_zscore(store.read("poi_stats_trimmed"))))
    if "popularity" not in wanted:
        return spark.createDataFrame([], "poi_id string, popularity double")
    return latest_revision(spark, out_dir)[0].read("popularity").orderBy("poi_id")


def run_orderings_job(
    spark: SparkSession,
    task_list_path: str,
    relations_path: str,
    questions_path: str,
    out_dir: str,
    *,
    save=None,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Run (or finish) the orderings job; returns ``question_id, path, steps``.

    Every BFS layer and backward-walk step is a stage, so a rerun resumes the
    search from the last saved hop. ``save`` may wrap the store's own (to
    observe progress); it defaults to it.
    """
    store = StageStore(spark, out_dir)
    save = save or store.save
    lines = task_sources.read_task_lists(spark, task_list_path)
    relations = task_sources.read_relations(spark, relations_path)
    questions = task_sources.scan_questions(task_sources.read_questions(spark, questions_path))
    tasks = save(task_sources.scan_task_list(lines), "tasks")
    save(graph_checks.relation_problems(relations, tasks), "relation_quarantine")
    edges = save(graph.clean_graph(tasks, task_sources.scan_edge_list(relations)), "graph")
    valid = graph.valid_questions(questions, tasks)
    paths = save(graph.shortest_paths(edges, valid, max_hops=max_hops, save=save), "shortest_paths")
    blocks = orderings.path_blocks(paths, prerequisites(edges))
    steps = save(orderings.path_orderings(blocks), "orderings")
    save(orderings.wide_steps(steps), "step_table")
    return steps


def run_graph_repair_job(
    spark: SparkSession, task_list_path: str, relations_path: str, questions_path: str, out_dir: str
) -> DataFrame:
    """Run (or finish) the repair of a task graph; returns the relations to drop: ``src, dst, cycle_id``.

    Stages: ``dropped_relations``, ``repaired_graph`` (``src, dst``, free of
    cycles) and ``run_orders`` (``question_id, position, task_id, level``), which
    has rows for every question whose start and goal are listed tasks.
    """
    store = StageStore(spark, out_dir)
    tasks = store.save(task_sources.scan_task_list(task_sources.read_task_lists(spark, task_list_path)), "tasks")
    relations = task_sources.read_relations(spark, relations_path)
    edges = store.save(graph.clean_graph(tasks, task_sources.scan_edge_list(relations)), "graph")
    if not store.is_complete("dropped_relations"):
        store.save(graph.cycle_breaks(edges), "dropped_relations")
    dropped = store.read("dropped_relations")
    repaired = store.save(edges.join(dropped, on=["src", "dst"], how="left_anti"), "repaired_graph")
    if not store.is_complete("run_orders"):
        questions = graph.valid_questions(
            task_sources.scan_questions(task_sources.read_questions(spark, questions_path)), tasks
        )
        levels, _ = required_levels(required_by(questions, repaired), repaired)
        store.save(orderings.positions_in_order(levels), "run_orders")
    return dropped


# ---- queries over a folder of raw tables -------------------------------------

def popularity_job(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "popularity_job")
    return run_popularity_job(spark, table_path(root, "geo_requests"), table_path(root, "poi_list"), out)


def orderings_job(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "orderings_job")
    return run_orderings_job(
        spark,
        table_path(root, "task_list"),
        table_path(root, "task_relations"),
        table_path(root, "task_questions"),
        out,
    )


def repair_task_graph_job(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "repair_task_graph_job")
    paths = [table_path(root, name) for name in ("task_list", "task_relations", "task_questions")]
    return run_graph_repair_job(spark, *paths, out)


def step_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The wide step table written by a finished orderings job."""
    return StageStore(spark, out_dir).read("step_table")


def orderings_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return StageStore(spark, out_dir).read("orderings").select("question_id", "path", "steps")


def popularity_stage(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A table of a finished popularity job, after all withdrawals from it."""
    if name not in POPULARITY_STAGES:
        raise ValueError(f"unknown stage {name!r}")
    return latest_revision(spark, out_dir)[0].read(name)

