"""Task-dependency queries over a folder holding ``task_list``,
``task_relations`` and ``task_questions``.

All questions are answered together: one BFS, one backward walk and one
expansion for the whole question table, never a job per question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import graph, graph_checks, orderings
from lodestar.operators.graph import Save, checkpoint_save
from lodestar.session import shared_dir
from lodestar.sources import tasks as task_sources
from lodestar.sources.tables import table_path

TASK_LIST = "task_list"
RELATIONS = "task_relations"
QUESTIONS = "task_questions"
MAX_HOPS = 10


# ---- shared builders -------------------------------------------------------

def task_ids(spark: SparkSession, root: str) -> DataFrame:
    return task_sources.scan_task_list(task_sources.read_task_lists(spark, table_path(root, TASK_LIST)))


def relation_lines(spark: SparkSession, root: str) -> DataFrame:
    return task_sources.read_relations(spark, table_path(root, RELATIONS))


def raw_edges(spark: SparkSession, root: str) -> DataFrame:
    return task_sources.scan_edge_list(relation_lines(spark, root))


def scanned_questions(spark: SparkSession, root: str) -> DataFrame:
    return task_sources.scan_questions(task_sources.read_questions(spark, table_path(root, QUESTIONS)))


def clean_graph(spark: SparkSession, root: str) -> DataFrame:
    return graph.clean_graph(task_ids(spark, root), raw_edges(spark, root))


def answerable_questions(spark: SparkSession, root: str) -> DataFrame:
    return graph.valid_questions(scanned_questions(spark, root), task_ids(spark, root))


def prerequisites(edges: DataFrame) -> DataFrame:
    """``task_id, prerequisites``: sorted distinct sources of each task's edges."""
    return edges.groupBy(F.col("dst").alias("task_id")).agg(F.array_sort(F.collect_set("src")).alias("prerequisites"))


def _graph_and_paths(spark: SparkSession, root: str, save: Save = checkpoint_save) -> tuple[DataFrame, DataFrame]:
    shared_dir(spark)
    edges = save(clean_graph(spark, root), "graph")
    questions = answerable_questions(spark, root)
    return edges, graph.shortest_paths(edges, questions, max_hops=MAX_HOPS, save=save)


def _blocks(spark: SparkSession, root: str) -> DataFrame:
    edges, paths = _graph_and_paths(spark, root)
    return orderings.path_blocks(paths, prerequisites(edges))


def required_by(questions: DataFrame, edges: DataFrame) -> DataFrame:
    """Goal and its ancestors, less the start's strict ancestors; the goal always stays.

    Both ancestor searches run as one reverse BFS, grouped by (question, side).
    """
    return still_needed(questions, searched_tasks(questions, edges))


def searched_tasks(questions: DataFrame, edges: DataFrame) -> DataFrame:
    """``question_id, side, node, hop``: the goal and the start of each question with all their ancestors."""
    reverse = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    sides = questions.select(
        "question_id", F.explode(F.array(
            F.struct(F.lit("goal").alias("side"), F.col("goal_id").alias("node")),
            F.struct(F.lit("start").alias("side"), F.col("start_id").alias("node")),
        )).alias("s")
    )
    sources = sides.select(F.struct("question_id", "s.side").alias("group"), F.col("s.node").alias("node"))
    return graph.bfs_layers(reverse, sources).select(
        F.col("group.question_id").alias("question_id"), F.col("group.side").alias("side"), "node", "hop"
    )


def still_needed(questions: DataFrame, found: DataFrame) -> DataFrame:
    """The required tasks of each question, from its ``searched_tasks``."""
    starts = questions.select("question_id", F.col("start_id").alias("node"))
    # Strict ancestors of the start: reached by one or more reverse edges. The
    # start itself is one only when it lies on a cycle, and it stays anyway.
    done = found.where((F.col("side") == "start") & (F.col("hop") >= 1)).select("question_id", "node").join(
        starts, on=["question_id", "node"], how="left_anti"
    )
    needed = found.where(F.col("side") == "goal").select("question_id", "node").join(
        done, on=["question_id", "node"], how="left_anti"
    )
    goals = questions.select("question_id", F.col("goal_id").alias("node"))
    return needed.unionByName(goals).distinct().select("question_id", F.col("node").alias("task_id"))


# ---- scans -------------------------------------------------------------------

def task_list_scan(spark: SparkSession, root: str) -> DataFrame:
    return task_ids(spark, root)


def edge_list_scan(spark: SparkSession, root: str) -> DataFrame:
    return raw_edges(spark, root)


def question_scan(spark: SparkSession, root: str) -> DataFrame:
    return scanned_questions(spark, root)


def validate_task_relations(spark: SparkSession, root: str) -> DataFrame:
    return graph_checks.relation_problems(relation_lines(spark, root), task_ids(spark, root))


# ---- graph -------------------------------------------------------------------

def task_graph(spark: SparkSession, root: str) -> DataFrame:
    return clean_graph(spark, root)


def direct_prerequisites(spark: SparkSession, root: str) -> DataFrame:
    return prerequisites(clean_graph(spark, root))


def prerequisite_permutations(spark: SparkSession, root: str) -> DataFrame:
    return orderings.prerequisite_permutations(task_ids(spark, root), prerequisites(clean_graph(spark, root)))


def task_ancestors(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return graph.ancestors(clean_graph(spark, root))


def cycle_tasks(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return graph.cycle_groups(graph.cyclic_core(clean_graph(spark, root)))


def task_levels(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    edges = checkpoint_save(clean_graph(spark, root), "graph")
    return graph.dependency_levels(task_ids(spark, root), edges)


def task_components(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return graph.weak_components(task_ids(spark, root), clean_graph(spark, root))


def minimal_task_graph(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return graph.without_implied_edges(clean_graph(spark, root))


# ---- questions ---------------------------------------------------------------

def shortest_paths(spark: SparkSession, root: str) -> DataFrame:
    return _graph_and_paths(spark, root)[1]


def path_vertices(spark: SparkSession, root: str) -> DataFrame:
    paths = shortest_paths(spark, root)
    exploded = paths.select("question_id", "path", F.posexplode("path").alias("position", "task_id"))
    return exploded.where(F.col("position") >= 1).select(
        "question_id", "path", F.col("position").cast("int").alias("position"), "task_id"
    )


def ordering_counts(spark: SparkSession, root: str) -> DataFrame:
    return orderings.ordering_counts(_blocks(spark, root))


def path_orderings(spark: SparkSession, root: str) -> DataFrame:
    return orderings.path_orderings(_blocks(spark, root))


def path_orderings_wide(spark: SparkSession, root: str) -> DataFrame:
    blocks = checkpoint_save(_blocks(spark, root), "blocks")
    return orderings.wide_steps(orderings.path_orderings(blocks), orderings.step_width(blocks))


def ragged_union(spark: SparkSession, root: str) -> DataFrame:
    blocks = checkpoint_save(_blocks(spark, root), "blocks")
    return orderings.wide_steps(orderings.path_orderings(blocks), orderings.step_width(blocks), keep=())


def reachable_tasks(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return graph.reachable(clean_graph(spark, root), answerable_questions(spark, root))


def required_tasks(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return required_by(answerable_questions(spark, root), checkpoint_save(clean_graph(spark, root), "graph"))


def required_levels(required: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Levels of the required tasks of questions without a cycle among them, and the edges between those tasks."""
    required = checkpoint_save(required, "required")
    inner = orderings.inner_edges(edges, required)
    levels = graph.dependency_levels(required, inner, by=("question_id",))
    cyclic = levels.where(F.col("level").isNull()).select("question_id").distinct()
    return levels.join(cyclic, on="question_id", how="left_anti"), inner


def task_order(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    edges = checkpoint_save(clean_graph(spark, root), "graph")
    required = required_by(answerable_questions(spark, root), edges)
    return orderings.positions_in_order(required_levels(required, edges)[0])


def all_question_paths(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return graph.simple_paths(clean_graph(spark, root), answerable_questions(spark, root))


def question_critical_path(spark: SparkSession, root: str) -> DataFrame:
    """The longest chain of required tasks that ends at the goal of each answered question."""
    edges, paths = _graph_and_paths(spark, root)
    levels, inner = required_levels(required_by(answerable_questions(spark, root), edges), edges)
    answered = levels.join(paths.select("question_id").distinct(), "question_id", "left_semi")
    chains = graph.longest_chains(answered, inner, by=("question_id",))
    goals = answerable_questions(spark, root).select("question_id", F.col("goal_id").alias("task_id"))
    return chains.join(goals, ["question_id", "task_id"], "left_semi").select("question_id", F.size("chain").alias("length"), "chain")


def valid_path_orderings(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    edges, paths = _graph_and_paths(spark, root)
    required = checkpoint_save(required_by(answerable_questions(spark, root), edges), "required")
    blocks = orderings.possible_blocks(orderings.path_blocks(paths, prerequisites(edges)), required)
    return orderings.valid_orderings(orderings.path_orderings(blocks), required, edges)


def question_answers(spark: SparkSession, root: str) -> DataFrame:
    edges, paths = _graph_and_paths(spark, root)
    counts = orderings.ordering_counts(orderings.path_blocks(paths, prerequisites(edges)))
    # NULL if the orderings of any path, or all together, are too many for a long.
    total = F.when(F.count("ordering_count") == F.count(F.lit(1)), F.try_sum("ordering_count"))
    summary = paths.join(counts, on=["question_id", "path"]).groupBy("question_id").agg(
        F.min("hops").alias("hops"), F.count(F.lit(1)).alias("path_count"), total.alias("ordering_count")
    )
    return graph_checks.question_status(scanned_questions(spark, root), task_ids(spark, root), summary)

