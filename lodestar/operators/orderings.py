"""Run orders of shortest paths: permutations of prerequisites, expanded.

An ordering of path v0..vk is one permutation of v1's direct prerequisites,
then one of v2's, ..., then the goal. Rather than joining position by
position, each ordering is numbered: index n of a path decodes in mixed radix
(d1!, ..., dk!) into one permutation number per block, and each permutation
number decodes into an order with the factorial number system. Expansion is
an ``explode`` of index ranges; ranges are cut into blocks and spread over
tasks first, so a path with millions of orderings is not one task's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Orderings produced by one task from one block of indices.
EXPAND_BLOCK = 4096
MIN_WIDE_STEPS = 13


def nth_permutation(items: Column, index: Column) -> Column:
    """Permutation number ``index`` (0-based, lexicographic by position) of ``items``."""
    n = F.size(items)

    def step(acc, i):
        radix = F.factorial(n - i - 1)
        pick = (acc["rest"] / radix).cast("int")
        chosen = F.get(acc["pool"], pick)
        return F.struct(
            F.filter(acc["pool"], lambda _x, p: p != pick).alias("pool"),
            F.concat(acc["out"], F.array(chosen)).alias("out"),
            (acc["rest"] % radix).alias("rest"),
        )

    start = F.struct(items.alias("pool"), F.slice(items, 1, 0).alias("out"), index.cast("long").alias("rest"))
    positions = F.sequence(F.lit(0), n - 1)
    return F.when(n == 0, items).otherwise(F.aggregate(F.when(n > 0, positions), start, step, lambda acc: acc["out"]))


def permutation_count(items: Column) -> Column:
    """n! for n items; NULL above 20 items, where it exceeds a long."""
    return F.factorial(F.size(items))


def countable(count: Column, name: Column, what: str) -> Column:
    """``count``, or an error that names the row whose orders cannot all be listed."""
    return F.coalesce(count, F.raise_error(F.concat(F.lit(f"too many orders to list for {what} "), name)))


def explode_indices(df: DataFrame, count: str, out: str = "index") -> DataFrame:
    """One row per ``index`` in 0..count-1 of each row, spread over tasks by block."""
    blocks = F.sequence(F.lit(0), ((F.col(count) + EXPAND_BLOCK - 1) / EXPAND_BLOCK).cast("long") - 1)
    with_blocks = df.where(F.col(count) > 0).select("*", F.explode(blocks).alias("_block"))
    spread = with_blocks.repartition(*[F.col(c) for c in df.columns], F.col("_block"))
    first = F.col("_block") * EXPAND_BLOCK
    last = F.least(first + EXPAND_BLOCK, F.col(count)) - 1
    return spread.select(*df.columns, F.explode(F.sequence(first, last)).alias(out))


def prerequisite_permutations(tasks: DataFrame, prerequisites: DataFrame) -> DataFrame:
    """Every order of each task's direct prerequisites (d! rows; one empty row for none)."""
    lists = tasks.select("task_id").join(prerequisites, on="task_id", how="left").select(
        "task_id", F.coalesce(F.col("prerequisites"), F.array().cast("array<bigint>")).alias("prerequisites")
    )
    count = permutation_count(F.col("prerequisites"))
    counted = lists.withColumn("n", countable(count, F.col("task_id").cast("string"), "task"))
    expanded = explode_indices(counted, "n")
    return expanded.select("task_id", nth_permutation(F.col("prerequisites"), F.col("index")).alias("permutation"))


def path_blocks(paths: DataFrame, prerequisites: DataFrame) -> DataFrame:
    """``question_id, path, blocks``: each path task's sorted prerequisites, in path order."""
    vertices = paths.select("question_id", "path", F.posexplode("path").alias("position", "task_id")).where(
        F.col("position") >= 1
    )
    with_prereqs = vertices.join(prerequisites, on="task_id", how="left")
    grouped = with_prereqs.groupBy("question_id", "path").agg(
        F.array_sort(F.collect_list(F.struct("position", "prerequisites"))).alias("parts")
    )
    blocks = F.transform(F.col("parts"), lambda p: F.coalesce(p["prerequisites"], F.array().cast("array<bigint>")))
    with_blocks = grouped.select("question_id", "path", blocks.alias("blocks"))
    zero_hop = paths.where(F.size("path") == 1).select(
        "question_id", "path", F.array().cast("array<array<bigint>>").alias("blocks")
    )
    return with_blocks.unionByName(zero_hop)


def ordering_count(blocks: Column) -> Column:
    """Product of d! over the blocks; 1 for none, NULL if it exceeds a long."""
    return F.aggregate(blocks, F.lit(1).cast("long"), lambda acc, b: F.try_multiply(acc, F.factorial(F.size(b))))


def ordering_counts(blocks: DataFrame) -> DataFrame:
    return blocks.select("question_id", "path", ordering_count(F.col("blocks")).alias("ordering_count"))


def _decode_ordering(blocks: Column, index: Column, goal: Column) -> Column:
    """Steps of ordering ``index``: mixed-radix digits, one permutation per block."""
    reversed_blocks = F.reverse(blocks)
    start = F.struct(index.cast("long").alias("rest"), F.array().cast("array<array<bigint>>").alias("parts"))

    def step(acc, b):
        radix = F.factorial(F.size(b))
        digit = acc["rest"] % radix
        return F.struct(
            (acc["rest"] / radix).cast("long").alias("rest"),
            F.concat(F.array(nth_permutation(b, digit)), acc["parts"]).alias("parts"),
        )

    parts = F.aggregate(reversed_blocks, start, step, lambda acc: acc["parts"])
    return F.concat(F.flatten(parts), F.array(goal))


def path_orderings(blocks: DataFrame) -> DataFrame:
    """``question_id, path, steps``: every ordering of every path."""
    count = ordering_count(F.col("blocks"))
    counted = blocks.withColumn("n", countable(count, F.array_join("path", "->"), "path"))
    expanded = explode_indices(counted, "n")
    goal = F.element_at(F.col("path"), -1)
    return expanded.select("question_id", "path", _decode_ordering(F.col("blocks"), F.col("index"), goal).alias("steps"))


def possible_blocks(blocks: DataFrame, required: DataFrame) -> DataFrame:
    """Paths whose orderings hold each required task of the question once and nothing else.

    All orderings of a path have the same tasks, so this is settled before any is expanded.
    """
    needed = required.groupBy("question_id").agg(F.array_sort(F.collect_set("task_id")).alias("required"))
    steps = F.concat(F.flatten("blocks"), F.array(F.element_at("path", -1)))
    return blocks.join(needed, on="question_id").where(F.array_sort(steps) == F.col("required")).drop("required")


def step_width(blocks: DataFrame) -> int:
    """Length of the longest ordering (at least 13), from the sizes of the path blocks."""
    longest = blocks.agg(F.max(F.size(F.flatten("blocks")) + 1)).first()[0] or 0
    return max(MIN_WIDE_STEPS, int(longest))


def inner_edges(graph: DataFrame, required: DataFrame) -> DataFrame:
    """``question_id, src, dst``: edges between required tasks of one question.

    The join starts from ``dst``: a task has few prerequisites, while a shared
    task can be the prerequisite of very many.
    """
    into = graph.join(required.withColumnRenamed("task_id", "dst"), on="dst")
    return into.join(required.withColumnRenamed("task_id", "src"), on=["question_id", "src"]).select("question_id", "src", "dst")


def wide_steps(orderings: DataFrame, width: int | None = None, keep: tuple[str, ...] = ("question_id", "path")) -> DataFrame:
    """Orderings as ``step_1 .. step_W`` columns, NULL past an ordering's end.

    ``W`` is the longest ordering's length (at least 13) unless given; finding it
    is one aggregate over the orderings.
    """
    if width is None:
        longest = orderings.agg(F.max(F.size("steps"))).first()[0] or 0
        width = max(MIN_WIDE_STEPS, int(longest))
    keep_cols = [F.array_join("path", ",").alias("path") if c == "path" else F.col(c) for c in keep]
    steps = [F.get(F.col("steps"), i).alias(f"step_{i + 1}") for i in range(width)]
    return orderings.select(*keep_cols, *steps)


def valid_orderings(orderings: DataFrame, required: DataFrame, graph: DataFrame) -> DataFrame:
    """Orderings that hold each required task once, nothing else, and respect every required edge.

    A question's required tasks and the edges among them become two arrays on
    one row per question, joined to its orderings; the checks are array
    expressions on each ordering row.
    """
    req_sets = required.groupBy("question_id").agg(F.collect_set("task_id").alias("required"))
    req_edges = inner_edges(graph, required).groupBy("question_id").agg(F.collect_list(F.struct("src", "dst")).alias("edges"))
    per_question = req_sets.join(req_edges, on="question_id", how="left")
    checked = orderings.join(per_question, on="question_id", how="inner")
    steps = F.col("steps")
    exact_set = (
        (F.size(steps) == F.size("required"))
        & (F.size(F.array_distinct(steps)) == F.size(steps))
        & (F.size(F.array_except(steps, F.col("required"))) == 0)
    )
    ordered = F.coalesce(
        F.forall(F.col("edges"), lambda e: F.array_position(steps, e["src"]) < F.array_position(steps, e["dst"])),
        F.lit(True),
    )
    return checked.where(exact_set & ordered).select("question_id", "path", "steps")


def positions_in_order(levels: DataFrame) -> DataFrame:
    """Position 1.. of each question's tasks by (level, task_id)."""
    order = Window.partitionBy("question_id").orderBy("level", "task_id")
    return levels.select("question_id", F.row_number().over(order).cast("long").alias("position"), "task_id", "level")


def stack_step_tables(tables: list[DataFrame]) -> DataFrame | None:
    """Stack step tables of different widths by position (``step_1 .. step_N``).

    Narrower tables get NULL steps past their width; rows are kept as they are
    (UNION ALL). ``None`` for an empty list.
    """
    if not tables:
        return None
    stacked = tables[0]
    for table in tables[1:]:
        stacked = stacked.unionByName(table, allowMissingColumns=True)
    steps = sorted((c for c in stacked.columns if c.startswith("step_")), key=lambda c: int(c.split("_", 1)[1]))
    others = [c for c in stacked.columns if not c.startswith("step_")]
    return stacked.select(*others, *steps)
