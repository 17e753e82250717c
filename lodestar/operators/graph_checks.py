"""Validation side tables for the task jobs: bad relation lines and question status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.sources.tasks import parse_relation

BLOCK_ROWS = 100_000


def relation_problems(lines: DataFrame, tasks: DataFrame) -> DataFrame:
    """Every relation line that does not become a clean edge, with the first reason.

    Reasons in order: ``malformed``, ``unknown_task``, ``self_loop``, ``repeated``.
    Of the good lines of one (src, dst) pair, the smallest stored text stays
    valid and all others are repeats. Repeats are counted from aggregates (one
    row per distinct line text), so a line repeated millions of times is never
    one group in one task.
    """
    src, dst = parse_relation(F.col("relation"))
    parsed = lines.select("relation", src.alias("src"), dst.alias("dst"))
    ids = tasks.select("task_id")
    # Malformed lines share a NULL key, so they stay out of the joins.
    whole = F.col("src").isNotNull() & F.col("dst").isNotNull()
    malformed = parsed.where(~whole).select("relation", "src", "dst", F.lit("malformed").alias("reason"))
    flagged = parsed.where(whole).join(
        ids.select(F.col("task_id").alias("src"), F.lit(True).alias("src_known")), on="src", how="left"
    ).join(ids.select(F.col("task_id").alias("dst"), F.lit(True).alias("dst_known")), on="dst", how="left")
    reason = (
        F.when(F.col("src_known").isNull() | F.col("dst_known").isNull(), F.lit("unknown_task"))
        .when(F.col("src") == F.col("dst"), F.lit("self_loop"))
    )
    with_reason = flagged.select("relation", "src", "dst", reason.alias("reason"))
    bad = with_reason.where(F.col("reason").isNotNull())
    good = with_reason.where(F.col("reason").isNull())
    per_text = good.groupBy("src", "dst", "relation").agg(F.count(F.lit(1)).alias("n"))
    kept_text = per_text.groupBy("src", "dst").agg(F.min("relation").alias("kept"))
    repeats = per_text.join(kept_text, on=["src", "dst"]).select(
        "relation",
        "src",
        "dst",
        (F.col("n") - F.when(F.col("relation") == F.col("kept"), 1).otherwise(0)).alias("n"),
    )
    # Copies are written in blocks, so a line repeated very often is many tasks' work.
    blocks = repeats.where(F.col("n") > 0).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.expr(f"(n - 1) div {BLOCK_ROWS}")))
    ).repartition("relation", "block")
    copies = F.least(F.col("n") - F.col("block") * BLOCK_ROWS, F.lit(BLOCK_ROWS)).cast("int")
    repeated = blocks.select("relation", "src", "dst", F.explode(F.array_repeat(F.lit("repeated"), copies)).alias("reason"))
    return malformed.unionByName(bad).unionByName(repeated)


def question_status(questions: DataFrame, tasks: DataFrame, summary: DataFrame) -> DataFrame:
    """One row per question: parse/task/reachability status and answer sizes.

    ``summary``: ``question_id, hops, path_count, ordering_count`` of answered questions.
    """
    ids = tasks.select("task_id")
    flagged = questions.join(
        ids.select(F.col("task_id").alias("start_id"), F.lit(True).alias("start_known")), on="start_id", how="left"
    ).join(ids.select(F.col("task_id").alias("goal_id"), F.lit(True).alias("goal_known")), on="goal_id", how="left")
    joined = flagged.join(summary, on="question_id", how="left")
    status = (
        F.when(F.col("start_id").isNull() | F.col("goal_id").isNull(), F.lit("unparsed"))
        .when(F.col("start_known").isNull() | F.col("goal_known").isNull(), F.lit("unknown_task"))
        .when(F.col("path_count").isNull(), F.lit("unreachable"))
        .otherwise(F.lit("answered"))
    )
    answered = status == F.lit("answered")
    return joined.select(
        "question_id",
        "start_id",
        "goal_id",
        status.alias("status"),
        F.when(answered, F.col("hops")).cast("int").alias("hops"),
        F.when(answered, F.col("path_count")).cast("long").alias("path_count"),
        F.when(answered, F.col("ordering_count")).cast("long").alias("ordering_count"),
    )
