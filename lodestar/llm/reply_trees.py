"""Chat formatting of reply trees: every root-to-leaf path becomes one conversation.

Paths are found by self-joins that double their reach: after k joins each leaf
is paired with its 2**k nearest ancestors. Branches of a tree are ranked by
their mean message score. The template marks turns with control strings. The
same strings inside a text are escaped, so that a reader gets every text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.groups import saved

TURN, END = "<|im_start|>", "<|im_end|>\n"
LINE = "<|line|>"  # a line break inside a role


def escape(text: Column) -> Column:
    """Break up every ``<|``: one more backslash goes between the two characters."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def leaf_paths(messages: DataFrame) -> DataFrame:
    """``messages`` has unique ``id`` and ``parent``; returns ``leaf``, ``id`` and ``above`` (distance from the leaf).

    A parent that is no message counts as none. Messages that only lead into a
    reply cycle have no root, and their paths are left out.
    """
    known = messages.select(F.col("id").alias("parent"))
    up = saved(messages.select("id", "parent").join(known, "parent").select("id", F.col("parent").alias("up")), "replies")
    inner = up.select(F.col("up").alias("id")).distinct()
    paths = saved(
        messages.join(inner, "id", "left_anti").select(F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("above")),
        "paths",
    )
    roots = messages.join(up, "id", "left_anti").select("id")
    reach, limit = 1, messages.count()
    while reach <= limit and not up.isEmpty():
        further = paths.join(up, "id").select("leaf", F.col("up").alias("id"), F.col("above") + reach)
        paths = saved(paths.union(further), "paths")
        up = saved(up.join(up.toDF("up", "next"), "up").select("id", F.col("next").alias("up")), "replies")
        reach *= 2
    return paths.join(paths.join(roots, "id").select("leaf", F.col("id").alias("root")), "leaf")


def format_reply_trees(messages: DataFrame, best: int | None = None) -> DataFrame:
    """Format the paths of reply trees as conversations.

    ``messages``: unique ``id``, ``parent``, ``role``, ``text``, ``score``. Null
    roles and texts count as empty, null scores as 0. Returns ``root``, ``leaf``,
    ``branch`` (1 for the best-scored path of a tree, ties to the smaller leaf),
    ``formatted``, and ``loss_spans``: the code-point ranges of assistant texts.
    ``best`` keeps only that many branches of each tree.
    """
    steps = leaf_paths(messages).join(messages.select("id", "role", "text", "score"), "id")
    ranks = (
        steps.groupBy("root", "leaf")
        .agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("score"))
        .withColumn("branch", F.row_number().over(Window.partitionBy("root").orderBy(F.desc("score"), "leaf")))
    )
    if best is not None:
        ranks = ranks.where(F.col("branch") <= best)
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(TURN), F.regexp_replace(escape(role), "\n", LINE), F.lit("\n"))
    turns = steps.select(
        "leaf", "above", "role", head.alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body")
    ).withColumn("length", F.length("head") + F.length("body") + len(END))
    before = Window.partitionBy("leaf").orderBy(F.desc("above")).rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn(
        "start", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long") + F.length("head")
    )
    turn = F.struct("start", F.length("body").cast("long").alias("length"), "role", "head", "body")
    merged = turns.groupBy("leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    pieces = F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END)))
    spoken = F.transform(
        F.filter("turns", lambda t: F.coalesce(t["role"] == "assistant", F.lit(False))),
        lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")),
    )
    return merged.join(ranks, "leaf").select(
        "root", "leaf", "branch", F.array_join(pieces, "").alias("formatted"), spoken.alias("loss_spans")
    )


def read_turns(formatted: Column) -> Column:
    """Turns of a formatted conversation, as ``role`` and ``text`` with the escapes undone."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda piece: piece != "")
    return F.transform(
        pieces,
        lambda piece: F.struct(
            unescape(F.replace(F.substring_index(F.substr(piece, F.lit(len(TURN) + 1)), "\n", 1), F.lit(LINE), F.lit("\n"))).alias("role"),
            unescape(F.substr(piece, F.instr(piece, "\n") + 1)).alias("text"),
        ),
    )


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, with the escapes undone."""
    return F.array_join(
        F.transform(
            spans,
            lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))),
        ),
        "",
    )
