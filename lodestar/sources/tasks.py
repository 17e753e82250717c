"""Task lists, prerequisite relations and start/goal questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.sources.tables import read_table

TASK_LIST_SCHEMA = T.StructType([T.StructField("list_id", T.LongType()), T.StructField("task_ids", T.StringType())])
RELATION_SCHEMA = T.StructType([T.StructField("relation", T.StringType())])
QUESTION_SCHEMA = T.StructType(
    [T.StructField("question_id", T.LongType()), T.StructField("question_text", T.StringType())]
)

# A relation line: integer, arrow, integer, white space allowed around each.
RELATION_PATTERN = r"^\s*([0-9]+)\s*->\s*([0-9]+)\s*$"
# A token that names a task.
TASK_ID_PATTERN = r"^[0-9]+$"
# The value after a question label runs to the end of its line.
START_LABEL_PATTERN = r"(?i)starting\s+task\s*:[ \t]*([^\r\n]*)"
GOAL_LABEL_PATTERN = r"(?i)goal\s+task\s*:[ \t]*([^\r\n]*)"


def read_task_lists(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, TASK_LIST_SCHEMA)


def read_relations(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, RELATION_SCHEMA)


def read_questions(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, QUESTION_SCHEMA)


def _integer(text: F.Column) -> F.Column:
    """A decimal integer token as bigint; NULL if malformed or too large."""
    return F.when(text.rlike(TASK_ID_PATTERN), text.try_cast("long"))


def scan_task_list(lines: DataFrame) -> DataFrame:
    """Distinct task ids over all comma-separated lines."""
    tokens = lines.select(F.explode(F.split(F.col("task_ids"), ",")).alias("token"))
    task_id = _integer(F.regexp_replace(F.col("token"), r"^\s+|\s+$", ""))
    return tokens.select(task_id.alias("task_id")).where(F.col("task_id").isNotNull()).distinct()


def parse_relation(relation: F.Column) -> tuple[F.Column, F.Column]:
    """(src, dst) of a relation line; both NULL unless it is well formed."""
    well_formed = relation.rlike(RELATION_PATTERN)
    src = F.when(well_formed, _integer(F.regexp_extract(relation, RELATION_PATTERN, 1)))
    dst = F.when(well_formed, _integer(F.regexp_extract(relation, RELATION_PATTERN, 2)))
    return src, dst


def scan_edge_list(relations: DataFrame) -> DataFrame:
    """One (src, dst) edge per well-formed relation line, repeats included."""
    src, dst = parse_relation(F.col("relation"))
    edges = relations.select(src.alias("src"), dst.alias("dst"))
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def _labelled_id(text: F.Column, pattern: str) -> F.Column:
    value = F.regexp_replace(F.regexp_extract(text, pattern, 1), r"\s+$", "")
    return F.when(text.rlike(pattern), _integer(value))


def scan_questions(questions: DataFrame) -> DataFrame:
    """Start and goal ids of each question text; NULL where absent or malformed."""
    text = F.col("question_text")
    return questions.select(
        "question_id",
        _labelled_id(text, START_LABEL_PATTERN).alias("start_id"),
        _labelled_id(text, GOAL_LABEL_PATTERN).alias("goal_id"),
    )


# ---- plain-text files --------------------------------------------------------------

def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line`` over text files: files by path, lines in file order, from 0.

    Lines are numbered within the block of a file that one task reads, and the
    blocks by the line counts of those before them.
    """
    block = ["_file", "_start"]
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_place"),
        F.col("value").alias("line"),
    )
    sizes = lines.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    before = Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*block, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    number = F.col("_offset") + F.col("_place") - F.col("_first")
    return lines.join(offsets, on=block).select(number.cast("long").alias("line_no"), "line")


def read_task_list_text(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated task-list files as ``list_id, task_ids``: one list per line, numbered."""
    lines = _numbered_lines(spark, path)
    return lines.select(F.col("line_no").alias("list_id"), F.col("line").alias("task_ids"))


def read_relations_text(spark: SparkSession, path: str) -> DataFrame:
    """``src->dst`` relation files, one ``relation`` row per line, text unchanged (a CR stays)."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("relation"))


def read_questions_text(spark: SparkSession, path: str) -> DataFrame:
    """Question files, one question per file; ``question_id`` is a 64-bit hash of the file path."""
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("question_id"), F.col("value").alias("question_text")
    )
