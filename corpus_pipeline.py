"""From raw documents to packed training windows.

Each stage takes the documents that the one before it kept. All but the last
return the columns of the documents table, whatever further columns it has and
however these are named; the last returns packed pieces with their token ids.
No stage needs unique ids, and all accept an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.contamination import benchmark_overlap
from lodestar.llm.groups import saved
from lodestar.llm.near_duplicates import near_duplicates
from lodestar.llm.packing import pack_documents
from lodestar.llm.personal_data import find_personal_data, redact
from lodestar.llm.quality import score_documents, train
from lodestar.llm.queries import GOOD_FROM, held_out
from lodestar.llm.tokens import default_tokenizer
from lodestar.sources.tables import table_path


def _as_rows(docs: DataFrame) -> DataFrame:
    """Whole documents in one column ``row``, so that no column of theirs can clash with a stage's own."""
    return docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line field scores as bad; it learns from the labels table.

    A NULL text is scored as an empty one. Repeated rows get equal scores, so all stay or all go.
    """
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(~held_out())
    scored = score_documents(_as_rows(docs), train(docs, labels, "doc_id", "text", "quality"))
    return scored.where(F.col("score") >= GOOD_FROM).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of every near-duplicate group.

    Documents without words, NULL texts included, are like no other and stay. Of
    rows that repeat both id and text, one stays.
    """
    found = near_duplicates(docs)
    # An id may stand on several texts, of which only some repeat another document.
    gone = found.where(~F.col("kept")).select(F.col("id").alias("doc_id"), "text_hash").distinct()
    hashed = _as_rows(docs).withColumn("text_hash", F.xxhash64("text"))
    left = hashed.join(gone, ["doc_id", "text_hash"], "left_anti").select("row.*")
    repeated = docs.groupBy("doc_id").count().where("count > 1")
    return left if repeated.isEmpty() else left.dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth repeats benchmark items.

    A NULL text has no words and stays. Each row is judged by itself.
    """
    found = benchmark_overlap(_as_rows(docs), spark.read.parquet(table_path(sf_dir, "benchmark")), id_column="row")
    return found.where(~F.col("contaminated")).select("id.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of each span of personal data in its place, and correct ``n_chars``.

    A NULL text stays NULL. No document goes.
    """
    found = find_personal_data(_as_rows(docs), keep=["row"])
    text = F.when(F.size("spans") > 0, redact(F.col("row.text"), F.col("spans"))).otherwise(F.col("row.text"))
    clean = found.select("row", text.alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return clean.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into windows of token ids.

    Columns other than id and text are left out. A NULL text is packed as an empty one.
    """
    return pack_documents(docs, default_tokenizer()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
