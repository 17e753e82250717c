"""Queries over a folder of tables: each applies one operator to a whole table.

The operators keep their own general results. The functions here read a table
by name, run its operator with production settings and derive a compact row per
document, page, chat or vector from what the operator returned or wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm import language
from lodestar.llm.contamination import benchmark_overlap
from lodestar.llm.fill_middle import fill_in_middle, restore
from lodestar.llm.grammar_store import read_tokens, write_tokens
from lodestar.llm.groups import saved
from lodestar.llm.histogram_sort import balanced_shards
from lodestar.llm.near_duplicates import near_duplicates
from lodestar.llm.neighbours import nearest_vectors
from lodestar.llm.packing import pack_documents
from lodestar.llm.personal_data import BASE_KINDS, find_personal_data
from lodestar.llm.quality import score_documents, train
from lodestar.llm.ranked_search import best_documents
from lodestar.llm.reply_trees import format_reply_trees, read_loss_text, read_turns
from lodestar.llm.tokens import default_tokenizer
from lodestar.llm.warc import read_archives, write_archives
from lodestar.session import scratch_path
from lodestar.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def document_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of four words."""
    found = near_duplicates(_table(spark, folder, "documents"), shingle_size=4)
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept"
    )


def document_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    found = benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        "contaminated",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``), write them, and digest what is read back.

    Each turn replies to the one before it. Turns of equal number go by role and text.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    messages = saved(turns.select("conv_id", "role", "text", place.alias("place")), "messages").select(
        F.struct("conv_id", "place").alias("id"),
        F.struct("conv_id", (F.col("place") - 1).alias("place")).alias("parent"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )
    written = saved(format_reply_trees(messages), "conversations")
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        written.withColumn("turns", read_turns(F.col("formatted")))
        .withColumn("loss", read_loss_text(F.col("formatted"), F.col("loss_spans")))
        .select(
            F.col("root.conv_id").alias("conv_id"),
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts side by side.

    The sort key is a hash of the text whose low 24 bits come from the id, so
    that a text with very many copies can still be divided.
    """
    text = F.coalesce("text", F.lit(""))
    low = (1 << 24) - 1
    key = F.xxhash64(text).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit(low)))
    documents = _table(spark, folder, "documents").select(
        "doc_id", text.alias("text"), key.alias("key"), (F.octet_length(text) + 16).cast("long").alias("size")
    )
    return balanced_shards(documents, "key", "size", 40).select(
        "doc_id",
        "size",
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, and list the records that are read back."""
    path = scratch_path(spark, "archives")
    write_archives(_table(spark, folder, "pages"), path, "page_id", "url", "html")
    return (
        read_archives(spark, path)
        .where("kind != 'gap'")
        .select(
            F.expr("try_cast(record_id as long)").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            F.col("kind").alias("record_type"),
            F.col("refers_to").cast("long").alias("refers_to"),
        )
    )


def stored_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Store the token ids of every document as grammars, and list the documents that are read back."""
    path = scratch_path(spark, "tokens")
    write_tokens(_table(spark, folder, "documents"), path, default_tokenizer())
    return read_tokens(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of 4096 token ids, a row for each piece."""
    return pack_documents(_table(spark, folder, "documents"), default_tokenizer()).select(
        F.col("id").alias("doc_id"),
        "start",
        "length",
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


GOOD_FROM = 0.3  # least score of a document that counts as good


def held_out():
    """A fifth of all documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learnt from labelled documents that are not held out."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    field = train(documents, _table(spark, folder, "labels").where(~held_out()), "doc_id", "text", "quality")
    return score_documents(documents.withColumn("held_out", held_out()), field).select(
        "doc_id", "held_out", "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return nearest_vectors(_table(spark, folder, "embeddings")).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    found = find_personal_data(_table(spark, folder, "documents"), keep=["doc_id"])
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(named("base"), 256).alias("base_sha256"), named("spans").alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of those that state one."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    left_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.train(documents.where(~left_out), "text", "lang")
    found = language.with_language(documents.select("doc_id", "text", left_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", F.col("language.name").alias("lang_pred"), F.col("language.probability").alias("score"))


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best-scoring documents of every benchmark item."""
    found = best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, as digests of the output and of the text restored from it."""
    moved = fill_in_middle(_table(spark, folder, "documents").select("doc_id", "text"), F.col("doc_id")).select("doc_id", "fim.*")
    return moved.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        F.length("prefix").cast("long").alias("prefix_chars"),
        F.length("middle").cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
