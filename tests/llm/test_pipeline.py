"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lodestar.llm.groups import saved


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stages_decide_and_keep_clean_documents(spark, sf001, name):
    folder = sf001.replace("sf0.01", name)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.dtypes, [docs.count()]
    for stage, function in corpus_pipeline.STAGES[:-1]:
        docs = saved(function(spark, docs, folder), "test")
        assert docs.dtypes == columns, stage
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[-1] > 0.6 * kept[0]
    assert kept[0] > kept[1] > kept[2] > kept[3] == kept[4]
    assert docs.where("text rlike '[a-z0-9]@[a-z0-9]+[.]example'").isEmpty()
    pieces = corpus_pipeline.pack(spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_a_repeated_id_loses_only_the_text_that_is_a_copy(spark):
    first, second, third = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(3, first), (5, first + " more"), (5, second), (7, third), (7, second + " more"), (7, third), (None, first)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert {tuple(r) for r in left.collect()} == {(3, first), (5, second), (7, third), (None, first)}
    assert left.count() == 4


def test_columns_named_like_those_of_the_stages_are_kept(spark, odd):
    """Every stage returns all further columns unchanged, also for NULL texts and repeated rows."""
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(300)
    names = ["text_hash", "clean_text", "quality_score", "score", "row", "id", "spans", "kept", "clean", "features", "component"]
    extra = docs.select("*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in names])
    extra = saved(extra.unionByName(extra.limit(5)).unionByName(extra.limit(1).withColumn("text", F.lit(None))), "test")
    for stage, function in corpus_pipeline.STAGES[:-1]:
        left = saved(function(spark, extra, odd), "test")
        assert left.dtypes == extra.dtypes, stage
        assert left.count() > 0 and left.where(" or ".join(f"{name} != concat('{name} ', doc_id)" for name in names)).isEmpty(), stage
        assert function(spark, extra.limit(0), odd).count() == 0, stage
    assert corpus_pipeline.pack(spark, extra, odd).select("doc_id").distinct().count() == extra.select("doc_id").distinct().count()
