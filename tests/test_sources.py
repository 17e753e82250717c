"""Readers: dirty values, text files, CSV and JSON round trips."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lodestar.functions.coordinates import parse_decimal
from lodestar.plans import geo, tasks
from lodestar.sources import tasks as task_sources
from lodestar.sources.pois import RAW_POI_SCHEMA
from lodestar.sources.records import read_csv_table, read_json_records, write_json_records
from lodestar.sources.tables import table_path


@pytest.fixture(scope="module")
def root():
    from tests.conftest import data_root

    return os.path.join(data_root(), "sf0.001")


def test_coordinate_text(spark):
    values = [" 45.5", "45.500 ", "\t-7\r", "+3e2", "1e400", "NaN", "n/a", "45,1203", "-", "?", "", " ", None, "0", "1.", ".5"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.x for r in df.select(parse_decimal(F.col("v")).alias("x")).collect()]
    assert got == [45.5, 45.5, -7.0, 300.0, None, None, None, None, None, None, None, None, None, 0.0, None, None]


def test_relation_and_question_text(spark):
    rel = spark.createDataFrame(
        [(v,) for v in ["1->2", " 3 -> 4 ", "5->6\r", "12->", "->5", "3=>4", "1->2->3", "", "# note", "x->1"]],
        "relation string",
    )
    assert [tuple(r) for r in task_sources.scan_edge_list(rel).collect()] == [(1, 2), (3, 4), (5, 6)]
    texts = [
        "starting task: 10\ngoal task: 20",
        "Starting Task:  11\r\nGoal Task: 21\r\n",
        "  starting task:12\n\ngoal task:   22\n",
        "starting task: t13\ngoal task: 23",
        "starting task: 14",
    ]
    q = spark.createDataFrame(list(enumerate(texts)), "question_id long, question_text string")
    got = [(r.start_id, r.goal_id) for r in task_sources.scan_questions(q).orderBy("question_id").collect()]
    assert got == [(10, 20), (11, 21), (12, 22), (None, 23), (14, None)]


def test_task_list_tokens(spark):
    lines = spark.createDataFrame([(0, "1, 2,,3 \n"), (1, " 3,4\t,x,5")], "list_id long, task_ids string")
    assert sorted(r.task_id for r in task_sources.scan_task_list(lines).collect()) == [1, 2, 3, 4, 5]


def test_text_files_give_the_same_graph(spark, root, tmp_dir):
    spark.read.parquet(table_path(root, "task_list")).select("task_ids").write.text(f"{tmp_dir}/lists")
    spark.read.parquet(table_path(root, "task_relations")).write.text(f"{tmp_dir}/relations")
    questions = spark.read.parquet(table_path(root, "task_questions"))
    questions.repartition("question_id").write.partitionBy("question_id").text(f"{tmp_dir}/questions")
    ids = task_sources.scan_task_list(task_sources.read_task_list_text(spark, f"{tmp_dir}/lists"))
    assert sorted(r[0] for r in ids.collect()) == sorted(r[0] for r in tasks.task_list_scan(spark, root).collect())
    edges = task_sources.scan_edge_list(task_sources.read_relations_text(spark, f"{tmp_dir}/relations"))
    assert Counter(map(tuple, edges.collect())) == Counter(map(tuple, tasks.edge_list_scan(spark, root).collect()))
    asked = task_sources.scan_questions(task_sources.read_questions_text(spark, f"{tmp_dir}/questions"))
    want = tasks.question_scan(spark, root)
    assert Counter((r.start_id, r.goal_id) for r in asked.collect()) == Counter((r.start_id, r.goal_id) for r in want.collect())
    numbered = task_sources.read_task_list_text(spark, f"{tmp_dir}/lists")
    assert sorted(r.list_id for r in numbered.collect()) == list(range(numbered.count()))


def test_lines_are_numbered_in_file_order(spark, tmp_dir):
    for name, text in (("b.txt", "4,5\n\n6"), ("a.txt", "1\n2,3\n"), ("c.txt", "")):
        with open(f"{tmp_dir}/{name}", "w") as file:
            file.write(text)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (usual, "3b"):  # whole files, then several blocks for each
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            lines = sorted(tuple(r) for r in task_sources.read_task_list_text(spark, tmp_dir).collect())
            assert lines == [(0, "1"), (1, "2,3"), (2, "4,5"), (3, ""), (4, "6")]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_csv_round_trip(spark, root, tmp_dir):
    raw = spark.read.parquet(table_path(root, "poi_list"))
    raw.select(*[F.col(c).alias(f" {c} ") for c in raw.columns]).write.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(
        tmp_dir + "/csv"
    )
    back = read_csv_table(spark, tmp_dir + "/csv", RAW_POI_SCHEMA)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, raw.collect()))


def test_json_round_trip(spark, root, tmp_dir):
    stats = geo.poi_stats(spark, root)
    write_json_records(stats, tmp_dir + "/json")
    back = read_json_records(spark, tmp_dir + "/json")
    assert sorted(back.columns) == sorted(stats.columns)
    key = lambda r: (r["poi_id"] or "",)
    a = sorted((r.asDict() for r in stats.collect()), key=key)
    b = sorted((r.asDict() for r in back.collect()), key=key)
    for x, y in zip(a, b):
        for k, v in x.items():
            assert (v is None and y[k] is None) or y[k] == pytest.approx(v)
