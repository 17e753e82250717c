"""Session-level helpers: shared checkpoint folder and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count of a side that operators broadcast on their own. Sides are
# only broadcast when their row count is known (counted or bounded by a counted
# table); above this they take a shuffled join instead.
MAX_BROADCAST_ROWS = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job scratch tables.

    Read from ``spark.checkpoint.dir``; it must name storage every executor can
    reach, so nothing here falls back to a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(e.g. an HDFS or object-store folder) before running iterative jobs"
        )
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder under the shared folder for one run's tables.

    The folder is deleted when the Spark application ends.
    """
    path = "/".join([shared_dir(spark), "lodestar", *parts, uuid.uuid4().hex])
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return path


def broadcast_if_small(df: DataFrame, row_bound: int | None) -> DataFrame:
    """Broadcast ``df`` when a proven row bound is under the broadcast limit.

    ``row_bound`` must come from an actual count of ``df`` or of a table that
    bounds it; ``None`` means unknown, in which case Spark (and AQE) decide.
    """
    if row_bound is not None and row_bound <= MAX_BROADCAST_ROWS:
        return F.broadcast(df)
    return df
