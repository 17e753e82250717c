"""Reading named Parquet tables with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in folder ``root`` (a Parquet file or folder)."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType, *, strip_names: bool = False) -> DataFrame:
    """Read Parquet at ``path`` into exactly ``schema``.

    Only the file footers are consulted (no data is sampled). Column names may
    be matched after stripping white space around them. A missing required
    column raises instead of silently becoming NULL.
    """
    found = spark.read.parquet(path)
    by_name = {(f.name.strip() if strip_names else f.name): f.name for f in found.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in by_name]
    if missing:
        raise ValueError(f"table at {path} lacks required column(s): {', '.join(missing)}")
    return found.select([found[by_name[f.name]].cast(f.dataType).alias(f.name) for f in schema.fields])
