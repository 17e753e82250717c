"""Keeping labelled requests current while points of interest are added in batches.

The labelled table is partitioned by area (a coarse grid). A new POI changes only
requests that are at least as near to it as to their present POI, so a batch

1. picks the areas it can reach at all, from the largest distance of each area,
2. measures the requests of those areas against the batch alone, and
3. labels anew only the requests it takes over, ties with, or renames.

Only areas that hold such a request are written. As elsewhere, new rows are
staged first and then swapped in, a rerun after a stop uses the staged rows, and
a batch that is already merged is skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.coordinates import planar_distance
from lodestar.operators import dedup, nearest
from lodestar.plans import storage
from lodestar.plans.incremental import overwrite_partitions
from lodestar.plans.stages import StageStore
from lodestar.sources.pois import parse_pois
from lodestar.sources.requests import LABELLED_SCHEMA, REQUEST_COLUMNS

AREA_SIDE = 5.0  # degrees
# Areas beyond these numbers north or south and east or west are one, so their count is bounded.
OUTER_ROW, OUTER_COLUMN = 20, 40
NO_AREA = "none"

LABEL_COLUMNS = (*REQUEST_COLUMNS, "poi_id", "distance")
_TABLE_SCHEMA = f"{LABELLED_SCHEMA}, area string"


def _step(coordinate: Column, outer: int) -> Column:
    """Number of the area row or column that holds a coordinate."""
    return F.floor(F.greatest(F.least(coordinate / AREA_SIDE, F.lit(float(outer))), F.lit(float(-outer)))).cast("int")


def _with_area(rows: DataFrame) -> DataFrame:
    name = F.concat_ws("_", _step(F.col("latitude"), OUTER_ROW), _step(F.col("longitude"), OUTER_COLUMN))
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return rows.withColumn("area", F.when(located, name).otherwise(F.lit(NO_AREA)))


def _extents(rows: DataFrame) -> DataFrame:
    """``area`` and the bounds of its rows' coordinates."""
    return _with_area(rows).where(F.col("area") != NO_AREA).groupBy("area").agg(
        F.min("latitude").alias("south"), F.max("latitude").alias("north"),
        F.min("longitude").alias("west"), F.max("longitude").alias("east"),
    )


def _gap(a: str, b: str) -> Column:
    """Smallest distance between two extents (columns prefixed ``a`` and ``b``)."""
    zero = F.lit(0.0)
    lat = F.greatest(F.col(f"{a}south") - F.col(f"{b}north"), F.col(f"{b}south") - F.col(f"{a}north"), zero)
    lon = F.greatest(F.col(f"{a}west") - F.col(f"{b}east"), F.col(f"{b}west") - F.col(f"{a}east"), zero)
    return planar_distance(lat, lon, zero, zero)


def start_labelled_table(spark: SparkSession, table_dir: str, requests: DataFrame) -> None:
    """Store cleaned requests without labels, unless the table is already there."""
    if storage.exists(spark, f"{table_dir}/_STARTED"):
        return
    blank = requests.select(
        *REQUEST_COLUMNS, F.lit(None).cast("string").alias("poi_id"), F.lit(None).cast("double").alias("distance")
    )
    overwrite_partitions(_with_area(blank), f"{table_dir}/labelled", "area")
    extents = _extents(_stored(spark, table_dir)).withColumn("reach", F.lit(float("inf")))
    extents.coalesce(1).write.mode("overwrite").parquet(f"{table_dir}/areas")
    storage.mark_done(spark, f"{table_dir}/_STARTED")


def _stored(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(_TABLE_SCHEMA).parquet(f"{table_dir}/labelled")


def labelled_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every request with its nearest POI among those merged so far (the columns of labelled requests)."""
    return _stored(spark, table_dir).select(*LABEL_COLUMNS)


def _known_pois(spark: SparkSession, table_dir: str) -> DataFrame:
    merged = [f"{table_dir}/pois/{name}" for name in storage.child_names(spark, f"{table_dir}/_batches")]
    schema = "poi_id string, latitude double, longitude double"
    return spark.read.schema(schema).parquet(*merged) if merged else spark.createDataFrame([], schema)


def _areas_in_reach(spark: SparkSession, table_dir: str, changed: DataFrame) -> list[str]:
    """Areas with a request that may be as near to a changed POI as to its present one.

    Both sides of the join hold at most one row per area of the bounded grid.
    An area's largest distance only shrinks, so an outdated one is still safe.
    """
    areas = spark.read.parquet(f"{table_dir}/areas")
    measured = [f"{table_dir}/reach/{n}" for n in storage.child_names(spark, f"{table_dir}/reach")]
    if measured:
        newest = spark.read.schema("area string, reach double").parquet(*measured).groupBy("area").agg(
            F.min("reach").alias("measured")
        )
        reach = F.coalesce("measured", "reach")
        areas = areas.join(newest, "area", "left").withColumn("reach", reach).drop("measured")
    batch = _extents(changed).select(*[F.col(c).alias(f"new_{c}") for c in ("south", "north", "west", "east")])
    near = areas.join(F.broadcast(batch), _gap("", "new_") <= F.col("reach") * (1 + 1e-9))
    return [r.area for r in near.select("area").distinct().collect()]


def merge_poi_batch(spark: SparkSession, table_dir: str, raw_pois: DataFrame, batch_id: str) -> list[str]:
    """Add a batch of raw POIs; returns the areas that were written.

    A POI at a known place counts only if its id is smaller as text; it then
    renames that place. Batches may overlap, repeat POIs or be empty.
    """
    marker = f"{table_dir}/_batches/{batch_id}"
    if storage.exists(spark, marker):
        return []
    known = dedup.dedup_pois(_known_pois(spark, table_dir))
    batch = parse_pois(raw_pois).select("poi_id", "latitude", "longitude")
    batch.write.mode("overwrite").parquet(f"{table_dir}/pois/{batch_id}")
    batch = spark.read.parquet(f"{table_dir}/pois/{batch_id}")
    pois = dedup.dedup_pois(known.unionByName(batch))
    changed = pois.join(known, ["poi_id", "latitude", "longitude"], "left_anti")

    staging = StageStore(spark, f"{table_dir}/_staging/{batch_id}")
    left = [name for name in storage.child_names(spark, staging.folder) if staging.is_complete(name)]
    name = left[0] if left else uuid.uuid4().hex
    if not left:
        staging.save(_relabelled_areas(spark, table_dir, changed, pois), name)
    staged = spark.read.schema(_TABLE_SCHEMA).parquet(staging.path(name))
    overwrite_partitions(staged, f"{table_dir}/labelled", "area")
    reach = staged.where(F.col("area") != NO_AREA).groupBy("area").agg(F.max("distance").alias("reach"))
    reach.coalesce(1).write.mode("overwrite").parquet(f"{table_dir}/reach/{batch_id}")
    written = [r.area for r in spark.read.parquet(f"{table_dir}/reach/{batch_id}").select("area").collect()]
    storage.mark_done(spark, marker)
    if not left:
        storage.remove(spark, staging.path(name))
    return sorted(written)


def _relabelled_areas(spark: SparkSession, table_dir: str, changed: DataFrame, pois: DataFrame) -> DataFrame:
    """All rows, old and new, of the areas where the changed POIs take over any request."""
    index = nearest.build_index(changed)
    rows = _stored(spark, table_dir)
    if not index.poi_count:
        return rows.limit(0)
    rows = rows.where(F.col("area").isin(_areas_in_reach(spark, table_dir, changed)))
    measured = nearest.nearest_ties(rows, index, out="_changed")
    gain = F.get("_changed", 0)["distance"]
    measured = measured.withColumns({
        "_taken": F.coalesce(gain <= F.col("distance"), gain.isNotNull()),
        "_tied": F.coalesce(gain == F.col("distance"), F.lit(False)),
    })
    touched = [r.area for r in measured.where("_taken").select("area").distinct().collect()]
    measured = measured.where(F.col("area").isin(touched))
    # A request tied between POIs has several rows, all at one distance, so all are taken together.
    taken = measured.where("_taken").select(*REQUEST_COLUMNS, "area", "_changed", "_tied").distinct()
    # Nearer than every POI known before, the changed ones are the whole label. Only ties and new names need the rest.
    nearer = taken.where("not _tied").select(*REQUEST_COLUMNS, "area", F.inline("_changed")).select(
        *REQUEST_COLUMNS, "area", "poi_id", "distance"
    )
    anew = nearest.label_nearest(taken.where("_tied").select(*REQUEST_COLUMNS, "area"), nearest.build_index(pois))
    kept = measured.where("not _taken").drop("_taken", "_tied", "_changed")
    return kept.unionByName(nearer).unionByName(anew)
