"""Descriptive reports over cleaned or labelled requests.

Every report aggregates before anything is joined or normalised: the grouped
partial aggregates shrink a hot location or POI to one row per map task, and
the (small) aggregated rows are what later windows and UDFs see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.coordinates import grid_cell, planar_distance
from lodestar.functions.text import normalize_place
from lodestar.functions.time import utc_date, utc_hour
from lodestar.operators import nearest
from lodestar.session import MAX_BROADCAST_ROWS

TREND_DAYS = 7


def with_day(labelled: DataFrame) -> DataFrame:
    """Add ``day``, the UTC calendar date of ``request_ts``."""
    return labelled.withColumn("day", utc_date(F.col("request_ts")))


def _labelled_only(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("poi_id").isNotNull())


def request_poi_distances(requests: DataFrame, pois: DataFrame) -> DataFrame:
    """Every (request row, POI) pair with its planar distance.

    The output has rows x POIs rows by definition, for a POI list of any size.
    """
    places = pois.select("poi_id", F.col("latitude").alias("poi_latitude"), F.col("longitude").alias("poi_longitude"))
    distance = planar_distance(F.col("latitude"), F.col("longitude"), F.col("poi_latitude"), F.col("poi_longitude"))
    paired = requests.select("request_id", "latitude", "longitude").crossJoin(places)
    return paired.select("request_id", "poi_id", distance.alias("distance"))


def poi_neighbor_distance(pois: DataFrame) -> DataFrame:
    """Nearest other POI of each POI (ties: smallest id) and its distance.

    POIs are at distinct places, so each POI is its own unique nearest and the
    second of its two nearest is the neighbour.
    """
    usable = pois.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    index = nearest.build_index(usable)
    near = nearest.nearest_k(usable, index, 2)
    return near.where(F.size("nearest") >= 2).select(
        "poi_id",
        F.get(F.col("nearest"), 1)["poi_id"].alias("neighbor_id"),
        F.get(F.col("nearest"), 1)["distance"].alias("distance"),
    )


def poi_radius_counts(requests: DataFrame, pois: DataFrame, radius: float) -> DataFrame:
    """Requests within ``radius`` degrees of each POI, nearest or not; 0 for none.

    POIs are copied to the 3x3 block of grid cells (side slightly over the
    radius) around their own, so every POI within the radius of a request is
    found by an equi-join on the request's cell. The copies table is at most
    nine rows per counted POI, which bounds the broadcast.
    """
    usable = pois.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "poi_id", "latitude", "longitude"
    )
    poi_count = usable.count()
    size = radius * (1 + 1e-6)
    copies = nearest.cell_copies(usable, size).select(
        "cell_i", "cell_j", F.col("poi.poi_id").alias("poi_id"),
        F.col("poi.latitude").alias("poi_lat"), F.col("poi.longitude").alias("poi_lon"),
    )
    if poi_count * 9 <= MAX_BROADCAST_ROWS:
        copies = F.broadcast(copies)
    located = requests.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        grid_cell(F.col("latitude"), size).alias("cell_i"),
        grid_cell(F.col("longitude"), size).alias("cell_j"),
        "latitude",
        "longitude",
    )
    hits = located.join(copies, on=["cell_i", "cell_j"], how="inner").where(
        planar_distance(F.col("latitude"), F.col("longitude"), F.col("poi_lat"), F.col("poi_lon")) <= radius
    )
    counts = hits.groupBy("poi_id").agg(F.count(F.lit(1)).alias("hits"))
    return usable.select("poi_id").join(counts, on="poi_id", how="left").select(
        "poi_id", F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("request_count")
    )


def top_by_score(scores: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest popularities, ties by poi_id; ``rank`` 1..k."""
    ranked = scores.where(F.col("popularity").isNotNull()).orderBy(
        F.col("popularity").desc(), F.col("poi_id").asc()
    ).limit(k)
    order = Window.orderBy(F.col("popularity").desc(), F.col("poi_id").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "poi_id", "popularity")


def poi_hourly_counts(labelled: DataFrame) -> DataFrame:
    rows = _labelled_only(labelled)
    return rows.groupBy("poi_id", utc_hour(F.col("request_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("request_count")
    )


def poi_daily_trend(labelled: DataFrame) -> DataFrame:
    """Daily counts per POI with the trailing seven-calendar-day total."""
    daily = with_day(_labelled_only(labelled)).groupBy("poi_id", "day").agg(
        F.count(F.lit(1)).alias("request_count")
    )
    day_number = F.unix_date(F.col("day"))
    trailing = Window.partitionBy("poi_id").orderBy(day_number).rangeBetween(-(TREND_DAYS - 1), 0)
    return daily.select(
        "poi_id", "day", "request_count", F.sum("request_count").over(trailing).cast("long").alias("count_7d")
    )


def poi_distance_histogram(labelled: DataFrame, bin_width: float) -> DataFrame:
    rows = _labelled_only(labelled)
    bin_index = F.floor(F.col("distance") / F.lit(bin_width)).try_cast("int")
    return rows.groupBy("poi_id", bin_index.alias("bin")).agg(F.count(F.lit(1)).alias("request_count"))


def poi_distance_quantiles(labelled: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count, approximate median and 90th percentile of distance per POI."""
    rows = _labelled_only(labelled)
    q = F.percentile_approx("distance", [0.5, 0.9], accuracy)
    agg = rows.groupBy("poi_id").agg(F.count(F.lit(1)).alias("request_count"), q.alias("q"))
    return agg.select("poi_id", "request_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def distinct_locations_per_poi(labelled: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog estimate of distinct locations per POI."""
    rows = _labelled_only(labelled)
    location = F.xxhash64("latitude", "longitude")
    return rows.groupBy("poi_id").agg(
        F.count(F.lit(1)).alias("request_count"), F.approx_count_distinct(location, rsd).alias("locations")
    )


def poi_share_by_city(labelled: DataFrame) -> DataFrame:
    """Share of each POI's labelled requests per normalised city."""
    raw = _labelled_only(labelled).groupBy("poi_id", "city").agg(F.count(F.lit(1)).alias("n"))
    merged = raw.groupBy("poi_id", normalize_place(F.col("city")).alias("city")).agg(
        F.sum("n").alias("request_count")
    )
    per_poi = Window.partitionBy("poi_id")
    return merged.select(
        "poi_id",
        "city",
        F.col("request_count").cast("long").alias("request_count"),
        (F.col("request_count") / F.sum("request_count").over(per_poi)).alias("share"),
    )


def requests_by_place(requests: DataFrame) -> DataFrame:
    """Requests per normalised (country, province, city), with how many are located."""
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    raw = requests.groupBy("country", "province", "city").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(located, F.lit(1))).alias("n_located")
    )
    normalised = raw.select(
        *[normalize_place(F.col(c)).alias(c) for c in ("country", "province", "city")], "n", "n_located"
    )
    return normalised.groupBy("country", "province", "city").agg(
        F.sum("n").cast("long").alias("request_count"), F.sum("n_located").cast("long").alias("with_location")
    )


def request_grid_counts(requests: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    located = requests.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    scale = F.lit(float(cells_per_degree))
    return located.groupBy(
        F.floor(F.col("latitude") * scale).try_cast("int").alias("cell_lat"),
        F.floor(F.col("longitude") * scale).try_cast("int").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("request_count"))


def request_duplicate_groups(parsed: DataFrame) -> DataFrame:
    """Place-and-time keys held by two or more rows."""
    groups = parsed.groupBy("request_ts", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("request_id").alias("id_count"),
        F.min("request_id").alias("kept_id"),
    )
    return groups.where(F.col("row_count") >= 2)


def conflicting_request_ids(raw: DataFrame) -> DataFrame:
    """Ids whose raw rows differ in some column; exact re-deliveries do not count."""
    variants = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    per_id = variants.groupBy("request_id").agg(
        F.sum("n").cast("long").alias("row_count"), F.count(F.lit(1)).alias("variant_count")
    )
    return per_id.where(F.col("variant_count") >= 2)
