"""How the catchments of points of interest depend on each other: closures and overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.coordinates import planar_distance
from lodestar.operators import nearest
from lodestar.session import broadcast_if_small, shared_dir

# Cell side of the finest grid of circles, in degrees; each coarser grid doubles it.
FINEST_SIDE = 1e-4


def _takeovers(requests: DataFrame, index: nearest.PoiIndex, k: int) -> DataFrame:
    """Requests with ``first`` (nearest POI) and ``next`` (nearest with another id among the ``k`` nearest)."""
    near = nearest.nearest_k(requests, index, k)
    hits = F.col("nearest")
    found = near.withColumn("first", F.get(hits, 0)).where("first is not null")
    return found.withColumn("next", F.get(F.filter(hits, lambda p: p["poi_id"] != F.col("first.poi_id")), 0)).drop("nearest")


def closure_impact(requests: DataFrame, pois: DataFrame) -> DataFrame:
    """Who would take over the requests of each POI, one row per (closed POI, POI taking over).

    A request goes to its nearest POI with another id. That is the second nearest
    unless ids stand at several places, so requests whose nearest ones all share
    an id are searched again among as many POIs as one id can have, plus one.
    """
    index = nearest.build_index(pois)
    if not index.poi_count:
        return requests.sparkSession.createDataFrame(
            [], "poi_id string, takeover_id string, request_count long, mean_distance_before double, mean_distance_after double"
        )
    located = pois.where("latitude is not null and longitude is not null")
    places = located.groupBy("poi_id").count().agg(F.max("count")).first()[0]
    locations = requests.where("latitude is not null and longitude is not null").groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("n")
    )
    moved = _takeovers(locations, index, 2)
    if places > 1:
        moved = moved.where("next is not null").unionByName(
            _takeovers(moved.where("next is null").select(*locations.columns), index, places + 1)
        )
    mean = lambda distance: (F.sum(F.col(distance) * F.col("n")) / F.sum("n"))
    return moved.groupBy(F.col("first.poi_id").alias("poi_id"), F.col("next.poi_id").alias("takeover_id")).agg(
        F.sum("n").cast("long").alias("request_count"),
        mean("first.distance").alias("mean_distance_before"),
        mean("next.distance").alias("mean_distance_after"),
    )


def _circle_pairs(circles: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of overlapping circles (structs of ``poi_id, latitude, longitude, radius, total``), each once.

    A circle belongs to the grid whose cells are just wider than the circle. A
    circle of the same or a finer grid that overlaps it has its centre in the
    3x3 block of cells around its own, so each circle is looked up once in every
    grid from its own upwards.
    """
    level = F.greatest(F.ceil(F.log2(F.col("radius") * (2 * (1 + 1e-9)) / FINEST_SIDE)), F.lit(0)).cast("int")
    circles = circles.select(F.struct(*circles.columns).alias("circle"), F.coalesce(level, F.lit(0)).alias("level"))
    grids = F.array(*[F.lit(r.level) for r in circles.select("level").distinct().collect()]).cast("array<int>")

    def cell(name: str, coordinate: str) -> F.Column:
        return F.floor(F.col(f"{name}.{coordinate}") / (F.pow(F.lit(2.0), "grid") * FINEST_SIDE)).cast("double")

    def block(coordinate: str) -> F.Column:
        around = F.transform(F.array(*[F.lit(v) for v in (-1.0, 0.0, 1.0)]), lambda v: cell("b", coordinate) + v)
        return F.explode(F.array_distinct(around))

    small = circles.select(F.col("circle").alias("a"), "level", F.explode(F.filter(grids, lambda g: g >= F.col("level"))).alias("grid"))
    small = small.select("a", "level", "grid", cell("a", "latitude").alias("i"), cell("a", "longitude").alias("j"))
    wide = circles.select(F.col("circle").alias("b"), F.col("level").alias("grid"))
    wide = wide.select("b", "grid", block("latitude").alias("i")).select("b", "grid", "i", block("longitude").alias("j"))
    once = (F.col("level") < F.col("grid")) | (F.col("a.poi_id") < F.col("b.poi_id"))
    apart = planar_distance(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    pairs = small.join(wide, ["grid", "i", "j"]).where(once).withColumn("distance", apart)
    pairs = pairs.where(F.col("distance") <= F.col("a.radius") + F.col("b.radius"))
    first = F.col("a.poi_id") < F.col("b.poi_id")
    return pairs.select(F.when(first, F.col("a")).otherwise(F.col("b")).alias("a"), F.when(first, F.col("b")).otherwise(F.col("a")).alias("b"), "distance")


def catchment_overlap(inliers: DataFrame, pois: DataFrame) -> DataFrame:
    """Pairs of POIs whose catchments overlap, with the share of each one's requests inside the other's.

    A catchment is the circle around a POI that just holds its ``inliers``
    (labelled requests without outliers). Ids at several places are left out.
    Requests are counted per location first, so a busy location is measured once
    for each partner of its POI.
    """
    shared_dir(inliers.sparkSession)
    locations = inliers.groupBy("poi_id", "latitude", "longitude").agg(
        F.max("distance").alias("distance"), F.count(F.lit(1)).alias("n")
    ).checkpoint()
    placed = pois.where("latitude is not null and longitude is not null").groupBy("poi_id").agg(
        F.min("latitude").alias("latitude"), F.min("longitude").alias("longitude"), F.count(F.lit(1)).alias("places")
    )
    reach = locations.groupBy("poi_id").agg(F.max("distance").alias("radius"), F.sum("n").alias("total"))
    circles = placed.where("places = 1").drop("places").join(reach, "poi_id").checkpoint()
    pairs = _circle_pairs(circles).checkpoint()

    both_ways = pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    partners = broadcast_if_small(both_ways.select(F.col("a.poi_id").alias("poi_id"), "b"), 2 * pairs.count())
    away = planar_distance(F.col("latitude"), F.col("longitude"), F.col("b.latitude"), F.col("b.longitude"))
    inside = locations.join(partners, "poi_id").where(away <= F.col("b.radius")).groupBy(
        "poi_id", F.col("b.poi_id").alias("partner")
    ).agg(F.sum("n").alias("n"))

    def share(name: str, of: str, within: str) -> tuple[DataFrame, F.Column]:
        counts = inside.select(F.col("poi_id").alias(of), F.col("partner").alias(within), F.col("n").alias(name))
        return counts, (F.coalesce(name, F.lit(0)) / F.col(f"{of[-1]}.total")).alias(name)

    in_b, share_a = share("share_a", "poi_a", "poi_b")
    in_a, share_b = share("share_b", "poi_b", "poi_a")
    named = pairs.withColumns({"poi_a": F.col("a.poi_id"), "poi_b": F.col("b.poi_id")})
    joined = named.join(in_b, ["poi_a", "poi_b"], "left").join(in_a, ["poi_a", "poi_b"], "left")
    return joined.select("poi_a", "poi_b", "distance", share_a, share_b)
