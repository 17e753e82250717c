"""Nearest points of interest for requests or locations, exact for lists of any length.

The POI list is the smaller side, so it is the side that moves: every POI is copied
to the 3x3 block of coarse grid cells around its own, and a cell with many POIs is
split, again and again, each part keeping only the POIs that can be nearest to a
place in it. So a request measures a handful of POIs, however closely they stand. It
looks up its cell by broadcast hash joins, with no shuffle of requests, so a location
holding a third of all rows costs nothing extra.

Any POI outside the block is more than a coarse cell's side away, so when the best
candidate is nearer than that it is the true nearest and every exact tie is among the
candidates. The few requests without such a candidate look up a far cell, which keeps
the POIs of the whole list that can be nearest to a place in it. Far cells reach past
all real coordinates and are wider where no POI is near.

Places beyond them search the whole list by areas: an area is opened only if its near
side is no farther than the far side of the best ones. The list is searched in place, as
one broadcast row. With a list too long for broadcast cells, requests that have no POI
in their own cell are set apart, and each of their distinct locations fetches only the
areas it opens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.coordinates import grid_cell, planar_distance
from lodestar.session import MAX_BROADCAST_ROWS, broadcast_if_small

# Side of the coarse cells in degrees. A split gives SPLIT x SPLIT parts; a power of two
# keeps the bounds of parts and cells exactly the same.
COARSE_SIDE = 1.6
SPLIT = 4
MOST_SPLITS = 8
# Cells with more candidates are split.
FEW_CANDIDATES = 24
# The same when only the nearest is wanted. So many are measured by compiled expressions,
# one for each; longer arrays need a lambda function, which Spark interprets.
COMPILED_CANDIDATES = 8
# Far cells are coarse cells merged so many times, SPLIT x SPLIT to one. All lie in a square
# of cells merged MOST_MERGES times, FAR_REACH of them (13,000 degrees) to each side of 0.
FAR_MERGES = (0, 2, 4)
MOST_MERGES, FAR_REACH = 6, 2
# Longest list whose cells are broadcast: fewer than ten candidates are kept for each POI.
MAX_BROADCAST_POIS = 500_000
# Relative margin that keeps comparisons of bounds safe from rounding.
_SAFETY = 1e-9
# Longest list (about a megabyte) that is searched in place, and the side of its areas.
SHORT_LIST = 20_000
SHORT_LIST_SIDE = 4.0
# Sides in degrees that the areas of a longer list can have. The finest is taken that
# gives few enough areas: a search reads the directory and then the POIs of an area or
# two, so it is cheapest near the square root of the number of POIs. Places beyond the
# outermost areas count to them, which bounds the areas of the coarsest side.
AREA_SIDES = tuple(4.0**n for n in range(-6, 5))
LEAST_AREAS, MOST_AREAS = 16, 1000
OUTERMOST = 512.0
# Far rows at one location are dealt over this many copies of its result.
RESULT_COPIES = 8


@dataclass(frozen=True)
class PoiIndex:
    """The list, candidates by coarse cell and how often cells are split, POIs counted by smaller cell, and the list by area."""

    pois: DataFrame
    blocks: DataFrame
    splits: int
    occupied: DataFrame
    areas: DataFrame
    poi_count: int
    broadcast_cells: bool

    @property
    def sure_side(self) -> float:
        """Side of a cell in which any two points are nearer than the side of a coarse cell."""
        return COARSE_SIDE / math.sqrt(2) * (1 - 1e-6)


def cell_copies(pois: DataFrame, size: float) -> DataFrame:
    """``cell_i, cell_j, poi``: each POI once for each cell of the 3x3 block around its own."""
    offsets = F.array(*[F.lit(v) for v in (-1, 0, 1)])
    own = pois.select(
        grid_cell(F.col("latitude"), size).alias("ci"),
        grid_cell(F.col("longitude"), size).alias("cj"),
        F.struct("poi_id", "latitude", "longitude").alias("poi"),
    ).where(F.col("ci").isNotNull() & F.col("cj").isNotNull())
    rows = own.select(F.explode(offsets).alias("di"), "ci", "cj", "poi")
    rows = rows.select((F.col("ci") + F.col("di")).alias("cell_i"), F.explode(offsets).alias("dj"), "cj", "poi")
    return rows.select("cell_i", (F.col("cj") + F.col("dj")).alias("cell_j"), "poi")


def _area_cell(column: str, side: float) -> Column:
    return F.floor(F.greatest(F.least(column, F.lit(OUTERMOST)), F.lit(-OUTERMOST)) / side).cast("long")


def _areas(pois: DataFrame, side: float) -> DataFrame:
    """``area, south, north, west, east, pois``: the POIs of each area and the bounds of their places."""
    cells = F.concat_ws("_", _area_cell("latitude", side), _area_cell("longitude", side))
    return pois.groupBy(cells.alias("area")).agg(
        F.min("latitude").alias("south"),
        F.max("latitude").alias("north"),
        F.min("longitude").alias("west"),
        F.max("longitude").alias("east"),
        F.collect_list(F.struct("poi_id", "latitude", "longitude")).alias("pois"),
    )


def _fitting_side(pois: DataFrame, poi_count: int) -> float:
    few = min(max(2 * math.sqrt(poi_count), LEAST_AREAS), MOST_AREAS)
    cells = [F.xxhash64(_area_cell("latitude", side), _area_cell("longitude", side)) for side in AREA_SIDES]
    counts = pois.agg(*[F.approx_count_distinct(cell) for cell in cells]).first()
    return next((side for side, n in zip(AREA_SIDES, counts, strict=True) if n <= few), AREA_SIDES[-1])


def build_index(pois: DataFrame) -> PoiIndex:
    """Index POIs (``poi_id, latitude, longitude``; NULL coordinates ignored).

    Counts the POIs once. Cells may be split once more than POIs spread evenly over
    one coarse cell would need, since towns are closer than that.
    """
    usable = pois.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "poi_id", "latitude", "longitude"
    )
    poi_count = usable.count()
    crowd = max(poi_count / FEW_CANDIDATES, 1)
    splits = min(math.ceil(math.log(crowd, SPLIT * SPLIT)) + 2, MOST_SPLITS) if crowd > 1 else 0
    side = SHORT_LIST_SIDE if poi_count <= SHORT_LIST else _fitting_side(usable, poi_count)
    blocks = cell_copies(usable, COARSE_SIDE).groupBy("cell_i", "cell_j").agg(F.collect_list("poi").alias("candidates"))
    index = PoiIndex(
        usable, blocks, splits, usable, _areas(usable, side), poi_count,
        broadcast_cells=poi_count <= MAX_BROADCAST_POIS,
    )
    sure = [grid_cell(F.col(c), index.sure_side).alias(name) for c, name in (("latitude", "_si"), ("longitude", "_sj"))]
    return replace(index, occupied=usable.groupBy(*sure).agg(F.count(F.lit(1)).alias("_held")))


def _split_cell(lat: str, lon: str, splits: int) -> list[Column]:
    """Row and column of the cell, after ``splits`` splits of its coarse cell, that holds a place."""
    inside = grid_cell(F.col(lat), COARSE_SIDE).isNotNull() & grid_cell(F.col(lon), COARSE_SIDE).isNotNull()
    return [F.when(inside, F.floor(F.col(c) / F.lit(COARSE_SIDE / SPLIT**splits)).cast("long")) for c in (lat, lon)]


def _split_cells(index: PoiIndex, k: int) -> DataFrame:
    """``splits, cell_i, cell_j, candidates``: cells that do not overlap, each with every POI of its
    block that can be one of the ``k`` nearest to a place in it, ties included.
    """
    if not index.splits:
        return index.blocks.select(F.lit(0).alias("splits"), "cell_i", "cell_j", "candidates")
    poi = [F.col(f"candidates.{name}").alias(name) for name in ("poi_id", "latitude", "longitude")]
    # Few bytes but much to measure: keep one task for each shuffle partition.
    tasks = int(index.blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = index.blocks.select("cell_i", "cell_j", *poi).repartition(tasks, "cell_i", "cell_j")
    few, most = COMPILED_CANDIDATES if k == 1 else max(FEW_CANDIDATES, 2 * k), index.splits

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples(index=False):
                ids, places = block.poi_id, np.column_stack([block.latitude, block.longitude])
                cells = [(0, int(block.cell_i), int(block.cell_j), np.arange(len(places)))]
                found = []
                while cells:
                    splits, i, j, kept = cells.pop()
                    if splits == most or len(kept) <= few:
                        found.append((splits, i, j, ids[kept], places[kept, 0], places[kept, 1]))
                        continue
                    side = COARSE_SIDE / SPLIT ** (splits + 1)
                    for row in range(i * SPLIT, (i + 1) * SPLIT):
                        for column in range(j * SPLIT, (j + 1) * SPLIT):
                            near = _nearest_in_cell(places[kept], row * side, column * side, side, k)
                            cells.append((splits + 1, row, column, kept[near]))
                yield pd.DataFrame(found, columns=["splits", "cell_i", "cell_j", "poi_id", "latitude", "longitude"])

    schema = "splits int, cell_i long, cell_j long, poi_id array<string>, latitude array<double>, longitude array<double>"
    cells = blocks.mapInPandas(split, schema)
    return cells.select("splits", "cell_i", "cell_j", F.arrays_zip("poi_id", "latitude", "longitude").alias("candidates"))


def _far_cells(index: PoiIndex, k: int) -> DataFrame:
    """``merges, cell_i, cell_j, candidates``: cells that do not overlap, each with every POI that can be one
    of the ``k`` nearest to a place in it, ties included. Cells with ``k`` POIs near to all their places are left out.
    """
    few = max(FEW_CANDIDATES, 2 * k)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for whole in batch.itertuples(index=False):
                ids, places = whole.poi_id, np.column_stack([whole.latitude, whole.longitude])
                around, everything = range(-FAR_REACH, FAR_REACH), np.arange(len(places))
                cells = [(MOST_MERGES, i, j, everything) for i in around for j in around]
                found = []
                while cells:
                    merges, i, j, kept = cells.pop()
                    side = COARSE_SIDE * SPLIT**merges
                    kept = kept[_nearest_in_cell(places[kept], i * side, j * side, side, k)]
                    # Seen from afar, parts of a cell would keep nearly the same POIs.
                    afar = np.hypot(places[kept, 0] - (i + 0.5) * side, places[kept, 1] - (j + 0.5) * side).min() > 1.5 * side
                    if merges and (merges not in FAR_MERGES or len(kept) > few and not afar):
                        rows, columns = range(i * SPLIT, (i + 1) * SPLIT), range(j * SPLIT, (j + 1) * SPLIT)
                        cells += [(merges - 1, row, column, kept) for row in rows for column in columns]
                    elif merges or not _all_near(places[kept], i * side, j * side, side, k):
                        found.append((merges, i, j, ids[kept], places[kept, 0], places[kept, 1]))
                yield pd.DataFrame(found, columns=["merges", "cell_i", "cell_j", "poi_id", "latitude", "longitude"])

    schema = "merges int, cell_i long, cell_j long, poi_id array<string>, latitude array<double>, longitude array<double>"
    # One row: a list whose cells are broadcast has at most MAX_BROADCAST_POIS POIs.
    whole = index.pois.agg(F.collect_list(F.struct("poi_id", "latitude", "longitude")).alias("pois"))
    cells = whole.select("pois.poi_id", "pois.latitude", "pois.longitude").mapInPandas(search, schema)
    return cells.select("merges", "cell_i", "cell_j", F.arrays_zip("poi_id", "latitude", "longitude").alias("candidates"))


def _all_near(places: np.ndarray, south: float, west: float, side: float, k: int) -> bool:
    """Whether every point of a cell has ``k`` of the places nearer than the side of a coarse cell."""
    lat = np.maximum(abs(places[:, 0] - south), abs(places[:, 0] - south - side))
    lon = np.maximum(abs(places[:, 1] - west), abs(places[:, 1] - west - side))
    return bool((np.hypot(lat, lon) < COARSE_SIDE * (1 - 1e-6)).sum() >= k)


def _nearest_in_cell(places: np.ndarray, south: float, west: float, side: float, k: int) -> np.ndarray:
    """Which places can be one of the ``k`` nearest to a point of a cell, ties included.

    The points nearer to one place than to another are a half-plane. So a place that is
    farther from all four corners than each of ``k`` others is so from every point of
    the cell. The others tried are those nearest to the centre and to each corner.
    """
    points = np.array([(0.5, 0.5), (0, 0), (0, 1), (1, 0), (1, 1)]) * side + (south, west)
    away = np.hypot(places[:, 0, None] - points[:, 0], places[:, 1, None] - points[:, 1])
    # Bounds of cells far out are rounded in proportion to their coordinates.
    margin = (abs(south) + abs(west) + side) * _SAFETY
    near = np.ones(len(places), dtype=bool)
    if len(places) > k:
        for others in np.argpartition(away, k - 1, axis=0)[:k].T:
            limits = away[others, 1:].max(axis=0) * (1 + _SAFETY) + margin
            near &= (away[:, 1:] <= limits).any(axis=1)
    return near


def _within_reach(areas: Column, lat: Column, lon: Column, k: int) -> Column:
    """Those areas that can hold one of the ``k`` nearest POIs, ties included.

    Each area holds a POI, so the k-th smallest distance to a far corner is one
    that k POIs do not exceed.
    """
    zero = F.lit(0.0)

    def far_corner(r: Column) -> Column:
        return planar_distance(
            F.greatest(F.abs(lat - r["south"]), F.abs(lat - r["north"])),
            F.greatest(F.abs(lon - r["west"]), F.abs(lon - r["east"])),
            zero,
            zero,
        )

    def near_side(r: Column) -> Column:
        return planar_distance(
            F.greatest(r["south"] - lat, lat - r["north"], zero), F.greatest(r["west"] - lon, lon - r["east"], zero), zero, zero
        )

    corners = F.transform(areas, far_corner)
    reach = F.array_min(corners) if k == 1 else F.get(F.array_sort(corners), k - 1)
    reach = F.coalesce(reach, F.lit(float("inf"))) * (1 + _SAFETY)
    # A lambda argument is computed once; written into the filter, the reach
    # would be computed again for every area.
    opened = F.transform(F.array(reach), lambda limit: F.filter(areas, lambda r: near_side(r) <= limit))
    return F.get(opened, 0)


def _hit(poi: Column, lat: Column, lon: Column) -> Column:
    distance = planar_distance(lat, lon, poi["latitude"], poi["longitude"])
    return F.struct(distance.alias("distance"), poi["poi_id"].alias("poi_id"))


def _scored(candidates: Column, lat: Column, lon: Column) -> Column:
    """Candidates as (distance, poi_id) structs."""
    return F.transform(candidates, lambda p: _hit(p, lat, lon))


def _few_scored(candidates: Column, lat: Column, lon: Column) -> Column:
    """As ``_scored``, compiled for up to ``COMPILED_CANDIDATES`` candidates; NULLs may fill the array."""
    pois = [F.get(candidates, n) for n in range(COMPILED_CANDIDATES)]
    few = F.array(*[F.when(poi.isNotNull(), _hit(poi, lat, lon)) for poi in pois])
    return F.when(F.size(candidates) <= COMPILED_CANDIDATES, few).otherwise(_scored(candidates, lat, lon))


def _least_with_ties(scored: Column) -> Column:
    """The summary for ties of a stored column, which is read twice and may hold NULLs."""
    best = F.array_min(scored)["distance"]
    # A lambda argument is computed once, not again for every candidate.
    ties = F.transform(F.array(best), lambda least: F.filter(scored, lambda s: s["distance"] == least))
    return F.struct(best.alias("best"), F.get(ties, 0).alias("ties"))


_HIT = "struct<distance:double,poi_id:string>"
_POIS = "array<struct<poi_id:string,latitude:double,longitude:double>>"


def _summary(scored: Column, k: int | None) -> Column:
    """What a level keeps of its candidates, in one pass where possible.

    ties (``k`` None): a fold keeping the smallest distance and every candidate at it;
    ``k`` = 1: the smallest (distance, poi_id) struct; larger ``k``: the sorted first k.
    """
    if k is None:
        start = F.struct(
            F.lit(None).cast("double").alias("best"), F.array().cast(f"array<{_HIT}>").alias("ties")
        )

        def step(acc, s):
            closer = acc["best"].isNull() | (s["distance"] < acc["best"])
            return F.when(closer, F.struct(s["distance"].alias("best"), F.array(s).alias("ties"))).otherwise(
                F.when(
                    s["distance"] == acc["best"],
                    F.struct(acc["best"].alias("best"), F.concat(acc["ties"], F.array(s)).alias("ties")),
                ).otherwise(acc)
            )

        return F.aggregate(scored, start, step)
    if k == 1:
        return F.array_min(scored)
    return F.slice(F.array_sort(scored), 1, k)


def _kth_distance(summary: Column, k: int | None) -> Column:
    if k is None:
        return summary["best"]
    if k == 1:
        return summary["distance"]
    return F.get(summary, k - 1)["distance"]


def _hits(summary: Column, k: int | None) -> Column:
    if k is None:
        return F.array_sort(summary["ties"])
    if k == 1:
        return F.when(summary.isNotNull(), F.array(summary)).otherwise(F.array().cast(f"array<{_HIT}>"))
    return summary


def nearest_ties(df: DataFrame, index: PoiIndex, *, lat: str = "latitude", lon: str = "longitude",
                 out: str = "nearest") -> DataFrame:
    """Add ``out``: array of (distance, poi_id) of every POI at the minimum distance.

    NULL when a coordinate is NULL; empty when there are no POIs.
    """
    return _nearest_k(df, index, lat=lat, lon=lon, out=out, k=None)


def nearest_k(df: DataFrame, index: PoiIndex, k: int, *, lat: str = "latitude", lon: str = "longitude",
              out: str = "nearest") -> DataFrame:
    """Add ``out``: the ``k`` nearest POIs as (distance, poi_id), by distance then id."""
    return _nearest_k(df, index, lat=lat, lon=lon, out=out, k=k)


def _nearest_k(df: DataFrame, index: PoiIndex, *, lat: str, lon: str, out: str, k: int | None) -> DataFrame:
    """Look up rows in the grids; with a list too long for that, search those far from POIs by location."""
    if df.isStreaming or index.broadcast_cells or index.poi_count <= SHORT_LIST:
        return _in_grids(df, index, lat=lat, lon=lon, out=out, k=k, rest=True)
    columns = df.columns
    sure = [grid_cell(F.col(c), index.sure_side).alias(name) for c, name in ((lat, "_si"), (lon, "_sj"))]
    placed = df.select("*", *sure).join(broadcast_if_small(index.occupied, index.poi_count), ["_si", "_sj"], "left")
    close = F.coalesce(F.col("_held") >= (k or 1), F.lit(False))
    located = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    near = placed.where(close | ~located).select(*columns)
    far = placed.where(~close & located).select(*columns)
    found = _in_grids(near, index, lat=lat, lon=lon, out=out, k=k, rest=False)
    return found.unionByName(_by_area(far, index, lat=lat, lon=lon, out=out, k=k))


def _by_area(df: DataFrame, index: PoiIndex, *, lat: str, lon: str, out: str, k: int | None) -> DataFrame:
    """Search each distinct location once, in the areas that can hold a nearest POI."""
    bounds = ("area", "south", "north", "west", "east")
    # One row of at most about MOST_AREAS areas, without their POIs.
    directory = index.areas.agg(F.collect_list(F.struct(*bounds)).alias("_areas"))
    places = df.select(F.col(lat).alias("_la"), F.col(lon).alias("_lo")).distinct()
    # Few bytes but much to measure: keep one task for each shuffle partition.
    places = places.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    la, lo = F.col("_la"), F.col("_lo")
    opened = places.crossJoin(F.broadcast(directory)).select(
        "_la", "_lo", F.explode(_within_reach(F.col("_areas"), la, lo, k or 1)["area"]).alias("area")
    )
    best = opened.join(index.areas.select("area", "pois"), "area").select(
        "_la", "_lo", _hits(_summary(_scored(F.col("pois"), la, lo), k), k).alias("_best")
    )
    merged = best.groupBy("_la", "_lo").agg(F.flatten(F.collect_list("_best")).alias("_best")).select(
        "_la", "_lo", _hits(_summary(F.col("_best"), k), k).alias(out),
        F.explode(F.sequence(F.lit(0), F.lit(RESULT_COPIES - 1))).alias("_copy"),
    )
    dealt = df.withColumns({"_la": F.col(lat), "_lo": F.col(lon), "_copy": F.pmod(F.hash(*df.columns), F.lit(RESULT_COPIES))})
    nothing = F.array().cast(f"array<{_HIT}>")
    return dealt.join(merged, ["_la", "_lo", "_copy"], "left").select(*df.columns, F.coalesce(out, nothing).alias(out))


def _in_grids(df: DataFrame, index: PoiIndex, *, lat: str, lon: str, out: str, k: int | None, rest: bool) -> DataFrame:
    """Look up each row's cell and measure its candidates.

    A place is in one cell at most, which may have been split any number of times, so
    the one table of cells is looked up once for each. ``rest``: rows whose candidates
    are not sure to be the nearest search the whole list in place, as one broadcast
    row, if no far cell holds them. Streams do so with a list of any length, since they
    cannot bring the results of several areas together again; their list must fit in that row.
    """
    columns = df.columns
    la, lo = F.col(lat), F.col(lon)
    located = la.isNotNull() & lo.isNotNull()
    # The number of splits is part of the row number, so that one broadcast table serves all lookups.
    kinds = MOST_SPLITS + 1
    cells = _split_cells(index, k or 1).select((F.col("cell_i") * kinds + F.col("splits")).alias("_i"), F.col("cell_j").alias("_j"), "candidates")
    current = df
    for n in range(index.splits + 1):
        row, column = _split_cell(lat, lon, n)
        i_col, j_col = f"_ci{n}", f"_cj{n}"
        current = current.withColumns({i_col: row * kinds + n, j_col: column})
        table = cells.withColumnsRenamed({"_i": i_col, "_j": j_col, "candidates": f"_cand{n}"})
        if index.broadcast_cells:
            table = F.broadcast(table)
        else:
            # Rows without a cell match nothing; the second key spreads them over all
            # tasks by their own values, so a task that runs again sends them the same way.
            spread = F.xxhash64(*columns)
            current = current.withColumn(j_col, F.when(F.col(i_col).isNull(), spread).otherwise(F.col(j_col)))
        current = current.join(table, on=[i_col, j_col], how="left").drop(i_col, j_col)
    candidates = F.coalesce(*[F.col(f"_cand{n}") for n in range(index.splits + 1)])
    current = current.select(*columns, candidates.alias("_candidates"))
    scored = (_few_scored if k in (None, 1) else _scored)(F.col("_candidates"), la, lo)
    current = current.select(*columns, scored.alias("_scored"))
    found = _least_with_ties(F.col("_scored")) if k is None else _summary(F.col("_scored"), k)
    current = current.select(*columns, found.alias("_found"))
    # The k-th best candidate (or the best, for ties) is nearer than the side of a
    # coarse cell, so no POI outside the 3x3 block can beat or tie it.
    sure = F.coalesce(_kth_distance(F.col("_found"), k) < F.lit(COARSE_SIDE * (1 - _SAFETY)), F.lit(False))
    best = F.when(located & sure, _hits(F.col("_found"), k))
    if rest:
        beyond = located & ~sure
        known = F.lit(None).cast(_POIS)
        # Short lists of which no cell is split are searched as fast in place.
        if index.broadcast_cells and index.splits:
            current = _with_far_cells(current, index, lat, lon, beyond, k or 1)
            known = F.col("_known")
            beyond = beyond & known.isNull()
        whole = index.areas.agg(F.collect_list(F.struct("south", "north", "west", "east", "pois")).alias("_areas"))
        current = current.withColumn("_all_key", F.when(beyond, F.lit(0)))
        current = current.join(F.broadcast(whole.withColumn("_all_key", F.lit(0))), on="_all_key", how="left")
        opened = F.flatten(F.transform(_within_reach(F.col("_areas"), la, lo, k or 1), lambda r: r["pois"]))
        far = F.when(located & ~sure, _scored(F.coalesce(known, opened), la, lo))
        current = current.select(*columns, "_found", far.alias("_far"))
        best = best.when(located, _hits(_least_with_ties(F.col("_far")) if k is None else _summary(F.col("_far"), k), k))
    return current.select(*[F.col(c) for c in columns], best.alias(out))


def _with_far_cells(df: DataFrame, index: PoiIndex, lat: str, lon: str, wanted: Column, k: int) -> DataFrame:
    """Add ``_known``: the candidates of the far cell that holds a ``wanted`` place; NULL beyond all far cells."""
    kinds = MOST_MERGES + 1
    cells = _far_cells(index, k).select((F.col("cell_i") * kinds + F.col("merges")).alias("_i"), F.col("cell_j").alias("_j"), "candidates")
    columns = df.columns
    reach = COARSE_SIDE * SPLIT**MOST_MERGES * FAR_REACH
    inside = wanted & (F.abs(lat) < reach) & (F.abs(lon) < reach)
    for n in FAR_MERGES:
        row, column = (F.when(inside, F.floor(F.col(c) / F.lit(COARSE_SIDE * SPLIT**n)).cast("long")) for c in (lat, lon))
        table = cells.withColumnsRenamed({"_i": f"_fi{n}", "_j": f"_fj{n}", "candidates": f"_known{n}"})
        df = df.withColumns({f"_fi{n}": row * kinds + n, f"_fj{n}": column}).join(F.broadcast(table), [f"_fi{n}", f"_fj{n}"], "left")
    return df.select(*columns, F.coalesce(*[F.col(f"_known{n}") for n in FAR_MERGES]).alias("_known"))


def label_nearest(requests: DataFrame, index: PoiIndex, *, ties: str = "all") -> DataFrame:
    """Requests with ``poi_id`` and ``distance`` of their nearest POI.

    ``ties='all'`` gives one row per POI at the minimum distance; ``'first'``
    keeps only the smallest POI id. Rows without usable coordinates keep NULL
    label columns; every input row is labelled on its own.
    """
    columns = requests.columns
    if index.poi_count == 0:
        return requests.withColumns(
            {"poi_id": F.lit(None).cast("string"), "distance": F.lit(None).cast("double")}
        )
    if ties == "first":
        labelled = nearest_k(requests, index, 1)
    elif ties == "all":
        labelled = nearest_ties(requests, index)
    else:
        raise ValueError(f"ties must be 'all' or 'first', not {ties!r}")
    return labelled.select(*columns, F.inline_outer("nearest")).select(*columns, "poi_id", "distance")
