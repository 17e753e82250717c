"""Where and when requests gather: bursts at a place, overused locations, publishable heat maps.

All start from grouped aggregates with map-side partial aggregation, so a place
that holds a third of all requests reaches the later steps as a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.text import normalize_place
from lodestar.operators.stats import OUTLIER_SIGMAS
from lodestar.sources.requests import PLACE_COLUMNS

SESSION_GAP_MINUTES = 30
FINEST_LEVEL = 10
LEAST_SHOWN = 10


def request_sessions(requests: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Bursts of requests per normalised place, parted by more than ``gap_minutes`` without one.

    Requests of one place within one clock block of ``gap_minutes`` can never be
    parted, so each block is first summed up as its first and last time and its
    count. The ordered pass then sees at most one row per place and block,
    however busy the place is, and joins blocks that lie close enough.
    """
    gap = F.lit(gap_minutes * 60_000_000)
    block = F.floor(F.unix_micros("request_ts") / gap)
    bounds = [F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")]
    raw = requests.groupBy(*PLACE_COLUMNS, block.alias("block")).agg(
        F.min("request_ts").alias("first"), F.max("request_ts").alias("last"), F.count(F.lit(1)).alias("n")
    )
    blocks = raw.select(*[normalize_place(F.col(c)).alias(c) for c in PLACE_COLUMNS], "block", "first", "last", "n")
    blocks = blocks.groupBy(*PLACE_COLUMNS, "block").agg(*bounds)
    in_order = Window.partitionBy(*PLACE_COLUMNS).orderBy("block")
    quiet = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = blocks.withColumn("starts", F.coalesce(quiet > gap, F.lit(True)).cast("int"))
    numbered = starts.withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy(*PLACE_COLUMNS, "session").agg(*bounds).select(
        *PLACE_COLUMNS,
        F.col("first").alias("session_start"),
        F.col("last").alias("session_end"),
        F.col("n").cast("long").alias("request_count"),
    )


def overused_locations(requests: DataFrame, sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Locations with more requests than the mean plus ``sigmas`` sample deviations over all locations.

    ``share`` is the location's part of all requests that have coordinates.
    """
    located = requests.where("latitude is not null and longitude is not null")
    counts = located.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("request_count"))
    # One row, broadcast to all locations.
    totals = counts.agg(
        (F.avg("request_count") + F.lit(sigmas) * F.stddev_samp("request_count")).alias("limit"),
        F.sum("request_count").alias("total"),
    )
    over = counts.crossJoin(F.broadcast(totals)).where(F.col("request_count") > F.col("limit"))
    return over.select("latitude", "longitude", "request_count", (F.col("request_count") / F.col("total")).alias("share"))


def private_heat_map(
    requests: DataFrame, finest_level: int = FINEST_LEVEL, least_shown: int = LEAST_SHOWN
) -> DataFrame:
    """Counts on cells as fine as the data allows, none below ``least_shown``.

    A cell of level n is 2^-n degrees wide. Cells with too few requests pass them
    to the cell around them, up to level 0; what is left there is withheld.
    Requests off the globe or without coordinates are left out.
    """
    on_globe = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    scale = F.lit(float(2**finest_level))
    cells = requests.where(on_globe).groupBy(
        F.lit(None).cast("int").alias("level"),  # set once a cell is shown
        F.floor(F.col("latitude") * scale).cast("int").alias("cell_lat"),
        F.floor(F.col("longitude") * scale).cast("int").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("request_count"))
    enough = F.col("level").isNull() & (F.col("request_count") >= least_shown)
    for level in range(finest_level, -1, -1):
        cells = cells.withColumn("level", F.when(enough, F.lit(level)).otherwise(F.col("level")))
        if level:
            outer = [F.when(F.col("level").isNull(), F.shiftright(c, 1)).otherwise(F.col(c)).alias(c) for c in ("cell_lat", "cell_lon")]
            cells = cells.groupBy("level", *outer).agg(F.sum("request_count").alias("request_count"))
    return cells.where("level is not null")
