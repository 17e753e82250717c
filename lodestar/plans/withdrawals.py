"""Withdrawing request ids from every table of a finished popularity job.

A withdrawal writes a new revision of the job's tables beside the old one, as if
the withdrawn ids had never been received:

* a cleaned request whose kept id is withdrawn passes to the smallest other id
  with the same content, found in the raw requests, or goes;
* its label stays, since it depends on the coordinates alone;
* only POIs that lost a request get new statistics; popularity follows from all.

The large tables are read once each and joined with the withdrawn rows, which
are broadcast while they are few. Every table is a stage, so a stopped
withdrawal is finished by the next call. All ids withdrawn so far are kept:
a later withdrawal never falls back to one of them.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import dedup, geo_reports, stats
from lodestar.operators.dedup import CONTENT_KEY
from lodestar.plans import jobs, storage
from lodestar.plans.stages import StageStore, latest_revision, revision
from lodestar.session import broadcast_if_small, scratch_path
from lodestar.sources.requests import parse_requests, read_raw_requests
from lodestar.sources.tables import table_path


def _same(left: DataFrame, right: DataFrame, columns) -> F.Column:
    return reduce(and_, [left[c].eqNullSafe(right[c]) for c in columns])


def withdraw_requests(spark: SparkSession, requests_path: str, out_dir: str, ids: DataFrame) -> None:
    """Withdraw the ``request_id`` values of ``ids`` from the tables that a popularity job wrote to ``out_dir``.

    ``requests_path``: the raw requests the job ran on. Ids that were withdrawn
    before, are unknown or NULL change nothing.
    """
    current, number = latest_revision(spark, out_dir)
    following = revision(spark, out_dir, number + 1)
    if following.is_complete("withdrawn"):  # a stopped withdrawal
        _write_revision(spark, requests_path, current, following)
        current, following = following, revision(spark, out_dir, number + 2)
    ids = ids.select(F.col("request_id").cast("long")).where("request_id is not null").distinct()
    if current.is_complete("withdrawn"):
        before = current.read("withdrawn")
        ids = ids.join(before, "request_id", "left_anti")
        if ids.isEmpty():
            return
        ids = ids.unionByName(before)
    elif ids.isEmpty():
        return
    following.save(ids, "withdrawn")
    _write_revision(spark, requests_path, current, following)


def _write_revision(spark: SparkSession, requests_path: str, old: StageStore, new: StageStore) -> None:
    ids = new.read("withdrawn")
    ids = broadcast_if_small(ids, ids.count())

    gone = new.save(old.read("cleaned").join(ids, "request_id", "left_semi"), "gone")
    gone_rows = gone.count()
    raw = parse_requests(read_raw_requests(spark, requests_path).join(ids, "request_id", "left_anti"))
    contents = broadcast_if_small(gone.select(*CONTENT_KEY), gone_rows)
    heirs = dedup.clean_requests(raw.join(contents, _same(raw, contents, CONTENT_KEY), "left_semi"))
    heirs = heirs.withColumnRenamed("request_id", "heir_id")
    replaced = gone.join(heirs, _same(gone, heirs, CONTENT_KEY), "left").select(
        F.struct("request_id", *[gone[c] for c in CONTENT_KEY]).alias("old"), "heir_id"
    )
    replaced = broadcast_if_small(new.save(replaced, "replaced"), gone_rows)

    def matched(rows: DataFrame) -> DataFrame:
        """Rows with ``old`` and ``heir_id`` of their replacement; both NULL where the id stays."""
        old_row = F.col("old")
        return rows.join(
            replaced, reduce(and_, [rows[c].eqNullSafe(old_row[c]) for c in ("request_id", *CONTENT_KEY)]), "left"
        )

    def passed_on(rows: DataFrame) -> DataFrame:
        left = matched(rows).where("old is null or heir_id is not null")
        return left.withColumn("request_id", F.coalesce("heir_id", "request_id")).select(*rows.columns)

    new.save(passed_on(old.read("cleaned")), "cleaned")
    new.save(old.read("quarantine").join(ids, "request_id", "left_anti"), "quarantine")
    labelled = new.save(passed_on(old.read("labelled")), "labelled")

    lost = matched(old.read("labelled")).where("old is not null and heir_id is null").select("poi_id").distinct()
    lost = new.save(lost, "pois_with_losses")
    bound = old.read("poi_stats").count()
    lost = broadcast_if_small(lost, bound)

    def renewed(before: DataFrame, after: DataFrame) -> DataFrame:
        return before.join(lost, _same(before, lost, ["poi_id"]), "left_anti").unionByName(after)

    shrunk = labelled.join(lost, _same(labelled, lost, ["poi_id"]), "left_semi")
    poi_stats = new.save(renewed(old.read("poi_stats"), stats.poi_stats(shrunk)), "poi_stats")
    inliers = stats.inlier_requests(shrunk, stats.outlier_thresholds(poi_stats), row_bound=bound)
    trimmed = new.save(renewed(old.read("poi_stats_trimmed"), stats.poi_stats(inliers)), "poi_stats_trimmed")
    new.save(stats.popularity(stats.density_zscore(trimmed)), "popularity")
    storage.mark_done(spark, f"{new.folder}/_DONE")


def withdraw_conflicting_requests(spark: SparkSession, root: str) -> DataFrame:
    """Run the popularity job, then withdraw every id that different requests share; returns the labelled table."""
    requests_path = table_path(root, "geo_requests")
    out_dir = scratch_path(spark, "withdraw_requests")
    jobs.run_popularity_job(spark, requests_path, table_path(root, "poi_list"), out_dir)
    conflicts = geo_reports.conflicting_request_ids(read_raw_requests(spark, requests_path))
    withdraw_requests(spark, requests_path, out_dir, conflicts)
    return jobs.popularity_stage(spark, out_dir, "labelled")
