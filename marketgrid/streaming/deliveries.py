"""Streaming price deliveries: keep clean bars and truth current by upsert.

Deliveries are read with the Structured Streaming file source from the folder
they land in (``pattern`` picks the delivery files). Each micro-batch is merged
with ``foreachBatch``: the batch and the stored rows of the years it touches are
reduced to the latest delivery per key and those year partitions are replaced.
The merge is a pure function of stored state and batch, so replaying a batch
after a restart rewrites the same rows; the checkpoint records which files
were seen, so none is lost or applied twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import sinks
from ..operators import truth as tr
from ..operators.calendar import Calendar, default_as_of
from ..plans import common
from ..plans import prices as price_jobs
from ..plans import truth as truth_jobs
from ..sources import tables

TRUTH_KEY = ["date", "universe", "symbol"]


def delivery_stream(spark: SparkSession, folder: str, pattern: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed delivery files as a stream, in the schema of the landed table."""
    sample = spark.read.option("pathGlobFilter", pattern).parquet(folder)
    reader = spark.readStream.schema(sample.schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def table_files(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Folder and file pattern of a landed table, be it one file or a folder of part files."""
    files = spark.read.parquet(f"{root}/{name}.parquet").inputFiles()
    alone = len(files) == 1 and files[0].endswith(f"/{name}.parquet")
    return (root, f"{name}.parquet") if alone else (f"{root}/{name}.parquet", "*.parquet")


def run_stream(stream: DataFrame, handler, checkpoint: str, output: str = "append") -> None:
    """Process everything available now, batch by batch, and stop."""
    q = stream.writeStream.outputMode(output).foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _as_of_seen(clean: DataFrame, cal: Calendar):
    """The day after the latest session delivered so far (capped by the calendar)."""
    last = clean.agg(F.max("date").alias("d")).first()["d"]
    end = default_as_of(cal)
    if last is None:
        return None
    return min(end, last + dt.timedelta(days=1))


def run_price_stream(spark: SparkSession, folder: str, pattern: str, cal: Calendar, wh: sinks.Warehouse,
                     files_per_batch: int | None = None) -> None:
    """Merge every delivery file not yet seen by the checkpoint into clean bars."""

    def merge(batch: DataFrame, epoch: int) -> None:
        price_jobs.ingest(spark, batch, cal, wh)

    run_stream(delivery_stream(spark, folder, pattern, files_per_batch), merge, wh.table("_checkpoints/bars"))


def restart_dates(batch: DataFrame, cal: Calendar, members: DataFrame, stored: DataFrame) -> DataFrame:
    """Per symbol, the first session whose truth a micro-batch can change.

    That is the earliest session the batch delivers for the symbol (late bars
    and restatements also change the following returns), else the first
    session after the stored truth. A symbol with a (universe, symbol) pair
    new to truth gets NULL: its whole history is computed.
    """
    last = stored.agg(F.max("date").alias("d")).first()["d"]
    delivered = batch.join(cal.dates(), "date", "left_semi").groupBy("symbol").agg(F.min("date").alias("from_date"))
    after_stored = F.lit(last + dt.timedelta(days=1)) if last is not None else F.lit(None).cast("date")
    fresh_sessions = members.select("symbol").distinct().withColumn("from_date", after_stored)
    added = members.join(stored.select("universe", "symbol").distinct(), ["universe", "symbol"], "left_anti")
    whole = added.select("symbol").distinct().withColumn("from_date", F.lit(None).cast("date"))
    cand = delivered.unionByName(fresh_sessions).unionByName(whole)
    return cand.groupBy("symbol").agg(
        F.when(F.count(F.when(F.col("from_date").isNull(), 1)) > 0, F.lit(None).cast("date")).otherwise(F.min("from_date")).alias("from_date")
    )


def upsert_changed(spark: SparkSession, rows: DataFrame, members: DataFrame, wh: sinks.Warehouse) -> None:
    """Replace the recomputed keys in truth and drop pairs no longer members.

    Only the year partitions holding recomputed or dropped rows are rewritten:
    stored rows of those years minus the replaced keys and dropped pairs, plus
    the recomputed rows, materialised before the partitions are replaced.
    """
    path = wh.table("truth")
    stored = sinks.read_stored(spark, path, tables.TRUTH)
    dropped = stored.select("universe", "symbol").distinct().join(members, ["universe", "symbol"], "left_anti")
    touched = rows.select(F.year("date").alias("y")).unionByName(
        stored.join(dropped, ["universe", "symbol"], "left_semi").select(F.year("date").alias("y"))
    ).distinct()
    keep = stored.join(touched, F.year(stored["date"]) == touched["y"], "left_semi")
    keep = keep.join(rows.select(*TRUTH_KEY), TRUTH_KEY, "left_anti").join(dropped, ["universe", "symbol"], "left_anti")
    merged = keep.unionByName(rows.select(*tables.TRUTH.fieldNames())).checkpoint(eager=True)
    # one row per year: those whose last rows were dropped
    gone = [r["y"] for r in touched.join(merged.select(F.year("date").alias("y")).distinct(), "y", "left_anti").collect()]
    membership = wh.table("universe_membership")
    sinks.overwrite_partitions(tr.membership_of(merged), membership, tables.UNIVERSE_MEMBERSHIP)
    sinks.empty_years(spark, membership, tables.UNIVERSE_MEMBERSHIP, gone)
    sinks.overwrite_partitions(merged, path, tables.TRUTH)
    sinks.empty_years(spark, path, tables.TRUTH, gone)


def run_truth_stream(spark: SparkSession, folder: str, pattern: str, cal: Calendar, intervals: DataFrame,
                     wh: sinks.Warehouse, files_per_batch: int | None = None) -> None:
    """Merge new delivery files into clean bars, then upsert the truth rows they change.

    After each micro-batch truth equals the full backfill of the deliveries
    seen so far, for sessions up to the latest delivered date. Each symbol is
    recomputed only from its restart date (see ``restart_dates``) and from its
    last price before it, so a daily batch touches a few sessions per symbol;
    late bars and restatements change the rows they affect, including the
    next session's returns.
    """

    def refresh(batch: DataFrame, epoch: int) -> None:
        price_jobs.ingest(spark, batch, cal, wh)
        clean = sinks.read_stored(spark, wh.table("clean_bars"), tables.CLEAN_BARS)
        as_of = _as_of_seen(clean, cal)
        if as_of is None:
            return
        members = tr.current_members(intervals, cal, as_of)
        if not sinks.stored_exists(spark, wh.table("truth")):
            truth_jobs.write_truth(spark, tr.backfill_truth(clean, cal, intervals, common.HISTORY_START, as_of), wh)
            return
        stored = sinks.read_stored(spark, wh.table("truth"), tables.TRUTH)
        restart = restart_dates(batch, cal, members, stored).checkpoint(eager=True)
        rows = tr.truth_from(clean, cal, members, common.HISTORY_START, as_of, restart)
        upsert_changed(spark, rows, members, wh)

    run_stream(delivery_stream(spark, folder, pattern, files_per_batch), refresh, wh.table("_checkpoints/truth"))


def stream_price_deliveries(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Clean bars kept current from the delivery stream, read back at the end."""
    wh = sinks.Warehouse.fresh(spark, "stream-bars")
    run_price_stream(spark, *table_files(spark, root, "price_bars"), common.calendar(spark, root), wh, files_per_batch)
    return sinks.read_stored(spark, wh.table("clean_bars"), tables.CLEAN_BARS)


def stream_truth_refresh(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Truth kept equal to the full backfill of the deliveries seen so far, read back at the end."""
    wh = sinks.Warehouse.fresh(spark, "stream-truth")
    cal = common.calendar(spark, root)
    run_truth_stream(spark, *table_files(spark, root, "price_bars"), cal, tables.membership_intervals(spark, root), wh, files_per_batch)
    return sinks.read_stored(spark, wh.table("truth"), tables.TRUTH)


# Reference SQL (DuckDB): the final state of each stream equals the batch job
# over the whole input.
STREAM_PRICE_DELIVERIES_SQL = price_jobs.INGEST_PRICE_DELIVERIES_SQL
STREAM_TRUTH_REFRESH_SQL = truth_jobs.BACKFILL_FULL_SQL
