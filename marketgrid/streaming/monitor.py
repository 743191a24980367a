"""Streaming feed monitor: per fetch day, deliveries, rows, symbols, missing closes, stale rows.

Each micro-batch is reduced to small partial tables, written under the batch's
epoch so a replay overwrites its own output: per-day row counts, and the
distinct (day, batch_id) and (day, symbol) pairs needed for exact distinct
counts. The result combines all partials, so rows that arrive after their day
was first reported still count, and nothing is counted twice after a restart.
The partial tables grow with days times symbols, not with rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import sinks
from ..functions import nan_to_null, utc_date
from .deliveries import delivery_stream, run_stream, table_files


def _partials(batch: DataFrame):
    rows = batch.select(
        utc_date(F.col("fetched_at")).alias("fetch_day"), "batch_id", "symbol", "date",
        nan_to_null(F.col("close")).alias("close"),
    )
    counts = rows.groupBy("fetch_day").agg(
        F.count("*").alias("rows"),
        F.count(F.when(F.col("close").isNull(), 1)).alias("null_close_rows"),
        F.count(F.when(F.datediff(F.col("fetch_day"), F.col("date")) > 1, 1)).alias("stale_rows"),
    )
    batches = rows.select("fetch_day", "batch_id").distinct()
    symbols = rows.select("fetch_day", "symbol").distinct()
    return counts, batches, symbols


def monitor_summary(counts: DataFrame, batches: DataFrame, symbols: DataFrame) -> DataFrame:
    c = counts.groupBy("fetch_day").agg(
        F.sum("rows").cast("long").alias("rows"), F.sum("null_close_rows").cast("long").alias("null_close_rows"),
        F.sum("stale_rows").cast("long").alias("stale_rows"),
    )
    d = batches.groupBy("fetch_day").agg(F.countDistinct("batch_id").alias("deliveries"))
    s = symbols.groupBy("fetch_day").agg(F.countDistinct("symbol").alias("symbols"))
    return c.join(d, "fetch_day").join(s, "fetch_day").select(
        "fetch_day", "deliveries", "rows", "symbols", "null_close_rows", "stale_rows"
    )


def run_monitor_stream(spark: SparkSession, folder: str, pattern: str, wh: sinks.Warehouse,
                       files_per_batch: int | None = None) -> None:
    """Record the partials of every delivery file not yet seen by the checkpoint."""

    def record(batch: DataFrame, epoch: int) -> None:
        for name, part in zip(("counts", "batches", "symbols"), _partials(batch)):
            part.write.mode("overwrite").parquet(wh.table(f"monitor_{name}/epoch={epoch}"))

    run_stream(delivery_stream(spark, folder, pattern, files_per_batch), record, wh.table("_checkpoints/monitor"))


def read_monitor(spark: SparkSession, wh: sinks.Warehouse) -> DataFrame:
    parts = [spark.read.parquet(wh.table(f"monitor_{n}")) for n in ("counts", "batches", "symbols")]
    return monitor_summary(*parts)


def stream_delivery_monitor(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Feed statistics per UTC fetch day over the whole delivery stream."""
    wh = sinks.Warehouse.fresh(spark, "stream-monitor")
    run_monitor_stream(spark, *table_files(spark, root, "price_bars"), wh, files_per_batch)
    return read_monitor(spark, wh)


STREAM_DELIVERY_MONITOR_SQL = """
WITH r AS (SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_day, batch_id, symbol, date,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS close FROM price_bars)
SELECT fetch_day, count(DISTINCT batch_id) AS deliveries, count(*) AS rows, count(DISTINCT symbol) AS symbols,
  count(*) FILTER (WHERE close IS NULL) AS null_close_rows, count(*) FILTER (WHERE fetch_day - date > 1) AS stale_rows
FROM r GROUP BY fetch_day
"""
