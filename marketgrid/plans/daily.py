"""The daily run: take in what was delivered since the last one, and say what changed.

Truth is repaired from all prices, new prediction files are ingested, and the coming session is
forecast. Each step leaves a warehouse that a rerun can go on from.

Prediction files are taken in as loads. A load is listed with its files before they are read, and
marked as finished once they are stored. A run that finds a listed load without the mark writes it
again under the same name, which replaces whatever the stopped run had written of it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import sinks
from ..operators import model as mdl
from ..operators import predictions as ops
from ..operators.calendar import next_session
from ..sources import prediction_files as pf
from ..sources import tables
from . import common, predictions, truth
from .model import forecasts, training_rows

LISTED, FINISHED = "listed_prediction_files", "finished_loads"


def _finished(spark: SparkSession, wh: sinks.Warehouse) -> DataFrame:
    return sinks.read_notes(spark, wh.table(FINISHED), "finished_at timestamp, load string").select("load")


def _finish(spark: SparkSession, wh: sinks.Warehouse, load: str) -> None:
    sinks.append_notes(spark.range(1).select(F.current_timestamp().alias("finished_at")), wh.table(FINISHED), load)


def _stored(spark: SparkSession, wh: sinks.Warehouse, loads: list[str]) -> DataFrame:
    """Prediction rows of some loads, counted by universe."""
    rows = sinks.read_notes(spark, wh.table("predictions"), "universe string, load string")
    return rows.where(F.col("load").isin(loads)).groupBy("universe").agg(F.count("*").cast("double").alias("value"))


def ingest_new_files(spark: SparkSession, files: DataFrame, wh: sinks.Warehouse) -> list[str]:
    """Ingest the files that no earlier run has taken in; return the loads written, those left unfinished before included."""
    listed = sinks.read_notes(spark, wh.table(LISTED), "file_id long, load string")
    new = files.select("file_id").join(listed, "file_id", "left_anti")
    if not new.isEmpty():
        sinks.append_notes(new, wh.table(LISTED), uuid.uuid4().hex)
        listed = sinks.read_notes(spark, wh.table(LISTED), "file_id long, load string")
    # one name per run since the last finished one
    loads = [r["load"] for r in listed.select("load").distinct().join(_finished(spark, wh), "load", "left_anti").collect()]
    for load in loads:
        own = files.join(listed.where(F.col("load") == load), "file_id", "left_semi")
        ops.check_required_columns(own)
        predictions.write(own, pf.parsed_lines(own, ops.run_stamps(own)[1]), wh, load)
        _finish(spark, wh, load)
    return loads


def forecast_next_session(spark: SparkSession, root: str, wh: sinks.Warehouse, run_timestamp: dt.datetime) -> list[str]:
    """Append the baseline model's forecasts for the coming session, unless they are stored; return the load written."""
    coming = next_session(common.calendar(spark, root))
    load = f"forecast-{coming}"
    if coming is None or not _finished(spark, wh).where(F.col("load") == load).isEmpty():
        return []
    rows, full = training_rows(spark, root)
    preds = forecasts(rows.checkpoint(eager=True), full.sessions.where(F.col("date") == F.lit(full.last)).select("date"))
    preds = preds.select(
        F.col("target_date").alias("date"), "universe", "symbol", "pred_log_ret", F.lit(mdl.MODEL_NAME).alias("model_name"),
        F.lit(mdl.MODEL_VERSION).alias("version"), F.lit(run_timestamp).cast("timestamp").alias("run_timestamp"),
    )
    sinks.append(preds, wh.table("predictions"), tables.PREDICTIONS, "date", load)
    _finish(spark, wh, load)
    return [load]


def run(spark: SparkSession, root: str, wh: sinks.Warehouse, run_date=None, run_timestamp: dt.datetime | None = None) -> DataFrame:
    """Bring the warehouse up to date and return the metric rows appended: what changed, by universe.

    The run date defaults to the last session, the run time to the midnight after it.
    """
    full = common.calendar(spark, root)
    date = common.as_date(run_date) or full.last
    stamp = run_timestamp or dt.datetime.combine(date + dt.timedelta(days=1), dt.time())
    changes = truth.repair(spark, common.bars(spark, root, full), full, tables.membership_intervals(spark, root), wh)
    counts = changes.groupBy("universe", F.concat(F.lit("truth_"), "change").alias("metric")).agg(F.count("*").cast("double").alias("value"))
    files = ingest_new_files(spark, tables.prediction_files(spark, root), wh)
    ahead = forecast_next_session(spark, root, wh, stamp)
    for metric, loads in (("new_predictions", files), ("forecasts", ahead)):
        counts = counts.unionByName(_stored(spark, wh, loads).withColumn("metric", F.lit(metric)))
    rows = counts.select(
        F.lit(date).cast("date").alias("run_date"), "universe", "metric", "value", F.lit("all").alias("window"), F.lit(stamp).cast("timestamp").alias("run_timestamp")
    ).checkpoint(eager=True)
    sinks.append(rows, wh.table("metrics_history"), tables.METRICS_HISTORY, "run_date")
    return rows
