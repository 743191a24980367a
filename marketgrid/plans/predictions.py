"""Prediction jobs: ingestion, key index, tracking metrics, overlays and audits."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import sinks
from ..operators import predictions as ops
from ..operators import truth as tr
from ..operators import universes as uni
from ..operators.calendar import default_as_of
from ..sources import prediction_files as pf
from ..sources import tables
from . import common
from . import reference_sql as rs


def parsed(spark: SparkSession, root: str, run_timestamp=None) -> tuple[DataFrame, DataFrame]:
    """(files, parsed lines). The default run time is the latest landing time."""
    files = tables.prediction_files(spark, root)
    if run_timestamp is None:
        _, run_timestamp = ops.run_stamps(files)
    return files, pf.parsed_lines(files, run_timestamp)


def predictions(spark: SparkSession, root: str) -> DataFrame:
    """Kept prediction rows, as ingestion keeps them, without writing anything."""
    _, lines = parsed(spark, root)
    return ops.kept_predictions(lines)


def ingest(spark: SparkSession, files: DataFrame, lines: DataFrame, wh: sinks.Warehouse) -> None:
    """Append kept rows to predictions; write quarantined lines and skipped files.

    Fails, naming the files, when a file has no date or no symbol column.
    """
    ops.check_required_columns(files)
    write(files, lines, wh, uuid.uuid4().hex)


def write(files: DataFrame, lines: DataFrame, wh: sinks.Warehouse, load: str) -> None:
    """Write files and their parsed lines as one load; the same load again replaces itself."""
    sinks.append_notes(ops.quarantined_lines(lines), wh.table("quarantine_prediction_lines"), load)
    sinks.append_notes(ops.skipped_files(files), wh.table("skipped_prediction_files"), load)
    sinks.append(ops.kept_predictions(lines), wh.table("predictions"), tables.PREDICTIONS, "date", load)


def ingest_prediction_files(spark: SparkSession, root: str) -> DataFrame:
    """Prediction CSV files parsed into the predictions table, read back."""
    files, lines = parsed(spark, root)
    wh = sinks.Warehouse.fresh(spark, "predictions")
    ingest(spark, files, lines, wh)
    return sinks.read_stored(spark, wh.table("predictions"), tables.PREDICTIONS)


def prediction_key_index(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (date, symbol, universe) named by any prediction file."""
    _, lines = parsed(spark, root)
    return ops.key_index(lines)


def track(spark: SparkSession, files: DataFrame, wh: sinks.Warehouse, run_date, run_timestamp) -> int:
    """Append one pred_count row per universe to the metrics history; return the total."""
    ops.check_required_columns(files)
    lines = pf.parsed_lines(files, run_timestamp)
    metrics = ops.count_metrics(ops.kept_predictions(lines), run_date, run_timestamp).checkpoint(eager=True)
    sinks.append(metrics, wh.table("metrics_history"), tables.METRICS_HISTORY, "run_date")
    return ops.total_predictions(metrics)


def track_predictions(spark: SparkSession, root: str, run_date=None, run_timestamp=None) -> DataFrame:
    """pred_count rows per universe appended to the metrics history, read back.

    Run stamps default to the latest landing time of the input and its date, so
    a rerun over the same files gives the same rows.
    """
    files = tables.prediction_files(spark, root)
    d, t = ops.run_stamps(files)
    wh = sinks.Warehouse.fresh(spark, "track")
    track(spark, files, wh, common.as_date(run_date) or d, run_timestamp or t)
    return sinks.read_stored(spark, wh.table("metrics_history"), tables.METRICS_HISTORY)


def _stand_in_truth(spark, root):
    full = common.calendar(spark, root)
    b = common.bars(spark, root, full)
    iv = tables.membership_intervals(spark, root)
    return full, b, tr.backfill_truth(b, full, iv, common.HISTORY_START, default_as_of(full))


def prediction_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Each model's latest prediction beside the realised truth of every member."""
    _, _, truth = _stand_in_truth(spark, root)
    return ops.prediction_overlay(truth, ops.latest_runs(predictions(spark, root)))


def prediction_error_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAE, RMSE, hit rate and IC of latest-run predictions against realised returns."""
    full = common.calendar(spark, root)
    b = common.bars(spark, root, full)
    files, lines = parsed(spark, root)
    truth = tr.truth_at_keys(ops.key_index(lines), b, full)
    return ops.prediction_error_metrics(ops.latest_runs(ops.kept_predictions(lines)), truth)


def prediction_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per date, universe and model: predicted symbols, members and matches."""
    full = common.calendar(spark, root)
    tl = uni.universe_timeline(spark, tables.membership_intervals(spark, root), full)
    return ops.prediction_coverage(predictions(spark, root), tl)


def unmatched_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predicted keys without a realised price, with the reason."""
    full = common.calendar(spark, root)
    b = common.bars(spark, root, full)
    return ops.unmatched_predictions(predictions(spark, root), b, full.dates())


def duplicate_prediction_files(spark: SparkSession, root: str) -> DataFrame:
    """Prediction files whose body duplicates another landed file."""
    return ops.duplicate_files(tables.prediction_files(spark, root))


def prediction_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """All models' predictions combined into one per constituent, appended to the predictions table as model 'ensemble'."""
    full = common.calendar(spark, root)
    files, lines = parsed(spark, root)
    lines = lines.checkpoint(eager=True)  # the keys, their truth and the predictions all read them
    truth = tr.truth_at_keys(ops.key_index(lines), common.bars(spark, root, full), full)
    rows = ops.ensemble(ops.kept_predictions(lines), truth).checkpoint(eager=True)
    wh = sinks.Warehouse.fresh(spark, "ensemble")
    stored = rows.withColumns({"model_name": F.lit("ensemble"), "version": F.lit("v1"), "run_timestamp": F.lit(ops.run_stamps(files)[1]).cast("timestamp")})
    sinks.append(stored, wh.table("predictions"), tables.PREDICTIONS, "date")
    return rows


def prediction_ranking_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Returns and levels of five groups of constituents per model, from highest to lowest prediction."""
    full = common.calendar(spark, root)
    latest = ops.latest_runs(predictions(spark, root)).checkpoint(eager=True)  # read for its dates and for its rows
    dates = latest.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    if dates["first"] is None:
        return ops.ranking_backtest(latest, spark.createDataFrame([], tr.TRUTH_DDL))
    intervals = tables.membership_intervals(spark, root)
    truth = tr.point_in_time_truth_between(spark, common.bars(spark, root, full), full, intervals, common.HISTORY_START, dates["first"], dates["last"])
    return ops.ranking_backtest(latest, truth)


# Reference SQL (DuckDB) for the jobs above.

INGEST_PREDICTION_FILES_SQL = rs.BASE + rs.PREDICTION_LINES + "\nSELECT * FROM preds"

PREDICTION_KEY_INDEX_SQL = rs.BASE + rs.PREDICTION_LINES + "\nSELECT * FROM pred_keys"

TRACK_PREDICTIONS_SQL = rs.BASE + rs.PREDICTION_LINES + """
SELECT CAST(timezone('UTC', (SELECT t FROM run_stamp)) AS DATE) AS run_date, universe, 'pred_count' AS metric,
       CAST(count(*) AS DOUBLE) AS value, 'all' AS window, (SELECT t FROM run_stamp) AS run_timestamp
FROM preds GROUP BY universe"""

PREDICTION_OVERLAY_SQL = rs.BASE + rs.PREDICTION_LINES + rs.backfill("b") + """
SELECT t.date, t.universe, t.symbol, t.log_ret, l.model_name, l.version, l.pred_log_ret
FROM b_truth t LEFT JOIN latest l USING (date, universe, symbol)"""

PREDICTION_ERROR_METRICS_SQL = rs.BASE + rs.PREDICTION_LINES + rs.TRUTH_AT_KEYS + """
SELECT l.universe, l.model_name, l.version, count(*) AS n, avg(abs(l.pred_log_ret - k.log_ret)) AS mae,
       sqrt(avg((l.pred_log_ret - k.log_ret) ^ 2)) AS rmse,
       avg(CASE WHEN sign(l.pred_log_ret) = sign(k.log_ret) THEN 1.0 ELSE 0.0 END) AS hit_rate,
       CASE WHEN count(*) >= 2 AND var_pop(l.pred_log_ret) > 0 AND var_pop(k.log_ret) > 0
            THEN greatest(-1.0, least(1.0, covar_pop(l.pred_log_ret, k.log_ret) / sqrt(var_pop(l.pred_log_ret) * var_pop(k.log_ret)))) END AS ic
FROM latest l JOIN key_truth k USING (date, universe, symbol)
GROUP BY l.universe, l.model_name, l.version"""

PREDICTION_COVERAGE_SQL = rs.BASE + rs.TIMELINE + rs.PREDICTION_LINES + """,
ps AS (SELECT DISTINCT date, universe, model_name, symbol FROM preds),
sizes AS (SELECT date, universe, count(*) AS n FROM timeline GROUP BY date, universe)
SELECT ps.date, ps.universe, ps.model_name, count(*) AS n_predicted, coalesce(max(sizes.n), 0) AS n_members,
       count(t.symbol) AS n_matched
FROM ps LEFT JOIN timeline t ON t.date = ps.date AND t.universe = ps.universe AND t.symbol = ps.symbol
LEFT JOIN sizes ON sizes.date = ps.date AND sizes.universe = ps.universe
GROUP BY ps.date, ps.universe, ps.model_name"""

UNMATCHED_PREDICTIONS_SQL = rs.BASE + rs.PREDICTION_LINES + """,
k AS (SELECT DISTINCT date, universe, symbol FROM preds)
SELECT k.date, k.universe, k.symbol,
       CASE WHEN k.date NOT IN (SELECT date FROM sessions) THEN 'off_calendar'
            WHEN k.symbol NOT IN (SELECT symbol FROM clean_bars) THEN 'unknown_symbol' ELSE 'no_close' END AS reason
FROM k WHERE NOT EXISTS (SELECT 1 FROM clean_bars b WHERE b.date = k.date AND b.symbol = k.symbol AND b.close IS NOT NULL)"""

DUPLICATE_PREDICTION_FILES_SQL = """
SELECT file_id, min(file_id) OVER (PARTITION BY body) AS group_first, count(*) OVER (PARTITION BY body) AS n_copies
FROM prediction_files QUALIFY count(*) OVER (PARTITION BY body) >= 2"""

PREDICTION_ENSEMBLE_SQL = rs.BASE + rs.PREDICTION_LINES + rs.TRUTH_AT_KEYS + """,
counting AS (SELECT date, universe, symbol, model_name, pred_log_ret AS pred FROM preds WHERE model_name IS DISTINCT FROM 'ensemble'
  QUALIFY row_number() OVER (PARTITION BY date, universe, symbol, model_name ORDER BY run_timestamp DESC NULLS LAST, pred_log_ret DESC) = 1),
missed AS (SELECT l.universe, l.model_name, l.date, (l.pred - t.log_ret) ^ 2 AS e FROM counting l JOIN key_truth t USING (date, universe, symbol)),
errors AS (SELECT d.universe, d.model_name, d.date, avg(m.e) AS error FROM (SELECT DISTINCT universe, model_name, date FROM counting) d
  JOIN missed m ON m.universe = d.universe AND m.model_name IS NOT DISTINCT FROM d.model_name AND m.date < d.date GROUP BY ALL)
SELECT l.date, l.universe, l.symbol,
  CASE WHEN count(error) > 0 THEN sum(pred / (error + 1e-12)) / sum(1 / (error + 1e-12)) ELSE avg(pred) END AS pred_log_ret,
  CASE WHEN count(error) > 0 THEN count(error) ELSE count(*) END AS n_models
FROM counting l LEFT JOIN errors e ON e.universe = l.universe AND e.date = l.date AND e.model_name IS NOT DISTINCT FROM l.model_name GROUP BY ALL"""

PREDICTION_RANKING_BACKTEST_SQL = rs.BASE + rs.TIMELINE + rs.padded("p", rs.HISTORY_START, rs.DEFAULT_AS_OF, "SELECT symbol FROM timeline") + rs.PREDICTION_LINES + """,
matched AS (SELECT l.date, l.universe, l.model_name, l.version, l.symbol, l.pred_log_ret, w.arith_ret
  FROM latest l JOIN timeline t ON t.date = l.date AND t.universe = l.universe AND t.symbol = l.symbol
  JOIN p_w w ON w.date = l.date AND w.symbol = l.symbol WHERE w.arith_ret IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY date, universe, model_name, version ORDER BY pred_log_ret DESC, symbol) AS k,
  count(*) OVER (PARTITION BY date, universe, model_name, version) AS n FROM matched),
daily AS (SELECT date, universe, model_name, version, CAST(5 * (k - 1) // n + 1 AS INTEGER) AS bucket, count(*) AS n_symbols, avg(arith_ret) AS ret
  FROM ranked WHERE n >= 5 GROUP BY ALL)
SELECT *, product(1 + ret) OVER (PARTITION BY universe, model_name, version, bucket ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level
FROM daily"""
