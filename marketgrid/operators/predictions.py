"""Prediction rows: ingestion rules, key index, tracking metrics and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import functions as fx
from ..sources.prediction_files import file_headers

PREDICTION_COLS = ("date", "universe", "symbol", "pred_log_ret", "model_name", "version", "run_timestamp")


class MissingColumnError(ValueError):
    """Prediction files have no date or no symbol column; ``files`` lists all of them."""

    def __init__(self, message: str, files: DataFrame):
        super().__init__(message)
        self.files = files


def check_required_columns(files: DataFrame, limit: int = 10) -> None:
    """Fail if files lack a date or a symbol column.

    The error's ``files`` table holds every such file; its message names the first ``limit``.
    """
    fail_on(incomplete_files(files), limit)


def incomplete_files(files: DataFrame) -> DataFrame:
    """Files without a date or without a symbol column."""
    return file_headers(files).where(F.col("date_pos").isNull() | F.col("symbol_pos").isNull()).select("file_id", "path")


def fail_on(bad: DataFrame, limit: int = 10) -> None:
    rows = bad.orderBy("path", "file_id").limit(limit).collect()
    if rows:
        names = ", ".join(f"{r['path']} (file_id {r['file_id']})" for r in rows)
        raise MissingColumnError(f"{bad.count()} prediction files without a date or symbol column, first {names}", bad)


def _has_symbol(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def kept_predictions(lines: DataFrame) -> DataFrame:
    """Rows of files with a prediction column and a parsed date, symbol and value."""
    kept = lines.where(
        F.col("has_prediction") & F.col("date").isNotNull() & _has_symbol(F.col("symbol")) & F.col("pred_log_ret").isNotNull()
    )
    return kept.select(*PREDICTION_COLS)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines of ingested files whose date could not be parsed, with file and line number."""
    q = lines.where(F.col("has_prediction") & F.col("has_date") & F.col("date").isNull())
    return q.select("file_id", "path", "line_no", "date_text")


def skipped_files(files: DataFrame) -> DataFrame:
    """Files without a prediction column; they still name keys."""
    return file_headers(files).where(F.col("pred_pos").isNull()).select("file_id", "path", "header")


def key_index(lines: DataFrame) -> DataFrame:
    """Distinct (date, symbol, universe) named by any file, prediction column or not."""
    keys = lines.where(F.col("date").isNotNull() & _has_symbol(F.col("symbol")))
    return keys.select("date", "symbol", "universe").distinct()


def count_metrics(preds: DataFrame, run_date: dt.date, run_timestamp: dt.datetime) -> DataFrame:
    """One pred_count metric row per universe, duplicates included."""
    counts = preds.groupBy("universe").agg(F.count("*").cast("double").alias("value"))
    return counts.select(
        F.lit(run_date).cast("date").alias("run_date"), "universe", F.lit("pred_count").alias("metric"), "value",
        F.lit("all").alias("window"), F.lit(run_timestamp).cast("timestamp").alias("run_timestamp"),
    )


def total_predictions(metrics: DataFrame) -> int:
    """The sum of the metric values as an integer; 0 when there are none."""
    row = metrics.agg(F.coalesce(F.sum("value"), F.lit(0.0)).cast("long").alias("n")).first()
    return int(row["n"])


def latest_runs(preds: DataFrame) -> DataFrame:
    """Per (date, universe, symbol, model_name, version) the latest run's row.

    Ties on run_timestamp go to the larger prediction. NULL model or version is
    a value of its own (window partitions group NULLs together).
    """
    w = Window.partitionBy("date", "universe", "symbol", "model_name", "version").orderBy(
        F.col("run_timestamp").desc_nulls_last(), F.col("pred_log_ret").desc_nulls_last()
    )
    return preds.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def prediction_overlay(truth: DataFrame, latest: DataFrame) -> DataFrame:
    """Truth rows left-joined to the latest predictions of every model."""
    p = latest.select("date", "universe", "symbol", "model_name", "version", "pred_log_ret")
    j = truth.select("date", "universe", "symbol", "log_ret").join(p, ["date", "universe", "symbol"], "left")
    return j.select("date", "universe", "symbol", "log_ret", "model_name", "version", "pred_log_ret")


def _sign(c: Column) -> Column:
    return F.signum(c)


def prediction_error_metrics(latest: DataFrame, truth: DataFrame) -> DataFrame:
    """Per (universe, model, version): n, MAE, RMSE, sign hit rate and Pearson IC."""
    m = latest.join(truth.select("date", "universe", "symbol", "log_ret"), ["date", "universe", "symbol"], "inner")
    err = F.col("pred_log_ret") - F.col("log_ret")
    agg = m.groupBy("universe", "model_name", "version").agg(
        F.count("*").alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.when(_sign(F.col("pred_log_ret")) == _sign(F.col("log_ret")), 1.0).otherwise(0.0)).alias("hit_rate"),
        F.covar_pop("pred_log_ret", "log_ret").alias("_cov"),
        F.var_pop("pred_log_ret").alias("_vp"),
        F.var_pop("log_ret").alias("_vt"),
    )
    ic = F.when(
        (F.col("n") >= 2) & (F.col("_vp") > 0) & (F.col("_vt") > 0),
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("_cov") / F.sqrt(F.col("_vp") * F.col("_vt")))),
    )
    return agg.select("universe", "model_name", "version", "n", "mae", "rmse", "hit_rate", ic.alias("ic"))


def prediction_coverage(preds: DataFrame, timeline: DataFrame) -> DataFrame:
    """Per (date, universe, model): predicted symbols, members, and the overlap."""
    p = preds.select("date", "universe", "model_name", "symbol").distinct()
    members = timeline.select("date", "universe", "symbol", F.lit(1).alias("is_member"))
    j = p.join(members, ["date", "universe", "symbol"], "left")
    per = j.groupBy("date", "universe", "model_name").agg(
        F.count("*").alias("n_predicted"), F.count("is_member").alias("n_matched")
    )
    sizes = timeline.groupBy("date", "universe").agg(F.count("*").alias("n_members"))
    out = per.join(sizes, ["date", "universe"], "left").withColumn("n_members", F.coalesce("n_members", F.lit(0)).cast("long"))
    return out.select("date", "universe", "model_name", "n_predicted", "n_members", "n_matched")


def unmatched_predictions(preds: DataFrame, bars: DataFrame, session_dates: DataFrame) -> DataFrame:
    """Predicted keys with no clean close, and why."""
    keys = preds.select("date", "universe", "symbol").distinct()
    closes = bars.where(F.col("close").isNotNull()).select("date", "symbol")
    missing = keys.join(closes, ["date", "symbol"], "left_anti")
    known = bars.select("symbol").distinct().withColumn("known", F.lit(True))
    sessions = session_dates.select("date", F.lit(True).alias("on_calendar"))
    j = missing.join(sessions, "date", "left").join(known, "symbol", "left")
    reason = (
        F.when(F.col("on_calendar").isNull(), "off_calendar").when(F.col("known").isNull(), "unknown_symbol").otherwise("no_close")
    )
    return j.select("date", "universe", "symbol", reason.alias("reason"))


def duplicate_files(files: DataFrame) -> DataFrame:
    """Files whose body equals another file's, with the group's first id and size.

    Only (file_id, hash, length) is shuffled to find candidate groups; bodies of
    candidates alone are then compared exactly, so a hash collision cannot merge
    different files and unique files never move their bodies.
    """
    sig = files.select("file_id", F.sha2("body", 256).alias("h"), F.length("body").alias("n"))
    cand = sig.groupBy("h", "n").agg(F.count("*").alias("c")).where(F.col("c") >= 2).select("h", "n")
    ids = sig.join(cand, ["h", "n"], "left_semi").select("file_id")
    bodies = files.join(ids, "file_id", "left_semi").select("file_id", "body")
    w = Window.partitionBy("body")
    out = bodies.select("file_id", F.min("file_id").over(w).alias("group_first"), F.count("*").over(w).alias("n_copies"))
    return out.where(F.col("n_copies") >= 2)


def run_stamps(files: DataFrame) -> tuple[dt.date, dt.datetime]:
    """Default run stamps: the latest landing time of the input and its UTC date."""
    row = files.agg(F.max("landed_at").alias("t"), fx.utc_date(F.max("landed_at")).alias("d")).first()
    t = row["t"] or dt.datetime(1970, 1, 1)
    return row["d"] or t.date(), t


def ranking_backtest(latest: DataFrame, truth: DataFrame, buckets: int = 5) -> DataFrame:
    """Daily mean return and compounded level of groups of symbols, bucket 1 with the highest predictions.

    Each model's matched symbols of a day and universe are ranked and cut into ``buckets`` groups,
    whose sizes differ by one at most. Days with fewer symbols than groups give no rows.
    """
    model = ["universe", "model_name", "version"]
    real = truth.where(F.col("arith_ret").isNotNull()).select("date", "universe", "symbol", "arith_ret")
    matched = latest.select("date", *model, "symbol", "pred_log_ret").join(real, ["date", "universe", "symbol"])
    day = Window.partitionBy("date", *model)
    rank = F.row_number().over(day.orderBy(F.col("pred_log_ret").desc(), "symbol"))
    ranked = matched.select("*", rank.alias("rank"), F.count("*").over(day).alias("n")).where(F.col("n") >= buckets)
    bucket = (F.floor(F.lit(buckets) * (F.col("rank") - 1) / F.col("n")) + 1).cast("int")
    daily = ranked.groupBy("date", *model, bucket.alias("bucket")).agg(F.count("*").alias("n_symbols"), F.avg("arith_ret").alias("ret"))
    so_far = Window.partitionBy(*model, "bucket").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("level", F.product(1 + F.col("ret")).over(so_far))


def ensemble(kept: DataFrame, truth: DataFrame, name: str = "ensemble") -> DataFrame:
    """One forecast per (date, universe, symbol) from all models: date, universe, symbol, pred_log_ret, n_models.

    Of each model, whatever its version, the latest run counts. Models weigh by the inverse of their mean squared
    error in the universe on earlier dates; those without any such date count only where all are without.
    """
    rows = kept.where(~F.col("model_name").eqNullSafe(name)).groupBy("date", "universe", "symbol", "model_name")
    rows = rows.agg(F.max(F.struct("run_timestamp", "pred_log_ret"))["pred_log_ret"].alias("pred"))
    real = truth.select("date", "universe", "symbol", "log_ret")
    missed = (F.col("pred") - F.col("log_ret")) ** 2
    daily = rows.join(real, ["date", "universe", "symbol"], "left").groupBy("universe", "model_name", "date").agg(F.sum(missed).alias("missed"), F.count(missed).alias("n"))
    before = Window.partitionBy("universe", "model_name").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    errors = daily.select(F.col("universe").alias("in"), F.col("model_name").alias("model"), F.col("date").alias("on"), (F.sum("missed").over(before) / F.nullif(F.sum("n").over(before), F.lit(0))).alias("error"))
    same = (F.col("date") == F.col("on")) & (F.col("universe") == F.col("in")) & F.col("model_name").eqNullSafe(F.col("model"))
    weight = 1 / (F.col("error") + 1e-12)
    out = rows.join(errors, same).groupBy("date", "universe", "symbol").agg(
        F.sum(F.col("pred") * weight).alias("weighted"), F.sum(weight).alias("weights"), F.count(weight).alias("known"), F.avg("pred").alias("plain"), F.count("*").alias("n")
    )
    judged = F.col("known") > 0
    return out.select(
        "date", "universe", "symbol", F.when(judged, F.col("weighted") / F.col("weights")).otherwise(F.col("plain")).alias("pred_log_ret"), F.when(judged, F.col("known")).otherwise(F.col("n")).alias("n_models")
    )
