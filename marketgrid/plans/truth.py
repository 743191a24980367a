"""Truth jobs: backfills, exports, incremental refresh, views and point-in-time truth."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import sinks
from ..operators import predictions as pred_ops
from ..operators import returns as ret
from ..operators import truth as tr
from ..operators.calendar import Calendar, default_as_of, nth_last_session
from ..sources import prediction_files as pf
from ..sources import tables
from . import common
from . import reference_sql as rs

TRUTH_KEY = ["date", "universe", "symbol"]


def _inputs(spark, root):
    full = common.calendar(spark, root)
    return full, common.bars(spark, root, full), tables.membership_intervals(spark, root)


def write_truth(spark: SparkSession, truth: DataFrame, wh: sinks.Warehouse, membership: bool = True, once: bool = False) -> None:
    """Insert truth rows (and their membership rows) whose keys are not stored yet.

    The truth rows are checkpointed once so the two writes share one computation. Truth is written
    last: where it is stored, its membership is too, even after a stop in between. ``once`` tells that ``truth`` has each
    key once, as backfills do: rows are then not compared with each other.
    """
    truth = truth.checkpoint(eager=True)
    if membership:
        sinks.insert_missing(spark, tr.membership_of(truth), wh.table("universe_membership"), tables.UNIVERSE_MEMBERSHIP, TRUTH_KEY, once=True)
    sinks.insert_missing(spark, truth, wh.table("truth"), tables.TRUTH, TRUTH_KEY, once=once)


def read_truth(spark: SparkSession, wh: sinks.Warehouse) -> DataFrame:
    return sinks.read_stored(spark, wh.table("truth"), tables.TRUTH)


def read_membership(spark: SparkSession, wh: sinks.Warehouse) -> DataFrame:
    return sinks.read_stored(spark, wh.table("universe_membership"), tables.UNIVERSE_MEMBERSHIP)


def run_backfill(spark: SparkSession, root: str, wh: sinks.Warehouse, start=common.HISTORY_START, as_of=None) -> None:
    full, b, iv = _inputs(spark, root)
    end = common.as_date(as_of) or default_as_of(full)
    write_truth(spark, tr.backfill_truth(b, full, iv, common.as_date(start), end), wh, once=True)


def backfill_full(spark: SparkSession, root: str, start=common.HISTORY_START, as_of=None) -> DataFrame:
    """Padded adjusted returns of every current member since ``start``, written as
    truth and universe_membership (new keys only), truth read back."""
    wh = sinks.Warehouse.fresh(spark, "backfill-full")
    run_backfill(spark, root, wh, start, as_of)
    return read_truth(spark, wh)


EXPORT_COLUMNS = ("date", "symbol", "open", "high", "low", "close", "volume", "arith_ret", "log_ret")
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("arith_ret", T.DoubleType()),
        T.StructField("log_ret", T.DoubleType()),
        T.StructField("universe", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
)


def write_yearly_csv(rows: DataFrame, path: str) -> None:
    """One gzip CSV with a header per (universe, year), rows sorted by symbol then date.

    A rerun replaces only the (universe, year) folders it writes.

    A (universe, year) holds one year of sessions for one index's members, so a
    single task per file is bounded by the calendar and the index size.
    """
    (
        rows.repartition("universe", "year")
        .sortWithinPartitions("universe", "year", "symbol", "date")
        .select(*EXPORT_COLUMNS, "universe", "year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("universe", "year")
        .option("header", True)
        .option("compression", "gzip")
        .csv(path)
    )


def read_yearly_csv(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema(EXPORT_SCHEMA).option("header", True).csv(path)
    return df.select("universe", "year", *EXPORT_COLUMNS)


def export_row_counts_of(rows: DataFrame) -> DataFrame:
    """Rows and distinct symbols per (universe, year), per universe and overall."""
    agg = rows.rollup("universe", "year").agg(F.count("*").alias("rows"), F.countDistinct("symbol").alias("symbols"))
    return agg.select("universe", F.col("year").cast("int").alias("year"), "rows", "symbols")


def run_export(spark: SparkSession, root: str, path: str, start=common.HISTORY_START, as_of=None) -> DataFrame:
    """Write the yearly files and return their row report, counted in the files."""
    full, b, iv = _inputs(spark, root)
    end = common.as_date(as_of) or default_as_of(full)
    members = tr.current_members(iv, full, end)
    rows = tr.adjusted_export_rows(b, full.restrict(common.as_date(start), end), members)
    write_yearly_csv(rows, path)
    return export_row_counts_of(read_yearly_csv(spark, path))


def _exported(spark: SparkSession, root: str, start, as_of) -> sinks.Warehouse:
    """A new warehouse with the yearly files as ``csv`` and their row report as ``export_report``."""
    wh = sinks.Warehouse.fresh(spark, "export")
    run_export(spark, root, wh.table("csv"), start, as_of).write.parquet(wh.table("export_report"))
    return wh


def export_history(spark: SparkSession, root: str, start=common.HISTORY_START, as_of=None) -> DataFrame:
    """Adjusted bars with padded returns exported as yearly CSV files with a row report; the files read back."""
    return read_yearly_csv(spark, _exported(spark, root, start, as_of).table("csv"))


def export_row_counts(spark: SparkSession, root: str, start=common.HISTORY_START, as_of=None) -> DataFrame:
    """The export's row and symbol counts per universe and year, per universe and overall."""
    return spark.read.parquet(_exported(spark, root, start, as_of).table("export_report"))


def backfill_recent(spark: SparkSession, root: str, since=dt.date(2025, 10, 1), as_of=None) -> DataFrame:
    """Raw-close bridged returns of letters-only SP500 members since ``since``,
    appended to truth without membership rows."""
    full, b, iv = _inputs(spark, root)
    end = common.as_date(as_of) or default_as_of(full)
    wh = sinks.Warehouse.fresh(spark, "backfill-recent")
    write_truth(spark, tr.recent_truth(b, full, iv, common.as_date(since), end), wh, membership=False)
    return read_truth(spark, wh)


def refresh(spark: SparkSession, root: str, wh: sinks.Warehouse, as_of=None, start=common.HISTORY_START) -> None:
    """Extend stored truth with the sessions after each (universe, symbol)'s last stored date.

    Only prices from each symbol's last stored price on are read into the
    window, so a daily refresh costs a few sessions per symbol, not its history.
    Stored rows are never rewritten and stored keys are skipped, so a rerun
    changes nothing.
    """
    full, b, iv = _inputs(spark, root)
    end = common.as_date(as_of) or default_as_of(full)
    stored = read_truth(spark, wh)
    write_truth(spark, tr.refreshed_truth(b, full, iv, common.as_date(start), end, stored), wh)


def refresh_incremental(spark: SparkSession, root: str, cut=None, as_of=None) -> DataFrame:
    """Stored truth up to ``cut`` (default the 60th-last session), refreshed to ``as_of``."""
    full = common.calendar(spark, root)
    cut_day = common.as_date(cut) or nth_last_session(full, 60) or default_as_of(full)
    wh = sinks.Warehouse.fresh(spark, "refresh")
    run_backfill(spark, root, wh, as_of=cut_day)
    refresh(spark, root, wh, as_of)
    return read_truth(spark, wh)


def repair(spark: SparkSession, bars: DataFrame, full: Calendar, intervals: DataFrame, wh: sinks.Warehouse,
           start=common.HISTORY_START, as_of=None) -> DataFrame:
    """Bring stored truth in line with late and restated prices; return every changed row with its old and new close.

    Only years with changes are rewritten. Membership goes first and truth last, and changes are told from stored
    truth, so a rerun after a stop completes the repair, and one more finds nothing to do.
    """
    end = common.as_date(as_of) or default_as_of(full)
    stored, members = read_truth(spark, wh), tr.current_members(intervals, full, end)
    symbols = members.select("symbol").unionByName(stored.select("symbol")).distinct()
    padded = ret.returns_padded(bars, full.restrict(common.as_date(start), end), adjusted=True, symbols=symbols)
    changes = tr.truth_changes(stored, padded, members).checkpoint(eager=True)
    years = [r["y"] for r in changes.select(F.year("date").alias("y")).distinct().collect()]
    if years:
        kept = sinks.read_stored(spark, wh.table("truth"), tables.TRUTH, years).join(changes, TRUTH_KEY, "left_anti")
        repaired = kept.unionByName(changes.select(*tables.TRUTH.fieldNames())).checkpoint(eager=True)
        added = tr.membership_of(changes.where("change = 'inserted'"))
        sinks.insert_missing(spark, added, wh.table("universe_membership"), tables.UNIVERSE_MEMBERSHIP, TRUTH_KEY)
        sinks.overwrite_partitions(repaired, wh.table("truth"), tables.TRUTH)
    return changes


def truth_view(truth: DataFrame, membership: DataFrame, universe: str) -> DataFrame:
    """Truth inner-joined to dated membership for one universe, as the warehouse views define it."""
    m = membership.where(F.col("universe") == F.lit(universe)).select(*TRUTH_KEY)
    t = truth.where(F.col("universe") == F.lit(universe))
    return t.join(m, TRUTH_KEY, "inner").select(*tr.TRUTH_COLS)


def truth_universe_view(spark: SparkSession, root: str, universe: str = "SP500") -> DataFrame:
    """One universe's truth view over tables written once by the full backfill."""
    wh = sinks.Warehouse.fresh(spark, "views")
    run_backfill(spark, root, wh)
    truth, membership = read_truth(spark, wh), read_membership(spark, wh)
    for name in ("truth", "universe_membership"):
        (truth if name == "truth" else membership).createOrReplaceTempView(name)
    for u in ("SP500", "DOW30", "NASDAQ100"):
        truth_view(truth, membership, u).createOrReplaceTempView(f"truth_{u.lower()}")
    return truth_view(truth, membership, universe)


def truth_point_in_time(spark: SparkSession, root: str, start=common.HISTORY_START, as_of=None) -> DataFrame:
    """Padded adjusted returns only on sessions when the symbol belonged to each universe."""
    full, b, iv = _inputs(spark, root)
    end = common.as_date(as_of) or default_as_of(full)
    return tr.point_in_time_truth(spark, b, full, iv, common.as_date(start), end)


def truth_for_predictions(spark: SparkSession, root: str, lookback_days: int = 10) -> DataFrame:
    """Realised returns for the keys prediction files name, appended to truth
    (new keys only) and snapshotted as latest_truth CSV."""
    full = common.calendar(spark, root)
    b = common.bars(spark, root, full)
    files = tables.prediction_files(spark, root)
    run_date, run_ts = pred_ops.run_stamps(files)
    # the key set is read three times (bounds, truth rows, snapshot): parse the files once
    keys = pred_ops.key_index(pf.parsed_lines(files, run_ts)).checkpoint(eager=True)
    rows = tr.truth_at_keys(keys, b, full, lookback_days).checkpoint(eager=True)
    wh = sinks.Warehouse.fresh(spark, "truth-for-predictions")
    write_truth(spark, rows, wh, membership=False)
    sinks.write_latest_csv(rows, wh.table("latest_truth"), ["date", "universe", "symbol", "log_ret", "arith_ret", "close"])
    return read_truth(spark, wh)


# Reference SQL (DuckDB) for the jobs above.

BACKFILL_FULL_SQL = rs.BASE + rs.backfill("b") + "\nSELECT * FROM b_truth"

TRUTH_UNIVERSE_VIEW_SQL = rs.BASE + rs.backfill("b") + "\nSELECT * FROM b_truth WHERE universe = 'SP500'"

EXPORT_HISTORY_SQL = rs.BASE + rs.backfill("b") + """,
ex AS (SELECT t.universe, CAST(year(t.date) AS INTEGER) AS year, t.date, t.symbol,
    b.open * (b.adj_close / nullif(b.close, 0)) AS open, b.high * (b.adj_close / nullif(b.close, 0)) AS high,
    b.low * (b.adj_close / nullif(b.close, 0)) AS low, t.close, b.volume, t.arith_ret, t.log_ret
  FROM b_truth t LEFT JOIN clean_bars b ON b.symbol = t.symbol AND b.date = t.date)
SELECT * FROM ex"""

EXPORT_ROW_COUNTS_SQL = EXPORT_HISTORY_SQL.replace(
    "\nSELECT * FROM ex",
    "\nSELECT universe, year, count(*) AS rows, count(DISTINCT symbol) AS symbols FROM ex GROUP BY ROLLUP (universe, year)",
)

BACKFILL_RECENT_SQL = rs.BASE + """,
last_s AS (SELECT max(date) AS d FROM sessions WHERE date < (SELECT d FROM default_as_of)),
m AS (SELECT DISTINCT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol FROM membership_intervals, last_s
  WHERE universe = 'SP500' AND start_date <= last_s.d AND (end_date IS NULL OR last_s.d < end_date)
    AND regexp_matches(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g'), '^\\p{L}+$')),
p AS (SELECT date, symbol, close FROM clean_bars WHERE date >= DATE '2025-10-01' AND close IS NOT NULL AND symbol IN (SELECT symbol FROM m)),
l AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev FROM p)
SELECT date, 'SP500' AS universe, symbol, close, close / prev - 1 AS arith_ret, ln(close / prev) AS log_ret
FROM l WHERE prev > 0 AND close > 0"""

TRUTH_POINT_IN_TIME_SQL = rs.BASE + rs.TIMELINE + rs.padded("p", rs.HISTORY_START, rs.DEFAULT_AS_OF, "SELECT symbol FROM timeline") + """
SELECT t.date, t.universe, t.symbol, w.close, w.arith_ret, w.log_ret FROM timeline t JOIN p_w w USING (date, symbol)"""

REFRESH_INCREMENTAL_SQL = rs.BASE + """,
cut AS (SELECT date AS d FROM (SELECT date, row_number() OVER (ORDER BY date DESC) AS r FROM sessions) WHERE r = 60)""" + rs.backfill(
    "s", "(SELECT d FROM cut)"
) + rs.backfill("n") + """,
last_stored AS (SELECT universe, symbol, max(date) AS last_date FROM s_truth GROUP BY universe, symbol)
SELECT * FROM s_truth
UNION ALL
SELECT n.* FROM n_truth n LEFT JOIN last_stored l USING (universe, symbol)
WHERE l.last_date IS NULL OR n.date > l.last_date"""

TRUTH_FOR_PREDICTIONS_SQL = rs.BASE + rs.PREDICTION_LINES + rs.TRUTH_AT_KEYS + "\nSELECT * FROM key_truth"
