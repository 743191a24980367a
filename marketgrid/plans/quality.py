"""Data-quality and per-symbol analytics jobs over deliveries and clean bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import analytics as an
from ..operators import quality as q
from ..operators import returns as ret
from ..sources import tables
from . import common
from . import reference_sql as rs


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor symbol: raw dirt counts and gaps in its clean history."""
    cal = common.calendar(spark, root)
    return q.data_quality_report(tables.price_bars(spark, root), common.bars(spark, root, cal), cal)


def restatement_audit(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose close or adjusted close changed between deliveries."""
    cal = common.calendar(spark, root)
    return q.restatement_audit(tables.price_bars(spark, root), cal)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per session: bars delivered on time and late."""
    cal = common.calendar(spark, root)
    return q.late_arrival_report(tables.price_bars(spark, root), cal)


def split_events(spark: SparkSession, root: str) -> DataFrame:
    """Stock splits detected from the raw to adjusted close ratio."""
    cal = common.calendar(spark, root)
    return q.split_events(common.bars(spark, root, cal))


def _bridged(spark, root):
    cal = common.calendar(spark, root)
    return ret.returns_bridged(common.bars(spark, root, cal), cal, adjusted=True)


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Annualised volatility of the last 21 bridged log returns."""
    return an.rolling_volatility(_bridged(spark, root))


def drawdowns(spark: SparkSession, root: str) -> DataFrame:
    """Maximum drawdown of each symbol's adjusted price, with peak and trough dates."""
    cal = common.calendar(spark, root)
    return an.drawdowns(common.bars(spark, root, cal))


def annual_returns(spark: SparkSession, root: str) -> DataFrame:
    """Compounded adjusted return per symbol and calendar year."""
    return an.annual_returns(_bridged(spark, root))


def return_outlier_bounds_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 0.1% and 99.9% quantiles of each symbol's log returns."""
    return an.return_outlier_bounds(_bridged(spark, root))


# Reference SQL (DuckDB) for the jobs above.
DATA_QUALITY_REPORT_SQL = rs.BASE + """,
cal AS (SELECT date, row_number() OVER (ORDER BY date) AS idx FROM sessions),
rawstats AS (SELECT symbol, count(*) AS raw_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM price_bars p2 WHERE p2.symbol = p.symbol)) AS repeated_rows,
    count(*) FILTER (WHERE date NOT IN (SELECT date FROM sessions)) AS off_calendar_rows,
    count(*) FILTER (WHERE isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) OR isnan(adj_close)) AS nan_rows
  FROM price_bars p GROUP BY symbol),
span AS (SELECT b.symbol, min(b.date) AS first_date, max(b.date) AS last_date, count(*) AS n_closes,
    max(c.idx) - min(c.idx) + 1 - count(*) AS missing_sessions
  FROM clean_bars b JOIN cal c USING (date) WHERE b.close IS NOT NULL GROUP BY b.symbol),
zeros AS (SELECT symbol, count(*) FILTER (WHERE close = 0) AS zero_closes FROM clean_bars GROUP BY symbol),
restated AS (SELECT symbol, count(*) AS restated_keys FROM (
    SELECT symbol, date FROM raw WHERE adj_close IS NOT NULL GROUP BY symbol, date HAVING count(DISTINCT adj_close) > 1)
  GROUP BY symbol)
SELECT r.symbol, r.raw_rows, r.repeated_rows, r.off_calendar_rows, r.nan_rows, s.first_date, s.last_date,
  coalesce(s.n_closes, 0) AS n_closes, coalesce(s.missing_sessions, 0) AS missing_sessions,
  coalesce(z.zero_closes, 0) AS zero_closes, coalesce(x.restated_keys, 0) AS restated_keys
FROM rawstats r LEFT JOIN span s USING (symbol) LEFT JOIN zeros z USING (symbol) LEFT JOIN restated x USING (symbol)"""

RESTATEMENT_AUDIT_SQL = rs.BASE + """
SELECT symbol, date, count(DISTINCT (close, adj_close)) FILTER (WHERE close IS NOT NULL OR adj_close IS NOT NULL) AS n_versions,
  arg_min(adj_close, (fetched_at, -batch_id)) FILTER (WHERE adj_close IS NOT NULL) AS first_adj_close,
  arg_max(adj_close, (fetched_at, batch_id)) FILTER (WHERE adj_close IS NOT NULL) AS last_adj_close, count(DISTINCT close) > 1 AS close_changed
FROM raw GROUP BY symbol, date HAVING count(DISTINCT close) > 1 OR count(DISTINCT adj_close) > 1"""

LATE_ARRIVAL_REPORT_SQL = rs.BASE + """,
f AS (SELECT symbol, date, min(fetched_at) AS first_seen FROM raw WHERE close IS NOT NULL GROUP BY symbol, date),
d AS (SELECT date, CAST(timezone('UTC', first_seen) AS DATE) - date AS delay FROM f)
SELECT date, count(*) AS n_bars, count(*) FILTER (WHERE delay <= 1) AS on_time, count(*) FILTER (WHERE delay > 1) AS late,
  CAST(max(delay) AS INTEGER) AS max_delay_days FROM d GROUP BY date"""

SPLIT_EVENTS_SQL = rs.BASE + """,
r AS (SELECT symbol, date, close / adj_close AS r FROM clean_bars WHERE close > 0 AND adj_close > 0),
j AS (SELECT *, lag(r) OVER (PARTITION BY symbol ORDER BY date) / r AS jump FROM r)
SELECT symbol, date, round(jump, 2) AS factor FROM j WHERE jump >= 1.2 OR jump <= 1 / 1.2"""

BRIDGED_CTE = """,
bp AS (SELECT symbol, date, adj_close AS p FROM clean_bars WHERE adj_close IS NOT NULL),
bl AS (SELECT *, lag(p) OVER (PARTITION BY symbol ORDER BY date) AS prev FROM bp),
bridged AS (SELECT symbol, date, p AS close, p / prev - 1 AS arith_ret, ln(p / prev) AS log_ret FROM bl WHERE prev > 0 AND p > 0)"""

ROLLING_VOLATILITY_SQL = rs.BASE + BRIDGED_CTE + """,
w AS (SELECT symbol, date, count(log_ret) OVER x AS n, stddev_samp(log_ret) OVER x AS sd FROM bridged
  WINDOW x AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW))
SELECT symbol, date, sd * sqrt(252) AS vol_21 FROM w WHERE n = 21"""

DRAWDOWNS_SQL = rs.BASE + """,
p AS (SELECT symbol, date, adj_close AS p FROM clean_bars WHERE adj_close > 0),
r AS (SELECT *, max(p) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM p),
d AS (SELECT *, 1 - p / peak AS dd FROM r),
m AS (SELECT symbol, max(dd) AS max_drawdown FROM d GROUP BY symbol),
t AS (SELECT d.symbol, m.max_drawdown, min(d.date) AS trough_date FROM d JOIN m ON d.symbol = m.symbol AND d.dd = m.max_drawdown GROUP BY d.symbol, m.max_drawdown),
tp AS (SELECT t.*, d.peak AS tpeak FROM t JOIN d ON d.symbol = t.symbol AND d.date = t.trough_date)
SELECT tp.symbol, tp.max_drawdown, (SELECT min(d.date) FROM d WHERE d.symbol = tp.symbol AND d.date <= tp.trough_date AND d.p = tp.tpeak) AS peak_date,
  tp.trough_date FROM tp"""

ANNUAL_RETURNS_SQL = rs.BASE + BRIDGED_CTE + """
SELECT symbol, CAST(year(date) AS INTEGER) AS year, count(*) AS n_returns, sum(log_ret) AS log_return,
  exp(sum(log_ret)) - 1 AS total_return, min(date) AS first_date, max(date) AS last_date
FROM bridged GROUP BY symbol, year(date)"""
