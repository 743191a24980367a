"""Jobs over index membership: current lists, timelines, changes and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import sinks
from ..operators import universes as uni
from ..sources import tables
from . import common


def universe_current(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Members of every universe on ``as_of`` (default: the last session)."""
    cal = common.calendar(spark, root)
    day = common.as_date(as_of) or cal.last
    return uni.universe_current(tables.membership_intervals(spark, root), day)


def timeline(spark: SparkSession, root: str) -> DataFrame:
    cal = common.calendar(spark, root)
    return uni.universe_timeline(spark, tables.membership_intervals(spark, root), cal)


def universe_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Point-in-time membership, written as the universe_membership table and read back."""
    wh = sinks.Warehouse.fresh(spark, "universe-membership")
    path = wh.table("universe_membership")
    sinks.insert_missing(spark, timeline(spark, root), path, tables.UNIVERSE_MEMBERSHIP, ["date", "universe", "symbol"], once=True)
    return sinks.read_stored(spark, path, tables.UNIVERSE_MEMBERSHIP)


def membership_changes(spark: SparkSession, root: str) -> DataFrame:
    """Dated additions and removals after merging overlapping membership rows."""
    cal = common.calendar(spark, root)
    return uni.membership_changes(spark, tables.membership_intervals(spark, root), cal)


def ticker_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Index tickers matched to vendor tickers with their priced date span."""
    cal = common.calendar(spark, root)
    return uni.ticker_reconciliation(tables.membership_intervals(spark, root), common.bars(spark, root, cal))


def universe_price_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per universe and session: members, priced members and their share."""
    cal = common.calendar(spark, root)
    tl = uni.universe_timeline(spark, tables.membership_intervals(spark, root), cal)
    return uni.universe_price_coverage(tl, common.bars(spark, root, cal))


def filter_min_history(spark: SparkSession, root: str, days: int = 252, as_of=None, adjusted: bool = True) -> DataFrame:
    """Symbols with at least ``days`` observed prices before ``as_of``."""
    cal = common.calendar(spark, root)
    b = common.bars(spark, root, cal)
    p = "adj_close" if adjusted else "close"
    rows = b.where(F.col(p).isNotNull())
    end = common.as_date(as_of)
    if end is not None:
        rows = rows.where(F.col("date") < F.lit(end))
    agg = rows.groupBy("symbol").agg(
        F.count("*").alias("n_closes"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    return agg.where(F.col("n_closes") >= days)


# Reference SQL (DuckDB) for the jobs above.
NORMALIZED_INTERVALS_CTE = """
WITH sessions AS (SELECT DISTINCT session_date AS date FROM trading_sessions WHERE session_date IS NOT NULL),
iv AS (SELECT universe, symbol AS raw_symbol,
              replace(upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')), '.', '-') AS symbol,
              start_date, end_date FROM membership_intervals)
"""

UNIVERSE_CURRENT_SQL = NORMALIZED_INTERVALS_CTE + """
SELECT DISTINCT universe, symbol FROM iv
WHERE start_date <= (SELECT max(date) FROM sessions)
  AND (end_date IS NULL OR (SELECT max(date) FROM sessions) < end_date)
"""

UNIVERSE_TIMELINE_SQL = NORMALIZED_INTERVALS_CTE + """
SELECT DISTINCT s.date, iv.universe, iv.symbol FROM iv JOIN sessions s
  ON iv.start_date <= s.date AND (iv.end_date IS NULL OR s.date < iv.end_date)
"""

MEMBERSHIP_CHANGES_SQL = NORMALIZED_INTERVALS_CTE + """
, cal AS (SELECT date, row_number() OVER (ORDER BY date) AS idx FROM sessions),
tl AS (SELECT DISTINCT c.idx, iv.universe, iv.symbol FROM iv JOIN cal c
         ON iv.start_date <= c.date AND (iv.end_date IS NULL OR c.date < iv.end_date)),
pairs AS (SELECT DISTINCT universe, symbol FROM tl),
grid AS (SELECT c.idx, c.date, p.universe, p.symbol,
                EXISTS (SELECT 1 FROM tl WHERE tl.idx = c.idx AND tl.universe = p.universe AND tl.symbol = p.symbol) AS m
         FROM cal c CROSS JOIN pairs p),
w AS (SELECT *, lag(m) OVER (PARTITION BY universe, symbol ORDER BY idx) AS pm FROM grid)
SELECT date, universe, symbol, CASE WHEN m THEN 'add' ELSE 'remove' END AS change
FROM w WHERE idx > 1 AND m <> pm
"""

TICKER_RECONCILIATION_SQL = """
WITH sessions AS (SELECT DISTINCT session_date AS date FROM trading_sessions),
raw AS (SELECT date, symbol, fetched_at, batch_id, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
        FROM price_bars WHERE date IN (SELECT date FROM sessions)),
clean AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, batch_id DESC) rn FROM raw) WHERE rn = 1),
spans AS (SELECT symbol, min(date) AS f, max(date) AS l FROM clean WHERE close IS NOT NULL GROUP BY symbol),
pairs AS (SELECT DISTINCT universe, symbol AS raw_symbol,
                 replace(upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')), '.', '-') AS symbol
          FROM membership_intervals)
SELECT p.universe, p.raw_symbol, p.symbol, s.f IS NOT NULL AS has_bars, s.f AS first_close_date, s.l AS last_close_date
FROM pairs p LEFT JOIN spans s USING (symbol)
"""

UNIVERSE_PRICE_COVERAGE_SQL = NORMALIZED_INTERVALS_CTE + """
, tl AS (SELECT DISTINCT s.date, iv.universe, iv.symbol FROM iv JOIN sessions s
           ON iv.start_date <= s.date AND (iv.end_date IS NULL OR s.date < iv.end_date)),
raw AS (SELECT date, symbol, fetched_at, batch_id, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
        FROM price_bars WHERE date IN (SELECT date FROM sessions)),
clean AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, batch_id DESC) rn FROM raw) WHERE rn = 1)
SELECT tl.universe, tl.date, count(*) AS n_members, count(c.symbol) AS n_priced, count(c.symbol) / count(*) AS share
FROM tl LEFT JOIN clean c ON c.date = tl.date AND c.symbol = tl.symbol AND c.close IS NOT NULL
GROUP BY tl.universe, tl.date
"""

FILTER_MIN_HISTORY_SQL = """
WITH sessions AS (SELECT DISTINCT session_date AS date FROM trading_sessions),
raw AS (SELECT date, symbol, fetched_at, batch_id, CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close
        FROM price_bars WHERE date IN (SELECT date FROM sessions)),
clean AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, batch_id DESC) rn FROM raw) WHERE rn = 1)
SELECT symbol, count(*) AS n_closes, min(date) AS first_date, max(date) AS last_date
FROM clean WHERE adj_close IS NOT NULL GROUP BY symbol HAVING count(*) >= 252
"""
