"""Jobs over prices: ingestion of deliveries, the calendar grid and returns."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import sinks
from ..operators import bars as bar_ops
from ..operators import returns as ret
from ..operators.calendar import Calendar
from ..sources import tables
from . import common


def ingest(spark: SparkSession, deliveries: DataFrame, cal: Calendar, wh: sinks.Warehouse) -> None:
    """Merge landed deliveries into the clean bars table of ``wh``.

    Off-calendar rows go to the quarantine table. For every year the new rows
    touch, stored and new rows are reduced again to the latest delivery per key
    and the year partition is replaced. A delivery older than every stored one
    changes nothing, and a rerun rewrites the same rows.
    """
    path = wh.table("clean_bars")
    sinks.insert_missing(
        spark,
        bar_ops.off_calendar(deliveries, cal).select(
            "batch_id", "fetched_at", "date", "symbol", *bar_ops.BAR_COLS
        ),
        wh.table("quarantine_price_bars"),
        deliveries.select("batch_id", "fetched_at", "date", "symbol", *bar_ops.BAR_COLS).schema,
        ["batch_id", "date", "symbol"],
    )
    new = bar_ops.clean_bars(deliveries, cal)
    if sinks.stored_exists(spark, path):
        stored = sinks.read_stored(spark, path, tables.CLEAN_BARS)
        years = new.select(F.year("date").alias("y")).distinct()
        stored = stored.join(years, F.year(stored["date"]) == years["y"], "left_semi")
        new = bar_ops.latest_delivery(stored.unionByName(new))
        # the merge reads the table it rewrites, so cut the lineage first
        new = new.checkpoint(eager=True)
    sinks.overwrite_partitions(new, path, tables.CLEAN_BARS)


def ingest_price_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars written to a fresh warehouse, read back.

    One row per (symbol, session): the latest delivery wins, NaN prices are
    NULL, off-calendar rows are quarantined.
    """
    cal = common.calendar(spark, root)
    wh = sinks.Warehouse.fresh(spark, "clean-bars")
    ingest(spark, tables.price_bars(spark, root), cal, wh)
    return sinks.read_stored(spark, wh.table("clean_bars"), tables.CLEAN_BARS)


def _range_calendar(spark, root, start=None, end=None) -> tuple[Calendar, DataFrame]:
    full = common.calendar(spark, root)
    cal = full.restrict(common.as_date(start), common.as_date(end)) if (start or end) else full
    return cal, common.bars(spark, root, full)


def align_to_calendar(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Every symbol with a clean bar in [start, end) on every session of that range."""
    cal, b = _range_calendar(spark, root, start, end)
    return ret.align_to_calendar(b, cal)


def returns_strict(spark: SparkSession, root: str, adjusted: bool = True, start=None, end=None) -> DataFrame:
    """Returns only where the previous session is priced too."""
    cal, b = _range_calendar(spark, root, start, end)
    return ret.returns_strict(b, cal, adjusted)


def returns_padded(spark: SparkSession, root: str, adjusted: bool = True, start=None, end=None) -> DataFrame:
    """Returns on the full grid: arithmetic on filled prices, log on unfilled ones."""
    cal, b = _range_calendar(spark, root, start, end)
    return ret.returns_padded(b, cal, adjusted).drop("idx")


def returns_bridged(spark: SparkSession, root: str, adjusted: bool = True, start=None, end=None) -> DataFrame:
    """Returns between consecutive available prices, spanning gaps."""
    cal, b = _range_calendar(spark, root, start, end)
    return ret.returns_bridged(b, cal, adjusted)


def ffill_bounded(spark: SparkSession, root: str, adjusted: bool = True, limit: int = 5, start=None, end=None) -> DataFrame:
    """Prices forward-filled at most ``limit`` sessions on the calendar grid."""
    cal, b = _range_calendar(spark, root, start, end)
    return ret.ffill_bounded(b, cal, adjusted, limit).drop("idx")




# Reference SQL (DuckDB dialect) over the landed tables, used by the tests to
# check the jobs above. CLEAN_BARS_CTE defines sessions, cal and clean_bars.
CLEAN_BARS_CTE = """
WITH sessions AS (SELECT DISTINCT session_date AS date FROM trading_sessions WHERE session_date IS NOT NULL),
cal AS (SELECT date, CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS idx FROM sessions),
raw AS (
  SELECT batch_id, fetched_at, date, symbol,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
         volume
  FROM price_bars WHERE date IN (SELECT date FROM sessions)
),
clean_bars AS (
  SELECT date, symbol, open, high, low, close, adj_close, volume, fetched_at, batch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, batch_id DESC) AS rn FROM raw
  ) WHERE rn = 1
)
"""

INGEST_PRICE_DELIVERIES_SQL = CLEAN_BARS_CTE + "SELECT * FROM clean_bars"

ALIGN_TO_CALENDAR_SQL = CLEAN_BARS_CTE + """
, syms AS (SELECT DISTINCT symbol FROM clean_bars)
SELECT c.date, s.symbol, b.open, b.high, b.low, b.close, b.adj_close, b.volume
FROM syms s CROSS JOIN cal c LEFT JOIN clean_bars b ON b.symbol = s.symbol AND b.date = c.date
"""

PRICED_CTE = """
, p AS (SELECT b.symbol, b.date, c.idx, b.adj_close AS price FROM clean_bars b JOIN cal c USING (date))
"""

RETURNS_STRICT_SQL = CLEAN_BARS_CTE + PRICED_CTE + """
, l AS (SELECT *, lag(price) OVER w AS prev, lag(idx) OVER w AS prev_idx
        FROM p WHERE price IS NOT NULL WINDOW w AS (PARTITION BY symbol ORDER BY idx))
SELECT date, symbol, price AS close, price / prev - 1 AS arith_ret, ln(price / prev) AS log_ret
FROM l WHERE prev_idx = idx - 1 AND price > 0 AND prev > 0
"""

RETURNS_BRIDGED_SQL = CLEAN_BARS_CTE + PRICED_CTE + """
, l AS (SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY idx) AS prev FROM p WHERE price IS NOT NULL)
SELECT date, symbol, price AS close, price / prev - 1 AS arith_ret, ln(price / prev) AS log_ret
FROM l WHERE prev IS NOT NULL AND price > 0 AND prev > 0
"""

RETURNS_PADDED_SQL = CLEAN_BARS_CTE + PRICED_CTE + """
, syms AS (SELECT DISTINCT symbol FROM p WHERE price IS NOT NULL),
g AS (SELECT c.date, c.idx, s.symbol, p.price FROM syms s CROSS JOIN cal c
      LEFT JOIN p ON p.symbol = s.symbol AND p.idx = c.idx),
w AS (SELECT *,
        last_value(price IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f,
        last_value(price IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gp,
        lag(price) OVER (PARTITION BY symbol ORDER BY idx) AS pp
      FROM g)
SELECT date, symbol, price AS close,
       CASE WHEN gp <> 0 THEN f / gp - 1 END AS arith_ret,
       CASE WHEN price / pp > 0 THEN ln(price / pp) END AS log_ret
FROM w
"""

FFILL_BOUNDED_SQL = CLEAN_BARS_CTE + """
, syms AS (SELECT DISTINCT symbol FROM clean_bars),
g AS (SELECT c.date, c.idx, s.symbol, b.adj_close AS close FROM syms s CROSS JOIN cal c
      LEFT JOIN clean_bars b ON b.symbol = s.symbol AND b.date = c.date),
w AS (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY idx ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS close_filled FROM g)
SELECT date, symbol, close, close_filled, close IS NULL AND close_filled IS NOT NULL AS filled FROM w
"""
