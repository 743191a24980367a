"""Clean bars: one bar per (symbol, session) from landed vendor deliveries.

Deliveries overlap: backfills re-send whole spans, the benchmark is repeated in
every delivery, late bars arrive days later and restatements re-send history.
The latest delivery wins per (symbol, date). The reduction is a hash aggregate
keyed on (symbol, date), so repeated rows collapse in the map-side partial
aggregate before the shuffle, and a hot symbol spreads over its dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import nan_to_null
from .calendar import Calendar

PRICE_COLS = ("open", "high", "low", "close", "adj_close")
BAR_COLS = ("open", "high", "low", "close", "adj_close", "volume")
CLEAN_COLS = ("date", "symbol", *BAR_COLS, "fetched_at", "batch_id")


def with_nan_as_null(df: DataFrame) -> DataFrame:
    """Price columns with NaN turned into NULL."""
    return df.withColumns({c: nan_to_null(F.col(c)) for c in PRICE_COLS})


def on_calendar(price_bars: DataFrame, cal: Calendar) -> DataFrame:
    """Landed rows dated on a session of the calendar."""
    return price_bars.join(cal.dates(), "date", "left_semi")


def off_calendar(price_bars: DataFrame, cal: Calendar) -> DataFrame:
    """Landed rows dated off the calendar: the quarantine."""
    return price_bars.join(cal.dates(), "date", "left_anti")


def latest_delivery(rows: DataFrame) -> DataFrame:
    """Per (symbol, date) the row with the latest fetched_at, then the larger batch_id.

    Rows equal in (batch_id, date, symbol) are copies, so every column taken
    with ``max_by`` on the same (fetched_at, batch_id) order comes from one
    well-defined row. One aggregate per column lets the optimizer drop the
    columns a job does not read, down to the Parquet scan.
    """
    order = F.struct("fetched_at", "batch_id")
    winner = F.max(order).alias("w")
    values = [F.max_by(c, order).alias(c) for c in BAR_COLS]
    return rows.groupBy("symbol", "date").agg(*values, winner).select(
        "date", "symbol", *BAR_COLS, F.col("w.fetched_at").alias("fetched_at"), F.col("w.batch_id").alias("batch_id"),
    )


def clean_bars(price_bars: DataFrame, cal: Calendar) -> DataFrame:
    """One clean bar per (symbol, session); off-calendar rows are excluded."""
    cols = ["batch_id", "fetched_at", "date", "symbol", *BAR_COLS]
    return latest_delivery(with_nan_as_null(on_calendar(price_bars.select(*cols), cal)))


def price_col(adjusted: bool) -> str:
    return "adj_close" if adjusted else "close"
