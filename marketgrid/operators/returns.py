"""Daily returns under three gap rules, plus the calendar grid they rest on.

* strict  - a return only where a symbol is priced on a session and on the
  session before it; a gap removes that day and the next.
* padded  - every (symbol, session) of the grid; arithmetic return on
  forward-filled prices, log return on unfilled consecutive sessions.
* bridged - returns between consecutive available prices, spanning gaps.

Every rule is one window partitioned by symbol and ordered by session number,
so a symbol's history (at most one row per session of the fixed span) is the
largest unit a task sees, whatever the number of symbols.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import arith_ratio, log_ratio
from .bars import BAR_COLS, price_col
from .calendar import Calendar, index_dates

RETURN_COLS = ("date", "symbol", "close", "arith_ret", "log_ret")


def _by_symbol() -> Window:
    return Window.partitionBy("symbol").orderBy("idx")


def _positive(c: Column) -> Column:
    return c > F.lit(0.0)


def priced_sessions(bars: DataFrame, cal: Calendar, adjusted: bool = True) -> DataFrame:
    """(symbol, date, idx, price) for bars on sessions of ``cal`` with a non-null price."""
    p = price_col(adjusted)
    rows = bars.select("symbol", "date", F.col(p).alias("price")).where(F.col("price").isNotNull())
    return index_dates(rows, cal)


def returns_strict(bars: DataFrame, cal: Calendar, adjusted: bool = True) -> DataFrame:
    """Returns where the previous session is priced too; both prices positive."""
    p = priced_sessions(bars, cal, adjusted)
    prev = F.lag("price").over(_by_symbol())
    prev_idx = F.lag("idx").over(_by_symbol())
    r = p.select("date", "symbol", "idx", "price", prev.alias("prev"), prev_idx.alias("prev_idx"))
    r = r.where((F.col("prev_idx") == F.col("idx") - 1) & _positive(F.col("price")) & _positive(F.col("prev")))
    return r.select(
        "date", "symbol", F.col("price").alias("close"), arith_ratio(F.col("price"), F.col("prev")).alias("arith_ret"),
        log_ratio(F.col("price"), F.col("prev")).alias("log_ret"),
    )


def returns_bridged(bars: DataFrame, cal: Calendar, adjusted: bool = True) -> DataFrame:
    """Returns between consecutive priced rows of each symbol; the first row gives none."""
    p = priced_sessions(bars, cal, adjusted)
    r = p.select("date", "symbol", "price", F.lag("price").over(_by_symbol()).alias("prev"))
    r = r.where(F.col("prev").isNotNull() & _positive(F.col("price")) & _positive(F.col("prev")))
    return r.select(
        "date", "symbol", F.col("price").alias("close"), arith_ratio(F.col("price"), F.col("prev")).alias("arith_ret"),
        log_ratio(F.col("price"), F.col("prev")).alias("log_ret"),
    )


def aligned_grid(bars: DataFrame, cal: Calendar, cols=BAR_COLS, symbols: DataFrame | None = None,
                 require: str | None = None, fill_before: bool = True) -> DataFrame:
    """Every symbol on every session of ``cal``, with its bar values or nulls.

    The grid is filled inside one window per symbol: each bar row emits itself
    and the empty sessions up to the symbol's next bar (the first bar also the
    sessions before it), so no join between a symbol list and the bars, and no
    second shuffle, is needed; later windows by symbol reuse this partitioning.
    Symbols are those with a bar row on a session of ``cal`` (only rows with a
    non-null ``require`` column count when given), optionally among ``symbols``.
    With ``fill_before`` false a symbol's grid starts at its first bar row; a
    boolean column ``fill_before`` on ``bars`` decides per symbol.
    Columns: symbol, date, idx and ``cols``.
    """
    per_symbol = "fill_before" in bars.columns
    extra = ["fill_before"] if per_symbol else []
    rows = index_dates(bars.select("symbol", "date", *cols, *extra), cal).drop("date")
    if require is not None:
        has = F.max(F.col(require).isNotNull().cast("int")).over(Window.partitionBy("symbol"))
        rows = rows.withColumn("_has", has).where(F.col("_has") == 1).drop("_has")
    if symbols is not None:
        rows = rows.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    if cal.n == 0:
        return rows.select("symbol", F.lit(None).cast("date").alias("date"), "idx", *cols).limit(0)
    w = _by_symbol()
    nxt = F.coalesce(F.lead("idx").over(w), F.lit(cal.n))
    first = F.lag("idx").over(w).isNull()
    if per_symbol:
        first = first & F.col("fill_before")
    elif not fill_before:
        first = F.lit(False)
    before = F.when(first & (F.col("idx") > 0), F.sequence(F.lit(0), F.col("idx") - 1)).otherwise(F.array().cast("array<int>"))
    after = F.when(F.col("_next") > F.col("idx") + 1, F.sequence(F.col("idx") + 1, F.col("_next") - 1)).otherwise(
        F.array().cast("array<int>")
    )
    marked = rows.select("symbol", "idx", *cols, nxt.alias("_next"), before.alias("_before"))
    filled = marked.select(
        "symbol", "idx", *cols, F.explode(F.concat("_before", F.array("idx"), after)).alias("_g")
    )
    grid = filled.select(
        "symbol", F.col("_g").alias("idx"), *[F.when(F.col("_g") == F.col("idx"), F.col(c)).alias(c) for c in cols]
    )
    return grid.join(cal.broadcast().select("idx", "date"), "idx").select("symbol", "date", "idx", *cols)


def align_to_calendar(bars: DataFrame, cal: Calendar) -> DataFrame:
    """Clean bars on the full (symbol x session) grid of ``cal``."""
    return aligned_grid(bars, cal).select("date", "symbol", *BAR_COLS)



def padded_frame(grid: DataFrame) -> DataFrame:
    """Padded returns over a grid with columns symbol, date, idx and price."""
    f = F.last("price", ignorenulls=True).over(_by_symbol().rowsBetween(Window.unboundedPreceding, 0))
    g = F.last("price", ignorenulls=True).over(_by_symbol().rowsBetween(Window.unboundedPreceding, -1))
    prev = F.lag("price").over(_by_symbol())
    return grid.select(
        "date", "symbol", "idx", F.col("price").alias("close"), arith_ratio(f, g).alias("arith_ret"),
        log_ratio(F.col("price"), prev).alias("log_ret"),
    )


def returns_padded(bars: DataFrame, cal: Calendar, adjusted: bool = True, symbols: DataFrame | None = None) -> DataFrame:
    """Padded returns for every symbol with a price in range (or the given symbols
    among them), on every session of ``cal``. Columns: date, symbol, idx, close,
    arith_ret, log_ret."""
    p = price_col(adjusted)
    grid = aligned_grid(bars.select("symbol", "date", F.col(p).alias("price")), cal, cols=("price",), symbols=symbols,
                        require="price")
    return padded_frame(grid)


def ffill_bounded(bars: DataFrame, cal: Calendar, adjusted: bool = True, limit: int = 5) -> DataFrame:
    """Prices on the aligned grid, forward-filled at most ``limit`` sessions.

    Columns: date, symbol, idx, close, close_filled, filled.
    """
    p = price_col(adjusted)
    grid = aligned_grid(bars.select("symbol", "date", F.col(p).alias("close")), cal, cols=("close",))
    filled = F.last("close", ignorenulls=True).over(_by_symbol().rowsBetween(-limit, 0))
    out = grid.select("date", "symbol", "idx", "close", filled.alias("close_filled"))
    return out.withColumn("filled", F.col("close").isNull() & F.col("close_filled").isNotNull())
