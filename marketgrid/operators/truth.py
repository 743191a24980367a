"""Truth: realised returns of index members, as the warehouse stores them.

Returns are computed once per symbol, before the fan-out to universes, so a
symbol in three universes is windowed once and then joined to each. Member
lists are filtered into the price scan with a semi join before the window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import arith_ratio, letters_only, log_ratio, strip_space
from . import returns as ret
from .calendar import Calendar, last_session_before
from .universes import membership_islands, normalized_intervals, on_member_sessions, open_on, universe_current, universe_timeline

TRUTH_COLS = ("date", "universe", "symbol", "close", "arith_ret", "log_ret")
TRUTH_DDL = "date date, universe string, symbol string, close double, arith_ret double, log_ret double"


def current_members(intervals: DataFrame, cal: Calendar, as_of: dt.date) -> DataFrame:
    """Members on the last session before ``as_of``, tickers normalised, distinct."""
    last = last_session_before(cal, as_of)
    if last is None:
        return intervals.sparkSession.createDataFrame([], "universe string, symbol string")
    return universe_current(intervals, last)


def padded_truth(bars: DataFrame, cal: Calendar, members: DataFrame) -> DataFrame:
    """Padded adjusted returns of the members over ``cal``, one row per universe."""
    padded = ret.returns_padded(bars, cal, adjusted=True, symbols=members)
    return padded.join(members.select("universe", "symbol"), "symbol").select(*TRUTH_COLS)


def backfill_truth(bars: DataFrame, full: Calendar, intervals: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Every current member's padded adjusted returns on every session of [start, as_of).

    Membership is today's list applied to all dates, as the full backfill defines it.
    """
    members = current_members(intervals, full, as_of)
    return padded_truth(bars, full.restrict(start, as_of), members)


def truth_from(bars: DataFrame, full: Calendar, members: DataFrame, start: dt.date, as_of: dt.date,
               restart: DataFrame) -> DataFrame:
    """Backfill rows of ``members`` on sessions from each symbol's restart date on.

    ``restart`` (symbol, from_date) gives the first session to recompute; a
    symbol missing from it, or with a NULL date, gets its whole history. Only
    prices from the symbol's anchor on enter the window: the anchor is its last
    non-null adjusted close before the restart date, so the forward fill and
    the previous-session price of every recomputed row are those of a full run.
    """
    anchors = (
        bars.where(F.col("adj_close").isNotNull())
        .join(restart.where(F.col("from_date").isNotNull()), "symbol")
        .where(F.col("date") < F.col("from_date"))
        .groupBy("symbol")
        .agg(F.max("date").alias("anchor"))
    )
    r = restart.join(anchors, "symbol", "left")
    priced = bars.join(r, "symbol", "left").where(
        F.col("from_date").isNull() | F.col("anchor").isNull() | (F.col("date") >= F.col("anchor"))
    )
    priced = priced.withColumn("fill_before", F.col("from_date").isNull() | F.col("anchor").isNull())
    cal = full.restrict(start, as_of)
    grid = ret.aligned_grid(priced.select("symbol", "date", F.col("adj_close").alias("price"), "fill_before"), cal,
                            cols=("price",), symbols=members, require="price")
    rows = ret.padded_frame(grid).join(r.select("symbol", "from_date"), "symbol", "left")
    rows = rows.where(F.col("from_date").isNull() | (F.col("date") >= F.col("from_date")))
    return rows.join(members.select("universe", "symbol"), "symbol").select(*TRUTH_COLS)


def refreshed_truth(bars: DataFrame, full: Calendar, intervals: DataFrame, start: dt.date, as_of: dt.date,
                    stored: DataFrame) -> DataFrame:
    """Backfill rows at ``as_of`` dated after each (universe, symbol)'s last stored date.

    A daily refresh thus reads a few sessions per symbol, not its history.
    """
    members = current_members(intervals, full, as_of)
    last = stored.groupBy("universe", "symbol").agg(F.max("date").alias("last_date"))
    # a pair without stored rows needs its symbol's whole history, also if another universe has it
    pairs = members.join(last, ["universe", "symbol"], "left")
    restart = pairs.groupBy("symbol").agg(
        F.when(F.count("last_date") == F.count("*"), F.date_add(F.min("last_date"), 1)).alias("from_date")
    )
    rows = truth_from(bars, full, members, start, as_of, restart)
    rows = rows.join(last, ["universe", "symbol"], "left").where(F.col("last_date").isNull() | (F.col("date") > F.col("last_date")))
    return rows.select(*TRUTH_COLS)


def truth_changes(stored: DataFrame, padded: DataFrame, members: DataFrame) -> DataFrame:
    """Rows in which stored truth differs from the prices as now known.

    ``padded`` has the padded returns of all symbols concerned. A stored row is ``updated`` if its close or a return
    differs, also for symbols that have left their universe; a session of a current member that is not stored is
    ``inserted``. Returns ``TRUTH_COLS`` with ``change`` and ``old_close``.
    """
    pairs = members.select("universe", "symbol", F.lit(True).alias("current"))
    pairs = pairs.unionByName(stored.select("universe", "symbol", F.lit(False).alias("current")).distinct())
    pairs = pairs.groupBy("universe", "symbol").agg(F.max("current").alias("current"))
    values = ("close", "arith_ret", "log_ret")
    old = stored.select("date", "universe", "symbol", *[F.col(c).alias(f"old_{c}") for c in values], F.lit(True).alias("known"))
    rows = padded.join(pairs, "symbol").join(old, ["date", "universe", "symbol"], "left")
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    change = F.when(F.col("known") & ~same, "updated").when(F.col("known").isNull() & F.col("current"), "inserted")
    return rows.select("date", "universe", "symbol", change.alias("change"), "old_close", *values).where(F.col("change").isNotNull())


def membership_of(truth: DataFrame) -> DataFrame:
    return truth.select("date", "universe", "symbol").distinct()


def recent_truth(bars: DataFrame, full: Calendar, intervals: DataFrame, since: dt.date, as_of: dt.date,
                 universe: str = "SP500") -> DataFrame:
    """Raw-close bridged returns of the letters-only current members of ``universe``."""
    last = last_session_before(full, as_of)
    if last is None:
        return bars.sparkSession.createDataFrame([], TRUTH_DDL)
    iv = intervals.where(F.col("universe") == F.lit(universe))
    iv = open_on(iv, last).select(strip_space(F.col("symbol")).alias("t"))
    members = iv.where(letters_only(F.col("t"))).select(F.upper("t").alias("symbol")).distinct()
    cal = full.restrict(since, as_of)
    priced = bars.join(members, "symbol", "left_semi")
    r = ret.returns_bridged(priced, cal, adjusted=False)
    return r.select("date", F.lit(universe).alias("universe"), "symbol", "close", "arith_ret", "log_ret")


def point_in_time_truth(spark: SparkSession, bars: DataFrame, full: Calendar, intervals: DataFrame,
                        start: dt.date, as_of: dt.date, padded: DataFrame | None = None) -> DataFrame:
    """Padded adjusted returns only on sessions where the symbol is a member.

    ``padded`` may have the padded returns of all symbols over ``full``; they are used if the dates leave out no session.
    """
    cal = full.restrict(start, as_of)
    if padded is None or cal.n < full.n:
        padded = ret.returns_padded(bars, cal, adjusted=True, symbols=membership_islands(spark, intervals, cal).select("symbol"))
    return on_member_sessions(spark, padded, intervals, cal).select(*TRUTH_COLS)


def point_in_time_truth_between(spark: SparkSession, bars: DataFrame, full: Calendar, intervals: DataFrame,
                                start: dt.date, first: dt.date, last: dt.date) -> DataFrame:
    """The rows of ``point_in_time_truth`` since ``start`` that are dated ``first`` to ``last`` and have a return.

    Reads each symbol's prices from its last one before ``first`` on, not its whole history.
    """
    end = last + dt.timedelta(days=1)
    timeline = universe_timeline(spark, intervals, full.restrict(max(start, first), end))
    members = timeline.select("universe", "symbol").distinct()
    restart = members.select("symbol").distinct().withColumn("from_date", F.lit(max(start, first)))
    rows = truth_from(bars, full, members, start, end, restart).where(F.col("arith_ret").isNotNull())
    return rows.join(timeline, ["date", "universe", "symbol"], "left_semi").select(*TRUTH_COLS)


def truth_at_keys(keys: DataFrame, bars: DataFrame, full: Calendar, lookback_days: int = 10) -> DataFrame:
    """Adjusted returns at exactly the (date, universe, symbol) keys.

    The previous close is that of the session before the key's date. Prices are
    bounded to [earliest key - lookback_days, latest key + 1 day); both the key
    and the previous session are looked up with equi-joins on the key set, so
    no window runs over the whole price history.
    """
    bounds = keys.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    if bounds["lo"] is None:
        return keys.sparkSession.createDataFrame([], TRUTH_DDL)
    lo = bounds["lo"] - dt.timedelta(days=lookback_days)
    hi = bounds["hi"] + dt.timedelta(days=1)
    prices = bars.where((F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(hi)) & F.col("adj_close").isNotNull())
    prices = prices.select("date", "symbol", F.col("adj_close").alias("px"))
    k = keys.join(full.broadcast().select("date", "prev_date"), "date")
    k = k.join(prices.withColumnRenamed("px", "close"), ["date", "symbol"])
    k = k.join(prices.select(F.col("date").alias("prev_date"), "symbol", F.col("px").alias("prev")), ["prev_date", "symbol"])
    k = k.where((F.col("close") > 0) & (F.col("prev") > 0))
    return k.select(
        "date", "universe", "symbol", "close", arith_ratio(F.col("close"), F.col("prev")).alias("arith_ret"),
        log_ratio(F.col("close"), F.col("prev")).alias("log_ret"),
    )


def adjusted_export_rows(bars: DataFrame, cal: Calendar, members: DataFrame) -> DataFrame:
    """Adjusted bars with padded returns on the grid, one row per universe member.

    open, high and low are scaled by adj_close / close (NULL when undefined);
    volume stays raw.
    """
    grid = ret.aligned_grid(bars, cal, cols=("open", "high", "low", "close", "adj_close", "volume"), symbols=members,
                            require="adj_close")
    ratio = F.try_divide(F.col("adj_close"), F.col("close"))
    grid = grid.select(
        "symbol", "date", "idx", (F.col("open") * ratio).alias("open"), (F.col("high") * ratio).alias("high"),
        (F.col("low") * ratio).alias("low"), F.col("adj_close").alias("price"), "volume",
    )
    w = Window.partitionBy("symbol").orderBy("idx")
    f = F.last("price", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    g = F.last("price", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    out = grid.select(
        "date", "symbol", "open", "high", "low", F.col("price").alias("close"), "volume",
        arith_ratio(f, g).alias("arith_ret"), log_ratio(F.col("price"), F.lag("price").over(w)).alias("log_ret"),
    )
    out = out.join(members.select("universe", "symbol"), "symbol")
    return out.withColumn("year", F.year("date"))


__all__ = [
    "TRUTH_COLS", "backfill_truth", "current_members", "membership_of", "normalized_intervals", "padded_truth",
    "point_in_time_truth", "point_in_time_truth_between", "recent_truth", "truth_at_keys", "adjusted_export_rows",
]
