"""Index membership: current constituents, point-in-time timelines and changes.

Membership intervals are small next to prices (a row per stint of a symbol in
an index). Each interval is mapped to a half-open range of session numbers;
overlapping, repeated and touching ranges of a (universe, symbol) are merged
into islands with one window over the intervals, so the daily timeline is
generated without duplicates and needs no distinct over the expanded rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import normalize_ticker
from .calendar import Calendar, bounded_broadcast

TASK_DAYS = 1_000_000  # member days that one task makes, about


def normalized_intervals(intervals: DataFrame) -> DataFrame:
    """universe, raw_symbol, symbol (vendor form), start_date, end_date."""
    return intervals.select(
        "universe", F.col("symbol").alias("raw_symbol"), normalize_ticker(F.col("symbol")).alias("symbol"),
        "start_date", "end_date",
    )


def open_on(intervals: DataFrame, day) -> DataFrame:
    """Interval rows open on ``day`` (a date or a date column): start <= day < end."""
    d = F.lit(day) if isinstance(day, dt.date) else day
    return intervals.where((F.col("start_date") <= d) & (F.col("end_date").isNull() | (d < F.col("end_date"))))


def universe_current(intervals: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct (universe, symbol) members on ``as_of``, tickers normalised."""
    return open_on(normalized_intervals(intervals), as_of).select("universe", "symbol").distinct()


def _sessions_before(spark: SparkSession, cal: Calendar, intervals: DataFrame, col: str, out: str) -> DataFrame:
    """Attach ``out`` = number of sessions of ``cal`` strictly before ``col``.

    Days before the calendar give 0, days after it (or NULL for an open end) give n.
    """
    lookup = bounded_broadcast(cal.day_lookup(spark), (cal.last - cal.first).days + 1)
    joined = intervals.join(lookup.withColumnRenamed("day", col), col, "left")
    value = (
        F.when(F.col(col).isNull(), F.lit(cal.n))
        .when(F.col(col) < F.lit(cal.first), F.lit(0))
        .when(F.col(col) > F.lit(cal.last), F.lit(cal.n))
        .otherwise(F.col("sessions_before"))
    )
    return joined.withColumn(out, value.cast("int")).drop("sessions_before")


def membership_islands(spark: SparkSession, intervals: DataFrame, cal: Calendar) -> DataFrame:
    """Merged membership per (universe, symbol) as session-number ranges [lo, hi).

    A member on session i when some interval has start_date <= date_i < end_date.
    Ranges that overlap or touch merge, so islands are disjoint and separated by
    at least one session.
    """
    if cal.n == 0:
        return spark.createDataFrame([], "universe string, symbol string, lo int, hi int")
    iv = normalized_intervals(intervals).select("universe", "symbol", "start_date", "end_date")
    iv = _sessions_before(spark, cal, iv, "start_date", "lo")
    iv = _sessions_before(spark, cal, iv, "end_date", "hi")
    iv = iv.where(F.col("lo") < F.col("hi")).select("universe", "symbol", "lo", "hi")
    w = Window.partitionBy("universe", "symbol").orderBy("lo", "hi")
    reach = F.max("hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = iv.withColumn("starts", F.when(reach.isNull() | (F.col("lo") > reach), 1).otherwise(0))
    marked = marked.withColumn("island", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy("universe", "symbol", "island").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("island")


def universe_timeline(spark: SparkSession, intervals: DataFrame, cal: Calendar) -> DataFrame:
    """One row per (date, universe, symbol) where the symbol is a member that session."""
    islands = membership_islands(spark, intervals, cal)
    # a few intervals give many days: deal them out first, or one task makes all of them
    n = islands.agg(F.sum(F.col("hi") - F.col("lo"))).first()[0] or 0
    if n > TASK_DAYS:
        islands = islands.repartition(1 + n // TASK_DAYS, "universe", "symbol")
    days = islands.select("universe", "symbol", F.explode(F.sequence("lo", F.col("hi") - 1)).alias("idx"))
    return days.join(cal.broadcast().select("idx", "date"), "idx").select("date", "universe", "symbol")


def on_member_sessions(spark: SparkSession, rows: DataFrame, intervals: DataFrame, cal: Calendar) -> DataFrame:
    """Rows (symbol, idx, ...) on sessions of ``cal`` when the symbol is a member, once for each of its universes.

    A symbol has few ranges of sessions: these go to the rows, of which there is one per session.
    """
    islands = membership_islands(spark, intervals, cal)
    member = bounded_broadcast(islands, islands.count())
    return rows.join(member, "symbol").where((F.col("idx") >= F.col("lo")) & (F.col("idx") < F.col("hi"))).drop("lo", "hi")


def membership_changes(spark: SparkSession, intervals: DataFrame, cal: Calendar) -> DataFrame:
    """'add' on the first session of each island, 'remove' on the first session after it.

    Islands starting on the calendar's first session have no add, islands still
    open at its end have no remove.
    """
    islands = membership_islands(spark, intervals, cal)
    adds = islands.where(F.col("lo") > 0).select("universe", "symbol", F.col("lo").alias("idx"), F.lit("add").alias("change"))
    removes = islands.where(F.col("hi") < cal.n).select(
        "universe", "symbol", F.col("hi").alias("idx"), F.lit("remove").alias("change")
    )
    events = adds.unionByName(removes)
    return events.join(cal.broadcast().select("idx", "date"), "idx").select("date", "universe", "symbol", "change")


def ticker_reconciliation(intervals: DataFrame, bars: DataFrame) -> DataFrame:
    """Each distinct (universe, raw ticker) with its vendor ticker and price span."""
    pairs = intervals.select("universe", F.col("symbol").alias("raw_symbol")).distinct()
    pairs = pairs.withColumn("symbol", normalize_ticker(F.col("raw_symbol")))
    spans = (
        bars.where(F.col("close").isNotNull())
        .groupBy("symbol")
        .agg(F.min("date").alias("first_close_date"), F.max("date").alias("last_close_date"))
    )
    out = pairs.join(spans, "symbol", "left")
    return out.select(
        "universe", "raw_symbol", "symbol", F.col("first_close_date").isNotNull().alias("has_bars"),
        "first_close_date", "last_close_date",
    )


def universe_price_coverage(timeline: DataFrame, bars: DataFrame) -> DataFrame:
    """Per (universe, date): members, members with a close, and their share."""
    priced = bars.where(F.col("close").isNotNull()).select("date", "symbol", F.lit(1).alias("priced"))
    j = timeline.join(priced, ["date", "symbol"], "left")
    agg = j.groupBy("universe", "date").agg(
        F.count("*").alias("n_members"), F.count("priced").alias("n_priced")
    )
    return agg.withColumn("share", F.col("n_priced") / F.col("n_members")).select(
        "universe", "date", "n_members", "n_priced", "share"
    )
