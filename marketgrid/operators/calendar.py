"""Trading calendar: sessions numbered in date order, and grids built on them.

The calendar is the one small input of the workload: one row per session of a
fixed span (about 252 a year), independent of the number of symbols. It is the
only thing broadcast without a runtime size check, and even then only after
its row count has been read and found under ``MAX_BROADCAST_ROWS``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import shared_dir

# A calendar larger than this is joined by shuffle instead of broadcast.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast hint for a side whose row count is known to be small."""
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


@dataclass
class Calendar:
    """Sessions ``[start, end)`` numbered ``idx = 0, 1, ...`` in date order."""

    sessions: DataFrame  # date, idx, prev_date
    n: int
    first: dt.date | None
    last: dt.date | None

    def broadcast(self) -> DataFrame:
        return bounded_broadcast(self.sessions, self.n)

    def dates(self) -> DataFrame:
        return bounded_broadcast(self.sessions.select("date"), self.n)

    def restrict(self, start: dt.date | None = None, end: dt.date | None = None) -> Calendar:
        """The sub-calendar of sessions in ``[start, end)``, renumbered from 0.

        Sessions in a date range are contiguous in number, so this is a filter
        and a shift; the first session of the range has no previous session.
        """
        s = self.sessions
        if start is not None:
            s = s.where(F.col("date") >= F.lit(start))
        if end is not None:
            s = s.where(F.col("date") < F.lit(end))
        stats = s.agg(F.count("*").alias("n"), F.min("idx").alias("lo"), F.min("date").alias("first"),
                      F.max("date").alias("last")).first()
        lo = stats["lo"] or 0
        s = s.select(
            "date", (F.col("idx") - F.lit(lo)).cast("int").alias("idx"),
            F.when(F.col("idx") > F.lit(lo), F.col("prev_date")).alias("prev_date"),
        )
        return Calendar(sessions=s, n=int(stats["n"]), first=stats["first"], last=stats["last"])

    def day_lookup(self, spark: SparkSession) -> DataFrame:
        """Every calendar day from the first to the last session with ``sessions_before``,
        the number of sessions strictly before that day. A fixed-size table.

        Each session emits the days since the previous session, all of which have
        exactly ``idx`` sessions before them.
        """
        if self.n == 0:
            return spark.createDataFrame([], "day date, sessions_before int")
        first_day = F.coalesce(F.date_add(F.col("prev_date"), 1), F.col("date"))
        return self.sessions.select(F.explode(F.sequence(first_day, F.col("date"))).alias("day"),
                                    F.col("idx").alias("sessions_before"))


def build_calendar(trading_sessions: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> Calendar:
    """Number the sessions of ``trading_sessions`` that fall in ``[start, end)``.

    The numbering is an unpartitioned window, which is right for a calendar: it
    has one row per session and does not grow with the data.
    """
    s = trading_sessions.select(F.col("session_date").alias("date")).where(F.col("date").isNotNull())
    if start is not None:
        s = s.where(F.col("date") >= F.lit(start))
    if end is not None:
        s = s.where(F.col("date") < F.lit(end))
    s = s.distinct()
    w = Window.orderBy("date")
    s = s.select("date", (F.row_number().over(w) - 1).cast("int").alias("idx"), F.lag("date").over(w).alias("prev_date"))
    # one small materialisation: every later use reads these rows instead of
    # planning the numbering again
    shared_dir(trading_sessions.sparkSession)
    s = s.checkpoint(eager=True)
    stats = s.agg(F.count("*").alias("n"), F.min("date").alias("first"), F.max("date").alias("last")).first()
    return Calendar(sessions=s, n=int(stats["n"]), first=stats["first"], last=stats["last"])


def index_dates(df: DataFrame, cal: Calendar, date_col: str = "date") -> DataFrame:
    """Attach the session number to rows dated on a session of ``cal``; other rows go."""
    sessions = cal.broadcast().select(F.col("date").alias(date_col), "idx")
    return df.join(sessions, date_col, "inner")



def default_as_of(cal: Calendar) -> dt.date | None:
    """The day after the last session: the exclusive end used when none is given."""
    return cal.last + dt.timedelta(days=1) if cal.last else None


def next_session(cal: Calendar) -> dt.date | None:
    """The coming session: the first weekday after the last one. The calendar lists no holidays ahead."""
    if cal.last is None:
        return None
    return cal.last + dt.timedelta(days=max(1, 7 - cal.last.weekday()) if cal.last.weekday() >= 4 else 1)


def last_session_before(cal: Calendar, day: dt.date) -> dt.date | None:
    """The latest session strictly before ``day``, read from the calendar."""
    row = cal.sessions.where(F.col("date") < F.lit(day)).agg(F.max("date").alias("d")).first()
    return row["d"]


def nth_last_session(cal: Calendar, n: int) -> dt.date | None:
    row = cal.sessions.where(F.col("idx") == F.lit(cal.n - n)).select("date").first()
    return row["date"] if row else None
