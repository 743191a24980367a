"""Rolling lookback windows over the trading calendar, and sums over them.

Sessions on or after ``since`` are numbered from 0; session 0 only supplies a
previous close, so return sessions are 1, 2, ... Window k covers return
sessions k*step+1 .. k*step+T, and only windows whose last session exists are
listed.

Windows overlap (each session lies in T/step of them), so per-window sums are
not computed by copying every session into every window. Sessions are grouped
into blocks of g = gcd(T, step) sessions; a window is exactly m = T/g
consecutive blocks, and consecutive windows start s = step/g blocks apart.
Sums are taken once per block, then a range window over block numbers adds the
m blocks of each window. At the declared 252/21 this is 12 times less work than
per-window copies, and the largest unit of work is one symbol's blocks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .calendar import Calendar, bounded_broadcast


@dataclass
class RollingWindows:
    """The windows of a calendar and the block layout used to sum over them."""

    cal: Calendar  # sessions on or after ``since``, numbered from 0
    lookback: int
    step: int
    n_windows: int
    windows: DataFrame  # window_id, window_start, window_end, n_sessions, start_r, end_r

    @property
    def block(self) -> int:
        return math.gcd(self.lookback, self.step)

    @property
    def blocks_per_window(self) -> int:
        return self.lookback // self.block

    @property
    def blocks_per_step(self) -> int:
        return self.step // self.block

    def broadcast(self) -> DataFrame:
        return bounded_broadcast(self.windows, self.n_windows)

    def public(self) -> DataFrame:
        return self.windows.select("window_id", "window_start", "window_end", "n_sessions")


def rolling_windows(spark: SparkSession, full: Calendar, since, lookback: int = 252, step: int = 21) -> RollingWindows:
    """Number the sessions from ``since`` and list the full windows."""
    if lookback <= 0 or step <= 0:
        raise ValueError("lookback and step must be positive")
    cal = full.restrict(since, None)
    k = (cal.n - 1 - lookback) // step + 1 if cal.n - 1 >= lookback else 0
    ids = spark.range(k).select(F.col("id").cast("int").alias("window_id"))
    ids = ids.select("window_id", (F.col("window_id") * step + 1).alias("start_r"), (F.col("window_id") * step + lookback).alias("end_r"))
    s = cal.broadcast()
    w = ids.join(s.select(F.col("idx").alias("start_r"), F.col("date").alias("window_start")), "start_r").join(
        s.select(F.col("idx").alias("end_r"), F.col("date").alias("window_end")), "end_r"
    )
    w = w.select("window_id", "window_start", "window_end", F.lit(lookback).cast("int").alias("n_sessions"), "start_r", "end_r")
    return RollingWindows(cal=cal, lookback=lookback, step=step, n_windows=k, windows=w)


def return_sessions(df: DataFrame, rw: RollingWindows) -> DataFrame:
    """Attach ``r``, the return-session number, to rows dated on or after ``since``."""
    return df.join(rw.cal.broadcast().select("date", F.col("idx").alias("r")), "date")


def block_of(r: Column, rw: RollingWindows) -> Column:
    return F.floor((r - 1) / F.lit(rw.block)).cast("int")


def window_sums(df: DataFrame, keys: list[str], sums: dict[str, Column], rw: RollingWindows, ranges: dict[str, Column] | None = None) -> DataFrame:
    """Per key and window, the sum of each expression over the window's sessions.

    Each expression in ``ranges`` gives its smallest and largest value, as ``<name>_min`` and ``<name>_max``.

    ``df`` has columns ``keys``, ``r`` and whatever ``sums`` reads. Keys without
    any row in a window get no row for it.
    """
    b = df.where(F.col("r") >= 1).withColumn("block", block_of(F.col("r"), rw))
    ends = [f(e).alias(f"{n}_{f.__name__}") for n, e in (ranges or {}).items() for f in (F.min, F.max)]
    per_block = b.groupBy(*keys, "block").agg(*[F.sum(e).alias(n) for n, e in sums.items()], *ends)
    return roll_blocks(per_block, keys, list(sums), rw, list(ranges or ()))


def roll_blocks(per_block: DataFrame, keys: list[str], cols: list[str], rw: RollingWindows, ranges: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Add up the m blocks ending at each window's last block; take the smallest and largest value of ``ranges``."""
    m, s = rw.blocks_per_window, rw.blocks_per_step
    w = Window.partitionBy(*keys).orderBy("block").rangeBetween(-(m - 1), 0)
    rolled = per_block.select(*keys, "block", *[F.sum(c).over(w).alias(c) for c in cols],
                              *[f(f"{n}_{f.__name__}").over(w).alias(f"{n}_{f.__name__}") for n in ranges for f in (F.min, F.max)])
    first = F.col("block") - (m - 1)
    rolled = rolled.where((first >= 0) & (F.pmod(first, F.lit(s)) == 0))
    rolled = rolled.withColumn("window_id", (first / F.lit(s)).cast("int")).where(F.col("window_id") < rw.n_windows)
    return rolled.drop("block")


def window_blocks(rw: RollingWindows, window_id: Column) -> Column:
    """The block numbers making up a window."""
    m, s = rw.blocks_per_window, rw.blocks_per_step
    return F.sequence(window_id * s, window_id * s + (m - 1))
