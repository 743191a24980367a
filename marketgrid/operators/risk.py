"""Window eligibility, covariance, correlation and Ledoit-Wolf shrinkage.

Everything here is joins, grouping and window functions over long rows:

* per (symbol, window) counts and sums come from block sums (see ``windows``);
* pairs are formed from per-(symbol, block) arrays of the block's returns, by
  tasks that each hold two buckets of symbols (see ``pairs``);
* shrinkage needs two numbers per group, found from its returns (see ``window_returns``).

The pair rows are the output itself (every pair of eligible symbols of each
universe and window); no step holds a whole matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import log_ratio
from .calendar import bounded_broadcast
from .pairs import Step, window_pairs
from .windows import RollingWindows, block_of, return_sessions, roll_blocks, window_blocks

# Symbols per side of one pair-generating task, about; larger universes are split into
# buckets. Each bucket costs one more copy of all returns in the shuffle, while a task
# holds pairs only a strip at a time: its returns, 50 MB for so many symbols, set the size.
PAIR_BUCKET_SYMBOLS = 8192


def session_log_returns(ffilled: DataFrame) -> DataFrame:
    """x = ln(close_filled_t / close_filled_t-1) on the grid, NULL where undefined.

    ``priced`` tells whether both closes exist; x is then undefined only if one of them isn't positive.
    """
    before = F.lag("close_filled").over(Window.partitionBy("symbol").orderBy("idx"))
    priced = F.col("close_filled").isNotNull() & before.isNotNull()
    return ffilled.select("date", "symbol", "idx", "close", "close_filled", log_ratio(F.col("close_filled"), before).alias("x"), priced.alias("priced"))


def session_blocks(gx: DataFrame, rw: RollingWindows) -> DataFrame:
    """Per symbol and block of sessions, the counts and moments of its sessions, and the returns in order as ``v``.

    ``gx`` has a row per session, as ``session_log_returns`` gives it, or such blocks already: these take a fraction of the room.
    """
    if "v" in gx.columns:
        return gx
    x0 = F.coalesce(F.col("x"), F.lit(0.0))
    rows = return_sessions(gx, rw).where(F.col("r") >= 1).withColumn("block", block_of(F.col("r"), rw))
    found = rows.groupBy("symbol", "block").agg(
        F.count("close").alias("n_obs"), F.count_if(F.col("close_filled").isNull()).alias("n_null_filled"), F.count("x").alias("n_x"),
        F.sum(x0).alias("sx"), F.sum(x0 * x0).alias("sxx"), F.min(x0).alias("x_min"), F.max(x0).alias("x_max"),
        F.array_sort(F.collect_list(F.struct("r", x0.alias("x")))).alias("v"),
    )
    return found.withColumn("v", F.transform("v", lambda e: e["x"]))


def window_stats(gx: DataFrame, rw: RollingWindows) -> DataFrame:
    """Per (symbol, window): observed closes, unfilled gaps, valid returns and moments. ``gx`` is as in ``session_blocks``."""
    return roll_blocks(session_blocks(gx, rw), ["symbol"], ["n_obs", "n_null_filled", "n_x", "sx", "sxx"], rw, ["x"])


def drop_long_gaps(stats: DataFrame) -> DataFrame:
    """Symbols with a close in the window but a gap that filling did not close."""
    d = stats.where((F.col("n_obs") >= 1) & (F.col("n_null_filled") > 0))
    return d.select("window_id", "symbol", F.col("n_null_filled").cast("int").alias("null_sessions"))


def members_at_window_end(islands: DataFrame, rw: RollingWindows, offset: int) -> DataFrame:
    """(universe, window_id, window_end, symbol) for members on each window's last session.

    ``islands`` are merged membership ranges [lo, hi) in session numbers of the
    full calendar, and ``offset`` is the full number of the first session on or
    after ``since``. Window k ends at session offset + k*step + T, so each
    island explodes straight to the window ids it covers; no daily timeline is
    built.
    """
    base = offset + rw.lookback
    k_lo = F.greatest(F.lit(0), F.ceil((F.col("lo") - base) / F.lit(rw.step))).cast("int")
    k_hi = F.least(F.lit(rw.n_windows - 1), F.floor((F.col("hi") - 1 - base) / F.lit(rw.step))).cast("int")
    ids = F.explode(F.when(k_lo <= k_hi, F.sequence(k_lo, k_hi)).otherwise(F.array().cast("array<int>")))
    m = islands.select("universe", "symbol", ids.alias("window_id"))
    return m.join(rw.broadcast().select("window_id", "window_end"), "window_id").select(
        "universe", "window_id", "window_end", "symbol"
    )


def window_coverage(stats: DataFrame, members: DataFrame, rw: RollingWindows, coverage: float = 0.9,
                    min_symbols: int = 200) -> DataFrame:
    """Eligible (universe, window, symbol): member at window end, enough observed
    closes, no unfilled gap; groups with fewer than ``min_symbols`` are dropped."""
    ok = stats.where((F.col("n_obs") >= F.lit(coverage * rw.lookback)) & (F.col("n_null_filled") == 0))
    e = members.join(ok.select("window_id", "symbol"), ["window_id", "symbol"], "left_semi")
    sizes = e.groupBy("universe", "window_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_symbols)
    return e.join(sizes.select("universe", "window_id"), ["universe", "window_id"], "left_semi").select(
        "universe", "window_id", "window_end", "symbol"
    )


def block_vectors(gx: DataFrame, eligible: DataFrame, rw: RollingWindows) -> DataFrame:
    """Per (symbol, block) from a symbol's first eligible window to its last: the block's returns as an array, and the universes of these windows."""
    ends = eligible.groupBy("symbol", "universe").agg(F.element_at(window_blocks(rw, F.min("window_id")), 1).alias("first"), F.element_at(window_blocks(rw, F.max("window_id")), -1).alias("last"))
    used = ends.groupBy("symbol").agg(F.collect_list(F.struct("universe", "first", "last")).alias("used"))
    now = F.filter("used", lambda u: F.col("block").between(u["first"], u["last"]))
    # one row per symbol: blocks, which take far more room, stay where they are
    used = bounded_broadcast(used, eligible.select("symbol").distinct().count())
    rows = session_blocks(gx, rw).join(used, "symbol").select("symbol", "block", "v", F.transform(now, lambda u: u["universe"]).alias("universes"))
    return rows.where(F.size("universes") > 0)


def pair_buckets(eligible: DataFrame) -> int:
    """Buckets per side so that one task pairs at most ~PAIR_BUCKET_SYMBOLS symbols per side."""
    largest = eligible.groupBy("universe", "window_id").count().agg(F.max("count").alias("m")).first()["m"] or 0
    return max(1, -(-int(largest) // PAIR_BUCKET_SYMBOLS))


def block_pairs(vec: DataFrame, buckets: int) -> DataFrame:
    """(a, b, block, sxy) for a <= b that share a universe, sxy the dot product of the two block vectors.

    Each side is hashed into ``buckets`` and copied once per bucket of the other
    side; the join key (universe, block, bucket of a, bucket of b) spreads a block's
    pairs over buckets^2 tasks per universe. A pair of several universes counts in the
    first of them only.
    """
    keyed = vec.withColumn("bkt", F.pmod(F.xxhash64("symbol"), F.lit(buckets)).cast("int")).withColumn("universe", F.explode("universes"))
    all_buckets = F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))
    left = keyed.select("universe", F.col("symbol").alias("a"), "block", F.col("v").alias("va"), F.col("universes").alias("ua"), F.col("bkt").alias("ba"), all_buckets.alias("bb"))
    right = keyed.select("universe", F.col("symbol").alias("b"), "block", F.col("v").alias("vb"), F.col("universes").alias("ub"), F.col("bkt").alias("bb"), all_buckets.alias("ba"))
    dot = F.aggregate(F.zip_with("va", "vb", lambda p, q: p * q), F.lit(0.0), lambda acc, y: acc + y)
    once = (F.col("a") <= F.col("b")) & (F.col("universe") == F.array_min(F.array_intersect("ua", "ub")))
    return left.join(right, ["universe", "block", "ba", "bb"]).where(once).select("a", "b", "block", dot.alias("sxy"))


def window_covariance(gx: DataFrame, eligible: DataFrame, stats: DataFrame, rw: RollingWindows,
                      buckets: int | None = None, modes: DataFrame | None = None, then: Step | None = None) -> DataFrame:
    """Population covariance and correlation for every pair a <= b of eligible symbols.

    Columns: universe, window_id, a, b, cov, corr. With ``modes`` (see ``network.market_modes``) symbols without a
    loading are left out, and pairs also have eigenvalue, v_a and v_b. Pairs are computed anew by each step that reads them.
    With ``then`` (see ``pairs.window_pairs``) the rows of that step are returned instead.
    """
    moments = stats.select("window_id", "symbol", (F.col("sx") / float(rw.lookback)).alias("mean"), (F.col("x_min") < F.col("x_max")).alias("moves"))
    members = eligible.join(moments, ["window_id", "symbol"]).select("universe", "window_id", "symbol", "mean", "moves")
    if modes is not None:
        members = members.join(modes, ["universe", "window_id", "symbol"])
    return window_pairs(block_vectors(gx, eligible, rw), members, rw, buckets or pair_buckets(eligible), then)


def ledoit_wolf(cov: DataFrame, shrinkages: DataFrame) -> DataFrame:
    """Ledoit-Wolf shrinkage of each group's covariance towards mu * I.

    ``shrinkages`` has mu and the shrinkage of each group, as ``window_returns.shrinkages`` finds them.
    Columns: universe, window_id, a, b, cov, shrinkage.
    """
    # one row per universe and window: pairs stay where they are
    j = cov.join(F.broadcast(shrinkages), ["universe", "window_id"])
    shrunk = (1 - F.col("shrinkage")) * F.col("cov") + F.when(F.col("a") == F.col("b"), F.col("shrinkage") * F.col("mu")).otherwise(0.0)
    return j.select("universe", "window_id", "a", "b", shrunk.alias("cov"), "shrinkage")
