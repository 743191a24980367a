"""Per-symbol return analytics: rolling volatility, drawdowns, annual returns, outlier bounds."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rolling_volatility(bridged: DataFrame, n: int = 21, periods: int = 252) -> DataFrame:
    """Annualised sample volatility of each symbol's last ``n`` bridged log returns."""
    w = Window.partitionBy("symbol").orderBy("date").rowsBetween(-(n - 1), 0)
    out = bridged.select(
        "symbol", "date", F.count("log_ret").over(w).alias("_n"), F.stddev_samp("log_ret").over(w).alias("_sd")
    )
    return out.where(F.col("_n") == n).select("symbol", "date", (F.col("_sd") * math.sqrt(periods)).alias("vol_21"))


def drawdowns(clean: DataFrame) -> DataFrame:
    """Maximum drawdown of the adjusted price per symbol, with peak and trough dates.

    Three windows share one partitioning by symbol, and the final aggregate
    reuses it, so the whole job shuffles the prices once.
    """
    p = clean.where(F.col("adj_close") > 0).select("symbol", "date", F.col("adj_close").alias("p"))
    run = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("symbol")
    p = p.withColumn("peak", F.max("p").over(run)).withColumn("dd", 1 - F.col("p") / F.col("peak"))
    p = p.withColumn("max_dd", F.max("dd").over(whole))
    p = p.withColumn("trough", F.min(F.when(F.col("dd") == F.col("max_dd"), F.col("date"))).over(whole))
    p = p.withColumn("trough_peak", F.max(F.when(F.col("date") == F.col("trough"), F.col("peak"))).over(whole))
    return p.groupBy("symbol").agg(
        F.first("max_dd").alias("max_drawdown"),
        F.min(F.when((F.col("date") <= F.col("trough")) & (F.col("p") == F.col("trough_peak")), F.col("date"))).alias("peak_date"),
        F.first("trough").alias("trough_date"),
    )


def annual_returns(bridged: DataFrame) -> DataFrame:
    """Compounded return per symbol and calendar year from bridged log returns."""
    r = bridged.withColumn("year", F.year("date"))
    agg = r.groupBy("symbol", "year").agg(
        F.count("*").alias("n_returns"), F.sum("log_ret").alias("log_return"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
    )
    return agg.select(
        "symbol", F.col("year").cast("int"), "n_returns", "log_return", (F.exp("log_return") - 1).alias("total_return"),
        "first_date", "last_date",
    )


def return_outlier_bounds(bridged: DataFrame, low: float = 0.001, high: float = 0.999, accuracy: int = 10_000) -> DataFrame:
    """Approximate low and high quantiles of each symbol's log returns and the count outside them.

    ``percentile_approx`` keeps a bounded sketch per symbol, so a symbol with a
    huge history never gathers its returns in one place; the rank error is at
    most n / accuracy. The count outside the bounds is exact.
    """
    q = bridged.groupBy("symbol").agg(
        F.count("*").alias("n_returns"),
        F.percentile_approx("log_ret", [low, high], accuracy).alias("q"),
    )
    q = q.select("symbol", "n_returns", F.col("q")[0].alias("q_low"), F.col("q")[1].alias("q_high"))
    j = bridged.select("symbol", "log_ret").join(q, "symbol")
    outside = j.groupBy("symbol").agg(
        F.count(F.when((F.col("log_ret") < F.col("q_low")) | (F.col("log_ret") > F.col("q_high")), 1)).alias("n_outside")
    )
    return q.join(outside, "symbol").select("symbol", "n_returns", "q_low", "q_high", "n_outside")
