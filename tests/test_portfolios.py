"""Forecast portfolios, rebalancing trades, attribution and network figures, worked out by hand or by brute force."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_numeric import ledoit_wolf
from marketgrid.operators.calendar import build_calendar
from marketgrid.plans import portfolios

DAYS = [dt.date(2024, 1, d) for d in (2, 3, 4, 5, 8)]


@pytest.fixture
def cal(spark):
    return build_calendar(spark.createDataFrame([(d,) for d in DAYS], "session_date date"))


def padded(spark, returns):
    """Returns by symbol, one per session."""
    return spark.createDataFrame([(s, i, None if r is None else float(r)) for s, rs in returns.items() for i, r in enumerate(rs)], "symbol string, idx int, arith_ret double")


def weights(spark, rows):
    return spark.createDataFrame([("U", w, DAYS[end], p, s, x) for w, end, p, s, x in rows], "universe string, window_id int, window_end date, portfolio string, symbol string, weight double")


def test_attribution_adds_up_to_the_excess_return(spark, sf001):
    parts = portfolios.portfolio_attribution(spark, sf001).groupBy("universe", "portfolio").agg(F.sum(F.col("allocation") + F.col("selection")).alias("total"), F.sum("portfolio_weight").alias("w")).collect()
    bench = portfolios.equal_weight_benchmark(spark, sf001)
    held = portfolios.portfolio_backtest(spark, sf001).unionByName(portfolios.optimized_portfolio_backtest(spark, sf001))
    excess = {(r["universe"], r["portfolio"]): r["x"] for r in held.join(bench, ["universe", "date"]).groupBy("universe", "portfolio").agg(F.sum(F.col("ret") - F.col("avg_ret")).alias("x")).collect()}
    assert parts and {(r["universe"], r["portfolio"]) for r in parts} == excess.keys()
    assert all(math.isclose(r["total"], excess[r["universe"], r["portfolio"]], abs_tol=1e-9) and math.isclose(r["w"], 1, rel_tol=1e-9) for r in parts)


def test_trades_of_a_portfolio_cancel_out(spark, sf001):
    trades = portfolios.rebalance_trades(spark, sf001).checkpoint()
    first = trades.groupBy("universe", "portfolio").agg(F.min("window_id").alias("first"))
    sums = trades.join(first, ["universe", "portfolio"]).groupBy("universe", "portfolio", "window_id", "first").agg(F.sum("trade").alias("t"), F.max("turnover").alias("turnover")).collect()
    assert {r["portfolio"] for r in sums} == {"central", "peripheral", "hrp", "hrp_capped", "risk_budget", "forecast"}
    assert all(math.isclose(r["t"], float(r["window_id"] == r["first"]), abs_tol=1e-9) and 0 < r["turnover"] <= 1 for r in sums)
