"""Network, allocation, benchmark and backtest jobs, and the end-to-end network run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import sinks
from ..operators import allocation as al
from ..operators import backtest as bt
from ..operators import network as nw
from ..operators import returns as ret
from ..operators import truth as tr
from ..operators.calendar import Calendar, default_as_of
from ..sources import tables
from . import common
from . import reference_sql as rs
from .constituents import constituent_sectors
from .model import forecasts, training_rows
from .risk import BENCHMARK, DECLARED, RiskInputs, RiskParams

DEFAULT_CAP = 0.05


def run_stamps(ri: RiskInputs, run_date=None, run_timestamp=None) -> tuple[dt.date, dt.datetime]:
    """Defaults: the last session and midnight after it, so reruns give equal rows."""
    d = common.as_date(run_date) or ri.full.last
    t = run_timestamp or dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
    return d, t


def detone_pc1(spark: SparkSession, root: str, params: RiskParams = DECLARED) -> DataFrame:
    """Correlation matrices with the market mode removed, per universe and window."""
    ri = RiskInputs(spark, root, params)
    return nw.detone_pc1(ri.cov_with(nw.market_modes(ri.returns).checkpoint(eager=True)))


def network_edges(spark: SparkSession, root: str, params: RiskParams = DECLARED) -> DataFrame:
    """Minimum spanning tree of the correlation distance network per universe and window."""
    return nw.network_edges(RiskInputs(spark, root, params).cov_with(then=nw.TREE_PAIRS))


def network_edges_detoned(spark: SparkSession, root: str, params: RiskParams = DECLARED) -> DataFrame:
    """Minimum spanning tree on de-toned correlations."""
    ri = RiskInputs(spark, root, params)
    return nw.network_edges_detoned(ri.cov_with(nw.market_modes(ri.returns).checkpoint(eager=True), nw.DETONED_TREE_PAIRS).checkpoint(eager=True))


def sector_network_clusters(spark: SparkSession, root: str, params: RiskParams = DECLARED, min_size: int = 3) -> DataFrame:
    """Clusters of each de-toned spanning tree, compared with the sectors of the latest listings."""
    return nw.sector_clusters(network_edges_detoned(spark, root, params), latest_sectors(spark, root), min_size)


def latest_sectors(spark: SparkSession, root: str) -> DataFrame:
    """Sector of each symbol in its latest listing in any universe; of several there, the alphabetically first."""
    newest = F.min(F.struct((-F.unix_date("as_of")).alias("age"), "sector"))
    return constituent_sectors(spark, root).groupBy("symbol").agg(newest["sector"].alias("sector"))


def _centrality(ri: RiskInputs):
    # pairs are formed once for trees and sums
    sums = ri.cov_with(then=nw.TREE_PAIRS_AND_SUMS).checkpoint(eager=True)
    # the tree feeds both ends of the degree count and the metrics: build it once
    edges = nw.network_edges(sums).checkpoint(eager=True)
    return edges, nw.network_centrality(edges, sums).checkpoint(eager=True), sums


def network_centrality(spark: SparkSession, root: str, params: RiskParams = DECLARED) -> DataFrame:
    """Tree degree and correlation strength per symbol, universe and window."""
    ri = RiskInputs(spark, root, params)
    ri.materialize()
    return _centrality(ri)[1]


def network_summary_metrics(spark: SparkSession, root: str, params: RiskParams = DECLARED, run_date=None, run_timestamp=None) -> DataFrame:
    """Network size, mean correlation, tree length and largest degree, appended to the metrics history, read back."""
    ri = RiskInputs(spark, root, params)
    ri.materialize()
    edges, cent, sums = _centrality(ri)
    d, t = run_stamps(ri, run_date, run_timestamp)
    return _as_history(spark, nw.summary_metrics(ri.eligible, sums, edges, cent, ri.rw.public(), d, t))


def _as_history(spark: SparkSession, metrics: DataFrame) -> DataFrame:
    path = sinks.Warehouse.fresh(spark, "network-metrics").table("metrics_history")
    sinks.append(metrics, path, tables.METRICS_HISTORY, "run_date")
    return sinks.read_stored(spark, path, tables.METRICS_HISTORY)


def central_peripheral_portfolios(spark: SparkSession, root: str, params: RiskParams = DECLARED) -> DataFrame:
    """25 most central and 25 most peripheral symbols of each network, equal weights."""
    ri = RiskInputs(spark, root, params)
    ri.materialize()
    return nw.central_peripheral(_centrality(ri)[1], ri.rw.public(), params.k)


def hrp_weights(spark: SparkSession, root: str, params: RiskParams = DECLARED) -> DataFrame:
    """Hierarchical risk parity weights from the shrunk covariance."""
    return al.hrp_weights(RiskInputs(spark, root, params).returns)


def risk_budget_weights(spark: SparkSession, root: str, params: RiskParams = DECLARED, budgets: DataFrame | None = None) -> DataFrame:
    """Equal risk-budget weights from the shrunk covariance."""
    return al.risk_budget_weights(RiskInputs(spark, root, params).returns, budgets)


def cap_weights(spark: SparkSession, root: str, params: RiskParams = DECLARED, cap: float = DEFAULT_CAP) -> DataFrame:
    """HRP weights capped at ``cap`` with the rest rescaled."""
    # capping reads the weights twice: solve them once
    return al.cap_weights(hrp_weights(spark, root, params).checkpoint(eager=True), cap)


def _with_window(weights: DataFrame, ri: RiskInputs, name: str) -> DataFrame:
    return weights.join(ri.rw.public().select("window_id", "window_end"), "window_id").select(
        "universe", "window_id", "window_end", F.lit(name).alias("portfolio"), "symbol", "weight"
    )


def _optimized(ri: RiskInputs, cap: float) -> dict[str, DataFrame]:
    columns = ["universe", "window_id", "symbol", "weight"]
    # solved in one query, so the returns are shuffled once for both
    solved = al.hrp_weights(ri.returns).select(*columns, F.lit("hrp").alias("portfolio"))
    solved = solved.unionByName(al.risk_budget_weights(ri.returns).select(*columns, F.lit("risk_budget").alias("portfolio"))).checkpoint(eager=True)
    hrp, risk_budget = (solved.where(F.col("portfolio") == name).select(*columns) for name in ("hrp", "risk_budget"))
    return {"hrp": hrp, "hrp_capped": al.cap_weights(hrp, cap).select(*columns), "risk_budget": risk_budget}


def portfolio_diagnostics(spark: SparkSession, root: str, params: RiskParams = DECLARED, run_date=None, run_timestamp=None) -> DataFrame:
    """Volatility, effective N and largest risk share of each portfolio, appended to the metrics history, read back."""
    ri = RiskInputs(spark, root, params)
    ri.materialize()
    opt = _optimized(ri, DEFAULT_CAP)
    cp = nw.central_peripheral(_centrality(ri)[1], ri.rw.public(), params.k)
    weights = cp.select("universe", "window_id", "portfolio", "symbol", "weight")
    for name in ("hrp", "risk_budget"):
        weights = weights.unionByName(opt[name].select("universe", "window_id", F.lit(name).alias("portfolio"), "symbol", "weight"))
    d, t = run_stamps(ri, run_date, run_timestamp)
    # the weights feed w'Vw and the holdings: materialise them once
    weights = weights.checkpoint(eager=True)
    return _as_history(spark, al.risk_metrics(weights, al.marginal_risks(weights, ri.returns), ri.rw.public(), d, t))


def _padded(ri: RiskInputs) -> DataFrame:
    return ret.returns_padded(ri.bars, ri.full, adjusted=True)


def portfolio_backtest(spark: SparkSession, root: str, params: RiskParams = DECLARED) -> DataFrame:
    """Daily returns and levels of the central and peripheral portfolios."""
    ri = RiskInputs(spark, root, params)
    ri.materialize()
    cp = nw.central_peripheral(_centrality(ri)[1], ri.rw.public(), params.k).checkpoint(eager=True)
    return bt.backtest(cp, _padded(ri), ri.full)


def optimized_portfolio_backtest(spark: SparkSession, root: str, params: RiskParams = DECLARED, cap: float = DEFAULT_CAP) -> DataFrame:
    """Daily returns and levels of the HRP, capped HRP and risk-budget portfolios."""
    ri = RiskInputs(spark, root, params)
    opt = _optimized(ri, cap)
    weights = None
    for name, w in opt.items():
        part = _with_window(w, ri, name)
        weights = part if weights is None else weights.unionByName(part)
    return bt.backtest(weights.checkpoint(eager=True), _padded(ri), ri.full)


def _members(spark: SparkSession, root: str, full: Calendar, b: DataFrame, padded: DataFrame | None = None) -> DataFrame:
    """Returns of point-in-time members, which make the equal-weight benchmark. ``padded`` is as ``_padded`` gives it."""
    intervals = tables.membership_intervals(spark, root)
    return tr.point_in_time_truth(spark, b, full, intervals, common.HISTORY_START, default_as_of(full), padded)


def equal_weight_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weight benchmark level of each universe over point-in-time members."""
    full = common.calendar(spark, root)
    return bt.equal_weight_benchmark(_members(spark, root, full, common.bars(spark, root, full)))


def _all_weights(ri: RiskInputs, cap: float) -> DataFrame:
    """Weights of the network portfolios and the optimised ones, solved once."""
    ri.materialize()
    weights = nw.central_peripheral(_centrality(ri)[1], ri.rw.public(), ri.params.k)
    for name, w in _optimized(ri, cap).items():
        weights = weights.unionByName(_with_window(w, ri, name))
    return weights.checkpoint(eager=True)


def portfolio_performance_report(spark: SparkSession, root: str, params: RiskParams = DECLARED, cap: float = DEFAULT_CAP) -> DataFrame:
    """Every network and optimised portfolio beside its universe's equal-weight benchmark."""
    ri = RiskInputs(spark, root, params)
    padded = _padded(ri)
    held = bt.backtest(_all_weights(ri, cap), padded, ri.full).select("universe", "portfolio", "date", "ret")
    bench = bt.equal_weight_benchmark(_members(spark, root, ri.full, ri.bars, padded)).select("universe", F.lit("benchmark").alias("portfolio"), "date", F.col("avg_ret").alias("ret"))
    # central, peripheral, HRP, capped HRP, risk budgets and the benchmark
    return bt.performance_report(held.unionByName(bench), n_series=6)


def portfolio_attribution(spark: SparkSession, root: str, params: RiskParams = DECLARED, cap: float = DEFAULT_CAP) -> DataFrame:
    """Each portfolio's return over its benchmark, by sector: from sector weights and from the choice of stocks."""
    ri = RiskInputs(spark, root, params)
    held = bt.held_returns(_all_weights(ri, cap), _padded(ri), ri.full).join(ri.full.broadcast().select("idx", "date"), "idx")
    members = _members(spark, root, ri.full, ri.bars).where(F.col("arith_ret").isNotNull()).select("universe", "date", "symbol", "arith_ret")
    return bt.attribution(held.drop("idx", "window_id"), members, latest_sectors(spark, root))


def _forecast_weights(ri: RiskInputs, aversion: float, cap: float) -> DataFrame:
    rows, _ = training_rows(ri.spark, ri.root)
    ends = ri.rw.public().select("window_id", "window_end")
    ahead = forecasts(rows.checkpoint(eager=True), ends.select(F.col("window_end").alias("date")))
    ahead = ahead.join(ends.withColumnRenamed("window_end", "date"), "date").select("universe", "window_id", "symbol", "pred_log_ret")
    return al.forecast_weights(ri.returns, ahead, aversion, cap).join(ends, "window_id").checkpoint(eager=True)


def forecast_portfolio(spark: SparkSession, root: str, params: RiskParams = DECLARED, aversion: float = 10.0, cap: float = 0.1) -> DataFrame:
    """Long-only portfolios from return forecasts and the risk model, one per universe and window, stored and read back.

    Forecasts are for the session after each window and come from models fitted on returns up to its end.
    """
    weights = _forecast_weights(RiskInputs(spark, root, params), aversion, cap)
    path = sinks.Warehouse.fresh(spark, "forecast-portfolio").table("forecast_portfolios")
    columns = ["window_id", "window_end", "symbol", "pred_log_ret", "weight"]
    weights.select("universe", *columns).write.partitionBy("universe").parquet(path)
    return sinks.read_notes(spark, path, "window_id int, window_end date, symbol string, pred_log_ret double, weight double, universe string").select("universe", *columns)


def rebalance_trades(spark: SparkSession, root: str, params: RiskParams = DECLARED, cap: float = DEFAULT_CAP, aversion: float = 10.0, forecast_cap: float = 0.1) -> DataFrame:
    """What every portfolio buys and sells at the end of each window, and its turnover."""
    ri = RiskInputs(spark, root, params)
    forecast = _forecast_weights(ri, aversion, forecast_cap).where("weight > 0")
    weights = _all_weights(ri, cap).unionByName(forecast.select("universe", "window_id", "window_end", F.lit("forecast").alias("portfolio"), "symbol", "weight"))
    trades = bt.rebalance_trades(weights, _padded(ri), ri.full).join(ri.rw.public().select("window_id", "window_end"), "window_id")
    return trades.select("universe", "portfolio", "window_id", "window_end", "symbol", "weight_before", "weight_after", "trade", "turnover")


def overlap_aligned_comparison(spark: SparkSession, root: str, benchmark: str = BENCHMARK) -> DataFrame:
    """Universe benchmarks and the benchmark ticker rebased on their common dates."""
    full = common.calendar(spark, root)
    b = common.bars(spark, root, full)
    bench = equal_weight_benchmark(spark, root).select(F.col("universe").alias("series"), "date", F.col("level").alias("value"))
    tick = b.where(F.col("symbol") == F.lit(benchmark)).select(F.lit(benchmark).alias("series"), "date", F.col("adj_close").alias("value"))
    # the series are read by the common-date count and by the rebasing: build them once
    return bt.overlap_aligned(bench.unionByName(tick).checkpoint(eager=True))


def run_network(spark: SparkSession, root: str, wh: sinks.Warehouse, params: RiskParams = DECLARED,
                run_date=None, run_timestamp=None) -> None:
    """The declared end-to-end run, resumable per (universe, window).

    Portfolios are written last: windows that have them are finished and not computed again.
    Edges, metrics and portfolios are each appended only for windows that their table
    does not hold yet, so a run stopped between two writes resumes without repeating rows.
    """
    ri = RiskInputs(spark, root, params)
    if sinks.stored_exists(spark, wh.table("network_portfolios")):
        ri.leave_out(spark.read.parquet(wh.table("network_portfolios")).select("universe", "window_id").distinct())
        if ri.eligible.isEmpty():
            return
    ri.materialize()
    edges, cent, sums = _centrality(ri)
    windows = ri.rw.public()
    cp = nw.central_peripheral(cent, windows, params.k).checkpoint(eager=True)

    def missing(df: DataFrame, table: str, window: str = "window_id") -> DataFrame:
        if not sinks.stored_exists(spark, wh.table(table)):
            return df
        stored = spark.read.parquet(wh.table(table)).select("universe", window).distinct()
        return df.join(stored, ["universe", window], "left_anti")

    d, t = run_stamps(ri, run_date, run_timestamp)
    hrp = al.hrp_weights(ri.returns)
    rb = al.risk_budget_weights(ri.returns)
    weights = cp.select("universe", "window_id", "portfolio", "symbol", "weight").unionByName(
        hrp.select("universe", "window_id", F.lit("hrp").alias("portfolio"), "symbol", "weight")
    ).unionByName(rb.select("universe", "window_id", F.lit("risk_budget").alias("portfolio"), "symbol", "weight"))
    weights = weights.checkpoint(eager=True)
    metrics = nw.summary_metrics(ri.eligible, sums, edges, cent, windows, d, t).unionByName(
        al.risk_metrics(weights, al.marginal_risks(weights, ri.returns), windows, d, t)
    )
    missing(edges, "network_edges").write.mode("append").partitionBy("universe").parquet(wh.table("network_edges"))
    ends = cp.select("universe", F.date_format("window_end", "yyyy-MM-dd").alias("window")).distinct()
    new_metrics = missing(metrics.join(ends, ["universe", "window"], "left_semi"), "metrics_history", "window")
    sinks.append(new_metrics, wh.table("metrics_history"), tables.METRICS_HISTORY, "run_date")
    missing(cp, "network_portfolios").write.mode("append").partitionBy("universe").parquet(wh.table("network_portfolios"))


def network_portfolio_run(spark: SparkSession, root: str, params: RiskParams = DECLARED) -> DataFrame:
    """Returns, windows, risk, networks and central/peripheral portfolios; the portfolios read back."""
    wh = sinks.Warehouse.fresh(spark, "network-run")
    run_network(spark, root, wh, params)
    df = spark.read.schema("window_id int, window_end date, portfolio string, symbol string, weight double, universe string").parquet(
        wh.table("network_portfolios")
    )
    return df.select("universe", "window_id", "window_end", "portfolio", "symbol", "weight")


# Reference SQL (DuckDB) for the benchmark jobs; the network and optimisation
# jobs have numerical checks in the tests instead.
EQUAL_WEIGHT_BENCHMARK_SQL = rs.BASE + rs.TIMELINE + rs.padded("p", rs.HISTORY_START, rs.DEFAULT_AS_OF, "SELECT symbol FROM timeline") + """,
pit AS (SELECT t.date, t.universe, t.symbol, w.arith_ret FROM timeline t JOIN p_w w USING (date, symbol)),
per AS (SELECT universe, date, count(*) AS n_members, avg(arith_ret) AS avg_ret FROM pit WHERE arith_ret IS NOT NULL GROUP BY universe, date),
bench AS (SELECT *, product(1 + avg_ret) OVER (PARTITION BY universe ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level FROM per)
SELECT * FROM bench"""

OVERLAP_ALIGNED_COMPARISON_SQL = EQUAL_WEIGHT_BENCHMARK_SQL.replace("\nSELECT * FROM bench", """,
series AS (SELECT universe AS series, date, level AS value FROM bench
  UNION ALL SELECT 'QMKT', date, adj_close FROM clean_bars WHERE symbol = 'QMKT' AND adj_close IS NOT NULL),
common AS (SELECT date FROM series GROUP BY date HAVING count(DISTINCT series) = (SELECT count(DISTINCT series) FROM series)),
s AS (SELECT * FROM series WHERE date IN (SELECT date FROM common))
SELECT series, date, value / first_value(value) OVER (PARTITION BY series ORDER BY date) AS value FROM s""")
