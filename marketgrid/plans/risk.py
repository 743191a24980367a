"""Rolling-window risk jobs: windows, gaps, eligibility, covariance, shrinkage, beta.

Parameters follow the declared configuration (since 2010-01-01, lookback 252,
step 21, fill limit 5, coverage 0.9) except ``min_symbols``: the declared 200
exceeds the size of every universe in small datasets, so the default here is
``MIN_SYMBOLS`` and production runs pass 200 explicitly.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import returns as ret
from ..operators import risk
from ..operators import universes as uni
from ..operators.pairs import Step
from ..operators.window_returns import shrinkages, window_returns
from ..operators.windows import RollingWindows, return_sessions, rolling_windows as build_windows, window_sums
from ..sources import tables
from . import common
from . import reference_sql as rs

MIN_SYMBOLS = 20
BENCHMARK = "QMKT"


@dataclass(frozen=True)
class RiskParams:
    since: dt.date = common.HISTORY_START
    lookback: int = 252
    step: int = 21
    limit: int = 5
    coverage: float = 0.9
    min_symbols: int = MIN_SYMBOLS
    k: int = 25


DECLARED = RiskParams()


class RiskInputs:
    """The chain shared by the risk jobs, built lazily from the landed tables."""

    def __init__(self, spark: SparkSession, root: str, params: RiskParams = DECLARED):
        self.spark, self.root, self.params = spark, root, params
        self.full = common.calendar(spark, root)
        self.bars = common.bars(spark, root, self.full)
        self.rw: RollingWindows = build_windows(spark, self.full, params.since, params.lookback, params.step)
        self._gx = self._blocks = self._stats = self._eligible = self._cov = self._returns = None

    def ffill(self) -> DataFrame:
        return ret.ffill_bounded(self.bars, self.full, adjusted=True, limit=self.params.limit)

    @property
    def gx(self) -> DataFrame:
        """Filled grid with session returns, materialised once for steps that read single sessions."""
        if self._gx is None:
            self._gx = risk.session_log_returns(self.ffill()).checkpoint(eager=True)
        return self._gx

    @property
    def blocks(self) -> DataFrame:
        """The same returns in blocks, materialised once: window sums, pairs and portfolios are all made from them."""
        if self._blocks is None:
            self._blocks = risk.session_blocks(risk.session_log_returns(self.ffill()), self.rw).checkpoint(eager=True)
        return self._blocks

    @property
    def stats(self) -> DataFrame:
        if self._stats is None:
            self._stats = risk.window_stats(self.blocks, self.rw).checkpoint(eager=True)
        return self._stats

    def members_at_window_end(self) -> DataFrame:
        intervals = tables.membership_intervals(self.spark, self.root)
        islands = uni.membership_islands(self.spark, intervals, self.full)
        return risk.members_at_window_end(islands, self.rw, self.full.n - self.rw.cal.n)

    @property
    def eligible(self) -> DataFrame:
        if self._eligible is None:
            members = self.members_at_window_end()
            self._eligible = risk.window_coverage(
                self.stats, members, self.rw, self.params.coverage, self.params.min_symbols
            ).checkpoint(eager=True)
        return self._eligible

    def leave_out(self, finished: DataFrame) -> None:
        """Leave these (universe, window_id) out of every later step."""
        self._eligible = self.eligible.join(finished, ["universe", "window_id"], "left_anti").checkpoint(eager=True)
        self._cov = self._returns = None

    @property
    def cov(self) -> DataFrame:
        """Every pair of eligible symbols; computed anew by each step that reads it, as pairs take far more room than returns."""
        if self._cov is None:
            self._cov = risk.window_covariance(self.blocks, self.eligible, self.stats, self.rw)
        return self._cov

    def cov_with(self, modes: DataFrame | None = None, then: Step | None = None) -> DataFrame:
        """The same pairs, each with its group's market mode, or what the step ``then`` makes of them where they are formed."""
        return risk.window_covariance(self.blocks, self.eligible, self.stats, self.rw, modes=modes, then=then)

    @property
    def returns(self) -> DataFrame:
        """Returns of every eligible symbol, for the steps that need a whole (universe, window).

        One frame for all of them, so steps of the same query share its shuffle.
        """
        if self._returns is None:
            self._returns = window_returns(self.blocks, self.eligible, self.rw)
        return self._returns

    def shrunk(self) -> DataFrame:
        return risk.ledoit_wolf(self.cov, shrinkages(self.returns))

    def materialize(self) -> None:
        """Compute now what all covariance rows are built from."""
        self.eligible


def rolling_windows(spark: SparkSession, root: str, since=common.HISTORY_START, lookback: int = 252, step: int = 21) -> DataFrame:
    """The full rolling windows of the trading calendar since ``since``."""
    return build_windows(spark, common.calendar(spark, root), common.as_date(since), lookback, step).public()


def drop_long_gaps(spark: SparkSession, root: str, params: RiskParams = DECLARED) -> DataFrame:
    """Per window, the symbols dropped because a gap remains after bounded filling."""
    return risk.drop_long_gaps(RiskInputs(spark, root, params).stats)


def window_coverage(spark: SparkSession, root: str, params: RiskParams = DECLARED) -> DataFrame:
    """Per universe and window, the symbols eligible for risk work."""
    return RiskInputs(spark, root, params).eligible


def window_covariance(spark: SparkSession, root: str, params: RiskParams = DECLARED) -> DataFrame:
    """Covariance and correlation of every pair of eligible symbols per universe and window."""
    return RiskInputs(spark, root, params).cov


def ledoit_wolf_covariance(spark: SparkSession, root: str, params: RiskParams = DECLARED) -> DataFrame:
    """Ledoit-Wolf shrunk covariance per universe and window."""
    return RiskInputs(spark, root, params).shrunk()


def rolling_beta(spark: SparkSession, root: str, params: RiskParams = DECLARED, benchmark: str = BENCHMARK) -> DataFrame:
    """Beta and correlation of each symbol's log returns to the benchmark per window.

    A symbol takes part in a window when its filled close exists on all T
    sessions and the one before. Beta and correlation are NULL where one of its
    returns or the benchmark's is undefined, as after a price of zero. The benchmark's
    returns (one per session, a fixed-size series) are joined by session number.
    """
    ri = RiskInputs(spark, root, params)
    rows = return_sessions(ri.gx, ri.rw)
    m = rows.where(F.col("symbol") == F.lit(benchmark)).select("r", F.col("x").alias("mx"))
    j = rows.join(m, "r", "left")
    valid = F.col("x").isNotNull()
    x0 = F.when(valid, F.col("x")).otherwise(0.0)
    m0 = F.when(valid & F.col("mx").isNotNull(), F.col("mx")).otherwise(0.0)
    sums = {
        "n_priced": F.when(F.col("priced"), 1).otherwise(0),
        "n_x": F.when(valid, 1).otherwise(0),
        "n_m": F.when(valid & F.col("mx").isNotNull(), 1).otherwise(0),
        "sx": x0, "sxx": x0 * x0, "sm": m0, "smm": m0 * m0, "sxm": x0 * m0,
    }
    w = window_sums(j, ["symbol"], sums, ri.rw, {"x": x0, "m": m0})
    t = float(params.lookback)
    w = w.where(F.col("n_priced") == params.lookback)
    defined = (F.col("n_x") == params.lookback) & (F.col("n_m") == params.lookback)
    cov = F.col("sxm") / t - (F.col("sx") / t) * (F.col("sm") / t)
    vx = F.col("sxx") / t - (F.col("sx") / t) ** 2
    vm = F.col("smm") / t - (F.col("sm") / t) ** 2
    vx0 = F.when(F.col("x_min") < F.col("x_max"), vx).otherwise(0.0)
    vm0 = F.when(F.col("m_min") < F.col("m_max"), vm).otherwise(0.0)
    beta = F.when(F.col("symbol") == F.lit(benchmark), F.lit(1.0)).when(defined & (vm0 > 0), cov / vm0)
    corr = F.when(defined & (vx0 > 0) & (vm0 > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(vx0 * vm0))))
    return w.select("window_id", "symbol", beta.alias("beta"), corr.alias("corr"))


# Reference SQL (DuckDB) for the jobs above, at their default parameters.
ROLLING_WINDOWS_SQL = rs.BASE + rs.risk() + "\nSELECT window_id, window_start, window_end, n_sessions FROM windows"
DROP_LONG_GAPS_SQL = rs.BASE + rs.risk() + "\nSELECT * FROM dropped"
WINDOW_COVERAGE_SQL = rs.BASE + rs.risk() + "\nSELECT * FROM eligible"
WINDOW_COVARIANCE_SQL = rs.BASE + rs.risk() + "\nSELECT * FROM cov"
LEDOIT_WOLF_COVARIANCE_SQL = rs.BASE + rs.risk() + rs.LEDOIT_WOLF.replace("{lookback}", "252") + "\nSELECT * FROM shrunk"
ROLLING_BETA_SQL = rs.BASE + rs.risk() + """,
bx AS (SELECT a.window_id, a.symbol, a.x, m.x AS mx, a.cf IS NOT NULL AND a.pcf IS NOT NULL AS priced
  FROM wx a LEFT JOIN wx m ON m.window_id = a.window_id AND m.r = a.r AND m.symbol = 'QMKT'),
bs AS (SELECT window_id, symbol, count(*) FILTER (WHERE priced) AS n, count(x) = 252 AND count(mx) = 252 AS defined,
  covar_pop(x, mx) AS c, var_pop(x) AS vx, var_pop(mx) AS vm FROM bx GROUP BY window_id, symbol)
SELECT window_id, symbol, CASE WHEN symbol = 'QMKT' THEN 1.0 WHEN defined AND vm > 1e-18 THEN c / vm END AS beta,
  CASE WHEN defined AND vx > 1e-18 AND vm > 1e-18 THEN greatest(-1.0, least(1.0, c / sqrt(vx * vm))) END AS corr
FROM bs WHERE n = 252"""
