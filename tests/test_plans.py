"""Physical plans: shuffles, pruning and the absence of Python in the core jobs."""

import datetime as dt
import re

import pytest

from marketgrid import sinks
from marketgrid.operators import risk as risk_ops
from marketgrid.plans import predictions, prices, quality, risk, truth, universes
from marketgrid.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(spark, df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def static_plans(spark):
    """Plans without adaptive re-planning, so the shuffles are the planned ones."""
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", old)


def shuffles(p: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition)", p))


@pytest.mark.parametrize("job", [
    prices.returns_strict, prices.returns_padded, prices.returns_bridged, prices.ffill_bounded,
    universes.universe_timeline, universes.membership_changes, truth.truth_point_in_time,
    predictions.prediction_key_index, quality.data_quality_report, quality.rolling_volatility,
])
def test_core_jobs_run_without_python(spark, sf001, job):
    p = plan(spark, job(spark, sf001))
    assert not any(n in p for n in PYTHON_NODES)


def test_padded_returns_shuffle_twice_and_read_only_needed_columns(spark, sf001, static_plans):
    p = plan(spark, prices.returns_padded(spark, sf001))
    assert shuffles(p) == 2
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", p)
    bar_scans = [s for s in scans if "adj_close" in s]
    assert bar_scans and all("open" not in s and "volume" not in s for s in bar_scans)


def test_prediction_parsing_shuffles_once(spark, sf001, static_plans):
    assert shuffles(plan(spark, predictions.prediction_key_index(spark, sf001))) == 1


def test_pair_sums_join_on_block_and_buckets(spark, sf001):
    ri = risk.RiskInputs(spark, sf001)
    vec = risk_ops.block_vectors(ri.gx, ri.eligible, ri.rw)
    p = plan(spark, risk_ops.block_pairs(vec, 2))
    assert re.search(r"(SortMergeJoin|BroadcastHashJoin) \[universe#\d+, block#\d+, ba#\d+, bb#\d+\]", p)


def test_pairs_share_a_universe_and_count_once(spark):
    schema = "symbol string, block int, v array<double>, universes array<string>"
    vec = spark.createDataFrame([("A", 0, [1.0], ["X"]), ("B", 0, [2.0], ["X", "Y"]), ("C", 0, [3.0], ["Y", "X"]), ("D", 0, [4.0], ["Y"])], schema)
    got = sorted((r.a + r.b, r.sxy) for r in risk_ops.block_pairs(vec, 2).collect())
    assert got == [("AA", 1), ("AB", 2), ("AC", 3), ("BB", 4), ("BC", 6), ("BD", 8), ("CC", 9), ("CD", 12), ("DD", 16)]


def test_inserts_read_only_the_years_they_touch(spark, tmp_path):
    path = str(tmp_path / "metrics")
    rows = spark.createDataFrame([(dt.date(y, 1, 2), "SP500", "pred_count", 1.0, "all", None) for y in (2023, 2024, 2025)], tables.METRICS_HISTORY)
    sinks.append(rows, path, tables.METRICS_HISTORY, "run_date")
    one_year = sinks.read_stored(spark, path, tables.METRICS_HISTORY, [2024])
    assert re.search(r"PartitionFilters: \[[^\]]*year#\d+ (=|IN)", one_year._jdf.queryExecution().toString())
    assert one_year.count() == 1
    sinks.insert_missing(spark, rows, path, tables.METRICS_HISTORY, ["run_date", "universe"], "run_date")
    assert sinks.read_stored(spark, path, tables.METRICS_HISTORY).count() == 3
