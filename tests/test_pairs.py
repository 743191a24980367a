"""Pair rows computed where they are read, and work dealt to tasks before it grows."""

import datetime as dt
import re
from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F
from test_numeric import factor_returns, ledoit_wolf, symbols
from marketgrid.operators import network as nw
from marketgrid.operators import pairs, risk
from marketgrid.operators import universes as uni
from marketgrid.operators.calendar import Calendar, build_calendar
from marketgrid.operators.window_returns import shrinkages, window_returns
from marketgrid.plans.risk import RiskInputs


def test_pairs_of_overlapping_windows_need_no_shuffle(spark, monkeypatch):
    monkeypatch.setattr(pairs, "SPAN_WINDOWS", 2)
    monkeypatch.setattr(pairs, "STRIP_PAIRS", 20)
    x, block, names = factor_returns(9, 120), 10, symbols(9)
    x[:, 4] = 0.01  # a constant series has no correlation
    rw = SimpleNamespace(lookback=40, blocks_per_window=4, blocks_per_step=1)
    vectors = spark.createDataFrame([(s, k, x[k * block:(k + 1) * block, i].tolist(), ["U"]) for i, s in enumerate(names) for k in range(12)], "symbol string, block int, v array<double>, universes array<string>")
    parts = {(w, i): x[w * block:w * block + 40, i] for w in range(9) for i in range(9) if (w + i) % 7}
    members = spark.createDataFrame([("U", w, names[i], float(v.mean()), bool(np.ptp(v) > 0)) for (w, i), v in parts.items()], "universe string, window_id int, symbol string, mean double, moves boolean")
    found = pairs.window_pairs(vectors, members, rw, 3)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Join", plan[: plan.index("FlatMapGroupsInArrow")])
    got = {(r.window_id, r.a, r.b): (r.cov, r.corr) for r in found.collect()}
    want = {(w, names[i], names[j]): (v, parts[w, j]) for (w, i), v in parts.items() for j in range(i, 9) if (w, j) in parts}
    assert got.keys() == want.keys() and found.count() == len(want)
    for key, (a, b) in want.items():
        cov, corr = got[key]
        assert np.isclose(cov, np.mean((a - a.mean()) * (b - b.mean())), atol=1e-15)
        assert corr is None if names[4] in key else np.isclose(corr, np.corrcoef(a, b)[0, 1])


def test_equal_series_tie_whatever_their_bucket(spark):
    x = factor_returns(70, 63)
    x[:, 35:] = x[:, :35]
    rw = SimpleNamespace(lookback=63, blocks_per_window=3, blocks_per_step=1)
    vectors = spark.createDataFrame([(s, k, x[k * 21:(k + 1) * 21, i].tolist(), ["U"]) for i, s in enumerate(symbols(70)) for k in range(3)], "symbol string, block int, v array<double>, universes array<string>")
    members = spark.createDataFrame([("U", 0, s, float(x[:, i].mean()), True) for i, s in enumerate(symbols(70))], "universe string, window_id int, symbol string, mean double, moves boolean")
    got = [{(r.a, r.b): r.corr for r in pairs.window_pairs(vectors, members, rw, n).collect()} for n in (1, 4)]
    assert got[0].keys() == got[1].keys() and max(abs(got[0][k] - got[1][k]) for k in got[0]) < 1e-12


def test_forests_are_found_before_pairs_move(spark):
    rows = [("U", w, f"S{i:02d}", f"S{j:02d}", ((i * 7 + j * 13 + w) % 29) / 30) for w in range(3) for i in range(20) for j in range(i + 1, 20)]
    frame = spark.createDataFrame(rows, nw.PAIR_SCHEMA).coalesce(1)
    assert frame.mapInArrow(nw._forests(1000), nw.PAIR_SCHEMA).count() == 3 * 19


def test_a_timeline_is_made_by_many_tasks(spark, monkeypatch):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(50)]
    sessions = spark.createDataFrame([(d,) for d in days], "date date")
    cal = Calendar(sessions.selectExpr("date", "cast(datediff(date, '2024-01-01') as int) AS idx", "if(date > '2024-01-01', date_sub(date, 1), NULL) AS prev_date"), len(days), days[0], days[-1])
    rows = spark.createDataFrame([("U", f"S{i}", days[i], None) for i in range(40)], "universe string, symbol string, start_date date, end_date date")
    whole = sorted(uni.universe_timeline(spark, rows, cal).collect())
    monkeypatch.setattr(uni, "TASK_DAYS", 200)
    dealt = uni.universe_timeline(spark, rows, cal)
    assert sorted(dealt.collect()) == whole and len(whole) == sum(50 - i for i in range(40))
    assert sum(n > 0 for n in dealt.rdd.glom().map(len).collect()) > 3


def test_overlapping_windows_share_their_returns(spark):
    """A span of windows gets each block once, and every window still sees all of its own."""
    x, block = factor_returns(5, 120), 10
    rw = SimpleNamespace(lookback=40, blocks_per_window=4, blocks_per_step=1)
    blocks = spark.createDataFrame([(s, k, x[k * block:(k + 1) * block, i].tolist()) for i, s in enumerate(symbols(5)) for k in range(12)], "symbol string, block int, v array<double>")
    eligible = spark.createDataFrame([("U", w, s) for w in range(9) for s in symbols(5)], "universe string, window_id int, symbol string")
    returns = window_returns(blocks, eligible, rw)
    assert returns.where("v IS NOT NULL").count() == 5 * 12
    got = {r.window_id: r for r in shrinkages(returns).collect()}
    assert got.keys() == set(range(9))
    for w, r in got.items():
        assert np.isclose(r.shrinkage, ledoit_wolf(x[w * block:w * block + 40])[1]) and np.isclose(r.mu, x[w * block:w * block + 40].var(axis=0).mean())


def test_returns_are_shuffled_once_for_thousands_of_symbols(spark):
    eligible = spark.range(5000).selectExpr("'U' AS universe", "0 AS window_id", "string(id) AS symbol")
    assert risk.pair_buckets(eligible) == 1
    assert risk.pair_buckets(eligible.unionByName(eligible.withColumn("symbol", F.concat("symbol", F.lit("B"))))) == 2


def test_members_are_found_without_moving_returns(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(10)]
    cal = build_calendar(spark.createDataFrame([(d,) for d in days], "session_date date"))
    spans = [("U", "A", days[2], days[5]), ("U", "A", days[4], days[6]), ("U", "A", days[8], None), ("V", "A", days[0], days[1]), ("V", "B", days[3], None), ("V", "C", days[0], None)]
    intervals = spark.createDataFrame(spans, "universe string, symbol string, start_date date, end_date date")
    rows = cal.sessions.select("date", "idx").join(spark.createDataFrame([("A",), ("B",)], "symbol string"))
    found = uni.on_member_sessions(spark, rows, intervals, cal)
    want = rows.join(uni.universe_timeline(spark, intervals, cal), ["date", "symbol"])
    columns = ["universe", "symbol", "date"]
    assert sorted(found.select(*columns).collect()) == sorted(want.select(*columns).collect()) and found.count() == 6 + 1 + 7
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
