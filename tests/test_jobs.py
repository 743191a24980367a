"""Jobs with state: reruns, restarts, streams split into micro-batches, exports and laws."""

import gzip
import math
import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketgrid import sinks
from marketgrid.operators import predictions as pred_ops
from marketgrid.plans import common, portfolios, prices, quality, truth
from marketgrid.plans import predictions as pred_jobs
from marketgrid.sources import tables
from marketgrid.streaming import deliveries as sd


def same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def split_deliveries(root, folder, parts):
    """Write the landed deliveries as ``parts`` files in fetch order; return their names."""
    t = pq.read_table(os.path.join(root, "price_bars.parquet"))
    t = t.sort_by([("fetched_at", "ascending"), ("batch_id", "ascending")])
    ids = pc.unique(t["batch_id"]).to_pylist()
    size = math.ceil(len(ids) / parts)
    names = []
    for k in range(parts):
        chunk = t.filter(pc.is_in(t["batch_id"], value_set=pa.array(ids[k * size:(k + 1) * size])))
        name = os.path.join(folder, f"deliveries-{k:03d}.parquet")
        pq.write_table(chunk, name)
        names.append(name)
    return names


def test_price_stream_resumes_and_equals_batch(spark, sf001, tmp_path):
    landed = tmp_path / "landed"
    staged = tmp_path / "staged"
    landed.mkdir()
    staged.mkdir()
    names = split_deliveries(sf001, str(staged), 6)
    for n in names[:3]:
        os.link(n, landed / os.path.basename(n))
    cal = common.calendar(spark, sf001)
    wh = sinks.Warehouse(str(tmp_path / "wh"))
    sd.run_price_stream(spark, str(landed), "deliveries-*.parquet", cal, wh, files_per_batch=1)
    for n in names[3:]:
        os.link(n, landed / os.path.basename(n))
    sd.run_price_stream(spark, str(landed), "deliveries-*.parquet", cal, wh, files_per_batch=2)
    got = sinks.read_stored(spark, wh.table("clean_bars"), tables.CLEAN_BARS)
    same_rows(got, prices.ingest_price_deliveries(spark, sf001))


def test_truth_stream_equals_full_backfill(spark, sf001, tmp_path):
    landed = tmp_path / "landed"
    landed.mkdir()
    split_deliveries(sf001, str(landed), 5)
    cal = common.calendar(spark, sf001)
    wh = sinks.Warehouse(str(tmp_path / "wh"))
    sd.run_truth_stream(spark, str(landed), "deliveries-*.parquet", cal, tables.membership_intervals(spark, sf001), wh, files_per_batch=1)
    got = sinks.read_stored(spark, wh.table("truth"), tables.TRUTH)
    same_rows(got, truth.backfill_full(spark, sf001))
    assert got.groupBy("date", "universe", "symbol").count().where("count > 1").count() == 0


def test_ingest_rerun_and_older_delivery_change_nothing(spark, sf001, tmp_path):
    cal = common.calendar(spark, sf001)
    wh = sinks.Warehouse(str(tmp_path / "wh"))
    landed = tables.price_bars(spark, sf001)
    prices.ingest(spark, landed, cal, wh)
    first = sinks.read_stored(spark, wh.table("clean_bars"), tables.CLEAN_BARS).checkpoint(eager=True)
    prices.ingest(spark, landed, cal, wh)
    oldest = landed.where(F.col("fetched_at") == landed.agg(F.min("fetched_at")).first()[0])
    prices.ingest(spark, oldest, cal, wh)
    same_rows(sinks.read_stored(spark, wh.table("clean_bars"), tables.CLEAN_BARS), first)


def test_backfill_rerun_adds_no_duplicates(spark, sf001, tmp_path):
    wh = sinks.Warehouse(str(tmp_path / "wh"))
    truth.run_backfill(spark, sf001, wh)
    once = truth.read_truth(spark, wh).checkpoint(eager=True)
    truth.run_backfill(spark, sf001, wh)
    same_rows(truth.read_truth(spark, wh), once)
    same_rows(truth.read_membership(spark, wh), once.select("date", "universe", "symbol").distinct())


def test_refresh_twice_equals_once(spark, sf001, tmp_path):
    full = common.calendar(spark, sf001)
    wh = sinks.Warehouse(str(tmp_path / "wh"))
    truth.run_backfill(spark, sf001, wh, as_of=full.sessions.where(F.col("idx") == full.n - 60).first()["date"])
    stored = truth.read_truth(spark, wh).checkpoint(eager=True)
    truth.refresh(spark, sf001, wh)
    once = truth.read_truth(spark, wh).checkpoint(eager=True)
    truth.refresh(spark, sf001, wh)
    same_rows(truth.read_truth(spark, wh), once)
    # stored rows are never rewritten
    assert stored.exceptAll(once).count() == 0


def test_export_writes_one_sorted_file_per_universe_and_year(spark, sf001, tmp_path):
    path = str(tmp_path / "csv")
    truth.run_export(spark, sf001, path)
    parts = {}
    for d, _, fs in os.walk(path):
        for f in fs:
            if f.endswith(".csv.gz"):
                parts.setdefault(d, []).append(f)
    assert parts and all(len(v) == 1 for v in parts.values())
    some = next(iter(parts))
    with gzip.open(os.path.join(some, parts[some][0]), "rt") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "date,symbol,open,high,low,close,volume,arith_ret,log_ret"
    keys = [(ln.split(",")[1], ln.split(",")[0]) for ln in lines[1:]]
    assert keys == sorted(keys)
    rows = truth.read_yearly_csv(spark, path)
    same_rows(rows.select("date", "universe", "symbol"), truth.backfill_full(spark, sf001).select("date", "universe", "symbol"))


def test_row_counts_add_up(spark, sf001):
    c = truth.export_row_counts(spark, sf001).collect()
    per_year = {}
    for r in c:
        if r["universe"] is not None and r["year"] is not None:
            per_year[r["universe"]] = per_year.get(r["universe"], 0) + r["rows"]
    totals = {r["universe"]: r["rows"] for r in c if r["universe"] is not None and r["year"] is None}
    assert per_year == totals


def test_track_total_counts_kept_rows(spark, sf001, tmp_path):
    files = tables.prediction_files(spark, sf001)
    d, t = pred_ops.run_stamps(files)
    total = pred_jobs.track(spark, files, sinks.Warehouse(str(tmp_path / "wh")), d, t)
    assert total == pred_jobs.predictions(spark, sf001).count()


def test_outlier_bounds_are_near_the_ranks(spark, sf001):
    got = {r["symbol"]: r for r in quality.return_outlier_bounds_approx(spark, sf001).collect()}
    cal = common.calendar(spark, sf001)
    from marketgrid.operators.returns import returns_bridged

    pdf = returns_bridged(common.bars(spark, sf001, cal), cal).select("symbol", "log_ret").toPandas()
    assert set(got) == set(pdf["symbol"])
    for sym, g in pdf.groupby("symbol"):
        v = sorted(g["log_ret"])
        n = len(v)
        r = got[sym]
        assert r["n_returns"] == n
        tol = 0.001 * n + 1
        lo = [i + 1 for i, x in enumerate(v) if x == r["q_low"]]
        hi = [i + 1 for i, x in enumerate(v) if x == r["q_high"]]
        assert any(abs(k - math.ceil(0.001 * n)) <= tol for k in lo)
        assert any(abs(k - math.ceil(0.999 * n)) <= tol for k in hi)
        assert r["n_outside"] == sum(x < r["q_low"] or x > r["q_high"] for x in v)


def test_network_run_resumes_without_duplicates(spark, sf001, tmp_path):
    wh = sinks.Warehouse(str(tmp_path / "wh"))
    portfolios.run_network(spark, sf001, wh)
    once = spark.read.parquet(wh.table("network_portfolios")).checkpoint(eager=True)
    metrics = spark.read.parquet(wh.table("metrics_history")).count()
    # a run stopped before it wrote the newest window's portfolios leaves its edges and metrics behind
    newest = once.agg(F.max("window_id")).first()[0]
    stopped = sinks.Warehouse(str(tmp_path / "stopped"))
    for name in ("network_edges", "metrics_history"):
        shutil.copytree(wh.table(name), stopped.table(name))
    once.where(F.col("window_id") < newest).write.partitionBy("universe").parquet(stopped.table("network_portfolios"))
    for again in (wh, stopped):
        portfolios.run_network(spark, sf001, again)
        same_rows(spark.read.parquet(again.table("network_portfolios")), once)
        assert spark.read.parquet(again.table("metrics_history")).count() == metrics
    w = once.groupBy("universe", "window_id", "portfolio").agg(F.sum("weight").alias("s")).collect()
    assert w and all(math.isclose(r["s"], 1.0, rel_tol=1e-9) for r in w)
    both = once.groupBy("universe", "window_id", "symbol").agg(F.countDistinct("portfolio").alias("k"))
    assert both.where("k > 1").count() == 0


@pytest.mark.parametrize("adjusted", [True, False])
def test_bridged_log_returns_telescope(spark, sf001, adjusted):
    cal = common.calendar(spark, sf001)
    from marketgrid.operators.returns import priced_sessions, returns_bridged

    b = common.bars(spark, sf001, cal)
    r = returns_bridged(b, cal, adjusted).groupBy("symbol").agg(F.sum("log_ret").alias("s")).toPandas().set_index("symbol")["s"]
    p = priced_sessions(b, cal, adjusted).toPandas().sort_values("date")
    for sym, g in p.groupby("symbol"):
        if len(g) > 1 and (g["price"] > 0).all():
            assert math.isclose(r[sym], math.log(g["price"].iloc[-1] / g["price"].iloc[0]), rel_tol=1e-9, abs_tol=1e-12)


def test_bucketed_pairs_equal_unbucketed(spark, sf001):
    from marketgrid.operators import risk as risk_ops
    from marketgrid.plans import risk as risk_jobs

    ri = risk_jobs.RiskInputs(spark, sf001)
    one = risk_ops.window_covariance(ri.gx, ri.eligible, ri.stats, ri.rw, buckets=1)
    many = risk_ops.window_covariance(ri.gx, ri.eligible, ri.stats, ri.rw, buckets=3)
    a = one.select("universe", "window_id", "a", "b", F.round("cov", 12).alias("c"))
    b = many.select("universe", "window_id", "a", "b", F.round("cov", 12).alias("c"))
    assert a.count() > 0
    same_rows(a, b)


def test_append_fills_a_missing_run_timestamp(spark, tmp_path):
    import datetime as dt

    df = spark.createDataFrame([(dt.date(2025, 1, 2), "SP500", "pred_count", 1.0, "all")],
                               "run_date date, universe string, metric string, value double, window string")
    path = str(tmp_path / "metrics")
    sinks.append(df, path, tables.METRICS_HISTORY, "run_date")
    assert sinks.read_stored(spark, path, tables.METRICS_HISTORY).first()["run_timestamp"] is not None


def test_create_tables_registers_partitioned_tables(spark, tmp_path):
    wh = sinks.Warehouse(str(tmp_path / "wh"))
    names = sinks.create_tables(spark, wh)
    assert "truth" in names and "metrics_history" in names
    sinks.create_tables(spark, wh)  # a second call is a no-op
    spark.sql("INSERT INTO metrics_history (run_date, universe, metric, value, window, year) "
              "VALUES (DATE'2025-01-02', 'SP500', 'pred_count', 2.0, 'all', 2025)")
    row = spark.table("metrics_history").first()
    assert row["run_timestamp"] is not None and row["value"] == 2.0


def test_written_rows_show_in_tables_and_views(spark, sf0001, tmp_path):
    from marketgrid.plans import warehouse

    wh = sinks.Warehouse(str(tmp_path / "wh"))
    warehouse.build(spark, sf0001, wh, "analysts")
    before = warehouse.relation_counts(spark, "analysts").checkpoint(eager=True)
    assert before.where("relation = 'truth_sp500' AND n_rows > 0").count() == 1
    truth.run_backfill(spark, sf0001, wh)  # repeats nothing
    same_rows(warehouse.relation_counts(spark, "analysts"), before)
    day = truth.read_truth(spark, wh).where("universe = 'SP500'").limit(1).withColumn("symbol", F.lit("NEW"))
    truth.write_truth(spark, day, wh)
    rows = "SELECT count(*) FROM analysts.truth_sp500"
    assert spark.sql(rows).first()[0] == before.where("relation = 'truth_sp500'").first()["n_rows"] + 1


def split_files(root, folder, parts):
    """Landed prediction files as ``parts`` Parquet files in landing order."""
    t = pq.read_table(os.path.join(root, "prediction_files.parquet")).sort_by([("landed_at", "ascending")])
    size = math.ceil(t.num_rows / parts)
    names = []
    for k in range(parts):
        name = os.path.join(folder, f"files-{k:03d}.parquet")
        pq.write_table(t.slice(k * size, size), name)
        names.append(name)
    return names


def test_prediction_stream_counts_survive_split_and_restart(spark, sf001, tmp_path):
    from marketgrid.streaming import predictions as sp

    staged, landed = tmp_path / "staged", tmp_path / "landed"
    staged.mkdir()
    landed.mkdir()
    names = split_files(sf001, str(staged), 4)
    wh = sinks.Warehouse(str(tmp_path / "wh"))
    for n in names[:2]:
        os.link(n, landed / os.path.basename(n))
    sp.run_prediction_stream(spark, str(landed), "files-*.parquet", wh, files_per_batch=1)
    sp.run_prediction_stream(spark, str(landed), "files-*.parquet", wh, files_per_batch=1)  # restart, nothing new
    for n in names[2:]:
        os.link(n, landed / os.path.basename(n))
    sp.run_prediction_stream(spark, str(landed), "files-*.parquet", wh, files_per_batch=1)
    got = sp.read_counts(spark, wh)
    want = pred_jobs.predictions(spark, sf001).groupBy("universe").agg(F.count("*").alias("pred_count"))
    same_rows(got, want)
    assert spark.read.parquet(wh.table("predictions")).count() == pred_jobs.predictions(spark, sf001).count()


def test_monitor_stream_equals_one_batch(spark, sf001, tmp_path):
    from marketgrid.streaming import monitor as sm

    landed = tmp_path / "landed"
    landed.mkdir()
    split_deliveries(sf001, str(landed), 4)
    wh = sinks.Warehouse(str(tmp_path / "wh"))
    sm.run_monitor_stream(spark, str(landed), "deliveries-*.parquet", wh, files_per_batch=1)
    same_rows(sm.read_monitor(spark, wh), sm.stream_delivery_monitor(spark, sf001))
