"""Writers: loads that replace themselves, snapshots that survive a failed write, one table for batch and stream."""

import datetime as dt
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketgrid import sinks
from marketgrid.plans import predictions as pred_jobs
from marketgrid.plans import quality
from marketgrid.sources import tables
from marketgrid.streaming import predictions as sp

FILES = "file_id long, path string, landed_at timestamp, body string"


def files(spark, first, n):
    """Made-up prediction files with two kept lines, a line without a date, and sometimes no prediction column."""
    day = dt.datetime(2024, 1, 5)
    body = "date,symbol,{}\n2024-01-02,AA,0.1\n2023-12-29,BB,0.2\nnope,CC,0.3\n"
    return spark.createDataFrame([(i, f"predictions/SP500/{i}.csv", day, body.format("pred" if i % 3 else "score")) for i in range(first, first + n)], FILES)


def test_batch_and_stream_share_one_table(spark, tmp_path):
    wh = sinks.Warehouse(str(tmp_path / "wh"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS shared_predictions LOCATION '{wh.table('catalog')}'")
    sinks.create_tables(spark, wh, "shared_predictions")

    def counted():
        in_sql = spark.sql("SELECT count(*) FROM shared_predictions.predictions").first()[0]
        assert in_sql == sinks.read_stored(spark, wh.table("predictions"), tables.PREDICTIONS).count()
        return in_sql

    batch = files(spark, 1, 3)
    pred_jobs.ingest(spark, batch, pred_jobs.pf.parsed_lines(batch, dt.datetime(2024, 1, 6)), wh)
    assert counted() == 4
    landed = str(tmp_path / "landed")
    files(spark, 4, 3).coalesce(1).write.parquet(landed)
    for _ in range(2):  # the second run finds nothing new
        sp.run_prediction_stream(spark, landed, "*.parquet", wh, files_per_batch=1)
        assert counted() == 8
    files(spark, 7, 3).coalesce(1).write.mode("append").parquet(landed)
    sp.run_prediction_stream(spark, landed, "*.parquet", wh, files_per_batch=1)
    assert counted() == 12
    assert spark.read.parquet(wh.table("quarantine_prediction_lines")).count() == 6
    assert spark.read.parquet(wh.table("skipped_prediction_files")).count() == 3
    assert {(r["universe"], r["pred_count"]) for r in sp.read_counts(spark, wh).collect()} == {("SP500", 8)}


def test_a_replayed_batch_adds_nothing(spark, tmp_path):
    wh = sinks.Warehouse(str(tmp_path / "wh"))
    for epoch, first in [(0, 1), (1, 4), (1, 4), (0, 1)]:
        sp.ingest_batch(spark, files(spark, first, 3), wh, f"stream-{epoch}")
    assert sinks.read_stored(spark, wh.table("predictions"), tables.PREDICTIONS).count() == 8
    assert spark.read.parquet(wh.table("quarantine_prediction_lines")).count() == 4


def test_a_failed_snapshot_leaves_the_old_one(spark, tmp_path):
    path, schema = str(tmp_path / "latest"), "id long, name string"

    def stored():
        return sorted(r["id"] for r in sinks.read_latest_csv(spark, path, schema).collect())

    rows = spark.range(10).withColumn("name", F.lit("a,b"))
    assert sinks.write_latest_csv(rows, path, ["id", "name"]) and stored() == list(range(10))
    broken = spark.range(100).repartition(4).withColumn("name", F.when(F.col("id") == 77, F.raise_error(F.lit("stop"))).otherwise(F.lit("x")))
    with pytest.raises(Exception, match="stop"):
        sinks.write_latest_csv(broken, path, ["id", "name"])
    assert stored() == list(range(10))
    assert not sinks.write_latest_csv(rows.limit(0), path, ["id", "name"]) and stored() == list(range(10))
    assert sinks.write_latest_csv(rows.where("id > 6"), path, ["id", "name"]) and stored() == [7, 8, 9]
    assert sinks.read_latest_csv(spark, path, schema).first()["name"] == "a,b"


def test_restatements_by_hand(spark, tmp_path):
    nan, day = math.nan, dt.date(2024, 1, 2)
    rows = [  # symbol, batch, close, adjusted close
        ("SAME", 1, 10.0, 9.0), ("SAME", 2, 10.0, 9.0), ("SAME", 2, 10.0, 9.0),
        ("ADJ", 1, 10.0, 9.0), ("ADJ", 2, 10.0, 8.0),
        ("CLOSE", 1, 10.0, None), ("CLOSE", 2, 11.0, None), ("CLOSE", 3, None, nan),
        ("GONE", 1, 10.0, 9.0), ("GONE", 2, 10.0, None), ("GONE", 3, None, 9.0),
        ("BOTH", 1, None, 7.0), ("BOTH", 2, 5.0, None), ("BOTH", 3, 5.0, 6.0), ("BOTH", 4, 4.0, 6.0),
    ]
    bars = [(b, dt.datetime(2024, 1, 3, b), day, s, None, None, None, c, a, None) for s, b, c, a in rows] + [(1, dt.datetime(2024, 1, 3), dt.date(2024, 1, 6), "OFF", None, None, None, float(b), 1.0, None) for b in (1, 2)]
    schema = "batch_id long, fetched_at timestamp, date date, symbol string, open double, high double, low double, close double, adj_close double, volume long"
    spark.createDataFrame(bars, schema).write.parquet(f"{tmp_path}/price_bars.parquet")
    spark.createDataFrame([(day, False)], "session_date date, early_close boolean").write.parquet(f"{tmp_path}/trading_sessions.parquet")
    got = {r["symbol"]: tuple(r)[2:] for r in quality.restatement_audit(spark, str(tmp_path)).collect()}
    assert got == {"ADJ": (2, 9.0, 8.0, False), "CLOSE": (2, None, None, True), "BOTH": (4, 7.0, 6.0, True)}


def test_restatements_of_the_odd_tables(spark, odd):
    assert pq.read_table(os.path.join(odd, "price_bars.parquet")).num_rows and quality.restatement_audit(spark, odd).count() == 245
