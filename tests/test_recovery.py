"""Refreshes, streams and reruns that meet tables in another state than usual."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from marketgrid import sinks
from marketgrid.operators import predictions as ops
from marketgrid.operators import truth as tr
from marketgrid.operators.calendar import default_as_of, nth_last_session
from marketgrid.plans import common, predictions, prices
from marketgrid.plans import truth as truth_jobs
from marketgrid.sources import tables
from marketgrid.streaming import deliveries
from marketgrid.streaming import predictions as stream_predictions


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_stored_symbol_that_joins_another_universe_gets_its_whole_history(spark, sf001):
    full, bars, intervals = truth_jobs._inputs(spark, sf001)
    start, end = common.HISTORY_START, default_as_of(full)
    whole = tr.backfill_truth(bars, full, intervals, start, end).checkpoint()
    symbol, universe = whole.groupBy("symbol").agg(F.countDistinct("universe").alias("n"), F.min("universe").alias("u")).where("n > 1").orderBy("symbol").first()[::2]
    new_pair = (F.col("symbol") == symbol) & (F.col("universe") == universe)
    stored = whole.where((F.col("date") < nth_last_session(full, 60)) & ~new_pair)
    fresh = tr.refreshed_truth(bars, full, intervals, start, end, stored)
    assert fresh.where(new_pair).count() == whole.where(new_pair).count() > 60
    assert stored.count() + fresh.count() == whole.count()


@pytest.fixture
def parts(spark, sf0001, tmp_path):
    """The landed tables, with deliveries and prediction files stored as several part files each."""
    for name in os.listdir(sf0001):
        if name.split(".")[0] in ("price_bars", "prediction_files"):
            spark.read.parquet(f"{sf0001}/{name}").repartition(3).write.parquet(f"{tmp_path}/{name}")
        elif name.split(".")[0] in ("trading_sessions", "membership_intervals"):
            shutil.copy(f"{sf0001}/{name}", tmp_path)
    return str(tmp_path)


def test_streams_read_tables_of_part_files(spark, parts):
    assert rows(deliveries.stream_price_deliveries(spark, parts)) == rows(prices.ingest_price_deliveries(spark, parts))
    counts = {r.universe: r.pred_count for r in stream_predictions.stream_prediction_counts(spark, parts).collect()}
    assert counts == {r.universe: r["count"] for r in predictions.ingest_prediction_files(spark, parts).groupBy("universe").count().collect()}


def test_rerun_does_not_repeat_quarantined_bars(spark, sf001, tmp_path):
    wh = sinks.Warehouse(str(tmp_path))
    bars = tables.price_bars(spark, sf001)
    saturday = bars.where("symbol = 'QMKT'").withColumn("date", F.lit("2001-01-06").cast("date"))
    for _ in range(2):
        prices.ingest(spark, bars.union(saturday), common.calendar(spark, sf001), wh)
    held = spark.read.parquet(wh.table("quarantine_price_bars"))
    assert held.count() == held.select("batch_id", "date", "symbol").distinct().count() > 0


def test_stream_names_files_without_required_columns(spark, sf0001, tmp_path):
    files = spark.read.parquet(f"{sf0001}/prediction_files.parquet").limit(1)
    bad = files.withColumn("path", F.lit("predictions/SP500/bad.csv")).withColumn("body", F.lit("symbol,pred\nABC,0.1\n"))  # made up for the test
    bad.write.parquet(f"{tmp_path}/prediction_files.parquet")
    with pytest.raises(ops.MissingColumnError, match="bad.csv") as error:
        stream_predictions.stream_prediction_counts(spark, str(tmp_path))
    assert error.value.files.count() == 1
