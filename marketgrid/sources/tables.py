"""Readers for the landed tables and schemas of the tables the jobs write.

Landed tables live as Parquet datasets named ``<root>/<name>.parquet``. Readers
select only the columns a job needs, so Parquet column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LANDED = ("price_bars", "trading_sessions", "membership_intervals", "index_pages", "prediction_files")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table as a DataFrame."""
    return spark.read.parquet(table_path(root, name))


def price_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_bars")


def trading_sessions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trading_sessions")


def membership_intervals(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "membership_intervals")


def index_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "index_pages")


def prediction_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prediction_files")


# Warehouse tables written by the jobs, in the column order of their definitions.
CLEAN_BARS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

TRUTH = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("universe", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("arith_ret", T.DoubleType()),
        T.StructField("log_ret", T.DoubleType()),
    ]
)

UNIVERSE_MEMBERSHIP = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("universe", T.StringType()),
        T.StructField("symbol", T.StringType()),
    ]
)

PREDICTIONS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("universe", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("pred_log_ret", T.DoubleType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("run_timestamp", T.TimestampType()),
    ]
)

METRICS_HISTORY = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("universe", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("window", T.StringType()),
        T.StructField("run_timestamp", T.TimestampType()),
    ]
)

WAREHOUSE = {
    "clean_bars": CLEAN_BARS,
    "truth": TRUTH,
    "universe_membership": UNIVERSE_MEMBERSHIP,
    "predictions": PREDICTIONS,
    "metrics_history": METRICS_HISTORY,
}
