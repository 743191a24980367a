"""Prices of zero leave a return undefined; the symbol still takes part in its windows."""

import os

import duckdb
from pyspark.sql import functions as F

from marketgrid.plans import risk
from oracle import assert_same


def test_beta_is_null_where_a_return_is_undefined(spark, sf001, tmp_path):
    whole = risk.rolling_beta(spark, sf001).where("beta IS NOT NULL")
    symbol = whole.where("symbol <> 'QMKT'").agg(F.min("symbol")).first()[0]
    windows = risk.rolling_windows(spark, sf001)
    day = windows.agg(F.max("window_end")).first()[0]
    # the zero is made up for the test
    duckdb.execute(
        f"""COPY (SELECT * REPLACE (CASE WHEN symbol = '{symbol}' AND date = '{day}' THEN 0.0 ELSE adj_close END AS adj_close)
        FROM '{sf001}/price_bars.parquet') TO '{tmp_path}/price_bars.parquet'"""
    )
    for name in ("trading_sessions", "membership_intervals"):
        os.symlink(f"{sf001}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    got = risk.rolling_beta(spark, str(tmp_path)).checkpoint(eager=True)
    touched = windows.where(F.lit(day).between(F.col("window_start"), F.col("window_end"))).count()
    assert got.count() == whole.count()
    assert [r.symbol for r in got.where("beta IS NULL AND corr IS NULL").collect()] == [symbol] * touched
    assert_same(got, str(tmp_path), risk.ROLLING_BETA_SQL)
