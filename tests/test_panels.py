"""Panels whose columns differ, in one table."""

import datetime as dt
import math

from marketgrid.operators import panels

DAY = dt.date(2024, 1, 2)


def test_closes_of_panels_with_their_own_columns(spark):
    rows = [(1, DAY, ["AA", "B-C"], [1.0, None]), (2, DAY, ["D"], [math.nan]), (3, DAY, [], [])]
    df = spark.createDataFrame(rows, "panel int, Date date, tickers array<string>, cells array<double>")
    got = sorted(map(tuple, panels.unpivot_close_panels(df, ("panel", "Date")).collect()))
    assert got == [(1, DAY, "AA", 1.0), (1, DAY, "B-C", None), (2, DAY, "D", None)]


def test_bars_of_requested_symbols(spark):
    bar = {"Open": 1.0, "High": 3.0, "Low": 0.5, "Close": 2.0, "Volume": 9}
    schema = "panel int, Date timestamp, tickers array<string>, cells array<struct<Open:double,High:double,Low:double,Close:double,Volume:bigint>>"
    noon = dt.datetime(2024, 1, 2, 12)
    df = spark.createDataFrame([(1, noon, ["AA", "BB"], [bar, None]), (2, noon, ["AA"], [bar])], schema)
    assert sorted(map(tuple, panels.unpivot_ohlcv_panels(df, ["BB", "ZZ"], ("panel", "Date")).collect())) == [(1, DAY, "BB", None, None, None, None, None)]
    every = sorted(map(tuple, panels.unpivot_ohlcv_panels(df, None, ("panel", "Date")).collect()))
    assert every == [(1, DAY, "AA", 1.0, 3.0, 0.5, 2.0, 9), (1, DAY, "BB", None, None, None, None, None), (2, DAY, "AA", 1.0, 3.0, 0.5, 2.0, 9)]
