"""Inputs shared by the jobs: the numbered calendar and the clean bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators.bars import clean_bars
from ..operators.calendar import Calendar, build_calendar
from ..sources import tables

HISTORY_START = dt.date(2010, 1, 1)


def calendar(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None) -> Calendar:
    return build_calendar(tables.trading_sessions(spark, root), start, end)


def bars(spark: SparkSession, root: str, cal: Calendar | None = None) -> DataFrame:
    """Clean bars over the whole landed history."""
    cal = cal or calendar(spark, root)
    return clean_bars(tables.price_bars(spark, root), cal)


def as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
