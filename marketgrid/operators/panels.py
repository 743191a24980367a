"""Wide vendor panels to long rows.

Vendor downloads arrive wide: a date index and one column per ticker, either a
close price or a struct of Open, High, Low, Close and Volume. Tickers are data,
so they are turned into rows at the boundary with ``DataFrame.unpivot`` and
every later step works on long (date, symbol) rows.

A table can also hold many panels whose columns differ, one per delivery. Its rows then name their
own columns: ``tickers`` is the panel's header and ``cells`` has a value for each of them. The header
stays data, so neither the plan nor the driver grows with the number of symbols.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import nan_to_null, utc_date

OHLCV_FIELDS = ("Open", "High", "Low", "Close", "Volume")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ticker_columns(panel: DataFrame, id_cols: Iterable[str]) -> list[str]:
    ids = set(id_cols)
    return [c for c in panel.columns if c not in ids]


def unpivot_close_panel(panel: DataFrame, id_cols=("Date",), date_col: str = "Date") -> DataFrame:
    """One row per (panel row, ticker column): date, symbol (the column name), close.

    Nulls are kept; NaN becomes NULL. ``date_col`` may be a timestamp (its UTC
    calendar date is used) or a date. A single ticker column behaves like many.
    """
    tickers = ticker_columns(panel, id_cols)
    if not tickers:
        return panel.select(*[c for c in id_cols if c != date_col], F.lit(None).cast("date").alias("date"),
                            F.lit(None).cast("string").alias("symbol"), F.lit(None).cast("double").alias("close")).limit(0)
    cast = panel.select(*id_cols, *[F.col(_quoted(c)).cast("double").alias(c) for c in tickers])
    long = cast.unpivot(list(id_cols), [_quoted(c) for c in tickers], "symbol", "close")
    dtype = dict(panel.dtypes)[date_col]
    day = utc_date(F.col(date_col)) if dtype.startswith("timestamp") else F.col(date_col).cast("date")
    others = [c for c in id_cols if c != date_col]
    return long.select(*others, day.alias("date"), "symbol", nan_to_null(F.col("close")).alias("close"))


def _calendar_date(panels: DataFrame, date_col: str):
    return utc_date(F.col(date_col)) if dict(panels.dtypes)[date_col].startswith("timestamp") else F.col(date_col).cast("date")


def _cells(panels: DataFrame, id_cols, date_col: str, pairs) -> DataFrame:
    kept = [c for c in id_cols if c != date_col]
    return panels.select(*kept, _calendar_date(panels, date_col).alias("date"), F.explode(pairs).alias("cell"))


def unpivot_close_panels(panels: DataFrame, id_cols=("Date",), date_col: str = "Date") -> DataFrame:
    """One row per (panel row, ticker of its panel): date, symbol, close.

    ``panels`` has ``tickers`` (array of strings) and ``cells`` (array of numbers, equally long). Nulls are
    kept; NaN becomes NULL.
    """
    long = _cells(panels, id_cols, date_col, F.arrays_zip("tickers", "cells"))
    return long.select(*[c for c in id_cols if c != date_col], "date", F.col("cell.tickers").alias("symbol"), nan_to_null(F.col("cell.cells").cast("double")).alias("close"))


def unpivot_ohlcv_panels(panels: DataFrame, symbols: Iterable[str] | None = None, id_cols=("Date",), date_col: str = "Date") -> DataFrame:
    """Long daily bars from panels whose ``cells`` are structs of Open, High, Low, Close and Volume.

    With ``symbols``, only these are returned, of panels that have them. A NULL struct gives a row with all values NULL.
    """
    pairs = F.arrays_zip("tickers", "cells")
    if symbols is not None:
        wanted = F.array(*map(F.lit, dict.fromkeys(symbols))).cast("array<string>")
        pairs = F.filter(pairs, lambda p: F.array_contains(wanted, p["tickers"]))
    long = _cells(panels, id_cols, date_col, pairs)
    return long.select(
        *[c for c in id_cols if c != date_col], "date", F.col("cell.tickers").alias("symbol"),
        *[F.col(f"cell.cells.{f}").cast("bigint" if f == "Volume" else "double").alias(f.lower()) for f in OHLCV_FIELDS],
    )


def unpivot_ohlcv_panel(panel: DataFrame, symbols: Iterable[str] | None = None, id_cols=("Date",),
                        date_col: str = "Date") -> DataFrame:
    """Long daily bars from a panel with one OHLCV struct column per ticker.

    Requested symbols that are not columns are skipped; a NULL struct gives a
    row with all values NULL.
    """
    present = ticker_columns(panel, id_cols)
    wanted = present if symbols is None else [s for s in dict.fromkeys(symbols) if s in set(present)]
    others = [c for c in id_cols if c != date_col]
    dtype = dict(panel.dtypes)[date_col]
    day = utc_date(F.col(date_col)) if dtype.startswith("timestamp") else F.col(date_col).cast("date")
    if not wanted:
        empty = T.StructType(
            [panel.schema[c] for c in others]
            + [T.StructField("date", T.DateType()), T.StructField("symbol", T.StringType())]
            + [T.StructField(f.lower(), T.LongType() if f == "Volume" else T.DoubleType()) for f in OHLCV_FIELDS]
        )
        return panel.sparkSession.createDataFrame([], empty)
    long = panel.select(*id_cols, *[F.col(_quoted(c)).alias(c) for c in wanted]).unpivot(
        list(id_cols), [_quoted(c) for c in wanted], "symbol", "bar"
    )
    return long.select(
        *others, day.alias("date"), "symbol",
        *[F.col(f"bar.{f}").cast("bigint" if f == "Volume" else "double").alias(f.lower()) for f in OHLCV_FIELDS],
    )
