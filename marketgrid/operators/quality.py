"""Data-quality reports over landed deliveries and clean bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import nan_to_null, utc_date
from .bars import BAR_COLS, PRICE_COLS, with_nan_as_null
from .calendar import Calendar

RAW_COLS = ("batch_id", "fetched_at", "date", "symbol", *BAR_COLS)


def data_quality_report(price_bars: DataFrame, clean: DataFrame, cal: Calendar) -> DataFrame:
    """Per vendor symbol: dirt in the raw deliveries and gaps in the clean history.

    Raw rows are first grouped on the whole row (NaN equals NaN in Spark's
    grouping), which gives the repeat counts and collapses copies map-side; the
    per-symbol totals are a second, small aggregate.
    """
    sessions = cal.broadcast().select("date", F.lit(True).alias("on_cal"))
    any_nan = F.lit(False)
    for c in PRICE_COLS:
        any_nan = any_nan | F.coalesce(F.isnan(c), F.lit(False))
    rows = price_bars.select(*RAW_COLS).groupBy(*RAW_COLS).agg(F.count("*").alias("copies"))
    rows = rows.join(sessions, "date", "left")
    raw = rows.groupBy("symbol").agg(
        F.sum("copies").alias("raw_rows"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.sum(F.when(F.col("on_cal").isNull(), F.col("copies")).otherwise(0)).alias("off_calendar_rows"),
        F.sum(F.when(any_nan, F.col("copies")).otherwise(0)).alias("nan_rows"),
    )
    # restated keys: on-calendar (symbol, date) with more than one distinct adj_close
    adj = rows.where(F.col("on_cal").isNotNull()).select("symbol", "date", nan_to_null(F.col("adj_close")).alias("a"))
    restated = (
        adj.where(F.col("a").isNotNull())
        .groupBy("symbol", "date")
        .agg(F.countDistinct("a").alias("n"))
        .where(F.col("n") > 1)
        .groupBy("symbol")
        .agg(F.count("*").alias("restated_keys"))
    )
    idx = cal.broadcast().select("date", "idx")
    has = F.col("close").isNotNull()
    span = clean.join(idx, "date").groupBy("symbol").agg(
        F.min(F.when(has, F.col("date"))).alias("first_date"), F.max(F.when(has, F.col("date"))).alias("last_date"),
        F.count("close").alias("n_closes"),
        (F.max(F.when(has, F.col("idx"))) - F.min(F.when(has, F.col("idx"))) + 1 - F.count("close")).alias("missing_sessions"),
        F.count(F.when(F.col("close") == 0, 1)).alias("zero_closes"),
    )
    out = raw.join(span, "symbol", "left").join(restated, "symbol", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "symbol", F.col("raw_rows").cast("long"), F.col("repeated_rows").cast("long"),
        F.col("off_calendar_rows").cast("long"), F.col("nan_rows").cast("long"), "first_date", "last_date",
        F.coalesce(F.col("n_closes"), zero).alias("n_closes"),
        F.coalesce(F.col("missing_sessions").cast("long"), zero).alias("missing_sessions"),
        F.coalesce(F.col("zero_closes"), zero).alias("zero_closes"),
        F.coalesce(F.col("restated_keys"), zero).alias("restated_keys"),
    )


def restatement_audit(price_bars: DataFrame, cal: Calendar) -> DataFrame:
    """Bars whose close or adjusted close changed between deliveries, with the first and last adjusted close.

    A value that is missing from some deliveries is no change. Versions are distinct pairs of both values, where
    a missing one counts as a value, but for the pair without either.
    """
    rows = with_nan_as_null(price_bars.join(cal.dates(), "date", "left_semi").select(*RAW_COLS))
    adjusted, delivered = F.col("adj_close").isNotNull(), F.col("close").isNotNull() | F.col("adj_close").isNotNull()
    changed = F.coalesce(F.min("close") < F.max("close"), F.lit(False))
    agg = rows.groupBy("symbol", "date").agg(
        F.countDistinct(F.when(delivered, F.struct("close", "adj_close"))).alias("n_versions"),
        F.min_by("adj_close", F.when(adjusted, F.struct("fetched_at", -F.col("batch_id")))).alias("first_adj_close"),
        F.max_by("adj_close", F.when(adjusted, F.struct("fetched_at", "batch_id"))).alias("last_adj_close"),
        changed.alias("close_changed"),
        (F.min("adj_close") < F.max("adj_close")).alias("adj_changed"),
    )
    return agg.where("close_changed OR adj_changed").drop("adj_changed")


def late_arrival_report(price_bars: DataFrame, cal: Calendar) -> DataFrame:
    """Per session: bars first delivered on time (within a day) and late ones."""
    rows = price_bars.join(cal.dates(), "date", "left_semi").select("symbol", "date", "fetched_at", "close")
    rows = rows.where(nan_to_null(F.col("close")).isNotNull())
    first = rows.groupBy("symbol", "date").agg(F.min("fetched_at").alias("first_seen"))
    delay = F.datediff(utc_date(F.col("first_seen")), F.col("date"))
    per = first.select("date", delay.alias("delay"))
    return per.groupBy("date").agg(
        F.count("*").alias("n_bars"),
        F.count(F.when(F.col("delay") <= 1, 1)).alias("on_time"),
        F.count(F.when(F.col("delay") > 1, 1)).alias("late"),
        F.max("delay").cast("int").alias("max_delay_days"),
    )


def split_events(clean: DataFrame, threshold: float = 1.2) -> DataFrame:
    """Splits detected from jumps in close / adj_close between consecutive rows."""
    rows = clean.where((F.col("close") > 0) & (F.col("adj_close") > 0)).select(
        "symbol", "date", (F.col("close") / F.col("adj_close")).alias("r")
    )
    w = Window.partitionBy("symbol").orderBy("date")
    rows = rows.withColumn("jump", F.lag("r").over(w) / F.col("r"))
    hit = (F.col("jump") >= threshold) | (F.col("jump") <= 1.0 / threshold)
    return rows.where(hit).select("symbol", "date", F.round("jump", 2).alias("factor"))
