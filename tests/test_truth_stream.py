"""Truth stream on small made-up tables."""

import datetime as dt

from marketgrid import sinks
from marketgrid.plans import common, truth
from marketgrid.sources import tables
from marketgrid.streaming import deliveries

BARS = "batch_id long, fetched_at timestamp, date date, symbol string, open double, high double, low double, close double, adj_close double, volume long"


def test_a_year_without_members_is_emptied(spark, tmp_path):
    """The last delivery passes the day on which the only member with prices in 2022 leaves."""
    root, days = str(tmp_path), [dt.date(2022, 12, 29), dt.date(2022, 12, 30), dt.date(2023, 1, 3), dt.date(2023, 1, 4), dt.date(2023, 1, 5)]
    spark.createDataFrame([(d, False) for d in days], "session_date date, early_close boolean").write.parquet(f"{root}/trading_sessions.parquet")
    spark.createDataFrame([("U", "OLD", days[0], days[4]), ("U", "NEW", days[2], None)], "universe string, symbol string, start_date date, end_date date").write.parquet(f"{root}/membership_intervals.parquet")
    for batch, sessions in enumerate([days[:3], days[3:]]):
        rows = [(batch, dt.datetime(2023, 1, 3 + 3 * batch), d, s, 1.0, 1.0, 1.0, 10.0 + i, 10.0 + i, 1) for i, d in enumerate(sessions) for s in ("OLD", "NEW") if s == "OLD" or d.year == 2023]
        spark.createDataFrame(rows, BARS).coalesce(1).write.mode("append").parquet(f"{root}/price_bars.parquet")
        wh = sinks.Warehouse(f"{root}/wh")
        deliveries.run_truth_stream(spark, f"{root}/price_bars.parquet", "*.parquet", common.calendar(spark, root), tables.membership_intervals(spark, root), wh)
        stored = truth.read_truth(spark, wh)
        assert {r["symbol"] for r in stored.collect()} == ({"OLD", "NEW"} if batch == 0 else {"NEW"})
    full = truth.backfill_full(spark, root)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, full.collect()))
    assert truth.read_membership(spark, wh).count() == stored.count()
