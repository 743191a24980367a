"""Small hand-built cases for the rules of each operator."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marketgrid.functions import normalize_ticker, parse_calendar_date, parse_number
from marketgrid.operators import predictions as pred_ops
from marketgrid.operators import returns as ret
from marketgrid.operators import universes as uni
from marketgrid.operators.calendar import build_calendar
from marketgrid.sources import prediction_files as pf

D0 = dt.date(2024, 1, 1)


def sessions(spark, n, start=D0):
    days = [start + dt.timedelta(days=i) for i in range(n)]
    return spark.createDataFrame([(d, False) for d in days], "session_date date, early_close boolean"), days


def bars(spark, symbol, days, prices):
    rows = [(d, symbol, None, None, None, p, p, None) for d, p in zip(days, prices)]
    return spark.createDataFrame(rows, "date date, symbol string, open double, high double, low double, close double, adj_close double, volume bigint")


def by_date(df, col):
    return {r["date"]: r[col] for r in df.collect()}


GAPS = [None, 100.0, 110.0, None, 121.0, 133.1]


def test_gap_rules(spark):
    s, days = sessions(spark, 6)
    cal = build_calendar(s)
    b = bars(spark, "X", days, GAPS)
    strict = ret.returns_strict(b, cal).orderBy("date").collect()
    assert [r["date"] for r in strict] == [days[2], days[5]]
    assert all(math.isclose(r["log_ret"], math.log(1.1)) for r in strict)
    bridged = ret.returns_bridged(b, cal).orderBy("date").collect()
    assert [r["date"] for r in bridged] == [days[2], days[4], days[5]]
    padded = ret.returns_padded(b, cal).orderBy("date").collect()
    assert len(padded) == 6
    arith = [r["arith_ret"] for r in padded]
    logs = [r["log_ret"] for r in padded]
    assert arith[0] is None and arith[1] is None
    assert [round(a, 9) for a in arith[2:]] == [0.1, 0.0, 0.1, 0.1]
    assert logs[0] is None and logs[1] is None and logs[3] is None and logs[4] is None
    assert math.isclose(logs[2], math.log(1.1)) and math.isclose(logs[5], math.log(1.1))


def test_zero_close_padded(spark):
    s, days = sessions(spark, 3)
    cal = build_calendar(s)
    padded = ret.returns_padded(bars(spark, "X", days, [100.0, 0.0, 50.0]), cal).orderBy("date").collect()
    assert padded[1]["arith_ret"] == -1.0 and padded[1]["log_ret"] is None
    assert padded[2]["arith_ret"] is None and padded[2]["log_ret"] is None


def test_ffill_limit(spark):
    s, days = sessions(spark, 16)
    cal = build_calendar(s)
    prices = [1.0] + [None] * 5 + [2.0] + [None] * 6 + [3.0, 3.0, 3.0]
    out = ret.ffill_bounded(bars(spark, "X", days, prices), cal, limit=5).orderBy("date").collect()
    filled = [r["close_filled"] for r in out]
    assert filled[1:6] == [1.0] * 5
    assert filled[7:12] == [2.0] * 5 and filled[12] is None
    assert [r["filled"] for r in out][1] is True and out[0]["filled"] is False


def test_half_open_range_excludes_end(spark):
    s, days = sessions(spark, 4)
    cal = build_calendar(s, end=days[3])
    out = ret.returns_bridged(bars(spark, "X", days, [1.0, 2.0, 3.0, 4.0]), cal).collect()
    assert max(r["date"] for r in out) == days[2]


def test_ticker_normalisation(spark):
    df = spark.createDataFrame([(" brk.b\t",), ("KO",), ("\nabc ",)], "s string")
    assert [r[0] for r in df.select(normalize_ticker(F.col("s"))).collect()] == ["BRK-B", "KO", "ABC"]


def test_number_and_date_parsing(spark):
    nums = spark.createDataFrame([("1e-3",), ("oops",), ("NaN",), ("1d",), ("",), ("-2.5E+2",)], "s string")
    assert [r[0] for r in nums.select(parse_number(F.col("s"))).collect()] == [0.001, None, None, None, None, -250.0]
    dates = spark.createDataFrame([("2024-03-01T23:30:00-05:00",), ("03/01/2024",), ("nope",), ("2024-02-30",)], "s string")
    got = [r[0] for r in dates.select(parse_calendar_date(F.col("s"))).collect()]
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 1), None, None]


def files(spark, rows):
    # invented prediction files, made up for the test
    data = [(i, p, dt.datetime(2025, 10, 16, 12, 0), b) for i, (p, b) in enumerate(rows, start=1)]
    return spark.createDataFrame(data, "file_id bigint, path string, landed_at timestamp, body string")


RUN = dt.datetime(2025, 10, 17, 0, 0)


def test_golden_prediction_file(spark):
    body = "\ufeffdate,symbol,pred_log_ret,model_name,version,run_timestamp\r\n" \
           "2025-10-15,AAPL,0.001,model,v1,2025-10-15T21:00:00Z\r\n2025-10-15,MSFT,0.0008,model,v1,2025-10-15T21:00:00Z\r\n"
    f = files(spark, [("predictions/SP500/2025-10-15_model_v1.csv", body)])
    m = pred_ops.count_metrics(pred_ops.kept_predictions(pf.parsed_lines(f, RUN)), RUN.date(), RUN).collect()
    assert [(r["universe"], r["metric"], r["value"], r["window"]) for r in m] == [("SP500", "pred_count", 2.0, "all")]


def test_prediction_aliases_symbols_numbers_and_paths(spark):
    f = files(spark, [
        ("predictions/SP500/x/a.csv", "as_of,Symbol,ticker,y_hat,pred\n2024-03-01,SEC1,aapl,9,0.5\n2024-03-01,SEC2,,9,0.5\n2024-03-01,SEC3,NA,9,0.5\n"),
        ("predictions/top.csv", "date,symbol,pred\n2024-03-01,KO,1e-3\n2024-03-01,KO,oops\n2024-03-01,KO,NaN\n2024-03-01,KO,1d\n"),
        ("predictions/My List+/a.csv", "date,symbol,score\n2024-03-01,KO,1\n"),
    ])
    lines = pf.parsed_lines(f, RUN)
    kept = pred_ops.kept_predictions(lines).orderBy("universe", "symbol").collect()
    assert [(r["universe"], r["symbol"], r["pred_log_ret"]) for r in kept] == [
        ("SP500", "AAPL", 0.5), ("SP500", "NA", 0.5), ("UNKNOWN", "KO", 0.001)
    ]
    assert all(r["model_name"] == "baseline" and r["version"] == "v1" for r in kept)
    keys = {(r["universe"], r["symbol"]) for r in pred_ops.key_index(lines).collect()}
    assert ("My List+", "KO") in keys  # a file without prediction column still names keys
    assert [r["path"] for r in pred_ops.skipped_files(f).collect()] == ["predictions/My List+/a.csv"]


def test_blank_version_stays_null_and_bad_dates_are_quarantined(spark):
    f = files(spark, [("predictions/DOW30/a.csv", "date,symbol,pred,version\n2024-03-01,KO,0.1,\nnope,KO,0.1,v2\n")])
    lines = pf.parsed_lines(f, RUN)
    kept = pred_ops.kept_predictions(lines).collect()
    assert len(kept) == 1 and kept[0]["version"] is None
    q = pred_ops.quarantined_lines(lines).collect()
    assert [(r["file_id"], r["line_no"]) for r in q] == [(1, 3)]


def test_missing_date_column_fails_naming_the_file(spark):
    f = files(spark, [("predictions/SP500/bad.csv", "when,symbol,pred\n2024-03-01,KO,0.1\n")])
    with pytest.raises(pred_ops.MissingColumnError, match="bad.csv"):
        pred_ops.check_required_columns(f)


def test_membership_islands_merge_overlaps_and_touching_rows(spark):
    s, days = sessions(spark, 10)
    cal = build_calendar(s)
    iv = spark.createDataFrame([
        ("SP500", "abc ", days[2], days[5]), ("SP500", "ABC", days[5], days[7]), ("SP500", "ABC", days[3], days[4]),
        ("SP500", "ABC", days[2], days[5]), ("SP500", "XYZ", D0 - dt.timedelta(days=30), None),
    ], "universe string, symbol string, start_date date, end_date date")
    changes = uni.membership_changes(spark, iv, cal).orderBy("symbol", "date").collect()
    assert [(r["symbol"], r["date"], r["change"]) for r in changes] == [("ABC", days[2], "add"), ("ABC", days[7], "remove")]
    tl = uni.universe_timeline(spark, iv, cal)
    assert tl.where(F.col("symbol") == "ABC").count() == 5
    assert tl.where(F.col("symbol") == "XYZ").count() == 10
    assert tl.count() == tl.distinct().count()


def test_empty_inputs_give_empty_frames_with_schemas(spark):
    empty_files = spark.createDataFrame([], "file_id bigint, path string, landed_at timestamp, body string")
    lines = pf.parsed_lines(empty_files, RUN)
    kept = pred_ops.kept_predictions(lines)
    assert kept.count() == 0 and kept.columns == list(pred_ops.PREDICTION_COLS)
    metrics = pred_ops.count_metrics(kept, RUN.date(), RUN)
    assert metrics.count() == 0 and pred_ops.total_predictions(metrics) == 0

    from marketgrid.operators import truth as tr

    s, days = sessions(spark, 5)
    cal = build_calendar(s)
    no_members = spark.createDataFrame([], "universe string, symbol string, start_date date, end_date date")
    out = tr.backfill_truth(bars(spark, "X", days, [1.0] * 5), cal, no_members, D0, days[-1] + dt.timedelta(days=1))
    assert out.count() == 0 and out.columns == list(tr.TRUTH_COLS)


def test_single_ticker_panel_keeps_its_name(spark):
    from marketgrid.operators.panels import unpivot_close_panel

    panel = spark.createDataFrame([(dt.datetime(2024, 1, 2), 10.0), (dt.datetime(2024, 1, 3), float("nan"))], "Date timestamp, `BRK-B` double")
    rows = unpivot_close_panel(panel).orderBy("date").collect()
    assert [(r["symbol"], r["close"]) for r in rows] == [("BRK-B", 10.0), ("BRK-B", None)]


def test_csv_file_tree_reads_like_landed_rows(spark, sf001, tmp_path):
    import pyarrow.parquet as pq
    import os

    t = pq.read_table(os.path.join(sf001, "prediction_files.parquet")).to_pylist()
    kept_paths = []
    for r in t:
        if any(part.startswith(("_", ".")) for part in r["path"].split("/")):
            continue  # the file listing skips such names
        target = tmp_path / r["path"]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(r["body"].encode("utf-8"))
        kept_paths.append(r["path"])
    tree = pf.landed_files(spark, str(tmp_path))
    assert sorted(r["path"] for r in tree.select("path").collect()) == sorted(kept_paths)
    table = spark.read.parquet(os.path.join(sf001, "prediction_files.parquet")).where(F.col("path").isin(kept_paths))
    a = pred_ops.kept_predictions(pf.parsed_lines(tree, RUN)).drop("run_timestamp")
    b = pred_ops.kept_predictions(pf.parsed_lines(table, RUN)).drop("run_timestamp")
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
