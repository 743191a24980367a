"""CSV parsing inside rows against Python's csv module, and quoted prediction files."""

import csv
import datetime as dt
import io
import random

from pyspark.sql import functions as F

from marketgrid.operators import predictions as ops
from marketgrid.sources import prediction_files as pf


def test_records_and_cells_match_the_csv_module(spark):
    rng = random.Random(7)
    bodies = ["", "\n", "a,b\r\n1,2\r\n", '"",""', ',\n,"x"', 'a"b,c""d\n', '"a"b,"c""d"e\n', '"x,\n""y"",z",1\n"\r\n",2']
    for _ in range(400):  # random cells, written by the module with quotes where they are needed, and some raw text
        out = io.StringIO()
        rows = [["".join(rng.choices('ab,"\n é', k=rng.randint(0, 6))) for _ in range(rng.randint(1, 4))] for _ in range(rng.randint(1, 4))]
        csv.writer(out, lineterminator=rng.choice(["\n", "\r\n"]), quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerows(rows)
        bodies.append(out.getvalue())
    df = spark.createDataFrame(list(enumerate(bodies)), "id int, body string")
    got = df.select("id", F.transform(pf.csv_records(F.col("body")), pf.csv_cells).alias("rows")).collect()
    for r in got:
        want = [row or [""] for row in csv.reader(io.StringIO(bodies[r["id"]], newline=""))]
        found = r["rows"][:-1] if bodies[r["id"]].endswith("\n") or not bodies[r["id"]] else r["rows"]
        assert found == want, bodies[r["id"]]


def test_a_quote_left_open_is_text(spark):
    df = spark.createDataFrame([('a,"b\nc,d',)], "body string")
    assert df.select(F.transform(pf.csv_records(F.col("body")), pf.csv_cells)).first()[0] == [["a", '"b'], ["c", "d"]]


def test_quoted_prediction_files(spark):
    # Made-up files: a company name with a comma, a remark over two lines, and quoted headers.
    bodies = [
        'date,name,symbol,pred\n2024-01-02,"Acme, Inc.",ABC,0.1\n',
        '"date","remark","symbol","y_hat"\r\n"2024-01-03","two\r\nlines, ""so"" to say","x-b","-2e-3"\r\n',
    ]
    now = dt.datetime(2024, 1, 5)
    files = spark.createDataFrame([(i, f"predictions/SP500/{i}.csv", now, b) for i, b in enumerate(bodies)], "file_id long, path string, landed_at timestamp, body string")
    kept = ops.kept_predictions(pf.parsed_lines(files, now)).orderBy("date").collect()
    assert [(str(r["date"]), r["symbol"], r["pred_log_ret"]) for r in kept] == [("2024-01-02", "ABC", 0.1), ("2024-01-03", "X-B", -0.002)]


def test_long_quoted_bodies(spark):
    body = "date,symbol,pred,note\n" + '2024-01-02,ABC,0.5,"a, ""b""\n"\n' * 20_000 + '2024-01-02,ABC,0.5,"' + 'x""' * 100_000 + '"'
    files = spark.createDataFrame([(1, "predictions/A/1.csv", dt.datetime(2024, 1, 5), body)], "file_id long, path string, landed_at timestamp, body string")
    assert ops.kept_predictions(pf.parsed_lines(files, dt.datetime(2024, 1, 5))).count() == 20_001
