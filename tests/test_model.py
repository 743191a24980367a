"""The baseline return model: exact round trip through its files, held-out accuracy."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from marketgrid.operators.calendar import Calendar, next_session
from marketgrid.sources import prediction_files as pf


def synthetic_rows(spark, n_days=400, n_sym=30, coef=-0.3, seed=11):
    """Features with a known linear link to the target, made up for the test."""
    rng = np.random.default_rng(seed)
    rows = []
    d0 = dt.date(2020, 1, 1)
    for s in range(n_sym):
        x = rng.normal(0, 0.01, (n_days, 3))
        y = coef * x[:, 0] + 0.1 * x[:, 1] + rng.normal(0, 0.005, n_days)
        for t in range(n_days):
            rows.append(("U", f"S{s:02d}", d0 + dt.timedelta(days=t), d0 + dt.timedelta(days=t + 1),
                         float(x[t, 0]), float(x[t, 1]), float(x[t, 2]), float(y[t])))
    df = spark.createDataFrame(rows, "universe string, symbol string, date date, target_date date, rev_1 double, mom_5 double, mom_21 double, target double")
    return df.withColumn("one", F.lit(1.0))


@pytest.mark.parametrize("last,coming", [("2024-01-04", "2024-01-05"), ("2024-01-05", "2024-01-08"), ("2024-01-06", "2024-01-08"), ("2024-01-07", "2024-01-08")])
def test_the_coming_session_is_a_weekday(last, coming):
    assert next_session(Calendar(None, 1, None, dt.date.fromisoformat(last))) == dt.date.fromisoformat(coming)
