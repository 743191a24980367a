"""Each job against its reference SQL, run by DuckDB over the same landed tables."""

import importlib

import pytest

from oracle import assert_same


def _job(module: str, name: str):
    mod = importlib.import_module(f"marketgrid.plans.{module}")
    return getattr(mod, name), getattr(mod, name.upper() + "_SQL")


@pytest.mark.parametrize("name", ["stream_price_deliveries", "stream_truth_refresh", "stream_delivery_monitor", "stream_prediction_counts"])
def test_streams_match_reference_sql(spark, sf001, name):
    for mod in ("deliveries", "monitor", "predictions"):
        m = importlib.import_module(f"marketgrid.streaming.{mod}")
        if hasattr(m, name):
            assert_same(getattr(m, name)(spark, sf001), sf001, getattr(m, name.upper() + "_SQL"))
            return
    raise AssertionError(name)
