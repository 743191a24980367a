"""The warehouse that analysts query in SQL: tables, and a truth view per index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import sinks
from ..operators.predictions import run_stamps
from . import predictions, truth

TABLES = ("truth", "universe_membership", "predictions", "metrics_history")


def build(spark: SparkSession, root: str, wh: sinks.Warehouse, database: str) -> None:
    """Register the tables and views of ``wh`` in ``database`` and fill them from the landed tables.

    With an in-memory catalog, a later session registers the same folder again by
    ``create_tables`` and ``create_views``; a persistent catalog keeps both.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{wh.table('catalog')}'")
    sinks.create_tables(spark, wh, database)
    sinks.create_views(spark, database)
    truth.run_backfill(spark, root, wh)
    files, lines = predictions.parsed(spark, root)
    predictions.ingest(spark, files, lines, wh)
    predictions.track(spark, files, wh, *run_stamps(files))


def relation_counts(spark: SparkSession, database: str) -> DataFrame:
    """Rows and dates per universe of every table and view, as SQL sees them."""
    views = [f"truth_{universe.lower()}" for universe in sinks.UNIVERSE_VIEWS]
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{name}' AS relation, universe, count(*) AS n_rows, count(DISTINCT {'run_date' if name == 'metrics_history' else 'date'}) AS n_dates "
        f"FROM {database}.{name} GROUP BY universe"
        for name in (*TABLES, *views)
    ))


def sql_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """A filled warehouse of its own, and how many rows analysts find in each table and view."""
    wh = sinks.Warehouse.fresh(spark, "sql")
    database = wh.path.rsplit("/", 1)[-1].replace("-", "_")
    build(spark, root, wh, database)
    return relation_counts(spark, database)


# Reference SQL (DuckDB).
SQL_WAREHOUSE_SQL = f"""
WITH full_truth AS ({truth.BACKFILL_FULL_SQL}), kept AS ({predictions.INGEST_PREDICTION_FILES_SQL}), counted AS ({predictions.TRACK_PREDICTIONS_SQL}),
found AS (SELECT 'truth' AS relation, universe, date FROM full_truth
  UNION ALL SELECT 'universe_membership', universe, date FROM full_truth
  UNION ALL SELECT 'truth_' || lower(universe), universe, date FROM full_truth WHERE universe IN ('SP500', 'DOW30', 'NASDAQ100')
  UNION ALL SELECT 'predictions', universe, date FROM kept
  UNION ALL SELECT 'metrics_history', universe, run_date FROM counted)
SELECT relation, universe, count(*) AS n_rows, count(DISTINCT date) AS n_dates FROM found GROUP BY relation, universe"""
