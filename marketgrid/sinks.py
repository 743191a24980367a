"""Writers for the warehouse tables: Parquet folders partitioned by year.

Plain Parquet has no MERGE, so the writers offer the three moves the jobs need:

* ``insert_missing`` - anti join on the key against what is stored, then append.
  A rerun, or a restart after a stop, adds nothing twice.
* ``overwrite_partitions`` - dynamic partition overwrite: only the partitions
  present in the new rows are replaced; used for restatements.
* ``append`` - one load of a log: predictions and the metrics history, where equal rows
  may repeat. A load has a name, by which a replayed one replaces itself.

A day holds a few hundred rows per universe, far too few for daily partitions,
so truth-like tables are partitioned by a derived ``year`` and readers add a
year predicate for pruning.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


UNIVERSE_VIEWS = ("SP500", "DOW30", "NASDAQ100")
_registered: dict[str, str] = {}  # catalog tables that this process has created or found, by folder


def partitions(schema: T.StructType) -> list[str]:
    """Columns that partition a table. Logs, which have a run time, are kept by load within each year."""
    return ["year", "load"] if "run_timestamp" in schema.fieldNames() else ["year"]


def with_year(df: DataFrame, date_col: str = "date") -> DataFrame:
    return df.withColumn("year", F.year(date_col))


def read_stored(spark: SparkSession, path: str, schema: T.StructType, years: list[int] | None = None) -> DataFrame:
    """The stored table at ``path`` with ``schema``'s columns, or an empty frame; with ``years``, only these partitions."""
    full = T.StructType([*schema.fields, T.StructField("year", T.IntegerType())])
    try:
        df = spark.read.schema(full).parquet(path)
    except AnalysisException as e:
        _only_if_absent(e)
        df = spark.createDataFrame([], full)
    if years is not None:
        df = df.where(F.col("year").isin(years))
    return df.select(*schema.fieldNames())


def stored_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as e:
        _only_if_absent(e)
        return False


def _only_if_absent(error: AnalysisException) -> None:
    """Raise any error but those of a missing or an empty folder, which mean that nothing is stored yet."""
    if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
        raise error


def insert_missing(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType, keys, date_col: str = "date", once: bool = False) -> None:
    """Append the rows of ``df`` whose key is not stored yet; returns nothing new twice.

    ``df`` is de-duplicated on the key first, so the result holds each key once; ``once`` tells that
    it already does. Only the years of the new rows are read.
    """
    new = df.select(*schema.fieldNames())
    new = new if once else new.dropDuplicates(list(keys))
    if stored_exists(spark, path):
        years = None
        if date_col in keys:
            new = new.checkpoint()
            years = [r[0] for r in new.select(F.year(date_col)).distinct().collect() if r[0] is not None]
        stored = read_stored(spark, path, schema, years).select(*keys)
        new = new.join(stored, list(keys), "left_anti")
    _write(new, path, schema, date_col, "append")


def _write(rows: DataFrame, path: str, schema: T.StructType, date_col: str, mode: str, load: str | None = None) -> None:
    """Write by year, a few files each; a catalog table over the folder shows the rows from then on."""
    by_year = with_year(rows, date_col).hint("rebalance", F.col("year"))
    if "load" in partitions(schema):
        by_year = by_year.withColumn("load", F.lit(load or uuid.uuid4().hex))
    by_year.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*partitions(schema)).parquet(path)
    show_new_rows(rows.sparkSession, path)


def show_new_rows(spark: SparkSession, path: str) -> None:
    if (name := _registered.get(path)) and spark.catalog.tableExists(name):
        spark.sql(f"MSCK REPAIR TABLE {name}")


def with_defaults(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fill a run_timestamp column the rows do not carry with the current time,
    as the table definitions default it."""
    if "run_timestamp" in schema.fieldNames() and "run_timestamp" not in df.columns:
        df = df.withColumn("run_timestamp", F.current_timestamp())
    return df


def append(df: DataFrame, path: str, schema: T.StructType, date_col: str, load: str | None = None) -> None:
    """Append the rows as one load of a log.

    A load written again under the same name replaces itself, so a replay adds nothing. Without a name it is a new one.
    """
    df = with_defaults(df, schema)
    _write(df.select(*schema.fieldNames()), path, schema, date_col, "overwrite", load)


def append_notes(df: DataFrame, path: str, load: str) -> None:
    """Append rows about a load to a table of notes, such as its quarantined lines; a repeated load replaces its own."""
    df.withColumn("load", F.lit(load)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(path)


def read_notes(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of notes, empty if none were written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        _only_if_absent(e)
        return spark.createDataFrame([], schema)


def overwrite_partitions(df: DataFrame, path: str, schema: T.StructType, date_col: str = "date") -> None:
    """Replace only the year partitions that ``df`` has rows for."""
    _write(df.select(*schema.fieldNames()), path, schema, date_col, "overwrite")


def empty_years(spark: SparkSession, path: str, schema: T.StructType, years: list[int]) -> None:
    """Replace the partitions of ``years`` by empty ones."""
    for year in years:
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/year={year}")


def write_latest_csv(df: DataFrame, path: str, columns) -> bool:
    """Replace the CSV snapshot at ``path``; an empty result leaves the previous one.

    The new files, one or more, are staged beside the old ones, which readers see until all are written. A write that
    stops on the way changes nothing. ``read_latest_csv`` reads the snapshot.
    """
    out = df.select(*columns)
    if out.isEmpty():
        return False
    staged = out.hint("rebalance").withColumn("snapshot", F.lit("latest"))
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot").option("header", True).csv(path)
    return True


def read_latest_csv(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(f"{path}/snapshot=latest")


class Warehouse:
    """A folder of warehouse tables, one sub-folder per table."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def table(self, name: str) -> str:
        return f"{self.path}/{name}"

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Warehouse":
        from .session import fresh_dir

        return cls(fresh_dir(spark, name))


def create_tables(spark: SparkSession, wh: Warehouse, database: str | None = None) -> list[str]:
    """Register the warehouse tables in the catalog if absent, Parquet, partitioned by year (logs by load, too).

    ``run_timestamp`` columns default to the insert time, so SQL inserts may omit
    them. Rows that this process writes later show at once; after other processes have written, call it
    again. Returns the table names.
    """
    from .sources.tables import WAREHOUSE

    names = []
    for name, schema in WAREHOUSE.items():
        cols = []
        for f in schema.fields:
            col = f"`{f.name}` {f.dataType.simpleString()}"
            if f.name == "run_timestamp":
                col += " DEFAULT current_timestamp()"
            cols.append(col)
        cols += [f"`{c}` {'int' if c == 'year' else 'string'}" for c in partitions(schema)]
        qualified = f"{database}.{name}" if database else name
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified} ({', '.join(cols)}) USING parquet PARTITIONED BY ({', '.join(partitions(schema))}) "
            f"LOCATION '{wh.table(name)}'"
        )
        if stored_exists(spark, wh.table(name)):
            spark.sql(f"MSCK REPAIR TABLE {qualified}")
        _registered[wh.table(name)] = f"{database or spark.catalog.currentDatabase()}.{name}"
        names.append(qualified)
    return names


def create_views(spark: SparkSession, database: str | None = None) -> list[str]:
    """Permanent views over the registered tables: the truth of each index on its members' dates. Returns their names."""
    db = database or spark.catalog.currentDatabase()
    for universe in UNIVERSE_VIEWS:
        spark.sql(
            f"CREATE OR REPLACE VIEW {db}.truth_{universe.lower()} AS "
            f"SELECT date, universe, symbol, close, arith_ret, log_ret FROM {db}.truth "
            f"JOIN {db}.universe_membership USING (date, universe, symbol) WHERE universe = '{universe}'"
        )
    return [f"truth_{universe.lower()}" for universe in UNIVERSE_VIEWS]
