"""Streaming prediction ingestion with a running count per universe.

Landed prediction files (one row per file) are read with the file source. Each micro-batch is
one load of the same tables that batch ingestion fills: predictions, quarantined lines and
skipped files. A micro-batch replayed after a stop replaces its own load, so no row is lost or
written twice. A stateful streaming aggregate keeps the count per universe; its state lives in
the checkpoint, so a restart resumes without counting a file twice.

Files without a date or symbol column are recorded in a table of their own, and the run
fails naming them once the others are ingested.

A file without run_timestamp column gets its landing time as run time.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import sinks
from ..operators import predictions as ops
from ..sources import prediction_files as pf
from ..plans import predictions as job
from ..plans import reference_sql as rs
from .deliveries import delivery_stream, run_stream, table_files


def load_name(spark: SparkSession, checkpoint: str, epoch: int) -> str:
    """Name of a micro-batch's load: the stream's own id, which its checkpoint keeps over restarts, and the batch number."""
    stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
    return f"{stream}-{epoch}"


def ingest_batch(spark: SparkSession, files: DataFrame, wh: sinks.Warehouse, load: str) -> None:
    """Write one micro-batch of landed files under the name ``load``; writing it again changes nothing."""
    lines = pf.parsed_lines(files, F.col("landed_at"))
    sinks.append_notes(ops.incomplete_files(files), wh.table("incomplete_prediction_files"), load)
    job.write(files, lines, wh, load)


def run_prediction_stream(spark: SparkSession, folder: str, pattern: str, wh: sinks.Warehouse,
                          files_per_batch: int | None = None) -> None:
    """Ingest every landed file not yet seen by the checkpoints and update the counts."""
    files = delivery_stream(spark, folder, pattern, files_per_batch)
    rows = wh.table("_checkpoints/rows")
    run_stream(files, lambda batch, epoch: ingest_batch(spark, batch, wh, load_name(spark, rows, epoch)), rows)

    kept = ops.kept_predictions(pf.parsed_lines(files, F.col("landed_at")))
    counts = kept.groupBy("universe").agg(F.count("*").alias("pred_count"))

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(wh.table("prediction_counts"))

    run_stream(counts, publish, wh.table("_checkpoints/counts"), "complete")
    ops.fail_on(sinks.read_notes(spark, wh.table("incomplete_prediction_files"), "file_id long, path string"))


def read_counts(spark: SparkSession, wh: sinks.Warehouse) -> DataFrame:
    return spark.read.schema("universe string, pred_count long").parquet(wh.table("prediction_counts"))


def stream_prediction_counts(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Running prediction counts per universe after the whole stream, read back."""
    wh = sinks.Warehouse.fresh(spark, "stream-predictions")
    run_prediction_stream(spark, *table_files(spark, root, "prediction_files"), wh, files_per_batch)
    return read_counts(spark, wh)


STREAM_PREDICTION_COUNTS_SQL = rs.BASE + rs.PREDICTION_LINES + "\nSELECT universe, count(*) AS pred_count FROM preds GROUP BY universe"
