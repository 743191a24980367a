"""What a session needs before corpus jobs run on it."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

from marketgrid.session import shared_dir

_shipped: set[str] = set()


BATCH_ROWS = 2000  # texts that a Python worker holds at once; several copies of them are in memory
ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare(spark: SparkSession) -> None:
    """Register the shared checkpoint folder, keep Arrow batches small, and send this package to the executors once per application."""
    shared_dir(spark)
    if not 0 < int(spark.conf.get(ROWS_SETTING)) <= BATCH_ROWS:
        spark.conf.set(ROWS_SETTING, BATCH_ROWS)
    sc = spark.sparkContext
    if sc.applicationId not in _shipped:
        package = Path(__file__).parents[1]
        sc.addPyFile(shutil.make_archive(f"{tempfile.mkdtemp(prefix='marketgrid-')}/{package.name}", "zip", package.parent, package.name))
        _shipped.add(sc.applicationId)
