import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from marketgrid.session import RECOMMENDED_CONF


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd tables)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="marketgrid-test-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("marketgrid-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", scratch)
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    s = builder.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_dir(), "odd")
