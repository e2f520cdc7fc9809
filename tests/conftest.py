import os
import tempfile

import pytest
from pyspark.sql import SparkSession

# Folder holding the sf0.001, sf0.01 and sf0.1 table folders; required, no default.
TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return os.path.join(TEST_DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="geocurate-tests-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("geocurate-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def fresh_warehouse(spark):
    """Points curated tables at a new empty folder for one test."""
    folder = tempfile.mkdtemp(prefix="geocurate-wh-")
    previous = spark.conf.get("spark.geocurate.warehouse", None)
    spark.conf.set("spark.geocurate.warehouse", folder)
    yield folder
    if previous is None:
        spark.conf.unset("spark.geocurate.warehouse")
    else:
        spark.conf.set("spark.geocurate.warehouse", previous)
