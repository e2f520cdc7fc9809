"""Where jobs keep their outputs and state, read from the session configuration."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Session setting naming the root folder of curated tables; defaults under the SQL warehouse.
WAREHOUSE_CONF = "spark.geocurate.warehouse"


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of curated tables: the configured warehouse, else one under the SQL warehouse."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/geocurate"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, else one under
    the warehouse. It is the same for every application, so a restarted stream finds its state."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return warehouse_root(spark) + "/_checkpoints"


def input_tag(*paths: str) -> str:
    """Short stable tag of input locations, so state kept for one input is never reused for another."""
    return hashlib.sha256("\n".join(paths).encode()).hexdigest()[:16]


def new_version_id() -> str:
    """A fresh, unique version name for a set of tables written together."""
    return uuid.uuid4().hex


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it takes it."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    fs, jvm_path = file_system(spark, path)
    return fs.exists(jvm_path)
