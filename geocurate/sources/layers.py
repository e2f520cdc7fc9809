"""Reading the layers of one snapshot.

A snapshot folder holds one Parquet table per layer, named ``<layer>.parquet``. Declared columns
are checked and cast to their declared types; columns outside the declaration are kept as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geocurate.schemas import DECLARED_SCHEMAS, POLYGON_LAYERS, SNAPSHOT_LAYERS


class LayerLoadError(RuntimeError):
    """A layer could not be read or lacks a declared column."""


def table_path(folder: str, name: str) -> str:
    """Location of a layer table inside a snapshot folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads one table of a snapshot folder as stored."""
    return spark.read.parquet(table_path(folder, name))


def apply_declared_schema(df: DataFrame, declared: T.StructType | None, name: str = "") -> DataFrame:
    """Casts declared columns to their declared types and keeps every other column unchanged."""
    if declared is None:
        return df
    found = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in found]
    if missing:
        raise LayerLoadError(f"layer {name} lacks declared columns {missing}")
    wanted = {f.name: f.dataType for f in declared.fields}
    timestamps = (T.TimestampType, T.TimestampNTZType)
    cols = []
    for f in df.schema.fields:
        target = wanted.get(f.name)
        same = target is None or f.dataType == target or (isinstance(f.dataType, timestamps) and isinstance(target, timestamps))
        cols.append(F.col(f"`{f.name}`") if same else F.col(f"`{f.name}`").cast(target).alias(f.name))
    return df.select(*cols)


def load_stored_layer(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads a layer as stored; one that cannot be read raises LayerLoadError."""
    try:
        return read_table(spark, folder, name)
    except Exception as e:
        raise LayerLoadError(f"layer {name} cannot be read from {folder}: {e}") from e


def read_layer(spark: SparkSession, folder: str, name: str, declared: T.StructType | None = None) -> DataFrame:
    """Reads a layer and applies its declared schema (the built-in declaration by default)."""
    df = load_stored_layer(spark, folder, name)
    return apply_declared_schema(df, declared if declared is not None else DECLARED_SCHEMAS.get(name), name)


def file_stream(reader: DataStreamReader, path: str) -> DataFrame:
    """A Parquet file stream over a folder; a single-file table streams its folder, filtered to it."""
    jvm_path = reader._spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(reader._spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile():
        return reader.option("pathGlobFilter", jvm_path.getName()).parquet(jvm_path.getParent().toString())
    return reader.parquet(path)


def read_polygon_layers(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three polygon layers of a snapshot folder, by layer name."""
    return {name: read_layer(spark, folder, name) for name in POLYGON_LAYERS}


# The same result as a DuckDB SQL statement, for tests, of the nine layers' load order and row counts.
LAYER_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS layer, CAST({pos} AS INTEGER) AS position, count(*) AS n_rows FROM {name}"
    for pos, name in enumerate(SNAPSHOT_LAYERS, start=1)
)
