"""Tables that operators write between their steps, in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from geocurate.session import checkpoint_root

# Rows up to which a table of short rows (ids, hashes) may be broadcast; larger ones are shuffled.
BROADCAST_ROWS = 500_000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint folder named by the session."""
    return f"{checkpoint_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet in the shared folder and reads it back.

    This ends the lineage, so a lost executor costs only the running step, and it gives a later
    join a plain scan on this side, which lets adaptive execution split hot keys. The shuffle files of the
    step are removed as soon as it is written.
    """
    path, conf = new_folder(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, True)
    try:
        df.write.parquet(path)
    finally:
        conf.set(_SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(stored_table: DataFrame) -> DataFrame:
    """Marks a stored table of short rows for broadcast if its counted rows are within the bound."""
    return F.broadcast(stored_table) if stored_table.count() <= BROADCAST_ROWS else stored_table


def schema_with(df: DataFrame, name: str, kind: str) -> StructType:
    """The schema of ``df`` with one more column."""
    return StructType([*df.schema.fields, StructField(name, DataType.fromDDL(kind))])

