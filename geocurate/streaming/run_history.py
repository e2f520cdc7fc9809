"""Change flags and data pointers kept current as runs arrive on a stream.

Each micro-batch is solved with the batch operators of :mod:`geocurate.operators.snapshots`,
seeded with a small per-source carry (latest successful run and latest stored copy) left by the
batches before it. A run depends only on earlier runs of its source, so each emitted row is
final. Output and carry are written per batch id with overwrite, so a batch replayed after a
failure replaces its own files and every run appears exactly once; the stream checkpoint records
which batches are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocurate.operators.snapshots import RUN_FLAGS_SQL, carry_state, resolve_lineage
from geocurate.session import path_exists
from geocurate.sources.layers import file_stream

OUTPUT_COLUMNS = ("run_id", "source", "baseline_run_id", "changed", "data_run_id")


def _prior_state(spark: SparkSession, state_root: str, batch_id: int) -> DataFrame | None:
    if not path_exists(spark, state_root):
        return None
    states = spark.read.parquet(state_root)
    earlier = states.where(F.col("batch_id") < F.lit(batch_id))
    latest = earlier.groupBy("source").agg(
        F.max_by(F.struct("prior_baseline", "prior_holder"), "batch_id").alias("s")
    )
    return latest.select("source", "s.prior_baseline", "s.prior_holder")


def process_run_batch(spark: SparkSession, batch: DataFrame, batch_id: int, output_root: str, state_root: str) -> None:
    """Flags one micro-batch of runs and writes its rows and the carry for later batches."""
    prior = _prior_state(spark, state_root, batch_id)
    lineage = resolve_lineage(batch, prior)
    lineage.select(*OUTPUT_COLUMNS).write.mode("overwrite").parquet(f"{output_root}/batch_id={batch_id}")
    carry_state(lineage, prior).write.mode("overwrite").parquet(f"{state_root}/batch_id={batch_id}")


def run_change_stream(
    spark: SparkSession,
    manifest_path: str,
    output_root: str,
    checkpoint: str,
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
):
    """Starts the stream over manifest files; with ``available_now`` it stops once all are read."""
    schema = spark.read.parquet(manifest_path).schema
    state_root = f"{output_root}/_carry"
    stream = file_stream(spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger), manifest_path)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: process_run_batch(df.sparkSession, df, batch_id, output_root, state_root)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_change_flags(spark: SparkSession, output_root: str) -> DataFrame:
    """Every run flagged so far."""
    return spark.read.parquet(output_root).select(*OUTPUT_COLUMNS)


# The same result as a DuckDB SQL statement, for tests, of the final result once every run has been read.
CHANGE_FLAGS_SQL = f"SELECT run_id, source, baseline_run_id, changed, data_run_id FROM ({RUN_FLAGS_SQL})"
