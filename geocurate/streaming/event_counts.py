"""Monthly event counts per process, kept current from the event layer read as a stream.

Events arrive in recording order while their event times are far out of order (some two years
late), and no event may be dropped for lateness. A watermarked streaming aggregation would have
to keep two years of state and still cannot count distinct codes, so each micro-batch is instead
reduced to partial counts per (process, month, event code), combined map-side so a hot process
costs one row per task. Partials are written per batch id with overwrite (a replayed batch
replaces its own files); the current counts are a small aggregation over the partials.

Every ``compact_every`` batches the partials so far are folded into one compacted snapshot
(``_compacted/upto=N``, also written with overwrite), and readers take the newest complete
snapshot plus the batches after it, so reads stay proportional to the data, not to the number of
batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocurate.sources.layers import file_stream


def monthly_partials(events: DataFrame) -> DataFrame:
    """``process_id, month, event_code, n`` for a batch of events."""
    return events.groupBy(
        "process_id", F.trunc(F.to_date("event_ts"), "month").alias("month"), "event_code"
    ).agg(F.count(F.lit(1)).alias("n"))


def _fold(partials: DataFrame) -> DataFrame:
    return partials.groupBy("process_id", "month", "event_code").agg(F.sum("n").cast("long").alias("n"))


def _latest_compaction(spark: SparkSession, partial_root: str, below: int | None = None) -> int | None:
    """Batch id covered by the newest complete compacted snapshot (older than ``below``), if any."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{partial_root}/_compacted")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            n = int(name[len("upto=") :])
            if below is None or n < below:
                done.append(n)
    return max(done) if done else None


def current_partials(spark: SparkSession, partial_root: str, upto: int | None = None) -> DataFrame:
    """Partial counts of every batch so far, using the newest snapshot.

    With ``upto``, only batches up to that id count and only snapshots older than it are used, so
    a compaction at ``upto`` never reads the folder it is about to replace.
    """
    compacted = _latest_compaction(spark, partial_root, below=upto)
    batches = spark.read.parquet(partial_root)
    if upto is not None:
        batches = batches.where(F.col("batch_id") <= F.lit(upto))
    if compacted is None:
        return batches.drop("batch_id")
    snapshot = spark.read.parquet(f"{partial_root}/_compacted/upto={compacted}")
    return snapshot.unionByName(batches.where(F.col("batch_id") > F.lit(compacted)).drop("batch_id"))


def process_event_batch(batch: DataFrame, batch_id: int, partial_root: str, compact_every: int = 50) -> None:
    monthly_partials(batch).write.mode("overwrite").parquet(f"{partial_root}/batch_id={batch_id}")
    if compact_every and batch_id > 0 and batch_id % compact_every == 0:
        spark = batch.sparkSession
        folded = _fold(current_partials(spark, partial_root, upto=batch_id))
        folded.write.mode("overwrite").parquet(f"{partial_root}/_compacted/upto={batch_id}")


def run_event_count_stream(
    spark: SparkSession,
    events_path: str,
    partial_root: str,
    checkpoint: str,
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
    compact_every: int = 50,
):
    """Starts the stream over event files; with ``available_now`` it stops once all are read."""
    schema = spark.read.parquet(events_path).schema
    stream = file_stream(spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger), events_path)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: process_event_batch(df, batch_id, partial_root, compact_every)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_event_counts(partials: DataFrame) -> DataFrame:
    """``process_id, month, n_events, n_codes`` from accumulated partial counts."""
    return partials.groupBy("process_id", "month").agg(
        F.sum("n").cast("long").alias("n_events"), F.count_distinct("event_code").alias("n_codes")
    )


def read_event_counts(spark: SparkSession, partial_root: str) -> DataFrame:
    return monthly_event_counts(current_partials(spark, partial_root))


# The same result as a DuckDB SQL statement, for tests, of the final counts once every event has been read.
MONTHLY_EVENT_COUNTS_SQL = """
SELECT process_id, CAST(date_trunc('month', event_ts) AS DATE) AS month,
       count(*) AS n_events, count(DISTINCT event_code) AS n_codes
FROM process_event
GROUP BY 1, 2
"""
