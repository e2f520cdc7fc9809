"""The dated snapshot archive.

Each layer of each run is a Parquet table in a folder of its own, below ``year/month/day/run_id``
(zero-padded text from the run time). Archiving a run again replaces only that folder, and each copy
keeps its own columns, so it reads back as it was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geocurate.sources.layers import LAYER_ROW_COUNTS_SQL


def run_date_parts(run_ts) -> tuple[str, str, str]:
    """Zero-padded ``(year, month, day)`` text of a run time."""
    return f"{run_ts.year:04d}", f"{run_ts.month:02d}", f"{run_ts.day:02d}"


def archive_layer(df: DataFrame, archive_root: str, layer: str, run_id: int, run_ts) -> str:
    """Writes one layer of one run into the archive, replacing only that run's files."""
    year, month, day = run_date_parts(run_ts)
    path = f"{archive_root.rstrip('/')}/{layer}"
    df.write.mode("overwrite").parquet(f"{path}/year={year}/month={month}/day={day}/run_id={run_id}")
    return path


def archive_snapshot_layers(layers: dict[str, DataFrame], archive_root: str, run_id: int, run_ts, parallelism: int = 4) -> None:
    """Archives several layers of one run as concurrent Spark jobs."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(layers)))) as pool:
        futures = [pool.submit(archive_layer, df, archive_root, name, run_id, run_ts) for name, df in layers.items()]
        for f in futures:
            f.result()


def find_archived_layer(spark: SparkSession, archive_root: str, layer: str, run_id: int) -> str | None:
    """The folder of one layer of one run, or None if the run has no copy."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{archive_root.rstrip('/')}/{layer}/year=*/month=*/day=*/run_id={run_id}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return found[0].getPath().toString() if found else None


def read_archived_layer(spark: SparkSession, archive_root: str, layer: str, run_id: int) -> DataFrame:
    """One layer of one archived run, with the columns it had; no rows or columns if it has no copy."""
    folder = find_archived_layer(spark, archive_root, layer, run_id)
    return spark.createDataFrame([], "struct<>") if folder is None else spark.read.parquet(folder)


# The same result as a DuckDB SQL statement, for tests, of archiving the latest run: its date parts and row counts.
ARCHIVED_LAYERS_SQL = f"""
WITH run AS (SELECT run_id, run_ts FROM snapshot_manifest ORDER BY run_id DESC LIMIT 1),
counts AS ({LAYER_ROW_COUNTS_SQL})
SELECT c.layer, r.run_id, strftime(r.run_ts, '%Y') AS year, strftime(r.run_ts, '%m') AS month,
       strftime(r.run_ts, '%d') AS day, c.n_rows
FROM counts c CROSS JOIN run r
"""
