"""Current statistics of published tables, where Spark's planner reads them."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Standard error of distinct counts; five times as much is hardly ever reached.
DISTINCT_ERROR = "0.01"
_ERROR_CONF = "spark.sql.statistics.ndv.maxError"
_COUNTED = (T.NumericType, T.StringType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def _analyze(spark: SparkSession, table: str, path: str) -> None:
    """Enters the files of a folder in the catalog under a name, in place of what had it, and counts them.

    Each column is counted by a statement of its own, which reads that column alone. A distinct count this exact
    takes over a thousand fields of Spark's plan, so that plans over all columns of a few tables fill the driver.
    """
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} is a table with files of its own, which would be lost")
        # This forgets the entry with its old figures; the files stay.
        spark.sql(f"DROP TABLE {table}")
    entered = spark.catalog.createTable(table, path=path, source="parquet")
    for field in entered.schema.fields:
        if isinstance(field.dataType, _COUNTED):
            spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR COLUMNS `{field.name}`")


def _held_statistics(spark: SparkSession, table: str) -> list[tuple[str, int, int, int]]:
    """Column, rows, NULLs and distinct values, as the catalog gives them to the planner."""
    described = {row["col_name"]: row["data_type"] for row in spark.sql(f"DESCRIBE EXTENDED {table}").collect()}
    n_rows = int(re.search(r"(\d+) rows", described["Statistics"])[1])
    found = []
    for field in spark.table(table).schema.fields:
        if isinstance(field.dataType, _COUNTED):
            about = {row["info_name"]: row["info_value"] for row in spark.sql(f"DESCRIBE EXTENDED {table} `{field.name}`").collect()}
            found.append((field.name, n_rows, int(about["num_nulls"]), int(about["distinct_count"])))
    return found


def refresh_planner_statistics(spark: SparkSession, database: str, tables: dict[str, str], parallelism: int = 4) -> DataFrame:
    """Renews the planner's statistics of stored tables, given as names and folders, and returns them:
    ``table_name, column_name, n_rows, n_null, approx_distinct``.

    Each folder is entered in ``database`` of the session's catalog as an external table. Queries that read
    it there, as ``database.name``, are planned from its true row and distinct counts. After a later run
    the name leads to that run's folder and figures. Shapes and nested columns get none.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.conf.set("spark.sql.cbo.planStats.enabled", "true")
    before = spark.conf.get(_ERROR_CONF)
    spark.conf.set(_ERROR_CONF, DISTINCT_ERROR)
    names = {name: f"`{database}`.`{name}`" for name in tables}
    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            list(pool.map(lambda name: _analyze(spark, names[name], tables[name]), tables))
    finally:
        spark.conf.set(_ERROR_CONF, before)
    rows = [(name, *held) for name in tables for held in _held_statistics(spark, names[name])]
    return spark.createDataFrame(rows, "table_name string, column_name string, n_rows long, n_null long, approx_distinct long")
