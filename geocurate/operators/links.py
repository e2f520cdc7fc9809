"""Ids in the loaded layers that lead nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each linking layer and column, with the table that must hold its values in a column of that name.
LINKS = (
    ("process_person", "process_id", "process_register"),
    ("process_event", "process_id", "process_register"),
    ("process_municipality", "process_id", "process_register"),
    ("process_substance", "process_id", "process_register"),
    ("active_areas", "process_id", "process_register"),
    ("available_areas", "process_id", "process_register"),
    ("leased_areas", "process_id", "process_register"),
    ("process_person", "person_id", "person"),
    ("process_event", "event_code", "event_type"),
)


def broken_links(tables: dict[str, DataFrame]) -> DataFrame:
    """``layer, column_name, value, n_rows, suggested_id`` for each value that its target table lacks.

    Values compare exactly. For a process id, ``suggested_id`` is the id without the spaces around
    it, if the register holds that. Each layer is counted by value first, so a value that many rows
    share crosses the shuffle as a few counts.
    """
    used = reduce(
        DataFrame.unionByName,
        [
            tables[layer]
            .where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count("*").alias("n_rows"))
            .select(F.lit(layer).alias("layer"), F.lit(column).alias("column_name"), "value", "n_rows")
            for layer, column, _ in LINKS
        ],
    )
    targets = reduce(
        DataFrame.unionByName,
        [
            tables[target].select(F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value")).distinct()
            for column, target in dict.fromkeys((column, target) for _, column, target in LINKS)
        ],
    )
    ids = targets.where("column_name = 'process_id'").select("column_name", F.col("value").alias("suggested_id"))
    broken = used.join(targets, ["column_name", "value"], "left_anti").withColumn("trimmed", F.trim("value"))
    suggested = (broken["trimmed"] == ids["suggested_id"]) & (broken["column_name"] == ids["column_name"])
    return broken.join(ids, suggested, "left").select("layer", broken["column_name"], "value", "n_rows", "suggested_id")


# The same result as a DuckDB SQL statement, for tests.
BROKEN_LINKS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{layer}' AS layer, '{column}' AS column_name, CAST({column} AS VARCHAR) AS value, count(*) AS n_rows,
       {f"(SELECT min(r.process_id) FROM process_register r WHERE r.process_id = trim(l.process_id, ' '))" if column == "process_id" else "NULL"} AS suggested_id
FROM {layer} l WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {target} WHERE {column} IS NOT NULL)
GROUP BY {column}"""
    for layer, column, target in LINKS
)
