"""The history of a table that arrives as full snapshots: which rows it held, and for how long."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocurate.plans.publish import Warehouse

_MODE = "history"


def extend_history(history: Warehouse, snapshot: int, df: DataFrame) -> None:
    """Takes the next snapshot of a table into its history.

    ``history`` is a warehouse of its own for this table. Snapshots are taken in by rising number; one
    that is not above the latest changes nothing, so a repeated call is safe. Rows equal in all
    columns count once, NULL equal to NULL.

    Spells that end with this snapshot are added as a table of their own and never written again;
    only the open ones, the rows of the snapshot itself, are replaced.
    """
    latest = history.latest_commit()
    if latest is not None and latest["run_id"] >= snapshot:
        return
    rows = df.select("*", F.lit(None).cast("int").alias("first_snapshot"), F.lit(True).alias("held"))
    if latest is not None:
        rows = rows.unionByName(history.read("open").withColumn("held", F.lit(False)))
    # Grouping takes NULL as equal to NULL, which a join on the columns would not.
    merged = rows.groupBy(*[f"`{c}`" for c in df.columns]).agg(F.min("first_snapshot").alias("first_snapshot"), F.max("held").alias("held"))
    open_now = merged.where("held").drop("held").withColumn("first_snapshot", F.coalesce("first_snapshot", F.lit(snapshot)))
    tables = {"open": open_now}
    if latest is not None:
        ended = merged.where("not held").drop("held")
        tables[f"ended-{snapshot}"] = ended.withColumn("last_snapshot", F.lit(latest["run_id"]).cast("int"))
    with history.begin() as version:
        version.write_many(tables)
        version.commit(run_id=snapshot, mode=_MODE)


def read_history(history: Warehouse) -> DataFrame:
    """One row per distinct row and unbroken spell of snapshots that held it: its columns,
    first_snapshot and last_snapshot, which is NULL while the latest snapshot holds it."""
    tables = history.current_tables()
    ended = [history.read(name, tables) for name in sorted(tables) if name.startswith("ended-")]
    still_open = history.read("open", tables).withColumn("last_snapshot", F.lit(None).cast("int"))
    return reduce(DataFrame.unionByName, ended, still_open)


def rows_as_of(history: Warehouse, snapshot: int) -> DataFrame:
    """The distinct rows that the table held in one of the snapshots taken in."""
    inside = (F.col("first_snapshot") <= snapshot) & (F.col("last_snapshot").isNull() | (F.col("last_snapshot") >= snapshot))
    return read_history(history).where(inside).drop("first_snapshot", "last_snapshot")
