"""The three published feeds: registry and event charts, and the active-area map.

Each feed is a query over cleaned features and attribute layers, recomputed in full on refresh.
Aggregations run before joins wherever the join only filters, so hot keys (a process holding a
large share of events, a person holding many processes) are combined map-side before any
shuffle, and every join meets at most one row per key on its right side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocurate.schemas import ACTIVE_FLAG


def _register_ids(register: DataFrame) -> DataFrame:
    return register.where(F.col("process_id").isNotNull()).select("process_id").distinct()


def registry_view(register: DataFrame, process_person: DataFrame, person: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Per distinct registered process: ``is_active``, ``n_persons`` (distinct linked persons that
    exist), ``n_features`` and ``total_area_ha`` of its cleaned polygons."""
    status = register.where(F.col("process_id").isNotNull()).groupBy("process_id").agg(
        F.max(F.coalesce(F.col("active_flag") == F.lit(ACTIVE_FLAG), F.lit(False))).alias("is_active")
    )
    links = (
        process_person.where(F.col("person_id").isNotNull())
        .select("process_id", "person_id")
        .distinct()
        .join(person.select("person_id"), "person_id", "left_semi")
        .groupBy("process_id")
        .agg(F.count(F.lit(1)).alias("n_persons"))
    )
    areas = cleaned.where(F.col("process_id").isNotNull()).groupBy("process_id").agg(
        F.count(F.lit(1)).alias("n_features"), F.sum("area_ha").alias("total_area_ha")
    )
    return (
        status.join(links, "process_id", "left")
        .join(areas, "process_id", "left")
        .select(
            "process_id",
            "is_active",
            F.coalesce("n_persons", F.lit(0)).cast("long").alias("n_persons"),
            F.coalesce("n_features", F.lit(0)).cast("long").alias("n_features"),
            "total_area_ha",
        )
    )


def event_view(process_event: DataFrame, register: DataFrame, event_type: DataFrame) -> DataFrame:
    """Events of registered processes per (process, event code): name, count, first and last time."""
    counts = process_event.groupBy("process_id", "event_code").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )
    names = event_type.select("event_code", "event_name")
    return (
        counts.join(_register_ids(register), "process_id", "left_semi")
        .join(names, "event_code", "left")
        .select("process_id", "event_code", "event_name", "n_events", "first_event_ts", "last_event_ts")
    )


def active_map_view(cleaned: DataFrame) -> DataFrame:
    """Cleaned polygons of processes with an active register row; cleaning has left no others, but
    for rows without a process."""
    return cleaned.where(F.col("process_id").isNotNull()).select("layer", "source_oid", "process_id", "area_ha", "shape")


# The same result as a DuckDB SQL statement, for tests, of the event feed.
EVENT_VIEW_SQL = """
SELECT e.process_id, e.event_code, t.event_name, count(*) AS n_events,
       min(e.event_ts) AS first_event_ts, max(e.event_ts) AS last_event_ts
FROM process_event e LEFT JOIN event_type t ON t.event_code = e.event_code
WHERE e.process_id IN (SELECT process_id FROM process_register)
GROUP BY e.process_id, e.event_code, t.event_name
"""


def refresh_view(warehouse, name: str, view: DataFrame) -> DataFrame:
    """Recomputes a stored view in full and publishes it as a new version.

    Returns the stored rows, which the session can also read as a view of that name.
    """
    version = warehouse.begin()
    stored = version.write(name, view)
    version.commit()
    stored.createOrReplaceTempView(name)
    return stored


PUBLISHED_VIEWS = ("registry_view", "event_view", "active_map_view")


def open_published_views(warehouse) -> dict[str, DataFrame]:
    """The three published views by name, all as one run published them."""
    tables = warehouse.tables_published_together(PUBLISHED_VIEWS)
    return {name: warehouse.read(name, tables) for name in PUBLISHED_VIEWS}


def name_published_views(warehouse) -> None:
    """Lets the session read the three views by name as they were last published together."""
    for name, view in open_published_views(warehouse).items():
        view.createOrReplaceTempView(name)
