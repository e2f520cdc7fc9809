"""Bringing the published views up to a new snapshot by rebuilding them only for the processes it affects."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocurate.operators.id_ranges import SUMS, both_sides, differs, row_hashes
from geocurate.operators.merge import merge_layers
from geocurate.plans.curate import clean_features
from geocurate.plans.publish import Warehouse
from geocurate.plans.views import PUBLISHED_VIEWS, active_map_view, event_view, name_published_views, registry_view
from geocurate.schemas import POLYGON_LAYERS

_SOURCES = "view_sources"
# Sums of areas depend on the order of their terms; a difference up to this share is none.
_AREA_TOLERANCE = 1e-9


def _sources(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows and columns of a snapshot that the views are built from, each of one process."""
    person = tables["person"].select("person_id")
    found = {
        "register": tables["process_register"].select("process_id", "active_flag", "request_type_id"),
        "features": merge_layers({name: tables[name] for name in POLYGON_LAYERS}),
        "links": tables["process_person"].select("process_id", "person_id").join(person, "person_id", "left_semi"),
        "events": tables["process_event"].select("process_id", "event_code", "event_ts"),
    }
    return {name: df.where(F.col("process_id").isNotNull()) for name, df in found.items()}


def _by_process(parts: list[DataFrame]) -> DataFrame:
    """``process_id`` with the number of its rows in all parts and the sums of their hashes."""
    rows = [df.select("process_id", F.lit(1).cast("long").alias("n_rows"), *row_hashes(df)) for df in parts]
    return reduce(DataFrame.unionByName, rows).groupBy("process_id").agg(*[F.sum(name).alias(name) for name in SUMS])


def _stored_summary(warehouse: Warehouse, stored: dict[str, str]) -> DataFrame | None:
    """What the published views were built from, by process; None before they are first published.

    If a view was published since without such a summary, every process in the views gets one that
    equals no other, so that all are looked at.
    """
    if not all(name in stored for name in PUBLISHED_VIEWS):
        return None
    names = (*PUBLISHED_VIEWS, _SOURCES)
    if _SOURCES in stored:
        together = warehouse.tables_published_together(names)
        if all(stored[name] == together[name] for name in names):
            return warehouse.read(_SOURCES, stored)
    ids = reduce(DataFrame.union, [warehouse.read(name, stored).select("process_id") for name in PUBLISHED_VIEWS]).distinct()
    return ids.select("process_id", F.lit(-1).cast("long").alias("n_rows"), *[F.lit(0).cast("decimal(38,0)").alias(name) for name in SUMS[1:]])


def _changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """``view, process_id, n_before, n_after`` for each process whose rows in a view differ."""
    exact = after.select(*[c for c in after.columns if c != "total_area_ha"])
    area = F.col("total_area_ha") if "total_area_ha" in after.columns else F.lit(None).cast("double")
    rows = [df.select("process_id", F.lit(1).alias("n_rows"), area.alias("area"), *row_hashes(exact)) for df in (before, after)]
    is_later = F.col("side") == 1
    old, new = F.max(F.when(~is_later, F.col("area"))), F.max(F.when(is_later, F.col("area")))
    moved = F.coalesce(F.abs(new - old) > F.abs(old) * _AREA_TOLERANCE, old.isNull() != new.isNull())
    compared = both_sides(*rows).groupBy("process_id").agg(
        F.count_if(~is_later).alias("n_before"), F.count_if(is_later).alias("n_after"), (differs(SUMS) | moved).alias("differs")
    )
    return compared.where("differs").select(F.lit(name.removesuffix("_view")).alias("view"), "process_id", "n_before", "n_after")


def update_published_views(warehouse: Warehouse, tables: dict[str, DataFrame]) -> DataFrame:
    """Brings the three published views up to the snapshot in ``tables``, and returns what changed:
    ``view, process_id, n_before, n_after``, with the process's rows in that view.

    ``tables`` holds the polygon layers, process_register, process_person, person, process_event and
    event_type. A short summary by process of all that the views are built from is published
    with them. Processes whose summary is still the same are neither cleaned nor joined again: their rows
    are copied, and a view without any change is published as it is stored. The first call
    builds all. The three views become visible together, and the session can read them by name.
    """
    stored = warehouse.current_tables()
    before_summary = _stored_summary(warehouse, stored)
    sources, names = _sources(tables), tables["event_type"].select("event_code", "event_name")
    with warehouse.begin() as version:
        named_events = sources["events"].join(names, "event_code", "left")
        summary = version.write(_SOURCES, _by_process([sources["register"], sources["features"], sources["links"], named_events]))
        compared = both_sides(summary.limit(0) if before_summary is None else before_summary, summary)
        affected = version.write(
            "affected_processes", compared.groupBy("process_id").agg(differs(SUMS).alias("differs")).where("differs").select("process_id")
        )

        now = {name: df.join(affected, "process_id", "left_semi") for name, df in sources.items()}
        cleaned = clean_features(now["features"], now["register"])
        views = {
            "registry_view": registry_view(now["register"], now["links"], tables["person"], cleaned),
            "event_view": event_view(now["events"], now["register"], names),
            "active_map_view": active_map_view(cleaned),
        }
        written = version.write_many({f"{name}_affected": df for name, df in views.items()})
        built = {name: written[f"{name}_affected"] for name in PUBLISHED_VIEWS}
        old = {name: built[name].limit(0) if before_summary is None else warehouse.read(name, stored) for name in PUBLISHED_VIEWS}
        found = [_changes(name, old[name].join(affected, "process_id", "left_semi"), built[name]) for name in PUBLISHED_VIEWS]
        changes = version.write("view_changes", reduce(DataFrame.unionByName, found))

        changed_views = {row["view"] for row in changes.select("view").distinct().collect()}
        for name in PUBLISHED_VIEWS:
            view = name.removesuffix("_view")
            if before_summary is not None and view not in changed_views:
                version.include(name, stored[name])
                continue
            changed = changes.where(F.col("view") == view).select("process_id")
            kept = old[name].join(changed, "process_id", "left_anti")
            version.write(name, kept.unionByName(built[name].join(changed, "process_id", "left_semi")).select(*built[name].columns))
        version.commit()
    name_published_views(warehouse)
    return changes
