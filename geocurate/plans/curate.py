"""Curation of one snapshot: the cleaning chain, its reports, and the scheduled run.

Order matters: every audit reads the merged rows before any removal; inactive rows go first,
then duplicates, and only the survivors are repaired and flattened, so two rows that differed
only in Z may end identical.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocurate.functions.geometry import is_well_formed, validity_reason, wkb_ndims
from geocurate.operators.duplicates import audit_duplicates, drop_duplicates_keep_first
from geocurate.operators.geometry import (
    audit_dimensions,
    audit_invalid_geometry,
    dimensions_from_facts,
    fix_geometry,
    invalid_from_facts,
    malformed_from_facts,
    shape_facts,
)
from geocurate.operators.inactive import audit_inactive, drop_inactive
from geocurate.operators.merge import merge_layers
from geocurate.operators.metadata import stamp_metadata
from geocurate.operators.schema_check import require_valid_schemas, validate_layer_schemas
from geocurate.operators.snapshots import resolve_lineage
from geocurate.operators.statistics import analyze_table
from geocurate.plans.publish import Warehouse
from geocurate.plans.views import active_map_view, event_view, name_published_views, registry_view
from geocurate.schemas import POLYGON_LAYERS, SNAPSHOT_LAYERS
from geocurate.session import path_exists
from geocurate.sources.archive import archive_snapshot_layers, find_archived_layer
from geocurate.sources.layers import load_stored_layer, read_layer, read_table


def active_areas_deduplicated(merged: DataFrame, register: DataFrame) -> DataFrame:
    """Merged rows of usable processes, first row of each duplicate group kept; shapes untouched."""
    return drop_duplicates_keep_first(drop_inactive(merged, register))


def clean_features(merged: DataFrame, register: DataFrame) -> DataFrame:
    """Drop inactive processes, drop duplicates, repair invalid shapes, flatten to 2D."""
    return fix_geometry(active_areas_deduplicated(merged, register))


def process_area_totals(deduplicated: DataFrame) -> DataFrame:
    """Per process id: polygon count, distinct layers, and total and largest recorded area."""
    return deduplicated.where(F.col("process_id").isNotNull()).groupBy("process_id").agg(
        F.count(F.lit(1)).alias("n_features"),
        F.count_distinct("layer").alias("n_layers"),
        F.sum("area_ha").alias("total_area_ha"),
        F.max("area_ha").alias("max_area_ha"),
    )


def audit_report(merged: DataFrame, register: DataFrame) -> DataFrame:
    """The four pre-cleaning audits in one table: ``audit, process_id, n_copies, reason, ndims``."""
    null_long, null_str, null_int = F.lit(None).cast("long"), F.lit(None).cast("string"), F.lit(None).cast("int")
    parts = [
        audit_inactive(merged, register).select(
            F.lit("inactive").alias("audit"), "process_id", null_long.alias("n_copies"), null_str.alias("reason"), null_int.alias("ndims")
        ),
        audit_duplicates(merged).select(
            F.lit("duplicate").alias("audit"), "process_id", "n_copies", null_str.alias("reason"), null_int.alias("ndims")
        ),
        audit_invalid_geometry(merged).select(
            F.lit("invalid_geometry").alias("audit"), "process_id", null_long.alias("n_copies"), "reason", null_int.alias("ndims")
        ),
        audit_dimensions(merged).select(
            F.lit("dimensions").alias("audit"), "process_id", null_long.alias("n_copies"), null_str.alias("reason"), "ndims"
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


# Stages of the cleaning accounting, in report order.
ACCOUNTING_STAGES = (
    "merged",
    "after_drop_inactive",
    "after_dedupe",
    "repaired",
    "flattened",
    "malformed",
    "null_process_id",
)


def cleaning_accounting(merged: DataFrame, register: DataFrame) -> DataFrame:
    """``stage, n_rows``: rows merged, left after each removal, and repaired, flattened, malformed
    and NULL-id rows among the survivors. Three aggregations, each a single pass."""
    after_inactive = drop_inactive(merged, register)
    deduped = drop_duplicates_keep_first(after_inactive)
    shape = F.col("shape")
    well = is_well_formed(shape)
    survivors = deduped.agg(
        F.count(F.lit(1)).alias("after_dedupe"),
        F.count(F.when(well & validity_reason(shape).isNotNull(), F.lit(1))).alias("repaired"),
        F.count(F.when(well & (wkb_ndims(shape) > 2), F.lit(1))).alias("flattened"),
        F.count(F.when(shape.isNotNull() & ~well, F.lit(1))).alias("malformed"),
        F.count(F.when(F.col("process_id").isNull(), F.lit(1))).alias("null_process_id"),
    )
    stages = survivors.select(
        F.stack(
            F.lit(5),
            *[x for name in ACCOUNTING_STAGES[2:] for x in (F.lit(name), F.col(name))],
        ).alias("stage", "n_rows")
    )
    head = merged.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("merged").alias("stage"), "n_rows").unionByName(
        after_inactive.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("after_drop_inactive").alias("stage"), "n_rows")
    )
    return head.unionByName(stages.select("stage", F.col("n_rows").cast("long")))


# ---------------------------------------------------------------- runs that write


def load_snapshot(spark: SparkSession, snapshot_dir: str, layers=SNAPSHOT_LAYERS) -> dict[str, DataFrame]:
    """Reads every layer with its declared schema, stopping at the first that fails."""
    return {name: read_layer(spark, snapshot_dir, name) for name in layers}


def curate_changed_snapshot(
    spark: SparkSession,
    snapshot_dir: str,
    warehouse: Warehouse,
    run_id: int | None = None,
    as_of: dt.date | None = None,
) -> dict[str, DataFrame]:
    """The full run for a changed snapshot: checks schemas, loads the nine layers and publishes them
    curated (see :func:`publish_curated`), tagged with ``run_id``.

    If that run already committed in full, nothing is recomputed: a rerun returns the published tables.
    """
    if run_id is not None:
        done = warehouse.find_commit(run_id, mode="full")
        if done is not None:
            name_published_views(warehouse)
            return {name: warehouse.read(name, dict(done["tables"])) for name in done["tables"]}

    layers = {name: load_stored_layer(spark, snapshot_dir, name) for name in SNAPSHOT_LAYERS}
    extra = {"dashboard_metadata": _current_metadata(spark, snapshot_dir, warehouse), "event_type": read_table(spark, snapshot_dir, "event_type")}
    # The columns are checked as stored: reading with declared types would hide a wrong type.
    require_valid_schemas(validate_layer_schemas(spark, {**layers, **extra}))
    loaded = load_snapshot(spark, snapshot_dir)
    return publish_curated(warehouse, loaded, extra["event_type"], extra["dashboard_metadata"], run_id, as_of)


def publish_curated(
    warehouse: Warehouse,
    loaded: dict[str, DataFrame],
    event_type: DataFrame,
    dashboard_metadata: DataFrame,
    run_id: int | None = None,
    as_of: dt.date | None = None,
) -> dict[str, DataFrame]:
    """Curates nine loaded layers and publishes the results as one version.

    Merges the polygon layers, writes the four audit reports and the malformed-shape quarantine (the
    shape reports come from one narrow shape-facts pass), cleans, collects column statistics,
    refreshes the three views and stamps the dashboard dates. Every table is written into a new
    version folder and all of them become visible with one commit. The session can then read the three
    views by name.
    """
    with warehouse.begin() as version:
        out: dict[str, DataFrame] = dict(version.write_many({name: loaded[name] for name in SNAPSHOT_LAYERS}))
        register = out["process_register"]
        merged = version.write("features_merged", merge_layers({n: out[n] for n in POLYGON_LAYERS}))
        out["features_merged"] = merged
        out.update(
            version.write_many(
                {
                    "shape_facts": shape_facts(merged),
                    "audit_inactive": audit_inactive(merged, register),
                    "audit_duplicates": audit_duplicates(merged),
                    "features": clean_features(merged, register),
                    "column_statistics": analyze_table({n: out[n] for n in POLYGON_LAYERS}),
                }
            )
        )
        facts = out["shape_facts"]
        out.update(
            version.write_many(
                {
                    "audit_invalid_geometry": invalid_from_facts(facts),
                    "audit_dimensions": dimensions_from_facts(facts),
                    "quarantine": malformed_from_facts(facts),
                }
            )
        )
        cleaned = out["features"]
        out.update(
            version.write_many(
                {
                    "registry_view": registry_view(register, out["process_person"], out["person"], cleaned),
                    "event_view": event_view(out["process_event"], register, event_type),
                    "active_map_view": active_map_view(cleaned),
                    "dashboard_metadata": stamp_metadata(dashboard_metadata, as_of),
                }
            )
        )
        published = version.commit(run_id=run_id, mode="full")
    name_published_views(warehouse)
    if published != version.tables:
        # Another attempt at this run has committed first.
        return {name: warehouse.read(name, published) for name in published}
    return out


def _current_metadata(spark: SparkSession, snapshot_dir: str, warehouse: Warehouse) -> DataFrame:
    """Dashboard dates as last published, or as delivered with the snapshot before the first run."""
    tables = warehouse.current_tables()
    if "dashboard_metadata" in tables:
        return warehouse.read("dashboard_metadata", tables)
    return read_table(spark, snapshot_dir, "dashboard_metadata")


def curate_snapshot(
    spark: SparkSession,
    snapshot_dir: str,
    manifest: DataFrame,
    warehouse: Warehouse,
    archive_root: str,
    source: str | None = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """One scheduled run for a feed: ``run_id, source, changed, data_run_id, n_clean_rows``.

    The run is the source's latest by (run_ts, run_id); its change flag and data pointer come from
    the run history. A changed run archives its layers and curates in full; an unchanged run keeps
    no copy and only records the pointer. A repeated call does only what is still missing. Every
    call stamps the dashboard dates with ``as_of``. The run's own manifest row comes last, and
    :func:`run_history` returns these rows.
    """
    if source is None:
        source = manifest.agg(F.max_by("source", "run_id")).first()[0]
    lineage = resolve_lineage(manifest.where(F.col("source") == F.lit(source)))
    run = lineage.orderBy(F.col("run_ts").desc(), F.col("run_id").desc()).first()
    record_schema = "run_id long, source string, changed boolean, data_run_id long, n_clean_rows long"
    recorded = warehouse.find_commit(run["run_id"], mode="record")
    if recorded is not None:
        _stamp(spark, snapshot_dir, warehouse, as_of)
        add_to_run_history(warehouse, manifest, run["run_id"])
        return warehouse.read("run_record", dict(recorded["tables"]))

    n_clean = None
    if run["changed"]:
        if any(find_archived_layer(spark, archive_root, name, run["run_id"]) is None for name in SNAPSHOT_LAYERS):
            archive_snapshot_layers(load_snapshot(spark, snapshot_dir), archive_root, run["run_id"], run["run_ts"])
        tables = curate_changed_snapshot(spark, snapshot_dir, warehouse, run["run_id"], as_of)
        n_clean = tables["features"].count()
    _stamp(spark, snapshot_dir, warehouse, as_of)
    version = warehouse.begin()
    record = spark.createDataFrame(
        [(run["run_id"], source, run["changed"], run["data_run_id"], n_clean)], record_schema
    )
    version.write("run_record", record)
    tables = version.commit(run_id=run["run_id"], mode="record")
    add_to_run_history(warehouse, manifest, run["run_id"])
    return warehouse.read("run_record", tables)


def add_to_run_history(warehouse: Warehouse, manifest: DataFrame, run_id: int) -> None:
    """Adds the manifest row of a finished run, unless an earlier attempt has."""
    folder = f"{warehouse.root}/run_history/run_id={run_id}"
    if not path_exists(warehouse.spark, f"{folder}/_SUCCESS"):
        manifest.where(F.col("run_id") == run_id).drop("run_id").write.mode("overwrite").parquet(folder)


def run_history(warehouse: Warehouse) -> DataFrame:
    """The manifest row of every finished run."""
    return warehouse.spark.read.parquet(f"{warehouse.root}/run_history")


def _stamp(spark: SparkSession, snapshot_dir: str, warehouse: Warehouse, as_of: dt.date | None) -> None:
    """Publishes the dashboard dates of a run, unless they are published already."""
    current = _current_metadata(spark, snapshot_dir, warehouse)
    stamped = stamp_metadata(current, as_of)
    if "dashboard_metadata" not in warehouse.current_tables() or not stamped.exceptAll(current).isEmpty():
        version = warehouse.begin()
        version.write("dashboard_metadata", stamped)
        version.commit()
