"""Ready-to-run jobs over a folder of snapshot tables.

Each job takes a Spark session and the folder holding the tables (``<name>.parquet``) and returns
a DataFrame. Jobs that publish tables write under the session's curated-table warehouse (see
:mod:`geocurate.session`), in a folder specific to the input folder, and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocurate.operators import (
    duplicates,
    geometry,
    inactive,
    links,
    merge,
    metadata,
    overlaps,
    phases,
    schema_check,
    snapshots,
    statistics,
)
from geocurate.plans import curate, reports, views
from geocurate.plans.planner_statistics import refresh_planner_statistics as renew_planner_statistics
from geocurate.plans.publish import Warehouse
from geocurate.schemas import POLYGON_LAYERS, SNAPSHOT_LAYERS
from geocurate.session import input_tag, warehouse_root
from geocurate.sources import archive
from geocurate.sources.layers import read_layer, read_polygon_layers, read_table


def _merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.merge_layers(read_polygon_layers(spark, tables_dir))


def _register(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_layer(spark, tables_dir, "process_register")


def _warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse(spark, f"{warehouse_root(spark)}/{input_tag(tables_dir)}")


def _archive_root(spark: SparkSession, tables_dir: str) -> str:
    return f"{warehouse_root(spark)}/{input_tag(tables_dir)}/archive"


def _polygon_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in POLYGON_LAYERS}


# ---------------------------------------------------------------- merged rows and their ids


def merge_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged feature table, replaced in full in the warehouse."""
    version = _warehouse(spark, tables_dir).begin()
    out = version.write("features_merged", _merged(spark, tables_dir))
    version.commit()
    return out


def assign_object_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.assign_object_ids(_merged(spark, tables_dir)).select("layer", "source_oid", "object_id")


# ---------------------------------------------------------------- inactive processes


def audit_inactive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inactive.audit_inactive(_merged(spark, tables_dir), _register(spark, tables_dir))


def drop_inactive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inactive.drop_inactive(_merged(spark, tables_dir), _register(spark, tables_dir))


def inactive_process_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inactive.inactive_process_summary(_merged(spark, tables_dir), _register(spark, tables_dir))


# ---------------------------------------------------------------- duplicates


def audit_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicates.audit_duplicates(_merged(spark, tables_dir))


def drop_duplicates_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicates.drop_duplicates_keep_first(_merged(spark, tables_dir))


def duplicate_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicates.duplicate_removals(_merged(spark, tables_dir))


def active_areas_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which polygons belong to active processes, with duplicates removed?"""
    return curate.active_areas_deduplicated(_merged(spark, tables_dir), _register(spark, tables_dir))


def process_area_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.process_area_totals(active_areas_deduplicated(spark, tables_dir))


# ---------------------------------------------------------------- geometry


def audit_invalid_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geometry.audit_invalid_geometry(_merged(spark, tables_dir))


def audit_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geometry.audit_dimensions(_merged(spark, tables_dir))


def repair_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geometry.repair_geometry(_merged(spark, tables_dir))


def repair_geometry_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geometry.repair_geometry(_merged(spark, tables_dir), method="structure")


def flatten_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geometry.flatten_geometry(_merged(spark, tables_dir))


def fix_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geometry.fix_geometry(_merged(spark, tables_dir))


def normalize_wkb(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geometry.normalize_shapes(_merged(spark, tables_dir)).select("layer", "source_oid", "shape", "normalized")


def geometry_issue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geometry.geometry_issue_summary(_merged(spark, tables_dir))


def quarantine_malformed_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed shapes, also written to the warehouse's quarantine table."""
    version = _warehouse(spark, tables_dir).begin()
    out = version.write("quarantine", geometry.malformed_shapes(_merged(spark, tables_dir)))
    version.commit()
    return out


# ---------------------------------------------------------------- cleaning chain and reports


def clean_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.clean_features(_merged(spark, tables_dir), _register(spark, tables_dir))


def audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four audits in one table, written to the warehouse; findings never stop the run."""
    version = _warehouse(spark, tables_dir).begin()
    out = version.write("audit_report", curate.audit_report(_merged(spark, tables_dir), _register(spark, tables_dir)))
    version.commit()
    return out


def cleaning_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.cleaning_accounting(_merged(spark, tables_dir), _register(spark, tables_dir))


# ---------------------------------------------------------------- statistics


def analyze_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact column statistics of the polygon layers, stored beside the tables."""
    version = _warehouse(spark, tables_dir).begin()
    out = version.write("column_statistics", statistics.analyze_table(_polygon_tables(spark, tables_dir)))
    version.commit()
    return out


def analyze_table_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.analyze_table_approx(_polygon_tables(spark, tables_dir))


# ---------------------------------------------------------------- run history


def _manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "snapshot_manifest")


def fingerprint_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content fingerprints of the nine layers, stored with the snapshot."""
    tables = {name: read_table(spark, tables_dir, name) for name in SNAPSHOT_LAYERS}
    version = _warehouse(spark, tables_dir).begin()
    out = version.write("fingerprints", snapshots.fingerprint_snapshot(tables))
    version.commit()
    return out


def snapshot_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SHA-256 of every Parquet file delivered in the snapshot folder, as a sidecar digest would hold."""
    return snapshots.file_digests(spark, tables_dir, "*.parquet")


def detect_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.detect_changes(_manifest(spark, tables_dir)).select("run_id", "source", "baseline_run_id", "changed")


def resolve_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.resolve_lineage(_manifest(spark, tables_dir)).select("run_id", "source", "changed", "data_run_id")


def locate_run_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.locate_run_data(_manifest(spark, tables_dir))


def snapshot_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.snapshot_run_summary(_manifest(spark, tables_dir))


def archive_snapshot(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Files the nine layers under the run's date and id (default: the largest run id)."""
    manifest = _manifest(spark, tables_dir)
    if run_id is None:
        run = manifest.orderBy(F.col("run_id").desc()).select("run_id", "run_ts").first()
    else:
        run = manifest.where(F.col("run_id") == F.lit(run_id)).select("run_id", "run_ts").first()
    if run is None:
        raise ValueError(f"run {run_id} is not in the run history of {tables_dir}")
    root = _archive_root(spark, tables_dir)
    year, month, day = archive.run_date_parts(run["run_ts"])
    archive.archive_snapshot_layers(
        {name: read_table(spark, tables_dir, name) for name in SNAPSHOT_LAYERS}, root, run["run_id"], run["run_ts"]
    )
    rows = [(name, run["run_id"], year, month, day) for name in SNAPSHOT_LAYERS]
    schema = "layer string, run_id long, year string, month string, day string"
    written = spark.createDataFrame(rows, schema)
    counts = [
        archive.read_archived_layer(spark, root, name, run["run_id"]).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("layer"), "n_rows"
        )
        for name in SNAPSHOT_LAYERS
    ]
    total = counts[0]
    for c in counts[1:]:
        total = total.unionByName(c)
    return written.join(total, "layer")


# ---------------------------------------------------------------- loading and publishing


def validate_layer_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("process_register", "process_event", *POLYGON_LAYERS, "dashboard_metadata")
    return schema_check.validate_layer_schemas(spark, {n: read_table(spark, tables_dir, n) for n in names})


def ingest_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the nine layers in order and publishes them together; stops at the first failure."""
    warehouse = _warehouse(spark, tables_dir)
    version = warehouse.begin()
    # One after the other, so that no layer starts after one that fails.
    written = {name: version.write(name, read_layer(spark, tables_dir, name)) for name in SNAPSHOT_LAYERS}
    version.commit()
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("layer"), F.lit(pos).cast("int").alias("position"), "n_rows"
        )
        for pos, (name, df) in enumerate(written.items(), start=1)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stamp_metadata(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Stamps the dashboard dates and publishes them as a new version."""
    version = _warehouse(spark, tables_dir).begin()
    out = version.write(
        "dashboard_metadata", metadata.stamp_metadata(read_table(spark, tables_dir, "dashboard_metadata"), as_of)
    )
    version.commit()
    return out


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.clean_features(_merged(spark, tables_dir), _register(spark, tables_dir))


def refresh_registry_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = curate.active_areas_deduplicated(_merged(spark, tables_dir), _register(spark, tables_dir))
    view = views.registry_view(
        _register(spark, tables_dir), read_table(spark, tables_dir, "process_person"), read_table(spark, tables_dir, "person"), cleaned
    )
    return _publish_one(spark, tables_dir, "registry_view", view)


def refresh_event_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = views.event_view(
        read_layer(spark, tables_dir, "process_event"), _register(spark, tables_dir), read_table(spark, tables_dir, "event_type")
    )
    return _publish_one(spark, tables_dir, "event_view", view)


def refresh_active_map_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = views.active_map_view(_cleaned(spark, tables_dir))
    return _publish_one(spark, tables_dir, "active_map_view", view)


def _publish_one(spark: SparkSession, tables_dir: str, name: str, df: DataFrame) -> DataFrame:
    return views.refresh_view(_warehouse(spark, tables_dir), name, df)


def refresh_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refreshes the three views in one version, so readers never see views of different runs."""
    register = _register(spark, tables_dir)
    merged = _merged(spark, tables_dir)
    version = _warehouse(spark, tables_dir).begin()
    cleaned = version.write("features", curate.clean_features(merged, register))
    # Repair and flattening keep rows, ids and areas, so the stored cleaned table stands in for
    # the deduplicated rows the registry feed counts.
    stored = version.write_many(
        {
            "registry_view": views.registry_view(
                register, read_table(spark, tables_dir, "process_person"), read_table(spark, tables_dir, "person"), cleaned
            ),
            "event_view": views.event_view(
                read_layer(spark, tables_dir, "process_event"), register, read_table(spark, tables_dir, "event_type")
            ),
            "active_map_view": views.active_map_view(cleaned),
        }
    )
    version.commit()
    views.name_published_views(_warehouse(spark, tables_dir))
    written = {"registry": stored["registry_view"], "event": stored["event_view"], "active_map": stored["active_map_view"]}
    out = None
    for name, df in written.items():
        part = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("view"), "n_rows")
        out = part if out is None else out.unionByName(part)
    return out


def read_published_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the three views, then opens them by name as a dashboard does and puts each process's
    facts side by side."""
    refresh_views(spark, tables_dir)
    return reports.dashboard_facts(**views.open_published_views(_warehouse(spark, tables_dir)))


# ---------------------------------------------------------------- whole runs


def _latest_run_id(spark: SparkSession, tables_dir: str) -> int:
    return _manifest(spark, tables_dir).agg(F.max("run_id")).first()[0]


def curate_changed_snapshot(spark: SparkSession, tables_dir: str, run_id: int | None = None, as_of=None) -> DataFrame:
    """Full curation of the snapshot for ``run_id`` (default: the latest); returns the cleaned table."""
    run_id = _latest_run_id(spark, tables_dir) if run_id is None else run_id
    tables = curate.curate_changed_snapshot(spark, tables_dir, _warehouse(spark, tables_dir), run_id, as_of)
    return tables["features"]


def refresh_planner_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curates the latest run unless that is done, then renews the planner's statistics of its nine layers
    and of the cleaned table, which queries find as ``cleaned``."""
    curate_changed_snapshot(spark, tables_dir)
    published = _warehouse(spark, tables_dir).tables_published_together((*SNAPSHOT_LAYERS, "features"))
    tables = {name: published[name] for name in SNAPSHOT_LAYERS} | {"cleaned": published["features"]}
    return renew_planner_statistics(spark, f"curated_{input_tag(tables_dir)}", tables)


def rerun_after_stop(spark: SparkSession, tables_dir: str, run_id: int | None = None, as_of=None) -> DataFrame:
    """Restarts or repeats a run: a completed run is returned as published. A stopped one is redone in a
    fresh version, what it left is removed, and its manifest row is added last."""
    run_id = _latest_run_id(spark, tables_dir) if run_id is None else run_id
    warehouse = _warehouse(spark, tables_dir)
    warehouse.clean_up()
    cleaned = curate_changed_snapshot(spark, tables_dir, run_id, as_of)
    curate.add_to_run_history(warehouse, _manifest(spark, tables_dir), run_id)
    return cleaned


def curate_snapshot(spark: SparkSession, tables_dir: str, source: str | None = None, as_of=None) -> DataFrame:
    """One scheduled run of a feed: decide changed or unchanged, then curate or record a pointer."""
    return curate.curate_snapshot(
        spark,
        tables_dir,
        _manifest(spark, tables_dir),
        _warehouse(spark, tables_dir),
        _archive_root(spark, tables_dir),
        source,
        as_of,
    )



# ---------------------------------------------------------------- streams


def _stream_root(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    from geocurate.session import checkpoint_root

    output = f"{warehouse_root(spark)}/{input_tag(tables_dir)}/streams/{name}"
    # The checkpoint is tied to both the input and the output it has fed.
    return output, f"{checkpoint_root(spark)}/{input_tag(tables_dir, output)}/{name}"


def detect_changes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads the run history as a stream until caught up, then returns every flagged run."""
    from geocurate.sources.layers import table_path
    from geocurate.streaming.run_history import read_change_flags, run_change_stream

    output, checkpoint = _stream_root(spark, tables_dir, "run_changes")
    run_change_stream(spark, table_path(tables_dir, "snapshot_manifest"), output, checkpoint).awaitTermination()
    return read_change_flags(spark, output)


def event_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads the event layer as a stream until caught up, then returns monthly counts per process."""
    from geocurate.sources.layers import table_path
    from geocurate.streaming.event_counts import read_event_counts, run_event_count_stream

    output, checkpoint = _stream_root(spark, tables_dir, "event_counts")
    run_event_count_stream(spark, table_path(tables_dir, "process_event"), output, checkpoint).awaitTermination()
    return read_event_counts(spark, output)


# ---------------------------------------------------------------- follow-up reports


def register_flag_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register rows whose flag differs from S or N only in case or spaces."""
    return reports.register_flag_variants(_register(spark, tables_dir), _merged(spark, tables_dir))


def municipality_area_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked and active processes and active area share per municipality."""
    return reports.municipality_area_shares(read_table(spark, tables_dir, "process_municipality"), _register(spark, tables_dir))


def process_substance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Substance codes, names and uses per process, with the process's curation status."""
    return reports.process_substance_summary(read_table(spark, tables_dir, "process_substance"), _register(spark, tables_dir))


def person_portfolios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each person or company has in the register, per role."""
    return reports.person_portfolios(
        read_table(spark, tables_dir, "person"),
        read_table(spark, tables_dir, "process_person"),
        _register(spark, tables_dir),
        active_areas_deduplicated(spark, tables_dir),
    )


def process_phase_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each process stayed in each phase."""
    return phases.phase_history(read_table(spark, tables_dir, "process_event"), read_table(spark, tables_dir, "event_type"))


def phase_counts_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many processes were in each phase at every month's end, as known today and as known then."""
    return phases.phase_counts(read_table(spark, tables_dir, "process_event"), read_table(spark, tables_dir, "event_type"))


def audit_broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids in the layers that lead to no register row, person or event type."""
    names = {name for layer, _, target in links.LINKS for name in (layer, target)}
    return links.broken_links({name: read_table(spark, tables_dir, name) for name in names})


def offered_area_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas on offer that polygons of active processes still cover.

    Both sides are repaired once and stored, since the bounds, the pairs and the shapes read them.
    """
    merged = _merged(spark, tables_dir)
    active = merged.where("layer = 'active' and process_id is not null")
    version = _warehouse(spark, tables_dir).begin()
    sides = version.write_many(
        {
            "offered": geometry.fix_geometry(merged.where("layer = 'available'")),
            "held": geometry.fix_geometry(inactive.drop_inactive(active, _register(spark, tables_dir))),
        }
    )
    return overlaps.offered_area_conflicts(sides["offered"], sides["held"])
