"""Taking in a feed's downloads one by one, comparing archived ones, and putting one back in service."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from geocurate.operators.changes import feature_changes
from geocurate.operators.merge import merge_layers
from geocurate.operators.schema_check import validate_layer_schemas
from geocurate.operators.snapshots import content_digest, resolve_lineage
from geocurate.plans.curate import publish_curated
from geocurate.plans.publish import Warehouse
from geocurate.schemas import POLYGON_LAYERS, REQUIRED_COLUMNS, SNAPSHOT_LAYERS
from geocurate.sources.archive import archive_snapshot_layers, find_archived_layer, read_archived_layer


def take_in_snapshot(
    layers: dict[str, DataFrame],
    history_folder: str,
    archive_root: str,
    source: str,
    run_ts: dt.datetime,
    required=None,
) -> Row:
    """Records one download of a feed and archives it if it brings new data.

    ``history_folder`` holds the run history, whose rows are only ever added to. A download that lacks
    a required column (``required`` as in :data:`REQUIRED_COLUMNS`, the default) fails: it is recorded
    without a fingerprint and not archived. Nor is one whose content equals the feed's latest
    successful run. The history row comes last, so a run that stops early is repeated under the same
    id. Returns the run's ``run_id, succeeded, changed, data_run_id``. One feed's runs, and runs that
    share a history, follow one another.
    """
    spark = next(iter(layers.values())).sparkSession
    history = spark.read.parquet(history_folder)
    required = {name: (required or REQUIRED_COLUMNS)[name] for name in SNAPSHOT_LAYERS}
    succeeded = validate_layer_schemas(spark, layers, required).where("not ok").isEmpty()
    fingerprint = content_digest(layers) if succeeded else None
    run = {
        "run_id": (history.agg(F.max("run_id")).first()[0] or 0) + 1,
        "source": source,
        "run_ts": run_ts,
        "succeeded": succeeded,
        "fingerprint": fingerprint,
    }
    own_row = spark.createDataFrame([tuple(run.get(name) for name in history.columns)], history.schema)
    known = history.where(F.col("source") == source).unionByName(own_row)
    found = resolve_lineage(known).where(F.col("run_id") == run["run_id"]).select("run_id", "succeeded", "changed", "data_run_id").first()
    if succeeded and found["changed"]:
        archive_snapshot_layers(layers, archive_root, run["run_id"], run_ts)
    own_row.coalesce(1).write.mode("append").parquet(history_folder)
    return found


def _archived_layers(spark: SparkSession, archive_root: str, run_id: int, names: tuple[str, ...]) -> dict[str, DataFrame]:
    missing = [name for name in names if find_archived_layer(spark, archive_root, name, run_id) is None]
    if missing:
        raise LookupError(f"run {run_id} has no archived copy of {missing} in {archive_root}")
    return {name: read_archived_layer(spark, archive_root, name, run_id) for name in names}


def archived_feature_changes(spark: SparkSession, archive_root: str, earlier_run: int, later_run: int) -> DataFrame:
    """Polygons added and removed between two archived runs, per layer and process."""
    before, after = (merge_layers(_archived_layers(spark, archive_root, run, POLYGON_LAYERS)) for run in (earlier_run, later_run))
    return feature_changes(before, after)


def restore_archived_run(
    warehouse: Warehouse,
    archive_root: str,
    history: DataFrame,
    run_id: int,
    event_type: DataFrame,
    dashboard_metadata: DataFrame,
    as_of: dt.date | None = None,
) -> dict[str, DataFrame]:
    """Publishes everything anew from the archived copy that holds a run's data.

    An unchanged run leads to the run whose copy it reuses. All tables and views change with one
    commit, so readers see those of one run; the archive is only read.
    """
    source = history.where(F.col("run_id") == run_id).select("source")
    run = resolve_lineage(history.join(source, "source", "left_semi")).where(F.col("run_id") == run_id).first()
    if run is None or run["data_run_id"] is None:
        raise LookupError(f"the run history leads from run {run_id} to no data")
    layers = _archived_layers(warehouse.spark, archive_root, run["data_run_id"], SNAPSHOT_LAYERS)
    return publish_curated(warehouse, layers, event_type, dashboard_metadata, as_of=as_of)
