"""Whole runs: scheduling decisions, restarts, archives and streams, on copies of small tables."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from geocurate import jobs
from geocurate.plans import curate
from geocurate.plans.publish import Version, Warehouse
from geocurate.schemas import SNAPSHOT_LAYERS
from geocurate.sources import archive
from geocurate.sources.layers import LayerLoadError, read_layer
from geocurate.streaming import event_counts, run_history
from tests.conftest import tables

MANIFEST_SCHEMA = "run_id long, source string, run_ts timestamp_ntz, succeeded boolean, fingerprint string, archive_path string"


@pytest.fixture(scope="module")
def snapshot(spark):
    """A writable copy of the small tables."""
    folder = tempfile.mkdtemp(prefix="geocurate-snap-")
    for name in (*SNAPSHOT_LAYERS, "dashboard_metadata", "event_type", "snapshot_manifest"):
        spark.read.parquet(os.path.join(tables("sf0.001"), f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _manifest(spark, runs):
    return spark.createDataFrame(
        [(rid, "feed", dt.datetime(2024, 5, 1 + rid, 1, 0), ok, fp, f"a/{rid}") for rid, fp, ok in runs], MANIFEST_SCHEMA
    )


def _commits(spark, wh):
    try:
        return spark.read.parquet(wh.commit_log).count()
    except Exception:
        return 0


def _sorted(df):
    return sorted(map(tuple, df.select("layer", "source_oid", "process_id", "area_ha", "shape").collect()))


def test_scheduled_runs(spark, snapshot):
    root = tempfile.mkdtemp(prefix="geocurate-wh-")
    wh = Warehouse(spark, root)
    arch = os.path.join(root, "archive")
    day1, day2, day3 = dt.date(2024, 5, 2), dt.date(2024, 5, 3), dt.date(2024, 5, 4)

    first = curate.curate_snapshot(spark, snapshot, _manifest(spark, [(1, "a", True)]), wh, arch, as_of=day1).first()
    expected_clean = curate.clean_features(jobs._merged(spark, snapshot), jobs._register(spark, snapshot))
    assert (first["run_id"], first["changed"], first["data_run_id"]) == (1, True, 1)
    assert first["n_clean_rows"] == expected_clean.count()
    published = wh.current_tables()
    for name in ("features", "features_merged", "audit_inactive", "audit_duplicates", "audit_invalid_geometry", "audit_dimensions", "quarantine", "column_statistics", "registry_view", "event_view", "active_map_view", "dashboard_metadata", *SNAPSHOT_LAYERS):
        assert name in published, name
    assert _sorted(wh.read("features")) == _sorted(expected_clean)
    stamped = {r["id"]: r["reference_date"] for r in wh.read("dashboard_metadata").collect()}
    assert stamped[1] == day1 and stamped[6] == day1 and 7 not in stamped
    assert archive.read_archived_layer(spark, arch, "active_areas", 1).count() == spark.read.parquet(os.path.join(snapshot, "active_areas.parquet")).count()

    n = _commits(spark, wh)
    again = curate.curate_snapshot(spark, snapshot, _manifest(spark, [(1, "a", True)]), wh, arch, as_of=day1).first()
    assert again == first and _commits(spark, wh) == n

    features_path = wh.current_tables()["features"]
    second = curate.curate_snapshot(spark, snapshot, _manifest(spark, [(1, "a", True), (2, "a", True)]), wh, arch, as_of=day2).first()
    assert (second["run_id"], second["changed"], second["data_run_id"], second["n_clean_rows"]) == (2, False, 1, None)
    assert wh.current_tables()["features"] == features_path
    assert {r["id"]: r["reference_date"] for r in wh.read("dashboard_metadata").collect()}[1] == day2
    assert archive.read_archived_layer(spark, arch, "active_areas", 2).count() == 0

    third = curate.curate_snapshot(
        spark, snapshot, _manifest(spark, [(1, "a", True), (2, "a", True), (3, "b", True)]), wh, arch, as_of=day3
    ).first()
    assert (third["changed"], third["data_run_id"]) == (True, 3)
    assert wh.current_tables()["features"] != features_path


def test_stop_between_curation_and_record(spark, snapshot, monkeypatch):
    root = tempfile.mkdtemp(prefix="geocurate-wh-")
    wh = Warehouse(spark, root)
    arch = os.path.join(root, "archive")
    runs = [(1, "a", True)]
    curate.curate_snapshot(spark, snapshot, _manifest(spark, runs), wh, arch, as_of=dt.date(2024, 5, 2))
    real_commit = Version.commit

    def stop_before_record(self, run_id=None, mode="full"):
        if mode == "record":
            raise RuntimeError("stopped")
        return real_commit(self, run_id, mode)

    runs.append((2, "b", True))
    monkeypatch.setattr(Version, "commit", stop_before_record)
    with pytest.raises(RuntimeError):
        curate.curate_snapshot(spark, snapshot, _manifest(spark, runs), wh, arch, as_of=dt.date(2024, 5, 3))
    monkeypatch.setattr(Version, "commit", real_commit)
    n = _commits(spark, wh)
    again = curate.curate_snapshot(spark, snapshot, _manifest(spark, runs), wh, arch, as_of=dt.date(2024, 5, 3)).first()
    assert (again["run_id"], again["changed"], again["data_run_id"]) == (2, True, 2)
    assert _commits(spark, wh) == n + 1


def test_restart_after_stop_equals_one_run(spark, snapshot, monkeypatch):
    root = tempfile.mkdtemp(prefix="geocurate-wh-")
    wh = Warehouse(spark, root)
    real_write = Version.write

    def stop_at_features(self, name, df):
        if name == "features":
            raise RuntimeError("stopped")
        return real_write(self, name, df)

    monkeypatch.setattr(Version, "write", stop_at_features)
    with pytest.raises(RuntimeError):
        curate.curate_changed_snapshot(spark, snapshot, wh, run_id=7, as_of=dt.date(2024, 1, 2))
    assert wh.latest_commit() is None
    monkeypatch.setattr(Version, "write", real_write)

    done = curate.curate_changed_snapshot(spark, snapshot, wh, run_id=7, as_of=dt.date(2024, 1, 2))
    clean = curate.clean_features(jobs._merged(spark, snapshot), jobs._register(spark, snapshot))
    assert _sorted(done["features"]) == _sorted(clean)
    n = _commits(spark, wh)
    rerun = curate.curate_changed_snapshot(spark, snapshot, wh, run_id=7, as_of=dt.date(2024, 1, 2))
    assert _commits(spark, wh) == n
    assert _sorted(rerun["features"]) == _sorted(clean)


def test_failed_layer_stops_the_load_and_keeps_old_tables(spark, snapshot):
    broken = tempfile.mkdtemp(prefix="geocurate-broken-")
    for name in SNAPSHOT_LAYERS[:4]:
        spark.read.parquet(os.path.join(snapshot, f"{name}.parquet")).write.parquet(os.path.join(broken, f"{name}.parquet"))
    with pytest.raises(LayerLoadError):
        curate.load_snapshot(spark, broken)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="geocurate-wh-"))
    with pytest.raises(LayerLoadError):
        curate.curate_changed_snapshot(spark, broken, wh, run_id=1)
    assert wh.latest_commit() is None


def test_declared_types_are_applied_and_extra_columns_kept(spark, tmp_path):
    path = str(tmp_path / "active_areas.parquet")
    spark.createDataFrame([(1, "P", 2, b"\x01", "x")], "source_oid int, process_id string, area_ha int, shape binary, Extra string").write.parquet(path)
    df = read_layer(spark, str(tmp_path), "active_areas")
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("source_oid", "bigint"),
        ("process_id", "string"),
        ("area_ha", "double"),
        ("shape", "binary"),
        ("Extra", "string"),
    ]


def test_archives_of_one_day_stay_apart(spark, tmp_path):
    root = str(tmp_path / "archive")
    t = dt.datetime(2024, 6, 4, 1, 0)
    a = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    b = spark.createDataFrame([(9,)], "x int")
    archive.archive_layer(a, root, "layer", 10, t)
    archive.archive_layer(b, root, "layer", 11, t.replace(hour=5))
    archive.archive_layer(b, root, "layer", 10, t)
    assert sorted(r["x"] for r in archive.read_archived_layer(spark, root, "layer", 11).collect()) == [9]
    assert sorted(r["x"] for r in archive.read_archived_layer(spark, root, "layer", 10).collect()) == [9]
    archive.archive_layer(a, root, "layer", 10, t)
    assert sorted(r["x"] for r in archive.read_archived_layer(spark, root, "layer", 10).collect()) == [1, 1, 2]
    assert os.path.isdir(os.path.join(root, "layer", "year=2024", "month=06", "day=04", "run_id=11"))


def test_event_stream_counts_late_rows_once(spark, tmp_path):
    events = spark.read.parquet(os.path.join(tables("sf0.01"), "process_event.parquet"))
    src = str(tmp_path / "events")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    parts = events.randomSplit([0.3, 0.3, 0.4], seed=3)
    for part in parts:
        part.coalesce(2).write.mode("append").parquet(src)
        event_counts.run_event_count_stream(spark, src, out, ckpt, compact_every=2).awaitTermination()
        event_counts.run_event_count_stream(spark, src, out, ckpt, compact_every=2).awaitTermination()
    got = event_counts.read_event_counts(spark, out)
    expected = event_counts.monthly_event_counts(event_counts.monthly_partials(events))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert got.agg(F.sum("n_events")).first()[0] == events.count()
    latest = event_counts._latest_compaction(spark, out)
    assert latest is not None
    # Replaying the compacted batch rebuilds its snapshot from older inputs; counts stay the same.
    batch = spark.read.parquet(f"{out}/batch_id={latest}")
    raw = batch.select("process_id", "event_code", F.col("month").cast("timestamp").alias("event_ts"), "n")
    replay = raw.select("process_id", "event_code", "event_ts", F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int"))).alias("_x"))
    replay.drop("_x").write.parquet(str(tmp_path / "replay"))
    event_counts.process_event_batch(spark.read.parquet(str(tmp_path / "replay")), latest, out, compact_every=2)
    again = event_counts.read_event_counts(spark, out)
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0


def test_published_audits_equal_the_audit_operators(spark, snapshot):
    from geocurate.operators import duplicates, geometry, inactive

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="geocurate-wh-"))
    out = curate.curate_changed_snapshot(spark, snapshot, wh, run_id=3, as_of=dt.date(2024, 1, 2))
    merged = jobs._merged(spark, snapshot)
    register = jobs._register(spark, snapshot)
    expected = {
        "audit_inactive": inactive.audit_inactive(merged, register),
        "audit_duplicates": duplicates.audit_duplicates(merged),
        "audit_invalid_geometry": geometry.audit_invalid_geometry(merged),
        "audit_dimensions": geometry.audit_dimensions(merged),
        "quarantine": geometry.malformed_shapes(merged),
    }
    for name, df in expected.items():
        got = wh.read(name)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, df.select(*got.columns).collect())), name
    assert out["audit_invalid_geometry"].count() > 0 and out["audit_dimensions"].count() > 0
