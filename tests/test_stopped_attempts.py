"""What stopped attempts leave behind, and what readers see after each kind of run."""

import datetime as dt
import os
import tempfile

import pytest

from geocurate.plans import curate
from geocurate.plans.intake import restore_archived_run
from geocurate.plans.publish import Warehouse
from geocurate.plans.views import PUBLISHED_VIEWS, open_published_views
from geocurate.session import path_exists
from geocurate.sources.layers import read_table
from tests.conftest import tables


@pytest.fixture()
def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="geocurate-stopped-"))


def test_clean_up_removes_only_what_stopped_attempts_left(spark, warehouse):
    assert warehouse.clean_up() == {}
    for table in ("t", "t", "other"):
        with warehouse.begin() as published:
            published.write(table, spark.range(3))
            published.commit()
    with pytest.raises(RuntimeError), warehouse.begin() as failed:
        failed.write("t", spark.range(4))
        raise RuntimeError
    at_work = warehouse.begin()
    at_work.write("t", spark.range(5))
    # Stands for the folder of a process that was killed.
    elsewhere = f"{warehouse.root}/versions/of-another-process"
    os.makedirs(elsewhere)
    assert warehouse.clean_up() == {failed.folder: True, elsewhere: False}
    assert not path_exists(spark, failed.folder) and path_exists(spark, elsewhere)
    assert len(os.listdir(f"{warehouse.root}/versions")) == 5
    at_work.commit()
    assert warehouse.read("t").count() == 5

    silent = warehouse.begin()
    silent.write("t", spark.range(6))
    assert silent.folder not in warehouse.clean_up()
    assert warehouse.clean_up(lease=dt.timedelta(seconds=-5))[silent.folder]
    assert warehouse.read("t").count() == 5


def _same_as_published(spark, warehouse):
    published = open_published_views(warehouse)
    for name in PUBLISHED_VIEWS:
        assert spark.table(name).inputFiles() == published[name].inputFiles()
    return spark.table("active_map_view").count()


def test_a_stop_before_the_manifest_row_and_the_named_views(spark, warehouse, monkeypatch):
    folder, archive = tables("sf0.001"), tempfile.mkdtemp(prefix="geocurate-archive-")
    rows = read_table(spark, folder, "snapshot_manifest").limit(1).collect()
    manifest = spark.createDataFrame([r.asDict() | {"succeeded": True} for r in rows], read_table(spark, folder, "snapshot_manifest").schema)
    run = rows[0]["run_id"]

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(curate, "add_to_run_history", stop)
        curate.curate_snapshot(spark, folder, manifest, warehouse, archive)
    assert not path_exists(spark, f"{warehouse.root}/run_history")
    for _ in range(2):
        curate.curate_snapshot(spark, folder, manifest, warehouse, archive)
        assert [r["run_id"] for r in curate.run_history(warehouse).collect()] == [run]
    whole = _same_as_published(spark, warehouse)

    fewer = {n: read_table(spark, folder, n) for n in curate.SNAPSHOT_LAYERS}
    fewer["active_areas"] = fewer["active_areas"].where("source_oid % 2 = 0")
    lookups = [read_table(spark, folder, name) for name in ("event_type", "dashboard_metadata")]
    curate.publish_curated(warehouse, fewer, *lookups)
    assert _same_as_published(spark, warehouse) < whole
    restore_archived_run(warehouse, archive, manifest, run, *lookups)
    assert _same_as_published(spark, warehouse) == whole
