"""Downloads taken in, compared and restored, and the views as a dashboard reads them."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from geocurate import jobs
from geocurate.operators.changes import feature_changes
from geocurate.plans.intake import archived_feature_changes, restore_archived_run, take_in_snapshot
from geocurate.plans.publish import Warehouse
from geocurate.plans.views import open_published_views
from geocurate.schemas import POLYGON_LAYERS, SNAPSHOT_LAYERS
from geocurate.sources.layers import read_table
from tests import wkb
from tests.conftest import tables

RUN_TS = dt.datetime(2030, 1, 1)


def _box(x, y, width, height):
    return [(x, y), (x + width, y), (x + width, y + height), (x, y + height), (x, y)]


def test_changes_count_repeated_content(spark):
    schema = "layer string, source_oid long, process_id string, area_ha double, shape binary"
    before = [("active", 1, "A", 1.0, wkb.SQUARE), ("active", 2, "A", 1.0, wkb.SQUARE), ("active", 3, None, None, None), ("leased", 4, "B", 2.0, wkb.TRUNCATED)]
    after = [("active", 9, "A", 1.0, wkb.SQUARE_BE), ("active", 8, "A", 1.5, wkb.SQUARE), ("active", 7, None, None, None), ("active", 6, None, None, None), ("leased", 5, "B", 2.0, wkb.TRUNCATED)]
    got = feature_changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema))
    assert sorted(map(tuple, got.collect()), key=str) == [("active", "A", 2, 2, 1, 1), ("active", None, 1, 2, 1, 0)]


def test_intake_and_restore(spark, fresh_warehouse):
    folder = tables("sf0.001")
    given = {name: read_table(spark, folder, name) for name in SNAPSHOT_LAYERS}
    fewer = given | {name: given[name].where("source_oid % 7 != 0") for name in POLYGON_LAYERS}
    history, archive = f"{fresh_warehouse}/history", f"{fresh_warehouse}/archive"
    manifest = read_table(spark, folder, "snapshot_manifest")
    manifest.write.parquet(history)
    lacking = given | {"person": given["person"].drop("name")}
    runs = [take_in_snapshot(layers, history, archive, "feed", RUN_TS + dt.timedelta(days=i)) for i, layers in enumerate((fewer, fewer, lacking, given))]
    assert [r["succeeded"] for r in runs] == [True, True, False, True]
    assert [r["changed"] for r in runs] == [True, False, True, True]
    assert runs[1]["data_run_id"] == runs[0]["run_id"]
    known = spark.read.parquet(history)
    assert known.count() == manifest.count() + 4 and manifest.exceptAll(known).isEmpty()
    with pytest.raises(LookupError):
        archived_feature_changes(spark, archive, runs[2]["run_id"], runs[3]["run_id"])
    totals = archived_feature_changes(spark, archive, runs[0]["run_id"], runs[3]["run_id"]).agg(F.sum("n_added"), F.sum("n_removed")).first()
    assert tuple(totals) == (sum(given[name].where("source_oid % 7 = 0").count() for name in POLYGON_LAYERS), 0)

    warehouse = Warehouse(spark, f"{fresh_warehouse}/tables")
    lookups = [read_table(spark, folder, name) for name in ("event_type", "dashboard_metadata")]
    for _ in range(2):
        restore_archived_run(warehouse, archive, known, runs[1]["run_id"], *lookups)
        published = warehouse.read("features")
        assert published.where("source_oid % 7 = 0").isEmpty() and not published.isEmpty()
        assert warehouse.read("features_merged").count() == sum(fewer[name].count() for name in POLYGON_LAYERS)


def test_views_are_read_from_one_run(spark, fresh_warehouse):
    folder = tables("sf0.001")
    facts = jobs.read_published_views(spark, folder)
    warehouse = jobs._warehouse(spark, folder)
    views = open_published_views(warehouse)
    # A later run that has published only one of the views must not be mixed in.
    version = warehouse.begin()
    version.write("event_view", views["event_view"].limit(0))
    version.commit()
    assert open_published_views(warehouse)["event_view"].count() == views["event_view"].count() > 0
    sums = facts.agg(F.count("*"), F.sum("n_events"), F.sum("n_map_polygons")).first()
    assert tuple(sums) == (views["registry_view"].count(), views["event_view"].agg(F.sum("n_events")).first()[0], views["active_map_view"].count())
    assert facts.where("not is_active and n_map_polygons > 0").isEmpty()
