"""Faults that only show with several writers, odd schemas, hot keys or changed layers."""

import datetime as dt
import os
import struct
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from geocurate.operators.geometry import fix_geometry
from geocurate.operators.inactive import drop_inactive
from geocurate.operators.merge import assign_object_ids
from geocurate.operators.statistics import analyze_table, analyze_table_approx
from geocurate.plans import curate
from geocurate.plans.publish import Warehouse
from geocurate.schemas import SNAPSHOT_LAYERS
from geocurate.sources import archive
from tests.conftest import tables


@pytest.fixture()
def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="geocurate-wh-"))


def test_commits_at_the_same_time_all_count(spark, warehouse):
    def publish(i):
        version = warehouse.begin()
        version.write(f"table_{i}", spark.range(i + 1))
        version.commit()

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(publish, range(6)))
    assert [warehouse.read(f"table_{i}").count() for i in range(6)] == [1, 2, 3, 4, 5, 6]


def test_two_attempts_at_a_run_leave_one_commit(spark, warehouse):
    first, second = warehouse.begin(), warehouse.begin()
    first.write("t", spark.range(1))
    second.write("t", spark.range(2))
    assert first.commit(run_id=5) == first.tables
    assert second.commit(run_id=5) == first.tables
    assert warehouse.read("t").count() == 1


def test_repaired_shapes_have_two_dimensions(spark):
    # Made-up polygons with Z, M and both: one collapsed to a line, and one with a spike.
    rings = {"line": [(0, 0), (4, 4), (0, 0), (0, 0)], "spike": [(0, 0), (4, 0), (4, 4), (9, 9), (4, 4), (0, 4), (0, 0)]}
    rows = []
    for kind, extra in ((1003, 1), (2003, 1), (3003, 2)):
        for ring in rings.values():
            points = b"".join(struct.pack(f"<{2 + extra}d", *p, *[7.0] * extra) for p in ring)
            rows.append(("active", len(rows), "p", 1.0, bytearray(struct.pack("<BIII", 1, kind, 1, len(ring)) + points)))
    features = spark.createDataFrame(rows, "layer string, source_oid long, process_id string, area_ha double, shape binary")
    kinds = [struct.unpack("<I", r["shape"][1:5])[0] for r in fix_geometry(features).collect()]
    assert len(kinds) == 6 and all(kind < 1000 for kind in kinds)


def test_ids_follow_the_order_for_wide_spans(spark):
    wide = spark.range(0, 300_000, numPartitions=7).select(
        F.element_at(F.array(F.lit("active"), F.lit("leased")), (F.col("id") % 2 + 1).cast("int")).alias("layer"),
        F.xxhash64("id").alias("source_oid"),
    )
    rows = assign_object_ids(wide).orderBy("layer", "source_oid").select("object_id").collect()
    assert [r[0] for r in rows] == list(range(300_000))


def test_a_hot_process_spreads_over_partitions(spark):
    features = spark.range(20_000).select(
        F.lit("active").alias("layer"), F.col("id").alias("source_oid"), F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("process_id")
    )
    register = spark.createDataFrame([("hot", "S", 1)], "process_id string, active_flag string, request_type_id int")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        kept = drop_inactive(features, register)
        sizes = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) == 10_000 and len(sizes) >= 4


def test_archived_runs_keep_their_own_columns_and_emptied_layers(spark):
    root = tempfile.mkdtemp(prefix="geocurate-archive-")
    day = dt.datetime(2024, 5, 2, 1)
    archive.archive_layer(spark.range(3), root, "person", 1, day)
    archive.archive_layer(spark.range(3).withColumn("added", F.lit("x")), root, "person", 2, day)
    assert archive.read_archived_layer(spark, root, "person", 1).columns == ["id"]
    assert archive.read_archived_layer(spark, root, "person", 2).columns == ["id", "added"]
    archive.archive_layer(spark.range(0), root, "person", 1, day)
    assert archive.read_archived_layer(spark, root, "person", 1).count() == 0
    assert archive.read_archived_layer(spark, root, "person", 2).count() == 3


def test_empty_tables_have_statistics(spark):
    empty = {"person": spark.createDataFrame([], "person_id long, name string"), "filled": spark.range(2)}
    rows = {tuple(r) for r in analyze_table(empty).collect()}
    assert rows == {("person", "person_id", 0, 0, 0), ("person", "name", 0, 0, 0), ("filled", "id", 2, 0, 2)}
    assert {tuple(r) for r in analyze_table_approx(empty).collect()} == rows


def test_a_mistyped_column_stops_the_run(spark, warehouse):
    folder = tempfile.mkdtemp(prefix="geocurate-mistyped-")
    for name in (*SNAPSHOT_LAYERS, "dashboard_metadata", "event_type"):
        table = spark.read.parquet(os.path.join(tables("sf0.001"), f"{name}.parquet"))
        if name == "active_areas":
            table = table.withColumn("area_ha", F.col("area_ha").cast("string"))
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    with pytest.raises(Exception, match="area_ha"):
        curate.curate_changed_snapshot(spark, folder, warehouse, run_id=1)
    assert warehouse.latest_commit() is None


def test_a_run_curated_before_gets_its_archive_date_and_manifest_row(spark, warehouse):
    folder, root = tables("sf0.001"), tempfile.mkdtemp(prefix="geocurate-archive-")
    manifest = spark.read.parquet(f"{folder}/snapshot_manifest.parquet").limit(1).withColumn("fingerprint", F.lit("a")).withColumn("succeeded", F.lit(True))
    manifest = spark.createDataFrame(manifest.collect(), manifest.schema)
    run = manifest.first()["run_id"]
    curate.curate_changed_snapshot(spark, folder, warehouse, run, dt.date(2024, 1, 1))
    for day in (dt.date(2024, 1, 2), dt.date(2024, 1, 3)):
        curate.curate_snapshot(spark, folder, manifest, warehouse, root, as_of=day)
        assert {r["id"]: r["reference_date"] for r in warehouse.read("dashboard_metadata").collect()}[1] == day
    assert archive.read_archived_layer(spark, root, "active_areas", run).count() > 0
    assert [r["run_id"] for r in curate.run_history(warehouse).collect()] == [run]
