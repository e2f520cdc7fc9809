"""Physical plans of the read-only jobs: no pair-producing joins, no single-partition windows."""

import pytest

from geocurate import jobs
from geocurate.operators import duplicates, inactive
from tests.conftest import tables

READ_ONLY_JOBS = [
    "active_areas_deduplicated",
    "assign_object_ids",
    "audit_dimensions",
    "audit_duplicates",
    "audit_inactive",
    "audit_invalid_geometry",
    "clean_features",
    "cleaning_accounting",
    "detect_changes",
    "drop_duplicates_keep_first",
    "drop_inactive",
    "duplicate_removals",
    "fix_geometry",
    "flatten_geometry",
    "geometry_issue_summary",
    "inactive_process_summary",
    "locate_run_data",
    "normalize_wkb",
    "process_area_totals",
    "repair_geometry",
    "resolve_lineage",
    "snapshot_run_summary",
    "analyze_table_approx",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _is_partitioned_window(line):
    # "Window [functions], [partition keys], [order]"; a window over one partition omits the keys.
    return line.count("], [") >= 2


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_pairs_and_no_global_window(spark, name):
    plan = _plan(getattr(jobs, name)(spark, tables("sf0.01")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, plan
    for line in plan.splitlines():
        if "Window [" in line and "WindowGroupLimit" not in line:
            assert _is_partitioned_window(line), line


def test_flagship_reads_each_layer_once(spark):
    plan = _plan(jobs.active_areas_deduplicated(spark, tables("sf0.01")))
    for layer in ("active_areas", "available_areas", "leased_areas"):
        assert plan.count(f"{layer}.parquet") == 1, plan
    assert plan.count("process_register.parquet") == 1, plan


def test_polygon_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.audit_inactive(spark, tables("sf0.01")))
    scans = [line for line in plan.splitlines() if "active_areas.parquet" in line and "ReadSchema" in line]
    assert scans, plan
    for line in scans:
        schema = line.split("ReadSchema")[1]
        assert "shape" not in schema and "phase" not in schema, line


def test_global_window_would_be_caught(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    windows = [line for line in _plan(df).splitlines() if "Window [" in line]
    assert windows and not any(_is_partitioned_window(line) for line in windows)


@pytest.mark.parametrize("name", ["audit_inactive", "drop_inactive", "duplicate_removals"])
def test_the_small_side_of_a_join_is_not_multiplied(spark, name):
    # Spark broadcasts it by its size before any multiplication, whole, to the driver and every executor.
    plan = getattr(jobs, name)(spark, tables("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert "sequence(" not in plan, plan


def test_rows_of_one_process_are_split_among_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    features = spark.range(0, 50000, 1, 8).selectExpr(
        "'active' AS layer", "id AS source_oid", "if(id % 10 < 8, 'busy', string(id)) AS process_id", "0.0 * id AS area_ha", "if(id >= 0, X'00', NULL) AS shape"
    )
    register = spark.range(0, 50000, 3).selectExpr("string(id) AS process_id", "'S' AS active_flag", "1 AS request_type_id")
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        for found, n_rows in ((inactive.drop_inactive(features, register), 3334), (duplicates.duplicate_removals(features), 39999)):
            assert len(found.collect()) == n_rows
            assert "skew=true" in _plan(found)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
