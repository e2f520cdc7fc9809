"""Run-history rules, fingerprints, statistics, dashboard stamps and schema checks on rows built here."""

import datetime as dt

import pytest

from geocurate.operators import metadata, statistics

MANIFEST_SCHEMA = "run_id long, source string, run_ts timestamp_ntz, succeeded boolean, fingerprint string, archive_path string"

# (run_id, fingerprint, succeeded, expected changed, expected data_run_id)
RUNS = [
    (1, "h1", True, True, 1),
    (2, "h1", True, False, 1),
    (3, "h1", True, False, 1),
    (4, "h2", False, True, 4),
    (5, "h2", True, True, 5),
    (6, "h1", True, True, 6),
    (7, "h3", False, True, 7),
    (8, "h1", True, False, 6),
    (9, None, True, True, 9),
    (10, "h1", True, True, 10),
    (11, "h1", True, False, 10),
]


def _manifest(spark, runs=RUNS, source="feed"):
    start = dt.datetime(2024, 1, 30, 1, 0)
    rows = [
        (rid, source, start + dt.timedelta(days=2 * rid), ok, fp, f"{source}/{rid}") for rid, fp, ok, *_ in runs
    ]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


TABLE_SCHEMA = "k string, v double, b binary, t timestamp_ntz"


ROWS = [
    ("a", 1.0, b"x", dt.datetime(2024, 1, 1, 0, 0, 0, 1)),
    ("b", None, b"", None),
    ("", 2.5, None, dt.datetime(2024, 1, 1)),
    ("a", 1.0, b"x", dt.datetime(2024, 1, 1, 0, 0, 0, 1)),
]


def test_statistics_match_brute_force(spark):
    rows = [
        ("a", 1.0, b"x", dt.datetime(2024, 1, 1)),
        ("a", -0.0, b"x", dt.datetime(2024, 1, 1, 0, 0, 0, 5)),
        (None, 0.0, b"y", None),
        ("A", None, None, dt.datetime(2024, 1, 1)),
    ]
    df = spark.createDataFrame(rows, TABLE_SCHEMA)
    got = {r["column_name"]: (r["n_rows"], r["n_null"], r["n_distinct"]) for r in statistics.analyze_table({"t": df}).collect()}
    assert got == {"k": (4, 1, 2), "v": (4, 1, 2), "b": (4, 1, 2), "t": (4, 1, 2)}
    approx = {r["column_name"]: r["approx_distinct"] for r in statistics.analyze_table_approx({"t": df}).collect()}
    assert approx == {"k": 2, "v": 2, "b": 2, "t": 2}


def test_all_null_column_has_no_distinct_values(spark):
    df = spark.createDataFrame([(None,), (None,)], "k string")
    assert statistics.analyze_table({"t": df}).first()["n_distinct"] == 0
    assert statistics.analyze_table_approx({"t": df}).first()["approx_distinct"] == 0


def test_stamp_metadata(spark):
    old = dt.date(2020, 1, 1)
    rows = [(i, f"card {i}", old) for i in (1, 2, 3, 4, 5, 6, 8)] + [(9, "card 9", None)]
    df = spark.createDataFrame(rows, "id int, card string, reference_date date")
    as_of = dt.date(2024, 1, 31)
    once = metadata.stamp_metadata(df, as_of)
    got = {r["id"]: r["reference_date"] for r in once.collect()}
    assert got == {1: as_of, 2: old, 3: old, 4: old, 5: old, 6: as_of, 8: old, 9: None}
    assert sorted(map(tuple, metadata.stamp_metadata(once, as_of).collect())) == sorted(map(tuple, once.collect()))
