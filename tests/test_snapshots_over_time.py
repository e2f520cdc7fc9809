"""Rows archived once, deliveries compared by id ranges, and table histories, against direct versions."""

import random
from collections import Counter

import pytest

from geocurate.operators.id_ranges import changed_ranges, compare_ranges, summarize_ranges
from geocurate.plans.publish import Warehouse
from geocurate.plans.table_history import extend_history, read_history, rows_as_of
from geocurate.sources import row_archive
from geocurate.sources.layers import read_table
from geocurate.sources.row_archive import archive_rows, read_archived_rows
from tests.conftest import tables

SCHEMA = "id long, name string, size double, shape binary"


def random_rows(seed, n):
    """Made-up rows with repeats, NULLs, and values that are easily taken for each other."""
    pick = random.Random(seed)
    names, sizes, shapes = ["", "1:", "a", "A", "a ", None], [0.0, -0.0, 1.5, None], [b"", b"1:", b"\x00\xff", None]
    return [(pick.choice([1, 2, 11, None]), pick.choice(names), pick.choice(sizes), pick.choice(shapes)) for _ in range(n)]


def as_text(rows):
    return Counter(repr(tuple(bytes(v) if isinstance(v, bytearray) else v for v in r)) for r in rows)


def test_snapshots_read_back_and_share_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(row_archive, "COPIES_AT_ONCE", 3)
    archive = Warehouse(spark, str(tmp_path))
    snapshots = {1: random_rows(1, 300), 2: random_rows(2, 40), 3: [], 4: random_rows(1, 300) + [(7, "new", 0.0, None)] * 10}
    known = set()
    for number, rows in snapshots.items():
        added = archive_rows(archive, number, {"areas": spark.createDataFrame(rows, SCHEMA)})
        assert added == {"areas": len(set(as_text(rows)) - known)}
        known |= set(as_text(rows))
    assert archive_rows(archive, 1, {"areas": spark.createDataFrame(snapshots[1], SCHEMA)}) == {"areas": 0}
    for number, rows in snapshots.items():
        found = read_archived_rows(archive, number, "areas")
        assert found.columns == ["id", "name", "size", "shape"]
        assert as_text(found.collect()) == as_text(rows)


def test_a_layer_with_other_columns_keeps_them(spark, tmp_path):
    archive = Warehouse(spark, str(tmp_path))
    archive_rows(archive, 1, {"areas": spark.createDataFrame([(1, "a")], "id long, name string")})
    archive_rows(archive, 2, {"areas": spark.createDataFrame([(1, 2)], "id long, digest int")})
    assert [r.asDict() for r in read_archived_rows(archive, 1, "areas").collect()] == [{"id": 1, "name": "a"}]
    assert [r.asDict() for r in read_archived_rows(archive, 2, "areas").collect()] == [{"id": 1, "digest": 2}]


def test_layers_of_odd_tables_read_back(spark, tmp_path):
    archive = Warehouse(spark, str(tmp_path))
    layers = {name: read_table(spark, tables("odd"), name) for name in ("active_areas", "process_event", "process_register")}
    archive_rows(archive, 1, layers)
    for name, df in layers.items():
        assert as_text(read_archived_rows(archive, 1, name).collect()) == as_text(df.collect())


@pytest.mark.parametrize("seed", range(3))
def test_changed_ranges_match_a_direct_comparison(spark, seed):
    pick = random.Random(seed)
    before = {i: (i, pick.choice(["a", None]), pick.choice([0.0, 1.0]), b"x") for i in pick.sample(range(-50, 900), 300)}
    after = {i: r for i, r in before.items() if pick.random() > 0.02}
    after |= {i: (i, "b", None, b"x") for i in pick.sample(range(900), 9)}
    expected = {}
    for i in before.keys() | after.keys():
        counts = expected.setdefault(i // 64 * 64, [0, 0, 0, 0, 0])
        changed = i in before and i in after and before[i] != after[i]
        for k, counted in enumerate((i in before, i in after, i not in after, i not in before, changed)):
            counts[k] += counted
    expected = {first: tuple(c) for first, c in expected.items() if any(c[2:])}
    sides = [spark.createDataFrame(list(rows.values()), SCHEMA) for rows in (before, after)]
    ranges = changed_ranges(*[summarize_ranges(df, "id") for df in sides])
    found = {r[0]: tuple(r)[1:] for r in compare_ranges(*sides, ranges, "id").collect()}
    assert found == expected
    assert changed_ranges(*[summarize_ranges(df, "id") for df in (sides[0], sides[0].repartition(3))]).isEmpty()


def test_history_gives_every_snapshot_back(spark, tmp_path):
    history = Warehouse(spark, str(tmp_path))
    schema = "process string, flag string, kind int"
    pick = random.Random(5)
    every = [(p, f, k) for p in ("a", "A", None) for f in ("S", None) for k in (1, None)]
    snapshots = {n: [r for r in every if pick.random() < 0.6] * 2 for n in (1, 2, 5, 6)}
    for number, rows in snapshots.items():
        extend_history(history, number, spark.createDataFrame(rows, schema))
    extend_history(history, 5, spark.createDataFrame([], schema))

    numbers, expected = list(snapshots), set()
    for row in every:
        held = [row in snapshots[n] for n in numbers]
        for i, first in enumerate(numbers):
            if held[i] and not (i and held[i - 1]):
                gone = next((j for j in range(i, len(numbers)) if not held[j]), None)
                expected.add((*row, first, None if gone is None else numbers[gone - 1]))
    found = [tuple(r) for r in read_history(history).collect()]
    assert len(found) == len(expected) and set(found) == expected
    for number, rows in snapshots.items():
        assert sorted(map(repr, map(tuple, rows_as_of(history, number).collect()))) == sorted(map(repr, set(rows)))


@pytest.mark.parametrize("few", [0, 100])
def test_known_rows_are_neither_stored_nor_joined_twice(spark, fresh_warehouse, monkeypatch, few):
    monkeypatch.setattr(row_archive, "FEW_DIGESTS", few)
    archive = Warehouse(spark, f"{fresh_warehouse}/rows-{few}")
    snapshots = {1: [(1, "a"), (1, "a"), (2, None)], 2: [(1, "a"), (3, "c"), (3, "c"), (4, "d")], 3: [(4, "d"), (2, None), (2, None)]}
    frames = {n: spark.createDataFrame(rows, "id long, name string") for n, rows in snapshots.items()}
    assert [archive_rows(archive, n, {"areas": df})["areas"] for n, df in frames.items()] == [2, 2, 0]
    assert sum("areas-rows-" in name for name in archive.current_tables()) == 2
    for n, df in frames.items():
        found = read_archived_rows(archive, n, "areas")
        assert sorted(map(tuple, found.collect()), key=str) == sorted(snapshots[n], key=str)
        assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
