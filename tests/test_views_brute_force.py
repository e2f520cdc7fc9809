"""Dashboard feeds and area totals against plain-Python versions on the odd tables."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from geocurate import jobs
from tests.conftest import tables
from tests.test_duplicates_brute_force import RANK, shape_key

LAYERS = {"active_areas": "active", "available_areas": "available", "leased_areas": "leased"}


def _read(name):
    return pq.read_table(f"{tables('odd')}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def deduplicated():
    register = _read("process_register")
    active = defaultdict(list)
    for r in register:
        if r["process_id"] is not None and r["active_flag"] == "S":
            active[r["process_id"]].append(r["request_type_id"])
    usable = {pid for pid, types in active.items() if all(t is not None for t in types)}
    merged = []
    for name, label in LAYERS.items():
        for r in _read(name):
            merged.append((label, r["source_oid"], r["process_id"], r["area_ha"], r["shape"]))
    kept = [r for r in merged if r[2] is None or r[2] in usable]
    groups = defaultdict(list)
    out = []
    for r in kept:
        if r[2] is None or r[3] is None or r[4] is None:
            out.append(r)
        else:
            groups[(r[2], r[3], shape_key(r[4]))].append(r)
    out.extend(min(g, key=lambda r: (RANK[r[0]], r[1])) for g in groups.values())
    return out, register


def test_process_area_totals(spark, deduplicated):
    rows, _ = deduplicated
    by_pid = defaultdict(list)
    for r in rows:
        if r[2] is not None:
            by_pid[r[2]].append(r)
    got = {r["process_id"]: r for r in jobs.process_area_totals(spark, tables("odd")).collect()}
    assert set(got) == set(by_pid)
    for pid, rs in by_pid.items():
        areas = [r[3] for r in rs if r[3] is not None]
        g = got[pid]
        assert (g["n_features"], g["n_layers"]) == (len(rs), len({r[0] for r in rs}))
        assert g["total_area_ha"] == (pytest.approx(sum(areas)) if areas else None)
        assert g["max_area_ha"] == (max(areas) if areas else None)


def test_registry_view(spark, fresh_warehouse, deduplicated):
    rows, register = deduplicated
    persons = {r["person_id"] for r in _read("person")}
    links = defaultdict(set)
    for r in _read("process_person"):
        if r["person_id"] in persons:
            links[r["process_id"]].add(r["person_id"])
    features = defaultdict(list)
    for r in rows:
        features[r[2]].append(r[3])
    expected = {}
    for r in register:
        pid = r["process_id"]
        prev = expected.get(pid, (False,))[0]
        areas = [a for a in features.get(pid, []) if a is not None]
        expected[pid] = (
            prev or r["active_flag"] == "S",
            len(links.get(pid, ())),
            len(features.get(pid, [])),
            sum(areas) if areas else None,
        )
    jobs.refresh_views(spark, tables("odd"))
    together = jobs._warehouse(spark, tables("odd")).read("registry_view")
    for view in (jobs.refresh_registry_view(spark, tables("odd")), together):
        got = {r["process_id"]: r for r in view.collect()}
        assert set(got) == set(expected)
        for pid, (is_active, n_persons, n_features, total) in expected.items():
            g = got[pid]
            assert (g["is_active"], g["n_persons"], g["n_features"]) == (is_active, n_persons, n_features), pid
            assert g["total_area_ha"] == (pytest.approx(total) if total is not None else None)


def test_active_map_view_rows(spark, fresh_warehouse, deduplicated):
    rows, register = deduplicated
    active = {r["process_id"] for r in register if r["active_flag"] == "S"}
    expected = sorted((r[0], r[1]) for r in rows if r[2] is not None and r[2] in active)
    got = sorted((r["layer"], r["source_oid"]) for r in jobs.refresh_active_map_view(spark, tables("odd")).collect())
    assert got == expected
