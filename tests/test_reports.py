"""Follow-up reports against plain-Python versions on the odd tables."""

import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from geocurate import jobs
from tests.conftest import tables


def _read(name):
    return pq.read_table(f"{tables('odd')}/{name}.parquet").to_pylist()


def _usable(register):
    active = defaultdict(list)
    for r in register:
        if r["process_id"] is not None and r["active_flag"] == "S":
            active[r["process_id"]].append(r["request_type_id"])
    return {pid for pid, types in active.items() if all(t is not None for t in types)}


def test_register_flag_variants(spark):
    register = _read("process_register")
    usable = _usable(register)
    features = defaultdict(int)
    for layer in ("active_areas", "available_areas", "leased_areas"):
        for r in _read(layer):
            if r["process_id"] is not None:
                features[r["process_id"]] += 1
    counts = defaultdict(int)
    for r in register:
        flag = r["active_flag"]
        if r["process_id"] is None or flag is None:
            continue
        norm = flag.strip().upper()
        if norm in ("S", "N") and norm != flag:
            counts[(r["process_id"], flag)] += 1
    expected = sorted(
        (pid, flag, flag.strip().upper(), n, features[pid], pid not in usable) for (pid, flag), n in counts.items()
    )
    got = sorted(tuple(r) for r in jobs.register_flag_variants(spark, tables("odd")).collect())
    assert got == expected and expected


def test_municipality_area_shares(spark):
    usable = _usable(_read("process_register"))
    links = set()
    for r in _read("process_municipality"):
        if r["municipality_code"] is None:
            continue
        name = None if r["municipality_name"] is None else re.sub(r"\s+", " ", r["municipality_name"].strip()).lower().title()
        state = None if r["state"] is None else r["state"].strip().upper()
        links.add((r["process_id"], r["municipality_code"], name, state, r["area_share_pct"]))
    by_code = defaultdict(list)
    for link in links:
        by_code[link[1]].append(link)
    got = {r["municipality_code"]: r for r in jobs.municipality_area_shares(spark, tables("odd")).collect()}
    assert set(got) == set(by_code)
    for code, rows in by_code.items():
        r = got[code]
        active = [x for x in rows if x[0] in usable]
        assert r["n_processes"] == len({x[0] for x in rows})
        assert r["n_active_processes"] == len({x[0] for x in active})
        shares = [x[4] for x in active if x[4] is not None]
        if shares:
            assert r["active_area_share_pct"] == pytest.approx(sum(shares))
        else:
            assert r["active_area_share_pct"] is None


def test_process_substance_summary(spark):
    usable = _usable(_read("process_register"))

    def clean(v):
        return None if v is None else re.sub(r"\s+", " ", v.strip()).upper()

    groups = defaultdict(list)
    for r in _read("process_substance"):
        if r["process_id"] is not None:
            groups[r["process_id"]].append(r)
    expected = {
        pid: (
            len(rows),
            len({r["substance_code"] for r in rows if r["substance_code"] is not None}),
            len({clean(r["substance_name"]) for r in rows if r["substance_name"] is not None}),
            len({clean(r["use_name"]) for r in rows if r["use_name"] is not None}),
            pid in usable,
        )
        for pid, rows in groups.items()
    }
    got = {
        r["process_id"]: (r["n_links"], r["n_substance_codes"], r["n_substances"], r["n_uses"], r["is_active"])
        for r in jobs.process_substance_summary(spark, tables("odd")).collect()
    }
    assert got == expected
