"""Duplicate queries against a plain-Python version on the odd tables (NULLs, repeats, byte orders)."""

import struct
from collections import defaultdict

import pytest

from geocurate import jobs
from tests.conftest import tables

RANK = {"active": 1, "available": 2, "leased": 3}


def decode(b):
    """(type, dims, coordinates) of one complete ISO WKB polygon or multipolygon, else None."""
    try:
        pos = 0

        def header():
            nonlocal pos
            order = {0: ">", 1: "<"}[b[pos]]
            code = struct.unpack(order + "I", b[pos + 1 : pos + 5])[0]
            pos += 5
            return order, code

        def count(order):
            nonlocal pos
            n = struct.unpack(order + "I", b[pos : pos + 4])[0]
            pos += 4
            return n

        def poly(order, dims):
            nonlocal pos
            rings = []
            for _ in range(count(order)):
                n = count(order)
                size = 8 * dims * n
                if pos + size > len(b):
                    raise ValueError
                vals = struct.unpack(order + "d" * dims * n, b[pos : pos + size])
                pos += size
                rings.append(tuple(0.0 if v == 0 else v for v in vals))
            return tuple(rings)

        order, code = header()
        base, dims = code % 1000, {0: 2, 1: 3, 2: 3, 3: 4}[code // 1000]
        if base == 3:
            geom = (poly(order, dims),)
        elif base == 6:
            parts = []
            for _ in range(count(order)):
                o2, c2 = header()
                if c2 != code - 3:
                    raise ValueError
                parts.append(poly(o2, dims))
            geom = tuple(parts)
        else:
            raise ValueError
        if pos != len(b):
            raise ValueError
        return (base, code // 1000, geom)
    except (ValueError, KeyError, struct.error, IndexError):
        return None


def shape_key(b):
    if b is None:
        return None
    d = decode(b)
    return ("ok", d) if d is not None else ("raw", bytes(b))


@pytest.fixture(scope="module")
def merged_rows(spark):
    rows = jobs._merged(spark, tables("odd")).collect()
    return [(r["layer"], r["source_oid"], r["process_id"], r["area_ha"], None if r["shape"] is None else bytes(r["shape"])) for r in rows]


def _groups(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[(r[2], r[3], shape_key(r[4]))].append(r)
    return groups


def test_audit_duplicates(spark, merged_rows):
    expected = sorted(
        (k[0] or "", sum(1 for r in g if r[2] is not None)) for k, g in _groups(merged_rows).items() if len(g) > 1
    )
    got = sorted((r["process_id"] or "", r["n_copies"]) for r in jobs.audit_duplicates(spark, tables("odd")).collect())
    assert got == expected


def _first(g):
    return min(g, key=lambda r: (RANK[r[0]], r[1]))


def test_drop_duplicates_keep_first(spark, merged_rows):
    expected = []
    for k, g in _groups(merged_rows).items():
        if k[0] is None or k[1] is None or k[2] is None:
            expected.extend(g)
        else:
            expected.append(_first(g))
    got = [tuple(r) for r in jobs.drop_duplicates_keep_first(spark, tables("odd")).collect()]
    key = lambda r: (r[0], r[1], r[2] or "", r[3] if r[3] is not None else -1.0, r[4] or b"")
    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)


def test_duplicate_removals(spark, merged_rows):
    expected = []
    for k, g in _groups(merged_rows).items():
        if k[0] is None or k[1] is None or k[2] is None or len(g) < 2:
            continue
        first = _first(g)
        expected.extend((r[0], r[1], r[2], first[0], first[1]) for r in g if r is not first)
    got = [tuple(r) for r in jobs.duplicate_removals(spark, tables("odd")).collect()]
    assert sorted(got) == sorted(expected)


def test_byte_order_copies_exist_in_the_data(merged_rows):
    groups = _groups(merged_rows)
    mixed = [g for g in groups.values() if len({r[4][0] for r in g if r[4]}) > 1]
    assert mixed, "expected duplicate groups mixing byte orders"
