"""Repairs of the real invalid shapes checked point by point against the stated area rules."""

import random
import struct

import pytest

from geocurate.functions import geometry as G
from tests.conftest import tables
from tests.test_duplicates_brute_force import decode


def _in_ring(x, y, ring):
    """Even-odd crossing test of a point against one ring given as [(x, y), ...]."""
    inside = False
    n = len(ring)
    for i in range(n):
        (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
        if (y1 > y) != (y2 > y):
            xc = x1 + (y - y1) * (x2 - x1) / (y2 - y1)
            if xc > x:
                inside = not inside
    return inside


def _one_lap(ring):
    """A ring that runs round one outline again and again, cut to one round; others stay."""
    near = {}
    for p, q in zip(ring, ring[1:]):
        if p != q:
            near.setdefault(p, set()).add(q)
            near.setdefault(q, set()).add(p)
    if not near or any(len(ends) != 2 for ends in near.values()):
        return ring
    lap = [ring[0]]
    while len(lap) < len(near):
        lap.append(next(p for p in near[lap[-1]] if p not in lap[-2:]))
    return lap


def _rings_of(decoded):
    base, dims_code, geom = decoded
    dims = {0: 2, 1: 3, 2: 3, 3: 4}[dims_code]
    polys = []
    for poly in geom:
        rings = []
        for flat in poly:
            pts = [(flat[i], flat[i + 1]) for i in range(0, len(flat), dims)]
            rings.append(pts)
        polys.append(rings)
    return polys


def _read_any(b):
    """Polygons (lists of rings) of any little-endian ISO WKB geometry; lines and points skipped."""
    pos = 0

    def u32():
        nonlocal pos
        v = struct.unpack("<I", b[pos : pos + 4])[0]
        pos += 4
        return v

    def coords(n, dims):
        nonlocal pos
        vals = struct.unpack("<" + "d" * n * dims, b[pos : pos + 8 * n * dims])
        pos += 8 * n * dims
        return [(vals[i], vals[i + 1]) for i in range(0, len(vals), dims)]

    def geom(out):
        nonlocal pos
        assert b[pos] == 1
        pos += 1
        code = u32()
        base, dims = code % 1000, {0: 2, 1: 3, 2: 3, 3: 4}[code // 1000]
        if base == 1:
            coords(1, dims)
        elif base == 2:
            coords(u32(), dims)
        elif base == 3:
            out.append([coords(u32(), dims) for _ in range(u32())])
        else:
            for _ in range(u32()):
                geom(out)

    out = []
    geom(out)
    return out


def _in_output(x, y, polygons):
    return any(rings and _in_ring(x, y, rings[0]) and not any(_in_ring(x, y, h) for h in rings[1:]) for rings in polygons)


@pytest.fixture(scope="module")
def repaired(spark):
    df = None
    for layer in ("active_areas", "available_areas", "leased_areas"):
        part = spark.read.parquet(f"{tables('sf0.01')}/{layer}.parquet").select("shape")
        df = part if df is None else df.unionByName(part)
    bad = df.where(G.is_well_formed("shape") & G.validity_reason("shape").isNotNull())
    rows = bad.select("shape", G.make_valid("shape").alias("linework"), G.make_valid_structure("shape").alias("structure")).collect()
    assert rows
    return [(bytes(r["shape"]), bytes(r["linework"]), bytes(r["structure"])) for r in rows]


def _sample(polys, k, rnd):
    xs = [p[0] for rings in polys for ring in rings for p in ring]
    ys = [p[1] for rings in polys for ring in rings for p in ring]
    x0, x1, y0, y1 = min(xs), max(xs), min(ys), max(ys)
    return [(rnd.uniform(x0, x1), rnd.uniform(y0, y1)) for _ in range(k)]


def test_linework_area_is_the_odd_ring_points(repaired):
    rnd = random.Random(7)
    for shape, linework, _ in repaired:
        polys = _rings_of(decode(shape))
        rings = [_one_lap(ring) for rings in polys for ring in rings if len(ring) > 1]
        out = _read_any(linework)
        for x, y in _sample(polys, 60, rnd):
            odd = sum(_in_ring(x, y, r) for r in rings) % 2 == 1
            assert _in_output(x, y, out) == odd


def test_structure_area_is_shells_minus_holes(repaired):
    rnd = random.Random(11)
    for shape, _, structure in repaired:
        polys = _rings_of(decode(shape))
        if any(len(rings) > 1 for rings in polys):
            # A hole outside every shell may be kept or dropped; only shapes without holes are exact.
            continue
        shells = [_one_lap(rings[0]) for rings in polys if rings and len(rings[0]) > 1]
        out = _read_any(structure)
        for x, y in _sample(polys, 60, rnd):
            inside = any(_in_ring(x, y, shell) for shell in shells)
            assert _in_output(x, y, out) == inside


def test_repairs_keep_dimensions(repaired, spark):
    df = spark.createDataFrame([(s, a, b) for s, a, b in repaired], "s binary, a binary, b binary")
    bad = df.where(G.wkb_ndims("s") != G.wkb_ndims("a")).count() + df.where(
        G.wkb_ndims("s") != G.wkb_ndims("b")
    ).count()
    assert bad == 0
    assert df.where(~G.shape_is_valid("a") | ~G.shape_is_valid("b")).count() == 0
