"""Properties of the geometry kernels on random, often degenerate polygons.

Small integer coordinates make collinear overlaps, repeated points, spikes and self-touching rings
common, which is where repairs go wrong.
"""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from geocurate.functions import geometry as G
from tests import wkb
from tests.test_duplicates_brute_force import decode
from tests.test_repair_brute_force import _in_output, _in_ring, _read_any, _rings_of


def _random_shapes(seed, n):
    rnd = random.Random(seed)

    def ring():
        pts = [(float(rnd.randint(0, 6)), float(rnd.randint(0, 6))) for _ in range(rnd.randint(3, 7))]
        return pts + [pts[0]]

    shapes = []
    for _ in range(n):
        if rnd.random() < 0.5:
            shapes.append(wkb.polygon([ring() for _ in range(rnd.randint(1, 3))]))
        else:
            shapes.append(wkb.multipolygon([[ring() for _ in range(rnd.randint(1, 3))] for _ in range(rnd.randint(1, 3))]))
    return shapes


def _retraced(rings):
    """Whether any stretch of the rings is traced more than once."""
    edges = [(p, q) for ring in rings for p, q in zip(ring, ring[1:]) if p != q]
    for i, (a, b) in enumerate(edges):
        dx, dy = b[0] - a[0], b[1] - a[1]
        for c, d in edges[:i]:
            if all(dx * (p[1] - a[1]) == dy * (p[0] - a[0]) for p in (c, d)):
                at = sorted((p[0] - a[0]) * dx + (p[1] - a[1]) * dy for p in (c, d))
                if at[0] < dx * dx + dy * dy and at[1] > 0:
                    return True
    return False


def _flips(rings, size):
    """How many walls the easiest way out of each unit cell crosses, for rings along grid lines."""
    walls = set()
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            for x in range(int(min(x1, x2)), int(max(x1, x2))):
                walls.add(((x, y1 - 1), (x, y1)))
            for y in range(int(min(y1, y2)), int(max(y1, y2))):
                walls.add(((x1 - 1, y), (x1, y)))
    crossed, layer = {(-1, -1): 0}, [(-1, -1)]
    depth = 0
    while layer:
        beyond = []
        while layer:
            x, y = layer.pop()
            for cell in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)):
                if cell in crossed or not (-1 <= cell[0] <= size and -1 <= cell[1] <= size):
                    continue
                if tuple(sorted([(x, y), cell])) in walls:
                    beyond.append(cell)
                else:
                    crossed[cell] = depth
                    layer.append(cell)
        depth += 1
        for cell in beyond:
            if cell not in crossed:
                crossed[cell] = depth
                layer.append(cell)
    return crossed


def test_repairs_count_each_stretch_once(spark):
    rnd = random.Random(5)
    size, shapes = 5, []
    for _ in range(1500):
        rings = []
        for _ in range(rnd.randint(1, 3)):
            x, y = rnd.randint(0, size), rnd.randint(0, size)
            ring = [(x, y)]
            for _ in range(rnd.randint(1, 4)):
                x = rnd.randint(0, size)
                ring.append((x, y))
                y = rnd.randint(0, size)
                ring.append((x, y))
            ring += [(ring[0][0], y), ring[0]]
            rings.append([(float(a), float(b)) for a, b in ring * rnd.randint(1, 3)])
        shapes.append(rings)
    df = spark.createDataFrame([(i, wkb.polygon(rings)) for i, rings in enumerate(shapes)], "i int, s binary")
    rows = df.where(G.validity_reason("s").isNotNull()).select("i", G.make_valid("s").alias("a")).select("*", G.shape_is_valid("a").alias("ok")).collect()
    assert len(rows) > 1000
    for r in rows:
        assert r["ok"]
        out = _read_any(bytes(r["a"]))
        for (x, y), flips in _flips(shapes[r["i"]], size).items():
            assert _in_output(x + 0.41, y + 0.37, out) == (flips % 2 == 1)


def test_repairs_on_random_shapes(spark):
    shapes = _random_shapes(17, 3000)
    df = spark.createDataFrame(list(enumerate(shapes)), "i int, s binary")
    rows = (
        df.select("s", G.validity_reason("s").alias("why"), G.make_valid("s").alias("a"), G.make_valid_structure("s").alias("b"))
        .select("*", G.shape_is_valid("a").alias("a_ok"), G.shape_is_valid("b").alias("b_ok"), G.make_valid("a").alias("a2"), G.make_valid_structure("b").alias("b2"))
        .collect()
    )
    rnd = random.Random(3)
    n_invalid = n_once = 0
    for r in rows:
        s, a, b = bytes(r["s"]), bytes(r["a"]), bytes(r["b"])
        if r["why"] is None:
            assert a == s and b == s
            continue
        n_invalid += 1
        assert r["a_ok"] and r["b_ok"], r["why"]
        assert bytes(r["a2"]) == a and bytes(r["b2"]) == b
        polys = _rings_of(decode(s))
        rings = [rg for rings in polys for rg in rings if len(rg) > 1]
        shells = [rings[0] for rings in polys if rings and len(rings[0]) > 1]
        holes = [rg for rings in polys for rg in rings[1:] if len(rg) > 1]
        out_a, out_b = _read_any(a), _read_any(b)
        once = not _retraced(rings)
        n_once += once
        ring_once = not any(_retraced([rg]) for rg in rings)
        for _ in range(30):
            x, y = rnd.uniform(-0.5, 6.5), rnd.uniform(-0.5, 6.5)
            assert not once or _in_output(x, y, out_a) == (sum(_in_ring(x, y, rg) for rg in rings) % 2 == 1)
            in_shell = any(_in_ring(x, y, rg) for rg in shells)
            in_hole = any(_in_ring(x, y, rg) for rg in holes)
            if in_hole and not in_shell:
                continue  # a hole outside every shell may be kept or dropped
            assert not ring_once or _in_output(x, y, out_b) == (in_shell and not in_hole)
    assert n_invalid > 1000 and n_once > 500


point = st.tuples(st.integers(0, 6), st.integers(0, 6))
ring = st.lists(point, min_size=3, max_size=7).map(lambda pts: [(float(x), float(y)) for x, y in pts] + [(float(pts[0][0]), float(pts[0][1]))])
polygon = st.lists(ring, min_size=1, max_size=3)
shape = st.one_of(polygon.map(wkb.polygon), st.lists(polygon, min_size=1, max_size=3).map(wkb.multipolygon))


@settings(max_examples=3, deadline=None)
@given(st.lists(shape, min_size=10, max_size=20), st.sampled_from([2, 3, 4]))
def test_flatten_and_normalize_properties(spark, shapes, dims):
    def lift(b):
        polys = _rings_of(decode(b))
        extra = {2: (), 3: (1.5,), 4: (1.5, 2.5)}[dims]
        lifted = [[[p + extra for p in rg] for rg in rings] for rings in polys]
        return wkb.multipolygon(lifted, dims=dims, big_endian=True)

    df = spark.createDataFrame([(lift(s),) for s in shapes], "s binary")
    out = df.select("s", G.force_2d("s").alias("f"), G.normalize_wkb("s").alias("n")).select(
        "*",
        G.force_2d("f").alias("ff"),
        G.wkb_ndims("f").alias("nd"),
        G.normalize_wkb("n").alias("nn"),
        G.shape_key("s").alias("k"),
        G.shape_key("n").alias("kn"),
    )
    for r in out.collect():
        assert r["nd"] == 2
        assert bytes(r["ff"]) == bytes(r["f"])
        assert bytes(r["nn"]) == bytes(r["n"])
        assert bytes(r["k"]) == bytes(r["kn"])
        assert bytes(r["n"])[0] == 1
