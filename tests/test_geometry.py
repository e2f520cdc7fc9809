"""Geometry kernels on shapes with known answers, built in the test."""

import re

import pytest
from pyspark.sql import functions as F

from geocurate.functions import geometry as G
from geocurate.operators import geometry
from tests import wkb

# name -> (shape, valid?, linework area, structure area or None when open)
TEMPLATES = {
    "SQUARE": (wkb.SQUARE, True, 16, 16),
    "SQUARE_Z": (wkb.SQUARE_Z, True, 16, 16),
    "HOLE": (wkb.HOLE, True, 15, 15),
    "REPEAT": (wkb.REPEAT, True, 16, 16),
    "EMPTY": (wkb.EMPTY, True, 0, 0),
    "BOWTIE": (wkb.BOWTIE, False, 8, 8),
    "TOUCH": (wkb.TOUCH, False, 14, 14),
    "HOLE_OUT": (wkb.HOLE_OUT, False, 17, None),
    "OVERLAP": (wkb.OVERLAP, False, 24, 28),
    "NESTED": (wkb.NESTED, False, 15, 16),
    "SPIKE": (wkb.SPIKE, False, 16, 16),
    "FLAT": (wkb.FLAT, False, 0, 0),
    "BOWTIE_Z": (wkb.BOWTIE_Z, False, 8, 8),
}

EXPECTED_REASON = {
    "BOWTIE": "self-intersection",
    "TOUCH": "self-intersection",
    "HOLE_OUT": "outside",
    "OVERLAP": "self-intersection",
    "NESTED": "nested",
    "SPIKE": "self-intersection",
    "FLAT": "",
}


@pytest.fixture(scope="module")
def templates(spark):
    rows = [(name, shape) for name, (shape, *_rest) in TEMPLATES.items()]
    df = spark.createDataFrame(rows, "name string, shape binary")
    return df.select(
        "name",
        "shape",
        G.validity_reason("shape").alias("reason"),
        G.make_valid("shape").alias("linework"),
        G.make_valid_structure("shape").alias("structure"),
    ).select(
        "*",
        G.shape_area("linework").alias("linework_area"),
        G.shape_area("structure").alias("structure_area"),
        G.shape_is_valid("linework").alias("linework_valid"),
        G.shape_is_valid("structure").alias("structure_valid"),
        G.shape_text("linework").alias("linework_text"),
        G.shape_type("structure").alias("structure_type"),
    )


def _rows(df):
    return {r["name"]: r for r in df.collect()}


def test_validity_and_reasons(templates):
    for name, r in _rows(templates).items():
        valid = TEMPLATES[name][1]
        assert (r["reason"] is None) == valid, name
        if not valid:
            assert EXPECTED_REASON.get(name, "").lower() in r["reason"].lower() or name in ("FLAT", "BOWTIE_Z"), (name, r["reason"])


def test_valid_shapes_keep_their_bytes(templates):
    for name, r in _rows(templates).items():
        if TEMPLATES[name][1]:
            assert r["linework"] == r["shape"] and r["structure"] == r["shape"], name


def test_linework_area_is_odd_even_area(templates):
    for name, r in _rows(templates).items():
        assert r["linework_valid"], name
        assert r["linework_area"] == pytest.approx(TEMPLATES[name][2], rel=1e-9, abs=1e-12), name


def test_structure_area(templates):
    for name, r in _rows(templates).items():
        expected = TEMPLATES[name][3]
        assert r["structure_valid"], name
        assert r["structure_type"] in ("Polygon", "MultiPolygon"), name
        if expected is not None:
            assert r["structure_area"] == pytest.approx(expected, rel=1e-9, abs=1e-12), name


def _vertices(text):
    nums = re.findall(r"-?\d+(?:\.\d+)?(?:E-?\d+)?", text or "")
    return {(float(nums[i]), float(nums[i + 1])) for i in range(0, len(nums) - 1, 2)}


def test_linework_keeps_every_vertex_and_leftover_lines(templates):
    rows = _rows(templates)
    assert "LINESTRING" in rows["SPIKE"]["linework_text"]
    assert rows["FLAT"]["linework_text"].startswith("LINESTRING") or rows["FLAT"]["linework_text"].startswith("MULTILINESTRING")
    for name in ("BOWTIE", "TOUCH", "OVERLAP", "NESTED", "SPIKE", "HOLE_OUT"):
        src = {(x, y) for x, y in _input_vertices(TEMPLATES[name][0])}
        assert src <= _vertices(rows[name]["linework_text"]), name


def _input_vertices(shape):
    import struct

    order = "<" if shape[0] == 1 else ">"
    code = struct.unpack(order + "I", shape[1:5])[0]
    dims = {0: 2, 1: 3, 2: 3, 3: 4}[code // 1000]
    pos = 5
    polys = 1
    if code % 1000 == 6:
        polys = struct.unpack(order + "I", shape[pos : pos + 4])[0]
        pos += 4
    out = []
    for _ in range(polys):
        if code % 1000 == 6:
            pos += 5
        n_rings = struct.unpack(order + "I", shape[pos : pos + 4])[0]
        pos += 4
        for _ in range(n_rings):
            n = struct.unpack(order + "I", shape[pos : pos + 4])[0]
            pos += 4
            for _ in range(n):
                xs = struct.unpack(order + "d" * dims, shape[pos : pos + 8 * dims])
                out.append(xs[:2])
                pos += 8 * dims
    return out


def test_repair_keeps_z(spark):
    df = spark.createDataFrame([(wkb.BOWTIE_Z,)], "shape binary")
    r = df.select(G.make_valid("shape").alias("s")).select(G.wkb_ndims("s").alias("nd"), G.shape_text("s").alias("t")).first()
    assert r["nd"] == 3


MALFORMED = {"TRUNCATED": wkb.TRUNCATED, "TRAILING": wkb.TRAILING, "BAD_ORDER": wkb.BAD_ORDER, "LINESTRING": wkb.LINESTRING, "SHORT": b"\x01\x03"}


def test_malformed_shapes_are_reported_and_passed_through(spark):
    rows = [(i, name, shape) for i, (name, shape) in enumerate(MALFORMED.items())] + [(99, "NULL", None), (98, "SQUARE_BE", wkb.SQUARE_BE)]
    df = spark.createDataFrame(rows, "source_oid long, process_id string, shape binary").withColumn("layer", F.lit("active")).withColumn("area_ha", F.lit(1.0))
    quarantined = {r["process_id"]: r["n_bytes"] for r in geometry.malformed_shapes(df).collect()}
    assert quarantined == {name: len(shape) for name, shape in MALFORMED.items()}
    invalid = {r["process_id"] for r in geometry.audit_invalid_geometry(df).collect()}
    assert invalid == set(MALFORMED)
    fixed = {r["process_id"]: r["shape"] for r in geometry.fix_geometry(df).collect()}
    for name, shape in MALFORMED.items():
        assert fixed[name] == shape
    assert fixed["NULL"] is None
    assert fixed["SQUARE_BE"] == wkb.SQUARE_BE


def test_flatten_drops_z_and_m_only(spark):
    rows = [(1, wkb.SQUARE_Z), (2, wkb.SQUARE_M), (3, wkb.SQUARE_ZM), (4, wkb.SQUARE), (5, wkb.SQUARE_BE), (6, None), (7, wkb.TRUNCATED)]
    df = spark.createDataFrame(rows, "source_oid long, shape binary").withColumn("layer", F.lit("active")).withColumn("process_id", F.lit("P"))
    out = {r["source_oid"]: (r["shape"], r["flattened"]) for r in geometry.flatten_geometry(df).collect()}
    for i in (1, 2, 3):
        assert out[i] == (wkb.SQUARE, True)
    assert out[4] == (wkb.SQUARE, False)
    assert out[5] == (wkb.SQUARE_BE, False)
    assert out[6] == (None, False)
    assert out[7] == (wkb.TRUNCATED, False)
    again = geometry.flatten_geometry(geometry.flatten_geometry(df).drop("flattened"))
    assert geometry.audit_dimensions(again.where(G.is_well_formed("shape"))).count() == 0


def test_normalize_rewrites_big_endian_only(spark):
    multi_be = wkb.multipolygon([[wkb.square()]], big_endian=True)
    multi_le = wkb.multipolygon([[wkb.square()]])
    rows = [(1, wkb.SQUARE_BE), (2, wkb.SQUARE), (3, multi_be), (4, None), (5, wkb.TRUNCATED)]
    df = spark.createDataFrame(rows, "source_oid long, shape binary").withColumn("layer", F.lit("active"))
    out = {r["source_oid"]: (r["shape"], r["normalized"]) for r in geometry.normalize_shapes(df).collect()}
    assert out == {1: (wkb.SQUARE, True), 2: (wkb.SQUARE, False), 3: (multi_le, True), 4: (None, False), 5: (wkb.TRUNCATED, False)}


def test_issue_summary_counts(spark):
    rows = [(1, "A", wkb.SQUARE_BE), (2, "A", wkb.BOWTIE_Z), (3, "B", None), (4, "B", wkb.EMPTY), (5, None, wkb.TRUNCATED), (6, "C", wkb.SQUARE)]
    df = spark.createDataFrame(rows, "source_oid long, process_id string, shape binary").withColumn("layer", F.lit("active"))
    got = {(r["issue"]): (r["n_rows"], r["n_processes"]) for r in geometry.geometry_issue_summary(df).collect()}
    assert got == {
        "big_endian": (1, 1),
        "invalid": (1, 1),
        "non_2d": (1, 1),
        "null": (1, 1),
        "empty": (1, 1),
        "malformed": (1, 0),
    }


def test_repair_output_is_the_same_in_every_run(spark):
    from tests.conftest import tables

    df = spark.read.parquet(f"{tables('sf0.01')}/active_areas.parquet").select("source_oid", "shape")
    runs = []
    for parts in (1, 7, 3):
        out = df.repartition(parts).select("source_oid", G.make_valid("shape").alias("a"), G.make_valid_structure("shape").alias("b"))
        runs.append(sorted(map(tuple, out.collect())))
    assert runs[0] == runs[1] == runs[2]
