"""Object ids and byte-order normalization on the real tables."""

from geocurate import jobs
from tests.conftest import tables
from tests.test_duplicates_brute_force import RANK, decode


def test_object_ids_on_tables(spark):
    rows = jobs.assign_object_ids(spark, tables("sf0.01")).collect()
    ids = [r["object_id"] for r in rows]
    assert None not in ids and len(set(ids)) == len(ids)
    by_id = [(RANK[r["layer"]], r["source_oid"]) for r in sorted(rows, key=lambda r: r["object_id"])]
    assert by_id == sorted(by_id)


def test_normalized_bytes_equal_exactly_when_shapes_decode_equal(spark):
    rows = [r for r in jobs.normalize_wkb(spark, tables("odd")).collect() if r["shape"] is not None]
    well_formed = []
    for r in rows:
        b = bytes(r["shape"])
        d = decode(b)
        if d is None:
            assert not r["normalized"]
            continue
        assert b[0] == 1
        well_formed.append((b, d))
    assert any(r["normalized"] for r in rows)
    by_bytes, by_shape = {}, {}
    for b, d in well_formed:
        by_bytes.setdefault(b, set()).add(d)
        by_shape.setdefault(d, set()).add(b)
    assert all(len(v) == 1 for v in by_bytes.values())
    assert all(len(v) == 1 for v in by_shape.values())
