"""Column statistics of the polygon layers against plain-Python counts."""

import math

import pyarrow.parquet as pq
import pytest

from geocurate import jobs
from tests.conftest import tables


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return 0.0 if v == 0 else v
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exact_and_approximate_statistics(spark, fresh_warehouse, scale):
    expected = {}
    for layer in ("active_areas", "available_areas", "leased_areas"):
        data = pq.read_table(f"{tables(scale)}/{layer}.parquet").to_pydict()
        for col, values in data.items():
            present = [_norm(v) for v in values if v is not None]
            expected[(layer, col)] = (len(values), len(values) - len(present), len(set(present)))
    exact = {(r["layer"], r["column_name"]): (r["n_rows"], r["n_null"], r["n_distinct"]) for r in jobs.analyze_table(spark, tables(scale)).collect()}
    assert exact == expected
    for r in jobs.analyze_table_approx(spark, tables(scale)).collect():
        n_rows, n_null, n_distinct = expected[(r["layer"], r["column_name"])]
        assert (r["n_rows"], r["n_null"]) == (n_rows, n_null)
        assert abs(r["approx_distinct"] - n_distinct) <= 0.05 * n_distinct
