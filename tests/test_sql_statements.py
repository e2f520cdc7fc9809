"""Jobs compared with DuckDB running the SQL statement of the same result over the same tables."""

import datetime as dt
import decimal
import glob
import os

import duckdb
import pytest

from geocurate import jobs
from geocurate.plans.reports import PERSON_PORTFOLIOS_SQL
from tests.conftest import tables


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _duck(folder, sql, **frames):
    con = duckdb.connect()
    for name, frame in frames.items():
        con.register(name, frame)
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def test_person_portfolios_match_sql_statement(spark):
    folder = tables("sf0.01")
    cleaned = jobs.active_areas_deduplicated(spark, folder).select("process_id", "area_ha").toPandas()
    cols, expected = _duck(folder, PERSON_PORTFOLIOS_SQL, cleaned=cleaned)
    got = [tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in jobs.person_portfolios(spark, folder).select(*cols).collect()]
    assert expected
    assert sorted(got, key=_key) == sorted([tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in expected], key=_key)
