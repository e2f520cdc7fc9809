"""Column statistics of tables: row count, NULL count and distinct values per column.

All columns of all tables are measured in one pass: the tables are unpivoted into (table,
column, value) cells, binary values kept as bytes and every other value rendered to an exact text
form (doubles by value with negative zero folded to zero, timestamps to the microsecond). Exact
distinct counts group cells by value first (combined map-side, then a shuffle keyed on the value
that spreads evenly); the approximate form uses HyperLogLog++ sketches that merge map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _value_text(df: DataFrame, name: str) -> Column:
    """An exact text form of a non-binary value, equal exactly when the values are equal."""
    kind = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        folded = F.when(c == 0, F.lit(0.0)).otherwise(c.cast("double"))
        return F.when(F.isnan(c), F.lit("NaN")).otherwise(folded.cast("string"))
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(c).cast("string")
    if isinstance(kind, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(c)
    return c.cast("string")


def _long_form(tables: dict[str, DataFrame]) -> DataFrame:
    """``layer, column_name, text, bytes``: one row per table cell, binary cells kept as bytes."""
    parts = []
    for layer, df in tables.items():
        cells = []
        for f in df.schema.fields:
            is_bin = isinstance(f.dataType, T.BinaryType)
            cells.append(
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    (F.lit(None).cast("string") if is_bin else _value_text(df, f.name)).alias("text"),
                    (F.col(f"`{f.name}`") if is_bin else F.lit(None).cast("binary")).alias("bytes"),
                )
            )
        parts.append(df.select(F.lit(layer).alias("layer"), F.inline(F.array(*cells))))
    return reduce(DataFrame.unionByName, parts)


def _with_empty_tables(found: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Adds a row of zeros for each column of a table without rows."""
    names = [(layer, column) for layer, df in tables.items() for column in df.columns]
    columns = found.sparkSession.createDataFrame(names, "layer string, column_name string")
    return columns.join(found, ["layer", "column_name"], "left").fillna(0)


def analyze_table(tables: dict[str, DataFrame]) -> DataFrame:
    """``layer, column_name, n_rows, n_null, n_distinct`` for every column of every table.

    One pass: cells are counted per distinct (column, value) with map-side combining, and the
    per-value counts are summed per column.
    """
    per_value = _long_form(tables).groupBy("layer", "column_name", "text", "bytes").agg(F.count(F.lit(1)).alias("n"))
    is_null = F.col("text").isNull() & F.col("bytes").isNull()
    found = per_value.groupBy("layer", "column_name").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(is_null, F.col("n"))), F.lit(0)).cast("long").alias("n_null"),
        F.count(F.when(~is_null, F.lit(1))).alias("n_distinct"),
    )
    return _with_empty_tables(found, tables)


def analyze_table_approx(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """``layer, column_name, n_rows, n_null, approx_distinct`` with HyperLogLog++ distinct counts.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps the error within 5% at
    five standard deviations. Sketches merge map-side, so no value is shuffled.
    """
    cells = _long_form(tables)
    is_null = F.col("text").isNull() & F.col("bytes").isNull()
    # Each column holds either text or bytes, so one binary value per cell suffices.
    value = F.coalesce(F.col("bytes"), F.col("text").cast("binary"))
    found = cells.groupBy("layer", "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(is_null, F.lit(1))).alias("n_null"),
        F.approx_count_distinct(value, rsd).alias("approx_distinct"),
    )
    return _with_empty_tables(found, tables)


# Two to this power buckets in a stored sketch: errors stay below 5% at six standard deviations.
SKETCH_SIZE = 14


def column_sketches(tables: dict[str, DataFrame]) -> DataFrame:
    """``layer, column_name, n_rows, n_null, sketch`` for every column, to be stored and added up later.

    The sketch stands for the distinct values of a column in a few kilobytes, whatever their number.
    """
    cells = _long_form(tables)
    # A leading byte keeps empty values, which sketches would leave out.
    value = F.concat(F.lit(b"v"), F.coalesce(F.col("bytes"), F.col("text").cast("binary")))
    found = cells.groupBy("layer", "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(value.isNull(), F.lit(1))).alias("n_null"), F.hll_sketch_agg(value, F.lit(SKETCH_SIZE)).alias("sketch")
    )
    return _with_empty_tables(found, tables)


def statistics_of_spans(sketches: DataFrame, spans: DataFrame) -> DataFrame:
    """Statistics of the columns over spans of runs, from stored sketches alone.

    ``sketches`` has the columns of :func:`column_sketches` and run, ``spans`` first_run and last_run. Returns
    ``layer, column_name, first_run, last_run, n_rows, n_null, approx_distinct``, where a value that several
    runs hold counts once.
    """
    within = F.col("run").between(F.col("first_run"), F.col("last_run"))
    distinct = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.join(F.broadcast(spans), within).groupBy("layer", "column_name", "first_run", "last_run").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_null").alias("n_null"), F.coalesce(distinct, F.lit(0)).cast("long").alias("approx_distinct")
    )
