"""Finding where two deliveries of a table differ from short summaries of their id ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocurate.operators.snapshots import columns_text, row_bytes

RANGE_WIDTH = 64
SUMS = ("n_rows", "sum_1", "sum_2")


def _first_id(id_column: str, width: int) -> Column:
    ids = F.col(f"`{id_column}`")
    return (ids - F.pmod(ids, F.lit(width))).alias("first_id")


def row_hashes(df: DataFrame) -> list[Column]:
    """Two hashes of a row and its columns, as decimals, whose sums are exact in any order."""
    return [F.xxhash64(F.lit(seed), F.lit(columns_text(df)), row_bytes(df)).cast("decimal(38,0)").alias(f"sum_{seed}") for seed in (1, 2)]


def summarize_ranges(df: DataFrame, id_column: str, width: int = RANGE_WIDTH) -> DataFrame:
    """``first_id, n_rows, sum_1, sum_2`` for each range of ``width`` consecutive ids that has rows.

    Ranges start at multiples of ``width``. The summary is short, so it is kept with a delivery
    and compared in place of its rows. Rows without an id form a range of their own, with a NULL first_id.
    """
    rows = df.select(_first_id(id_column, width), F.lit(1).alias("n_rows"), *row_hashes(df))
    return rows.groupBy("first_id").agg(*[F.sum(name).alias(name) for name in SUMS])


def both_sides(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of both tables, marked by ``side``: -1 before, 1 after."""
    return before.withColumn("side", F.lit(-1)).unionByName(after.withColumn("side", F.lit(1)))


def differs(names: tuple[str, ...]) -> Column:
    """Whether any sum over the later rows differs from that over the earlier ones."""
    unequal = [F.sum(F.col(name) * F.col("side")) != 0 for name in names]
    return unequal[0] | unequal[1] | unequal[2]


def changed_ranges(before_summary: DataFrame, after_summary: DataFrame) -> DataFrame:
    """The ``first_id`` of each range whose summaries differ, or that only one side has."""
    compared = both_sides(before_summary, after_summary).groupBy("first_id").agg(differs(SUMS).alias("differs"))
    return compared.where("differs").select("first_id")


def compare_ranges(before: DataFrame, after: DataFrame, ranges: DataFrame, id_column: str, width: int = RANGE_WIDTH) -> DataFrame:
    """``first_id, n_before, n_after, n_removed, n_added, n_changed`` for each of the given ranges.

    n_removed and n_added count ids that only one side has, n_changed those whose rows differ in any
    column, also if a row occurs more often on one side. Only rows in the given ranges are compared;
    of these, ids and hashes are shuffled, never whole rows.
    """

    def hashed(df: DataFrame) -> DataFrame:
        rows = df.withColumn("_first_id", _first_id(id_column, width))
        inside = rows.join(ranges.select(F.col("first_id").alias("_range")), F.col("_first_id").eqNullSafe(F.col("_range")), "left_semi")
        return inside.select(F.col("_first_id").alias("first_id"), F.col(f"`{id_column}`").alias("id"), F.lit(1).alias("n_rows"), *row_hashes(df))

    by_id = both_sides(hashed(before), hashed(after)).groupBy("first_id", "id").agg(
        F.count_if(F.col("side") == -1).alias("n_before"), F.count_if(F.col("side") == 1).alias("n_after"), differs(SUMS).alias("differs")
    )
    return by_id.groupBy("first_id").agg(
        F.sum("n_before").alias("n_before"),
        F.sum("n_after").alias("n_after"),
        F.count_if(F.col("n_after") == 0).alias("n_removed"),
        F.count_if(F.col("n_before") == 0).alias("n_added"),
        F.count_if((F.col("n_before") > 0) & (F.col("n_after") > 0) & F.col("differs")).alias("n_changed"),
    )
