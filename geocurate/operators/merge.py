"""Merging the three polygon layers into one feature table, and ids for its rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocurate.schemas import FEATURE_COLUMNS, POLYGON_LAYER_LABELS, POLYGON_LAYER_RANKS


def layer_rank(layer: Column | str = "layer") -> Column:
    """Rank of a merged row's layer: active 1, available 2, leased 3."""
    col = F.col(layer) if isinstance(layer, str) else layer
    expr = None
    for label, rank in POLYGON_LAYER_RANKS.items():
        expr = (F if expr is None else expr).when(col == label, F.lit(rank))
    return expr


def merge_layers(layers: dict[str, DataFrame]) -> DataFrame:
    """Concatenates the polygon layers (UNION ALL) in the order active, available, leased.

    ``layers`` maps a polygon layer name (``active_areas`` ...) to its table. Each row keeps its
    stored values and gains the short label of its layer; other columns are left out, so the scan
    of each layer reads only the four columns the feature table needs.
    """
    parts = []
    for name, label in POLYGON_LAYER_LABELS.items():
        df = layers[name]
        parts.append(df.select(F.lit(label).alias("layer"), *[F.col(c) for c in FEATURE_COLUMNS[1:]]))
    return reduce(DataFrame.unionByName, parts)


def assign_object_ids(features: DataFrame, ranges: int = 64) -> DataFrame:
    """Adds ``object_id``: the row's position in the order of (layer rank, source_oid), from 0.

    Percentiles of the ids of each layer cut the order into ranges, ``ranges`` in each layer. Rows are
    numbered within their range, and a range starts where the rows before it end. The cuts are fixed
    numbers in both passes and only balance the work: the ids are the same for any cuts and any
    partitioning. A bound and a count per range reach the driver.
    """
    ranked = features.withColumn("_rank", layer_rank())
    shares = [i / ranges for i in range(1, ranges)]
    cuts = {r["_rank"]: sorted(set(r["cuts"] or [])) for r in ranked.groupBy("_rank").agg(F.percentile_approx("source_oid", shares).alias("cuts")).collect()}
    place = F.lit(0)
    for rank, bounds in cuts.items():
        if bounds:
            below = F.size(F.filter(F.array(*[F.lit(b).cast("long") for b in bounds]), lambda b: b <= F.col("source_oid")))
            place = F.when(F.col("_rank") == rank, below).otherwise(place)
    dealt = ranked.withColumn("_range", F.coalesce(F.col("_rank"), F.lit(0)) * ranges + place)
    starts, total = [], 0
    for row in sorted(dealt.groupBy("_range").count().collect()):
        starts.append((row["_range"], total))
        total += row["count"]
    offsets = F.broadcast(features.sparkSession.createDataFrame(starts, "_range int, _start long"))
    number = F.row_number().over(Window.partitionBy("_range").orderBy("source_oid"))
    return (
        dealt.withColumn("_number", number)
        .join(offsets, "_range")
        .select(*features.columns, (F.col("_start") + F.col("_number") - 1).alias("object_id"))
    )


# The same result as a DuckDB SQL statement, for tests, of the merged rows, over tables registered by name.
MERGED_ROWS_SQL = """
SELECT 'active' AS layer, source_oid, process_id, area_ha, shape FROM active_areas
UNION ALL
SELECT 'available' AS layer, source_oid, process_id, area_ha, shape FROM available_areas
UNION ALL
SELECT 'leased' AS layer, source_oid, process_id, area_ha, shape FROM leased_areas
"""
