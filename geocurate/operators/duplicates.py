"""Duplicate feature rows: equal process id, area and shape.

Shapes are compared by an equality key (little-endian ISO WKB of the decoded shape), so the same
coordinates in the other byte order are equal while a ring started at another vertex, or carrying
Z, is not. Malformed bytes compare as themselves. Rows are removed by the full key; only the report
of removed rows compares digests of it.

"First" means the lowest layer rank, then the lowest source_oid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geocurate.functions.geometry import shape_key
from geocurate.operators.merge import layer_rank

_KEYS = ["process_id", "area_ha", "_shape_key"]


def _keyed(features: DataFrame) -> DataFrame:
    return features.withColumn("_shape_key", shape_key("shape")).withColumn("_rank", layer_rank())


def _complete(df: DataFrame):
    # The key of a shape is NULL exactly when the shape is, so the test needs no decoding.
    return F.col("process_id").isNotNull() & F.col("area_ha").isNotNull() & F.col("shape").isNotNull()


def audit_duplicates(features: DataFrame) -> DataFrame:
    """One row per group of two or more rows, NULLs grouping together in each key:
    ``process_id`` and ``n_copies`` (rows of the group with a non-null process id)."""
    return (
        _keyed(features)
        .groupBy(*_KEYS)
        .agg(F.count(F.lit(1)).alias("_n"), F.count("process_id").alias("n_copies"))
        .where(F.col("_n") > 1)
        .select("process_id", "n_copies")
    )


def drop_duplicates_keep_first(features: DataFrame) -> DataFrame:
    """Keeps the first row of each group with complete keys; rows with a NULL key all stay.

    One window over one scan: a row with a NULL in its key gets a group of its own (its layer and
    source id, unique per merged row, join the partition key), so it is always first. The tag is
    deterministic, so a stage recomputed after an executor loss regroups rows identically. The rank-1 filter lets Spark cut every
    group to one row per map task before the shuffle, so even a very large group moves as a
    handful of rows. Shapes dominate row size, and for most rows the equality key is the shape's
    own bytes, so only the key crosses the shuffle; the original bytes travel only where they
    differ from it and are put back afterwards.
    """
    cols = features.columns
    keyed = (
        _keyed(features)
        .withColumn("_solo", F.when(~_complete(features), F.struct("layer", "source_oid")))
        .withColumn("_own", F.when(F.col("_shape_key") != F.col("shape"), F.col("shape")))
        .drop("shape")
    )
    w = Window.partitionBy(*_KEYS, "_solo").orderBy("_rank", "source_oid")
    firsts = keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return firsts.withColumn("shape", F.coalesce(F.col("_own"), F.col("_shape_key"))).select(*cols)


def duplicate_removals(features: DataFrame) -> DataFrame:
    """Each row removed as a duplicate, with the first row of its group:
    ``layer, source_oid, process_id, kept_layer, kept_source_oid``.

    The first row of each group comes from a grouped minimum (combined map-side) and is joined back.
    Shapes are compared by the SHA-256 of their key, so none crosses a shuffle. The join's key is the whole
    group as one value: that takes a shuffle right before the join, so that Spark can split a very large group.
    """
    keyed = _keyed(features)
    keys = ["process_id", "area_ha", "_digest"]
    complete = keyed.where(_complete(keyed)).select(
        "layer", "source_oid", "process_id", "area_ha", "_rank", F.sha2("_shape_key", 256).alias("_digest")
    )
    firsts = complete.groupBy(*keys).agg(
        F.min(F.struct("_rank", "source_oid", "layer")).alias("_first"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") > 1).select(F.struct(*keys).alias("_group"), "_first")
    joined = complete.withColumn("_group", F.struct(*keys)).join(firsts, "_group")
    return joined.where(
        (F.col("_rank") != F.col("_first._rank")) | (F.col("source_oid") != F.col("_first.source_oid"))
    ).select(
        "layer",
        "source_oid",
        "process_id",
        F.col("_first.layer").alias("kept_layer"),
        F.col("_first.source_oid").alias("kept_source_oid"),
    )
