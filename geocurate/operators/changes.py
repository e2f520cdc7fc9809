"""What changed in the polygons between two snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocurate.functions.geometry import shape_key


def feature_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``layer, process_id, n_before, n_after, n_added, n_removed`` per process with any change.

    Both sides are merged feature rows. Ids change between exports, so polygons match by layer,
    process, area and decoded shape, NULL matching NULL, each as often as it occurs. Shapes are
    compared by the SHA-256 of their key, so no shape crosses the shuffle, and equal rows are counted
    before it.
    """
    sides = [df.select("*", F.lit(n).alias("n_after")) for df, n in ((before, 0), (after, 1))]
    counted = (
        sides[0]
        .unionByName(sides[1])
        .groupBy("layer", "process_id", "area_ha", F.sha2(shape_key("shape"), 256).alias("shape"))
        .agg(F.sum("n_after").alias("n_after"), F.sum(1 - F.col("n_after")).alias("n_before"))
    )
    gained = F.col("n_after") - F.col("n_before")
    return (
        counted.groupBy("layer", "process_id")
        .agg(
            F.sum("n_before").alias("n_before"),
            F.sum("n_after").alias("n_after"),
            F.sum(F.greatest(gained, F.lit(0))).alias("n_added"),
            F.sum(F.greatest(-gained, F.lit(0))).alias("n_removed"),
        )
        .where("n_added > 0 or n_removed > 0")
    )
