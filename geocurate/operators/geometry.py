"""Geometry audits and repairs over feature tables.

Validity follows the OGC Simple Features rules (empty shapes are valid). A shape is *malformed*
when its bytes are not exactly one complete ISO WKB polygon or multipolygon; malformed shapes are
reported but their bytes pass through every repair unchanged. NULL shapes are neither invalid nor
non-2D. All work is per row inside the scan stage: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocurate.functions.geometry import (
    byte_order,
    force_2d,
    is_well_formed,
    make_valid,
    make_valid_structure,
    normalize_wkb,
    num_points,
    validity_reason,
    wkb_error,
    wkb_ndims,
)
from geocurate.operators.merge import MERGED_ROWS_SQL


def audit_invalid_geometry(features: DataFrame) -> DataFrame:
    """``layer, source_oid, process_id, reason`` for each non-null shape that is malformed or invalid."""
    reason = validity_reason("shape")
    return (
        features.where(F.col("shape").isNotNull())
        .select("layer", "source_oid", "process_id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def audit_dimensions(features: DataFrame) -> DataFrame:
    """``layer, source_oid, process_id, ndims`` for each shape whose type code gives 3 or 4 dimensions."""
    return (
        features.select("layer", "source_oid", "process_id", wkb_ndims("shape").alias("ndims"))
        .where(F.col("ndims").isNotNull() & (F.col("ndims") != 2))
    )


def repair_geometry(features: DataFrame, method: str = "linework") -> DataFrame:
    """Replaces invalid shapes with valid ones and flags them in ``repaired``.

    ``linework`` (the default) builds the area from the lines of all rings, each stretch counted once
    however often it is traced: what the lines enclose is flipped between out and in, the lines on
    its outline are dropped, and the rest is treated alike. Without retraced stretches these are the
    points inside an odd number of rings. Edges that bound no area are kept as lines, so no vertex
    is lost. ``structure`` unions the shells and
    subtracts the holes, dropping parts that bound no area. Valid, NULL and malformed shapes keep
    their bytes; Z and M are kept; ``area_ha`` is never recomputed.
    """
    if method == "linework":
        fixed = make_valid("shape")
    elif method == "structure":
        fixed = make_valid_structure("shape")
    else:
        raise ValueError(f"unknown repair method {method!r}")
    out = features.withColumn("_fixed", fixed)
    return out.withColumn("repaired", F.coalesce(F.col("_fixed") != F.col("shape"), F.lit(False))).withColumn(
        "shape", F.col("_fixed")
    ).drop("_fixed")


def flatten_geometry(features: DataFrame) -> DataFrame:
    """Drops Z and M from well-formed shapes with 3 or 4 dimensions, flagging them in ``flattened``.

    The type, parts, rings and vertex order stay; output is little-endian ISO WKB. NULL, 2D (either
    byte order) and malformed shapes keep their bytes. The kernel reads the header first, so only
    shapes whose type code says 3 or 4 dimensions are decoded.
    """
    out = features.withColumn("_flat", force_2d("shape"))
    return out.withColumn("flattened", F.coalesce(F.col("_flat") != F.col("shape"), F.lit(False))).withColumn(
        "shape", F.col("_flat")
    ).drop("_flat")


def fix_geometry(features: DataFrame) -> DataFrame:
    """Valid shapes of X and Y only: the geometry step of a curation run.

    Z and M go first. Validity and repair look at X and Y alone, and a repaired shape may be a line
    or a collection, which :func:`flatten_geometry` leaves as it is.
    """
    cols = features.columns
    return repair_geometry(flatten_geometry(features).drop("flattened")).select(*cols)


def normalize_shapes(features: DataFrame) -> DataFrame:
    """Rewrites well-formed shapes with any big-endian part as little-endian ISO WKB (``normalized``)."""
    out = features.withColumn("_norm", F.when(F.col("shape").isNotNull(), normalize_wkb("shape")))
    return out.withColumn("normalized", F.coalesce(F.col("_norm") != F.col("shape"), F.lit(False))).withColumn(
        "shape", F.col("_norm")
    ).drop("_norm")


def malformed_shapes(features: DataFrame) -> DataFrame:
    """``layer, source_oid, process_id, n_bytes`` for each non-null shape that is not complete ISO WKB."""
    return features.where(F.col("shape").isNotNull() & wkb_error("shape").isNotNull()).select(
        "layer", "source_oid", "process_id", F.length("shape").cast("int").alias("n_bytes")
    )


def shape_facts(features: DataFrame) -> DataFrame:
    """One narrow row per feature with everything the shape audits need, from one decode pass:
    ``layer, source_oid, process_id, has_shape, n_bytes, ndims, wkb_error, reason``.

    A full run writes this once and derives the invalid-shape, dimension and quarantine reports
    from it, instead of scanning the wide feature table and checking validity three times.
    """
    shape = F.col("shape")
    return features.select(
        "layer",
        "source_oid",
        "process_id",
        shape.isNotNull().alias("has_shape"),
        F.length(shape).cast("int").alias("n_bytes"),
        wkb_ndims(shape).alias("ndims"),
        wkb_error(shape).alias("wkb_error"),
        validity_reason(shape).alias("reason"),
    )


def invalid_from_facts(facts: DataFrame) -> DataFrame:
    """The invalid-shape report (as :func:`audit_invalid_geometry`) from shape facts."""
    return facts.where(F.col("has_shape") & F.col("reason").isNotNull()).select("layer", "source_oid", "process_id", "reason")


def dimensions_from_facts(facts: DataFrame) -> DataFrame:
    """The dimension report (as :func:`audit_dimensions`) from shape facts."""
    return facts.where(F.col("ndims").isNotNull() & (F.col("ndims") != 2)).select("layer", "source_oid", "process_id", "ndims")


def malformed_from_facts(facts: DataFrame) -> DataFrame:
    """The quarantine rows (as :func:`malformed_shapes`) from shape facts."""
    return facts.where(F.col("has_shape") & F.col("wkb_error").isNotNull()).select("layer", "source_oid", "process_id", "n_bytes")


# Shape issues counted per layer, in report order.
ISSUES = ("null", "malformed", "empty", "invalid", "non_2d", "big_endian")


def geometry_issue_summary(features: DataFrame) -> DataFrame:
    """``layer, issue, n_rows, n_processes`` for each layer and issue that at least one row has.

    Each row is tagged with its issues in one pass, exploded, and counted with a single grouped
    aggregation (partial counts per task, then a small shuffle of per-layer, per-issue rows).
    """
    shape = F.col("shape")
    well_formed = is_well_formed(shape)
    nd = wkb_ndims(shape)
    reason = validity_reason(shape)
    empty = num_points(shape) == 0
    flags = F.array(
        F.when(shape.isNull(), F.lit("null")),
        F.when(shape.isNotNull() & ~well_formed, F.lit("malformed")),
        F.when(empty, F.lit("empty")),
        F.when(well_formed & reason.isNotNull(), F.lit("invalid")),
        F.when(nd.isin(3, 4), F.lit("non_2d")),
        F.when(well_formed & (byte_order(shape) == "big"), F.lit("big_endian")),
    )
    tagged = features.select("layer", "process_id", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("issue"))
    return tagged.groupBy("layer", "issue").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("process_id").alias("n_processes")
    )


# The same result as a DuckDB SQL statement, for tests,: dimensions from the ISO WKB type code in either byte order.
AUDIT_DIMENSIONS_SQL = f"""
WITH merged AS ({MERGED_ROWS_SQL}),
header AS (
    SELECT layer, source_oid, process_id,
           CASE WHEN octet_length(shape) < 5 THEN NULL
                WHEN substr(hex(shape), 1, 2) = '01' THEN
                     ('0x' || substr(hex(shape), 9, 2) || substr(hex(shape), 7, 2)
                           || substr(hex(shape), 5, 2) || substr(hex(shape), 3, 2))::BIGINT
                WHEN substr(hex(shape), 1, 2) = '00' THEN ('0x' || substr(hex(shape), 3, 8))::BIGINT
           END AS code
    FROM merged WHERE shape IS NOT NULL),
dims AS (
    SELECT layer, source_oid, process_id,
           CASE WHEN code % 1000 BETWEEN 1 AND 7 AND code // 1000 BETWEEN 0 AND 3
                THEN CASE code // 1000 WHEN 0 THEN 2 WHEN 3 THEN 4 ELSE 3 END END AS ndims
    FROM header)
SELECT layer, source_oid, process_id, CAST(ndims AS INTEGER) AS ndims FROM dims WHERE ndims <> 2
"""
