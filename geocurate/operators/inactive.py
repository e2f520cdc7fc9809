"""Rows of processes without a usable active register row: report and removal.

A process id is *bad* when the register has no row for it whose flag is exactly ``'S'``, or when
one such row has a NULL request type; one bad active row removes a process even beside a good
one. Rows with a NULL process id are reported but never removed, because removal compares ids
with ``=``.

The register is first reduced to one row per process id (a partial aggregation, so repeated and
hot ids are combined map-side); feature rows then meet at most one register row each, and rows
with a NULL id bypass the join entirely so they can never skew one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocurate.operators.merge import MERGED_ROWS_SQL
from geocurate.schemas import ACTIVE_FLAG

# So many processes may each have a large share of the feature rows without filling one task.
BUSIEST = 16


def active_register_summary(register: DataFrame) -> DataFrame:
    """One row per process id with active rows: ``n_active`` and ``n_untyped`` (NULL request type)."""
    return (
        register.where(F.col("active_flag") == F.lit(ACTIVE_FLAG))
        .where(F.col("process_id").isNotNull())
        .groupBy("process_id")
        .agg(
            F.count(F.lit(1)).alias("n_active"),
            F.count(F.when(F.col("request_type_id").isNull(), F.lit(1))).alias("n_untyped"),
        )
    )


def usable_process_ids(register: DataFrame) -> DataFrame:
    """Process ids with at least one active row and no active row lacking a request type."""
    return active_register_summary(register).where(F.col("n_untyped") == 0).select("process_id")


def _fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark, by its estimate of the size, will broadcast ``df`` in a join."""
    limit = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= limit


def _match_active(features: DataFrame, right: DataFrame) -> DataFrame:
    """Left-joins feature rows to one-row-per-id register facts.

    A join with a small register leaves the feature rows where they are. With a larger one, they are
    shuffled by process, so the facts of the BUSIEST processes with the most rows are broadcast, and their
    rows need no other match. These and rows with a NULL id get a join key made of their own layer and
    source id with a flag set, so it can never match (every register key has the flag clear) and they
    spread over all shuffle partitions instead of piling into one. As one value, the key takes a shuffle
    right before the join, so that Spark can also split the rows of a process that the register lacks. A
    register row is never repeated.
    """
    facts = [name for name in right.columns if name != "process_id"]
    own = F.concat_ws("#", F.col("layer"), F.col("source_oid").cast("string"))
    apart = F.col("process_id").isNull()
    known = features
    if not _fits_broadcast(right):
        most_rows = features.groupBy("process_id").count().orderBy(F.desc("count")).limit(BUSIEST).select("process_id")
        busiest = right.join(F.broadcast(most_rows), "process_id").select("process_id", F.struct(*facts).alias("_known"))
        known = features.join(F.broadcast(busiest), "process_id", "left")
        apart = apart | F.col("_known").isNotNull()
    key = F.struct(F.when(apart, own).otherwise(F.col("process_id")).alias("id"), apart.alias("is_apart"))
    others = right.withColumn("_key", F.struct(F.col("process_id").alias("id"), F.lit(False).alias("is_apart"))).drop("process_id")
    joined = known.withColumn("_key", key).join(others, "_key", "left")
    if known is features:
        return joined
    return joined.withColumns({name: F.coalesce(F.col("_known")[name], F.col(name)) for name in facts})


def audit_inactive(features: DataFrame, register: DataFrame) -> DataFrame:
    """Lines ``layer, source_oid, process_id``: one per (row, active match with NULL type), plus one
    per row with no active match at all (NULL ids included). Not distinct by design.

    Each row meets at most one pre-aggregated register row, and its lines are repeated from the
    counts, so a process with many register rows never multiplies rows through a shuffle.
    """
    cols = ["layer", "source_oid", "process_id"]
    joined = _match_active(features.select(*cols), active_register_summary(register))
    lines = F.when(F.col("n_active").isNull(), F.lit(1)).otherwise(F.col("n_untyped")).cast("int")
    return joined.where(lines > 0).select(*cols, F.explode(F.array_repeat(F.lit(True), lines)).alias("_line")).select(*cols)


def drop_inactive(features: DataFrame, register: DataFrame) -> DataFrame:
    """Keeps rows whose process id is NULL or usable; all columns unchanged. One pass over rows."""
    cols = features.columns
    usable = usable_process_ids(register).withColumn("_usable", F.lit(True))
    joined = _match_active(features, usable)
    return joined.where(F.col("process_id").isNull() | F.col("_usable").isNotNull()).select(*cols)


def inactive_process_summary(features: DataFrame, register: DataFrame) -> DataFrame:
    """One row per distinct bad non-null process id among the features: reason and row count."""
    counts = features.where(F.col("process_id").isNotNull()).groupBy("process_id").agg(F.count(F.lit(1)).alias("n_rows"))
    joined = counts.join(active_register_summary(register), "process_id", "left")
    return joined.where(F.col("n_active").isNull() | (F.col("n_untyped") > 0)).select(
        "process_id",
        F.when(F.col("n_active").isNull(), F.lit("no_active_row")).otherwise(F.lit("active_row_without_type")).alias("reason"),
        "n_rows",
    )


# The same results as DuckDB SQL statements, for tests, over tables registered by name.
AUDIT_INACTIVE_SQL = f"""
WITH merged AS ({MERGED_ROWS_SQL}),
active AS (SELECT process_id, request_type_id FROM process_register WHERE active_flag = 'S')
SELECT m.layer, m.source_oid, m.process_id
FROM merged m LEFT JOIN active a ON m.process_id = a.process_id
WHERE a.process_id IS NULL OR a.request_type_id IS NULL
"""

DROP_INACTIVE_SQL = f"""
WITH merged AS ({MERGED_ROWS_SQL})
SELECT m.layer, m.source_oid, m.process_id, m.area_ha, m.shape
FROM merged m
WHERE m.process_id IS NULL
   OR m.process_id IN (
        SELECT process_id FROM process_register WHERE active_flag = 'S'
        GROUP BY process_id HAVING count(*) = count(request_type_id))
"""

INACTIVE_PROCESS_SUMMARY_SQL = f"""
WITH merged AS ({MERGED_ROWS_SQL}),
active AS (
    SELECT process_id, count(*) - count(request_type_id) AS n_untyped
    FROM process_register WHERE active_flag = 'S' GROUP BY process_id)
SELECT m.process_id,
       CASE WHEN a.process_id IS NULL THEN 'no_active_row' ELSE 'active_row_without_type' END AS reason,
       count(*) AS n_rows
FROM merged m LEFT JOIN active a ON m.process_id = a.process_id
WHERE m.process_id IS NOT NULL AND (a.process_id IS NULL OR a.n_untyped > 0)
GROUP BY 1, 2
"""
