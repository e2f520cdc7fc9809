"""Follow-up reports for the registry team and the dashboard's municipality layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocurate.operators.inactive import usable_process_ids
from geocurate.schemas import ACTIVE_FLAG


def _clean_text(col: str):
    """Text with surrounding spaces removed and inner runs of spaces collapsed."""
    return F.regexp_replace(F.trim(F.col(col)), r"\s+", " ")


def register_flag_variants(register: DataFrame, features: DataFrame) -> DataFrame:
    """Register rows whose flag is ``S`` or ``N`` only after trimming and upper-casing.

    The curation compares flags exactly, so a row flagged ``'s'`` or ``'S '`` does not make its
    process active. One row per (process id, raw flag): ``process_id, active_flag,
    normalized_flag, n_rows`` (register rows), ``n_features`` (merged polygon rows of the process)
    and ``removed_as_inactive`` (the process has no usable exact active row, so its polygons are
    dropped today).
    """
    normalized = F.upper(F.trim(F.col("active_flag")))
    variants = (
        register.where(F.col("process_id").isNotNull() & normalized.isin("S", "N") & (normalized != F.col("active_flag")))
        .groupBy("process_id", "active_flag")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("normalized_flag", F.upper(F.trim(F.col("active_flag"))))
    )
    feature_counts = features.where(F.col("process_id").isNotNull()).groupBy("process_id").agg(
        F.count(F.lit(1)).alias("n_features")
    )
    usable = usable_process_ids(register).withColumn("_usable", F.lit(True))
    return (
        variants.join(feature_counts, "process_id", "left")
        .join(usable, "process_id", "left")
        .select(
            "process_id",
            "active_flag",
            "normalized_flag",
            "n_rows",
            F.coalesce("n_features", F.lit(0)).cast("long").alias("n_features"),
            F.col("_usable").isNull().alias("removed_as_inactive"),
        )
    )


def municipality_area_shares(process_municipality: DataFrame, register: DataFrame) -> DataFrame:
    """Per municipality: its cleaned name and state, linked processes, processes kept as active by
    the curation, and the summed area share of the active ones.

    Links repeated exactly count once. Names are trimmed, inner spaces collapsed and case folded
    to capitalized words before the first name in order is taken.
    """
    links = process_municipality.where(F.col("municipality_code").isNotNull()).select(
        "process_id",
        "municipality_code",
        F.initcap(F.lower(_clean_text("municipality_name"))).alias("name"),
        F.upper(F.trim(F.col("state"))).alias("state"),
        "area_share_pct",
    ).distinct()
    usable = usable_process_ids(register).withColumn("_active", F.lit(True))
    tagged = links.join(usable, "process_id", "left").withColumn("_active", F.coalesce("_active", F.lit(False)))
    return tagged.groupBy("municipality_code").agg(
        F.min("name").alias("municipality_name"),
        F.min("state").alias("state"),
        F.count_distinct("process_id").alias("n_processes"),
        F.count_distinct(F.when(F.col("_active"), F.col("process_id"))).alias("n_active_processes"),
        F.sum(F.when(F.col("_active"), F.col("area_share_pct"))).alias("active_area_share_pct"),
    )


def process_substance_summary(process_substance: DataFrame, register: DataFrame) -> DataFrame:
    """Per process with substance links: link rows, distinct substance codes, distinct substance
    names and uses after clean-up (trimmed, inner spaces collapsed, upper-cased), and whether the
    curation keeps the process as active. Distinct counts shuffle on (process, value) pairs, so a
    process with many links spreads over tasks."""
    links = process_substance.where(F.col("process_id").isNotNull()).select(
        "process_id",
        "substance_code",
        F.upper(_clean_text("substance_name")).alias("substance"),
        F.upper(_clean_text("use_name")).alias("use"),
    )
    usable = usable_process_ids(register).withColumn("_active", F.lit(True))
    return (
        links.groupBy("process_id")
        .agg(
            F.count(F.lit(1)).alias("n_links"),
            F.count_distinct("substance_code").alias("n_substance_codes"),
            F.count_distinct("substance").alias("n_substances"),
            F.count_distinct("use").alias("n_uses"),
        )
        .join(usable, "process_id", "left")
        .select("*", F.coalesce(F.col("_active"), F.lit(False)).alias("is_active"))
        .drop("_active")
    )


def person_portfolios(person: DataFrame, process_person: DataFrame, register: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Per person and role: linked processes, how many are active, and their cleaned polygons.

    Columns: ``person_id, role, name, n_processes, n_active, n_features, total_area_ha``. Roles are
    compared in lower case with single spaces; links without a role form one of their own. A process
    of several persons counts in full for each. Each side is reduced to one row per process before
    it is joined.
    """
    role = F.lower(F.trim(F.regexp_replace("role", " +", " "))).alias("role")
    links = process_person.where("person_id is not null").select("person_id", role, "process_id").distinct()
    active = register.where(F.col("active_flag") == ACTIVE_FLAG).select("process_id", F.lit(1).alias("active")).distinct()
    features = cleaned.groupBy("process_id").agg(F.count("*").alias("features"), F.sum("area_ha").alias("area_ha"))
    names = person.groupBy("person_id").agg(F.min("name").alias("name"))
    return (
        links.join(active, "process_id", "left")
        .join(features, "process_id", "left")
        .groupBy("person_id", "role")
        .agg(
            F.count("process_id").alias("n_processes"),
            F.count("active").alias("n_active"),
            F.coalesce(F.sum("features"), F.lit(0)).cast("long").alias("n_features"),
            F.sum("area_ha").alias("total_area_ha"),
        )
        .join(names, "person_id")
        .select("person_id", "role", "name", "n_processes", "n_active", "n_features", "total_area_ha")
    )


def dashboard_facts(registry_view: DataFrame, event_view: DataFrame, active_map_view: DataFrame) -> DataFrame:
    """Registry, event and map facts of each registered process side by side: ``process_id,
    is_active, n_persons, total_area_ha, n_events, last_event_ts, n_map_polygons``."""
    events = event_view.groupBy("process_id").agg(F.sum("n_events").alias("n_events"), F.max("last_event_ts").alias("last_event_ts"))
    polygons = active_map_view.groupBy("process_id").agg(F.count("*").alias("n_map_polygons"))
    return (
        registry_view.join(events, "process_id", "left")
        .join(polygons, "process_id", "left")
        .select(
            "process_id",
            "is_active",
            "n_persons",
            "total_area_ha",
            F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
            "last_event_ts",
            F.coalesce("n_map_polygons", F.lit(0)).cast("long").alias("n_map_polygons"),
        )
    )


# The same result as a DuckDB SQL statement, for tests, given a view ``cleaned`` of the cleaned rows.
PERSON_PORTFOLIOS_SQL = """
WITH links AS (
    SELECT DISTINCT person_id, lower(trim(regexp_replace(role, ' +', ' ', 'g'), ' ')) AS role, process_id
    FROM process_person WHERE person_id IN (SELECT person_id FROM person)),
facts AS (
    SELECT l.*, (SELECT count(*) FROM cleaned c WHERE c.process_id = l.process_id) AS n,
           (SELECT sum(area_ha) FROM cleaned c WHERE c.process_id = l.process_id) AS area,
           l.process_id IN (SELECT process_id FROM process_register WHERE active_flag = 'S') AS active
    FROM links l)
SELECT f.person_id, f.role, p.name, count(*) AS n_processes, count(*) FILTER (WHERE f.active) AS n_active,
       sum(f.n) AS n_features, sum(f.area) AS total_area_ha
FROM facts f JOIN person p ON p.person_id = f.person_id
GROUP BY f.person_id, f.role, p.name
"""
