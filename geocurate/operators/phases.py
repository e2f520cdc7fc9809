"""Phases that processes go through, from their events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def phase_history(process_event: DataFrame, event_type: DataFrame) -> DataFrame:
    """``process_id, spell, phase, start_ts, end_ts``: each process's unbroken spells in one phase.

    Events are ordered by time, record time and code; those whose code has no phase are left out. A
    spell ends when the next one starts, and the last has no end.

    A process may hold a large share of all events, so no window spans a process's events. Spells
    are found within each month; one summary row per process and month then joins spells that run on
    over the month's end, and carries the numbering and the next start across months.
    """
    phases = event_type.where("phase is not null").select("event_code", "phase")
    at = ("event_ts", "recorded_at", "event_code")
    month = Window.partitionBy("process_id", "month").orderBy(*at)
    earlier = F.lag("phase").over(month)
    starts = (
        process_event.select("process_id", *at)
        .join(phases, "event_code")
        .withColumn("month", F.date_trunc("month", "event_ts"))
        .withColumn("starts", earlier.isNull() | (earlier != F.col("phase")))
        .where("starts")
        .withColumn("place", F.row_number().over(month))
        .withColumn("next_start", F.lead("event_ts").over(month))
        .select("process_id", "month", "place", "phase", "event_ts", "next_start")
    )
    by_month = Window.partitionBy("process_id").orderBy("month")
    backwards = Window.partitionBy("process_id").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    months = (
        starts.groupBy("process_id", "month")
        .agg(
            F.count("*").alias("n"),
            F.min_by("phase", "place").alias("first_phase"),
            F.max_by("phase", "place").alias("last_phase"),
            F.min(F.when(F.col("place") == 1, F.col("event_ts"))).alias("first_start"),
            F.min(F.when(F.col("place") == 2, F.col("event_ts"))).alias("second_start"),
        )
        .withColumn("runs_on", F.coalesce(F.lag("last_phase").over(by_month) == F.col("first_phase"), F.lit(False)))
        .withColumn("n_new", F.col("n") - F.col("runs_on").cast("int"))
        .withColumn("new_start", F.when(F.col("runs_on"), F.col("second_start")).otherwise(F.col("first_start")))
        .select(
            "process_id",
            "month",
            "runs_on",
            (F.sum("n_new").over(by_month) - F.col("n")).alias("before"),
            F.last("new_start", ignorenulls=True).over(backwards).alias("later_start"),
        )
    )
    return (
        starts.join(months, ["process_id", "month"])
        .where("place > 1 or not runs_on")
        .select(
            "process_id",
            (F.col("before") + F.col("place")).cast("long").alias("spell"),
            "phase",
            F.col("event_ts").alias("start_ts"),
            F.coalesce("next_start", "later_start").alias("end_ts"),
        )
    )


def phase_counts(process_event: DataFrame, event_type: DataFrame) -> DataFrame:
    """``month, phase, n_processes, n_known_then``: processes in each phase at every month's end.

    A process is in the phase of its latest event by time, record time and code. n_processes looks at
    all events up to the month's end, n_known_then only at those that were recorded by then; the two differ where
    events were recorded late. Events whose code has no phase are left out.

    Events are first reduced to the latest one per process and month, so a process with a large share of
    them is no burden. From there on, only moves into and out of phases are counted and added up.
    """
    phases = event_type.where("phase is not null").select("event_code", "phase")
    happened, recorded = F.trunc("event_ts", "month"), F.trunc("recorded_at", "month")
    # An event counts from its own month on, and as known from when it has also been recorded.
    views = F.array(
        F.struct(F.lit(False).alias("known_then"), happened.alias("month")),
        F.struct(F.lit(True).alias("known_then"), F.when(recorded.isNotNull(), F.greatest(happened, recorded)).alias("month")),
    )
    latest = (
        process_event.where("event_ts is not null")
        .join(phases, "event_code")
        .select("process_id", F.struct("event_ts", "recorded_at", "event_code", "phase").alias("event"), F.inline(views))
        .where("month is not null")
        .groupBy("process_id", "known_then", "month")
        .agg(F.max("event").alias("event"))
    )
    by_process = Window.partitionBy("process_id", "known_then").orderBy("month")
    # An event recorded late never takes the place of a later one that was already known.
    stays = latest.select(
        "known_then", "month", F.max("event").over(by_process)["phase"].alias("phase"), F.lead("month").over(by_process).alias("next_month")
    )
    enters = F.struct("month", F.lit(1).alias("n"))
    leaves = F.struct(F.col("next_month").alias("month"), F.lit(-1).alias("n"))
    moves = (
        stays.select("known_then", "phase", F.inline(F.array(enters, leaves)))
        .where("month is not null")
        .groupBy("phase", "month")
        .agg(
            F.sum(F.when(F.col("known_then"), 0).otherwise(F.col("n"))).alias("n"),
            F.sum(F.when(F.col("known_then"), F.col("n")).otherwise(0)).alias("n_known"),
            F.max(F.when(~F.col("known_then"), F.col("month"))).alias("event_month"),
        )
    )
    # What is left has at most one row per phase and month, however many processes there are.
    by_phase = Window.partitionBy("phase").orderBy("month")
    end = F.max("event_month").over(Window.partitionBy(F.lit(0)))
    next_move = F.add_months(F.lead("month").over(by_phase), -1)
    spans = moves.select(
        "phase", "month", end.alias("end"), F.least(end, next_move).alias("last_month"),
        F.sum("n").over(by_phase).alias("n_processes"), F.sum("n_known").over(by_phase).alias("n_known_then"),
    )
    months = F.explode(F.sequence("month", "last_month", F.expr("interval 1 month")))
    return (
        spans.where("month <= end and (n_processes > 0 or n_known_then > 0)")
        .select(months.alias("month"), "phase", "n_processes", "n_known_then")
    )


# The same results as DuckDB SQL statements, for tests. The second one looks at every event in every month.
PHASE_HISTORY_SQL = """
WITH ordered AS (
    SELECT e.process_id, t.phase, e.event_ts, e.recorded_at, e.event_code,
           lag(t.phase) OVER (PARTITION BY e.process_id ORDER BY e.event_ts, e.recorded_at, e.event_code) AS earlier
    FROM process_event e JOIN event_type t ON t.event_code = e.event_code
    WHERE t.phase IS NOT NULL)
SELECT process_id, phase, event_ts AS start_ts,
       row_number() OVER (PARTITION BY process_id ORDER BY event_ts, recorded_at, event_code) AS spell,
       lead(event_ts) OVER (PARTITION BY process_id ORDER BY event_ts, recorded_at, event_code) AS end_ts
FROM ordered WHERE earlier IS NULL OR earlier <> phase
"""

PHASE_COUNTS_SQL = """
WITH events AS (
    SELECT e.process_id, t.phase, e.event_ts, e.recorded_at, e.event_code
    FROM process_event e JOIN event_type t ON t.event_code = e.event_code
    WHERE t.phase IS NOT NULL AND e.event_ts IS NOT NULL),
months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(event_ts)), date_trunc('month', max(event_ts)), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM events),
seen AS (
    SELECT m.month, e.*, e.recorded_at IS NOT NULL AND e.recorded_at < m.month + INTERVAL 1 MONTH AS known
    FROM months m JOIN events e ON e.event_ts < m.month + INTERVAL 1 MONTH),
ranked AS (
    SELECT month, phase, known,
           row_number() OVER (PARTITION BY month, process_id ORDER BY event_ts DESC, recorded_at DESC NULLS LAST, event_code DESC) AS place,
           row_number() OVER (PARTITION BY month, process_id, known ORDER BY event_ts DESC, recorded_at DESC NULLS LAST, event_code DESC) AS known_place
    FROM seen)
SELECT month, phase, count(*) FILTER (WHERE place = 1) AS n_processes, count(*) FILTER (WHERE known AND known_place = 1) AS n_known_then
FROM ranked WHERE place = 1 OR (known AND known_place = 1)
GROUP BY month, phase
"""
