"""Time entries: durations, periods and per-pair rollups.

The rollups here are the fact-table side of every report.  Each one groups
entries by a key *before* any join, so the shuffle carries partial aggregates
(Spark's map-side combine emits at most one row per key and task) instead of
raw entries, and a hot key (the shared services pool, a double-submitted
batch) is collapsed inside the scan task rather than landing on one reducer.

Durations are text, and parsing text is the costliest per-row work of every
report.  The same few durations ('08:00:00', '01:30:00', ...) recur millions
of times, so the lifetime rollups (per project, per employee, per pair) first
count entries per key and duration text, then parse each distinct text once
per group and multiply by its count: sum(seconds(t)) over entries equals
sum(count(t) * seconds(t)) over texts, with the same NULL behaviour.  Keys
that also carry a month or a period's dates are too fine for that to pay
off (measured), so those rollups parse each entry directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions.columns import (
    duration_seconds,
    flag_is,
    in_period,
    is_duration,
    month_start,
)

TIMESHEET_COLUMNS = ["user_id", "project_id", "task_date", "task_hours", "calc_allocated_hours", "status"]


def with_durations(timesheet: DataFrame) -> DataFrame:
    """Every entry, as stored, with both durations converted to whole seconds."""
    return timesheet.select(
        *TIMESHEET_COLUMNS,
        duration_seconds("task_hours").alias("task_seconds"),
        duration_seconds("calc_allocated_hours").alias("allocated_seconds"),
    )


def entries_in_period(timesheet: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Entries dated within an inclusive period; the filter reaches the Parquet scan."""
    return timesheet.where(in_period("task_date", start, end)).select(*TIMESHEET_COLUMNS)


def implausible_durations(timesheet: DataFrame) -> DataFrame:
    """Entries whose worked duration is negative or a full day (86,400 s) or more."""
    e = timesheet.select(*TIMESHEET_COLUMNS, duration_seconds("task_hours").alias("task_seconds"))
    return e.where((F.col("task_seconds") < 0) | (F.col("task_seconds") >= 86400))


def unparseable_durations(timesheet: DataFrame) -> DataFrame:
    """Entries with duration text that is present but not a readable duration.

    NULL durations are missing, not bad, and are left alone.
    """
    bad_task = F.col("task_hours").isNotNull() & ~is_duration("task_hours")
    bad_alloc = F.col("calc_allocated_hours").isNotNull() & ~is_duration("calc_allocated_hours")
    return timesheet.select(
        *TIMESHEET_COLUMNS,
        bad_task.alias("bad_task_hours"),
        bad_alloc.alias("bad_allocated"),
    ).where(F.col("bad_task_hours") | F.col("bad_allocated"))


def duplicate_time_entries(timesheet: DataFrame) -> DataFrame:
    """Groups of entries equal in all six columns (NULL equal to NULL) with two or more rows."""
    return (
        timesheet.groupBy(*TIMESHEET_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def _seconds_by_key(timesheet: DataFrame, keys: list[str], once_per_text: bool = True) -> DataFrame:
    """Worked seconds and entry count per key.

    With ``once_per_text`` each distinct duration text is parsed once per
    group instead of once per entry.
    """
    if not once_per_text:
        return (
            timesheet.select(*keys, duration_seconds("task_hours").alias("task_seconds"))
            .groupBy(*keys)
            .agg(F.sum("task_seconds").alias("seconds"), F.count(F.lit(1)).alias("entries"))
        )
    per_text = timesheet.groupBy(*keys, "task_hours").agg(F.count(F.lit(1)).alias("n"))
    return per_text.groupBy(*keys).agg(
        F.sum(F.col("n") * duration_seconds("task_hours")).alias("seconds"),
        F.sum("n").alias("entries"),
    )


def project_seconds(timesheet: DataFrame) -> DataFrame:
    """Summed worked seconds and entry count per project id, over every entry."""
    return _seconds_by_key(timesheet, ["project_id"])


def user_seconds(timesheet: DataFrame) -> DataFrame:
    """Summed worked seconds and entry count per user id, over every entry."""
    return _seconds_by_key(timesheet, ["user_id"])


def entry_pairs(timesheet: DataFrame) -> DataFrame:
    """Worked seconds and entry count per (project_id, user_id) as stored, NULL ids included."""
    return _seconds_by_key(timesheet, ["project_id", "user_id"])


def pair_seconds(timesheet: DataFrame, by_month: bool = False) -> DataFrame:
    """Worked seconds and entry count per (project_id, user_id), both non-NULL.

    With ``by_month`` the grouping also carries the calendar month of the work;
    entries without a date then fall in no month.
    """
    e = timesheet.where(F.col("project_id").isNotNull() & F.col("user_id").isNotNull())
    keys = ["project_id", "user_id"]
    if by_month:
        e = e.where(F.col("task_date").isNotNull()).withColumn("month", month_start("task_date"))
        keys = ["month", *keys]
    return _seconds_by_key(e, keys, once_per_text=not by_month)


def period_pairs(timesheet: DataFrame, start: dt.date, end: dt.date, by_month: bool = False) -> DataFrame:
    """Per (user_id, project_id) measures over the entries of a period.

    Columns: seconds (worked), allocated (allocated seconds of entries with
    status 1), approved (count of status-1 entries), first_date and last_date.
    ``project_id`` may be NULL or unknown; such entries still count for the
    dates and the allocated time.  With ``by_month`` the key also carries the
    calendar month.
    """
    e = timesheet.where(in_period("task_date", start, end) & F.col("user_id").isNotNull())
    keys = ["user_id", "project_id"]
    if by_month:
        e = e.withColumn("month", month_start("task_date"))
        keys = ["user_id", "month", "project_id"]
    approved = flag_is("status", 1)
    return (
        e.select(
            *keys,
            "task_date",
            duration_seconds("task_hours").alias("task_seconds"),
            F.when(approved, duration_seconds("calc_allocated_hours")).alias("allocated_seconds"),
            approved.alias("approved"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("task_seconds").alias("seconds"),
            F.sum("allocated_seconds").alias("allocated"),
            F.count(F.when(F.col("approved"), F.lit(1))).alias("approved"),
            F.min("task_date").alias("first_date"),
            F.max("task_date").alias("last_date"),
        )
    )


def combined_pairs(timesheet: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One rollup per (project_id, user_id) as stored, NULL ids included, serving all three reports.

    Lifetime worked ``seconds`` (project summary, billing) and the period's
    measures (utilization): ``period_seconds``, ``period_allocated`` (status
    1 only), ``first_date`` and ``last_date``.  Measures without input stay
    NULL, so a pair without entries in the period adds nothing to it.
    """
    inside = F.coalesce(in_period("task_date", start, end), F.lit(False))
    return (
        timesheet.select(
            "project_id",
            "user_id",
            F.when(inside, F.col("task_date")).alias("period_date"),
            duration_seconds("task_hours").alias("task_seconds"),
            inside.alias("inside"),
            F.when(inside & flag_is("status", 1), duration_seconds("calc_allocated_hours")).alias("allocated"),
        )
        .groupBy("project_id", "user_id")
        .agg(
            F.sum("task_seconds").alias("seconds"),
            F.sum(F.when(F.col("inside"), F.col("task_seconds"))).alias("period_seconds"),
            F.sum("allocated").alias("period_allocated"),
            F.min("period_date").alias("first_date"),
            F.max("period_date").alias("last_date"),
        )
    )
