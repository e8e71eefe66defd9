"""Measures that combine time entries with the dimension tables.

Pattern used throughout: aggregate the entries to the join key first
(``hourglass.operators.entries``), then join the much smaller rollup to the
dimension tables.  A SUM over no rows, or only NULLs, stays NULL: no measure
is defaulted to 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.columns import (
    BILLABLE,
    NON_BILLABLE_UTILIZATION,
    duration_seconds,
    flag_is,
    hours_from_seconds,
    in_period,
    utilization_category,
)
from hourglass.operators.entries import pair_seconds, period_pairs, project_seconds, user_seconds
from hourglass.operators.lookups import billable_projects, project_assignment_rates


#: Join keys that the rows of one group are spread over: a power of two.
GROUP_SPREAD = 16


def keep_matching(rollup: DataFrame, keys: DataFrame, on: list[str] | str) -> DataFrame:
    """Rows of ``rollup`` whose key is in ``keys`` (which must not repeat a key).

    Written as an inner join rather than a semi join on purpose: the optimizer
    pushes a semi join below an aggregate, which would join raw entries
    instead of the aggregated rollup.
    """
    return rollup.join(keys, on, "inner")


def drop_matching(rollup: DataFrame, keys: DataFrame, on: list[str] | str) -> DataFrame:
    """Rows of ``rollup`` whose key is not in ``keys`` (which must not repeat a key).

    A left join and a NULL test instead of an anti join, for the same reason
    as ``keep_matching``; NULL keys never match and are kept.
    """
    marked = keys.withColumn("_matched", F.lit(True))
    return rollup.join(marked, on, "left").where(F.col("_matched").isNull()).drop("_matched")


def with_group_total(df: DataFrame, keys: list[str], value: str, total: str) -> DataFrame:
    """Each row of ``df`` with the sum of ``value`` over its group of ``keys``.

    The same numbers as ``sum(value) OVER (PARTITION BY keys)``, computed as a
    partial aggregate joined back on the keys. The rows of a group are spread over
    ``GROUP_SPREAD`` join keys by employee, and its one total is repeated for each, so
    that a project with a large team (the shared services pool) is joined by many tasks.
    """
    totals = df.groupBy(*keys).agg(F.sum(value).alias(total))
    totals = totals.withColumn("_spread", F.explode(F.sequence(F.lit(0), F.lit(GROUP_SPREAD - 1))))
    spread = df.withColumn("_spread", F.hash("user_id").bitwiseAND(GROUP_SPREAD - 1))
    return spread.join(totals, [*keys, "_spread"]).drop("_spread")


def _category_of_projects(project_details: DataFrame) -> DataFrame:
    return project_details.select("project_id", utilization_category().alias("category"))


def user_period_measures(
    timesheet: DataFrame,
    project_details: DataFrame,
    start: dt.date,
    end: dt.date,
    by_month: bool = False,
) -> DataFrame:
    """The five utilization measures per user (and month) over a period.

    One scan of the entries, one partial aggregate per (user, project), a join
    of that rollup to the project categories, then the final aggregate per
    user.  Entries on unknown projects fall in neither hours bucket but still
    count for the dates and the allocated time, hence the left join.
    """
    keys = ["user_id", "month"] if by_month else ["user_id"]
    pairs = period_pairs(timesheet, start, end, by_month=by_month)
    return user_measures_from_pairs(pairs, project_details, keys)


def user_measures_from_pairs(pairs: DataFrame, project_details: DataFrame, keys: list[str]) -> DataFrame:
    """The five utilization measures per ``keys`` from a per-project rollup.

    ``pairs`` carries ``keys``, project_id, seconds, allocated, first_date and
    last_date, one row per user (and month) and project.
    """
    joined = pairs.join(_category_of_projects(project_details), "project_id", "left")
    return joined.groupBy(*keys).agg(
        F.sum(F.when(F.col("category") == BILLABLE, F.col("seconds"))).alias("billable_seconds"),
        F.sum(F.when(F.col("category") == NON_BILLABLE_UTILIZATION, F.col("seconds"))).alias(
            "non_billable_seconds"
        ),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("allocated").alias("allocated_seconds"),
    )


def _bucket_hours(
    timesheet: DataFrame, project_details: DataFrame, start: dt.date, end: dt.date, category: str
) -> DataFrame:
    projects = _category_of_projects(project_details).where(F.col("category") == category)
    pairs = keep_matching(period_pairs(timesheet, start, end), projects.select("project_id"), "project_id")
    return (
        pairs.groupBy("user_id")
        .agg(F.sum("seconds").alias("seconds"))
        .select("user_id", "seconds", hours_from_seconds("seconds").alias("hours"))
    )


def billable_hours(timesheet: DataFrame, project_details: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per user: time in the period on projects with billable = 1."""
    return _bucket_hours(timesheet, project_details, start, end, BILLABLE)


def non_billable_hours(
    timesheet: DataFrame, project_details: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Per user: time in the period on projects with utilization = 1 and billable = 0."""
    return _bucket_hours(timesheet, project_details, start, end, NON_BILLABLE_UTILIZATION)


def activity_span(timesheet: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per user: first and last day with an entry in the period, on any project."""
    return (
        timesheet.where(in_period("task_date", start, end) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("task_date").alias("first_date"), F.max("task_date").alias("last_date"))
    )


def allocated_seconds(timesheet: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per user with an approved (status 1) entry in the period: summed allocated seconds."""
    return (
        timesheet.where(in_period("task_date", start, end) & F.col("user_id").isNotNull() & flag_is("status", 1))
        .groupBy("user_id")
        .agg(F.sum(duration_seconds("calc_allocated_hours")).alias("allocated_seconds"))
    )


def missing_timesheets(roster_df: DataFrame, timesheet: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Active employees with no entry dated in the period.

    The right side is the distinct user ids of the period (a map-side
    combined aggregate), so the anti join probes a set of ids, not entries.
    """
    logged = timesheet.where(in_period("task_date", start, end)).select("user_id").distinct()
    return roster_df.join(logged, "user_id", "left_anti").select("user_id", "Employee_Name")


def timesheet_gaps(user_details: DataFrame, timesheet: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per active employee: the longest runs of weekdays in the period without any entry.

    Weekdays are numbered through, so that a Friday and the next Monday are neighbours and a gap
    lies between two logged numbers that do not follow one another.
    """
    monday = start - dt.timedelta(days=start.weekday())
    first, last = min(start.weekday(), 5), (end - monday).days // 7 * 5 + min(end.weekday(), 4)
    days = F.datediff("task_date", F.lit(monday))
    logged = (
        timesheet.where(in_period("task_date", start, end) & (F.weekday("task_date") < 5))
        .select("user_id", (F.floor(days / 7) * 5 + days % 7).cast("int").alias("day"))
        .distinct()
    )
    active = user_details.where(flag_is("active", 1)).select("user_id")
    # The day before the period counts as logged for everyone, and so does the day after it.
    marks = active.withColumn("day", F.lit(first - 1)).unionByName(logged.join(active, "user_id"))
    following = F.lead("day", 1, last + 1).over(Window.partitionBy("user_id").orderBy("day"))
    gaps = marks.withColumn("missing_days", (following - F.col("day") - 1).cast("bigint")).where("missing_days > 0")

    def date_of(day: Column) -> Column:
        return F.date_add(F.lit(monday), (F.floor(day / 5) * 7 + day % 5).cast("int"))

    return gaps.select(
        "user_id",
        date_of(F.col("day") + 1).alias("gap_start"),
        date_of(F.col("day") + F.col("missing_days")).alias("gap_end"),
        "missing_days",
    )


def project_hours(project_details: DataFrame, timesheet: DataFrame) -> DataFrame:
    """Every project with its lifetime worked seconds and hours, NULL when none."""
    totals = project_seconds(timesheet).select("project_id", "seconds")
    return (
        project_details.select("project_id", "project_name")
        .join(totals, "project_id", "left")
        .select("project_id", "project_name", "seconds", hours_from_seconds("seconds").alias("utilizedHours"))
    )


def known_billable_pairs(
    timesheet: DataFrame, project_details: DataFrame, user_details: DataFrame, by_month: bool = False
) -> DataFrame:
    """Worked seconds per (billable project, known user) pair over all dates."""
    pairs = pair_seconds(timesheet, by_month=by_month)
    projects = billable_projects(project_details).select("project_id")
    users = user_details.select("user_id")
    return keep_matching(keep_matching(pairs, projects, "project_id"), users, "user_id")


def project_employee_hours(timesheet: DataFrame, project_details: DataFrame, user_details: DataFrame) -> DataFrame:
    """Hours per billable project and known employee."""
    return known_billable_pairs(timesheet, project_details, user_details).select(
        "project_id", "user_id", "seconds", hours_from_seconds("seconds").alias("hours")
    )


def project_total_hours(timesheet: DataFrame, project_details: DataFrame, user_details: DataFrame) -> DataFrame:
    """As project_employee_hours, each row also carrying its project's total."""
    pairs = known_billable_pairs(timesheet, project_details, user_details)
    return (
        with_group_total(pairs, ["project_id"], "seconds", "project_seconds")
        .select(
            "project_id",
            "user_id",
            "seconds",
            hours_from_seconds("seconds").alias("hours"),
            "project_seconds",
            hours_from_seconds("project_seconds").alias("project_hours"),
        )
    )


def unassigned_hours(
    timesheet: DataFrame, project_details: DataFrame, project_user_mapping: DataFrame
) -> DataFrame:
    """Time on known projects by users holding no assignment row for that project."""
    assigned = project_user_mapping.select("project_id", "user_id").distinct()
    known = keep_matching(pair_seconds(timesheet), project_details.select("project_id"), "project_id")
    return (
        drop_matching(known, assigned, ["project_id", "user_id"])
        .select("project_id", "user_id", "entries", "seconds", hours_from_seconds("seconds").alias("hours"))
    )


def unknown_project_entries(timesheet: DataFrame, project_details: DataFrame) -> DataFrame:
    """Entries per carried project id that is NULL or absent from the projects."""
    return drop_matching(project_seconds(timesheet), project_details.select("project_id"), "project_id").select(
        "project_id", "entries", "seconds"
    )


def unknown_user_entries(timesheet: DataFrame, user_details: DataFrame) -> DataFrame:
    """Entries per carried user id that is NULL or absent from the employees."""
    return drop_matching(user_seconds(timesheet), user_details.select("user_id"), "user_id").select(
        "user_id", "entries", "seconds"
    )


def billing_fanout_audit(
    timesheet: DataFrame,
    project_details: DataFrame,
    project_user_mapping: DataFrame,
    user_details: DataFrame,
) -> DataFrame:
    """Per billable project: assignment rows and how much the all-rows join inflates hours."""
    per_project = (
        known_billable_pairs(timesheet, project_details, user_details)
        .groupBy("project_id")
        .agg(F.sum("seconds").alias("seconds"))
    )
    counts = project_assignment_rates(project_user_mapping).select("project_id", "assignments")
    return (
        per_project.join(counts, "project_id", "left")
        .withColumn("assignments", F.coalesce(F.col("assignments"), F.lit(0).cast("bigint")))
        .select(
            "project_id",
            "assignments",
            "seconds",
            (F.col("assignments") * F.col("seconds")).alias("as_written_seconds"),
        )
    )
