"""How projects and the people on them are loaded over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.columns import display_name, duration_seconds, flag_is, hours_from_seconds, month_start, utilization_category


def budget_crossing_day(project_details: DataFrame, timesheet: DataFrame) -> DataFrame:
    """The first day at the end of which a project had more hours than planned, and the hours it then had.

    Both are NULL for projects that never passed their plan; projects without planned hours are left
    out. Reaching the plan exactly is not passing it, and a later fall below it changes nothing.

    Entries are summed by day first, so that even the busiest project has no more rows to put in
    order than it has days.
    """
    planned = project_details.where("total_hours is not null").select("project_id", "total_hours")
    dated = timesheet.where("project_id is not null and task_date is not null")
    daily = dated.groupBy("project_id", "task_date").agg(F.sum(duration_seconds("task_hours")).alias("seconds")).where("seconds is not null")
    so_far = F.sum("seconds").over(Window.partitionBy("project_id").orderBy("task_date"))
    running = daily.withColumn("so_far", so_far).join(planned, "project_id")
    passed = running.where(F.col("so_far") > F.col("total_hours").cast("bigint") * 3600)
    first = passed.groupBy("project_id").agg(F.min(F.struct("task_date", "so_far")).alias("first"))
    crossed = first.select("project_id", F.col("first.task_date").alias("crossed_on"), F.col("first.so_far").alias("so_far"))
    return planned.join(crossed, "project_id", "left").select(
        "project_id", "total_hours", "crossed_on", hours_from_seconds("so_far").alias("hours_logged")
    )


def manager_peak_load(project_details: DataFrame, project_user_mapping: DataFrame, user_details: DataFrame) -> DataFrame:
    """The most projects that each manager has running on one day, and the first stretch of days with that many.

    A project runs from its start to its end date, both included, or without end if it has none. Managers
    whose projects never run are left out. ``peak_to`` is NULL for a stretch without end.

    A manager's number of projects changes only where one starts or has ended; those days are put in order.
    """
    managed = project_user_mapping.where(flag_is("manager", 1) & F.col("user_id").isNotNull()).select("user_id", "project_id").distinct()
    runs = project_details.where("start_date is not null and (end_date is null or start_date <= end_date)")
    change = F.explode(
        F.array(F.struct(F.col("start_date").alias("day"), F.lit(1).alias("by")), F.struct(F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("by")))
    )
    changes = runs.select("project_id", change.alias("change")).where("change.day is not null")
    # A project that ends as another starts leaves the number as it is.
    daily = managed.join(changes, "project_id").groupBy("user_id", "change.day").agg(F.sum("change.by").alias("by")).where("by <> 0")
    order = Window.partitionBy("user_id").orderBy("day")
    stretches = daily.select("user_id", "day", F.sum("by").over(order).alias("projects"), F.date_sub(F.lead("day").over(order), 1).alias("until"))
    # The most projects first, then the earliest day.
    peaks = stretches.groupBy("user_id").agg(F.min(F.struct((-F.col("projects")).alias("fewest"), "day", "until")).alias("peak"))
    return peaks.join(user_details.select("user_id", display_name().alias("Manager")), "user_id").select(
        "user_id", "Manager", (-F.col("peak.fewest")).alias("peak_projects"), F.col("peak.day").alias("peak_from"), F.col("peak.until").alias("peak_to")
    )


def utilization_subtotals(
    timesheet: DataFrame, user_details: DataFrame, project_details: DataFrame, first_month: dt.date, last_day: dt.date
) -> DataFrame:
    """Hours of active employees by category, employee and month, with every subtotal and the grand total.

    A column that a level leaves out is NULL. Entries are summed per employee, month and project before
    they are joined and added up at all levels.
    """
    dated = timesheet.where(F.col("task_date").between(F.lit(first_month), F.lit(last_day)) & F.col("user_id").isNotNull())
    sums = dated.groupBy("user_id", "project_id", month_start("task_date").alias("month")).agg(F.sum(duration_seconds("task_hours")).alias("seconds"))
    active = user_details.where(flag_is("active", 1)).select("user_id")
    known = project_details.select("project_id", utilization_category().alias("known"))
    rows = sums.join(active, "user_id").join(known, "project_id", "left")
    rows = rows.withColumn("category", F.coalesce("known", F.lit("other")))
    totals = rows.cube("category", "user_id", "month").agg(F.sum("seconds").alias("seconds"), F.count("*").alias("rows"))
    # Of no entries at all there is no grand total either.
    return totals.where("rows > 0").select("category", "user_id", "month", hours_from_seconds("seconds").alias("hours"))


def team_months(timesheet: DataFrame, project_details: DataFrame, user_details: DataFrame) -> DataFrame:
    """A small table from which the number of employees on a project is found for any range of months.

    ``employees`` of a row worked on the project in ``month`` and had done so last in ``month_before``
    (NULL: never). Its size does not depend on the number of employees.
    """
    dated = timesheet.where("user_id is not null and project_id is not null and task_date is not null")
    worked = dated.select("project_id", "user_id", month_start("task_date").alias("month")).distinct()
    worked = worked.join(project_details.select("project_id"), "project_id").join(user_details.select("user_id"), "user_id")
    before = F.lag("month").over(Window.partitionBy("project_id", "user_id").orderBy("month"))
    return worked.withColumn("month_before", before).groupBy("project_id", "month", "month_before").agg(F.count("*").alias("employees"))


def team_size(team_months: DataFrame, ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """The exact number of employees per project and range of months (first days of the first and the last).

    An employee counts in the first month of the range in which they worked on the project: the one whose
    month before lies outside. Ranges without anyone, or with their ends swapped, give no row.
    """
    if not ranges:
        nothing = team_months.withColumnsRenamed({"month": "first_month", "month_before": "last_month"}).limit(0)
        return nothing.select("project_id", "first_month", "last_month", "employees")
    spans = F.array(*(F.struct(F.lit(a).alias("first_month"), F.lit(b).alias("last_month")) for a, b in sorted(set(ranges))))
    before = F.col("month_before")
    holds = F.filter(
        spans, lambda r: F.col("month").between(r["first_month"], r["last_month"]) & (before.isNull() | (before < r["first_month"]))
    )
    found = team_months.select("project_id", "employees", F.explode(holds).alias("range"))
    return found.groupBy("project_id", "range.first_month", "range.last_month").agg(F.sum("employees").alias("employees"))
