"""Patterns in many time entries: usual durations, projects that share people, and what they foretell."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions.columns import duration_seconds, in_period, month_start
from hourglass.functions.periods import add_months, weekdays
from hourglass.sources.scratch import saved

#: Size of a quantile sketch: percentiles are off by far less than one percent of the entries.
SKETCH_SIZE = 2000

#: Employee-weeks whose sets of projects one task counts. Its memory follows this number, not the size of the tables.
WEEKS_PER_TASK = 100_000


def duration_sketches(timesheet: DataFrame) -> DataFrame:
    """Per project and month: how many entries have a duration, and a sketch of their durations.

    Sketches of any months or projects merge into one, so longer periods need no second look at the entries.
    """
    dated = timesheet.where("project_id is not null and task_date is not null")
    seconds = dated.select("project_id", month_start("task_date").alias("month"), duration_seconds("task_hours").alias("seconds"))
    return seconds.where("seconds is not null").groupBy("project_id", "month").agg(
        F.count("*").alias("durations"), F.kll_sketch_agg_bigint("seconds", SKETCH_SIZE).alias("sketch")
    )


def duration_quantiles(timesheet: DataFrame, project_details: DataFrame) -> DataFrame:
    """Median and 95th percentile of the durations logged to each project, by month and by year."""
    months = duration_sketches(timesheet).join(project_details.select("project_id"), "project_id")
    periods = F.explode(
        F.array(*(F.struct(F.lit(name).alias("period"), F.trunc("month", name).alias("period_start")) for name in ("month", "year")))
    )
    merged = months.select("project_id", periods.alias("p"), "durations", "sketch").groupBy("project_id", "p.period", "p.period_start")
    merged = merged.agg(F.sum("durations").alias("durations"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    return merged.select(
        "project_id",
        "period",
        "period_start",
        "durations",
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.5)).alias("median_seconds"),
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.95)).alias("p95_seconds"),
    )


def projects_worked_together(timesheet: DataFrame, project_details: DataFrame, user_details: DataFrame, least: int) -> DataFrame:
    """Sets of two or more projects that the same employee worked on in the same week, ``least`` times or more.

    ``employee_weeks`` counts the pairs of an employee and a week (from Monday) that have the whole set.
    Each task keeps its sets in memory as trees, so more weeks are dealt to more tasks. The weeks of an
    employee stay together: they are much alike and share branches.
    """
    dated = timesheet.where("user_id is not null and project_id is not null and task_date is not null")
    worked = dated.select("user_id", F.trunc("task_date", "week").alias("week"), "project_id").distinct()
    worked = worked.join(project_details.select("project_id"), "project_id").join(user_details.select("user_id"), "user_id")
    weeks = worked.groupBy("user_id", "week").agg(F.collect_list("project_id").alias("items"))
    weeks = saved(weeks.select("user_id", "items"), "employee-weeks")
    many = weeks.count()
    found = weeks.select(F.col("items").alias("projects"), F.lit(0).cast("bigint").alias("employee_weeks")).limit(0)
    if many >= least:
        tasks = -(-many // WEEKS_PER_TASK)
        # Half a week less, so that rounding never leaves out a set that is found just often enough.
        growth = FPGrowth(itemsCol="items", minSupport=max(0.0, least - 0.5) / many, numPartitions=tasks)
        model = growth.fit(weeks.repartition(tasks, "user_id"))
        found = model.freqItemsets.where(F.size("items") > 1).select(F.array_sort("items").alias("projects"), F.col("freq").alias("employee_weeks"))
    return found


def project_hours_forecast(timesheet: DataFrame, project_details: DataFrame, first: dt.date, months: int) -> DataFrame:
    """The hours expected to be logged to each project in each of ``months`` months from ``first`` on.

    A project is forecast if it has an entry in the year before. It goes on at the median of its monthly
    hours per weekday since its first entry in that year, so that single busy or quiet months do not count
    for much; one without any entry in the last two months is taken to be over. Later entries are never read.
    """
    year = [add_months(first, -n) for n in range(12, 0, -1)]
    ahead = [add_months(first, n) for n in range(months)]
    recent = timesheet.where(in_period("task_date", year[0], first - dt.timedelta(days=1)) & F.col("project_id").isNotNull())
    logged = recent.groupBy("project_id", month_start("task_date").alias("month")).agg(F.sum(duration_seconds("task_hours")).alias("seconds"))
    began = logged.groupBy("project_id").agg(F.min("month").alias("began"), F.max("month").alias("latest"))
    past = F.explode(F.array(*(F.struct(F.lit(m).alias("month"), F.lit(weekdays(m)).alias("weekdays")) for m in year)))
    every = began.select("*", past.alias("p")).where("p.month >= began").select("project_id", "latest", "p.*")
    hours = F.coalesce(F.col("seconds"), F.lit(0)) / 3600 / F.col("weekdays")
    rates = every.join(logged, ["project_id", "month"], "left").groupBy("project_id", "latest").agg(F.median(hours).alias("rate"))
    expected = F.when(F.col("latest") >= F.lit(year[-2]), F.col("rate")).otherwise(0.0)
    coming = F.explode(F.array(*(F.struct(F.lit(m).alias("month"), F.lit(weekdays(m)).alias("weekdays")) for m in ahead)))
    known = rates.join(project_details.select("project_id"), "project_id").select("project_id", expected.alias("rate"), coming.alias("c"))
    return known.select("project_id", "c.month", (F.col("rate") * F.col("c.weekdays")).alias("forecast_hours"))
