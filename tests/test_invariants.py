"""Invariants that hold on any input: scaling, additivity over periods, partitioning."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hourglass.operators import entries, lookups, measures
from hourglass.plans import reports
from hourglass.sources.tables import Tables, load_tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, data_dir, request):
    return load_tables(spark, f"{data_dir}/{request.param}")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_as_written_seconds_are_assignments_times_own_seconds(tables):
    pairs = measures.known_billable_pairs(tables.timesheet, tables.project_details, tables.user_details)
    n = lookups.project_assignment_rates(tables.project_user_mapping).select("project_id", "assignments")
    expected = pairs.join(n, "project_id").select(
        "project_id", "user_id", (F.col("assignments") * F.col("seconds")).alias("scaled")
    )
    audit = measures.billing_fanout_audit(
        tables.timesheet, tables.project_details, tables.project_user_mapping, tables.user_details
    )
    per_project = expected.groupBy("project_id").agg(F.sum("scaled").alias("scaled"))
    got = audit.where(F.col("assignments") > 0).select("project_id", F.col("as_written_seconds").alias("scaled"))
    assert rows(got) == rows(per_project)
    assert audit.count() >= per_project.count()


def test_period_measures_add_up_over_adjacent_periods(tables):
    a, m, b = dt.date(2022, 1, 1), dt.date(2022, 6, 30), dt.date(2022, 12, 31)
    whole = measures.billable_hours(tables.timesheet, tables.project_details, a, b)
    first = measures.billable_hours(tables.timesheet, tables.project_details, a, m)
    second = measures.billable_hours(tables.timesheet, tables.project_details, m + dt.timedelta(days=1), b)
    halves = (
        first.select("user_id", "seconds")
        .unionByName(second.select("user_id", "seconds"))
        .groupBy("user_id")
        .agg(F.sum("seconds").alias("seconds"))
    )
    assert rows(halves) == rows(whole.select("user_id", "seconds"))
    spans = measures.activity_span(tables.timesheet, a, b).collect()
    assert all(a <= r.first_date <= r.last_date <= b for r in spans)


def test_repartitioning_changes_nothing(tables):
    shuffled = Tables(
        user_details=tables.user_details.repartition(3),
        project_details=tables.project_details.repartition(5),
        project_user_mapping=tables.project_user_mapping.repartition(2),
        timesheet=tables.timesheet.repartition(7, "task_hours"),
    )
    for build in (
        lambda t: reports.project_summary(t),
        lambda t: reports.employee_utilization(t, "2022-01-01", "2022-12-31"),
        lambda t: reports.project_billing(t),
        lambda t: reports.project_billing_as_written(t),
        lambda t: entries.duplicate_time_entries(t.timesheet),
    ):
        assert rows(build(shuffled)) == rows(build(tables))
