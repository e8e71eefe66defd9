"""Shape of the physical plans: one fact scan per report, pushed filters, pruned
columns, no Python UDF, and aggregation before any join with the fact table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourglass.operators.lookups import roster
from hourglass.operators.measures import allocated_seconds, with_group_total
from hourglass.plans import reports
from hourglass.sources.tables import load_tables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df):
    """The physical plan as adaptive execution finished it (shared shuffles reused)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return load_tables(spark, f"{data_dir}/sf0.001")


REPORTS = {
    "project_summary": lambda t: reports.project_summary(t),
    "employee_utilization": lambda t: reports.employee_utilization(t, "2023-01-01", "2023-06-30"),
    "project_billing": lambda t: reports.project_billing(t),
    "project_billing_as_written": lambda t: reports.project_billing_as_written(t),
    "employee_utilization_monthly": lambda t: reports.employee_utilization_monthly(t, "2021-01", "2024-12"),
    "project_billing_monthly": lambda t: reports.project_billing_monthly(t, "2021-01", "2024-12"),
    "project_budget_burn": lambda t: reports.project_budget_burn(t),
    "manager_team_utilization": lambda t: reports.manager_team_utilization(t, "2023-01-01", "2023-06-30"),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_one_fact_scan_and_no_python(tables, name):
    text = final_plan(REPORTS[name](tables))
    assert "isFinalPlan=true" in text
    assert text.count("timesheet.parquet") == 1, text
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text, banned


def test_period_filter_reaches_the_scan(tables):
    text = plan(reports.employee_utilization(tables, "2023-01-01", "2023-06-30"))
    assert "PushedFilters: [IsNotNull(task_date), GreaterThanOrEqual(task_date,2023-01-01)" in text


def test_scan_reads_only_needed_columns(tables):
    text = plan(reports.project_billing(tables))
    scan = [line for line in text.splitlines() if "timesheet.parquet" in line][0]
    assert "ReadSchema: struct<user_id:bigint,project_id:bigint,task_hours:string>" in scan


def _node_column(line):
    stripped = line.lstrip(" :+-")
    return len(line) - len(stripped)


def _ancestors(lines, index):
    """Lines of the nodes above ``lines[index]`` in a plan tree string, nearest first."""
    column = _node_column(lines[index])
    found = []
    for line in reversed(lines[:index]):
        c = _node_column(line)
        if c < column:
            found.append(line.strip(" :+-"))
            column = c
    return found


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_entries_are_aggregated_before_joins(tables, name):
    lines = REPORTS[name](tables)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(lines) if "Relation" in line and "task_hours" in line)
    nearest = [node for node in _ancestors(lines, scan) if node.startswith(("Aggregate", "Join"))]
    assert nearest[0].startswith("Aggregate"), "\n".join(lines)


def _all_jobs():
    from tests.test_expected_sql import CASES

    return [case[0] for case in CASES]


@pytest.mark.parametrize("job", _all_jobs(), ids=[j.__name__ for j in _all_jobs()])
def test_no_cross_joins_or_python_in_any_job(spark, data_dir, job):
    text = final_plan(job(spark, f"{data_dir}/sf0.001"))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in text, (banned, text)


def test_busy_project_is_joined_to_its_total_by_many_tasks(spark):
    rows = spark.range(2000).selectExpr("1L AS project_id", "id AS user_id", "1L AS seconds")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = with_group_total(rows, ["project_id"], "seconds", "total")
        parts = joined.groupBy(F.spark_partition_id(), "total").count().collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {r.total for r in parts} == {2000}
    assert len(parts) > 3 and max(r["count"] for r in parts) < 1200


def test_flags_are_filtered_at_the_scan(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")  # else the plan's text is cut off
    assert "EqualTo(active,1)" in plan(roster(t.user_details))
    allocated = plan(allocated_seconds(t.timesheet, dt.date(2022, 1, 1), dt.date(2022, 12, 31)))
    assert "EqualTo(status,1)" in allocated and allocated.count("Exchange hashpartitioning") == 1
