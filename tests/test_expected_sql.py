"""Every job against SQL that states its expected result, run by DuckDB over the same Parquet tables.

Employee utilization and the billing report as written are tested against rows worked out by hand
in ``test_golden``.
"""

import duckdb
import pytest

from hourglass import jobs
from hourglass.sources.schemas import LOG_SCHEMAS, TABLE_NAMES

PLANS = "hourglass.plans"
OPS = "hourglass.operators"

CASES = [
    (jobs.project_summary, PLANS, "project_summary"),
    (jobs.project_billing, PLANS, "project_billing"),
    (jobs.employee_utilization_monthly, PLANS, "employee_utilization_monthly"),
    (jobs.project_billing_monthly, PLANS, "project_billing_monthly"),
    (jobs.blank_filled_project_summary, PLANS, "blank_filled_project_summary"),
    (jobs.blank_filled_utilization, PLANS, "blank_filled_utilization"),
    (jobs.project_budget_burn, PLANS, "project_budget_burn"),
    (jobs.manager_team_utilization, PLANS, "manager_team_utilization"),
    (jobs.report_export_csv, PLANS, "project_summary_csv_text"),
    (jobs.report_refresh, PLANS, "report_row_counts"),
    (jobs.active_employees, OPS, "active_employees"),
    (jobs.entries_in_period, OPS, "entries_in_period"),
    (jobs.entry_durations, OPS, "entry_durations"),
    (jobs.project_managers, OPS, "project_managers"),
    (jobs.project_hours, OPS, "project_hours"),
    (jobs.project_categories, OPS, "project_categories"),
    (jobs.projects_by_name, OPS, "projects_by_name"),
    (jobs.employee_project_rates, OPS, "employee_project_rates"),
    (jobs.project_assignment_rates, OPS, "project_assignment_rates"),
    (jobs.missing_timesheets, OPS, "missing_timesheets"),
    (jobs.billable_hours, OPS, "billable_hours"),
    (jobs.non_billable_hours, OPS, "non_billable_hours"),
    (jobs.activity_span, OPS, "activity_span"),
    (jobs.allocated_seconds, OPS, "allocated_seconds"),
    (jobs.project_employee_hours, OPS, "project_employee_hours"),
    (jobs.project_total_hours, OPS, "project_total_hours"),
    (jobs.unassigned_hours, OPS, "unassigned_hours"),
    (jobs.unknown_project_entries, OPS, "unknown_project_entries"),
    (jobs.unknown_user_entries, OPS, "unknown_user_entries"),
    (jobs.projects_without_manager, OPS, "projects_without_manager"),
    (jobs.projects_with_multiple_managers, OPS, "projects_with_multiple_managers"),
    (jobs.duplicate_time_entries, OPS, "duplicate_time_entries"),
    (jobs.implausible_durations, OPS, "implausible_durations"),
    (jobs.unparseable_durations, OPS, "unparseable_durations"),
    (jobs.billing_fanout_audit, OPS, "billing_fanout_audit"),
    (jobs.timesheet_gaps, OPS, "timesheet_gaps"),
    (jobs.double_submissions, OPS, "double_submissions"),
    (jobs.late_entries, OPS, "late_entries"),
    (jobs.utilization_restatement, OPS, "utilization_restatement"),
    (jobs.budget_crossing_day, OPS, "budget_crossing_day"),
    (jobs.manager_peak_load, OPS, "manager_peak_load"),
    (jobs.utilization_subtotals, OPS, "utilization_subtotals"),
    (jobs.team_size_any_range, OPS, "team_size_any_range"),
    (jobs.time_entry_history, OPS, "time_entry_history"),
    (jobs.incremental_billing, OPS, "incremental_billing"),
    (jobs.projects_worked_together, OPS, "projects_worked_together"),
    (jobs.late_entry_alerts, "hourglass.streaming", "late_entry_alerts"),
    (jobs.current_time_entries, "hourglass.streaming", "current_time_entries"),
    (jobs.project_hours_stream, OPS, "project_hours"),
    (jobs.employee_utilization_stream, "hourglass.streaming", "employee_utilization_by_user"),
]


def duck(tables_dir):
    con = duckdb.connect()
    for name in (*TABLE_NAMES, *LOG_SCHEMAS):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def hashable(row):
    return tuple(tuple(value) if isinstance(value, list) else value for value in row)


def test_projects_by_name_ignores_case_and_accents(spark):
    from hourglass.operators.lookups import projects_by_name

    projects = spark.createDataFrame(
        [(1, "beta"), (2, "\u00c1tlas"), (3, " zed"), (4, "atlas"), (5, None), (6, "Atlas"), (7, "Cedar")],
        "project_id bigint, project_name string",
    )
    got = [r.project_id for r in projects_by_name(projects).collect()]
    assert got == [5, 3, 2, 4, 6, 1, 7]
