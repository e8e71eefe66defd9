"""Ready-to-run jobs: each reads the source tables from a folder of Parquet
extracts (``<tables_root>/<table>.parquet``) and returns its result.

Every job takes ``(spark, tables_root)`` and uses the default reporting period
(2023-01-01 to 2023-06-30) or month range (2021-01 to 2024-12) where it has
one; the functions in ``hourglass.plans`` and ``hourglass.operators`` take
explicit parameters.  Jobs that publish snapshots or run streams write under
a fresh folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.columns import name_order_key
from hourglass.functions.periods import DEFAULT_MONTHS, DEFAULT_PERIOD, calendar_ranges, month_end, parse_months, parse_period
from hourglass.operators import entries, lookups, measures, patterns, similar_names, submissions, workload
from hourglass.plans import publish, reports
from hourglass.session import work_folder
from hourglass.sources.scratch import saved
from hourglass.sources.tables import load_tables, read_table, table_path
from hourglass.streaming import current_entries, late_alerts, totals

START, END = DEFAULT_PERIOD
FIRST_MONTH, LAST_MONTH = DEFAULT_MONTHS


# Reports.  The published reports replace their snapshot whole and return
# what the snapshot then holds.


def _published(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    root = work_folder(spark, "snapshots")
    publish.publish_snapshot(report, root, name)
    return publish.read_snapshot(spark, root, name)


def project_summary(spark: SparkSession, tables_root: str) -> DataFrame:
    """Publish the project summary and return it in name order."""
    snapshot = _published(spark, reports.project_summary(load_tables(spark, tables_root)), "project_summary")
    return snapshot.orderBy(name_order_key("Project_name").asc_nulls_first())


def employee_utilization(spark: SparkSession, tables_root: str) -> DataFrame:
    """Publish utilization of every active employee for the default period and return it."""
    report = reports.employee_utilization(load_tables(spark, tables_root), START, END)
    return _published(spark, report, "employee_utilization")


def project_billing(spark: SparkSession, tables_root: str) -> DataFrame:
    """Publish hours and amounts per billable project and employee at their own rates; return them."""
    return _published(spark, reports.project_billing(load_tables(spark, tables_root)), "project_billing")


def project_billing_as_written(spark: SparkSession, tables_root: str) -> DataFrame:
    """Publish the billing figures as the source query computed them (for reconciliation)."""
    report = reports.project_billing_as_written(load_tables(spark, tables_root))
    return _published(spark, report, "project_billing")


def employee_utilization_monthly(spark: SparkSession, tables_root: str) -> DataFrame:
    """Utilization per active employee and calendar month, 2021-01 to 2024-12."""
    return reports.employee_utilization_monthly(load_tables(spark, tables_root), FIRST_MONTH, LAST_MONTH)


def project_billing_monthly(spark: SparkSession, tables_root: str) -> DataFrame:
    """Corrected billing split by calendar month of the work, for monthly invoices."""
    return reports.project_billing_monthly(load_tables(spark, tables_root), FIRST_MONTH, LAST_MONTH)


def blank_filled_project_summary(spark: SparkSession, tables_root: str) -> DataFrame:
    """The project summary with optional columns rendered as published text."""
    return reports.blank_filled_project_summary(load_tables(spark, tables_root))


def blank_filled_utilization(spark: SparkSession, tables_root: str) -> DataFrame:
    """Publish utilization as text with blanks, as the published report shows it."""
    report = reports.blank_filled_utilization(load_tables(spark, tables_root), START, END)
    return _published(spark, report, "employee_utilization")


def project_budget_burn(spark: SparkSession, tables_root: str) -> DataFrame:
    """Logged hours and billed amount against each project's planned hours and budget."""
    return reports.project_budget_burn(load_tables(spark, tables_root))


def manager_team_utilization(spark: SparkSession, tables_root: str) -> DataFrame:
    """Per manager: projects managed and the time logged on them in the default period."""
    return reports.manager_team_utilization(load_tables(spark, tables_root), START, END)


# Building blocks


def active_employees(spark: SparkSession, tables_root: str) -> DataFrame:
    """The roster: active employees with their display names."""
    return lookups.roster(load_tables(spark, tables_root).user_details)


def entries_in_period(spark: SparkSession, tables_root: str) -> DataFrame:
    """Time entries dated within the default period."""
    return entries.entries_in_period(load_tables(spark, tables_root).timesheet, START, END)


def entry_durations(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every time entry with both durations converted to whole seconds."""
    return entries.with_durations(load_tables(spark, tables_root).timesheet)


def project_managers(spark: SparkSession, tables_root: str) -> DataFrame:
    """Each project with each of its managers, by id and display name."""
    t = load_tables(spark, tables_root)
    return lookups.project_managers(t.project_details, t.project_user_mapping, t.user_details)


def project_hours(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every project with the total time ever logged to it."""
    t = load_tables(spark, tables_root)
    return measures.project_hours(t.project_details, t.timesheet)


def project_categories(spark: SparkSession, tables_root: str) -> DataFrame:
    """The utilization bucket of each project."""
    return lookups.project_categories(load_tables(spark, tables_root).project_details)


def projects_by_name(spark: SparkSession, tables_root: str) -> DataFrame:
    """All projects in name order, ignoring case and accents."""
    return lookups.projects_by_name(load_tables(spark, tables_root).project_details)


def employee_project_rates(spark: SparkSession, tables_root: str) -> DataFrame:
    """The rate that applies to each employee on each assigned project."""
    return lookups.employee_project_rates(load_tables(spark, tables_root).project_user_mapping)


def project_assignment_rates(spark: SparkSession, tables_root: str) -> DataFrame:
    """Per project: assignment rows and lowest rate, as the source billing query sees them."""
    return lookups.project_assignment_rates(load_tables(spark, tables_root).project_user_mapping)


def missing_timesheets(spark: SparkSession, tables_root: str) -> DataFrame:
    """Active employees who logged no time in the default period."""
    t = load_tables(spark, tables_root)
    return measures.missing_timesheets(lookups.roster(t.user_details), t.timesheet, START, END)


def billable_hours(spark: SparkSession, tables_root: str) -> DataFrame:
    """Per employee: time on billable projects in the default period."""
    t = load_tables(spark, tables_root)
    return measures.billable_hours(t.timesheet, t.project_details, START, END)


def non_billable_hours(spark: SparkSession, tables_root: str) -> DataFrame:
    """Per employee: time on non-billable projects that count as utilization."""
    t = load_tables(spark, tables_root)
    return measures.non_billable_hours(t.timesheet, t.project_details, START, END)


def activity_span(spark: SparkSession, tables_root: str) -> DataFrame:
    """Per employee: first and last day with logged time in the default period."""
    return measures.activity_span(load_tables(spark, tables_root).timesheet, START, END)


def allocated_seconds(spark: SparkSession, tables_root: str) -> DataFrame:
    """Per employee: allocated seconds of approved entries in the default period."""
    return measures.allocated_seconds(load_tables(spark, tables_root).timesheet, START, END)


def project_employee_hours(spark: SparkSession, tables_root: str) -> DataFrame:
    """Time per billable project and known employee over all dates."""
    t = load_tables(spark, tables_root)
    return measures.project_employee_hours(t.timesheet, t.project_details, t.user_details)


def project_total_hours(spark: SparkSession, tables_root: str) -> DataFrame:
    """The same pairs, each carrying its project's total."""
    t = load_tables(spark, tables_root)
    return measures.project_total_hours(t.timesheet, t.project_details, t.user_details)


# Data-quality audits


def unassigned_hours(spark: SparkSession, tables_root: str) -> DataFrame:
    """Time logged on projects the employee holds no assignment for (cannot be priced)."""
    t = load_tables(spark, tables_root)
    return measures.unassigned_hours(t.timesheet, t.project_details, t.project_user_mapping)


def unknown_project_entries(spark: SparkSession, tables_root: str) -> DataFrame:
    """Entries pointing at no known project, per carried project id."""
    t = load_tables(spark, tables_root)
    return measures.unknown_project_entries(t.timesheet, t.project_details)


def unknown_user_entries(spark: SparkSession, tables_root: str) -> DataFrame:
    """Entries pointing at no known employee, per carried user id."""
    t = load_tables(spark, tables_root)
    return measures.unknown_user_entries(t.timesheet, t.user_details)


def projects_without_manager(spark: SparkSession, tables_root: str) -> DataFrame:
    """Projects the summary leaves out for lack of a known manager."""
    t = load_tables(spark, tables_root)
    return lookups.projects_without_manager(t.project_details, t.project_user_mapping, t.user_details)


def projects_with_multiple_managers(spark: SparkSession, tables_root: str) -> DataFrame:
    """Projects the summary lists more than once, and how many times."""
    t = load_tables(spark, tables_root)
    return lookups.projects_with_multiple_managers(t.project_details, t.project_user_mapping, t.user_details)


def duplicate_time_entries(spark: SparkSession, tables_root: str) -> DataFrame:
    """Groups of identical entries, a sign of double submission."""
    return entries.duplicate_time_entries(load_tables(spark, tables_root).timesheet)


def implausible_durations(spark: SparkSession, tables_root: str) -> DataFrame:
    """Entries whose worked duration is negative or a full day or more."""
    return entries.implausible_durations(load_tables(spark, tables_root).timesheet)


def unparseable_durations(spark: SparkSession, tables_root: str) -> DataFrame:
    """Write entries with unreadable durations to a quarantine table and read it back."""
    rejected = entries.unparseable_durations(load_tables(spark, tables_root).timesheet)
    root = work_folder(spark, "quarantine")
    publish.publish_snapshot(rejected, root, "timesheet_quarantine")
    return publish.read_snapshot(spark, root, "timesheet_quarantine")


def billing_fanout_audit(spark: SparkSession, tables_root: str) -> DataFrame:
    """Per billable project: how far the all-assignments join inflates hours."""
    t = load_tables(spark, tables_root)
    return measures.billing_fanout_audit(t.timesheet, t.project_details, t.project_user_mapping, t.user_details)


def timesheet_gaps(spark: SparkSession, tables_root: str) -> DataFrame:
    """Runs of weekdays in the default period for which an active employee logged no time."""
    t = load_tables(spark, tables_root)
    return measures.timesheet_gaps(t.user_details, t.timesheet, *parse_period(START, END))


def double_submissions(spark: SparkSession, tables_root: str) -> DataFrame:
    """Equal submissions, telling entries sent twice from separate entries that are alike."""
    return submissions.double_submissions(read_table(spark, tables_root, "time_entry_submissions"))


def late_entries(spark: SparkSession, tables_root: str) -> DataFrame:
    """Submissions that came after utilization had been published for their day."""
    return submissions.late_entries(
        read_table(spark, tables_root, "time_entry_submissions"), read_table(spark, tables_root, "report_publications")
    )


def utilization_restatement(spark: SparkSession, tables_root: str) -> DataFrame:
    """Published utilization beside today's, wherever late or corrected entries changed it."""
    t = load_tables(spark, tables_root)
    return submissions.utilization_restatement(
        read_table(spark, tables_root, "time_entry_submissions"),
        read_table(spark, tables_root, "report_publications"),
        t.user_details,
        t.project_details,
    )


def budget_crossing_day(spark: SparkSession, tables_root: str) -> DataFrame:
    """The day on which each project's logged hours went past its planned hours."""
    t = load_tables(spark, tables_root)
    return workload.budget_crossing_day(t.project_details, t.timesheet)


def manager_peak_load(spark: SparkSession, tables_root: str) -> DataFrame:
    """The most projects that each manager has running at the same time, and when."""
    t = load_tables(spark, tables_root)
    return workload.manager_peak_load(t.project_details, t.project_user_mapping, t.user_details)


def utilization_subtotals(spark: SparkSession, tables_root: str) -> DataFrame:
    """Hours by category, employee and month, 2021-01 to 2024-12, with every subtotal."""
    t = load_tables(spark, tables_root)
    first, last = parse_months(FIRST_MONTH, LAST_MONTH)
    return workload.utilization_subtotals(t.timesheet, t.user_details, t.project_details, first, month_end(last))


def team_size_any_range(spark: SparkSession, tables_root: str) -> DataFrame:
    """Employees per project in every month, quarter, half-year and year from 2021-01 to 2024-12.

    The summary table is written first and answers all ranges.
    """
    t = load_tables(spark, tables_root)
    summary = saved(workload.team_months(t.timesheet, t.project_details, t.user_details), "team-months")
    return workload.team_size(summary, calendar_ranges(FIRST_MONTH, LAST_MONTH))


def duration_quantiles(spark: SparkSession, tables_root: str) -> DataFrame:
    """Usual and unusually long time entries of each project, by month and year."""
    t = load_tables(spark, tables_root)
    return patterns.duration_quantiles(t.timesheet, t.project_details)


def project_hours_forecast(spark: SparkSession, tables_root: str) -> DataFrame:
    """Hours expected on each project from July to December 2024."""
    t = load_tables(spark, tables_root)
    return patterns.project_hours_forecast(t.timesheet, t.project_details, dt.date(2024, 7, 1), 6)


def projects_worked_together(spark: SparkSession, tables_root: str) -> DataFrame:
    """Sets of projects that employees worked on in the same week at least 100 times."""
    t = load_tables(spark, tables_root)
    return patterns.projects_worked_together(t.timesheet, t.project_details, t.user_details, 100)


def similar_project_names(spark: SparkSession, tables_root: str) -> DataFrame:
    """Groups of projects that may be one project entered more than once."""
    return similar_names.similar_project_names(load_tables(spark, tables_root).project_details)


def time_entry_history(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every version of each submitted time entry, how long it was valid and what it changed."""
    return submissions.entry_history(read_table(spark, tables_root, "time_entry_submissions"))


def incremental_billing(spark: SparkSession, tables_root: str) -> DataFrame:
    """What each published billing report adds to the one before: hours to invoice and corrections."""
    t = load_tables(spark, tables_root)
    return submissions.incremental_billing(
        read_table(spark, tables_root, "time_entry_submissions"),
        read_table(spark, tables_root, "report_publications"),
        t.project_details,
        t.user_details,
        t.project_user_mapping,
    )


# Publication


def snapshot_changes(spark: SparkSession, tables_root: str) -> DataFrame:
    """Publish the project summary as of the end of 2023, then of today, and compare the two versions."""
    tables, root = load_tables(spark, tables_root), work_folder(spark, "snapshots")
    until = entries.project_seconds(tables.timesheet.where(F.col("task_date") <= F.lit(dt.date(2023, 12, 31))))
    before = publish.publish_snapshot(reports.project_summary(tables, project_totals=until), root, "project_summary")
    publish.publish_snapshot(reports.project_summary(tables), root, "project_summary")
    return publish.changed_rows(spark.read.parquet(before), publish.read_snapshot(spark, root, "project_summary"))


def report_export_csv(spark: SparkSession, tables_root: str) -> DataFrame:
    """Export the blank-filled project summary as CSV and read the text back."""
    report = reports.blank_filled_project_summary(load_tables(spark, tables_root))
    path = publish.export_csv(report, work_folder(spark, "exports"), "project_summary")
    return publish.read_csv_export(spark, path, report.columns)


def snapshot_overwrite(spark: SparkSession, tables_root: str) -> DataFrame:
    """Publish utilization for 2021, then replace it with the default period; read back."""
    tables = load_tables(spark, tables_root)
    root = work_folder(spark, "snapshots")
    publish.publish_snapshot(
        reports.employee_utilization(tables, "2021-01-01", "2021-12-31"), root, "employee_utilization"
    )
    publish.publish_snapshot(reports.employee_utilization(tables, START, END), root, "employee_utilization")
    return publish.read_snapshot(spark, root, "employee_utilization")


def report_refresh(spark: SparkSession, tables_root: str) -> DataFrame:
    """Refresh all three report snapshots and list their row counts."""
    return publish.refresh(load_tables(spark, tables_root), work_folder(spark, "snapshots"), "all", START, END)


# Streaming


def _entry_files(tables_root: str) -> str:
    # Entry files land beside the other extracts as timesheet*.parquet.
    return table_path(tables_root, "timesheet*")


def project_hours_stream(spark: SparkSession, tables_root: str) -> DataFrame:
    """Consume the time entry files as a stream and return every project's totals."""
    tables = load_tables(spark, tables_root)
    run = work_folder(spark, "project-hours-stream")
    totals.update_project_hours(spark, _entry_files(tables_root), f"{run}/checkpoint", f"{run}/tables")
    return totals.project_hours_view(spark, tables.project_details, f"{run}/tables")


def employee_utilization_stream(spark: SparkSession, tables_root: str) -> DataFrame:
    """Consume the time entry files as a stream and return utilization for the default period."""
    tables = load_tables(spark, tables_root)
    run = work_folder(spark, "utilization-stream")
    totals.update_employee_utilization(spark, _entry_files(tables_root), START, END, f"{run}/checkpoint", f"{run}/tables")
    return totals.employee_utilization_view(spark, tables.user_details, tables.project_details, f"{run}/tables")


def current_time_entries(spark: SparkSession, tables_root: str) -> DataFrame:
    """Consume the log of submissions as a stream and return the valid version of every entry."""
    run = work_folder(spark, "current-entries-stream")
    source = table_path(tables_root, "time_entry_submissions*")
    current_entries.update_current_entries(spark, source, f"{run}/checkpoint", f"{run}/table")
    return current_entries.read_current_entries(spark, f"{run}/table")


def late_entry_alerts(spark: SparkSession, tables_root: str) -> DataFrame:
    """Consume the log of submissions as a stream and return an alert for each that came after its day was reported on."""
    run = work_folder(spark, "late-alerts-stream")
    publications = read_table(spark, tables_root, "report_publications")
    source = table_path(tables_root, "time_entry_submissions*")
    late_alerts.update_late_alerts(spark, source, publications, f"{run}/checkpoint", f"{run}/alerts")
    return late_alerts.read_late_alerts(spark, f"{run}/alerts")
