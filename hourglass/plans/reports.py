"""The three published reports and their variants.

* ``project_summary``: every project with each manager, planned figures and
  lifetime hours, ordered by name.
* ``employee_utilization``: billable and non-billable hours, first and last
  day and allocated seconds of every active employee in a period.
* ``project_billing``: hours and billed amount per billable project and
  employee at the employee's own rate, with the project's total hours.
* ``project_billing_as_written``: the billing figures the source system's
  query produces, where every entry is counted once per assignment row of its
  project (kept to audit and reconcile earlier invoices).

Reports stay typed; ``blank_filled_*`` render the optional columns as the
published text, with blanks for missing values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions.columns import (
    BILLABLE,
    NON_BILLABLE_UTILIZATION,
    amount_from_seconds,
    blank_if_null,
    display_name,
    flag_is,
    hours_from_seconds,
    name_order_key,
    utilization_category,
)
from hourglass.functions.periods import month_end, parse_months, parse_period
from hourglass.operators.entries import entry_pairs, pair_seconds, period_pairs, project_seconds
from hourglass.operators.lookups import billable_projects, employee_project_rates, project_assignment_rates, roster
from hourglass.operators.measures import keep_matching, known_billable_pairs, user_period_measures, with_group_total
from hourglass.sources.tables import Tables

PROJECT_SUMMARY_COLUMNS = [
    "Project_name",
    "Sow_id",
    "Total_hours",
    "Manager",
    "Start_date",
    "End_date",
    "Project_classification",
    "Budget",
    "Billable",
    "Utilization",
    "utilizedHours",
]

UTILIZATION_COLUMNS = [
    "Employee_Name",
    "Hours_logged_to_Billable_utilization",
    "Hours_logged_to_Non_Billable_utilization",
    "Date_Range_From",
    "Date_Range_To",
    "Calc_Allocated_Hours",
]

BILLING_COLUMNS = [
    "Project_name",
    "Employee_name",
    "Hours_logged_for_billable_utilization_for_project",
    "Billing_rate_for_employee",
    "Total_hours_logged_to_project",
]


def project_summary(tables: Tables, ordered: bool = True, project_totals: DataFrame | None = None) -> DataFrame:
    """One row per manager assignment (manager = 1) of a known project and user.

    A project with two managers, or a repeated assignment row, appears twice
    with its full hours on both rows; a project without a manager is absent.
    Hours cover every entry of the project: any user, date or status.
    ``project_totals`` (project_id, seconds) may be given when already computed.
    """
    if project_totals is None:
        project_totals = project_seconds(tables.timesheet)
    hours = project_totals.select("project_id", "seconds")
    managers = tables.project_user_mapping.where(flag_is("manager", 1)).select("project_id", "user_id")
    users = tables.user_details.select("user_id", display_name().alias("Manager"))
    projects = tables.project_details
    df = (
        managers.join(projects, "project_id")
        .join(users, "user_id")
        .join(hours, "project_id", "left")
        .select(
            F.col("project_name").alias("Project_name"),
            F.col("sow_id").alias("Sow_id"),
            F.col("total_hours").alias("Total_hours"),
            "Manager",
            F.col("start_date").alias("Start_date"),
            F.col("end_date").alias("End_date"),
            F.col("project_classification").alias("Project_classification"),
            F.col("budget").alias("Budget"),
            F.col("billable").alias("Billable"),
            F.col("utilization").alias("Utilization"),
            hours_from_seconds("seconds").alias("utilizedHours"),
            "project_id",
            "user_id",
        )
    )
    if ordered:
        # Names sort ignoring case and accents, NULL first; ties by ids so
        # reruns give the same order.
        df = df.orderBy(name_order_key("Project_name").asc_nulls_first(), "project_id", "user_id")
    return df.select(*PROJECT_SUMMARY_COLUMNS)


def utilization_rows(
    tables: Tables,
    start: dt.date | str,
    end: dt.date | str,
    keep_user_id: bool = False,
    measures: DataFrame | None = None,
) -> DataFrame:
    """Utilization per active employee; ``measures`` per user may be given when already computed."""
    start, end = parse_period(start, end)
    if measures is None:
        measures = user_period_measures(tables.timesheet, tables.project_details, start, end)
    cols = ["user_id"] if keep_user_id else []
    return roster(tables.user_details).join(measures, "user_id", "left").select(
        *cols,
        "Employee_Name",
        hours_from_seconds("billable_seconds").alias("Hours_logged_to_Billable_utilization"),
        hours_from_seconds("non_billable_seconds").alias("Hours_logged_to_Non_Billable_utilization"),
        F.col("first_date").alias("Date_Range_From"),
        F.col("last_date").alias("Date_Range_To"),
        F.col("allocated_seconds").alias("Calc_Allocated_Hours"),
    )


def employee_utilization(tables: Tables, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per active employee for an inclusive period, even without entries.

    ``Calc_Allocated_Hours`` holds seconds, as the published report always has.
    A period whose start is after its end leaves every measure NULL.
    """
    return utilization_rows(tables, start, end)


def employee_utilization_monthly(
    tables: Tables, first_month: dt.date | str, last_month: dt.date | str
) -> DataFrame:
    """Utilization per active employee and calendar month of an inclusive range.

    The employee-by-month grid is generated per roster row with ``explode``
    (no join of unrelated tables); the measures are one grouped pass over
    the entries of the whole range.
    """
    first, last = parse_months(first_month, last_month)
    end = month_end(last)
    measures = user_period_measures(tables.timesheet, tables.project_details, first, end, by_month=True)
    # A reversed range has no months; sequence() would reject it.
    months = F.sequence(F.lit(first), F.lit(max(first, last)), F.expr("INTERVAL 1 MONTH"))
    grid = roster(tables.user_details).select(
        "user_id", F.explode(months).alias("month"), "Employee_Name"
    )
    if first > last:
        grid = grid.where(F.lit(False))
    return grid.join(measures, ["user_id", "month"], "left").select(
        "user_id",
        "month",
        "Employee_Name",
        hours_from_seconds("billable_seconds").alias("Hours_logged_to_Billable_utilization"),
        hours_from_seconds("non_billable_seconds").alias("Hours_logged_to_Non_Billable_utilization"),
        F.col("first_date").alias("Date_Range_From"),
        F.col("last_date").alias("Date_Range_To"),
        F.col("allocated_seconds").alias("Calc_Allocated_Hours"),
    )


def _billing_pairs(tables: Tables, by_month: bool = False, pairs: DataFrame | None = None) -> DataFrame:
    """Worked seconds per billable project and known employee, with their names.

    One join each both selects the pairs and brings the name. ``pairs`` may be given when already
    computed, for all projects and employees.
    """
    projects = billable_projects(tables.project_details)
    users = tables.user_details.select("user_id", display_name().alias("Employee_name"))
    if pairs is None:
        pairs = pair_seconds(tables.timesheet, by_month=by_month)
    return (
        pairs.join(projects, "project_id")
        .join(users, "user_id")
    )


def project_billing(tables: Tables, pairs: DataFrame | None = None) -> DataFrame:
    """Hours and amount per billable project and known employee, at the pair's own rate.

    The rate is the lowest non-NULL ``hourly_rate`` of the assignment rows of
    that project and employee; time without an assignment keeps its hours and
    has a NULL amount.  The bridge is reduced to one row per pair before the
    join, so duplicated assignments never multiply hours.  ``pairs``
    (project_id, user_id, seconds) may be given when already computed.
    """
    rates = employee_project_rates(tables.project_user_mapping).select("project_id", "user_id", "hourly_rate")
    priced = _billing_pairs(tables, pairs=pairs).join(rates, ["project_id", "user_id"], "left")
    return (
        with_group_total(priced, ["project_id"], "seconds", "project_seconds")
        .select(
            F.col("project_name").alias("Project_name"),
            "Employee_name",
            hours_from_seconds("seconds").alias("Hours_logged_for_billable_utilization_for_project"),
            amount_from_seconds("seconds", "hourly_rate").alias("Billing_rate_for_employee"),
            hours_from_seconds("project_seconds").alias("Total_hours_logged_to_project"),
        )
    )


def project_billing_as_written(tables: Tables) -> DataFrame:
    """The billing figures with every entry counted once per assignment row of its project.

    ``n`` is the project's assignment row count (any user, repeats included)
    and the rate is the project's lowest assigned rate.  Instead of joining
    every entry to every assignment row, the pair rollup is multiplied by
    ``n``, which gives the same numbers without expanding any rows.  Projects
    without assignment rows are absent, as in the source query.
    """
    per_project = project_assignment_rates(tables.project_user_mapping)
    scaled = (
        _billing_pairs(tables)
        .join(per_project, "project_id")
        .withColumn("scaled_seconds", F.col("assignments") * F.col("seconds"))
    )
    return with_group_total(scaled, ["project_id"], "scaled_seconds", "project_seconds").select(
        F.col("project_name").alias("Project_name"),
        "Employee_name",
        hours_from_seconds("scaled_seconds").alias("Hours_logged_for_billable_utilization_for_project"),
        amount_from_seconds("scaled_seconds", "lowest_rate").alias("Billing_rate_for_employee"),
        hours_from_seconds("project_seconds").alias("Total_hours_logged_to_project"),
    )


def project_billing_monthly(
    tables: Tables, first_month: dt.date | str, last_month: dt.date | str
) -> DataFrame:
    """The corrected billing figures per calendar month of the work, for monthly invoices."""
    first, last = parse_months(first_month, last_month)
    rates = employee_project_rates(tables.project_user_mapping).select("project_id", "user_id", "hourly_rate")
    ts = tables.timesheet.where(F.col("task_date").between(F.lit(first), F.lit(month_end(last))))
    pairs = known_billable_pairs(ts, tables.project_details, tables.user_details, by_month=True)
    priced = pairs.join(rates, ["project_id", "user_id"], "left")
    return (
        with_group_total(priced, ["month", "project_id"], "seconds", "project_seconds")
        .select(
            "month",
            "project_id",
            "user_id",
            hours_from_seconds("seconds").alias("hours"),
            amount_from_seconds("seconds", "hourly_rate").alias("amount"),
            hours_from_seconds("project_seconds").alias("project_hours"),
        )
    )


def blank_filled_project_summary(tables: Tables) -> DataFrame:
    """The project summary as published: four optional columns as text, blanks for NULL."""
    return project_summary(tables).select(
        "Project_name",
        blank_if_null("Sow_id").alias("Sow_id"),
        blank_if_null("Total_hours").alias("Total_hours"),
        "Manager",
        "Start_date",
        "End_date",
        blank_if_null("Project_classification").alias("Project_classification"),
        "Budget",
        "Billable",
        "Utilization",
        blank_if_null("utilizedHours").alias("utilizedHours"),
    )


def blank_filled_utilization(tables: Tables, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Employee utilization as published: the five measures as text, blanks for NULL."""
    return employee_utilization(tables, start, end).select(
        "Employee_Name",
        *[blank_if_null(c).alias(c) for c in UTILIZATION_COLUMNS[1:]],
    )


def project_budget_burn(tables: Tables) -> DataFrame:
    """Every project's logged hours and billed amount against its planned hours and budget.

    ``logged_hours`` counts every entry of the project (any user, date or
    status), as the project summary does; ``billed_amount`` sums the amounts
    of the corrected billing report for the project (billable projects only,
    NULL when no employee has a rate).  The remaining figures are planned
    minus used, NULL when either side is; ``over_plan`` is true when hours or
    amount exceed the plan.  Both measures come from one rollup of the
    entries per (project, user) and one aggregate per project, so the
    entries are read once.
    """
    rollup = entry_pairs(tables.timesheet)
    users = tables.user_details.select("user_id", F.lit(True).alias("known_user"))
    billable = tables.project_details.where(flag_is("billable", 1)).select(
        "project_id", F.lit(True).alias("billable_project")
    )
    rates = employee_project_rates(tables.project_user_mapping).select("project_id", "user_id", "hourly_rate")
    priced = F.col("known_user") & F.col("billable_project")
    per_project = (
        rollup.join(users, "user_id", "left")
        .join(billable, "project_id", "left")
        .join(rates, ["project_id", "user_id"], "left")
        .groupBy("project_id")
        .agg(
            F.sum("seconds").alias("logged_seconds"),
            F.sum(F.when(priced, amount_from_seconds("seconds", "hourly_rate"))).cast("decimal(24,6)").alias(
                "billed_amount"
            ),
        )
    )
    df = (
        tables.project_details.select("project_id", "project_name", "total_hours", "budget")
        .join(per_project, "project_id", "left")
        .withColumn("logged_hours", hours_from_seconds("logged_seconds"))
    )
    hours_left = (F.col("total_hours").cast("decimal(18,4)") - F.col("logged_hours")).cast("decimal(19,4)")
    budget_left = (F.col("budget").cast("decimal(24,6)") - F.col("billed_amount")).cast("decimal(25,6)")
    return df.select(
        "project_id",
        "project_name",
        "total_hours",
        "logged_hours",
        hours_left.alias("hours_remaining"),
        "budget",
        "billed_amount",
        budget_left.alias("budget_remaining"),
        ((F.coalesce(hours_left < 0, F.lit(False))) | (F.coalesce(budget_left < 0, F.lit(False)))).alias("over_plan"),
    )


def manager_team_utilization(tables: Tables, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Per manager: utilization of the projects they manage over an inclusive period.

    A manager is the user of an assignment row with manager = 1 on a known
    project, the user existing (active or not).  For each manager: the number
    of distinct projects managed; billable and non-billable-utilization hours
    logged in the period on those projects by known employees (a project with
    two managers counts for both); and ``team_size``, the number of distinct
    employees who logged that time.  Managers whose projects have no time in
    the period keep NULL hours and a team of 0.

    The entries are reduced to one row per (project, employee) first; the
    join to managers then fans each of those out only by the few managers of
    its project.
    """
    start, end = parse_period(start, end)
    users = tables.user_details.select("user_id")
    managed = (
        tables.project_user_mapping.where(flag_is("manager", 1))
        .select("project_id", F.col("user_id").alias("manager_id"))
        .join(users.withColumnRenamed("user_id", "manager_id"), "manager_id")
        .join(tables.project_details.select("project_id", utilization_category().alias("category")), "project_id")
        .distinct()
    )
    work = keep_matching(period_pairs(tables.timesheet, start, end).select("user_id", "project_id", "seconds"), users, "user_id")
    logged = (
        managed.join(work, "project_id")
        .groupBy("manager_id")
        .agg(
            F.sum(F.when(F.col("category") == BILLABLE, F.col("seconds"))).alias("billable_seconds"),
            F.sum(F.when(F.col("category") == NON_BILLABLE_UTILIZATION, F.col("seconds"))).alias(
                "non_billable_seconds"
            ),
            F.countDistinct("user_id").alias("team_size"),
        )
    )
    projects = managed.groupBy("manager_id").agg(F.count(F.lit(1)).alias("projects"))
    names = tables.user_details.select(F.col("user_id").alias("manager_id"), display_name().alias("Manager"))
    return (
        projects.join(names, "manager_id")
        .join(logged, "manager_id", "left")
        .select(
            F.col("manager_id").alias("user_id"),
            "Manager",
            "projects",
            F.coalesce(F.col("team_size"), F.lit(0).cast("bigint")).alias("team_size"),
            hours_from_seconds("billable_seconds").alias("billable_hours"),
            hours_from_seconds("non_billable_seconds").alias("non_billable_hours"),
        )
    )
