"""Edge cases of the reports on small tables built by the tests (all rows made up)."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from hourglass.operators import entries, lookups, measures
from hourglass.plans import reports
from tests import golden

D = dt.date


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_duplicated_assignment(spark):
    # A repeated manager row repeats the summary row, raises n in the
    # as-written billing and leaves the corrected billing unchanged.
    t = golden.make_tables(spark, mapping=golden.MAPPING + [(10, 1, 1, Decimal("100.00"))])
    summary = [r for r in reports.project_summary(t).collect() if r.Project_name == "Atlas"]
    assert len(summary) == 2
    assert rows(reports.project_billing(t)) == Counter(golden.PROJECT_BILLING)
    as_written = {r.Employee_name: r for r in reports.project_billing_as_written(t).collect()}
    assert as_written["Ada Lane"].Hours_logged_for_billable_utilization_for_project == Decimal("22.5000")


def test_equal_names_stay_separate(spark):
    users = golden.USERS + [(6, "Ada", "Lane", 1)]
    ents = golden.ENTRIES + [(6, 10, D(2024, 1, 2), "01:00:00", "01:00:00", 1)]
    t = golden.make_tables(spark, users=users, entries=ents)
    ada = [r for r in reports.project_billing(t).collect() if r.Employee_name == "Ada Lane"]
    assert sorted(r.Hours_logged_for_billable_utilization_for_project for r in ada) == [
        Decimal("1.0000"),
        Decimal("7.5000"),
    ]
    util = [r for r in reports.employee_utilization(t, "2024-01-01", "2024-01-31").collect() if r[0] == "Ada Lane"]
    assert len(util) == 2


def test_unknown_user_counts_only_in_project_hours(spark):
    ents = golden.ENTRIES + [(77, 10, D(2024, 1, 3), "10:00:00", "01:00:00", 1)]
    t = golden.make_tables(spark, entries=ents)
    atlas = [r for r in reports.project_summary(t).collect() if r.Project_name == "Atlas"][0]
    assert atlas.utilizedHours == Decimal("18.8333")
    assert rows(reports.project_billing(t)) == Counter(golden.PROJECT_BILLING)
    assert len(reports.employee_utilization(t, "2024-01-01", "2024-01-31").collect()) == 4
    unknown = rows(measures.unknown_user_entries(t.timesheet, t.user_details))
    assert unknown == Counter({(77, 1, 36000): 1})


def test_null_date_counts_everywhere_but_periods(spark):
    ents = golden.ENTRIES + [(1, 10, None, "01:00:00", "01:00:00", 1)]
    t = golden.make_tables(spark, entries=ents)
    atlas = [r for r in reports.project_summary(t).collect() if r.Project_name == "Atlas"][0]
    assert atlas.utilizedHours == Decimal("9.8333")
    billing = {r.Employee_name: r for r in reports.project_billing(t).collect()}
    assert billing["Ada Lane"].Hours_logged_for_billable_utilization_for_project == Decimal("8.5000")
    util = {r[0]: r for r in reports.employee_utilization(t, "2000-01-01", "2100-01-01").collect()}
    assert util["Ada Lane"].Calc_Allocated_Hours == 32400 + 28800


def test_flag_two_is_neither(spark):
    projects = golden.PROJECTS + [(60, "Flag", None, None, None, None, None, None, 2, 1)]
    users = golden.USERS + [(7, "Two", "Flags", 2)]
    mapping = golden.MAPPING + [(60, 1, 2, Decimal("1.00"))]
    ents = golden.ENTRIES + [(1, 60, D(2024, 1, 4), "01:00:00", None, 2)]
    t = golden.make_tables(spark, users=users, projects=projects, mapping=mapping, entries=ents)
    names = [r.Project_name for r in reports.project_summary(t).collect()]
    assert "Flag" not in names
    util = {r[0]: r for r in reports.employee_utilization(t, "2024-01-01", "2024-01-31").collect()}
    assert "Two Flags" not in util
    assert util["Ada Lane"].Hours_logged_to_Billable_utilization == Decimal("3.5000")
    assert util["Ada Lane"].Hours_logged_to_Non_Billable_utilization is None
    assert util["Ada Lane"].Calc_Allocated_Hours == 32400
    cats = dict(lookups.project_categories(t.project_details).collect())
    assert cats[60] == "other"


def test_reversed_period_keeps_roster_with_null_measures(spark):
    t = golden.make_tables(spark)
    got = reports.employee_utilization(t, "2024-01-31", "2024-01-01").collect()
    assert len(got) == 4
    assert all(all(v is None for v in r[1:]) for r in got)
    assert entries.entries_in_period(t.timesheet, D(2024, 1, 31), D(2024, 1, 1)).count() == 0
    assert reports.employee_utilization_monthly(t, "2024-02", "2024-01").count() == 0


def test_empty_tables(spark):
    t = golden.make_tables(spark, users=[], projects=[], mapping=[], entries=[])
    assert reports.project_summary(t).count() == 0
    assert reports.employee_utilization(t, "2024-01-01", "2024-01-31").count() == 0
    assert reports.project_billing(t).count() == 0
    assert reports.project_billing_as_written(t).count() == 0


def test_hot_project_and_repeated_rows_all_count(spark):
    # One pair holds most of the rows, all equal: every copy counts once.
    ents = golden.ENTRIES + [(1, 10, D(2024, 1, 2), "00:01:00", "00:00:00", 1)] * 3000
    t = golden.make_tables(spark, entries=ents)
    billing = {r.Employee_name: r for r in reports.project_billing(t).collect()}
    assert billing["Ada Lane"].Hours_logged_for_billable_utilization_for_project == Decimal("57.5000")
    dups = entries.duplicate_time_entries(t.timesheet).collect()
    assert [r.copies for r in dups] == [3000]


def test_monthly_grid_has_every_month(spark):
    t = golden.make_tables(spark)
    df = reports.employee_utilization_monthly(t, "2024-01", "2024-03")
    assert df.count() == 4 * 3
    jan = {r.Employee_Name: r for r in df.collect() if r.month == D(2024, 1, 1)}
    assert jan["Ada Lane"].Hours_logged_to_Billable_utilization == Decimal("3.5000")
    feb = {r.Employee_Name: r for r in df.collect() if r.month == D(2024, 2, 1)}
    assert feb["Ada Lane"].Hours_logged_to_Billable_utilization == Decimal("4.0000")


def test_billing_monthly_sums_to_billing(spark):
    t = golden.make_tables(spark)
    monthly = reports.project_billing_monthly(t, "2024-01", "2024-12").collect()
    total = sum(r.hours for r in monthly if r.project_id == 10)
    assert total == Decimal("8.8333")
    feb = [r for r in monthly if r.month == D(2024, 2, 1)]
    assert [(r.user_id, r.hours, r.amount, r.project_hours) for r in feb] == [
        (1, Decimal("4.0000"), Decimal("400.000000"), Decimal("4.0000"))
    ]


def test_managers_and_audits(spark):
    t = golden.make_tables(spark)
    assert rows(lookups.projects_without_manager(t.project_details, t.project_user_mapping, t.user_details)) == Counter(
        {(50, "Echo"): 1}
    )
    assert rows(
        lookups.projects_with_multiple_managers(t.project_details, t.project_user_mapping, t.user_details)
    ) == Counter({(20, "beacon", 2): 1})
    unassigned = rows(measures.unassigned_hours(t.timesheet, t.project_details, t.project_user_mapping))
    assert unassigned == Counter({(10, 4, 1, 3600, Decimal("1.0000")): 1, (50, 2, 1, 7200, Decimal("2.0000")): 1})
    fanout = rows(
        measures.billing_fanout_audit(t.timesheet, t.project_details, t.project_user_mapping, t.user_details)
    )
    assert fanout == Counter({(10, 2, 31800, 63600): 1, (50, 0, 7200, 0): 1})


def test_mistyped_durations_stop_no_report(spark):
    # Made-up slips of the keyboard that would push a total out of range.
    slips = [(1, 10, dt.date(2024, 1, 3), text, text, 1) for text in ("999999999999999:00:00", "2000000000000000:00:00", "2000000000000000:00:00")]
    tables = golden.make_tables(spark, entries=golden.ENTRIES + slips)
    assert sorted(map(tuple, reports.project_billing(tables).collect()), key=str) == sorted(golden.PROJECT_BILLING, key=str)
    assert [r.utilizedHours for r in reports.project_summary(tables).collect()] == [row[-1] for row in golden.PROJECT_SUMMARY]
    utilization = reports.employee_utilization(tables, "2024-01-01", "2024-01-31").collect()
    assert sorted(map(tuple, utilization), key=str) == sorted(golden.EMPLOYEE_UTILIZATION_JANUARY, key=str)
    assert entries.unparseable_durations(tables.timesheet).count() == 3
