"""The four reports on the hand-sized tables, against rows worked out by hand."""

from collections import Counter

import pytest

from hourglass.plans import reports
from tests import golden


@pytest.fixture(scope="module")
def tables(spark):
    return golden.make_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_project_summary_rows_and_order(tables):
    assert rows(reports.project_summary(tables)) == golden.PROJECT_SUMMARY


def test_project_summary_schema(tables):
    df = reports.project_summary(tables)
    assert [f.name for f in df.schema] == reports.PROJECT_SUMMARY_COLUMNS
    types = {f.name: f.dataType.simpleString() for f in df.schema}
    assert types["utilizedHours"] == "decimal(18,4)"
    assert types["Budget"] == "decimal(12,2)"
    assert types["Total_hours"] == "int"


def test_employee_utilization(tables):
    df = reports.employee_utilization(tables, "2024-01-01", "2024-01-31")
    assert Counter(rows(df)) == Counter(golden.EMPLOYEE_UTILIZATION_JANUARY)
    types = {f.name: f.dataType.simpleString() for f in df.schema}
    assert types["Calc_Allocated_Hours"] == "bigint"
    assert types["Hours_logged_to_Billable_utilization"] == "decimal(18,4)"


def test_project_billing(tables):
    df = reports.project_billing(tables)
    assert Counter(rows(df)) == Counter(golden.PROJECT_BILLING)
    assert df.schema["Billing_rate_for_employee"].dataType.simpleString() == "decimal(24,6)"


def test_project_billing_as_written(tables):
    df = reports.project_billing_as_written(tables)
    assert Counter(rows(df)) == Counter(golden.PROJECT_BILLING_AS_WRITTEN)


def test_blank_filled_utilization(tables):
    df = reports.blank_filled_utilization(tables, "2024-01-01", "2024-01-31")
    got = {r[0]: tuple(r) for r in df.collect()}
    assert got["Ada Lane"] == ("Ada Lane", "3.5000", "", "2024-01-01", "2024-01-31", "32400")
    assert got["Ed Quinn"] == ("Ed Quinn", "", "", "", "", "")


def test_blank_filled_project_summary(tables):
    got = rows(reports.blank_filled_project_summary(tables))
    beacon = got[1]
    assert beacon[1] == "" and beacon[2] == "" and beacon[6] == ""
    assert beacon[10] == "30.0000"
    assert got[-1][10] == ""
    assert got[0][2] == "100"


def test_project_budget_burn(tables):
    from decimal import Decimal as D

    got = {r.project_id: r for r in reports.project_budget_burn(tables).collect()}
    atlas = got[10]
    assert (atlas.logged_hours, atlas.hours_remaining) == (D("8.8333"), D("91.1667"))
    assert (atlas.billed_amount, atlas.budget_remaining) == (D("768.333333"), D("4231.666667"))
    assert atlas.over_plan is False
    assert (got[50].logged_hours, got[50].billed_amount, got[50].budget_remaining) == (D("2.0000"), None, None)
    assert (got[40].logged_hours, got[40].hours_remaining) == (None, None)
    assert (got[20].hours_remaining, got[20].billed_amount) == (None, None)
    assert got[30].hours_remaining == D("37.0000")
    assert len(got) == 5


def test_manager_team_utilization(tables):
    from decimal import Decimal as D

    got = {r.user_id: tuple(r)[1:] for r in reports.manager_team_utilization(tables, "2024-01-01", "2024-01-31").collect()}
    assert got == {
        1: ("Ada Lane", 2, 3, D("4.8333"), D("30.0000")),
        2: ("Bo Moss", 1, 1, None, D("30.0000")),
        3: (None, 1, 1, None, None),
        4: ("Di Park", 1, 0, None, None),
    }


def test_published_column_names(tables):
    assert reports.employee_utilization(tables, "2024-01-01", "2024-01-31").columns == reports.UTILIZATION_COLUMNS
    assert reports.project_billing(tables).columns == reports.BILLING_COLUMNS
    assert reports.project_billing_as_written(tables).columns == reports.BILLING_COLUMNS
    assert reports.blank_filled_project_summary(tables).columns == reports.PROJECT_SUMMARY_COLUMNS
