"""Submissions that arrive in pieces and out of order, and periods without weekdays."""

import datetime as dt

import pytest

from hourglass.operators.measures import timesheet_gaps
from hourglass.sources.schemas import REPORT_PUBLICATIONS, TIME_ENTRY_SUBMISSIONS
from hourglass.streaming import latest_rows
from hourglass.streaming.current_entries import read_current_entries, update_current_entries
from hourglass.streaming.late_alerts import read_late_alerts, update_late_alerts

DAY = dt.date(2023, 1, 2)


def land(spark, folder, *versions):
    at = dt.datetime(2023, 1, 3)
    rows = [(number, entry, at, 1, 1, DAY, hours, None, 1) for number, entry, hours in versions]
    spark.createDataFrame(rows, TIME_ENTRY_SUBMISSIONS).coalesce(1).write.mode("append").parquet(folder)


def test_current_entries_keep_the_valid_version_over_restarts(spark, scratch):
    landing, checkpoint, table = f"{scratch}/landing", f"{scratch}/checkpoint", f"{scratch}/table"

    def current():
        update_current_entries(spark, landing, checkpoint, table)
        rows = read_current_entries(spark, table).collect()
        return {r.entry_id: (r.submission_id, r.task_hours, r.submissions) for r in rows}

    land(spark, landing, (5, 1, "05:00:00"), (2, 2, "02:00:00"))
    assert current() == {1: (5, "05:00:00", 1), 2: (2, "02:00:00", 1)}
    # An older version arrives late, and a correction takes the hours of the other entry away.
    land(spark, landing, (3, 1, "03:00:00"), (7, 2, None))
    assert current() == {1: (5, "05:00:00", 2), 2: (7, None, 2)}
    assert current() == {1: (5, "05:00:00", 2), 2: (7, None, 2)}
    # A batch that runs again writes equal rows.
    again = spark.read.parquet(f"{table}/changes-0000000002/version-*").drop("batch")
    latest_rows.write_changes(again, table, ["entry_id"], 1)
    assert current() == {1: (5, "05:00:00", 2), 2: (7, None, 2)}


@pytest.mark.parametrize(
    "start, end, expected",
    [
        ("2023-01-02", "2023-01-13", [("2023-01-02", "2023-01-03", 2), ("2023-01-05", "2023-01-13", 7)]),
        ("2023-01-04", "2023-01-04", []),
        ("2023-01-07", "2023-01-08", []),  # a weekend
        ("2023-01-07", "2023-01-09", [("2023-01-09", "2023-01-09", 1)]),
        ("2023-01-13", "2023-01-02", []),
        ("2023-01-03", "2023-01-02", []),
    ],
)
def test_gaps_in_short_periods(spark, start, end, expected):
    users = spark.createDataFrame([(1, 1), (2, 0), (3, None)], "user_id bigint, active int")
    days = [dt.date(2023, 1, 4), dt.date(2023, 1, 4), dt.date(2023, 1, 7), None]
    entries = spark.createDataFrame([(1, day) for day in days] + [(None, DAY)], "user_id bigint, task_date date")
    gaps = timesheet_gaps(users, entries, dt.date.fromisoformat(start), dt.date.fromisoformat(end)).collect()
    assert sorted((str(g.gap_start), str(g.gap_end), g.missing_days) for g in gaps) == expected


def test_alerts_come_once_and_see_new_publications(spark, scratch):
    landing, checkpoint, alerts = f"{scratch}/landing", f"{scratch}/checkpoint", f"{scratch}/alerts"

    def alerted(*published):
        rows = [(n, "employee_utilization", DAY, DAY, at) for n, at in enumerate(published)]
        publications = spark.createDataFrame(rows, REPORT_PUBLICATIONS)
        update_late_alerts(spark, landing, publications, checkpoint, alerts)
        return sorted((r.submission_id, r.missed_publications) for r in read_late_alerts(spark, alerts).collect())

    # Submissions arrive on the 3rd.
    land(spark, landing, (1, 1, "01:00:00"))
    assert alerted(dt.datetime(2023, 1, 4)) == []
    land(spark, landing, (2, 1, "02:00:00"), (3, 2, None))
    published = dt.datetime(2023, 1, 2), dt.datetime(2023, 1, 2, 12), dt.datetime(2023, 1, 3)
    assert alerted(*published) == [(2, 2), (3, 2)]
    assert alerted(*published) == [(2, 2), (3, 2)]
