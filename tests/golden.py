"""A hand-sized set of source tables and the report rows worked out by hand.

Employees, projects and entries are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hourglass.sources.schemas import SCHEMAS
from hourglass.sources.tables import Tables, tables_from_frames

D = dt.date

USERS = [
    (1, "Ada", "Lane", 1),
    (2, "Bo", "Moss", 1),
    (3, "Cy", None, 1),
    (4, "Di", "Park", 0),
    (5, "Ed", "Quinn", 1),
]

PROJECTS = [
    (10, "Atlas", "SOW-1", 100, D(2024, 1, 1), D(2024, 6, 30), "Fixed", Decimal("5000.00"), 1, 1),
    (20, "beacon", None, None, D(2024, 1, 1), None, None, None, 0, 1),
    (30, "Cedar", "SOW-3", 40, D(2024, 1, 15), D(2024, 3, 31), "Overhead", Decimal("0.00"), 0, 0),
    (40, "Delta", "SOW-4", 10, D(2024, 3, 1), None, "Hourly", Decimal("900.00"), 1, 0),
    (50, "Echo", "SOW-5", 20, D(2024, 1, 1), None, "Hourly", Decimal("700.00"), 1, 0),
]

MAPPING = [
    (10, 1, 1, Decimal("100.00")),
    (10, 2, 0, Decimal("55.00")),
    (20, 1, 1, None),
    (20, 2, 1, None),
    (30, 3, 1, None),
    (40, 4, 1, Decimal("80.00")),
]

ENTRIES = [
    (1, 10, D(2024, 1, 1), "02:00:00", "08:00:00", 1),
    (1, 10, D(2024, 1, 31), "01:30:00", "08:00:00", 0),
    (1, 10, D(2024, 2, 1), "04:00:00", "08:00:00", 1),
    (1, 99, D(2024, 1, 12), "05:00:00", "01:00:00", 1),
    (2, 10, D(2024, 1, 10), "00:20:00", "04:00:00", 1),
    (2, 20, D(2024, 1, 15), "30:00:00", None, 1),
    (2, 50, D(2024, 1, 5), "02:00:00", "02:00:00", 1),
    (3, 30, D(2024, 1, 20), "03:00:00", "02:00:00", 0),
    (4, 10, D(2024, 1, 11), "01:00:00", "01:00:00", 1),
]


def make_tables(spark, users=USERS, projects=PROJECTS, mapping=MAPPING, entries=ENTRIES) -> Tables:
    rows = {
        "user_details": users,
        "project_details": projects,
        "project_user_mapping": mapping,
        "timesheet": entries,
    }
    return tables_from_frames(
        {name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in SCHEMAS}
    )


H = Decimal

PROJECT_SUMMARY = [
    ("Atlas", "SOW-1", 100, "Ada Lane", D(2024, 1, 1), D(2024, 6, 30), "Fixed", Decimal("5000.00"), 1, 1, H("8.8333")),
    ("beacon", None, None, "Ada Lane", D(2024, 1, 1), None, None, None, 0, 1, H("30.0000")),
    ("beacon", None, None, "Bo Moss", D(2024, 1, 1), None, None, None, 0, 1, H("30.0000")),
    ("Cedar", "SOW-3", 40, None, D(2024, 1, 15), D(2024, 3, 31), "Overhead", Decimal("0.00"), 0, 0, H("3.0000")),
    ("Delta", "SOW-4", 10, "Di Park", D(2024, 3, 1), None, "Hourly", Decimal("900.00"), 1, 0, None),
]

EMPLOYEE_UTILIZATION_JANUARY = [
    ("Ada Lane", H("3.5000"), None, D(2024, 1, 1), D(2024, 1, 31), 32400),
    ("Bo Moss", H("2.3333"), H("30.0000"), D(2024, 1, 5), D(2024, 1, 15), 21600),
    (None, None, None, D(2024, 1, 20), D(2024, 1, 20), None),
    ("Ed Quinn", None, None, None, None, None),
]

PROJECT_BILLING = [
    ("Atlas", "Ada Lane", H("7.5000"), H("750.000000"), H("8.8333")),
    ("Atlas", "Bo Moss", H("0.3333"), H("18.333333"), H("8.8333")),
    ("Atlas", "Di Park", H("1.0000"), None, H("8.8333")),
    ("Echo", "Bo Moss", H("2.0000"), None, H("2.0000")),
]

PROJECT_BILLING_AS_WRITTEN = [
    ("Atlas", "Ada Lane", H("15.0000"), H("825.000000"), H("17.6667")),
    ("Atlas", "Bo Moss", H("0.6667"), H("36.666667"), H("17.6667")),
    ("Atlas", "Di Park", H("2.0000"), H("110.000000"), H("17.6667")),
]
