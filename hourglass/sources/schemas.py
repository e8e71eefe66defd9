"""Declared schemas of the four source tables.

The operational database defines no DDL we can rely on, so the reports declare
the types they expect.  Readers select these columns by name and cast to these
types, which makes every report independent of how an extract happened to store
them (an INT id, a DATETIME day, a TIME duration read as text).
"""

from pyspark.sql import types as T

USER_DETAILS = T.StructType(
    [
        T.StructField("user_id", T.LongType(), False),
        T.StructField("first_name", T.StringType(), True),
        T.StructField("last_name", T.StringType(), True),
        T.StructField("active", T.IntegerType(), True),
    ]
)

PROJECT_DETAILS = T.StructType(
    [
        T.StructField("project_id", T.LongType(), False),
        T.StructField("project_name", T.StringType(), True),
        T.StructField("sow_id", T.StringType(), True),
        T.StructField("total_hours", T.IntegerType(), True),
        T.StructField("start_date", T.DateType(), True),
        T.StructField("end_date", T.DateType(), True),
        T.StructField("project_classification", T.StringType(), True),
        T.StructField("budget", T.DecimalType(12, 2), True),
        T.StructField("billable", T.IntegerType(), True),
        T.StructField("utilization", T.IntegerType(), True),
    ]
)

PROJECT_USER_MAPPING = T.StructType(
    [
        T.StructField("project_id", T.LongType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("manager", T.IntegerType(), True),
        T.StructField("hourly_rate", T.DecimalType(10, 2), True),
    ]
)

# Durations stay text: they may exceed 24 hours, be negative or be unreadable,
# and each report decides how to treat them.
TIMESHEET = T.StructType(
    [
        T.StructField("user_id", T.LongType(), True),
        T.StructField("project_id", T.LongType(), True),
        T.StructField("task_date", T.DateType(), True),
        T.StructField("task_hours", T.StringType(), True),
        T.StructField("calc_allocated_hours", T.StringType(), True),
        T.StructField("status", T.IntegerType(), True),
    ]
)

# The log of submitted time entries: each row is one version of an entry.
TIME_ENTRY_SUBMISSIONS = T.StructType(
    [
        T.StructField("submission_id", T.LongType(), False),
        T.StructField("entry_id", T.LongType(), False),
        T.StructField("submitted_at", T.TimestampNTZType(), False),
        *TIMESHEET.fields,
    ]
)

REPORT_PUBLICATIONS = T.StructType(
    [
        T.StructField("publication_id", T.LongType(), False),
        T.StructField("report", T.StringType(), False),
        T.StructField("period_start", T.DateType(), True),
        T.StructField("period_end", T.DateType(), True),
        T.StructField("published_at", T.TimestampNTZType(), False),
    ]
)

SCHEMAS = {
    "user_details": USER_DETAILS,
    "project_details": PROJECT_DETAILS,
    "project_user_mapping": PROJECT_USER_MAPPING,
    "timesheet": TIMESHEET,
}

TABLE_NAMES = tuple(SCHEMAS)

# Logs kept beside the source tables; the reports do not read them.
LOG_SCHEMAS = {
    "time_entry_submissions": TIME_ENTRY_SUBMISSIONS,
    "report_publications": REPORT_PUBLICATIONS,
}

# The key each table is sliced on when it is read in parallel over JDBC.
# The time entry table has no key; it is sliced by day instead.
SLICE_COLUMNS = {
    "user_details": "user_id",
    "project_details": "project_id",
    "project_user_mapping": "project_id",
    "timesheet": "task_date",
}
