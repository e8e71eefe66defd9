"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A duration is text of the form [-]H:MM:SS[.f]: hours, minutes and seconds
# from 00 to 59, an optional fraction that is dropped.  Hours may exceed 24
# (MySQL durations reach 838:59:59). More than nine digits of them, leading zeros
# apart, are a typing error: such text has no value, so that it cannot push a
# whole total out of range.
# The text must end right after the last digit: Java's "$" would also accept a
# trailing line break, so the pattern ends with "\z" (escaped for SQL text).
DURATION_PATTERN = r"^-?0*[0-9]{1,9}:[0-5][0-9]:[0-5][0-9]([.][0-9]+)?\\z"

SECONDS_PER_HOUR = 3600

# The expressions below are written as SQL text and parsed once by Spark: the
# same Catalyst expressions as the Column API would build, with one call from
# Python instead of dozens.

_DURATION_SQL = (
    "CASE WHEN {c} RLIKE '" + DURATION_PATTERN + "' THEN "
    "(CASE WHEN startswith({c}, '-') THEN -1 ELSE 1 END) * ("
    "CAST(trim(LEADING '-' FROM substring_index({c}, ':', 1)) AS BIGINT) * 3600"
    " + CAST(substring_index(substring_index({c}, ':', 2), ':', -1) AS BIGINT) * 60"
    " + CAST(substring(substring_index({c}, ':', -1), 1, 2) AS BIGINT)) END"
)

# Totals too long for the published types have no value instead of stopping a report.
_HOURS_SQL = "try_cast(round(CAST({s} AS DECIMAL(20,0)) / CAST(3600 AS DECIMAL(4,0)), 4) AS DECIMAL(18,4))"

_AMOUNT_SQL = (
    "try_cast(round(CAST({s} AS DECIMAL(20,0)) * CAST({r} AS DECIMAL(10,2))"
    " / CAST(3600 AS DECIMAL(4,0)), 6) AS DECIMAL(24,6))"
)


def _name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_duration(column: str) -> Column:
    """True when the text is a duration, NULL when the text is NULL."""
    return F.when(F.col(_name(column)).isNotNull(), duration_seconds(column).isNotNull())


def duration_seconds(column: str) -> Column:
    """Whole seconds of a ``[-]H:MM:SS[.f]`` duration held in ``column``; NULL for anything else.

    One regular-expression match validates the text; the parts are then cut
    out with ``substring_index`` (no further regular expressions, and
    validated text always casts cleanly).  A leading minus negates the whole
    duration; a fraction of a second is dropped.
    """
    return F.expr(_DURATION_SQL.replace("{c}", _name(column)))


def hours_from_seconds(seconds: str) -> Column:
    """Seconds as hours, rounded half up to 4 places, as DECIMAL(18,4).

    Summing whole seconds and dividing once keeps the result exact; the
    discarded fraction of seconds/3600 is always a multiple of 1/9, so no
    rounding tie can occur.
    """
    return F.expr(_HOURS_SQL.replace("{s}", _name(seconds)))


def amount_from_seconds(seconds: str, rate: str) -> Column:
    """Billed amount seconds × rate / 3600, rounded half up to 6 places, DECIMAL(24,6)."""
    return F.expr(_AMOUNT_SQL.replace("{s}", _name(seconds)).replace("{r}", _name(rate)))


def display_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """First name, a space, last name; untrimmed; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def flag_is(flag: Column | str, value: int) -> Column:
    """Exact integer comparison of a flag; NULL and other values (such as 2) never match.

    It is NULL for a NULL flag, which ``where`` and ``when`` treat as no match; written as a plain
    comparison, a filter reaches the scan.
    """
    return _col(flag) == F.lit(value)


BILLABLE = "billable"
NON_BILLABLE_UTILIZATION = "non_billable_utilization"
OTHER = "other"


def utilization_category(billable: Column | str = "billable", utilization: Column | str = "utilization") -> Column:
    """Bucket of a project's time: billable, non-billable utilization, or other."""
    return (
        F.when(flag_is(billable, 1), F.lit(BILLABLE))
        .when(flag_is(utilization, 1) & flag_is(billable, 0), F.lit(NON_BILLABLE_UTILIZATION))
        .otherwise(F.lit(OTHER))
    )


def in_period(date: Column | str, start: dt.date, end: dt.date) -> Column:
    """Inclusive date range; NULL dates never match.  A start after the end matches nothing."""
    return _col(date).between(F.lit(start), F.lit(end))


def month_start(date: Column | str) -> Column:
    """First day of the calendar month of a date, as DATE."""
    return F.trunc(_col(date), "month")


def blank_if_null(text: Column | str) -> Column:
    """Text with NULL rendered as the empty string, as the published reports show it."""
    return F.coalesce(_col(text).cast("string"), F.lit(""))


def name_order_key(name: Column | str) -> Column:
    """Sort key for names that ignores case and accents but not white space."""
    return F.collate(_col(name), "UNICODE_CI_AI")
