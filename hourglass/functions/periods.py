"""Validation of reporting periods and month ranges.

A period is checked on the driver before any table is read, so a bad call
fails fast and no text is ever pasted into a query.
"""

from __future__ import annotations

import datetime as dt
import re

DEFAULT_PERIOD = (dt.date(2023, 1, 1), dt.date(2023, 6, 30))
DEFAULT_MONTHS = ("2021-01", "2024-12")

_DATE_TEXT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
_MONTH_TEXT = re.compile(r"[0-9]{4}-[0-9]{2}")


class PeriodError(ValueError):
    """A reporting period was not given as two YYYY-MM-DD dates."""


def parse_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        raise PeriodError(f"expected a date, not a timestamp: {value!r}")
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str) or not _DATE_TEXT.fullmatch(value):
        raise PeriodError(f"period dates must be written YYYY-MM-DD: {value!r}")
    try:
        return dt.date.fromisoformat(value)
    except ValueError as exc:
        raise PeriodError(f"not a calendar date: {value!r}") from exc


def parse_period(*values: dt.date | str) -> tuple[dt.date, dt.date]:
    """Exactly two dates, start and end, both inclusive.

    A start after the end is allowed: such a period matches no entry.
    """
    if len(values) != 2:
        raise PeriodError(f"a period needs exactly two dates, got {len(values)}")
    return parse_date(values[0]), parse_date(values[1])


def parse_month(value: dt.date | str) -> dt.date:
    """A month given as YYYY-MM (or any date in it), as its first day."""
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value.replace(day=1)
    if not isinstance(value, str) or not _MONTH_TEXT.fullmatch(value):
        raise PeriodError(f"months must be written YYYY-MM: {value!r}")
    try:
        return dt.date(int(value[:4]), int(value[5:7]), 1)
    except ValueError as exc:
        raise PeriodError(f"not a calendar month: {value!r}") from exc


def parse_months(first: dt.date | str, last: dt.date | str) -> tuple[dt.date, dt.date]:
    """First days of the first and last month of an inclusive month range."""
    return parse_month(first), parse_month(last)


def month_end(first_day: dt.date) -> dt.date:
    """Last day of the month that starts on ``first_day``."""
    nxt = dt.date(first_day.year + first_day.month // 12, first_day.month % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def add_months(first_day: dt.date, months: int) -> dt.date:
    """The first day of the month so many months later, or earlier if negative."""
    year, month = divmod(first_day.year * 12 + first_day.month - 1 + months, 12)
    return dt.date(year, month + 1, 1)


def weekdays(first_day: dt.date) -> int:
    """Days from Monday to Friday in the month that starts on ``first_day``."""
    return sum(first_day.replace(day=day).weekday() < 5 for day in range(1, month_end(first_day).day + 1))


def calendar_ranges(first: dt.date | str, last: dt.date | str) -> list[tuple[dt.date, dt.date]]:
    """Every calendar month, quarter, half-year and year within a range of months, as its first and last month."""
    first, last = parse_months(first, last)
    found = []
    for length in (1, 3, 6, 12):
        for start in (dt.date(year, month, 1) for year in range(first.year, last.year + 1) for month in range(1, 13, length)):
            end = start.replace(month=start.month + length - 1)
            if first <= start and end <= last:
                found.append((start, end))
    return found
