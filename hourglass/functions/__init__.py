"""Column expressions: durations, hours and amounts, names, flags, periods, blanks."""

from hourglass.functions.columns import (
    amount_from_seconds,
    blank_if_null,
    display_name,
    duration_seconds,
    flag_is,
    hours_from_seconds,
    in_period,
    is_duration,
    month_start,
    name_order_key,
    utilization_category,
)

__all__ = [
    "amount_from_seconds",
    "blank_if_null",
    "display_name",
    "duration_seconds",
    "flag_is",
    "hours_from_seconds",
    "in_period",
    "is_duration",
    "month_start",
    "name_order_key",
    "utilization_category",
]
