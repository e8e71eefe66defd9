"""Column expressions: durations, hours, amounts, names, flags and periods."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourglass.functions.columns import (
    amount_from_seconds,
    display_name,
    duration_seconds,
    hours_from_seconds,
    is_duration,
    utilization_category,
)
from hourglass.functions.periods import PeriodError, month_end, parse_months, parse_period

DURATIONS = [
    ("01:30:00", 5400),
    ("8:05:00", 29100),
    ("30:00:00", 108000),
    ("838:59:59", 3020399),
    ("-00:30:00", -1800),
    ("-01:00:00", -3600),
    ("01:00:00.750", 3600),
    ("00:00:00", 0),
    ("08:30", None),
    ("01:75:00", None),
    ("00:60:00", None),
    ("00:00:60", None),
    ("1.5", None),
    ("n/a", None),
    ("8h", None),
    ("", None),
    (" 01:00:00", None),
    ("01:00:00 ", None),
    ("01:00:00\n", None),
    ("\n01:00:00", None),
    ("+01:00:00", None),
    ("01:00:00.", None),
    ("--01:00:00", None),
    ("99999999999999999999999:00:00", None),
    ("999999999999999:00:00", None),
    ("1000000000:00:00", None),
    ("999999999:00:00", 3599999996400),
    ("0000000000000000000000001:00:00", 3600),
    (None, None),
]


def test_duration_seconds_examples(spark):
    df = spark.createDataFrame(DURATIONS, "text string, expected bigint")
    got = df.select("text", "expected", duration_seconds("text").alias("s")).collect()
    for r in got:
        assert r["s"] == r["expected"], r["text"]


@settings(max_examples=40, deadline=None)
@given(
    st.integers(min_value=0, max_value=838),
    st.integers(min_value=0, max_value=59),
    st.integers(min_value=0, max_value=59),
    st.booleans(),
    st.sampled_from(["", ".5", ".999"]),
)
def test_duration_seconds_round_trip(spark, h, m, s, negative, frac):
    text = f"{'-' if negative else ''}{h:02d}:{m:02d}:{s:02d}{frac}"
    want = (-1 if negative else 1) * (3600 * h + 60 * m + s)
    got = spark.createDataFrame([(text,)], "t string").select(duration_seconds("t")).first()[0]
    assert got == want


def test_hours_and_amounts_round_half_up(spark):
    df = spark.createDataFrame(
        [(1, Decimal("55.00")), (1200, Decimal("55.00")), (-1800, Decimal("10.00")), (None, Decimal("1.00")), (5, None)],
        "s bigint, r decimal(10,2)",
    )
    got = df.select(hours_from_seconds("s").alias("h"), amount_from_seconds("s", "r").alias("a")).collect()
    assert [tuple(r) for r in got] == [
        (Decimal("0.0003"), Decimal("0.015278")),
        (Decimal("0.3333"), Decimal("18.333333")),
        (Decimal("-0.5000"), Decimal("-5.000000")),
        (None, None),
        (Decimal("0.0014"), None),
    ]


def test_display_name_keeps_text_and_nulls(spark):
    df = spark.createDataFrame(
        [(" Ana ", "LÓPEZ"), ("Bo", None), (None, "X"), ("", "")], "first_name string, last_name string"
    )
    assert [r[0] for r in df.select(display_name()).collect()] == [" Ana  LÓPEZ", None, None, " "]


def test_utilization_category_flags(spark):
    df = spark.createDataFrame(
        [(1, 0), (1, None), (0, 1), (0, 0), (None, 1), (2, 1), (0, 2)], "billable int, utilization int"
    )
    got = [r[0] for r in df.select(utilization_category()).collect()]
    assert got == ["billable", "billable", "non_billable_utilization", "other", "other", "other", "other"]


def test_parse_period():
    assert parse_period("2023-01-01", "2023-06-30") == (dt.date(2023, 1, 1), dt.date(2023, 6, 30))
    assert parse_period(dt.date(2023, 2, 1), "2023-01-01") == (dt.date(2023, 2, 1), dt.date(2023, 1, 1))
    for bad in [("2023-01-01",), ("2023-01-01", "2023-02-01", "2023-03-01"), ("2023-1-01", "2023-02-01"),
                ("2023-02-30", "2023-03-01"), ("01/02/2023", "2023-03-01"), ("2023-01-01' OR 1=1 --", "2023-01-02")]:
        with pytest.raises(PeriodError):
            parse_period(*bad)


def test_months():
    assert parse_months("2021-01", "2024-12") == (dt.date(2021, 1, 1), dt.date(2024, 12, 1))
    assert month_end(dt.date(2024, 2, 1)) == dt.date(2024, 2, 29)
    assert month_end(dt.date(2024, 12, 1)) == dt.date(2024, 12, 31)
    with pytest.raises(PeriodError):
        parse_months("2021-13", "2021-12")


def _python_seconds(text):
    """Plain-Python statement of the duration rule, for comparison."""
    import re

    if text is None:
        return None
    m = re.fullmatch(r"(-?)([0-9]+):([0-5][0-9]):([0-5][0-9])(\.[0-9]+)?", text)
    if not m:
        return None
    value = int(m.group(2)) * 3600 + int(m.group(3)) * 60 + int(m.group(4))
    return None if int(m.group(2)) >= 10**9 else -value if m.group(1) else value


def test_hours_have_nine_digits_and_any_number_of_leading_zeros(spark):
    texts = ["0000000000000000008:00:00", "-0000000000000000000000:30:00", "-999999999:59:59", "1000000000:00:00", "9" * 30 + ":00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(duration_seconds("t"), is_duration("t"))
    assert [tuple(r) for r in df.collect()] == [(28800, True), (-1800, True), (-3599999999999, True), (None, False), (None, False)]


def test_totals_out_of_range_have_no_value(spark):
    row = spark.createDataFrame([(2**63 - 1, Decimal("99999999.99"))], "s bigint, r decimal(10,2)")
    assert tuple(row.select(hours_from_seconds("s"), amount_from_seconds("s", "r")).first()) == (None, None)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="0123456789:-.5 h\n", min_size=0, max_size=12), min_size=1, max_size=60))
def test_duration_seconds_matches_plain_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(duration_seconds("t")).collect()]
    assert got == [_python_seconds(t) for t in texts]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=1, max_size=40))
def test_hours_round_half_up_like_decimal(spark, seconds):
    from decimal import ROUND_HALF_UP

    df = spark.createDataFrame([(s,) for s in seconds], "s bigint")
    got = [r[0] for r in df.select(hours_from_seconds("s")).collect()]
    want = [(Decimal(s) / Decimal(3600)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP) for s in seconds]
    assert got == want
