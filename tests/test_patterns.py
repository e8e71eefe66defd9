"""Similar names, percentiles, teams and changed snapshots against plain Python on rows made up for the tests."""

import datetime as dt
import random
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from hourglass import jobs
from hourglass.functions.columns import duration_seconds
from hourglass.functions.periods import calendar_ranges
from hourglass.operators import patterns, workload
from hourglass.operators.similar_names import similar_project_names
from hourglass.sources.schemas import SCHEMAS
from hourglass.sources.tables import load_tables
from tests import golden

D = dt.date


def one_slip(a, b):
    """Whether one character less, more or other, or a swap of neighbours, turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    if len(a) < len(b):
        return a[at:] == b[at + 1 :]
    return a[at + 1 :] == b[at + 1 :] or a[at : at + 2] == b[at : at + 2][::-1] and a[at + 2 :] == b[at + 2 :]


def groups_of(projects):
    def plain(name):
        marks = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c))
        return " ".join(marks.lower().split())

    names = {i: plain(name) for i, name in projects if name and plain(name)}
    group = {i: i for i in names}
    for _ in names:
        for i, a in names.items():
            for j, b in names.items():
                digits = [c for c in a if c.isdigit()] == [c for c in b if c.isdigit()]
                if a == b or digits and min(len(a), len(b)) >= 5 and abs(len(a) - len(b)) < 2 and one_slip(a, b):
                    group[i] = group[j] = min(group[i], group[j])
    sizes = Counter(group.values())
    return {(i, g, sizes[g]) for i, g in group.items() if sizes[g] > 1}


def test_similar_names_equal_all_pairs(spark):
    rng = random.Random(4)
    names = ["Atlas Phase 1", "Atlas Phase 2", "Atlas Phsae 1", "Atlas Phase 11", "ÁTLAS  phase 1 ", "Beta", "Beto", "beta", "Gamma", "Gama", "Gam"]
    names += [None, "", " ", "x" * 400, "x" * 399, "x" * 398, "Étude", "Etudes", "aabbb", "ababb", "ABBAB", "Plan-7", "Plan 7"]
    names += ["".join(rng.choice("ab") for _ in range(rng.randrange(4, 9))) for _ in range(60)]
    projects = [(100 - i, name) for i, name in enumerate(names)]
    df = spark.createDataFrame(projects, "project_id bigint, project_name string")
    found = similar_project_names(df).collect()
    assert {(r.project_id, r.group_id, r.group_size) for r in found} == groups_of(projects)
    assert all(dict(projects)[r.project_id] == r.project_name for r in found)
    assert similar_project_names(df.limit(0)).collect() == []


def test_percentiles_are_within_one_percent(spark):
    rng = random.Random(2)
    seconds = {1: [int(rng.lognormvariate(9, 1)) for _ in range(40_000)], 2: [3600, 7200, -60], 3: [5]}
    rows = [(1, p, D(2023, 1 + i % 12, 3), f"{'-' if s < 0 else ''}{abs(s) // 3600}:{abs(s) // 60 % 60:02d}:{abs(s) % 60:02d}", None, 1) for p in seconds for i, s in enumerate(seconds[p])]
    rows += [(1, 1, None, "1:00:00", None, 1), (1, 2, D(2023, 1, 1), "8h", None, 1)]
    projects = spark.createDataFrame([(1,), (2,)], "project_id bigint")
    found = patterns.duration_quantiles(spark.createDataFrame(rows, SCHEMAS["timesheet"]), projects).collect()
    assert len(found) == 13 + 4
    for r in found:
        some = [s for i, s in enumerate(seconds[r.project_id]) if r.period == "year" or i % 12 == r.period_start.month - 1]
        assert r.durations == len(some)
        for q, value in ((0.5, r.median_seconds), (0.95, r.p95_seconds)):
            assert sum(s < value for s in some) <= (q + 0.01) * len(some) and sum(s <= value for s in some) >= (q - 0.01) * len(some)


def test_team_sizes_of_any_ranges(spark):
    rng = random.Random(3)
    days = [D(2021 + rng.randrange(3), rng.randrange(1, 13), rng.randrange(1, 28)) for _ in range(400)]
    rows = [(rng.randrange(9), rng.randrange(4), day, None, None, 1) for day in days] + [(1, None, days[0], None, None, 1)]
    summary = workload.team_months(
        spark.createDataFrame(rows, SCHEMAS["timesheet"]), spark.range(3).toDF("project_id"), spark.range(1, 9).toDF("user_id")
    )
    ranges = [(D(2021, 3, 1), D(2022, 2, 1)), (D(2022, 5, 1), D(2022, 5, 1)), (D(2021, 1, 1), D(2023, 12, 1)), (D(2022, 2, 1), D(2021, 1, 1))]
    teams = defaultdict(set)
    for user, project, day, *_ in rows:
        for first, last in ranges:
            if project in (0, 1, 2) and user and first <= day.replace(day=1) <= last:
                teams[project, first, last].add(user)
    got = {(r.project_id, r.first_month, r.last_month): r.employees for r in workload.team_size(summary, ranges * 2).collect()}
    assert got == {key: len(users) for key, users in teams.items()}
    assert workload.team_size(summary, []).collect() == []
    assert calendar_ranges("2021-02", "2021-12")[-3:] == [(D(2021, 7, 1), D(2021, 9, 1)), (D(2021, 10, 1), D(2021, 12, 1)), (D(2021, 7, 1), D(2021, 12, 1))]


def test_more_employee_weeks_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(patterns, "WEEKS_PER_TASK", 20)
    rng = random.Random(5)
    worked = {(user, week): {1, *rng.sample(range(2, 9), rng.randrange(5))} for user in range(1, 31) for week in range(10)}
    rows = [(u, p, D(2024, 1, 1) + dt.timedelta(7 * w + p % 7), None, None, 1) for (u, w), some in worked.items() for p in some]
    entries = spark.createDataFrame(rows * 2 + [(1, 1, None, None, None, 1), (None, 1, D(2024, 1, 1), None, None, 1)], SCHEMAS["timesheet"])
    # Project 8 and user 30 are unknown.
    found = patterns.projects_worked_together(entries, spark.range(1, 8).toDF("project_id"), spark.range(1, 30).toDF("user_id"), 12)
    known = [sorted(some - {8}) for (user, _), some in worked.items() if user < 30]
    sets = Counter(chosen for some in known for size in range(2, 8) for chosen in combinations(some, size))
    assert {tuple(r.projects): r.employee_weeks for r in found.collect()} == {k: n for k, n in sets.items() if n >= 12}
    assert found.rdd.getNumPartitions() == 15


def test_crossing_and_peaks_by_hand(spark):
    projects = golden.PROJECTS + [(60, "Fox", None, 0, D(2024, 4, 1), D(2024, 3, 1), None, None, 1, 1)]
    mapping = golden.MAPPING + [(30, 1, 1, None), (60, 5, 1, None), (10, 1, 1, None)]
    slips = [(1, 50, D(2024, 1, 1), "18:00:00", None, 0), (1, 50, D(2024, 1, 6), "0:00:01", None, 0), (1, 50, D(2024, 1, 7), "-9:00:00", None, 0)]
    t = golden.make_tables(spark, projects=projects, mapping=mapping, entries=golden.ENTRIES + slips)
    crossed = {r.project_id: (r.crossed_on, r.hours_logged) for r in workload.budget_crossing_day(t.project_details, t.timesheet).collect()}
    # Echo reaches its 20 hours exactly on the 5th and passes them a day later.
    assert crossed == {10: (None, None), 30: (None, None), 40: (None, None), 60: (None, None), 50: (D(2024, 1, 6), golden.H("20.0003"))}
    peaks = {r.user_id: tuple(r)[2:] for r in workload.manager_peak_load(t.project_details, t.project_user_mapping, t.user_details).collect()}
    assert peaks[1] == (3, D(2024, 1, 15), D(2024, 3, 31)) and peaks[2] == (1, D(2024, 1, 1), None) and 5 not in peaks


def test_summary_versions_differ_by_later_entries(spark, data_dir):
    got = jobs.snapshot_changes(spark, f"{data_dir}/sf0.001").collect()
    tables = load_tables(spark, f"{data_dir}/sf0.001")
    later = {r.project_id for r in tables.timesheet.where("task_date > '2023-12-31' or task_date is null").collect()}
    names = {r.project_name for r in tables.project_details.collect() if r.project_id in later}
    assert got and {r.Project_name for r in got} <= names
    added, removed = (sum(r.copies for r in got if r.change == change) for change in ("added", "removed"))
    assert added == removed


@pytest.mark.parametrize("table_set", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_last_month(spark, data_dir, table_set):
    tables = load_tables(spark, f"{data_dir}/{table_set}")
    forecast = {(r.project_id, r.month): r.forecast_hours for r in jobs.project_hours_forecast(spark, f"{data_dir}/{table_set}").collect()}
    month = F.trunc("task_date", "month").alias("month")
    hours = tables.timesheet.groupBy("project_id", month).agg(F.sum(duration_seconds("task_hours")) / 3600)
    actual = defaultdict(float, {(p, m): h or 0.0 for p, m, h in hours.collect()})
    active = {p for p, m in actual if m and D(2023, 7, 1) <= m < D(2024, 7, 1)} & {r.project_id for r in tables.project_details.collect()}
    assert set(forecast) == {(p, D(2024, m, 1)) for p in active for m in range(7, 13)}
    error = sum(abs(h - actual[key]) for key, h in forecast.items())
    assert error < 0.9 * sum(abs(actual[p, D(2024, 6, 1)] - actual[p, m]) for p, m in forecast)
    before = tables.timesheet.where("task_date < '2024-07-01'")
    again = patterns.project_hours_forecast(before, tables.project_details, D(2024, 7, 1), 6)
    assert {(r.project_id, r.month): r.forecast_hours for r in again.collect()} == forecast
