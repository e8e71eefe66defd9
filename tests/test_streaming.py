"""Streaming totals: entry files arriving over several runs, with stops in between."""

import os
import time
from collections import Counter

import pytest
from hourglass.operators.measures import project_hours
from hourglass.plans import reports
from hourglass.sources.schemas import TIMESHEET
from hourglass.sources.tables import load_tables, read_table
from hourglass.streaming import latest_rows, totals


def land(df, scratch, landing, i):
    """Write a DataFrame as one new Parquet file in the landing folder."""
    tmp = os.path.join(scratch, f"write-{i}")
    df.coalesce(1).write.parquet(tmp)
    name = next(n for n in os.listdir(tmp) if n.endswith(".parquet"))
    os.rename(os.path.join(tmp, name), os.path.join(landing, f"timesheet-{i:03d}.parquet"))


def split_entries(spark, data_dir, pieces):
    ts = read_table(spark, f"{data_dir}/sf0.001", "timesheet")
    return ts.randomSplit([1.0] * pieces, seed=7)


def test_project_hours_stream_resumes_without_loss_or_recount(spark, data_dir, scratch):
    tables = load_tables(spark, f"{data_dir}/sf0.001")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    parts = split_entries(spark, data_dir, 4)
    checkpoint, sink = os.path.join(scratch, "ckpt"), os.path.join(scratch, "tables")

    for i in (0, 1):
        land(parts[i], scratch, landing, i)
    totals.update_project_hours(spark, landing, checkpoint, sink, max_files_per_trigger=1)
    # More files arrive while the job is stopped; the restart reads only those,
    # and a further restart with nothing new changes nothing.
    for i in (2, 3):
        land(parts[i], scratch, landing, i)
    totals.update_project_hours(spark, landing, checkpoint, sink, max_files_per_trigger=1)
    totals.update_project_hours(spark, landing, checkpoint, sink)

    got = Counter(tuple(r) for r in totals.project_hours_view(spark, tables.project_details, sink).collect())
    want = Counter(tuple(r) for r in project_hours(tables.project_details, tables.timesheet).collect())
    assert got == want


def test_utilization_stream_matches_batch_report(spark, data_dir, scratch):
    tables = load_tables(spark, f"{data_dir}/sf0.001")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    checkpoint, sink = os.path.join(scratch, "ckpt"), os.path.join(scratch, "tables")
    for i, part in enumerate(split_entries(spark, data_dir, 3)):
        land(part, scratch, landing, i)
        totals.update_employee_utilization(spark, landing, "2022-01-01", "2022-12-31", checkpoint, sink)
    view = totals.employee_utilization_view(spark, tables.user_details, tables.project_details, sink)
    got = Counter(tuple(r) for r in view.collect())
    want = Counter(
        tuple(r) for r in reports.utilization_rows(tables, "2022-01-01", "2022-12-31", keep_user_id=True).collect()
    )
    assert got == want


def test_view_tells_no_entries_from_a_missing_table(spark, data_dir, scratch):
    tables = load_tables(spark, f"{data_dir}/sf0.001")
    landing, checkpoint, sink = (os.path.join(scratch, x) for x in ("landing", "ckpt", "tables"))
    os.makedirs(landing)
    with pytest.raises(FileNotFoundError):
        totals.project_hours_view(spark, tables.project_details, sink)
    totals.update_project_hours(spark, landing, checkpoint, sink)
    rows = totals.project_hours_view(spark, tables.project_details, sink).collect()
    assert len(rows) == tables.project_details.count()
    assert all(r.seconds is None for r in rows)


def test_files_with_old_times_count(spark, scratch):
    landing, checkpoint, sink = (os.path.join(scratch, x) for x in ("landing", "ckpt", "tables"))
    os.makedirs(landing)
    projects = spark.createDataFrame([(1, "one")], "project_id bigint, project_name string")
    for i, (hours, days_ago) in enumerate([("1:00:00", 0), ("2:00:00", 10), ("4:00:00", 0)]):
        land(spark.createDataFrame([(1, 1, None, hours, None, 1)], TIMESHEET), scratch, landing, i)
        then = time.time() - days_ago * 86400
        os.utime(os.path.join(landing, f"timesheet-{i:03d}.parquet"), (then, then))
        totals.update_project_hours(spark, landing, checkpoint, sink)
    assert totals.project_hours_view(spark, projects, sink).first().seconds == 7 * 3600


def test_checkpoint_of_another_period_is_refused(spark, data_dir, scratch):
    landing, checkpoint, sink = (os.path.join(scratch, x) for x in ("landing", "ckpt", "tables"))
    os.makedirs(landing)
    totals.update_employee_utilization(spark, landing, "2022-01-01", "2022-12-31", checkpoint, sink)
    with pytest.raises(ValueError, match="belongs to"):
        totals.update_employee_utilization(spark, landing, "2023-01-01", "2023-12-31", checkpoint, sink)


def test_stream_failing_mid_way_resumes_without_recount(spark, data_dir, scratch, monkeypatch):
    tables = load_tables(spark, f"{data_dir}/sf0.001")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    parts = split_entries(spark, data_dir, 3)
    checkpoint, sink = os.path.join(scratch, "ckpt"), os.path.join(scratch, "tables")
    land(parts[0], scratch, landing, 0)
    totals.update_project_hours(spark, landing, checkpoint, sink)

    def stopped(*_):
        raise OSError("stopped")

    land(parts[1], scratch, landing, 1)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(latest_rows, "publish_snapshot", stopped)
        totals.update_project_hours(spark, landing, checkpoint, sink)

    land(parts[2], scratch, landing, 2)
    totals.update_project_hours(spark, landing, checkpoint, sink)
    got = Counter(tuple(r) for r in totals.project_hours_view(spark, tables.project_details, sink).collect())
    want = Counter(tuple(r) for r in project_hours(tables.project_details, tables.timesheet).collect())
    assert got == want


def test_stream_stopped_while_it_notes_its_purpose_starts_again(spark, data_dir, scratch):
    tables = load_tables(spark, f"{data_dir}/sf0.001")
    landing, checkpoint, sink = (os.path.join(scratch, x) for x in ("landing", "ckpt", "tables"))
    os.makedirs(landing)
    land(tables.timesheet, scratch, landing, 0)
    unfinished = os.path.join(checkpoint, "purpose", "version-0000000001-stopped")
    os.makedirs(unfinished)
    open(os.path.join(unfinished, "part-00000.txt"), "w").close()
    for _ in range(2):
        totals.update_project_hours(spark, landing, checkpoint, sink)
    got = Counter(map(tuple, totals.project_hours_view(spark, tables.project_details, sink).collect()))
    assert got == Counter(map(tuple, project_hours(tables.project_details, tables.timesheet).collect()))


def test_batches_write_only_changed_keys_and_the_table_stays_short_to_read(spark, scratch, monkeypatch):
    monkeypatch.setattr(latest_rows, "BATCHES_PER_WHOLE", 3)
    landing, checkpoint, sink = (os.path.join(scratch, x) for x in ("landing", "ckpt", "tables"))
    os.makedirs(landing)
    projects = spark.range(40).selectExpr("id as project_id", "string(id) as project_name")
    land(spark.createDataFrame([(1, i, None, "1:00:00", None, 1) for i in range(40)], TIMESHEET), scratch, landing, 0)
    for i in range(1, 8):
        totals.update_project_hours(spark, landing, checkpoint, sink)
        land(spark.createDataFrame([(1, i, None, "2:00:00", None, 1)], TIMESHEET), scratch, landing, i)
    totals.update_project_hours(spark, landing, checkpoint, sink)
    table = f"{sink}/{totals.PROJECT_TOTALS}"
    assert spark.read.parquet(f"{table}/changes-*/version-*").where("batch > 1").count() == 7
    assert sorted(n for n in os.listdir(table) if n.startswith("whole")) == ["whole-0000000000", "whole-0000000003", "whole-0000000006"]
    got = {r.project_id: r.seconds for r in totals.project_hours_view(spark, projects, sink).collect()}
    assert got == {i: 3600 * (3 if 0 < i < 8 else 1) for i in range(40)}
