"""The command line rejects bad periods before starting Spark or reading anything."""

import pytest

from hourglass.__main__ import main
from hourglass.streaming import latest_rows


@pytest.mark.parametrize(
    "dates",
    [[], ["2023-01-01"], ["2023-01-01", "2023-02-01", "2023-03-01"], ["2023-01-01", "01/02/2023"]],
)
def test_utilization_needs_two_iso_dates(dates, scratch, capsys):
    code = main(["utilization", "--tables", scratch, "--snapshots", scratch, *dates])
    assert code == 2
    assert "hourglass:" in capsys.readouterr().err


def test_refresh_rejects_bad_period(scratch):
    assert main(["refresh", "--tables", scratch, "--snapshots", scratch, "--start", "2023-1-1"]) == 2


def test_stream_command_publishes_totals(spark, data_dir, scratch):
    import os

    landing = os.path.join(scratch, "landing")
    spark.read.parquet(f"{data_dir}/sf0.001/timesheet.parquet").coalesce(1).write.parquet(landing)
    hours = ["stream", "--source", landing, "--checkpoint", f"{scratch}/ckpt", "--sink", f"{scratch}/live"]
    assert main(hours) == 0
    # A rerun with no new files changes nothing.
    assert main(hours) == 0
    assert latest_rows.read(spark, f"{scratch}/live/project_hours_totals", ["project_id"]).count() > 0
    util = ["stream", "--source", landing, "--checkpoint", f"{scratch}/ckpt2", "--sink", f"{scratch}/live",
            "--totals", "employee_utilization", "--start", "2022-01-01", "--end", "2022-12-31"]
    assert main(util) == 0
    assert latest_rows.read(spark, f"{scratch}/live/employee_utilization_totals", ["user_id", "project_id"]).count() > 0
