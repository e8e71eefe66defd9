"""A table of time entries kept current while submissions and corrections arrive as a stream.

The state of the stream holds the valid version of each entry. A batch writes only the entries it
touched; see ``hourglass.streaming.latest_rows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.sources.schemas import TIME_ENTRY_SUBMISSIONS
from hourglass.streaming import latest_rows
from hourglass.streaming.totals import files_of, read_entry_stream, run_into_table

_VERSION = [name for name in TIME_ENTRY_SUBMISSIONS.names if name != "entry_id"]


def update_current_entries(
    spark: SparkSession, source: str, checkpoint: str, table: str, max_files_per_trigger: int | None = None
) -> None:
    """Consume every file of submissions not yet seen and bring the table up to date.

    Submissions may come in any order and however late. The checkpoint belongs to one ``table``.
    """
    source, version = files_of(spark, source)
    arriving = read_entry_stream(spark, source, max_files_per_trigger, TIME_ENTRY_SUBMISSIONS)
    current = arriving.groupBy("entry_id").agg(
        F.max_by(F.struct(*_VERSION), "submission_id").alias("version"), F.count("*").alias("submissions")
    )
    rows = current.select("entry_id", "version.*", "submissions")
    run_into_table(rows, ["entry_id"], checkpoint, table, f"current time entries in {table}{version}")


def read_current_entries(spark: SparkSession, table: str) -> DataFrame:
    """One row per entry: its valid version as stored, and how often it was submitted.

    An error if the table is missing; it exists from the stream's first start on.
    """
    return latest_rows.read(spark, table, ["entry_id"])
