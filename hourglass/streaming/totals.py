"""Running totals over time entries that arrive as a stream of files.

Time entries land as Parquet files in a folder.  A Structured Streaming query
reads them with the declared schema and keeps per-key aggregates in its state
store; each micro-batch writes the totals of the keys it changed (see
``hourglass.streaming.latest_rows``).  The checkpoint records which files have been
consumed, so a job that stops at any point resumes without losing or recounting an entry.

No watermark is used: the aggregates are keyed by project or employee (and
project), not by event time, so back-dated entries count however late they
arrive, and the state holds one row per key, bounded by the number of
projects or assignments rather than by the number of entries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.functions.columns import duration_seconds, flag_is, hours_from_seconds, in_period
from hourglass.functions.periods import parse_period
from hourglass.operators.lookups import roster
from hourglass.operators.measures import user_measures_from_pairs
from hourglass.plans.publish import snapshot_path
from hourglass.sources.schemas import TIMESHEET
from hourglass.sources.versions import current_version, filesystem, next_version
from hourglass.streaming import latest_rows


def read_entry_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None, schema: T.StructType = TIMESHEET
) -> DataFrame:
    """Time entries as a stream from a folder or glob of Parquet files, with the declared schema."""
    # By default a file more than a week older than the newest one seen is ignored, which would
    # lose files that were moved, restored or copied with their times. A century lifts that.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def files_of(spark: SparkSession, source: str) -> tuple[str, str]:
    """Where to read ``source`` from, and a remark for the checkpoint's purpose.

    A table that is replaced whole, such as an extract, is read in its current version. Its next version
    has all entries again, so a checkpoint stays with one version.
    """
    version = current_version(spark, source)
    return (version, f" of {version.rpartition('/')[2]}") if version else (source, "")


def claim_checkpoint(spark: SparkSession, checkpoint: str, purpose: str) -> None:
    """Note in the checkpoint what it is for; another purpose is refused from then on.

    The state of a checkpoint belongs to one table and period, which Spark itself does not check. A note
    counts once it is complete, so that a job that stops while it writes one can start again.
    """
    notes = f"{checkpoint}/purpose"
    note = current_version(spark, notes)
    if note is None:
        spark.createDataFrame([(purpose,)], "purpose string").write.text(next_version(spark, notes))
    elif (known := spark.read.text(note).first()[0]) != purpose:
        raise ValueError(f"the checkpoint belongs to {known!r}, not to {purpose!r}")


def run_into_table(changes: DataFrame, keys: list[str], checkpoint: str, table: str, purpose: str) -> None:
    """Consume all that has arrived, and keep in ``table`` the latest row of each of the ``keys``."""
    spark = changes.sparkSession
    fs, progress = filesystem(spark, f"{checkpoint}/commits")
    if not latest_rows.exists(spark, table):
        if fs.exists(progress):
            raise FileNotFoundError(f"{table} is missing, though the checkpoint has written to it")
        latest_rows.start(changes, table)
    claim_checkpoint(spark, checkpoint, purpose)

    def write(batch: DataFrame, batch_id: int) -> None:
        latest_rows.write_changes(batch, table, keys, batch_id)

    query = (
        changes.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


PROJECT_TOTALS = "project_hours_totals"
USER_TOTALS = "employee_utilization_totals"


def update_project_hours(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    sink_root: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume every entry file not yet seen and publish per-project totals."""
    source, version = files_of(spark, source)
    entries = read_entry_stream(spark, source, max_files_per_trigger)
    totals = (
        entries.select("project_id", duration_seconds("task_hours").alias("task_seconds"))
        .groupBy("project_id")
        .agg(F.sum("task_seconds").alias("seconds"))
    )
    run_into_table(totals, ["project_id"], checkpoint, snapshot_path(sink_root, PROJECT_TOTALS), PROJECT_TOTALS + version)


def project_hours_view(spark: SparkSession, project_details: DataFrame, sink_root: str) -> DataFrame:
    """Every project with the lifetime totals the stream has published so far.

    An error if the stream's table is missing; it exists from the stream's first start on.
    """
    totals = latest_rows.read(spark, snapshot_path(sink_root, PROJECT_TOTALS), ["project_id"])
    return (
        project_details.select("project_id", "project_name")
        .join(totals, "project_id", "left")
        .select("project_id", "project_name", "seconds", hours_from_seconds("seconds").alias("utilizedHours"))
    )


def update_employee_utilization(
    spark: SparkSession,
    source: str,
    start: dt.date | str,
    end: dt.date | str,
    checkpoint: str,
    sink_root: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume new entry files and publish per (employee, project) measures for a fixed period.

    The state holds one row per employee and project with entries in the
    period; project categories are applied when the view is read, so the
    stream never joins arriving entries to the project table and the view
    always uses the projects' current flags, as the batch report does.
    """
    start, end = parse_period(start, end)
    source, version = files_of(spark, source)
    approved = flag_is("status", 1)
    entries = (
        read_entry_stream(spark, source, max_files_per_trigger)
        .where(in_period("task_date", start, end) & F.col("user_id").isNotNull())
        .select(
            "user_id",
            "project_id",
            "task_date",
            duration_seconds("task_hours").alias("task_seconds"),
            F.when(approved, duration_seconds("calc_allocated_hours")).alias("allocated_seconds"),
        )
    )
    totals = entries.groupBy("user_id", "project_id").agg(
        F.sum("task_seconds").alias("seconds"),
        F.sum("allocated_seconds").alias("allocated"),
        F.min("task_date").alias("first_date"),
        F.max("task_date").alias("last_date"),
    )
    purpose = f"{USER_TOTALS} from {start} to {end}{version}"
    run_into_table(totals, ["user_id", "project_id"], checkpoint, snapshot_path(sink_root, USER_TOTALS), purpose)


def employee_utilization_view(
    spark: SparkSession, user_details: DataFrame, project_details: DataFrame, sink_root: str
) -> DataFrame:
    """Every active employee with the utilization the stream has published so far."""
    pairs = latest_rows.read(spark, snapshot_path(sink_root, USER_TOTALS), ["user_id", "project_id"])
    measures = user_measures_from_pairs(pairs, project_details, ["user_id"])
    return roster(user_details).join(measures, "user_id", "left").select(
        "user_id",
        "Employee_Name",
        hours_from_seconds("billable_seconds").alias("Hours_logged_to_Billable_utilization"),
        hours_from_seconds("non_billable_seconds").alias("Hours_logged_to_Non_Billable_utilization"),
        F.col("first_date").alias("Date_Range_From"),
        F.col("last_date").alias("Date_Range_To"),
        F.col("allocated_seconds").alias("Calc_Allocated_Hours"),
    )
