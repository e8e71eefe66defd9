"""Alerts for time entries that arrive after utilization was published for their day.

Submissions arrive as a stream, publications lie in a table. A report is published before any entry can be
late for it, so each batch finds all it needs in the table as it then is, and the stream keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourglass.operators.submissions import missed_publications
from hourglass.sources.schemas import LOG_SCHEMAS, TIME_ENTRY_SUBMISSIONS
from hourglass.streaming.totals import claim_checkpoint, files_of, read_entry_stream


def update_late_alerts(
    spark: SparkSession, source: str, publications: DataFrame, checkpoint: str, alerts: str, max_files_per_trigger: int | None = None
) -> None:
    """Add to the table ``alerts`` every late submission among the files not yet seen.

    An alert names the submission, how many published reports it misses and when the first of them was
    published. Submissions that repeat an earlier one are reported like any other. Spark's file sink notes which files
    are complete, so that a stopped batch leaves no alert twice.
    """
    source, version = files_of(spark, source)
    claim_checkpoint(spark, checkpoint, f"late entries in {alerts}{version}")
    arriving = read_entry_stream(spark, source, max_files_per_trigger, TIME_ENTRY_SUBMISSIONS)
    query = (
        missed_publications(arriving, publications)
        .writeStream.format("parquet")
        .option("path", alerts)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_late_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """All alerts so far."""
    schema = missed_publications(
        spark.createDataFrame([], TIME_ENTRY_SUBMISSIONS), spark.createDataFrame([], LOG_SCHEMAS["report_publications"])
    ).schema
    return spark.read.schema(schema).parquet(alerts)
