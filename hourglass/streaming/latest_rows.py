"""A table with the latest row of each key, fed by the batches of a stream.

Each batch writes only the keys that it changed. Every ``BATCHES_PER_WHOLE`` batches the table is written
whole, so that a reader never puts more than that many batches together. Both lie in numbered folders below
the table's path and count once Spark has marked them complete. A batch that runs again after a stop adds
a version that replaces its earlier one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.plans.publish import publish_snapshot
from hourglass.sources.versions import complete_versions

BATCHES_PER_WHOLE = 50


def _parts(spark: SparkSession, path: str) -> dict[str, dict[int, str]]:
    """The folders of the table's complete parts, by kind and number; the latest version of each."""
    found: dict[str, dict[int, str]] = {"whole": {}, "changes": {}}
    for folder in complete_versions(spark, f"{path}/*"):
        kind, number = re.search(r"/(whole|changes)-([0-9]+)/[^/]*$", folder).groups()
        found[kind][int(number)] = folder
    return found


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_parts(spark, path)["whole"])


def start(rows: DataFrame, path: str) -> None:
    """Begin the table with no rows, so that whatever reads it can tell "nothing yet" from "missing"."""
    empty = rows.sparkSession.createDataFrame([], rows.schema)
    publish_snapshot(empty.withColumn("batch", F.lit(0).cast("bigint")), path, f"whole-{0:010d}")


def write_changes(rows: DataFrame, path: str, keys: list[str], batch_id: int) -> None:
    """Replace the rows of all ``keys`` in ``rows``, which must have each key once."""
    number = batch_id + 1
    publish_snapshot(rows.withColumn("batch", F.lit(number).cast("bigint")), path, f"changes-{number:010d}")
    if number % BATCHES_PER_WHOLE == 0:
        publish_snapshot(_latest(rows.sparkSession, path, keys), path, f"whole-{number:010d}")


def read(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The latest row of each key, as of the last complete batch; an error if the table is missing."""
    return _latest(spark, path, keys).drop("batch")


def _latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    parts = _parts(spark, path)
    if not parts["whole"]:
        raise FileNotFoundError(f"no table under {path}")
    number = max(parts["whole"])
    later = [folder for n, folder in sorted(parts["changes"].items()) if n > number]
    rows = spark.read.parquet(parts["whole"][number])
    if not later:
        return rows
    rows = spark.read.schema(rows.schema).parquet(parts["whole"][number], *later)
    values = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("latest"))
    return latest.select(*keys, "latest.*").select(*rows.columns)
