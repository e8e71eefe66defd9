"""Spark session setup and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the reports are tuned for.  Adaptive execution re-plans joins at run
# time (broadcasting a side only once its real size is known to be small),
# coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "hourglass", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, as the session names it, if any."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    return folder or None


def ensure_shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder; on a single machine without one, make one.

    On a cluster ``spark.checkpoint.dir`` names a folder every executor can
    reach and it is used as is; a cluster session without it is an error,
    since a folder local to the driver machine is not visible to executors.
    Only a local session without the setting gets a fresh local folder.
    """
    folder = shared_folder(spark)
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
    folder = tempfile.mkdtemp(prefix="hourglass-")
    # spark.checkpoint.dir is a core setting fixed at start-up; the context's
    # checkpoint folder can still be set, and shared_folder reads it back.
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the shared folder for one run of a job."""
    return f"{ensure_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
