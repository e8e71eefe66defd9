"""Tables that are replaced whole while others read them.

Each version is written to a folder of its own below the table's path. Spark puts the file
``_SUCCESS`` there last, and only then does the version count; readers take the latest one that
has it. So a table is complete at every moment, whenever a writer stops, and a reader that opened
an earlier version keeps its files. Old versions stay until an operator removes them;
:func:`replaced_versions` tells which ones nobody needs any more.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, path: str, marker: str) -> list[str]:
    fs, pattern = filesystem(spark, f"{path}/version-*{marker}")
    found = [status.getPath() for status in fs.globStatus(pattern) or []]
    return sorted(str((p.getParent() if marker else p).getName()) for p in found)


def complete_versions(spark: SparkSession, pattern: str) -> list[str]:
    """The folders of all complete versions of the tables whose paths match ``pattern``, oldest first."""
    fs, markers = filesystem(spark, f"{pattern}/version-*/_SUCCESS")
    return sorted(str(status.getPath().getParent()) for status in fs.globStatus(markers) or [])


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the latest complete version, or None."""
    complete = _versions(spark, path, "/_SUCCESS")
    return f"{path}/{complete[-1]}" if complete else None


def next_version(spark: SparkSession, path: str) -> str:
    """A new folder name that sorts after all versions of ``path``, unfinished ones included."""
    names = _versions(spark, path, "")
    number = int(names[-1].split("-")[1]) + 1 if names else 1
    return f"{path}/version-{number:010d}-{uuid.uuid4().hex}"


def replaced_versions(spark: SparkSession, path: str, age: dt.timedelta) -> list[str]:
    """Folders of the versions that were replaced at least ``age`` ago, oldest first; never the current one.

    No reader that is younger than ``age`` can have them open. What is left of a stopped writer is among
    them once a later version has been complete for that long. Nothing is removed.
    """
    complete, replaced, found = set(_versions(spark, path, "/_SUCCESS")), None, []
    before = (dt.datetime.now(dt.UTC) - age).timestamp() * 1000
    for name in reversed(_versions(spark, path, "")):
        if replaced is not None and replaced <= before:
            found.append(f"{path}/{name}")
        if name in complete:
            fs, marker = filesystem(spark, f"{path}/{name}/_SUCCESS")
            replaced = fs.getFileStatus(marker).getModificationTime()
    return found[::-1]
