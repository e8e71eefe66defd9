"""The four source tables as conformed DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.sources.schemas import LOG_SCHEMAS, SCHEMAS
from hourglass.sources.versions import current_version


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types.

    Casts that are already satisfied are removed by the optimizer, so filters
    and column pruning still reach the scan.  Extra columns are dropped.
    """
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy DataFrames of the four source tables, with declared schemas.

    Built from a loader per table; a table is only read (and its plan only
    built) when a report first uses it.
    """

    def __init__(self, **sources):
        self._sources = sources
        self._frames: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._frames:
            source = self._sources[name]
            self._frames[name] = source() if callable(source) else source
        return self._frames[name]

    @property
    def user_details(self) -> DataFrame:
        return self._get("user_details")

    @property
    def project_details(self) -> DataFrame:
        return self._get("project_details")

    @property
    def project_user_mapping(self) -> DataFrame:
        return self._get("project_user_mapping")

    @property
    def timesheet(self) -> DataFrame:
        return self._get("timesheet")

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self._get(name) for name in SCHEMAS}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table or log stored as Parquet under ``root/<name>.parquet``.

    Columns stored in another type, such as days with a time, are cast to the declared one; of a
    table kept in versions the latest complete one is read.
    """
    path = table_path(root, name)
    return conform(spark.read.parquet(current_version(spark, path) or path), (SCHEMAS | LOG_SCHEMAS)[name])


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Read the four source tables from a folder of Parquet extracts."""
    return Tables(**{name: (lambda n=name: read_table(spark, root, n)) for name in SCHEMAS})


def tables_from_frames(frames: dict[str, DataFrame]) -> Tables:
    """Conform DataFrames from any source (JDBC, tests, streams) to the schemas."""
    return Tables(**{name: (lambda n=name: conform(frames[n], SCHEMAS[n])) for name in SCHEMAS})
