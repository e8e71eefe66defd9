"""Running totals over groups of any size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task orders at a time, on average.
ROWS_PER_BUCKET = 20_000


def running_total(df: DataFrame, group: str, order: Column, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``group`` that come before.

    ``order`` must be a hash (bigint) of all that tells rows apart, since rows are dealt into buckets by its leading bits: a
    group of any size is ordered by many tasks, and only the buckets' totals are summed in one.
    Nulls form a group of their own. ``df`` is read three times, so it should be a stored table.
    """
    bits = max(1, math.ceil(math.log2(max(1, df.count()) / ROWS_PER_BUCKET + 1)))
    dealt = df.withColumns({"_order": order, "_value": value})
    dealt = dealt.withColumn("_bucket", F.shiftrightunsigned("_order", 64 - bits))
    totals = dealt.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_part")).agg(F.sum("_value").alias("_sum"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("_sum").over(before.partitionBy("_group").orderBy("_part")), F.lit(0))
    totals = totals.select("_group", "_part", earlier.alias("_earlier"))
    within = F.coalesce(F.sum("_value").over(before.partitionBy(group, "_bucket").orderBy("_order")), F.lit(0))
    joined = dealt.withColumn("_within", within).join(
        totals, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_part"))
    )
    return joined.select(*df.columns, (F.col("_earlier") + F.col("_within")).alias(name))
