"""Joins on keys of which one has most of the rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from hourglass.llm.busy_keys import join_facts
from hourglass.sources.scratch import saved


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("most", [1, 3, 1000])
def test_busy_and_other_keys_are_joined_alike(spark, how, most):
    keys = ["a"] * 60 + ["b"] * 30 + ["c"] * 3 + ["none"] * 2 + [None]
    rows = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    facts = rows.where("key <> 'none'").groupBy("key").agg(F.count("*").alias("many"), F.max("id").alias("last"))
    found = join_facts(rows, facts, ["key"], how, most)
    expected = rows.join(facts.drop("many"), ["key"], how)
    assert found.columns == expected.columns
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, expected.collect()))


def test_rows_of_a_very_busy_key_stay_in_many_tasks(spark):
    rows = spark.range(8000).select("id", F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(-1).alias("key"))
    rows = saved(rows.repartition(8), "busy-rows")
    facts = saved(rows.groupBy("key").agg(F.count("*").alias("many")).withColumn("fact", F.lit(1)), "busy-facts")
    tasks = join_facts(rows, facts, ["key"], most=100).where("key = -1").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) >= 4 and sum(r["count"] for r in tasks) == 7200
