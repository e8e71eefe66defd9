"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, documents so far, folder of tables). All but the last return
documents with the columns they were given; each result is written to the cluster's shared folder
before the next stage reads it, so that a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm import jobs, mixing, quality_classifier, simhash_dedup, substring_dedup
from hourglass.sources.scratch import saved


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier, trained on labels of the folder, does not reject."""
    weights = jobs.quality_weights(spark, tables, docs)
    return docs.where(quality_classifier.score(F.col("text"), weights) >= 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id.

    Rows without an id come after all others; among rows with equal ids a hash of the row decides,
    and of rows equal in all columns one stays.
    """
    # Ids may be missing or repeated, so rows are told apart by their content.
    hashed = docs.withColumn("_row", F.xxhash64(*docs.columns))
    groups = simhash_dedup.near_duplicates(hashed.select(F.col("_row").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id").distinct()
    rows = hashed.groupBy("_row").agg(F.min("doc_id").alias("id"), F.count("*").alias("_equal"))
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "_row", "_equal")).alias("first")
    kept = rows.join(groups, "_row").groupBy("component_id").agg(first)
    kept = saved(kept.select("first._row", "first._equal"), "kept-rows")
    single = hashed.join(kept.where("_equal = 1"), "_row", "left_semi")
    repeated = hashed.join(kept.where("_equal > 1"), "_row", "left_semi").dropDuplicates(["_row"])
    return single.union(repeated).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of 50 or more words that an earlier one has."""
    return substring_dedup.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, ordered so that their sources alternate by target weight."""
    return mixing.in_mixed_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of every tokenized piece of a document in training sequences of 4096 tokens.

    Sequences are numbered along the source mix, so that reading them in order keeps its shares.
    """
    return jobs.packed_pieces(spark, docs, mixing.places(docs))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
