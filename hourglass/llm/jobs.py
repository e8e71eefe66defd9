"""One function of (spark, folder of Parquet tables) for each corpus job, over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm import (
    chat_format,
    embedding_dedup,
    fingerprints,
    mixing,
    packing,
    prefix_trie,
    quality_classifier,
    quality_rules,
    simhash_dedup,
    substring_dedup,
    toxicity,
    turn_repair,
    warc,
)
from hourglass.llm.linear import Settings, labelled_sample
from hourglass.session import work_folder
from hourglass.sources.scratch import saved

#: The most labelled texts that a classifier is trained on.
QUALITY_EXAMPLES, TOXICITY_EXAMPLES = 6_000, 12_000
TOXICITY_SETTINGS = Settings(passes=3, l1=6.0)
_BLANKS = "[ \\t-\\r]+"


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def _fold(folds: int):
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_weights(spark: SparkSession, tables: str, docs: DataFrame):
    """Weights of the quality classifier, learnt from labels outside the held-out third."""
    labels = _table(spark, tables, "labels").where(_fold(3) != 1)
    return quality_classifier.fit(labelled_sample(docs, labels, "quality", QUALITY_EXAMPLES))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's probability of good quality, and whether its label was held out of training."""
    docs = _table(spark, tables, "documents")
    score = quality_classifier.score(F.col("text"), quality_weights(spark, tables, docs))
    scored = docs.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's probability of being toxic, and whether its label was held out of training."""
    docs = _table(spark, tables, "documents")
    labels = _table(spark, tables, "labels").where(_fold(4) != 2)
    weights = toxicity.fit(labelled_sample(docs, labels, "toxic", TOXICITY_EXAMPLES), TOXICITY_SETTINGS)
    scored = docs.select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), toxicity.score(F.col("text"), weights).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash fingerprint in hexadecimal and its group of near duplicates."""
    found = simhash_dedup.near_duplicates(_table(spark, tables, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of the words it keeps."""
    cut = substring_dedup.remove_repeats(_table(spark, tables, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), _BLANKS, " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def packed_pieces(spark: SparkSession, docs: DataFrame, places: DataFrame | None = None) -> DataFrame:
    """Where each tokenized piece of the documents lies in sequences of 4096 tokens, with a checksum of its ids.

    With ``places`` (doc_id, slot) the sequences follow the order of the slots.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    pieces = docs.select("doc_id", F.explode(packing.token_pieces(F.col("text"), tokenizer, plain_words=True)).alias("p"))
    pieces = pieces.select("doc_id", "p.piece", "p.start", "p.length", F.crc32("p.ids").alias("ids_crc32"))
    if places is None:
        return packing.pack(pieces)
    places = places.select(F.col("doc_id").alias("placed_id"), "slot")
    pieces = pieces.join(places, F.col("doc_id") == F.col("placed_id"), "left").drop("placed_id")
    return packing.pack(pieces, place="slot")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into as few training sequences as best-fit decreasing needs."""
    return packed_pieces(spark, _table(spark, tables, "documents"))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document in a mix that gives small sources more than their part."""
    return mixing.schedule(_table(spark, tables, "documents"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics of each document, and whether it is kept once its bad lines are removed."""
    return quality_rules.clean_lines(_table(spark, tables, "documents")).drop("clean_text")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, all read back from the formatted text and its segments."""
    out = chat_format.format_conversations(turns)
    read = out.select(
        "conv_id",
        chat_format.read_back(F.col("formatted")).alias("turns"),
        chat_format.learnt_text(F.col("segments")).alias("learnt"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "valid",
    )
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(text, 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
        "valid",
    )


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to web archives and read every record back: payload size, digest and kind."""
    folder = work_folder(spark, "archives")
    records = warc.read_records(warc.write_archives(_table(spark, tables, "pages"), folder), folder)
    is_response = F.col("record_type") == "response"
    return records.select(
        "page_id",
        F.when(is_response, F.length("payload")).otherwise(F.col("payload_bytes")).cast("bigint").alias("payload_bytes"),
        F.when(is_response, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """For each vector how many of its label are nearly equal, its group, and whether it stands for the group."""
    found = embedding_dedup.near_duplicates(_table(spark, tables, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def conversation_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The distinct openings of conversations, with what storing each only once would save.

    A code point counts as a token.
    """
    nodes = prefix_trie.prefix_trie(turns, conversations)
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"), "ends_sha256"
    )


def edited_fingerprints(versions: DataFrame) -> DataFrame:
    """Fingerprints of documents and of their edited texts, and how alike these and neighbours are.

    ``versions`` has the columns doc_id, text, edited and next_id, the document to compare with. Other columns
    must be the same for all rows of a document. If the table is partitioned by one of them, texts stay where they are.
    """
    kept = [c for c in versions.columns if c not in ("text", "edited")]
    sides = F.array(*(F.struct(F.lit(name == "edited").alias("is_edited"), F.col(name).alias("text")) for name in ("text", "edited")))
    texts = versions.select(*kept, F.explode(sides).alias("side")).select(*kept, "side.*")
    facts = {"n_chars": F.length(F.coalesce("text", F.lit(""))).cast("bigint"), "digest": F.sha2("text", 256)}
    found = fingerprints.fingerprints(texts.withColumns(facts), [*kept, "is_edited", *facts])
    row = F.struct("fingerprint", *facts)
    pairs = found.groupBy(*kept).agg(
        F.any_value(F.when(~F.col("is_edited"), row), True).alias("original"), F.any_value(F.when(F.col("is_edited"), row), True).alias("edited")
    )
    pairs = saved(pairs, "fingerprints")
    following = pairs.select(F.col("doc_id").alias("next_id"), F.col("original.fingerprint").alias("next_fingerprint"))
    one, edited = F.col("original.fingerprint"), F.col("edited.fingerprint")
    return pairs.join(following, "next_id").select(
        "doc_id",
        "original.n_chars",
        F.col("edited.digest").alias("edited_sha256"),
        fingerprints.as_text(one).alias("fingerprint"),
        fingerprints.as_text(edited).alias("edited_fingerprint"),
        fingerprints.likeness(one, edited).alias("near_edited"),
        fingerprints.likeness(one, F.col("next_fingerprint")).alias("near_next"),
    )


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults of each conversation, its cheapest repair and a digest of the repaired turns."""
    found = turn_repair.repair(turns, conversations)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return found.withColumn("repaired_sha256", F.sha2(lines, 256)).drop("turns")
