"""Removing passages that an earlier document already has.

Seed and extend: winnowing picks anchors, short runs of words, such that every window of the
threshold's length holds one and equal windows hold the same one at the same place. Documents are
joined on these seeds. An occurrence is then extended both ways, over all windows that share the
anchor:

* occurrences whose whole surroundings are equal are settled together, whatever their number;
* where surroundings differ, the earliest document of each kind stands for it, and the windows
  are compared one by one, which finds where a repeat ends.

No pairs of documents are formed: every step takes the smallest id for a hash and joins it back.
Overlapping windows merge into the maximal repeats, which are cut out.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.busy_keys import join_facts
from hourglass.llm.words import pair, run_hashes, word_hashes
from hourglass.sources.scratch import saved

#: Words in an anchor.
ANCHOR_WORDS = 8
_WORD_AND_SPACE = re.compile(rb"[^ \t-\r]+[ \t-\r]*")


def first_least(values: np.ndarray, span: int) -> np.ndarray:
    """Where the least of each ``span`` neighbouring values stands; the first of equal ones."""
    at = np.arange(len(values))

    def step(shift: int) -> None:
        nonlocal values, at
        later = values[shift:] < values[:-shift]
        values = np.where(later, values[shift:], values[:-shift])
        at = np.where(later, at[shift:], at[:-shift])

    size = 1
    while 2 * size <= span:
        step(size)
        size *= 2
    if span > size:
        step(span - size)
    return at


def _occurrences(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Anchors of a text with the windows that hold them: (first window, windows, anchor, surroundings)."""
    windows = run_hashes(words, window)
    if not len(windows):
        return (np.zeros(0, np.int64),) * 4
    anchors = run_hashes(words, ANCHOR_WORDS)
    at = first_least(anchors, window - ANCHOR_WORDS + 1)
    first = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
    many = np.diff(np.append(first, len(windows)))
    # The first and last window cover all between them.
    around = pair(windows[first], windows[first + many - 1])
    around = pair(around, ((at[first] - first) * (2 * window) + many).astype(np.uint64))
    return first, many, anchors[at[first]].view(np.int64), around.view(np.int64)


def _anchors(docs: DataFrame, window: int) -> DataFrame:
    def find(batches):
        for batch in batches:
            for part in _few_at_a_time(batch):
                found = [_occurrences(word_hashes(text.as_py()), window) for text in part["text"]]
                ids = np.repeat(part["doc_id"].to_numpy(), [len(x[0]) for x in found])
                columns = [np.concatenate(x) for x in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), *map(pa.array, columns)], ["doc_id", "first", "many", "anchor", "around"]
                )

    return docs.mapInArrow(find, "doc_id bigint, first bigint, many bigint, anchor bigint, around bigint")


def _windows(docs: DataFrame, window: int) -> DataFrame:
    """Every window of the chosen occurrences, ``open`` (first, many, anchor)."""

    def find(batches):
        for batch in batches:
            for part in _few_at_a_time(batch):
                ids, at, anchors, hashes = [], [], [], []
                for doc_id, text, chosen in zip(*(part[c] for c in ("doc_id", "text", "open")), strict=True):
                    windows = run_hashes(word_hashes(text.as_py()), window).view(np.int64)
                    first, many, anchor = (x.to_numpy() for x in chosen.values.flatten())
                    own = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
                    ids.append(np.full(len(own), doc_id.as_py()))
                    at.append(own)
                    anchors.append(np.repeat(anchor, many))
                    hashes.append(windows[own])
                columns = [pa.array(np.concatenate(x)) for x in (ids, at, anchors, hashes)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "first", "anchor", "words"])

    return docs.mapInArrow(find, "doc_id bigint, first bigint, anchor bigint, words bigint")


def _few_at_a_time(batch: pa.RecordBatch, rows: int = 500):
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, passages) of documents that share ``window`` or more words in a row with an earlier one.

    ``passages`` is an array of (first word, number of words), which may overlap. Earlier means a
    smaller ``doc_id``. Rows without an id neither have nor give passages.
    """
    if window < ANCHOR_WORDS:
        raise ValueError(f"window must be at least {ANCHOR_WORDS}")
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    seeds = saved(_anchors(docs, window), "anchors")
    earliest, latest, many = F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"), F.count("*").alias("many")
    kinds = saved(seeds.groupBy("anchor", "around").agg(earliest, latest, many), "anchor-kinds")
    # Of an anchor with several surroundings every one is looked into; of others only those that two documents have.
    contested = kinds.groupBy("anchor").agg(many).where("many > 1").withColumn("contested", F.lit(True))
    kinds = join_facts(kinds.withColumnRenamed("many", "rows"), saved(contested, "contested-anchors"), ["anchor"], "left")
    kinds = kinds.where("contested or earliest < latest").select("anchor", "around", "earliest", "contested", F.col("rows").alias("many"))
    shared = join_facts(seeds, saved(kinds, "shared-kinds"), ["anchor", "around"])
    shared = saved(shared.where("contested or earliest < doc_id"), "shared-anchors")

    whole = shared.where("earliest < doc_id").select("doc_id", "first", (F.col("many") + window - 1).alias("words"))
    unsettled = shared.where("contested and earliest = doc_id").groupBy("doc_id")
    unsettled = unsettled.agg(F.collect_list(F.struct("first", "many", "anchor")).alias("open"))
    windows = saved(_windows(docs.join(unsettled.hint("shuffle_hash"), "doc_id"), window), "windows")
    repeated = windows.groupBy("anchor", "words").agg(earliest, latest, many).where("earliest < latest").drop("latest")
    single = join_facts(windows, saved(repeated, "repeated-windows"), ["anchor", "words"]).where("earliest < doc_id")
    single = single.select("doc_id", "first", F.lit(window).cast("bigint").alias("words"))
    return whole.union(single).groupBy("doc_id").agg(F.collect_list(F.struct("first", "words")).alias("passages"))


def cut(text: Column, passages: Column) -> Column:
    """(text, n_words, n_removed) with the passages' words and the white space after them cut out.

    A text that loses nothing is returned as it is, and a null text stays null, with no words.
    """
    arrow = pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])

    @F.arrow_udf("text string, n_words bigint, n_removed bigint")
    def cut_out(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, spans, strict=True):
            text = text.as_py()
            words = (text or "").encode().split() if not found.is_valid else _WORD_AND_SPACE.findall(text.encode())
            removed = 0
            if found.is_valid:
                first, many = (x.to_numpy() for x in found.values.flatten())
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, first, 1)
                np.add.at(edges, first + many, -1)
                kept = np.cumsum(edges[:-1]) == 0
                removed = len(words) - int(kept.sum())
                text = b"".join(w for w, keep in zip(words, kept.tolist(), strict=True) if keep).decode()
            rows.append((text, len(words), removed))
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], fields=list(arrow))

    return cut_out(text, passages)


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` (doc_id, text, any others) without passages that an earlier document has.

    Every word covered by a window of ``window`` words that also starts in a document with a
    smaller id is cut out of ``text``. Windows are judged on the texts as given, so a passage
    stays in the first document only. Repeats within one document, or between rows of the same
    id, stay. All rows are kept, also those left without a word. The columns ``n_words`` (before)
    and ``n_removed`` are added, or replaced if ``docs`` has them.
    """
    passages = repeated_passages(docs, window).withColumnRenamed("doc_id", "_repeating_id")
    joined = docs.join(passages.hint("shuffle_hash"), F.col("doc_id") == F.col("_repeating_id"), "left")
    joined = joined.withColumn("_cut", cut(F.col("text"), F.col("passages")))
    others = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    columns = [F.col("_cut.text").alias("text") if c == "text" else F.col(c) for c in others]
    return joined.select(*columns, "_cut.n_words", "_cut.n_removed")
