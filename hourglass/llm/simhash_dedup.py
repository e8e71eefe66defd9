"""Near-duplicate documents by SimHash fingerprints, searched in BK-trees.

A fingerprint condenses the word shingles of a whole text to 64 bits; similar texts differ in few
bits. Equal fingerprints are merged first. The rest are dealt into shards so that any two within
the distance meet in one: the bits are cut into ``BLOCKS`` blocks, and of those at least
``BLOCKS - max_distance`` are untouched by the differing bits, so each choice of that many blocks
is a shard key. Each shard has a BK-tree, whose children are keyed by their Hamming distance to
the parent; by the triangle inequality a search follows only the edges within the radius of its
own distance. A shard that grew large is split into trees of bounded size, each searched by all
of the shard, so that no task holds more than one small tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hourglass.llm.busy_keys import join_facts
from hourglass.operators.components import connected_components
from hourglass.sources.scratch import saved

#: More blocks make smaller shards and more of them: raise it for corpora beyond some billion texts.
BLOCKS = 6
#: Fingerprints in one tree.
TREE_SIZE = 1000


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint of a text as a signed 64-bit number; 0 without words.

    Words are lower-cased in A-Z and end at ASCII white space. A text of fewer words than a
    shingle is one shingle. A bit is 1 if it is set in over half of the shingles' hashes.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - shingle_words, 0) + 1
    spans = zip(starts[:last].tolist(), ends[-last:].tolist(), strict=True)
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in spans), ">u8", last)
    ones = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """:func:`simhash` of each whole text; a null text has no words."""

    @F.arrow_udf("bigint")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([simhash((x.as_py() or "").encode(), shingle_words) for x in texts], pa.int64())

    return of_texts(text)


class BKTree:
    """Fingerprints with their owners. Search and insertion tell which groups become linked."""

    def __init__(self, radius: int):
        self.radius = radius
        self.codes: list[int] = []
        self.owners: list[int] = []
        self.edges: list[dict[int, int]] = []
        self.group: list[int] = []

    def near(self, code: int) -> list[int]:
        """All nodes within the radius."""
        found, open_nodes, radius = [], [0] if self.codes else [], self.radius
        while open_nodes:
            node = open_nodes.pop()
            distance = (self.codes[node] ^ code).bit_count()
            if distance <= radius:
                found.append(node)
            low, high = distance - radius, distance + radius
            open_nodes.extend(child for edge, child in self.edges[node].items() if low <= edge <= high)
        return found

    def _root(self, node: int) -> int:
        while self.group[node] != node:
            self.group[node] = node = self.group[self.group[node]]
        return node

    def neighbours(self, code: int) -> set[int]:
        """One node of each group of linked nodes that has a member within the radius."""
        return {self._root(node) for node in self.near(code)}

    def add(self, code: int, owner: int) -> set[int]:
        """Insert a fingerprint; the groups that it links are one from now on, and returned."""
        linked = self.neighbours(code)
        new, node = len(self.codes), 0
        while self.codes:
            distance = (self.codes[node] ^ code).bit_count()
            if distance not in self.edges[node]:
                self.edges[node][distance] = new
                break
            node = self.edges[node][distance]
        self.codes.append(code)
        self.owners.append(owner)
        self.edges.append({})
        self.group.append(new)
        for root in linked:
            self.group[root] = new
        return linked


def _shard_keys(blocks: int, max_distance: int) -> list[int]:
    """Masks of the bits that make up each shard key, as signed numbers."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(some) for some in combinations(parts, blocks - max_distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _links(codes: DataFrame, max_distance: int, blocks: int, tree_size: int) -> DataFrame:
    """Links (a, b) between owners that join all fingerprints within the distance, though not every pair."""
    if not 0 <= max_distance < blocks:
        raise ValueError("max_distance must be below the number of blocks")
    keys = F.posexplode(F.array(*[F.col("code").bitwiseAND(F.lit(m)) for m in _shard_keys(blocks, max_distance)]))
    dealt = codes.select("code", "owner", keys.alias("choice", "bits"))
    dealt = dealt.select("code", "owner", F.xxhash64("choice", "bits").alias("shard"))
    large = dealt.groupBy("shard").count().where(F.col("count") > tree_size)
    trees = F.coalesce(F.ceil(F.col("count") / tree_size), F.lit(1)).cast("int")
    home = F.pmod(F.xxhash64("code"), trees).cast("int")
    # Each pair of trees meets once: a fingerprint visits the trees before its own.
    dealt = dealt.join(large, "shard", "left").select("code", "owner", "shard", home.alias("home"))
    dealt = dealt.select("code", "owner", "shard", "home", F.explode(F.sequence(F.lit(0), "home")).alias("tree"))
    dealt = dealt.select(
        F.xxhash64("shard", "tree").alias("tree"), (F.col("tree") < F.col("home")).alias("visits"), "code", "owner"
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, current = BKTree(max_distance), None
        for batch in batches:
            ids, codes, owners = (batch[c].to_numpy() for c in ("tree", "code", "owner"))
            # A tree with one fingerprint links nothing. The first and last row may belong to another batch's.
            same = ids[1:] == ids[:-1]
            shared = np.concatenate([[True], same]) | np.concatenate([same, [True]])
            visits = batch["visits"].to_numpy(zero_copy_only=False)[shared]
            links: list[tuple[int, int]] = []
            for at, code, owner, visit in zip(
                ids[shared].tolist(), codes.view(np.uint64)[shared].tolist(), owners[shared].tolist(), visits.tolist(), strict=True
            ):
                if at != current:
                    tree, current = BKTree(max_distance), at
                found = tree.neighbours(code) if visit else tree.add(code, owner)
                links.extend((owner, tree.owners[node]) for node in found)
            a, b = zip(*links, strict=True) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return dealt.repartition("tree").sortWithinPartitions("tree", "visits").mapInArrow(search, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, blocks: int = BLOCKS, tree_size: int = TREE_SIZE
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text).

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest id that links lead to, a document's own included. Texts
    without words share the fingerprint 0 and are linked like others. A row without an id gets
    the component of its fingerprint and lends its id to none. Other columns are not read.
    """
    marked = saved(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    codes = marked.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("owner"), F.count("*").alias("many"))
    codes = saved(codes.where("owner is not null"), "distinct-fingerprints")
    groups = connected_components(_links(codes, max_distance, blocks, tree_size))
    found = codes.join(groups, codes["owner"] == groups["node"], "left")
    found = found.select(F.col("code").alias("fingerprint"), F.coalesce("component", "owner").alias("component_id"), "many")
    found = join_facts(marked, saved(found, "fingerprint-groups"), ["fingerprint"], "left")
    return found.select("doc_id", "fingerprint", "component_id")
