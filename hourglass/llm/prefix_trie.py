"""The tree of openings that conversations share, and what storing each opening once would save.

Every distinct sequence of first turns is a node. A node learns about all below it in bands of
``HEIGHT`` levels: it passes its own figures to its ancestors in the band, and only the top of a band
passes the band's total on. Tops form a tree ``HEIGHT`` times less deep, which is summed the same way,
so that a conversation of any length takes few rounds and no node is copied to more than
``HEIGHT`` ancestors.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.sources.scratch import saved

#: Levels of a band.
HEIGHT = 16
#: Conversation ids that are joined to one piece of text before they are hashed.
IDS_PER_PIECE = 50_000
_ROOT = bytes(16)
_PREFIXES = pa.schema({
    "conv_id": pa.int64(),
    "node": pa.binary(),
    "depth": pa.int64(),
    "size": pa.int64(),
    "ups": pa.list_(pa.list_(pa.binary())),
})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    ``node`` and ``parent`` identify an opening and the one a turn shorter (null for the root, which
    has no turns). ``conv_id`` is the smallest of the ``n_convs`` conversations that begin with it and
    ``parent_conv_id`` that of its parent. ``n_children`` counts the openings a turn longer. Summed over
    the node and all below it are ``n_leaves``, nodes without children, and ``saved_chars``, code points
    of last turns times the conversations that need not repeat them. ``ends_sha256`` is the SHA-256 of
    the ids, in ascending order with commas between, of conversations that consist of just this opening.

    Turns are ordered by ``turn``, null first; those of equal number by a hash of role and text. Null
    roles and texts are empty, repeated rows are turns of their own, and rows without a ``conv_id``
    belong to no conversation. ``conversations`` (conv_id) names conversations that count even if they have no
    turns. Other columns are ignored. No conversations give no rows.
    """
    prefixes = saved(_prefixes(turns, conversations), "prefixes")
    is_end = F.col("depth") < 0
    nodes = prefixes.where(~is_end).groupBy("node", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.any_value("ups").alias("ups")
    )
    ends = saved(_end_digests(saved(prefixes.where(is_end).select("node", "conv_id"), "ends")), "end-digests")
    # An opening has no children if all its conversations end with it.
    counted = ends.select(F.col("node").alias("_end"), "n_ends", "ends_sha256")
    nodes = nodes.join(counted, F.col("node") == F.col("_end"), "left").select(
        "node",
        "depth",
        "conv_id",
        "n_convs",
        "ups",
        F.element_at(F.try_element_at("ups", F.lit(1)), -1).alias("parent"),
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
        F.when(F.col("n_ends") == F.col("n_convs"), 1).otherwise(0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_chars"),
    )
    nodes = saved(nodes, "openings")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = _subtree_totals(nodes, 0, deepest)
    parents = nodes.select(F.col("node").alias("_parent"), F.col("conv_id").alias("parent_conv_id"))
    own = nodes.drop("ups", "n_leaves", "saved_chars").join(totals, "node")
    return own.join(parents, F.col("parent") == F.col("_parent"), "left").drop("_parent")


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row for each opening of each conversation, and one of depth -1 that names its last.

    ``ups`` lists ancestors, top first: those in the band, then, for the top of a band, the tops above
    it in the next coarser band, and so on. The top of a band lists all of the band above.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), F.lit(1).alias("kind"), "turn", digest.alias("digest"), F.length(text).cast("bigint").alias("size")
    )
    if conversations is not None:
        nothing = (F.lit(None).cast(kind).alias(name) for name, kind in rows.dtypes[2:])
        ids = conversations.where("conv_id is not null")
        rows = rows.union(ids.select(F.col("conv_id").cast("bigint"), F.lit(0), *nothing))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "digest")

    height = HEIGHT

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, path = None, []
        for batch in batches:
            out = []
            for conv_id, digest, size in zip(*(batch[c].to_pylist() for c in ("conv_id", "digest", "size")), strict=True):
                if conv_id != current:
                    if path:
                        out.append((current, path[-1], -1, 0, []))
                    current, path = conv_id, [_ROOT]
                    out.append((conv_id, _ROOT, 0, 0, []))
                if digest is not None:
                    node = blake2b(path[-1] + digest, digest_size=16).digest()
                    out.append((conv_id, node, len(path), size, _ancestors(path, height)))
                    path.append(node)
            yield from _rows(out, _PREFIXES)
        if path:
            yield from _rows([(current, path[-1], -1, 0, [])], _PREFIXES)

    kinds = "conv_id bigint, node binary, depth bigint, size bigint, ups array<array<binary>>"
    return rows.select("conv_id", "digest", "size").mapInArrow(chained, kinds)


def _ancestors(path: list[bytes], height: int) -> list[list[bytes]]:
    depth, step, ups = len(path), 1, []
    while depth % step == 0:
        top = (depth // step - 1) // height * height * step
        ups.append(path[top:depth:step])
        step *= height
    return ups


def _subtree_totals(nodes: DataFrame, level: int, deepest: int) -> DataFrame:
    """(node, n_children, n_leaves, saved_chars) with the last two summed over each node and all below it."""
    up, band = F.col("ups")[level], HEIGHT ** (level + 1)
    sums = [F.sum(c).alias(c) for c in ("n_leaves", "saved_chars")]
    passed = nodes.select("node", "depth", "ups", "n_leaves", "saved_chars")
    if deepest >= band:
        is_top = F.col("depth") % band == 0
        top = F.when(is_top, F.col("node")).otherwise(up[0])
        facts = [F.any_value(F.when(is_top, F.col(c)), True).alias(c) for c in ("depth", "ups")]
        tops = saved(passed.groupBy(top.alias("node")).agg(*facts, *sums), "bands")
        # The top of a band stands for all below it from here on.
        done = _subtree_totals(tops, level + 1, deepest).select(F.col("node").alias("_top"), F.struct("n_leaves", "saved_chars").alias("_done"))
        whole = [F.coalesce(F.col("_done")[c], F.col(c)).alias(c) for c in ("n_leaves", "saved_chars")]
        passed = passed.join(done, F.col("node") == F.col("_top"), "left").select("node", "depth", "ups", *whole)
    above = passed.where("depth > 0").select(F.posexplode(up).alias("at", "above"), F.size(up).alias("many"), "n_leaves", "saved_chars")
    above = above.select(F.col("above").alias("node"), (F.col("at") == F.col("many") - 1).cast("bigint").alias("n_children"), "n_leaves", "saved_chars")
    own = nodes.select("node", F.lit(0).cast("bigint").alias("n_children"), "n_leaves", "saved_chars")
    return own.union(above).groupBy("node").agg(F.sum("n_children").alias("n_children"), *sums)


def _end_digests(ends: DataFrame) -> DataFrame:
    """(node, n_ends, ends_sha256) of the conversations (node, conv_id) that end at each node.

    Ids are put together by many tasks, however many conversations are alike; only the hash itself,
    which must read them in order, is left to one.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids = None, []
        for batch in batches:
            out = []
            for node, conv_id in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
                if ids and (node != current or len(ids) == IDS_PER_PIECE):
                    out.append((current, ids[0], len(ids), ",".join(map(str, ids))))
                    ids = []
                current = node
                ids.append(conv_id)
            yield from _rows(out, pieces)
        if ids:
            yield from _rows([(current, ids[0], len(ids), ",".join(map(str, ids)))], pieces)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, count, digest = None, 0, sha256()
        for batch in batches:
            out = []
            for node, many, ids in zip(*(batch[c].to_pylist() for c in ("node", "many", "ids")), strict=True):
                if node != current:
                    if count:
                        out.append((current, count, digest.hexdigest()))
                    current, count, digest = node, 0, sha256()
                digest.update(("," * bool(count) + ids).encode())
                count += many
            yield from _rows(out, digests)
        if count:
            yield from _rows([(current, count, digest.hexdigest())], digests)

    pieces = pa.schema({"node": pa.binary(), "first": pa.int64(), "many": pa.int64(), "ids": pa.string()})
    digests = pa.schema({"node": pa.binary(), "n_ends": pa.int64(), "ends_sha256": pa.string()})
    parts = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    parts = parts.mapInArrow(joined, "node binary, first bigint, many bigint, ids string")
    parts = parts.repartition("node").sortWithinPartitions("node", "first")
    return parts.mapInArrow(hashed, "node binary, n_ends bigint, ends_sha256 string")


def _rows(rows: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
