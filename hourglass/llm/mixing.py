"""Interleaving documents of several sources so that their shares hold all along.

Each source is cut into blocks of about equal size. A source that is to have the share w of the
mix gets the fair schedule of Pfair scheduling: its block i may not come before slot i / w and
must have come by slot (i + 1) / w. Taking, slot by slot, the released block with the earliest
deadline meets all deadlines, so that at any point each source is within one block of its share.

Releases and deadlines follow from the weights themselves over the whole corpus, not from shares
rounded to a cycle, so that nothing adds up however long the mix is. One task plans all blocks,
since each slot depends on those before; it reads a row per source and never sees a document.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.running import running_total
from hourglass.sources.scratch import saved

#: The largest weight as a whole number; with whole numbers releases and deadlines are exact.
LARGEST_SHARE = 1 << 50


def slots(weights: Sequence[float], blocks: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """(source, block, slot) of all ``blocks`` of each source, by earliest deadline.

    Sources are known by their position. Once one has run out, blocks of the others move up.
    """
    if not all(w > 0 for w in weights):
        raise ValueError("weights must be positive")
    largest = max(weights, default=1)
    shares = [max(1, round(w / largest * LARGEST_SHARE)) for w in weights]
    whole = sum(shares)
    coming = [(0, source, 0) for source, many in enumerate(blocks) if many]  # (release, source, block)
    ready: list[tuple[int, int, int]] = []  # (deadline, source, block)
    now = 0
    for slot in range(sum(blocks)):
        if not ready:
            now = max(now, coming[0][0])
        while coming and coming[0][0] <= now:
            _, source, block = heapq.heappop(coming)
            heapq.heappush(ready, (-(-(block + 1) * whole // shares[source]), source, block))
        _, source, block = heapq.heappop(ready)
        yield source, block, slot
        now += 1
        if block + 1 < blocks[source]:
            heapq.heappush(coming, ((block + 1) * whole // shares[source], source, block + 1))


def _plan(sources: DataFrame) -> DataFrame:
    """The slot of every block of ``sources`` (source, weight, blocks)."""

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        planned = slots(table["weight"].to_pylist(), table["blocks"].to_pylist())
        while some := list(islice(planned, 50_000)):
            source, block, slot = (pa.array(x, pa.int64()) for x in zip(*some, strict=True))
            names = table["source"].take(source).combine_chunks()
            yield pa.RecordBatch.from_arrays([names, block, slot], ["planned", "turn", "slot"])

    in_order = sources.select("source", "weight", "blocks").repartition(1).sortWithinPartitions("source")
    return in_order.mapInArrow(plan, "planned string, turn bigint, slot bigint")


def schedule(
    docs: DataFrame, weights: dict[str | None, float] | None = None, flatten: float = 0.7, block_chars: int = 100_000
) -> DataFrame:
    """(doc_id, source, block, slot, start) for every row of ``docs`` (doc_id, text, source).

    Reading documents by ``slot`` and ``start`` gives the mix. ``weights`` are the target shares of
    text; without them a source weighs its size to the power ``flatten``, which gives small sources
    more than their part. Sources not named in ``weights`` weigh as much for their flattened size
    as the named ones do together. Every source has a weight of its own, and rows without one are a
    source like others. A source's documents come in random but fixed order, and a document belongs
    to the block in which it starts. Every document comes once: when a source has run out, the
    others keep their proportions. Null texts count as empty.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("chars"))
    sized = saved(sized, "document-sizes")
    sources = sized.groupBy("source").agg(F.sum("chars").alias("chars")).select(
        "source",
        F.pow(F.greatest("chars", F.lit(1)), F.lit(flatten)).alias("weight"),
        (F.floor(F.col("chars") / block_chars) + 1).alias("blocks"),
    )
    if weights:
        targets = [(source, float(weight)) for source, weight in weights.items()]
        targets = docs.sparkSession.createDataFrame(targets, "named string, target double")
        sources = saved(sources.join(targets, F.col("source").eqNullSafe(F.col("named")), "left"), "source-weights")
        scale = sources.where("target is not null").select(F.sum("target") / F.sum("weight")).first()[0] or 1.0
        sources = sources.withColumn("weight", F.coalesce("target", F.col("weight") * scale))
    plan = saved(_plan(sources), "mix-plan")

    placed = running_total(sized, "source", F.xxhash64("doc_id", "source", "chars"), F.col("chars"), "start")
    placed = placed.withColumn("block", F.floor(F.col("start") / block_chars))
    placed = placed.join(plan, F.col("source").eqNullSafe(F.col("planned")) & (F.col("block") == F.col("turn")))
    return placed.select("doc_id", "source", "block", "slot", "start")


def places(docs: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """(doc_id, slot, start): the earliest place in the :func:`schedule` of each id in ``docs``."""
    placed = saved(schedule(docs, weights), "mix").where("doc_id is not null")
    return placed.groupBy("doc_id").agg(F.min(F.struct("slot", "start")).alias("place")).select("doc_id", "place.*")


def in_mixed_order(docs: DataFrame, weights: dict[str, float] | None = None, part_chars: int = 16_000_000) -> DataFrame:
    """All rows and columns of ``docs`` in the order of their :func:`schedule`.

    Partitions follow one another in the mix, so that files written from them do too. Rows without
    an id come first; rows that repeat an id take the earliest place of the id.
    """
    placed = places(docs, weights).select(F.col("doc_id").alias("_placed_id"), F.struct("slot", "start").alias("_place"))
    placed = saved(placed, "mix-places")
    total = docs.select(F.sum(F.length("text"))).first()[0] or 0
    last = placed.select(F.max("_place.slot")).first()[0] or 0
    parts = total // part_chars + 1
    joined = docs.join(placed.hint("shuffle_hash"), F.col("doc_id") == F.col("_placed_id"), "left")
    part = F.coalesce(F.floor(F.col("_place.slot") * parts / (last + 1)), F.lit(0)).cast("int")
    return joined.repartitionById(parts, part).sortWithinPartitions("_place").select(*docs.columns)
