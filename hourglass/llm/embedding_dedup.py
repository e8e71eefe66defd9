"""Near-duplicate vectors: an exact range join in metric space.

On unit vectors, a cosine of at least c means a distance of at most ``sqrt(2 - 2c)``. A few pivots
divide the space into cells, each vector's home being that of its nearest pivot. By the triangle
inequality, whatever lies within the radius r of a vector has its home in a cell whose pivot is at
most 2r farther from the vector than its own; between unit vectors the distance to the plane
halfway between two pivots gives a tighter bound. The vector is replicated to those cells only,
and then each cell is joined by itself, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.operators.components import connected_components
from hourglass.sources.scratch import saved

#: Vectors in a block of a cell, on either side of the join.
BLOCK_SIZE = 2000
#: Most pivots, which every task holds.
MOST_PIVOTS = 512


def unit_rows(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of one size as rows of length 1, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cells_of(units: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's home cell, and a matrix of the cells that it has to be in."""
    closeness = units @ pivots.T
    home = closeness.argmax(axis=1)
    nearest = closeness[np.arange(len(units)), home]
    distance, nearest_distance = np.sqrt(np.maximum(2 - 2 * closeness, 0)), np.sqrt(np.maximum(2 - 2 * nearest, 0))
    needed = distance - nearest_distance[:, None] <= 2 * radius
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))[home]
    return home, needed & (nearest[:, None] - closeness <= radius * apart + 1e-9)


def _dealt(vectors: DataFrame, pivots: dict[int, np.ndarray], radius: float) -> DataFrame:
    """A row for each vector and cell that it is needed in; ``home`` marks its own."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                if size in pivots:
                    home, needed = cells_of(unit_rows(part["embedding"], size), pivots[size], radius)
                else:
                    home, needed = np.zeros(part.num_rows, np.int64), np.ones((part.num_rows, 1), bool)
                row, cell = np.nonzero(needed)
                part = part.take(pa.array(row))
                columns = [part[c] for c in names] + [pa.array(cell), pa.array(cell == home[row])]
                yield pa.RecordBatch.from_arrays(columns, [*names, "cell", "home"])

    names = vectors.columns
    schema = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes) + ", cell bigint, home boolean"
    return vectors.mapInArrow(deal, schema)


def _link_block(least_cosine: float):
    def link(table: pa.Table) -> pa.Table:
        """Links of one block: for each vector how many others it is linked to, and a linked one."""
        table = table.combine_chunks()
        size = table["size"][0].as_py()
        units = unit_rows(table["embedding"].combine_chunks(), size)
        owners, copies = table["owner"].to_numpy(), table["copies"].to_numpy()
        target = table["target"].to_numpy(zero_copy_only=False).astype(bool)
        linked = units[~target] @ units[target].T >= least_cosine
        seekers, targets = owners[~target], owners[target]
        linked &= seekers[:, None] != targets[None]
        hit, met = linked.any(axis=1), linked.any(axis=0)
        linked, seekers, targets = linked[hit][:, met], seekers[hit], targets[met]
        counts = linked @ copies[target][met]
        # The smallest id that can be reached inside the block stands for all links of its group.
        low, left = targets, seekers
        before = None
        while len(low) and (before is None or (before != low).any()):
            before = low
            left = np.minimum(left, np.where(linked, low[None], np.iinfo(np.int64).max).min(axis=1))
            low = np.minimum(low, np.where(linked, left[:, None], np.iinfo(np.int64).max).min(axis=0))
        return pa.table({
            "owner": np.concatenate([seekers, targets]),
            "linked": np.concatenate([counts, np.zeros(len(targets), np.int64)]).astype(np.int64),
            "other": np.concatenate([left, low]),
        })

    return link


def near_duplicates(vectors: DataFrame, least_cosine: float = 0.98, block_size: int = BLOCK_SIZE) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors of one label and size are linked if their cosine, in double precision, is at least
    ``least_cosine``. ``n_links`` counts the other vectors linked directly, and ``component_id`` is
    the smallest id that links lead to, the own included. Vectors without a label or an id, and
    those that are null, empty, all zero or hold a null or non-finite number, are linked to none.
    Equal vectors are joined once for all of them. Other columns are not read.
    """
    radius = math.sqrt(2 - 2 * least_cosine) + 1e-9
    vectors = vectors.select("vec_id", "embedding", "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(usable, F.lit(False))
    distinct = vectors.where(usable).groupBy("label", "embedding")
    distinct = distinct.agg(F.min("vec_id").alias("owner"), F.count("*").alias("copies"))
    distinct = saved(distinct.withColumn("size", F.size("embedding")), "distinct-vectors")

    wanted = min(MOST_PIVOTS, distinct.count() // (4 * block_size) + 1)
    sample = distinct.orderBy(F.xxhash64("owner")).limit(wanted).select("size", "embedding").collect()
    pivots = {
        size: unit_rows(pa.array([r["embedding"] for r in sample if r["size"] == size]), size) for size in {r["size"] for r in sample}
    }
    key = ["label", "size", "cell"]
    dealt = saved(_dealt(distinct, pivots, radius), "cells")
    counts = dealt.groupBy(key).agg(F.count("*").alias("all"), F.count_if("home").alias("homes"))
    blocks = counts.select(
        *key, F.ceil(F.col("all") / block_size).cast("int").alias("sides"), F.ceil(F.col("homes") / block_size).cast("int").alias("ends")
    ).where("ends > 0")
    dealt = dealt.join(blocks, key)
    number = F.xxhash64("owner")
    # Every vector in the cell seeks among its home vectors: each block of one meets each of the other.
    seeking = dealt.withColumns({"side": F.pmod(number, "sides").cast("int"), "end": F.explode(F.sequence(F.lit(0), F.col("ends") - 1))})
    sought = dealt.where("home").withColumns(
        {"end": F.pmod(number, "ends").cast("int"), "side": F.explode(F.sequence(F.lit(0), F.col("sides") - 1))}
    )
    columns = [*key, "side", "end", "owner", "copies", "embedding"]
    met = seeking.select(*columns, F.lit(False).alias("target")).union(sought.select(*columns, F.lit(True).alias("target")))
    found = met.groupBy(*key, "side", "end").applyInArrow(_link_block(least_cosine), "owner bigint, linked bigint, other bigint")
    found = saved(found, "vector-links")

    groups = connected_components(found.select("owner", "other"))
    owners = distinct.join(found.groupBy(F.col("owner").alias("_owner")).agg(F.sum("linked").alias("linked")), F.col("owner") == F.col("_owner"), "left")
    owners = owners.join(groups, F.col("owner") == F.col("node"), "left").select(
        F.col("label").alias("_label"),
        F.col("embedding").alias("_embedding"),
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "owner").alias("component_id"),
    )
    same = usable & (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding"))
    return vectors.join(owners, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
