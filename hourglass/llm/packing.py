"""Packing tokenized documents into training sequences of fixed length.

Best-fit decreasing puts each piece, longest first, into the open sequence with the least room
that still holds it. All pieces of one length are alike to it, so the plan is made from the
number of pieces of each length, at most as many numbers as a sequence has places, whatever the
size of the corpus. Spark then counts the pieces of each length through and puts every one in its
planned place: the result is the plan for the whole corpus, not one for each partition.
"""

from __future__ import annotations

import re
import struct
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.llm.running import running_total
from hourglass.sources.scratch import saved

#: Words whose ids a worker remembers. Beyond it the memory is emptied and filled anew.
REMEMBERED_WORDS = 900_000
#: Printable ASCII, apostrophes apart, white space and the letters of Latin-1. None of them join with a neighbour.
_PLAIN = re.compile("[\\t-\\r -&(-~À-ÖØ-öø-ÿ]*")
_PARTS = re.compile("[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ\\t-\\r ]+")
_tokenizers: dict[int, tuple] = {}


def token_pieces(
    text: Column, tokenizer: str, length: int = 4096, end_id: int = 1, plain_words: bool = False
) -> Column:
    """Cut each tokenized text into an array of (piece, start, length, ids).

    ``tokenizer`` is the content of a ``tokenizers`` JSON file whose tokens do not span ASCII
    white space and whose result for a word does not depend on its neighbours. Then each distinct
    word is encoded once per worker. ``plain_words`` tells that its model works on bytes, ignores
    case and gets runs of letters, single digits and runs of other characters one by one; plain words
    are then cut here and go straight to the model, which takes a quarter of the time. Its special
    tokens must begin with ``<|``. ``ids`` holds unsigned little-endian 32-bit numbers.
    ``end_id`` closes every document; a null text is that id alone. Only documents longer than
    ``length`` are cut, and only their last piece may be shorter.
    """
    kind = "array<struct<piece:int,start:bigint,length:bigint,ids:binary>>"
    arrow = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]))
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf(kind)
    def pieces(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            ids = _encode(text.as_py() or "", tokenizer, plain_words) + end
            parts = [ids[at : at + 4 * length] for at in range(0, len(ids), 4 * length)]
            rows.append([
                {"piece": i, "start": i * length, "length": len(part) // 4, "ids": part} for i, part in enumerate(parts)
            ])
        return pa.array(rows, arrow)

    return pieces(text)


def _encode(text: str, tokenizer: str, plain_words: bool) -> bytes:
    key = hash(tokenizer)
    if key not in _tokenizers:
        _tokenizers[key] = _Words(tokenizer), _Parts(tokenizer)
    words, parts = _tokenizers[key]
    if not plain_words:
        return words.encode(text.encode().split())
    if _PLAIN.fullmatch(text) and "<|" not in text:
        return parts.encode(text)
    runs = groupby(text.encode().split(), lambda word: _PLAIN.fullmatch(word.decode()) is not None and b"<|" not in word)
    return b"".join(parts.encode(b" ".join(some).decode()) if plain else words.encode(list(some)) for plain, some in runs)


class _Words(dict):
    """The ids of words that a tokenizer has met."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)

    def encode(self, words: list[bytes]) -> bytes:
        if new := [w for w in set(words) if w not in self]:
            if len(self) + len(new) > REMEMBERED_WORDS:
                self.clear()
                new = list(set(words))
            encoded = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
            self.update((word, np.array(found.ids, "<u4").tobytes()) for word, found in zip(new, encoded, strict=True))
        return b"".join(map(self.__getitem__, words))


class _Parts(dict):
    """The ids of parts of plain words, each found by the tokenizer's model alone."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.model = Tokenizer.from_str(tokenizer).model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = str.maketrans({c: as_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xDF, 0x100))})

    def __missing__(self, part: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = [token.id for token in self.model.tokenize(part if part.isascii() else part.translate(self.letters))]
        self[part] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _PARTS.findall(text.lower())))


class Capacities:
    """A segment tree over room left: which amounts of room have an open sequence."""

    def __init__(self, largest: int):
        self.size = 1 << largest.bit_length()
        self.open = np.zeros(2 * self.size, bool)

    def mark(self, room: int, is_open: bool) -> None:
        node = room + self.size
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that is open, found in logarithmic time."""
        node = length + self.size
        if self.open[node]:
            return length
        # Climb until a subtree to the right has an open leaf, then go down to its first.
        while node > 1 and (node % 2 or not self.open[node + 1]):
            node //= 2
        if node <= 1:
            return None
        node += 1
        while node < self.size:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.size


def best_fit_decreasing(counts: dict[int, int], length: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each size go: (size, first piece, first sequence, pieces in each, offset).

    A run tells that pieces of this size, from the first one counted on, fill the sequences from
    the first one on, so many to each, from the offset. Sequences are handled in runs with equal
    room. Each run leaves less than half of the room it finds, so that there are few of them.
    """
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: runs (first sequence, how many)
    tree, opened, runs = Capacities(length), 0, []

    def put_back(room: int, first: int, many: int) -> None:
        if room and many:
            rooms[room].append((first, many))
            tree.mark(room, True)

    for size in sorted(counts, reverse=True):
        placed, left = 0, counts[size]
        while left:
            if (room := tree.tightest(size)) is None:
                room, first, many = length, opened, -(-left // (length // size))
                opened += many
            else:
                first, many = rooms[room].pop()
                if not rooms[room]:
                    tree.mark(room, False)
            each = room // size
            full = min(many, left // each)
            if full:
                runs.append((size, placed, first, each, length - room))
                put_back(room - each * size, first, full)
                placed, left = placed + full * each, left - full * each
            if full < many and left:  # the last pieces do not fill a sequence's share
                runs.append((size, placed, first + full, each, length - room))
                put_back(room - left * size, first + full, 1)
                placed, left, full = placed + left, 0, full + 1
            put_back(room, first + full, many - full)
    return runs


def pack(pieces: DataFrame, length: int = 4096, place: str | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` between 1 and ``length``.

    Sequences are filled without gaps from offset 0. Other columns are kept; equal rows are pieces
    of their own. No pieces give no sequences.

    ``place`` names a column of whole numbers from 0 on, about evenly used, whose order the
    sequences are to keep; it is left out of the result. Pieces of equal length are then taken in
    that order, and sequences are numbered by the place of their first and longest piece. Their
    number does not depend on it. A null place counts as 0.
    """
    pieces = saved(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if any(size is None or not 1 <= size <= length for size in counts):
        raise ValueError(f"every piece must have a length from 1 to {length}")
    runs = np.array(best_fit_decreasing(counts, length), np.int64).reshape(-1, 5)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    keys = (runs[:, 0] << 48) + runs[:, 1]
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = pieces.select(*names)
    order = F.xxhash64(*names)
    if place:
        last = pieces.select(F.max(place)).first()[0] or 0
        order = _place_order(place, last, order)
    counted = running_total(pieces, "length", order, F.lit(1), "_nth")
    schema = T.StructType([pieces.schema[c] for c in names]).add("sequence_id", "long").add("offset", "long")

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nth = batch["length"].to_numpy(), batch["_nth"].to_numpy()
            run = runs[np.searchsorted(keys, (sizes.astype(np.int64) << 48) + nth, side="right") - 1]
            turn = nth - run[:, 1]
            places = [run[:, 2] + turn // run[:, 3], run[:, 4] + turn % run[:, 3] * sizes]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), *map(pa.array, places)], [*names, "sequence_id", "offset"])

    packed = counted.mapInArrow(put, schema)
    return _numbered_by_place(saved(packed, "packed"), place, last) if place else packed


def _place_order(place: str, last: int, ties: Column) -> Column:
    """Order for a running total: places up to ``last`` spread over the leading 32 bits, then a hash."""
    spread = F.floor(F.coalesce(F.col(place), F.lit(0)) * (2.0**32 / (last + 1))).cast("bigint")
    return F.shiftleft(spread, 32).bitwiseOR(F.shiftrightunsigned(ties, 32))


def _numbered_by_place(packed: DataFrame, place: str, last: int) -> DataFrame:
    """``packed`` without ``place``, its sequences numbered by the place of the piece at their start."""
    starts = packed.where("offset = 0").select(F.col("sequence_id").alias("_planned"), place, F.lit(0).alias("_all"))
    numbers = running_total(starts, "_all", _place_order(place, last, F.xxhash64("_planned")), F.lit(1), "_number")
    joined = packed.join(numbers.select("_planned", "_number"), F.col("sequence_id") == F.col("_planned"))
    columns = [F.col("_number").alias(c) if c == "sequence_id" else F.col(c) for c in packed.columns if c != place]
    return joined.select(*columns)
