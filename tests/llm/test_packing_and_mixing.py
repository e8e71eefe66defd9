"""Packing and source mixing: every row once, no gaps, and the promised bounds."""

import json
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from hourglass.llm import mixing, packing
from tests.llm.texts import DOCS, documents


def best_fit(sizes, length):
    """How many sequences best-fit decreasing opens, one piece after another."""
    rooms = []
    for size in sorted(sizes, reverse=True):
        fitting = [r for r in rooms if r >= size]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else length) - size)
    return len(rooms)


@pytest.mark.parametrize("seed", range(6))
def test_plan_equals_best_fit_decreasing(seed):
    rng = random.Random(seed)
    sizes = [min(100, 1 + int(rng.expovariate(1 / rng.choice([5, 30, 60])))) for _ in range(500)]
    runs = packing.best_fit_decreasing(Counter(sizes), 100)
    assert max(first for _, _, first, _, _ in runs) < best_fit(sizes, 100)


def test_packed_rows_fill_sequences_without_gaps(spark):
    rng = random.Random(3)
    rows = [(i % 50, rng.choice([1, 2, 2, 7, 30, 64]), "extra", 0) for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id bigint, length bigint, other string, offset int")
    packed = packing.pack(df, 64).collect()
    assert Counter((r.doc_id, r.length) for r in packed) == Counter((i, n) for i, n, *_ in rows)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 64
    assert len(sequences) == best_fit([r[1] for r in rows], 64)


def test_pieces_hold_the_tokenizers_ids(spark):
    # A made-up vocabulary of single words.
    vocabulary = {"[UNK]": 0, "[END]": 1} | {f"w{i}": i + 2 for i in range(5000)}
    tokenizer = Tokenizer(models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    text = json.dumps(json.loads(tokenizer.to_str()))
    df = spark.createDataFrame(documents(), DOCS).select("text", packing.token_pieces(F.col("text"), text, 1000).alias("pieces"))
    for row in df.collect():
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in row.pieces]).tolist()
        assert ids == [*tokenizer.encode(row.text or "").ids, 1]
        assert [p.start for p in row.pieces] == list(range(0, len(ids), 1000))


def test_plain_words_get_the_tokenizers_ids():
    # Made-up words: accents written apart, apostrophes, digits, marks of special tokens, odd white space.
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        source = file.read()
    whole = Tokenizer.from_str(source)
    parts = ["J\u030c", "H\u0331", "e\u0301", "it's", "DON'T", "'ve", "a1b22", "3.14", "<|endoftext|>", "x<|startoftext|>y", "<|", "É", "ß", "ẞ"]
    parts += ["Äpfel,", "ÿ", "×", "÷a", "İ", "ñandú!?", "日本語", "\u00a0", "a\u00a0b", "\x1c", "\x7f", "\u212a", "_x_", "$5", "...", "🙂", "\u00ad", "Word"]
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choice(parts) + rng.choice(["", "", " ", "\n", "  "]) for _ in range(rng.randrange(12)))
        ids = np.frombuffer(packing._encode(text, source, True), "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids, text


def test_lengths_out_of_range_are_refused(spark):
    with pytest.raises(ValueError, match="length"):
        packing.pack(spark.createDataFrame([(1, 65)], "doc_id bigint, length bigint"), 64)
    assert packing.pack(spark.createDataFrame([], "doc_id bigint, length bigint"), 64).collect() == []


@pytest.mark.parametrize(
    "weights", [[5.0, 2.0, 1.1, 0.01], [100.0] + [1.37 + i / 50 for i in range(19)], [0.5] + [0.5 / 3000] * 3000]
)
def test_each_source_stays_within_one_block_of_its_share(weights):
    length = 30_000
    shares = np.array(weights) / sum(weights)
    taken = np.zeros(len(weights), int)
    for source, block, slot in mixing.slots(weights, [int(length * w) + 2 for w in shares]):
        assert taken[source] == block
        taken[source] += 1
        if slot % 7 == 0:
            assert abs(taken - shares * (slot + 1)).max() < 1 + 1e-6
        if slot == length:
            break


def test_blocks_of_sources_that_run_out_all_have_a_slot():
    placed = list(mixing.slots([1.0, 1000.0, 1.0], [50, 3, 0]))
    assert Counter(s for s, _, _ in placed) == {0: 50, 1: 3}
    assert [slot for _, _, slot in placed] == list(range(53))
    assert list(mixing.slots([], [])) == []


def test_every_document_has_one_place(spark):
    docs = spark.createDataFrame(documents(), DOCS)
    placed = mixing.schedule(docs, {"a": 3, "b": 1}, block_chars=500).collect()
    assert Counter((r.doc_id, r.source) for r in placed) == Counter((r.doc_id, r.source) for r in docs.collect())
    assert {r.source for r in placed} == {"a", "b", "c", None}
    assert len({r.slot for r in placed}) == len({(r.source, r.block) for r in placed})
    for source in ("a", "b", "c", None):  # later blocks of a source come later
        own = sorted((r.start, r.slot) for r in placed if r.source == source)
        assert [slot for _, slot in own] == sorted(slot for _, slot in own)


def test_many_sources_and_a_null_one_are_mixed_all_along(spark):
    # 1200 equal sources, and as much text again without a source.
    rows = [(i, "x" * 100, f"s{i % 1200}" if i < 4800 else None) for i in range(9600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    placed = mixing.schedule(docs, flatten=1.0, block_chars=100).orderBy("slot", "start").collect()
    assert len(placed) == len(rows)
    for part in range(0, 9600, 2400):
        counts = Counter(r.source for r in placed[part : part + 2400])
        assert abs(counts.pop(None) - 1200) <= 2
        assert len(counts) >= 1100 and max(counts.values()) <= 2


def test_mixed_order_keeps_all_rows(spark):
    docs = spark.createDataFrame(documents(), DOCS)
    mixed = mixing.in_mixed_order(docs, part_chars=50_000)
    assert mixed.columns == docs.columns
    assert Counter(map(tuple, mixed.collect())) == Counter(documents())
    assert mixing.in_mixed_order(docs.limit(0)).collect() == []


def test_packed_sequences_follow_the_places_of_their_pieces(spark):
    # All lengths occur all along the mix, in which a document's place is its id.
    rows = [(i, 1 + i * 7 % 60, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id bigint, length bigint, slot bigint")
    packed = packing.pack(df, 64, place="slot")
    assert packed.columns == ["doc_id", "length", "sequence_id", "offset"]
    packed = packed.collect()
    assert Counter((r.doc_id, r.length) for r in packed) == Counter((i, n) for i, n, _ in rows)
    starts = [r.doc_id for r in sorted(packed, key=lambda r: r.sequence_id) if r.offset == 0]
    assert starts == sorted(starts)
    assert {r.sequence_id for r in packed} == set(range(best_fit([n for _, n, _ in rows], 64)))
    early = [r.length for r in packed if r.sequence_id < len(starts) // 2 and r.doc_id < 1500]
    late = [r.length for r in packed if r.sequence_id < len(starts) // 2 and r.doc_id >= 1500]
    assert sum(early) > 2 * sum(late)
