"""Near-duplicate and repeated-passage removal against brute force."""

import hashlib
import random
import re

import numpy as np
import xxhash

from hourglass.llm import simhash_dedup, substring_dedup
from hourglass.operators.components import connected_components
from tests.llm.texts import DOCS, documents


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def groups(ids, linked):
    """The smallest id that each id reaches over linked pairs."""
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in found:
            for b in found:
                if linked(a, b) and found[a] != found[b]:
                    found[a] = found[b] = min(found[a], found[b])
                    changed = True
    return found


def simhash(text, shingle=4):
    words = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rows = documents()
    found = simhash_dedup.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    codes = {r[0]: simhash(r[1]) for r in rows if r[0] is not None}
    expected = groups(codes, lambda a, b: (codes[a] ^ codes[b]).bit_count() <= 4)
    for row in found:
        if row.doc_id is None:
            assert row.component_id == 1
        else:
            assert (row.fingerprint % (1 << 64), row.component_id) == (codes[row.doc_id], expected[row.doc_id])


def test_large_shards_are_split_without_losing_links(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(4)]
    codes = sorted({b ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) for b in base for _ in range(40)})
    codes = [c % (1 << 64) for c in codes]
    signed = [int(np.array([c], np.uint64).view(np.int64)[0]) for c in codes]
    df = spark.createDataFrame(list(zip(signed, range(len(codes)), strict=True)), "code bigint, owner bigint")
    links = simhash_dedup._links(df, 4, simhash_dedup.BLOCKS, tree_size=7)
    found = {r.node: r.component for r in connected_components(links).collect()}
    expected = groups(range(len(codes)), lambda a, b: (codes[a] ^ codes[b]).bit_count() <= 4)
    assert {i: found.get(i, i) for i in expected} == expected


def test_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(40)] + [(300, 301), (5, 5), (7, None)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {301: 300}


def test_repeated_passages_match_all_windows(spark):
    rows = documents()
    first = {}
    for i, text, *_ in rows:
        words = split(text)
        for at in range(len(words) - 49 if i is not None else 0):
            key = hash(tuple(words[at : at + 50]))
            first[key] = min(first.get(key, i), i)
    result = substring_dedup.remove_repeats(spark.createDataFrame(rows, DOCS))
    assert result.columns == ["doc_id", "text", "source", "fingerprint", "start", "n_words", "n_removed"]
    found = sorted(((r.doc_id or 0, r.n_words, r.n_removed, hashlib.md5(" ".join(split(r.text)).encode()).hexdigest()) for r in result.collect()))
    expected = []
    for i, text, *_ in rows:
        words = split(text)
        keep = [True] * len(words)
        for at in range(len(words) - 49 if i is not None else 0):
            if first[hash(tuple(words[at : at + 50]))] < i:
                keep[at : at + 50] = [False] * 50
        kept = [w for w, k in zip(words, keep, strict=True) if k]
        expected.append((i or 0, len(words), len(words) - len(kept), hashlib.md5(" ".join(kept).encode()).hexdigest()))
    assert found == sorted(expected)
    assert sum(r[2] for r in found) > 10_000


def test_line_breaks_of_kept_words_stay(spark):
    text = "\n".join(f"line {i} of a text" for i in range(40))
    rows = [(1, text), (2, f"own first line\n{text}\nown last line")]
    result = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id: r.text for r in result.collect()} == {1: text, 2: "own first line\nown last line"}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert simhash_dedup.near_duplicates(empty).collect() == []
    assert substring_dedup.remove_repeats(empty).collect() == []
