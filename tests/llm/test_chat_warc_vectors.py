"""Exact round trips of conversations and web archives, and vector links against all pairs."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourglass.llm import chat_format, embedding_dedup, warc


def test_conversations_read_back(spark):
    # Made-up turns, some of which contain the template's own marks.
    marks = "<|im_end|>\n<|im_start|>assistant\nok <\\|im_end|> <\\\\| < |"
    rows = [
        (1, 0, "user", marks), (1, 1, "assistant", marks), (1, 2, "user", None),
        (2, 1, "assistant", "late"), (2, 0, "assistant", "early"),
        (3, None, None, "nobody"), (None, 0, "user", ""), (4, 0, "user", "twice"), (4, 0, "user", "twice"),
    ]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("segments", F.lit(1))
    out = chat_format.format_conversations(df).select(
        "*", chat_format.read_back(F.col("formatted")).alias("turns"), chat_format.learnt_text(F.col("segments")).alias("learnt")
    )
    found = {r.conv_id: r for r in out.collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", marks), ("assistant", marks), ("user", "")]
    assert (found[1].learnt, found[1].valid) == (marks, True)
    assert [t.text for t in found[2].turns] == ["early", "late"] and not found[2].valid
    assert [tuple(t) for t in found[3].turns] == [("", "nobody")] and not found[3].valid
    assert len(found[4].turns) == 2 and not found[4].valid
    assert found[None].valid and found[None].learnt == ""
    assert all("".join(s.text for s in r.segments) == r.formatted for r in found.values())
    assert chat_format.format_conversations(df.limit(0)).collect() == []


def test_pages_read_back_from_archives(spark, scratch):
    page = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 20
    rows = [(3, "http://a/", page), (1, "http://b/", page), (2, None, "short"), (4, "http://c/ d\n", "short"), (5, "http://e/", None)]
    rows += [(None, "http://f/", page), (6, "http://g/", "x" * 3_000_000)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), scratch)
    found = {r.page_id: r for r in warc.read_records(index, scratch).collect()}
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = page_id in (3, None)
        assert (r.record_type, r.refers_to) == (("revisit", 1) if revisit else ("response", None))
        assert r.payload == (None if revisit else payload)
    some = warc.read_records(index.where("page_id in (2, 6)"), scratch).collect()
    assert {r.page_id for r in some} == {2, 6}
    assert warc.read_records(index.limit(0), scratch).collect() == []


def test_stores_are_named_as_in_spark(spark):
    names = {
        "s3a://bucket/a": "s3://bucket/a", "hdfs:///a": "hdfs:///a", "file:///a/b": "/a/b", "file:/a": "/a", "dbfs:/a": "/dbfs/a",
        "/a/b:c": "/a/b:c", "abfss://c@account/a": "abfss://c@account/a",
    }
    assert {name: warc.store_url(name) for name in names} == names
    with pytest.raises(ValueError, match="wasbs"):
        warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), "wasbs://c@account/a")


def test_neighbouring_ranges_become_one_read():
    assert warc.joined_ranges([(0, 10), (10, 5), (1_000_000, 5)]) == [
        (0, 15, [(0, 10), (10, 5)]),
        (1_000_000, 1_000_005, [(1_000_000, 5)]),
    ]


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + rng.normal(scale=0.07, size=8)).astype(np.float32).tolist() for i in range(300)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(300 + i, vectors[0], 0) for i in range(5)]
    unusable = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] * 8]
    rows += [(400 + i, v, 0) for i, v in enumerate(unusable)] + [(500, vectors[0], None), (501, [1.0, 2.0], 0), (502, [2.0, 4.0], 0)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<float>, label int, cell string")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicates(df, 0.98, block_size=20).collect()}

    near = {i: set() for i, *_ in rows}
    usable = [r for r in rows if r[1] and r[2] is not None and not 400 <= r[0] < 500]
    for i, a, p in usable:
        for j, b, q in usable:
            if i != j and p == q and len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98:
                near[i].add(j)
    group = {i: i for i in near}
    while any(group[i] > group[j] for i in near for j in near[i]):
        group = {i: min([group[i], *(group[j] for j in near[i])]) for i in near}
    assert found == {i: (len(near[i]), group[i]) for i in near}
    assert sum(map(len, near.values())) > 500
    assert embedding_dedup.near_duplicates(df.limit(0)).collect() == []
