"""Fingerprints: equality whatever the order, sums of parts, and likeness against shared words."""

import random

from pyspark.sql import functions as F

from hourglass.llm import fingerprints as fp
from hourglass.llm import jobs
from tests.llm.texts import DOCS, documents, words


def found(spark, texts):
    rows = spark.createDataFrame(list(texts.items()), "name string, text string").withColumn("digest", F.lit(1))
    return {r.name: r.fingerprint for r in fp.fingerprints(rows, ["name"]).collect()}


def test_equality_ignores_only_the_order_of_paragraphs(spark):
    got = found(spark, {
        "one": "a b c d\ne f\n\ng", "same": "a b c d\ne f\n\ng", "moved": "\ng\na b c d\ne f", "other": "a b c d\ne f\ng",
        "word": "a b c x\ne f\n\ng", "twice": "a b c d\ne f\n\ng\ng", "null": None, "empty": "", "blank": " ",
    })
    assert got["one"] == got["same"] == got["moved"]
    assert got["null"] == got["empty"]
    assert len({tuple(x) for x in got.values()}) == 6


def test_paragraphs_are_added_and_removed(spark):
    text, more = "\n".join(" ".join(words(i, 40)) for i in range(9)), "more words here\n\nand ü"
    got = found(spark, {"text": text, "more": more, "both": f"{text}\n{more}"})
    rows = spark.createDataFrame([(got["text"], got["more"], got["both"])], "a array<bigint>, b array<bigint>, both array<bigint>")
    row = rows.select(fp.added(F.col("a"), F.col("b")).alias("sum"), fp.removed(F.col("both"), F.col("b")).alias("rest")).first()
    assert (row["sum"], row["rest"]) == (got["both"], got["text"])


def test_likeness_follows_the_shared_share(spark):
    rng, texts = random.Random(1), {}
    for share in (0, 50, 75, 100):
        for n in range(40):
            lines = [" ".join(words(rng.random(), 9, 9999)) for _ in range(100)]
            texts[f"{share}-{n}-a"] = "\n".join(lines)
            texts[f"{share}-{n}-b"] = "\n".join(lines[:share] + [" ".join(words(rng.random(), 9, 9999)) for _ in range(100 - share)])
    got = found(spark, texts)
    pairs = [(int(k.split("-")[0]), got[k], got[k[:-1] + "b"]) for k in got if k.endswith("a")]
    rows = spark.createDataFrame(pairs, "share int, a array<bigint>, b array<bigint>")
    near = {r.share: (r.mean, r.least) for r in rows.groupBy("share").agg(
        F.avg(fp.likeness(F.col("a"), F.col("b"))).alias("mean"), F.min(fp.likeness(F.col("a"), F.col("b"))).alias("least")
    ).collect()}
    assert near[100] == (1.0, 1.0) and near[0][0] < 0.1
    assert abs(near[50][0] - 0.5) < 0.06 and abs(near[75][0] - 0.75) < 0.06


def test_odd_documents(spark):
    docs = spark.createDataFrame(documents(), DOCS)
    assert fp.fingerprints(docs, ["doc_id"]).count() == docs.select("doc_id").distinct().count()
    assert fp.fingerprints(docs.limit(0), ["doc_id"]).collect() == []
    huge = found(spark, {"huge": "same " * 400_000, "none": "\n" * 1000})
    assert all(0 <= x < 1 << 32 for x in huge["huge"]) and huge["none"][fp.DIGEST_LANES :] == [0] * fp.LIKENESS_LANES


def test_edited_documents_are_compared(spark):
    text = " ".join(words(1, 300))
    rows = [(1, text, text, 2), (2, text, text[:1500] + " new", 3), (3, None, "", 4), (4, " ".join(words(2, 300)), "", 1)]
    got = {r.doc_id: r for r in jobs.edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, edited string, next_id long")).collect()}
    assert got[1].near_edited == got[1].near_next == 1.0 and got[1].fingerprint == got[2].fingerprint == got[1].edited_fingerprint
    assert got[2].near_edited > 0.9 and got[2].near_next == 0.0
    assert (got[3].n_chars, got[3].near_edited) == (0, 1.0) and got[4].near_edited == 0.0
