"""Fingerprints of texts that add up: that of a text is the sum of those of its paragraphs.

Each paragraph is hashed to a wide vector of whole numbers, and vectors are added modulo powers of two.
So paragraphs may come in any order, and one can be added to or taken from a stored fingerprint without
the rest of the text. A vector has two parts. The first eight numbers are the paragraph's SHA-256 and tell
different texts apart. Each of the others is the sum of a +1 or -1 for every phrase, by a hash of the phrase.
Phrases that two texts share agree in sign and all others cancel out, so that the product of two
fingerprints tells how much the texts have in common.

Everything is built of Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How many numbers tell texts apart (modulo 2 to the 32nd) and how many compare them (modulo 2 to the 16th).
DIGEST_LANES, LIKENESS_LANES = 8, 64
#: Up to three words. A paragraph is cut into phrases from its start.
PHRASE = r"[^ \t-\r]+(?:[ \t-\r]+[^ \t-\r]+){0,2}"
#: Two counts lie side by side in one number while phrases are summed: the lowest bit of each.
_LOWEST_BITS = 0x0000000100000001


def fingerprints(texts: DataFrame, by: list[str]) -> DataFrame:
    """(``by``, ``fingerprint``) of ``texts``, which has the columns ``by`` and ``text``.

    A fingerprint is an array of ``DIGEST_LANES + LIKENESS_LANES`` bigints. Paragraphs are what lies between
    line feeds, blank ones included. A null text counts as an empty one. Equal texts have equal fingerprints,
    and so have texts with equal paragraphs in another order. Rows that are equal in ``by`` (null equal to
    null) are parts of one text, as if line feeds joined them. Other columns are ignored, and no rows give none.
    """
    keys = [f"_key{i}" for i in range(len(by))]
    digests = [f"_digest{i}" for i in range(DIGEST_LANES)]
    named = [F.col(name).alias(key) for key, name in zip(keys, by, strict=True)]
    paragraphs = texts.select(*named, F.explode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("paragraph"))
    paragraphs = paragraphs.withColumn("digest", F.sha2("paragraph", 256))
    parts = [F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("bigint").alias(name) for i, name in enumerate(digests)]
    phrases = F.posexplode_outer(F.regexp_extract_all("paragraph", F.lit(PHRASE), F.lit(0))).alias("at", "phrase")
    rows = paragraphs.select(*keys, *parts, phrases).withColumn("hash", F.when(F.col("at").isNotNull(), F.xxhash64("phrase")))
    # A paragraph's digest counts with its first phrase, or alone if it has none.
    starts = F.coalesce(F.col("at"), F.lit(0)) == 0
    half = LIKENESS_LANES // 2
    sums = rows.groupBy(*keys).agg(
        *(F.sum(F.when(starts, F.col(name))).alias(name) for name in digests),
        F.count("hash").alias("many"),
        *(F.coalesce(F.sum(F.shiftrightunsigned("hash", i).bitwiseAND(_LOWEST_BITS)), F.lit(0)).alias(f"_ones{i}") for i in range(half)),
    )
    ones = [F.shiftrightunsigned(f"_ones{i}", up).bitwiseAND((1 << 32) - 1) for up in (0, 32) for i in range(half)]
    lanes = F.array(*digests, *(2 * x - F.col("many") for x in ones))
    return sums.select(*(F.col(key).alias(name) for key, name in zip(keys, by, strict=True)), _wrapped(lanes).alias("fingerprint"))


def added(a: Column, b: Column) -> Column:
    """The fingerprint of two texts with a line feed between them, from those of the two."""
    return _wrapped(F.zip_with(a, b, lambda x, y: x + y))


def removed(a: Column, b: Column) -> Column:
    """The fingerprint of a text ``a`` without the paragraphs of ``b``, all of which it must have."""
    return _wrapped(F.zip_with(a, b, lambda x, y: x - y))


def likeness(a: Column, b: Column) -> Column:
    """How much two texts have in common, from 0 to 1: about twice the phrases that they share by all phrases.

    It is exactly 1 for equal fingerprints and for two texts without words. The estimate has a standard
    deviation of 0.13 at most, so texts with nothing in common may come out somewhat above 0. Texts that
    repeat one phrase more than 32,767 times are compared less reliably.
    """

    def signed(sums: Column) -> Column:
        lanes = F.slice(sums, DIGEST_LANES + 1, LIKENESS_LANES)
        return F.transform(lanes, lambda x: F.when(x < 1 << 15, x).otherwise(x - (1 << 16)))

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda i, j: i * j), F.lit(0).cast("bigint"), lambda total, i: total + i)

    def compared(pair: Column) -> Column:
        sizes = product(pair["a"], pair["a"]) + product(pair["b"], pair["b"])
        shared = F.greatest(2 * product(pair["a"], pair["b"]) / sizes, F.lit(0.0))
        return F.when(sizes == 0, 1.0).otherwise(shared)

    return F.when(a == b, 1.0).otherwise(_let(F.struct(signed(a).alias("a"), signed(b).alias("b")), compared))


def as_text(sums: Column) -> Column:
    """A fingerprint in hexadecimal digits."""

    def digits(part: Column, many: int) -> Column:
        return F.array_join(F.transform(part, lambda x: F.lpad(F.lower(F.hex(x)), many, "0")), "")

    lanes = F.slice(sums, DIGEST_LANES + 1, LIKENESS_LANES)
    return F.concat(digits(F.slice(sums, 1, DIGEST_LANES), 8), digits(lanes, 4))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _wrapped(sums: Column) -> Column:
    """Each number modulo its power of two."""
    return F.transform(sums, lambda x, i: x.bitwiseAND(F.when(i < DIGEST_LANES, (1 << 32) - 1).otherwise((1 << 16) - 1)))
