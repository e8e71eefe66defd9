"""Projects whose names differ by no more than a typing slip."""

from __future__ import annotations

import unicodedata
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.operators.components import connected_components
from hourglass.sources.scratch import saved

#: Shorter names match only if they are equal.
LEAST_CHARACTERS = 5
_OWN, _SHORTER, _SWAPPED, _REPLACED = range(4)


def similar_project_names(project_details: DataFrame) -> DataFrame:
    """Projects in groups of two or more with names that match, directly or through a chain of others.

    Case, accents and extra white space do not matter. Then names match if they are equal, or if one
    character is missing, added or replaced, or two neighbours are swapped. Names with different
    digits never match, so that phases and years stay apart, nor do different names of fewer than five characters.

    A slip shows as a key that two names have in common: both without the same character, or one with a
    slip that makes it the other. So names find each other by equality, and names are never compared in pairs.
    """
    plain = F.arrow_udf(_plain, "string")
    projects = project_details.select("project_id", "project_name", plain("project_name").alias("_plain")).where("_plain <> ''")
    projects = saved(projects, "projects-by-name")
    names = projects.groupBy("_plain").agg(F.min("project_id").alias("name_id"))
    keys = names.select("name_id", F.explode(F.arrow_udf(_slips, "array<struct<kind:int,key:binary>>")("_plain")).alias("slip"))
    keys = saved(keys.select("name_id", "slip.*"), "slips")
    # All names that are equal but for the character at one place match each other.
    replaced = keys.where(F.col("kind") == _REPLACED)
    least = replaced.groupBy("key").agg(F.min("name_id").alias("other"), F.max("name_id").alias("last")).where("other < last")
    links = replaced.join(least, "key").select("name_id", "other")
    own = keys.where(F.col("kind") == _OWN).select("key", F.col("name_id").alias("other"))
    slipped = keys.where(F.col("kind").isin(_SHORTER, _SWAPPED)).join(own, "key").select("name_id", "other")
    groups = connected_components(links.union(slipped).where("name_id <> other")).withColumnRenamed("node", "name_id")
    grouped = names.join(groups, "name_id", "left").select("_plain", F.coalesce("component", "name_id").alias("group_id"))
    found = projects.join(grouped, "_plain")
    sizes = found.groupBy("group_id").agg(F.count("*").alias("group_size")).where("group_size > 1")
    return found.join(sizes, "group_id").select("project_id", "project_name", "group_id", "group_size")


def _plain(names: pa.Array) -> pa.Array:
    return pa.array((None if name is None else _without_marks(name) for name in names.to_pylist()), pa.string())


def _without_marks(name: str) -> str:
    letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(letters).lower().split())


def _slips(names: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("key", pa.binary())]))
    return pa.array(([{"kind": k, "key": key} for k, key in _keys(name)] for name in names.to_pylist()), kind)


def _keys(name: str):
    """(kind, key) of the name itself and of all that one slip can make of it, with its digits."""
    if len(name) < LEAST_CHARACTERS:
        return
    digits = "".join(c for c in name if c in "0123456789")

    def key(text: str, *more: object) -> bytes:
        return blake2b("\n".join((text, digits, *map(str, more))).encode("utf-8", "surrogatepass"), digest_size=16).digest()

    yield _OWN, key(name)
    for i in range(len(name)):
        rest = name[:i] + name[i + 1 :]
        yield _REPLACED, key(rest, i)
        if len(name) > LEAST_CHARACTERS:
            yield _SHORTER, key(rest)
        if i and name[i - 1] != name[i]:
            yield _SWAPPED, key(name[: i - 1] + name[i] + name[i - 1] + name[i + 1 :])
