"""Joining rows to facts about their key, when one key may hold much of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most keys whose facts are sent to every task. A key with a smaller share of the rows than one in so many fits a task.
MOST_BUSY_KEYS = 20_000


def join_facts(rows: DataFrame, facts: DataFrame, keys: list[str], how: str = "inner", most: int = MOST_BUSY_KEYS) -> DataFrame:
    """``rows`` joined (``inner`` or ``left``) to ``facts``, which has one row for each key and its number of ``rows``, ``many``.

    Rows of a key are joined where they lie if it has over one in ``most`` of all: fewer than ``most`` keys
    can have that many, so their facts are small enough to broadcast. All others are shuffled by
    their key. Both tables are read twice, so they should be stored ones. ``many`` is left out.
    """
    is_busy = F.col("many") * most > rows.count()
    busy = F.broadcast(facts.where(is_busy).drop("many"))
    others = rows.join(busy.select(*keys), keys, "left_anti").join(facts.where(~is_busy).drop("many"), keys, how)
    return rows.join(busy, keys).unionByName(others)
