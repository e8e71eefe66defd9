"""The cheapest edits that make the turns of a conversation follow one another as they should.

A conversation may open with a system turn; then user and assistant take turns, and the assistant has
the last word. Each row is kept, given another role or deleted, and empty turns may be inserted. The
edits are found by depth-first branch and bound, one conversation at a time; Spark finds the faults of
the rows and puts the repaired texts together, so the search handles only a few facts for each row.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What it costs to leave a text in that breaks off.
TRUNCATED_COST = 1
#: For each initial of a role after which a conversation may go on: those that may come next.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: States in which a conversation may end.
ENDS = ("", "a")
_ROLES = {"u": "user", "a": "assistant"}
_FOUND = "struct<blank:bigint,duplicate:bigint,truncated:bigint,illegal:bigint,cost:bigint,audit:string,edited:array<struct<row:int,role:string>>>"


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation of ``turns`` (conv_id, turn, role, text) with its faults and its repaired ``turns``.

    ``gaps`` counts numbers missing between the first and the last turn. A row counts once, as ``blank``
    (no character but white space), else ``duplicate`` (role and text seen earlier) or ``truncated`` (not
    ending with one of ``.!?``). ``illegal`` counts neighbouring rows whose roles may not follow one another.
    Blank and duplicate rows must go. ``cost`` is that of the cheapest edits and ``audit`` has their initials
    in order, the least in ASCII order of equally cheap ones.

    Rows are ordered by ``turn`` (null first), then role and text; null roles and texts are empty. Rows
    without a ``conv_id`` make one conversation. ``conversations`` (conv_id) names conversations to list even
    if they have no rows. Roles count by their first letter. Other columns are ignored.
    """
    turn = F.struct("turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType)))
    # collect_list leaves nulls out, so that only real turns are in the array.
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    facts = F.transform(
        "turns",
        lambda t: F.struct(
            F.substring(t["role"], 1, 1).alias("initial"),
            F.substring(F.rtrim(t["text"], F.lit(" \t\n\v\f\r")), -1, 1).alias("last"),
            F.sha2(F.concat(F.octet_length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]), 256).alias("digest"),
        ),
    )
    found = grouped.withColumn("found", F.arrow_udf(_repaired, _FOUND)(facts))
    numbers = F.array_distinct(F.filter("turns.turn", lambda n: n.isNotNull()))
    repaired = F.transform(
        "found.edited",
        lambda e: F.struct(
            F.coalesce(e["role"], F.get("turns", e["row"])["role"]).alias("role"),
            F.coalesce(F.get("turns", e["row"])["text"], F.lit("")).alias("text"),
        ),
    )
    return found.select(
        "conv_id",
        F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("bigint").alias("gaps"),
        *(f"found.{c}" for c in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")),
        repaired.alias("turns"),
    )


def _repaired(conversations: pa.Array) -> pa.Array:
    kind = pa.struct([
        *((name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")),
        ("audit", pa.string()),
        ("edited", pa.list_(pa.struct([("row", pa.int32()), ("role", pa.string())]))),
    ])
    return pa.array((_one_repaired(rows.as_py()) for rows in conversations), kind)


def _one_repaired(rows: list[dict]) -> dict:
    seen, faults, initials = set(), [], [row["initial"] for row in rows]
    for row in rows:
        fault = "blank" if not row["last"] else "duplicate" if row["digest"] in seen else "" if row["last"] in ".!?" else "truncated"
        seen.add(row["digest"])
        faults.append(fault)
    cost, audit = cheapest_edits(initials, faults)
    edited, state, at = [], "", 0
    for edit in audit:
        if edit in (REROLE, INSERT):
            state = next(x for x in FOLLOWS[state] if x in _ROLES)
            edited.append({"row": at if edit == REROLE else None, "role": _ROLES[state]})
        elif edit == KEEP:
            state = initials[at]
            edited.append({"row": at, "role": None})
        at += edit != INSERT
    illegal = sum(b not in FOLLOWS.get(a, "") or not a for a, b in zip(initials, initials[1:], strict=False))
    counts = {name: faults.count(name) for name in ("blank", "duplicate", "truncated")}
    return counts | {"illegal": illegal, "cost": cost, "audit": audit, "edited": edited}


def _choices(initial: str, fault: str, state: str):
    """(edit, cost, next state) of all edits that may deal with a row; an insertion comes before the row."""
    yield DELETE, COSTS[DELETE], state
    extra = TRUNCATED_COST if fault == "truncated" else 0
    for after in FOLLOWS[state]:
        if after in _ROLES:
            yield INSERT, COSTS[INSERT], after
        if fault in ("", "truncated"):
            if initial == after:
                yield KEEP, COSTS[KEEP] + extra, after
            if after in _ROLES:
                yield REROLE, COSTS[REROLE] + extra, after


def _lower_bounds(initials: list[str], faults: list[str]) -> list[dict[str, int]]:
    """For each row and state the least cost of the rest if the conversation might end in any state."""
    bounds = [dict.fromkeys(FOLLOWS, 0)]
    for initial, fault in zip(reversed(initials), reversed(faults), strict=True):
        rest = bounds[-1]
        here = {s: min(cost + rest[after] for edit, cost, after in _choices(initial, fault, s) if edit != INSERT) for s in FOLLOWS}
        for _ in FOLLOWS:  # insertions lead from one state to the next before the same row
            here = {s: min([here[s], *(COSTS[INSERT] + here[x] for x in FOLLOWS[s] if x in _ROLES)]) for s in FOLLOWS}
        bounds.append(here)
    return bounds[::-1]


def cheapest_edits(initials: list[str], faults: list[str]) -> tuple[int, str]:
    """The cost and the initials of the cheapest edits; the least in ASCII order of equally cheap ones.

    The most promising edit is followed first. A prefix is given up if its cost and the lower bound of the
    rest exceed the best repair so far, or if an earlier one has come to the same row and state at less
    cost, or at equal cost by edits that come first in ASCII order. What is left when the stack is empty is proved best.
    """
    bounds, many = _lower_bounds(initials, faults), len(initials)
    best_cost, best, known = None, None, {}
    stack = [(0, "", 0, None)]  # row, state, cost, edits as a chain: (edits before, last edit, how many)
    while stack:
        row, state, cost, edits = stack.pop()
        if best_cost is not None and cost + bounds[row][state] > best_cost:
            continue
        if (row, state) in known:
            least, first = known[row, state]
            if cost > least or cost == least and not _comes_first(edits, first):
                continue
        known[row, state] = cost, edits
        if row == many and state in ENDS and (best_cost is None or cost < best_cost or _comes_first(edits, best)):
            best_cost, best = cost, edits
        if row == many:
            options = ((INSERT, COSTS[INSERT], x) for x in FOLLOWS[state] if x in _ROLES)
        else:
            options = _choices(initials[row], faults[row], state)
        ahead = []
        for edit, price, after in options:
            at = row + (edit != INSERT)
            ahead.append((cost + price + bounds[at][after], edit, at, after, cost + price))
        for _, edit, at, after, spent in sorted(ahead, reverse=True):
            stack.append((at, after, spent, (edits, edit, edits[2] + 1 if edits else 1)))
    letters = []
    while best:
        best, letter, _ = best
        letters.append(letter)
    return best_cost, "".join(reversed(letters))


def _comes_first(a: tuple | None, b: tuple | None) -> bool:
    """Whether the edits ``a`` come before ``b`` in ASCII order; chains are followed back to where they part."""
    left, right = [], []
    while a is not b:
        if not b or a and a[2] >= b[2]:
            left.append(a[1])
            a = a[0]
        else:
            right.append(b[1])
            b = b[0]
    return left[::-1] < right[::-1]
