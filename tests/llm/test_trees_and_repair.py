"""The tree of openings and the repair of turns against brute force, on conversations made up for the tests."""

import heapq
import random
from collections import defaultdict
from hashlib import sha256

import pytest

from hourglass.llm import jobs, prefix_trie, turn_repair

TURNS = "conv_id bigint, turn bigint, role string, text string, depth string, node string, cost string"


def with_clashes(rows):
    return [(*row, "x", "y", "z") for row in rows]


def hexdigest(text):
    return sha256(text.encode()).hexdigest()


def tree(conversations):
    """Every opening's row, from each conversation's list of (role, text)."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    totals, rows = {}, []
    for node in sorted(members, key=len, reverse=True):
        below = [totals[child] for child in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = sum(x for x, _ in below) or 1, own + sum(x for _, x in below)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else -1
        rows.append((min(members[node]), len(node), parent, len(members[node]), len(below), *totals[node], hexdigest(ends)))
    return sorted(rows)


def test_tree_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "HEIGHT", 3)  # several coarser levels within 60 turns
    monkeypatch.setattr(prefix_trie, "IDS_PER_PIECE", 7)
    rng = random.Random(2)
    long = [("user", f"é{i}") for i in range(60)]
    conversations = {i: [(rng.choice(["user", "assistant"]), rng.choice(["a", "bb", ""])) for _ in range(rng.randrange(6))] for i in range(80)}
    conversations |= {100 + i: long[: rng.randrange(61)] for i in range(15)} | {200 + i: long for i in range(40)}
    rows = [(c, n, role, text or None) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "nobody's")]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in (*conversations, None)], "conv_id bigint")
    found = jobs.conversation_tree(spark.createDataFrame(with_clashes(rows), TURNS), ids).fillna(-1, ["parent_conv_id"])
    assert sorted(map(tuple, found.collect())) == tree(conversations)


def test_tree_orders_turns_and_takes_repeated_rows(spark):
    rows = [(1, 2, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a"), (2, 1, "user", "b"), (3, 5, None, "a"), (3, 5, None, "a")]
    df = spark.createDataFrame(with_clashes(rows), TURNS)
    got = {(r.conv_id, r.depth): r.n_convs for r in prefix_trie.prefix_trie(df).collect()}
    assert got == {(1, 0): 3, (1, 1): 2, (1, 2): 2, (3, 1): 1, (3, 2): 1}
    assert prefix_trie.prefix_trie(df.limit(0)).collect() == []


def cheapest(initials, faults):
    """Dijkstra's search over all edits, ordered by cost and then by the edits' initials."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, row, last = heapq.heappop(heap)
        if row == len(initials) and last in ("", "a"):
            return cost, audit
        if (row, last) in done:
            continue
        done.add((row, last))
        following = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        for role in following.replace("s", ""):
            heapq.heappush(heap, (cost + 2, audit + "I", row, role))
        if row < len(initials):
            heapq.heappush(heap, (cost + 3, audit + "D", row + 1, last))
            if faults[row] in ("", "truncated"):
                extra = faults[row] == "truncated"
                for role in following.replace("s", ""):
                    heapq.heappush(heap, (cost + 2 + extra, audit + "R", row + 1, role))
                if initials[row] and initials[row] in following:
                    heapq.heappush(heap, (cost + extra, audit + "K", row + 1, initials[row]))


@pytest.mark.parametrize("seed", range(4))
def test_edits_are_the_cheapest(seed):
    rng = random.Random(seed)
    for _ in range(1500):
        many = rng.randrange(9)
        initials = [rng.choice(["s", "u", "u", "a", "a", "t", ""]) for _ in range(many)]
        faults = [rng.choice(["", "", "truncated", "blank", "duplicate"]) for _ in range(many)]
        assert turn_repair.cheapest_edits(initials, faults) == cheapest(initials, faults)


def test_very_long_conversations_are_repaired():
    rng = random.Random(1)
    initials = [rng.choice("uuaas") for _ in range(20_000)]
    faults = [rng.choice(["", "", "truncated", "blank"]) for _ in initials]
    # Parts that are complete by themselves cost no more together than apart.
    cost, audit = turn_repair.cheapest_edits(initials, faults)
    apart = sum(cheapest(initials[i : i + 50], faults[i : i + 50])[0] for i in range(0, 20_000, 50))
    assert len(audit) - audit.count("I") == 20_000 and apart / 2 < cost <= apart + 3 * 400


def test_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 4, "assistant", "Hello!\n"),
        (2, 0, "user", "One."), (2, 1, "user", "Two"), (2, 2, "assistant", " \t"),
        (3, None, None, None), (4, 3, "assistant", "Done."), (None, 0, "user", "x."),
    ]
    ids = spark.createDataFrame([(1,), (5,)], "conv_id bigint")
    found = {r.conv_id: r for r in turn_repair.repair(spark.createDataFrame(with_clashes(rows), TURNS), ids).collect()}
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert [found[1][c] for c in counts] == [2, 0, 1, 0, 1, 3, "KKDK"]
    assert [tuple(t) for t in found[1].turns] == [("system", "Be kind."), ("user", "Hi?"), ("assistant", "Hello!\n")]
    assert [found[2][c] for c in counts] == [0, 1, 0, 1, 1, 6, "KRD"]
    assert [tuple(t) for t in found[2].turns] == [("user", "One."), ("assistant", "Two")]
    assert [found[3][c] for c in counts] == [0, 1, 0, 0, 0, 3, "D"] and found[3].turns == []
    assert [found[4][c] for c in counts] == [0, 0, 0, 0, 0, 2, "IK"] and found[4].turns[0].text == ""
    assert [found[5][c] for c in counts] == [0, 0, 0, 0, 0, 0, ""] and found[5].turns == []
    assert found[None].audit == "KI"
    assert turn_repair.repair(spark.createDataFrame([], TURNS)).collect() == []
    digests = {r.conv_id: r.repaired_sha256 for r in jobs.repaired_conversations(spark.createDataFrame(with_clashes(rows), TURNS), ids).collect()}
    assert digests[2] == hexdigest("user:One.\nassistant:Two") and digests[5] == hexdigest("")
