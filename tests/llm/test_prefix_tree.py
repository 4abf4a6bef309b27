"""The tree of conversation beginnings against a direct count."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from civicledger.llm.prefix_tree import DoubleArray, conversations, prefix_tree

TURNS = "conv_id long, turns array<struct<role: string, text: string>>"


def direct(rows):
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, turns in rows:
        turns = tuple((r or "", t or "") for r, t in turns or ())
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                below[turns[: d - 1]].add(turns[:d])
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, who in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in below
            saved[node[:d]] += (len(who) - 1) * len(node[-1][1]) if node else 0
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted(
        (min(who), len(n), min(members[n[:-1]]) if n else -1, len(who), len(below[n]) if n in below else 0, leaves[n], saved[n], digest(ends.get(n, [])))
        for n, who in members.items()
    )


def tree(spark, rows, **options):
    found = prefix_tree(spark.createDataFrame(rows, TURNS), **options)
    return sorted(tuple(-1 if v is None else v for v in r) for r in found.collect())


@pytest.fixture(scope="module")
def rows():
    """Made-up chats: a common beginning, many copies, chats that end where others go on, empty and long ones."""
    rng = random.Random(8)
    turn = lambda: (rng.choice(["user", "bot", None]), rng.choice(["hi", "é", "", None, "what now?"]))
    common = [("user", f"step {k}") for k in range(12)]
    rows = [(i, [turn() for _ in range(rng.randint(0, 6))]) for i in range(400)]
    rows += [(1000 + i, common[: rng.randint(0, 12)] + [turn() for _ in range(rng.randint(0, 3))]) for i in range(400)]
    rows += [(5000 + 7 * i, common[:5]) for i in range(3000)]
    return rows + [(900, None), (901, []), (902, [("user", "again")] * 90), (903, [("user", "again")] * 89)]


@pytest.mark.parametrize("block_turns", [1, 50, 1 << 18])
def test_equals_direct_count(spark, rows, block_turns):
    assert tree(spark, rows, block_turns=block_turns) == direct(rows)


def test_few_or_no_conversations(spark):
    assert tree(spark, []) == []
    assert tree(spark, [(3, [])]) == direct([(3, [])])
    assert tree(spark, [(3, [("a", "b")]), (None, [("a", "b")])]) == direct([(3, [("a", "b")])])


def test_turn_order(spark):
    rows = [(1, 2, "u", "c", 0), (1, None, None, "a", 0), (1, 0, "u", None, 0), (1, 0, "u", None, 0), (None, 0, "u", "x", 0)]
    got = conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns long")).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in got] == [(1, [("", "a"), ("u", ""), ("u", ""), ("u", "c")])]


def test_double_array_leads_every_sequence_to_its_own_node():
    rng = random.Random(2)
    for _ in range(60):
        sequences = sorted({tuple(rng.randrange(rng.choice([2, 9, 300])) for _ in range(rng.randint(0, 7))) for _ in range(rng.randint(1, 300))})
        lengths = np.array([len(s) for s in sequences])
        starts = np.cumsum(lengths) - lengths
        packed = DoubleArray(np.array([t for s in sequences for t in s], np.int64), starts, lengths)
        seen = {}
        for s, start in zip(sequences, starts.tolist(), strict=True):
            node = 0
            for d, turn in enumerate(s):
                node, above = int(packed.base[node]) + turn, node
                assert packed.check[node] == above and packed.walk[start + d] == node
                assert seen.setdefault(node, s[: d + 1]) == s[: d + 1]
