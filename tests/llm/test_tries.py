"""The tree of conversation openings against a plain walk over all prefixes."""

from __future__ import annotations

import hashlib
import random

from tarmac.llm import tries

SCHEMA = "conv_id long, turn long, role string, text string, depth string, saved int"


def plain_tree(talks):
    members = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for node, own in members.items():
        below = {other: who for other, who in members.items() if other[: len(node)] == node}
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(o[:-1] == other for o in members if o)]
        saved = sum((len(who) - 1) * len(other[-1][1]) for other, who in below.items() if other)
        ends = ",".join(str(c) for c in sorted(own) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else -1
        rows.append((min(own), len(node), parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def test_tree_matches_a_plain_walk(spark, monkeypatch):
    monkeypatch.setattr(tries, "BLOCK_BITS", 2)  # ends of one sequence lie in several blocks
    # Chat turns are made up for the test.
    draw, talks = random.Random(9), {}
    for c in range(150):
        talks[c * 3] = [(draw.choice(["user", "bot"]), draw.choice(["hi", "é?", ""])) for _ in range(draw.choice([0, 1, 2, 2, 3, 6]))]
    rows = [(c, None if d == 0 else d, role, text or None, "x", 1) for c, turns in talks.items() for d, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x", 1)], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in [*talks, *talks, None]], "conv_id long")
    found = tries.opening_tree(turns, ids).na.fill(-1).collect()
    assert sorted(map(tuple, found)) == plain_tree(talks)


def test_repeated_turns_and_empty_tables(spark):
    rows = [(1, 1, None, "b"), (1, 1, None, "a"), (1, 1, None, "a"), (2, 5, "", "a"), (2, 6, "", "a")]
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    found = tries.opening_tree(turns).na.fill(-1).collect()
    assert sorted(map(tuple, found)) == plain_tree({1: [("", "a"), ("", "a"), ("", "b")], 2: [("", "a"), ("", "a")]})
    assert tries.opening_tree(turns.limit(0)).count() == 0
    silent = tries.opening_tree(turns.limit(0), turns.select("conv_id")).na.fill(-1).collect()
    assert sorted(map(tuple, silent)) == plain_tree({1: [], 2: []})
