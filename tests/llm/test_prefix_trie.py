"""The prefix trie against one built turn by turn. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from ledgerscore.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node_a int"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node, by listing the prefixes of every conversation."""
    members, children = defaultdict(list), defaultdict(int)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(own) - 1) * words
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
    return {
        (min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node],
         hashlib.sha256(ends(node).encode()).hexdigest())
        for node, own in members.items()
    }


def test_trie_equals_listed_prefixes(spark):
    rng = random.Random(4)
    talk = [("user", "hello there"), ("assistant", "how can I help"), ("user", ""), ("user", "a b\tc\x1cd"), ("assistant", "hello there")]
    made: dict[int, list[tuple[str, str]]] = {}
    for conv in range(120):
        start = made[rng.randrange(conv)] if conv and rng.random() < 0.7 else []
        made[conv] = start[: rng.randint(0, len(start))] + [rng.choice(talk) for _ in range(rng.choice([0, 1, 2, 3, 9, 30]))]
    made[500] = [("user", "again")] * 300  # one long conversation of equal turns
    made[501] = made[500][:200]
    for conv in range(600, 800):  # one very common conversation
        made[conv] = made[500][:3]
    rows = [(c, i, *turn, "clash", 1) for c, turns in made.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    every = spark.createDataFrame([(c,) for c in made], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), every).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected(made)


def test_nulls_repeats_and_ties(spark):
    rows = [(1, None, None, "b"), (1, 2, "user", None), (2, 5, "", "b"), (2, 5, "", "b"), (3, 1, "", "b"), (3, 1, "", "a"), (None, 1, "user", "x")]
    made = {1: [("", "b"), ("user", "")], 2: [("", "b")] * 2}
    rows = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    assert {tuple(r) for r in prefix_trie(rows.where("conv_id is null or conv_id < 3")).collect()} == expected(made)
    turns = [prefix_trie(part.where("conv_id = 3")).select("depth", "ends_sha256").collect() for part in (rows, rows.orderBy("text"))]
    assert sorted(turns[0]) == sorted(turns[1])


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    silent = prefix_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(7,), (9,), (7,)], "conv_id long")).collect()
    assert {tuple(r) for r in silent} == expected({7: [], 9: []})
