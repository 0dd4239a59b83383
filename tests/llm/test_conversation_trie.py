"""The prefix tree of conversations and subtree totals against plain Python; all turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from stormcell.llm import conversation_trie as tries
from stormcell.llm.tree_totals import subtree_totals


def totals(parents, own):
    out = dict(own)
    for node in sorted(parents, reverse=True):  # every parent is smaller
        if parents[node] is not None:
            out[parents[node]] += out[node]
    return out


@pytest.mark.parametrize("shape", ["random", "chain", "star", "comb", "forest"])
def test_subtree_totals(spark, shape):
    r = random.Random(2)
    up = {"random": lambda i: r.randrange(i), "chain": lambda i: i - 1, "star": lambda i: 0, "comb": lambda i: i - 2 + i % 2 if i > 1 else 0,
          "forest": lambda i: None if i % 9 == 0 else r.randrange(max(0, i - 6), i)}[shape]
    parents = {0: None} | {i: up(i) for i in range(1, 150)}
    own = {i: r.randrange(10) for i in parents}
    tree = spark.createDataFrame([(i, p, own[i]) for i, p in parents.items()], "node long, parent long, weight long")
    assert {x.node: x.weight for x in subtree_totals(tree, ["weight"]).collect()} == totals(parents, own)


def brute(convs):
    """Per node, named by depth and smallest conversation, its columns."""
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, held in members.items():
        words = len(path[-1][1].encode().split()) if path else 0
        for d in range(len(path) + 1):
            saved[path[:d]] += (len(held) - 1) * words
            leaves[path[:d]] += children[path] == 0
    ends = lambda path: ",".join(str(c) for c in sorted(c for c in members[path] if len(convs[c]) == len(path)))
    return sorted((min(held), len(path), min(members[path[:-1]]) if path else None, len(held), children[path], leaves[path], saved[path],
                   hashlib.sha256(ends(path).encode()).hexdigest()) for path, held in members.items())


@pytest.mark.parametrize("many", [tries.MANY_CHILDREN, 2])
def test_trie(spark, monkeypatch, many):
    monkeypatch.setattr(tries, "MANY_CHILDREN", many)
    r = random.Random(4)
    convs = {c: [(r.choice(["user", "assistant"]), r.choice(["", "yes", "tell me more"])) for _ in range(r.randint(0, 5))] for c in range(60)}
    convs |= {100: [("user", f"step {i}") for i in range(70)], 101: [("user", f"step {i}") for i in range(50)]}
    convs |= {c: [("user", "same question")] for c in range(200, 230)} | {300: [("user", "ab")], 301: [("userab", "")]}
    rows = [(c, None if i == 0 else i * 3, role or None, text or None, "x") for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    r.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in [*convs, 5]], "conv_id long")
    assert sorted(map(tuple, tries.conversation_trie(turns, ids).collect()), key=str) == sorted(brute(convs), key=str)


def test_repeated_rows_missing_ids_and_no_conversation(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 0, "user", "hello you"), (1, 0, "user", "hello you"), (None, 0, "user", "hello")]
    found = tries.conversation_trie(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.depth, r.n_convs, r.n_leaves) for r in found) == [(0, 1, 1), (1, 1, 1), (2, 1, 1)]
    assert tries.conversation_trie(spark.createDataFrame([], schema)).count() == 0
