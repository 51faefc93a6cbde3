import hashlib
import random

import pytest

from spark_enrich.llm.prefix_trie import end_digests, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, id string, block int, prefix string"


def with_clashes(rows):
    return [(*row, "x", 1, "y") for row in rows]


@pytest.fixture(scope="module")
def conversations():
    """Invented conversations: branches within and between blocks, copies, prefixes of one another, and a long one."""
    rng = random.Random(4)
    found = {}
    for c in range(60):
        lender = found[rng.randrange(c)] if c and rng.random() < 0.8 else []
        found[c] = lender[: rng.randint(0, 12)] + [(rng.choice(["user", "assistant"]), rng.choice(["", "é", "ok", "why?\n"])) for _ in range(rng.choice([0, 1, 5]))]
    found[60] = [("user", str(i)) for i in range(300)]
    found |= {c: found[60][: c * 3] for c in range(61, 90)} | {c: found[60] for c in range(90, 95)}
    return {c * 10**16: turns for c, turns in found.items()}


def plain_trie(conversations):
    """For each sequence of first turns, the conversations that start with it."""
    members = {}
    for c, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    saved = {node: (len(convs) - 1) * len(node[-1][1].encode()) if node else 0 for node, convs in members.items()}
    children = {node: sum(1 for other in members if len(other) == len(node) + 1 and other[:-1] == node) for node in members}
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        ending = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        yield (convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node],
               sum(not children[other] for other in below), sum(saved[other] for other in below), hashlib.sha256(ending.encode()).hexdigest() if ending else None)


@pytest.mark.parametrize("block_turns", [1, 4])
def test_nodes_match_a_plain_trie(spark, conversations, block_turns):
    rows = [(c, t, role, text or None) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(with_clashes(rows), SCHEMA)
    nodes, ends = prefix_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"), block_turns=block_turns)
    got = nodes.join(end_digests(ends), "prefix", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()
    want = list(plain_trie(conversations))
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == set(want)


def test_odd_turns(spark):
    rows = [(1, 5, "user", "b"), (1, None, None, None), (2, 0, "", ""), (2, 9, "user", "b"), (None, 0, "user", "a"), (3, 1, "a", "bc"), (4, 1, "ab", "c"),
            (5, 0, "user", "same"), (5, 0, "user", "same")]
    nodes, ends = prefix_trie(spark.createDataFrame(with_clashes(rows), SCHEMA))
    got = {(r["conv_id"], r["depth"]): (r["n_convs"], r["n_children"], r["saved_tokens"]) for r in nodes.collect()}
    assert got == {(1, 0): (5, 4, 1), (1, 1): (2, 1, 1), (1, 2): (2, 0, 1), (3, 1): (1, 0, 0), (4, 1): (1, 0, 0), (5, 1): (1, 1, 0), (5, 2): (1, 0, 0)}
    assert ends.count() == 5


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    nodes, ends = prefix_trie(empty)
    assert nodes.count() == ends.count() == end_digests(ends).count() == 0
    nodes, _ = prefix_trie(empty, spark.createDataFrame([(7,), (8,), (7,)], "conv_id long"))
    assert [(r["conv_id"], r["depth"], r["n_convs"], r["n_leaves"]) for r in nodes.collect()] == [(7, 0, 2, 1)]
