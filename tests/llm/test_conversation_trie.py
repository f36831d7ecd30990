"""The conversation trie against counting every prefix, on chats made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from settlewise.llm.conversation_trie import build_trie

TURNS = "conv_id long, turn long, role string, text string"


def prefix_counts(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    """Every node's figures, found by listing the members of each prefix."""
    members: dict[tuple, list[int]] = {}
    for conv, path in conversations.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(conv)
    found = {}
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        leaves = sum(not any(q[:-1] == p for q in members if q) for p in below)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(prefix))
        found[min(convs), len(prefix)] = (
            min(members[prefix[:-1]]) if prefix else None, len(convs), sum(len(p) == len(prefix) + 1 for p in below),
            leaves, saved, hashlib.sha256(ends.encode()).hexdigest(),
        )
    return found


def made_up_chats(seed: int, n: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    opening = [("system", "be kind and brief"), ("user", "hello  there")]
    chats = {i: [(rng.choice(["user", "assistant"]), rng.choice(["a", "b c", "", "d\te  f"])) for _ in range(rng.randint(0, 5))] for i in range(n)}
    return {i: (opening + c if i % 3 else c) for i, c in chats.items()}


def nodes_of(spark, chats, **options) -> dict:
    rows = [(c, t, role, text) for c, path in chats.items() for t, (role, text) in enumerate(path)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    found = build_trie(spark.createDataFrame(rows, TURNS), ids, **options).collect()
    nodes = {(r.conv_id, r.depth): tuple(r)[2:] for r in found}
    assert len(nodes) == len(found)
    return nodes


@pytest.mark.parametrize("container_size", [1, 7, 1000])
def test_every_node_equals_the_count_of_its_prefix(spark, container_size):
    chats = made_up_chats(container_size, 150)
    assert nodes_of(spark, chats, container_size=container_size) == prefix_counts(chats)


def test_copies_and_a_long_shared_opening(spark):
    shared = [("user", f"turn {i}") for i in range(40)]
    chats = {i: shared + [("assistant", str(i % 5))] * (i % 4) for i in range(60)} | {100 + i: shared[:20] for i in range(30)}
    assert nodes_of(spark, chats, container_size=3) == prefix_counts(chats)


def test_nulls_ties_and_clashing_columns(spark):
    rows = [(1, None, None, "x"), (1, 0, "user", None), (2, None, "", "x"), (2, 0, "user", ""), (3, 5, "user", "b"), (3, 5, "user", "a"), (4, 5, "user", "a"), (4, 5, "user", "b")]
    turns = spark.createDataFrame([(*r, "own") for r in rows], TURNS + ", container string")
    found = {(r.conv_id, r.depth): r.n_convs for r in build_trie(turns).collect()}
    assert found == {(1, 0): 4, (1, 1): 2, (1, 2): 2, (3, 1): 2, (3, 2): 2}
    assert build_trie(turns.limit(0)).collect() == []
