"""The tree of shared beginnings against one built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from ledgerline.llm import prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string"


def expected(conversations):
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("height", [1, 3, 64])
def test_equals_plain_tree(spark, height):
    draw = random.Random(5)
    # Made-up chat turns with few different texts, so that many beginnings are shared.
    made = {c: [(draw.choice(["user", "", "assistant"]), draw.choice(["", "é", "long text"])) for _ in range(draw.choice([0, 1, 2, 5, 9]))] for c in range(60)}
    made |= {c: made[7] or [("user", "again")] for c in range(100, 130)}
    rows = [(c, None if i == 0 else i, role or None, text or None) for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in made] * 2, "conv_id bigint")
    found = prefix_trie.shared_beginnings(spark.createDataFrame(rows, TURNS), ids, height).collect()
    assert len(found) == len(expected(made))
    assert {tuple(r) for r in found} == expected(made)


def test_no_conversations(spark):
    assert prefix_trie.shared_beginnings(spark.createDataFrame([], TURNS)).isEmpty()


def test_one_very_long_text_and_repeated_rows(spark):
    # Made-up chat turns.
    rows = [(1, 1, "user", "x" * 3_000_000), (1, 1, "user", "x" * 3_000_000), (2, 1, "user", "x" * 3_000_000)]
    found = prefix_trie.shared_beginnings(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted((r.depth, r.n_convs, r.saved_tokens) for r in found) == [(0, 2, 3_000_000), (1, 2, 3_000_000), (2, 1, 0)]
