"""The trie of common beginnings, held against one built in memory. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from loglens.llm import prefix_trie
from loglens.llm.spilling_queue import SpillingQueue

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node int"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * words
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), len(children.get(node, [])), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def trie(spark, conversations, members=None, **options):
    rows = [(c, i, role, text, "own", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in members or conversations], "conv_id long")
    return sorted((tuple(r) for r in prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, **options).collect()), key=str)


def branching(seed: int) -> dict[int, list[tuple[str, str]]]:
    """Conversations over few different turns, some without any, one long, many equal."""
    pick = random.Random(seed)
    turns = [("user", "hi"), ("assistant", "hello there"), ("user", ""), ("", "tell me more  please"), ("user", "hi ")]
    found = {c: pick.choices(turns, k=pick.choice([0, 1, 3, 4, 9])) for c in range(60)}
    found |= {c: found[7] for c in range(100, 120)}
    return found | {300: pick.choices(turns, k=40), 301: []}


def test_totals_match_a_trie_in_memory(spark):
    found = branching(1)
    assert trie(spark, found) == expected(found)


def test_long_conversations_are_cut_into_bands_and_the_queue_spills(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BAND_TURNS", 4)
    found = branching(2)
    assert trie(spark, found, in_memory=2) == expected(found)


def test_nulls_and_repeated_turns(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a b"), (1, 0, "user", "a b"), (None, 5, "", ""), (None, 6, "user", "a b")]
    found = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.saved_tokens, r.ends_sha256) for r in prefix_trie.prefix_trie(found).collect()}
    nothing, one = (hashlib.sha256(t).hexdigest() for t in (b"", b"1"))
    assert got == {(None, 0): (None, 2, 2, nothing), (None, 1): (None, 2, 2, nothing), (None, 2): (None, 2, 2, nothing), (1, 3): (None, 1, 0, one)}


def test_no_conversations(spark):
    assert trie(spark, {}) == []


@pytest.mark.parametrize("in_memory", [1, 3, 1000])
def test_queue_gives_items_in_order_while_others_arrive(in_memory):
    pick, queue, held = random.Random(in_memory), SpillingQueue(in_memory), []
    for _ in range(3000):
        if held and pick.random() < 0.45:
            assert queue.first() == min(held)
            held.remove(queue.pop())
        else:
            item = (pick.randrange(50), str(pick.random()))
            held.append(item)
            queue.push(item)
    assert [queue.pop() for _ in range(len(held))] == sorted(held)
    assert queue.first() is None
