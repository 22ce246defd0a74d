"""The prefix trie against one built from written-out conversations. All chats are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from linktrail.llm import prefixes

TURNS = "conv_id long, turn int, role string, text string, depth int, place string"


def plain_trie(rows, branches):
    """Every node by the tuple of its turns."""
    chats = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            chats[conv].append((turn is not None, turn or 0, role or "", text or ""))
    chats = {c: [t[2:] for t in sorted(turns)] for c, turns in chats.items()}
    full = {}
    for conv, own in chats.items():
        base, head = branches.get(conv, (None, 0))
        full[conv] = tuple(chats.get(base, [])[:head] + own[head:])
    members = defaultdict(list)
    for conv, turns in full.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    result = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if full[c] == node)
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(not children[n] for n in below)
        digest = hashlib.sha256(ends.encode()).hexdigest() if ends else None
        result.append((min(convs), len(node), parent, len(convs), children[node], leaves, saved, digest))
    return sorted(result, key=str)


def made_up_chats(seed):
    rng = random.Random(seed)
    rows = []
    for conv in range(60):
        for turn in range(rng.choice([1, 2, 3, 8])):
            rows.append((conv, turn, rng.choice(["user", "assistant"]), rng.choice(["hello you", "hi", "a b c", ""])))
    rows += [(61, None, "user", "no turn number"), (61, 0, None, None), (61, 0, "", "tie"), (61, 0, "", "tie")]
    rows += [(None, 0, "user", "belongs to none"), (62, 0, "user", "hi"), (63, 0, "user", "word " * 50_000)]
    branches = {c: (rng.choice([0, 7, c, 99]), rng.randrange(4)) for c in range(0, 60, 2)}
    # Nothing is left of this one: its base is missing and its only turn is cut off.
    return rows, branches | {62: (99, 1), 61: (61, 2)}


@pytest.mark.parametrize("bits", [64, 5])
def test_trie_equals_written_out_conversations(spark, bits, monkeypatch):
    monkeypatch.setattr(prefixes, "PIECE", 3)
    rows, branches = made_up_chats(bits)
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], TURNS)
    edits = spark.createDataFrame([(c, *b) for c, b in branches.items()], "conv_id long, base_id long, head int")
    trie = prefixes.prefix_trie(turns, edits, bits)
    got = trie.nodes.join(prefixes.digest_ends(trie.ends), prefixes.NODE, "left").drop("high", "low")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "sha256"]
    assert sorted((tuple(r) for r in got.select(columns).collect()), key=str) == plain_trie(rows, branches)


def test_without_conversations_there_is_no_node(spark):
    turns = spark.createDataFrame([], TURNS)
    trie = prefixes.prefix_trie(turns, spark.createDataFrame([], "conv_id long, base_id long, head int"))
    assert trie.nodes.count() == trie.ends.count() == prefixes.digest_ends(trie.ends).count() == 0
