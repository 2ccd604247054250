"""The trie of conversations against brute force. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from kartwise.llm.prefix_trie import prefix_trie

TURNS = "conv_id bigint, turn int, role string, text string, key string"


def expected(conversations: dict[int, tuple]) -> Counter:
    members, children, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        if node:
            children[node[:-1]].append(node)
    out = Counter()
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out[(min(ids), len(node), parent, len(ids), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())] += 1
    return out


@pytest.mark.parametrize("tail_turns", [0, 150, 10**6])
def test_nodes_match_brute_force(spark, tail_turns):
    draw = random.Random(4)
    conversations = {i: tuple((draw.choice(["user", ""]), draw.choice(["é", "", "two"])) for _ in range(draw.choice([0, 1, 2, 2, 3, 9]))) for i in range(-40, 2500, 31)}
    conversations |= {5000 + i: (("user", "hello"), ("assistant", "hi")) for i in range(1200)}  # a very common one
    rows = [(c, t or None, role or None, text or None, "clash") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    # the first turn has no number, so one that has neither role nor text either would count as no turn
    rows = [(c, -1 if (t, role, text) == (None, None, None) else t, role, text, k) for c, t, role, text, k in rows]
    named = [(c, None, None, None, None) for c in conversations]
    draw.shuffle(rows)
    found = prefix_trie(spark.createDataFrame([*rows, *named], TURNS), tail_turns)
    assert Counter(map(tuple, found.collect())) == expected(conversations)


def test_no_conversations_have_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
