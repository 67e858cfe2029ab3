"""The trie of conversation beginnings against one built in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from cradle.llm import conversations


def plain(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    nodes = defaultdict(set)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].add(c)
    children = defaultdict(list)
    for path in nodes:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        yield path
        for child in children[path]:
            yield from below(child)

    out = set()
    for path, members in nodes.items():
        inside = list(below(path))
        ended = ",".join(str(c) for c in sorted(members) if len(convs[c]) == len(path))
        out.add((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), len(children[path]),
                 sum(not children[p] for p in inside), sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in inside if p),
                 hashlib.sha256(ended.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("group,chunk", [(2000, 4000), (20, 30), (1, 1)])
def test_trie_equals_one_built_in_memory(spark, monkeypatch, group, chunk):
    """Chat turns made up for the test: a very common conversation, long ones, copies and snapshots."""
    monkeypatch.setattr(conversations, "GROUP", group)
    monkeypatch.setattr(conversations, "CHUNK", chunk)
    pick = random.Random(3)
    texts = ["", "yes", "nö", "漢字", "x" * 1000]
    convs = {c: [(pick.choice(["user", "assistant"]), pick.choice(texts)) for _ in range(pick.randint(0, 5))] for c in range(-5, 160)}
    convs |= {c: [("user", "yes"), ("assistant", "nö")] for c in range(200, 290)}
    story = [("user", f"step {i}") for i in range(12)]
    convs |= {300 + i: story[:i] for i in range(13)}
    rows = [(c, i if i else None, r or None, t or None, "clash") for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(rows + [(None, 1, "user", "lost", "clash")], "conv_id long, turn long, role string, text string, depth string")
    every = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    got = [tuple(r) for r in conversations.prefix_trie(table.repartition(5), every).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain(convs)


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.prefix_trie(table).count() == 0
