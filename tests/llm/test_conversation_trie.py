"""The tree of shared beginnings against a plain one of Python dictionaries. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from reelstats.llm import conversation_trie
from reelstats.llm.conversation_trie import DoubleArrayTrie

SCHEMA = "conv_id bigint, turn int, role string, text string, node string, depth int"


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        has_child = {p[:-1] for p in below if p}
        ends = ",".join(map(str, sorted(c for c in own if len(conversations[c]) == len(path))))
        rows.append((min(own), len(path), min(members[path[:-1]]) if path else None, len(own), sum(len(p) == len(path) + 1 for p in below), sum(p not in has_child for p in below),
                     sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(map(str, rows))


def conversations(seed: int) -> dict[int, list[tuple[str, str]]]:
    pick = random.Random(seed)
    turns = [("user", "hello there"), ("bot", "hi"), ("user", ""), ("", ""), ("bot", "how are you today"), ("user", "fine  thanks")]
    made = {k: [pick.choice(turns) for _ in range(pick.randrange(1, 6))] for k in range(150)}
    made |= {k: made[3] for k in range(200, 300)} | {k: [*made[4], ("bot", f"own {k}")] for k in range(300, 340)}  # many copies, many children
    return made | {500: [("user", f"turn {k % 7}") for k in range(300)], -4: made[5]}


@pytest.mark.parametrize("shard_turns", [1, 40, 400_000])
def test_nodes_equal_a_plain_tree(spark, shard_turns):
    made = conversations(shard_turns)
    rows = [(conv, None if at == 0 else at, role or None, text or None, "clash", 1) for conv, turns in made.items() for at, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    paths = conversation_trie.conversation_paths(spark.createDataFrame([*rows, (None, 1, "user", "no id", "", 0)], SCHEMA))
    found = conversation_trie.prefix_nodes(paths, shard_turns).collect()
    assert sorted(str(tuple(r)) for r in found) == plain_nodes(made)


def test_conversations_without_turns(spark):
    empty = [(k, [], []) for k in (3, 1)]
    paths = lambda rows: spark.createDataFrame(rows, "conv_id bigint, keys array<bigint>, words array<int>")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert [tuple(r) for r in conversation_trie.prefix_nodes(paths(empty)).collect()] == [(1, 0, None, 2, 0, 1, 0, sha("1,3"))]
    found = sorted(tuple(r)[:7] for r in conversation_trie.prefix_nodes(paths([*empty, (2, [7], [5])]), 1).collect())
    assert found == [(1, 0, None, 3, 1, 1, 0), (2, 1, 1, 1, 0, 1, 0)]
    assert conversation_trie.prefix_nodes(paths([])).count() == 0


def test_double_array_finds_only_what_it_holds():
    pick = random.Random(2)
    held = sorted({tuple(pick.randrange(60) for _ in range(pick.randrange(1, 5))) for _ in range(2000)})
    pack = lambda rows: (np.array([t for row in rows for t in row], np.int64), np.cumsum([0, *map(len, rows)]))
    trie = DoubleArrayTrie(*pack(held))
    begins = {row[:k] for row in held for k in range(1, 5)}
    asked = [tuple(pick.randrange(70) for _ in range(4)) for _ in range(3000)] + held
    numbers, offsets = pack(asked)
    nodes, seen = trie.walk(numbers, offsets), {}
    for row, first in zip(asked, offsets.tolist()):
        for k in range(len(row)):
            node = int(nodes[first + k])
            assert (node >= 0) == (row[: k + 1] in begins)
            if node >= 0:
                assert seen.setdefault(node, row[: k + 1]) == row[: k + 1]
    assert len(trie.check) < 20 * len(begins)
