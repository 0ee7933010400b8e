"""Near-duplicate groups against a comparison of all pairs, where many texts are alike. All texts are made up."""

from __future__ import annotations

import random

import pytest

from reelstats.llm import token_groups


def groups(texts: dict[int, str]) -> dict[int, int]:
    sets = {}
    for k, text in texts.items():
        words = text.lower().split()
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {k: k for k in texts}

    def top(k: int) -> int:
        while label[k] != k:
            k = label[k]
        return k

    for a in texts:
        for b in texts:
            if b < a and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                x, y = sorted((top(a), top(b)))
                label[y] = x
    return {k: top(k) for k in texts}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_no_link_is_lost_among_many_alike(spark, monkeypatch, seed):
    monkeypatch.setattr(token_groups, "GROUP_TOKENS", 2000)  # large groups fall into several parts
    pick = random.Random(seed)
    word = lambda: "".join(pick.choices("etaoinshr", k=6))
    base, passage = [word() for _ in range(120)], [word() for _ in range(50)]
    texts = []
    for edits in [0, *pick.choices(range(9), k=220)]:  # around one text, on both sides of the limit
        own = list(base)
        for _ in range(edits):
            at = pick.randrange(len(own))
            own[at : at + pick.choice([1, 1, 2])] = [word() for _ in range(pick.choice([1, 1, 2]))]
        texts.append(own)
    texts += [[word() for _ in range(pick.randrange(5, 60))] + passage for _ in range(80)]  # one passage in many texts
    chain = [word() for _ in range(100)]
    for k in range(30):  # each like the one before, the ends unlike
        texts.append(chain[2 * k : 2 * k + 60] if k % 2 else chain[2 * k : 2 * k + 58])
    texts += [texts[5]] * 60 + [[word() for _ in range(n)] for n in (1, 2, 4, 5, 6)] * 2
    pick.shuffle(texts)
    rows = {k: " ".join(words) for k, words in enumerate(texts)}
    found = token_groups.near_duplicates(spark.createDataFrame(list(rows.items()), "doc_id bigint, text string").repartition(6))
    assert {r.doc_id: r.component_id for r in found.collect()} == groups(rows)


def test_sets_that_differ_too_much_are_ruled_out_by_their_outlines(spark):
    pick = random.Random(4)
    words = lambda n: ["".join(pick.choices("etaoinshr", k=8)) for _ in range(n)]
    base = words(400)
    texts = [base, base[:-1] + words(1), *(base[:260] + words(140) for _ in range(20))]  # one near copy, and texts that share two thirds
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id bigint, text string")
    matrix = token_groups._shared_first_tokens(docs).localCheckpoint()
    pairs = {frozenset(pair) for pair in token_groups._central_pairs(matrix).collect()}
    sets = {r.doc_id: r.set for r in docs.select("doc_id", token_groups.set_profile(docs.text).alias("own")).select("doc_id", "own.set").collect()}
    assert len(matrix.collect()) == len(texts)
    assert pairs <= {frozenset((sets[0], sets[1]))}
    assert {r.component_id for r in token_groups.near_duplicates(docs).collect() if r.doc_id < 2} == {0}
