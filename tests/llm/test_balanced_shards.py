"""Cutting rows into shards of near equal bytes, against a plain running total."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reelstats.llm import balanced_shards

SCHEMA = "doc_id bigint, text string, shard string, size int"


def cut(rows, shards):
    found = balanced_shards.assign_shards(rows, balanced_shards.text_bytes(F.col("text")) + 8, [F.col("doc_id"), F.xxhash64("text")], shards)
    return found.select("row.doc_id", "row.text", F.col("row.shard").alias("own"), "size", "shard", "slot").collect()


@pytest.mark.parametrize("shards", [1, 7, 24])
def test_shards_are_stretches_of_near_equal_bytes(spark, shards):
    pick = random.Random(shards)
    texts = ["é" * pick.randrange(400) for _ in range(600)] + [None, "", "x" * 4000]
    rows = [(k, t, "clash", 1) for k, t in enumerate(texts)] + [(7, "same", "clash", 1)] * 300 + [(None, "no id", None, None)] * 20
    found = sorted(cut(spark.createDataFrame(rows, SCHEMA).repartition(5), shards), key=lambda r: (r.shard, r.slot))
    assert sorted(map(str, ((r.doc_id, r.text) for r in found))) == sorted(map(str, ((r[0], r[1]) for r in rows)))
    ids = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert ids == sorted(ids)
    total, before = sum(r.size for r in found), 0
    for r in found:
        assert r.size == len((r.text or "").encode()) + 8
        assert r.shard == min(shards - 1, (2 * before + r.size) * shards // (2 * total))
        before += r.size
    for shard in range(shards):
        own = [r for r in found if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))


def test_empty_table_and_one_row_larger_than_all_shares(spark):
    assert cut(spark.createDataFrame([], SCHEMA), 4) == []
    found = cut(spark.createDataFrame([(1, "a", "", 0), (2, "b" * 9000, "", 0), (3, "c", "", 0)], SCHEMA), 4)
    assert sorted((r.doc_id, r.shard, r.slot) for r in found) == [(1, 0, 0), (2, 2, 0), (3, 3, 0)]


def test_written_shards_hold_all_columns_in_order(spark, scratch_dir):
    rows = spark.createDataFrame([(k, "w " * (k % 50), "clash", k) for k in range(500)], SCHEMA)
    balanced_shards.write_shards(rows, f"{scratch_dir}/balanced", 6)
    back = spark.read.parquet(f"{scratch_dir}/balanced").orderBy("shard", "slot").collect()
    assert [r.row.doc_id for r in back] == list(range(500)) and back[9].row.size == 9 and {r.shard for r in back} == set(range(6))
