"""The tree of all beginnings that conversations share, with totals for each.

A node stands for a distinct sequence of first turns; its members are the
conversations that start with it. The tree is built in shards:

1. A turn becomes a 64-bit hash of role and text, a conversation the list of
   these. Sorted by their lists, conversations with a common beginning are
   neighbours. They are dealt over tasks in that order, so copies of one
   conversation, however many, spread like others.
2. A shard is a stretch of this order with about ``SHARD_TURNS`` turns. Its
   turns are numbered densely and its tree is packed as a double array: the
   child of node ``s`` for turn ``t`` is ``BASE[s] + t``, if ``CHECK`` there
   says ``s``. All conversations of the shard walk through it side by side.
3. Only nodes on the path where two stretches meet lie in several shards. Each
   shard knows how far its first path was begun before and how far its last
   one goes on behind it. So every node is counted once, and the totals of
   shared nodes are plain sums over their shards.

NULL roles and texts count as empty. Turns stand in ascending order, NULL
first, and by hash if equal; repeated rows are repeated turns. Rows without a
conversation id are left out. No conversations give no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.sources.output import write_once

SHARD_TURNS = 400_000
#: Free places tried at once for the children of a node.
TRIED = 64


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, and ``keys`` and ``words`` of its turns in order."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    keyed = turns.where("conv_id is not null").select("conv_id", F.struct("turn", F.xxhash64(role, text).alias("key"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("own"))
    ordered = keyed.groupBy("conv_id").agg(F.sort_array(F.collect_list("own")).alias("own"))
    return ordered.select("conv_id", F.col("own.key").alias("keys"), F.col("own.words").alias("words"))


class DoubleArrayTrie:
    """A tree over sequences of small numbers. Nodes are places in ``base`` and ``check``; the root is 0."""

    def __init__(self, numbers: np.ndarray, offsets: np.ndarray):
        """Pack sequences ``numbers[offsets[i]:offsets[i + 1]]``, which are sorted."""
        self.base, self.check = np.zeros(1, np.int64), np.array([-1])
        self._full = self._used = 1  # all places before the first are taken; how many are in all
        at, depth = np.zeros(len(offsets) - 1, np.int64), 0
        rows = np.flatnonzero(np.diff(offsets) > 0)
        while len(rows):
            parents, turns = at[rows], numbers[offsets[rows] + depth]
            new = np.append(True, (parents[1:] != parents[:-1]) | (turns[1:] != turns[:-1]))
            at[rows] = self._place(parents[new], turns[new])[np.cumsum(new) - 1]
            depth += 1
            rows = rows[np.diff(offsets)[rows] > depth]

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, -2))

    def _place(self, parents: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Places for children, given with all children of a parent next to each other."""
        firsts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        counts = np.diff(np.append(firsts, len(parents)))
        places = np.empty(len(parents), np.int64)
        for first, count in zip(firsts[counts > 1].tolist(), counts[counts > 1].tolist()):
            own = turns[first : first + count]
            base = self._free_base(own)
            self._reserve(base + int(own.max()) + 1)
            places[first : first + count] = base + own
            self.base[parents[first]], self.check[base + own] = base, parents[first]
        single = firsts[counts == 1]
        self._used += len(parents)
        self._reserve(self._used)
        free = self._full + np.flatnonzero(self.check[self._full :] == -2)[: len(single)]  # a lone child fits anywhere
        places[single], self.check[free] = free, parents[single]
        self.base[parents[single]] = free - turns[single]
        taken = self.check[self._full :] != -2
        self._full += int(np.argmin(taken)) if not taken.all() else len(taken)
        return places

    def _free_base(self, turns: np.ndarray) -> int:
        """The first base found at which all places for these turns are free."""
        lowest, reach = int(turns.min()), int(turns.max() - turns.min()) + 1
        start = self._full
        while True:
            self._reserve(start + TRIED + reach)
            tried = start + np.flatnonzero(self.check[start : start + TRIED] == -2)
            fits = (self.check[tried[:, None] + (turns - lowest)] == -2).all(1) if len(tried) else tried
            if fits.any():
                return int(tried[np.argmax(fits)]) - lowest
            start += TRIED

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The child of each node for a turn; -1 if it has none, or the node is -1."""
        places = self.base[nodes] + turns
        inside = (nodes >= 0) & (places > 0) & (places < len(self.check))
        return np.where(inside & (self.check[np.where(inside, places, 0)] == nodes), places, -1)

    def walk(self, numbers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The node that each turn of each sequence leads to."""
        found, depth, sizes = np.empty(len(numbers), np.int64), 0, np.diff(offsets)
        rows, at = np.flatnonzero(sizes > 0), np.zeros(int((sizes > 0).sum()), np.int64)
        while len(rows):
            places = offsets[rows] + depth
            at = found[places] = self.step(at, numbers[places])
            depth += 1
            going = sizes[rows] > depth
            rows, at = rows[going], at[going]
        return found


@dataclass
class Shard:
    """Neighbouring conversations in order. ``before`` and ``after``: turns shared with the ones next to them, -1 at the ends."""

    part: int
    ids: np.ndarray
    keys: np.ndarray
    words: np.ndarray
    offsets: np.ndarray
    before: int
    after: int

    def path(self, row: int) -> np.ndarray:
        return self.keys[self.offsets[row] : self.offsets[row + 1]] if row >= 0 else self.keys[self.offsets[-2] :]


def dense_numbers(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A small number for each distinct key, by the depth and place at which it first comes, so that siblings are close."""
    _, firsts, numbers = np.unique(keys, return_index=True, return_inverse=True)
    depths = np.arange(len(keys)) - np.repeat(offsets[:-1], np.diff(offsets))
    least = np.full(len(firsts), len(keys))
    np.minimum.at(least, numbers, depths)
    rank = np.empty(len(firsts), np.int64)
    rank[np.lexsort((firsts, least))] = np.arange(len(firsts))
    return rank[numbers]


NODES = ("node binary, parent_node binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
         "n_leaves bigint, saved_tokens bigint, ends_sha256 string, ends string")
NO_ENDS = hashlib.sha256().hexdigest()


def shard_nodes(shard: Shard) -> pa.RecordBatch:
    """All nodes of a shard. Those that other shards may hold too have a ``node`` key and the text of their ``ends`` in place of its digest."""
    numbers = dense_numbers(shard.keys, shard.offsets)
    trie = DoubleArrayTrie(numbers, shard.offsets)
    visited, sizes = trie.walk(numbers, shard.offsets), np.diff(shard.offsets)
    rows, size = np.repeat(np.arange(len(sizes)), sizes), len(trie.check)
    members, depth, words, least = np.bincount(visited, minlength=size), np.zeros(size, np.int64), np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    members[0], least[0] = len(sizes), shard.ids.min()
    depth[visited], words[visited] = np.arange(len(visited)) - shard.offsets[rows] + 1, shard.words
    np.minimum.at(least, visited, shard.ids[rows])
    nodes = np.append(0, np.flatnonzero(trie.check >= 0))
    nodes = nodes[np.argsort(depth[nodes], kind="stable")]
    parents = trie.check[nodes]
    first, last = (np.append(0, visited[a:b]) for a, b in ((0, sizes[0]), (shard.offsets[-2], shard.offsets[-1])))
    begun, going_on = first[: shard.before + 1], last[: shard.after + 1]
    new, closed = np.ones(size, np.int64), np.ones(size, np.int64)
    new[begun], closed[going_on] = 0, 0
    children = np.bincount(parents[1:], new[nodes[1:]], minlength=size).astype(np.int64)
    leaves = np.where(np.bincount(parents[1:], minlength=size) == 0, closed, 0)
    saved = (members - new) * words
    edges = np.searchsorted(depth[nodes], np.arange(depth[nodes[-1]] + 2))
    for level in range(len(edges) - 2, 0, -1):
        own = slice(edges[level], edges[level + 1])
        np.add.at(leaves, parents[own], leaves[nodes[own]])
        np.add.at(saved, parents[own], saved[nodes[own]])

    keys: dict[int, bytes] = {}
    for path, places in ((shard.path(0), begun), (shard.path(-1), going_on)):
        digest = hashlib.sha256()
        for node, key in zip(places.tolist(), [b"", *(k.tobytes() for k in path[: max(0, len(places) - 1)])]):
            digest.update(key)
            keys[node] = digest.digest()
    ends = np.zeros(len(sizes), np.int64)
    ends[sizes > 0] = visited[shard.offsets[1:][sizes > 0] - 1]
    cuts = np.append(np.flatnonzero(np.append(True, ends[1:] != ends[:-1])), len(ends))  # copies are neighbours, in order of their ids
    told = {int(ends[a]): ",".join(map(str, shard.ids[a:b].tolist())) for a, b in zip(cuts[:-1], cuts[1:])}
    listed = nodes.tolist()
    return pa.RecordBatch.from_pydict({
        "node": pa.array([keys.get(n) for n in listed], pa.binary()), "parent_node": pa.array([keys.get(n) for n in parents.tolist()], pa.binary()),
        "conv_id": least[nodes], "depth": depth[nodes], "parent_conv_id": pa.array(least[parents], mask=nodes == 0), "n_convs": members[nodes],
        "n_children": children[nodes], "n_leaves": leaves[nodes], "saved_tokens": saved[nodes],
        "ends_sha256": pa.array([None if n in keys else hashlib.sha256(told[n].encode()).hexdigest() if n in told else NO_ENDS for n in listed], pa.string()),
        "ends": pa.array([told.get(n) if n in keys else None for n in listed], pa.string())})


def common_turns(a: np.ndarray, b: np.ndarray) -> int:
    """How many first turns two paths share."""
    size = min(len(a), len(b))
    apart = np.flatnonzero(a[:size] != b[:size])
    return int(apart[0]) if len(apart) else size


def _shard(rows: list[pa.RecordBatch]) -> Shard:
    table = pa.Table.from_batches(rows).combine_chunks()
    column = lambda name: table.column(name).combine_chunks()
    sizes = column("keys").value_lengths().to_numpy(zero_copy_only=False)
    flat = lambda name: column(name).flatten().to_numpy(zero_copy_only=False)
    return Shard(table["part"][0].as_py(), column("conv_id").to_numpy(), flat("keys"), flat("words").astype(np.int64), np.append(0, np.cumsum(sizes)).astype(np.int64),
                 table["before"][0].as_py(), table["after"][0].as_py())


def cut_shards(batches: Iterator[pa.RecordBatch], shard_turns: int = SHARD_TURNS) -> Iterator[Shard]:
    """Shards of one part each, in order, that know what they share with their neighbours."""

    def pieces() -> Iterator[Shard]:
        held, turns = [], 0
        for batch in batches:
            parts, sizes = batch.column("part").to_numpy(), np.cumsum(batch.column("keys").value_lengths().to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero((parts[1:] != parts[:-1]) | (sizes[1:] // shard_turns != sizes[:-1] // shard_turns)) + 1
            for first, end in zip([0, *cuts], [*cuts, len(parts)]):
                if held and (turns >= shard_turns or held[0].column("part")[0].as_py() != parts[first]):
                    yield _shard(held)
                    held, turns = [], 0
                held.append(batch.slice(first, end - first))
                turns += int(sizes[end - 1] - (sizes[first - 1] if first else 0))
        if held:
            yield _shard(held)

    last = None
    for shard in pieces():
        if last is not None:
            if last.part == shard.part:
                last.after = shard.before = common_turns(last.path(-1), shard.path(0))
            yield last
        last = shard
    if last is not None:
        yield last


def _joined_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node over its pieces of text, which arrive in order."""
    node, digest = None, None
    told = lambda: pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        for own, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if own != node:
                if digest:
                    yield told()
                node, digest = own, hashlib.sha256()
                digest.update(ends.encode())
            else:
                digest.update(b"," + ends.encode())
    if digest:
        yield told()


def _common(a: Column, b: Column) -> Column:
    apart = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(a.isNull() | b.isNull(), -1).when(apart > 0, apart - 1).otherwise(F.size(a)).cast("int")


def prefix_nodes(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node over conversations (``conv_id``, ``keys``, ``words``, one row each).

    ``conv_id``: the node's smallest member; ``depth``; ``parent_conv_id``;
    ``n_convs``: members; ``n_children``; ``n_leaves``: childless nodes below it
    or itself; ``saved_tokens``: words of last turns that are stored once
    instead of for each member, summed over the node and all below it;
    ``ends_sha256``: digest of the ids that end here.
    """
    order = ["keys", "conv_id"]
    ranged = paths.select("conv_id", "keys", "words").repartitionByRange(*order).sortWithinPartitions(*order)
    rows = write_once(ranged.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "conversation-paths")
    ends = rows.groupBy("part").agg(F.min_by("keys", "place").alias("first"), F.max_by("keys", "place").alias("last"))  # two paths for each task
    along = Window.orderBy("part")
    edges = ends.select("part", _common(F.lag("last").over(along), F.col("first")).alias("before"), _common(F.col("last"), F.lead("first").over(along)).alias("after"))
    placed = rows.join(F.broadcast(edges), "part").repartition("part").sortWithinPartitions("part", "place")  # three numbers for each task
    nodes = write_once(placed.mapInArrow(lambda batches: map(shard_nodes, cut_shards(batches, shard_turns)), NODES), "prefix-nodes")

    shared = nodes.where("node is not null")
    pieces = shared.where("ends is not null").select("node", "ends", F.substring_index("ends", ",", 1).cast("bigint").alias("first"))
    digests = pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_joined_ends, "node binary, ends_sha256 string")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = shared.groupBy("node", "parent_node", "depth").agg(F.min("conv_id").alias("conv_id"), *sums).join(digests, "node", "left")
    merged = write_once(merged.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))), "shared-nodes")
    whole = nodes.where("node is null").unionByName(merged.withColumn("parent_conv_id", F.lit(None).cast("bigint")), allowMissingColumns=True)
    parents = merged.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("shared_parent"))
    below = whole.where("parent_node is not null").join(parents, "parent_node").withColumn("parent_conv_id", F.col("shared_parent")).drop("shared_parent")
    return whole.where("parent_node is null").unionByName(below).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
