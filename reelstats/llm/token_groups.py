"""Near-duplicate documents: an exact set-similarity join over groups.

A document's set holds its distinct runs of five words. Two documents are
linked if they share at least 80 of 100 elements of their union.

1. Documents with equal sets are handled as one.
2. **First tokens.** In any fixed order of tokens, similar sets share some of
   their first fifth. Tokens that are frequent in the corpus come last in the
   order, so that a passage found in very many documents joins nothing by
   itself. Only tokens that are shared are kept.
3. **Groups.** Each set is compared with the most central one for each of these
   tokens: that which shares most of its own with others, such as the text that
   many copies were made from. Linked sets need no more comparing with each
   other. They form groups, cut into parts of about ``GROUP_TOKENS`` tokens.
   Before whole sets are moved to each other, their outlines are compared:
   bits that each token flips. Sets differ in at least as many tokens as
   their outlines do in bits, which rules out most pairs.
4. **Token-group matrix.** For each first token, the groups that have it are
   listed. The number of such tokens bounds what a set can have in common with
   any member of a group; where it can't reach 80 %, the group is left out.
   So is a group of one set if the outlines differ in too many bits.
5. **Opening.** The set is counted against the union of all tokens of each
   remaining group. Only if that can reach 80 % is the group opened and each
   member compared in full.

No link between sets of different groups is lost: each step only leaves out
what can't reach 80 %. Frequent tokens are found in a sixteenth of the sets
and kept in a bit field of fixed size; they decide the order alone, so results
don't depend on them. Other such fields tell tasks which tokens and texts the
next step needs, so that the others aren't moved; a bit set by chance costs
time, not correctness. Sets are compared through 64-bit hashes of their elements.

NULL, empty and wordless texts have an empty set and no links. With fewer
than five words the whole sequence is the one element. Rows of equal id are
told apart by their sets. A NULL id counts as larger than all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.blocks import LOWER, SPACES, Block, by_block, lists, mix, span_hashes, words
from reelstats.operators.components import connected_components
from reelstats.sources.output import write_once

RUN = 5
#: Bytes of text that a task works on at once.
TEXT_BYTES = 1 << 18
#: Tokens of one part of a group, as far as whole sets allow.
GROUP_TOKENS = 20_000
#: Size of the bit fields; and how frequent tokens are found: in one of so many sets, at least so often.
FIELD_BITS = 25
SAMPLED_SETS = 16
FREQUENT_FROM = 2
#: 64-bit numbers of an outline; a power of two.
OUTLINE_WORDS = 16


def token_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct tokens, ascending and end to end, and where each text's begin."""
    starts, ends, firsts = words(block, SPACES)
    hashes = span_hashes(LOWER[block.data], starts, ends)
    padded = np.concatenate([hashes, np.zeros(RUN, np.uint64)])
    counts = np.diff(firsts)
    left = np.repeat(firsts[1:], counts) - np.arange(len(hashes))  # words to the end of the text
    runs = np.zeros(len(hashes), np.uint64)
    for k in range(RUN):
        runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) + np.where(left > k, padded[k : k + len(hashes)], np.uint64(0)) + np.uint64(k + 1))
    sets = [np.unique(runs[first : first + max(1, count - RUN + 1)]) if count else runs[:0] for first, count in zip(firsts, counts)]
    return np.concatenate(sets) if sets else runs, np.cumsum([0, *map(len, sets)])


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _set_ids(flat: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """One number for each set; NULL for empty ones."""
    full = np.diff(firsts) > 0
    sums = np.zeros(len(full), np.uint64)
    if full.any():
        sums[full] = np.add.reduceat(mix(flat + np.uint64(1)), firsts[:-1][full])
    return pa.array(mix(sums).view(np.int64), mask=~full)


def outlines(flat: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """``OUTLINE_WORDS`` numbers for each set: every token flips one of their bits, so what two sets share leaves no difference."""
    bits = np.zeros((len(firsts) - 1) * OUTLINE_WORDS, np.uint64)
    own = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts)) * OUTLINE_WORDS
    high = flat >> np.uint64(32)
    np.bitwise_xor.at(bits, own + (high >> np.uint64(6)).astype(np.int64) % OUTLINE_WORDS, np.uint64(1) << (high & np.uint64(63)))
    return bits


def _udf(function, arrow: pa.DataType, ddl: str):
    def body(texts: pa.Array) -> pa.Array:
        return by_block(function, arrow, TEXT_BYTES)(texts)

    body.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(body, ddl).asNondeterministic()


def set_profile(text: Column) -> Column:
    """``struct(set, size)``: a number for the text's set, and its size."""
    kind = pa.struct([("set", pa.int64()), ("size", pa.int64())])

    def profile(block: Block) -> pa.Array:
        flat, firsts = token_sets(block)
        return pa.StructArray.from_arrays([_set_ids(flat, firsts), pa.array(np.diff(firsts))], fields=list(kind))

    return _udf(profile, kind, "set bigint, size bigint")(text)


def in_field(field: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value's bit is set in a field made by ``bit_field``."""
    places = values & np.uint64((1 << FIELD_BITS) - 1)
    return (field[(places >> np.uint64(6)).astype(np.int64)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)


def bit_field(values: DataFrame) -> np.ndarray:
    """A bit for each value of the one column, by its lower bits. At most 2**FIELD_BITS bits come to the driver."""
    place = F.col("value").bitwiseAND((1 << FIELD_BITS) - 1)
    bits = values.toDF("value").select(F.shiftright(place, 6).cast("int").alias("word"), place.bitwiseAND(63).cast("int").alias("bit"))
    field = np.zeros(1 << (FIELD_BITS - 6), np.uint64)
    found = bits.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("value")).toArrow()
    field[found["word"].to_numpy()] = found["value"].to_numpy().view(np.uint64)
    return field


def _short(token: str) -> Column:
    """A token's lower bits, for counts that only fill a bit field: less to move, and tokens taken for one another are few and set no bit too few."""
    return F.col(token).bitwiseAND((1 << 40) - 1).alias("token")


def set_tokens(text: Column, key: Column, wanted) -> Column:
    """``struct(set, tokens)``: the set's number and all its tokens; none for rows whose ``key`` isn't ``wanted`` (numbers to flags)."""
    kind = pa.struct([("set", pa.int64()), ("tokens", pa.list_(pa.int64()))])

    def body(texts: pa.Array, keys: pa.Array) -> pa.Array:
        asked = wanted(np.asarray(keys).view(np.uint64))

        def tokens(block: Block) -> pa.Array:
            flat, firsts = token_sets(block)
            return pa.StructArray.from_arrays([_set_ids(flat, firsts), lists(flat.view(np.int64), firsts)], fields=list(kind))

        found = by_block(tokens, kind, TEXT_BYTES)(texts.filter(pa.array(asked)))
        return found.take(pa.array(np.cumsum(asked) - 1, mask=~asked))

    body.__annotations__ = {"texts": pa.Array, "keys": pa.Array, "return": pa.Array}
    return F.arrow_udf(body, "set bigint, tokens array<bigint>").asNondeterministic()(text, key)


def first_tokens(text: Column, frequent: np.ndarray, shared: np.ndarray | None = None) -> Column:
    """``struct(set, size, shared, tokens, outline)``: those first tokens of which similar sets must share one, frequent ones last.

    With a field of ``shared`` tokens the others are only left out, and a set none of whose partners could be similar enough has none.
    """
    kind = pa.struct([("set", pa.int64()), ("size", pa.int64()), ("shared", pa.int64()), ("tokens", pa.list_(pa.int64())), ("outline", pa.list_(pa.int64()))])

    def tokens(block: Block) -> pa.Array:
        flat, firsts = token_sets(block)
        late = in_field(frequent, flat)
        chosen = []
        for first, last in zip(firsts[:-1], firsts[1:]):
            own, behind, size = flat[first:last], late[first:last], last - first
            chosen.append(np.concatenate([own[~behind], own[behind]])[: size - -(-4 * size // 5) + 1])
            if shared is not None:
                chosen[-1] = chosen[-1][in_field(shared, chosen[-1])]
        sizes = np.array(list(map(len, chosen)), np.int64)
        outline = lists(outlines(flat, firsts).view(np.int64), np.arange(len(firsts)) * OUTLINE_WORDS)
        return pa.StructArray.from_arrays([_set_ids(flat, firsts), pa.array(np.diff(firsts)), pa.array(sizes), lists(np.concatenate([*chosen, flat[:0]]).view(np.int64), np.append(0, np.cumsum(sizes))), outline], fields=list(kind))

    return _udf(tokens, kind, "set bigint, size bigint, shared bigint, tokens array<bigint>, outline array<bigint>")(text)


def _frequent_tokens(docs: DataFrame) -> np.ndarray:
    """A bit for each hash of a token that many texts hold."""
    sampled = lambda keys: keys % np.uint64(SAMPLED_SETS) == 0
    some = docs.select(set_tokens(F.col("text"), F.xxhash64("text"), sampled).alias("own")).groupBy("own.set").agg(F.any_value("own.tokens").alias("tokens"))
    return bit_field(some.select(F.explode("tokens").alias("token")).groupBy(_short("token")).count().where(F.col("count") >= FREQUENT_FROM).select("token"))


def _node() -> Column:
    """A set, named by the smallest id of its documents: components named by their smallest node then need no second look."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), "set")


def _linked(asked: DataFrame, members: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Nodes ``a`` and ``b`` for each set ``a`` that was ``asked`` of a ``group``, and each similar member ``b`` of it (``members``: ``set``, ``group``)."""
    names = sets.select("node.set", "node")
    asked = write_once(asked.join(names, F.col("a") == F.col("set")).select("node", "group"), "asked-groups")
    members = write_once(members.join(asked.select("group").distinct(), "group", "left_semi").join(names, "set").select("node", "group"), "members")
    field = bit_field(asked.select("node").unionAll(members.select("node")).distinct().select(F.xxhash64("node.no_id", "node.id")))
    key = F.xxhash64(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0)))
    own = docs.select("doc_id", set_tokens(F.col("text"), key, lambda keys: in_field(field, keys)).alias("own")).select("doc_id", "own.*").where("set is not null")
    own = write_once(own.select(_node().alias("node"), "tokens"), "token-sets")
    packed = members.join(own, "node").groupBy("group").agg(F.collect_list(F.struct("node", "tokens")).alias("members"))
    packed = packed.withColumn("all_tokens", F.array_distinct(F.flatten("members.tokens"))).withColumn("least", F.array_min(F.transform("members", lambda m: F.size(m["tokens"]))))
    met = asked.join(own, "node").join(packed, "group")
    enough = lambda tokens, size: 9 * F.size(F.array_intersect("tokens", tokens)) >= 4 * (F.size("tokens") + size)
    similar = F.when(enough(F.col("all_tokens"), F.col("least")), F.filter("members", lambda m: enough(m["tokens"], F.size(m["tokens"]))))
    return met.select("node", F.explode(similar).alias("b")).select("node", "b.node").toDF("a", "b").distinct()


def _behind(size: Column) -> Column:
    """Tokens of a set behind its first ones."""
    return F.ceil(4 * size / 5) - 1


def _may_link(common: Column, small: Column, large: Column) -> Column:
    """Whether sets of these sizes with so many common first tokens can be similar: what else they share lies behind those of the larger one."""
    return 9 * (common + _behind(large)) >= 4 * (small + large)


def _alike(a: str, b: str) -> Column:
    """Whether the outlines of two sets (columns ``a_size``, ``a_outline`` and so on) allow them to be similar: those differ in at most a ninth of both sizes."""
    differing = F.zip_with(f"{a}_outline", f"{b}_outline", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return 9 * F.aggregate(differing, F.lit(0), lambda total, bits: total + bits) <= F.col(f"{a}_size") + F.col(f"{b}_size")


def _side(matrix: DataFrame, name: str, *columns: str) -> DataFrame:
    return matrix.select(F.col("set").alias(name), *(F.col(column).alias(f"{name}_{column}") for column in columns))


def _shared_first_tokens(docs: DataFrame) -> DataFrame:
    """``set``, ``size``, ``outline``, and those first ``tokens`` that another set has as well; ``shared`` is their number."""
    frequent = _frequent_tokens(docs)
    first = docs.select(first_tokens(F.col("text"), frequent).alias("own")).select("own.set", F.explode("own.tokens").alias("token"))
    shared = bit_field(first.groupBy(_short("token")).agg(F.min("set").alias("low"), F.max("set").alias("high")).where("low < high").select("token"))
    own = docs.select(first_tokens(F.col("text"), frequent, shared).alias("own")).select("own.*").where("shared > 0")
    return own.groupBy("set").agg(F.any_value(F.struct("size", "shared", "tokens", "outline")).alias("own")).select("set", "own.*")


def _central_pairs(matrix: DataFrame) -> DataFrame:
    """``a`` and ``b``: each set with the one that is most central for at least half of its tokens, if they may be similar."""
    share = F.col("shared") / (F.col("size") - _behind(F.col("size")))
    known = matrix.select("set", "size", "shared", F.explode("tokens").alias("token"))
    central = F.max(F.struct(share.alias("share"), "size", "set")).over(Window.partitionBy("token"))
    met = known.select("set", "shared", central["set"].alias("b")).where("set != b").groupBy("set", "b").agg(F.count("*").alias("common"), F.any_value("shared").alias("shared"))
    pairs = write_once(met.where(2 * F.col("common") >= F.col("shared")).select(F.col("set").alias("a"), "b"), "central-sets")
    side = lambda name: _side(matrix, name, "size", "tokens", "outline")
    common = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(_alike("a", "b") & _may_link(common, F.least("a_size", "b_size"), F.greatest("a_size", "b_size"))).select("a", "b")


def _groups_to_ask(matrix: DataFrame, groups: DataFrame) -> DataFrame:
    """``a``, ``component`` and its ``parts``: sets, and components other than their own that may hold a set similar to them.

    Of two components only the sets of the smaller one ask.
    """
    size, shared = F.col("size"), F.col("shared")
    known = matrix.join(groups.drop("size"), "set").select("set", "component", "sets", "parts", "size", "shared", F.explode("tokens").alias("token"))
    cells = known.groupBy("token", "component").agg(
        F.max("sets").alias("other_sets"), F.max("parts").alias("parts"), F.min("size").alias("least"), F.max("size").alias("most"),
        F.max(9 * (shared + _behind(size)) - 4 * size).alias("spare_if_larger"), F.max(9 * shared - 4 * size).alias("spare_if_smaller"))
    asking = known.select("token", F.col("set").alias("a"), F.col("component").alias("own"), "sets", "size", "shared")

    def may(common: Column) -> Column:
        """As ``_may_link``, with the size among the component's that allows most."""
        return ((F.col("most") >= size) & _may_link(common, size, F.least("most", F.floor(5 * size / 4)))) | ((F.col("least") < size) & _may_link(common, F.greatest("least", F.ceil(4 * size / 5)), size))

    near = (5 * F.col("most") >= 4 * size) & (4 * F.col("least") <= 5 * size)
    spare = ((F.col("most") >= size) & (F.col("spare_if_larger") >= 4 * size)) | ((F.col("least") < size) & (F.col("spare_if_smaller") + 9 * _behind(size) >= 4 * size))
    smaller = (F.col("sets") < F.col("other_sets")) | ((F.col("sets") == F.col("other_sets")) & (F.col("own") < F.col("component")))
    met = asking.join(cells, "token").where(smaller & near & may(shared) & spare)
    counted = met.groupBy("a", "size", "component", "parts").agg(F.count("*").alias("common"), F.min("least").alias("least"), F.max("most").alias("most"), F.max("other_sets").alias("other_sets"))
    found = write_once(counted.where(may(F.col("common"))).select("a", "component", "parts", "other_sets"), "groups-to-ask")
    side = lambda name: _side(matrix, name, "size", "outline")
    single = found.where("other_sets = 1").withColumnRenamed("component", "b")  # named by its only set
    alike = single.join(side("a"), "a").join(side("b"), "b").where(_alike("a", "b"))
    return found.where("other_sets > 1").select("a", "component", "parts").unionAll(alike.select("a", "b", "parts"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For each document (``doc_id``, ``text``): ``size`` and number (``set``) of its token set, and ``component_id``, the smallest id reachable by links.

    Returns one row for each input row, with ``text_hash`` to tell apart rows of equal id.
    """
    docs = docs.select("doc_id", "text")
    profiles = write_once(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), set_profile(F.col("text")).alias("own")).select("doc_id", "text_hash", "own.*"), "set-profiles")
    sets = profiles.where("set is not null").groupBy("set").agg(F.min(_node()).alias("node"), F.max("size").alias("size"))
    sets = write_once(sets.drop("set"), "sets")
    matrix = write_once(_shared_first_tokens(docs), "first-tokens")
    pairs = write_once(_central_pairs(matrix), "central-pairs")
    group = lambda component, part: F.struct(component.alias("component"), part.cast("int").alias("part")).alias("group")
    alone = group(F.col("b"), F.lit(0))
    links = write_once(_linked(pairs.select("a", alone), pairs.select(F.col("b").alias("set"), alone).distinct(), sets, docs), "set-links")

    merged = connected_components(links).select("node.set", F.col("component.set").alias("component"))
    joined = write_once(sets.select("node.set", "size").join(merged, "set", "left").withColumn("component", F.coalesce("component", "set")), "set-groups")
    sizes = joined.groupBy("component").agg(F.count("*").alias("sets"), (1 + F.floor(F.sum("size") / GROUP_TOKENS)).alias("parts"))
    joined = write_once(joined.join(sizes, "component"), "set-groups")
    members = joined.select("set", group(F.col("component"), F.pmod(F.xxhash64("set"), "parts")))
    asked = _groups_to_ask(matrix, joined).select("a", "component", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    more = _linked(asked.select("a", group(F.col("component"), F.col("part"))), members, sets, docs)

    found = connected_components(links.unionAll(more)).select("node.set", F.when(~F.col("component.no_id"), F.col("component.id")).alias("least"))
    single = sets.select("node.set", F.when(~F.col("node.no_id"), F.col("node.id")).alias("own"))
    told = single.join(found, "set", "left").select("set", F.coalesce("least", "own").alias("component_id"))
    return profiles.join(told, "set", "left").select("doc_id", "text_hash", "size", "set", F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
