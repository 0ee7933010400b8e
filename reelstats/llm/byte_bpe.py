"""Byte-level BPE encoding and decoding without a regular expression.

**Splitting.** A text is first cut into pieces: contractions, letters,
digits or other signs with at most one blank before them, and white space.
Each code point gets a class, which together with a short look ahead decides
how a small automaton moves. A move is a function from state to state, and
composing functions is associative, so many stretches of text are scanned at
once: each stretch's function first, then a prefix scan over the functions,
then every stretch again from its known state, noting where pieces begin.

**Merging.** Each distinct piece of a block is merged once, all pieces side
by side: in every round each takes its adjacent pair of lowest rank, the
leftmost if equal. Long pieces use a heap instead.

**Decoding.** Tokens keep their byte offsets, so any run of tokens can be
turned back into the bytes it covers.

NULL and empty texts give no tokens; other columns aren't touched. Results
depend on each text alone, so repeated rows give equal results.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
import sys
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.blocks import Block, by_block, distinct_slices, lists, spread

LETTER, NUMBER, OTHER, SHORT, LONG, SPACE, LAST_BLANK, LAST_SPACE = range(8)
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACE, AFTER_BLANK, ONE_MORE, TWO_MORE = range(8)
#: Code points of the White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Ranges of letters and digits that Unicode 16 added; the standard library may still have older tables.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4),
    (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3),
    (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
]
NEW_NUMBERS = [(0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]
STRETCH = 256
LONG_PIECE = 48
#: Bytes of text worked on at once where memory matters more than speed.
SMALL_BLOCK_BYTES = 1 << 19
NO_PAIR = np.int32(2**31 - 1)


@functools.cache
def _classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for point in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(point))[0]
        if kind in "LN":
            kinds[point] = LETTER if kind == "L" else NUMBER
    for added, kind in ((NEW_LETTERS, LETTER), (NEW_NUMBERS, NUMBER)):
        for first, last in added:
            kinds[first : last + 1] = kind
    kinds[WHITE_SPACE] = SPACE
    return kinds


@functools.cache
def _moves() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a piece begins, for [first of its text][symbol][state]."""
    state, begins = np.zeros((2, 8, 8), np.uint8), np.ones((2, 8, 8), bool)
    into = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, SHORT: ONE_MORE, LONG: TWO_MORE, SPACE: IN_SPACE, LAST_BLANK: AFTER_BLANK, LAST_SPACE: FRESH}
    for symbol, after in into.items():
        state[:, symbol, :] = after
    for symbol in (LETTER, NUMBER, OTHER, SPACE):
        begins[0, symbol, into[symbol]] = False
    for symbol in (LETTER, NUMBER, OTHER, SHORT, LONG):
        begins[0, symbol, AFTER_BLANK] = False
    for symbol in (SHORT, LONG):  # an apostrophe within a run of signs, or behind a blank, is a sign
        begins[0, symbol, IN_OTHERS] = False
        state[0, symbol, [IN_OTHERS, AFTER_BLANK]] = IN_OTHERS
    for waiting, after in ((ONE_MORE, FRESH), (TWO_MORE, ONE_MORE)):
        state[0, :, waiting], begins[0, :, waiting] = after, False
    return state.reshape(-1), begins.reshape(-1)


def piece_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where pieces begin. ``points``: code points of texts end to end; ``first``: where texts begin."""
    size = len(points)
    classes = _classes()[points]
    opens = np.zeros(size + 2, bool)
    opens[first] = opens[size:] = True
    near = np.concatenate([classes, [SPACE, SPACE]])
    ends = opens[1 : size + 1]  # the text ends behind this code point
    last = (classes == SPACE) & ~ends & (near[1 : size + 1] != SPACE)
    symbols = np.where(last, np.where(points == 0x20, LAST_BLANK, LAST_SPACE), classes).astype(np.uint8)
    quotes = np.flatnonzero((points == 0x27) & ~ends)
    after = np.concatenate([points, [0, 0]])
    one, two = after[quotes + 1], np.where(opens[quotes + 2], 0, after[quotes + 2])
    symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
    symbols[quotes[np.logical_or.reduce([(one == a) & (two == b) for a, b in pairs])]] = LONG
    moves, begins = _moves()
    steps = np.full(-(-size // STRETCH) * STRETCH, OTHER * 8, np.int16)
    steps[:size] = symbols.astype(np.int16) * 8 + opens[:size] * np.int16(64)
    steps = np.ascontiguousarray(steps.reshape(-1, STRETCH).T)
    # Each stretch as a function of the state before it.
    whole = np.broadcast_to(np.arange(8, dtype=np.uint8), (steps.shape[1], 8))
    for step in steps:
        whole = moves[step[:, None] + whole]
    # Prefix scan: afterwards entry k is the composition of functions 0 to k.
    reach = 1
    while reach < len(whole):
        whole = np.concatenate([whole[:reach], np.take_along_axis(whole[reach:], whole[:-reach].astype(np.intp), 1)])
        reach *= 2
    state = np.concatenate([[np.uint8(FRESH)], whole[:-1, FRESH]])
    found = np.empty(steps.shape, bool)
    for k, step in enumerate(steps):
        move = step + state
        found[k], state = begins[move], moves[move]
    return np.flatnonzero(found.T.reshape(-1)[:size])


class Vocabulary:
    """Token bytes by id, and the pairs of tokens that join into another."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in (line.split() for line in lines if line.strip())}
        self.ranks = ranks
        tokens = [b""] * (max(ranks.values()) + 1)
        for word, rank in ranks.items():
            tokens[rank] = word
        self.tokens = pa.array(tokens, pa.large_binary())
        self.sizes = np.array([len(t) for t in tokens])
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {(ranks[w[:i]] << 32) | ranks[w[i:]]: rank for w, rank in ranks.items() for i in range(1, len(w)) if w[:i] in ranks and w[i:] in ranks}
        self.bits = np.uint64(64 - (4 * len(pairs)).bit_length())
        keys = np.array(list(pairs), np.uint64)
        self.keys = np.full(1 << (64 - int(self.bits)), np.uint64(2**64 - 1))
        self.joined = np.full(len(self.keys) + 1, NO_PAIR)
        slot, left, self.tries = self._slot(keys), np.arange(len(keys)), 0
        ranked = np.array(list(pairs.values()), np.int32)
        while len(left):  # open addressing; every key is within self.tries slots of its own
            free = self.keys[slot[left]] == np.uint64(2**64 - 1)
            some = left[free]
            self.keys[slot[some]] = keys[some]
            self.joined[slot[some[self.keys[slot[some]] == keys[some]]]] = ranked[some[self.keys[slot[some]] == keys[some]]]
            left = left[self.keys[slot[left]] != keys[left]]
            slot[left] = (slot[left] + 1) % len(self.keys)
            self.tries += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.bits).astype(np.int64)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair joins into, or NO_PAIR."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        slot = self._slot(keys)
        out = np.where(self.keys[slot] == keys, self.joined[slot], NO_PAIR)
        todo = np.flatnonzero((out == NO_PAIR).reshape(-1) & (self.keys[slot] != np.uint64(2**64 - 1)).reshape(-1))
        flat, keys, slot = out.reshape(-1), keys.reshape(-1), slot.reshape(-1)
        for _ in range(self.tries):
            if not len(todo):
                break
            slot[todo] = (slot[todo] + 1) % len(self.keys)
            there = self.keys[slot[todo]]
            hit = there == keys[todo]
            flat[todo[hit]] = self.joined[slot[todo[hit]]]
            todo = todo[~hit & (there != np.uint64(2**64 - 1))]
        return flat.reshape(out.shape)

    def merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each distinct piece, end to end, and where each piece's tokens begin."""
        offsets = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset : pieces.offset + len(pieces) + 1]
        data = np.frombuffer(pieces.buffers()[2] or b"", np.uint8)
        sizes = np.diff(offsets)
        done: list[tuple[np.ndarray, np.ndarray]] = []  # piece numbers, and a row of tokens for each
        for size in np.unique(sizes[sizes <= LONG_PIECE]):
            rows = np.flatnonzero(sizes == size)
            ids = self.single[data[offsets[rows][:, None] + np.arange(size)]]
            while len(rows) and ids.shape[1] > 1:
                joined = self.join(ids[:, :-1], ids[:, 1:])
                at = joined.argmin(1)
                best = joined[np.arange(len(rows)), at]
                over = best == NO_PAIR
                if over.any():
                    done.append((rows[over], ids[over]))
                    rows, ids, at, best = rows[~over], ids[~over], at[~over], best[~over]
                ids[np.arange(len(rows)), at] = best
                ids = ids[np.arange(ids.shape[1]) != at[:, None] + 1].reshape(len(rows), ids.shape[1] - 1)
            done.append((rows, ids))
        for row in np.flatnonzero(sizes > LONG_PIECE):
            done.append((np.array([row]), self._long(data[offsets[row] : offsets[row + 1]])[None]))
        counts = np.zeros(len(pieces) + 1, np.int64)
        for rows, ids in done:
            counts[rows + 1] = ids.shape[1]
        firsts = np.cumsum(counts)
        out = np.empty(firsts[-1], np.int32)
        for rows, ids in done:
            out[firsts[rows][:, None] + np.arange(ids.shape[1])] = ids
        return out, firsts

    def _long(self, data: np.ndarray) -> np.ndarray:
        """One long piece: pairs wait in a heap by rank and place, neighbours are linked."""
        ids = self.single[data].tolist()
        size, tokens = len(ids), self.tokens
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        word = {i: tokens[i].as_py() for i in set(ids)}
        heap: list[tuple[int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < size:
                a, b = ids[at], ids[after[at]]
                rank = self.ranks.get(word[a] + word[b])
                if rank is not None:
                    heapq.heappush(heap, (rank, at, a, b))

        for at in range(size):
            offer(at)
        while heap:
            rank, at, a, b = heapq.heappop(heap)
            right = after[at]
            if ids[at] != a or right >= size or ids[right] != b:
                continue
            word.setdefault(rank, word[a] + word[b])
            ids[at], ids[right], after[at] = rank, -1, after[right]
            if after[at] < size:
                before[after[at]] = at
            offer(at)
            offer(before[at])
        return np.array([i for i in ids if i >= 0], np.int32)


@functools.cache
def vocabulary(path: str) -> Vocabulary:
    """The rank file at ``path``, read once in each Python process."""
    return Vocabulary(path)


ENCODED = pa.struct([("ids", pa.list_(pa.int32())), ("offsets", pa.list_(pa.int32()))])


def encode_block(block: Block, words: Vocabulary) -> pa.Array:
    """Token ids and their byte offsets, for each text of a block."""
    points = np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((block.data & 0xC0) != 0x80)  # the byte at which each code point begins
    texts = np.unique(block.offsets[:-1][np.diff(block.offsets) > 0])
    starts = at[piece_starts(points, np.searchsorted(at, texts))] if len(points) else at
    pieces, chosen = distinct_slices(block.data, starts, np.concatenate([starts[1:], [len(block.data)]])[: len(starts)])
    ids, begins = spread(*words.merge(pieces), chosen)
    edges = begins[np.searchsorted(starts, block.offsets)]
    place = np.concatenate([[0], np.cumsum(words.sizes[ids])])[:-1] - np.repeat(block.offsets[:-1], np.diff(edges))
    return pa.StructArray.from_arrays([lists(ids, edges), lists(place.astype(np.int32), edges)], fields=list(ENCODED))


def encode(text: Column, ranks_path: str) -> Column:
    """``struct(ids, offsets)``: the tokens of a text and the byte of the text at which each begins."""

    def body(texts: pa.Array) -> pa.Array:
        return by_block(lambda block: encode_block(block, vocabulary(ranks_path)), ENCODED)(texts)

    body.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(body, "ids array<int>, offsets array<int>").asNondeterministic()(text)


def encode_ids(text: Column, ranks_path: str) -> Column:
    """The tokens of a text alone, at half the memory."""
    kind = pa.list_(pa.int32())

    def body(texts: pa.Array) -> pa.Array:
        return by_block(lambda block: encode_block(block, vocabulary(ranks_path)).field("ids"), kind, SMALL_BLOCK_BYTES)(texts)

    body.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(body, "array<int>").asNondeterministic()(text)


def spell(rows: pa.Array, words: Vocabulary) -> pa.Array:
    """The bytes that each list of token ids stands for."""
    flat = rows.flatten()
    spelled = words.tokens.take(flat)
    edges = np.frombuffer(spelled.buffers()[1], np.int64)[spelled.offset : spelled.offset + len(flat) + 1]
    sizes = np.diff(np.asarray(rows.offsets)) if not rows.null_count else np.array([len(x) if x.is_valid else 0 for x in rows])
    offsets = edges[np.concatenate([[0], np.cumsum(sizes)])]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(offsets), spelled.buffers()[2] or pa.py_buffer(b"")]).cast(pa.binary())


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes that token ids stand for. NULL gives no bytes; an unknown id is an error."""

    def body(rows: pa.Array) -> pa.Array:
        return spell(rows, vocabulary(ranks_path))

    body.__annotations__ = {"rows": pa.Array, "return": pa.Array}
    return F.arrow_udf(body, "binary").asNondeterministic()(ids)


def decode_span(ids: Column, offsets: Column, first: int, last: int, ranks_path: str) -> Column:
    """The bytes of the tokens that begin at byte ``first`` of the text or later, but before ``last``."""
    chosen = F.filter(F.arrays_zip(ids.alias("id"), offsets.alias("at")), lambda x: (x["at"] >= first) & (x["at"] < last))
    return decode(F.transform(chosen, lambda x: x["id"]), ranks_path)


def round_trip(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's id, ``ids``, ``offsets`` and ``decoded`` bytes, one row for each input row.

    Both ways run in one Python process, block by block: a second one for each
    task would hold the vocabulary and a batch of ids once more.
    """
    kind = pa.struct([*ENCODED, ("decoded", pa.binary())])

    def both(block: Block) -> pa.Array:
        words = vocabulary(ranks_path)
        ids, offsets = encode_block(block, words).flatten()
        return pa.StructArray.from_arrays([ids, offsets, spell(ids, words)], fields=list(kind))

    def body(texts: pa.Array) -> pa.Array:
        return by_block(both, kind)(texts)

    body.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    coded = F.arrow_udf(body, "ids array<int>, offsets array<int>, decoded binary").asNondeterministic()(F.col(text_column))
    return docs.select(F.col(id_column), coded.alias("coded")).select(id_column, "coded.*")


def default_ranks() -> str:
    """The 50k rank file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
