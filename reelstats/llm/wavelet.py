"""Token ids of a corpus as wavelet matrices, one for each shard.

A wavelet matrix keeps a sequence of ids as one bit plane per bit of an id.
Each plane lists that bit of all ids, in an order that the planes above it
decide: those with a 0 first, then those with a 1. With counts of ones kept
at regular distances, the id at a place, the number of times an id occurs
before a place, and the places of an id are all found without unpacking the
rest.

``write_corpus`` sorts documents by id, encodes them, ends each with the end
id, and writes one Parquet file per task; each row is a shard of about
``SHARD_TOKENS`` ids (a document is never split). Parquet makes files appear
whole or not at all, so a retried task leaves no half-written shard.
``read_corpus`` gives the documents back.

NULL or empty texts hold the end id alone. Documents with equal ids are
ordered by their text; NULL ids come first. An empty table gives no shards.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.blocks import SPACES, Block, blocks, distinct_slices, spread, words

SHARD_TOKENS = 2_000_000
END_ID = 1
#: Bits between two stored counts of ones.
SAMPLE_BITS = 512
CACHED_WORDS = 1_000_000
WORDS_AT_ONCE = 1000


class WaveletMatrix:
    """``size`` ids in bit planes, highest bit first: packed ``planes``, how many ids have a 0 in each, and ones before every ``SAMPLE_BITS``-th bit."""

    def __init__(self, planes: np.ndarray, zeros: np.ndarray, size: int, samples: np.ndarray | None = None):
        self.planes, self.zeros, self.size = planes, zeros, size
        self.samples = self._count() if samples is None else samples

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        depth = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        planes = np.empty((depth, -(-len(ids) // 8)), np.uint8)
        zeros = np.empty(depth, np.int64)
        ids = ids.astype(np.uint16 if depth <= 16 else np.uint32)
        for level in range(depth):
            ones = (ids & ids.dtype.type(1 << (depth - 1 - level))) != 0
            planes[level] = np.packbits(ones)
            low = np.compress(~ones, ids)  # several times as fast as ids[~ones]
            zeros[level] = len(low)
            ids = np.concatenate([low, np.compress(ones, ids)])
        return cls(planes, zeros, len(ids))

    def _count(self) -> np.ndarray:
        step = SAMPLE_BITS // 8
        padded = np.zeros((len(self.planes), (self.planes.shape[1] // step + 1) * step), np.uint8)
        padded[:, : self.planes.shape[1]] = self.planes
        counts = np.bitwise_count(padded).reshape(len(padded), -1, step).sum(2, dtype=np.int32)
        return np.concatenate([np.zeros((len(padded), 1), np.int32), counts.cumsum(1, dtype=np.int32)], 1)

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        block = end // SAMPLE_BITS
        bits = np.unpackbits(self.planes[level, block * SAMPLE_BITS // 8 : -(-end // 8)])
        return int(self.samples[level, block]) + int(bits[: end - block * SAMPLE_BITS].sum())

    def access(self, place: int) -> int:
        """The id at ``place``."""
        if not 0 <= place < self.size:
            raise IndexError(place)
        found = 0
        for level in range(len(self.planes)):
            bit = self.planes[level, place // 8] >> (7 - place % 8) & 1
            ones = self._ones(level, place)
            place = int(self.zeros[level]) + ones if bit else place - ones
            found = found << 1 | int(bit)
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie below the last plane."""
        first, last = 0, end
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, first), self._ones(level, last)
            if token >> (len(self.planes) - 1 - level) & 1:
                first, last = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                first, last = first - a, last - b
        return first, last

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before place ``end`` (default: in all)."""
        first, last = self._range(token, self.size if end is None else end)
        return last - first

    def _select(self, level: int, bit: int, nth: int) -> int:
        """The place of the ``nth`` (from 0) bit of that value in a plane."""
        ones = self.samples[level]
        before = ones if bit else np.arange(len(ones)) * SAMPLE_BITS - ones
        block = int(np.searchsorted(before, nth, side="right")) - 1
        bits = np.unpackbits(self.planes[level, block * SAMPLE_BITS // 8 : (block + 1) * SAMPLE_BITS // 8])
        return block * SAMPLE_BITS + int(np.flatnonzero(bits == bit)[nth - int(before[block])])

    def places(self, token: int) -> Iterator[int]:
        """Every place at which ``token`` stands, ascending."""
        first, last = self._range(token, self.size)
        for at in range(first, last):
            for level in reversed(range(len(self.planes))):
                bit = token >> (len(self.planes) - 1 - level) & 1
                at = self._select(level, bit, at - int(self.zeros[level]) if bit else at)
            yield at

    def ids(self) -> np.ndarray:
        """All ids in order."""
        depth = len(self.planes)
        found = np.zeros(self.size, np.uint16 if depth <= 16 else np.uint32)
        for level in reversed(range(depth)):
            ones = np.unpackbits(self.planes[level], count=self.size).astype(bool)
            above = np.empty_like(found)
            above[~ones] = found[: self.zeros[level]]
            above[ones] = found[self.zeros[level] :] | found.dtype.type(1 << (depth - 1 - level))
            found = above
        return found


@functools.cache
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if encode("Some, words.\nMORE") != [*encode("some"), *encode(","), *encode("words"), *encode("."), *encode("more")]:
        raise ValueError(f"{path}: only tokenizers that lower-case, and split at white space and punctuation, are supported")
    return tokenizer, {}


def _packed(ids: list[int]) -> bytes:
    """Ids as bytes: small, and nothing that the garbage collector has to walk through."""
    return array("i", ids).tobytes()


def _stem(word: str) -> str:
    """The word without a full stop or comma behind its letters; the tokenizer splits there, unless lower-casing leaves a mark between them."""
    return word[:-1] if word[-1] in ".," and word[:-1].isalpha() and word[:-1].lower().isalpha() else word


def _learn(new: list[str], path: str) -> None:
    """Encode words that aren't known yet."""
    tokenizer, known = _tokenizer(path)
    stopped = {word: stem for word in new if word[-1] in ".," and (stem := _stem(word)) != word}
    stems = [word for word in {".", ",", *stopped.values(), *(word for word in new if word not in stopped)} if word not in known]
    plain = [word for word in stems if word.isascii() and word.isalpha()]
    known.update((word, _packed([token.id for token in tokenizer.model.tokenize(word.lower())])) for word in plain)
    rest = [word for word in stems if word not in known]
    for at in range(0, len(rest), WORDS_AT_ONCE):
        some = rest[at : at + WORDS_AT_ONCE]
        coded = tokenizer.encode(" ".join(some), add_special_tokens=False)
        begins = np.cumsum([0, *(len(word) + 1 for word in some)])
        cuts = np.searchsorted([first for first, _ in coded.offsets], begins).tolist()
        ids = coded.ids
        known.update((word, _packed(ids[a:b])) for word, a, b in zip(some, cuts[:-1], cuts[1:]))
    known.update((word, known[stem] + known[word[-1]]) for word, stem in stopped.items())


def encode_block(block: Block, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the texts end to end, and where each text's ids begin.

    The tokenizer never joins what white space separates, so each distinct
    word is encoded once: plain lower-case words by its model alone, the others
    many in one call and told apart by their places there.
    """
    tokenizer, known = _tokenizer(path)
    starts, ends, texts = words(block, SPACES)
    if not len(starts):
        return np.zeros(0, np.int32), np.zeros(len(block) + 1, np.int64)
    found, chosen = distinct_slices(block.data, starts, ends)
    found = found.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
    if len(known) > CACHED_WORDS:
        known.clear()
    _learn([word for word in found if word not in known], path)
    ids = list(map(known.__getitem__, found))
    flat, begins = spread(np.frombuffer(b"".join(ids), np.int32), np.cumsum([0, *map(len, ids)]) // 4, chosen)
    return flat, begins[texts]


SHARD = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
    ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())), ("samples", pa.list_(pa.binary())),
])


def _shards(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    number, held, ids, sizes = 0, 0, [], []

    def made() -> pa.RecordBatch:
        matrix = WaveletMatrix.build(np.concatenate(ids))
        row = {"part": TaskContext.get().partitionId(), "shard": number, "n_tokens": matrix.size, "doc_ids": [x for d, _ in sizes for x in d],
               "sizes": np.concatenate([n for _, n in sizes]), "zeros": matrix.zeros, "planes": [p.tobytes() for p in matrix.planes], "samples": [s.tobytes() for s in matrix.samples]}
        return pa.RecordBatch.from_pylist([row], SHARD)

    for batch in batches:
        row = 0
        for block in blocks(batch.column(1)):
            flat, begins = encode_block(block, path)
            flat = np.insert(flat, begins[1:], END_ID)
            ids.append(flat)
            sizes.append((batch.column(0).slice(row, len(block)).to_pylist(), np.diff(begins) + 1))
            row, held = row + len(block), held + len(flat)
            if held >= SHARD_TOKENS:
                yield made()
                number, held, ids, sizes = number + 1, 0, [], []
    if ids:
        yield made()


def write_corpus(docs: DataFrame, path: str, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the documents' ids to ``path``, in ascending order of a whole-number id column."""
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions("doc_id", "text")
    ranged.mapInArrow(lambda batches: _shards(batches, tokenizer_path), _ddl()).write.parquet(path)


def _ddl() -> str:
    return "part int, shard int, n_tokens bigint, doc_ids array<bigint>, sizes array<bigint>, zeros array<bigint>, planes array<binary>, samples array<binary>"


def shard_matrix(row) -> WaveletMatrix:
    """The wavelet matrix of one row of the files, for lookups in a shard."""
    stacked = lambda name, kind: np.stack([np.frombuffer(part, kind) for part in row[name]])
    return WaveletMatrix(stacked("planes", np.uint8), np.array(row["zeros"]), row["n_tokens"], stacked("samples", np.int32))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            shard = {name: batch.column(name)[row].as_py() for name in ("start", "n_tokens", "doc_ids", "sizes", "zeros", "planes", "samples")}
            flat = shard_matrix(shard).ids().astype("<u4")
            ends = np.cumsum([0, *shard["sizes"]])
            tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends * 4), pa.py_buffer(flat)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(shard["doc_ids"], pa.int64()), pa.array(shard["start"] + ends[:-1]), pa.array(np.diff(ends)), tokens], ["doc_id", "start", "n_tokens", "ids"])


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, and ``ids`` as little-endian 32-bit numbers."""
    shards = spark.read.parquet(path)
    earlier = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    index = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("start"))
    return shards.join(F.broadcast(index), ["part", "shard"]).mapInArrow(_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")  # index: three numbers for two million tokens
