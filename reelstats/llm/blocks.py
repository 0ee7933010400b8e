"""Texts as flat byte arrays, for column-at-a-time work inside Arrow UDFs.

A batch of texts arrives as one Arrow string array: all bytes in one buffer,
one offset per row. Working on that buffer with numpy costs a few
nanoseconds per byte, where a Python loop over words costs a hundred times
more. Batches are cut into blocks of whole texts (``BLOCK_BYTES``, or one
text if it is longer), which bounds the memory of a task. NULL texts count
as empty; bytes that aren't UTF-8 are replaced by U+FFFD.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

#: Bytes that separate words: the six ASCII white-space characters.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes that separate alphanumeric words: ASCII other than a-z and 0-9 (A-Z counts as a-z).
NOT_ALNUM = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


@dataclass
class Block:
    """Texts ``i`` = ``data[offsets[i]:offsets[i + 1]]``, as UTF-8 bytes."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of one Arrow array in order, in blocks of whole texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        yield _valid(Block(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]))
        row = end


def _valid(block: Block) -> Block:
    try:
        block.data.tobytes().decode()
        return block
    except UnicodeDecodeError:
        texts = [block.data[a:b].tobytes().decode(errors="replace").encode()
                 for a, b in zip(block.offsets[:-1], block.offsets[1:])]
        return Block(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))


def by_block(function: Callable[[Block], pa.Array], kind: pa.DataType, block_bytes: int = BLOCK_BYTES) -> Callable[[pa.Array], pa.Array]:
    """An Arrow UDF body that applies ``function`` to each block of a text column."""

    def apply(texts: pa.Array) -> pa.Array:
        made = [function(block).cast(kind) for block in blocks(texts, block_bytes)]
        pa.default_memory_pool().release_unused()  # workers stay for later tasks; their free memory shouldn't
        return pa.concat_arrays(made) if made else pa.array([], kind)

    return apply


def words(block: Block, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and each text's first word (one entry more than texts).

    A word is a longest run of bytes that aren't ``separators``, within one text.
    """
    inside = np.concatenate([[False], ~separators[block.data], [False]])
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(inside[:-1] & ~inside[1:])
    cuts = block.offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(block.data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # texts that touch without a separator between them
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, block.offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers: list[np.ndarray] = []


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, kept between blocks."""
    if not _powers or len(_powers[0]) <= size:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        _powers[:] = [np.cumprod(np.concatenate([[np.uint64(1)], np.full(1 << size.bit_length(), x)])) for x in (_BASE, inverse)]
    return _powers[0], _powers[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span: a polynomial over all its bytes, from prefix sums."""
    up, down = _tables(len(data))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * up[: len(data)])])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def distinct_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The distinct slices of a block, and for every slice its number among them.

    Slices must follow each other (``ends[i] <= starts[i + 1]``).
    """
    edges = np.empty(2 * len(starts) + 1, np.int64)
    edges[:-1:2], edges[1::2], edges[-1] = starts, ends, len(data)
    runs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), 2 * len(starts), [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))])
    coded = runs.take(pa.array(np.arange(0, 2 * len(starts), 2))).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)


def spread(values: np.ndarray, firsts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lists ``values[firsts[k]:firsts[k + 1]]`` for each k of ``chosen``, end to end; and where each begins."""
    sizes = np.diff(firsts)[chosen]
    begins = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(begins[-1]) + np.repeat(firsts[:-1][chosen] - begins[:-1], sizes)], begins


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow list per text from flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
