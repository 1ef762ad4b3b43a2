"""Array views of Arrow text columns, so that Python tasks hash whole texts without a loop over words.

A block is a run of whole rows of one Arrow batch. Its texts are one array of
UTF-8 bytes (or code points) with row offsets; null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
#: Any odd multiplier and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(1).integers(1 << 62, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, *range(9, 14)]] = True


def blocks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about BLOCK_BYTES of text each; a longer text is a block of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, start, held = [], 0, 0
    for row, size in enumerate(sizes):
        if held and held + size > BLOCK_BYTES:
            ends.append((start, row))
            start, held = row, 0
        held += int(size)
    if start < batch.num_rows:
        ends.append((start, batch.num_rows))
    for first, last in ends:
        yield batch.slice(first, last - first)
    pa.default_memory_pool().release_unused()  # Spark keeps its Python workers, and they what they once used


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and the offsets of its rows."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All code points of the texts and the offsets of its rows."""
    data, offsets = utf8(texts)
    first = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32), first[offsets]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64, kept for the next block."""
    if base not in _powers or len(_powers[base]) <= n:
        steps = np.full(max(n, BLOCK_BYTES) + 1, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base]


class SegmentHashes:
    """64-bit hashes of any byte ranges of a block, from one pass over its bytes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power(BASE, len(data))[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        back = _power(INVERSE, len(self.sums))
        return mixed((self.sums[ends] - self.sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data | 32, data)


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs of bytes that separate nothing), and the offsets of each row's words."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(separators[data], out=inside[:-1])
    before = np.concatenate(([False], inside[:-1]))
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True  # a row's words end with it
    starts = np.flatnonzero(inside & (~before | edges))
    ends = np.flatnonzero(before & (~inside | edges))
    return starts, ends, np.searchsorted(starts, offsets)
