"""Vectorised hashes of words and word ranges over Arrow batches of texts.

A word is a maximal run of characters other than space and the controls 9 to
13.  All hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about so many bytes, which bounds a task's memory.
SLICE_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_SEPARATORS = np.zeros(256, dtype=bool)
_SEPARATORS[[9, 10, 11, 12, 13, 32]] = True
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES)
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def range_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, whatever the position of the range."""
    up, down = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Words:
    """The words of some consecutive texts: byte positions, hashes, and each text's range of words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        gaps = _SEPARATORS[data]
        before = np.ones(len(data) + 1, dtype=bool)
        before[1:] = gaps
        inside = offsets[offsets < len(data)]
        before[inside] = True
        self.starts = np.flatnonzero(~gaps & before[:-1])
        after = np.ones(len(data) + 1, dtype=bool)
        after[:-1] = gaps
        after[inside] = True
        self.ends = np.flatnonzero(~gaps & after[1:]) + 1
        self.hashes = range_hash(_BYTE_VALUES[data], self.starts, self.ends)
        bounds = np.searchsorted(self.starts, offsets)
        self.first, self.last = bounds[:-1], bounds[1:]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start words of all windows of ``size`` words that lie in one text, and their text's number."""
        counts = np.maximum(self.last - self.first - size + 1, 0)
        text = np.repeat(np.arange(len(counts)), counts)
        return np.arange(len(text)) + (self.first - (np.cumsum(counts) - counts))[text], text

    def window_hashes(self, starts: np.ndarray, size: int) -> np.ndarray:
        return range_hash(self.hashes, starts, starts + size)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch cut into slices of about ``SLICE_BYTES``, with the bytes of ``column`` and where each text begins; a null text is empty."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
        sizes = np.diff(np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]) if len(texts) else []
        start, held = 0, 0
        for i, size in enumerate([*sizes, None]):
            if size is None or (held and held + size > SLICE_BYTES):
                if i > start:
                    part = texts.slice(start, i - start)
                    offsets = np.frombuffer(part.buffers()[1], dtype=np.int64)[part.offset : part.offset + len(part) + 1]
                    yield batch.slice(start, i - start), np.frombuffer(part.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
                start, held = i, 0
            held += size or 0


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, Words]]:
    """The slices of :func:`text_slices` with their words."""
    for part, data, offsets in text_slices(batches, column):
        yield part, Words(data, offsets)
