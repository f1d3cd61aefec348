"""Texts of an Arrow batch as one byte array, and hashes of its substrings.

Python workers see a text column as the UTF-8 buffer Arrow already holds, so
whole batches are scanned with numpy instead of text by text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once in a Python worker; one longer text goes alone.
SLICE_BYTES = 2 << 20

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (splitmix64 finaliser)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A random-looking 64-bit value per byte value.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, offsets) with about ``max_bytes`` of text each.

    Row i's text is ``bytes[offsets[i]:offsets[i + 1]]``; a null text is empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        if texts.null_count:
            texts = texts.fill_null("")
        buffers = texts.buffers()
        kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        ends = np.frombuffer(buffers[1], kind, len(texts) + 1, texts.offset * np.dtype(kind).itemsize).astype(np.int64)
        data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.empty(0, np.uint8)
        row = 0
        while row < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[row] + max_bytes, side="right")) - 1
            stop = min(max(stop, row + 1), batch.num_rows)
            yield (
                batch.slice(row, stop - row),
                data[ends[row] : ends[stop]],
                ends[row : stop + 1] - ends[row],
            )
            row = stop


class Powers:
    """Powers of the hash base, grown on demand and kept by each worker."""

    def __init__(self) -> None:
        self.up = np.ones(1, np.uint64)
        self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            self.up = _powers(_BASE & _MASK, size)
            self.down = _powers(_BASE_INVERSE, size)
        return self.up, self.down


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class SubstringHashes:
    """64-bit hashes of any substring, equal wherever the same bytes stand."""

    def __init__(self, values: np.ndarray, powers: Powers) -> None:
        up, self._down = powers.upto(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self._sums[1:])

    def each(self, length: int) -> np.ndarray:
        """Hash of the ``length`` values from every start."""
        n = max(0, len(self._sums) - length)
        return (self._sums[length:] - self._sums[:n]) * self._down[:n]

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._down[start]
