"""64-bit word hashes for whole Arrow batches, without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([9, 10, 11, 12, 13, 32])
#: ASCII bytes that are neither letters nor digits.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())
SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def multipliers(count: int, seed: int = 1) -> np.ndarray:
    """Odd 64-bit constants, the same in every process."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; faster than np.unique on the few hundred of one text."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the row offsets into them; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


class WordHasher:
    """Hash the words of texts; words are maximal runs of bytes outside ``separators``.

    A-Z count as a-z. Equal words get equal hashes on every machine.
    """

    def __init__(self, separators: bytes) -> None:
        values = mix(np.arange(256, dtype=np.uint64) + np.uint64(BASE))
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
        values[list(separators)] = 0
        self.values = values
        self.is_word = values != 0
        self.powers = self.inverse = np.zeros(0, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            with np.errstate(over="ignore"):
                self.powers = np.cumprod(np.full(size, BASE, np.uint64), dtype=np.uint64)
                self.inverse = np.cumprod(np.full(size, pow(BASE, -1, 2**64), np.uint64), dtype=np.uint64)

    def slices(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (first row, word hashes, word bounds of each row) for slices of about 1 MB."""
        data, offsets = text_buffers(column)
        row, rows = 0, len(offsets) - 1
        while row < rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
            hashes, bounds = self._words(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
            yield row, hashes, bounds
            row = end

    def _words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inside = self.is_word[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        first = offsets[:-1][offsets[:-1] < len(data)]
        begins[first] = inside[first]
        starts = np.flatnonzero(begins)
        bounds = np.searchsorted(starts, offsets)
        if not len(starts):
            return np.zeros(0, np.uint64), bounds
        self._grow(len(data))
        sums = np.add.reduceat(self.values[data] * self.powers[: len(data)], starts)
        return mix(sums * self.inverse[starts]), bounds
