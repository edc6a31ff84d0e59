"""Word and shingle hashes of Arrow string columns, computed on whole buffers.

A word's hash depends only on its bytes, so equal words hash alike on every
executor.  All arithmetic wraps modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time: bounds the memory of a very long text.
CHUNK = 1 << 17

_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result, reversibly."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def stream(seed: int, n: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed))


class WordHasher:
    """Hash the maximal runs of word bytes in each text of a column.

    ``separators`` are the byte values (all below 128) that end a word.
    ``fold`` treats A-Z as a-z; other letters keep their case.
    """

    def __init__(self, separators: bytes, fold: bool):
        self.word = np.ones(256, dtype=bool)
        self.word[list(separators)] = False
        values = stream(11, 256)
        if fold:
            values[65:91] = values[97:123]
        values[~self.word] = 0
        self.values = values
        self._power(CHUNK)

    def _power(self, n: int) -> None:
        self.up = np.full(n, _BASE, dtype=np.uint64)
        self.down = np.full(n, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        for table in (self.up, self.down):
            table[0] = 1
            np.cumprod(table, out=table)

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of all texts in order, and where each text's words begin (n + 1 offsets)."""
        data, bounds = text_bytes(texts)
        hashes, starts = [], []
        at, end = int(bounds[0]), int(bounds[-1])
        while at < end:
            stop = self._cut(data, at, min(end, at + CHUNK), end)
            h, s = self._chunk(data[at:stop], bounds, at)
            hashes.append(h)
            starts.append(s)
            at = stop
        if not hashes:
            return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
        return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)

    def parts(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hashes of consecutive parts of ``data``, the last one up to its end."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        if len(data) > len(self.up):
            self._power(len(data))
        return mix(np.add.reduceat(self.values[data] * self.up[:len(data)], starts) * self.down[starts])

    def _cut(self, data: np.ndarray, at: int, stop: int, end: int) -> int:
        """A place near ``stop`` that splits no word."""
        while stop < end:
            breaks = np.flatnonzero(~self.word[data[at:stop]])
            if len(breaks):
                return at + int(breaks[-1]) + 1
            stop = min(end, stop + CHUNK)
        return stop

    def _chunk(self, data: np.ndarray, bounds: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray]:
        if len(data) > len(self.up):
            self._power(len(data))
        inside = self.word[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        own = bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, at + len(data))] - at
        first[own] |= inside[own]
        starts = np.flatnonzero(first)
        if not len(starts):
            return np.zeros(0, np.uint64), starts
        sums = self.values[data]
        sums *= self.up[:len(data)]
        return mix(np.add.reduceat(sums, starts) * self.down[starts]), starts + at


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes behind a string column, and the bounds of each text (a null is empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if offsets is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), bounds


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words (none if there are fewer)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    weights = stream(size, size) | np.uint64(1)
    total = words[:n] * weights[0]
    for k in range(1, size):
        total += words[k:k + n] * weights[k]
    return mix(total)


def slices(batch: pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts hold about ``most`` bytes each; a longer text stands alone."""
    _, bounds = text_bytes(batch.column(column))
    at = 0
    while at < len(batch):
        stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, side="right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop
