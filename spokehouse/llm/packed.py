"""Exchange of very many small keys as packed arrays, a few rows for each task and bucket.

Shuffling one row for every word window of a corpus costs more than the work on
it.  Tasks therefore send, for each bucket of the key space, one row whose
binary columns hold numpy arrays: the owners, how many keys each has, the keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text whose keys share a bucket; bounds what one task holds at a time.
BUCKET_BYTES = 16 << 20

SCHEMA = "bucket int, owners binary, counts binary, keys binary, notes binary"


def bucket_count(docs: DataFrame, column: str = "text") -> int:
    """Buckets for the windows of a text column, in proportion to its measured bytes."""
    total = docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return 1 + int(total // BUCKET_BYTES)


def deal(owners: np.ndarray, counts: np.ndarray, keys: np.ndarray, buckets: int,
         notes: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Rows that send each key to its bucket; ``counts`` says how many keys each owner has.

    ``notes`` holds an integer for each key that travels with it.
    """
    where = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    yield from pack(where, owners, np.repeat(np.arange(len(owners)), counts), keys, notes)


def pack(where: np.ndarray, owners: np.ndarray, whose: np.ndarray, keys: np.ndarray,
         notes: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """One row for each value of ``where``, with its keys in order of their owners' indexes.

    ``whose`` has the index of each key's owner, in ascending order.
    """
    if not len(keys):
        return
    where = where.astype(np.uint16 if where.max() < 1 << 16 else np.uint32)
    order = np.argsort(where, kind="stable")
    bounds = np.flatnonzero(np.diff(where[order], prepend=-1, append=-1))
    rows: list[list] = [[], [], [], [], []]
    for a, b in zip(bounds[:-1], bounds[1:]):
        part = order[a:b]
        own = whose[part]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        for column, value in zip(rows, (
                int(where[part[0]]), owners[own[first]].tobytes(), planes(np.diff(first, append=b - a)),
                keys[part].tobytes(), b"" if notes is None else planes(notes[part]))):
            column.append(value)
    yield pa.RecordBatch.from_arrays(
        [pa.array(rows[0], pa.int32()), *(pa.array(c, pa.binary()) for c in rows[1:])],
        names=["bucket", "owners", "counts", "keys", "notes"])


def whole(rows: Iterator[pa.RecordBatch]) -> pa.Table:
    """Packed rows as a table, also if there are none."""
    return pa.Table.from_batches(rows, pa.schema(
        [("bucket", pa.int32()), *((c, pa.binary()) for c in ("owners", "counts", "keys", "notes"))]))


def planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers with their lowest bytes first, then the next: small numbers compress well so."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unplanes(column: pa.ChunkedArray) -> np.ndarray:
    """All numbers that ``planes`` wrote to a binary column, one row after the other."""
    parts = [np.ascontiguousarray(np.frombuffer(x.as_buffer(), np.uint8).reshape(4, -1).T).view("<u4")[:, 0]
             for chunk in column.chunks for x in chunk if len(x.as_buffer())]
    return np.concatenate(parts).astype(np.int64) if parts else np.zeros(0, np.int64)


def unpack(column: pa.ChunkedArray, kind) -> np.ndarray:
    """All arrays of a binary column, one after the other."""
    parts = [np.frombuffer(x.as_buffer(), kind) for chunk in column.chunks for x in chunk if x.is_valid]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def local_components(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest reachable index for each of ``n`` nodes, given edges between indexes."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new
