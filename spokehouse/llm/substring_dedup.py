"""Substring dedup: remove passages that an earlier document already has.

Every document is factored in the manner of relative Lempel-Ziv: a factor copies
a passage from a source, a document with a smaller doc_id, and is followed there
for as long as both texts agree.  References come in two kinds of block.  A task
first factors its documents greedily against each other.  Windows of words that
no earlier document of the task has are then looked up in the index of the whole
corpus, cut into blocks by the windows' hashes; each block names the first holder
of a window, and answers that continue one another join to one factor.

A factor ends where its source differs.  The next one starts at the following
window, not after the last word copied, so windows that straddle two factors are
checked too and no duplicate hides at a boundary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm import packed
from spokehouse.llm.hashing import WordHasher, slices, windows
from spokehouse.session import join_path

SPACES = b" \t\n\v\f\r"

#: A factor's source: its doc_id, the place of the first window there, and how many windows follow it.
SOURCE = np.dtype([("source", "<i8"), ("at", "<i4"), ("n", "<i4")])

#: A factor of a document: the place of its first window, and its source.
FACTOR = np.dtype([("place", "<i4"), *((name, SOURCE[name]) for name in SOURCE.names)])

FACTORS = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("source", pa.int64()), ("source_start", pa.int32())])

OUTPUT = ("doc_id long, text string, n_words long, n_removed long, "
          "factors array<struct<start:int,stop:int,source:long,source_start:int>>")


def _look_up(size: int, buckets: int, homes: int):
    """Factor a batch of documents against each other, and ask the index for all other windows.

    The batch's factors go straight to the documents' homes, numbered after the
    buckets, so a passage that very many documents share costs one question for
    each of its windows and batch.
    """
    def run(batches):
        hasher = WordHasher(SPACES, fold=False)
        for batch in batches:
            for part in slices(batch, "text", 6 << 20):
                words, at = hasher.words(part.column("text"))
                keys, n = windows(words, size), np.diff(at)
                del words
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                counts = np.maximum(0, n - size + 1)
                whose = np.repeat(np.arange(len(ids)), counts)
                ends = np.cumsum(counts)
                place = np.arange(len(whose)) - (ends - counts)[whose]
                keys = keys[at[whose] + place]
                order = np.lexsort((ids[whose], keys)) if np.any(np.diff(ids) < 0) else np.argsort(keys, kind="stable")
                ranked = keys[order]
                new = np.ones(len(keys), bool)
                new[1:] = ranked[1:] != ranked[:-1]
                first = np.empty(len(keys), np.int64)
                first[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
                later = ids[whose] > ids[whose[first]]
                yield from packed.pack((keys[~later] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), ids,
                                       whose[~later], _short(keys[~later]), place[~later])
                start, origin, length = _factor(keys, np.flatnonzero(later), first, whose, ends)
                yield from packed.pack(buckets + ids[whose[start]] % homes, ids, whose[start],
                                       _sources(ids[whose[origin]], place[origin], length), place[start])
    return run


def _factor(keys: np.ndarray, copied: np.ndarray, first: np.ndarray, whose: np.ndarray,
            ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Greedy factors over the windows at ``copied``: where they start, their source, their length in windows.

    A factor follows the first holder of its first window up to the first
    difference.  All windows on the way have an earlier holder, hence are
    ``copied`` as well, and the next factor starts at the first one behind them.
    """
    starts, origins, lengths = [], [], []
    k = 0
    while k < len(copied):
        here = int(copied[k])
        there = int(first[here])
        most = min(int(ends[whose[here]]) - here, int(ends[whose[there]]) - there)
        n, step = 1, 64
        while n < most:
            stop = min(most, n + step)
            differs = keys[here + n:here + stop] != keys[there + n:there + stop]
            end = int(differs.argmax())
            if differs[end]:
                n += end
                break
            n, step = stop, 4 * step
        starts.append(here)
        origins.append(there)
        lengths.append(n)
        k += n
    return np.array(starts, np.int64), np.array(origins, np.int64), np.array(lengths, np.int64)


def _sources(ids: np.ndarray, places: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Sources of factors as rows of bytes."""
    rows = np.empty(len(ids), SOURCE)
    rows["source"], rows["at"], rows["n"] = ids, places, lengths
    return rows.view(np.uint8).reshape(-1, SOURCE.itemsize)


def _short(keys: np.ndarray) -> np.ndarray:
    """Keys without their highest byte, which the bucket tells but for a bit or two."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7]


def _answer(buckets: int, homes: int):
    """The first holder of each window of a bucket that a smaller doc_id has too, packed by the asking document's home."""
    def run(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        if bucket >= buckets:
            return table.set_column(0, "bucket", pa.array(np.full(len(table), bucket - buckets, np.int32)))
        ids = packed.unpack(table.column("owners"), np.int64)
        whose = np.repeat(np.arange(len(ids)), packed.unplanes(table.column("counts")))
        short = packed.unpack(table.column("keys"), np.uint8).reshape(-1, 7)
        keys = np.zeros((len(short), 8), np.uint8)
        keys[:, :7] = short
        keys = keys.view("<u8")[:, 0]
        order = np.argsort(keys, kind="stable")
        new = np.flatnonzero(np.diff(keys[order], prepend=keys[order[:1]] + np.uint64(1)))
        del short, keys
        many = np.diff(new, append=len(order))
        owner = ids[whose[order]]
        least = np.repeat(np.minimum.reduceat(owner, new), many)
        place = packed.unplanes(table.column("notes"))
        at = np.where(owner == least, place[order], np.iinfo(np.int64).max)
        at = np.repeat(np.minimum.reduceat(at, new), many)
        found = np.flatnonzero(owner > least)
        found = found[np.argsort(order[found])]
        asked = order[found]
        return packed.whole(packed.pack(ids[whose[asked]] % homes, ids, whose[asked],
                                        _sources(least[found], at[found], 1), place[asked]))
    return run


def _by_document(table: pa.Table) -> pa.Table:
    """One row for each document of a home, with its factors in order; those that continue one another are joined."""
    ids = packed.unpack(table.column("owners"), np.int64)
    ids = np.repeat(ids, packed.unplanes(table.column("counts")))
    rows = np.empty(len(ids), FACTOR)
    rows["place"] = packed.unplanes(table.column("notes"))
    sources = packed.unpack(table.column("keys"), np.uint8).view(SOURCE)
    for name in SOURCE.names:
        rows[name] = sources[name]
    order = np.lexsort((rows["place"], ids))
    ids, rows = ids[order], rows[order]
    # Rows that repeat a doc_id report the same windows again: keep what reaches beyond the factors before.
    document = np.cumsum(np.diff(ids, prepend=ids[:1]) != 0) << 32
    reach = np.maximum.accumulate(document + rows["place"] + rows["n"])
    known = np.clip(np.append(0, reach[:-1]) - document - rows["place"], 0, rows["n"]).astype(np.int32)
    rows["place"] += known
    rows["at"] += known
    rows["n"] -= known
    ids, rows = ids[rows["n"] > 0], rows[rows["n"] > 0]
    goes_on = ids[1:] == ids[:-1]
    goes_on &= rows["source"][1:] == rows["source"][:-1]
    for name in ("place", "at"):
        goes_on &= rows[name][1:] == rows[name][:-1] + rows["n"][:-1]
    heads = np.flatnonzero(np.append(True, ~goes_on))
    lengths = np.add.reduceat(rows["n"], heads)
    ids, rows = ids[heads], rows[heads]
    rows["n"] = lengths
    at = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
    return pa.table({"found_id": ids[at], "found": pa.array(
        [rows[a:b].tobytes() for a, b in zip(at, [*at[1:], len(ids)])], pa.binary())})


def _cut(size: int):
    """Drop the words of all factors and join the others by one space."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                texts, totals, removed, bounds = [], [], [], [0]
                factors: list[list[int]] = [[], [], [], []]
                for text, found in zip(part.column("text"), part.column("found")):
                    words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                    totals.append(len(words))
                    if found.is_valid:
                        kept, stop = [], 0
                        for place, source, at, n in np.frombuffer(found.as_buffer(), FACTOR).tolist():
                            start = max(place, stop)
                            kept += words[stop:start]
                            stop = place + n + size - 1
                            for column, value in zip(factors, (start, stop, source, at + start - place)):
                                column.append(value)
                        words = kept + words[stop:]
                    removed.append(totals[-1] - len(words))
                    texts.append(b" ".join(words))
                    bounds.append(len(factors[0]))
                spans = pa.StructArray.from_arrays(
                    [pa.array(column, field.type) for column, field in zip(factors, FACTORS)], fields=list(FACTORS))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()),
                     pa.array(removed, pa.int64()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)],
                    names=["doc_id", "text", "n_words", "n_removed", "factors"])
    return run


def remove_repeated_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """Remove each word covered by ``size`` consecutive words that a smaller doc_id has too.

    Words end at ASCII white space and count as they are.  Only columns ``doc_id``
    and ``text`` are read.  Returns, for each row, ``doc_id``, the kept words joined
    by one space as ``text``, ``n_words``, ``n_removed`` and the removed ``factors``:
    word spans that do not overlap, each with the doc_id of its ``source`` and the
    word where the same passage starts there.  A null text becomes empty; a row
    with a null doc_id is only normalised.  Rows that repeat a doc_id count as one
    document when compared.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    buckets = packed.bucket_count(docs)
    homes = buckets
    found = (docs.where("doc_id is not null").mapInArrow(_look_up(size, buckets, homes), packed.SCHEMA)
             .groupBy("bucket").applyInArrow(_answer(buckets, homes), packed.SCHEMA)
             .groupBy("bucket").applyInArrow(_by_document, "found_id long, found binary"))
    return docs.join(found, F.col("doc_id") == F.col("found_id"), "left").select(
        "doc_id", "text", "found").mapInArrow(_cut(size), OUTPUT)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of each text of the ``documents`` table, as counts and a digest."""
    docs = remove_repeated_passages(spark.read.parquet(join_path(tables, "documents.parquet")))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"),
                       F.size("factors").alias("n_factors"))
