"""N-gram Jaccard join: near-duplicate documents by exact overlap of word shingles.

The document by n-gram incidence matrix is multiplied with its transpose in
blocks, and pairs whose overlap count falls below the bound that their sizes set
are discarded.  Three steps keep that product small without losing a pair:

1. Documents with equal shingle sets become one row.
2. If two sets reach the threshold, the smallest hashes of each hold a known
   number of common ones.  Rows that share fewer with all others leave.
3. The shingles of the rest are ordered by rarity.  Rows that share one of their
   rarest form a cluster, since no pair at the threshold crosses clusters.  A
   passage that many documents hold is not rare and so joins nothing.  Each
   cluster is multiplied in blocks of bounded size, so a large one spreads over
   many tasks, and a block returns a spanning forest of its links instead of all
   pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm import packed
from spokehouse.operators.components import connected_components
from spokehouse.llm.hashing import WordHasher, mix, slices, windows
from spokehouse.sources.scratch import Scratch
from spokehouse.session import join_path

SPACES = b" \t\n\v\f\r"

#: Shingles and rows of one side of a block product.
BLOCK_SHINGLES, BLOCK_ROWS = 1 << 20, 1024


def _least(n: int, percent: int) -> int:
    """Fewest common shingles that a set of ``n`` needs with any partner."""
    return -(-n * percent // 100)


def _spare(n: int) -> int:
    """Shingles looked at beyond those that a partner may lack."""
    return max(1, 3 * n // 10)


def _shingle_sets(batch: pa.RecordBatch, hasher: WordHasher, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, at = hasher.words(batch.column("text"))
    hashes = windows(words, size)
    for a, b in zip(at[:-1], at[1:]):
        yield np.unique(hashes[a:b - size + 1]) if b - a >= size else windows(words[a:b], max(1, b - a))


def _set_id(shingles: np.ndarray) -> int:
    total = mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _describe(size: int):
    def run(batches):
        hasher = WordHasher(SPACES, fold=True)
        for batch in batches:
            for part in slices(batch, "text"):
                sets = [(len(s), _set_id(s)) for s in _shingle_sets(part, hasher, size)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([n for n, _ in sets], pa.int64()),
                     pa.array([s for _, s in sets], pa.int64())], names=["doc_id", "n_shingles", "set_id"])
    return run


def _send_smallest(size: int, percent: int, buckets: int):
    """For each distinct set of a batch, its smallest hashes."""
    def run(batches):
        hasher = WordHasher(SPACES, fold=True)
        for batch in batches:
            seen: dict[int, tuple[int, np.ndarray]] = {}
            for part in slices(batch, "text"):
                for s in _shingle_sets(part, hasher, size):
                    if len(s) and (key := _set_id(s)) not in seen:
                        seen[key] = len(s), s[:len(s) - _least(len(s), percent) + _spare(len(s))].copy()
            yield from _packed_sets(seen, buckets)
    return run


def _packed_sets(sets: dict[int, tuple[int, np.ndarray]], buckets: int) -> Iterator[pa.RecordBatch]:
    if sets:
        owners = np.array([(k, n) for k, (n, _) in sets.items()], np.int64).view([("set", "i8"), ("n", "i8")])[:, 0]
        yield from packed.deal(owners, np.array([len(s) for _, s in sets.values()]),
                               np.concatenate([s for _, s in sets.values()]), buckets)


def _bucket(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct owners of a bucket; the sorted keys that two of them have, each with its owner's index."""
    owners = packed.unpack(table.column("owners"), [("set", "i8"), ("n", "i8")])
    counts = packed.unplanes(table.column("counts"))
    keys = packed.unpack(table.column("keys"), np.uint64)
    _, first = np.unique(owners["set"], return_index=True)
    once = np.zeros(len(owners), bool)
    once[first] = True
    whose = np.repeat(np.arange(len(owners)), counts)
    kept = once[whose]
    keys, whose = keys[kept], whose[kept]
    order = np.argsort(keys, kind="stable")
    keys, whose = keys[order], whose[order]
    same = keys[1:] == keys[:-1]
    shared = np.zeros(len(keys), bool)
    shared[1:] |= same
    shared[:-1] |= same
    return owners, keys[shared], whose[shared]


def _count_shared(homes: int):
    """How many keys of each set another set has too, packed by the set's home."""
    def run(table: pa.Table) -> pa.Table:
        owners, _, whose = _bucket(table)
        found, hits = np.unique(whose, return_counts=True)
        home = (owners["set"][found].view(np.uint64) % np.uint64(homes)).astype(np.int32)
        order = np.argsort(home, kind="stable")
        home, found, hits = home[order], found[order], hits[order]
        at = np.flatnonzero(np.diff(home, prepend=-1))
        parts = [slice(a, b) for a, b in zip(at, [*at[1:], len(home)])]
        return pa.table({"home": pa.array([home[p.start] for p in parts], pa.int32()),
                         "owners": pa.array([owners[found[p]].tobytes() for p in parts], pa.binary()),
                         "hits": pa.array([hits[p].astype(np.int64).tobytes() for p in parts], pa.binary())})
    return run


def _enough_shared(percent: int):
    def run(table: pa.Table) -> pa.Table:
        owners = packed.unpack(table.column("owners"), [("set", "i8"), ("n", "i8")])
        hits = packed.unpack(table.column("hits"), np.int64)
        sets, first, inverse = np.unique(owners["set"], return_index=True, return_inverse=True)
        total = np.bincount(inverse, hits, len(sets))
        smallest = -(-owners["n"][first] * percent // 100)
        return pa.table({"set_id": sets[total >= np.maximum(1, 3 * smallest // 10)]})
    return run


def _full_sets(size: int):
    def run(batches):
        hasher = WordHasher(SPACES, fold=True)
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(_shingle_sets(part, hasher, size))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([s.tobytes() for s in sets], pa.binary())], names=["set_id", "n", "shingles"])
    return run


def _send_all(buckets: int):
    """Every hash of each set."""
    def run(batches):
        for batch in batches:
            yield from _packed_sets({
                key: (n, np.frombuffer(s.as_buffer(), np.uint64))
                for key, n, s in zip(batch.column("set_id").to_pylist(), batch.column("n").to_pylist(),
                                     batch.column("shingles"))}, buckets)
    return run


def _frequencies(homes: int):
    """In how many sets each shared key is, packed by the home of each set that has it."""
    def run(table: pa.Table) -> pa.Table:
        owners, keys, whose = _bucket(table)
        _, inverse, count = np.unique(keys, return_inverse=True, return_counts=True)
        order = np.argsort(whose, kind="stable")
        whose = whose[order]
        home = owners["set"].view(np.uint64) % np.uint64(homes)
        return packed.whole(packed.pack(home[whose], owners, whose, keys[order], count[inverse][order]))
    return run


def _rarest(percent: int, buckets: int):
    """The rarest keys of each set, of which every partner has at least one.

    A set of which too little is shared at all has no partner and sends none.
    """
    def run(table: pa.Table) -> pa.Table:
        owners = packed.unpack(table.column("owners"), [("set", "i8"), ("n", "i8")])
        whose = np.repeat(np.arange(len(owners)), packed.unplanes(table.column("counts")))
        keys, count = packed.unpack(table.column("keys"), np.uint64), packed.unplanes(table.column("notes"))
        sets, first, inverse = np.unique(owners["set"], return_index=True, return_inverse=True)
        owners, whose = owners[first], inverse[whose]
        order = np.lexsort((keys, count, whose))
        keys, whose = keys[order], whose[order]
        shared = np.bincount(whose, minlength=len(sets))
        least = -(-owners["n"] * percent // 100)
        place = np.arange(len(keys)) - (np.cumsum(shared) - shared)[whose]
        kept = place <= (shared - least)[whose]
        counts = np.bincount(whose[kept], minlength=len(sets))
        return packed.whole(packed.deal(owners, counts, keys[kept], buckets))
    return run


def _join_sharing(table: pa.Table) -> pa.Table:
    """A forest that connects the sets of a bucket that share keys."""
    owners, keys, whose = _bucket(table)
    first = whose[np.searchsorted(keys, keys)]
    label = packed.local_components(first, whose, len(owners))
    linked = np.flatnonzero(label != np.arange(len(owners)))
    return pa.table({"a": owners["set"][linked], "b": owners["set"][label[linked]]})


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Common shingles of each left and right set: a product summed over blocks of columns."""
    rows = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in [*left, *right]])
    _, column, count = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    kept = count[column] > 1
    rows, column = rows[kept], (np.cumsum(count > 1) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        part = slice(*np.searchsorted(column, (at, at + 2048)))
        block = np.zeros((len(left) + len(right), 2048), np.float32)
        block[rows[part], column[part] - at] = 1
        total += block[:len(left)] @ block[len(left):].T
    return total


def _links(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    both = _overlaps(left, right)
    sizes = np.add.outer([float(len(s)) for s in left], [float(len(s)) for s in right])
    return np.nonzero(100 * both >= percent * (sizes - both))


def _multiply(percent: int):
    """Links inside whole small clusters, or between two blocks of a large one, as a forest."""
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_numpy()
        cluster, block = table.column("cluster").to_numpy(), table.column("block").to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for c in table.column("shingles").chunks for s in c]
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        order = np.argsort(cluster, kind="stable")
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for own in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
            one, two = (own, own) if low == high else (own[block[own] == low], own[block[own] == high])
            i, j = _links([sets[k] for k in one], [sets[k] for k in two], percent)
            a.append(one[i])
            b.append(two[j])
        label = packed.local_components(np.concatenate(a), np.concatenate(b), len(ids))
        linked = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[label[linked]]})
    return run


def jaccard_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are similar.

    Two documents link when their Jaccard similarity is at least ``percent`` in a
    hundred.  Words end at white space, and A-Z count as a-z.  A text of fewer
    words than ``size`` has its whole sequence as its only shingle; a null or
    blank text has none and links with nothing.  Only columns ``doc_id`` and
    ``text`` are read.  A row with a null ``doc_id`` links with nothing.
    Returns, for each row, ``doc_id``, ``n_shingles`` and ``component_id``: the
    smallest doc_id reachable by links, itself included.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with Scratch(docs.sparkSession) as scratch:
        buckets = packed.bucket_count(docs)
        sets = scratch.keep(docs.mapInArrow(_describe(size), "doc_id long, n_shingles long, set_id long"), "sets")
        links = _set_links(docs, sets, scratch, buckets, size, percent)
        groups = connected_components(links, scratch)
        told = sets.where("n_shingles > 0 and doc_id is not null").join(
            groups, F.col("set_id") == F.col("node"), "left").select(
                "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("group"))
        least = told.groupBy("group").agg(F.min("doc_id").alias("component_id"))
        alone = sets.where("n_shingles = 0 or doc_id is null").select(
            "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
        return scratch.result(
            told.join(least, "group").select("doc_id", "n_shingles", "component_id").unionByName(alone))


def _set_links(docs: DataFrame, sets: DataFrame, scratch: Scratch, buckets: int, size: int,
               percent: int) -> DataFrame:
    """Edges ``a``, ``b`` between set ids that connect all sets linked by similarity."""
    known = docs.where("doc_id is not null")
    homes = buckets
    wanted = (known.mapInArrow(_send_smallest(size, percent, buckets), packed.SCHEMA)
              .groupBy("bucket").applyInArrow(_count_shared(homes), "home int, owners binary, hits binary")
              .groupBy("home").applyInArrow(_enough_shared(percent), "set_id long"))
    chosen = sets.where("doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).join(
        wanted, "set_id").select("doc_id")
    near = scratch.keep(known.join(chosen, "doc_id", "left_semi").mapInArrow(
        _full_sets(size), "set_id long, n long, shingles binary"), "near")
    volume = near.agg(F.sum("n")).first()[0] or 0
    buckets = 1 + volume // (2 << 20)
    sharing = (near.mapInArrow(_send_all(buckets), packed.SCHEMA)
               .groupBy("bucket").applyInArrow(_frequencies(buckets), packed.SCHEMA)
               .groupBy("bucket").applyInArrow(_rarest(percent, buckets), packed.SCHEMA)
               .groupBy("bucket").applyInArrow(_join_sharing, "a long, b long"))
    clusters = connected_components(sharing, scratch)
    weight = near.select("set_id", "n").join(clusters, F.col("set_id") == F.col("node")).groupBy("component").agg(
        F.greatest(F.ceil(F.sum("n") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_ROWS)).alias("blocks"))
    member = clusters.join(weight, "component").select(
        F.col("node").alias("set_id"), F.col("component").alias("cluster"), "blocks",
        F.pmod(F.xxhash64("node"), "blocks").alias("block"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(1 + volume // BLOCK_SHINGLES))) \
        .otherwise(F.col("cluster"))
    dealt = near.join(member, "set_id").withColumn("other", other).select(
        "set_id", "shingles", "cluster", "block", task.alias("task"),
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "blocks")
    return dealt.groupBy("task", "blocks", "low", "high").applyInArrow(_multiply(percent), "a long, b long")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return jaccard_components(spark.read.parquet(join_path(tables, "documents.parquet")))
