"""Embedding near-dedup by range search in a flat, robustly pruned graph.

Vectors of one label are dealt to overlapping shards by their nearest pivots.  In
each shard close copies get one representative, and the graph joins these, so that
its edges lead between groups of copies however large they are.  Edges are pruned to
point in different directions, and the adjacency lists from all shards are united.
A search walks greedily from the shard's medoid towards its query, then expands the
range: it follows the edges of every representative that may stand for a vector
inside the radius.  Links are verified in double precision, and ``recall`` audits how
many are found.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.packed import local_components
from spokehouse.llm.training_rows import sampled
from spokehouse.operators.components import connected_components
from spokehouse.session import join_path
from spokehouse.sources.scratch import Scratch

#: Vectors for each pivot, most pivots of a label, and most vectors of a side of a shard.
PER_PIVOT, PIVOTS, SIDE = 500, 256, 1024

#: Most vectors of a shard that isn't cut into sides.  Pairs of sides compare the vectors of one side again and again,
#: so a pivot with about as many as expected, ``OVERLAP * PER_PIVOT``, stays whole.
WHOLE = 2560

#: Nearest pivots that a vector goes to.  With four, two vectors of 64 dimensions at a cosine of 0.93 share one in
#: 99 of 100 cases.
OVERLAP = 4

#: Cosine from which a representative stands for a vector.
COPY = 0.97

#: Edges of a representative, nearest ones considered for them, the slack of pruning, and edges that lead anywhere.
DEGREE, CONSIDERED, SLACK, FAR = 24, 96, 1.2, 4

#: Representatives that a greedy walk keeps in view.
BEAM = 12

#: Vectors whose links an audit counts one by one.
AUDITED = 200

_SHARD = ["label", "pivot", "low", "high"]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    vectors = np.stack([np.frombuffer(x.as_buffer(), np.float64) for c in column.chunks for x in c])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _valid(batches):
    """Finite vectors that aren't zero, as bytes."""
    for batch in batches:
        kept, data = [], []
        for i, vector in enumerate(batch.column("embedding")):
            if vector.is_valid and len(vector) and not vector.values.null_count:
                x = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                top = np.abs(x).max()
                if np.isfinite(top) and top > 0:
                    kept.append(i)
                    data.append((x / top).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id").take(pa.array(kept, pa.int64())), batch.column("label").take(pa.array(kept, pa.int64())),
             pa.array(data, pa.binary())], names=["vec_id", "label", "vector"])


def _nearest_pivots(pivots: dict):
    """The nearest pivots of each vector among those of its label and length."""
    def run(batches):
        for batch in batches:
            nearest = []
            for label, vector in zip(batch.column("label").to_pylist(), batch.column("vector")):
                data = np.frombuffer(vector.as_buffer(), np.float64)
                known = pivots.get((label, len(data)))
                order = np.argsort(-(known @ data), kind="stable")[:OVERLAP] if known is not None else np.zeros(1, np.int64)
                nearest.append(np.sort(len(data) * 1000 + order))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest, pa.list_(pa.int64()))],
                                             names=["vec_id", "label", "vector", "pivots"])
    return run


def _representatives(similar: np.ndarray) -> np.ndarray:
    """For each vector the one that stands for it: the first that is close enough and stands for itself."""
    of = np.full(len(similar), -1)
    for i in range(len(similar)):
        if of[i] < 0:
            of[(of < 0) & (similar[i] >= COPY)] = i
            of[i] = i
    return of


def _prune(similar: np.ndarray) -> np.ndarray:
    """Edges of each node: its nearest one, then those not much nearer to a chosen one, and a few that lead anywhere.

    -1 stands for no edge.
    """
    n = len(similar)
    k = min(CONSIDERED, n - 1)
    edges = np.full((n, DEGREE + FAR), -1)
    if k < 1:
        return edges
    apart = -similar
    np.fill_diagonal(apart, np.inf)
    near = np.sort(np.argpartition(apart, k - 1, axis=1)[:, :k], axis=1)
    near = np.take_along_axis(near, np.argsort(np.take_along_axis(apart, near, 1), axis=1, kind="stable"), 1)
    away = 1 + np.take_along_axis(apart, near, 1)   # half the squared distance
    open_, rows = np.ones((n, k), bool), np.arange(n)
    for d in range(DEGREE):
        pick = open_.argmax(1)
        live = open_[rows, pick]
        chosen = near[rows, pick]
        edges[live, d] = chosen[live]
        open_ &= SLACK ** 2 * (1 - similar[chosen[:, None], near]) > away
        open_[rows, pick] = False
    edges[:, DEGREE:] = np.random.default_rng(n).integers(0, n, (n, FAR))
    return edges


def _build(table: pa.Table) -> pa.Table:
    """Edges between the representatives of a shard, in both directions."""
    table = table.sort_by("vec_id")
    ids, vectors = table.column("vec_id").to_numpy(), _matrix(table.column("vector"))
    similar = vectors @ vectors.T
    nodes = np.unique(_representatives(similar))
    edges = _prune(similar[np.ix_(nodes, nodes)])
    row, column = np.nonzero(edges >= 0)
    a, b = ids[nodes[row]], ids[nodes[edges[row, column]]]
    return pa.table({"node": np.concatenate([a, b]), "near": np.concatenate([b, a])})


def _follow(nodes: np.ndarray, first: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every edge of ``nodes``: the place among them that it leaves from, and the node it leads to."""
    count = first[nodes + 1] - first[nodes]
    place = np.repeat(np.arange(len(nodes)), count)
    return place, target[np.arange(len(place)) + np.repeat(first[nodes] - np.cumsum(count) + count, count)]


def _search(similar: np.ndarray, first: np.ndarray, target: np.ndarray, start: np.ndarray, least: float) -> np.ndarray:
    """Which nodes of cosine ``least`` each query finds, by a walk from the medoid and by expanding the range.

    ``similar`` compares queries with nodes, ``first`` and ``target`` are the
    graph's edges as ``_edge_lists`` gives them, and ``start`` is a node close
    to each query.
    """
    (n, m), rows = similar.shape, np.arange(len(similar))
    seen = np.zeros((n, m), bool)
    medoid = int(similar.sum(0).argmax())
    seen[:, medoid] = seen[rows, start] = True
    view, score = np.full((n, BEAM), medoid), np.full((n, BEAM), -np.inf)
    score[:, 0] = similar[:, medoid]
    unread = np.isfinite(score)
    while unread.any():
        live = np.flatnonzero(unread.any(1))
        pick = np.where(unread[live], score[live], -np.inf).argmax(1)
        unread[live, pick] = False
        place, found = _follow(view[live, pick], first, target)
        query = live[place]
        new = ~seen[query, found]
        query, found = query[new], found[new]
        seen[query, found] = True
        value = similar[query, found]
        better = value > score.min(1)[query]
        query, found, value = query[better], found[better], value[better]
        if len(query):
            told, count = np.unique(query, return_counts=True)
            row, column = np.repeat(np.arange(len(told)), count), np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count)
            nodes, scores = np.full((len(told), count.max()), medoid), np.full((len(told), count.max()), -np.inf)
            nodes[row, column], scores[row, column] = found, value
            scores = np.hstack([score[told], scores])
            best = np.argpartition(-scores, BEAM - 1, axis=1)[:, :BEAM]
            score[told] = np.take_along_axis(scores, best, 1)
            view[told] = np.take_along_axis(np.hstack([view[told], nodes]), best, 1)
            unread[told] = np.take_along_axis(np.hstack([unread[told], np.isfinite(scores[:, BEAM:])]), best, 1)
    near_enough = similar >= least
    inside = seen & near_enough
    for some in range(0, n, 32):  # a few queries at a time bound the memory of a dense group
        own, near = inside[some:some + 32], near_enough[some:some + 32]
        query, node = np.nonzero(own)
        while len(query):
            place, found = _follow(node, first, target)
            query = query[place]
            new = near[query, found] & ~own[query, found]
            query, node = np.divmod(np.unique(query[new] * m + found[new]), m)
            own[query, node] = True
    return inside


def _edge_lists(source: np.ndarray, target: np.ndarray, m: int) -> tuple[np.ndarray, np.ndarray]:
    """The edges of ``m`` nodes one after another: where each node's begin, and what they lead to."""
    source, target = np.divmod(np.unique(source * m + target), m)
    return np.concatenate([[0], np.cumsum(np.bincount(source, minlength=m))]), target


def _link(least: float):
    """Links of a shard's vectors: how many each has, and a forest that connects them."""
    wide = math.cos(min(math.pi, math.acos(least) + math.acos(COPY)))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        ids, vectors = table.column("vec_id").to_numpy(), _matrix(table.column("vector"))
        similar = vectors @ vectors.T
        nodes, own = np.unique(_representatives(similar), return_inverse=True)
        lists = table.column("near").combine_chunks()
        near = lists.flatten().to_numpy()
        source = np.repeat(np.arange(len(ids)), lists.value_lengths().fill_null(0).to_numpy())
        place = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
        here = ids[place] == near
        edges = _edge_lists(own[source[here]], own[place[here]], len(nodes))
        inside = _search(similar[:, nodes], *edges, own, wide)[:, own] & (similar >= least)
        np.fill_diagonal(inside, False)
        linked = np.flatnonzero(inside.any(0) | inside.any(1))
        ids, inside = ids[linked], inside[np.ix_(linked, linked)]
        inside |= inside.T
        # Two vectors may share several shards; only the first one counts their link.
        pivot, low, high = (table.column(c)[0].as_py() for c in ("pivot", "low", "high"))
        pivots = np.array(table.column("pivots").to_pylist())[linked]
        earlier = np.unique(pivots[pivots < pivot])
        member = (pivots[:, :, None] == earlier).any(1).astype(np.float32)
        inside &= member @ member.T == 0
        side = table.column("side").to_numpy()[linked]
        if low != high:
            inside &= side[:, None] != side[None, :]
        a, b = np.nonzero(inside)
        label = local_components(a, b, len(ids))
        links = inside.sum(1)
        told = np.flatnonzero(links)
        return pa.table({"vec_id": ids[told], "linked": links[told].astype(np.int64), "root": ids[label[told]]})
    return run


def _rows(vectors: DataFrame) -> DataFrame:
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("long").alias("label"))


def _usable(rows: DataFrame) -> DataFrame:
    return rows.where("vec_id is not null and label is not null").mapInArrow(_valid, "vec_id long, label long, vector binary")


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least``.

    Reads ``vec_id``, ``embedding`` and ``label``.  Vectors that are null, zero or
    hold a null or non-finite component, and rows with a null label or id, link
    with nothing; so do vectors of different length.  Every link reported is right;
    ``recall`` tells how many are found.  Returns for each row
    ``vec_id``, ``n_links``, ``component_id`` (the smallest vec_id reachable) and
    ``kept`` (whether that is its own).  An id is expected once.
    """
    rows = _rows(vectors)
    with Scratch(vectors.sparkSession) as scratch:
        valid = scratch.keep(_usable(rows), "valid")
        sharded = scratch.keep(_shards(valid), "shards")
        graph = sharded.groupBy(*_SHARD).applyInArrow(_build, "node long, near long").groupBy("node").agg(
            F.collect_set("near").alias("near"))
        links = scratch.keep(sharded.join(graph, F.col("vec_id") == F.col("node"), "left").groupBy(*_SHARD).applyInArrow(
            _link(least), "vec_id long, linked long, root long"), "links")
        groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")), scratch)
        total = links.groupBy("vec_id").agg(F.sum("linked").alias("n_links"))
        component = F.coalesce("component", "vec_id")
        return scratch.result(rows.select("vec_id").join(total, "vec_id", "left").join(
            groups, F.col("vec_id") == F.col("node"), "left").select(
                "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                (F.col("vec_id") == component).alias("kept")))


def recall(vectors: DataFrame, found: DataFrame, least: float = 0.93, audited: int = AUDITED) -> float:
    """Share of the links of about ``audited`` vectors that ``found`` has; 1 if they have none.

    ``found`` is what ``near_duplicate_vectors`` returned for ``vectors``.  Each
    audited vector is compared with every other one of its label.
    """
    valid = _usable(_rows(vectors))
    chosen = valid.where(sampled(audited, valid.count(), "vec_id")).collect()  # about ``audited`` rows
    groups: dict = {}
    for r in chosen:
        groups.setdefault((r.label, len(r.vector) // 8), []).append((r.vec_id, np.frombuffer(bytes(r.vector), np.float64)))
    known = {key: (np.array([i for i, _ in own]), np.stack([x / np.linalg.norm(x) for _, x in own]))
             for key, own in groups.items()}

    def run(batches):
        for batch in batches:
            links = 0
            for i, label, vector in zip(*(batch.column(c) for c in ("vec_id", "label", "vector"))):
                data = np.frombuffer(vector.as_buffer(), np.float64)
                ids, others = known.get((label.as_py(), len(data)), (np.zeros(0), np.zeros((0, len(data)))))
                links += int(((others @ data >= least * np.linalg.norm(data)) & (ids != i.as_py())).sum())
            yield pa.RecordBatch.from_arrays([pa.array([links], pa.int64())], names=["links"])

    real = valid.mapInArrow(run, "links long").agg(F.sum("links")).first()[0]
    told = found.where(F.col("vec_id").isin([r.vec_id for r in chosen])).agg(F.sum("n_links")).first()[0]
    return told / real if real else 1.0


def _shards(valid: DataFrame) -> DataFrame:
    """Every vector once for each shard it belongs to; a crowded pivot is cut into pairs of sides."""
    pivots: dict = {}
    length = (F.octet_length("vector") / 8).cast("long").alias("length")
    for label, size, total in valid.groupBy("label", length).count().collect():  # one row for each label
        wanted = min(PIVOTS, math.ceil(total / PER_PIVOT))
        if wanted > 1:
            chosen = valid.where((F.col("label") == label) & (F.octet_length("vector") == 8 * size)).where(
                sampled(4 * wanted + 16, total, "vec_id")).orderBy(F.xxhash64("vec_id", F.lit(7)), "vec_id").limit(
                    wanted).select("vector").collect()  # fewer pivots than wanted would mean crowded ones
            if len(chosen) > 1:
                known = np.stack([np.frombuffer(bytes(r.vector), np.float64) for r in chosen])
                pivots[label, size] = known / np.linalg.norm(known, axis=1, keepdims=True)
    placed = valid.mapInArrow(_nearest_pivots(pivots), "vec_id long, label long, vector binary, pivots array<long>")
    dealt = placed.withColumn("pivot", F.explode("pivots"))
    crowd = dealt.groupBy("label", "pivot").agg(
        F.when(F.count("*") > WHOLE, F.ceil(F.count("*") / SIDE)).otherwise(F.lit(1).cast("long")).alias("sides"))
    dealt = dealt.join(F.broadcast(crowd), ["label", "pivot"])  # at most a few hundred rows for each label
    side = F.pmod(F.xxhash64("vec_id"), F.col("sides")).alias("side")
    return dealt.select("*", side).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1))).select(
            "vec_id", "vector", "pivots", "label", "pivot", "side",
            F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))


def duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicates among all ``embeddings``."""
    return near_duplicate_vectors(spark.read.parquet(join_path(tables, "embeddings.parquet")))
