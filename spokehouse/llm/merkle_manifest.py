"""Merkle manifest of a table: one digest for all rows, and a proof for each of them.

Each row is a leaf of its group's tree, and the groups' roots are the leaves of one
tree above them.  The manifest is a table of records that lead from a digest to what
lies below it, several levels at a time, so records are found by content alone and
equal subtrees share one.  Proofs descend from the root: the requests for leaves are
gathered by the digits of their ranks, each record on the way is read once for all
requests below it, and gives the segment of their paths that passes through it, made
of the children not taken.  Segments in reverse order lead from the leaf to the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.sources.scratch import Scratch
from spokehouse.operators.keys import assign_dense_key
from spokehouse.session import join_path

#: Most leaves below one record.
RECORD_LEAVES = 256

STEP = "struct<before:string,after:string>"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of some strings, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value as text that no other value has: its length in bytes and itself, or ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _parents(nodes: Column, fanout: int) -> Column:
    starts = F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(fanout))
    return F.transform(starts, lambda i: digest(F.array_join(F.slice(nodes, i + 1, fanout), "")))


def _levels_below(fanout: int) -> int:
    levels = 1
    while fanout ** (levels + 1) <= RECORD_LEAVES:
        levels += 1
    return levels


def build(leaves: DataFrame, scratch: Scratch, fanout: int = 2) -> DataFrame:
    """Store the trees over ``leaves``: ``tree``, ``rank`` from 0, ``last`` rank of the tree, ``digest``.

    While a tree has several nodes, every ``fanout`` consecutive ones become their
    digest; the last run may be shorter.  Returns the records: ``tree``, ``height``
    above the leaves in records, ``rank`` there, ``last`` rank there, ``digest``,
    and ``levels``, the nodes below the digest from the lowest level up to itself.
    """
    below = _levels_below(fanout)
    each = fanout ** below
    most, nodes, records = leaves.agg(F.max("last")).first()[0], leaves, None
    height = 0
    while height == 0 or most > 0:
        height, most = height + 1, (most or 0) // each
        blocks = nodes.groupBy("tree", F.floor(F.col("rank") / each).alias("rank"), F.floor(F.col("last") / each).alias("last")) \
            .agg(F.array(F.transform(F.array_sort(F.collect_list(F.struct(F.col("rank").alias("at"), "digest"))),
                                     lambda node: node["digest"])).alias("leaves"))
        top = lambda levels: F.element_at(levels, -1)
        grow = lambda levels, _: F.when((F.size(top(levels)) == 1) & (F.col("last") == 0), levels).otherwise(
            F.concat(levels, F.array(_parents(top(levels), fanout))))
        levels = F.aggregate(F.sequence(F.lit(1), F.lit(below)), F.col("leaves"), grow)
        made = scratch.keep(blocks.select("tree", F.lit(height).alias("height"), "rank", "last", levels.alias("levels")).select(
            "*", F.element_at("levels", -1)[0].alias("digest")), "records")
        nodes = made.where("last > 0").select("tree", "rank", "last", "digest")
        records = made if records is None else records.union(made)
    return records


def roots(records: DataFrame) -> DataFrame:
    """The root of each tree: ``tree``, ``height``, ``digest``."""
    return records.where("last = 0").select("tree", "height", "digest")


def find_paths(records: DataFrame, starts: DataFrame, requests: DataFrame, highest: int, fanout: int = 2) -> DataFrame:
    """Add ``path`` to ``requests`` for leaves: the siblings on the way from each leaf to the root.

    ``requests`` has ``tree``, ``rank`` and any other columns but ``path``; a leaf
    is asked for once.  ``starts`` are the ``roots`` to descend from, and may bring
    a ``path`` of their own, from there upwards.  A step of a path holds the digests
    ``before`` and ``after`` the node at that level, each empty if there are none.
    """
    each = fanout ** _levels_below(fanout)
    nothing = F.array().cast(f"array<{STEP}>")
    at = starts.select("tree", "height", F.lit(0).cast("long").alias("rank"), "digest",
                       F.array(F.col("path") if "path" in starts.columns else nothing).alias("segments"))
    stored = records.select("digest", "levels").groupBy("digest").agg(F.first("levels").alias("levels"))
    own, paths = F.struct(*(c for c in requests.columns if c not in ("tree", "rank"))), None
    for height in range(highest, 0, -1):
        ranks = F.floor(F.col("rank") / each ** (height - 1))
        asked = requests.select("tree", ranks.alias("rank"), own.alias("own")) if height == 1 else \
            requests.select("tree", ranks.alias("rank"), F.lit(None).alias("own")).distinct()
        asked = asked.groupBy("tree", F.floor(F.col("rank") / each).alias("rank")).agg(
            F.collect_list(F.struct((F.col("rank") % each).alias("digit"), "own")).alias("asked"))
        here = at.where(F.col("height") == height).join(stored, "digest").join(asked, ["tree", "rank"])
        reached = here.select("tree", "rank", "segments", "levels", F.explode(F.transform("asked", lambda ask: F.struct(
            ask["digit"].alias("digit"), ask["own"].alias("own"), F.element_at("levels", 1)[ask["digit"].cast("int")].alias("digest"),
            _segment(F.col("levels"), ask["digit"], fanout).alias("segment")))).alias("to"))
        reached = reached.select("tree", (F.col("rank") * each + F.col("to.digit")).alias("rank"), "to.digest", "to.own",
                                 F.concat("segments", F.array("to.segment")).alias("segments"))
        if height == 1:
            return reached.select("tree", "rank", "own.*", F.flatten(F.reverse("segments")).alias("path"))
        at = at.where(F.col("height") < height).union(
            reached.select("tree", F.lit(height - 1), "rank", "digest", "segments"))
    return paths


def _segment(levels: Column, digit: Column, fanout: int) -> Column:
    """The siblings on the way from a record's leaf up to its digest."""
    def step(nodes: Column, level: Column) -> Column:
        place = F.floor(digit / F.pow(F.lit(fanout), level)).cast("int")
        first = place - place % fanout
        return F.struct(F.array_join(F.slice(nodes, first + 1, place - first), "").alias("before"),
                        F.array_join(F.slice(nodes, place + 2, first + fanout - 1 - place), "").alias("after"))
    return F.transform(F.slice(levels, 1, F.size(levels) - 1), step)


def fold(leaf: str, path: str) -> Column:
    """The root that a leaf has according to a path."""
    return F.aggregate(F.col(path), F.col(leaf), lambda node, step: digest(step["before"], node, step["after"]))


def build_manifest(leaves: DataFrame, scratch: Scratch, fanout: int = 2) -> DataFrame:
    """Prove every leaf: adds ``subroot``, ``root`` and ``path`` to the leaves.

    ``leaves`` has a ``part``, whose leaves form a tree of their own, a ``key`` that
    orders them, a ``leaf`` digest, and any other columns but ``tree``, ``rank``,
    ``last`` and ``own``.  Parts are ordered as Spark orders them, null first.
    Leaves with equal keys are ordered by digest.  A table without rows has no root.
    """
    order = [F.col("part").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("leaf").asc()]
    numbered = scratch.keep(assign_dense_key(leaves.withColumn("tree", field(F.col("part"))), order, "number"), "leaves")
    spans = numbered.groupBy("tree").agg(F.min("number").alias("first"), (F.max("number") - F.min("number")).alias("last"))
    ranked = numbered.join(spans, "tree").withColumn("rank", F.col("number") - F.col("first")).drop("number", "first")
    records = build(ranked.select("tree", "rank", "last", F.col("leaf").alias("digest")), scratch, fanout)
    parts = assign_dense_key(roots(records).join(spans.select("tree", "first"), "tree"), [F.col("first")], "number")
    count = parts.count()
    parts = scratch.keep(parts.select(F.col("tree").alias("below"), F.col("height").alias("below_height"), F.col("digest").alias("subroot"),
                                      F.lit("").alias("tree"), (F.col("number") - 1).alias("rank")), "parts")
    above = build(parts.select("tree", "rank", F.lit(count - 1).cast("long").alias("last"), F.col("subroot").alias("digest")), scratch, fanout)
    top = roots(above)
    height = lambda starts: starts.agg(F.max("height")).first()[0] or 1
    starts = scratch.keep(find_paths(above, top, parts, height(top), fanout).join(
        top.select("tree", F.col("digest").alias("root")), "tree").select(
            F.col("below").alias("tree"), F.col("below_height").alias("height"), F.col("subroot").alias("digest"), "root", "path"), "starts")
    found = find_paths(records, starts, ranked.drop("last"), height(starts), fanout)
    return found.join(starts.select("tree", F.col("digest").alias("subroot"), "root"), "tree").drop("tree", "rank")


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Leaf, roots and proof of each row of ``documents``, and whether a tampered copy of the rows still verifies."""
    docs = spark.read.parquet(join_path(tables, "documents.parquet"))
    row = lambda n_chars: digest(*(field(c) for c in (F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))))
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = docs.select(F.col("lang").alias("part"), F.col("doc_id").alias("key"), row(F.col("n_chars")).alias("leaf"),
                         F.when(tampered, row(F.col("n_chars") + 1)).alias("claimed"))
    with Scratch(spark) as scratch:
        found = build_manifest(leaves, scratch).withColumn("claimed", F.coalesce("claimed", "leaf"))
        siblings = F.transform("path", lambda step: F.concat(step["before"], step["after"]))
        return scratch.result(found.select(
            F.col("key").alias("doc_id"), "leaf", "subroot", "root", digest(F.array_join(siblings, "")).alias("proof_sha256"),
            fold("claimed", "path").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root")))
