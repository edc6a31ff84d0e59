"""The manifest against trees built one node at a time."""

import hashlib
import os
import zlib

import pytest
from pyspark.sql import functions as F

from spokehouse.llm import merkle_manifest
from spokehouse.llm.merkle_manifest import build_manifest, document_manifest, fold
from spokehouse.sources.scratch import Scratch


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes, fanout):
    """The root, and for each leaf its siblings before and after it, from the lowest level up."""
    paths, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(above):
            first = at - at % fanout
            paths[leaf].append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + fanout])))
            above[leaf] = at // fanout
        nodes = [sha(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


def expected(leaves, fanout):
    parts = sorted({p for p, _, _ in leaves}, key=lambda p: (p is not None, (p or "").encode()))
    own = {p: sorted(((k is not None, k or 0, leaf) for q, k, leaf in leaves if q == p)) for p in parts}
    trees = {p: tree([leaf for *_, leaf in own[p]], fanout) for p in parts}
    root, above = tree([trees[p][0] for p in parts], fanout)
    return sorted((str(p), str(k if known else None), leaf, trees[p][0], root, path + above[i]) for i, p in enumerate(parts)
                  for (known, k, leaf), path in zip(own[p], trees[p][1]))


@pytest.mark.parametrize("fanout, most", [(2, 4), (3, 9), (2, 256)])
def test_proofs_equal_plain_trees(spark, monkeypatch, fanout, most):
    monkeypatch.setattr(merkle_manifest, "RECORD_LEAVES", most)
    leaves = [(part, k, sha(str(part), str(k))) for part, n in (("en", 70), ("de", 16), ("é", 5), (None, 3), ("", 1), ("z", 17))
              for k in range(n)] + [("de", None, sha("x")), ("de", 3, sha("y")), ("de", 3, sha("y"))]
    rows = spark.createDataFrame([(*leaf, 1) for leaf in leaves], "part string, key long, leaf string, path_ int")
    with Scratch(spark) as scratch:
        found = build_manifest(rows.repartition(3), scratch, fanout).withColumn("folded", fold("leaf", "path")).collect()
    assert sorted((str(r.part), str(r.key), r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in found) == expected(leaves, fanout)
    assert all(r.folded == r.root and r.path_ == 1 for r in found)


def test_tampered_documents_fail(spark, scratch):
    rows = [(i, None if i % 5 == 0 else f"s{i % 3}", [None, "en", "de"][i % 3], None if i % 4 == 0 else i, None if i % 9 == 0 else "é" * i)
            for i in range(60)]
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, "documents.parquet"))
    found = {r.doc_id: r for r in document_manifest(spark, scratch).collect()}
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {row[0]: (row[2], row[0], sha(*map(value, row))) for row in rows}
    for _, key, leaf, subroot, root, path in expected(leaves.values(), 2):
        row, got = rows[int(key)], found[int(key)]
        changed = zlib.crc32(key.encode()) % 7 == 0 and row[3] is not None
        node = sha(*map(value, (*row[:3], row[3] + 1, row[4]))) if changed else leaf
        for before, after in path:
            node = sha(before, node, after)
        assert tuple(got)[1:] == (leaf, subroot, root, sha(*(b + a for b, a in path)), node, not changed)
    assert len(found) == 60 and any(not r.verified for r in found.values())


def test_a_table_without_rows(spark, scratch):
    spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string").write.parquet(
        os.path.join(scratch, "documents.parquet"))
    assert document_manifest(spark, scratch).where(F.col("root").isNotNull()).count() == 0
