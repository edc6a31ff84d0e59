"""Document and vector duplicates against brute force."""

import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from spokehouse.llm.embedding_dedup import OVERLAP, _rows, _shards, _usable, near_duplicate_vectors, recall
from spokehouse.llm.jaccard_join import jaccard_components
from spokehouse.llm.substring_dedup import remove_repeated_passages
from spokehouse.operators.components import connected_components
from spokehouse.sources.scratch import Scratch


def components(nodes, edges):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    return label


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_jaccard_components_match_all_pairs(docs, texts):
    sets = {i: shingles(text) for i, text, *_ in texts}
    edges = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    label = components(sets, edges)
    assert {tuple(r) for r in jaccard_components(docs).collect()} == {(i, len(sets[i]), label[i]) for i in sets}


def test_jaccard_components_of_odd_tables(spark, no_docs):
    assert jaccard_components(no_docs).count() == 0
    rows = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (9, "A b  c")], "doc_id long, text string")
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in jaccard_components(rows).collect()) == [
        (-1, -1), (4, 4), (4, 4), (9, 4)]


def test_repeated_passages_match_a_plain_scan(docs, texts, no_docs):
    first, kept = {}, {}
    for i, text, *_ in texts:
        words = re.findall(r"[^ \t-\r]+", text or "")
        gone = set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k:k + 13]), i) < i:
                gone |= set(range(k, k + 13))
        kept[i] = len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)
    found = remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == kept
    assert all(sum(f.stop - f.start for f in r.factors) == r.n_removed for r in found)
    words = {i: re.findall(r"[^ \t-\r]+", text or "") for i, text, *_ in texts}
    factors = [(r.doc_id, f) for r in found for f in r.factors]
    assert factors and all(f.source < i for i, f in factors)
    assert all(words[i][f.start:f.stop] == words[f.source][f.source_start:][:f.stop - f.start] for i, f in factors)
    assert remove_repeated_passages(no_docs).count() == 0


def test_passages_across_factor_boundaries(spark):
    a, b = [f"a{i}" for i in range(30)], [f"b{i}" for i in range(30)]
    rows = [(1, " ".join(a)), (2, " ".join(b)), (3, " ".join(a[20:] + b[:10])), (5, " ".join(["x"] + a + b + ["y"])),
            (5, " ".join(["x"] + a + b + ["y"])), (7, " ".join(a[:12] + b[:12]))]
    for parts in (1, 6):  # factored within one task, and through the index of the corpus
        found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(parts))
        found = {r.doc_id: r for r in found.collect()}
        assert {i: r.text for i, r in found.items() if i > 3} == {5: "x y", 7: rows[5][1]}
        # The windows over the seam of documents 1 and 2 occur in document 3 alone.
        assert [tuple(f) for f in found[5].factors] == [(1, 31, 1, 0), (31, 41, 3, 10), (41, 61, 2, 10)]


def test_vectors_link_within_labels(spark):
    pick = random.Random(3)
    rows = []
    for i in range(300):
        base = [pick.gauss(0, 1) for _ in range(8)] if i % 3 == 0 else rows[-1][1]
        rows.append((i, [x + pick.gauss(0, 0.12) for x in base], pick.choice([1, 2])))
    rows += [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] + [1.0] * 7, 1), (903, rows[0][1], None),
             (904, [None] + [1.0] * 7, 1), (905, rows[0][1][:5], 1), (906, [float("inf")] * 8, 2), (907, [], 2)]
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))
    edges = [(a[0], b[0]) for a in rows[:300] for b in rows[:300] if a[0] < b[0] and a[2] == b[2] and cosine(a[1], b[1]) >= 0.93]
    label = components([r[0] for r in rows], edges)
    links = {i: sum(i in e for e in edges) for i in label}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in near_duplicate_vectors(frame).collect()}
    assert set(found) == set(label)
    assert all(found[i].n_links <= links[i] for i in label)
    assert sum(r.n_links for r in found.values()) >= 0.9 * sum(links.values())
    assert sum(found[i].component_id == label[i] for i in label) >= 0.95 * len(label)
    assert near_duplicate_vectors(frame.limit(0)).count() == 0


def test_large_groups_of_copies_keep_their_links(spark):
    # Eight groups of 120 copies; vectors of two groups have a cosine of 0.95.
    rows = [(i, [0.95 ** 0.5] + [0.05 ** 0.5 * (k == i % 8) for k in range(8)], 1) for i in range(960)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = near_duplicate_vectors(frame.limit(480))
    assert {(r.n_links, r.component_id) for r in found.collect()} == {(479, 0)}
    found = near_duplicate_vectors(frame)
    assert {r.component_id for r in found.collect()} == {0}
    assert recall(frame, found) > 0.99
    assert recall(frame, found.withColumn("n_links", F.lit(119))) < 0.2


def test_noisy_groups_across_many_shards_keep_their_links(spark):
    # Groups of 1 to 300 vectors around made-up centres, most of their cosines between 0.9 and 0.99.
    pick = np.random.default_rng(4)
    rows = []
    for size in [300, 150, 40] + [5] * 300 + [1] * 1500:
        centre = pick.normal(size=32)
        rows += [(centre + pick.normal(size=32) * pick.choice([0.1, 0.25])).tolist() for _ in range(size)]
    frame = spark.createDataFrame([(i, x, 3) for i, x in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    found = near_duplicate_vectors(frame)
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93).sum(1) - 1
    counted = np.array([r.n_links for r in found.orderBy("vec_id").collect()])
    assert (counted <= links).all() and counted.sum() >= 0.95 * links.sum() > 0
    assert recall(frame, found) >= 0.9


def test_vectors_of_ordinary_pivots_are_compared_once_for_each_pivot(spark):
    # 4,000 vectors made up for the test: eight pivots with about 2,000 vectors each.
    pick = np.random.default_rng(5)
    frame = spark.createDataFrame([(i, x.tolist(), 1) for i, x in enumerate(pick.normal(size=(4000, 16)))],
                                  "vec_id long, embedding array<double>, label int")
    shards = _shards(_usable(_rows(frame))).groupBy("pivot").agg(
        F.count("*").alias("rows"), F.count_distinct("vec_id").alias("vectors")).collect()
    assert sum(r.vectors for r in shards) == 4000 * OVERLAP
    assert len(shards) == 8
    assert sum(r.rows == r.vectors for r in shards) >= 6


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, 9), (9, 9), (8, 7)]
    with Scratch(spark) as scratch:
        found = connected_components(spark.createDataFrame(edges, "a long, b long"), scratch).collect()
    assert {(r.node, r.component) for r in found} == {(i, 100) for i in range(100, 161)} | {(7, 7), (8, 7), (9, 7)}
