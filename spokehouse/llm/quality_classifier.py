"""Quality classifier: nearest neighbours vote in a latent-semantic space.

A text's terms are its pairs of adjacent characters and how its words follow each
other.  Weighted by rarity and projected on the main directions of a labelled
sample, they give each text a short vector.  The labelled vectors have a bounded
number, so they are broadcast, and every document is compared with all of them:
one exact product for each block of documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.hashing import WordHasher, mix, slices, text_bytes
from spokehouse.llm.training_rows import held_out, sampled
from spokehouse.session import join_path

SPACES = b" \t\n\v\f\r"

#: Entries for pairs of characters; a few more hold the patterns of words.
PAIRS, PATTERNS = 1024, 4

#: Labelled rows of each class that the model keeps, directions, and voters.
SAMPLE, DIRECTIONS, NEIGHBOURS = 2000, 48, 15


def _terms(part: pa.RecordBatch, hasher: WordHasher) -> np.ndarray:
    """Term counts of each text, damped by their logarithm and scaled to the text's length."""
    data, bounds = text_bytes(part.column("text"))
    data, n = data[bounds[0]:bounds[-1]].astype(np.uint32), len(part)
    bounds = bounds - bounds[0]
    size = np.diff(bounds)
    code = data.copy()
    code[:-1] |= data[1:] << 8
    table = (mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(PAIRS)).astype(np.int32)
    place = np.repeat(np.arange(n) * PAIRS, size)
    place += table[code]
    pairs = np.bincount(place, minlength=n * PAIRS).reshape(n, PAIRS)
    words, at = hasher.words(part.column("text"))
    owner, m = np.repeat(np.arange(n), np.diff(at)), np.maximum(1, np.diff(at))
    patterns = np.zeros((n, PATTERNS))
    for k, gap in enumerate((1, 2)):  # a word that comes again at once, or after one other
        again = (words[gap:] == words[:-gap]) & (owner[gap:] == owner[:-gap])
        patterns[:, k] = np.bincount(owner[gap:][again], minlength=n) / m
    _, first = np.unique(words ^ mix(owner.astype(np.uint64)), return_index=True)
    patterns[:, 2] = 1 - np.bincount(owner[first], minlength=n) / m
    patterns[:, 3] = (patterns[:, 2] > 0.6) & (m > 50)
    return np.hstack([np.log1p(1000 * pairs / np.maximum(1, size)[:, None]), 8 * patterns]).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(1e-9, np.linalg.norm(rows, axis=1, keepdims=True))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> dict[str, np.ndarray] | None:
    """Vectors of about ``sample`` labelled texts of each class, and how to make more like them.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with a null in either
    teach nothing.  Returns None if there is no labelled text.
    """
    labels = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    totals = dict(labels.groupBy("quality").count().collect())
    chosen = F.lit(False)
    for quality, total in totals.items():
        chosen = chosen | ((F.col("quality") == quality) & sampled(sample, total))

    def run(batches):
        hasher = WordHasher(SPACES, fold=True)
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                yield pa.RecordBatch.from_arrays(
                    [part.column("quality").cast(pa.int32()), pa.array([t.tobytes() for t in _terms(part, hasher)])],
                    names=["quality", "terms"])

    rows = docs.where(F.length("text") > 0).select("doc_id", "text").join(
        F.broadcast(labels.where(chosen)), "doc_id").select("text", "quality").mapInArrow(
            run, "quality int, terms binary").toPandas()  # bounded by ``sample``
    if not len(rows):
        return None
    rows = rows.sort_values(["quality", "terms"])
    terms = np.stack([np.frombuffer(t, np.float32) for t in rows["terms"]])
    rarity = np.log((1 + len(terms)) / (1 + (terms > 0).sum(0))) + 1
    weighted = _unit(terms * rarity)
    middle = weighted.mean(0)
    _, directions = np.linalg.eigh((weighted - middle).T @ (weighted - middle))
    project = directions[:, ::-1][:, :DIRECTIONS]
    return {"rarity": rarity.astype(np.float32), "middle": middle.astype(np.float32), "project": project.astype(np.float32),
            "vectors": _unit((weighted - middle) @ project).astype(np.float32), "label": rows["quality"].to_numpy(np.float32)}


def score(docs: DataFrame, model: dict[str, np.ndarray] | None, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Add ``score``: the share of label 1 among the nearest labelled texts, weighted by similarity.

    All columns of ``docs`` stay, but for one named ``score``, which is set.  A
    null or empty text scores 0.  Without a model every other text scores 0.5.
    """
    docs = docs.drop("score")
    schema = docs.withColumn("score", F.lit(0.0)).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        hasher, known = WordHasher(SPACES, fold=True), shared.value
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                result = np.full(len(part), 0.5)
                if known is not None:
                    vectors = _unit((_unit(_terms(part, hasher) * known["rarity"]) - known["middle"]) @ known["project"])
                    for a in range(0, len(part), 512):
                        near = vectors[a:a + 512] @ known["vectors"].T
                        k = min(neighbours, near.shape[1])
                        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
                        weight = np.maximum(1e-6, np.take_along_axis(near, best, 1))
                        result[a:a + 512] = (weight * known["label"][best]).sum(1) / weight.sum(1)
                result[np.diff(text_bytes(part.column("text"))[1]) == 0] = 0
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(result.clip(0, 1))], names=schema.names)

    return docs.mapInArrow(run, schema)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every text of ``documents``, learned from ``labels`` without the held-out quarter."""
    docs = spark.read.parquet(join_path(tables, "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(join_path(tables, "labels.parquet")).where(~held_out())
    return score(docs, fit(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
