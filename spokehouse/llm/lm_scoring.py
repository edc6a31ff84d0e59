"""LM scoring: cross-entropy difference between a target and a background model.

Both are bigram models over one shared vocabulary, and know every word and word
pair of the corpus.  No task holds all their counts: these are cut by ranges of
hashed keys.  The texts are dealt to homes.  A home sends each of its keys once to
the key's range, with its own counts, and the range answers with the corpus's
counts, from which the home scores its texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm import packed
from spokehouse.llm.hashing import WordHasher, mix
from spokehouse.session import join_path

SPACES = b" \t\n\v\f\r"

#: Bytes of a key or count. A key's lowest bit tells pairs (1) from words (0).
NUMBER_BYTES = 6

#: Weight of the shorter context in each estimate, in counts of the background.
PRIOR = 20.0

COUNTS = "home int, bucket int, keys binary, background binary, target binary"
ANSWERS = "home int, bucket int, background binary, target binary, totals array<double>"
OUTPUT = "doc_id long, n_words long, target_loss double, background_loss double, score double"


class _Texts:
    """The words of a home's texts, and its keys: sorted, each once.

    ``word`` has the place of each word's key, and ``pair`` that of each pair's.
    ``inner`` tells which words have one before them in their text, and so a pair.
    """

    def __init__(self, texts: pa.ChunkedArray):
        words, at = WordHasher(SPACES, fold=True).words(texts)
        self.n = np.diff(at)
        self.owner = np.repeat(np.arange(len(self.n)), self.n)
        self.inner = np.ones(len(words), bool)
        self.inner[at[:-1][self.n > 0]] = False
        before = np.zeros_like(words)
        before[1:] = words[:-1]
        short = np.uint64((1 << 8 * NUMBER_BYTES) - 2)
        pairs = mix(before * np.uint64(3) + words)[self.inner] & short | np.uint64(1)
        self.keys, place = np.unique(np.concatenate([words & short, pairs]), return_inverse=True)
        self.word, self.pair = place[:len(words)], place[len(words):]

    def count(self, own: np.ndarray) -> np.ndarray:
        """How often each key occurs in the texts that ``own`` marks."""
        own = own[self.owner]
        return np.bincount(self.word[own], minlength=len(self.keys)) + np.bincount(
            self.pair[own[self.inner]], minlength=len(self.keys))


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers with their lowest bytes first, then the next: small or sorted ones compress well so."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :NUMBER_BYTES].T.tobytes()


def _unpack(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The numbers of each row of a column."""
    found = []
    for chunk in column.chunks:
        for row in chunk:
            data = np.frombuffer(row.as_buffer(), np.uint8).reshape(NUMBER_BYTES, -1)
            wide = np.zeros((data.shape[1], 8), np.uint8)
            wide[:, :NUMBER_BYTES] = data.T
            found.append(wide.view("<u8")[:, 0])
    return found


def _count(buckets: int):
    """A home's keys and its counts of them, one row for each range of keys."""
    def run(docs: pa.Table, target: pa.Table) -> pa.Table:
        rows: list[list] = [[], [], [], [], []]
        if len(docs):
            texts = _Texts(docs.column("text"))
            counted = docs.column("counted").to_numpy()
            wanted = pc.is_in(docs.column("doc_id"), value_set=target.column("doc_id").combine_chunks()).to_numpy()
            own = [texts.keys, texts.count(counted), texts.count(counted & wanted)]
            bucket = (texts.keys >> np.uint64(8 * NUMBER_BYTES - 32)) * np.uint64(buckets) >> np.uint64(32)
            at = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
            rows = [[docs.column("home")[0].as_py()] * buckets, list(range(buckets)),
                    *([_pack(x[a:b]) for a, b in zip(at[:-1], at[1:])] for x in own)]
        return pa.table([pa.array(c, t) for c, t in zip(rows, [pa.int32()] * 2 + [pa.binary()] * 3)],
                        names=["home", "bucket", "keys", "background", "target"])
    return run


def _total(table: pa.Table) -> pa.Table:
    """The corpus's counts of a range's keys, for each home in the order in which it sent them.

    ``totals`` are sums over the range: words of the background and of the target,
    and different words.  Every home gets them from every range.
    """
    keys = _unpack(table.column("keys"))
    at = np.cumsum([len(k) for k in keys])[:-1]
    keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    background, target = (np.bincount(inverse, np.concatenate(_unpack(table.column(c))), len(keys))
                          for c in ("background", "target"))
    word = keys & np.uint64(1) == 0
    totals = [float(background[word].sum()), float(target[word].sum()), float((background[word] > 0).sum())]
    answers = [pa.array([_pack(x) for x in np.split(counts[inverse], at)], pa.binary()) for counts in (background, target)]
    return pa.table([table.column("home"), table.column("bucket"), *answers,
                     pa.array([totals] * len(table), pa.list_(pa.float64()))],
                    names=["home", "bucket", "background", "target", "totals"])


def _losses(texts: _Texts, counts: list[np.ndarray], totals: np.ndarray) -> list[np.ndarray]:
    """Each word's loss in nats under both models, given the word before it.

    A background count is taken as one less than it is, so that a word which only
    the text being scored has is as new to the models as if they had not seen that
    text.  The target's counts and all smoothing follow in proportion to its size:
    what neither model has seen is as likely in both.
    """
    losses = []
    for k in range(2):
        share = (totals[k] + 1) / (totals[0] + 1)
        known = np.maximum(0, np.minimum(counts[0] - 1.0, counts[k] - share))
        single, both, context = known[texts.word], np.zeros(len(texts.word)), np.zeros(len(texts.word))
        chance = (single + share) / (totals[k] + share * (totals[2] + 1))
        both[texts.inner] = known[texts.pair]
        context[1:] = single[:-1]
        context[~texts.inner] = 0
        losses.append(-np.log((np.minimum(both, context) + share * PRIOR * chance) / (context + share * PRIOR)))
    return losses


def _score(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Mean losses of a home's texts."""
    texts = _Texts(docs.column("text"))
    order = np.argsort(answers.column("bucket").to_numpy())
    counts = []
    for name in ("background", "target"):
        parts = _unpack(answers.column(name))
        counts.append(np.concatenate([parts[i] for i in order]))
    totals = np.sum(answers.column("totals").to_pylist(), axis=0)
    background, target = (np.bincount(texts.owner, loss, len(texts.n)) / np.maximum(texts.n, 1)
                          for loss in _losses(texts, counts, totals))
    return pa.table([docs.column("doc_id"), pa.array(texts.n, pa.int64()), *(
        pa.array(x, pa.float64(), mask=texts.n == 0) for x in (target, background, target - background))],
        names=["doc_id", "n_words", "target_loss", "background_loss", "score"]).filter(docs.column("scored"))


def score_documents(docs: DataFrame, target: DataFrame, corpus: DataFrame | None = None) -> DataFrame:
    """Mean loss of each text under both models; ``score`` is target minus background.

    A low score marks text that resembles the target more than the corpus at
    large.  The background model learns from every row of ``corpus``, which is
    ``docs`` unless given, and the target model from those whose ``doc_id`` is in
    ``target``.  Words end at white space, and A-Z count as a-z.  Only ``doc_id``
    and ``text`` are read; a text without words, or null, has losses and score null.
    """
    def rows(own: DataFrame, scored: bool, counted: bool) -> DataFrame:
        return own.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                          F.lit(scored).alias("scored"), F.lit(counted).alias("counted"))

    texts = rows(docs, True, True) if corpus is None else rows(docs, True, False).union(rows(corpus, False, True))
    buckets = packed.bucket_count(texts)

    def home(*of: str | Column) -> Column:  # smaller than a bucket, as it holds texts besides keys
        return F.pmod(F.xxhash64(*of), F.lit(2 * buckets)).cast("int").alias("home")

    # Both steps that read the texts take them from one shuffle.
    texts = texts.select("*", home("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))).groupBy("home")
    wanted = target.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null")
    answers = texts.cogroup(wanted.select("doc_id", home("doc_id")).groupBy("home")).applyInArrow(
        _count(buckets), COUNTS).groupBy("bucket").applyInArrow(_total, ANSWERS)
    return texts.cogroup(answers.groupBy("home")).applyInArrow(_score, OUTPUT)


def resemblance_to_good_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Score all ``documents`` by how much they resemble those labelled good and not toxic."""
    docs = spark.read.parquet(join_path(tables, "documents.parquet"))
    return score_documents(docs, spark.read.parquet(join_path(tables, "labels.parquet")).where("quality = 1 and toxic = 0"))
