"""Language ID by words first, and by ever shorter character n-grams for unseen words.

A known word adds its log frequency in each language.  An unseen word adds the
mean over its longest n-grams of which any is known.  The language with the
highest sum wins.  Every word and n-gram of the sampled texts has an entry of its
own; only the number of these texts is bounded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.hashing import WordHasher, mix, slices, text_bytes
from spokehouse.llm.training_rows import held_out, sampled
from spokehouse.session import join_path

#: Every ASCII character that isn't a letter ends a word.
NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())

#: Labelled texts of each language to learn from, and n-gram lengths in characters, from the longest.
SAMPLE, LENGTHS = 6000, (6, 5, 4, 3, 2, 1)

#: Odd multiplier of the n-grams' keys.
STEP = np.uint64(0x9E3779B97F4A7C15)


class _Texts:
    """The words of some texts: their hashes, and their character n-grams on demand."""

    def __init__(self, texts: pa.Array, hasher: WordHasher):
        self.hashes, self.at = hasher.words(texts)
        data, bounds = text_bytes(texts)
        data, bounds = data[bounds[0]:bounds[-1]], bounds - bounds[0]
        begins = (data & 0xC0) != 0x80  # the first byte of each character
        begins[:1] = True
        inside = hasher.word[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        own = bounds[:-1][np.diff(bounds) > 0]
        first[own] |= inside[own]
        start = np.flatnonzero(first)
        self.start = (np.cumsum(begins) - 1)[start]
        self.size = np.add.reduceat(inside & begins, start, dtype=np.int64) if len(start) else start
        self.chars = _characters(np.where((data > 64) & (data < 91), data + 32, data), np.flatnonzero(begins))

    def grams(self, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of all n-grams of the given words, and to which of them each belongs."""
        count = np.maximum(0, self.size[words] - length + 1)
        owner = np.repeat(np.arange(len(words)), count)
        place = self.start[words][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        key = np.full(len(place), length, np.uint64)
        for k in range(length):
            key = key * STEP + self.chars[place + k]
        return mix(key).view(np.int64), owner


def _characters(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A number for each character: its UTF-8 bytes in a row."""
    size = np.diff(begins, append=len(data))
    chars = data[begins].astype(np.uint64)
    for k in range(1, 4):
        more = np.flatnonzero(size > k)
        chars[more] = chars[more] << np.uint64(8) | data[begins[more] + k]
    return chars


def fit(docs: DataFrame, sample: int = SAMPLE) -> dict | None:
    """Learn from ``docs`` with ``text`` and ``lang``, about ``sample`` rows of each language; None if there are none."""
    docs = docs.where("lang is not null and length(text) > 0").select("doc_id", "text", "lang")
    totals = dict(docs.groupBy("lang").count().collect())  # one row for each language
    if not totals:
        return None
    languages = sorted(totals)
    chosen = F.lit(False)
    for lang, total in totals.items():
        chosen = chosen | ((F.col("lang") == lang) & sampled(sample, total))

    def run(batches):
        hasher = WordHasher(NO_LETTERS, fold=True)
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                texts, lang = _Texts(part.column("text"), hasher), np.array(
                    [languages.index(x) for x in part.column("lang").to_pylist()])
                words, tongue, first, n = _counted(texts.hashes.view(np.int64), np.repeat(lang, np.diff(texts.at)))
                yield _rows(0, words, tongue, n)
                for length in LENGTHS:
                    keys, owner = texts.grams(first, length)
                    grams, spoken, _, times = _counted(keys, tongue[owner], n[owner])
                    yield _rows(length, grams, spoken, times)

    counts = docs.where(chosen).select("text", "lang").mapInArrow(
        run, "length int, key long, lang int, n long").groupBy("length", "key", "lang").agg(F.sum("n").alias("n")).toArrow()
    length, key, lang, n = (counts.column(c).to_numpy() for c in ("length", "key", "lang", "n"))
    levels = []
    for level in (0, *LENGTHS):
        rows = np.flatnonzero(length == level)
        known, entry = np.unique(key[rows], return_inverse=True)
        times = np.zeros((len(known), len(languages)), np.float32)
        times[entry, lang[rows]] = n[rows]
        if level == 0:  # what a single use says of a word, its n-grams say better
            known, times = known[times.sum(1) > 1], times[times.sum(1) > 1]
        levels.append((known, np.log((times + 0.1) / (times.sum(0) + 0.1 * len(known))).astype(np.float32)))
    return {"languages": languages, "levels": levels}


def _counted(keys: np.ndarray, lang: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Each pair of key and language once: both, where it first occurs, and how often (``n`` times each)."""
    order = np.lexsort((lang, keys))
    keys, lang = keys[order], lang[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (lang[1:] != lang[:-1])
    at = np.flatnonzero(new)
    times = np.diff(at, append=len(keys)) if n is None else np.add.reduceat(n[order], at) if len(at) else at
    return keys[at], lang[at], order[at], times


def _rows(length: int, keys: np.ndarray, lang: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(keys), length, np.int32)), pa.array(keys), pa.array(lang.astype(np.int32)), pa.array(n.astype(np.int64))],
        names=["length", "key", "lang", "n"])


def _find(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in the sorted ``known`` ones, and whether it does."""
    place = np.minimum(np.searchsorted(known, keys), max(0, len(known) - 1))
    return place, known[place] == keys if len(known) else np.zeros(len(keys), bool)


def _evidence(texts: _Texts, model: dict) -> np.ndarray:
    """For each word, a log frequency in each language."""
    (words, frequency), *levels = model["levels"]
    hashes, first, same = np.unique(texts.hashes.view(np.int64), return_index=True, return_inverse=True)
    own = np.zeros((len(first), len(model["languages"])), np.float32)
    place, known = _find(hashes, words)
    own[known] = frequency[place[known]]
    left = np.flatnonzero(~known)
    for length, (grams, frequency) in zip(LENGTHS, levels):
        if not len(left):
            break
        keys, owner = texts.grams(first[left], length)
        place, known = _find(keys, grams)
        place, owner = place[known], owner[known]
        found = np.bincount(owner, minlength=len(left))
        for k in range(own.shape[1]):
            own[left, k] = np.bincount(owner, frequency[place, k], len(left)) / np.maximum(1, found)
        left = left[found == 0]
    return own[same]


def identify(docs: DataFrame, model: dict | None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the winner's share of the evidence (0 to 1).

    Other columns stay; ones with those names are replaced.  A text without any
    letter, or null, is ``und`` with score 0, and so is every text without a model.
    """
    docs = docs.drop("lang_pred", "score")
    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        hasher, known = WordHasher(NO_LETTERS, fold=True), shared.value
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                column, names, share = part.column("text"), ["und"] * len(part), np.zeros(len(part))
                if known is not None:
                    texts = _Texts(column, hasher)
                    n, evidence = np.diff(texts.at), _evidence(texts, known)
                    owner = np.repeat(np.arange(len(n)), n)
                    total = np.stack([np.bincount(owner, evidence[:, k], len(n)) for k in range(evidence.shape[1])], 1)
                    chance = np.exp(np.maximum(-700, total - total.max(1, keepdims=True)))
                    chance /= chance.sum(1, keepdims=True)
                    plain = np.bincount(owner, texts.chars[texts.start] < 128, len(n)) > 0
                    for i in np.flatnonzero(n > 0):
                        if plain[i] or any(c.isalpha() for c in column[i].as_py()):
                            best = int(chance[i].argmax())
                            names[i], share[i] = known["languages"][best], chance[i, best]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names), pa.array(share)], names=schema.names)

    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every text of ``documents``, learned from ``lang`` without the held-out quarter."""
    docs = spark.read.parquet(join_path(tables, "documents.parquet")).select("doc_id", "text", "lang")
    found = identify(docs.select("doc_id", "text"), fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
