"""Phrase collocations: phrases whose words occur together more often than apart.

Phrases are counted by length.  A phrase is only as frequent as its parts, so the
longer ones are counted just where all their parts were frequent.  Words are counted
as text; every frequent word then has a number, and longer phrases are counted as
two integers, which are quicker to group than text.  Only frequent phrases become
text again.  Their counts are then kept twice: in prefix order, by a phrase without
its last word, and in suffix order, by a phrase without its first.  Sorted alike, two
such streams are merged side by side, which tells each phrase how often its left and
right parts occur and how often its extensions do, without a hash table over the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.llm.hashing import mix, slices, text_bytes
from spokehouse.sources.scratch import Scratch
from spokehouse.session import join_path

#: Bytes that end a word, and those that also end a piece of text that phrases stay inside.
SPACES, BREAKS = b" \t", b".,;:!?\n\v\f\r"

LONGEST = 4

#: Bits of the map of frequent phrases that every task gets.  The more of them are set, the more
#: rare phrases are counted as well, and dropped afterwards.
MAP_BITS = 1 << 26

#: Bits in one row of a bitmap that Spark builds.
_ROW_BITS = 1 << 15

#: Rows that a task hands back at a time.
_BATCH_ROWS = 1 << 17

COUNTS = "lang string, phrase string, n long"

#: A phrase of two to four words: its language, its first two words and the others, as numbers.
CODED = "lang int, head long, tail long, n long"


class _Words:
    """The words of some texts: ``ids`` into the ``vocabulary``, and the piece of text that holds each."""

    def __init__(self, texts: pa.Array):
        data, bounds = text_bytes(texts)
        fold = np.arange(256, dtype=np.uint8)
        fold[65:91] += 32
        data, bounds = fold[data[bounds[0]:bounds[-1]]], bounds - bounds[0]
        ends = np.zeros(256, bool)
        ends[list(BREAKS)] = True
        breaks = np.cumsum(ends[data], dtype=np.int32)
        ends[list(SPACES)] = True
        inside = ~ends[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        own = bounds[bounds < len(data)]
        first[own] |= inside[own]
        at = np.flatnonzero(first)
        lengths = np.add.reduceat(inside, at, dtype=np.int64) if len(at) else at
        offsets = np.append(0, np.cumsum(lengths)).astype(np.int64)
        words = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data[inside])).dictionary_encode()
        self.ids, self.vocabulary = words.indices.to_numpy().astype(np.int64), words.dictionary
        text = np.searchsorted(bounds, at, side="right")
        self.piece = breaks[at] + text if len(at) else at

    def counts(self) -> tuple[pa.Array, np.ndarray]:
        """Each word and its count."""
        return self.vocabulary, np.bincount(self.ids, minlength=len(self.vocabulary))

    def phrases(self, sizes: tuple[int, ...], known: pa.Array, lang: int,
                frequent: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Head, tail and count of each phrase of these ``sizes`` whose parts may all be frequent.

        ``known`` holds the language's frequent words, and ``frequent`` the map of frequent pairs.
        """
        if len(self.ids) < 2:
            return
        numbers = pc.fill_null(pc.index_in(self.vocabulary, value_set=known), -1).to_numpy().astype(np.int64) + 1
        words = numbers[self.ids]
        at = np.flatnonzero((self.piece[:-1] == self.piece[1:]) & (words[:-1] > 0) & (words[1:] > 0))
        pairs, own, counts = np.unique(words[at] << 32 | words[at + 1], return_inverse=True, return_counts=True)
        if 2 in sizes:
            yield pairs, np.zeros_like(pairs), counts
        if frequent is None or not len(pairs):
            return
        pair = np.full(len(words) + 1, -1)
        pair[at] = np.where(_marked(frequent, pair_places(lang, pairs))[own], own, -1)
        for size in sizes:
            if size == 3:
                first = np.flatnonzero((pair[:-1] >= 0) & (pair[1:] >= 0))
                last, several = self.ids[first + 2], len(self.vocabulary)
            elif size == 4:
                first = np.flatnonzero((pair[:-2] >= 0) & (pair[1:-1] >= 0) & (pair[2:] >= 0))
                last, several = pair[first + 2], len(pairs)
            else:
                continue
            found, counts = np.unique(pair[first] * several + last, return_counts=True)
            yield pairs[found // several], numbers[found % several] << 32 if size == 3 else pairs[found % several], counts


def pair_places(lang: int, pairs: np.ndarray) -> np.ndarray:
    """Where the map of frequent pairs has each of these pairs of a language."""
    return mix(mix(pairs.astype(np.uint64)) + np.uint64(lang)) % np.uint64(MAP_BITS)


def _marked(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 > 0


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, _Words]]:
    """The words of a task's texts, some megabytes of one language at a time."""
    for batch in batches:
        for rows in slices(batch, "text", 8 << 20):
            langs = rows.column("lang")
            for lang in pc.unique(langs):
                yield lang, _Words(rows.column("text").filter(pc.equal(langs, lang)))


def _parts(columns: list[pa.Array], names: list[str]) -> Iterator[pa.RecordBatch]:
    rows = pa.RecordBatch.from_arrays(columns, names=names)
    for at in range(0, len(rows), _BATCH_ROWS):
        yield rows.slice(at, _BATCH_ROWS)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a task's words, each language by itself; the empty phrase has their total."""
    for lang, words in _texts(batches):
        if len(words.ids):
            vocabulary, counts = words.counts()
            phrases = pa.concat_arrays([pa.array([""]), vocabulary.cast(pa.string())])
            yield from _parts([pa.repeat(lang, len(phrases)), phrases, pa.array(np.append(len(words.ids), counts))],
                              ["lang", "phrase", "n"])


def _count_phrases(sizes: tuple[int, ...], vocabulary, frequent):
    """Count a task's phrases of two words or more, each language by itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if frequent is None else np.frombuffer(frequent.value, np.uint8)
        codes = {lang: code for code, (lang, _) in enumerate(vocabulary.value)}
        for lang, words in _texts(batches):
            code = codes.get(lang.as_py())
            if code is not None:
                for head, tail, counts in words.phrases(sizes, vocabulary.value[code][1], code, bits):
                    yield from _parts([pa.array(np.full(len(head), code, np.int32)), pa.array(head), pa.array(tail),
                                       pa.array(counts)], ["lang", "head", "tail", "n"])
    return run


def _spell(vocabulary):
    """Turn counted phrases back into text; ``place`` is where the map of frequent pairs has the first two words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, head, tail, counts = (batch.column(k).to_numpy() for k in range(4))
            for code in np.unique(codes):
                lang, words = vocabulary.value[code]
                own = np.flatnonzero(codes == code)
                numbers = [part[own] >> shift & 0xFFFFFFFF for part in (head, tail) for shift in (32, 0)]
                # A number of 0 stands for no word, and the join skips it.
                spelled = [words.take(pa.array(n - 1, mask=n == 0)) for n in numbers]
                phrases = pc.binary_join_element_wise(*spelled, pa.scalar(" ", pa.large_string()), null_handling="skip")
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(lang), len(own)), phrases.cast(pa.string()), pa.array(counts[own]),
                     pa.array(pair_places(code, head[own]).astype(np.int64))], names=["lang", "phrase", "n", "place"])
    return run


def _vocabulary(words: DataFrame):
    """The frequent words of each language, sent to every task; a word's place is its number."""
    table = words.select("lang", "phrase").toArrow()
    langs, found = table.column("lang"), []
    for lang in pc.unique(langs):
        own = table.column("phrase").filter(pc.equal(langs, lang))
        found.append((lang.as_py(), own.cast(pa.large_string()).combine_chunks()))
    return words.sparkSession.sparkContext.broadcast(found)


def _frequent_map(pairs: DataFrame):
    """A map of fixed size with the bits of all ``pairs`` set, sent to every task."""
    rows = pairs.groupBy((F.col("place") / _ROW_BITS).cast("int").alias("row")).agg(
        F.bitmap_construct_agg(F.col("place") % _ROW_BITS).alias("bits")).collect()
    bits = np.zeros(MAP_BITS // 8, np.uint8)
    for row in rows:
        bits[row["row"] * _ROW_BITS // 8:][:_ROW_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return pairs.sparkSession.sparkContext.broadcast(bits.tobytes())


def count_phrases(docs: DataFrame, least: int, scratch: Scratch) -> DataFrame:
    """All phrases of up to four words that occur ``least`` times in a language: ``lang``, ``phrase``, ``n``.

    The empty phrase stands for all words of its language.  Occurrences overlap,
    and stay between the marks that end a piece of text.
    """
    words = docs.mapInArrow(_count_words, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    found = scratch.keep(words.where((F.col("n") >= least) | (F.col("phrase") == "")), "words")
    vocabulary, frequent = _vocabulary(found.where("phrase <> ''")), None
    for sizes in ((2,), tuple(range(3, LONGEST + 1))):
        counts = docs.mapInArrow(_count_phrases(sizes, vocabulary, frequent), CODED).groupBy("lang", "head", "tail").agg(
            F.sum("n").alias("n")).where(F.col("n") >= least)
        counts = scratch.keep(counts.mapInArrow(_spell(vocabulary), f"{COUNTS}, place long"), "phrases")
        frequent = frequent or _frequent_map(counts)
        found = found.union(counts.drop("place"))
    return found


def _exact(count: str | Column) -> Column:
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(19,0)")


def find_collocations(docs: DataFrame, scratch: Scratch, least: int = 30, top: int | None = 2000) -> DataFrame:
    """Phrases of two to four words that stick together, the best ``top`` of each language.

    Reads ``lang`` and ``text``; a null language is ``und`` and a null text has no
    words.  A phrase needs ``least`` occurrences.  Cut in two, its score compares
    its count ``a`` with those of the parts, ``l`` and ``r``, as 2a / (l + r) in
    millionths; its weakest cut counts.  Phrases that mostly occur inside a longer
    one are left to that one.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (words of the language) and ``score``; no rows if there are no texts.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                       F.col("text").cast("string").alias("text"))
    counts = count_phrases(docs, least, scratch)
    words, size = F.split("phrase", " "), F.size(F.split("phrase", " "))
    join = lambda first, length: F.array_join(F.slice(words, first, length), " ")
    phrases = counts.where(size > 1).select("lang", "phrase", F.col("n").alias("a"), size.alias("size"))
    prefix_order = scratch.keep(phrases.select("*", join(F.lit(1), size - 1).alias("part")).sort("lang", "part"), "prefix-order")
    suffix_order = scratch.keep(phrases.select("*", join(F.lit(2), size - 1).alias("part")).sort("lang", "part"), "suffix-order")
    longer = [order.groupBy("lang", F.col("part").alias("phrase")).agg(F.max("a").alias("extended"))
              for order in (prefix_order, suffix_order)]
    # An extension by several words is no more frequent than one by a single word on the way to it.
    whole = phrases.join(longer[0].union(longer[1]).groupBy("lang", "phrase").agg(F.max("extended").alias("extended"))
                         .hint("merge"), ["lang", "phrase"], "left").where(
        F.col("extended").isNull() | (_exact("extended") * 100 < _exact("a") * 80))
    cuts = whole.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "*", join(F.lit(1), F.col("cut")).alias("left"), join(F.col("cut") + 1, size - F.col("cut")).alias("right"))
    part = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)).hint("merge")
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).withColumn(
        "score", F.expr("cast(a as decimal(19,0)) * 2000000 div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))"))
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("best")).select(
        "lang", "phrase", "best.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest collocations of each language in the ``documents`` table."""
    with Scratch(spark) as scratch:
        return scratch.result(find_collocations(spark.read.parquet(join_path(tables, "documents.parquet")), scratch))
