"""Trained models on held-out rows, and on rows that say nothing."""

import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spokehouse.llm import language_id, lm_scoring, quality_classifier


def test_quality_on_held_out_rows(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    found = quality_classifier.document_quality(spark, tables).join(
        spark.read.parquet(os.path.join(tables, "labels.parquet")), "doc_id").where("held_out")
    assert found.select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.93


def test_language_on_held_out_rows(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    found = language_id.document_languages(spark, tables).join(
        spark.read.parquet(os.path.join(tables, "documents.parquet")), "doc_id").where("held_out")
    assert found.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_a_rare_language_is_learned(spark):
    rows = [(i, "red green blue", "xx") for i in range(2000)] + [(2000 + i, "rouge verte bleue", "yy") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    named = language_id.identify(docs.where("doc_id >= 1999").select("doc_id", "text"), language_id.fit(docs, sample=40))
    assert {r.doc_id: r.lang_pred for r in named.collect()} == {1999: "xx"} | {2000 + i: "yy" for i in range(4)}


def plain_evidence(word, learned):
    """Log frequencies of a word in each language, or means over its longest known n-grams."""
    for length in (0, 6, 5, 4, 3, 2, 1):
        parts = lambda w: [w[i:i + length] for i in range(len(w) - length + 1)] if length else [w]
        counts = {lang: Counter(p for w in words for p in parts(w)) for lang, words in learned.items()}
        known = {p for count in counts.values() for p in count if length or sum(c[p] for c in counts.values()) > 1}
        found = [p for p in parts(word) if p in known]
        if found:
            total = {lang: sum(n for p, n in count.items() if p in known) for lang, count in counts.items()}
            return [sum(math.log((count[p] + 0.1) / (total[lang] + 0.1 * len(known))) for p in found) / len(found)
                    for lang, count in sorted(counts.items())]
    return [0, 0]


def test_language_backs_off_to_shorter_character_n_grams(spark):
    learned = {"xx": "grün grün größer häuser 漢字仮名 straße baum".split(), "yy": "vert vert garçon élève arbre 漢語 maison".split()}
    docs = spark.createDataFrame([(i, w, lang) for lang, words in learned.items() for i, w in enumerate(words)],
                                 "doc_id long, text string, lang string")
    asked = ["grün", "vert", "größere", "élèves", "漢字", "漢", "bau", "maisonette", "b", "ß", "ça", "漢語 häuser", "zzz", "VERT Grün arbres"]
    found = language_id.identify(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), language_id.fit(docs))
    for r in found.collect():
        x, y = (sum(part) for part in zip(*(plain_evidence(w, learned) for w in asked[r.doc_id].lower().split())))
        assert r.lang_pred == ("xx" if x >= y else "yy"), r
        assert r.score == pytest.approx(1 / (1 + math.exp(-abs(x - y))), abs=1e-4)


def test_models_take_odd_texts(spark, docs, no_docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    told = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "xx").otherwise("yy"))
    for learn, say in ((docs, docs), (docs, no_docs), (no_docs, docs)):
        scored = quality_classifier.score(say, quality_classifier.fit(learn, labels))
        assert scored.count() == say.count() and scored.where("score is null or score < 0 or score > 1").count() == 0
        assert scored.where("coalesce(text, '') = '' and score > 0").count() == 0
        model = language_id.fit(told.join(learn.select("doc_id"), "doc_id"))
        named = language_id.identify(say, model)
        assert named.count() == say.count() and named.where("lang_pred is null or not score between 0 and 1").count() == 0
        assert named.where("coalesce(trim(text), '') = '' and lang_pred <> 'und'").count() == 0
        losses = lm_scoring.score_documents(say, learn.where("doc_id < 9"), learn)
        assert losses.count() == say.count()
        assert losses.where("(n_words = 0) <> (score is null)").count() == 0


def plain_losses(texts, target):
    """Word count and mean losses of each text, from whole counts in dictionaries."""
    words = {i: re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split() for i, text in texts}
    counts = [Counter(), Counter()]
    for i, w in words.items():
        for count in counts[:1 + (i in target)]:
            count.update(w)
            count.update(zip(w, w[1:]))
    totals = [sum(n for x, n in count.items() if isinstance(x, str)) for count in counts]
    types = sum(isinstance(x, str) for x in counts[0])
    found = {i: [len(w)] for i, w in words.items()}
    for k in (1, 0):
        share = (totals[k] + 1) / (totals[0] + 1)
        prior = share * lm_scoring.PRIOR
        known = lambda x: max(0, min(counts[0][x] - 1, counts[k][x] - share))
        for i, w in words.items():
            loss = 0
            for before, x in zip([None, *w], w):
                context = known(before) if before is not None else 0
                both = min(context, known((before, x))) if before is not None else 0
                loss -= math.log((both + prior * (known(x) + share) / (totals[k] + share * (types + 1))) / (context + prior))
            found[i].append(loss / len(w) if w else None)
    return found


def test_models_count_every_word_and_pair(spark, docs, texts):
    many = [(i, " ".join(f"w{k}" for k in range(1000 * i, 1000 * i + 1000 + 700 * (i % 2)))) for i in range(400)]
    many += [(400 + i, text) for i, text in many[:300]]
    for frame, rows in ((docs, [(i, text) for i, text, *_ in texts]),
                        (spark.createDataFrame(many, "doc_id long, text string"), many)):
        expected = plain_losses(rows, {i for i, _ in rows if i % 2 == 0})
        found = lm_scoring.score_documents(frame, frame.where("doc_id % 2 = 0")).collect()
        assert len(found) == len(rows)
        for r in found:
            assert [r.n_words, r.target_loss, r.background_loss] == pytest.approx(expected[r.doc_id], abs=1e-9)


def test_target_like_text_scores_lower(spark):
    rows = [(i, "red green blue red green blue" if i % 2 else "cat dog cow cat dog cow", i % 2 == 1) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, target boolean")
    found = {r.doc_id: r.score for r in lm_scoring.score_documents(docs, docs.where("target")).collect()}
    assert max(found[i] for i in found if i % 2) < min(found[i] for i in found if not i % 2)
