"""Collocations against a plain count of every phrase in small made-up texts."""

import random
import re
from collections import Counter

from spokehouse.llm.collocations import find_collocations
from spokehouse.sources.scratch import Scratch


def plain(rows, least, top):
    counts = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                own.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        inside = lambda p, q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in candidates.items():
            if not any(inside(p, q) and 100 * b >= 80 * a for q, b in candidates.items()):
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((score, a, " ".join(p), f[p[:k]], f[p[k:]]))
        rows.sort(key=lambda r: (-r[0], -r[1], r[2].encode()))
        total = sum(a for p, a in f.items() if len(p) == 1)
        found += [(lang, i, p, a, l, r, total, score) for i, (score, a, p, l, r) in enumerate(rows[:top], 1)]
    return sorted(found)


def run(spark, rows, **settings):
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, n long, phrase string")
    with Scratch(spark) as scratch:
        return sorted(tuple(r) for r in find_collocations(docs.repartition(3), scratch, **settings).collect())


def test_phrases_equal_a_plain_count(spark):
    pick = random.Random(3)
    words = ["a", "B", "b", "cc", "New", "york", "city", "é", "É", "漢", "\x01", "x\x0by", "a.b", "c,", "!", "--"]
    rows = [(pick.choice(["en", "en", "en", "fr", None, "und"]), "".join(
        pick.choice(words) + pick.choice([" ", " ", "  ", "\t", "\n", ". "]) for _ in range(pick.choice([0, 1, 3, 40, 200]))))
        for _ in range(80)]
    rows += [("en", None), (None, ""), ("fr", " \t.\n"), ("en", "one"), ("de", "one two")] + [("en", "new york city hall")] * 30
    for least, top in ((3, 10), (12, 2000)):
        found = run(spark, rows, least=least, top=top)
        assert found == plain(rows, least, top) and len(found) > 10


def test_no_texts_have_no_phrases(spark):
    assert run(spark, []) == [] and run(spark, [("en", None), (None, "")]) == []


def test_longer_phrases_are_grouped_as_integers(spark, monkeypatch):
    grouped, keep = [], Scratch.keep
    monkeypatch.setattr(Scratch, "keep", lambda self, df, name: grouped.append(
        df._jdf.queryExecution().optimizedPlan().toString()) or keep(self, df, name))
    run(spark, [("en", "new york city hall")] * 3, least=3)
    keys = [line for plan in grouped for line in plan.splitlines() if "Aggregate [lang" in line and "head" in line]
    assert len(keys) == 2 and not any("phrase" in line for line in keys)
