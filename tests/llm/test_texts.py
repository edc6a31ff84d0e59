"""Decontamination, licences, secrets and token ids on small made-up texts."""

import os
import random

from pyspark.sql import functions as F

from spokehouse.llm.decontamination import find_items
from spokehouse.llm.license_scan import default_templates, match_statements, scan_licenses
from spokehouse.llm.piece_tokenizer import Automaton, decode, default_model, encode, load_pieces
from spokehouse.llm.secret_scan import find_secrets, masked, new_ledger, scan_versions


def test_items_are_found_whole_and_in_windows(spark, docs, no_docs):
    items = spark.createDataFrame([
        (1, " ".join(f"shared{i}" for i in range(5, 25))), (2, "ONE"), (3, None), (4, ""), (5, "never seen here"), (1, "one"),
        (None, "one")], "item_id long, text string")
    found = {r.doc_id: (r.n_hit, r.item_ids) for r in find_items(docs, items).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert found == {i: (20, ["1"]) if "shared7" in t else (1, ["1", "2"])
                     for i, t in texts.items() if "shared7" in t or t.lower() == "one"}
    assert find_items(no_docs, items).count() == 0 and find_items(docs, items.limit(0)).count() == 0


def test_licences_are_stated_or_inherited(spark):
    files = spark.createDataFrame([
        ("LICENSE", "Released under the MIT License.", 1), ("a/b/COPYING.txt", "Licensed under the Apache License, Version 2.0.", 2),
        ("a/x.py", "nothing", 3), ("a/b/c/d/y.py", "nothing", 4), ("a/b/z.py", "x\nReleased under the MIT License.\ny", 5),
        (None, None, 6), ("a/b/z.py", "", 5)], "path string, text string, license int")
    found = {(r.path, r.license, r.origin) for r in scan_licenses(files, default_templates(spark)).collect()}
    assert found == {("LICENSE", "MIT", "stated"), ("a/b/COPYING.txt", "Apache-2.0", "stated"), ("a/x.py", "MIT", "inherited"),
                     ("a/b/c/d/y.py", "Apache-2.0", "inherited"), ("a/b/z.py", "MIT", "stated"),
                     ("a/b/z.py", "Apache-2.0", "inherited"), (None, None, None)}
    assert scan_licenses(files.limit(0), default_templates(spark)).count() == 0


def test_common_statements_name_their_licence(spark):
    stated = {
        "SPDX-License-Identifier: MIT": "MIT", "# SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "MIT License": "MIT",
        "/* SPDX-License-Identifier: GPL-2.0-only OR MIT */": "GPL-2.0-only OR MIT",
        "Licensed under the Mozilla Public License, Version 2.0": "MPL-2.0",
        "Licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "Licensed under the GNU General Public License, version 2": "GPL-2.0",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0"}
    found = match_statements(spark.createDataFrame([(s,) for s in stated], "statement string"), default_templates(spark))
    assert {r.statement: r.license for r in found.collect()} == stated


def test_licence_files_are_told_apart_by_their_opening_lines(spark):
    bsd = """Copyright (c) 2020, Some Body
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    third = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    end = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
"""
    copying = """
 Copyright (C) {} Free Software Foundation, Inc.
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.
"""
    texts = {
        "GPL-2.0": "   GNU GENERAL PUBLIC LICENSE\n     Version 2, June 1991\n" + copying.format("1989, 1991"),
        "GPL-3.0": "   GNU GENERAL PUBLIC LICENSE\n     Version 3, 29 June 2007\n" + copying.format("2007"),
        "LGPL-2.1": "   GNU LESSER GENERAL PUBLIC LICENSE\n     Version 2.1, February 1999\n" + copying.format("1991, 1999"),
        "BSD-2-Clause": bsd + end, "BSD-3-Clause": bsd + third + end,
        "ISC": "Copyright (c) 2020, Some Body\n\nPermission to use, copy, modify, and/or distribute this software for any\n"
               "purpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission "
               "notice appear in all copies.\n" + end,
        "MIT": "Copyright 2020 Some Body\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\n"
               "of this software and associated documentation files, to deal\nin the Software without restriction"}
    files = spark.createDataFrame([(f"{name}/LICENSE", text) for name, text in texts.items()], "path string, text string")
    found = {r.path: r.license for r in scan_licenses(files, default_templates(spark)).collect()}
    assert found == {f"{name}/LICENSE": name for name in texts}


def test_an_unknown_licence_file_ends_the_inheritance(spark):
    files = spark.createDataFrame([("LICENSE", "MIT License"), ("a/LICENSE", "All rights reserved."), ("a/b/x.py", ""), ("y.py", "")],
                                  "path string, text string")
    found = {r.path: (r.license, r.origin) for r in scan_licenses(files, default_templates(spark)).collect()}
    assert found == {"LICENSE": ("MIT", "stated"), "a/LICENSE": (None, None), "a/b/x.py": (None, None), "y.py": ("MIT", "inherited")}


def test_each_blob_is_scanned_once(spark):
    key = "AKIA" + "Q7" * 8  # made up, like every secret in this test
    text = f'é api_key = "{key}" then token: ab'
    rows = spark.createDataFrame([(1, text, "x"), (2, text, "y"), (3, None, "z"), (4, "", "z")],
                                 "doc_id long, text string, secrets string")
    ledger = new_ledger(spark)
    for _ in range(2):
        found = scan_versions(rows, ledger)
        assert spark.read.parquet(ledger).count() == 2
        assert {r.doc_id: len(r.secrets) for r in found.collect()} == {1: 2, 2: 2, 3: 0, 4: 0}
    assert found.where("doc_id = 1").select(masked("text", "secrets")).first()[0] == 'é [SECRET]" then token: ab'
    assert list(find_secrets(text)) == [("assign", 2, 33), ("access", 13, 33)]


def test_private_keys_are_masked_whole(spark):
    body = "\n".join(["MIIEfake" * 8] * 3 + ["Zm9v+/=="])  # made up for this test, like the headers around it
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    texts = [f"a\n{begin}\n{body}\n{end}\nb c", f"a\n{begin}\n{body}\nb c", f"a\n{begin}\nb c",
             f"a\n{begin}\nProc-Type: 4,ENCRYPTED\n\n{body}\nb c", f"a\n{begin}\n{body}\n{begin}\n{body}\n{end}\nb c"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = scan_versions(rows, new_ledger(spark)).select("doc_id", masked("text", "secrets").alias("text")).collect()
    assert {r.doc_id: r.text for r in found} == {i: "a\n[SECRET]\n" + "[SECRET]\n" * (i == 4) + "b c" for i in range(5)}


def test_every_text_survives_encoding(docs, no_docs):
    back = decode(encode(docs, default_model()), default_model(), output="again")
    assert back.where(~F.col("again").eqNullSafe(F.col("text"))).count() == 0
    assert back.where("text = ''").select(F.size("ids")).first()[0] == 0
    assert encode(no_docs, default_model()).count() == 0


def test_segmentation_has_the_best_score():
    assert os.path.exists(default_model())
    pieces = load_pieces(default_model())
    automaton = Automaton(pieces)
    score = {p: s for p, s, fallback in pieces if p and not fallback}
    import pyarrow as pa

    from spokehouse.llm.hashing import WordHasher
    pick = random.Random(1)
    texts = ["".join(pick.choices("the an  re\nüé漢▁", k=60)) for _ in range(20)]
    for text, ids in zip(texts, automaton.encode(pa.array(texts), WordHasher(b"", fold=False)).to_pylist()):
        data = b"\xff" + text.encode().replace(b" ", b"\xff")
        best = [0.0]
        for end in range(1, len(data) + 1):
            best.append(max([best[-1] + automaton.gap] + [
                best[at] + score[data[at:end]] for at in range(max(0, end - 48), end) if data[at:end] in score]))
        assert abs(best[-1] - sum(automaton.gap if pieces[i][2] else pieces[i][1] for i in ids)) < 1e-3
