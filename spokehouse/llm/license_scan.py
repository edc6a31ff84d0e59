"""License scans: match licence statements to templates, then inherit by directory.

A file's own statement, in a header or anywhere else in its text, is compared with
known notices by the cosine of sparse TF-IDF vectors; an SPDX tag names its licence
itself.  A statement may run over several lines, so passages of growing length are
compared.  A file without a statement takes the licence of the licence file in its
nearest ancestor directory.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.operators.joins import lookup
from spokehouse.sources.scratch import Scratch

#: Short public notices of common licences, by SPDX identifier.
TEMPLATES = {
    "MIT": "Released under the MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy "
           "of this software",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with "
                  "the License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3, as published by the Free Software "
               "Foundation",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0, the Creative Commons Attribution-NonCommercial 4.0 International License",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "under the BSD license",
}

#: Titles of common licences, by SPDX identifier.
TITLES = {
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "Apache-2.0": "Apache License, Version 2.0",
    "Artistic-2.0": "Artistic License 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "BSL-1.0": "Boost Software License, Version 1.0",
    "CC-BY-4.0": "Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC0-1.0": "Creative Commons Zero CC0 1.0 Universal License",
    "CDDL-1.0": "Common Development and Distribution License, Version 1.0",
    "EPL-2.0": "Eclipse Public License, Version 2.0",
    "EUPL-1.2": "European Union Public Licence, version 1.2",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "ISC": "ISC License",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License, Version 2.0",
    "Unlicense": "The Unlicense",
    "Zlib": "zlib License",
}

#: How the texts of common licences begin, or what sets them apart from similar ones.
OPENINGS = {
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                    "that the following conditions are met: 1. Redistributions of source code must retain the above copyright "
                    "notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must "
                    "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
                    "documentation and/or other materials provided with the distribution.",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "MPL-2.0": "Mozilla Public License Version 2.0 1. Definitions",
}
OPENINGS["BSD-3-Clause"] = OPENINGS["BSD-2-Clause"] + (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.")

#: An SPDX tag, with its licence expression.
SPDX = r"(?i:SPDX-License-Identifier):\s*([A-Za-z0-9.+()-]+(?:\s+(?:AND|OR|WITH)\s+[A-Za-z0-9.+()-]+)*)"

#: Names of files that speak for their directory.
LICENSE_FILES = r"(?i)(^|/)(licen[cs]e|copying)([.-][a-z0-9.-]+)?$"

#: Words of which every statement has one, in lower case.
SIGNS = ("license", "licence", "permission", "redistribution", "public domain")

#: Lines of the passages that begin where a line has such a word.
PASSAGES = (2, 3, 5, 8, 12)


def default_templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([*TEMPLATES.items(), *TITLES.items(), *OPENINGS.items()], "license string, notice string")


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}.]+|\.(?!\d)"), "")


def _has_sign(text: Column) -> Column:
    lowered = F.lower(text)
    return reduce(or_, (lowered.contains(p) for p in SIGNS))


def with_passages(files: DataFrame) -> DataFrame:
    """Replace ``text`` by ``passages``, what may state a licence: lines with a sign, and such lines with those that follow.

    Empty lines don't count.  Of lines with a sign in a row, longer passages begin at the first.
    """
    lines = F.when(_has_sign(F.col("text")), F.filter(F.split("text", r"\s*\n\s*"), lambda line: line != ""))
    files = files.withColumn("text", lines).withColumn("signs_", F.transform("text", _has_sign))
    alone = F.filter("text", _has_sign)
    starts = F.filter(F.sequence(F.lit(1), F.size("text")), lambda at: F.get("signs_", at - 1) & ~F.coalesce(
        F.get("signs_", at - 2), F.lit(False)))
    longer = F.flatten(F.transform(starts, lambda at: F.transform(
        F.array(*map(F.lit, PASSAGES)), lambda n: F.array_join(F.slice("text", at, n), " "))))
    passages = F.when(F.size("text") > 0, F.array_distinct(F.concat(alone, longer)))
    return files.withColumn("passages", passages).drop("text", "signs_")


def match_statements(statements: DataFrame, templates: DataFrame, least: float = 0.3) -> DataFrame:
    """The best template for each distinct ``statement``: ``statement``, ``license``, ``score``, ``share``.

    ``templates`` has ``license`` and ``notice``, one or more rows for each known
    licence.  An SPDX tag needs none: its expression is the licence, with score 1.
    Words are weighted by their rarity among the notices.  ``score`` is the cosine;
    ties go to the first licence by name, and statements below ``least`` have no row.
    ``share`` is the weight that the statement has in common with the notice.
    """
    n = templates.count()
    terms = templates.select("license", "notice", F.explode(_words("notice")).alias("term")).groupBy(
        "license", "notice", "term").count()
    rarity = F.broadcast(terms.groupBy("term").agg((F.log(F.lit(n + 1) / (F.count("*") + 1)) + 1).alias("rarity")))
    weight = (F.col("count") * F.coalesce("rarity", F.lit(math.log(n + 1) + 1))).alias("weight")
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length")
    known = terms.join(rarity, "term").select("license", "notice", "term", weight)
    known = known.join(known.groupBy("notice").agg(length), "notice").select(
        "license", "notice", "term", (F.col("weight") / F.col("length")).alias("part"))
    distinct = statements.select("statement").distinct().select(
        "statement", F.xxhash64("statement").alias("id"), F.regexp_extract("statement", SPDX, 1).alias("tag"))
    own = distinct.where("tag = ''").select("id", F.explode(_words("statement")).alias("term")) \
        .groupBy("id", "term").count().join(rarity, "term", "left").select("id", "term", weight)
    dots = own.join(F.broadcast(known), "term").groupBy("id", "license", "notice").agg(
        F.sum(F.col("weight") * F.col("part")).alias("share"))
    best = dots.join(own.groupBy("id").agg(length), "id").withColumn("score", F.round(F.col("share") / F.col("length"), 9)).where(
        F.col("score") >= least).groupBy("id").agg(F.min_by(
            F.struct("license", "score", "share"), F.struct(-F.col("score"), "license")).alias("best"))
    return distinct.join(best, "id").select("statement", "best.*").union(
        distinct.where("tag <> ''").select("statement", "tag", F.lit(1.0), F.lit(math.inf)))


def scan_licenses(files: DataFrame, templates: DataFrame) -> DataFrame:
    """Add ``license``, ``score`` and ``origin`` to files with a ``path`` and a ``text``.

    ``origin`` is ``stated`` if the text has a statement that matches a template,
    and ``inherited`` if the licence comes from the nearest directory above that
    holds a licence file; ``score`` is the cosine of the statement.  All three are
    null if there is neither, or if that directory's licence is unknown.  Of several
    statements the one with most in common with its notice counts.  The text is left
    out and every other column stays, but for ones with the three names.  Rows that
    share a path are judged each by its own text.  A null path inherits nothing.
    """
    files = files.drop("license", "score", "origin")
    others = [c for c in files.columns if c != "text"]
    with Scratch(files.sparkSession) as scratch:
        rows = scratch.keep(with_passages(files.select(
            F.struct(*others).alias("file"), F.col("path").alias("path_"), "text",
            F.monotonically_increasing_id().alias("row_"))), "passages")
        stated = rows.select("row_", F.explode("passages").alias("statement"))
        matches = scratch.keep(match_statements(stated, templates), "matches")
        first = F.struct(-F.round("share", 6), -F.col("score"), "license")
        own = stated.join(matches, "statement").groupBy("row_").agg(
            F.min_by(F.struct("license", "score"), first).alias("own"))
        folder = F.regexp_replace("path_", "/?[^/]*$", "")
        judged = scratch.keep(rows.drop("passages").join(own, "row_", "left").withColumn("folder", folder), "judged")

        best = F.struct(F.col("own").isNull(), -F.col("own.score"), "own.license")
        licensed = judged.where(F.col("path_").rlike(LICENSE_FILES)).groupBy(F.col("folder").alias("above")).agg(
            F.min_by(F.struct("own.license", "own.score"), best).alias("known"))
        parts = F.split("folder", "/")
        nearest = scratch.keep(judged.select("folder").distinct().select("folder", F.explode(F.transform(
            F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above")).join(
                licensed, "above").groupBy("folder").agg(F.max_by("known", F.length("above")).alias("known")).select(
                    "folder", "known.*"), "nearest")
        found = lookup(judged, nearest, "folder", "folder", [("license", "above_license"), ("score", "above_score")])
        return scratch.result(found.select(
            "file.*", F.coalesce("own.license", "above_license").alias("license"),
            F.coalesce("own.score", "above_score").alias("score"),
            F.when(F.col("own").isNotNull(), "stated").when(F.col("above_license").isNotNull(), "inherited").alias("origin")))
