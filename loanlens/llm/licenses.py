"""Finds the licence of every file: from its own header, else from the nearest licence file above it.

Sentences and lines of a file are compared with those of known licences and
their usual headers by the cosine of their TF-IDF vectors. The same sentences
occur in millions of files, so each distinct one is compared once. The licence
whose text is found most completely wins. A file without a match takes the
licence of the licence file in its directory or in the nearest directory above;
that is worked out once per directory.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.session import reuse

# Names in use by SPDX identifier.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "ISC": ["ISC License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "Unlicense": ["Unlicense"],
}

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as
published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.
You should have received a copy of the GNU {0} along with this program."""

# Licence texts, or for long ones their titles, and the headers that they ask for.
TEXTS = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software."""),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + """ 3. Neither the name of the copyright holder nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-2.0", _GNU.format("General Public License", "2")),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", _GNU.format("General Public License", "3")),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", "3")),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", _GNU.format("Affero General Public License", "3")),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""),
]

LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([-._].*)?$"
LEAST_COSINE = 0.75
# Sentences of licences with fewer different terms say too little by themselves.
LEAST_TERMS = 3
# So many terms must be the same: one rare word, such as a name, can make most of a short notice's vector.
LEAST_SHARED = 3
MOST_BROADCAST_BYTES = 8 << 20

# The most common English words; they are left out of all vectors.
COMMON = """a about all also an and any are as at be been but by can do for from had has have he her his i if in into is it
its may more my no not of on one only or other our out she so some that the their them there they this to under up was we
were what when which who will with would you your""".split()

TERM = r"[a-z]+|[0-9]+(?:\.[0-9]+)*"
SENTENCE_END = r"(?<=[.!?])\s+|\n+"
# Comment marks and spaces at both ends of a line.
MARGIN = r"(?m)^[ \t#*;%/!<>|-]++|(?<![ \t\r*/>|-])[ \t\r*/>|-]++$"
LINE_BREAK = r"(?<!\n)\n(?!\n)"


def known_texts() -> list[tuple[str, str]]:
    """Licence texts and headers, short notices by name, and SPDX tags: (identifier, text)."""
    notices = [(i, f"{verb} under the {name}") for i, names in NAMES.items() for name in names
               for verb in ("Licensed", "Released", "This work is licensed")]
    tags = [(i, f"SPDX-License-Identifier: {i}{end}") for i in NAMES
            for end in (("", "-only", "-or-later") if "GPL" in i else ("",))]
    return TEXTS + notices + tags


class Templates:
    """TF-IDF vectors of the sentences of known licence texts."""

    def __init__(self, texts: list[tuple[str, str]]):
        self.sentences = []  # (text number, licence, sentences in the text, terms)
        for number, (name, text) in enumerate(texts):
            parts = [Counter(t for t in re.findall(TERM, s.lower()) if t not in COMMON)
                     for s in re.split(SENTENCE_END, re.sub(LINE_BREAK, " ", text))]
            parts = [p for p in parts if len(p) >= LEAST_TERMS]
            self.sentences += [(number, name, len(parts), p) for p in parts]
        held = Counter(term for *_, terms in self.sentences for term in terms)
        self.rarest = log(len(self.sentences) + 1) + 1  # weight of a term that no licence has
        self.idf = {term: self.rarest - log(n + 1) for term, n in held.items()}
        self.shares = []
        for *_, terms in self.sentences:
            weights = {t: (1 + log(n)) * self.idf[t] for t, n in terms.items()}
            size = sqrt(sum(w * w for w in weights.values()))
            self.shares.append({t: w / size for t, w in weights.items()})

    def cue(self) -> str:
        """A pattern that every text near enough to a licence sentence contains.

        A cosine is at most the length of the part of the licence's vector that
        the other text shares. So words are chosen until, in each sentence, the
        rest is too short to reach LEAST_COSINE, or has fewer than LEAST_SHARED
        words. Very short words come last.
        """
        chosen: set[str] = set()
        while True:
            gain: Counter[str] = Counter()
            for shares in self.shares:
                rest = {t: s * s for t, s in shares.items() if t not in chosen}
                if len(rest) >= LEAST_SHARED and sum(rest.values()) >= LEAST_COSINE**2 - 1e-6:
                    for term, part in rest.items():
                        gain[term] += part * (len(term) > 3 or 0.001)
            if not gain:
                return r"(?i)(?<![a-z])(?:" + "|".join(map(re.escape, sorted(chosen))) + ")(?![a-z])"
            chosen.add(min(gain, key=lambda term: (-gain[term], term)))


def match_lines(lines: DataFrame, templates: Templates) -> DataFrame:
    """Licence sentences near each of ``lines`` (key, line): key, sentence, text_no, license, sentences, score."""
    spark = lines.sparkSession
    idf = spark.createDataFrame(list(templates.idf.items()), "term string, idf double")
    known = spark.createDataFrame(
        [(i, term, share) for i, shares in enumerate(templates.shares) for term, share in shares.items()],
        "sentence int, term string, share double")
    origin = spark.createDataFrame([(i, *s[:3]) for i, s in enumerate(templates.sentences)],
                                   "sentence int, text_no int, license string, sentences int")

    terms = F.regexp_extract_all(F.lower("line"), F.lit(TERM), F.lit(0))
    own = lines.select("key", F.explode(terms).alias("term")).filter(~F.col("term").isin(COMMON)).groupBy(
        "key", "term").agg(F.count(F.lit(1)).alias("tf"))
    own = reuse(own.join(F.broadcast(idf), "term", "left").select(
        "key", "term", ((1 + F.log("tf")) * F.coalesce("idf", F.lit(templates.rarest))).alias("weight")))
    norms = own.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    dots = own.join(F.broadcast(known), "term").groupBy("key", "sentence").agg(
        F.sum(F.col("weight") * F.col("share")).alias("dot"), F.count(F.lit(1)).alias("shared"),
    ).filter(F.col("shared") >= LEAST_SHARED)
    near = dots.join(norms, "key").withColumn("score", F.round(F.col("dot") / F.col("norm"), 6))
    return near.filter(F.col("score") >= LEAST_COSINE).join(F.broadcast(origin), "sentence").select(
        "key", "sentence", "text_no", "license", "sentences", "score")


def _passages(text: Column, cue: str) -> Column:
    """The sentences and the single lines of a text that may speak of a licence, comment marks removed."""
    clean = F.regexp_replace(F.when(text.rlike(cue), text), MARGIN, "")
    sentences = F.split(F.regexp_replace(clean, LINE_BREAK, " "), SENTENCE_END)
    return F.array_distinct(F.filter(F.concat(sentences, F.split(clean, r"\n")), lambda line: line.rlike(cue)))


def scan_licenses(files: DataFrame, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per row of ``files`` (path, text): path, license, score and ``found`` (header or directory).

    The whole text is looked at. ``texts`` are the known licence texts, by
    default those of :func:`known_texts`. Of several licences in a file the one
    with the most sentences found counts, then the one with the shorter text;
    ``score`` is the mean cosine of these sentences. A file without a match
    and without a licence file above it has nulls, and so has a null text in
    such a place or a row without a path. Of several licence files in a
    directory the closest match counts, then the last in order of name. Rows
    that share a path count as one file with all their texts.
    """
    templates = Templates(known_texts() if texts is None else texts)
    spoken = reuse(files.filter("path IS NOT NULL").select(
        "path", F.explode(_passages(F.col("text"), templates.cue())).alias("line")).withColumn("key", F.md5("line")))
    near = match_lines(spoken.select("key", "line").distinct(), templates)
    found = spoken.select("path", "key").join(near, "key").groupBy("path", "text_no", "license", "sentences", "sentence").agg(
        F.max("score").alias("score"))
    found = found.groupBy("path", "text_no", "license", "sentences").agg(
        F.round(F.sum("score"), 4).alias("sum"), F.round(F.avg("score"), 4).alias("score"))
    own = reuse(found.groupBy("path").agg(F.max(F.struct(
        "sum", (-F.col("sentences")).alias("brief"), "score", "license")).alias("own")))

    folder = F.regexp_replace("path", "/?[^/]*$", "")
    of_folder = own.filter(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENSE_FILE)).groupBy(folder.alias("above")).agg(
        F.max(F.struct("own.score", "path", "own.license")).alias("file"))
    steps = F.split("folder", "/")
    folders = files.select(folder.alias("folder")).filter("folder IS NOT NULL").distinct()
    nearest = folders.select("folder", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))).alias("depth", "above"))
    nearest = reuse(nearest.join(of_folder, "above").groupBy("folder").agg(
        F.max(F.struct("depth", "file")).alias("near")).select("folder", "near.file"))
    # One directory may hold most files. Sent to all executors, a small table of directories spares them a shuffle.
    size = nearest.agg(F.sum(F.octet_length("folder") + F.octet_length("file.path") + 100).alias("bytes")).first()["bytes"]
    if (size or 0) <= MOST_BROADCAST_BYTES:
        nearest = F.broadcast(nearest)

    rows = files.select("path", folder.alias("folder")).join(own, "path", "left").join(nearest, "folder", "left")
    source = F.when(F.col("own").isNotNull(), "header").when(F.col("file").isNotNull(), "directory")
    return rows.select("path", F.coalesce("own.license", "file.license").alias("license"),
                       F.coalesce("own.score", "file.score").alias("score"), source.alias("found"))
