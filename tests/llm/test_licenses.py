"""The licence scan on made-up files with real licence sentences, and against a plain TF-IDF cosine."""

import math
import random
import re
from collections import Counter

from loanlens.llm import licenses

GPL_HEADER = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful."""
BSD_GRANT = """/*
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:
 */"""
BSD_LAST = """ * Neither the name of the copyright holder nor the names of its contributors
 * may be used to endorse or promote products derived from this software without
 * specific prior written permission."""


def scan(spark, files):
    rows = spark.createDataFrame(files, "path string, text string")
    return {x.path: (x.license, x.found) for x in licenses.scan_licenses(rows).collect()}


def test_usual_headers_and_tags_are_found(spark):
    files = {"gpl.py": (GPL_HEADER, "GPL-2.0"), "bsd.c": (BSD_GRANT, "BSD-2-Clause"),
             "bsd3.c": (BSD_GRANT + "\n" + BSD_LAST, "BSD-3-Clause"),
             "tag.c": ("// SPDX-License-Identifier: Apache-2.0\nint x;", "Apache-2.0"),
             "later.c": ("/* SPDX-License-Identifier: GPL-3.0-or-later */", "GPL-3.0"),
             "unknown.c": ("// SPDX-License-Identifier: Zlib", None),
             "notice.txt": ("Some words.\nThis work is licensed under the GNU General Public License, version 3.\nMore.", "GPL-3.0"),
             "prose.txt": ("He got a license to drive, and the public was free to use the software.", None),
             "long.txt": ("word " * 300_000 + "\n" + " " * 100_000 + "x\nReleased under the MIT License.", "MIT"),
             "one_line.txt": ("license " + "b" * 300_000 + " word" * 100_000, None), "empty.txt": ("", None)}
    got = scan(spark, [(f"{name}/{name}", text) for name, (text, _) in files.items()])
    assert {p.split("/")[0]: x for p, (x, _) in got.items()} == {name: x for name, (_, x) in files.items()}


def test_files_without_a_header_inherit_from_the_nearest_directory(spark):
    got = scan(spark, [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "print(1)"), ("a/c/d/e.py", ""), ("y.py", None), (None, "x"),
        ("a/b/COPYING", "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nEveryone may copy this.")])
    assert got == {"a/LICENSE": ("MIT", "header"), "a/b/x.py": ("GPL-3.0", "directory"), "a/c/d/e.py": ("MIT", "directory"),
                   "y.py": (None, None), None: (None, None), "a/b/COPYING": ("GPL-3.0", "header")}


def test_no_files_and_repeated_paths(spark):
    rows = spark.createDataFrame([("a", "x", 1), ("a", "Released under the MIT License.", 2)], "path string, text string, own int")
    assert [tuple(r)[:2] for r in licenses.scan_licenses(rows).collect()] == [("a", "MIT")] * 2
    assert licenses.scan_licenses(rows.limit(0)).count() == 0


def test_matches_equal_a_plain_cosine_and_contain_the_cue(spark):
    known = licenses.Templates(licenses.known_texts())
    r = random.Random(4)
    lines = set()
    for *_, terms in known.sentences:
        words = list(terms.elements())
        for part in (0.4, 0.7, 1.0):
            lines.add(" ".join(r.sample(words, math.ceil(part * len(words))) + ["the", *r.choices(["other", "word", "mit"], k=2)]))
    lines = sorted(lines)

    held = Counter(t for *_, terms in known.sentences for t in set(terms))
    n = len(known.sentences)

    def vector(words):
        counts = Counter(w for w in words if w not in licenses.COMMON)
        return {t: (1 + math.log(c)) * (1 + math.log((n + 1) / (held[t] + 1))) for t, c in counts.items()}

    want = {}
    vectors = [vector(terms.elements()) for *_, terms in known.sentences]
    for i, line in enumerate(lines):
        a = vector(re.findall(licenses.TERM, line))
        for j, b in enumerate(vectors):
            cosine = sum(a[t] * b[t] for t in a.keys() & b.keys()) / math.hypot(*a.values()) / math.hypot(*b.values())
            if cosine >= licenses.LEAST_COSINE and len(a.keys() & b.keys()) >= licenses.LEAST_SHARED:
                want[str(i), j] = cosine
    rows = spark.createDataFrame([(str(i), line) for i, line in enumerate(lines)], "key string, line string")
    got = {(x.key, x.sentence): x.score for x in licenses.match_lines(rows, known).collect()}
    assert len(want) > 100 and got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-5 for k in want)
    assert all(re.search(known.cue(), lines[int(i)]) for i, _ in want)
