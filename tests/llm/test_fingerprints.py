"""Fingerprints against the shingle sets that they stand for."""

import random
import re

from pyspark.sql import functions as F

from loanlens.llm.fingerprints import SIZE, as_text, containment, distinct_shingles, fingerprint, merge_fingerprints, resemblance


def shingles(text):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def made_up(r, n):
    return " ".join(f"w{r.randrange(5000)}{r.choice(['', '.', 'é'])}" for _ in range(n))


def test_estimates_come_close_to_whole_sets(spark):
    r = random.Random(3)
    pairs = []
    for n in (0, 1, 4, 5, 60, 110, 900, 3000, 40_000):
        a = made_up(r, n)
        pairs += [(a, a.upper()), (a, a[:len(a) // 2]), (a, made_up(r, 50) + " " + a), (a, made_up(r, n))]
    pairs += [(None, ""), (None, "x"), ("?!", "..."), ("one two", "One, two!")]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    rows = rows.select("i", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    got = rows.select("i", "a", resemblance(F.col("a"), F.col("b")).alias("like"), containment(F.col("b"), F.col("a")).alias("inside"),
                      distinct_shingles(F.col("a")).alias("n"), as_text(F.col("a")).alias("text")).orderBy("i").collect()
    for x, (a, b) in zip(got, pairs, strict=True):
        a, b = shingles(a), shingles(b)
        exact = len(a | b) <= SIZE
        like = len(a & b) / len(a | b) if a | b else 1
        assert abs(x.like - like) < (1e-9 if exact else 0.18), (x.i, x.like, like)
        inside = len(a & b) / len(b) if b else 1
        assert x.inside is None or abs(x.inside - inside) < (1e-9 if exact else 0.3), (x.i, x.inside, inside)
        assert abs(x.n - len(a)) <= (0 if len(a) < SIZE else 0.35 * len(a))
        assert len(x.a) == min(len(a), SIZE) and len(x.text) == 12 * len(x.a) and x.a == sorted(set(x.a))


def test_merged_parts_equal_the_whole(spark):
    r = random.Random(4)
    parts = [(None if k == 3 else k, " ".join(f"k{k}i{i}w{r.randrange(9)}" for _ in range(5))) for k in range(4) for i in range(300 * k)]
    rows = spark.createDataFrame([*parts, *parts[:50], (0, None), (7, "")], "source int, text string")
    got = {x.source: x.fingerprint for x in merge_fingerprints(
        rows.select("source", fingerprint(F.col("text")).alias("fingerprint")), ["source"]).collect()}
    every = rows.select("source", F.explode(fingerprint(F.col("text"), size=10**6)).alias("h")).distinct()
    want = {x.source: x.h[:SIZE] for x in every.groupBy("source").agg(F.sort_array(F.collect_list("h")).alias("h")).collect()}
    assert got == want | {0: [], 7: []}
    assert merge_fingerprints(rows.limit(0).select("source", F.array(F.lit(1)).alias("fingerprint")), ["source"]).count() == 0
