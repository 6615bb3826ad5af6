"""Vector codes against a version that compares every part with every entry in every round."""

import math

import numpy as np
import pytest

from loanlens.llm import vector_codes


def plain(rows, parts, entries, rounds, width):
    """{row number: (code, error)} and the codebooks, in unbounded whole numbers."""
    most = vector_codes.largest_value(parts * width)
    x = [[min(max(math.floor(4096 * v), -most), most) for v in vector] + [0] * (parts * width - len(vector)) for _, vector in rows]
    x = [[v[p * width:(p + 1) * width] for p in range(parts)] for v in x]
    first = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0, rows[i][1]))[:entries]
    books = [[x[i][p] for i in first] for p in range(parts)]

    def nearest(part, book):
        far = [sum((a - b) ** 2 for a, b in zip(part, e, strict=True)) for e in book]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        code = [[nearest(v[p], books[p])[0] for p in range(parts)] for v in x]
        for p in range(parts):
            for e in range(len(first)):
                own = [v[p] for v, c in zip(x, code, strict=True) if c[p] == e]
                if own:
                    books[p][e] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    final = [[nearest(v[p], books[p]) for p in range(parts)] for v in x]
    return [([c for c, _ in f], sum(d for _, d in f)) for f in final], books


def compare(spark, rows, parts=4, entries=6, rounds=6):
    docs = spark.createDataFrame([(i, *r, "kept") for i, r in enumerate(rows)], "row int, vec_id long, embedding array<double>, x string")
    good = [i for i, (_, v) in enumerate(rows) if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    width = max(1, -(-max([0, *(len(rows[i][1]) for i in good)]) // parts))
    codes, books = vector_codes.encode_vectors(docs.repartition(3), parts=parts, entries=entries, rounds=rounds)
    want, want_books = plain([rows[i] for i in good], parts, entries, rounds, width)
    assert books.tolist() == want_books
    assert {r.row: (r.code, r.error, r.x) for r in codes.collect()} == {i: (*w, "kept") for i, w in zip(good, want, strict=True)}


def test_codes_match_full_comparison(spark):
    r = np.random.default_rng(5)
    middle = r.normal(size=(9, 8))
    rows = [(i, (middle[i % 9] + r.normal(size=8) * r.choice([0.1, 1])).tolist()) for i in range(1500)]
    rows += [(2000, rows[3][1])] * 400  # repeated rows
    compare(spark, rows)


def test_ties_go_to_the_lower_number(spark):
    r = np.random.default_rng(6)
    compare(spark, [(i, (r.integers(-2, 3, 8) / 4096).tolist()) for i in range(700)])


def test_odd_vectors(spark):
    r = np.random.default_rng(7)
    rows = [(i, r.normal(size=5).tolist()) for i in range(40)]
    rows += [(None, [1.0] * 5), (50, None), (51, [1.0, None]), (52, [math.nan] * 5), (53, [math.inf] * 5), (54, []), (55, [1e300, -1e300]), (3, [2.0])]
    compare(spark, rows)
    compare(spark, rows[:2])
    compare(spark, [(1, None)])


def test_bounds_spare_most_comparisons(monkeypatch):
    r = np.random.default_rng(8)
    x = (r.normal(size=(12, 1, 8))[r.integers(0, 12, 4000)] * 4096 + r.normal(size=(4000, 1, 8)) * 400).astype(np.int32)
    history = [x[:12].transpose(1, 0, 2).astype(np.int64)]
    code, bound, stamp = np.zeros((4000, 1), np.int32), np.full((4000, 1), -1.0), np.zeros((4000, 1), np.int32)
    compared = []
    for now in range(7):
        vector_codes.assign(x, code, bound, stamp, history)
        compared.append((stamp == now).mean())
        history.append(np.array([[x[code[:, 0] == e, 0].mean(axis=0) if (code == e).any() else history[-1][0, e] for e in range(12)]]).astype(np.int64))
    assert compared[0] == 1 and compared[-1] < 0.2


def test_sums_by_key_join_nulls_and_hold_at_64_bits(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), (None, 5), (None, 6), ("b", None), ("c", 2**62), ("c", 2**62)], "_key string, v long")
    got = sorted((str(r[0]), r.v, r.total) for r in vector_codes.sum_by(rows, "_key", "v", "total").collect() if r.v is not None)
    assert got == [("None", 5, 11), ("None", 6, 11), ("a", 1, 3), ("a", 2, 3), ("c", 2**62, 2**63 - 1), ("c", 2**62, 2**63 - 1)]
