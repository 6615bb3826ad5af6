"""The audit of filters against a plain simulation of every order."""

import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from loanlens.llm import filter_audit

ROW = "doc_id long, lang string, text string, quality int, toxic int"


def simulate(rows, failing, names):
    """Runs the filters one after the other over the rows: {(part, order, step): numbers}."""
    out = {}
    parts = {r[1] or "" for r in rows}
    for part in parts:
        own = [i for i, r in enumerate(rows) if (r[1] or "") == part]
        shapley = dict.fromkeys(names, 0)
        for order in permutations(names):
            left = set(own)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in failing[i]}
                redundant = sum(f in failing[i] and i not in left for i in own)
                left -= gone
                shapley[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), redundant, sum(failing[i] == {f} for i in own),
                    sum(rows[i][3] == 1 for i in gone), sum(rows[i][4] == 1 for i in gone), f]
        for key, numbers in out.items():
            if key[0] == part:
                numbers[-1] = shapley[numbers[-1]]
    return out


def test_every_order_matches_a_simulation(spark):
    many = " ".join(f"w{i}" for i in range(120))
    texts = [many, many, many + " $", "short", "short", None, "", "A B " * 60, "x " * 300, many.upper(), "SHORT & LOUD", "é" * 50_000,
             many, " \t\n", "word word #"]
    rows = [(i, [None, "", "de", "en"][i % 4], t, i % 2, int(i % 3 == 0)) for i, t in enumerate(texts)]
    rows += [(None, "en", many, 1, 0), (0, "en", many, None, None)]
    failing = []
    for doc_id, _, text, _, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        same = [r[0] for r in rows if (r[2] or "") == text and r[0] is not None]
        failing.append({f for f, x in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search("[#$%&*|]", text), "E": doc_id is not None and min(same) < doc_id}.items() if x})
    docs = spark.createDataFrame(rows, ROW).withColumn("text", F.coalesce("text", F.lit("")))
    marked = filter_audit.mark_repeats(
        docs.select("*", *[c.alias(f) for f, c in filter_audit.text_failures(F.col("text")).items()]), "doc_id", "text", "E")
    got = filter_audit.audit_filters(marked, list("ABCDE"), ["quality", "toxic"], "lang")
    assert {(r.part, r.filter_order, r.step): [*r[3:]] for r in got.collect()} == simulate(rows, failing, "ABCDE")


def test_null_failures_pass_and_empty_tables_give_nothing(spark):
    rows = spark.createDataFrame([("a", True, None, 3), ("a", None, None, None)], "documents string, x boolean, step boolean, good int")
    got = filter_audit.audit_filters(rows, ["x", "step"], ["good"], "documents").collect()
    assert {(r.filter_order, r.step): (r.kept, r.removed, r.good_lost) for r in got} == {
        ("xstep", 1): (1, 1, 3), ("xstep", 2): (1, 0, 0), ("stepx", 1): (2, 0, 0), ("stepx", 2): (1, 1, 3)}
    assert filter_audit.audit_filters(rows.limit(0), ["x"], [], "documents").count() == 0
    with pytest.raises(ValueError):
        filter_audit.audit_filters(rows, list("abcdefgh"), [], "documents")
