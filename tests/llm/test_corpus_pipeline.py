"""What each stage of the corpus pipeline keeps, on made-up documents with columns of any name."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

EXTRA = ["_key", "_hints", "n_words", "n_hit", "items", "p_quality", "p_toxic", "size", "_place", "_source", "_plan", "number", "class_id",
         "document", "id", "row", "taken"]


def made_up(seed, words=60):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(3000)}" for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark, scratch):
    root = f"{scratch}/corpus"
    # made-up insults, and a made-up card number
    texts = {i: made_up(i) + (" zorg zorgy blarg snorf" if i % 4 == 0 else "") for i in range(400)}
    texts |= {500: texts[1], 501: texts[2] + " more", 502: made_up(900, 20), 503: "pay with 4012356648193872 " + made_up(503), 504: None, 505: ""}
    rows = [(i, t) for i, t in texts.items()] + [(3, made_up(777)), (501, texts[2] + " more"), (None, made_up(778))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"source": F.concat(F.lit("s"), F.col("doc_id") % 3), "n_chars": F.length("text").cast("long"), **{c: F.lit(f"own {c}") for c in EXTRA}})
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("b1", texts[502])], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages_keep_what_they_should(spark, corpus):
    stages = dict(corpus_pipeline.STAGES)
    docs = spark.read.parquet(f"{corpus}/documents.parquet")

    def run(name):
        out = stages[name](spark, docs, corpus)
        rows = out.collect()
        assert name == "mixing" or out.columns == docs.columns
        assert all(r[c] == f"own {c}" for r in rows for c in EXTRA if name != "mixing" or c not in ("size", "taken"))
        return rows

    rows = run("toxicity")
    assert not [r for r in rows if "zorg" in (r.text or "")] and len(rows) == docs.count() - 100
    kept = {(r.doc_id, r.text) for r in run("near_duplicates")}
    assert {i for i, _ in kept} == {*range(400), 502, 503, 504, 505, None} and len([i for i, _ in kept if i == 3]) == 2
    assert {r.doc_id for r in run("decontamination")} == {*range(400), 500, 501, 503, 504, 505, None}
    rows = {r.doc_id: r for r in run("personal_data") if r.doc_id == 503 or r.doc_id == 7}
    assert "4012356648193872" not in rows[503].text and rows[503].n_chars == len(rows[503].text) and rows[7].text == made_up(7)
    rows = run("mixing")
    assert all(0 < r.taken <= 3 * r["size"] and r["size"] == len(r.text.split()) for r in rows)


def test_empty_tables_pass_every_stage(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus).count() == 0
