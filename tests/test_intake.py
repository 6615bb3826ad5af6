import os

import pytest
from pyspark.sql import functions as F

from loanlens.plans import intake
from oracle import assert_same, duckdb_rows


def test_case_intake_matches_sql(spark, sf001):
    assert_same(intake.case_intake(spark, sf001), sf001, intake.CASE_INTAKE_SQL, ["request_id"])


def test_review_intake_matches_sql(spark, sf001):
    assert_same(intake.review_intake(spark, sf001), sf001, intake.REVIEW_INTAKE_SQL, ["request_id", "position"])


def test_case_intake_odd_rows(spark, odd_dir):
    res = intake.case_intake(spark, odd_dir)
    n = spark.read.parquet(f"{odd_dir}/case_requests.parquet").count()
    assert res.count() == n == res.select("request_id").distinct().count()
    created = res.filter(F.col("outcome") == "created")
    assert created.select("case_id").distinct().count() == created.count()
    assert res.filter((F.col("outcome") == "rejected") & F.col("case_id").isNotNull()).count() == 0


def test_document_intake_rules(spark, sf001):
    res = intake.document_intake(spark, sf001).cache()
    _, rows = duckdb_rows(sf001, """
        SELECT request_id, CASE WHEN case_id IS NULL OR case_id NOT IN (SELECT case_id FROM loan_cases)
                                THEN 'Case not found: ' || coalesce(case_id, 'None')
                                WHEN content IS NULL OR octet_length(content) = 0 THEN 'No file provided' END,
               CASE WHEN content IS NOT NULL AND octet_length(content) > 0 THEN sha256(content) END
        FROM document_uploads""")
    got = {r.request_id: r for r in res.collect()}
    assert len(got) == len(rows)
    for rid, err, h in rows:
        r = got[rid]
        assert r.error == err
        if err is None:
            assert r.file_hash_sha256 == h and r.status in ("success", "duplicate")
    new = res.filter(F.col("status") == "success")
    stored = spark.read.parquet(f"{sf001}/case_documents.parquet").select("document_id")
    assert new.join(stored, "document_id", "left_semi").count() == 0
    assert new.select("document_id").distinct().count() == new.count()
    assert new.filter(~F.col("document_id").rlike("^doc-[0-9a-f]{12}$")).count() == 0
    pairs = res.filter(F.col("status") != "rejected").groupBy("case_id", "file_hash_sha256") \
        .agg(F.countDistinct("document_id").alias("ids"))
    assert pairs.filter(F.col("ids") != 1).count() == 0


def test_document_intake_rerun_writes_nothing_twice(spark, sf001, scratch):
    out = os.path.join(scratch, "doc_intake")
    first = intake.run_document_intake(spark, sf001, out, "b1").count()
    again = intake.run_document_intake(spark, sf001, out, "b1").count()
    assert first == again > 0
    later = intake.run_document_intake(spark, sf001, out, "b2")
    assert later.count() == 0
    docs = spark.read.parquet(f"{out}/documents")
    assert docs.count() == docs.select("document_id").distinct().count()
    assert spark.read.parquet(f"{out}/files").count() == docs.count()
    assert spark.read.parquet(f"{out}/upload_events").count() == docs.count()


def test_case_intake_rerun_creates_no_case_twice(spark, sf0001, scratch):
    out = os.path.join(scratch, "case_intake")
    a = intake.run_case_intake(spark, sf0001, out, "b1").filter(F.col("outcome") == "created").count()
    intake.run_case_intake(spark, sf0001, out, "b1")
    intake.run_case_intake(spark, sf0001, out, "b2")
    cases = spark.read.parquet(f"{out}/cases")
    assert cases.count() == a == cases.select("case_id").distinct().count()
    audit = spark.read.parquet(f"{out}/audit_log")
    assert audit.count() == a


@pytest.mark.parametrize("batch", ["r1"])
def test_review_intake_writes(spark, sf001, scratch, batch):
    out = os.path.join(scratch, "review_intake")
    receipts = intake.run_review_intake(spark, sf001, out, batch)
    reviews = spark.read.parquet(f"{sf001}/case_reviews.parquet")
    assert receipts.count() == reviews.count()
    assert receipts.filter(~F.col("review_id").rlike("^rev-[0-9a-f]{8}$")).count() == 0
    corr = spark.read.parquet(f"{out}/field_corrections")
    assert corr.count() == intake.review_intake(spark, sf001).count()


def test_unique_ids_rehash_clashes(spark):
    from loanlens.operators.intake import hex_id, unique_hex_ids
    rows = spark.createDataFrame([(f"r{i}",) for i in range(50)], "k string")
    # made-up stored ids: the first-round ids of r0..r9 are already taken
    taken = rows.filter(F.col("k").isin(*[f"r{i}" for i in range(10)])).select(
        hex_id("doc-", 3, F.col("k"), F.lit("0")).alias("document_id"))
    out = unique_hex_ids(rows, taken, "k", "doc-", 3, "document_id").collect()
    ids = [r.document_id for r in out]
    assert len(out) == 50 and len(set(ids)) == 50
    assert not set(ids) & {r.document_id for r in taken.collect()}
