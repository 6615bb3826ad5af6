import os

import pytest
from pyspark.sql import functions as F

from loanlens.plans import imports
from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bulk_import_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(imports.bulk_file_import(spark, root), root, imports.BULK_FILE_IMPORT_SQL, ["case_id"])


def test_a_second_import_adds_nothing(spark, sf0001, scratch):
    out = os.path.join(scratch, "bulk")
    first = imports.run_bulk_import(spark, sf0001, out, "1").agg(F.sum("new_documents")).first()[0]
    assert imports.run_bulk_import(spark, sf0001, out, "1").agg(F.sum("new_documents")).first()[0] == first > 0
    again = imports.run_bulk_import(spark, sf0001, out, "2")
    assert again.filter("new_documents > 0 OR case_status IS NOT NULL").count() == 0 < again.count()
    docs = spark.read.parquet(f"{out}/documents")
    assert docs.count() == first == docs.select("document_id").distinct().count()
    for table in ("upload_events", "audit_log"):
        assert spark.read.parquet(f"{out}/{table}").count() == first
    fields = spark.read.parquet(f"{out}/extracted_fields")
    assert fields.join(docs, "document_id", "left_anti").count() == 0 < fields.count()


def test_references_say_why_they_are_refused(spark):
    # made-up references and files
    uri = "gs://b/incoming/"
    refs = [(1, "c1", uri + "a"), (2, "c1", uri + "a"), (3, "c1", uri + "same"), (4, "none", uri + "a"), (5, None, uri + "a"), (6, "c1", None),
            (7, "c1", "s3://b/a"), (8, "c1", uri + "absent"), (9, "c1", uri + "empty"), (10, "c2", uri + "a"), (11, "c2", uri + "old")]
    files = [(1, uri + "a", b"old version"), (2, uri + "a", b"x"), (1, uri + "same", b"x"), (1, uri + "empty", b"x"), (2, uri + "empty", b""),
             (1, uri + "old", b"y")]
    refs = spark.createDataFrame(refs, "reference_id long, case_id string, gcs_uri string").selectExpr(
        "*", "timestamp '2024-01-01' received_at", "if(reference_id = 1, null, 'w2') document_type")
    docs = spark.createDataFrame([("c2", "doc-1", uri + "old", "other")], "case_id string, document_id string, gcs_uri string, file_hash_sha256 string")
    read = imports.table_reader(spark.createDataFrame(files, "generation long, gcs_uri string, content binary").withColumn("mime_type", F.lit("")))
    got = {r.reference_id: r for r in imports.register_references(
        refs.unionByName(refs), spark.createDataFrame([("c1",), ("c2",)], "case_id string"), docs, read).collect()}
    assert [got[i].outcome for i in range(1, 12)] == ["registered", "duplicate", "duplicate", *["rejected"] * 6, "registered", "duplicate"]
    assert [got[i].error for i in range(4, 10)] == [
        "Case not found: none", "Case not found: None", "Invalid URI: None", "Invalid URI: s3://b/a", f"File not found: {uri}absent",
        f"Empty file: {uri}empty"]
    assert got[1].document_id == got[2].document_id == got[3].document_id != got[10].document_id and got[11].document_id == "doc-1"
    assert got[1].file_size_bytes == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extraction_recovery_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(imports.extraction_recovery(spark, root), root, imports.EXTRACTION_RECOVERY_SQL, ["case_id", "document_id"])


def test_lost_events_are_published_once(spark, sf001, scratch):
    out = os.path.join(scratch, "recovery")
    gaps = imports.run_extraction_recovery(spark, sf001, out, "1")
    lost = gaps.filter("cause = 'not_published'").count()
    imports.run_extraction_recovery(spark, sf001, out, "1")
    imports.run_extraction_recovery(spark, sf001, out, "2")
    events = imports.parse_events(spark.read.parquet(f"{out}/upload_events"))
    assert events.filter("error IS NULL").count() == events.select("document_id").distinct().count() == lost > 0
