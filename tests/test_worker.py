import datetime as dt
import json
import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from loanlens import schemas
from loanlens.sources.raw import object_reader, open_uri, table_reader
from loanlens.streaming.worker import start_extraction_worker

ONCE = {"availableNow": True}
FILES = "generation long, gcs_uri string, mime_type string, content binary"
CASE = "gs://b/cases/CU-2024-00001"


def _messages(spark, rows, folder):
    df = spark.createDataFrame(rows, schemas.UPLOAD_MESSAGES)
    df.write.mode("append").parquet(os.path.join(folder, "upload_messages.parquet"))


def _event(i, doc, uri):
    t = dt.datetime(2024, 5, 1, 12, 0, i, tzinfo=dt.timezone.utc)
    data = json.dumps({"case_id": "CU-2024-00001", "document_id": doc, "gcs_uri": uri,
                       "document_type": "paystub_recent_2", "timestamp": t.isoformat()})
    return (1000 + i, t, t, data)


@pytest.fixture
def root(scratch):
    return os.path.join(scratch, "worker-" + uuid.uuid4().hex)


def test_worker_extracts_each_document_once_across_batches(spark, root):
    # made-up files and events for the test
    files = table_reader(spark.createDataFrame([
        (1, f"{CASE}/doc-a.pdf", "application/pdf", b"[99] employer_name: Old scan"),
        (2, f"{CASE}/doc-a.pdf", "application/pdf", b"-- paystub --\n[87] employer_name: Acme: Ltd\n[100] gross_pay: \n[101] x: y\n[] initials: A"),
        (1, f"{CASE}/doc-c.txt", None, "[84] full_name: Ana Ábara".encode()),
        (1, f"{CASE}/doc-jpg.jpg", "image/jpeg", b"\xff\xd8\xff[99] full_name: X"),
    ], FILES))
    stored = spark.createDataFrame([("CU-2024-00001", "doc-old")], "case_id string, document_id string")
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    _messages(spark, [_event(1, "doc-a", f"{CASE}/doc-a.pdf"), _event(6, "doc-old", f"{CASE}/doc-a.pdf"),
                      _event(2, "doc-bad", "s3://b/doc-bad.txt")], root)
    start_extraction_worker(spark, root, files, stored, out, ck, ONCE).awaitTermination()
    _messages(spark, [_event(3, "doc-a", f"{CASE}/doc-a.pdf"), _event(4, "doc-c", f"{CASE}/doc-c.txt"),
                      _event(5, "doc-missing", f"{CASE}/doc-missing.txt"), _event(7, "doc-jpg", f"{CASE}/doc-jpg.jpg")], root)
    start_extraction_worker(spark, root, files, stored, out, ck, ONCE).awaitTermination()
    fields = spark.read.parquet(os.path.join(out, "extracted_fields"))
    got = sorted((r.document_id, r.field_name, r.value, r.confidence) for r in fields.collect())
    assert got == [("doc-a", "employer_name", "Acme: Ltd", 0.87), ("doc-a", "gross_pay", "", 1.0), ("doc-c", "full_name", "Ana Ábara", 0.84)]
    rejected = spark.read.parquet(os.path.join(out, "rejected_events")).collect()
    assert [r.error for r in rejected] == ["Invalid URI: s3://b/doc-bad.txt"]
    statuses = spark.read.parquet(os.path.join(out, "status_changes"))
    latest = {r.entity_id: r.status for r in statuses.groupBy("entity_id").agg(F.max(F.struct("ts", "seq", "status")).alias("w"))
              .select("entity_id", "w.status").collect()}
    assert latest == {"doc-a": "EXTRACTED", "doc-c": "NEEDS_REVIEW", "doc-missing": "FAILED", "doc-jpg": "FAILED",
                      "CU-2024-00001": "NEEDS_REVIEW"}


def test_ten_events_open_ten_objects(spark, root):
    os.makedirs(f"{root}/store")
    os.makedirs(f"{root}/opened")
    for i in range(30):
        with open(f"{root}/store/{i}.txt", "w") as f:
            f.write(f"[90] full_name: N{i}")

    def open_object(uri):
        path = uri.replace("gs://b", f"{root}/store")
        open(f"{root}/opened/{uuid.uuid4().hex}", "w").close()
        return open_uri(f"file://{path}")

    _messages(spark, [_event(i, f"doc-{i}", f"gs://b/{i}.txt") for i in range(9)] + [_event(40, "doc-40", "gs://b/40.txt")], root)
    stored = spark.createDataFrame([], schemas.EXTRACTED_FIELDS)
    start_extraction_worker(spark, root, object_reader(open_object), stored, f"{root}/out", f"{root}/ck", ONCE).awaitTermination()
    assert {r.value for r in spark.read.parquet(f"{root}/out/extracted_fields").collect()} == {f"N{i}" for i in range(9)}
    assert len(os.listdir(f"{root}/opened")) == 10


def test_failed_messages_wait_longer_after_each_attempt(spark, root):
    """No message follows the first; the worker is stopped and started again in between."""
    def run(until):
        q = start_extraction_worker(spark, root, object_reader(lambda uri: None), spark.createDataFrame([], schemas.EXTRACTED_FIELDS),
                                    f"{root}/out", f"{root}/ck", {"processingTime": "200 milliseconds"}, first_wait_s=1)
        end = time.time() + 90
        while time.time() < end and q.exception() is None:
            time.sleep(0.5)
            try:
                tries = spark.read.parquet(f"{root}/out/delivery_attempts").orderBy("attempt").collect()
            except Exception:  # not written yet
                continue
            if len(tries) >= until:
                break
        q.stop()
        assert q.exception() is None
        return tries

    _messages(spark, [_event(1, "doc-late", f"{CASE}/doc-late.txt")], root)
    run(2)
    tries = run(5)
    assert [(r.message_id, r.attempt, r.ok) for r in tries] == [(1001, i, False) for i in range(1, 6)]
    waits = [(b.attempted_at - a.attempted_at).total_seconds() for a, b in zip(tries, tries[1:])]
    assert all(w >= 2**i for i, w in enumerate(waits)), waits
