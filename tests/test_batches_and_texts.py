import datetime as dt
import json
import os
import uuid

from pyspark.sql import functions as F

from loanlens import schemas
from loanlens.functions.jsontext import is_json_object
from loanlens.functions.time import parse_utc_text
from loanlens.plans.delivery import parse_events
from loanlens.plans.imports import register_references, table_reader
from loanlens.plans.intake import run_case_intake, upload_events
from loanlens.sources.writers import apply_retention


def test_only_strict_json_objects_pass(spark):
    texts = ['{"a":1}', '{"a":"]"}', "{'a':'1'}", '{"a":"1"} x', '{"a":1}, {"b":2}', "[1]", "{", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.ok for r in rows.select("i", is_json_object(F.col("t")).alias("ok")).orderBy("i").collect()]
    assert got == [True, True] + [False] * 7


def test_date_only_text_is_midnight_utc_in_any_session(spark):
    row = spark.createDataFrame([("2024-05-01",)], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert row.select(F.unix_seconds(parse_utc_text(F.col("t")))).first()[0] == 1714521600
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_retry_in_a_later_batch_gets_the_first_case(spark, scratch):
    root, out = (os.path.join(scratch, x + uuid.uuid4().hex) for x in ("in-", "out-"))
    # made-up request, sent again later under the same key
    body = json.dumps({"member_id": "m1", "loan_type": "auto", "loan_amount": 5, "idempotency_key": "k1"})
    at = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    spark.createDataFrame([], schemas.SCHEMAS["loan_cases"]).write.parquet(f"{root}/loan_cases.parquet")
    names = schemas.SCHEMAS["case_requests"].fieldNames()
    for i in range(2):
        row = {"request_id": f"r{i}", "received_at": at + dt.timedelta(days=i), "body": body}
        spark.createDataFrame([tuple(row.get(n) for n in names)], schemas.SCHEMAS["case_requests"]).write.mode(
            "append").parquet(f"{root}/case_requests.parquet")
        result = run_case_intake(spark, root, out, f"b{i}").collect()
        assert [(r.request_id, r.outcome, r.case_id) for r in result] == [
            (f"r{i}", ["created", "duplicate"][i], "CU-2024-00001")]
    assert spark.read.parquet(f"{out}/cases").count() == 1


def test_two_types_of_one_file_register_once(spark):
    uri = "gs://b/cases/c/x.pdf"
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    refs = spark.createDataFrame([(i, at, "c", uri, t) for i, t in enumerate(["paystub", "w2", None])],
                                 "reference_id long, received_at timestamp, case_id string, gcs_uri string, document_type string")
    cases = spark.createDataFrame([("c",)], "case_id string")
    docs = spark.createDataFrame([], schemas.SCHEMAS["case_documents"])
    files = table_reader(spark.createDataFrame([(1, uri, None, b"x", at)], schemas.SCHEMAS["document_files"]))
    got = register_references(refs, cases, docs, files).collect()
    assert sorted((r.outcome, str(r.document_type)) for r in got) == [("duplicate", "None"), ("duplicate", "w2"), ("registered", "paystub")]
    assert len({r.document_id for r in got}) == 1


def test_published_events_are_messages_the_worker_parses(spark):
    at = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    docs = spark.createDataFrame([(f"doc-{i}", "c", "w2", f"gs://b/cases/c/doc-{i}.pdf", at) for i in range(3)],
                                 "document_id string, case_id string, document_type string, gcs_uri string, uploaded_at timestamp")
    events = parse_events(upload_events(docs)).collect()
    assert len({r.message_id for r in events}) == 3 and not [r for r in events if r.error]


def test_second_retention_run_leaves_no_expired_day(spark, scratch, sf0001):
    out = os.path.join(scratch, "kept-" + uuid.uuid4().hex)
    for as_of in (dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2031, 1, 1, tzinfo=dt.timezone.utc)):
        apply_retention(spark, sf0001, out, as_of, ("loan_cases",))
    oldest = spark.read.parquet(f"{out}/loan_cases").agg(F.min("day")).first()[0]
    assert oldest >= dt.date(2031, 1, 1) - dt.timedelta(days=2555)
