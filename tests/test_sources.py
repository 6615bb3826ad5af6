import json
import os

from pyspark.sql import functions as F

from loanlens.plans import intake, tables
from loanlens.sources.raw import read_case_requests, read_files
from loanlens.sources.tables import read_day_partitions


def test_raw_requests_keep_malformed_text(spark, scratch):
    folder = os.path.join(scratch, "raw_requests")
    os.makedirs(folder)
    # made-up request bodies, one valid, one truncated, one missing a key
    bodies = {"req-a": json.dumps({"member_id": "M-1", "loan_type": "auto", "loan_amount": "1e3"}),
              "req-b": '{"member_id": "M-2", "loan_type": "auto", "loan_amou',
              "req-c": json.dumps({"member_id": "M-3", "loan_amount": 5})}
    for k, v in bodies.items():
        with open(os.path.join(folder, f"{k}.json"), "w") as fh:
            fh.write(v)
    raw = read_case_requests(spark, folder)
    assert {r.request_id: r.body for r in raw.collect()} == bodies
    cases = spark.createDataFrame([("CU-2027-00041",)], "case_id string")
    res = {r.request_id: r for r in intake.case_intake_frame(raw, cases).collect()}
    assert res["req-a"].outcome == "created" and res["req-a"].case_id.endswith("-00042")
    assert str(res["req-a"].loan_amount) == "1000.000000000"
    assert res["req-b"].error == "Invalid JSON"
    assert res["req-c"].error == "Missing required field: loan_type"
    files = read_files(spark, folder, "*.json")
    assert files.select("path", "length").count() == 3


def test_day_partitions_are_pruned(spark, sf001, scratch):
    out = os.path.join(scratch, "fields_layout")
    tables.write_clustered_fields(spark, sf001, out)
    df = read_day_partitions(spark, out, "extracted_fields", "2024-06-01", "2024-06-30", day_col="extracted_day")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(extracted_day" in plan
    expected = tables.clustered_table_write(spark, sf001).filter(
        F.col("extracted_day").between("2024-06-01", "2024-06-30"))
    assert df.count() == expected.count() > 0


def test_clock_numbering_scheme(spark):
    created = spark.createDataFrame([("r1",)], "request_id string").withColumn(
        "received_at", F.to_timestamp(F.lit("2024-03-01 00:00:12.345")))
    cases = spark.createDataFrame([], "case_id string")
    from loanlens.operators.intake import number_cases
    row = number_cases(created, cases, "clock").first()
    assert row.case_id == "CU-2024-12345"


def test_timestamp_text_is_utc_under_any_session_zone(spark):
    from loanlens.functions.time import iso_utc_text, utc_date
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = spark.sql("SELECT TIMESTAMP'2024-07-05 00:54:41.990769Z' AS t").select(
            iso_utc_text(F.col("t")).alias("s"), utc_date(F.col("t")).alias("d")).first()
        assert row.s == "2024-07-05T00:54:41.990769Z"
        assert str(row.d) == "2024-07-05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
