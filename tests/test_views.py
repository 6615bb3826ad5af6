import datetime as dt
import os

from pyspark.sql import functions as F

from loanlens.plans import extraction, review, views


def test_case_detail_is_consistent_with_parts(spark, sf001):
    detail = views.case_detail(spark, sf001)
    n_cases = spark.read.parquet(f"{sf001}/loan_cases.parquet").select("case_id").distinct().count()
    assert detail.count() == n_cases
    flat = detail.select("case_id", F.explode("documents").alias("d")).select("case_id", "d.*")
    known = spark.read.parquet(f"{sf001}/loan_cases.parquet").select("case_id").distinct()
    summaries = extraction.document_summaries(spark, sf001).join(known, "case_id", "left_semi").drop("case_id")
    assert flat.count() == summaries.count()
    assert flat.drop("case_id").exceptAll(summaries.select(*flat.drop("case_id").columns)).count() == 0
    applicants = review.extracted_applicant(spark, sf001)
    nested = detail.filter(F.col("applicant.full_name").isNotNull() | F.col("applicant.address").isNotNull()) \
        .select("case_id", "applicant.*")
    assert nested.exceptAll(applicants.select(*nested.columns)).count() == 0
    row = detail.filter(F.size("documents") > 1).first()
    keys = [(d.uploaded_at, d.document_id) for d in row.documents]
    assert keys == sorted(keys)


def test_case_export_map_agrees_with_applicant(spark, sf001):
    exp = views.case_export(spark, sf001)
    app = review.extracted_applicant(spark, sf001)
    j = exp.join(app, "case_id").select("case_id", F.col("field_values")["full_name"].alias("a"), F.col("full_name"))
    assert j.filter(~F.col("a").eqNullSafe(F.col("full_name"))).count() == 0
    assert exp.filter(F.size("field_values") == 0).count() > 0


def test_export_writes_records_and_audit(spark, sf001, scratch):
    out, audit = os.path.join(scratch, "export_json"), os.path.join(scratch, "export_audit")
    at = dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)
    events = views.export_cases(spark, sf001, out, audit, "json", exported_at=at)
    n = views.case_export(spark, sf001).count()
    assert spark.read.json(out).count() == n
    assert spark.read.parquet(audit).select("event_id").distinct().count() == n == events.count()
    views.export_cases(spark, sf001, os.path.join(scratch, "export_csv"), audit, "csv", exported_at=at)
    assert spark.read.option("header", True).csv(os.path.join(scratch, "export_csv")).count() == n
    views.export_cases(spark, sf001, os.path.join(scratch, "export_xml"), audit, "xml", exported_at=at)
    assert spark.read.option("rowTag", "case").xml(os.path.join(scratch, "export_xml")).count() == n
