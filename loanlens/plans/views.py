"""Nested case views and the core-banking export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import rules
from loanlens.functions.time import ISO_UTC_OPTIONS
from loanlens.operators import checklist, status
from loanlens.operators.audit import AUDIT_COLUMNS
from loanlens.plans.extraction import document_summary_frame
from loanlens.plans.review import APPLICANT_FIELDS, field_preference, applicant_frame, corrected_field_frame
from loanlens.sources.tables import read_table

DOC_FIELDS = ("document_id", "document_type", "status", "uploaded_at", "fields_extracted", "avg_confidence",
              "needs_review")


def _case_headers(spark: SparkSession, root: str) -> DataFrame:
    cases = status.distinct_cases(read_table(spark, root, "loan_cases"))
    out = status.with_current_status(cases, "case_id", read_table(spark, root, "status_changes"), "case")
    return out.withColumn("updated_at", F.coalesce(F.col("status_ts"), F.col("updated_at"))) \
        .drop("status_ts", "status_seq")


def case_detail(spark: SparkSession, root: str) -> DataFrame:
    """The nested case view: header, per-document extraction summaries (by
    upload time), missing documents and the extracted applicant profile."""
    docs = read_table(spark, root, "case_documents")
    fields = read_table(spark, root, "extracted_fields")
    reviews = read_table(spark, root, "case_reviews")
    changes = read_table(spark, root, "status_changes")
    heads = _case_headers(spark, root)
    summaries = document_summary_frame(docs, fields, changes)
    per_case = summaries.groupBy("case_id").agg(
        F.array_sort(F.collect_list(F.struct("uploaded_at", "document_id", *[c for c in DOC_FIELDS
                                                                              if c not in ("uploaded_at", "document_id")]))
                     ).alias("_docs"))
    received = checklist.received_types(docs.select("case_id", "document_type"))
    applicant = applicant_frame(fields, reviews)
    out = (heads.join(per_case, "case_id", "left").join(received, "case_id", "left")
           .join(applicant, "case_id", "left"))
    docs_col = F.transform(F.coalesce(F.col("_docs"), F.array()),
                           lambda s: F.struct(*[s[c].alias(c) for c in DOC_FIELDS]))
    doc_type = ("array<struct<document_id:string,document_type:string,status:string,uploaded_at:timestamp,"
                "fields_extracted:bigint,avg_confidence:double,needs_review:boolean>>")
    return out.select(
        "case_id", "status", "created_at", "updated_at", "loan_type", "loan_amount",
        docs_col.cast(doc_type).alias("documents"),
        rules.missing_documents(F.col("loan_type"), F.col("documents_received")).alias("missing_documents"),
        F.struct(*[F.col(n) for n in APPLICANT_FIELDS]).alias("applicant"))


def field_value_maps(fields: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per case: every field name mapped to its preferred value (corrected
    first, then confidence, then later extraction, then smaller id)."""
    f = corrected_field_frame(fields, reviews)
    best = f.groupBy("case_id", "field_name").agg(F.min_by("value", field_preference()).alias("value"))
    return best.groupBy("case_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("field_name", "value")))).alias("field_values"))


def case_export(spark: SparkSession, root: str) -> DataFrame:
    """One export record per case: header, current status and chosen field values."""
    heads = _case_headers(spark, root)
    maps = field_value_maps(read_table(spark, root, "extracted_fields"), read_table(spark, root, "case_reviews"))
    out = heads.join(maps, "case_id", "left")
    empty = F.create_map().cast("map<string,string>")
    return out.select("case_id", "member_id", "loan_type", "loan_amount", "status", "created_at",
                      F.coalesce(F.col("field_values"), empty).alias("field_values"))


def export_cases(spark: SparkSession, root: str, out_dir: str, audit_dir: str, fmt: str = "json",
                 actor: str = "system", exported_at: dt.datetime | None = None) -> DataFrame:
    """Write one record per case as JSON, XML or CSV under ``out_dir`` and append
    one CASE_EXPORTED audit event per case to ``audit_dir``. Returns the events.

    Event ids are hashes of (case, export time), so a retried export writes the
    same ids and readers can de-duplicate them.
    """
    if fmt not in ("json", "xml", "csv"):
        raise ValueError("fmt must be json, xml or csv")
    at = exported_at or dt.datetime.now(dt.timezone.utc)
    recs = case_export(spark, root)
    if fmt == "json":
        recs.write.mode("errorifexists").options(**ISO_UTC_OPTIONS).json(out_dir)
    elif fmt == "xml":
        flat = recs.withColumn("field_values", F.to_json("field_values"))
        (flat.write.mode("errorifexists").options(**ISO_UTC_OPTIONS).option("rowTag", "case")
         .option("rootTag", "cases").xml(out_dir))
    else:
        flat = recs.withColumn("field_values", F.to_json("field_values"))
        flat.write.mode("errorifexists").options(**ISO_UTC_OPTIONS).option("header", True).csv(out_dir)
    events = recs.select(
        F.sha2(F.concat_ws("|", F.lit("CASE_EXPORTED"), F.col("case_id"), F.lit(at.isoformat())), 256)
        .substr(1, 32).alias("event_id"),
        "case_id", F.lit("CASE_EXPORTED").alias("event_type"), F.lit(actor).alias("actor"),
        F.lit(at).alias("timestamp"),
        F.to_json(F.struct(F.lit(fmt).alias("format"), F.col("status"))).alias("payload"),
        F.lit(None).cast("string").alias("ip_address"), F.lit(None).cast("string").alias("user_agent"))
    events = events.select("event_id", *AUDIT_COLUMNS)
    events.write.mode("append").parquet(audit_dir)
    return events
