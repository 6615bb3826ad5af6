"""Checklist jobs: received and missing documents per case, and their trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import rules
from loanlens.functions.time import days_between, utc, utc_month
from loanlens.operators import checklist, status
from loanlens.sources.tables import read_table


def document_checklist(spark: SparkSession, root: str, rules_name: str = "api") -> DataFrame:
    """For every case: document types received, required types missing (in
    checklist order) and the current status. One aggregate over documents, one
    over status writes, joined 1:1 to the distinct cases."""
    cases = read_table(spark, root, "loan_cases")
    docs = read_table(spark, root, "case_documents").select("case_id", "document_type")
    changes = read_table(spark, root, "status_changes")
    base = status.distinct_cases(cases, ("loan_type", "status"))
    base = status.with_current_status(base, "case_id", changes, "case")
    out = checklist.with_checklist(base, docs, rules_name)
    return out.select("case_id", "loan_type", "status", "documents_received",
                      "missing_documents", "has_missing_docs")


def required_documents_sql(rules_name: str = "api") -> str:
    lists = rules.required_lists(rules_name)
    whens = " ".join(f"WHEN '{t}' THEN {v!r}" for t, v in lists.items())
    default = rules.BASE_DOCUMENTS + rules.DEFAULT_EXTRA
    return f"CASE loan_type {whens} ELSE {default!r} END"


# DuckDB statement of document_checklist with the 'api' rules.
DOCUMENT_CHECKLIST_SQL = f"""
WITH c AS (
  SELECT DISTINCT ON (case_id) case_id, loan_type, status
  FROM loan_cases ORDER BY case_id, created_at, loan_type, status
), s AS (
  SELECT DISTINCT ON (entity_id) entity_id, status
  FROM status_changes WHERE entity = 'case'
  ORDER BY entity_id, ts DESC, seq DESC, status DESC
), r AS (
  SELECT case_id, list_sort(list_distinct(list(document_type))) AS received
  FROM case_documents GROUP BY case_id
), j AS (
  SELECT c.case_id, c.loan_type, coalesce(s.status, c.status) AS status,
         coalesce(r.received, []::VARCHAR[]) AS documents_received,
         {required_documents_sql('api')} AS req
  FROM c LEFT JOIN s ON s.entity_id = c.case_id LEFT JOIN r ON r.case_id = c.case_id
)
SELECT case_id, loan_type, status, documents_received,
       list_filter(req, lambda x: NOT list_contains(documents_received, x)) AS missing_documents,
       len(list_filter(req, lambda x: NOT list_contains(documents_received, x))) > 0 AS has_missing_docs
FROM j
"""


def case_checklist_structs(spark: SparkSession, root: str) -> DataFrame:
    """Per case: (document_type, current status) of each distinct document and
    the required types no document has. Document status overlays the latest
    document write; the struct list is folded per case with a partial aggregate."""
    cases = read_table(spark, root, "loan_cases")
    docs = read_table(spark, root, "case_documents")
    changes = read_table(spark, root, "status_changes")
    base = status.distinct_cases(cases, ("loan_type",))
    ddocs = (docs.select("case_id", "document_id", "document_type", "status", "uploaded_at")
             .groupBy("case_id", "document_id")
             .agg(F.min_by(F.struct("document_type", "status"),
                           F.struct("uploaded_at", "document_type", "status")).alias("d"))
             .select("case_id", "document_id", "d.document_type", "d.status"))
    ddocs = status.with_current_status(ddocs, "document_id", changes, "document")
    per_case = (ddocs.groupBy("case_id")
                .agg(F.array_sort(F.collect_list(F.struct("document_type", "status", "document_id"))).alias("_d"),
                     F.collect_set("document_type").alias("_types")))
    out = base.join(per_case, "case_id", "left")
    docs_col = F.transform(F.coalesce(F.col("_d"), F.array()),
                           lambda s: F.struct(s["document_type"].alias("document_type"),
                                              s["status"].alias("status")))
    return out.select(
        "case_id",
        docs_col.cast("array<struct<document_type:string,status:string>>").alias("documents"),
        rules.missing_documents(F.col("loan_type"), F.col("_types")).alias("missing_types"))


CASE_CHECKLIST_STRUCTS_SQL = f"""
WITH c AS (
  SELECT DISTINCT ON (case_id) case_id, loan_type FROM loan_cases ORDER BY case_id, created_at, loan_type
), d AS (
  SELECT DISTINCT ON (case_id, document_id) case_id, document_id, document_type, status
  FROM case_documents ORDER BY case_id, document_id, uploaded_at, document_type, status
), s AS (
  SELECT DISTINCT ON (entity_id) entity_id, status FROM status_changes WHERE entity = 'document'
  ORDER BY entity_id, ts DESC, seq DESC, status DESC
), ds AS (
  SELECT d.case_id, d.document_id, d.document_type, coalesce(s.status, d.status) AS status
  FROM d LEFT JOIN s ON s.entity_id = d.document_id
), agg AS (
  SELECT case_id,
         list({{'document_type': document_type, 'status': status}} ORDER BY document_type, status, document_id) AS documents,
         list(DISTINCT document_type) AS types
  FROM ds GROUP BY case_id
), j AS (
  SELECT c.case_id, coalesce(agg.documents, []) AS documents, coalesce(agg.types, []::VARCHAR[]) AS types,
         {required_documents_sql('api')} AS req
  FROM c LEFT JOIN agg ON agg.case_id = c.case_id
)
SELECT case_id, documents, list_filter(req, lambda x: NOT list_contains(types, x)) AS missing_types FROM j
"""


def missing_document_trends(spark: SparkSession, root: str) -> DataFrame:
    """Which required documents are most often missing, by loan type and month
    of application: count of cases missing each type and its share."""
    cases = read_table(spark, root, "loan_cases")
    docs = read_table(spark, root, "case_documents").select("case_id", "document_type")
    base = status.distinct_cases(cases, ("loan_type",)).withColumn("month", utc_month(F.col("created_at")))
    base = checklist.with_checklist(base, docs, "api")
    totals = base.groupBy("loan_type", "month").agg(F.count(F.lit(1)).alias("cases"))
    missing = (base.select("loan_type", "month", F.explode("missing_documents").alias("document_type"))
               .groupBy("loan_type", "month", "document_type")
               .agg(F.count(F.lit(1)).alias("cases_missing")))
    return (missing.join(totals, ["loan_type", "month"])
            .select("loan_type", "month", "document_type", "cases_missing", "cases",
                    (F.col("cases_missing") / F.col("cases")).alias("share")))


MISSING_DOCUMENT_TRENDS_SQL = f"""
WITH c AS (
  SELECT DISTINCT ON (case_id) case_id, loan_type, created_at FROM loan_cases ORDER BY case_id, created_at, loan_type
), r AS (
  SELECT case_id, list(DISTINCT document_type) AS received FROM case_documents GROUP BY case_id
), j AS (
  SELECT c.case_id, c.loan_type,
         date_trunc('month', CAST(timezone('UTC', c.created_at) AS DATE)) AS month,
         list_filter({required_documents_sql('api')}, lambda x: NOT list_contains(coalesce(r.received, []::VARCHAR[]), x)) AS missing
  FROM c LEFT JOIN r ON r.case_id = c.case_id
), t AS (SELECT loan_type, month, count(*) AS cases FROM j GROUP BY ALL),
m AS (SELECT loan_type, month, unnest(missing) AS document_type FROM j)
SELECT m.loan_type, CAST(m.month AS DATE) AS month, m.document_type, count(*) AS cases_missing, t.cases,
       count(*) / t.cases AS share
FROM m JOIN t ON t.loan_type = m.loan_type AND t.month = m.month
GROUP BY m.loan_type, m.month, m.document_type, t.cases
"""


def stale_incomplete_cases(spark: SparkSession, root: str, as_of="2025-01-01T00:00:00Z",
                           days: int = 14) -> DataFrame:
    """Open cases still missing required documents ``days`` or more after creation."""
    at = utc(as_of)
    cases = read_table(spark, root, "loan_cases")
    docs = read_table(spark, root, "case_documents").select("case_id", "document_type")
    changes = read_table(spark, root, "status_changes")
    base = status.distinct_cases(cases, ("member_id", "loan_type"))
    base = base.filter(F.col("created_at") <= F.lit(at) - F.expr(f"INTERVAL {int(days)} DAYS"))
    latest = status.latest_writes(changes, "case", count_changes=False).select(
        F.col("entity_id").alias("case_id"), F.col("status").alias("latest_status"))
    base = base.join(latest, "case_id", "left").filter(
        F.col("latest_status").isNull() | ~F.col("latest_status").isin("APPROVED", "REJECTED"))
    out = checklist.with_checklist(base, docs, "api").filter(F.col("has_missing_docs"))
    return out.select("case_id", "member_id", "loan_type",
                      days_between(F.col("created_at"), F.lit(at)).alias("days_open"),
                      "missing_documents")


STALE_INCOMPLETE_CASES_SQL = f"""
WITH c AS (
  SELECT DISTINCT ON (case_id) case_id, member_id, loan_type, created_at FROM loan_cases
  ORDER BY case_id, created_at, member_id, loan_type
), s AS (
  SELECT DISTINCT ON (entity_id) entity_id, status FROM status_changes WHERE entity = 'case'
  ORDER BY entity_id, ts DESC, seq DESC, status DESC
), r AS (
  SELECT case_id, list(DISTINCT document_type) AS received FROM case_documents GROUP BY case_id
), j AS (
  SELECT c.*, list_filter({required_documents_sql('api')}, lambda x: NOT list_contains(coalesce(r.received, []::VARCHAR[]), x)) AS missing
  FROM c LEFT JOIN r ON r.case_id = c.case_id LEFT JOIN s ON s.entity_id = c.case_id
  WHERE c.created_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 14 DAY
    AND (s.status IS NULL OR s.status NOT IN ('APPROVED', 'REJECTED'))
)
SELECT case_id, member_id, loan_type,
       (epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(created_at)) / 86400e6 AS days_open,
       missing AS missing_documents
FROM j WHERE len(missing) > 0
"""


def document_type_variants(spark: SparkSession, root: str) -> DataFrame:
    """Document types stored in a non-canonical spelling (case or white-space
    variants), which the exact-match checklist does not count: per stored
    text, its canonical form, whether that form is a required type, and the
    documents and cases affected, so over-reported missing documents can be
    traced and the uploads corrected."""
    docs = read_table(spark, root, "case_documents").select("document_id", "case_id", "document_type")
    canon = F.lower(F.regexp_replace(F.col("document_type"), r"(?U)^\s+|\s+$", ""))
    docs = docs.withColumn("canonical_type", canon).filter(F.col("document_type") != F.col("canonical_type"))
    required = sorted({t for r in ("api", "chat") for v in rules.required_lists(r).values() for t in v}
                      | set(rules.BASE_DOCUMENTS + rules.DEFAULT_EXTRA))
    out = docs.groupBy("document_type", "canonical_type").agg(
        F.countDistinct("document_id").alias("documents"), F.countDistinct("case_id").alias("cases"))
    return out.withColumn("is_required_type", F.col("canonical_type").isin(*required))


DOCUMENT_TYPE_VARIANTS_SQL = """
WITH d AS (SELECT document_id, case_id, document_type, lower(trim(document_type)) AS canonical_type
           FROM case_documents WHERE document_type <> lower(trim(document_type)))
SELECT document_type, canonical_type, count(DISTINCT document_id) AS documents, count(DISTINCT case_id) AS cases,
       canonical_type IN ('drivers_license', 'paystub_recent_2', 'bank_statement_30days', 'proof_of_insurance',
                          'bank_statement_60days', 'w2_2years', 'tax_returns_2years') AS is_required_type
FROM d GROUP BY document_type, canonical_type
"""
