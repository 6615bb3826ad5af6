"""Case and document reports: summaries, funnel, member history, integrity and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.jsontext import json_text
from loanlens.functions.time import MICROS_PER_DAY, utc, utc_date, utc_month
from loanlens.operators import checklist, status
from loanlens.operators.sequence import neighbours
from loanlens.plans.checklist import required_documents_sql
from loanlens.sources.tables import read_table


def case_summary_report(spark: SparkSession, root: str, as_of="2025-01-01T00:00:00Z", days: int = 30) -> DataFrame:
    """Daily case counts and amount statistics by loan type and current status
    for cases created in the last ``days`` days."""
    at = utc(as_of)
    cases = read_table(spark, root, "loan_cases")
    changes = read_table(spark, root, "status_changes")
    base = status.distinct_cases(cases, ("loan_type", "loan_amount", "status"))
    base = base.filter((utc_date(F.col("created_at")) >= F.date_sub(utc_date(F.lit(at)), days))
                       & (F.col("created_at") <= F.lit(at)))
    base = status.with_current_status(base, "case_id", changes, "case")
    return (base.groupBy(utc_date(F.col("created_at")).alias("date"), "loan_type", "status")
            .agg(F.count(F.lit(1)).alias("case_count"), F.avg(F.col("loan_amount").cast("double")).alias("avg_loan_amount"),
                 F.min("loan_amount").alias("min_loan_amount"), F.max("loan_amount").alias("max_loan_amount")))


_CASES_CTE = """c AS (SELECT DISTINCT ON (case_id) * FROM loan_cases
      ORDER BY case_id, created_at, member_id, loan_type, loan_amount, status, updated_at, member_contact_email,
               member_contact_phone, source_channel, metadata),
s AS (SELECT DISTINCT ON (entity_id) entity_id, status FROM status_changes WHERE entity = 'case'
      ORDER BY entity_id, ts DESC, seq DESC, status DESC)"""

CASE_SUMMARY_REPORT_SQL = f"""
WITH {_CASES_CTE},
j AS (SELECT CAST(timezone('UTC', c.created_at) AS DATE) AS date, c.loan_type, coalesce(s.status, c.status) AS status, c.loan_amount
      FROM c LEFT JOIN s ON s.entity_id = c.case_id
      WHERE CAST(timezone('UTC', c.created_at) AS DATE) >= DATE '2025-01-01' - INTERVAL 30 DAY
        AND c.created_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00')
SELECT date, loan_type, status, count(*) AS case_count, avg(CAST(loan_amount AS DOUBLE)) AS avg_loan_amount,
       min(loan_amount) AS min_loan_amount, max(loan_amount) AS max_loan_amount
FROM j GROUP BY ALL
"""


def _decisions(changes: DataFrame) -> DataFrame:
    """Per case id: the latest APPROVED/REJECTED write."""
    d = changes.filter((F.col("entity") == "case") & F.col("status").isin("APPROVED", "REJECTED"))
    return d.groupBy(F.col("entity_id").alias("case_id")).agg(F.max(status.write_order())["status"].alias("decision"))


def intake_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Monthly funnel by loan type: applications, with documents, complete,
    extracted, reviewed, decided and approved. Each stage is a distinct-key
    aggregate joined 1:1 to the cases."""
    cases = status.distinct_cases(read_table(spark, root, "loan_cases"), ("loan_type",))
    docs = read_table(spark, root, "case_documents").select("case_id", "document_type")
    fields = read_table(spark, root, "extracted_fields").select("case_id").distinct().withColumn("_ext", F.lit(True))
    reviews = read_table(spark, root, "case_reviews").select("case_id").distinct().withColumn("_rev", F.lit(True))
    decisions = _decisions(read_table(spark, root, "status_changes"))
    c = checklist.with_checklist(cases, docs, "api")
    c = c.join(fields, "case_id", "left").join(reviews, "case_id", "left").join(decisions, "case_id", "left")
    return (c.groupBy(utc_month(F.col("created_at")).alias("month"), "loan_type")
            .agg(F.count(F.lit(1)).alias("cases"),
                 F.count_if(F.size("documents_received") > 0).alias("with_documents"),
                 F.count_if(~F.col("has_missing_docs")).alias("complete"),
                 F.count_if(F.col("_ext").isNotNull()).alias("extracted"),
                 F.count_if(F.col("_rev").isNotNull()).alias("reviewed"),
                 F.count_if(F.col("decision").isNotNull()).alias("decided"),
                 F.count_if(F.col("decision") == "APPROVED").alias("approved")))


INTAKE_FUNNEL_SQL = f"""
WITH c AS (SELECT DISTINCT ON (case_id) case_id, loan_type, created_at FROM loan_cases ORDER BY case_id, created_at, loan_type),
r AS (SELECT case_id, list(DISTINCT document_type) AS received FROM case_documents GROUP BY case_id),
f AS (SELECT DISTINCT case_id FROM extracted_fields),
v AS (SELECT DISTINCT case_id FROM case_reviews),
d AS (SELECT entity_id, max({{'ts': ts, 'seq': seq, 'status': status}}).status AS decision FROM status_changes
      WHERE entity = 'case' AND status IN ('APPROVED', 'REJECTED') GROUP BY entity_id),
j AS (SELECT c.*, r.received IS NOT NULL AS with_docs,
             len(list_filter({required_documents_sql('api')}, lambda x: NOT list_contains(coalesce(r.received, []::VARCHAR[]), x))) = 0 AS complete,
             f.case_id IS NOT NULL AS ext, v.case_id IS NOT NULL AS rev, d.decision
      FROM c LEFT JOIN r USING (case_id) LEFT JOIN f USING (case_id) LEFT JOIN v USING (case_id)
      LEFT JOIN d ON d.entity_id = c.case_id)
SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month, loan_type, count(*) AS cases,
       count(*) FILTER (WHERE with_docs) AS with_documents, count(*) FILTER (WHERE complete) AS complete,
       count(*) FILTER (WHERE ext) AS extracted, count(*) FILTER (WHERE rev) AS reviewed,
       count(*) FILTER (WHERE decision IS NOT NULL) AS decided, count(*) FILTER (WHERE decision = 'APPROVED') AS approved
FROM j GROUP BY ALL
"""


def member_case_history(spark: SparkSession, root: str) -> DataFrame:
    """Per member: number of cases, first and last, loan types, total amount
    requested and decisions received."""
    cases = status.distinct_cases(read_table(spark, root, "loan_cases"), ("member_id", "loan_type", "loan_amount"))
    c = cases.join(_decisions(read_table(spark, root, "status_changes")), "case_id", "left")
    return c.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("cases"), F.min("created_at").alias("first_case_at"),
        F.max("created_at").alias("last_case_at"), F.array_sort(F.collect_set("loan_type")).alias("loan_types"),
        F.sum("loan_amount").cast("decimal(38,9)").alias("total_amount"),
        F.count_if(F.col("decision") == "APPROVED").alias("approved"),
        F.count_if(F.col("decision") == "REJECTED").alias("rejected"))


MEMBER_CASE_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT ON (case_id) case_id, member_id, loan_type, loan_amount, created_at FROM loan_cases
           ORDER BY case_id, created_at, member_id, loan_type, loan_amount),
d AS (SELECT entity_id, max({'ts': ts, 'seq': seq, 'status': status}).status AS decision FROM status_changes
      WHERE entity = 'case' AND status IN ('APPROVED', 'REJECTED') GROUP BY entity_id)
SELECT member_id, count(*) AS cases, min(created_at) AS first_case_at, max(created_at) AS last_case_at,
       list_sort(list_distinct(list(loan_type))) AS loan_types, CAST(sum(loan_amount) AS DECIMAL(38,9)) AS total_amount,
       count(*) FILTER (WHERE decision = 'APPROVED') AS approved, count(*) FILTER (WHERE decision = 'REJECTED') AS rejected
FROM c LEFT JOIN d ON d.entity_id = c.case_id GROUP BY member_id
"""


def _orphans(child: DataFrame, fk: str, parent_keys: DataFrame, name: str) -> DataFrame:
    bad = child.filter(F.col(fk).isNotNull()).join(parent_keys, child[fk] == parent_keys["_k"], "left_anti")
    return bad.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(fk).alias("ids")) \
        .select(F.lit(name).alias("check_name"), "rows", "ids")


def orphan_records(spark: SparkSession, root: str) -> DataFrame:
    """Referential-integrity checks across the stored tables: rows pointing at
    parents that do not exist, and distinct dangling ids, per check."""
    cases = read_table(spark, root, "loan_cases").select(F.col("case_id").alias("_k")).distinct()
    docs = read_table(spark, root, "case_documents")
    doc_keys = docs.select(F.col("document_id").alias("_k")).distinct()
    fields = read_table(spark, root, "extracted_fields")
    reviews = read_table(spark, root, "case_reviews")
    changes = read_table(spark, root, "status_changes")
    audit = read_table(spark, root, "audit_log")
    doc_case = docs.select("document_id", "case_id").distinct()
    present = fields.join(doc_keys, fields.document_id == doc_keys._k, "left_semi")
    mismatch = present.join(doc_case, ["document_id", "case_id"], "left_anti")
    mismatch = mismatch.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("case_id").alias("ids")) \
        .select(F.lit("fields_case_mismatch").alias("check_name"), "rows", "ids")
    parts = [
        _orphans(docs, "case_id", cases, "documents_without_case"),
        _orphans(fields, "document_id", doc_keys, "fields_without_document"),
        mismatch,
        _orphans(reviews, "case_id", cases, "reviews_without_case"),
        _orphans(changes.filter(F.col("entity") == "case"), "entity_id", cases, "case_status_without_case"),
        _orphans(changes.filter(F.col("entity") == "document"), "entity_id", doc_keys, "document_status_without_document"),
        _orphans(audit, "case_id", cases, "audit_without_case"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ORPHAN_RECORDS_SQL = """
WITH c AS (SELECT DISTINCT case_id FROM loan_cases), d AS (SELECT DISTINCT document_id FROM case_documents),
dc AS (SELECT DISTINCT document_id, case_id FROM case_documents)
SELECT 'documents_without_case' AS check_name, count(*) AS rows, count(DISTINCT case_id) AS ids
  FROM case_documents WHERE case_id IS NOT NULL AND case_id NOT IN (SELECT case_id FROM c)
UNION ALL SELECT 'fields_without_document', count(*), count(DISTINCT document_id)
  FROM extracted_fields WHERE document_id IS NOT NULL AND document_id NOT IN (SELECT document_id FROM d)
UNION ALL SELECT 'fields_case_mismatch', count(*), count(DISTINCT f.case_id)
  FROM extracted_fields f WHERE f.document_id IN (SELECT document_id FROM d)
   AND NOT EXISTS (SELECT 1 FROM dc WHERE dc.document_id = f.document_id AND dc.case_id = f.case_id)
UNION ALL SELECT 'reviews_without_case', count(*), count(DISTINCT case_id)
  FROM case_reviews WHERE case_id IS NOT NULL AND case_id NOT IN (SELECT case_id FROM c)
UNION ALL SELECT 'case_status_without_case', count(*), count(DISTINCT entity_id)
  FROM status_changes WHERE entity = 'case' AND entity_id NOT IN (SELECT case_id FROM c)
UNION ALL SELECT 'document_status_without_document', count(*), count(DISTINCT entity_id)
  FROM status_changes WHERE entity = 'document' AND entity_id NOT IN (SELECT document_id FROM d)
UNION ALL SELECT 'audit_without_case', count(*), count(DISTINCT case_id)
  FROM audit_log WHERE case_id IS NOT NULL AND case_id NOT IN (SELECT case_id FROM c)
"""


def normalised_loan_type(col: str = "loan_type") -> F.Column:
    """Loan type trimmed of white space (Unicode) and lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def repeat_applications(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Cases opened by a member within ``days`` of an earlier case of the same
    (normalised) loan type, with the nearest earlier case and the gap in hours."""
    cases = status.distinct_cases(read_table(spark, root, "loan_cases"), ("member_id", "loan_type"))
    c = cases.withColumn("loan_type", normalised_loan_type())
    c = neighbours(c, ["member_id", "loan_type"], ["created_at", "case_id"], []).withColumnRenamed("prev", "_prev")
    gap = F.unix_micros("created_at") - F.unix_micros(F.col("_prev.created_at"))
    out = c.filter(F.col("_prev").isNotNull() & (gap <= F.lit(days * MICROS_PER_DAY)))
    return out.select("case_id", "member_id", "loan_type", "created_at",
                      F.col("_prev.case_id").alias("previous_case_id"), (gap / 3.6e9).alias("gap_hours"))


REPEAT_APPLICATIONS_SQL = """
WITH c AS (SELECT DISTINCT ON (case_id) case_id, member_id, lower(trim(loan_type)) AS loan_type, created_at FROM loan_cases
           ORDER BY case_id, created_at, member_id, loan_type),
l AS (SELECT *, lag(case_id) OVER w AS prev_id, lag(created_at) OVER w AS prev_at FROM c
      WINDOW w AS (PARTITION BY member_id, loan_type ORDER BY created_at, case_id))
SELECT case_id, member_id, loan_type, created_at, prev_id AS previous_case_id,
       (epoch_us(created_at) - epoch_us(prev_at)) / 3600e6 AS gap_hours
FROM l WHERE prev_id IS NOT NULL AND epoch_us(created_at) - epoch_us(prev_at) <= 30 * 86400e6
"""


def masked_case_view(spark: SparkSession, root: str) -> DataFrame:
    """The case table for analysts with the SSN from metadata masked to its last four characters."""
    cases = read_table(spark, root, "loan_cases")
    ssn = json_text(F.col("metadata"), "$.ssn")
    return cases.select("case_id", "member_id", "loan_type", "loan_amount", "status", "created_at",
                        "member_contact_email", "member_contact_phone",
                        F.when(ssn.isNotNull(), F.concat(F.lit("XXX-XX-"), F.substring(ssn, -4, 4))).alias("ssn_masked"))


MASKED_CASE_VIEW_SQL = """
SELECT case_id, member_id, loan_type, loan_amount, status, created_at, member_contact_email, member_contact_phone,
       'XXX-XX-' || right(json_extract_string(CASE WHEN json_valid(metadata) THEN metadata END, '$.ssn'), 4) AS ssn_masked
FROM loan_cases
"""


def duplicate_hash_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents whose file hash occurs more than once within one case."""
    docs = read_table(spark, root, "case_documents").filter(F.col("file_hash_sha256").isNotNull())
    out = docs.groupBy("case_id", "file_hash_sha256").agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct("document_id").alias("distinct_documents"),
        F.array_sort(F.collect_set("document_id")).alias("document_ids"))
    return out.filter(F.col("copies") > 1)


DUPLICATE_HASH_AUDIT_SQL = """
SELECT case_id, file_hash_sha256, count(*) AS copies, count(DISTINCT document_id) AS distinct_documents,
       list_sort(list_distinct(list(document_id))) AS document_ids
FROM case_documents WHERE file_hash_sha256 IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def cross_case_file_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Identical files on two or more cases, with the members behind them."""
    docs = read_table(spark, root, "case_documents").filter(F.col("file_hash_sha256").isNotNull())
    members = read_table(spark, root, "loan_cases").select("case_id", "member_id").distinct()
    per_hash = docs.groupBy("file_hash_sha256").agg(
        F.countDistinct("case_id").alias("cases"), F.array_sort(F.collect_set("case_id")).alias("case_ids"),
        F.min("uploaded_at").alias("first_uploaded_at"), F.max("uploaded_at").alias("last_uploaded_at"))
    per_hash = per_hash.filter(F.col("cases") >= 2)
    pairs = docs.select("file_hash_sha256", "case_id").distinct().join(members, "case_id")
    mcount = pairs.groupBy("file_hash_sha256").agg(F.countDistinct("member_id").alias("members"))
    out = per_hash.join(mcount, "file_hash_sha256", "left")
    return out.select("file_hash_sha256", "cases", F.coalesce(F.col("members"), F.lit(0)).alias("members"),
                      "case_ids", "first_uploaded_at", "last_uploaded_at")


CROSS_CASE_FILE_REUSE_SQL = """
WITH d AS (SELECT * FROM case_documents WHERE file_hash_sha256 IS NOT NULL),
h AS (SELECT file_hash_sha256, count(DISTINCT case_id) AS cases, list_sort(list_distinct(list(case_id))) AS case_ids,
             min(uploaded_at) AS f, max(uploaded_at) AS l FROM d GROUP BY 1 HAVING count(DISTINCT case_id) >= 2),
m AS (SELECT p.file_hash_sha256, count(DISTINCT c.member_id) AS members
      FROM (SELECT DISTINCT file_hash_sha256, case_id FROM d) p JOIN (SELECT DISTINCT case_id, member_id FROM loan_cases) c
      USING (case_id) GROUP BY 1)
SELECT h.file_hash_sha256, cases, coalesce(m.members, 0) AS members, case_ids, f AS first_uploaded_at, l AS last_uploaded_at
FROM h LEFT JOIN m USING (file_hash_sha256)
"""

# Social security numbers not touching other digits, and e-mail addresses.
SSN_PATTERN = r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])"
# A name, "@", labels that each end in a dot, and two letters or more. What repeats is possessive: else the
# matcher calls itself once per label. So the labels come in runs that end where two letters follow.
_NAME = "[A-Za-z0-9._%+-]"
_LABEL = r"[A-Za-z0-9-]++\."
EMAIL_PATTERN = (rf"(?:(?<!{_NAME})|\G){_NAME}++@"
                 rf"(?:(?:{_LABEL}(?![A-Za-z]{{2}}))*+{_LABEL}(?=[A-Za-z]{{2}}))++[A-Za-z]{{2,}}")
PII_COLUMNS = [("loan_cases", "metadata"), ("case_requests", "body"), ("audit_log", "payload"),
               ("chat_inquiries", "text")]


def pii_exposure_scan(spark: SparkSession, root: str) -> DataFrame:
    """SSNs and e-mail addresses found in free-text and JSON columns; one row
    per (table, column, kind), all eight always present. Each column is
    scanned once: both patterns are counted in the same aggregate."""
    parts = []
    for table, column in PII_COLUMNS:
        df = read_table(spark, root, table).select(column)
        aggs, rows = [], []
        for kind, pattern in (("ssn", SSN_PATTERN), ("email", EMAIL_PATTERN)):
            n = F.coalesce(F.size(F.regexp_extract_all(F.col(column), F.lit(pattern), 0)), F.lit(0))
            aggs += [F.count_if(n > 0).alias(f"{kind}_rows"), F.sum(n).cast("long").alias(f"{kind}_matches")]
            rows.append(F.struct(F.lit(kind).alias("pii_type"),
                                 F.coalesce(F.col(f"{kind}_rows"), F.lit(0)).alias("rows_with_match"),
                                 F.coalesce(F.col(f"{kind}_matches"), F.lit(0)).alias("matches")))
        parts.append(df.agg(*aggs).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                          F.explode(F.array(*rows)).alias("r")).select("table_name", "column_name",
                                                                                        "r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def storage_tiering(spark: SparkSession, root: str, as_of="2025-01-01T00:00:00Z") -> DataFrame:
    """Storage class of every stored file by age: Nearline after 90 days,
    Coldline after 365, deletion after 2,555 (the oldest rule wins)."""
    at = utc(as_of)
    docs = status.distinct_documents(read_table(spark, root, "case_documents"), ("gcs_uri",))
    diff = F.unix_micros(F.lit(at)) - F.unix_micros("uploaded_at")
    age = ((diff - F.pmod(diff, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("long")
    tier = (F.when(age >= 2555, "DELETE").when(age >= 365, "COLDLINE").when(age >= 90, "NEARLINE")
            .otherwise("STANDARD"))
    return docs.select("document_id", "gcs_uri", "uploaded_at", age.alias("age_days"), tier.alias("tier"))


STORAGE_TIERING_SQL = """
WITH d AS (SELECT DISTINCT ON (document_id) document_id, gcs_uri, uploaded_at FROM case_documents
           ORDER BY document_id, uploaded_at, gcs_uri),
a AS (SELECT *, CAST(floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(uploaded_at)) / 86400e6) AS BIGINT) AS age_days FROM d)
SELECT document_id, gcs_uri, uploaded_at, age_days,
       CASE WHEN age_days >= 2555 THEN 'DELETE' WHEN age_days >= 365 THEN 'COLDLINE' WHEN age_days >= 90 THEN 'NEARLINE'
            ELSE 'STANDARD' END AS tier
FROM a
"""
