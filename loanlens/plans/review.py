"""Review jobs: corrected field values, applicant profiles and correction audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.time import utc, utc_date, utc_week
from loanlens.operators import corrections, scoring, status
from loanlens.sources.tables import read_table

APPLICANT_FIELDS = ["full_name", "date_of_birth", "address", "employer_name", "gross_pay", "annual_income"]

# Which correction applies to a field row, stated once for all DuckDB statements below.
_APPLIED_SQL = """
el AS (
  SELECT r.request_id, r.received_at, r.document_id AS review_document_id,
         coalesce(r.reviewer_id, 'anonymous') AS reviewer_id, u.pos - 1 AS position,
         u.c.extraction_id AS eid, u.c.field_name AS fname, u.c.corrected_value AS cval
  FROM case_reviews r,
       LATERAL (SELECT unnest(r.field_corrections) AS c, generate_subscripts(r.field_corrections, 1) AS pos) u
  WHERE u.c.field_name IS NOT NULL AND u.c.corrected_value IS NOT NULL
), applied AS (
  SELECT f.extraction_id, el.* FROM extracted_fields f JOIN el ON el.eid = f.extraction_id
  UNION ALL
  SELECT f.extraction_id, el.* FROM extracted_fields f
  JOIN el ON el.eid IS NULL AND el.review_document_id = f.document_id AND el.fname = f.field_name
), latest AS (
  SELECT DISTINCT ON (extraction_id) extraction_id, cval, reviewer_id, received_at FROM applied
  ORDER BY extraction_id, received_at DESC, request_id DESC, position DESC
)"""


def corrected_field_frame(fields: DataFrame, reviews: DataFrame) -> DataFrame:
    f = corrections.with_corrections(fields, reviews)
    c = F.col("correction")
    return f.select("extraction_id", "case_id", "document_id", "field_name",
                    F.col("value").alias("original_value"),
                    F.when(c.isNotNull(), c["corrected_value"]).otherwise(F.col("value")).alias("value"),
                    "confidence", c.isNotNull().alias("is_corrected"),
                    c["reviewer_id"].alias("corrected_by"), c["received_at"].alias("corrected_at"),
                    "extracted_at")


def corrected_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every extracted field overlaid with its latest human correction; the
    stored value is kept beside it."""
    fields = read_table(spark, root, "extracted_fields")
    reviews = read_table(spark, root, "case_reviews")
    return corrected_field_frame(fields, reviews).drop("extracted_at")


CORRECTED_FIELDS_SQL = f"""
WITH {_APPLIED_SQL}
SELECT f.extraction_id, f.case_id, f.document_id, f.field_name, f.value AS original_value,
       CASE WHEN l.extraction_id IS NOT NULL THEN l.cval ELSE f.value END AS value, f.confidence,
       l.extraction_id IS NOT NULL AS is_corrected, l.reviewer_id AS corrected_by, l.received_at AS corrected_at
FROM extracted_fields f LEFT JOIN latest l ON l.extraction_id = f.extraction_id
"""


def field_preference() -> Column:
    """Smallest is best: corrected, higher confidence (null last), later, smaller id."""
    return F.struct((~F.col("is_corrected")).alias("a"),
                    F.coalesce(-F.col("confidence"), F.lit(float("inf"))).alias("b"),
                    (-F.unix_micros(F.col("extracted_at"))).alias("c"),
                    F.col("extraction_id").alias("d"))


def applicant_frame(fields: DataFrame, reviews: DataFrame, names: list[str] | None = None) -> DataFrame:
    """One profile per case: for each wanted field name the preferred value."""
    names = names or APPLICANT_FIELDS
    f = corrected_field_frame(fields.filter(F.col("field_name").isin(*names)), reviews)
    pref = field_preference()
    aggs = [F.min_by(F.col("value"), F.when(F.col("field_name") == n, pref)).alias(n) for n in names]
    return f.groupBy("case_id").agg(*aggs)


def extracted_applicant(spark: SparkSession, root: str) -> DataFrame:
    """One applicant profile per case from its extracted fields: corrected
    values first, then higher confidence, then the later extraction."""
    fields = read_table(spark, root, "extracted_fields")
    reviews = read_table(spark, root, "case_reviews")
    return applicant_frame(fields, reviews)


EXTRACTED_APPLICANT_SQL = f"""
WITH {_APPLIED_SQL}, v AS (
  SELECT f.case_id, f.field_name, CASE WHEN l.extraction_id IS NOT NULL THEN l.cval ELSE f.value END AS value,
         l.extraction_id IS NOT NULL AS corr, f.confidence, f.extracted_at, f.extraction_id
  FROM extracted_fields f LEFT JOIN latest l ON l.extraction_id = f.extraction_id
  WHERE f.field_name IN ('full_name', 'date_of_birth', 'address', 'employer_name', 'gross_pay', 'annual_income')
), best AS (
  SELECT DISTINCT ON (case_id, field_name) case_id, field_name, value FROM v
  ORDER BY case_id, field_name, corr DESC, confidence DESC NULLS LAST, extracted_at DESC, extraction_id
)
SELECT case_id,
  max(value) FILTER (WHERE field_name = 'full_name') AS full_name,
  max(value) FILTER (WHERE field_name = 'date_of_birth') AS date_of_birth,
  max(value) FILTER (WHERE field_name = 'address') AS address,
  max(value) FILTER (WHERE field_name = 'employer_name') AS employer_name,
  max(value) FILTER (WHERE field_name = 'gross_pay') AS gross_pay,
  max(value) FILTER (WHERE field_name = 'annual_income') AS annual_income
FROM best GROUP BY case_id
"""


def conflicting_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Field rows corrected more than once to different values."""
    fields = read_table(spark, root, "extracted_fields")
    reviews = read_table(spark, root, "case_reviews")
    ap = corrections.applied_elements(fields, reviews)
    order = F.struct("received_at", "request_id", "position")
    out = ap.groupBy("extraction_id").agg(
        F.first("case_id").alias("case_id"), F.first("field_row_name").alias("field_name"),
        F.count(F.lit(1)).alias("corrections"),
        F.array_sort(F.collect_set("corrected_value")).alias("values"),
        F.array_sort(F.collect_set(F.coalesce(F.col("reviewer_id"), F.lit("anonymous")))).alias("reviewers"),
        F.max_by("corrected_value", order).alias("final_value"))
    return out.filter(F.size("values") >= 2)


CONFLICTING_CORRECTIONS_SQL = f"""
WITH {_APPLIED_SQL}
SELECT a.extraction_id, any_value(f.case_id) AS case_id, any_value(f.field_name) AS field_name,
       count(*) AS corrections, list_sort(list_distinct(list(a.cval))) AS values,
       list_sort(list_distinct(list(a.reviewer_id))) AS reviewers,
       arg_max(a.cval, {{'r': a.received_at, 'q': a.request_id, 'p': a.position}}) AS final_value
FROM applied a JOIN extracted_fields f ON f.extraction_id = a.extraction_id
GROUP BY a.extraction_id HAVING count(DISTINCT a.cval) >= 2
"""


def field_correction_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per document type and field name: share of extracted values a human corrected."""
    fields = read_table(spark, root, "extracted_fields")
    reviews = read_table(spark, root, "case_reviews")
    docs = status.distinct_documents(read_table(spark, root, "case_documents"), ("document_type",)) \
        .select("document_id", "document_type")
    f = corrections.corrected_flags(fields, reviews).join(docs, "document_id", "left")
    return (f.groupBy("document_type", "field_name")
            .agg(F.count(F.lit(1)).alias("fields"),
                 F.count_if(F.col("corrected")).alias("corrected"),
                 F.avg("confidence").alias("avg_confidence"))
            .select("document_type", "field_name", "fields", "corrected",
                    (F.col("corrected") / F.col("fields")).alias("correction_rate"), "avg_confidence"))


FIELD_CORRECTION_RATES_SQL = f"""
WITH {_APPLIED_SQL},
d AS (SELECT DISTINCT ON (document_id) document_id, document_type FROM case_documents ORDER BY document_id, uploaded_at, document_type),
c AS (SELECT DISTINCT extraction_id FROM applied)
SELECT d.document_type, f.field_name, count(*) AS fields, count(c.extraction_id) AS corrected,
       count(c.extraction_id) / count(*) AS correction_rate, avg(f.confidence) AS avg_confidence
FROM extracted_fields f LEFT JOIN d ON d.document_id = f.document_id LEFT JOIN c ON c.extraction_id = f.extraction_id
GROUP BY ALL
"""


def confidence_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Corrected share per confidence band of width 0.1: does confidence predict corrections?"""
    fields = read_table(spark, root, "extracted_fields").filter(F.col("confidence").isNotNull())
    reviews = read_table(spark, root, "case_reviews")
    f = corrections.corrected_flags(fields, reviews)
    band = (F.floor(scoring.exact_confidence() * 10) / 10).cast("double")
    return (f.groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("fields"), F.count_if(F.col("corrected")).alias("corrected"),
                 F.avg("confidence").alias("mean_confidence"))
            .select("band", "fields", "corrected", (F.col("corrected") / F.col("fields")).alias("corrected_share"),
                    "mean_confidence"))


CONFIDENCE_CALIBRATION_SQL = f"""
WITH {_APPLIED_SQL}, c AS (SELECT DISTINCT extraction_id FROM applied)
SELECT CAST(floor(CAST(f.confidence AS DECIMAL(10,2)) * 10) / 10 AS DOUBLE) AS band, count(*) AS fields,
       count(c.extraction_id) AS corrected, count(c.extraction_id) / count(*) AS corrected_share,
       avg(f.confidence) AS mean_confidence
FROM extracted_fields f LEFT JOIN c ON c.extraction_id = f.extraction_id
WHERE f.confidence IS NOT NULL GROUP BY 1
"""


def extraction_accuracy_report(spark: SparkSession, root: str, as_of="2025-01-01T00:00:00Z",
                               days: int = 7) -> DataFrame:
    """Per document type over the last ``days``: documents, field-weighted mean
    confidence, corrected fields and correction rate (percent)."""
    at = utc(as_of)
    docs = status.distinct_documents(read_table(spark, root, "case_documents"), ("document_type",))
    docs = docs.filter((utc_date(F.col("uploaded_at")) >= F.date_sub(utc_date(F.lit(at)), days))
                       & (F.col("uploaded_at") <= F.lit(at))).select("document_id", "document_type")
    fields = read_table(spark, root, "extracted_fields").join(docs.select("document_id"), "document_id", "left_semi")
    reviews = read_table(spark, root, "case_reviews")
    f = corrections.corrected_flags(fields, reviews)
    per_doc = f.groupBy("document_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("confidence").alias("k"), F.sum("confidence").alias("s"),
        F.count_if(F.col("corrected")).alias("c"))
    d = docs.join(per_doc, "document_id", "left")
    out = d.groupBy("document_type").agg(
        F.count(F.lit(1)).alias("total_documents"),
        F.try_divide(F.sum("s"), F.sum("k")).alias("avg_confidence"),
        F.coalesce(F.sum("c"), F.lit(0)).alias("corrections_count"),
        F.sum("n").alias("_fields"))
    return out.select("document_type", "total_documents", "avg_confidence", "corrections_count",
                      F.try_divide(F.col("corrections_count") * 100.0, F.col("_fields")).alias("correction_rate_pct"))


EXTRACTION_ACCURACY_REPORT_SQL = f"""
WITH {_APPLIED_SQL},
d AS (SELECT DISTINCT ON (document_id) document_id, document_type, uploaded_at FROM case_documents
      ORDER BY document_id, uploaded_at, document_type),
w AS (SELECT * FROM d WHERE CAST(timezone('UTC', uploaded_at) AS DATE) >= DATE '2025-01-01' - INTERVAL 7 DAY
      AND uploaded_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'),
c AS (SELECT DISTINCT extraction_id FROM applied),
f AS (SELECT f.document_id, f.extraction_id, f.confidence, c.extraction_id IS NOT NULL AS corr
      FROM extracted_fields f LEFT JOIN c ON c.extraction_id = f.extraction_id)
SELECT w.document_type, count(DISTINCT w.document_id) AS total_documents, avg(f.confidence) AS avg_confidence,
       count(*) FILTER (WHERE f.corr) AS corrections_count,
       CASE WHEN count(f.extraction_id) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE f.corr)) * 100.0 / count(DISTINCT f.extraction_id) END AS correction_rate_pct
FROM w LEFT JOIN f ON f.document_id = w.document_id
GROUP BY w.document_type
"""


def officer_workload(spark: SparkSession, root: str) -> DataFrame:
    """Weekly review workload per reviewer: submissions, distinct cases, corrections."""
    reviews = read_table(spark, root, "case_reviews")
    valid = F.filter(F.coalesce(F.col("field_corrections"), F.array()),
                     lambda e: e["field_name"].isNotNull() & e["corrected_value"].isNotNull())
    return (reviews.groupBy(F.coalesce(F.col("reviewer_id"), F.lit("anonymous")).alias("reviewer"),
                            utc_week(F.col("received_at")).alias("week"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.countDistinct("case_id").alias("cases"),
                 F.sum(F.size(valid)).cast("long").alias("corrections")))


OFFICER_WORKLOAD_SQL = """
SELECT coalesce(reviewer_id, 'anonymous') AS reviewer,
       CAST(date_trunc('week', CAST(timezone('UTC', received_at) AS DATE)) AS DATE) AS week,
       count(*) AS reviews, count(DISTINCT case_id) AS cases,
       sum(len(list_filter(coalesce(field_corrections, []), lambda e: e.field_name IS NOT NULL AND e.corrected_value IS NOT NULL))) AS corrections
FROM case_reviews GROUP BY ALL
"""
