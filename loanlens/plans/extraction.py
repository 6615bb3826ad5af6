"""Extraction-quality jobs: document scores, review rules, flags and timing."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.time import seconds_between
from loanlens.operators import scoring, status
from loanlens.operators.extractor import flatten_entities
from loanlens.operators.quantiles import percentiles_with_totals
from loanlens.sources.tables import read_table

IDENTITY_FIELDS = ["full_name", "date_of_birth", "license_number", "passport_number"]
CRITICAL_FIELDS = ["employer_ein", "gross_pay", "date_of_birth", "license_number"]
NAME_FIELDS = ["full_name", "employee_name", "account_holder", "taxpayer_name", "name"]


def document_scores(spark: SparkSession, root: str, threshold: float = 0.85) -> DataFrame:
    """Mean field confidence of every stored document and the worker's decision:
    NEEDS_REVIEW when nothing was scored or the mean is below ``threshold``."""
    docs = read_table(spark, root, "case_documents").select("case_id", "document_id").distinct()
    fields = read_table(spark, root, "extracted_fields")
    stats = scoring.confidence_stats(fields, ["case_id", "document_id"])
    out = docs.join(stats, ["case_id", "document_id"], "left")
    return out.select(
        "case_id", "document_id",
        F.coalesce(F.col("field_count"), F.lit(0)).alias("field_count"),
        F.coalesce(F.col("scored_fields"), F.lit(0)).alias("scored_fields"),
        scoring.mean_confidence().alias("avg_confidence"),
        scoring.extraction_status(threshold).alias("extraction_status"))


DOCUMENT_SCORES_SQL = """
WITH d AS (SELECT DISTINCT case_id, document_id FROM case_documents),
f AS (SELECT case_id, document_id, count(*) AS n, count(confidence) AS k,
             sum(CAST(confidence AS DECIMAL(10,2))) AS s FROM extracted_fields GROUP BY ALL)
SELECT d.case_id, d.document_id, coalesce(f.n, 0) AS field_count, coalesce(f.k, 0) AS scored_fields,
       coalesce(CAST(f.s AS DOUBLE) / nullif(f.k, 0), 0.0) AS avg_confidence,
       CASE WHEN coalesce(f.k, 0) = 0 OR f.s < 0.85 * f.k THEN 'NEEDS_REVIEW' ELSE 'EXTRACTED' END AS extraction_status
FROM d LEFT JOIN f ON f.case_id = d.case_id AND f.document_id = d.document_id
"""


def completion_events_from(fields: DataFrame, threshold: float = 0.85) -> DataFrame:
    """One extraction-completed event per (case_id, document_id) of ``fields``."""
    stats = scoring.confidence_stats(fields, ["case_id", "document_id"])
    needs = (F.col("scored_fields") == 0) | scoring.below_threshold(threshold)
    return stats.select(
        "case_id", "document_id",
        F.when(needs, F.lit(scoring.NEEDS_REVIEW)).otherwise(F.lit(scoring.EXTRACTED)).alias("extraction_status"),
        F.col("field_count").alias("fields_extracted"),
        scoring.mean_confidence().alias("avg_confidence"),
        needs.alias("needs_review"),
        F.col("last_extracted_at").alias("timestamp"))


def completion_events(spark: SparkSession, root: str) -> DataFrame:
    """Extraction-completed events over the whole field table (the final state
    of :func:`loanlens.streaming.jobs.completion_event_stream`)."""
    return completion_events_from(read_table(spark, root, "extracted_fields"))


COMPLETION_EVENTS_SQL = """
SELECT case_id, document_id,
       CASE WHEN count(confidence) = 0 OR sum(CAST(confidence AS DECIMAL(10,2))) < 0.85 * count(confidence)
            THEN 'NEEDS_REVIEW' ELSE 'EXTRACTED' END AS extraction_status,
       count(*) AS fields_extracted, coalesce(avg(confidence), 0.0) AS avg_confidence,
       count(confidence) = 0 OR sum(CAST(confidence AS DECIMAL(10,2))) < 0.85 * count(confidence) AS needs_review,
       max(extracted_at) AS timestamp
FROM extracted_fields GROUP BY case_id, document_id
"""


def low_confidence_flags(spark: SparkSession, root: str, threshold: float = 0.85,
                         identity_threshold: float = 0.95,
                         identity_fields: list[str] | None = None) -> DataFrame:
    """Per document, the fields a reviewer must check: null or below ``threshold``,
    or identity fields not above ``identity_threshold``."""
    ids = identity_fields or IDENTITY_FIELDS
    fields = read_table(spark, root, "extracted_fields")
    conf = scoring.exact_confidence()
    flagged = (F.col("confidence").isNull() | (conf < F.lit(Decimal(str(threshold))))
               | (F.col("field_name").isin(*ids) & ~(conf > F.lit(Decimal(str(identity_threshold))))))
    return (fields.filter(flagged).groupBy("case_id", "document_id")
            .agg(F.array_sort(F.collect_set("field_name")).alias("low_confidence_fields"),
                 F.count(F.lit(1)).alias("flagged_rows"),
                 F.min("confidence").alias("min_confidence")))


LOW_CONFIDENCE_FLAGS_SQL = """
SELECT case_id, document_id, list_sort(list_distinct(list(field_name))) AS low_confidence_fields,
       count(*) AS flagged_rows, min(confidence) AS min_confidence
FROM extracted_fields
WHERE confidence IS NULL OR confidence < 0.85
   OR (field_name IN ('full_name', 'date_of_birth', 'license_number', 'passport_number') AND NOT confidence > 0.95)
GROUP BY case_id, document_id
"""


def review_policy(spark: SparkSession, root: str, threshold: float = 0.85,
                  critical_threshold: float = 0.80, critical_fields: list[str] | None = None) -> DataFrame:
    """The two alternative review rules per extracted document: mean-or-critical-field
    and any-field-below-threshold."""
    crit = critical_fields or CRITICAL_FIELDS
    fields = read_table(spark, root, "extracted_fields")
    conf = scoring.exact_confidence()
    scored = F.col("confidence").isNotNull()
    stats = fields.groupBy("case_id", "document_id").agg(
        F.count("confidence").alias("scored_fields"),
        F.sum(conf).alias("confidence_sum"),
        F.min("confidence").alias("min_confidence"),
        F.max(scored & F.col("field_name").isin(*crit) & (conf < F.lit(Decimal(str(critical_threshold))))).alias("_crit"),
        F.max(scored & (conf < F.lit(Decimal(str(threshold))))).alias("_any"))
    none = F.col("scored_fields") == 0
    crit_review = none | scoring.below_threshold(threshold) | F.col("_crit")
    any_review = none | F.col("_any")
    return stats.select(
        "case_id", "document_id", scoring.mean_confidence().alias("avg_confidence"), "min_confidence",
        F.when(crit_review, F.lit("NEEDS_REVIEW")).otherwise(F.lit("READY_FOR_DECISION")).alias("critical_decision"),
        F.when(any_review, F.lit("NEEDS_REVIEW")).otherwise(F.lit("EXTRACTED")).alias("any_field_decision"))


REVIEW_POLICY_SQL = """
WITH s AS (
  SELECT case_id, document_id, count(confidence) AS k, sum(CAST(confidence AS DECIMAL(10,2))) AS s,
         min(confidence) AS mn,
         coalesce(bool_or(field_name IN ('employer_ein', 'gross_pay', 'date_of_birth', 'license_number') AND confidence < 0.80), false) AS crit,
         coalesce(bool_or(confidence < 0.85), false) AS anyf
  FROM extracted_fields GROUP BY case_id, document_id)
SELECT case_id, document_id, coalesce(CAST(s AS DOUBLE) / nullif(k, 0), 0.0) AS avg_confidence, mn AS min_confidence,
       CASE WHEN k = 0 OR s < 0.85 * k OR crit THEN 'NEEDS_REVIEW' ELSE 'READY_FOR_DECISION' END AS critical_decision,
       CASE WHEN k = 0 OR anyf THEN 'NEEDS_REVIEW' ELSE 'EXTRACTED' END AS any_field_decision
FROM s
"""


def document_summaries(spark: SparkSession, root: str, threshold: float = 0.85) -> DataFrame:
    """Per stored document, as the case API shows it: fields extracted, mean
    confidence and a review flag that is false when nothing was extracted."""
    docs = read_table(spark, root, "case_documents")
    fields = read_table(spark, root, "extracted_fields")
    changes = read_table(spark, root, "status_changes")
    return document_summary_frame(docs, fields, changes, threshold)


def document_summary_frame(docs: DataFrame, fields: DataFrame, changes: DataFrame,
                           threshold: float = 0.85) -> DataFrame:
    base = status.distinct_documents(docs, ("case_id", "document_type", "status"))
    base = status.with_current_status(base, "document_id", changes, "document")
    stats = scoring.confidence_stats(fields, ["document_id"])
    out = base.join(stats, "document_id", "left")
    needs = (F.coalesce(F.col("scored_fields"), F.lit(0)) > 0) & (F.col("confidence_sum") != 0) \
        & scoring.below_threshold(threshold)
    return out.select("document_id", "case_id", "document_type", "status", "uploaded_at",
                      F.coalesce(F.col("field_count"), F.lit(0)).alias("fields_extracted"),
                      scoring.mean_confidence().alias("avg_confidence"),
                      F.coalesce(needs, F.lit(False)).alias("needs_review"))


DOCUMENT_SUMMARIES_SQL = """
WITH d AS (SELECT DISTINCT ON (document_id) document_id, case_id, document_type, status, uploaded_at
           FROM case_documents ORDER BY document_id, uploaded_at, case_id, document_type, status),
s AS (SELECT DISTINCT ON (entity_id) entity_id, status FROM status_changes WHERE entity = 'document'
      ORDER BY entity_id, ts DESC, seq DESC, status DESC),
f AS (SELECT document_id, count(*) AS n, count(confidence) AS k, sum(CAST(confidence AS DECIMAL(10,2))) AS s
      FROM extracted_fields GROUP BY document_id)
SELECT d.document_id, d.case_id, d.document_type, coalesce(s.status, d.status) AS status, d.uploaded_at,
       coalesce(f.n, 0) AS fields_extracted, coalesce(CAST(f.s AS DOUBLE) / nullif(f.k, 0), 0.0) AS avg_confidence,
       coalesce(f.k > 0 AND f.s <> 0 AND f.s < 0.85 * f.k, false) AS needs_review
FROM d LEFT JOIN s ON s.entity_id = d.document_id LEFT JOIN f ON f.document_id = d.document_id
"""


def confidence_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of confidence per field name
    (Greenwald-Khanna summaries, rank error at most n / ``accuracy``), in one
    mergeable partial aggregation."""
    fields = read_table(spark, root, "extracted_fields").filter(F.col("confidence").isNotNull())
    q = F.percentile_approx("confidence", [0.05, 0.5, 0.95], accuracy)
    return (fields.groupBy("field_name").agg(F.count(F.lit(1)).alias("fields"), q.alias("_q"))
            .select("field_name", "fields", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95")))


def processing_sla(spark: SparkSession, root: str) -> DataFrame:
    """Upload-to-extraction latency (p50/p95) and extraction failure rate per
    document type, against the 30 s p95 and 5% failure targets."""
    docs = status.distinct_documents(read_table(spark, root, "case_documents"), ("document_type",))
    fields = read_table(spark, root, "extracted_fields")
    first = fields.groupBy("document_id").agg(F.min("extracted_at").alias("_first"))
    d = docs.join(first, "document_id", "left").withColumn(
        "latency_s", seconds_between(F.col("uploaded_at"), F.col("_first")))
    t = percentiles_with_totals(d, ["document_type"], "latency_s", {"p50_latency_s": 0.5, "p95_latency_s": 0.95})
    out = t.select("document_type", F.col("rows").alias("documents"), F.col("values").alias("extracted"),
                   "p50_latency_s", "p95_latency_s")
    out = out.withColumn("failure_rate", (F.col("documents") - F.col("extracted")) / F.col("documents"))
    return out.select("document_type", "documents", "extracted", "failure_rate", "p50_latency_s", "p95_latency_s",
                      F.coalesce((F.col("p95_latency_s") < 30) & (F.col("failure_rate") < 0.05),
                                 F.lit(False)).alias("sla_met"))


PROCESSING_SLA_SQL = """
WITH d AS (SELECT DISTINCT ON (document_id) document_id, document_type, uploaded_at FROM case_documents
           ORDER BY document_id, uploaded_at, document_type),
f AS (SELECT document_id, min(extracted_at) AS first FROM extracted_fields GROUP BY document_id),
j AS (SELECT d.document_type, f.first, (epoch_us(f.first) - epoch_us(d.uploaded_at)) / 1e6 AS lat
      FROM d LEFT JOIN f ON f.document_id = d.document_id),
a AS (SELECT document_type, count(*) AS documents, count(first) AS extracted,
             quantile_cont(lat, 0.5) AS p50, quantile_cont(lat, 0.95) AS p95 FROM j GROUP BY document_type)
SELECT document_type, documents, extracted, (documents - extracted) / documents AS failure_rate,
       p50 AS p50_latency_s, p95 AS p95_latency_s,
       coalesce(p95 < 30 AND (documents - extracted) / documents < 0.05, false) AS sla_met
FROM a
"""


def normalise_name(col: str = "value") -> F.Column:
    """Trim, collapse white space runs (Unicode) to one space, lower-case."""
    collapsed = F.regexp_replace(F.col(col), r"(?U)\s+", " ")
    return F.lower(F.btrim(collapsed, F.lit(" ")))


def cross_document_name_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Cases whose documents name two or more different people."""
    fields = read_table(spark, root, "extracted_fields")
    names = fields.filter(F.col("field_name").isin(*NAME_FIELDS) & F.col("value").isNotNull())
    names = names.select("case_id", "document_id", normalise_name().alias("name"))
    out = names.groupBy("case_id").agg(F.array_sort(F.collect_set("name")).alias("names"),
                                       F.countDistinct("document_id").alias("documents"))
    return out.filter(F.size("names") >= 2)


CROSS_DOCUMENT_NAME_MISMATCH_SQL = r"""
WITH n AS (SELECT case_id, document_id, lower(trim(regexp_replace(value, '\s+', ' ', 'g'))) AS name
           FROM extracted_fields
           WHERE field_name IN ('full_name', 'employee_name', 'account_holder', 'taxpayer_name', 'name') AND value IS NOT NULL)
SELECT case_id, list_sort(list_distinct(list(name))) AS names, count(DISTINCT document_id) AS documents
FROM n GROUP BY case_id HAVING count(DISTINCT name) >= 2
"""


def extractor_output_flattening(spark: SparkSession, root: str) -> DataFrame:
    """One row per entity that the extraction service returned, in its order."""
    return flatten_entities(read_table(spark, root, "extractor_results"))


EXTRACTOR_OUTPUT_FLATTENING_SQL = """
WITH e AS (SELECT * EXCLUDE entities, unnest(entities) AS e, unnest(range(len(entities))) AS i FROM extractor_results),
p AS (SELECT *, e.page_anchor.page_refs[1] AS ref FROM e WHERE e IS NOT NULL)
SELECT result_id, case_id, document_id, processor_id, processed_at, CAST(i AS INTEGER) AS entity_index, e.type AS field_name,
       e.mention_text AS value, e.confidence AS confidence, coalesce(ref.page, 0) AS page_number,
       CASE WHEN len(ref.bounding_poly.vertices) > 0 THEN '{"vertices":[' || list_aggregate(list_transform(ref.bounding_poly.vertices,
            lambda v: '{"x":' || coalesce(v.x, 0) || ',"y":' || coalesce(v.y, 0) || '}'), 'string_agg', ',') || ']}' END AS bounding_box
FROM p
"""
