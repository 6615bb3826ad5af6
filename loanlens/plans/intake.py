"""Intake jobs: create-case requests, document uploads and review submissions.

Each job returns one result row per request (its outcome) and has a ``run_*``
companion that performs the writes: stored rows, rejects, audit events and
downstream messages. Writes go to ``{out}/{table}/batch={batch_id}`` with
overwrite, so rerunning a stopped batch replaces its own output instead of
adding rows, and requests already answered in an earlier batch are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.time import ISO_UTC_OPTIONS, iso_utc_text
from loanlens.operators import corrections
from loanlens.operators.audit import AUDIT_COLUMNS
from loanlens.operators.intake import (file_extension, first_per_key, hex_id, number_cases, unique_hex_ids,
                                       validate_case_requests)
from loanlens.session import reuse
from loanlens.sources.tables import other_batches, read_table, split_required

DEFAULT_BUCKET = "loan-intake-docs-x91q"
CASE_RESULT_COLUMNS = ("request_id", "outcome", "error", "case_id", "member_id", "loan_type", "loan_amount",
                       "status", "created_at", "source_channel")


def case_intake_frame(requests: DataFrame, cases: DataFrame, answered: DataFrame | None = None) -> DataFrame:
    """Outcome per create-case request: rejected (with error), duplicate (the
    first accepted request's case id for the same idempotency key) or created
    (a new sequential case id). ``answered`` holds (idempotency_key, case_id) of
    earlier batches; a retry of one of those is a duplicate too."""
    v = reuse(validate_case_requests(requests).drop("body"))
    ok = v.filter(F.col("error").isNull())
    ok = first_per_key(ok, "idempotency_key", ["received_at", "request_id"], "_first_request")
    if answered is None:
        ok = ok.withColumn("_answer", F.lit(None).cast("string"))
    else:
        known = answered.filter(F.col("idempotency_key").isNotNull()).groupBy("idempotency_key").agg(
            F.min("case_id").alias("_answer"))
        keyed = ok.filter(F.col("idempotency_key").isNotNull()).join(known, "idempotency_key", "left")
        ok = reuse(keyed.unionByName(ok.filter(F.col("idempotency_key").isNull()), allowMissingColumns=True))
    is_first = F.col("_answer").isNull() & (F.col("_first_request").isNull()
                                            | (F.col("_first_request") == F.col("request_id")))
    created = number_cases(ok.filter(is_first), cases).withColumn("outcome", F.lit("created"))
    ids = created.select(F.col("request_id").alias("_first_request"), F.col("case_id").alias("_first_case"))
    dups = (ok.filter(~is_first).join(ids, "_first_request", "left")
            .withColumn("case_id", F.coalesce("_answer", "_first_case")).withColumn("outcome", F.lit("duplicate")).drop("_first_case"))
    accepted = created.unionByName(dups.select(*created.columns))
    accepted = accepted.withColumn("status", F.lit("SUBMITTED")).withColumn("created_at", F.col("received_at"))
    rejected = v.filter(F.col("error").isNotNull()).select(
        "request_id", F.lit("rejected").alias("outcome"), "error", "received_at", "forwarded_for", "remote_addr",
        "user_agent",
        *[F.lit(None).cast(t).alias(c) for c, t in (("case_id", "string"), ("member_id", "string"),
                                                     ("loan_type", "string"), ("loan_amount", "decimal(38,9)"),
                                                     ("status", "string"), ("created_at", "timestamp"),
                                                     ("source_channel", "string"), ("member_contact_email", "string"),
                                                     ("member_contact_phone", "string"), ("metadata", "string"),
                                                     ("idempotency_key", "string"))])
    keep = list(CASE_RESULT_COLUMNS) + ["received_at", "forwarded_for", "remote_addr", "user_agent",
                                        "member_contact_email", "member_contact_phone", "metadata", "idempotency_key"]
    return accepted.select(*keep).unionByName(rejected.select(*keep))


def case_intake(spark: SparkSession, root: str) -> DataFrame:
    """Validate raw create-case requests, answer retries with the first case id
    and number new cases after the largest stored number of their year."""
    out = case_intake_frame(read_table(spark, root, "case_requests"), read_table(spark, root, "loan_cases"))
    return out.select(*CASE_RESULT_COLUMNS)


def audit_ip() -> F.Column:
    """The forwarded-for header as stored, else the peer address."""
    return F.coalesce(F.nullif(F.col("forwarded_for"), F.lit("")), F.col("remote_addr"))


def audit_events(df: DataFrame, event_type: str, actor: F.Column, payload: F.Column, ts: F.Column,
                 key: F.Column) -> DataFrame:
    """Audit rows (event id hashed from the event's natural key); a null or empty actor is 'system'."""
    return df.select(
        hex_id("", 32, F.lit(event_type), key).alias("event_id"), F.col("case_id"),
        F.lit(event_type).alias("event_type"),
        F.coalesce(F.nullif(actor, F.lit("")), F.lit("system")).alias("actor"),
        ts.alias("timestamp"), payload.alias("payload"), audit_ip().alias("ip_address"),
        (F.col("user_agent") if "user_agent" in df.columns else F.lit(None).cast("string")).alias("user_agent"))


def earlier_batches(spark: SparkSession, out: str, table: str, batch_id: str) -> DataFrame | None:
    return other_batches(spark, f"{out}/{table}", "batch", batch_id)


def _unanswered(spark: SparkSession, requests: DataFrame, out: str, table: str, batch_id: str) -> DataFrame:
    done = earlier_batches(spark, out, table, batch_id)
    if done is None:
        return requests
    return requests.join(done.select("request_id"), "request_id", "left_anti")


def write_batch(df: DataFrame, out: str, table: str, batch_id: str) -> None:
    df.write.mode("overwrite").parquet(f"{out}/{table}/batch={batch_id}")


def write_stored(df: DataFrame, out: str, table: str, batch_id: str, name: str) -> None:
    """Write rows of the stored table ``name``; those that lack a required column go to ``{table}_incomplete``."""
    whole, incomplete = split_required(df, name)
    write_batch(whole, out, table, batch_id)
    write_batch(incomplete, out, f"{table}_incomplete", batch_id)


def whole_record(columns: list[str]) -> F.Column:
    """The whole record as JSON text, nulls included."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false", **ISO_UTC_OPTIONS})


def run_case_intake(spark: SparkSession, root: str, out: str, batch_id: str) -> DataFrame:
    """Answer new create-case requests and write cases, rejects, audit events and results."""
    requests = _unanswered(spark, read_table(spark, root, "case_requests"), out, "case_results", batch_id)
    cases = read_table(spark, root, "loan_cases").select("case_id")
    earlier = earlier_batches(spark, out, "cases", batch_id)
    if earlier is not None:
        cases = cases.unionByName(earlier.select("case_id"))
    before = earlier_batches(spark, out, "case_results", batch_id)
    if before is not None:
        before = before.filter(F.col("outcome") == "created").select("idempotency_key", "case_id")
    res = case_intake_frame(requests, cases, before).cache()
    created = res.filter(F.col("outcome") == "created").withColumn("updated_at", F.col("created_at"))
    case_rows = created.select("case_id", "member_id", "loan_type", "loan_amount", "status", "created_at",
                               "updated_at", "member_contact_email",
                               "member_contact_phone", "source_channel", "metadata")
    payload = whole_record(case_rows.columns)
    audit = audit_events(created, "CASE_CREATED", F.col("member_id"), payload, F.col("created_at"),
                         F.col("case_id"))
    write_stored(case_rows, out, "cases", batch_id, "loan_cases")
    write_batch(res.filter(F.col("outcome") == "rejected").select("request_id", "received_at", "error"),
                 out, "case_rejects", batch_id)
    write_batch(audit, out, "audit_log", batch_id)
    write_batch(res.select(*CASE_RESULT_COLUMNS, "idempotency_key"), out, "case_results", batch_id)
    res.unpersist()
    return spark.read.parquet(f"{out}/case_results/batch={batch_id}")


DOCUMENT_RESULT_COLUMNS = ("request_id", "status", "error", "case_id", "document_id", "document_type",
                           "file_hash_sha256", "file_size_bytes", "mime_type", "gcs_uri", "uploaded_at")


def document_intake_frame(uploads: DataFrame, cases: DataFrame, documents: DataFrame,
                          bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Outcome per upload: rejected, duplicate (existing or earlier id) or success (new id).

    File bytes are hashed once and dropped before any shuffle.
    """
    u = uploads.select("request_id", "received_at", "case_id", "filename", "content_type", "document_type",
                       "forwarded_for", "remote_addr",
                       F.when(F.length("content") > 0, F.sha2("content", 256)).alias("file_hash_sha256"),
                       F.length("content").cast("long").alias("file_size_bytes"))
    known = cases.select("case_id").distinct().withColumn("_known", F.lit(True))
    u = u.join(known, "case_id", "left")
    error = (F.when(F.col("_known").isNull(),
                    F.concat(F.lit("Case not found: "), F.coalesce(F.col("case_id"), F.lit("None"))))
             .when(F.col("file_hash_sha256").isNull(), F.lit("No file provided")))
    u = reuse(u.withColumn("error", error))
    ok = u.filter(F.col("error").isNull())
    stored = (documents.filter(F.col("file_hash_sha256").isNotNull())
              .groupBy("case_id", "file_hash_sha256").agg(F.min("document_id").alias("_stored_id")))
    ok = ok.join(stored, ["case_id", "file_hash_sha256"], "left")
    ok = ok.withColumn("_pair", F.concat_ws("/", "case_id", "file_hash_sha256"))
    ok = first_per_key(ok, "_pair", ["received_at", "request_id"], "_first_request")
    new = ok.filter(F.col("_stored_id").isNull() & (F.col("_first_request") == F.col("request_id")))
    new = unique_hex_ids(new, documents.select("document_id"), "request_id", "doc-", 12, "document_id")
    firsts = new.select(F.col("request_id").alias("_first_request"), F.col("document_id").alias("_first_id"))
    rest = ok.filter(F.col("_stored_id").isNotNull() | (F.col("_first_request") != F.col("request_id")))
    rest = rest.join(firsts, "_first_request", "left").withColumn(
        "document_id", F.coalesce(F.col("_stored_id"), F.col("_first_id"))).drop("_first_id")
    acc = new.withColumn("status", F.lit("success")).unionByName(
        rest.withColumn("status", F.lit("duplicate")).select(*new.columns, "status"))
    acc = acc.select(
        "request_id", "status", "error", "case_id", "document_id",
        F.coalesce(F.col("document_type"), F.lit("unknown")).alias("document_type"),
        "file_hash_sha256", "file_size_bytes",
        F.coalesce(F.nullif(F.col("content_type"), F.lit("")), F.lit("application/pdf")).alias("mime_type"),
        F.concat(F.lit(f"gs://{bucket}/cases/"), F.col("case_id"), F.lit("/"), F.col("document_id"), F.lit("."),
                 file_extension(F.col("filename"))).alias("gcs_uri"),
        F.col("received_at").alias("uploaded_at"), "forwarded_for", "remote_addr")
    rej = u.filter(F.col("error").isNotNull()).select(
        "request_id", F.lit("rejected").alias("status"), "error",
        *[F.lit(None).cast(t).alias(c) for c, t in (("case_id", "string"), ("document_id", "string"),
                                                     ("document_type", "string"), ("file_hash_sha256", "string"),
                                                     ("file_size_bytes", "long"), ("mime_type", "string"),
                                                     ("gcs_uri", "string"), ("uploaded_at", "timestamp"))],
        "forwarded_for", "remote_addr")
    return acc.unionByName(rej)


def document_intake(spark: SparkSession, root: str, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Turn raw uploads into document records: reject empty files and unknown
    cases, answer re-sent files with the existing id, give new files new ids."""
    out = document_intake_frame(read_table(spark, root, "document_uploads"), read_table(spark, root, "loan_cases"),
                                read_table(spark, root, "case_documents"), bucket)
    return out.select(*DOCUMENT_RESULT_COLUMNS)


def upload_events(docs: DataFrame) -> DataFrame:
    """One upload message per new document, as the extraction worker consumes it.

    The message id comes from the document id, so publishing a document again
    is a redelivery of the same message.
    """
    ts = iso_utc_text(F.col("uploaded_at"))
    data = F.to_json(F.struct("case_id", "document_id", "gcs_uri", "document_type", ts.alias("timestamp"),
                              hex_id("req-", 8, F.col("document_id")).alias("correlation_id")))
    return docs.select(F.xxhash64("document_id").alias("message_id"), F.col("uploaded_at").alias("publish_time"),
                       F.col("uploaded_at").alias("delivered_at"), data.alias("data"))


def run_document_intake(spark: SparkSession, root: str, out: str, batch_id: str,
                        bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Answer new uploads; write documents, file bytes by object path, upload
    events, audit events and results for the batch."""
    uploads = _unanswered(spark, read_table(spark, root, "document_uploads"), out, "document_results", batch_id)
    documents = read_table(spark, root, "case_documents")
    earlier = earlier_batches(spark, out, "documents", batch_id)
    if earlier is not None:
        documents = documents.unionByName(earlier.select(*documents.columns))
    res = document_intake_frame(uploads, read_table(spark, root, "loan_cases"), documents, bucket).cache()
    new = res.filter(F.col("status") == "success")
    doc_rows = new.select("document_id", "case_id", "document_type", "gcs_uri", "file_size_bytes", "mime_type",
                          "uploaded_at", F.lit("UPLOADED").alias("status"), "file_hash_sha256")
    files = new.select("request_id", "gcs_uri", "mime_type").join(
        uploads.select("request_id", "content"), "request_id").drop("request_id")
    payload = whole_record(doc_rows.columns)
    audit = audit_events(new.withColumn("status", F.lit("UPLOADED")), "DOCUMENT_UPLOADED", F.lit("system"),
                         payload, F.col("uploaded_at"), F.col("document_id"))
    write_stored(doc_rows, out, "documents", batch_id, "case_documents")
    write_batch(files, out, "files", batch_id)
    write_batch(upload_events(doc_rows), out, "upload_events", batch_id)
    write_batch(audit, out, "audit_log", batch_id)
    write_batch(res.select(*DOCUMENT_RESULT_COLUMNS), out, "document_results", batch_id)
    res.unpersist()
    return spark.read.parquet(f"{out}/document_results/batch={batch_id}")


REVIEW_RESULT_COLUMNS = ("request_id", "position", "correction_id", "extraction_id", "case_id", "document_id",
                         "field_name", "original_value", "corrected_value", "reviewer_id", "review_timestamp",
                         "correction_reason")


def review_corrections(reviews: DataFrame) -> DataFrame:
    """One correction row per valid element of every review submission."""
    el = corrections.correction_elements(reviews)
    return el.select(
        "request_id", F.col("position").cast("int").alias("position"),
        hex_id("corr-", 32, F.col("request_id"), F.col("position").cast("string")).alias("correction_id"),
        F.coalesce(F.col("extraction_id"), F.lit("unknown")).alias("extraction_id"),
        F.col("review_case_id").alias("case_id"), F.col("review_document_id").alias("document_id"),
        "field_name", F.col("extracted_value").alias("original_value"), "corrected_value",
        F.coalesce(F.col("reviewer_id"), F.lit("anonymous")).alias("reviewer_id"),
        F.col("received_at").alias("review_timestamp"),
        F.coalesce(F.col("reason"), F.lit("Human review")).alias("correction_reason"))


def review_intake(spark: SparkSession, root: str) -> DataFrame:
    """Explode review submissions into correction rows with the documented defaults."""
    return review_corrections(read_table(spark, root, "case_reviews"))


REVIEW_INTAKE_SQL = """
WITH u AS (SELECT r.*, unnest(r.field_corrections) AS c, unnest(range(0, len(r.field_corrections))) AS pos
           FROM case_reviews r WHERE len(r.field_corrections) > 0)
SELECT request_id, CAST(pos AS INTEGER) AS position, 'corr-' || substr(sha256(request_id || chr(31) || CAST(pos AS VARCHAR)), 1, 32) AS correction_id,
       coalesce(c.extraction_id, 'unknown') AS extraction_id, case_id, document_id, c.field_name,
       c.extracted_value AS original_value, c.corrected_value, coalesce(reviewer_id, 'anonymous') AS reviewer_id,
       received_at AS review_timestamp, coalesce(c.reason, 'Human review') AS correction_reason
FROM u WHERE c.field_name IS NOT NULL AND c.corrected_value IS NOT NULL
"""


def review_receipts(reviews: DataFrame) -> DataFrame:
    """One receipt per review: rev- + 8 hex, READY_FOR_DECISION, elements submitted."""
    return reviews.select("request_id", "case_id", hex_id("rev-", 8, F.col("request_id")).alias("review_id"),
                          F.lit("READY_FOR_DECISION").alias("status"),
                          F.size(F.coalesce(F.col("field_corrections"), F.array())).alias("corrections_applied"))


def run_review_intake(spark: SparkSession, root: str, out: str, batch_id: str) -> DataFrame:
    """Write corrections, rejected elements, case status changes, audit events and receipts."""
    reviews = _unanswered(spark, read_table(spark, root, "case_reviews"), out, "review_receipts", batch_id)
    el = corrections.correction_elements(reviews, valid_only=False)
    rejects = el.filter(F.col("field_name").isNull() | F.col("corrected_value").isNull())
    changes = reviews.select(F.col("case_id").alias("entity_id"), F.lit("case").alias("entity"),
                             F.lit("READY_FOR_DECISION").alias("status"), F.col("received_at").alias("ts"),
                             F.unix_micros("received_at").alias("seq"))
    payload = whole_record(["case_id", "document_id", "reviewer_id", "approval_status", "field_corrections"])
    audit = audit_events(reviews.withColumn("forwarded_for", F.lit(None).cast("string"))
                         .withColumn("remote_addr", F.lit(None).cast("string")),
                         "REVIEW_COMPLETED", F.col("reviewer_id"), payload, F.col("received_at"), F.col("request_id"))
    write_batch(review_corrections(reviews), out, "field_corrections", batch_id)
    write_batch(rejects, out, "correction_rejects", batch_id)
    write_batch(changes.filter(F.col("entity_id").isNotNull()), out, "status_changes", batch_id)
    write_batch(audit.select("event_id", *AUDIT_COLUMNS), out, "audit_log", batch_id)
    write_batch(review_receipts(reviews), out, "review_receipts", batch_id)
    return spark.read.parquet(f"{out}/review_receipts/batch={batch_id}")


CASE_INTAKE_SQL = r"""
WITH v AS (
  SELECT request_id, received_at, body,
         coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS obj FROM case_requests),
p AS (
  SELECT *, json_extract_string(CASE WHEN obj THEN body END, '$.member_id') AS member_id,
         json_extract_string(CASE WHEN obj THEN body END, '$.loan_type') AS loan_type,
         json_extract_string(CASE WHEN obj THEN body END, '$.loan_amount') AS amt,
         json_extract_string(CASE WHEN obj THEN body END, '$.idempotency_key') AS ikey,
         json_extract(CASE WHEN obj THEN body END, '$.metadata') AS meta FROM v),
q AS (
  SELECT *, CASE WHEN regexp_matches(trim(amt, ' ' || chr(9) || chr(10) || chr(13)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                 THEN TRY_CAST(CAST(trim(amt, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) AS DECIMAL(38,9)) END AS amount,
            CASE WHEN NOT obj THEN 'Invalid JSON'
                 WHEN member_id IS NULL THEN 'Missing required field: member_id'
                 WHEN loan_type IS NULL THEN 'Missing required field: loan_type'
                 WHEN amt IS NULL THEN 'Missing required field: loan_amount' END AS err0 FROM p),
r AS (SELECT *, coalesce(err0, CASE WHEN amount IS NULL THEN 'Invalid loan_amount' END) AS error FROM q),
ok AS (SELECT *, first_value(request_id) OVER (PARTITION BY ikey ORDER BY received_at, request_id) AS first_req
       FROM r WHERE error IS NULL),
cr AS (SELECT * FROM ok WHERE ikey IS NULL OR first_req = request_id),
mx AS (SELECT CAST(regexp_extract(case_id, '^CU-([0-9]{4})-([0-9]+)$', 1) AS INTEGER) AS y,
              max(CAST(regexp_extract(case_id, '^CU-([0-9]{4})-([0-9]+)$', 2) AS BIGINT)) AS n
       FROM loan_cases WHERE regexp_matches(case_id, '^CU-([0-9]{4})-([0-9]+)$') GROUP BY 1),
num AS (SELECT cr.request_id, 'CU-' || CAST(year(timezone('UTC', received_at)) AS VARCHAR) || '-' ||
               lpad(CAST(coalesce(mx.n, 0) + row_number() OVER (PARTITION BY year(timezone('UTC', received_at)) ORDER BY received_at, cr.request_id) AS VARCHAR), 5, '0') AS case_id
        FROM cr LEFT JOIN mx ON mx.y = year(timezone('UTC', cr.received_at)))
SELECT r.request_id,
       CASE WHEN r.error IS NOT NULL THEN 'rejected' WHEN ok.ikey IS NOT NULL AND ok.first_req <> ok.request_id THEN 'duplicate' ELSE 'created' END AS outcome,
       r.error,
       CASE WHEN r.error IS NULL THEN coalesce(n1.case_id, n2.case_id) END AS case_id,
       CASE WHEN r.error IS NULL THEN r.member_id END AS member_id,
       CASE WHEN r.error IS NULL THEN r.loan_type END AS loan_type,
       CASE WHEN r.error IS NULL THEN r.amount END AS loan_amount,
       CASE WHEN r.error IS NULL THEN 'SUBMITTED' END AS status,
       CASE WHEN r.error IS NULL THEN r.received_at END AS created_at,
       CASE WHEN r.error IS NULL THEN
         CASE WHEN r.meta IS NULL OR json_type(r.meta) <> 'OBJECT' OR NOT list_contains(json_keys(r.meta), 'source') THEN 'api'
              ELSE json_extract_string(r.meta, '$.source') END END AS source_channel
FROM r LEFT JOIN ok USING (request_id) LEFT JOIN num n1 ON n1.request_id = r.request_id
LEFT JOIN num n2 ON n2.request_id = ok.first_req
"""
