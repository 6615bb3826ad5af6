"""Import of files that already lie in object storage, and recovery of documents that were never extracted.

A reference names a case, a file and its type. :func:`register_references`
decides which references bring a new document; :func:`run_bulk_import` stores
those, publishes their upload events, extracts fields as the worker would do
from these events, and moves the cases on. Everything is written under the
batch's own folders, and what earlier batches stored counts as stored, so a
stopped import can be run again and a finished one imports nothing twice.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.jsontext import UPLOAD_EVENT, parse_object
from loanlens.operators.extractor import Extractor, build_field_rows, flatten_entities
from loanlens.operators.intake import unique_hex_ids
from loanlens.plans.delivery import MAX_ATTEMPTS, parse_events
from loanlens.plans.intake import audit_events, earlier_batches, upload_events, whole_record, write_batch, write_stored
from loanlens.session import checkpoint_root, reuse
from loanlens.sources.raw import FileReader, table_reader
from loanlens.sources.tables import read_table
from loanlens.streaming.worker import DEFAULT_PROCESSORS, extract_documents, score_documents, status_changes

_ORDER = ["received_at", "reference_id"]


def _is_object(uri: Column) -> Column:
    return F.coalesce(uri.rlike("(?s)^gs://[^/]+/."), F.lit(False))


def register_references(refs: DataFrame, cases: DataFrame, documents: DataFrame, read_files: FileReader) -> DataFrame:
    """One row per distinct reference with its ``outcome``:

    - rejected: ``error`` says whether the case, the URI or the file is to blame;
    - duplicate: the case has a document with this URI or these bytes, or an
      earlier reference brought them: ``document_id`` is that document's;
    - registered: a new document, with its size, hash and media type.

    Only the files that references name are read, and their bytes go no further than their hash.
    """
    refs = refs.select(*_ORDER, "case_id", "gcs_uri", "document_type").distinct()
    files = read_files(refs.filter(F.col("gcs_uri").isNotNull()).select("gcs_uri").distinct()).select(
        "gcs_uri", F.lit(True).alias("_found"), "mime_type", F.length("content").cast("long").alias("file_size_bytes"),
        F.when(F.length("content") > 0, F.sha2("content", 256)).alias("file_hash_sha256"))
    known = cases.select("case_id").distinct().withColumn("_known", F.lit(True))
    r = refs.join(known, "case_id", "left").join(files, "gcs_uri", "left")
    uri = F.coalesce("gcs_uri", F.lit("None"))
    r = reuse(r.withColumn("error", F.when(F.col("_known").isNull(), F.concat(F.lit("Case not found: "), F.coalesce("case_id", F.lit("None"))))
                           .when(F.col("file_hash_sha256").isNotNull(), None)
                           .when(~_is_object(F.col("gcs_uri")), F.concat(F.lit("Invalid URI: "), uri))
                           .when(F.col("_found").isNull(), F.concat(F.lit("File not found: "), uri))
                           .otherwise(F.concat(F.lit("Empty file: "), uri))).drop("_known", "_found"))
    same = ["case_id", "file_hash_sha256"]
    by_uri = documents.groupBy("case_id", "gcs_uri").agg(F.min("document_id").alias("_by_uri"))
    by_bytes = documents.filter(F.col("file_hash_sha256").isNotNull()).groupBy(*same).agg(F.min("document_id").alias("_by_bytes"))
    ok = r.filter(F.col("error").isNull()).join(by_uri, ["case_id", "gcs_uri"], "left").join(by_bytes, same, "left")
    ok = ok.withColumn("_stored", F.least("_by_uri", "_by_bytes")).drop("_by_uri", "_by_bytes")
    # The first reference to bring some bytes to a case decides for all later ones.
    first = F.min(F.struct(*_ORDER, "gcs_uri", "document_type", "_stored")).alias("_first")
    firsts = reuse(ok.groupBy(*same).agg(first).withColumn("_key", F.concat_ws("/", *same)))
    new = unique_hex_ids(firsts.filter(F.col("_first._stored").isNull()), documents.select("document_id"), "_key", "doc-", 12, "document_id")
    ids = new.unionByName(firsts.filter(F.col("_first._stored").isNotNull()).withColumn("document_id", F.col("_first._stored"))).drop("_key")
    ok = ok.join(ids, same)
    own = F.struct(*_ORDER, "gcs_uri", "document_type", "_stored").eqNullSafe(F.col("_first"))
    ok = ok.withColumn("outcome", F.when(own & F.col("_stored").isNull(), "registered").otherwise("duplicate")).withColumn(
        "document_id", F.coalesce("_stored", "document_id"))
    bad = r.filter(F.col("error").isNotNull()).withColumn("outcome", F.lit("rejected")).withColumn("document_id", F.lit(None).cast("string"))
    columns = ["reference_id", "received_at", "outcome", "error", "case_id", "document_id", "document_type", "gcs_uri", "mime_type",
               "file_size_bytes", "file_hash_sha256"]
    return ok.select(*columns).unionByName(bad.select(*columns))


def uri_registration(spark: SparkSession, root: str) -> DataFrame:
    """What becomes of every reference in ``uri_references``."""
    return register_references(read_table(spark, root, "uri_references"), read_table(spark, root, "loan_cases"),
                               read_table(spark, root, "case_documents"), table_reader(read_table(spark, root, "document_files")))


def run_bulk_import(spark: SparkSession, root: str, out: str, batch_id: str, read_files: FileReader | None = None,
                    extractors: dict[str, Extractor] | None = None) -> DataFrame:
    """Imports all files that ``uri_references`` names; returns one row per case with an accepted reference.

    Writes ``documents``, ``upload_events``, ``audit_log``, ``rejected_references``,
    ``extracted_fields`` and ``status_changes`` under ``{out}/{table}/batch={batch_id}``.
    """
    documents = read_table(spark, root, "case_documents").select("case_id", "document_id", "gcs_uri", "file_hash_sha256")
    earlier = earlier_batches(spark, out, "documents", batch_id)
    if earlier is not None:
        documents = documents.unionByName(earlier.select(*documents.columns))
    read_files = read_files or table_reader(read_table(spark, root, "document_files"))
    refs = reuse(register_references(read_table(spark, root, "uri_references"), read_table(spark, root, "loan_cases"), documents, read_files))
    new = refs.filter(F.col("outcome") == "registered")
    rows = new.select("document_id", "case_id", F.coalesce("document_type", F.lit("unknown")).alias("document_type"), "gcs_uri",
                      "file_size_bytes", F.coalesce(F.nullif(F.col("mime_type"), F.lit("")), F.lit("application/pdf")).alias("mime_type"),
                      F.col("received_at").alias("uploaded_at"), F.lit("UPLOADED").alias("status"), "file_hash_sha256")
    nobody = rows.withColumns({"forwarded_for": F.lit(None).cast("string"), "remote_addr": F.lit(None).cast("string")})
    write_stored(rows, out, "documents", batch_id, "case_documents")
    write_batch(refs.filter(F.col("outcome") == "rejected"), out, "rejected_references", batch_id)
    write_batch(audit_events(nobody, "DOCUMENT_UPLOADED", F.lit("system"), whole_record(rows.columns), F.col("uploaded_at"),
                             F.col("document_id")), out, "audit_log", batch_id)
    write_batch(upload_events(rows), out, "upload_events", batch_id)

    # From here on, all that is known of a document is its published event.
    events = parse_events(spark.read.parquet(f"{out}/upload_events/batch={batch_id}")).filter(F.col("error").isNull()).drop("error")
    results = reuse(extract_documents(events, read_files, extractors))
    now = F.current_timestamp()
    write_batch(build_field_rows(flatten_entities(results.filter(F.col("error").isNull())), DEFAULT_PROCESSORS, now),
                out, "extracted_fields", batch_id)
    fields = spark.read.parquet(f"{out}/extracted_fields/batch={batch_id}")
    scored = reuse(score_documents(results, fields).join(new.select("document_id", *_ORDER), "document_id"))
    failed = results.filter(F.col("error").isNotNull())
    write_batch(status_changes(scored, failed, _ORDER, now, F.unix_micros(now)), out, "status_changes", batch_id)

    cases = spark.read.parquet(f"{out}/status_changes/batch={batch_id}").filter(F.col("entity") == "case").select(
        F.col("entity_id").alias("case_id"), F.col("status").alias("case_status"))
    review = F.count_if(F.col("status") == "NEEDS_REVIEW")
    counts = scored.groupBy("case_id").agg(F.sum("field_count").alias("fields_extracted"), review.alias("documents_to_review"))
    accepted = refs.filter(F.col("outcome") != "rejected").groupBy("case_id").agg(F.count_if(F.col("outcome") == "registered").alias("new_documents"))
    out_rows = accepted.join(counts, "case_id", "left").join(
        failed.groupBy("case_id").agg(F.count(F.lit(1)).alias("failed_documents")), "case_id", "left").join(cases, "case_id", "left")
    return out_rows.select("case_id", "new_documents", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (
        "fields_extracted", "failed_documents", "documents_to_review")], "case_status")


def bulk_file_import(spark: SparkSession, root: str) -> DataFrame:
    """Imports the files that ``uri_references`` names in one run, into a new folder under the checkpoint folder."""
    return run_bulk_import(spark, root, f"{checkpoint_root(spark)}/bulk_import/{uuid4().hex}", "1")


BULK_FILE_IMPORT_SQL = r"""
WITH f AS (SELECT gcs_uri, arg_max_null(content, generation) AS content FROM document_files GROUP BY 1),
r AS (SELECT r.*, f.content, sha256(f.content) AS h FROM uri_references r JOIN f USING (gcs_uri)
      WHERE octet_length(f.content) > 0 AND r.case_id IN (SELECT case_id FROM loan_cases)),
n AS (SELECT *, row_number() OVER (PARTITION BY case_id, h ORDER BY received_at, reference_id) = 1
             AND NOT EXISTS (SELECT 1 FROM case_documents d WHERE d.case_id = r.case_id AND d.gcs_uri = r.gcs_uri)
             AND NOT EXISTS (SELECT 1 FROM case_documents d WHERE d.case_id = r.case_id AND d.file_hash_sha256 = r.h) AS is_new FROM r),
t AS (SELECT case_id, received_at, reference_id, TRY(decode(content)) AS text FROM n WHERE is_new),
l AS (SELECT * EXCLUDE text, text IS NULL AS failed,
             list_filter(list_transform(string_split(text, chr(10)),
                                        lambda x: TRY_CAST(regexp_extract(x, '^\[([0-9]{1,3})\] [^:]+: ', 1) AS INTEGER)), lambda q: q <= 100) AS q FROM t),
s AS (SELECT *, NOT failed AND coalesce(list_sum(q) < 85 * len(q), true) AS review FROM l),
c AS (SELECT case_id, count(*) AS n, sum(len(q)) AS fields, count_if(failed) AS failed, count_if(review) AS review,
             arg_max(CASE WHEN review THEN 'NEEDS_REVIEW' ELSE 'READY_FOR_REVIEW' END, (received_at, reference_id)) FILTER (NOT failed) AS status
      FROM s GROUP BY 1)
SELECT case_id, coalesce(n, 0) AS new_documents, CAST(coalesce(fields, 0) AS BIGINT) AS fields_extracted,
       CAST(coalesce(failed, 0) AS BIGINT) AS failed_documents, CAST(coalesce(review, 0) AS BIGINT) AS documents_to_review, status AS case_status
FROM (SELECT DISTINCT case_id FROM r) LEFT JOIN c USING (case_id)
"""


def extraction_gaps(documents: DataFrame, fields: DataFrame, files: DataFrame, messages: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row per stored document without fields, with the ``cause`` and what its upload event needs.

    ``no_file``: there is nothing to read; ``not_published``: no upload event;
    ``no_fields``: the worker found nothing; ``pending``: attempts are left; ``dead_letter``: none are.
    """
    pair = ["case_id", "document_id"]
    missing = reuse(documents.join(fields.select(*pair).distinct(), pair, "left_anti").select(
        *pair, "gcs_uri", "document_type", "uploaded_at").distinct())
    held = files.groupBy("gcs_uri").agg(F.max_by(F.coalesce(F.length("content") > 0, F.lit(False)), "generation").alias("held"))
    docs = missing.join(held, "gcs_uri", "left").groupBy(*pair).agg(
        F.min("uploaded_at").alias("uploaded_at"), F.coalesce(F.bool_or("held"), F.lit(False)).alias("held"),
        F.min_by(F.struct("gcs_uri", "document_type"), F.struct(~F.coalesce("held", F.lit(False)), "uploaded_at", "gcs_uri")).alias("of"))
    event = parse_object(F.col("data"), UPLOAD_EVENT)
    sent = messages.select("message_id", event.alias("e")).select("message_id", "e.case_id", "e.document_id").distinct()
    tries = attempts.groupBy("message_id").agg(F.bool_or("ok").alias("ok"), F.countDistinct("attempt").alias("tries"))
    sent = sent.join(missing.select(*pair).distinct(), pair, "left_semi").join(tries, "message_id", "left").groupBy(*pair).agg(
        F.coalesce(F.bool_or("ok"), F.lit(False)).alias("ok"), F.min(F.coalesce("tries", F.lit(0))).alias("tries"))
    cause = (F.when(~F.col("held"), "no_file").when(F.col("tries").isNull(), "not_published").when(F.col("ok"), "no_fields")
             .when(F.col("tries") < MAX_ATTEMPTS, "pending").otherwise("dead_letter"))
    return docs.join(sent, pair, "left").select(*pair, "uploaded_at", cause.alias("cause"), "of.gcs_uri", "of.document_type")


def run_extraction_recovery(spark: SparkSession, root: str, out: str, batch_id: str) -> DataFrame:
    """Publishes the upload events that were lost, each once over all runs; returns every gap with its cause."""
    gaps = reuse(extraction_gaps(*[read_table(spark, root, t) for t in (
        "case_documents", "extracted_fields", "document_files", "upload_messages", "delivery_attempts")]))
    lost = upload_events(gaps.filter(F.col("cause") == "not_published"))
    earlier = earlier_batches(spark, out, "upload_events", batch_id)
    if earlier is not None:
        lost = lost.join(earlier, "message_id", "left_anti")
    write_batch(lost, out, "upload_events", batch_id)
    return gaps.select("case_id", "document_id", "uploaded_at", "cause")


def extraction_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Why stored documents were never extracted; lost events are published below the checkpoint folder."""
    return run_extraction_recovery(spark, root, f"{checkpoint_root(spark)}/extraction_recovery/{uuid4().hex}", "1")


EXTRACTION_RECOVERY_SQL = """
WITH f AS (SELECT gcs_uri, coalesce(octet_length(arg_max_null(content, generation)) > 0, false) AS held FROM document_files GROUP BY 1),
d AS (SELECT case_id, document_id, min(uploaded_at) AS uploaded_at, bool_or(coalesce(held, false)) AS held
      FROM case_documents x LEFT JOIN f USING (gcs_uri)
      WHERE NOT EXISTS (SELECT 1 FROM extracted_fields e WHERE e.case_id = x.case_id AND e.document_id = x.document_id) GROUP BY 1, 2),
m AS (SELECT DISTINCT message_id, json_extract_string(data, '$.case_id') AS case_id, json_extract_string(data, '$.document_id') AS document_id
      FROM upload_messages WHERE json_valid(data) AND json_type(CASE WHEN json_valid(data) THEN data END) = 'OBJECT'),
a AS (SELECT message_id, bool_or(ok) AS ok, count(DISTINCT attempt) AS tries FROM delivery_attempts GROUP BY 1),
s AS (SELECT case_id, document_id, bool_or(coalesce(ok, false)) AS ok, min(coalesce(tries, 0)) AS tries FROM m LEFT JOIN a USING (message_id) GROUP BY 1, 2)
SELECT case_id, document_id, uploaded_at, CASE WHEN NOT held THEN 'no_file' WHEN tries IS NULL THEN 'not_published' WHEN ok THEN 'no_fields'
       WHEN tries < 5 THEN 'pending' ELSE 'dead_letter' END AS cause
FROM d LEFT JOIN s USING (case_id, document_id)
"""
