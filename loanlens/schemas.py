"""Declared schemas of the stored and raw loan-intake tables.

Tables are always read with these schemas, never inferred, so that a file
written with a drifting layout fails fast instead of silently changing types.
``REQUIRED`` lists the columns that must never be null (the warehouse's
REQUIRED mode); Parquet reads come back nullable, so writers check them.
``TIME_COLUMN`` names each table's partition/time column.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
L = T.LongType()
D = T.DoubleType()
B = T.BooleanType()
AMOUNT = T.DecimalType(38, 9)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LOAN_CASES = _schema(
    ("case_id", S), ("member_id", S), ("loan_type", S), ("loan_amount", AMOUNT),
    ("status", S), ("created_at", TS), ("updated_at", TS),
    ("member_contact_email", S), ("member_contact_phone", S),
    ("source_channel", S), ("metadata", S),
)

CASE_REQUESTS = _schema(
    ("request_id", S), ("received_at", TS), ("body", S),
    ("forwarded_for", S), ("remote_addr", S), ("user_agent", S),
)

DOCUMENT_UPLOADS = _schema(
    ("request_id", S), ("received_at", TS), ("case_id", S), ("filename", S),
    ("content", T.BinaryType()), ("content_type", S), ("document_type", S),
    ("forwarded_for", S), ("remote_addr", S),
)

CASE_DOCUMENTS = _schema(
    ("document_id", S), ("case_id", S), ("document_type", S), ("gcs_uri", S),
    ("file_size_bytes", L), ("mime_type", S), ("uploaded_at", TS),
    ("status", S), ("file_hash_sha256", S),
)

EXTRACTED_FIELDS = _schema(
    ("extraction_id", S), ("case_id", S), ("document_id", S), ("field_name", S),
    ("value", S), ("confidence", D), ("page_number", L), ("bounding_box", S),
    ("extracted_at", TS), ("processor_id", S), ("is_corrected", B),
)

UPLOAD_MESSAGES = _schema(
    ("message_id", L), ("publish_time", TS), ("delivered_at", TS), ("data", S),
)

DELIVERY_ATTEMPTS = _schema(
    ("message_id", L), ("attempt", T.IntegerType()), ("attempted_at", TS),
    ("ok", B), ("permanent", B), ("error", S),
)

CORRECTION_ELEMENT = _schema(
    ("extraction_id", S), ("field_name", S), ("extracted_value", S),
    ("corrected_value", S), ("reason", S),
)

CASE_REVIEWS = _schema(
    ("request_id", S), ("received_at", TS), ("case_id", S), ("reviewer_id", S),
    ("document_id", S), ("approval_status", S),
    ("field_corrections", T.ArrayType(CORRECTION_ELEMENT, True)),
)

STATUS_CHANGES = _schema(
    ("entity_id", S), ("entity", S), ("status", S), ("ts", TS), ("seq", L),
)

AUDIT_LOG = _schema(
    ("event_id", S), ("case_id", S), ("event_type", S), ("actor", S),
    ("timestamp", TS), ("payload", S), ("ip_address", S), ("user_agent", S),
)

CHAT_REQUEST = _schema(
    ("sessionInfo", _schema(("parameters", _schema(("case_id", S), ("phone", S))))),
    ("fulfillmentInfo", _schema(("tag", S))),
)

CHAT_INQUIRIES = _schema(
    ("request_id", S), ("received_at", TS), ("session_id", S),
    ("request", CHAT_REQUEST), ("text", S),
)

PLATFORM_LOG = _schema(
    ("entry_id", S), ("ts", TS), ("log_name", S), ("service", S), ("severity", S),
    ("http_status", T.IntegerType()), ("latency_s", D), ("principal", S),
    ("pages", L), ("payload", S),
)

DOCUMENT_FILES = _schema(
    ("generation", L), ("gcs_uri", S), ("mime_type", S), ("content", T.BinaryType()), ("stored_at", TS),
)

URI_REFERENCES = _schema(
    ("reference_id", L), ("received_at", TS), ("case_id", S), ("gcs_uri", S), ("document_type", S),
)

# An entity as the extraction service returns it. It leaves zeros out, so a null page or coordinate is 0.
_POLYGON = _schema(("vertices", T.ArrayType(_schema(("x", L), ("y", L)))))
_PAGE_REF = _schema(("page", L), ("bounding_poly", _POLYGON))
ENTITY = _schema(
    ("type", S), ("mention_text", S), ("confidence", D),
    ("page_anchor", _schema(("page_refs", T.ArrayType(_PAGE_REF)))),
)

EXTRACTOR_RESULTS = _schema(
    ("result_id", L), ("case_id", S), ("document_id", S), ("processor_id", S), ("processed_at", TS),
    ("entities", T.ArrayType(ENTITY)),
)

FIELD_CORRECTIONS = _schema(
    ("correction_id", S), ("extraction_id", S), ("case_id", S), ("document_id", S),
    ("field_name", S), ("original_value", S), ("corrected_value", S),
    ("reviewer_id", S), ("review_timestamp", TS), ("correction_reason", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "loan_cases": LOAN_CASES,
    "case_requests": CASE_REQUESTS,
    "document_uploads": DOCUMENT_UPLOADS,
    "case_documents": CASE_DOCUMENTS,
    "extracted_fields": EXTRACTED_FIELDS,
    "upload_messages": UPLOAD_MESSAGES,
    "delivery_attempts": DELIVERY_ATTEMPTS,
    "case_reviews": CASE_REVIEWS,
    "status_changes": STATUS_CHANGES,
    "audit_log": AUDIT_LOG,
    "chat_inquiries": CHAT_INQUIRIES,
    "platform_log": PLATFORM_LOG,
    "field_corrections": FIELD_CORRECTIONS,
    "document_files": DOCUMENT_FILES,
    "uri_references": URI_REFERENCES,
    "extractor_results": EXTRACTOR_RESULTS,
}

# Columns the stored tables declare REQUIRED.
REQUIRED: dict[str, tuple[str, ...]] = {
    "loan_cases": ("case_id", "member_id", "loan_type", "loan_amount", "status",
                   "created_at", "updated_at"),
    "case_documents": ("document_id", "case_id", "document_type", "gcs_uri",
                       "uploaded_at", "status"),
    "extracted_fields": ("extraction_id", "case_id", "document_id", "field_name",
                         "extracted_at"),
    "field_corrections": ("correction_id", "extraction_id", "case_id", "document_id",
                          "field_name", "reviewer_id", "review_timestamp"),
    "audit_log": ("event_id", "event_type", "actor", "timestamp"),
    "status_changes": ("entity_id", "entity", "status", "ts", "seq"),
}

# Time column of each table: partition day, retention, snapshots and health checks.
TIME_COLUMN: dict[str, str] = {
    "loan_cases": "created_at",
    "case_documents": "uploaded_at",
    "extracted_fields": "extracted_at",
    "field_corrections": "review_timestamp",
    "case_reviews": "received_at",
    "status_changes": "ts",
    "audit_log": "timestamp",
    "upload_messages": "publish_time",
    "delivery_attempts": "attempted_at",
    "case_requests": "received_at",
    "document_uploads": "received_at",
    "chat_inquiries": "received_at",
    "platform_log": "ts",
}

# Row key of each stored table.
KEY_COLUMN: dict[str, str] = {
    "loan_cases": "case_id",
    "case_documents": "document_id",
    "extracted_fields": "extraction_id",
    "case_reviews": "request_id",
    "audit_log": "event_id",
    "field_corrections": "correction_id",
}
