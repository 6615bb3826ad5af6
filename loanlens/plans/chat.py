"""Chat helper jobs: display names, status replies, webhook answers, case-id mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import messages as msg
from loanlens.functions.rules import display_name
from loanlens.functions.time import utc_month
from loanlens.plans.checklist import required_documents_sql, document_checklist
from loanlens.sources.tables import read_table

# Application numbers: 'CU-', four digits, '-', five or more digits (case-sensitive).
CASE_ID_PATTERN = r"CU-[0-9]{4}-[0-9]{5,}"


def document_display_names(spark: SparkSession, root: str) -> DataFrame:
    """Customer-facing display name of every stored document type."""
    docs = read_table(spark, root, "case_documents").select("document_type").distinct()
    return docs.select("document_type", display_name(F.col("document_type")).alias("display_name"))


_DISPLAY_SQL = """CASE {c}
  WHEN 'drivers_license' THEN 'Driver''s License'
  WHEN 'paystub_recent_2' THEN 'Recent Paystubs (2 most recent)'
  WHEN 'bank_statement_30days' THEN 'Bank Statement (last 30 days)'
  WHEN 'bank_statement_60days' THEN 'Bank Statement (last 60 days)'
  WHEN 'w2_2years' THEN 'W-2 Forms (last 2 years)'
  WHEN 'tax_returns_2years' THEN 'Tax Returns (last 2 years)'
  WHEN 'proof_of_insurance' THEN 'Proof of Insurance'
  ELSE array_to_string(list_transform(regexp_extract_all(replace({c}, '_', ' '), '(\\pL+|[^\\pL]+)'),
                                      lambda p: upper(p[1]) || lower(p[2:])), '') END"""

DOCUMENT_DISPLAY_NAMES_SQL = f"""
SELECT document_type, {_DISPLAY_SQL.format(c='document_type')} AS display_name
FROM (SELECT DISTINCT document_type FROM case_documents)
"""


def _status_messages_frame(spark: SparkSession, root: str) -> DataFrame:
    chk = document_checklist(spark, root, "chat")
    return chk.select("case_id", "status", "has_missing_docs",
                      msg.status_message(F.col("case_id"), F.col("status"), F.col("documents_received"),
                                         F.col("missing_documents")).alias("message"))


def status_messages(spark: SparkSession, root: str) -> DataFrame:
    """The chat status reply of every case, from its 'chat' checklist."""
    return _status_messages_frame(spark, root).select("case_id", "status", "message")


_STATUS_MESSAGES_CTE = f"""
c AS (SELECT DISTINCT ON (case_id) case_id, loan_type, status FROM loan_cases ORDER BY case_id, created_at, loan_type, status),
s AS (SELECT DISTINCT ON (entity_id) entity_id, status FROM status_changes WHERE entity = 'case'
      ORDER BY entity_id, ts DESC, seq DESC, status DESC),
r AS (SELECT case_id, list_sort(list_distinct(list(document_type))) AS received FROM case_documents GROUP BY case_id),
j AS (SELECT c.case_id, coalesce(s.status, c.status) AS status, coalesce(r.received, []::VARCHAR[]) AS received,
             {required_documents_sql('chat')} AS req
      FROM c LEFT JOIN s ON s.entity_id = c.case_id LEFT JOIN r ON r.case_id = c.case_id),
k AS (SELECT case_id, status, received, list_filter(req, lambda x: NOT list_contains(received, x)) AS missing FROM j),
msg AS (SELECT case_id, status, len(missing) > 0 AS has_missing_docs,
  'Your application ' || case_id || ' has been ' ||
  CASE status WHEN 'SUBMITTED' THEN 'received and is being processed' WHEN 'EXTRACTING' THEN 'under review'
    WHEN 'NEEDS_REVIEW' THEN 'under review' WHEN 'READY_FOR_DECISION' THEN 'being reviewed by our team'
    WHEN 'APPROVED' THEN 'approved! Congratulations' WHEN 'REJECTED' THEN 'been reviewed' ELSE 'in progress' END
  || '.' || chr(10) || chr(10) ||
  CASE WHEN len(received) > 0 THEN 'Documents received:' || chr(10) ||
    array_to_string(list_transform(received, lambda t: '✅ ' || {_DISPLAY_SQL.format(c='t')} || chr(10)), '') ELSE '' END ||
  CASE WHEN len(missing) > 0 THEN chr(10) || 'Still waiting for:' || chr(10) ||
    array_to_string(list_transform(missing, lambda t: '⏳ ' || {_DISPLAY_SQL.format(c='t')} || chr(10)), '') ELSE '' END ||
  CASE WHEN status IN ('SUBMITTED', 'EXTRACTING', 'NEEDS_REVIEW') THEN chr(10) || 'We''ll contact you within 24 hours if we need anything else.'
       WHEN status = 'READY_FOR_DECISION' THEN chr(10) || 'You should hear back within 24 hours.' ELSE '' END AS message
  FROM k)"""

STATUS_MESSAGES_SQL = f"""
WITH {_STATUS_MESSAGES_CTE}
SELECT case_id, status, message FROM msg
"""


def chat_answers(spark: SparkSession, root: str) -> DataFrame:
    """Answer every chat webhook call, dispatched on its tag: case status with
    flags, callback confirmation, timeline or a fallback text."""
    inq = read_table(spark, root, "chat_inquiries")
    params = F.col("request.sessionInfo.parameters")
    inq = inq.select("request_id", params["case_id"].alias("case_id"), params["phone"].alias("phone"),
                     F.col("request.fulfillmentInfo.tag").alias("tag"))
    replies = _status_messages_frame(spark, root).select(
        F.col("case_id").alias("_cid"), F.col("message").alias("_msg"), F.col("status").alias("_status"),
        F.col("has_missing_docs").alias("_missing"))
    j = inq.join(replies, inq.case_id == replies._cid, "left")
    no_id = F.col("case_id").isNull() | (F.col("case_id") == "")
    is_status = F.col("tag") == "get_case_status"
    found = F.col("_cid").isNotNull()
    reply = (F.when(is_status, F.when(no_id, F.lit(msg.ASK_FOR_ID)).when(found, F.col("_msg"))
                    .otherwise(F.lit(msg.NOT_FOUND)))
             .when(F.col("tag") == "escalate_to_human",
                   F.when(no_id, F.lit(msg.ASK_FOR_ID)).otherwise(msg.callback_reply(F.col("case_id"), F.col("phone"))))
             .when(F.col("tag") == "get_timeline", F.lit(msg.TIMELINE))
             .otherwise(F.lit(msg.FALLBACK)))
    answered = is_status & ~no_id & found
    return j.select("request_id", "tag", reply.alias("reply"),
                    F.when(answered, F.col("_status")).alias("case_status"),
                    F.when(answered, F.col("_missing")).otherwise(F.lit(False)).alias("has_missing_docs"))


CHAT_ANSWERS_SQL = f"""
WITH {_STATUS_MESSAGES_CTE},
i AS (SELECT request_id, request.sessionInfo.parameters.case_id AS cid, request.sessionInfo.parameters.phone AS phone,
             request.fulfillmentInfo.tag AS tag FROM chat_inquiries)
SELECT i.request_id, i.tag,
  CASE WHEN i.tag = 'get_case_status' THEN
         CASE WHEN i.cid IS NULL OR i.cid = '' THEN '{msg.ASK_FOR_ID}' WHEN msg.case_id IS NOT NULL THEN msg.message
              ELSE '{msg.NOT_FOUND.replace("'", "''")}' END
       WHEN i.tag = 'escalate_to_human' THEN
         CASE WHEN i.cid IS NULL OR i.cid = '' THEN '{msg.ASK_FOR_ID}'
              ELSE 'I''m creating a callback request for your application ' || i.cid || '. A loan officer will call you at '
                   || coalesce(i.phone, 'the number on file') || ' within 2 hours during business hours. Is there anything else I can help with?' END
       WHEN i.tag = 'get_timeline' THEN '{msg.TIMELINE.replace("'", "''")}'
       ELSE '{msg.FALLBACK.replace("'", "''")}' END AS reply,
  CASE WHEN i.tag = 'get_case_status' AND coalesce(i.cid, '') <> '' AND msg.case_id IS NOT NULL THEN msg.status END AS case_status,
  coalesce(i.tag = 'get_case_status' AND coalesce(i.cid, '') <> '' AND msg.case_id IS NOT NULL AND msg.has_missing_docs, false) AS has_missing_docs
FROM i LEFT JOIN msg ON msg.case_id = i.cid
"""


def find_case_ids(spark: SparkSession, root: str) -> DataFrame:
    """Application numbers mentioned in chat texts, in order, and whether each names a known case."""
    inq = read_table(spark, root, "chat_inquiries").select("request_id", "text")
    found = inq.select("request_id", F.posexplode(F.regexp_extract_all(F.col("text"), F.lit(CASE_ID_PATTERN), 0))
                       .alias("pos", "case_id"))
    known = read_table(spark, root, "loan_cases").select("case_id").distinct().withColumn("known", F.lit(True))
    out = found.join(known, "case_id", "left")
    return out.select("request_id", (F.col("pos") + 1).cast("int").alias("position"), "case_id",
                      F.coalesce(F.col("known"), F.lit(False)).alias("known"))


FIND_CASE_IDS_SQL = f"""
WITH m AS (SELECT request_id, unnest(regexp_extract_all(text, '{CASE_ID_PATTERN}')) AS case_id,
                  unnest(range(1, len(regexp_extract_all(text, '{CASE_ID_PATTERN}')) + 1)) AS position
           FROM chat_inquiries WHERE text IS NOT NULL),
k AS (SELECT DISTINCT case_id FROM loan_cases)
SELECT request_id, CAST(position AS INTEGER) AS position, m.case_id, k.case_id IS NOT NULL AS known
FROM m LEFT JOIN k ON k.case_id = m.case_id
"""


def chatbot_deflection(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the chat sessions about an application's status and how many of them needed no person.

    A session counts in the month of its first status call; it needed a person if it was ever escalated.
    """
    calls = read_table(spark, root, "chat_inquiries").filter(F.col("session_id").isNotNull()).select(
        "session_id", "received_at", F.col("request.fulfillmentInfo.tag").alias("tag"))
    sessions = calls.filter(F.col("tag").isin("get_case_status", "escalate_to_human")).groupBy("session_id").agg(
        F.min(F.when(F.col("tag") == "get_case_status", F.col("received_at"))).alias("first_at"),
        F.bool_or(F.col("tag") == "escalate_to_human").alias("escalated")).filter(F.col("first_at").isNotNull())
    months = sessions.groupBy(utc_month(F.col("first_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(~F.col("escalated")).alias("deflected"))
    return months.withColumn("deflection_rate", F.col("deflected") / F.col("sessions")).withColumn(
        "target_met", F.col("deflection_rate") >= 0.5)


CHATBOT_DEFLECTION_SQL = """
WITH s AS (SELECT session_id, min(received_at) FILTER (request.fulfillmentInfo.tag = 'get_case_status') AS t,
                  count_if(request.fulfillmentInfo.tag = 'escalate_to_human') AS e
           FROM chat_inquiries WHERE session_id IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('month', timezone('UTC', t)) AS DATE) AS month, count(*) AS sessions, count_if(e = 0) AS deflected,
       count_if(e = 0) / count(*) AS deflection_rate, count_if(e = 0) / count(*) >= 0.5 AS target_met
FROM s WHERE t IS NOT NULL GROUP BY 1
"""
