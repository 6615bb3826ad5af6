"""Upload-message jobs: event parsing, delivery outcomes, dead letters and backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions import rules
from loanlens.functions.jsontext import UPLOAD_EVENT, is_json_object, parse_object
from loanlens.functions.time import parse_utc_text, utc, utc_month
from loanlens.sources.tables import other_batches, read_table

MAX_ATTEMPTS = 5
MAX_BACKOFF_S = 600
FIRST_BACKOFF_S = 10
PENDING_WARNING = 100
DEAD_CRITICAL = 5


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message_id: its data, first publish time and number of delivered rows."""
    return messages.groupBy("message_id").agg(
        F.min(F.struct("publish_time", "data")).alias("_m"), F.count(F.lit(1)).alias("deliveries"))\
        .select("message_id", F.col("_m.publish_time").alias("publish_time"), F.col("_m.data").alias("data"),
                "deliveries")


def parse_events(msgs: DataFrame) -> DataFrame:
    """Decode upload events: required keys, object URI and processor routing.

    ``error`` is the first failing check ('Invalid JSON', 'Missing field: X',
    'Invalid URI: ...'); readable fields are kept on error rows, with a null
    processor.
    """
    ev = msgs.withColumn("_e", parse_object(F.col("data"), UPLOAD_EVENT))
    is_obj = is_json_object(F.col("data"))
    uri = F.col("_e.gcs_uri")
    rest = F.when(uri.startswith("gs://"), F.substring(uri, 6, 1 << 30))
    slash = F.instr(rest, "/")
    bucket = F.when(slash > 0, F.substring(rest, F.lit(1), slash - 1))
    obj = F.when(slash > 0, F.substring(rest, slash + 1, 1 << 30))
    uri_ok = F.coalesce((slash > 0) & (F.length(obj) > 0), F.lit(False))
    missing: Column = F.lit(None).cast("string")
    for key in reversed(("case_id", "document_id", "gcs_uri")):
        missing = F.when(F.col(f"_e.{key}").isNull(), F.lit(f"Missing field: {key}")).otherwise(missing)
    error = (F.when(~is_obj, F.lit("Invalid JSON"))
             .when(missing.isNotNull(), missing)
             .when(~uri_ok, F.concat(F.lit("Invalid URI: "), uri)))
    doc_type = F.when(is_obj, F.coalesce(F.col("_e.document_type"), F.lit("unknown")))
    out = ev.select(
        "message_id", error.alias("error"), F.col("_e.case_id").alias("case_id"),
        F.col("_e.document_id").alias("document_id"), uri.alias("gcs_uri"),
        F.when(uri_ok, bucket).alias("bucket"), F.when(uri_ok, obj).alias("object_name"),
        doc_type.alias("document_type"), parse_utc_text(F.col("_e.timestamp")).alias("event_ts"),
        *[c for c in ("publish_time",) if c in msgs.columns])
    return out.withColumn("processor", F.when(F.col("error").isNull(), rules.processor_for(F.col("document_type"))))


def upload_event_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Decode every distinct upload message and route valid ones to a processor."""
    msgs = distinct_messages(read_table(spark, root, "upload_messages"))
    out = parse_events(msgs)
    return out.select("message_id", "error", "case_id", "document_id", "gcs_uri", "bucket", "object_name",
                      "document_type", "processor", "event_ts", "publish_time")


UPLOAD_EVENT_PARSING_SQL = """
WITH m AS (SELECT message_id, min({'p': publish_time, 'd': data}) AS r FROM upload_messages GROUP BY message_id),
j AS (SELECT message_id, r.p AS publish_time, r.d AS data,
             coalesce(coalesce(json_type(CASE WHEN json_valid(r.d) THEN r.d END) = 'OBJECT', false), false) AS ok FROM m),
e AS (SELECT *, json_extract_string(CASE WHEN ok THEN data END, '$.case_id') AS case_id,
                json_extract_string(CASE WHEN ok THEN data END, '$.document_id') AS document_id,
                json_extract_string(CASE WHEN ok THEN data END, '$.gcs_uri') AS gcs_uri,
                CASE WHEN ok THEN coalesce(json_extract_string(CASE WHEN ok THEN data END, '$.document_type'), 'unknown') END AS document_type,
                json_extract_string(CASE WHEN ok THEN data END, '$.timestamp') AS ts_text FROM j),
u AS (SELECT *, CASE WHEN starts_with(gcs_uri, 'gs://') THEN substr(gcs_uri, 6) END AS rest FROM e),
v AS (SELECT *, CASE WHEN strpos(rest, '/') > 0 THEN substr(rest, 1, strpos(rest, '/') - 1) END AS b,
                CASE WHEN strpos(rest, '/') > 0 THEN substr(rest, strpos(rest, '/') + 1) END AS o FROM u),
w AS (SELECT *, coalesce(length(o) > 0, false) AS uri_ok,
        CASE WHEN NOT ok THEN 'Invalid JSON'
             WHEN case_id IS NULL THEN 'Missing field: case_id'
             WHEN document_id IS NULL THEN 'Missing field: document_id'
             WHEN gcs_uri IS NULL THEN 'Missing field: gcs_uri'
             WHEN NOT coalesce(length(o) > 0, false) THEN 'Invalid URI: ' || gcs_uri END AS error FROM v)
SELECT message_id, error, case_id, document_id, gcs_uri, CASE WHEN uri_ok THEN b END AS bucket,
       CASE WHEN uri_ok THEN o END AS object_name, document_type,
       CASE WHEN error IS NULL THEN CASE WHEN document_type IN ('drivers_license', 'passport') THEN 'identity' ELSE 'form' END END AS processor,
       TRY_CAST(CASE WHEN regexp_matches(ts_text, '(Z|[+-]\\d\\d(:?\\d\\d)?)$') THEN ts_text ELSE ts_text || 'Z' END AS TIMESTAMPTZ) AS event_ts,
       publish_time
FROM w
"""


def attempt_summary(attempts: DataFrame) -> DataFrame:
    """Per message: attempts, failures, ok flag, last attempt time, last error, permanent flag.

    An attempt number is ok if any of its rows is ok; failures are the attempt
    numbers without an ok row. One partial aggregation per message.
    """
    failed_order = F.when(~F.col("ok"), F.struct("attempted_at", "attempt", "error"))
    return attempts.groupBy("message_id").agg(
        F.size(F.collect_set("attempt")).cast("long").alias("attempts"),
        F.size(F.collect_set(F.when(F.col("ok"), F.col("attempt")))).cast("long").alias("_ok_attempts"),
        F.max("ok").alias("_any_ok"),
        F.max("attempted_at").alias("last_attempt_at"),
        F.max(failed_order).alias("_last_fail"),
        F.max(~F.col("ok") & F.coalesce(F.col("permanent"), F.lit(False))).alias("permanent_failure"))\
        .withColumn("failures", F.col("attempts") - F.col("_ok_attempts"))


def delivery_state(max_attempts: int = MAX_ATTEMPTS) -> Column:
    """done / dead_letter / retry from the columns of :func:`attempt_summary`."""
    return (F.when(F.col("_any_ok"), F.lit("done"))
            .when(F.col("failures") >= max_attempts, F.lit("dead_letter"))
            .otherwise(F.lit("retry")))


def delivery_outcomes_frame(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    s = attempt_summary(attempts).withColumn("state", delivery_state(max_attempts))
    wait = F.least(F.lit(MAX_BACKOFF_S).cast("double"),
                   F.lit(FIRST_BACKOFF_S) * F.pow(F.lit(2.0), F.col("failures") - 1))
    nxt = F.when(F.col("state") == "retry",
                 F.timestamp_micros(F.unix_micros("last_attempt_at") + (wait * 1_000_000).cast("long")))
    return s.select("message_id", "attempts", "failures", "state", "last_attempt_at", nxt.alias("next_attempt_at"),
                    F.col("_last_fail.error").alias("last_error"), "permanent_failure")


def delivery_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per upload message: done, waiting for retry (with the next retry time) or
    dead-lettered after five failed attempts."""
    return delivery_outcomes_frame(read_table(spark, root, "delivery_attempts"))


DELIVERY_OUTCOMES_SQL = """
WITH a AS (SELECT DISTINCT * FROM delivery_attempts),
p AS (SELECT message_id, attempt, bool_or(ok) AS ok FROM a GROUP BY ALL),
s AS (SELECT message_id, count(*) AS attempts, count(*) FILTER (WHERE NOT ok) AS failures, bool_or(ok) AS any_ok FROM p GROUP BY 1),
r AS (SELECT message_id, max(attempted_at) AS last_attempt_at,
             arg_max_null(error, {'t': attempted_at, 'a': attempt, 'e': error}) FILTER (WHERE NOT ok) AS last_error,
             coalesce(bool_or(coalesce(permanent, false)) FILTER (WHERE NOT ok), false) AS permanent_failure
      FROM a GROUP BY 1)
SELECT s.message_id, attempts, failures,
       CASE WHEN any_ok THEN 'done' WHEN failures >= 5 THEN 'dead_letter' ELSE 'retry' END AS state,
       last_attempt_at,
       CASE WHEN NOT any_ok AND failures < 5 THEN last_attempt_at + to_microseconds(CAST(least(600, 10 * pow(2, failures - 1)) * 1e6 AS BIGINT)) END AS next_attempt_at,
       last_error, permanent_failure
FROM s JOIN r USING (message_id)
"""


def dead_letters(attempts: DataFrame, messages: DataFrame) -> DataFrame:
    """Messages with no ok attempt and five or more failed attempt numbers, with their data."""
    s = attempt_summary(attempts)
    dead = s.filter(~F.col("_any_ok") & (F.col("failures") >= MAX_ATTEMPTS)).select(
        "message_id", F.col("last_attempt_at").alias("dead_at"), F.col("_last_fail.error").alias("last_error"),
        "permanent_failure")
    msgs = distinct_messages(messages).select("message_id", "data")
    d = dead.join(msgs, "message_id")
    ev = parse_object(F.col("data"), UPLOAD_EVENT)
    return d.select("message_id", "data", "dead_at", "last_error", "permanent_failure",
                    ev["case_id"].alias("case_id"), ev["document_id"].alias("document_id"))


def replay_candidates(dead: DataFrame, fields: DataFrame, limit: int = 100,
                      already_replayed: DataFrame | None = None) -> DataFrame:
    """The first ``limit`` dead letters by (dead_at, message_id) whose document
    has no extracted fields yet (and that were not replayed before)."""
    key = ["case_id", "document_id"]
    done = fields.select(*key).join(dead.select(*key).distinct(), key, "left_semi").distinct()
    todo = dead.join(done, ["case_id", "document_id"], "left_anti")
    if already_replayed is not None:
        todo = todo.join(already_replayed.select("message_id"), "message_id", "left_anti")
    order = [F.col("dead_at").asc(), F.col("message_id").asc()]
    top = todo.orderBy(*order).limit(limit)
    top = top.withColumn("replay_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return top.select("replay_rank", "message_id", "case_id", "document_id", "data", "dead_at")


def dead_letter_replay(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """Up to ``limit`` dead-lettered messages to send back to the input, oldest
    first, skipping those whose document already has extracted fields."""
    dead = dead_letters(read_table(spark, root, "delivery_attempts"), read_table(spark, root, "upload_messages"))
    return replay_candidates(dead, read_table(spark, root, "extracted_fields"), limit)


def _earlier(spark: SparkSession, path: str, batch_id: str) -> DataFrame | None:
    return other_batches(spark, path, "batch", batch_id)


def run_delivery_outcomes(spark: SparkSession, root: str, out: str, batch_id: str) -> DataFrame:
    """Append newly dead-lettered messages to the dead-letter table and mark the
    documents of dead letters with a permanent error FAILED. A rerun of the
    same batch replaces its own output; later batches skip known dead letters."""
    dead = dead_letters(read_table(spark, root, "delivery_attempts"), read_table(spark, root, "upload_messages"))
    known = _earlier(spark, f"{out}/dead_letters", batch_id)
    if known is not None:
        dead = dead.join(known.select("message_id"), "message_id", "left_anti")
    dead.write.mode("overwrite").parquet(f"{out}/dead_letters/batch={batch_id}")
    written = spark.read.parquet(f"{out}/dead_letters/batch={batch_id}")
    failed = written.filter(F.col("permanent_failure") & F.col("document_id").isNotNull()).select(
        F.col("document_id").alias("entity_id"), F.lit("document").alias("entity"), F.lit("FAILED").alias("status"),
        F.col("dead_at").alias("ts"), F.unix_micros("dead_at").alias("seq"))
    failed.write.mode("overwrite").parquet(f"{out}/status_changes/batch={batch_id}")
    return written


def current_dead_letters(spark: SparkSession, out: str) -> DataFrame:
    """The dead-letter table without messages that have been replayed."""
    dead = spark.read.parquet(f"{out}/dead_letters").drop("batch")
    replayed = _earlier(spark, f"{out}/replayed", "")
    return dead if replayed is None else dead.join(replayed.select("message_id"), "message_id", "left_anti")


def run_dead_letter_replay(spark: SparkSession, root: str, out: str, batch_id: str, limit: int = 100,
                           replayed_at=None) -> DataFrame:
    """Send up to ``limit`` dead letters back to the input as new messages and
    record them as replayed, so they leave the dead-letter table and a rerun
    replays nothing twice. New message ids hash (message id, batch)."""
    at = utc(replayed_at) if replayed_at is not None else None
    dead = spark.read.parquet(f"{out}/dead_letters").drop("batch")
    # Messages replayed by other batches are skipped; this batch's own earlier attempt is replaced.
    earlier = _earlier(spark, f"{out}/replayed", batch_id)
    picked = replay_candidates(dead, read_table(spark, root, "extracted_fields"), limit, earlier)
    ts = F.lit(at) if at is not None else F.current_timestamp()
    ledger = picked.select("message_id", "replay_rank", ts.alias("replayed_at"), "data",
                           F.abs(F.xxhash64(F.col("message_id"), F.lit(batch_id))).alias("new_message_id"))
    ledger.write.mode("overwrite").parquet(f"{out}/replayed/batch={batch_id}")
    written = spark.read.parquet(f"{out}/replayed/batch={batch_id}")
    msgs = written.select(
        F.col("new_message_id").alias("message_id"), F.col("replayed_at").alias("publish_time"),
        F.col("replayed_at").alias("delivered_at"), "data")
    msgs.write.mode("overwrite").parquet(f"{out}/upload_messages/batch={batch_id}")
    return written


DEAD_LETTER_REPLAY_SQL = """
WITH a AS (SELECT message_id, attempt, bool_or(ok) AS ok, max(attempted_at) AS t FROM delivery_attempts GROUP BY ALL),
dead AS (SELECT message_id, max(t) AS dead_at FROM a GROUP BY 1
         HAVING NOT bool_or(ok) AND count(*) FILTER (WHERE NOT ok) >= 5),
m AS (SELECT message_id, min(data) AS data FROM upload_messages GROUP BY 1),
j AS (SELECT dead.message_id, m.data, dead.dead_at,
             json_extract_string(CASE WHEN coalesce(json_type(CASE WHEN json_valid(m.data) THEN m.data END) = 'OBJECT', false) THEN m.data END, '$.case_id') AS case_id,
             json_extract_string(CASE WHEN coalesce(json_type(CASE WHEN json_valid(m.data) THEN m.data END) = 'OBJECT', false) THEN m.data END, '$.document_id') AS document_id
      FROM dead JOIN m USING (message_id)),
k AS (SELECT * FROM j WHERE NOT EXISTS (SELECT 1 FROM extracted_fields f WHERE f.case_id = j.case_id AND f.document_id = j.document_id))
SELECT CAST(row_number() OVER (ORDER BY dead_at, message_id) AS INTEGER) AS replay_rank, message_id, case_id, document_id, data, dead_at
FROM k ORDER BY dead_at, message_id LIMIT 100
"""


def queue_backlog(spark: SparkSession, root: str, as_of="2025-01-01T00:00:00Z") -> DataFrame:
    """Pending, dead-lettered and done upload messages at ``as_of`` with the
    runbook's Warning (over 100 pending) and Critical (over 5 dead) levels."""
    at = utc(as_of)
    msgs = (read_table(spark, root, "upload_messages").filter(F.col("publish_time") <= F.lit(at))
            .select("message_id").distinct())
    attempts = read_table(spark, root, "delivery_attempts").filter(F.col("attempted_at") <= F.lit(at))
    s = attempt_summary(attempts).select("message_id", "_any_ok", "failures")
    j = msgs.join(s, "message_id", "left")
    dead = F.coalesce(~F.col("_any_ok") & (F.col("failures") >= MAX_ATTEMPTS), F.lit(False))
    done = F.coalesce(F.col("_any_ok"), F.lit(False))
    out = j.agg(F.count_if(~dead & ~done).alias("pending"), F.count_if(dead).alias("dead"),
                F.count_if(done).alias("done"))
    return out.select(F.lit(at).alias("as_of"), "pending", "dead", "done",
                      F.when(F.col("pending") > PENDING_WARNING, "Warning").otherwise("OK").alias("backlog_level"),
                      F.when(F.col("dead") > DEAD_CRITICAL, "Critical").otherwise("OK").alias("dlq_level"))


QUEUE_BACKLOG_SQL = """
WITH m AS (SELECT DISTINCT message_id FROM upload_messages WHERE publish_time <= TIMESTAMPTZ '2025-01-01 00:00:00+00'),
a AS (SELECT message_id, attempt, bool_or(ok) AS ok FROM delivery_attempts
      WHERE attempted_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY ALL),
s AS (SELECT message_id, bool_or(ok) AS any_ok, count(*) FILTER (WHERE NOT ok) AS failures FROM a GROUP BY 1),
j AS (SELECT coalesce(s.any_ok, false) AS done, coalesce(NOT s.any_ok AND s.failures >= 5, false) AS dead
      FROM m LEFT JOIN s USING (message_id))
SELECT TIMESTAMPTZ '2025-01-01 00:00:00+00' AS as_of, count(*) FILTER (WHERE NOT done AND NOT dead) AS pending,
       count(*) FILTER (WHERE dead) AS dead, count(*) FILTER (WHERE done) AS done,
       CASE WHEN count(*) FILTER (WHERE NOT done AND NOT dead) > 100 THEN 'Warning' ELSE 'OK' END AS backlog_level,
       CASE WHEN count(*) FILTER (WHERE dead) > 5 THEN 'Critical' ELSE 'OK' END AS dlq_level
FROM j
"""


def pending_extractions(messages: DataFrame, fields: DataFrame) -> DataFrame:
    """Documents still to extract from delivered upload messages.

    One row per (case_id, document_id) of valid events without extracted
    fields: the earliest-published message represents it and ``deliveries``
    counts every delivered row for the pair. Independent of arrival order.
    """
    ev = messages.withColumn("_e", parse_object(F.col("data"), UPLOAD_EVENT))
    ev = ev.filter(F.col("_e.case_id").isNotNull() & F.col("_e.document_id").isNotNull()
                   & F.col("_e.gcs_uri").isNotNull())
    rep = F.struct("publish_time", "message_id", F.col("_e.gcs_uri").alias("gcs_uri"),
                   F.coalesce(F.col("_e.document_type"), F.lit("unknown")).alias("document_type"))
    per_doc = ev.groupBy(F.col("_e.case_id").alias("case_id"), F.col("_e.document_id").alias("document_id")).agg(
        F.min(rep).alias("_r"), F.count(F.lit(1)).alias("deliveries"))
    done = fields.select("case_id", "document_id").distinct()
    out = per_doc.join(done, ["case_id", "document_id"], "left_anti")
    return out.select("case_id", "document_id", F.col("_r.message_id").alias("message_id"),
                      F.col("_r.gcs_uri").alias("gcs_uri"), F.col("_r.document_type").alias("document_type"),
                      "deliveries")


def upload_event_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Documents still to extract (final state of the deduplicating event stream)."""
    return pending_extractions(read_table(spark, root, "upload_messages"),
                               read_table(spark, root, "extracted_fields"))


UPLOAD_EVENT_DEDUPE_SQL = """
WITH e AS (SELECT message_id, publish_time,
                  json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.case_id') AS case_id, json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.document_id') AS document_id,
                  json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.gcs_uri') AS gcs_uri,
                  coalesce(json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.document_type'), 'unknown') AS document_type
           FROM upload_messages WHERE coalesce(json_type(CASE WHEN json_valid(data) THEN data END) = 'OBJECT', false)),
v AS (SELECT * FROM e WHERE case_id IS NOT NULL AND document_id IS NOT NULL AND gcs_uri IS NOT NULL),
g AS (SELECT case_id, document_id, min({'p': publish_time, 'm': message_id, 'g': gcs_uri, 't': document_type}) AS r,
             count(*) AS deliveries FROM v GROUP BY ALL)
SELECT case_id, document_id, r.m AS message_id, r.g AS gcs_uri, r.t AS document_type, deliveries FROM g
WHERE NOT EXISTS (SELECT 1 FROM extracted_fields f WHERE f.case_id = g.case_id AND f.document_id = g.document_id)
"""


def delivery_retry_profile(spark: SparkSession, root: str) -> DataFrame:
    """How the upload queue recovers from failures: per month of a message's
    first attempt, messages done on the first try, done after retries, dead
    letters and still pending, and the mean attempts of those done."""
    attempts = read_table(spark, root, "delivery_attempts")
    s = attempt_summary(attempts).join(
        attempts.groupBy("message_id").agg(F.min("attempted_at").alias("first_at")), "message_id")
    state = delivery_state()
    done = F.col("_any_ok")
    return (s.withColumn("state", state).groupBy(utc_month(F.col("first_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(done & (F.col("failures") == 0)).alias("done_first_try"),
                 F.count_if(done & (F.col("failures") > 0)).alias("done_after_retry"),
                 F.count_if(F.col("state") == "dead_letter").alias("dead_letters"),
                 F.count_if(F.col("state") == "retry").alias("pending_retry"),
                 F.avg(F.when(done, F.col("attempts"))).alias("mean_attempts_when_done")))


DELIVERY_RETRY_PROFILE_SQL = """
WITH a AS (SELECT DISTINCT * FROM delivery_attempts),
p AS (SELECT message_id, attempt, bool_or(ok) AS ok FROM a GROUP BY ALL),
s AS (SELECT message_id, count(*) AS attempts, count(*) FILTER (WHERE NOT ok) AS failures, bool_or(ok) AS any_ok FROM p GROUP BY 1),
f AS (SELECT message_id, min(attempted_at) AS first_at FROM delivery_attempts GROUP BY 1)
SELECT CAST(date_trunc('month', timezone('UTC', first_at)) AS DATE) AS month, count(*) AS messages,
       count(*) FILTER (WHERE any_ok AND failures = 0) AS done_first_try,
       count(*) FILTER (WHERE any_ok AND failures > 0) AS done_after_retry,
       count(*) FILTER (WHERE NOT any_ok AND failures >= 5) AS dead_letters,
       count(*) FILTER (WHERE NOT any_ok AND failures < 5) AS pending_retry,
       avg(attempts) FILTER (WHERE any_ok) AS mean_attempts_when_done
FROM s JOIN f USING (message_id) GROUP BY 1
"""
