"""Continuous jobs: completion events, event de-duplication, upload volume,
security alerts, keyed status merge and the refreshed case summary.

Each ``start_*`` function starts a query (``trigger`` as accepted by
``DataStreamWriter.trigger``) writing to ``out`` with progress in
``checkpoint``; each ``*_table`` function reads the job's current result.
The ``*_stream`` functions run a job over all available input in a folder
below ``spark.checkpoint.dir``, which must be set, and return its result. The
``*_batch`` functions compute the same results without a stream.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanlens.functions.jsontext import UPLOAD_EVENT, parse_object
from loanlens.functions.time import parse_utc_text, utc_date
from loanlens.operators import scoring, status
from loanlens.plans import delivery, extraction
from loanlens.plans.audit import distinct_events
from loanlens.streaming.io import COMPACT_EVERY, latest_per_key, read_batches, read_stream, \
    run_available, write_keyed_batch
from loanlens.sources.tables import read_table

THRESHOLD = Decimal("0.85")


def _start(df: DataFrame, sink, checkpoint: str, trigger: dict, name: str) -> StreamingQuery:
    return (df.writeStream.queryName(name).outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


# Completion events -----------------------------------------------------------

def start_completion_events(spark: SparkSession, root: str, out: str, checkpoint: str,
                            trigger: dict | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """One completion event per document, updated as its field rows arrive."""
    fields = read_stream(spark, root, "extracted_fields")
    agg = fields.groupBy("case_id", "document_id").agg(
        F.count(F.lit(1)).alias("field_count"), F.count("confidence").alias("scored_fields"),
        F.sum(scoring.exact_confidence()).alias("confidence_sum"), F.max("extracted_at").alias("last_extracted_at"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        needs = (F.col("scored_fields") == 0) | scoring.below_threshold(float(THRESHOLD))
        ev = batch.select("case_id", "document_id",
                          F.when(needs, "NEEDS_REVIEW").otherwise("EXTRACTED").alias("extraction_status"),
                          F.col("field_count").alias("fields_extracted"),
                          scoring.mean_confidence().alias("avg_confidence"), needs.alias("needs_review"),
                          F.col("last_extracted_at").alias("timestamp"))
        write_keyed_batch(ev, out, batch_id, ["case_id", "document_id"], compact_every)

    return _start(agg, sink, checkpoint, trigger or {"processingTime": "1 minute"}, "completion_events")


def completion_events_table(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, ["case_id", "document_id"])


def completion_events_stream(spark: SparkSession, root: str) -> DataFrame:
    """Completion events after consuming the whole field table as a stream."""
    out = run_available(lambda o, c, t: start_completion_events(spark, root, o, c, t), spark, "completion_events")
    return completion_events_table(spark, out)


# Upload event de-duplication ---------------------------------------------------

def start_upload_event_dedupe(spark: SparkSession, root: str, out: str, checkpoint: str,
                              trigger: dict | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Per (case, document): the earliest-published message and all deliveries.

    The state is an order-independent min and count, so redelivery and late
    republishing have no effect on the outcome however late they come.
    """
    msgs = read_stream(spark, root, "upload_messages")
    ev = msgs.withColumn("_e", parse_object(F.col("data"), UPLOAD_EVENT)).filter(
        F.col("_e.case_id").isNotNull() & F.col("_e.document_id").isNotNull() & F.col("_e.gcs_uri").isNotNull())
    rep = F.struct("publish_time", "message_id", F.col("_e.gcs_uri").alias("gcs_uri"),
                   F.coalesce(F.col("_e.document_type"), F.lit("unknown")).alias("document_type"))
    agg = ev.groupBy(F.col("_e.case_id").alias("case_id"), F.col("_e.document_id").alias("document_id")).agg(
        F.min(rep).alias("_r"), F.count(F.lit(1)).alias("deliveries"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_keyed_batch(batch.select("case_id", "document_id", F.col("_r.message_id").alias("message_id"),
                                 F.col("_r.gcs_uri").alias("gcs_uri"), F.col("_r.document_type").alias("document_type"),
                                 "deliveries"), out, batch_id, ["case_id", "document_id"], compact_every)

    return _start(agg, sink, checkpoint, trigger or {"processingTime": "1 minute"}, "upload_event_dedupe")


def pending_documents_table(spark: SparkSession, out: str, fields: DataFrame) -> DataFrame:
    """Current de-duplicated events whose document has no extracted fields yet."""
    done = fields.select("case_id", "document_id").distinct()
    return latest_per_key(spark, out, ["case_id", "document_id"]).join(done, ["case_id", "document_id"], "left_anti")


def upload_event_dedupe_stream(spark: SparkSession, root: str) -> DataFrame:
    """Documents still to extract after consuming all delivered upload messages as a stream."""
    out = run_available(lambda o, c, t: start_upload_event_dedupe(spark, root, o, c, t), spark, "upload_event_dedupe")
    return pending_documents_table(spark, out, read_table(spark, root, "extracted_fields"))


# Upload volume -------------------------------------------------------------------

UPLOAD_VOLUME_KEY = ["window_start", "document_type", "document_id"]


def upload_volume_frame(messages: DataFrame) -> DataFrame:
    """Valid upload events with their 15-minute window and document type."""
    ev = messages.withColumn("_e", parse_object(F.col("data"), UPLOAD_EVENT))
    ev = ev.select("message_id", F.col("_e.document_id").alias("document_id"),
                   F.coalesce(F.col("_e.document_type"), F.lit("unknown")).alias("document_type"),
                   parse_utc_text(F.col("_e.timestamp")).alias("event_ts"))
    return ev.filter(F.col("document_id").isNotNull() & F.col("event_ts").isNotNull())


def start_upload_volume(spark: SparkSession, root: str, out: str, checkpoint: str,
                        trigger: dict | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Messages and distinct documents per 15-minute event-time window and type.

    No watermark: a message arriving days late still counts in its window.
    Stored is one row per window, type and document with its messages, so no
    row grows with a window's documents; ``upload_volume_table`` counts them.
    """
    msgs = read_stream(spark, root, "upload_messages").select("message_id", "data").dropDuplicates(["message_id"])
    ev = upload_volume_frame(msgs)
    agg = ev.groupBy(F.window("event_ts", "15 minutes").alias("w"), "document_type", "document_id").agg(
        F.count(F.lit(1)).alias("messages"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_keyed_batch(batch.select(F.col("w.start").alias("window_start"), "document_type", "document_id",
                                       "messages"), out, batch_id, UPLOAD_VOLUME_KEY, compact_every)

    return _start(agg, sink, checkpoint, trigger or {"processingTime": "1 minute"}, "upload_volume")


def upload_volume_table(spark: SparkSession, out: str) -> DataFrame:
    """The newest counts of every window and document type."""
    return latest_per_key(spark, out, UPLOAD_VOLUME_KEY).groupBy("window_start", "document_type").agg(
        F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("documents"))


def upload_volume_batch(spark: SparkSession, root: str) -> DataFrame:
    msgs = delivery.distinct_messages(read_table(spark, root, "upload_messages"))
    ev = upload_volume_frame(msgs)
    return ev.groupBy(F.window("event_ts", "15 minutes")["start"].alias("window_start"), "document_type").agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("document_id").alias("documents"))


def upload_volume_stream(spark: SparkSession, root: str) -> DataFrame:
    """Upload volume per 15-minute window and document type, consumed as a stream."""
    out = run_available(lambda o, c, t: start_upload_volume(spark, root, o, c, t), spark, "upload_volume")
    return upload_volume_table(spark, out)


# Security alerts -------------------------------------------------------------------

ALERT_RULES = (("mass_export", "CASE_EXPORTED", "actor", 100), ("ip_velocity", "CASE_CREATED", "ip_address", 5))


def alert_subjects(audit: DataFrame) -> DataFrame:
    """(rule, subject, timestamp) for every event that a rule counts."""
    parts = []
    for rule, event_type, subject, _ in ALERT_RULES:
        parts.append(audit.filter((F.col("event_type") == event_type) & F.col(subject).isNotNull())
                     .select(F.lit(rule).alias("rule"), F.col(subject).alias("subject"), "timestamp"))
    return parts[0].unionByName(parts[1])


def _limit_for_rule() -> F.Column:
    out = None
    for rule, _, _, limit in ALERT_RULES:
        out = (F.when(F.col("rule") == rule, F.lit(limit)) if out is None
               else out.when(F.col("rule") == rule, F.lit(limit)))
    return out


def start_security_alerts(spark: SparkSession, root: str, out: str, checkpoint: str,
                          trigger: dict | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Mass-export and address-velocity alerts over sliding one-hour windows
    (every five minutes). Events are de-duplicated by id; none is dropped as late."""
    audit = read_stream(spark, root, "audit_log").dropDuplicates(["event_id"])
    agg = alert_subjects(audit).groupBy("rule", "subject", F.window("timestamp", "1 hour", "5 minutes").alias("w")) \
        .agg(F.count(F.lit(1)).alias("event_count"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Counts never fall, so a window is stored once it is over the limit and only then.
        alerts = batch.filter(F.col("event_count") > _limit_for_rule())
        write_keyed_batch(alerts.select("rule", "subject", F.col("w.start").alias("window_start"),
                                        F.col("w.end").alias("window_end"), "event_count"), out, batch_id,
                          ["rule", "subject", "window_start"], compact_every)

    return _start(agg, sink, checkpoint, trigger or {"processingTime": "1 minute"}, "security_alerts")


def security_alerts_table(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, ["rule", "subject", "window_start"]).select(
        "rule", "subject", "window_start", "window_end", "event_count")


def security_alerts_batch(spark: SparkSession, root: str) -> DataFrame:
    audit = distinct_events(read_table(spark, root, "audit_log"), ("event_type", "actor", "ip_address", "timestamp"))
    w = F.window("timestamp", "1 hour", "5 minutes")
    agg = alert_subjects(audit).groupBy("rule", "subject", w.alias("w")).agg(F.count(F.lit(1)).alias("event_count"))
    agg = agg.select("rule", "subject", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "event_count")
    return agg.filter(F.col("event_count") > _limit_for_rule())


def security_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Alerts raised after consuming the whole audit log as a stream."""
    out = run_available(lambda o, c, t: start_security_alerts(spark, root, o, c, t), spark, "security_alerts")
    return security_alerts_table(spark, out)


# Keyed status merge ----------------------------------------------------------------

def start_status_upsert(spark: SparkSession, root: str, out: str, checkpoint: str,
                        trigger: dict | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Merge status writes into a keyed current-status table. The winner is the
    greatest (ts, seq, status), so arrival order, batch splits and restarts
    cannot let an older write win; a late older write only adds a version."""
    w = read_stream(spark, root, "status_changes").dropDuplicates(["entity", "entity_id", "status", "ts", "seq"])
    agg = w.groupBy("entity", "entity_id").agg(F.max(status.write_order()).alias("_w"),
                                               F.count(F.lit(1)).alias("versions"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_keyed_batch(batch.select("entity", "entity_id", F.col("_w.status").alias("status"),
                                       F.col("_w.ts").alias("ts"), F.col("_w.seq").alias("seq"), "versions"),
                          out, batch_id, ["entity", "entity_id"], compact_every)

    return _start(agg, sink, checkpoint, trigger or {"processingTime": "1 minute"}, "status_upsert")


def status_upsert_batch(spark: SparkSession, root: str) -> DataFrame:
    w = status.distinct_writes(read_table(spark, root, "status_changes"))
    return (w.groupBy("entity", "entity_id").agg(F.max(status.write_order()).alias("_w"),
                                                 F.count(F.lit(1)).alias("versions"))
            .select("entity", "entity_id", F.col("_w.status").alias("status"), F.col("_w.ts").alias("ts"),
                    F.col("_w.seq").alias("seq"), "versions"))


def case_status_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The keyed status table after merging the whole status stream."""
    out = run_available(lambda o, c, t: start_status_upsert(spark, root, o, c, t), spark, "status_upsert")
    return latest_per_key(spark, out, ["entity", "entity_id"])


# Case summary refresh -----------------------------------------------------------------

def _case_changes(cases: DataFrame, changes: DataFrame) -> DataFrame:
    """Case rows and case status writes as one stream of per-case facts."""
    c = cases.select("case_id", F.struct("created_at", "loan_type", "loan_amount", "status").alias("_case"),
                     F.lit(None).cast("struct<ts:timestamp,seq:bigint,status:string>").alias("_write"))
    w = changes.filter(F.col("entity") == "case").select(
        F.col("entity_id").alias("case_id"),
        F.lit(None).cast("struct<created_at:timestamp,loan_type:string,loan_amount:decimal(38,9),status:string>")
        .alias("_case"), status.write_order().alias("_write"))
    return c.unionByName(w)


def _case_state(facts: DataFrame) -> DataFrame:
    return facts.groupBy("case_id").agg(F.min("_case").alias("_case"), F.max("_write").alias("_write"))


def _summary(state: DataFrame) -> DataFrame:
    s = state.filter(F.col("_case").isNotNull()).select(
        utc_date(F.col("_case.created_at")).alias("date"),
        F.coalesce(F.col("_write.status"), F.col("_case.status")).alias("status"),
        F.col("_case.loan_type").alias("loan_type"), F.col("_case.loan_amount").alias("loan_amount"))
    return s.groupBy("date", "status", "loan_type").agg(
        F.count(F.lit(1)).alias("case_count"), F.avg(F.col("loan_amount").cast("double")).alias("avg_loan_amount"))


def start_case_summary_refresh(spark: SparkSession, root: str, out: str, checkpoint: str,
                               trigger: dict | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep the daily case summary current as cases and status writes arrive.

    The streaming aggregation keeps each case's earliest row and latest write.
    Every micro-batch stores the updated case states by creation date, then
    recomputes and overwrites only the summary dates it touched, so a status
    write moves a case between groups and emptied groups disappear.
    """
    facts = _case_changes(read_stream(spark, root, "loan_cases"), read_stream(spark, root, "status_changes"))
    state = _case_state(facts)

    def sink(batch: DataFrame, batch_id: int) -> None:
        sp = batch.sparkSession
        # Several actions below read the batch; persist it so the stateful step runs once.
        batch = batch.persist()
        upd = batch.filter(F.col("_case").isNotNull()).withColumn("date", utc_date(F.col("_case.created_at")))
        # Case states of the batch, range-partitioned and sorted by date so a later
        # read of some dates skips other files by their min/max statistics.
        write_keyed_batch(upd.repartitionByRange("date").sortWithinPartitions("date"), f"{out}/case_state", batch_id,
                          ["case_id"], compact_every)
        dates = [r.date for r in upd.select("date").distinct().collect()]
        batch.unpersist()
        if not dates:
            return
        # Compacted state (if any) plus later batches, never batches after this one.
        hist = read_batches(sp, f"{out}/case_state").filter(F.col("date").isin(dates)
                                                            & (F.col("batch_id") <= batch_id))
        cur = (hist.groupBy("case_id").agg(F.max_by(F.struct("_case", "_write"), F.col("batch_id")).alias("_s"))
               .select("case_id", "_s._case", "_s._write"))
        prev = sp.conf.get("spark.sql.sources.partitionOverwriteMode")
        sp.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            (_summary(cur).repartition("date").write.mode("overwrite").partitionBy("date")
             .parquet(f"{out}/summary"))
        finally:
            sp.conf.set("spark.sql.sources.partitionOverwriteMode", prev)

    return _start(state, sink, checkpoint, trigger or {"processingTime": "15 minutes"}, "case_summary_refresh")


def case_summary_batch(spark: SparkSession, root: str) -> DataFrame:
    facts = _case_changes(read_table(spark, root, "loan_cases"), read_table(spark, root, "status_changes"))
    return _summary(_case_state(facts)).select("date", "status", "loan_type", "case_count", "avg_loan_amount")


def case_summary_refresh_stream(spark: SparkSession, root: str) -> DataFrame:
    """The materialised daily case summary after consuming cases and status writes as streams."""
    out = run_available(lambda o, c, t: start_case_summary_refresh(spark, root, o, c, t), spark, "case_summary")
    return spark.read.parquet(f"{out}/summary").select("date", "status", "loan_type", "case_count", "avg_loan_amount")


# DuckDB statements of the final results ------------------------------------------------

UPLOAD_VOLUME_STREAM_SQL = r"""
WITH m AS (SELECT message_id, min({'p': publish_time, 'd': data}).d AS data FROM upload_messages GROUP BY message_id),
e AS (SELECT message_id, json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.document_id') AS document_id,
             coalesce(json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.document_type'), 'unknown') AS document_type,
             json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.timestamp') AS t,
             coalesce(json_type(CASE WHEN json_valid(data) THEN data END) = 'OBJECT', false) AS obj FROM m),
v AS (SELECT *, TRY_CAST(CASE WHEN regexp_matches(t, '(Z|[+-]\d\d(:?\d\d)?)$') THEN t ELSE t || 'Z' END AS TIMESTAMPTZ) AS ts
      FROM e WHERE obj AND document_id IS NOT NULL)
SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS window_start, document_type, count(*) AS messages,
       count(DISTINCT document_id) AS documents
FROM v WHERE ts IS NOT NULL GROUP BY ALL
"""

SECURITY_ALERT_STREAM_SQL = """
WITH e AS (SELECT event_id, min({'y': event_type, 'a': actor, 'i': ip_address, 't': timestamp}) AS r FROM audit_log GROUP BY event_id),
s AS (SELECT 'mass_export' AS rule, r.a AS subject, r.t AS ts, 100 AS lim FROM e WHERE r.y = 'CASE_EXPORTED' AND r.a IS NOT NULL
      UNION ALL
      SELECT 'ip_velocity', r.i, r.t, 5 FROM e WHERE r.y = 'CASE_CREATED' AND r.i IS NOT NULL),
w AS (SELECT rule, subject, lim, time_bucket(INTERVAL 5 MINUTE, ts) - INTERVAL 5 MINUTE * k AS window_start
      FROM s, range(0, 12) AS g(k))
SELECT rule, subject, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS event_count
FROM w GROUP BY rule, subject, window_start, lim HAVING count(*) > lim
"""

CASE_STATUS_UPSERT_SQL = """
WITH w AS (SELECT DISTINCT entity, entity_id, status, ts, seq FROM status_changes)
SELECT entity, entity_id, max({'ts': ts, 'seq': seq, 'status': status}).status AS status,
       max({'ts': ts, 'seq': seq, 'status': status}).ts AS ts, max({'ts': ts, 'seq': seq, 'status': status}).seq AS seq,
       count(*) AS versions
FROM w GROUP BY entity, entity_id
"""

CASE_SUMMARY_REFRESH_STREAM_SQL = """
WITH c AS (SELECT DISTINCT ON (case_id) case_id, created_at, loan_type, loan_amount, status FROM loan_cases
           ORDER BY case_id, created_at, loan_type, loan_amount, status),
s AS (SELECT DISTINCT ON (entity_id) entity_id, status FROM status_changes WHERE entity = 'case'
      ORDER BY entity_id, ts DESC, seq DESC, status DESC)
SELECT CAST(timezone('UTC', c.created_at) AS DATE) AS date, coalesce(s.status, c.status) AS status, c.loan_type,
       count(*) AS case_count, avg(CAST(c.loan_amount AS DOUBLE)) AS avg_loan_amount
FROM c LEFT JOIN s ON s.entity_id = c.case_id GROUP BY ALL
"""

COMPLETION_EVENTS_STREAM_SQL = extraction.COMPLETION_EVENTS_SQL
UPLOAD_EVENT_DEDUPE_STREAM_SQL = delivery.UPLOAD_EVENT_DEDUPE_SQL
