"""Status jobs: current state, decisions, time travel, transitions and cycle times.

All of them read the append-only ``status_changes`` log; see
:mod:`loanlens.operators.status` for the ordering rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.time import days_between, hours_between, seconds_between, utc, utc_month
from loanlens.operators import status
from loanlens.operators.quantiles import percentiles_with_totals
from loanlens.operators.ranking import global_rank
from loanlens.operators.sequence import neighbours
from loanlens.session import reuse
from loanlens.sources.tables import read_table

_LATEST_DOC = """
  SELECT entity_id, max({{'ts': ts, 'seq': seq, 'status': status}}).status AS status,
         max({{'ts': ts, 'seq': seq, 'status': status}}).ts AS status_ts,
         count(DISTINCT {{'ts': ts, 'seq': seq, 'status': status}}) AS changes
  FROM status_changes WHERE entity = '{entity}' {extra} GROUP BY entity_id
"""


def current_document_status(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document with its latest status write, else its stored status."""
    docs = read_table(spark, root, "case_documents")
    changes = read_table(spark, root, "status_changes")
    base = status.distinct_documents(docs, ("case_id", "status"))
    out = status.with_current_status(base, "document_id", changes, "document",
                                     stored_time="uploaded_at", count_changes=True)
    return out.select("document_id", "case_id", "status", "status_at", "changes")


CURRENT_DOCUMENT_STATUS_SQL = f"""
WITH d AS (
  SELECT DISTINCT ON (document_id) document_id, case_id, status, uploaded_at FROM case_documents
  ORDER BY document_id, uploaded_at, case_id, status
), s AS ({_LATEST_DOC.format(entity='document', extra='')})
SELECT d.document_id, d.case_id, coalesce(s.status, d.status) AS status,
       coalesce(s.status_ts, d.uploaded_at) AS status_at, coalesce(s.changes, 0) AS changes
FROM d LEFT JOIN s ON s.entity_id = d.document_id
"""


def current_case_status(spark: SparkSession, root: str) -> DataFrame:
    """Every case with its latest status write (last write wins), else stored values."""
    cases = read_table(spark, root, "loan_cases")
    changes = read_table(spark, root, "status_changes")
    base = status.distinct_cases(cases, ("loan_type", "status", "updated_at"))
    out = status.with_current_status(base, "case_id", changes, "case", count_changes=True)
    return out.select("case_id", "loan_type", "created_at", "status",
                      F.coalesce(F.col("status_ts"), F.col("updated_at")).alias("updated_at"), "changes")


CURRENT_CASE_STATUS_SQL = f"""
WITH c AS (
  SELECT DISTINCT ON (case_id) case_id, loan_type, created_at, status, updated_at FROM loan_cases
  ORDER BY case_id, created_at, loan_type, status, updated_at
), s AS ({_LATEST_DOC.format(entity='case', extra='')})
SELECT c.case_id, c.loan_type, c.created_at, coalesce(s.status, c.status) AS status,
       coalesce(s.status_ts, c.updated_at) AS updated_at, coalesce(s.changes, 0) AS changes
FROM c LEFT JOIN s ON s.entity_id = c.case_id
"""


def decision_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Latest approve/reject decision per case, whether it is still current, and
    days from creation. One partial aggregation over case writes."""
    changes = read_table(spark, root, "status_changes").filter(F.col("entity") == "case")
    cases = read_table(spark, root, "loan_cases").groupBy("case_id").agg(F.min("created_at").alias("created_at"))
    order = status.write_order()
    is_decision = F.col("status").isin("APPROVED", "REJECTED")
    agg = (changes.groupBy("entity_id")
           .agg(F.max(order).alias("_latest"), F.max(F.when(is_decision, order)).alias("_dec"))
           .filter(F.col("_dec").isNotNull()))
    out = agg.join(cases, agg.entity_id == cases.case_id, "left")
    return out.select(
        F.col("entity_id").alias("case_id"),
        F.col("_dec.status").alias("decision"),
        F.col("_dec.ts").alias("decided_at"),
        F.col("_latest.status").alias("current_status"),
        (F.col("_latest") == F.col("_dec")).alias("decision_is_current"),
        days_between(F.col("created_at"), F.col("_dec.ts")).alias("days_to_decision"))


DECISION_OUTCOMES_SQL = """
WITH w AS (SELECT DISTINCT entity_id, status, ts, seq FROM status_changes WHERE entity = 'case'),
l AS (SELECT entity_id, max({'ts': ts, 'seq': seq, 'status': status}) AS latest FROM w GROUP BY entity_id),
d AS (SELECT entity_id, max({'ts': ts, 'seq': seq, 'status': status}) AS dec FROM w WHERE status IN ('APPROVED', 'REJECTED') GROUP BY entity_id),
c AS (SELECT case_id, min(created_at) AS created_at FROM loan_cases GROUP BY case_id)
SELECT d.entity_id AS case_id, d.dec.status AS decision, d.dec.ts AS decided_at,
       l.latest.status AS current_status, l.latest = d.dec AS decision_is_current,
       (epoch_us(d.dec.ts) - epoch_us(c.created_at)) / 86400e6 AS days_to_decision
FROM d JOIN l USING (entity_id) LEFT JOIN c ON c.case_id = d.entity_id
"""


def cases_as_of(spark: SparkSession, root: str, at="2024-07-01T00:00:00Z") -> DataFrame:
    """The case table as it stood at ``at``: cases created by then, each with the
    status of its latest write at or before ``at``. Both inputs are filtered
    before any shuffle."""
    t = utc(at)
    cases = read_table(spark, root, "loan_cases").filter(F.col("created_at") <= F.lit(t))
    changes = read_table(spark, root, "status_changes")
    base = status.distinct_cases(cases, ("member_id", "loan_type", "loan_amount", "status"))
    out = status.with_current_status(base, "case_id", changes, "case", as_of=t, stored_time="created_at")
    return out.select("case_id", "member_id", "loan_type", "loan_amount", "status",
                      F.col("status_at").alias("updated_at"))


CASES_AS_OF_SQL = f"""
WITH c AS (
  SELECT DISTINCT ON (case_id) case_id, member_id, loan_type, loan_amount, status, created_at FROM loan_cases
  WHERE created_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  ORDER BY case_id, created_at, member_id, loan_type, loan_amount, status
), s AS ({_LATEST_DOC.format(entity='case', extra="AND ts <= TIMESTAMPTZ '2024-07-01 00:00:00+00'")})
SELECT c.case_id, c.member_id, c.loan_type, c.loan_amount, coalesce(s.status, c.status) AS status,
       coalesce(s.status_ts, c.created_at) AS updated_at
FROM c LEFT JOIN s ON s.entity_id = c.case_id
"""


def _ordered_writes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct writes with the previous write's status and the next write's time
    per entity; range-partitioned, so an entity with very many writes is split."""
    changes = read_table(spark, root, "status_changes")
    w = neighbours(status.distinct_writes(changes), ["entity", "entity_id"], ["ts", "seq", "status"], [])
    return w.withColumn("prev_status", F.col("prev.status")).withColumn("next_ts", F.col("next.ts"))


def status_transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    """How entities move between statuses, including repeats and the first
    status reached (from 'START')."""
    w = _ordered_writes(spark, root)
    return (w.groupBy("entity", F.coalesce(F.col("prev_status"), F.lit("START")).alias("from_status"),
                      F.col("status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct("entity_id").alias("entities")))


STATUS_TRANSITION_MATRIX_SQL = """
WITH w AS (SELECT DISTINCT entity, entity_id, status, ts, seq FROM status_changes),
t AS (SELECT entity, entity_id, coalesce(lag(status) OVER (PARTITION BY entity, entity_id ORDER BY ts, seq, status), 'START') AS from_status,
             status AS to_status FROM w)
SELECT entity, from_status, to_status, count(*) AS transitions, count(DISTINCT entity_id) AS entities
FROM t GROUP BY ALL
"""


def status_dwell_times(spark: SparkSession, root: str) -> DataFrame:
    """Seconds each status lasted until the entity's next write, by entity kind
    and status: count, mean, interpolated median and maximum."""
    w = _ordered_writes(spark, root).filter(F.col("next_ts").isNotNull())
    w = w.withColumn("dwell", seconds_between(F.col("ts"), F.col("next_ts")))
    t = percentiles_with_totals(w, ["entity", "status"], "dwell", {"p50_s": 0.5})
    return t.select("entity", "status", F.col("values").alias("spells"),
                    (F.col("value_sum") / F.col("values")).alias("avg_s"), "p50_s", F.col("value_max").alias("max_s"))


STATUS_DWELL_TIMES_SQL = """
WITH w AS (SELECT DISTINCT entity, entity_id, status, ts, seq FROM status_changes),
t AS (SELECT entity, status, (epoch_us(lead(ts) OVER (PARTITION BY entity, entity_id ORDER BY ts, seq, status)) - epoch_us(ts)) / 1e6 AS dwell FROM w)
SELECT entity, status, count(*) AS spells, avg(dwell) AS avg_s, quantile_cont(dwell, 0.5) AS p50_s, max(dwell) AS max_s
FROM t WHERE dwell IS NOT NULL GROUP BY ALL
"""


def case_cycle_times(spark: SparkSession, root: str) -> DataFrame:
    """Hours from creation to first review-ready status, to ready-for-decision
    and to a decision. One conditional partial aggregation per case."""
    cases = read_table(spark, root, "loan_cases")
    changes = read_table(spark, root, "status_changes").filter(F.col("entity") == "case")
    base = status.distinct_cases(cases, ("loan_type",))
    firsts = changes.groupBy(F.col("entity_id").alias("case_id")).agg(
        F.min(F.when(F.col("status").isin("NEEDS_REVIEW", "READY_FOR_REVIEW"), F.col("ts"))).alias("_score"),
        F.min(F.when(F.col("status") == "READY_FOR_DECISION", F.col("ts"))).alias("_rfd"),
        F.min(F.when(F.col("status").isin("APPROVED", "REJECTED"), F.col("ts"))).alias("_dec"))
    out = base.join(firsts, "case_id", "left")
    c = F.col("created_at")
    return out.select("case_id", "loan_type", "created_at",
                      hours_between(c, F.col("_score")).alias("hours_to_first_score"),
                      hours_between(c, F.col("_rfd")).alias("hours_to_ready_for_decision"),
                      hours_between(c, F.col("_dec")).alias("hours_to_decision"))


CASE_CYCLE_TIMES_SQL = """
WITH c AS (SELECT DISTINCT ON (case_id) case_id, loan_type, created_at FROM loan_cases ORDER BY case_id, created_at, loan_type),
f AS (SELECT entity_id,
        min(ts) FILTER (WHERE status IN ('NEEDS_REVIEW', 'READY_FOR_REVIEW')) AS s,
        min(ts) FILTER (WHERE status = 'READY_FOR_DECISION') AS r,
        min(ts) FILTER (WHERE status IN ('APPROVED', 'REJECTED')) AS d
      FROM status_changes WHERE entity = 'case' GROUP BY entity_id)
SELECT c.case_id, c.loan_type, c.created_at,
  (epoch_us(f.s) - epoch_us(c.created_at)) / 3600e6 AS hours_to_first_score,
  (epoch_us(f.r) - epoch_us(c.created_at)) / 3600e6 AS hours_to_ready_for_decision,
  (epoch_us(f.d) - epoch_us(c.created_at)) / 3600e6 AS hours_to_decision
FROM c LEFT JOIN f ON f.entity_id = c.case_id
"""


def review_queue(spark: SparkSession, root: str, as_of="2025-01-01T00:00:00Z", sla_hours: int = 24) -> DataFrame:
    """Cases whose current status is NEEDS_REVIEW, urgent ones (under two hours
    of SLA left) first, then lowest field confidence, numbered 1..n."""
    at = utc(as_of)
    cases = read_table(spark, root, "loan_cases")
    changes = read_table(spark, root, "status_changes")
    fields = read_table(spark, root, "extracted_fields")
    base = cases.groupBy("case_id").agg(F.min("created_at").alias("created_at"))
    latest = status.latest_writes(changes, "case", as_of=at, count_changes=False)
    queued = (base.join(latest.filter(F.col("status") == "NEEDS_REVIEW"),
                        base.case_id == latest.entity_id, "left_semi"))
    minconf = fields.join(queued.select("case_id"), "case_id", "left_semi").groupBy("case_id").agg(F.min("confidence").alias("min_confidence"))
    q = queued.join(minconf, "case_id", "left")
    q = q.withColumn("due_at", F.col("created_at") + F.make_interval(hours=F.lit(sla_hours)))
    q = q.withColumn("hours_left", hours_between(F.lit(at), F.col("due_at")))
    q = q.withColumn("urgent", F.col("hours_left") < 2)
    ranked = global_rank(q, [F.col("urgent").desc(), F.col("min_confidence").asc_nulls_last(),
                             F.col("case_id").asc()], "queue_rank")
    return ranked.select("queue_rank", "case_id", "due_at", "hours_left", "urgent", "min_confidence")


REVIEW_QUEUE_SQL = """
WITH c AS (SELECT case_id, min(created_at) AS created_at FROM loan_cases GROUP BY case_id),
s AS (SELECT DISTINCT ON (entity_id) entity_id, status FROM status_changes
      WHERE entity = 'case' AND ts <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
      ORDER BY entity_id, ts DESC, seq DESC, status DESC),
m AS (SELECT case_id, min(confidence) AS min_confidence FROM extracted_fields GROUP BY case_id),
q AS (SELECT c.case_id, c.created_at + INTERVAL 24 HOUR AS due_at,
        (epoch_us(c.created_at + INTERVAL 24 HOUR) - epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00')) / 3600e6 AS hours_left,
        m.min_confidence
      FROM c JOIN s ON s.entity_id = c.case_id AND s.status = 'NEEDS_REVIEW' LEFT JOIN m ON m.case_id = c.case_id)
SELECT row_number() OVER (ORDER BY hours_left < 2 DESC, min_confidence ASC NULLS LAST, case_id) AS queue_rank,
       case_id, due_at, hours_left, hours_left < 2 AS urgent, min_confidence
FROM q
"""


def stuck_extractions(spark: SparkSession, root: str, as_of="2025-01-01T00:00:00Z", min_hours: float = 1) -> DataFrame:
    """Documents whose latest write (as of ``as_of``) is EXTRACTING and older than
    ``min_hours``: left behind by a crashed worker, ready to requeue."""
    at = utc(as_of)
    changes = read_table(spark, root, "status_changes")
    docs = read_table(spark, root, "case_documents")
    fields = read_table(spark, root, "extracted_fields")
    latest = status.latest_writes(changes, "document", as_of=at, count_changes=False)
    stuck = latest.filter((F.col("status") == "EXTRACTING")
                          & (hours_between(F.col("status_ts"), F.lit(at)) > F.lit(float(min_hours))))
    ddocs = status.distinct_documents(docs, ("case_id", "document_type"))
    with_fields = fields.select("document_id").join(
        stuck.select(F.col("entity_id").alias("document_id")), "document_id", "left_semi").distinct().withColumn("has_fields", F.lit(True))
    out = (stuck.withColumnRenamed("entity_id", "document_id")
           .join(ddocs, "document_id", "left").join(with_fields, "document_id", "left"))
    return out.select("document_id", "case_id", "document_type", F.col("status_ts").alias("stuck_since"),
                      hours_between(F.col("status_ts"), F.lit(at)).alias("hours_stuck"),
                      F.coalesce(F.col("has_fields"), F.lit(False)).alias("has_fields"))


STUCK_EXTRACTIONS_SQL = """
WITH s AS (SELECT DISTINCT ON (entity_id) entity_id, status, ts FROM status_changes
           WHERE entity = 'document' AND ts <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
           ORDER BY entity_id, ts DESC, seq DESC, status DESC),
d AS (SELECT DISTINCT ON (document_id) document_id, case_id, document_type FROM case_documents
      ORDER BY document_id, uploaded_at, case_id, document_type),
f AS (SELECT DISTINCT document_id FROM extracted_fields)
SELECT s.entity_id AS document_id, d.case_id, d.document_type, s.ts AS stuck_since,
       (epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(s.ts)) / 3600e6 AS hours_stuck,
       f.document_id IS NOT NULL AS has_fields
FROM s LEFT JOIN d ON d.document_id = s.entity_id LEFT JOIN f ON f.document_id = s.entity_id
WHERE s.status = 'EXTRACTING' AND (epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(s.ts)) / 3600e6 > 1
"""


def review_turnaround(spark: SparkSession, root: str, sla_hours: float = 24) -> DataFrame:
    """How fast human review answers: per month in which cases first needed
    review, how many were answered (a READY_FOR_DECISION write at or after the
    first NEEDS_REVIEW), the median and 95th-percentile hours to answer and the
    share answered within ``sla_hours``."""
    writes = reuse(read_table(spark, root, "status_changes")
                   .filter((F.col("entity") == "case") & F.col("status").isin("NEEDS_REVIEW", "READY_FOR_DECISION"))
                   .select("entity_id", "status", "ts"))
    first = (writes.filter(F.col("status") == "NEEDS_REVIEW").groupBy("entity_id")
             .agg(F.min("ts").alias("needed_at")))
    ready = writes.filter(F.col("status") == "READY_FOR_DECISION").select("entity_id", F.col("ts").alias("ready_ts"))
    answered = (ready.join(first, "entity_id").filter(F.col("ready_ts") >= F.col("needed_at"))
                .groupBy("entity_id").agg(F.min("ready_ts").alias("answered_at")))
    c = first.join(answered, "entity_id", "left").withColumn(
        "hours", hours_between(F.col("needed_at"), F.col("answered_at"))).withColumn(
        "month", utc_month(F.col("needed_at")))
    t = percentiles_with_totals(c, ["month"], "hours", {"p50_hours": 0.5, "p95_hours": 0.95},
                                sums={"within_sla": F.coalesce((F.col("hours") <= sla_hours).cast("long"), F.lit(0))})
    return t.select("month", F.col("rows").alias("cases_needing_review"), F.col("values").alias("answered"),
                    "p50_hours", "p95_hours",
                    F.try_divide(F.col("within_sla").cast("double"), F.col("values")).alias("within_sla_share"))


REVIEW_TURNAROUND_SQL = """
WITH w AS (SELECT * FROM status_changes WHERE entity = 'case'),
f AS (SELECT entity_id, min(ts) AS needed_at FROM w WHERE status = 'NEEDS_REVIEW' GROUP BY 1),
a AS (SELECT w.entity_id, min(w.ts) AS answered_at FROM w JOIN f USING (entity_id)
      WHERE w.status = 'READY_FOR_DECISION' AND w.ts >= f.needed_at GROUP BY 1),
c AS (SELECT CAST(date_trunc('month', timezone('UTC', f.needed_at)) AS DATE) AS month,
             (epoch_us(a.answered_at) - epoch_us(f.needed_at)) / 3600e6 AS hours
      FROM f LEFT JOIN a USING (entity_id))
SELECT month, count(*) AS cases_needing_review, count(hours) AS answered,
       quantile_cont(hours, 0.5) AS p50_hours, quantile_cont(hours, 0.95) AS p95_hours,
       count(*) FILTER (WHERE hours <= 24) / nullif(count(hours), 0) AS within_sla_share
FROM c GROUP BY month
"""
