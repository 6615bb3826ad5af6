"""Platform operations jobs: service health, warehouse cost and heavy jobs, log archive."""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.jsontext import WAREHOUSE_JOB, parse_object
from loanlens.functions.time import MICROS_PER_HOUR, floor_time, parse_utc_text, utc, utc_date, utc_month
from loanlens.operators.quantiles import percentiles_with_totals
from loanlens.session import checkpoint_root
from loanlens.sources.tables import read_if_exists, read_table

# Runbook alert levels: server error rate above which a service is Critical,
# and p95 latency in seconds above which it is Warning.
ERROR_RATE_CRITICAL = 0.05
P95_WARNING_S = {"api": 2.0, "chat": 2.0, "worker": 60.0}
TB = 1e12
USD_PER_TB = 5.0
USD_PER_PAGE = 0.015


def service_health(spark: SparkSession, root: str) -> DataFrame:
    """Per service and UTC hour: 5xx rate, latency percentiles and alert level."""
    log = (read_table(spark, root, "platform_log").filter(F.col("service").isin(*P95_WARNING_S))
           .withColumn("window_start", floor_time(F.col("ts"), MICROS_PER_HOUR)))
    out = percentiles_with_totals(
        log, ["service", "window_start"], "latency_s",
        {"p50_latency_s": 0.5, "p95_latency_s": 0.95, "p99_latency_s": 0.99},
        sums={"requests": F.col("http_status").isNotNull().cast("long"),
              "errors": F.coalesce((F.col("http_status") >= 500).cast("long"), F.lit(0))})
    limit = F.when(F.col("service") == "worker", F.lit(P95_WARNING_S["worker"])).otherwise(F.lit(P95_WARNING_S["api"]))
    out = out.select("service", "window_start", "requests", "errors",
                     F.try_divide(F.col("errors"), F.col("requests")).alias("error_rate"),
                     "p50_latency_s", "p95_latency_s", "p99_latency_s")
    level = (F.when(F.coalesce(F.col("error_rate") > ERROR_RATE_CRITICAL, F.lit(False)), F.lit("Critical"))
             .when(F.coalesce(F.col("p95_latency_s") > limit, F.lit(False)), F.lit("Warning"))
             .otherwise(F.lit("OK")))
    return out.withColumn("level", level)


SERVICE_HEALTH_SQL = """
WITH a AS (
  SELECT service, time_bucket(INTERVAL 1 HOUR, ts) AS window_start, count(http_status) AS requests,
         count(*) FILTER (WHERE http_status >= 500) AS errors,
         quantile_cont(latency_s, 0.5) AS p50, quantile_cont(latency_s, 0.95) AS p95, quantile_cont(latency_s, 0.99) AS p99
  FROM platform_log WHERE service IN ('api', 'worker', 'chat') GROUP BY ALL)
SELECT service, window_start, requests, errors, errors / nullif(requests, 0) AS error_rate,
       p50 AS p50_latency_s, p95 AS p95_latency_s, p99 AS p99_latency_s,
       CASE WHEN errors / nullif(requests, 0) > 0.05 THEN 'Critical'
            WHEN p95 > CASE WHEN service = 'worker' THEN 60 ELSE 2 END THEN 'Warning' ELSE 'OK' END AS level
FROM a
"""


def warehouse_jobs(log: DataFrame) -> DataFrame:
    """Warehouse job statistics parsed from the JSON payload of warehouse log rows."""
    w = log.filter(F.col("service") == "warehouse").withColumn("_j", parse_object(F.col("payload"), WAREHOUSE_JOB))
    return w.select("entry_id", "ts", F.col("principal").alias("user_email"), "_j.job_id", "_j.query",
                    "_j.total_bytes_processed", "_j.total_slot_ms",
                    parse_utc_text(F.col("_j.creation_time")).alias("creation_time"),
                    parse_utc_text(F.col("_j.start_time")).alias("start_time"),
                    parse_utc_text(F.col("_j.end_time")).alias("end_time"))


def scan_cost_by_user(spark: SparkSession, root: str, as_of="2025-01-01T00:00:00Z", days: int = 7) -> DataFrame:
    """Bytes scanned per user over the last ``days``, priced at 5 USD per TB."""
    at = utc(as_of)
    jobs = warehouse_jobs(read_table(spark, root, "platform_log"))
    jobs = jobs.filter(F.col("total_bytes_processed").isNotNull() & F.col("creation_time").isNotNull()
                       & (F.col("creation_time") > F.lit(at - dt.timedelta(days=days)))
                       & (F.col("creation_time") <= F.lit(at)))
    out = jobs.groupBy("user_email").agg(F.count(F.lit(1)).alias("jobs"),
                                         (F.sum("total_bytes_processed") / TB).alias("tb_scanned"))
    return out.withColumn("estimated_cost_usd", F.col("tb_scanned") * USD_PER_TB)


_JOBS_SQL = """
jobs AS (
  SELECT principal AS user_email, j.job_id, j.query, j.total_bytes_processed, j.total_slot_ms,
         TRY_CAST(j.creation_time AS TIMESTAMPTZ) AS creation_time, TRY_CAST(j.start_time AS TIMESTAMPTZ) AS start_time,
         TRY_CAST(j.end_time AS TIMESTAMPTZ) AS end_time
  FROM (SELECT principal, CASE WHEN coalesce(json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT', false) THEN
          json_transform(payload, '{"job_id":"VARCHAR","query":"VARCHAR","total_bytes_processed":"BIGINT","total_slot_ms":"BIGINT","creation_time":"VARCHAR","start_time":"VARCHAR","end_time":"VARCHAR"}') END AS j
        FROM platform_log WHERE service = 'warehouse'))"""

SCAN_COST_BY_USER_SQL = f"""
WITH {_JOBS_SQL}
SELECT user_email, count(*) AS jobs, sum(total_bytes_processed) / 1e12 AS tb_scanned,
       sum(total_bytes_processed) / 1e12 * 5 AS estimated_cost_usd
FROM jobs WHERE total_bytes_processed IS NOT NULL AND creation_time IS NOT NULL
  AND creation_time > TIMESTAMPTZ '2024-12-25 00:00:00+00' AND creation_time <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY user_email
"""


def usage_cost(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cost: extraction pages at 0.015 USD, warehouse scans at 5 USD/TB,
    and cost per case created that month.

    The platform log is scanned once: each row contributes its pages to the
    month of its time and its scanned bytes to the month of the job's creation
    time, as two (month, pages, tb) entries folded by one aggregation.
    """
    log = read_table(spark, root, "platform_log")
    jobs = log.filter(F.col("service").isin("worker", "warehouse")).withColumn(
        "_j", parse_object(F.col("payload"), WAREHOUSE_JOB))
    created = parse_utc_text(F.col("_j.creation_time"))
    bytes_ = F.col("_j.total_bytes_processed")
    page_entry = F.when((F.col("service") == "worker") & F.col("pages").isNotNull(),
                        F.struct(utc_month(F.col("ts")).alias("month"), F.col("pages").alias("pages"),
                                 F.lit(None).cast("double").alias("tb")))
    tb_entry = F.when((F.col("service") == "warehouse") & bytes_.isNotNull() & created.isNotNull(),
                      F.struct(utc_month(created).alias("month"), F.lit(None).cast("long").alias("pages"),
                               (bytes_ / TB).alias("tb")))
    entries = jobs.select(F.explode(F.array(page_entry, tb_entry)).alias("e")).filter(F.col("e").isNotNull())
    usage = entries.groupBy(F.col("e.month").alias("month")).agg(
        F.sum("e.pages").alias("pages"), F.sum("e.tb").alias("tb_scanned"))
    cases = (read_table(spark, root, "loan_cases").groupBy("case_id").agg(F.min("created_at").alias("created_at"))
             .groupBy(utc_month(F.col("created_at")).alias("month")).agg(F.count(F.lit(1)).alias("cases")))
    out = usage.join(cases, "month", "full")
    out = out.select("month", F.coalesce("pages", F.lit(0)).cast("long").alias("pages"),
                     F.coalesce("tb_scanned", F.lit(0.0)).alias("tb_scanned"),
                     F.coalesce("cases", F.lit(0)).cast("long").alias("cases"))
    out = out.withColumn("extraction_cost_usd", F.col("pages") * USD_PER_PAGE) \
        .withColumn("query_cost_usd", F.col("tb_scanned") * USD_PER_TB)
    out = out.withColumn("total_cost_usd", F.col("extraction_cost_usd") + F.col("query_cost_usd"))
    return out.withColumn("cost_per_case_usd", F.try_divide(F.col("total_cost_usd"), F.col("cases")))


USAGE_COST_SQL = f"""
WITH {_JOBS_SQL},
p AS (SELECT CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS month, sum(pages) AS pages
      FROM platform_log WHERE service = 'worker' AND pages IS NOT NULL GROUP BY 1),
t AS (SELECT CAST(date_trunc('month', timezone('UTC', creation_time)) AS DATE) AS month, sum(total_bytes_processed / 1e12) AS tb
      FROM jobs WHERE total_bytes_processed IS NOT NULL AND creation_time IS NOT NULL GROUP BY 1),
c AS (SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month, count(*) AS cases
      FROM (SELECT case_id, min(created_at) AS created_at FROM loan_cases GROUP BY case_id) GROUP BY 1),
m AS (SELECT month FROM p UNION SELECT month FROM t UNION SELECT month FROM c)
SELECT m.month, CAST(coalesce(p.pages, 0) AS BIGINT) AS pages, coalesce(t.tb, 0.0) AS tb_scanned,
       CAST(coalesce(c.cases, 0) AS BIGINT) AS cases,
       coalesce(p.pages, 0) * 0.015 AS extraction_cost_usd, coalesce(t.tb, 0.0) * 5 AS query_cost_usd,
       coalesce(p.pages, 0) * 0.015 + coalesce(t.tb, 0.0) * 5 AS total_cost_usd,
       (coalesce(p.pages, 0) * 0.015 + coalesce(t.tb, 0.0) * 5) / nullif(coalesce(c.cases, 0), 0) AS cost_per_case_usd
FROM m LEFT JOIN p USING (month) LEFT JOIN t USING (month) LEFT JOIN c USING (month)
"""


def _ranked_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """First ``k`` rows in ``order`` (per-task top-k, then one merge), numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def heavy_queries(spark: SparkSession, root: str, as_of="2025-01-01T00:00:00Z", by: str = "gb") -> DataFrame:
    """Heaviest warehouse jobs scanning over 1 GB: top 20 by GB over 7 days
    (``by='gb'``) or top 10 by duration over one hour (``by='duration'``)."""
    if by not in ("gb", "duration"):
        raise ValueError("by must be 'gb' or 'duration'")
    at = utc(as_of)
    window, k = (dt.timedelta(days=7), 20) if by == "gb" else (dt.timedelta(hours=1), 10)
    jobs = warehouse_jobs(read_table(spark, root, "platform_log"))
    jobs = jobs.filter((F.col("total_bytes_processed") > 1_000_000_000)
                       & (F.col("creation_time") > F.lit(at - window)) & (F.col("creation_time") <= F.lit(at)))
    jobs = jobs.select("job_id", "user_email", "query",
                       (F.col("total_bytes_processed") / 1e9).alias("gb_scanned"),
                       ((F.unix_micros("end_time") - F.unix_micros("start_time")) / 1_000_000).cast("long")
                       .alias("duration_sec"))
    measure = "gb_scanned" if by == "gb" else "duration_sec"
    top = _ranked_top(jobs, [F.col(measure).desc_nulls_last(), F.col("job_id").asc()], k)
    return top.select("rank", "job_id", "user_email", "query", "gb_scanned", "duration_sec")


HEAVY_QUERIES_SQL = f"""
WITH {_JOBS_SQL}
SELECT CAST(row_number() OVER (ORDER BY total_bytes_processed / 1e9 DESC, job_id) AS INTEGER) AS rank, job_id, user_email, query,
       total_bytes_processed / 1e9 AS gb_scanned,
       CAST(trunc((epoch_us(end_time) - epoch_us(start_time)) / 1e6) AS BIGINT) AS duration_sec
FROM jobs WHERE total_bytes_processed > 1000000000
  AND creation_time > TIMESTAMPTZ '2024-12-25 00:00:00+00' AND creation_time <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
ORDER BY rank LIMIT 20
"""


def top_slot_queries(spark: SparkSession, root: str, user: str = "etl-svc@lender.example.com",
                     as_of="2025-01-01T00:00:00Z", lookback_hours: float = 1, k: int = 10) -> DataFrame:
    """One user's most slot-hungry warehouse jobs in the last hour."""
    at = utc(as_of)
    jobs = warehouse_jobs(read_table(spark, root, "platform_log").filter(F.col("principal") == F.lit(user)))
    jobs = jobs.filter((F.col("creation_time") > F.lit(at - dt.timedelta(hours=lookback_hours)))
                       & (F.col("creation_time") <= F.lit(at)))
    top = _ranked_top(jobs, [F.col("total_slot_ms").desc_nulls_last(), F.col("job_id").asc()], k)
    return top.select("rank", "job_id", "query", "total_slot_ms", "total_bytes_processed")


TOP_SLOT_QUERIES_SQL = """
WITH j AS (SELECT CASE WHEN json_valid(payload) THEN payload END AS p FROM platform_log
           WHERE service = 'warehouse' AND principal = 'etl-svc@lender.example.com'),
q AS (SELECT json_extract_string(p, '$.job_id') AS job_id, json_extract_string(p, '$.query') AS query,
             CAST(json_extract_string(p, '$.total_slot_ms') AS BIGINT) AS total_slot_ms,
             CAST(json_extract_string(p, '$.total_bytes_processed') AS BIGINT) AS total_bytes_processed,
             CAST(json_extract_string(p, '$.creation_time') AS TIMESTAMPTZ) AS created FROM j WHERE json_type(p) = 'OBJECT')
SELECT CAST(row_number() OVER (ORDER BY total_slot_ms DESC NULLS LAST, job_id) AS INTEGER) AS rank, job_id, query, total_slot_ms,
       total_bytes_processed
FROM q WHERE created > TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 1 HOUR AND created <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
ORDER BY rank LIMIT 10
"""


def access_log_archive(spark: SparkSession, root: str) -> DataFrame:
    """Log entries recording audit or data access: audit log names and every
    warehouse and object-store entry, with their UTC archive day."""
    log = read_table(spark, root, "platform_log")
    keep = F.col("log_name").contains("audit") | F.col("service").isin("warehouse", "storage")
    return log.filter(F.coalesce(keep, F.lit(False))).withColumn("archive_day", utc_date(F.col("ts")))


ACCESS_LOG_ARCHIVE_SQL = """
SELECT *, CAST(timezone('UTC', ts) AS DATE) AS archive_day FROM platform_log
WHERE coalesce(contains(log_name, 'audit') OR service IN ('warehouse', 'storage'), false)
"""


def archive_access_logs(spark: SparkSession, root: str, archive_dir: str) -> DataFrame:
    """Append new access entries to an archive partitioned by ``archive_day``.

    Entries already archived (by entry_id, within the days being written) are
    skipped, so a rerun after a stop appends nothing twice. Returns the rows
    appended.
    """
    rows = access_log_archive(spark, root)
    existing = read_if_exists(spark, archive_dir)
    if existing is not None:
        rows = rows.join(existing.select("entry_id", "archive_day"), ["entry_id", "archive_day"], "left_anti")
    rows = rows.cache()
    rows.write.mode("append").partitionBy("archive_day").parquet(archive_dir)
    return rows


# Published targets per service: least availability, or most seconds at the 95th percentile.
SERVICE_TARGETS = {"api": ("availability", 0.995), "worker": ("p95_latency_s", 30.0), "chat": ("p95_latency_s", 2.0)}
# Size of the latency sketches: their error stays well below 1 % of the ranks, merged or not.
SKETCH_SIZE = 1000


def hourly_summaries(log: DataFrame) -> DataFrame:
    """Per service and UTC hour: requests, failed ones, and a KLL sketch of the latencies (null without any)."""
    latency = F.when(~F.isnan("latency_s"), F.col("latency_s"))
    return log.filter(F.col("service").isin(*SERVICE_TARGETS)).groupBy(
        "service", floor_time(F.col("ts"), MICROS_PER_HOUR).alias("hour")).agg(
        F.count("http_status").alias("requests"), F.count_if(F.col("http_status") >= 500).alias("errors"),
        F.count(latency).alias("measured"), F.kll_sketch_agg_double(latency, SKETCH_SIZE).alias("latencies"))


def monthly_service_levels(hours: DataFrame) -> DataFrame:
    """Availability and 95th-percentile latency per month and service, from hourly summaries alone."""
    months = hours.groupBy(utc_month(F.col("hour")).alias("month"), "service").agg(
        F.sum("requests").alias("requests"), F.sum("errors").alias("errors"), F.sum("measured").alias("measured"),
        F.kll_merge_agg_double(F.when(F.col("measured") > 0, F.col("latencies")), SKETCH_SIZE).alias("latencies"))
    p95 = F.when(F.col("measured") > 0, F.kll_sketch_get_quantile_double("latencies", F.lit(0.95)))
    out = months.select("month", "service", "requests", F.try_divide(F.col("requests") - F.col("errors"), F.col("requests")).alias("availability"),
                        p95.alias("p95_latency_s"))
    met = F.lit(None).cast("boolean")
    for service, (measure, target) in SERVICE_TARGETS.items():
        good = F.col(measure) > target if measure == "availability" else F.col(measure) < target
        met = F.when(F.col("service") == service, good).otherwise(met)
    return out.withColumn("target_met", met)


def service_level_report(spark: SparkSession, root: str) -> DataFrame:
    """Each service's months against the published targets; the hourly summaries are stored below the checkpoint folder."""
    path = f"{checkpoint_root(spark)}/service_levels/{uuid4().hex}"
    hourly_summaries(read_table(spark, root, "platform_log")).write.parquet(path)
    return monthly_service_levels(spark.read.parquet(path))
