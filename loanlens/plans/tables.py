"""Table maintenance jobs: health, retention, snapshots, clustered layout, scans, lookups."""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import schemas
from loanlens.functions.time import ISO_UTC_OPTIONS, as_date, utc, utc_date
from loanlens.session import checkpoint_root
from loanlens.sources import writers
from loanlens.sources.tables import read_day_range, read_if_exists, read_table, required_violation

HEALTH_TABLES = ("loan_cases", "case_documents", "extracted_fields", "case_reviews", "status_changes",
                 "audit_log", "upload_messages", "delivery_attempts")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_stats(frames: dict[str, DataFrame]) -> DataFrame:
    """Row count and newest time-column value per table (one global aggregate each)."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count"),
                          F.max(schemas.TIME_COLUMN[name]).alias("newest"))
                   .select(F.lit(name).alias("table_name"), "row_count", "newest")
                   for name, df in frames.items()])


def table_health(spark: SparkSession, root: str) -> DataFrame:
    """Row count and newest timestamp of every stored table, to check loads and restores."""
    return table_stats({n: read_table(spark, root, n) for n in HEALTH_TABLES})


TABLE_HEALTH_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count, max({schemas.TIME_COLUMN[n]}) AS newest FROM {n}"
    for n in HEALTH_TABLES)


def retention_split(spark: SparkSession, root: str, as_of="2030-03-01T00:00:00Z") -> DataFrame:
    """Rows kept and past retention per table (seven years; ten for the audit log)."""
    at = utc(as_of)
    parts = []
    for name, days in writers.RETENTION_DAYS.items():
        df = read_table(spark, root, name)
        kept, _ = writers.retention_partition(df, name, at)
        day = utc_date(F.col(schemas.TIME_COLUMN[name]))
        cutoff = at.date() - dt.timedelta(days=days)
        is_kept = day >= F.lit(cutoff)
        parts.append(df.agg(F.count_if(is_kept).alias("kept_rows"), F.count_if(~is_kept).alias("expired_rows"),
                            F.min(F.when(is_kept, day)).alias("oldest_kept_day"))
                     .select(F.lit(name).alias("table_name"), F.lit(days).alias("retention_days"),
                             "kept_rows", "expired_rows", "oldest_kept_day"))
    return _union(parts)


RETENTION_SPLIT_SQL = " UNION ALL ".join(
    f"""SELECT '{n}' AS table_name, {d} AS retention_days,
  count(*) FILTER (WHERE CAST(timezone('UTC', {schemas.TIME_COLUMN[n]}) AS DATE) >= DATE '2030-03-01' - INTERVAL {d} DAY) AS kept_rows,
  count(*) FILTER (WHERE CAST(timezone('UTC', {schemas.TIME_COLUMN[n]}) AS DATE) < DATE '2030-03-01' - INTERVAL {d} DAY) AS expired_rows,
  CAST(min(CAST(timezone('UTC', {schemas.TIME_COLUMN[n]}) AS DATE)) FILTER (WHERE CAST(timezone('UTC', {schemas.TIME_COLUMN[n]}) AS DATE) >= DATE '2030-03-01' - INTERVAL {d} DAY) AS DATE) AS oldest_kept_day
FROM {n}""" for n, d in writers.RETENTION_DAYS.items())


def table_snapshot(spark: SparkSession, root: str, snapshot_date="2024-06-30") -> DataFrame:
    """Takes a snapshot of the stored tables, restores it and verifies the restored rows.

    Returns the row count and newest time per restored table. The snapshot goes
    to a new folder beside the checkpoints; keeping one for 90 days is up to
    :func:`loanlens.sources.writers.drop_snapshots`.
    """
    folder = f"{checkpoint_root(spark)}/snapshot-{uuid4().hex}"
    writers.take_snapshot(spark, root, folder, as_date(snapshot_date))
    return verify_restored_snapshot(spark, folder, snapshot_date)


def verify_restored_snapshot(spark: SparkSession, snap_root: str, snapshot_date) -> DataFrame:
    d = as_date(snapshot_date)
    stats = table_stats({n: writers.restore_snapshot(spark, snap_root, n, d) for n in writers.SNAPSHOT_TABLES})
    return stats.select("table_name", F.lit(d).alias("snapshot_date"), "row_count", "newest")


TABLE_SNAPSHOT_SQL = " UNION ALL ".join(
    f"""SELECT '{n}' AS table_name, DATE '2024-06-30' AS snapshot_date, count(*) AS row_count,
  max({schemas.TIME_COLUMN[n]}) AS newest FROM {n} WHERE {schemas.TIME_COLUMN[n]} < TIMESTAMPTZ '2024-07-01 00:00:00+00'"""
    for n in writers.SNAPSHOT_TABLES)


def clustered_table_write(spark: SparkSession, root: str) -> DataFrame:
    """Writes the extracted-field table in its day-partitioned, (case, field)-clustered
    layout to a new folder beside the checkpoints, and reads it back: every row
    once plus ``extracted_day``."""
    folder = f"{checkpoint_root(spark)}/clustered-{uuid4().hex}"
    write_clustered_fields(spark, root, folder)
    stored = T.StructType([*schemas.SCHEMAS["extracted_fields"].fields, T.StructField("extracted_day", T.DateType())])
    return spark.read.schema(stored).parquet(folder)


def write_clustered_fields(spark: SparkSession, root: str, out_dir: str) -> None:
    writers.write_clustered(read_table(spark, root, "extracted_fields"), out_dir, "extracted_at",
                            writers.CLUSTER_KEYS["extracted_fields"], day_col="extracted_day")


CLUSTERED_TABLE_WRITE_SQL = """
SELECT *, CAST(timezone('UTC', extracted_at) AS DATE) AS extracted_day FROM extracted_fields
"""


def day_range_rows(spark: SparkSession, root: str, start="2024-06-01", end="2024-06-30",
                   name: str = "audit_log") -> tuple[DataFrame, DataFrame]:
    """(valid rows, required-column violations) of ``name`` for UTC days [start, end]."""
    df = read_day_range(spark, root, name, as_date(start), as_date(end))
    bad = required_violation(name)
    return df.filter(~bad), df.filter(bad)


def day_range_scan(spark: SparkSession, root: str, start="2024-06-01", end="2024-06-30") -> DataFrame:
    """Audit rows of a day range read with the declared schema; rows breaking
    required columns are left out (see :func:`day_range_rows` for them)."""
    return day_range_rows(spark, root, start, end)[0]


DAY_RANGE_SCAN_SQL = """
SELECT * FROM audit_log
WHERE timestamp >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  AND event_id IS NOT NULL AND event_type IS NOT NULL AND actor IS NOT NULL
"""

_JSON_OPTS = {"ignoreNullFields": "false", **ISO_UTC_OPTIONS}

LOOKUP_SOURCES = (("loan_cases", "case_id", "created_at"), ("case_documents", "document_id", "uploaded_at"),
                  ("extracted_fields", "extraction_id", "extracted_at"), ("case_reviews", "request_id", "received_at"),
                  ("audit_log", "event_id", "timestamp"))


def row_json(df: DataFrame) -> F.Column:
    """The whole row as a JSON object, nulls included, timestamps ISO-8601 UTC."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), _JSON_OPTS)


def case_lookup(spark: SparkSession, root: str, case_ids: list[str] | None = None, by_day: str | None = None) -> DataFrame:
    """Everything stored about a list of cases, as one tagged result.

    ``by_day`` names a folder with copies of the tables in the clustered day
    layout (``sources.writers.write_clustered``). Tables that are there are read
    from there, where most row groups can be skipped.
    """
    ids = case_ids or ["CU-2023-00007", "CU-2023-00001"]
    parts = []
    for name, key, ts in LOOKUP_SOURCES:
        df = read_if_exists(spark, f"{by_day}/{name}") if by_day else None
        df = read_table(spark, root, name) if df is None else df.select(*schemas.SCHEMAS[name].names)
        df = df.filter(F.col("case_id").isin(*ids))
        parts.append(df.select("case_id", F.lit(name).alias("source"), F.col(key).alias("record_id"),
                               F.col(ts).alias("ts"), row_json(df).alias("record")))
    return _union(parts)


def table_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` distinct keys of each stored table in byte order, with the row as JSON."""
    parts = []
    for name in ("loan_cases", "case_documents", "extracted_fields", "audit_log"):
        key = schemas.KEY_COLUMN[name]
        df = read_table(spark, root, name)
        # The first keys come from the key column alone; only their rows are read whole and formatted.
        keys = df.select(F.col(key).alias("row_key")).distinct().orderBy("row_key").limit(n)
        top = df.join(F.broadcast(keys), F.col(key).eqNullSafe(F.col("row_key"))).select(
            "row_key", row_json(df).alias("row")).groupBy("row_key").agg(F.min("row").alias("row"))
        parts.append(top.withColumn("rank", F.row_number().over(Window.orderBy("row_key")).cast("int"))
                     .select(F.lit(name).alias("table_name"), "rank", "row_key", "row"))
    return _union(parts)
