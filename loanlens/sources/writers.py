"""Writers: clustered day-partitioned layout, retention, snapshots and checked appends.

Layouts are range-partitioned on (day, cluster keys) before writing, so a
busy day is spread over several tasks and files instead of one, while each
file still holds a contiguous, sorted key range (tight Parquet min/max
statistics for skipping). Day directories are replaced with dynamic partition
overwrite, so a rewrite touches only the days present in the new data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import schemas
from loanlens.functions.time import utc_date
from loanlens.sources.tables import read_if_exists, read_table, required_violation

CLUSTER_KEYS: dict[str, tuple[str, ...]] = {
    "loan_cases": ("status", "loan_type"),
    "case_documents": ("case_id", "document_type"),
    "extracted_fields": ("case_id", "field_name"),
    "field_corrections": (),
    "audit_log": ("case_id", "event_type"),
}

# Days kept per stored table; corrections are never expired.
RETENTION_DAYS: dict[str, int] = {
    "loan_cases": 2555,
    "case_documents": 2555,
    "extracted_fields": 2555,
    "audit_log": 3650,
}


def clustered(df: DataFrame, time_col: str, keys: tuple[str, ...], day_col: str = "day",
              partitions: int | None = None) -> DataFrame:
    """Adds ``day_col`` and orders rows for a day-partitioned, key-clustered write."""
    out = df.withColumn(day_col, utc_date(F.col(time_col)))
    order = [F.col(day_col), *[F.col(k) for k in keys]]
    out = out.repartitionByRange(partitions, *order) if partitions else out.repartitionByRange(*order)
    return out.sortWithinPartitions(*order)


def write_clustered(df: DataFrame, path: str, time_col: str, keys: tuple[str, ...],
                    day_col: str = "day", partitions: int | None = None, whole: bool = False) -> None:
    """Write partitioned by day, sorted by ``keys``. Only the days present are
    replaced, or with ``whole`` the whole table, so that days without rows go.

    Text keys and case ids get Bloom filters: a case occurs on few of all days,
    and a search for it skips the row groups of the others without reading them."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static" if whole else "dynamic")
    try:
        texts = {f.name for f in df.schema if f.dataType == T.StringType()}
        blooms = {f"parquet.bloom.filter.enabled#{k}": "true" for k in sorted(texts & {*keys, "case_id"})}
        (clustered(df, time_col, keys, day_col, partitions).write.mode("overwrite").partitionBy(day_col)
         .options(**blooms, **{"parquet.bloom.filter.adaptive.enabled": "true"}).parquet(path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def append_checked(df: DataFrame, path: str, name: str) -> DataFrame:
    """Append rows that satisfy the table's REQUIRED columns; return the rejects."""
    bad = required_violation(name)
    df.filter(~bad).write.mode("append").parquet(path)
    return df.filter(bad)


def retention_partition(df: DataFrame, name: str, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(kept, expired) rows of a stored table by the UTC day of its time column."""
    col = schemas.TIME_COLUMN[name]
    if name not in RETENTION_DAYS:
        return df, df.filter(F.lit(False))
    cutoff = as_of.astimezone(dt.timezone.utc).date() - dt.timedelta(days=RETENTION_DAYS[name])
    expired = utc_date(F.col(col)) < F.lit(cutoff)
    return df.filter(~expired), df.filter(expired)


def apply_retention(spark: SparkSession, root: str, out_root: str, as_of: dt.datetime,
                    names: tuple[str, ...] = ("loan_cases", "case_documents", "extracted_fields", "audit_log")) -> None:
    """Rewrite each table with only its kept rows, in the clustered day layout.
    Days that an earlier run kept and that have expired since are gone."""
    for name in names:
        kept, _ = retention_partition(read_table(spark, root, name), name, as_of)
        write_clustered(kept, f"{out_root}/{name}", schemas.TIME_COLUMN[name], CLUSTER_KEYS.get(name, ()),
                        whole=True)


SNAPSHOT_TABLES = ("loan_cases", "case_documents", "extracted_fields", "status_changes", "audit_log")


def snapshot_rows(spark: SparkSession, root: str, name: str, snapshot_date: dt.date) -> DataFrame:
    """Rows of ``name`` whose time column is before ``snapshot_date`` + 1 day (UTC)."""
    end = dt.datetime.combine(snapshot_date + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    return read_table(spark, root, name).filter(F.col(schemas.TIME_COLUMN[name]) < F.lit(end))


def take_snapshot(spark: SparkSession, root: str, snap_root: str, snapshot_date: dt.date,
                  names: tuple[str, ...] = SNAPSHOT_TABLES) -> None:
    """Write dated copies under ``{snap_root}/{name}/snapshot_date=...`` (only that date is replaced)."""
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for name in names:
            (snapshot_rows(spark, root, name, snapshot_date).withColumn("snapshot_date", F.lit(snapshot_date))
             .write.mode("overwrite").partitionBy("snapshot_date").parquet(f"{snap_root}/{name}"))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def expired_dates(spark: SparkSession, snap_root: str, name: str) -> set[dt.date]:
    """Snapshot dates recorded as expired for one table."""
    df = read_if_exists(spark, f"{snap_root}/_expired")
    if df is None:
        return set()
    return {r.snapshot_date for r in df.filter(F.col("table_name") == name).select("snapshot_date").collect()}


def snapshot_dates(spark: SparkSession, snap_root: str, name: str) -> list[dt.date]:
    """Live snapshot dates of one table (reads the partition column only)."""
    df = spark.read.parquet(f"{snap_root}/{name}").select("snapshot_date").distinct()
    gone = expired_dates(spark, snap_root, name)
    return sorted(r.snapshot_date for r in df.collect() if r.snapshot_date not in gone)


def expired_snapshot_dates(spark: SparkSession, snap_root: str, name: str, today: dt.date,
                           keep_days: int = 90) -> list[dt.date]:
    """Live snapshot dates older than ``keep_days`` before ``today``: the ones to drop."""
    return [d for d in snapshot_dates(spark, snap_root, name) if d < today - dt.timedelta(days=keep_days)]


def drop_snapshots(spark: SparkSession, snap_root: str, name: str, dates: list[dt.date]) -> None:
    """Drop snapshot dates by recording them in the ``_expired`` ledger.

    Dropped dates can no longer be listed or restored. The files themselves
    are left for the storage's lifecycle rule (a prefix rule on
    ``snapshot_date=``), so this library never deletes under a caller's path.
    """
    if not dates:
        return
    rows = [(name, d) for d in dates]
    spark.createDataFrame(rows, "table_name string, snapshot_date date").write.mode("append").parquet(
        f"{snap_root}/_expired")


def restore_snapshot(spark: SparkSession, snap_root: str, name: str, snapshot_date: dt.date) -> DataFrame:
    """The rows of one live dated snapshot (the partition filter prunes other dates)."""
    if snapshot_date in expired_dates(spark, snap_root, name):
        raise ValueError(f"snapshot {snapshot_date} of {name} has been dropped")
    schema = T.StructType(schemas.SCHEMAS[name].fields + [T.StructField("snapshot_date", T.DateType())])
    df = spark.read.schema(schema).parquet(f"{snap_root}/{name}")
    return df.filter(F.col("snapshot_date") == F.lit(snapshot_date)).drop("snapshot_date")
