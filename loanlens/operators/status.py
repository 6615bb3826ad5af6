"""Current state from append-only logs: the latest write per key wins.

Status is never updated in place. Every status write is a row of
``status_changes`` ``(entity_id, entity, status, ts, seq)``; the current status
of an entity is its write with the greatest ``(ts, seq)``, ties broken by the
greater status text. That order is total, so the answer does not depend on
arrival order, duplicates or partitioning.

Plans: identical rows are removed with one aggregation on the whole row (high
cardinality, so no hot key), then a partial+final ``max`` on a struct ordered
``(ts, seq, status)`` per entity. The map-side partial aggregate folds a hot
entity to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CASE_COLUMNS = ("member_id", "loan_type", "loan_amount", "status", "created_at",
                "updated_at", "member_contact_email", "member_contact_phone",
                "source_channel", "metadata")


def write_order() -> Column:
    """Ordering key of a status write: (ts, seq, status)."""
    return F.struct(F.col("ts"), F.col("seq"), F.col("status"))


def distinct_writes(changes: DataFrame, entity: str | None = None, as_of=None) -> DataFrame:
    """Status writes, identical rows once, optionally of one entity kind and up to ``as_of``."""
    w = changes
    if entity is not None:
        w = w.filter(F.col("entity") == F.lit(entity))
    if as_of is not None:
        w = w.filter(F.col("ts") <= F.lit(as_of))
    return w.select("entity", "entity_id", "status", "ts", "seq").dropDuplicates()


def latest_writes(changes: DataFrame, entity: str, as_of=None, count_changes: bool = True) -> DataFrame:
    """Per ``entity_id``: latest ``status``, ``status_ts``, ``status_seq`` and ``changes``.

    ``changes`` counts distinct writes and needs the de-duplication pass; without
    it only one aggregation runs (duplicates cannot change a maximum).
    """
    if count_changes:
        w = distinct_writes(changes, entity, as_of)
    else:
        w = changes.filter(F.col("entity") == F.lit(entity))
        if as_of is not None:
            w = w.filter(F.col("ts") <= F.lit(as_of))
    aggs = [F.max(write_order()).alias("_w")]
    if count_changes:
        aggs.append(F.count(F.lit(1)).alias("changes"))
    out = w.groupBy("entity_id").agg(*aggs)
    cols = [F.col("entity_id"), F.col("_w.status").alias("status"),
            F.col("_w.ts").alias("status_ts"), F.col("_w.seq").alias("status_seq")]
    if count_changes:
        cols.append(F.col("changes"))
    return out.select(*cols)


def distinct_cases(cases: DataFrame, columns: tuple[str, ...] = CASE_COLUMNS) -> DataFrame:
    """One row per case_id: the copy with the earliest created_at (then smallest values)."""
    cols = [c for c in columns if c != "created_at"]
    order = F.struct(F.col("created_at"), *[F.col(c) for c in cols])
    payload = F.struct(*[F.col(c) for c in ("created_at", *cols)])
    return (cases.groupBy("case_id")
            .agg(F.min_by(payload, order).alias("_c"))
            .select("case_id", *[F.col(f"_c.{c}").alias(c) for c in ("created_at", *cols)]))


def distinct_documents(documents: DataFrame, columns: tuple[str, ...] = (
        "case_id", "document_type", "gcs_uri", "file_size_bytes", "mime_type",
        "status", "file_hash_sha256")) -> DataFrame:
    """One row per document_id: the copy with the earliest uploaded_at (then smallest values)."""
    cols = [c for c in columns if c != "uploaded_at"]
    order = F.struct(F.col("uploaded_at"), *[F.col(c) for c in cols])
    payload = F.struct(*[F.col(c) for c in ("uploaded_at", *cols)])
    return (documents.groupBy("document_id")
            .agg(F.min_by(payload, order).alias("_d"))
            .select("document_id", *[F.col(f"_d.{c}").alias(c) for c in ("uploaded_at", *cols)]))


def with_current_status(base: DataFrame, key: str, changes: DataFrame, entity: str,
                        as_of=None, stored_status: str = "status",
                        stored_time: str | None = None, count_changes: bool = False) -> DataFrame:
    """Overlay the latest status write onto ``base`` (one row per ``key``).

    ``status`` becomes the latest write's status, else the stored status;
    ``status_at`` its ts, else ``stored_time``. Writes of unknown ids vanish in
    the left join.
    """
    latest = latest_writes(changes, entity, as_of, count_changes).withColumnRenamed("entity_id", key)
    latest = latest.withColumnRenamed("status", "_latest_status")
    out = base.join(latest, key, "left")
    out = out.withColumn("status", F.coalesce(F.col("_latest_status"), F.col(stored_status)))
    if stored_time is not None:
        out = out.withColumn("status_at", F.coalesce(F.col("status_ts"), F.col(stored_time)))
    if count_changes:
        out = out.withColumn("changes", F.coalesce(F.col("changes"), F.lit(0)))
    return out.drop("_latest_status")


def current_case_status(cases: DataFrame, changes: DataFrame, as_of=None) -> DataFrame:
    """Distinct cases with ``status``/``updated_at`` replaced by the latest case write."""
    base = distinct_cases(cases)
    if as_of is not None:
        base = base.filter(F.col("created_at") <= F.lit(as_of))
    out = with_current_status(base, "case_id", changes, "case", as_of)
    return (out.withColumn("updated_at", F.coalesce(F.col("status_ts"), F.col("updated_at")))
            .drop("status_ts", "status_seq"))


DECISIONS = ("APPROVED", "REJECTED")


def decision_changes(decisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Status writes for external decisions ``(case_id, decision, decided_at)``.

    Returns (writes, rejects): a decision other than APPROVED or REJECTED, or
    without case or time, is rejected. ``seq`` is the decision time in
    microseconds, so a decision orders after earlier writes of the same instant
    only by its time, as every other writer does.
    """
    ok = (F.col("decision").isin(*DECISIONS) & F.col("case_id").isNotNull() & F.col("decided_at").isNotNull())
    writes = decisions.filter(ok).select(F.col("case_id").alias("entity_id"), F.lit("case").alias("entity"),
                                         F.col("decision").alias("status"), F.col("decided_at").alias("ts"),
                                         F.unix_micros("decided_at").alias("seq"))
    return writes, decisions.filter(~F.coalesce(ok, F.lit(False)))
