import datetime as dt
import os

from pyspark.sql import functions as F

from loanlens import schemas
from loanlens.plans import delivery, ops, tables
from loanlens.sources import writers
from loanlens.sources.tables import read_table


def test_dead_letters_written_once_and_replayed_once(spark, sf001, scratch):
    out = os.path.join(scratch, "dlq")
    n1 = delivery.run_delivery_outcomes(spark, sf001, out, "d1").count()
    n1b = delivery.run_delivery_outcomes(spark, sf001, out, "d1").count()
    n2 = delivery.run_delivery_outcomes(spark, sf001, out, "d2").count()
    dead = delivery.delivery_outcomes(spark, sf001).filter(F.col("state") == "dead_letter")
    assert n1 == n1b == dead.join(read_table(spark, sf001, "upload_messages").select("message_id").distinct(),
                                  "message_id", "left_semi").count() > 0
    assert n2 == 0
    failed = spark.read.parquet(f"{out}/status_changes")
    assert failed.filter(F.col("status") != "FAILED").count() == 0
    at = dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)
    first = delivery.run_dead_letter_replay(spark, sf001, out, "r1", limit=2, replayed_at=at).count()
    again = delivery.run_dead_letter_replay(spark, sf001, out, "r1", limit=2, replayed_at=at).count()
    assert first == again
    delivery.run_dead_letter_replay(spark, sf001, out, "r2", limit=100, replayed_at=at)
    ledger = spark.read.parquet(f"{out}/replayed")
    assert ledger.count() == ledger.select("message_id").distinct().count()
    expected = delivery.dead_letter_replay(spark, sf001, limit=1000).count()
    assert ledger.count() == expected
    left = delivery.current_dead_letters(spark, out)
    assert left.join(ledger.select("message_id"), "message_id", "left_semi").count() == 0
    assert spark.read.parquet(f"{out}/upload_messages").count() == ledger.count()


def test_access_log_archive_appends_once(spark, sf001, scratch):
    out = os.path.join(scratch, "archive")
    a = ops.archive_access_logs(spark, sf001, out).count()
    b = ops.archive_access_logs(spark, sf001, out).count()
    arch = spark.read.parquet(out)
    assert a == ops.access_log_archive(spark, sf001).count() == arch.count() and b == 0
    assert "archive_day" in arch.columns


def test_apply_retention_writes_kept_rows_only(spark, sf001, scratch):
    out = os.path.join(scratch, "retained")
    at = dt.datetime(2030, 3, 1, tzinfo=dt.timezone.utc)
    writers.apply_retention(spark, sf001, out, at)
    split = {r.table_name: r for r in tables.retention_split(spark, sf001, at).collect()}
    for name, r in split.items():
        assert spark.read.parquet(f"{out}/{name}").count() == r.kept_rows


def test_append_checked_rejects_required_nulls(spark, odd_dir, scratch):
    out = os.path.join(scratch, "audit_append")
    audit = read_table(spark, odd_dir, "audit_log")
    rejects = writers.append_checked(audit, out, "audit_log")
    written = spark.read.parquet(out)
    assert written.count() + rejects.count() == audit.count()
    assert written.filter(F.col("event_id").isNull() | F.col("actor").isNull() | F.col("timestamp").isNull()
                          | F.col("event_type").isNull()).count() == 0


def test_a_lookup_by_case_skips_most_rows(spark, sf001, scratch):
    out = os.path.join(scratch, "by_day")
    for name in ("extracted_fields", "audit_log"):
        writers.write_clustered(read_table(spark, sf001, name), f"{out}/{name}", schemas.TIME_COLUMN[name], writers.CLUSTER_KEYS[name])
    fields = spark.read.parquet(f"{out}/extracted_fields")
    case_id = fields.groupBy("case_id").count().orderBy("count", "case_id").first().case_id

    def rows_read(wanted):
        found = fields.filter(F.col("case_id") == wanted)
        found.collect()
        return found._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()

    # The second id lies among the stored ones, so only the Bloom filters can tell that it is absent.
    assert 0 < rows_read(case_id) < fields.count() / 20 and rows_read(case_id + "x") < fields.count() / 20
    ids = [case_id, "CU-2023-00007"]
    plain, fast = (sorted(map(str, tables.case_lookup(spark, sf001, ids, by_day=d).collect())) for d in (None, out))
    assert plain == fast
