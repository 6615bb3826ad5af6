import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from loanlens.plans import tables as plans
from loanlens.sources import writers
from oracle import assert_same, duckdb_rows

CASES = [
    ("table_health", ["table_name"]),
    ("retention_split", ["table_name"]),
    ("table_snapshot", ["table_name"]),
    ("clustered_table_write", ["extraction_id"]),
    ("day_range_scan", None),
]


@pytest.mark.parametrize("name,key", CASES)
def test_table_job_matches_sql(spark, sf001, name, key):
    df = getattr(plans, name)(spark, sf001)
    assert_same(df, sf001, getattr(plans, name.upper() + "_SQL"), key)


def test_clustered_write_round_trip_and_pruning(spark, sf001, scratch):
    out = os.path.join(scratch, "fields_by_day")
    plans.write_clustered_fields(spark, sf001, out)
    back = spark.read.parquet(out)
    expected = plans.clustered_table_write(spark, sf001)
    assert back.count() == expected.count()
    assert back.exceptAll(expected.select(*back.columns)).count() == 0
    day = back.select(F.min("extracted_day")).first()[0]
    pruned = back.filter(F.col("extracted_day") == F.lit(day))
    assert "PartitionFilters: [isnotnull(extracted_day" in pruned._jdf.queryExecution().executedPlan().toString()
    assert pruned.count() == expected.filter(F.col("extracted_day") == F.lit(day)).count()


def test_snapshot_write_expire_restore(spark, sf001, scratch):
    snap = os.path.join(scratch, "snapshots")
    old, new = dt.date(2024, 1, 31), dt.date(2024, 6, 30)
    writers.take_snapshot(spark, sf001, snap, old)
    writers.take_snapshot(spark, sf001, snap, new)
    assert writers.expired_snapshot_dates(spark, snap, "audit_log", new) == [old]
    for name in writers.SNAPSHOT_TABLES:
        writers.drop_snapshots(spark, snap, name, writers.expired_snapshot_dates(spark, snap, name, new))
    assert writers.snapshot_dates(spark, snap, "audit_log") == [new]
    with pytest.raises(ValueError):
        writers.restore_snapshot(spark, snap, "audit_log", old)
    restored = {r.table_name: r for r in plans.verify_restored_snapshot(spark, snap, new).collect()}
    direct = {r.table_name: r for r in plans.table_snapshot(spark, sf001, new).collect()}
    assert restored == direct


def test_case_lookup_rows_and_json(spark, sf001):
    rows = plans.case_lookup(spark, sf001).collect()
    _, n = duckdb_rows(sf001, """SELECT (SELECT count(*) FROM loan_cases WHERE case_id IN ('CU-2023-00007','CU-2023-00001'))
      + (SELECT count(*) FROM case_documents WHERE case_id IN ('CU-2023-00007','CU-2023-00001'))
      + (SELECT count(*) FROM extracted_fields WHERE case_id IN ('CU-2023-00007','CU-2023-00001'))
      + (SELECT count(*) FROM case_reviews WHERE case_id IN ('CU-2023-00007','CU-2023-00001'))
      + (SELECT count(*) FROM audit_log WHERE case_id IN ('CU-2023-00007','CU-2023-00001'))""")
    assert len(rows) == n[0][0] > 0
    for r in rows[:50]:
        rec = json.loads(r.record)
        assert rec["case_id"] == r.case_id
    case_row = next(json.loads(r.record) for r in rows if r.source == "loan_cases")
    assert set(case_row) == set(spark.read.parquet(f"{sf001}/loan_cases.parquet").columns)
    assert case_row["created_at"].endswith("Z") or case_row["created_at"].endswith("+00:00")


def test_table_preview_first_keys(spark, sf001):
    got = plans.table_preview(spark, sf001, 3).collect()
    assert len(got) == 12
    _, keys = duckdb_rows(sf001, "SELECT DISTINCT event_id FROM audit_log ORDER BY event_id LIMIT 3")
    assert [r.row_key for r in sorted(got, key=lambda r: r.rank) if r.table_name == "audit_log"] == [k for (k,) in keys]
