import os
import uuid

import pytest
from pyspark.sql import functions as F

from loanlens.plans import delivery, extraction
from loanlens.sources.tables import read_table
from loanlens.streaming import jobs
from loanlens.streaming.io import latest_per_key
from oracle import norm

ONCE = {"availableNow": True}


def _rows(df, key):
    cols = df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=lambda t: repr([t[cols.index(k)] for k in key]))


def _stage(spark, src_root, tmp, names, part):
    """Copy one half of each table (by a hash of its first column) into a folder table."""
    for name in names:
        df = read_table(spark, src_root, name)
        half = df.filter(F.pmod(F.hash(F.col(df.columns[0])), F.lit(2)) == part)
        half.write.mode("append").parquet(f"{tmp}/{name}.parquet")


def _run_in_two_parts(spark, sf001, scratch, names, starter):
    tmp = os.path.join(scratch, "stream-" + uuid.uuid4().hex)
    out, ck = f"{tmp}/out", f"{tmp}/checkpoint"
    _stage(spark, sf001, tmp, names, 0)
    starter(spark, tmp, out, ck, ONCE).awaitTermination()
    _stage(spark, sf001, tmp, names, 1)
    starter(spark, tmp, out, ck, ONCE).awaitTermination()
    q = starter(spark, tmp, out, ck, ONCE)
    q.awaitTermination()
    assert q.lastProgress is None or q.lastProgress["numInputRows"] == 0
    return out


def test_completion_events_stream_equals_batch(spark, sf001, scratch):
    out = _run_in_two_parts(spark, sf001, scratch, ["extracted_fields"], jobs.start_completion_events)
    key = ["case_id", "document_id"]
    assert _rows(jobs.completion_events_table(spark, out), key) == _rows(extraction.completion_events(spark, sf001), key)


def test_upload_dedupe_stream_equals_batch(spark, sf001, scratch):
    out = _run_in_two_parts(spark, sf001, scratch, ["upload_messages"], jobs.start_upload_event_dedupe)
    key = ["case_id", "document_id"]
    got = jobs.pending_documents_table(spark, out, read_table(spark, sf001, "extracted_fields"))
    assert _rows(got, key) == _rows(delivery.upload_event_dedupe(spark, sf001), key)


def test_upload_volume_stream_equals_batch(spark, sf001, scratch):
    out = _run_in_two_parts(spark, sf001, scratch, ["upload_messages"], jobs.start_upload_volume)
    key = ["window_start", "document_type"]
    assert _rows(jobs.upload_volume_table(spark, out), key) == _rows(jobs.upload_volume_batch(spark, sf001), key)


def test_security_alert_stream_equals_batch(spark, sf001, scratch):
    out = _run_in_two_parts(spark, sf001, scratch, ["audit_log"], jobs.start_security_alerts)
    key = ["rule", "subject", "window_start"]
    got = _rows(jobs.security_alerts_table(spark, out), key)
    assert got == _rows(jobs.security_alerts_batch(spark, sf001), key)
    assert got, "the exporting burst should raise alerts"


def test_status_upsert_stream_equals_batch(spark, sf001, scratch):
    out = _run_in_two_parts(spark, sf001, scratch, ["status_changes"], jobs.start_status_upsert)
    key = ["entity", "entity_id"]
    assert _rows(latest_per_key(spark, out, key), key) == _rows(jobs.status_upsert_batch(spark, sf001), key)


def test_case_summary_stream_equals_batch(spark, sf001, scratch):
    out = _run_in_two_parts(spark, sf001, scratch, ["loan_cases", "status_changes"], jobs.start_case_summary_refresh)
    key = ["date", "status", "loan_type"]
    got = spark.read.parquet(f"{out}/summary").select("date", "status", "loan_type", "case_count", "avg_loan_amount")
    assert _rows(got, key) == _rows(jobs.case_summary_batch(spark, sf001), key)


@pytest.mark.parametrize("fn", ["completion_events_stream", "case_status_upsert", "upload_volume_stream"])
def test_registered_stream_jobs_run(spark, sf0001, fn):
    assert getattr(jobs, fn)(spark, sf0001).count() > 0


@pytest.mark.parametrize("fn,sql,key", [
    ("upload_volume_batch", "UPLOAD_VOLUME_STREAM_SQL", ["window_start", "document_type"]),
    ("security_alerts_batch", "SECURITY_ALERT_STREAM_SQL", ["rule", "subject", "window_start"]),
    ("status_upsert_batch", "CASE_STATUS_UPSERT_SQL", ["entity", "entity_id"]),
    ("case_summary_batch", "CASE_SUMMARY_REFRESH_STREAM_SQL", ["date", "status", "loan_type"]),
])
def test_stream_results_match_sql(spark, sf001, fn, sql, key):
    from oracle import assert_same
    assert_same(getattr(jobs, fn)(spark, sf001), sf001, getattr(jobs, sql), key)


def test_compaction_keeps_state_and_later_batches(spark, sf001, scratch):
    from loanlens.streaming.io import compact
    tmp = os.path.join(scratch, "compact-" + uuid.uuid4().hex)
    out, ck = f"{tmp}/out", f"{tmp}/checkpoint"
    _stage(spark, sf001, tmp, ["status_changes"], 0)
    jobs.start_status_upsert(spark, tmp, out, ck, ONCE).awaitTermination()
    key = ["entity", "entity_id"]
    before = _rows(latest_per_key(spark, out, key), key)
    upto = compact(spark, out, key)
    assert upto is not None and _rows(latest_per_key(spark, out, key), key) == before
    _stage(spark, sf001, tmp, ["status_changes"], 1)
    jobs.start_status_upsert(spark, tmp, out, ck, ONCE).awaitTermination()
    assert _rows(latest_per_key(spark, out, key), key) == _rows(jobs.status_upsert_batch(spark, sf001), key)


def test_case_summary_continues_after_compacting_state(spark, sf001, scratch):
    from loanlens.streaming.io import compact
    tmp = os.path.join(scratch, "summary-compact-" + uuid.uuid4().hex)
    out, ck = f"{tmp}/out", f"{tmp}/checkpoint"
    names = ["loan_cases", "status_changes"]
    _stage(spark, sf001, tmp, names, 0)
    jobs.start_case_summary_refresh(spark, tmp, out, ck, ONCE).awaitTermination()
    assert compact(spark, f"{out}/case_state", ["case_id"]) is not None
    _stage(spark, sf001, tmp, names, 1)
    jobs.start_case_summary_refresh(spark, tmp, out, ck, ONCE).awaitTermination()
    key = ["date", "status", "loan_type"]
    got = spark.read.parquet(f"{out}/summary").select("date", "status", "loan_type", "case_count", "avg_loan_amount")
    assert _rows(got, key) == _rows(jobs.case_summary_batch(spark, sf001), key)


@pytest.mark.parametrize("starter,key,table", [
    ("start_status_upsert", ["entity", "entity_id"], "status_upsert_batch"),
    ("start_completion_events", ["case_id", "document_id"], None),
])
def test_streams_compacting_every_batch_equal_batch(spark, sf001, scratch, starter, key, table):
    import functools
    start = functools.partial(getattr(jobs, starter), compact_every=1)
    names = ["status_changes"] if table else ["extracted_fields"]
    out = _run_in_two_parts(spark, sf001, scratch, names, start)
    assert os.path.isdir(f"{out}_compacted")
    expected = getattr(jobs, table)(spark, sf001) if table else extraction.completion_events(spark, sf001)
    assert _rows(latest_per_key(spark, out, key).select(*expected.columns), key) == _rows(expected, key)


def test_case_summary_compacting_every_batch(spark, sf001, scratch):
    import functools
    start = functools.partial(jobs.start_case_summary_refresh, compact_every=1)
    out = _run_in_two_parts(spark, sf001, scratch, ["loan_cases", "status_changes"], start)
    key = ["date", "status", "loan_type"]
    got = spark.read.parquet(f"{out}/summary").select("date", "status", "loan_type", "case_count", "avg_loan_amount")
    assert _rows(got, key) == _rows(jobs.case_summary_batch(spark, sf001), key)
