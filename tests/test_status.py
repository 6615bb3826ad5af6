import pytest

from loanlens.plans import status as plans
from oracle import assert_same

CASES = [
    ("current_document_status", ["document_id"]),
    ("current_case_status", ["case_id"]),
    ("decision_outcomes", ["case_id"]),
    ("cases_as_of", ["case_id"]),
    ("status_transition_matrix", ["entity", "from_status", "to_status"]),
    ("status_dwell_times", ["entity", "status"]),
    ("case_cycle_times", ["case_id"]),
    ("review_queue", ["case_id"]),
    ("stuck_extractions", ["document_id"]),
]


@pytest.mark.parametrize("name,key", CASES)
def test_status_job_matches_sql(spark, sf001, name, key):
    df = getattr(plans, name)(spark, sf001)
    assert_same(df, sf001, getattr(plans, name.upper() + "_SQL"), key)


def test_decisions_become_latest_status(spark, sf001):
    import datetime as dt

    from pyspark.sql import functions as F

    from loanlens.operators.status import decision_changes, latest_writes
    from loanlens.sources.tables import read_table
    changes = read_table(spark, sf001, "status_changes")
    at = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    decisions = spark.createDataFrame(
        [("CU-2023-00001", "APPROVED", at), ("CU-2023-00002", "MAYBE", at), (None, "REJECTED", at)],
        "case_id string, decision string, decided_at timestamp")
    writes, rejects = decision_changes(decisions)
    assert rejects.count() == 2
    latest = latest_writes(changes.unionByName(writes), "case").filter(F.col("entity_id") == "CU-2023-00001")
    assert latest.first().status == "APPROVED"


def test_review_turnaround_matches_sql(spark, sf001):
    assert_same(plans.review_turnaround(spark, sf001), sf001, plans.REVIEW_TURNAROUND_SQL, ["month"])
