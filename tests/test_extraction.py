import pytest
from pyspark.sql import functions as F

from loanlens.plans import extraction as plans
from oracle import assert_same, duckdb_rows

CASES = [
    ("document_scores", ["case_id", "document_id"]),
    ("completion_events", ["case_id", "document_id"]),
    ("low_confidence_flags", ["case_id", "document_id"]),
    ("review_policy", ["case_id", "document_id"]),
    ("document_summaries", ["document_id"]),
    ("processing_sla", ["document_type"]),
    ("cross_document_name_mismatch", ["case_id"]),
]


@pytest.mark.parametrize("name,key", CASES)
def test_extraction_job_matches_sql(spark, sf001, name, key):
    df = getattr(plans, name)(spark, sf001)
    assert_same(df, sf001, getattr(plans, name.upper() + "_SQL"), key)


def test_confidence_quantiles_within_rank_error(spark, sf001):
    got = {r.field_name: r for r in plans.confidence_quantiles(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, "SELECT field_name, list_sort(list(confidence)) FROM extracted_fields "
                                 "WHERE confidence IS NOT NULL GROUP BY field_name")
    assert rows and len(got) == len(rows)
    for name, values in rows:
        r = got[name]
        n = len(values)
        assert r.fields == n
        for p, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (name, p, v)
            assert min(abs(pos - p * n) for pos in positions) <= max(0.01 * n, 1), (name, p, v)


def test_mean_of_exactly_threshold_is_not_flagged(spark):
    rows = [("c", "d", 0.85)] * 7
    fields = spark.createDataFrame(rows, "case_id string, document_id string, confidence double") \
        .withColumn("extracted_at", F.current_timestamp())
    out = plans.completion_events_from(fields).collect()[0]
    assert out.extraction_status == "EXTRACTED" and out.needs_review is False
