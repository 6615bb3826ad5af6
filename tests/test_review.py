import pytest

from loanlens.plans import review as plans
from oracle import assert_same

CASES = [
    ("corrected_fields", ["extraction_id"]),
    ("extracted_applicant", ["case_id"]),
    ("conflicting_corrections", ["extraction_id"]),
    ("field_correction_rates", ["document_type", "field_name"]),
    ("confidence_calibration", ["band"]),
    ("extraction_accuracy_report", ["document_type"]),
    ("officer_workload", ["reviewer", "week"]),
]


@pytest.mark.parametrize("name,key", CASES)
def test_review_job_matches_sql(spark, sf001, name, key):
    df = getattr(plans, name)(spark, sf001)
    assert_same(df, sf001, getattr(plans, name.upper() + "_SQL"), key)
