import pytest

from loanlens.plans import ( extraction, intake, status,
                            tables)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mod,name,pushed", [
    (tables, "day_range_scan", "GreaterThanOrEqual(timestamp"),
    (status, "cases_as_of", "LessThanOrEqual(created_at"),
    (extraction, "cross_document_name_mismatch", "In(field_name"),
])
def test_filters_reach_the_scan(spark, sf0001, mod, name, pushed):
    plan = _plan(getattr(mod, name)(spark, sf0001))
    assert pushed in plan, (name, pushed)


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(extraction.low_confidence_flags(spark, sf0001))
    assert "ReadSchema: struct<case_id:string,document_id:string,field_name:string,confidence:double>" in plan
    plan = _plan(intake.document_intake(spark, sf0001))
    # The bytes are hashed once while the uploads are materialised; the result plan never reads them again.
    assert "content:binary" not in plan
