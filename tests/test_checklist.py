from loanlens.plans import checklist
from oracle import assert_same


def test_document_checklist_matches_sql(spark, sf001):
    df = checklist.document_checklist(spark, sf001)
    n = assert_same(df, sf001, checklist.DOCUMENT_CHECKLIST_SQL, ["case_id"])
    assert n > 0


def test_case_checklist_structs_matches_sql(spark, sf001):
    df = checklist.case_checklist_structs(spark, sf001)
    assert_same(df, sf001, checklist.CASE_CHECKLIST_STRUCTS_SQL, ["case_id"])


def test_missing_document_trends_matches_sql(spark, sf001):
    df = checklist.missing_document_trends(spark, sf001)
    assert_same(df, sf001, checklist.MISSING_DOCUMENT_TRENDS_SQL, ["loan_type", "month", "document_type"])


def test_stale_incomplete_cases_matches_sql(spark, sf001):
    df = checklist.stale_incomplete_cases(spark, sf001)
    assert_same(df, sf001, checklist.STALE_INCOMPLETE_CASES_SQL, ["case_id"])


def test_document_type_variants_matches_sql(spark, sf001):
    df = checklist.document_type_variants(spark, sf001)
    assert assert_same(df, sf001, checklist.DOCUMENT_TYPE_VARIANTS_SQL, ["document_type"]) > 0
