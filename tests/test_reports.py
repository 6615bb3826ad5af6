import random
import re

import pytest
from pyspark.sql import functions as F

from loanlens.plans import reports as plans
from oracle import assert_same, duckdb_rows

CASES = [
    ("case_summary_report", ["date", "loan_type", "status"]),
    ("intake_funnel", ["month", "loan_type"]),
    ("member_case_history", ["member_id"]),
    ("orphan_records", ["check_name"]),
    ("repeat_applications", ["case_id"]),
    ("masked_case_view", None),
    ("duplicate_hash_audit", ["case_id", "file_hash_sha256"]),
    ("cross_case_file_reuse", ["file_hash_sha256"]),
    ("storage_tiering", ["document_id"]),
]


@pytest.mark.parametrize("name,key", CASES)
def test_report_matches_sql(spark, sf001, name, key):
    df = getattr(plans, name)(spark, sf001)
    assert_same(df, sf001, getattr(plans, name.upper() + "_SQL"), key)


PLAIN_EMAIL = r"[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"


def test_emails_are_found_in_texts_of_any_kind_and_length(spark):
    r = random.Random(1)
    # made-up strings of what addresses consist of
    texts = ["".join(r.choice(["a", "bc", "D9", ".", "-", "@", "_", " "]) for _ in range(r.randrange(30))) for _ in range(4000)]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = df.select("i", F.regexp_extract_all("t", F.lit(plans.EMAIL_PATTERN), F.lit(0)).alias("m")).orderBy("i").collect()
    assert [x.m for x in got] == [re.findall(PLAIN_EMAIL, t) for t in texts]
    long = spark.range(1).select(F.explode(F.array(F.concat(F.lit("x@"), F.repeat(F.lit("b."), 200_000), F.lit("com")),
                                                   F.concat(F.lit("x@"), F.repeat(F.lit("b1."), 200_000)))).alias("t"))
    found = long.select(F.regexp_extract_all("t", F.lit(plans.EMAIL_PATTERN), F.lit(0)).alias("m")).collect()
    assert [[len(m) for m in x.m] for x in found] == [[400_005], []]


def test_pii_scan_matches_python_regex(spark, odd_dir):
    got = {(r.table_name, r.column_name, r.pii_type): (r.rows_with_match, r.matches)
           for r in plans.pii_exposure_scan(spark, odd_dir).collect()}
    assert len(got) == 8
    for table, column in plans.PII_COLUMNS:
        _, rows = duckdb_rows(odd_dir, f"SELECT {column} FROM {table}")
        for kind, pattern in (("ssn", plans.SSN_PATTERN), ("email", PLAIN_EMAIL)):
            counts = [len(re.findall(pattern, v)) if v is not None else 0 for (v,) in rows]
            assert got[(table, column, kind)] == (sum(1 for c in counts if c), sum(counts)), (table, column, kind)
