import pytest
from pyspark.sql import functions as F

from loanlens.functions.rules import display_name
from loanlens.plans import chat as plans
from oracle import assert_same

CASES = [
    ("document_display_names", ["document_type"]),
    ("status_messages", ["case_id"]),
    ("chat_answers", ["request_id"]),
    ("find_case_ids", ["request_id", "position"]),
]


@pytest.mark.parametrize("name,key", CASES)
def test_chat_job_matches_sql(spark, sf001, name, key):
    df = getattr(plans, name)(spark, sf001)
    assert_same(df, sf001, getattr(plans, name.upper() + "_SQL"), key)


def test_display_name_follows_python_title(spark):
    samples = ["1099misc", "drivers_license ", "Paystub_Recent_2", "w2", "utility_bill", "", "élan_x2y"]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = {r.t: r.d for r in df.select("t", display_name(F.col("t")).alias("d")).collect()}
    for s in samples:
        assert got[s] == s.replace("_", " ").title()
    fixed = spark.createDataFrame([("drivers_license",)], "t string").select(display_name(F.col("t"))).first()[0]
    assert fixed == "Driver's License"
