import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from loanlens import schemas
from loanlens.plans import intake
from loanlens.streaming import requests
from oracle import duckdb_rows

ONCE = {"availableNow": True}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replies_agree_with_batch_intake(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {r.request_id: r for r in requests.case_request_stream(spark, root).collect()}
    _, rows = duckdb_rows(root, intake.CASE_INTAKE_SQL)
    assert len(got) == len(rows) > 0
    stored = {r.case_id for r in spark.read.parquet(f"{root}/loan_cases.parquet").select("case_id").collect()}
    pairs = set()
    for request_id, outcome, error, case_id, _, loan_type, *_ in rows:
        r = got[request_id]
        assert r.error == error and (r.case_id is None) == (r.required_documents is None) == (outcome == "rejected")
        if case_id:
            pairs.add((case_id, r.case_id))
            assert r.case_id not in stored and r.required_documents[:2] == ["drivers_license", "paystub_recent_2"]
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_a_retry_after_a_restart_gets_the_first_case(spark, scratch):
    root = os.path.join(scratch, "requests-" + uuid.uuid4().hex)
    spark.createDataFrame([("CU-2023-00041", "m0")], "case_id string, member_id string").write.parquet(f"{root}/loan_cases.parquet")

    def send(*sent):
        # made-up requests
        rows = [(i, dt.datetime(2024, 12, 31, 23, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h),
                 json.dumps({"member_id": i, "loan_type": "auto", "loan_amount": 5} | ({"idempotency_key": k} if k else {})), None, None, None)
                for i, h, k in sent]
        spark.createDataFrame(rows, schemas.CASE_REQUESTS).write.mode("append").parquet(f"{root}/case_requests.parquet")
        requests.start_case_requests(spark, root, f"{root}/out", f"{root}/ck", ONCE).awaitTermination()
        return {r.request_id: r.case_id for r in spark.read.parquet(f"{root}/out/replies").collect()}

    first = send(("b", 0, "k1"), ("a", -1, "k1"), ("c", 0, None))
    assert first["a"] == first["b"] != first["c"]
    later = send(("d", 9000, "k1"), ("e", 2, None), ("f", 2, "k2"), ("g", 3, "k2"))
    assert later["d"] == first["a"] and later["f"] == later["g"]
    assert len(set(later.values())) == 4 and all(int(c.split("-")[2]) > 41 for c in later.values())
    cases = {r.case_id: r for r in spark.read.parquet(f"{root}/out/cases").collect()}
    assert set(cases) == set(later.values()) and cases[first["a"]].member_id == "a"
    audit = spark.read.parquet(f"{root}/out/audit_log")
    assert audit.count() == 4 == audit.select(F.get_json_object("payload", "$.case_id")).distinct().count()
