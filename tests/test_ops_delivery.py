import pytest

from loanlens.plans import delivery, ops
from oracle import assert_same, duckdb_rows

CASES = [
    (ops, "service_health", ["service", "window_start"]),
    (ops, "scan_cost_by_user", ["user_email"]),
    (ops, "usage_cost", ["month"]),
    (ops, "heavy_queries", ["rank"]),
    (ops, "access_log_archive", ["entry_id"]),
    (delivery, "upload_event_parsing", ["message_id"]),
    (delivery, "delivery_outcomes", ["message_id"]),
    (delivery, "dead_letter_replay", ["message_id"]),
    (delivery, "queue_backlog", None),
    (delivery, "upload_event_dedupe", ["case_id", "document_id"]),
]


@pytest.mark.parametrize("mod,name,key", CASES)
def test_ops_job_matches_sql(spark, sf001, mod, name, key):
    df = getattr(mod, name)(spark, sf001)
    assert_same(df, sf001, getattr(mod, name.upper() + "_SQL"), key)


def test_delivery_retry_profile_matches_sql(spark, sf001):
    assert_same(delivery.delivery_retry_profile(spark, sf001), sf001, delivery.DELIVERY_RETRY_PROFILE_SQL, ["month"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_service_levels_follow_from_hourly_sketches(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    _, rows = duckdb_rows(root, """
        SELECT CAST(date_trunc('month', timezone('UTC', ts)) AS DATE), service, count(http_status),
               count_if(http_status < 500) / nullif(count(http_status), 0),
               list_sort(coalesce(list(latency_s) FILTER (latency_s IS NOT NULL AND NOT isnan(latency_s)), []))
        FROM platform_log WHERE service IN ('api', 'worker', 'chat') GROUP BY 1, 2""")
    got = {(r.month, r.service): r for r in ops.service_level_report(spark, root).collect()}
    assert len(got) == len(rows) > 0
    for month, service, requests, availability, values in rows:
        r = got[month, service]
        assert r.requests == requests and r.availability == pytest.approx(availability)
        if values:
            at = [i for i, v in enumerate(values, 1) if v == r.p95_latency_s]
            assert min(abs(i - 0.95 * len(values)) for i in at) <= max(1, 0.01 * len(values))
        value = r.availability if service == "api" else r.p95_latency_s
        met = value and (value > 0.995 if service == "api" else value < {"worker": 30, "chat": 2}[service])
        assert r.target_met == met


def test_merged_sketches_of_many_hours_stay_within_their_error(spark):
    log = spark.range(300_000).selectExpr("'api' service", "timestamp_seconds(1700000000 + id * 7 % 2000000) ts", "200 http_status",
                                          "if(id % 1000 = 0, double('nan'), pow(id, 2.0)) latency_s")
    levels = ops.monthly_service_levels(ops.hourly_summaries(log).repartition(7)).collect()
    assert len(levels) == 2 and sum(r.requests for r in levels) == 300_000
    for r in levels:
        rank = log.filter(f"date_trunc('month', ts) = timestamp '{r.month}' AND NOT isnan(latency_s)").selectExpr(
            f"avg(int(latency_s <= {r.p95_latency_s!r}D))").first()[0]
        assert abs(rank - 0.95) < 0.01


@pytest.mark.parametrize("hours", [1, 9000])
def test_top_slot_queries_match_sql(spark, sf001, hours):
    sql = ops.TOP_SLOT_QUERIES_SQL.replace("INTERVAL 1 HOUR", f"INTERVAL {hours} HOUR")
    assert (assert_same(ops.top_slot_queries(spark, sf001, lookback_hours=hours), sf001, sql, ["rank"]) > 0) == (hours > 1)
