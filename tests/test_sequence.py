import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from loanlens.operators.quantiles import exact_percentiles
from loanlens.operators.sequence import neighbours, running_max
from loanlens.operators.status import distinct_writes
from loanlens.sources.tables import read_table


def _skewed(spark):
    # made-up rows: one key holds most rows, so it spans several range partitions
    rnd = random.Random(7)
    rows = [("hot", i, rnd.randint(0, 50)) for i in range(3000)]
    rows += [(f"k{j}", i, rnd.randint(0, 50)) for j in range(40) for i in range(rnd.randint(1, 30))]
    rows += [(None, i, i) for i in range(5)]
    return spark.createDataFrame(rows, "k string, t int, v int")


def _expected_neighbours(df):
    w = Window.partitionBy("k").orderBy("t")
    return df.select("k", "t", F.lag(F.struct("t", "v")).over(w).alias("prev"),
                     F.lead(F.struct("t", "v")).over(w).alias("next"))


def test_neighbours_match_window_on_hot_key(spark):
    df = _skewed(spark)
    got = neighbours(df, ["k"], ["t"], ["v"], partitions=16).select("k", "t", "prev", "next")
    assert got.exceptAll(_expected_neighbours(df)).count() == 0
    assert got.count() == df.count()


def test_neighbours_match_window_on_status_log(spark, sf001):
    w = distinct_writes(read_table(spark, sf001, "status_changes"))
    got = neighbours(w, ["entity", "entity_id"], ["ts", "seq", "status"], [], partitions=16)
    win = Window.partitionBy("entity", "entity_id").orderBy("ts", "seq", "status")
    exp = w.select("entity", "entity_id", "ts", "seq", "status",
                   F.lag(F.struct("ts", "seq", "status")).over(win).alias("prev"),
                   F.lead(F.struct("ts", "seq", "status")).over(win).alias("next"))
    assert got.select(*exp.columns).exceptAll(exp).count() == 0 and got.count() == exp.count()


def test_running_max_matches_window_on_hot_key(spark):
    df = _skewed(spark).withColumn("x", F.when(F.col("v") % 7 == 0, F.col("t")))
    got = running_max(df, ["k"], ["t"], F.col("x"), "m", partitions=16).select("k", "t", "m")
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    exp = df.select("k", "t", F.max("x").over(w).alias("m"))
    assert got.exceptAll(exp).count() == 0 and got.count() == exp.count()


def test_exact_percentiles_match_percentile(spark):
    df = _skewed(spark)
    got = exact_percentiles(df, ["k"], "v", {"p50": 0.5, "p95": 0.95, "p0": 0.0})
    exp = df.groupBy("k").agg(F.percentile("v", 0.5).alias("p50"), F.percentile("v", 0.95).alias("p95"),
                              F.percentile("v", 0.0).alias("p0"))
    g = {r.k: (r.p50, r.p95, r.p0) for r in got.collect()}
    e = {r.k: (r.p50, r.p95, r.p0) for r in exp.collect()}
    assert g.keys() == e.keys()
    for k in e:
        assert all(abs(a - b) < 1e-9 for a, b in zip(g[k], e[k])), (k, g[k], e[k])


def test_global_rank_is_dense_and_ordered_on_skewed_input(spark):
    from loanlens.operators.ranking import global_rank
    df = _skewed(spark).withColumn("id", F.monotonically_increasing_id())
    ranked = global_rank(df, [F.col("k").asc_nulls_last(), F.col("v").desc(), F.col("id").asc()], "r",
                         partitions=16).collect()
    n = len(ranked)
    assert sorted(r.r for r in ranked) == list(range(1, n + 1))
    by_rank = [r for r in sorted(ranked, key=lambda r: r.r)]
    keys = [((r.k is None, r.k or ""), -r.v, r.id) for r in by_rank]
    assert keys == sorted(keys)


def test_operators_agree_with_windows_beyond_the_boundary_sample(spark, scratch):
    # Range partitioning samples its boundaries; only a table larger than the sample shows rows that were
    # partitioned twice. The wide column is written out so that branches can't be pruned alike.
    from loanlens.operators.ranking import global_rank
    df = spark.range(400_000).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 97).alias("k"), F.xxhash64("id").alias("t"),
        (F.xxhash64("id") % 1000).alias("v"), F.sha2(F.col("id").cast("string"), 256).alias("wide"))

    def written(rows, name):
        rows.write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    ranked = written(global_rank(df, [F.col("t")], partitions=16), "ranked")
    assert ranked.select("rank").distinct().count() == 400_000
    w = Window.partitionBy("k").orderBy("t")
    met = written(neighbours(df, ["k"], ["t"], [], partitions=16), "neighbours").select("t", "prev.t", "next.t")
    assert met.exceptAll(df.select("t", F.lag("t").over(w), F.lead("t").over(w))).count() == 0
    most = written(running_max(df, ["k"], ["t"], F.col("v"), "m", partitions=16), "running").select("t", "m")
    assert most.exceptAll(df.select("t", F.max("v").over(w))).count() == 0
