"""Exact, linearly interpolated percentiles without holding a group in one task.

The ``percentile`` aggregate keeps every distinct value of a group in one
buffer. Here the rows are range-partitioned on (group, value), so even a
huge group is spread over many tasks in sorted slices. Each row is numbered
inside its (partition, group) slice; a small table with one row per
(partition, group) gives every slice the number of the group's values in
earlier slices, which turns local numbers into ranks within the group. Only
rows at the wanted ranks ``floor/ceil(p x (n - 1))`` survive, and one
aggregation interpolates between them. Additive per-group totals are folded
into the same small table, so callers need no second pass over the input. The
partitioned rows are saved once: both readers must see the same slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.session import reuse


def _on(left: DataFrame, right: DataFrame, cols: list[str]) -> list[Column]:
    return [left[c].eqNullSafe(right[c]) for c in cols]


def percentiles_with_totals(df: DataFrame, groups: list[str], value: str, ps: dict[str, float],
                            sums: dict[str, Column] | None = None, partitions: int | None = None) -> DataFrame:
    """One row per group with ``rows`` (all rows), ``values`` (non-null values),
    ``value_sum``, ``value_max``, every ``sums`` total and a column per ``ps``
    entry (null when the group has no value)."""
    sums = sums or {}
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    base = df.select(*groups, F.col(value).alias("_v"), *[e.alias(f"_s_{k}") for k, e in sums.items()])
    r = reuse(base.repartitionByRange(n, *[F.col(g) for g in groups], F.col("_v").asc_nulls_last())
              .withColumn("_pid", F.spark_partition_id()))
    slices = r.groupBy("_pid", *groups).agg(
        F.count(F.lit(1)).alias("_rows"), F.count("_v").alias("_k"), F.sum("_v").alias("_sum"),
        F.max("_v").alias("_max"), *[F.sum(f"_s_{k}").alias(f"_s_{k}") for k in sums])
    by_group = Window.partitionBy(*groups)
    slices = slices.select(
        "*", F.coalesce(F.sum("_k").over(by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0)).alias("_off"),
        F.sum("_k").over(by_group).alias("_n"))
    local = r.filter(F.col("_v").isNotNull()).withColumn(
        "_lr", F.row_number().over(Window.partitionBy("_pid", *groups).orderBy("_v")))
    sl = slices.select("_pid", *[F.col(g).alias(f"_g_{g}") for g in groups], "_off", "_n")
    j = local.join(sl, [local["_pid"] == sl["_pid"]] + [local[g].eqNullSafe(sl[f"_g_{g}"]) for g in groups])
    j = j.withColumn("_rank", F.col("_off") + F.col("_lr") - 1)
    keep = F.lit(False)
    aggs = []
    for name, p in ps.items():
        h = F.lit(p) * (F.col("_n") - 1)
        lo, hi = F.floor(h), F.ceil(h)
        keep = keep | (F.col("_rank") == lo) | (F.col("_rank") == hi)
        a = F.min(F.when(F.col("_rank") == lo, F.col("_v")))
        b = F.min(F.when(F.col("_rank") == hi, F.col("_v")))
        aggs.append((a + (F.first(h) - F.floor(F.first(h))) * (b - a)).alias(name))
    pct = j.filter(keep).groupBy(*groups).agg(*aggs)
    totals = slices.groupBy(*groups).agg(
        F.sum("_rows").alias("rows"), F.sum("_k").alias("values"), F.sum("_sum").alias("value_sum"),
        F.max("_max").alias("value_max"), *[F.sum(f"_s_{k}").alias(k) for k in sums])
    out = totals.join(pct, _on(totals, pct, groups), "left")
    return out.select(*[totals[g] for g in groups], "rows", "values", "value_sum", "value_max", *sums, *ps)


def exact_percentiles(df: DataFrame, groups: list[str], value: str, ps: dict[str, float]) -> DataFrame:
    """One row per group with a non-null value: a column per ``ps`` entry."""
    out = percentiles_with_totals(df.filter(F.col(value).isNotNull()), groups, value, ps)
    return out.select(*groups, *ps)
