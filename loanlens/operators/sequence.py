"""Ordered operations per key that stay balanced when one key is huge.

``Window.partitionBy(key)`` sends every row of a key to one task, so a key
holding a third of all rows becomes a third of the job on one core. Here the
rows are range-partitioned on (key, order) instead: sampled boundaries cut a
hot key into several partitions of even size. Windows then run per
(partition, key), and the only cross-partition fact a row can need, the
neighbour or running value at a partition edge, comes from a table with one
row per partition (bounded by the partition count, so it is broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.session import reuse


def _ranged(df: DataFrame, keys: list[str], order: list[str], partitions: int | None) -> DataFrame:
    """The rows with their partition number, saved for several readers."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(c) for c in (*keys, *order)]
    return reuse(df.repartitionByRange(n, *sort).withColumn("_pid", F.spark_partition_id()))


def _key(keys: list[str]) -> Column:
    return F.struct(*[F.col(k) for k in keys])


def neighbours(df: DataFrame, keys: list[str], order: list[str], cols: list[str],
               partitions: int | None = None) -> DataFrame:
    """Adds ``prev`` and ``next``: structs of (``order`` + ``cols``) of the rows
    before and after in ``order`` within the same key (null at the key's ends).
    ``order`` must be ascending and total within a key."""
    r = _ranged(df, keys, order, partitions)
    item = F.struct(*[F.col(c) for c in (*order, *cols)])
    w = Window.partitionBy("_pid", *keys).orderBy(*[F.col(c) for c in order])
    s = r.withColumn("prev", F.lag(item).over(w)).withColumn("next", F.lead(item).over(w))
    full = F.struct(_key(keys).alias("k"), item.alias("v"))
    edges = r.groupBy("_pid").agg(F.min(full).alias("_first"), F.max(full).alias("_last"))
    ew = Window.orderBy("_pid")
    edges = edges.select("_pid", F.col("_first.k").alias("_fk"), F.col("_last.k").alias("_lk"),
                         F.lag("_last").over(ew).alias("_before"), F.lead("_first").over(ew).alias("_after"))
    out = s.join(F.broadcast(edges), "_pid")
    k = _key(keys)
    take_before = F.col("prev").isNull() & k.eqNullSafe(F.col("_fk")) & k.eqNullSafe(F.col("_before.k"))
    take_after = F.col("next").isNull() & k.eqNullSafe(F.col("_lk")) & k.eqNullSafe(F.col("_after.k"))
    out = (out.withColumn("prev", F.when(take_before, F.col("_before.v")).otherwise(F.col("prev")))
           .withColumn("next", F.when(take_after, F.col("_after.v")).otherwise(F.col("next"))))
    return out.drop("_pid", "_fk", "_lk", "_before", "_after")


def running_max(df: DataFrame, keys: list[str], order: list[str], value: Column, out: str,
                partitions: int | None = None) -> DataFrame:
    """Adds ``out``: the maximum of ``value`` over this and all earlier rows of the key."""
    r = _ranged(df.withColumn("_val", value), keys, order, partitions)
    w = (Window.partitionBy("_pid", *keys).orderBy(*[F.col(c) for c in order])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    s = r.withColumn(out, F.max("_val").over(w))
    # Per partition: first key, last key, and the largest value of the last key.
    edges = r.groupBy("_pid").agg(F.min(_key(keys)).alias("_fk"),
                                  F.max(F.struct(_key(keys).alias("k"), F.col("_val").alias("v"))).alias("_lv"))
    edges = edges.select("_pid", "_fk", F.col("_lv.k").alias("_lk"), F.col("_lv.v").alias("_m"))
    cum = edges.withColumn("_cm", F.max("_m").over(
        Window.partitionBy("_lk").orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    cum = cum.withColumn("_before", F.lag(F.struct(F.col("_lk").alias("k"), F.col("_cm").alias("m")))
                         .over(Window.orderBy("_pid")))
    carry = cum.select("_pid", "_fk", F.when(F.col("_before.k").eqNullSafe(F.col("_fk")), F.col("_before.m"))
                       .alias("_carry"))
    o = s.join(F.broadcast(carry), "_pid")
    o = o.withColumn(out, F.when(_key(keys).eqNullSafe(F.col("_fk")), F.greatest(F.col(out), F.col("_carry")))
                     .otherwise(F.col(out)))
    return o.drop("_pid", "_val", "_fk", "_carry")
