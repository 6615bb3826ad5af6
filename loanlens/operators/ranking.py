"""Global ranking without funnelling rows through one task.

``row_number()`` over a window with no partition moves every row to a single
task. :func:`global_rank` instead range-partitions on the ordering (sampled
boundaries, so even a hot value of the first sort column is spread by the
later ones), numbers rows inside each sorted partition, and adds the row
count of all earlier partitions. The offset table has one row per partition,
a size bounded by the partition count, so broadcasting it is safe.

The numbered rows are saved once and read by both branches. Planned twice, the
range partitioning would sample its boundaries twice, and on tables larger
than the sample the branches would disagree about which row lies where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.session import reuse


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Adds ``rank_col`` = 1..n in ``order`` (which must be a total order)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    s = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    s = (s.withColumn("_pid", F.spark_partition_id())
         .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    s = reuse(s)
    counts = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    out = s.join(F.broadcast(offsets), "_pid")
    out = out.withColumn(rank_col, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local") + 1))
    return out.drop("_pid", "_local", "_off")
