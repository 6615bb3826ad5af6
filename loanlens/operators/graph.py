"""Connected components of a bipartite (node, token) graph with DataFrames.

Nodes sharing a token are linked. Tokens are never expanded into node pairs
(a token held by a third of all nodes would emit a quadratic number of
edges); instead labels flow node -> token -> node, each step a partial
``min`` aggregation, and a pointer-jumping step (label of the label) halves
path lengths. Every round cuts lineage with ``checkpoint()`` when
``spark.checkpoint.dir`` is set, so a lost executor recomputes one round,
not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, node: str = "node", token: str = "token") -> DataFrame:
    """Returns (node, component) where component is the smallest node id reachable.

    Labels only ever fall, so the rounds end when none changes.
    """
    spark = edges.sparkSession
    can_checkpoint = bool(spark.conf.get("spark.checkpoint.dir", None))
    if can_checkpoint:
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    e = edges.select(F.col(node).alias("n"), F.col(token).alias("t")).distinct()
    if can_checkpoint:
        e = e.checkpoint()
    labels = e.select("n").distinct().withColumn("c", F.col("n"))
    while True:
        tok = e.join(labels, "n").groupBy("t").agg(F.min("c").alias("tc"))
        via = e.join(tok, "t").groupBy("n").agg(F.min("tc").alias("vc"))
        step = labels.join(via, "n", "left").select(
            "n", F.least(F.col("c"), F.coalesce(F.col("vc"), F.col("c"))).alias("c"))
        jump = step.join(step.select(F.col("n").alias("c"), F.col("c").alias("cc")), "c", "left")
        new = jump.select("n", F.least(F.col("c"), F.coalesce(F.col("cc"), F.col("c"))).alias("c"))
        new = new.checkpoint() if can_checkpoint else new.cache()
        changed = new.join(labels.withColumnRenamed("c", "old"), "n").filter(F.col("c") != F.col("old"))
        if changed.limit(1).count() == 0:
            return new.select(F.col("n").alias(node), F.col("c").alias("component"))
        labels = new
