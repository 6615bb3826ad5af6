"""Mixes documents of several sources to target weights.

Every source is to give a share of the words by its weight, but no document may
be repeated more than ``epochs`` times. Sources that would have to repeat more
are clamped there, and what they can't give is shared among the others by
weight, again and again until no source is above its cap (water-filling).

A source then takes each of its documents a whole number of times, and the rest
of its target from its documents in a seeded order: each once more until the
target is full, the last one in part. Sums over slots of that order, and then
over the places in one slot, say where a source's target is full, so no task
sorts a whole source and the documents themselves stay where they are.
"""

from __future__ import annotations

from math import ceil, inf, sqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.operators.ranking import global_rank
from loanlens.session import reuse

WEIGHTS = (5, 2, 1)
EPOCHS = 3
SEED = 17
# Documents stand in the seeded order by a hash of so many bits.
PLACE_BITS = 62
MOST_BROADCAST_BYTES = 8 << 20


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, epochs: float) -> float:
    """The words per unit of weight at which all sources together give as many words as they have.

    ``sources``: one row per source, with ``source_size`` and ``weight``.
    """
    level = 0.0
    cap = epochs * F.col("source_size")
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        r = sources.agg(F.sum("source_size").alias("all"), F.sum(F.when(full, cap)).alias("clamped"),
                        F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if not r["open"]:
            return inf
        # The level only rises, and each rise clamps another source.
        new = (r["all"] - (r["clamped"] or 0)) / r["open"]
        if new <= level * (1 + 1e-12):
            return level
        level = new


def _last_filled(parts: DataFrame, order: str) -> DataFrame:
    """The part of each source that gets the last of its ``_more`` words, which fill the parts in ascending order.

    ``_sum`` is the size of a part; in the result, ``_more`` is what is left for this one.
    """
    before = F.sum("_sum").over(Window.partitionBy("_source").orderBy(order)) - F.col("_sum")
    return parts.withColumn("_more", F.col("_more") - before).filter("_more > 0 AND _more <= _sum")


def mix_sources(docs: DataFrame, size: str, doc_id: str = "doc_id", source: str = "source",
                weights: tuple[float, ...] = WEIGHTS, epochs: int = EPOCHS, seed: int = SEED) -> DataFrame:
    """``docs`` plus ``source_size``, ``target`` (both of its source) and ``taken``, its words in the mix.

    Sources in ascending order, null last, get ``weights`` in turn. ``size``
    names the column with a document's words. Documents without words are
    never taken. Equal rows are told apart by nothing, so which of them is
    taken once more is open; they share what is left for them evenly. Columns of ``docs`` with the
    names of new ones are replaced; ``_source``, ``_place`` and ``_plan`` are dropped.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(size)), 64 - PLACE_BITS)
    docs = docs.drop("source_size", "target", "taken", "_source", "_place", "_plan").withColumns(
        {"_source": F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("null")), "_place": place})
    lean = reuse(docs.select("_source", F.col(source).alias("name"), "_place", F.col(size).alias("_size")))
    sources = lean.groupBy("_source", "name").agg(F.sum("_size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    ranked = global_rank(sources, [F.col("name").asc_nulls_last()])
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = reuse(ranked.withColumn("weight", turn[((F.col("rank") - 1) % len(weights)).cast("int")]))
    level = water_fill(ranked, epochs)
    all_ = ranked.agg(F.sum("n").alias("n"), F.sum(F.octet_length("_source") + 100).alias("bytes")).first()
    # Tables of one row per source are sent to all executors if they are small, and joined by key else.
    small = F.broadcast if (all_["bytes"] or 0) <= MOST_BROADCAST_BYTES else lambda df: df

    cap = F.col("source_size") * float(epochs)
    target = cap if level == inf else F.least(F.col("weight") * level, cap)
    times = F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0)
    plan = ranked.select("_source", "source_size", target.alias("target"), F.floor(times).alias("_whole"),
                         F.round((times - F.floor(times)) * F.col("source_size")).cast("long").alias("_more"))

    slots = max(1, ceil(sqrt(all_["n"] or 0)))  # about as many documents in a slot as slots in the largest source
    lean = lean.withColumn("_slot", F.expr(f"_place div {ceil(2**PLACE_BITS / slots)}"))
    last_slot = _last_filled(lean.groupBy("_source", "_slot").agg(F.sum("_size").alias("_sum"))
                             .join(small(plan.select("_source", "_more")), "_source"), "_slot")
    last = _last_filled(lean.join(small(last_slot.drop("_sum")), ["_source", "_slot"]).groupBy("_source", "_place")
                        .agg(F.sum("_size").alias("_sum"), F.first("_more").alias("_more")), "_place")
    plan = plan.drop("_more").join(last.withColumnRenamed("_place", "_last"), "_source", "left")
    plan = plan.select("_source", F.struct(*plan.columns[1:]).alias("_plan"))

    share = F.col("_plan._more") * F.col(size) / F.col("_plan._sum")  # whole, unless documents share the last place
    part = F.floor(share) + (F.rand(seed) < share - F.floor(share)).cast("long")
    once_more = F.when(F.col("_place") < F.col("_plan._last"), F.col(size)).when(
        F.col("_place") == F.col("_plan._last"), part)
    taken = F.col("_plan._whole") * F.col(size) + F.coalesce(once_more, F.lit(0))
    return docs.join(small(plan), "_source").withColumns(
        {"source_size": F.col("_plan.source_size"), "target": F.col("_plan.target"), "taken": taken.cast("long")}
    ).drop("_source", "_place", "_plan")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    return mix_sources(sized, "size").select("doc_id", "size", "source_size", "target", "taken")
