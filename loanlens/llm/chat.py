"""Renders logged conversations for chat training, each one once and complete.

Chat services log the whole conversation again after every turn, so most logged
conversations are the beginning of a longer one. Each turn gets a hash of all
turns up to it. A conversation whose last hash is also the hash of an inner
turn elsewhere is such a beginning, and an anti-join takes it away; of equal
conversations the one with the smallest id stays.

A conversation may be of any length: turns are range-partitioned by
conversation and turn, hashed within each slice, and each slice starts from the
hashes of the slices before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.session import reuse

# A conversation is one row, unless it has more turns than a row can hold: then it goes on in another one.
PART = 1_000_000
_TURN = ("_role", "_text")


def rolling_hashes(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, _role, _text) plus the number of each turn and the hash of all turns up to it."""
    order = ["conv_id", F.col("turn").asc_nulls_last(), *_TURN]
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = reuse(turns.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id()).withColumn(
        "_at", F.row_number().over(Window.partitionBy("_slice", "conv_id").orderBy(*order[1:]))))

    def before(values: DataFrame, total: dict[str, Column], so_far: dict[str, Column]) -> DataFrame:
        slices = values.groupBy("conv_id", "_slice").agg(*[c.alias(k) for k, c in total.items()])
        w = Window.partitionBy("conv_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
        return slices.select("conv_id", "_slice", *[F.coalesce(c.over(w), F.lit(0)).alias(k) for k, c in so_far.items()])

    counts = before(rows, {"_n": F.count(F.lit(1))}, {"_n": F.sum("_n")})
    rows = rows.join(counts, ["conv_id", "_slice"]).withColumn("position", F.col("_at") + F.col("_n"))
    # Two hashes of 64 bits, so that chance matches stay out of the question for any number of logs.
    rows = reuse(rows.drop("_at", "_n").withColumns(
        {f"_h{i}": F.xxhash64(F.lit(i), "position", *_TURN) for i in range(2)}))
    w = Window.partitionBy("conv_id", "_slice").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    start = before(rows, {f"_s{i}": F.bit_xor(f"_h{i}") for i in range(2)}, {f"_s{i}": F.bit_xor(f"_s{i}") for i in range(2)})
    return rows.join(start, ["conv_id", "_slice"]).select(
        "conv_id", "position", *_TURN,
        *[F.bit_xor(f"_h{i}").over(w).bitwiseXOR(F.col(f"_s{i}")).alias(f"hash{i}") for i in range(2)])


def render_turn(role: Column, text: Column) -> Column:
    """One turn in the template; a marker inside the text is broken up so that it can't end the turn."""
    inner = F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "< |$1| >")
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), inner, F.lit("<|im_end|>\n"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The rendered conversations that are not the beginning of another one.

    ``turns`` has conv_id, turn, role and text. Returns conv_id, part (from 0),
    n_turns and text. Repeated rows count once; turns with the same number are
    put in order of role and text, turns without a number last. A null role is
    ``unknown``, a null text empty. Rows without a conversation id are left out.
    """
    clean = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("_role"),
        F.coalesce("text", F.lit("")).alias("_text")).distinct()
    rows = reuse(rolling_hashes(clean))
    lengths = rows.groupBy("conv_id").agg(F.max("position").alias("n"))
    ends = reuse(rows.drop(*_TURN).join(lengths, "conv_id").withColumn("last", F.col("position") == F.col("n")))
    key = ["position", "hash0", "hash1"]
    whole = ends.filter("last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    kept = whole.join(ends.filter("NOT last").select(*key).distinct(), key, "left_anti").select("conv_id")
    part = F.floor((F.col("position") - 1) / PART).cast("int").alias("part")
    line = F.struct("position", render_turn(F.col("_role"), F.col("_text")).alias("line"))
    return rows.join(kept, "conv_id").groupBy("conv_id", part).agg(
        F.count(F.lit(1)).alias("n_turns"),
        F.array_join(F.transform(F.array_sort(F.collect_list(line)), lambda x: x.line), "").alias("text"))


def chat_training_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every logged conversation that no longer one contains, in the chat template."""
    return maximal_conversations(spark.read.parquet(f"{root}/conversations.parquet"))
