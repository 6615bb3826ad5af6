"""Prepares a text corpus for training, stage by stage.

Toxic documents go, one document of each group of near-duplicates stays,
documents that repeat benchmark passages go, personal data is replaced, and
what remains is mixed to the sources' target weights. Every stage is written
before the next one reads it, so a lost executor costs part of one stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.contamination import find_contamination, is_contaminated
from loanlens.llm.mixing import count_words, mix_sources
from loanlens.llm.near_duplicates import keep_one_per_class
from loanlens.llm.pseudonyms import pseudonym_key, pseudonymise
from loanlens.llm.toxicity import score, train
from loanlens.session import checkpoint_root


def pack(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` with all other columns than ``names`` in one, so that no operator's own columns can clash with them."""
    return docs.select(F.struct(*[c for c in docs.columns if c not in names] or [F.lit(None)]).alias("document"), *names)


def unpack(df: DataFrame, columns: list[str], *names: str) -> DataFrame:
    """``columns`` again from what :func:`pack` made of them, followed by all that was added since."""
    added = [c for c in df.columns if c not in ("document", *names)]
    return df.select(*[F.col(c) if c in names else F.col("document").getField(c).alias(c) for c in columns], *added)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the documents that the classifiers don't hold toxic."""
    chain = train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return unpack(score(pack(docs, "text"), chain).filter("p_toxic <= 0.5").select("document", "text"), docs.columns, "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return keep_one_per_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the documents that don't give benchmark items away."""
    found = find_contamination(pack(docs, "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return unpack(found.filter(~is_contaminated()).select("document", "text"), docs.columns, "text")


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces personal data in every text, and corrects the texts' length."""
    made = docs.withColumn("text", pseudonymise(F.col("text"), pseudonym_key(spark)))
    return made.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents in the mix, with ``taken``: the words to take of each, repeats counted.

    ``size``, ``source_size`` and ``target`` tell where that comes from; like
    ``taken``, they replace columns of the same name.
    """
    new = ["size", "source_size", "target", "taken"]
    sized = pack(docs, "doc_id", "source").withColumn("size", count_words(F.col("document.text")))
    mixed = mix_sources(sized, "size").filter("taken > 0")
    return unpack(mixed, docs.drop(*new).columns, "doc_id", "source")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents under ``root``."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
