"""Correction-risk model: which extracted fields will a reviewer correct?

A logistic regression (Spark ML, distributed training) over features known at
extraction time: confidence (as a value, a 0.05-wide band and a missing
flag), field name, processor, page number and document type. Labels come
from past reviews; rows whose extraction id ends in 0, 1 or 2 are held out
and scored.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import corrections, status
from loanlens.sources.tables import read_table

CATEGORICAL = ("field_name", "processor_id", "document_type", "band")
ROWS_PER_TASK = 1_000_000


def labelled_fields(fields: DataFrame, documents: DataFrame, reviews: DataFrame) -> DataFrame:
    """Field rows of reviewed cases with features and ``label`` (1.0 if corrected)."""
    reviewed = reviews.filter(F.col("case_id").isNotNull()).select("case_id").distinct()
    f = fields.join(reviewed, "case_id", "left_semi")
    f = corrections.corrected_flags(f, reviews)
    docs = status.distinct_documents(documents, ("document_type",)).select("document_id", "document_type")
    f = f.join(docs, "document_id", "left")
    conf = F.col("confidence")
    return f.select(
        "extraction_id", F.col("corrected").cast("double").alias("label"),
        F.coalesce(conf, F.lit(0.0)).alias("conf"), conf.isNull().cast("double").alias("conf_missing"),
        F.coalesce(F.floor(conf * 20).cast("string"), F.lit("none")).alias("band"),
        F.coalesce(F.col("page_number"), F.lit(0)).cast("double").alias("page"),
        *[F.coalesce(F.col(c), F.lit("none")).alias(c) for c in ("field_name", "processor_id", "document_type")])


def is_test_row() -> F.Column:
    return F.substring(F.col("extraction_id"), -1, 1).isin("0", "1", "2")


def correction_pipeline() -> Pipeline:
    # One indexer for all categorical columns: a single pass over the training rows.
    idx = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_i" for c in CATEGORICAL], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=["conf", "conf_missing", "page", *[f"{c}_v" for c in CATEGORICAL]],
                          outputCol="features")
    # The tolerance ends the training; the bound on iterations is far beyond what it takes.
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=10_000, tol=1e-6)
    return Pipeline(stages=[idx, ohe, vec, lr])


def in_few_partitions(train: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The persisted rows in one partition per core, or more where these would exceed ``rows_per_task``.

    Each of the optimiser's many passes reports back to Spark's driver once per
    partition. The joins leave as many partitions as they shuffle into, most of them small.
    """
    cores = train.sparkSession.sparkContext.defaultParallelism
    return train.coalesce(max(cores, math.ceil(train.count() / rows_per_task)))


def correction_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Correction probability of every held-out field row of reviewed cases."""
    data = labelled_fields(read_table(spark, root, "extracted_fields"), read_table(spark, root, "case_documents"),
                           read_table(spark, root, "case_reviews"))
    # The indexers and the optimiser each pass over the training rows: keep them in memory while fitting.
    train = data.filter(~is_test_row()).persist()
    model = correction_pipeline().fit(in_few_partitions(train))
    train.unpersist()
    scored = model.transform(data.filter(is_test_row()))
    return scored.select("extraction_id", vector_to_array("probability")[1].alias("probability"))
