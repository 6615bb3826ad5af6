"""Human corrections from review submissions, applied to extracted fields.

A review carries a list of corrections. An element applies to a field row
when its ``extraction_id`` equals the row's; an element without an
extraction id applies to rows with the review's ``document_id`` and the
element's ``field_name``. The latest applicable element wins, ordered by
``(received_at, request_id, position)``, a total order.

Plan: elements are aggregated per target key first (one partial max per
extraction id and per (document, field)), so the joins onto the large field
table are 1:1 and never fan out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def correction_elements(reviews: DataFrame, valid_only: bool = True) -> DataFrame:
    """One row per list element with its review context and 0-based ``position``."""
    el = reviews.select(
        "request_id", "received_at", F.col("case_id").alias("review_case_id"),
        F.col("document_id").alias("review_document_id"), "reviewer_id",
        F.posexplode("field_corrections").alias("position", "c"))
    el = el.select("request_id", "received_at", "review_case_id", "review_document_id", "reviewer_id",
                   "position", "c.extraction_id", "c.field_name", "c.extracted_value",
                   "c.corrected_value", "c.reason")
    if valid_only:
        el = el.filter(F.col("field_name").isNotNull() & F.col("corrected_value").isNotNull())
    return el


def _payload() -> Column:
    # Ordering fields first: max() of the struct is the latest element.
    return F.struct(F.col("received_at"), F.col("request_id"), F.col("position"),
                    F.col("corrected_value"),
                    F.coalesce(F.col("reviewer_id"), F.lit("anonymous")).alias("reviewer_id"))


def latest_by_extraction(elements: DataFrame) -> DataFrame:
    return (elements.filter(F.col("extraction_id").isNotNull())
            .groupBy("extraction_id").agg(F.max(_payload()).alias("_by_id")))


def latest_by_document_field(elements: DataFrame) -> DataFrame:
    return (elements.filter(F.col("extraction_id").isNull() & F.col("review_document_id").isNotNull())
            .groupBy(F.col("review_document_id").alias("document_id"), "field_name")
            .agg(F.max(_payload()).alias("_by_df")))


def with_corrections(fields: DataFrame, reviews: DataFrame) -> DataFrame:
    """Adds ``correction`` (struct of the winning element, or null) to every field row."""
    el = correction_elements(reviews)
    out = (fields.join(latest_by_extraction(el), "extraction_id", "left")
           .join(latest_by_document_field(el), ["document_id", "field_name"], "left"))
    return out.withColumn("correction", F.greatest(F.col("_by_id"), F.col("_by_df"))).drop("_by_id", "_by_df")


def corrected_flags(fields: DataFrame, reviews: DataFrame) -> DataFrame:
    """Field rows with ``corrected`` (boolean) only: the joins carry keys, no corrections."""
    el = correction_elements(reviews)
    by_id = latest_by_extraction(el).select("extraction_id", F.lit(True).alias("_by_id"))
    by_df = latest_by_document_field(el).select("document_id", "field_name", F.lit(True).alias("_by_df"))
    out = fields.join(by_id, "extraction_id", "left").join(by_df, ["document_id", "field_name"], "left")
    return out.withColumn("corrected", F.col("_by_id").isNotNull() | F.col("_by_df").isNotNull()).drop("_by_id", "_by_df")


def applied_elements(fields: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every (field row, applicable element) pair, for audits of repeated corrections.

    The by-(document, field) side joins distinct field keys first, so a hot
    document is matched once per field name, not once per row pair.
    """
    el = correction_elements(reviews)
    by_id = (el.filter(F.col("extraction_id").isNotNull())
             .join(fields.select("extraction_id", "case_id", F.col("field_name").alias("f_name")),
                   "extraction_id"))
    by_id = by_id.select("extraction_id", "case_id", F.col("f_name").alias("field_row_name"),
                         "request_id", "received_at", "position", "reviewer_id", "corrected_value")
    by_df = (el.filter(F.col("extraction_id").isNull() & F.col("review_document_id").isNotNull())
             .drop("extraction_id")
             .join(fields.select(F.col("document_id").alias("review_document_id"), "field_name",
                                 "extraction_id", "case_id"),
                   ["review_document_id", "field_name"]))
    by_df = by_df.select("extraction_id", "case_id", F.col("field_name").alias("field_row_name"),
                         "request_id", "received_at", "position", "reviewer_id", "corrected_value")
    return by_id.unionByName(by_df)
