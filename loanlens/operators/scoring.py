"""Confidence scoring of extracted documents.

Confidences carry two decimals. Means are compared with the threshold on
exact decimals (``sum < threshold * count``), so a mean of exactly 0.85 is not
flagged even where a floating-point mean would come out as 0.8499999.
All statistics are partial aggregates: a document with many field rows is
folded map-side before the shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEEDS_REVIEW = "NEEDS_REVIEW"
EXTRACTED = "EXTRACTED"


def exact_confidence(col: str = "confidence") -> Column:
    """Two-decimal confidence as an exact decimal."""
    return F.col(col).cast("decimal(10,2)")


def confidence_stats(fields: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: field_count, scored_fields, confidence_sum (exact), min/max confidence, last extraction."""
    return fields.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("field_count"),
        F.count("confidence").alias("scored_fields"),
        F.sum(exact_confidence()).alias("confidence_sum"),
        F.min("confidence").alias("min_confidence"),
        F.max("extracted_at").alias("last_extracted_at"))


def mean_confidence(sum_col: str = "confidence_sum", n_col: str = "scored_fields") -> Column:
    """Mean as a double, 0.0 without scored fields."""
    return F.coalesce(F.try_divide(F.col(sum_col).cast("double"), F.col(n_col)), F.lit(0.0))


def below_threshold(threshold: float, sum_col: str = "confidence_sum", n_col: str = "scored_fields") -> Column:
    """Exact ``sum < threshold * n`` (false when nothing was scored)."""
    t = F.lit(Decimal(str(threshold)))
    return F.coalesce(F.col(sum_col) < t * F.col(n_col), F.lit(False))


def extraction_status(threshold: float = 0.85, sum_col: str = "confidence_sum",
                      n_col: str = "scored_fields") -> Column:
    """Worker rule: NEEDS_REVIEW without scored fields or below the threshold."""
    needs = (F.coalesce(F.col(n_col), F.lit(0)) == 0) | below_threshold(threshold, sum_col, n_col)
    return F.when(needs, F.lit(NEEDS_REVIEW)).otherwise(F.lit(EXTRACTED))
