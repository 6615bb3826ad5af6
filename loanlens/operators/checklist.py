"""Document checklists: which required types each case has and lacks.

Received types are folded per case with a partial ``collect_set`` (a case with
many files still ships one small set per task), then joined 1:1 to cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions import rules


def received_types(documents: DataFrame) -> DataFrame:
    """Per case_id: sorted distinct document types of its stored documents."""
    return (documents.groupBy("case_id")
            .agg(F.array_sort(F.collect_set("document_type")).alias("documents_received")))


def with_checklist(cases: DataFrame, documents: DataFrame, rules_name: str = "api") -> DataFrame:
    """Adds ``documents_received``, ``missing_documents`` and ``has_missing_docs``."""
    recv = received_types(documents)
    out = cases.join(recv, "case_id", "left")
    out = out.withColumn("documents_received",
                         F.coalesce(F.col("documents_received"), F.array().cast("array<string>")))
    out = out.withColumn("missing_documents",
                         rules.missing_documents(F.col("loan_type"), F.col("documents_received"), rules_name))
    return out.withColumn("has_missing_docs", F.size("missing_documents") > 0)
