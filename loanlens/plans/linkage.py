"""Linked applicants: members sharing contact details or identical files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.graph import connected_components
from loanlens.sources.tables import read_table


def member_tokens(cases: DataFrame, documents: DataFrame) -> DataFrame:
    """(member_id, kind, token) for normalised e-mail, phone (last ten digits)
    and file hashes of the member's cases."""
    email = F.lower(F.regexp_replace(F.col("member_contact_email"), r"(?U)^\s+|\s+$", ""))
    digits = F.regexp_replace(F.col("member_contact_phone"), "[^0-9]", "")
    phone = F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))
    emails = cases.select("member_id", F.lit("email").alias("kind"), email.alias("token")) \
        .filter(F.col("token").isNotNull() & (F.col("token") != ""))
    phones = cases.select("member_id", F.lit("phone").alias("kind"), phone.alias("token")) \
        .filter(F.col("token").isNotNull())
    case_members = cases.select("case_id", "member_id").distinct()
    files = (documents.filter(F.col("file_hash_sha256").isNotNull()).select("case_id", "file_hash_sha256").distinct()
             .join(case_members, "case_id")
             .select("member_id", F.lit("file").alias("kind"), F.col("file_hash_sha256").alias("token")))
    return emails.unionByName(phones).unionByName(files).filter(F.col("member_id").isNotNull()).distinct()


def linked_groups(cases: DataFrame, documents: DataFrame) -> DataFrame:
    tokens = member_tokens(cases, documents)
    shared = (tokens.groupBy("kind", "token").agg(F.countDistinct("member_id").alias("_m"))
              .filter(F.col("_m") >= 2).drop("_m"))
    links = tokens.join(shared, ["kind", "token"], "left_semi")
    edges = links.select(F.col("member_id").alias("node"), F.concat_ws(":", "kind", "token").alias("token"))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    reasons = links.groupBy("member_id").agg(F.array_sort(F.collect_set("kind")).alias("reasons"))
    out = (comp.join(sizes, "component").filter(F.col("group_size") >= 2)
           .withColumnRenamed("node", "member_id").join(reasons, "member_id", "left"))
    return out.select("member_id", F.col("component").alias("group_id"), "group_size", "reasons")


def linked_applicant_groups(spark: SparkSession, root: str) -> DataFrame:
    """Members linked through shared e-mail, phone or uploaded file, grouped
    transitively: one person or ring applying under several member ids."""
    return linked_groups(read_table(spark, root, "loan_cases"), read_table(spark, root, "case_documents"))
