"""Intake of raw requests: validation, idempotent retries, numbering, records.

Where the service handled one HTTP request at a time, these operators handle
a table of requests. Generated ids are hashes of natural keys, so a rerun
over the same requests produces the same ids.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.jsontext import is_json_object
from loanlens.functions.time import utc_date
from loanlens.operators.ranking import global_rank
from loanlens.session import reuse

REQUIRED_CASE_KEYS = ("member_id", "loan_type", "loan_amount")

CASE_BODY = T.StructType([
    T.StructField("member_id", T.StringType()),
    T.StructField("loan_type", T.StringType()),
    T.StructField("loan_amount", T.StringType()),
    T.StructField("member_contact", T.StructType([T.StructField("email", T.StringType()),
                                                  T.StructField("phone", T.StringType())])),
    T.StructField("metadata", T.StringType()),
    T.StructField("idempotency_key", T.StringType()),
])

# Case ids: 'CU-', four-digit year, '-', a number of five or more digits.
CASE_ID_PARTS = r"^CU-([0-9]{4})-([0-9]+)$"


def strip_ws(c: Column) -> Column:
    """Text without leading and trailing white space (Unicode, like Python's ``strip``)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def parse_amount(text: Column) -> Column:
    """A finite number, from a JSON number or numeric text (white space and
    exponent allowed, no separators), as decimal(38,9); otherwise null."""
    t = strip_ws(text)
    numeric = t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(numeric, t.try_cast("decimal(38,9)"))


def validate_case_requests(requests: DataFrame) -> DataFrame:
    """Adds the parsed body fields and ``error`` (first failing check, else null)."""
    body = F.col("body")
    r = requests.withColumn("_obj", is_json_object(body)).withColumn(
        "_b", F.when(F.col("_obj"), F.from_json(body, CASE_BODY)))
    r = r.withColumn("_amount", parse_amount(F.col("_b.loan_amount")))
    missing: Column = F.lit(None).cast("string")
    for key in reversed(REQUIRED_CASE_KEYS):
        missing = F.when(F.col(f"_b.{key}").isNull(), F.lit(f"Missing required field: {key}")).otherwise(missing)
    error = (F.when(~F.col("_obj"), F.lit("Invalid JSON")).when(missing.isNotNull(), missing)
             .when(F.col("_amount").isNull(), F.lit("Invalid loan_amount")))
    has_source = F.coalesce(F.array_contains(F.json_object_keys(F.col("_b.metadata")), F.lit("source")), F.lit(False))
    source = F.when(has_source, F.get_json_object(F.col("_b.metadata"), "$.source")).otherwise(F.lit("api"))
    return r.select(*requests.columns, error.alias("error"),
                    F.col("_b.member_id").alias("member_id"), F.col("_b.loan_type").alias("loan_type"),
                    F.col("_amount").alias("loan_amount"), F.col("_b.idempotency_key").alias("idempotency_key"),
                    F.col("_b.member_contact.email").alias("member_contact_email"),
                    F.col("_b.member_contact.phone").alias("member_contact_phone"),
                    source.alias("source_channel"),
                    F.coalesce(F.col("_b.metadata"), F.lit("{}")).alias("metadata"))


def first_per_key(df: DataFrame, key: str, order: list[str], out: str) -> DataFrame:
    """Adds ``out`` = the ``request_id`` of the first row per non-null ``key``.

    A partial ``min`` over an ordering struct, so a retried key with many
    requests still folds map-side; rows with a null key get null and stay out
    of the join, where they would all meet in one partition.
    """
    firsts = (df.filter(F.col(key).isNotNull()).groupBy(key)
              .agg(F.min(F.struct(*[F.col(c) for c in order])).alias("_first"))
              .select(key, F.col("_first.request_id").alias(out)))
    keyed = df.filter(F.col(key).isNotNull()).join(firsts, key, "left").select(*df.columns, out)
    return keyed.unionByName(df.filter(F.col(key).isNull()).withColumn(out, F.lit(None).cast(firsts.schema[out].dataType)))


def existing_case_numbers(cases: DataFrame) -> DataFrame:
    """Largest case number per year among stored case ids."""
    parts = cases.select(F.regexp_extract("case_id", CASE_ID_PARTS, 1).alias("y"),
                         F.regexp_extract("case_id", CASE_ID_PARTS, 2).alias("n"))
    parts = parts.filter(F.col("y") != "")
    return parts.groupBy(F.col("y").cast("int").alias("year")).agg(F.max(F.col("n").cast("long")).alias("max_n"))


def number_cases(created: DataFrame, cases: DataFrame, scheme: str = "sequence") -> DataFrame:
    """Adds ``case_id`` = CU-{year}-{n:05d}, continuing each year's largest stored number.

    ``scheme='clock'`` instead takes n = epoch milliseconds mod 100000, the
    service's original numbering (it repeats every 100 seconds; kept for
    compatibility, not recommended).

    Rows are ranked globally by (year, received_at, request_id) with range
    partitioning, not in one window per year (which would put a whole year on
    one task); each year's offset comes from a small per-year count table.
    """
    c = created.withColumn("_year", F.year(utc_date(F.col("received_at"))))
    if scheme == "clock":
        n = F.pmod(F.unix_millis(F.col("received_at")), F.lit(100000))
        return c.withColumn("case_id", F.format_string("CU-%d-%05d", F.col("_year"), n)).drop("_year")
    if scheme != "sequence":
        raise ValueError("scheme must be 'sequence' or 'clock'")
    ranked = global_rank(c, [F.col("_year"), F.col("received_at"), F.col("request_id")], "_g")
    per_year = c.groupBy("_year").agg(F.count(F.lit(1)).alias("_cnt"))
    per_year = per_year.withColumn("_before", F.coalesce(
        F.sum("_cnt").over(Window.orderBy("_year").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    per_year = per_year.join(existing_case_numbers(cases), per_year._year == F.col("year"), "left") \
        .select("_year", "_before", F.coalesce(F.col("max_n"), F.lit(0)).alias("_max"))
    out = ranked.join(F.broadcast(per_year), "_year")
    n = F.col("_g") - F.col("_before") + F.col("_max")
    return out.withColumn("case_id", F.format_string("CU-%d-%05d", F.col("_year"), n)) \
        .drop("_year", "_g", "_before", "_max")


def hex_id(prefix: str, length: int, *parts: Column) -> Column:
    """``prefix`` + the first ``length`` lower-case hex digits of SHA-256 of the parts."""
    return F.concat(F.lit(prefix), F.substring(F.sha2(F.concat_ws("\u001f", *parts), 256), 1, length))


def unique_hex_ids(rows: DataFrame, taken: DataFrame, key: str, prefix: str, length: int,
                   out: str) -> DataFrame:
    """Adds ``out``: a hashed id of ``key`` (unique per row) that clashes neither
    with ``taken`` (column ``out``) nor within ``rows``. A clash re-hashes with
    a round number. Each round flags its clashes in one pass (a semi join with
    the taken ids and a count per id) and is materialised once, so the rounds
    never re-read the taken ids; clashes are rare, so later rounds are tiny."""
    taken_ids = taken.select(out)
    result = None
    pending = rows
    for salt in count():
        cand = pending.withColumn(out, hex_id(prefix, length, F.col(key), F.lit(str(salt))))
        in_batch = cand.groupBy(out).agg(F.count(F.lit(1)).alias("_c"))
        hits = cand.select(out).join(taken_ids, out, "left_semi").distinct().withColumn("_t", F.lit(True))
        flagged = (cand.join(in_batch, out).join(hits, out, "left")
                   .withColumn("_clash", (F.col("_c") > 1) | F.col("_t").isNotNull()).drop("_c", "_t"))
        flagged = reuse(flagged)
        good = flagged.filter(~F.col("_clash")).drop("_clash")
        result = good if result is None else result.unionByName(good)
        bad = flagged.filter(F.col("_clash"))
        if bad.limit(1).count() == 0:
            return result
        taken_ids = taken_ids.unionByName(good.select(out))
        pending = bad.drop(out, "_clash")


def file_extension(filename: Column) -> Column:
    """Text after the last dot, 'pdf' when there is no dot or no name."""
    return F.when(F.coalesce(filename.contains("."), F.lit(False)), F.substring_index(filename, ".", -1)) \
        .otherwise(F.lit("pdf"))
