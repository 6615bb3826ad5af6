"""Proofs for examiners and regulators: complete decision files and audit trails,
verified identities, equal treatment, and whom to notify after a breach.

What must have happened "by then" is decided per case from the earliest time of
each kind of event. These times are plain minima, folded before the shuffle, so
a case with a million events arrives as a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions import rules
from loanlens.functions.jsontext import json_text
from loanlens.functions.time import days_between
from loanlens.operators import status
from loanlens.operators.intake import strip_ws
from loanlens.sources.tables import read_table

OFFICER = "officer-0007@lender.example.com"
LEAST_PROOF = 0.95
# What proves who an applicant is, with the fields that may hold it.
IDENTITY_ITEMS = {"full_name": ["full_name"], "date_of_birth": ["date_of_birth"], "address": ["address"],
                  "id_number": ["license_number", "passport_number"]}


def filled(text: Column) -> Column:
    """True for text that isn't null or blank."""
    return F.coalesce(strip_ws(text) != "", F.lit(False))


def latest_decisions(changes: DataFrame) -> DataFrame:
    """Per case its latest approval or rejection: ``case_id``, ``decision``, ``decided_at``."""
    w = changes.filter((F.col("entity") == "case") & F.col("status").isin(*status.DECISIONS))
    return w.groupBy(F.col("entity_id").alias("case_id")).agg(F.max(status.write_order()).alias("w")).select(
        "case_id", F.col("w.status").alias("decision"), F.col("w.ts").alias("decided_at"))


def decision_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whether each decided case had a complete file when it was decided."""
    decided = latest_decisions(read_table(spark, root, "status_changes"))
    cases = status.distinct_cases(read_table(spark, root, "loan_cases"), ("loan_type",)).join(decided, "case_id")
    docs = read_table(spark, root, "case_documents").groupBy("case_id", "document_id", "document_type").agg(
        F.min("uploaded_at").alias("uploaded_at"))
    types = sorted({t for required in rules.required_lists().values() for t in required} | set(rules.DEFAULT_EXTRA))
    first = F.create_map(*[x for t in types for x in (F.lit(t), F.min(F.when(F.col("document_type") == t, F.col("uploaded_at"))))])
    received = docs.groupBy("case_id").agg(first.alias("first"))
    # Both times are known before the case's decision is looked up.
    done = read_table(spark, root, "extracted_fields").groupBy("document_id").agg(F.min("extracted_at").alias("extracted_at"))
    open_ = docs.groupBy("case_id", "document_id").agg(F.min("uploaded_at").alias("uploaded_at")).join(done, "document_id", "left").join(
        decided.select("case_id", "decided_at"), "case_id")
    late = F.col("extracted_at").isNull() | (F.col("extracted_at") > F.col("decided_at"))
    open_ = open_.filter((F.col("uploaded_at") <= F.col("decided_at")) & late).groupBy("case_id").agg(
        F.count(F.lit(1)).alias("unextracted_documents"))
    reviews = read_table(spark, root, "case_reviews").groupBy("case_id").agg(F.min("received_at").alias("reviewed_at"))
    out = cases.join(received, "case_id", "left").join(open_, "case_id", "left").join(reviews, "case_id", "left")

    def absent(document_type: Column) -> Column:
        return ~F.coalesce(F.try_element_at("first", document_type) <= F.col("decided_at"), F.lit(False))

    out = out.select("case_id", "decision", "decided_at",
                     F.filter(rules.required_documents(F.col("loan_type")), absent).alias("missing_documents"),
                     F.coalesce("unextracted_documents", F.lit(0)).alias("unextracted_documents"),
                     F.coalesce(F.col("reviewed_at") <= F.col("decided_at"), F.lit(False)).alias("reviewed"))
    complete = (F.size("missing_documents") == 0) & (F.col("unextracted_documents") == 0) & F.col("reviewed")
    return out.withColumn("complete", complete)


_DECIDED_SQL = """
d AS (SELECT entity_id AS case_id, arg_max(status, (ts, seq, status)) AS decision, max(ts) AS decided_at
      FROM status_changes WHERE entity = 'case' AND status IN ('APPROVED', 'REJECTED') GROUP BY 1)"""

DECISION_FILE_AUDIT_SQL = f"""
WITH {_DECIDED_SQL},
c AS (SELECT DISTINCT ON (case_id) case_id, loan_type FROM loan_cases ORDER BY case_id, created_at, loan_type),
q AS (SELECT c.case_id, d.decision, d.decided_at, ['drivers_license', 'paystub_recent_2'] || CASE loan_type
        WHEN 'auto' THEN ['bank_statement_30days', 'proof_of_insurance'] WHEN 'personal' THEN ['bank_statement_60days']
        WHEN 'mortgage' THEN ['w2_2years', 'bank_statement_60days', 'tax_returns_2years'] ELSE ['bank_statement_30days'] END AS required
      FROM c JOIN d USING (case_id)),
t AS (SELECT q.case_id, list(DISTINCT document_type) AS types FROM q JOIN case_documents x ON x.case_id = q.case_id
      AND uploaded_at <= decided_at GROUP BY 1),
u AS (SELECT q.case_id, count(DISTINCT document_id) AS n FROM q JOIN case_documents x ON x.case_id = q.case_id AND uploaded_at <= decided_at
      WHERE NOT EXISTS (SELECT 1 FROM extracted_fields e WHERE e.document_id = x.document_id AND e.extracted_at <= q.decided_at) GROUP BY 1),
r AS (SELECT *, list_filter(required, lambda x: NOT list_contains(coalesce(types, []), x)) AS missing_documents, coalesce(n, 0) AS n0,
             EXISTS (SELECT 1 FROM case_reviews v WHERE v.case_id = q.case_id AND v.received_at <= q.decided_at) AS reviewed
      FROM q LEFT JOIN t USING (case_id) LEFT JOIN u USING (case_id))
SELECT case_id, decision, decided_at, missing_documents, n0 AS unextracted_documents, reviewed,
       len(missing_documents) = 0 AND n0 = 0 AND reviewed AS complete FROM r
"""


def identity_verification(spark: SparkSession, root: str) -> DataFrame:
    """Per case whether the applicant's identity is proven, and the items that lack proof.

    A confident extraction from an identity document proves an item, and so does a reviewer's correction of it.
    """
    docs = read_table(spark, root, "case_documents").filter(F.col("document_type").isin(*rules.IDENTITY_DOCUMENT_TYPES)).select(
        "case_id", "document_id").distinct()
    fixed = read_table(spark, root, "case_reviews").select(F.explode("field_corrections").alias("c")).filter(
        filled(F.col("c.corrected_value"))).select("c.extraction_id").distinct().withColumn("fixed", F.lit(True))
    names = [n for fields in IDENTITY_ITEMS.values() for n in fields]
    fields = read_table(spark, root, "extracted_fields").filter(F.col("field_name").isin(*names)).join(
        docs, ["case_id", "document_id"], "left_semi").join(fixed, "extraction_id", "left")
    fields = fields.filter(F.coalesce("fixed", filled(F.col("value")) & (F.col("confidence") > LEAST_PROOF)))
    proven = fields.groupBy("case_id").agg(F.collect_set("field_name").alias("proven"))
    out = read_table(spark, root, "loan_cases").select("case_id").distinct().join(
        docs.select("case_id").distinct().withColumn("shown", F.lit(True)), "case_id", "left").join(proven, "case_id", "left")
    none = F.array().cast("array<string>")
    lacking = F.concat(*[F.when(F.coalesce(F.arrays_overlap("proven", F.array(*map(F.lit, fields))), F.lit(False)), none)
                         .otherwise(F.array(F.lit(item))) for item, fields in IDENTITY_ITEMS.items()])
    outcome = F.when(F.col("shown").isNull(), "no_document").when(F.size("unproven_items") == 0, "verified").otherwise("incomplete")
    return out.withColumn("unproven_items", lacking).select("case_id", outcome.alias("outcome"), "unproven_items")


IDENTITY_VERIFICATION_SQL = r"""
WITH d AS (SELECT DISTINCT case_id, document_id FROM case_documents WHERE document_type IN ('drivers_license', 'passport')),
x AS (SELECT DISTINCT c.extraction_id AS id FROM (SELECT unnest(field_corrections) AS c FROM case_reviews) WHERE regexp_matches(c.corrected_value, '\S')),
p AS (SELECT DISTINCT case_id, CASE WHEN field_name IN ('license_number', 'passport_number') THEN 'id_number' ELSE field_name END AS item
      FROM extracted_fields e JOIN d USING (case_id, document_id)
      WHERE (regexp_matches(value, '\S') AND confidence > 0.95) OR extraction_id IN (SELECT id FROM x WHERE id IS NOT NULL)),
g AS (SELECT case_id, list(item) AS proven FROM p GROUP BY 1),
r AS (SELECT c.case_id, c.case_id IN (SELECT case_id FROM d) AS shown,
             list_filter(['full_name', 'date_of_birth', 'address', 'id_number'], lambda i: NOT list_contains(coalesce(proven, []), i)) AS unproven_items
      FROM (SELECT DISTINCT case_id FROM loan_cases) c LEFT JOIN g USING (case_id))
SELECT case_id, CASE WHEN NOT shown THEN 'no_document' WHEN len(unproven_items) = 0 THEN 'verified' ELSE 'incomplete' END AS outcome, unproven_items FROM r
"""


def fair_lending_review(spark: SparkSession, root: str) -> DataFrame:
    """Approval rate and time to a decision by loan type and the applicant's gender, and
    each rate as a part of the loan type's highest."""
    cases = status.distinct_cases(read_table(spark, root, "loan_cases"), ("loan_type",)).join(
        latest_decisions(read_table(spark, root, "status_changes")), "case_id")
    gender = read_table(spark, root, "extracted_fields").filter((F.col("field_name") == "gender") & filled(F.col("value")))
    gender = gender.groupBy("case_id").agg(F.max_by("value", F.struct("extracted_at", "extraction_id")).alias("gender"))
    rows = cases.join(gender, "case_id", "left").select(
        F.lower(strip_ws(F.col("loan_type"))).alias("loan_type"),
        F.coalesce(F.upper(strip_ws(F.col("gender"))), F.lit("UNKNOWN")).alias("gender"), "decision",
        days_between(F.col("created_at"), F.col("decided_at")).alias("days"))
    groups = rows.groupBy("loan_type", "gender").agg(
        F.count(F.lit(1)).alias("decided"), F.count_if(F.col("decision") == "APPROVED").alias("approved"), F.mean("days").alias("mean_days"))
    groups = groups.withColumn("approval_rate", F.col("approved") / F.col("decided"))
    best = F.max("approval_rate").over(Window.partitionBy("loan_type"))  # one row per group here
    return groups.select("loan_type", "gender", "decided", "approved", "approval_rate", "mean_days",
                         F.try_divide("approval_rate", best).alias("impact_ratio"))


FAIR_LENDING_REVIEW_SQL = rf"""
WITH {_DECIDED_SQL},
c AS (SELECT DISTINCT ON (case_id) case_id, loan_type, created_at FROM loan_cases ORDER BY case_id, created_at, loan_type),
g AS (SELECT case_id, arg_max(value, (extracted_at, extraction_id)) AS gender FROM extracted_fields
      WHERE field_name = 'gender' AND regexp_matches(value, '\S') GROUP BY 1),
s AS (SELECT lower(trim(loan_type)) AS loan_type, coalesce(upper(trim(gender)), 'UNKNOWN') AS gender, count(*) AS decided,
             count_if(decision = 'APPROVED') AS approved, avg((epoch_us(decided_at) - epoch_us(created_at)) / 86400e6) AS mean_days
      FROM c JOIN d USING (case_id) LEFT JOIN g USING (case_id) GROUP BY ALL)
SELECT loan_type, gender, decided, approved, approved / decided AS approval_rate, mean_days,
       (approved / decided) / nullif(max(approved / decided) OVER (PARTITION BY loan_type), 0) AS impact_ratio FROM s
"""


def breach_notice_list(spark: SparkSession, root: str, actor: str = OFFICER) -> DataFrame:
    """The members whose cases ``actor`` touched, how to reach them, and which personal data was exposed since when."""
    exposed = read_table(spark, root, "audit_log").filter((F.col("actor") == actor) & F.col("case_id").isNotNull()).groupBy(
        "case_id").agg(F.min("timestamp").alias("exposed_at"))
    cases = read_table(spark, root, "loan_cases")
    touched = cases.select("member_id", "case_id").distinct().join(exposed, "case_id")
    members = touched.groupBy("member_id").agg(F.count(F.lit(1)).alias("cases"), F.min("exposed_at").alias("first_exposed_at"))
    fields = read_table(spark, root, "extracted_fields").filter(F.col("value").isNotNull()).select("case_id", "field_name").distinct()
    fields = fields.join(touched, "case_id").groupBy("member_id").agg(F.array_sort(F.collect_set("field_name")).alias("exposed_fields"))

    def newest(column: str) -> Column:
        return F.max(F.when(F.col(column).isNotNull(), F.struct("created_at", "case_id", column)))[column]

    contacts = {"email": "member_contact_email", "phone": "member_contact_phone"}
    reach = cases.join(members, "member_id", "left_semi").groupBy("member_id", "created_at", "case_id").agg(
        *[F.min(F.when(filled(F.col(c)), F.col(c))).alias(name) for name, c in contacts.items()])
    reach = reach.groupBy("member_id").agg(*[strip_ws(newest(name)).alias(name) for name in contacts])
    return members.join(reach, "member_id").join(fields, "member_id", "left").select(
        "member_id", "email", "phone", "cases", "first_exposed_at",
        F.coalesce("exposed_fields", F.array().cast("array<string>")).alias("exposed_fields"))


BREACH_NOTICE_LIST_SQL = rf"""
WITH e AS (SELECT case_id, min(timestamp) AS t FROM audit_log WHERE actor = '{OFFICER}' GROUP BY 1),
m AS (SELECT member_id, count(DISTINCT case_id) AS cases, min(t) AS first_exposed_at FROM loan_cases JOIN e USING (case_id) GROUP BY 1),
f AS (SELECT member_id, list_sort(list(DISTINCT field_name)) AS exposed_fields FROM loan_cases JOIN e USING (case_id)
      JOIN extracted_fields x USING (case_id) WHERE x.value IS NOT NULL GROUP BY 1),
a AS (SELECT DISTINCT ON (member_id) member_id, trim(member_contact_email) AS email FROM loan_cases WHERE regexp_matches(member_contact_email, '\S')
      ORDER BY member_id, created_at DESC, case_id DESC, member_contact_email),
p AS (SELECT DISTINCT ON (member_id) member_id, trim(member_contact_phone) AS phone FROM loan_cases WHERE regexp_matches(member_contact_phone, '\S')
      ORDER BY member_id, created_at DESC, case_id DESC, member_contact_phone)
SELECT member_id, email, phone, cases, first_exposed_at, coalesce(exposed_fields, []) AS exposed_fields
FROM m LEFT JOIN f USING (member_id) LEFT JOIN a USING (member_id) LEFT JOIN p USING (member_id)
"""


def audit_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per case, what is stored but has no audit event: its creation, documents and reviews."""
    log = read_table(spark, root, "audit_log").filter(F.col("case_id").isNotNull())
    events = log.groupBy("case_id", "event_type", "event_id").agg(F.lit(1)).groupBy("case_id").agg(
        F.bool_or(F.col("event_type") == "CASE_CREATED").alias("created"), F.count_if(F.col("event_type") == "REVIEW_COMPLETED").alias("logged"))
    logged = log.filter(F.col("event_type") == "DOCUMENT_UPLOADED").select(
        "case_id", json_text(F.col("payload"), "$.document_id").alias("document_id")).distinct()
    docs = read_table(spark, root, "case_documents").select("case_id", "document_id").distinct().join(
        logged, ["case_id", "document_id"], "left_anti")
    docs = docs.groupBy("case_id").agg(F.array_sort(F.collect_list("document_id")).alias("unlogged"))
    reviews = read_table(spark, root, "case_reviews").groupBy("case_id").agg(F.count(F.lit(1)).alias("reviews"))
    out = read_table(spark, root, "loan_cases").select("case_id").distinct()
    for part in (events, docs, reviews):
        out = out.join(part, "case_id", "left")
    gap = F.coalesce("reviews", F.lit(0)) - F.coalesce("logged", F.lit(0))
    out = out.select("case_id", F.coalesce("created", F.lit(False)).alias("creation_logged"),
                     F.coalesce("unlogged", F.array().cast("array<string>")).alias("unlogged_documents"),
                     F.greatest(gap, F.lit(0)).cast("long").alias("unlogged_reviews"))
    return out.withColumn("complete", F.col("creation_logged") & (F.size("unlogged_documents") == 0) & (F.col("unlogged_reviews") == 0))


AUDIT_COMPLETENESS_SQL = """
WITH l AS (SELECT DISTINCT case_id, json_extract_string(payload, '$.document_id') AS document_id FROM audit_log
           WHERE event_type = 'DOCUMENT_UPLOADED' AND json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT'),
d AS (SELECT case_id, list_sort(list(DISTINCT document_id)) AS unlogged FROM case_documents x
      WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.case_id = x.case_id AND l.document_id = x.document_id) GROUP BY 1),
e AS (SELECT case_id, bool_or(event_type = 'CASE_CREATED') AS created, count(DISTINCT event_id) FILTER (event_type = 'REVIEW_COMPLETED') AS logged
      FROM audit_log GROUP BY 1),
v AS (SELECT case_id, count(*) AS reviews FROM case_reviews GROUP BY 1),
r AS (SELECT case_id, coalesce(created, false) AS creation_logged, coalesce(unlogged, []) AS unlogged_documents,
             greatest(coalesce(reviews, 0) - coalesce(logged, 0), 0) AS unlogged_reviews
      FROM (SELECT DISTINCT case_id FROM loan_cases) LEFT JOIN e USING (case_id) LEFT JOIN d USING (case_id) LEFT JOIN v USING (case_id))
SELECT *, creation_logged AND len(unlogged_documents) = 0 AND unlogged_reviews = 0 AS complete FROM r
"""
