"""Business rules as data: required documents, display names and routing.

Rules are map literals, so they travel with the plan (no join, no shuffle)
and are looked up with ``try_element_at`` plus a default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every checklist starts with these two types.
BASE_DOCUMENTS = ["drivers_license", "paystub_recent_2"]

# Extra required documents per exact loan type, for the case API ("api")
# and the chat helper ("chat"); unknown types use DEFAULT_EXTRA.
EXTRA_DOCUMENTS = {
    "api": {
        "auto": ["bank_statement_30days", "proof_of_insurance"],
        "personal": ["bank_statement_60days"],
        "mortgage": ["w2_2years", "bank_statement_60days", "tax_returns_2years"],
    },
    "chat": {
        "auto": ["bank_statement_30days"],
        "personal": ["bank_statement_60days"],
        "mortgage": ["w2_2years", "bank_statement_60days", "tax_returns_2years"],
    },
}
DEFAULT_EXTRA = ["bank_statement_30days"]

# Customer-facing names of the known document types.
DISPLAY_NAMES = {
    "drivers_license": "Driver's License",
    "paystub_recent_2": "Recent Paystubs (2 most recent)",
    "bank_statement_30days": "Bank Statement (last 30 days)",
    "bank_statement_60days": "Bank Statement (last 60 days)",
    "w2_2years": "W-2 Forms (last 2 years)",
    "tax_returns_2years": "Tax Returns (last 2 years)",
    "proof_of_insurance": "Proof of Insurance",
}

# Document types sent to the identity processor; all others go to the form processor.
IDENTITY_DOCUMENT_TYPES = ["drivers_license", "passport"]


def required_lists(rules: str = "api") -> dict[str, list[str]]:
    """Full ordered checklist per known loan type."""
    if rules not in EXTRA_DOCUMENTS:
        raise ValueError(f"unknown rule set {rules!r}; expected one of {sorted(EXTRA_DOCUMENTS)}")
    return {t: BASE_DOCUMENTS + extra for t, extra in EXTRA_DOCUMENTS[rules].items()}


def _str_array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def map_literal(mapping: dict[str, Column | str]) -> Column:
    parts: list[Column] = []
    for k, v in mapping.items():
        parts += [F.lit(k), v if isinstance(v, Column) else F.lit(v)]
    return F.create_map(*parts)


def required_documents(loan_type: Column, rules: str = "api") -> Column:
    """Ordered array of required document types for an exact loan type."""
    lists = required_lists(rules)
    table = map_literal({t: _str_array(v) for t, v in lists.items()})
    return F.coalesce(F.try_element_at(table, loan_type),
                      _str_array(BASE_DOCUMENTS + DEFAULT_EXTRA))


def missing_documents(loan_type: Column, received: Column, rules: str = "api") -> Column:
    """Required types not in ``received``, in checklist order (exact match)."""
    return F.array_except(required_documents(loan_type, rules),
                          F.coalesce(received, F.array().cast("array<string>")))


def title_words(text: Column) -> Column:
    """Python ``str.title``: a letter after a non-letter (or at the start) is
    upper-cased, every other letter lower-cased. Letter runs are found with a
    Unicode-aware pattern and capitalised one by one."""
    parts = F.regexp_extract_all(text, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cap = F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                                F.lower(F.substring(p, 2, 1 << 30))))
    return F.array_join(cap, "")


def display_name(document_type: Column) -> Column:
    """Display name: fixed label for known types, else underscores to spaces, title case."""
    fixed = F.try_element_at(map_literal(DISPLAY_NAMES), document_type)
    return F.coalesce(fixed, title_words(F.regexp_replace(document_type, "_", " ")))


def processor_for(document_type: Column) -> Column:
    return F.when(document_type.isin(*IDENTITY_DOCUMENT_TYPES), F.lit("identity")).otherwise(F.lit("form"))
