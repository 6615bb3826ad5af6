"""JSON-text helpers: tell a JSON object from other text, read typed keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_json_object(text: Column) -> Column:
    """True only for text holding a valid JSON object (false for arrays, scalars, bad text, null).

    The parser stops after the first value and takes single quotes by default;
    as the only element of an array, the text must be strict JSON to its end.
    """
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(alone) == 1) & F.json_object_keys(text).isNotNull(), F.lit(False))


def json_text(text: Column, path: str) -> Column:
    """``get_json_object`` that is null unless the text is a JSON object."""
    return F.when(is_json_object(text), F.get_json_object(text, path))


def parse_object(text: Column, schema: T.StructType) -> Column:
    """``from_json`` that yields null unless the text is a JSON object."""
    return F.when(is_json_object(text), F.from_json(text, schema))


WAREHOUSE_JOB = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("total_bytes_processed", T.LongType()),
    T.StructField("total_slot_ms", T.LongType()),
    T.StructField("creation_time", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
])

UPLOAD_EVENT = T.StructType([
    T.StructField("case_id", T.StringType()),
    T.StructField("document_id", T.StringType()),
    T.StructField("gcs_uri", T.StringType()),
    T.StructField("document_type", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("correlation_id", T.StringType()),
])
