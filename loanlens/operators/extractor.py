"""Field extraction on the executors: pluggable extractors, entity flattening, field rows.

An extractor is a plain function ``(content: bytes, mime_type: str) ->
list[dict]`` returning entities in the layout of ``schemas.ENTITY`` (missing
keys are null), chosen per processor. It runs inside ``mapInPandas`` over Arrow
batches: Spark partitions the documents, and each task calls the extractor for
its rows. A failing document becomes an ``error`` value instead of failing the
task, so one bad file cannot stop a batch. Flattening and field rows are
built-in expressions again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import schemas
from loanlens.operators.intake import hex_id

RESULT_FIELDS = [T.StructField("entities", T.ArrayType(schemas.ENTITY)), T.StructField("error", T.StringType())]

Extractor = Callable[[bytes, str], list[dict]]

# A recognised field in a searchable text: "[q] name: value", q being the confidence in percent.
_FIELD = re.compile(r"\[([0-9]{1,3})\] ([^:]+): (.*)", re.DOTALL)


def searchable_text_extractor(content: bytes, mime_type: str) -> list[dict]:
    """Default extractor, for files that were converted to searchable text: every
    line ``[q] name: value`` is an entity of confidence q/100. Stored media types
    are those of the scans, so they don't count. Other bytes than UTF-8 fail;
    OCR extractors plug in here."""
    found = (_FIELD.fullmatch(line) for line in content.decode("utf-8").split("\n"))
    return [{"type": m[2], "mention_text": m[3], "confidence": int(m[1]) / 100} for m in found if m and int(m[1]) <= 100]


def extract_entities(docs: DataFrame, extractors: dict[str, Extractor], default: str = "form") -> DataFrame:
    """Adds ``entities`` and ``error`` to rows with ``processor``, ``mime_type`` and ``content``.

    The file bytes are dropped from the output, so nothing binary is shuffled
    after extraction.
    """
    keep = [f for f in docs.schema.fields if f.name != "content"]
    schema = T.StructType(keep + RESULT_FIELDS)
    names = [f.name for f in keep]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            entities, errors = [], []
            for content, mime, proc in zip(pdf["content"], pdf["mime_type"], pdf["processor"]):
                fn = extractors.get(proc) or extractors.get(default)
                try:
                    if not content:
                        raise ValueError("no file content")
                    entities.append(fn(bytes(content), mime or "application/octet-stream"))
                    errors.append(None)
                except Exception as exc:  # recorded per document for retry or dead-lettering
                    entities.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            out = pdf[names].copy()
            out["entities"] = entities
            out["error"] = errors
            yield out

    return docs.mapInPandas(run, schema)


def flatten_entities(results: DataFrame) -> DataFrame:
    """One row per entity: position, field name, text, confidence, page of the first
    page reference (0 without one) and that reference's polygon as JSON (else null)."""
    keys = [c for c in results.columns if c not in ("entities", "error")]
    e = results.select(*keys, F.posexplode("entities").alias("entity_index", "e")).filter(F.col("e").isNotNull())
    first = F.try_element_at(F.col("e.page_anchor.page_refs"), F.lit(1))
    corners = F.transform(first["bounding_poly"]["vertices"], lambda v: F.struct(
        F.coalesce(v["x"], F.lit(0)).alias("x"), F.coalesce(v["y"], F.lit(0)).alias("y")))
    polygon = F.when(F.size(corners) > 0, F.to_json(F.struct(corners.alias("vertices"))))
    return e.select(*keys, "entity_index", F.col("e.type").alias("field_name"), F.col("e.mention_text").alias("value"),
                    F.col("e.confidence").alias("confidence"),
                    F.coalesce(first["page"], F.lit(0)).cast("long").alias("page_number"),
                    polygon.alias("bounding_box"))


def build_field_rows(entities: DataFrame, processor_ids: dict[str, str], extracted_at: F.Column) -> DataFrame:
    """``extracted_fields`` rows; the id hashes (document, processor, entity
    position, time), so reprocessing the same result yields the same ids."""
    proc = F.coalesce(F.try_element_at(F.create_map(*[x for k, v in processor_ids.items()
                                                      for x in (F.lit(k), F.lit(v))]), F.col("processor")),
                      F.col("processor"))
    rows = entities.withColumn("extracted_at", extracted_at).withColumn("processor_id", proc)
    return rows.select(
        hex_id("", 32, F.col("document_id"), F.col("processor_id"), F.col("entity_index").cast("string"),
               F.col("extracted_at").cast("string")).alias("extraction_id"),
        "case_id", "document_id", "field_name", F.col("value").cast("string").alias("value"), "confidence",
        "page_number", "bounding_box", "extracted_at", "processor_id", F.lit(False).alias("is_corrected"))
