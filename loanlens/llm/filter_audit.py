"""Shows how quality filters interact, for every order in which they could run.

What a filter removes depends on the filters before it. A document leaves at
the smallest position among the filters that it fails, so the steps of all
documents in all orders are one min-plus product: masks (0 where a document
fails a filter, infinite elsewhere) times the filters' positions in each order.

Documents that fail the same filters share their fate. They are counted first,
so the matrices have at most one row per set of filters, whatever the corpus holds.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.session import reuse

# Orders grow as the factorial of the filters: seven have 5,040.
MOST_FILTERS = 7


def removal_steps(fails: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The step (from 0) at which each row of ``fails`` (rows, filters) leaves in each order; the number of filters if it stays.

    ``positions`` (filters, orders) holds where each filter stands in each order.
    """
    never = len(positions)
    masks = np.where(fails, 0, never)
    return (masks[:, :, None] + positions[None]).min(axis=1).clip(max=never)


def _audit_part(rows: pa.Table, filters: list[str], lost: list[str]) -> pa.Table:
    """All orders and steps of one part, from its number of documents by the filters that they fail."""
    n = len(filters)
    orders = np.array(list(permutations(range(n))))
    fails = np.column_stack([rows[f].to_numpy() for f in filters]).astype(bool)
    weights = np.column_stack([rows[c].to_numpy() for c in ("documents", *lost)])
    steps = removal_steps(fails, np.argsort(orders, axis=1).T)
    left = np.zeros((len(orders), n + 1, weights.shape[1]), np.int64)
    np.add.at(left, (np.arange(len(orders))[None, :], steps), weights[:, None, :])
    removed = left[:, :n, 0]
    # Who fails a filter leaves there or has left before.
    failing = weights[:, 0] @ fails
    alone = weights[:, 0] @ (fails & (fails.sum(axis=1) == 1)[:, None])
    shapley = np.zeros(n, np.int64)
    np.add.at(shapley, orders, removed)
    columns = {
        "part": np.repeat(rows["part"][0].as_py(), orders.size),
        "filter_order": np.repeat(["".join(filters[f] for f in order) for order in orders], n),
        "step": np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders)),
        "kept": weights[:, 0].sum() - removed.cumsum(axis=1), "removed": removed, "redundant": failing[orders] - removed,
        "unique_fails": alone[orders], **{f"{c}_lost": left[:, :n, i + 1] for i, c in enumerate(lost)},
        "shapley": shapley[orders]}
    return pa.table({name: pa.array(np.ravel(values)) for name, values in columns.items()})


def audit_filters(docs: DataFrame, filters: list[str], lost: list[str], part: str) -> DataFrame:
    """One row per part, order of the filters and step, zeros included.

    ``filters`` names boolean columns, true for documents that fail (null:
    passes), ``lost`` integer columns whose sums over the removed documents are
    wanted (null: 0). Rows are counted as they come, repeated ones too. A null
    part is the empty string; a part without documents has no rows.

    Result: ``part``, ``filter_order`` (the filters' names, joined), ``step``
    (from 1), then documents ``kept`` after it, ``removed`` by it,
    ``redundant`` (failing it, but removed before), ``unique_fails`` (failing
    no other filter), ``{name}_lost`` for each of ``lost``, and ``shapley``, the
    documents that the step's filter removes in all orders together.
    """
    if not 1 <= len(filters) <= MOST_FILTERS:
        raise ValueError(f"1 to {MOST_FILTERS} filters can be audited, not {len(filters)}")
    rows = docs.select(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in filters], *lost)
    counted = rows.groupBy("part", *filters).agg(
        F.count(F.lit(1)).alias("documents"), *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in lost])
    numbers = ["kept", "removed", "redundant", "unique_fails", *[f"{c}_lost" for c in lost], "shapley"]

    def audit(rows: pa.Table) -> pa.Table:
        return _audit_part(rows, filters, lost)

    return counted.groupBy("part").applyInArrow(
        audit, "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in numbers))


def text_failures(text: Column) -> dict[str, Column]:
    """Filters on a text's own words and characters. ``text`` isn't null."""
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    return {"A": F.size(words) < 100,
            "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 10 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def mark_repeats(docs: DataFrame, doc_id: str, content: str, mark: str) -> DataFrame:
    """Adds ``mark``: true if a row with a smaller id has the same ``content``. Rows without an id are no repeats.

    The smallest ids are joined by id and content, so a content that fills
    much of the table is spread over all tasks.
    """
    firsts = docs.groupBy(content).agg(F.min(doc_id).alias(doc_id)).withColumn(mark, F.lit(False))
    return docs.join(firsts, [content, doc_id], "left").withColumn(mark, F.coalesce(F.col(mark), F.col(doc_id).isNotNull()))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """How five filters interact in each language: too short, repetitive, shouting, marked up, and repeated texts.

    The labels say how many good documents and how many toxic ones each step loses.
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", "lang", F.unhex(F.sha2(text, 256)).alias("content"), *[c.alias(f) for f, c in text_failures(text).items()])
    labels = spark.read.parquet(f"{root}/labels.parquet").groupBy("doc_id").agg(
        *[F.max((F.col(c) == 1).cast("int")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    marked = mark_repeats(reuse(docs), "doc_id", "content", "E").join(labels, "doc_id", "left")
    return audit_filters(marked, list("ABCDE"), ["good", "toxic"], "lang")
