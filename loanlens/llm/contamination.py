"""Finds passages of benchmark items inside training documents.

A benchmark item leaks where a document repeats one of its windows: ``span``
consecutive words (an item of fewer words is one window of them all). The
search is winnowing:

1. Each text keeps the smallest hash of every ``span - gram + 1`` consecutive
   grams of ``gram`` words. Two texts that share ``span`` words share all the
   grams in them, so they keep the same smallest one: no shared window is missed.
2. The kept hashes of documents and items are joined. Only the items' side is
   small, and Spark broadcasts it only where its size allows.
3. A shared gram is a hint, not yet a window. Each document that has hints
   gets the windows of the hinted items, and the hits are extended to every
   occurrence of a whole window.

Items shorter than ``span`` are found by hashes of runs of exactly their length.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.llm.words import Words, add_columns, hash_words, lists

SPAN = 13
GRAM = 8

_HASHES = T.ArrayType(T.LongType())


def winnow(words: Words, span: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest of every ``span - gram + 1`` consecutive gram hashes, each run once, and their text."""
    grams, offsets = words.grams(gram)
    width = span - gram + 1
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    if not counts.sum():
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    least = grams[:len(grams) - width + 1]
    for i in range(1, width):
        least = np.minimum(least, grams[i:len(grams) - width + 1 + i])
    text = np.repeat(np.arange(len(counts)), counts)
    begin = np.concatenate(([0], np.cumsum(counts)))[:-1]
    least = least[np.arange(len(text)) + np.repeat(offsets[:-1] - begin, counts)]
    new = np.concatenate(([True], (least[1:] != least[:-1]) | (text[1:] != text[:-1])))
    return least[new], text[new]


def _fingerprints(words: Words, span: int, gram: int, short: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed hashes plus all runs of the ``short`` lengths, as values and offsets by text."""
    parts = [winnow(words, span, gram)]
    for size in short:
        grams, offsets = words.grams(size)
        parts.append((grams, words.text_of(np.diff(offsets))))
    values, text = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(text, kind="stable")
    return values[order], np.searchsorted(text[order], np.arange(len(words.counts) + 1))


def _item_columns(texts: pa.Array, _: pa.RecordBatch, span: int, gram: int) -> list[pa.Array]:
    words = hash_words(texts)
    counts = words.counts
    windows, offsets = words.shingles(span)
    prints, at = _fingerprints(words, span, gram, [])
    # A short item is looked up by its only window.
    kept = [windows[offsets[i]:offsets[i + 1]] if counts[i] < span else prints[at[i]:at[i + 1]]
            for i in range(len(counts))]
    ends = np.cumsum([0, *map(len, kept)])
    return [pa.array(counts, pa.int64()), lists(windows, offsets),
            lists(np.concatenate(kept) if kept else np.empty(0, np.uint64), ends)]


def _document_columns(texts: pa.Array, _: pa.RecordBatch, span: int, gram: int, short: list[int]) -> list[pa.Array]:
    return [lists(*_fingerprints(hash_words(texts), span, gram, short))]


def _hit_columns(texts: pa.Array, rows: pa.RecordBatch, span: int, short: list[int]) -> list[pa.Array]:
    """Extends hints: which words lie in a window, and which items have windows here."""
    words = hash_words(texts)
    hints = rows.column(rows.schema.get_field_index("_hints"))
    n_hit, found = np.zeros(len(texts), np.int64), [[] for _ in range(len(texts))]
    sizes = [*short, span]
    grams = {size: words.grams(size) for size in sizes} if hints.null_count < len(hints) else {}
    for i in np.flatnonzero(hints.is_valid().to_numpy(zero_copy_only=False)):
        hinted = hints[i].values
        windows = hinted.field("windows")
        wanted = windows.flatten().to_numpy().view(np.uint64)
        owner = np.repeat(np.arange(len(windows)), np.diff(windows.offsets.to_numpy()))
        here = np.zeros(len(wanted), bool)
        edges = np.zeros(int(words.counts[i]) + 1, np.int64)
        for size in sizes:
            own = grams[size][0][grams[size][1][i]:grams[size][1][i + 1]]
            at = np.flatnonzero(np.isin(own, wanted))
            here |= np.isin(wanted, own)
            np.add.at(edges, at, 1)
            np.add.at(edges, at + size, -1)
        n_hit[i] = np.count_nonzero(np.cumsum(edges))
        found[i] = sorted(set(hinted.field("item").take(pa.array(np.unique(owner[here]))).to_pylist()))
    return [pa.array(words.counts, pa.int64()), pa.array(n_hit), pa.array(found, pa.list_(pa.string()))]


def find_contamination(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """``docs`` plus ``n_words``, ``n_hit`` (words inside an occurring window) and ``items``.

    ``items`` lists the ids, as text in ascending order, of the items that have
    a window in the document. A null or empty document has no words and no
    hits. Items without words or without an id never match; rows that repeat
    an item id count as one item. Every row of ``docs`` gives one row, copies
    included; columns of ``docs`` that have the names of new ones are replaced.
    """
    bench = items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).cast("string").alias("_text"))
    bench = add_columns(
        bench.filter("item IS NOT NULL"), "_text",
        T.StructType([T.StructField("words", T.LongType()), T.StructField("windows", _HASHES),
                      T.StructField("prints", _HASHES)]),
        partial(_item_columns, span=span, gram=gram)).filter("words > 0").drop("_text")
    # At most span - 1 different lengths.
    short = sorted(r["words"] for r in bench.filter(F.col("words") < span).select("words").distinct().collect())

    key = F.xxhash64(F.col(text))
    prints = add_columns(docs.select(key.alias("_key"), F.col(text).alias("_text")), "_text",
                         T.StructType([T.StructField("prints", _HASHES)]),
                         partial(_document_columns, span=span, gram=gram, short=short))
    hints = (prints.select("_key", F.explode("prints").alias("print"))
             .join(bench.select(F.explode("prints").alias("print"), "item").distinct(), "print")
             .select("_key", "item").distinct())
    # Grouped by text, so a document gets no more windows than items share a gram with it.
    hints = (hints.join(bench.select("item", "windows"), "item").groupBy("_key")
             .agg(F.collect_list(F.struct("item", "windows")).alias("_hints")))
    names = ("n_words", "n_hit", "items")
    rows = docs.drop(*names, "_key", "_hints").withColumn("_key", key).join(hints, "_key", "left").drop("_key")
    return add_columns(
        rows, text, T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
                                  T.StructField("items", T.ArrayType(T.StringType()))]),
        partial(_hit_columns, span=span, short=short)).drop("_hints")


def is_contaminated() -> F.Column:
    """A document is contaminated if at least a twentieth of its words lie in benchmark windows."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, the words inside benchmark windows, and the items found."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
