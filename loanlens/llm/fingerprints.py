"""Fingerprints of texts that tell how much two of them share.

A text's shingles, runs of five words, are hashed, and the ``SIZE`` smallest
hashes are its fingerprint. The smallest hashes of two texts together are a
fair sample of all their shingles, so the part of them that both fingerprints
hold estimates the texts' resemblance, and the largest one the number of
shingles. Fingerprints of parts merge into that of the whole, be it a long
text, a source or the corpus. All is done by column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 128
SHINGLE = 5
# A word is a run of letters, digits and characters outside ASCII; case doesn't count.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Hashes have so many bits: 128 of them still tell a corpus of 10^12 shingles.
BITS = 48


def fingerprint(text: Column, size: int = SIZE, shingle: int = SHINGLE) -> Column:
    """The ``size`` smallest shingle hashes in ascending order.

    A text of fewer words than a shingle, but not none, is one shingle. Null
    and texts without words have an empty fingerprint. The whole text counts,
    whatever its length.
    """
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))

    def hashes(w: Column) -> Column:
        # Looked up in place: slices would copy every word five times.
        long = F.transform(F.sequence(F.lit(0), F.size(w) - shingle),
                           lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(shingle)]))
        return F.when(F.size(w) >= shingle, long).when(F.size(w) > 0, F.array(F.xxhash64(w)))

    # transform() binds the words to a name, so they are found once.
    all_ = F.transform(F.array(words), hashes)[0]
    short = F.transform(all_, lambda h: F.shiftrightunsigned(h, 64 - BITS))
    return F.coalesce(F.slice(F.sort_array(F.array_distinct(short)), 1, size), F.array().cast("array<bigint>"))


def _sample(a: Column, b: Column, size: int) -> Column:
    """The smallest hashes of two fingerprints together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """The estimated part of all shingles of two texts that both hold; 1 for two empty fingerprints."""
    sample = _sample(a, b, size)
    shared = F.size(F.array_intersect(F.array_intersect(sample, a), b))
    return F.when(F.size(sample) == 0, 1.0).otherwise(shared / F.size(sample))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """The estimated part of the shingles of ``a`` that ``b`` holds too; 1 if ``a`` is empty.

    Null if the sample of both happens to hold none of ``a``, which is then far smaller than ``b``.
    """
    own = F.array_intersect(_sample(a, b, size), a)
    return F.when(F.size(a) == 0, 1.0).when(F.size(own) > 0, F.size(F.array_intersect(own, b)) / F.size(own))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """The estimated number of different shingles; exact if the fingerprint isn't full."""
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(
        F.lit((size - 1) * float(1 << BITS)) / F.element_at(a, -1))


def merge_fingerprints(parts: DataFrame, by: list[str], column: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """The fingerprint of each group of ``parts``: columns ``by`` and ``column``. Null keys form groups of their own.

    Every task first reduces a group to its smallest hashes, so a group may hold most of the rows.
    """
    hashes = parts.select(*by, F.explode_outer(column).alias("_hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.col("_hash").asc_nulls_last()))
    least = hashes.withColumn("_rank", rank).filter(F.col("_rank") <= size)
    return least.groupBy(*by).agg(F.sort_array(F.collect_list("_hash")).alias(column))


def as_text(a: Column) -> Column:
    """A fingerprint as a string of hexadecimal digits, 12 for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lower(F.lpad(F.hex(h), BITS // 4, "0"))), "")
