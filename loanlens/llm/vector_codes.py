"""Compresses vectors to short codes by codebooks for their parts (product quantisation).

Every part of a vector is replaced by the number of the nearest entry in that
part's codebook. Rounds improve the codebooks: each entry moves to the mean of
the parts that it stands for. All arithmetic is on integers, so the result
doesn't depend on how rows are dealt out.

Most parts keep their entry from round to round, and a bound proves it without
comparing all entries: when a part was last compared with all, the distance to
its second-nearest entry was kept with the number of that round. No other entry
can be nearer now than that distance less the longest way that one of them has
come since. The codebooks of all rounds are kept, so this is the true way from
there to here, which is shorter than the sum of the steps in between.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.session import reuse

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Part values that one slice of a batch may hold; the arrays made on the way take some 40 bytes for each.
SLICE_VALUES = 1 << 20

# Beside the whole numbers of a vector: its codes, and the bound of each part with the round it comes from.
_STATE = "x array<int>, code array<int>, bound array<double>, stamp array<int>, far bigint"


def usable(vector: Column) -> Column:
    """True for vectors without null, infinite or undefined components."""
    fine = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(vector.isNotNull() & fine, F.lit(False))


def largest_value(width: int) -> int:
    """Components are held within this, so that squared distances of vectors of ``width`` fit 62 bits."""
    return min(isqrt((1 << 60) // max(width, 1)), (1 << 31) - 1)


def whole_numbers(vector: np.ndarray | list, width: int) -> np.ndarray:
    """``SCALE`` times each component, rounded down."""
    most = largest_value(width)
    return np.clip(np.floor(np.asarray(vector, np.float64) * SCALE), -most, most).astype(np.int32)


def moved_since(history: list[np.ndarray]) -> np.ndarray:
    """By part, round and entry: the longest way that any other entry has come from that round to the last one."""
    way = np.sqrt(((np.stack(history).astype(np.float64) - history[-1]) ** 2).sum(axis=3)).transpose(1, 0, 2)
    others = np.repeat(way[:, :, None, :], way.shape[2], axis=2)
    others[:, :, np.arange(way.shape[2]), np.arange(way.shape[2])] = 0
    return others.max(axis=3)


def assign(x: np.ndarray, code: np.ndarray, bound: np.ndarray, stamp: np.ndarray, history: list[np.ndarray]) -> np.ndarray:
    """Brings ``code``, ``bound`` and ``stamp`` (rows, parts) up to date in place; returns the squared distances.

    ``x``: (rows, parts, width); ``history``: the codebooks of each round so far (parts, entries, width).
    """
    moved, far = moved_since(history), np.empty(code.shape, np.int64)
    for p, entries in enumerate(history[-1]):
        part = x[:, p].astype(np.int64)
        own = ((part - entries[code[:, p]]) ** 2).sum(axis=1)
        gone = moved[p, stamp[:, p], code[:, p]]
        # Room for rounding errors; ties must be compared, as the lower number wins them.
        reach = np.sqrt(own) + 1e-12 * (np.sqrt(own) + np.abs(bound[:, p]) + gone)
        open_ = np.flatnonzero(reach >= bound[:, p] - gone)
        all_ = np.stack([((part[open_] - e) ** 2).sum(axis=1) for e in entries], axis=1)
        best, row = all_.argmin(axis=1), np.arange(len(open_))
        own[open_] = all_[row, best]
        all_[row, best] = np.iinfo(np.int64).max
        code[open_, p], bound[open_, p], stamp[open_, p] = best, np.sqrt(all_.min(axis=1)), len(history) - 1
        far[:, p] = own
    return far


def _lists(values: np.ndarray) -> pa.ListArray:
    flat = np.ascontiguousarray(values.reshape(len(values), -1))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * flat.shape[1], pa.int32()), pa.array(flat.ravel()))


def _matrix(column: pa.Array, parts: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), parts, -1)


def _slices(batches: Iterator[pa.RecordBatch], values: int) -> Iterator[pa.RecordBatch]:
    rows = max(1, SLICE_VALUES // max(values, 1))
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


def _state(row: pa.Array, x: pa.Array, code: np.ndarray, bound: np.ndarray, stamp: np.ndarray, far: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([row, x, _lists(code), _lists(bound), _lists(stamp), pa.array(far)],
                                      ["row", "x", "code", "bound", "stamp", "far"])


def _start(batches: Iterator[pa.RecordBatch], parts: int, width: int) -> Iterator[pa.RecordBatch]:
    """Vectors as whole numbers, padded by zeros, with bounds that prove nothing yet."""
    for batch in _slices(batches, parts * width):
        given = batch.column("x")
        x = np.zeros((len(given), parts * width), np.int32)
        size = np.diff(given.offsets.to_numpy())
        x[np.arange(parts * width) < size[:, None]] = whole_numbers(given.flatten().to_numpy(zero_copy_only=False), parts * width)
        none = np.zeros((len(x), parts), np.int32)
        yield _state(batch.column("row"), _lists(x), none, none - 1.0, none, np.zeros(len(x), np.int64))


def _step(batches: Iterator[pa.RecordBatch], history: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The rows with the codes that the last codebooks give them; ``far`` is their squared distance."""
    parts = len(history[0])
    for batch in _slices(batches, history[0][:, 0].size):
        code, bound, stamp = (_matrix(batch.column(c), parts)[:, :, 0].copy() for c in ("code", "bound", "stamp"))
        far = assign(_matrix(batch.column("x"), parts), code, bound, stamp, history)
        yield _state(batch.column("row"), batch.column("x"), code, bound, stamp, far.sum(axis=1))


def _sums(batches: Iterator[pa.RecordBatch], shape: tuple[int, int, int]) -> Iterator[pa.RecordBatch]:
    """For each entry of the codebooks: how many parts of a task it stands for, and their sum by position."""
    parts, entries, width = shape
    total, count = np.zeros(shape, np.int64), np.zeros((parts, entries), np.int64)
    for batch in _slices(batches, parts * width):
        x, code = _matrix(batch.column("x"), parts), _matrix(batch.column("code"), parts)[:, :, 0]
        for p in range(parts):
            count[p] += np.bincount(code[:, p], minlength=entries)
            np.add.at(total[p], code[:, p], x[:, p])
    used = np.flatnonzero(count.ravel())
    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(used, width)), pa.array(np.tile(np.arange(width), len(used))),
                                      pa.array(total.reshape(-1, width)[used].ravel()),
                                      pa.array(np.repeat(count.ravel()[used], width))], ["entry", "position", "total", "n"])


def _means(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after every entry has moved to the mean of its parts, rounded down."""
    sums = rows.select("x", "code").mapInArrow(
        partial(_sums, shape=books.shape), "entry bigint, position bigint, total bigint, n bigint")
    sums = sums.groupBy("entry", "position").agg(F.sum(F.col("total").cast("decimal(19,0)")).alias("total"), F.sum("n").alias("n"))
    new = books.copy()
    for r in sums.collect():  # one row per number in the codebooks
        new[r["entry"] // books.shape[1], r["entry"] % books.shape[1], r["position"]] = int(r["total"]) // r["n"]
    return new


def encode_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
                   entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``code`` (an entry number per part) and ``error`` in place of the vector, and the codebooks.

    The codebooks (parts, entries, width of a part) hold components times
    ``SCALE``, rounded down; ``error`` is the squared distance on that scale.
    They start as the parts of the vectors with the smallest ids (null ids
    last). Of equally near entries the lowest counts, and entries that stand
    for nothing stay.

    Rows without a usable vector are dropped. Vectors that are shorter than the
    longest one, or don't divide into equal parts, are padded by zeros. Values
    beyond ``largest_value`` are held there. Without any vector, the codebooks
    are empty.
    """
    rest = [F.col(c) for c in vectors.columns if c not in (vector, "code", "error")]
    given = vectors.filter(usable(F.col(vector))).select(F.struct(*rest).alias("row"), F.col(vector).cast("array<double>").alias("x"))
    width = -(-(given.agg(F.max(F.size("x"))).first()[0] or 0) // parts) or 1
    first = given.orderBy(F.col(f"row.{vec_id}").asc_nulls_last(), "x").limit(entries).select("x").collect()
    books = np.zeros((len(first), parts * width), np.int64)
    for book, row in zip(books, first, strict=True):
        book[:len(row["x"])] = whole_numbers(row["x"], parts * width)
    history = [books.reshape(len(first), parts, width).transpose(1, 0, 2)]

    # Rows stay where they lie; those of a lost executor follow again from the table and the codebooks so far.
    schema = T.StructType([given.schema["row"], *T.StructType.fromDDL(_STATE).fields])
    now = given.mapInArrow(partial(_start, parts=parts, width=width), schema)
    last = None
    for _ in range(rounds if first else 0):
        now = now.mapInArrow(partial(_step, history=list(history)), schema).persist(StorageLevel.MEMORY_AND_DISK)
        history.append(_means(now, history[-1]))
        if last:
            last.unpersist()
        last = now
    if first:
        now = now.mapInArrow(partial(_step, history=list(history)), schema)
    done = reuse(now.select("row.*", "code", F.col("far").alias("error")))
    if last:
        last.unpersist()
    return done, history[-1]


def sum_by(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over all rows with an equal ``key``, nulls together; sums beyond 64 bits are held there."""
    most = F.lit((1 << 63) - 1).cast("decimal(38,0)")
    sums = rows.groupBy(F.col(key).alias("_key")).agg(
        F.least(F.sum(F.col(value).cast("decimal(19,0)")).cast("decimal(38,0)"), most).cast("long").alias(name))
    return rows.join(sums, rows[key].eqNullSafe(sums["_key"])).drop(sums["_key"])


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """The code of every embedding, what it loses, and what all embeddings of its label lose."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding", "label")
    codes, books = encode_vectors(vectors)
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return sum_by(codes, "label", "error", "label_error").select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
