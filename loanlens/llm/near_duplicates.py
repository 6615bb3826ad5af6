"""Groups documents whose sets of word shingles overlap by 80 % or more.

Signatures come from DartMinHash: hashed darts are thrown at a board on which
each shingle owns a strip as wide as its weight. Darts land in a strip by
chance alone, so two documents that share a shingle see the same darts in it.
Each dart belongs to one coordinate of the signature, which keeps its earliest
dart; two signatures agree in a coordinate with the probability of the
documents' (weighted) Jaccard similarity. A document needs about
``size * log(size)`` darts in all, however many shingles it has.

Signatures are cut into bands. Documents that agree in a whole band meet in a
bucket, pairs from the buckets are checked exactly, and classes are the
connected components of the pairs that pass.

Copies (texts with the same words) are folded into one before any of that, and
a bucket never gives all its pairs as rows unless it is small: a large one links
each member to two hubs, the same ones in all bands, so a template with a million
variants costs some million checks. Members that the hubs leave outside the
bucket's largest class are then compared with all others of the bucket, block
by block.
"""

from __future__ import annotations

from functools import partial
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.llm.words import add_columns, hash_words, lists, mix
from loanlens.operators.graph import connected_components
from loanlens.operators.ranking import global_rank
from loanlens.session import reuse

SHINGLE = 5
SIMILARITY = 0.8
# A pair at the threshold is missed with probability (1 - 0.8 ** 5) ** 25 = 0.00005.
BANDS = 25
ROWS = 5
# Buckets up to this size give all their pairs.
SMALL_BUCKET = 8
# Members of a large bucket are compared in blocks of about so many texts, or bytes of shingles.
BLOCK_ROWS = 2000
BLOCK_BYTES = 8 << 20

# Cumulative probabilities of 0, 1, 2, ... darts in a cell that holds one on average.
_DARTS = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 18)]))


def _unit(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers from 0 up to 1."""
    return (x >> np.uint64(11)) * 2.0**-53


def dart_minhash(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, owners: int, size: int) -> np.ndarray:
    """Signatures (``owners`` x ``size``) of weighted sets.

    Row i has the element ``element[i]`` with weight ``weight[i]`` in the set
    ``owner[i]``. The value of a coordinate is the time of its earliest dart,
    which also identifies the dart. Sets without weight keep infinity.
    """
    first = np.full((owners, size), np.inf)
    total = np.bincount(owner, weights=weight, minlength=owners)
    open_ = total > 0
    until = np.divide(size * (log(size) + 3), total, out=np.zeros(owners), where=open_)
    while open_.any():
        row = np.flatnonzero(open_[owner])
        # The board has cells of weight 1 by time 1; a set looks at those its strips and time reach.
        times = np.ceil(until[owner[row]]).astype(np.int64)
        cells = times * np.ceil(weight[row]).astype(np.int64)
        at = np.repeat(np.arange(len(row)), cells)
        height, time = np.divmod(np.arange(len(at)) - np.repeat(np.cumsum(cells) - cells, cells), times[at])
        cell = mix(element[row][at] + mix((height.astype(np.uint64) << np.uint64(32)) + time.astype(np.uint64)))
        darts = np.searchsorted(_DARTS, _unit(mix(cell)), side="right")
        of = np.repeat(np.arange(len(cell)), darts)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(cell[of] + (nth.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        when = time[of] + _unit(mix(dart + np.uint64(1)))
        row = row[at[of]]
        inside = (height[of] + _unit(mix(dart + np.uint64(2))) < weight[row]) & (when < until[owner[row]])
        np.minimum.at(first.reshape(-1), (owner[row] * size + (dart % np.uint64(size)).astype(np.int64))[inside],
                      when[inside])
        open_ &= np.isinf(first).any(axis=1)  # a coordinate without a dart: play on for twice as long
        until[open_] *= 2
    return first


def _distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, value (44 bits) and count of the distinct values of each owner."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)).astype(np.uint64)
    both, counts = np.unique((owner << np.uint64(44)) | (values >> np.uint64(20)), return_counts=True)
    return (both >> np.uint64(44)).astype(np.int64), both & np.uint64((1 << 44) - 1), counts


def _signature_columns(texts: pa.Array, _: pa.RecordBatch, shingle: int, bands: int, rows: int,
                       counted: bool) -> list[pa.Array]:
    words = hash_words(texts)
    owner, element, counts = _distinct(*words.shingles(shingle))
    weight = counts.astype(float) if counted else np.ones(len(counts))
    first = dart_minhash(owner, element, weight, len(texts), bands * rows).view(np.uint64)
    keys = np.repeat(np.arange(bands, dtype=np.uint64)[None, :], len(texts), axis=0)
    for i in range(rows):
        keys = mix(keys * np.uint64(31) + first[:, i::rows])
    full = words.counts > 0
    ends = np.concatenate(([0], np.cumsum(full * bands)))
    return [pa.array(words.whole().view(np.int64), mask=~full), lists(keys[full].reshape(-1), ends)]


def _set_columns(texts: pa.Array, _: pa.RecordBatch, shingle: int) -> list[pa.Array]:
    owner, element, _counts = _distinct(*hash_words(texts).shingles(shingle))
    ends = np.searchsorted(owner, np.arange(len(texts) + 1))
    small = (element & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return [pa.array([np.sort(small[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())]


def _close_pairs(batches, similarity: float):
    """Keeps the pairs whose shingle sets have at least the wanted Jaccard similarity."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("a_set"), batch.column("b_set"), strict=True):
            x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (x, y))
            least = similarity * max(len(x), len(y))
            both = len(np.intersect1d(x, y)) if min(len(x), len(y)) >= least else 0
            keep.append(both >= similarity * (len(x) + len(y) - both) and both > 0)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(
            pa.array(keep, pa.bool_()))


def _shared(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``x`` has in common with each of ``y``."""
    values, at = np.unique(np.concatenate([*x, *y]), return_inverse=True)
    x_of, y_of = (np.repeat(np.arange(len(z)), [len(v) for v in z]) for z in (x, y))
    x_at, y_at = at[:len(x_of)], at[len(x_of):]
    held = np.bincount(y_at, minlength=len(values))
    # Shingles that many sets hold are counted by matrix products, the others one by one.
    often = held * 50 >= len(y)
    column = np.cumsum(often) - 1
    both = np.zeros((len(x), len(y)), np.float32)
    for start in range(0, int(often.sum()), 1024):
        sides = []
        for z, of, place in ((x, x_of, x_at), (y, y_of, y_at)):
            here = often[place] & (column[place] >= start) & (column[place] < start + 1024)
            side = np.zeros((len(z), 1024), np.float32)
            side[of[here], column[place[here]] - start] = 1
            sides.append(side)
        both += sides[0] @ sides[1].T
    first = np.cumsum(held) - held
    holders = y_of[np.argsort(y_at, kind="stable")]
    rare = ~often[x_at] & (held[x_at] > 0)
    x_of, x_at = x_of[rare], x_at[rare]
    for start in range(0, len(x_at), 1 << 16):
        of, place = x_of[start:start + (1 << 16)], x_at[start:start + (1 << 16)]
        n = held[place]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        np.add.at(both, (np.repeat(of, n), holders[np.repeat(first[place], n) + nth]), 1)
    return both


def _links(block: pa.Table, similarity: float) -> pa.Table:
    """Links (a, b) that join the components of all close pairs between a block's two sides."""
    component, first = np.unique(block.column("component").to_numpy(), return_inverse=True)
    sets = [np.frombuffer(v.as_buffer(), np.uint32) for v in block.column("set")]
    side = block.column("outside").to_numpy()
    x, y = np.flatnonzero(side), np.flatnonzero(~side)
    links = []
    if len(x) and len(y):
        both = _shared([sets[i] for i in x], [sets[i] for i in y])
        size = np.array([len(v) for v in sets])
        i, j = np.nonzero((both > 0) & (both >= similarity * (size[x][:, None] + size[y][None, :] - both)))
        links = np.unique(np.stack((first[x[i]], first[y[j]])), axis=1)
    label = np.arange(len(component))
    while len(links):
        least = label.copy()
        np.minimum.at(least, links[0], label[links[1]])
        np.minimum.at(least, links[1], label[links[0]])
        if (least == label).all():
            break
        label = least
    moved = np.flatnonzero(label != np.arange(len(component)))
    kind = block.schema.field("component").type
    return pa.table({"a": pa.array(component[label[moved]]).cast(kind), "b": pa.array(component[moved]).cast(kind)})


def _meetings(reps: DataFrame) -> DataFrame:
    """The members of each bucket of two or more texts, with its size and its two hubs."""
    keys = reps.select("rep", F.explode("bands").alias("key"))
    buckets = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("rep").alias("lo"),
                                      F.max("rep").alias("hi")).filter("n > 1")
    return keys.join(buckets, "key")


def _candidates(met: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of texts that share a bucket; all pairs of small ones, two hubs else."""
    hubs = met.select(F.explode(F.array(F.struct(F.col("lo").alias("a"), F.col("rep").alias("b")),
                                        F.struct(F.col("rep").alias("a"), F.col("hi").alias("b")))).alias("p"))
    small = met.filter(F.col("n").between(4, SMALL_BUCKET)).select("key", "rep")
    pairs = small.select("key", F.col("rep").alias("a")).join(small.select("key", F.col("rep").alias("b")), "key")
    return hubs.select("p.a", "p.b").unionByName(pairs.select("a", "b")).filter("a < b").distinct()


def _components(pairs: DataFrame) -> DataFrame:
    return connected_components(
        pairs.select(F.explode(F.array("a", "b")).alias("node"), F.concat_ws("-", "a", "b").alias("token")))


def _join_large_buckets(met: DataFrame, sets: DataFrame, linked: DataFrame, similarity: float) -> DataFrame:
    """``linked`` (node, component) after all pairs of the large buckets are taken into account.

    Two texts of different components aren't both in the bucket's largest one,
    so it is enough to compare the members outside of that with all.
    """
    known = sets.select("id", F.octet_length("set").alias("bytes")).join(linked, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias("rep"), "bytes", F.coalesce("component", "id").alias("component"))
    members = met.filter(F.col("n") > SMALL_BUCKET).select("key", "rep").join(known, "rep")
    parts = members.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))

    def blocks(n: Column, size: Column) -> Column:
        return F.ceil(F.greatest(n / BLOCK_ROWS, size / BLOCK_BYTES)).cast("int")

    split = reuse(parts.groupBy("key").agg(
        F.max(F.struct("n", "bytes", "component")).alias("main"), F.sum("n").alias("n"), F.sum("bytes").alias("bytes"),
    ).filter("n > main.n").select(
        "key", F.col("main.component").alias("main"), blocks(F.col("n"), F.col("bytes")).alias("ys"),
        blocks(F.col("n") - F.col("main.n"), F.col("bytes") - F.col("main.bytes")).alias("xs")))
    if split.isEmpty():
        return linked

    rows = members.join(split, "key").join(sets.select(F.col("id").alias("rep"), "set"), "rep")
    deal = F.xxhash64("rep")
    outside = rows.filter("component != main").select(
        "key", F.pmod(deal, "xs").cast("int").alias("x"), F.explode(F.sequence(F.lit(0), F.col("ys") - 1)).alias("y"),
        F.lit(True).alias("outside"), "component", "set")
    everyone = rows.select(
        "key", F.explode(F.sequence(F.lit(0), F.col("xs") - 1)).alias("x"), F.pmod(deal, "ys").cast("int").alias("y"),
        F.lit(False).alias("outside"), "component", "set")
    ids = T.StructType([T.StructField(x, linked.schema["component"].dataType) for x in "ab"])

    def links(block: pa.Table) -> pa.Table:
        return _links(block, similarity)

    joined = _components(outside.unionByName(everyone).groupBy("key", "x", "y").applyInArrow(links, ids)).select(
        F.col("node").alias("old"), F.col("component").alias("new"))
    return known.select(F.col("rep").alias("node"), "component").join(
        joined, F.col("component") == F.col("old"), "left").select("node", F.coalesce("new", "component").alias("component"))


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                           similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS,
                           counted: bool = False) -> DataFrame:
    """One row (``doc_id``, ``class_id``) per row of ``docs``; the class id is the smallest id in the class.

    ``counted`` weighs a shingle by how often a document repeats it when
    candidates are sought. Ids are whole numbers. A text of fewer words than a
    shingle is one shingle; a null text or one without words is a class of its
    own, and so is a row without an id, whose class id is null.
    """
    base = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("_text"))
    signed = reuse(add_columns(
        base, "_text", T.StructType([T.StructField("copy", T.LongType()),
                                     T.StructField("bands", T.ArrayType(T.LongType()))]),
        partial(_signature_columns, shingle=shingle, bands=bands, rows=rows, counted=counted)).drop("_text"))
    known = signed.filter("id IS NOT NULL AND copy IS NOT NULL")
    reps = reuse(known.groupBy("copy").agg(F.min("id").alias("rep"), F.first("bands").alias("bands")))
    met = reuse(_meetings(reps))
    pairs = reuse(_candidates(met))

    nodes = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = reuse(add_columns(base.join(nodes, "id"), "_text", T.StructType([T.StructField("set", T.BinaryType())]),
                             partial(_set_columns, shingle=shingle)).drop("_text").dropDuplicates(["id"]))
    a, b = (sets.select(F.col("id").alias(x), F.col("set").alias(f"{x}_set")) for x in "ab")
    ids = T.StructType([T.StructField(x, signed.schema["id"].dataType) for x in "ab"])
    close = pairs.join(b, "b").join(a, "a").mapInArrow(partial(_close_pairs, similarity=similarity), ids)
    linked = _join_large_buckets(met, sets, _components(close), similarity)

    classes = reps.select("copy", "rep").join(linked, F.col("rep") == F.col("node"), "left").select(
        "copy", F.coalesce("component", "rep").alias("class"))
    return signed.select("id", "copy").join(classes, "copy", "left").select(
        F.col("id").alias(doc_id), F.when(F.col("id").isNotNull(), F.coalesce("class", "id")).alias("class_id"))


def keep_one_per_class(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest id of each class, all its columns unchanged. Rows without an id all stay.

    Different texts that share an id are judged each on its own; rows that
    repeat an id and its text count once.
    """
    named, unnamed = docs.filter(F.col(doc_id).isNotNull()), docs.filter(F.col(doc_id).isNull())
    if named.groupBy(F.col(doc_id).alias("id")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").isEmpty():
        first = near_duplicate_classes(named, doc_id, text).filter(F.col(doc_id) == F.col("class_id")).select(doc_id)
        return named.join(first, doc_id, "left_semi").select(docs.columns).unionByName(unnamed)
    # Texts are numbered in the order of their ids.
    rows = named.select(F.struct(*docs.columns).alias("row"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("content"),
                        F.col(text).alias("text"))
    numbers = reuse(global_rank(rows.select("id", "content").distinct(), [F.col("id"), F.col("content")], "number"))
    rows = rows.join(numbers, ["id", "content"])
    first = near_duplicate_classes(rows, "number").filter("number = class_id").select("number").distinct()
    return rows.join(first, "number", "left_semi").dropDuplicates(["number"]).select("row.*").unionByName(unnamed)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the class of near-duplicates it belongs to, named by its smallest document id."""
    return near_duplicate_classes(spark.read.parquet(f"{root}/documents.parquet"))
