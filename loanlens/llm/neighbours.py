"""Finds the nearest vectors of many queries by beam search on pruned neighbour graphs.

The distinct vectors are dealt to shards of bounded size. In each shard a
directed graph is built: a greedy search from the middle of the shard proposes
neighbours for a vector, and pruning keeps a proposal only if no kept one is
clearly closer to it than the vector itself. The edges that remain point in
different directions, near and far, so a search finds its way in few steps.

Queries come in blocks; each block searches every shard, and the best of all
shards are ranked by the exact distance. An index is one row per shard, so it
can be written once and searched often.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.session import reuse

SHARD = 2500
DEGREE = 24
BEAM = 48
SEARCH_BEAM = 160
RELAX = 1.2
BLOCK = 500
# Nodes that a search opens at a time.
OPEN = 4


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of rows a (n, d) to their own candidates b (n, c, d)."""
    apart = b - a[:, None, :]
    return np.einsum("ncd,ncd->nc", apart, apart)


def beam_search(x: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` closest vectors met by each query (numbers, squared distances), closest first; -1 and infinity pad.

    ``graph``: the neighbours of each vector, padded by -1.
    """
    n = len(queries)
    row = np.arange(n)[:, None]
    ids = np.full((n, beam), -1)
    far = np.full((n, beam), np.inf, np.float32)
    ids[:, 0] = start
    far[:, 0] = _distances(queries, x[None, [start]].repeat(n, 0))[:, 0]
    opened = np.zeros((n, beam), bool)
    seen = np.zeros((n, len(x) + 1), bool)  # the last column stands for padding
    seen[:, [start, -1]] = True
    while True:
        waiting = np.where(opened | (ids < 0), np.inf, far)
        pick = np.argpartition(waiting, min(OPEN, beam - 1), axis=1)[:, :OPEN]
        good = np.isfinite(waiting[row, pick])
        live = np.flatnonzero(good.any(axis=1))
        if not len(live):
            return ids, far
        opened[row, pick] |= good
        near = np.where(good[live, :, None], graph[ids[live[:, None], pick[live]]], -1).reshape(len(live), -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[live[:, None], near]] = -1
        seen[live[:, None], near] = True
        reach = np.where(near < 0, np.inf, _distances(queries[live], x[near])).astype(np.float32)
        all_ids, all_far = np.concatenate((ids[live], near), 1), np.concatenate((far[live], reach), 1)
        all_opened = np.concatenate((opened[live], np.zeros(near.shape, bool)), 1)
        best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        mine = np.arange(len(live))[:, None]
        ids[live], far[live], opened[live] = all_ids[mine, best], all_far[mine, best], all_opened[mine, best]
        ids[np.isinf(far)] = -1


def prune(x: np.ndarray, points: np.ndarray, near: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """At most ``degree`` diverse neighbours of each point from its candidates ``near`` (-1 pads)."""
    near = np.sort(np.where(near == points[:, None], -1, near), axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    far = np.where(near < 0, np.inf, _distances(x[points], x[near]))
    order = np.argsort(far, axis=1, kind="stable")[:, :2 * BEAM]
    row = np.arange(len(points))[:, None]
    near, far = near[row, order], far[row, order]
    v = x[near].astype(np.float64)  # vectors that nearly agree cancel out in single precision
    size = np.einsum("ncd,ncd->nc", v, v)
    between = size[:, :, None] + size[:, None, :] - 2 * (v @ v.transpose(0, 2, 1))
    open_ = np.isfinite(far)
    kept = np.full((len(points), degree), -1)
    for i in range(degree):
        any_ = open_.any(axis=1)
        if not any_.any():
            break
        first = open_.argmax(axis=1)
        kept[any_, i] = near[any_, first[any_]]
        open_ &= relax * relax * between[row[:, 0], first] > far
        open_[row[:, 0], first] = False
    return kept


def build_graph(x: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relax: float = RELAX) -> tuple[np.ndarray, int]:
    """The neighbours of each vector of a shard (-1 pads) and where searches start."""
    n = len(x)
    r = np.random.default_rng(0)
    start = int(np.argmin(((x - x.mean(axis=0)) ** 2).sum(axis=1)))
    graph = r.integers(0, n, (n, degree))
    graph[graph == np.arange(n)[:, None]] = -1
    for slack in (1.0, relax):
        for points in np.array_split(r.permutation(n), ceil(n / BLOCK)):
            found, _ = beam_search(x, graph, start, x[points], beam)
            graph[points] = prune(x, points, np.concatenate((found, graph[points]), 1), degree, slack)
            # The way back: each new neighbour gets the point as a candidate.
            back = graph[points]
            source, target = np.repeat(points, degree)[back.reshape(-1) >= 0], back[back >= 0]
            order = np.argsort(target, kind="stable")
            ends, begin, count = np.unique(target[order], return_index=True, return_counts=True)
            offered = np.full((len(ends), min(int(count.max(initial=0)), 2 * BEAM)), -1)
            nth = np.arange(len(order)) - np.repeat(begin, count)
            fits = nth < offered.shape[1]
            offered[np.repeat(np.arange(len(ends)), count)[fits], nth[fits]] = source[order][fits]
            graph[ends] = prune(x, ends, np.concatenate((offered, graph[ends]), 1), degree, slack)
    return attach_lost(x, graph, start, beam), start


def attach_lost(x: np.ndarray, graph: np.ndarray, start: int, beam: int) -> np.ndarray:
    """Adds an edge to each vector that no search could reach, from the closest one that a search finds."""
    while True:
        met, new = np.zeros(len(x) + 1, bool), np.array([start])
        met[-1] = True  # padding
        while len(new):
            met[new] = True
            new = np.unique(graph[new])
            new = new[~met[new]]
        lost = np.flatnonzero(~met[:-1])
        if not len(lost):
            return graph
        host = beam_search(x, graph, start, x[lost], beam)[0][:, 0]
        _, one = np.unique(host, return_index=True)  # one for each host and round; others may hang on to it
        extra = np.full(len(x), -1)
        extra[host[one]] = lost[one]
        graph = np.column_stack((graph, extra))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _build_shard(rows: pa.Table) -> pa.Table:
    x = _matrix(rows["vector"])
    graph, start = build_graph(x.astype(np.float32))
    return pa.table({
        "shard": rows["shard"][:1], "dims": rows["dims"][:1], "start": pa.array([start], pa.int32()),
        "vectors": pa.array([x.tobytes()], pa.binary()), "graph": pa.array([graph.astype(np.int32).tobytes()], pa.binary()),
        "ids": pa.array([rows["ids"].to_pylist()], pa.list_(pa.list_(pa.int64())))})


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: not null or zero, all components finite numbers."""
    fine = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(vector.isNotNull() & fine & F.exists(vector, lambda v: v != 0), F.lit(False))


def build_index(vectors: DataFrame, most: int, vec_id: str = "vec_id", vector: str = "embedding",
                shard: int = SHARD) -> DataFrame:
    """One row per shard of at most about ``shard`` distinct vectors, for searches for up to ``most`` neighbours.

    Equal vectors share a node, which lists the ``most + 1`` smallest of their
    ids; no more can be among the nearest. Vectors of different lengths are
    never compared. Rows without an id or a usable vector take no part.
    """
    rows = vectors.filter(F.col(vec_id).isNotNull() & usable(F.col(vector))).select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).withColumn(
        "nth", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).filter(F.col("nth") <= most + 1)
    points = reuse(rows.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    shards = max(1, ceil(points.count() / shard))
    points = points.select("vector", "ids", F.size("vector").alias("dims"),
                           F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).cast("int").alias("shard"))
    return points.groupBy("dims", "shard").applyInArrow(
        _build_shard, "shard int, dims int, start int, vectors binary, graph binary, ids array<array<bigint>>")


def search_index(index: DataFrame, queries: DataFrame, most: int, vec_id: str = "vec_id",
                 vector: str = "embedding", beam: int = SEARCH_BEAM) -> DataFrame:
    """The ``most`` nearest of each query by Euclidean distance: query_id, rank, vec_id, score.

    A query doesn't find the row with its own id. Ties go to the smaller id.
    """
    asked = queries.filter(F.col(vec_id).isNotNull() & usable(F.col(vector))).select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).distinct()
    index, asked = reuse(index), reuse(asked.withColumn("dims", F.size("vector")))
    blocks = max(1, ceil(asked.count() / BLOCK))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).groupBy("dims", "block").agg(
        F.collect_list(F.struct("id", "vector")).alias("queries"))
    shards = index.select("dims", "shard").distinct()
    pairs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(
        asked.join(shards, "dims"), ["dims", "shard", "block"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = {name: batch.column(name)[i] for name in ("start", "vectors", "graph", "ids", "queries")}
                x = np.frombuffer(one["vectors"].as_buffer()).reshape(-1, batch.column("dims")[i].as_py())
                graph = np.frombuffer(one["graph"].as_buffer(), np.int32).reshape(len(x), -1)
                ask = one["queries"].values
                q = _matrix(ask.field("vector"))
                met, _ = beam_search(x.astype(np.float32), graph, one["start"].as_py(), q.astype(np.float32),
                                     max(beam, most + 1))
                far = np.where(met < 0, np.inf, np.sqrt(_distances(q, x[met])))
                best = np.argsort(far, axis=1, kind="stable")[:, :most + 1 + BEAM // 4]
                row = np.arange(len(q))[:, None]
                good = np.isfinite(far[row, best])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.broadcast_to(ask.field("id").to_numpy()[:, None], best.shape)[good]),
                     one["ids"].values.take(pa.array(met[row, best][good])), pa.array(far[row, best][good])],
                    names=["query_id", "ids", "score"])

    found = pairs.select("dims", "start", "vectors", "graph", "ids", "queries").mapInArrow(
        search, "query_id bigint, ids array<bigint>, score double")
    found = found.select("query_id", F.explode("ids").alias("vec_id"), "score").filter("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth embedding among all others."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return search_index(build_index(vectors, 10), vectors.filter(F.col("vec_id") % 100 == 0), 10)
