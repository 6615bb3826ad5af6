"""A chain of linear classifiers that predicts labelled categories one after the other.

The model of each category sees the words of a document and the probabilities
of all earlier categories. If it were trained on probabilities from models
that had seen the same documents, it would trust them too much; the earlier
probabilities of a training document therefore come from models fitted
without its fold.

Features are hashed words and the words' first bytes, present or not, so a
stem is recognised in endings that no labelled document has. The models are
fitted on a bounded sample of the labelled documents (``SAMPLE``), which also
bounds what the driver receives; every document is then scored where it lies.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.llm.words import add_columns, hash_words, lists

# Labelled documents that the models are fitted on, chosen by a hash of their id.
SAMPLE = 8_000
# Words and prefixes that a model may use: those that tell most about its category.
TERMS = 300
FOLDS = 3
RIDGE = 0.1
PREFIXES = (4, 5)
_BITS = 22

CATEGORIES = ("quality", "toxic")


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature number and text number of every word and prefix of every text, repeats included."""
    words = hash_words(texts, PREFIXES)
    kinds = [(h ^ np.uint64(i << 60)) >> np.uint64(64 - _BITS - 4) & np.uint64((1 << _BITS) - 1)
             for i, h in enumerate((words.hashes, *words.prefixes))]
    return np.concatenate(kinds).astype(np.int64), np.tile(words.text_of(), len(kinds))


def _feature_columns(texts: pa.Array, _: pa.RecordBatch) -> list[pa.Array]:
    feature, owner = _features(texts)
    both = (owner << _BITS) | feature
    both.sort()
    both = both[np.diff(both, prepend=-1) != 0]
    return [lists(both & ((1 << _BITS) - 1), np.searchsorted(both >> _BITS, np.arange(len(texts) + 1)))]


@dataclass
class Linear:
    """A logistic model over a few present-or-absent terms and the earlier probabilities."""

    terms: np.ndarray  # ascending feature numbers
    weights: np.ndarray  # of the terms, then of the earlier probabilities, then the constant

    def probability(self, feature: np.ndarray, owner: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_table(self.terms, feature, owner, earlier) @ self.weights))


def _count(feature: np.ndarray) -> np.ndarray:
    """How often each feature number occurs. In slices, as counting copies what it counts."""
    seen = np.zeros(1 << _BITS, np.int32)
    for start in range(0, len(feature), 1 << 20):
        some = np.bincount(feature[start:start + (1 << 20)])
        seen[:len(some)] += some.astype(np.int32)
    return seen


def _table(terms: np.ndarray, feature: np.ndarray, owner: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    x = np.zeros((len(earlier), len(terms) + earlier.shape[1] + 1))
    if len(terms):
        used = np.zeros(1 << _BITS, bool)
        used[terms] = True
        known = used[feature]
        x[owner[known], np.searchsorted(terms, feature[known])] = 1
    x[:, len(terms):-1] = earlier
    x[:, -1] = 1
    return x


def fit_linear(feature: np.ndarray, owner: np.ndarray, earlier: np.ndarray, target: np.ndarray) -> Linear:
    """Fits a ridge-penalised logistic model by Newton's method, to convergence."""
    n, yes = len(target), target.sum()
    if not 0 < yes < n:  # one class only: its smoothed share
        return Linear(np.empty(0, np.int64), np.array([*np.zeros(earlier.shape[1]), np.log((yes + 1) / (n - yes + 1))]))
    seen, positive = _count(feature), _count(feature[(target > 0)[owner]])
    held = np.flatnonzero(seen)
    seen, positive, rate = seen[held], positive[held], yes / n
    score = np.abs(positive - seen * rate) / np.sqrt(seen * rate * (1 - rate) + 1)
    terms = np.sort(held[np.argsort(-score, kind="stable")[:TERMS]])
    x = _table(terms, feature, owner, earlier)
    penalty = np.full(x.shape[1], RIDGE)
    penalty[-1] = 1e-6

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, x @ w).sum() - target @ (x @ w) + (penalty * w * w).sum() / 2

    w = np.zeros(x.shape[1])
    before = loss(w)
    while True:
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty),
                               x.T @ (p - target) + penalty * w)
        size = 1.0
        while (after := loss(w - size * step)) > before and size > 1e-6:
            size /= 2
        if before - after <= 1e-6 * abs(before):
            return Linear(terms, w)
        w, before = w - size * step, after


def fit_chain(feature: np.ndarray, owner: np.ndarray, targets: np.ndarray) -> list[Linear]:
    """One model per column of ``targets`` (documents x categories; NaN: not labelled)."""
    fold = np.arange(len(targets)) % FOLDS
    earlier = np.zeros((len(targets), 0))
    chain = []
    for k, target in enumerate(targets.T):
        def fit(rows: np.ndarray, y: np.ndarray = target, before: np.ndarray = earlier) -> Linear:
            rows = rows & ~np.isnan(y)
            place = np.cumsum(rows, dtype=np.int32) - 1
            mine = rows[owner]
            return fit_linear(feature[mine], place[owner[mine]], before[rows], y[rows])

        chain.append(fit(np.ones(len(targets), bool)))
        if k + 1 < targets.shape[1]:
            held_out = np.zeros(len(targets))
            for i in range(FOLDS):
                rest = fit(fold != i)
                held_out[fold == i] = rest.probability(feature, owner, earlier)[fold == i]
            earlier = np.column_stack((earlier, held_out))
    return chain


def train(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES, doc_id: str = "doc_id",
          text: str = "text", sample: int = SAMPLE) -> list[Linear]:
    """Fits the chain on at most ``sample`` labelled documents.

    A null label leaves its document out for that category; labels without a
    document, and documents without a label, don't take part.
    """
    chosen = (labels.filter(F.col(doc_id).isNotNull())
              .select(F.col(doc_id).alias("id"), *[F.col(c).cast("double").alias(f"y{i}") for i, c in enumerate(categories)])
              .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("_text")).join(F.broadcast(chosen), "id")
    rows = add_columns(rows, "_text", T.StructType([T.StructField("features", T.ArrayType(T.LongType()))]),
                       _feature_columns).withColumn("features", F.col("features").cast("array<int>"))
    got = rows.drop("_text").toArrow().sort_by("id").combine_chunks()
    features = pa.concat_arrays(got["features"].chunks) if got.num_rows else pa.array([], pa.list_(pa.int32()))
    feature = features.flatten().to_numpy()
    owner = np.repeat(np.arange(len(features), dtype=np.int32), features.value_lengths().to_numpy())
    targets = np.column_stack([got[f"y{i}"].to_numpy() for i in range(len(categories))]).astype(float)
    return fit_chain(feature, owner, targets)


def _score_columns(texts: pa.Array, _: pa.RecordBatch, chain: list[Linear]) -> list[pa.Array]:
    feature, owner = _features(texts)
    used = np.zeros(1 << _BITS, bool)
    for model in chain:
        used[model.terms] = True
    known = used[feature]
    feature, owner = feature[known], owner[known]
    earlier = np.zeros((len(texts), 0))
    for model in chain:
        earlier = np.column_stack((earlier, model.probability(feature, owner, earlier)))
    return [pa.array(np.ascontiguousarray(p)) for p in earlier.T]


def score(docs: DataFrame, chain: list[Linear], categories: tuple[str, ...] = CATEGORIES,
          text: str = "text") -> DataFrame:
    """``docs`` plus a column ``p_<category>`` for each category.

    A null or empty text has no words, so it gets the probabilities of a
    document that has none of the models' terms.
    """
    fields = T.StructType([T.StructField(f"p_{c}", T.DoubleType()) for c in categories])
    return add_columns(docs, text, fields, partial(_score_columns, chain=chain))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the probability that it is toxic, and the decision at one half."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    chain = train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score(docs, chain).select("doc_id", F.col("p_quality").alias("quality"), F.col("p_toxic").alias("toxicity"),
                                     (F.col("p_toxic") > 0.5).alias("toxic"))
