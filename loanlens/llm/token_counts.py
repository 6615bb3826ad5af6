"""Counts the tokens of each document under a unigram vocabulary.

A pre-token (a run without white space, after a word-start mark) is cut into
the pieces of the vocabulary with the highest sum of scores. The best score of
a beginning doesn't depend on what follows, so the distinct pre-tokens of a
slice of documents go into a trie and each of its nodes is scored once, however
many pre-tokens share it. Nodes are scored level by level, all of a level at
once. Every pre-token's count then stands at its last node.

A byte that no piece covers is a token of its own, as in vocabularies with byte
fallback.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loanlens.llm.words import _powers, add_columns, mix

MARK = "\u2581"
# Longer pre-tokens are rare and share nothing; they are counted one by one.
LONG = 64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


@dataclass
class Vocabulary:
    """Scores of pieces by their bytes; ``first`` holds those that begin with the word-start mark, without it."""

    first: dict[bytes, float]
    inner: dict[bytes, float]
    mark: float  # of the mark alone
    byte: float  # of a byte that no piece covers

    @classmethod
    def of(cls, pieces: list[tuple[str, float]]) -> Vocabulary:
        mark = MARK.encode()
        least = min(score for _, score in pieces) - 10.0
        raw = [(p.encode(), score) for p, score in pieces]
        return cls({p[len(mark):]: s for p, s in raw if p.startswith(mark) and p != mark},
                   {p: s for p, s in raw if not p.startswith(mark)}, dict(raw).get(mark, least), least)


def load_vocabulary(path: str) -> Vocabulary:
    """Reads a SentencePiece model; one without probabilities gets them from its ranks by Zipf's law."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ranks = [model.get_score(i) for i in ids]
    if all(s == round(s) for s in ranks):
        total = sum(1 / (r + 1) for r in range(len(ids)))
        ranks = [-log((r + 1) * total) for r in range(len(ids))]
    return Vocabulary.of([(model.id_to_piece(i), s) for i, s in zip(ids, ranks, strict=True)])


def count_one(word: bytes, words: Vocabulary, longest: int) -> int:
    """Tokens of one pre-token. Of equally good cuts the one with fewer tokens counts."""
    best = [(words.mark, -1)]
    for end in range(1, len(word) + 1):
        options = [(best[end - 1][0] + words.byte, best[end - 1][1] - 1)]
        if end <= longest and (s := words.first.get(word[:end])) is not None:
            options.append((s, -1))
        for start in range(max(0, end - longest), end):
            if (s := words.inner.get(word[start:end])) is not None:
                options.append((best[start][0] + s, best[start][1] - 1))
        best.append(max(options))
    return -best[-1][1]


@dataclass
class _Hashed:
    """A vocabulary's pieces by hash, for looking up many at once."""

    keys: np.ndarray
    scores: np.ndarray
    lengths: set[int]

    @classmethod
    def of(cls, pieces: dict[bytes, float]) -> _Hashed:
        keys = np.array([_hash(p) for p in pieces], np.uint64)
        order = np.argsort(keys)
        return cls(keys[order], np.array(list(pieces.values()))[order], {len(p) for p in pieces})

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.scores[at], -np.inf)


def _hash(piece: bytes) -> np.uint64:
    data = np.frombuffer(piece, np.uint8).astype(np.uint64) + np.uint64(1)
    return mix((data * _powers(len(piece) + 1)[0][:len(piece)]).sum(keepdims=True))[0]


def _count_trie(sums: np.ndarray, start: np.ndarray, size: np.ndarray, words: Vocabulary, first: _Hashed,
                inner: _Hashed) -> np.ndarray:
    """Tokens of distinct pre-tokens of at most LONG bytes. ``sums``: running hash sums of the text's bytes."""
    down = _powers(len(sums))[1]
    counts = np.zeros(len(start), np.int64)
    # node[d][i]: the trie node of the first d bytes of pre-token i; the nodes of a level are numbered from 0.
    node = [np.zeros(len(start), np.int64)]
    score, tokens = [np.array([words.mark])], [np.array([1])]
    live = np.arange(len(start))
    for depth in range(1, int(size.max(initial=0)) + 1):
        live = live[size[live] >= depth]
        end = start[live] + depth
        whole = mix((sums[end] - sums[start[live]]) * down[start[live]])
        _, one, place = np.unique(whole, return_index=True, return_inverse=True)
        mine, stop = live[one], end[one]  # a pre-token that stands for each node
        above = node[depth - 1][mine]
        best, number = score[depth - 1][above] + words.byte, tokens[depth - 1][above] + 1

        def offer(s: np.ndarray, n: np.ndarray | int, best: np.ndarray = best, number: np.ndarray = number) -> None:
            better = (s > best) | ((s == best) & (n < number))
            best[better] = s[better]
            number[better] = np.broadcast_to(n, s.shape)[better]

        if depth in first.lengths:
            offer(first(whole[one]), 1)
        for length in range(1, depth + 1):
            if length in inner.lengths:
                above = node[depth - length][mine]
                piece = mix((sums[stop] - sums[stop - length]) * down[stop - length])
                offer(score[depth - length][above] + inner(piece), tokens[depth - length][above] + 1)
        level = np.zeros(len(start), np.int64)
        level[live] = place
        node.append(level)
        score.append(best)
        tokens.append(number)
        last = live[size[live] == depth]
        counts[last] = number[level[last]]
    return counts


def _count_columns(texts: pa.Array, _: pa.RecordBatch, words: Vocabulary, first: _Hashed,
                   inner: _Hashed) -> list[pa.Array]:
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    if not len(data):
        return [pa.array(np.zeros(len(texts), np.int64))]
    # Space around every text, so that pre-tokens end with it.
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = True
    start = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    stop = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    _, one, place = np.unique(mix((sums[stop] - sums[start]) * down[start]), return_index=True, return_inverse=True)
    size = (stop - start)[one]
    counts = np.zeros(len(one), np.int64)
    short = size <= LONG
    counts[short] = _count_trie(sums, start[one][short], size[short], words, first, inner)
    longest = max(first.lengths | inner.lengths)
    for i in np.flatnonzero(~short):
        counts[i] = count_one(data[start[one[i]]:stop[one[i]]].tobytes(), words, longest)
    total = np.concatenate(([0], np.cumsum(counts[place])))
    at = np.searchsorted(start, ends)
    return [pa.array(total[at[1:]] - total[at[:-1]])]


def count_tokens(docs: DataFrame, words: Vocabulary, text: str = "text") -> DataFrame:
    """``docs`` plus ``n_tokens``; 0 for a null text or one of white space only."""
    return add_columns(docs, text, T.StructType([T.StructField("n_tokens", T.LongType())]),
                       partial(_count_columns, words=words, first=_Hashed.of(words.first), inner=_Hashed.of(words.inner)))


def document_token_counts(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Tokens of every document. ``model``: a SentencePiece file, by default the one in TOKENIZER_DIR."""
    words = load_vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, words).select("doc_id", "n_tokens")
