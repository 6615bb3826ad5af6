"""Word and shingle hashes of Arrow text columns, computed for a whole batch at once.

A word is a run of ASCII digits, ASCII letters (compared in lower case) and
any characters outside ASCII. Because every byte of a character outside
ASCII is 0x80 or more, words can be found in the UTF-8 bytes themselves, so
no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Text bytes handled at once inside a task. The arrays made on the way take
# about 40 bytes for each, so this bounds a task's memory whatever a batch holds.
SLICE_BYTES = 2 << 20
SLICE_ROWS = 1000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[ord("0"):ord("9") + 1] = True
_IN_WORD[ord("a"):ord("z") + 1] = True
_IN_WORD[0x80:] = True

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if "up" not in _POWERS or len(_POWERS["up"]) < n:
        for name, base in (("up", int(_BASE)), ("down", pow(int(_BASE), -1, 1 << 64))):
            p = np.full(n, base, dtype=np.uint64)
            p[0] = 1
            _POWERS[name] = np.multiply.accumulate(p)
    return _POWERS["up"], _POWERS["down"]


@dataclass
class Words:
    """Hashes of the words of several texts, one after the other."""

    hashes: np.ndarray  # uint64, one per word
    offsets: np.ndarray  # text i has the words offsets[i]:offsets[i + 1]
    prefixes: list[np.ndarray] = field(default_factory=list)  # hashes of the words' first bytes, by length asked for

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of(self, counts: np.ndarray | None = None) -> np.ndarray:
        """The text number of each word, or of each of ``counts`` things per text."""
        counts = self.counts if counts is None else counts
        return np.repeat(np.arange(len(counts)), counts)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words within a text, and their offsets by text."""
        counts = np.maximum(self.counts - size + 1, 0)
        offsets = np.concatenate(([0], np.cumsum(counts)))
        if not offsets[-1]:
            return np.empty(0, np.uint64), offsets
        whole = np.full(len(self.hashes) - size + 1, size, dtype=np.uint64)
        for i in range(size):
            whole = whole * _BASE + self.hashes[i:len(self.hashes) - size + 1 + i]
        first = np.repeat(self.offsets[:-1] - offsets[:-1], counts) + np.arange(offsets[-1])
        return mix(whole[first]), offsets

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`grams`; a text of fewer words, but not none, has one gram of them all."""
        grams, offsets = self.grams(size)
        short = np.flatnonzero((self.counts > 0) & (self.counts < size))
        if not len(short):
            return grams, offsets
        single = np.array([self.gram_of_all(i) for i in short], dtype=np.uint64)
        counts = np.diff(offsets)
        grams = np.insert(grams, offsets[short], single)
        counts[short] = 1
        return grams, np.concatenate(([0], np.cumsum(counts)))

    def whole(self) -> np.ndarray:
        """One hash per text, equal for texts with the same words in the same order."""
        out = np.zeros(len(self.counts), np.uint64)
        full = np.flatnonzero(self.counts)
        if len(full):
            place = np.arange(len(self.hashes)) - np.repeat(self.offsets[:-1], self.counts)
            out[full] = np.add.reduceat(self.hashes * _powers(len(place) + 1)[0][place], self.offsets[full])
        return mix(out + self.counts.astype(np.uint64))

    def gram_of_all(self, text: int) -> np.uint64:
        words = self.hashes[self.offsets[text]:self.offsets[text + 1]]
        return Words(words, np.array([0, len(words)])).grams(len(words))[0][0]


def hash_words(texts: pa.Array, prefixes: tuple[int, ...] = ()) -> Words:
    """Hashes every word of every text; null texts have none. ``prefixes``: lengths in bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    n = len(texts)
    if not n:
        return Words(np.empty(0, np.uint64), np.zeros(1, np.int64), [np.empty(0, np.uint64) for _ in prefixes])
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    size = int(ends[-1] - ends[0])
    if not size:
        return Words(np.empty(0, np.uint64), np.zeros(n + 1, np.int64), [np.empty(0, np.uint64) for _ in prefixes])
    data = _LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]]
    ends = ends - ends[0]
    inside = _IN_WORD[data]
    # A word starts where the byte before isn't part of one or belongs to another text.
    before = np.concatenate(([False], inside[:-1]))
    before[ends[:-1][ends[:-1] < size]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate((inside[1:], [False]))
    after[ends[1:][ends[1:] > 0] - 1] = False
    stops = np.flatnonzero(inside & ~after) + 1
    up, down = _powers(size + 1)
    sums = np.empty(size + 1, np.uint64)
    sums[0] = 0
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:size], out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * down[starts])
    heads = [np.minimum(stops, starts + n) for n in prefixes]
    return Words(hashes, np.searchsorted(starts, ends), [mix((sums[x] - sums[starts]) * down[starts]) for x in heads])


def slices(batch: pa.RecordBatch, texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a batch with at most SLICE_ROWS rows and ``limit`` text bytes each, or a single row."""
    sizes = texts.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
    total = np.cumsum(np.asarray(pc.binary_length(sizes), dtype=np.int64))
    at = 0
    while at < batch.num_rows:
        done = int(total[at - 1]) if at else 0
        stop = max(at + 1, min(at + SLICE_ROWS, int(np.searchsorted(total, done + limit, side="right"))))
        yield at, stop
        at = stop


def add_columns(df: DataFrame, text: str, fields: T.StructType,
                make: Callable[[pa.Array, pa.RecordBatch], list[pa.Array]],
                limit: int = SLICE_BYTES) -> DataFrame:
    """``df`` plus the columns ``fields`` that ``make(texts, rows)`` computes from slices of rows.

    A column of ``df`` that has the name of a new one is replaced.
    """
    new = {f.name for f in fields}
    kept = [f for f in df.schema.fields if f.name not in new]
    at = [i for i, f in enumerate(df.schema.fields) if f.name not in new]
    names = [f.name for f in (*kept, *fields)]
    text_at = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch, batch.column(text_at), limit):
                rows = batch.slice(start, stop - start)
                made = make(rows.column(text_at), rows)
                yield pa.RecordBatch.from_arrays([*(rows.column(i) for i in at), *made], names=names)

    return df.mapInArrow(run, T.StructType([*kept, *fields]))


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow column of lists of longs; list i holds values[offsets[i]:offsets[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))
