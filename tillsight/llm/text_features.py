"""Presence features of texts, and linear classifiers on them.

A text's features are its distinct words, their first letters and their
shapes ("Aa.", "0-0"), and the share of words that are new; each is hashed to
a number below ``SIZE``, whose top two bits tell the kind.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.rows import with_computed
from tillsight.llm.words import Words, _split, distinct, mix, slices

SIZE_BITS = 24
SIZE = 1 << SIZE_BITS
WORD, PREFIX, SHAPE, FRESHNESS = range(4)
PREFIX_LETTERS = 5
_LOWERED = np.arange(256, dtype=np.uint64)
_LOWERED[65:91] += 32
_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[48:58], _SHAPES[65:91], _SHAPES[97:123], _SHAPES[128:] = 48, 65, 97, 97


def _hashed(hashes: np.ndarray, kind: int) -> np.ndarray:
    return (mix(hashes + np.uint64(kind)) >> np.uint64(66 - SIZE_BITS)).astype(np.int64) | kind << (SIZE_BITS - 2)


def _shapes(words: Words) -> np.ndarray:
    """The hash of each word's shape: letters and digits stand for their kind,
    and runs of one sign count once."""
    codes = _SHAPES[np.frombuffer(words.data, dtype=np.uint8)]
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = codes[1:] != codes[:-1]
    return _split([codes[keep].tobytes()], 0, False).hash


def features(words: Words, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The texts' distinct features, and each text's offsets in them;
    only those that ``wanted`` marks, if given."""
    text = words.text_index()
    data = np.frombuffer(words.data + b"\n" * PREFIX_LETTERS, dtype=np.uint8)
    length = words.end - words.start
    prefix = np.zeros(len(length), dtype=np.uint64)
    for k in range(PREFIX_LETTERS):
        prefix = prefix << np.uint64(8) | _LOWERED[data[words.start + k]] * (k < length)
    # how many of ten words occur for the first time
    seen = distinct(text.astype(np.uint64) << np.uint64(40) | words.hash >> np.uint64(24)) >> np.uint64(40)
    tenths = 10 * np.bincount(seen.astype(np.int64), minlength=len(words)) // np.maximum(words.counts(), 1)
    found = np.concatenate([_hashed(words.hash, WORD), _hashed(prefix, PREFIX), _hashed(_shapes(words), SHAPE), _hashed(tenths.astype(np.uint64), FRESHNESS)])
    owner = np.concatenate([text, text, text, np.arange(len(words))])
    if wanted is not None:
        chosen = wanted[found]
        found, owner = found[chosen], owner[chosen]
    pairs = distinct(owner << SIZE_BITS | found)
    return pairs & (SIZE - 1), np.searchsorted(pairs, np.arange(len(words) + 1) << SIZE_BITS)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in slices(batch.column(1), lower=True):
            found, offsets = features(words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(words.first, len(words)),
                 pa.ListArray.from_arrays(offsets.astype(np.int32), found.astype(np.int32))], names=["target", "features"])


class Sample:
    """Features of a bounded number of texts, with a target value each."""

    def __init__(self, texts: DataFrame, target: str, text: str = "text", rare: int = 3):
        """Collects ``texts``, which the caller bounds.  Features of fewer than
        ``rare`` texts are left out."""
        kind = texts.schema[target].dataType.simpleString()
        table = (texts.select(F.col(target).alias("target"), F.col(text).alias("text"))
                 .mapInArrow(_listed, f"target {kind}, features array<int>").toArrow().combine_chunks())
        self.targets = np.array(table["target"].to_pylist(), dtype=object)
        counts = np.array(table["features"].combine_chunks().value_lengths().to_pylist() if len(table) else [], dtype=np.int64)
        found = np.concatenate([np.zeros(0, np.int64), *[c.flatten().to_numpy() for c in table["features"].chunks]]).astype(np.int64)
        self.text = np.repeat(np.arange(len(counts)), counts)
        self.ids, self.feature, texts = np.unique(found, return_inverse=True, return_counts=True)
        self.keep(texts >= rare)

    def __len__(self) -> int:
        return len(self.targets)

    def kinds(self) -> np.ndarray:
        return self.ids >> (SIZE_BITS - 2)

    def presence(self, of: np.ndarray) -> np.ndarray:
        """For each feature, the summed weight ``of`` the texts that have it."""
        return np.bincount(self.feature, of[self.text], len(self.ids))

    def keep(self, chosen: np.ndarray) -> None:
        """Drop all features but the chosen."""
        stay = chosen[self.feature]
        self.text, self.feature = self.text[stay], (np.cumsum(chosen) - 1)[self.feature[stay]]
        self.ids = self.ids[chosen]

    def telling(self, first: np.ndarray, second: np.ndarray, least: float = 3) -> np.ndarray:
        """Marks features whose share differs between two groups of texts by
        ``least`` standard errors."""
        n, m = max(1, first.sum()), max(1, second.sum())
        a, b = self.presence(first), self.presence(second)
        pooled = (a + b + 1) / (n + m + 2)
        return np.abs(a / n - b / m) > least * np.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, weights[self.feature], len(self))

    def fit(self, slopes, steps: int = 150, rate: float = 0.05, decay: float = 1e-3) -> np.ndarray:
        """A weight for each feature, and a constant, by Adam descent;
        ``slopes`` gives the loss's derivative by each text's score."""
        weights, first, second = np.zeros((3, len(self.ids) + 1))
        for step in range(1, steps + 1):
            slope = slopes(self.scores(weights[:-1]) + weights[-1])
            gradient = np.append(self.presence(slope) + decay * weights[:-1], slope.sum())
            first = 0.9 * first + 0.1 * gradient
            second = 0.99 * second + 0.01 * gradient ** 2
            weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Linear(NamedTuple):
    """A linear classifier: its features in order, and a row of weights for
    each, with a column for each class; the last row is the constant."""

    ids: np.ndarray
    weights: np.ndarray


def linear_scores(model: tuple[np.ndarray, np.ndarray]) -> Callable[[Words], np.ndarray]:
    """A function from texts to a row of scores for each."""
    ids, weights = model
    wanted = np.zeros(SIZE, dtype=bool)
    wanted[ids] = True

    def scores(words: Words) -> np.ndarray:
        found, offsets = features(words, wanted)
        sums = np.concatenate([np.zeros((1, weights.shape[1])), np.cumsum(weights[np.searchsorted(ids, found)], axis=0)])
        return sums[offsets[1:]] - sums[offsets[:-1]] + weights[-1]

    return scores


def with_score(docs: DataFrame, model: Linear, text: str) -> DataFrame:
    """The rows of ``docs`` with ``score``, from 0 to 1, by a model of one class."""
    shipped = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = linear_scores(shipped.value)
        for batch in batches:
            for words in slices(batch.column(1), lower=True):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first, len(words)), pa.array(sigmoid(scores(words)[:, 0]))], names=["row", "score"])

    return with_computed(docs, [F.col(text).alias("text")], "score double", run)
