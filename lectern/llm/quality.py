"""A factorisation machine that scores how well a text is made.

Its inputs are hashed words, statistics of the text's structure, and its length.
Every pair of inputs interacts through the product of two short vectors; the
sum over all pairs follows from the sum of the vectors and the sum of their
squares, so a text is scored in time linear in its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lectern.llm.samples import labelled
from lectern.llm.words import ALNUM_LOWER, Texts, blocks, scan_words

BUCKETS, FACTORS = 1 << 16, 4
#: Labelled texts that the model is fitted on, at most.
SAMPLE = 12_000
#: Characters whose share of a text is a statistic, by class.
CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n\r", b".", b",;:", b"!?", b"|", b"#$%&*+=^~@\\", b"<>{}[]()/_", b"'\"-"]
_CLASS = np.full(256, len(CLASSES), np.int64)
for _k, _chars in enumerate(CLASSES):
    _CLASS[np.frombuffer(_chars, np.uint8)] = _k
STATISTICS = len(CLASSES) + 1 + 4


class Features(NamedTuple):
    """Text i has the distinct word buckets first[i]:first[i + 1] with their weights, and a row of statistics."""

    buckets: np.ndarray
    weights: np.ndarray
    first: np.ndarray
    statistics: np.ndarray


class Machine(NamedTuple):
    """Weights of a bias, of each word bucket and statistic (column 0), and their vectors."""

    bias: np.ndarray
    words: np.ndarray
    statistics: np.ndarray


def features(texts: Texts) -> Features:
    words = scan_words(texts, ALNUM_LOWER)
    n = len(texts.bounds) - 1
    sizes, counts = np.diff(texts.bounds), np.diff(words.first)
    owner = np.repeat(np.arange(n), counts)
    cells, times = np.unique(owner * BUCKETS + (words.hashes >> np.uint64(48)).astype(np.int64), return_counts=True)
    first = np.searchsorted(cells, np.arange(n + 1) * BUCKETS)
    distinct = np.diff(first)
    weights = (times / np.sqrt(np.add.reduceat(np.append(times.astype(float) ** 2, 0), first[:-1]).repeat(distinct))) if len(cells) else np.empty(0)
    kinds = np.empty((n, len(CLASSES) + 1))
    for i, (low, high) in enumerate(zip(texts.bounds, texts.bounds[1:])):
        kinds[i] = sum(np.bincount(_CLASS[texts.data[a : min(a + (1 << 20), high)]], minlength=len(CLASSES) + 1) for a in range(low, high, 1 << 20))
    share = np.sqrt(kinds / np.maximum(sizes, 1)[:, None])
    lengths = np.stack([np.log1p(sizes) / 10, np.log1p(counts) / 10, distinct / np.maximum(counts, 1), np.minimum(sizes / np.maximum(counts, 1), 50) / 10], axis=1)
    return Features(cells % BUCKETS, weights.astype(np.float32), first, np.concatenate([share, lengths], axis=1).astype(np.float32))


def _sums(x: Features, m: Machine) -> tuple[np.ndarray, np.ndarray]:
    """Per text: the weighted sum of all rows of the model, and the sum of their squares."""
    # The row of zeros lets sums begin behind the last word, where texts without words stand.
    rows = np.append(m.words[x.buckets] * x.weights[:, None], np.zeros((1, m.words.shape[1]), np.float32), axis=0)
    some = (np.diff(x.first) > 0)[:, None]
    total, squares = x.statistics @ m.statistics, (x.statistics**2) @ (m.statistics**2)
    total = total + np.add.reduceat(rows, x.first[:-1]) * some
    squares = squares + np.add.reduceat(rows * rows, x.first[:-1]) * some
    return total, squares


def margins(x: Features, m: Machine) -> np.ndarray:
    """Log-odds of label 1 for each text."""
    total, squares = _sums(x, m)
    return m.bias[0] + total[:, 0] + 0.5 * (total[:, 1:] ** 2 - squares[:, 1:]).sum(axis=1)


def fit(x: Features, labels: np.ndarray, steps: int = 600, batch: int = 256, rate: float = 0.01, decay: float = 1e-4, seed: int = 6) -> Machine:
    """Fit by Adam on the logistic loss; without labels all weights are zero."""
    rng = np.random.default_rng(seed)
    start = lambda n: np.concatenate([np.zeros((n, 1)), rng.normal(0, 0.05, (n, FACTORS))], axis=1).astype(np.float32)
    m = Machine(np.zeros(1, np.float32), start(BUCKETS), start(x.statistics.shape[1]))
    if not len(labels):
        return Machine(*map(np.zeros_like, m))
    mean, spread = [[np.zeros_like(p) for p in m] for _ in range(2)]
    for step in range(1, steps + 1):
        at = rng.integers(0, len(labels), batch)
        sizes = np.diff(x.first)[at]
        take = np.repeat(x.first[at] - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
        part = Features(x.buckets[take], x.weights[take], np.append(0, np.cumsum(sizes)), x.statistics[at])
        total, squares = _sums(part, m)
        margin = m.bias[0] + total[:, 0] + 0.5 * (total[:, 1:] ** 2 - squares[:, 1:]).sum(axis=1)
        error = ((1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[at]) / len(at)).astype(np.float32)
        pull = np.concatenate([np.ones((len(at), 1), np.float32), total[:, 1:]], axis=1) * error[:, None]
        by_statistic = part.statistics.T @ pull
        by_statistic[:, 1:] -= m.statistics[:, 1:] * ((part.statistics**2).T @ error)[:, None]
        own = np.repeat(np.arange(len(at)), sizes)
        rows = pull[own] * part.weights[:, None]
        rows[:, 1:] -= m.words[part.buckets, 1:] * (part.weights**2 * error[own])[:, None]
        by_word = np.stack([np.bincount(part.buckets, rows[:, k], BUCKETS) for k in range(FACTORS + 1)], axis=1)
        for p, g, a, b in zip(m, (error.sum(keepdims=True), by_word, by_statistic), mean, spread):
            g = g + decay * p
            a += 0.1 * (g - a)
            b += 0.001 * (g * g - b)
            p -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    return m


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in blocks(batches, "text"):
        x = features(texts)
        first = pa.array(x.first, pa.int32())
        statistics = pa.FixedSizeListArray.from_arrays(pa.array(x.statistics.ravel()), x.statistics.shape[1]).cast(pa.list_(pa.float32()))
        yield pa.record_batch(
            [rows.column("label"), pa.ListArray.from_arrays(first, pa.array(x.buckets, pa.int32())), pa.ListArray.from_arrays(first, pa.array(x.weights)), statistics],
            names=["label", "buckets", "weights", "statistics"],
        )


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text") -> Machine:
    """Fit a model on at most ``sample`` labelled texts, chosen by a hash of their ids.

    Labels other than 0 and 1, and ids without a text, are left out. Without
    any labelled text, every score is exactly 0.5. The features of the sample
    come to the driver; their size is bounded by ``sample`` times ``BUCKETS``.
    """
    texts = labelled(docs, labels, label_col, sample, id_col, text_col)
    got = texts.mapInArrow(_extract, "label int, buckets array<int>, weights array<float>, statistics array<float>").toArrow().combine_chunks()
    lists = [got.column(c).combine_chunks() if got.num_rows else None for c in ("buckets", "weights", "statistics")]
    if not got.num_rows:
        return fit(Features(np.empty(0, int), np.empty(0), np.zeros(1, int), np.empty((0, STATISTICS))), np.empty(0))
    sizes = lists[0].value_lengths().to_numpy()
    x = Features(lists[0].flatten().to_numpy().astype(np.int64), lists[1].flatten().to_numpy(), np.append(0, np.cumsum(sizes)), lists[2].flatten().to_numpy().reshape(len(sizes), -1))
    return fit(x, got.column("label").to_numpy())


def score(docs: DataFrame, model: Machine, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` with the probability of label 1 in ``score_col``.

    A column of that name is replaced. Null and empty texts are scored by the
    model's bias and the statistics of an empty text.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(score_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches, text_col):
            margin = margins(features(texts), sent.value)
            scores = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
            yield pa.record_batch([*rows.columns, pa.array(scores.astype(float))], names=[*rows.schema.names, score_col])

    return kept.mapInArrow(run, StructType(list(kept.schema.fields)).add(score_col, "double"))
