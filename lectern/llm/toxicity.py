"""A logistic regression over hashed words, stems, word pairs and skip-grams for toxicity.

FTRL-proximal training gives every weight a learning rate of its own and sets
most of them to exactly zero. What is left is small enough to send anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lectern.llm.samples import labelled
from lectern.llm.words import ALNUM_LOWER, Texts, blocks, mix, scan_words

BITS = 20
#: Labelled texts that the model is fitted on, at most.
SAMPLE = 12_000
#: Bytes of a word's stem, which all its endings share.
STEM = 5
#: Distances between the two words of a pair: 1 is a bigram, more a skip-gram.
DISTANCES = (1, 2, 3)


class Weights(NamedTuple):
    """The bias and the weights that aren't zero, by bucket."""

    bias: float
    buckets: np.ndarray
    values: np.ndarray


def grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every word, stem and word pair of each text, in no order."""
    words = scan_words(texts, ALNUM_LOWER)
    owner = np.repeat(np.arange(len(texts.bounds) - 1), np.diff(words.first))
    stems = np.zeros(len(owner), np.uint64)
    for k in range(STEM):
        at = words.starts + k
        letter = ALNUM_LOWER[texts.data[np.minimum(at, len(texts.data) - 1)]] if len(at) else at
        stems = stems << np.uint64(8) | np.where(at < words.ends, letter, 0).astype(np.uint64)
    owners, hashes = [owner, owner], [words.hashes, mix(stems + np.uint64(1))]
    for d in DISTANCES:
        same = np.flatnonzero(owner[d:] == owner[:-d]) if len(owner) > d else np.empty(0, int)
        owners.append(owner[same])
        hashes.append(mix(words.hashes[same] * np.uint64(2 * d + 1) + words.hashes[same + d]))
    return np.concatenate(owners), (np.concatenate(hashes) >> np.uint64(64 - BITS)).astype(np.int64)


def fit(buckets: np.ndarray, first: np.ndarray, labels: np.ndarray, epochs: int = 3, alpha: float = 0.1, beta: float = 1.0, l1: float = 0.5, l2: float = 1.0, weight: float = 4.0, seed: int = 7) -> Weights:
    """Weights after ``epochs`` passes; text i has the distinct buckets first[i]:first[i + 1].

    A text with label 1 counts ``weight`` times, as few texts have it.
    """
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    bias = 1 << BITS

    def weights(at: np.ndarray) -> np.ndarray:
        free = np.where(at == bias, 0.0, 1.0)
        over = np.maximum(np.abs(z[at]) - l1 * free, 0)
        return -np.sign(z[at]) * over / ((beta + np.sqrt(n[at])) / alpha + l2 * free)

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(labels)):
            at = np.append(buckets[first[i] : first[i + 1]], bias)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            slope *= weight if labels[i] else 1
            grown = n[at] + slope * slope
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    final = weights(np.arange(bias + 1))
    kept = np.flatnonzero(final[:-1])
    return Weights(float(final[-1]), kept, final[kept].astype(np.float32))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in blocks(batches, "text"):
        owner, buckets = grams(texts)
        cells = np.unique((owner << BITS) + buckets)
        first = np.searchsorted(cells, np.arange(rows.num_rows + 1) << BITS)
        lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(cells & ((1 << BITS) - 1), pa.int32()))
        yield pa.record_batch([rows.column("label"), lists], names=["label", "buckets"])


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text") -> Weights:
    """Fit on at most ``sample`` labelled texts, chosen by a hash of their ids.

    Labels other than 0 and 1, and ids without a text, are left out; without
    any labelled text every score is 0.5. The buckets of the sample come to the
    driver, a million for each text at most.
    """
    got = labelled(docs, labels, label_col, sample, id_col, text_col).mapInArrow(_extract, "label int, buckets array<int>").toArrow().combine_chunks()
    if not got.num_rows:
        return Weights(0.0, np.empty(0, np.int64), np.empty(0, np.float32))
    lists = got.column("buckets").combine_chunks()
    first = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
    return fit(lists.flatten().to_numpy(), first, got.column("label").to_numpy())


def scores(texts: Texts, bias: float, table: np.ndarray) -> np.ndarray:
    """Probability of label 1; each bucket counts once in a text. ``table`` has a weight for every bucket."""
    owner, buckets = grams(texts)
    some = np.flatnonzero(table[buckets])
    cells = np.unique((owner[some] << BITS) + buckets[some])
    total = bias + np.bincount(cells >> BITS, table[cells & ((1 << BITS) - 1)], len(texts.bounds) - 1)
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def score(docs: DataFrame, model: Weights, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` with the probability of label 1 in ``score_col``.

    A column of that name is replaced. Null and empty texts get the score that
    the bias alone gives.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(score_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias, buckets, values = sent.value
        table = np.zeros(1 << BITS, np.float32)
        table[buckets] = values
        for rows, texts in blocks(batches, text_col):
            yield pa.record_batch([*rows.columns, pa.array(scores(texts, bias, table))], names=[*rows.schema.names, score_col])

    return kept.mapInArrow(run, StructType(list(kept.schema.fields)).add(score_col, "double"))
