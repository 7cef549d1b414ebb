"""The language of a text, by a bidirectional gated recurrent network over its bytes.

One recurrence reads the bytes forwards and one backwards. Both states together
label every byte with a probability for each language, and a text's probability
is the mean over its bytes. Long texts are read in spans of fixed length, many
side by side, so memory and depth don't depend on a text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lectern.llm.words import Texts, blocks

UNITS = 8
#: Bytes that the recurrences run over before they start afresh.
SPAN = 96
#: Texts of each language that the network is trained on, at most, and spans taken from each.
SAMPLE, SPANS_EACH = 2_500, 4
NO_LANGUAGE = "und"


class Direction(NamedTuple):
    """Input weights by byte, recurrent weights, and output weights; gates are update, reset, candidate."""

    byte: np.ndarray
    state: np.ndarray
    out: np.ndarray


class Network(NamedTuple):
    languages: list[str]
    forward: Direction
    backward: Direction
    bias: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _run(d: Direction, data: np.ndarray, keep: bool = False):
    """States after each byte of the columns of ``data``: an array (steps, units, columns)."""
    u, steps, n = UNITS, *data.shape
    states, gates = np.zeros((steps + 1, u, n), np.float32), []
    for t in range(steps):
        h = states[t]
        given = d.byte.take(data[t], axis=1)
        zr = _sigmoid(given[: 2 * u] + d.state[: 2 * u] @ h)
        c = np.tanh(given[2 * u :] + d.state[2 * u :] @ (zr[u:] * h))
        np.subtract(c, h, out=states[t + 1])
        states[t + 1] *= zr[:u]
        states[t + 1] += h
        if keep:
            gates.append((zr, c))
    return states, gates


def _back(d: Direction, data: np.ndarray, states: np.ndarray, gates: list, pull: np.ndarray) -> Direction:
    """Gradients of one direction; ``pull`` is the loss's slope in each labelled state."""
    u, steps = UNITS, len(data)
    by_state = np.zeros_like(d.state)
    slopes = np.empty((3 * u, *data.shape), np.float32)
    carried = np.zeros_like(states[0])
    for t in range(steps - 1, -1, -1):
        h, (zr, c) = states[t], gates[t]
        z, r = zr[:u], zr[u:]
        dh = pull[t] + carried
        dc = dh * z * (1 - c * c)
        drh = d.state[2 * u :].T @ dc
        dzr = np.concatenate([dh * (c - h), drh * h]) * zr * (1 - zr)
        carried = dh * (1 - z) + drh * r + d.state[: 2 * u].T @ dzr
        by_state[: 2 * u] += dzr @ h.T
        by_state[2 * u :] += dc @ (r * h).T
        slopes[: 2 * u, t], slopes[2 * u :, t] = dzr, dc
    seen = data.ravel()
    by_byte = np.stack([np.bincount(seen, slope.ravel(), 256) for slope in slopes]).astype(np.float32)
    return Direction(by_byte, by_state, np.zeros_like(d.out))


def _softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=-2, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=-2, keepdims=True)
    return x


def label(net: Network, data: np.ndarray) -> np.ndarray:
    """Probabilities (steps, languages, columns) of every byte in the columns of ``data``."""
    ahead, _ = _run(net.forward, data)
    behind, _ = _run(net.backward, data[::-1])
    return _softmax(net.forward.out @ ahead[1:] + net.backward.out @ behind[:0:-1] + net.bias[:, None])


def fit(spans: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 500, batch: int = 256, rate: float = 0.02, seed: int = 8) -> Network:
    """Train by Adam on backpropagation through time; ``spans`` has one span of bytes in each row."""
    rng = np.random.default_rng(seed)
    k = len(languages)
    start = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    side = lambda: Direction(start(3 * UNITS, 256), start(3 * UNITS, UNITS), start(k, UNITS))
    net = Network(languages, side(), side(), np.zeros(k, np.float32))
    flat = [*net.forward, *net.backward, net.bias]
    mean, spread = [np.zeros_like(p) for p in flat], [np.zeros_like(p) for p in flat]
    for step in range(1, steps + 1 if len(spans) and k > 1 else 1):
        at = rng.integers(0, len(spans), batch)
        data = spans[at].T
        (ahead, kept), (behind, held) = _run(net.forward, data, True), _run(net.backward, data[::-1], True)
        error = _softmax(net.forward.out @ ahead[1:] + net.backward.out @ behind[:0:-1] + net.bias[:, None])
        error -= np.arange(k)[:, None] == labels[at]
        error /= error.shape[0] * batch
        grads = []
        for d, states, gates, seen, e in ((net.forward, ahead, kept, data, error), (net.backward, behind, held, data[::-1], error[::-1])):
            byte, state, _ = _back(d, seen, states, gates, d.out.T @ e)
            grads += [byte, state, np.einsum("tkn,tun->ku", e, states[1:], optimize=True)]
        grads.append(error.sum(axis=(0, 2)))
        for p, g, a, b in zip(flat, grads, mean, spread):
            a += 0.1 * (g - a)
            b += 0.01 * (g * g - b)
            p -= rate * (1 - 0.9 * step / steps) * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)
    return net


def _cut(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans as columns, the text of each, and how many bytes of it the span holds."""
    sizes = np.diff(texts.bounds)
    many = -(-sizes // SPAN)
    owner = np.repeat(np.arange(len(sizes)), many)
    begin = texts.bounds[owner] + SPAN * (np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many))
    held = np.minimum(texts.bounds[owner + 1] - begin, SPAN)
    padded = np.append(texts.data, np.full(SPAN, 0x20, np.uint8))
    columns = padded[begin + np.arange(SPAN)[:, None]]
    columns[np.arange(SPAN)[:, None] >= held] = 0x20
    return columns, owner, held


def probabilities(net: Network, texts: Texts, wide: int = 4096) -> np.ndarray:
    """Mean probability of each language over all bytes of each text; zeros for an empty one."""
    columns, owner, held = _cut(texts)
    total = np.zeros((len(texts.bounds) - 1, len(net.languages)))
    for low in range(0, len(owner), wide):
        part = slice(low, low + wide)
        labels = label(net, columns[:, part])
        labels *= (np.arange(SPAN)[:, None] < held[part])[:, None, :]
        np.add.at(total, owner[part], labels.sum(axis=0).T)
    return total / np.maximum(np.diff(texts.bounds), 1)[:, None]


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans spread evenly over each text."""
    for rows, texts in blocks(batches, "text"):
        columns, owner, _ = _cut(texts)
        first = np.searchsorted(owner, np.arange(rows.num_rows + 1))
        picks = [np.unique(np.linspace(a, b - 1, SPANS_EACH).astype(int)) for a, b in zip(first, first[1:]) if b > a]
        at = np.concatenate(picks) if picks else np.empty(0, int)
        spans = [columns[:, i].tobytes() for i in at]
        yield pa.record_batch([rows.column("lang").take(pa.array(owner[at])), pa.array(spans, pa.binary())], names=["lang", "span"])


def train(docs: DataFrame, lang_col: str = "lang", sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text") -> Network:
    """Train on spans of at most ``sample`` texts of each language, those whose ids have the lowest hash.

    So a rare language is learned as well as a common one. Null languages and
    ids are left out; of rows with equal ids and languages one counts. The spans come to the driver, about 400 bytes for a text.
    """
    named = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{lang_col}`").cast("string").alias("lang"), F.col(f"`{text_col}`").alias("text")).where("id IS NOT NULL AND lang IS NOT NULL")
    # Hashes are spread evenly, so few ids beyond twice the sample need to be ranked.
    sizes = named.groupBy("lang").agg(F.approx_count_distinct("id").alias("ids"))
    place = F.xxhash64("id") / F.lit(2.0**64) + 0.5
    low = named.select("id", "lang").join(F.broadcast(sizes), "lang").where(place * F.col("ids") <= 2 * sample + 100).select("id", "lang").distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    chosen = low.withColumn("rank", rank).where(F.col("rank") <= sample).drop("rank")
    texts = named.join(F.broadcast(chosen), ["id", "lang"]).groupBy("id", "lang").agg(F.min("text").alias("text"))
    got = texts.select("lang", "text").mapInArrow(_sampled, "lang string, span binary").toArrow()
    langs = np.array(got.column("lang").to_pylist(), object)
    languages = sorted(set(langs))
    spans = np.frombuffer(b"".join(got.column("span").to_pylist()), np.uint8).reshape(-1, SPAN)
    return fit(spans, np.searchsorted(np.array(languages, object), langs) if len(langs) else langs, languages)


def identify(docs: DataFrame, net: Network, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` with the likeliest language and its probability.

    Columns of these names are replaced. Texts that are null or have no letter
    are ``und`` with a score of 0, as all texts are if no language was learned.
    """
    sent = docs.sparkSession.sparkContext.broadcast(net)
    kept = docs.drop(lang_col, score_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*sent.value.languages, NO_LANGUAGE])
        for rows, texts in blocks(batches, text_col):
            if len(names) > 1:
                share = probabilities(sent.value, texts)
                best, top = share.argmax(axis=1), np.minimum(share.max(axis=1), 1)
            else:
                best, top = np.zeros(rows.num_rows, int), np.zeros(rows.num_rows)
            yield pa.record_batch([*rows.columns, names.take(pa.array(best)), pa.array(top)], names=[*rows.schema.names, lang_col, score_col])

    labelled = kept.mapInArrow(run, StructType(list(kept.schema.fields)).add(lang_col, "string").add(score_col, "double"))
    letter = F.coalesce(F.col(f"`{text_col}`").rlike(r"\p{L}"), F.lit(False))
    return labelled.withColumns({lang_col: F.when(letter, F.col(lang_col)).otherwise(NO_LANGUAGE), score_col: F.when(letter, F.col(score_col)).otherwise(0.0)})
