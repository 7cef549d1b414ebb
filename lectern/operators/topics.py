"""Topics of short texts, found by latent Dirichlet allocation."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ..functions.text import words
from ..sources.tables import staged
from .classify import stop_word_remover

#: Texts that each step of the fit looks at, on average.
BATCH = 20_000
#: Words whose topics are worked out at once, and the mean change of a text's topic weights at which they are settled.
BLOCK, SETTLED = 8_192, 1e-3
#: How often a text's topic weights may leap ahead before they go on in plain steps.
LEAPS = 50


def _digamma(x: np.ndarray) -> np.ndarray:
    """The digamma function of positive numbers, to about 8 digits."""
    y = x + 6
    r = 1 / (y * y)
    return np.log(y) - 0.5 / y - r * (1 / 12 - r * (1 / 120 - r / 252)) - sum(1 / (x + i) for i in range(6))


def _weights(likely: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Each text's topic weights by variational inference; ``likely[i, j]`` tells how well text i's word j suits each topic.

    Two plain steps show where a text's weights are heading, and the next two start
    further along that way. Texts that don't settle so go on with plain steps only.
    """

    def step(weights: np.ndarray) -> np.ndarray:
        belief = np.exp(_digamma(weights))
        fit = np.einsum("twk,tk->tw", likely, belief) + 1e-100
        return prior + belief * np.einsum("tw,twk->tk", 1 / fit, likely)

    out = np.ones((len(likely), len(prior)))
    at, rounds = np.arange(len(likely)), 0
    while len(at):
        start = out[at]
        once = step(start)
        out[at] = twice = step(once)
        moving = np.abs(twice - once).mean(axis=1) > SETTLED
        at, likely, rounds = at[moving], likely[moving], rounds + 1
        if rounds < LEAPS:
            first, turn = (once - start)[moving], (twice - 2 * once + start)[moving]
            far = np.linalg.norm(first, axis=1) / np.maximum(np.linalg.norm(turn, axis=1), 1e-12)
            far = np.clip(far, 1, 16)[:, None]
            out[at] = np.maximum(start[moving] + 2 * far * first + far**2 * turn, prior)
    return out


def text_topics(first: np.ndarray, ids: np.ndarray, likely: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Each topic's part of every text; text i has the words ``ids[first[i]:first[i + 1]]``, a text without words has no topic.

    ``likely`` has a row for each word. Texts of like length are worked out together.
    """
    sizes, parts = np.diff(first), np.zeros((len(first) - 1, len(prior)))
    order = np.argsort(sizes, kind="stable")
    end, padded = len(order), np.vstack([likely, np.zeros(len(prior))])
    while end and (longest := sizes[order[end - 1]]):
        some = order[max(0, end - max(1, BLOCK // longest)) : end]
        end -= len(some)
        places = np.arange(longest)
        inside = places < sizes[some, None]
        found = ids[np.where(inside, first[some, None] + places, 0)]
        weights = _weights(padded[np.where(inside, found, len(likely))], prior)
        parts[some] = np.where(sizes[some, None] > 0, weights / weights.sum(axis=1, keepdims=True), 0)
    return parts


def topic_shares(
    texts: DataFrame, text: str, group: Sequence[str], topics: int = 10, top_words: int = 8,
    vocabulary: int = 10_000, min_texts: int = 5, steps: int = 30, seed: int = 42,
) -> DataFrame:
    """``(group, topic, words, share)``: each topic's main words and its part of every group's texts.

    A text may belong to several topics in part; the shares of a group add up to
    1. Words are those in ``min_texts`` texts or more, the ``vocabulary`` most
    frequent without English stop words and words of one or two letters. Texts
    without any are left out. The fit takes random batches of all texts, so what
    it holds at once depends on the vocabulary and not on the number of texts.
    """
    spark = texts.sparkSession
    long = F.filter(words(F.col(text)), lambda w: F.length(w) > 2)
    terms = stop_word_remover().transform(texts.select(*group, F.coalesce(long, F.array()).alias("tokens"))).select(*group, "terms")
    # Filtered once written, as Spark would else cut each text into words twice: for the filter and for its result.
    terms = staged(terms, "topic-terms").filter(F.size("terms") > 0)
    if terms.isEmpty():
        raise ValueError("no text has a word to find topics by")
    counter = CountVectorizer(inputCol="terms", outputCol="features", vocabSize=vocabulary, minDF=min_texts).fit(terms)
    counted = counter.transform(terms).select("features").persist()
    rate = min(1.0, BATCH / counted.count())
    model = LDA(k=topics, maxIter=steps, optimizer="online", subsamplingRate=rate, learningOffset=10.0, seed=seed).fit(counted)
    counted.unpersist()
    names = F.transform("termIndices", lambda i: F.get(F.lit(counter.vocabulary), i))
    main = model.describeTopics(top_words).select("topic", names.alias("words"))
    counts = model.topicsMatrix().toArray()
    likely = np.exp(_digamma(counts) - _digamma(counts.sum(axis=0)))
    sent = spark.sparkContext.broadcast((counter.vocabulary, likely, model.estimatedDocConcentration().toArray()))

    def share_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, likely, prior = sent.value
        known = pa.array(known)
        for batch in batches:
            lists = batch.column("terms")
            found = pc.index_in(lists.flatten(), known)
            first = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            kept = np.append(0, np.cumsum(found.is_valid().to_numpy(zero_copy_only=False)))
            parts = text_topics(kept[first], found.drop_null().to_numpy(), likely, prior)
            column = pa.FixedSizeListArray.from_arrays(parts.ravel(), len(prior)).cast(pa.list_(pa.float64()))
            yield pa.record_batch([*(batch.column(g) for g in group), column], names=[*group, "parts"])

    mixed = terms.mapInArrow(share_out, terms.select(*group).schema.add("parts", ArrayType(DoubleType())))
    sums = mixed.groupBy(*group).agg(F.array(*[F.sum(F.get("parts", F.lit(k))) for k in range(topics)]).alias("sums"))
    whole = F.aggregate("sums", F.lit(0.0), lambda a, x: a + x)
    shares = sums.withColumn("whole", whole).filter("whole > 0").select(*group, "whole", F.posexplode("sums").alias("topic", "part"))
    return shares.join(F.broadcast(main), "topic").select(*group, "topic", "words", (F.col("part") / F.col("whole")).alias("share"))
