"""Neighbouring words that meet more often than chance explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import sentence_pieces, words
from ..sources.tables import staged

#: Log-likelihood ratio that chance exceeds once in a thousand pairs.
UNLIKELY = 10.83


def neighbour_counts(df: DataFrame, text: str) -> DataFrame:
    """``(first_word, second_word, count)`` of words directly after each other in a sentence."""
    tokens = df.select(F.explode(sentence_pieces(F.col(text))).alias("piece")).select(words(F.col("piece")).alias("w"))
    firsts = F.slice("w", F.lit(1), F.size("w") - 1)
    pairs = tokens.filter(F.size("w") > 1).select(F.explode(F.arrays_zip(firsts.alias("a"), F.slice("w", 2, 2**31 - 1).alias("b"))).alias("p"))
    return pairs.groupBy(F.col("p.a").alias("first_word"), F.col("p.b").alias("second_word")).agg(F.count(F.lit(1)).alias("count"))


def likelihood_ratio(count: Column, first: Column, second: Column, total: Column) -> Column:
    """Dunning's log-likelihood ratio of a pair, from its count, those of both its words and the number of pairs."""
    def cell(seen: Column, a: Column, b: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen * total / (a * b))).otherwise(0.0)

    others = total - first, total - second
    return 2 * (
        cell(count, first, second)
        + cell(first - count, first, others[1])
        + cell(second - count, others[0], second)
        + cell(total - first - second + count, *others)
    )


def collocations(df: DataFrame, text: str, min_count: int = 5, strength: float = UNLIKELY) -> DataFrame:
    """``(first_word, second_word, count, expected, strength)`` of pairs that belong together.

    Pairs occur at least ``min_count`` times, more often than ``expected`` of
    independent words, and with a likelihood ratio above ``strength``. The pair
    counts are written once, as the totals of both words come from them.
    """
    pairs = staged(neighbour_counts(df, text), "word-pairs")
    total = F.lit(float(pairs.agg(F.sum("count")).first()[0] or 0))
    first = pairs.groupBy("first_word").agg(F.sum("count").cast("double").alias("__a"))
    second = pairs.groupBy("second_word").agg(F.sum("count").cast("double").alias("__b"))
    joined = pairs.filter(F.col("count") >= min_count).join(first, "first_word").join(second, "second_word")
    scored = joined.select(
        "first_word", "second_word", "count", (F.col("__a") * F.col("__b") / total).alias("expected"),
        likelihood_ratio(F.col("count").cast("double"), F.col("__a"), F.col("__b"), total).alias("strength"),
    )
    return scored.filter((F.col("count") > F.col("expected")) & (F.col("strength") > strength))
