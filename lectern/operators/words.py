"""Word-level operators: tokens, counts, watched terms, rankings, vocabularies.

Counting is a ``groupBy`` with map-side partial aggregation, so a very common
word is pre-counted in every task before the shuffle and never piles up in one
place. Rankings use ``orderBy(...).limit(k)``, which Spark runs as a per-task
top-k followed by one small merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import non_empty, space_tokens, words


def word_tokens(df: DataFrame, text_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """One row per word occurrence: ``keys``, ``pos`` (0-based in its row) and ``word``."""
    return df.select(*keys, F.posexplode(words(F.col(text_col))).alias("pos", "word"))


def word_counts(df: DataFrame, text_col: str) -> DataFrame:
    """``(word, count)`` over all rows of ``df``, stop words included."""
    return (
        df.select(F.explode(words(F.col(text_col))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def keep_terms(tokens: DataFrame, word_col: str, terms: DataFrame, term_col: str = "entity") -> DataFrame:
    """Rows of ``tokens`` whose word is one of ``terms`` (a left-semi join).

    Spark broadcasts ``terms`` only when its measured size is below the
    broadcast threshold and shuffles both sides otherwise.
    """
    return tokens.join(terms.select(F.col(term_col).alias("__term")), F.col(word_col) == F.col("__term"), "left_semi")


def term_counts(df: DataFrame, text_col: str, terms: DataFrame, term_col: str = "entity") -> DataFrame:
    """``(word, count)`` of whole-word occurrences of listed terms; unseen terms give no row."""
    tokens = df.select(F.explode(words(F.col(text_col))).alias("word"))
    return keep_terms(tokens, "word", terms, term_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_k(df: DataFrame, order: Sequence[Column], k: int | None = 20, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (which must break every tie), with a 1-based rank.

    The rank is computed after the limit, on at most ``k`` rows.
    """
    ranked = df.orderBy(*order)
    if k is not None:
        ranked = ranked.limit(k)
    if rank_col is None:
        return ranked
    window = Window.orderBy(*order)
    return ranked.withColumn(rank_col, F.row_number().over(window)).select(rank_col, *df.columns)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, with a 1-based rank per group.

    Spark plans a per-task group limit before the shuffle, so only up to ``k``
    rows per group and task travel.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(F.col(rank_col) <= k)


def drop_empty(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is not the empty string; no trimming, NULLs go too."""
    return df.filter(non_empty(F.col(col)))


def space_token_table(df: DataFrame, text_col: str) -> DataFrame:
    """One row per space-split token of ``text_col``, column ``token``."""
    return df.select(F.explode(space_tokens(F.col(text_col))).alias("token"))


def space_token_counts(df: DataFrame, text_col: str) -> DataFrame:
    """``(token, count)`` of space-split tokens, case and punctuation kept."""
    return space_token_table(df, text_col).groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def vocabulary_size(tokens: DataFrame, token_col: str, count_col: str = "tokens") -> DataFrame:
    """One row: exact ``distinct_tokens`` and the total number of tokens.

    Distinct values are found with a two-level aggregate (per token, then
    overall), so no single task sees all tokens.
    """
    per_token = tokens.groupBy(token_col).agg(F.count(F.lit(1)).alias("__n"))
    return per_token.agg(
        F.count(F.lit(1)).alias("distinct_tokens"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias(count_col),
    )
