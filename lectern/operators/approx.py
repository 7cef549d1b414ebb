"""Approximate aggregates for data too large to count exactly.

HyperLogLog++ distinct counts, Greenwald-Khanna quantiles and frequent-items
sketches are built into Spark, merge map-side, and keep bounded state per group,
so a group that holds a third of all rows costs no more memory than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(
    df: DataFrame, group: Sequence[str], value: str, rsd: float = 0.01, count_col: str = "words"
) -> DataFrame:
    """``(group, approx_distinct, count_col)``: HLL++ estimate of distinct values, exact row count."""
    return df.groupBy(*group).agg(
        F.approx_count_distinct(value, rsd).alias("approx_distinct"), F.count(F.lit(1)).alias(count_col)
    )


def approx_quantiles_per_group(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    probabilities: Sequence[float] = (0.5, 0.9),
    names: Sequence[str] = ("p50", "p90"),
    accuracy: int = 10000,
    count_col: str = "comments",
) -> DataFrame:
    """Per group: approximate quantiles (rank error about 1/accuracy of the group) and the exact count."""
    q = F.percentile_approx(value, list(probabilities), accuracy)
    agg = df.groupBy(*group).agg(q.alias("__q"), F.count(F.lit(1)).alias(count_col))
    return agg.select(*group, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)], count_col)


def frequent_items(df: DataFrame, item: str, k: int = 20, tracked: int = 10_000, out: str = "est_count") -> DataFrame:
    """The ``k`` most frequent values of ``item`` with their estimated counts.

    Every task keeps a frequent-items sketch of at most ``tracked`` values, and
    only sketches travel. Counts are off by about 3.5 / ``tracked`` of all rows
    at most, however many different values there are.
    """
    top = df.agg(F.expr(f"approx_top_k(`{item}`, {k}, {tracked})").alias("__top")).select(F.explode("__top").alias("__t"))
    return top.select(F.col("__t.item").alias(item), F.col("__t.count").alias(out))
