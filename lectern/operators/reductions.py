"""Whole-table reductions: totals, extremes, first values, labelled totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by_key(df: DataFrame, key: str, value: str, out: str = "total") -> DataFrame:
    """``(key, out)``: sum of non-NULL ``value`` per key, 0 when all are NULL."""
    return df.groupBy(key).agg(F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(out))


def fold_summary(df: DataFrame, value: str, order_by: str) -> DataFrame:
    """One row: ``total`` (0 when empty), ``min_score``, ``max_score`` and ``first_score``.

    NULL values are ignored; ``first_score`` is the value of the smallest
    ``order_by`` among rows that have a value.
    """
    v = F.col(value)
    return df.agg(
        F.coalesce(F.sum(v), F.lit(0)).cast("bigint").alias("total"),
        F.min(v).cast("bigint").alias("min_score"),
        F.max(v).cast("bigint").alias("max_score"),
        F.min_by(v, F.when(v.isNotNull(), F.col(order_by))).cast("bigint").alias("first_score"),
    )


def labelled_total(df: DataFrame, value: str, label: str = "Total") -> DataFrame:
    """One row ``(label, total)``: the sum of ``value``, 0 when there are no rows."""
    return df.agg(F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias("total")).select(
        F.lit(label).alias("label"), "total"
    )


def tuple_extremes(df: DataFrame, key: str, value: str) -> DataFrame:
    """Smallest and largest ``(key, value)`` pair, compared by key first.

    One row ``min_<key>, min_<value>, max_<key>, max_<value>``, all NULL on no rows.
    """
    pair = F.struct(F.col(key).alias("k"), F.col(value).alias("v"))
    ext = df.agg(F.min(pair).alias("lo"), F.max(pair).alias("hi"))
    return ext.select(
        F.col("lo.k").alias(f"min_{key}"),
        F.col("lo.v").alias(f"min_{value}"),
        F.col("hi.k").alias(f"max_{key}"),
        F.col("hi.v").alias(f"max_{value}"),
    )
