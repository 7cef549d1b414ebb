"""Who comes back: members grouped by the month they were first seen in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def retention(activity: DataFrame, member: str, year: str = "year", month: str = "month", count_col: str = "members") -> DataFrame:
    """``(cohort_year, cohort_month, months_since, members, share)`` of a table of dated activity.

    A member's cohort is its first month. ``share`` is the part of the cohort
    that was active so many calendar months later; months without any have no row.
    A member's activity shrinks to a set of months before it is shuffled.
    """
    number = F.col(year).cast("int") * 12 + F.col(month).cast("int") - 1
    months = activity.groupBy(member).agg(F.collect_set(number).alias("__months"))
    first = F.array_min("__months").alias("__first")
    seen = months.select(first, F.explode("__months").alias("__month"))
    counts = seen.groupBy("__first", (F.col("__month") - F.col("__first")).alias("months_since")).agg(F.count(F.lit(1)).alias(count_col))
    size = F.max(F.when(F.col("months_since") == 0, F.col(count_col))).over(Window.partitionBy("__first"))
    return counts.select(
        F.floor(F.col("__first") / 12).cast("int").alias("cohort_year"),
        (F.pmod("__first", F.lit(12)) + 1).cast("int").alias("cohort_month"),
        "months_since", count_col, (F.col(count_col) / size).alias("share"),
    )
