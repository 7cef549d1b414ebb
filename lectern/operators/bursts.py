"""Days on which a group was unusually busy, measured against the days before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def busy_days(events: DataFrame, group: str, day: str = "day", count_col: str = "events", before: int = 28, least: int = 5, width: int = 3) -> DataFrame:
    """``(group, day, count_col, expected, spread)`` of every busy day.

    ``expected`` and ``spread`` are the mean and population standard deviation of
    the group's daily counts on the ``before`` days before; days without events
    count 0. A day is busy with at least ``least`` events and more than
    ``expected + width * spread``, if the group began that many days earlier.

    Empty days are never made up: they add nothing to the two sums that mean
    and deviation need. The comparison is made in whole numbers, so it is exact.
    """
    daily = events.groupBy(group, day).agg(F.count(F.lit(1)).alias(count_col))
    number, n = F.unix_date(day), F.col(count_col).cast("decimal(20,0)")
    past = Window.partitionBy(group).orderBy(number).rangeBetween(-before, -1)
    known = daily.select(
        "*",
        (number - F.min(number).over(Window.partitionBy(group))).alias("__age"),
        F.coalesce(F.sum(n).over(past), F.lit(0)).cast("decimal(20,0)").alias("__sum"),
        F.coalesce(F.sum(n * n).over(past), F.lit(0)).cast("decimal(36,0)").alias("__squares"),
    )
    above = (n * before - F.col("__sum")).cast("decimal(19,0)")
    variance = (F.col("__squares") * before - F.col("__sum") * F.col("__sum")).cast("decimal(36,0)")
    busy = (F.col("__age") >= before) & (F.col(count_col) >= least) & (above > 0) & (above * above > variance * (width * width))
    return known.filter(busy).select(
        group, day, count_col,
        (F.col("__sum").cast("double") / before).alias("expected"),
        (F.sqrt(variance.cast("double")) / before).alias("spread"),
    )
