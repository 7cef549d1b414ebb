"""Monthly delay reports delivered as headerless, tab-separated shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ("month", "arrival", "departure", "combined")
MEASURES = ("arrival", "departure", "combined")


def name_columns(df: DataFrame, names: Sequence[str], first: int = 0) -> DataFrame:
    """Rename the columns from position ``first`` on to ``names``, in order."""
    cols = df.columns
    renamed = [F.col(c) for c in cols[:first]]
    renamed += [F.col(c).alias(n) for c, n in zip(cols[first : first + len(names)], names)]
    renamed += [F.col(c) for c in cols[first + len(names) :]]
    return df.select(*renamed)


def drop_header_rows(df: DataFrame, key: str = "month", header: str = "Month") -> DataFrame:
    """Drop lines whose ``key`` text is exactly the header word; keep everything else."""
    return df.filter(~F.col(key).eqNullSafe(F.lit(header)))


def month_number(month: Column) -> Column:
    """The month text without its blanks, read as an integer: '03' and ' 3' give 3."""
    return F.regexp_replace(month, r"\s", "").try_cast("int")


def in_hours(df: DataFrame, keys: Sequence[str] = ("run_id",), month: str = "month", divisor: float = 60.0) -> DataFrame:
    """``keys``, ``month_no`` and each measure divided by ``divisor`` as ``<measure>_hours``.

    The measures stay independent, NULL stays NULL.
    """
    month_no = month_number(F.col(month)).alias("month_no")
    hours = [(F.col(m) / F.lit(divisor)).alias(f"{m}_hours") for m in MEASURES]
    return df.select(*keys, month_no, *hours)


def seasonality(df: DataFrame, report: str = "run_id", month: str = "month") -> DataFrame:
    """``(month_no, reports, <measure>_index...)``: how far each calendar month lies from an average one.

    A line's index is its value divided by the mean of its report, so neither
    units nor the size of a report matter; a month's index is the mean over all
    its lines. NULL values and reports with a mean of 0 give no index, and
    lines without a month from 1 to 12 are left out. Lines are added up per
    report and month before they meet, so one long report is no hot spot.
    """
    lines = df.select(report, month_number(F.col(month)).alias("month_no"), *MEASURES).filter(F.col("month_no").between(1, 12))
    means = lines.groupBy(report).agg(*[F.avg(m).alias(f"__{m}") for m in MEASURES])
    per_month = lines.groupBy(report, "month_no").agg(*[f(m).alias(f"{m}_{n}") for m in MEASURES for n, f in (("sum", F.sum), ("lines", F.count))])
    usable = {m: F.col(f"__{m}") != 0 for m in MEASURES}
    return per_month.join(means, report).groupBy("month_no").agg(
        F.count(F.lit(1)).alias("reports"),
        *[
            F.try_divide(F.sum(F.when(usable[m], F.col(f"{m}_sum") / F.col(f"__{m}"))), F.sum(F.when(usable[m], F.col(f"{m}_lines")))).alias(f"{m}_index")
            for m in MEASURES
        ],
    )
