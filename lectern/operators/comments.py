"""Cleaning and summarising a forum comment dump.

The dump repeats rows and carries later versions of the same comment. The
current version of a comment is the one fetched last; ties go to the greater
score, then the greater body (NULLs lowest). Choosing it is a ``max`` over a
struct ordered that way, which is associative, commutative and idempotent:
merging new deliveries into an earlier result gives the same table as one
pass over everything, in any order, and replaying a delivery changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import as_timestamp, epoch_from_text, utc_month, utc_year
from ..functions.sampling import in_sample

COMMENT_COLUMNS = (
    "comment_id",
    "post_id",
    "parent_id",
    "forum",
    "author",
    "created_utc",
    "retrieved_at",
    "body",
    "score",
)
# Fields that decide which version of a comment is current, in priority order.
VERSION_ORDER = ("retrieved_at", "score", "body")
DELETED_MARKERS = ("[deleted]",)


def current_versions(df: DataFrame, key: str = "comment_id", order: Sequence[str] = VERSION_ORDER, columns: Sequence[str] | None = None, dealt: bool = False) -> DataFrame:
    """One row per ``key``: the version with the greatest ``order`` fields (NULL lowest).

    Columns keep their names and order. With ``columns``, only the key and these
    are returned, and columns that can't change them are not read. Rows are
    dealt out by key first, which leaves one shuffle and one sort; with ``dealt``
    they already are.
    """
    wanted = [c for c in df.columns if c == key or columns is None or c in columns]
    fields = [*order, *(c for c in df.columns if c != key and c not in order)]
    last = max((fields.index(c) for c in wanted if c != key), default=0)
    best = F.max(F.struct(*fields[: last + 1])).alias("__v")
    rows = df.select(key, *fields[: last + 1])
    picked = (rows if dealt else rows.repartition(key)).groupBy(key).agg(best)
    return picked.select(*[F.col(c if c == key else f"__v.{c}").alias(c) for c in wanted])


def drop_deleted(df: DataFrame, col: str = "body", markers: Sequence[str] = DELETED_MARKERS) -> DataFrame:
    """Rows whose ``col`` is not NULL and not exactly one of ``markers``."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*markers))


def with_calendar(df: DataFrame, epoch_text_col: str = "created_utc", keep_epoch: bool = False) -> DataFrame:
    """Add UTC ``year`` and ``month`` from epoch text; NULL when it is unreadable."""
    epoch = epoch_from_text(F.col(epoch_text_col))
    out = df.withColumn("__epoch", epoch)
    out = out.withColumn("year", utc_year(F.col("__epoch"))).withColumn("month", utc_month(F.col("__epoch")))
    return out if keep_epoch else out.drop("__epoch")


def with_created_at(df: DataFrame, epoch_text_col: str = "created_utc") -> DataFrame:
    """Add ``created_at`` (UTC instant), ``year`` and ``month`` from epoch text."""
    out = with_calendar(df, epoch_text_col, keep_epoch=True)
    return out.withColumn("created_at", as_timestamp(F.col("__epoch"))).drop("__epoch")


def monthly_counts(df: DataFrame, count_col: str = "count") -> DataFrame:
    """``(year, month, count)``; rows without a month form one NULL group."""
    return df.groupBy("year", "month").agg(F.count(F.lit(1)).alias(count_col))


def keyed_sample(df: DataFrame, key: str = "comment_id", fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Rows whose keyed md5 hash falls in the sample; the same rows on every run."""
    return df.filter(in_sample(F.col(key), fraction, seed))


def sample_rows(df: DataFrame, fraction: float = 0.05, seed: int = 42, key: str | None = None) -> DataFrame:
    """A sample of ``df`` without replacement; every row at a fraction of 1 or more.

    With ``key`` the sample is keyed (``keyed_sample``): the same rows on every
    run and partitioning. Without it, Spark's seeded Bernoulli sample is used,
    which is repeatable only for the same partitioning of the input.
    """
    if fraction >= 1:
        return df
    if key is not None:
        return keyed_sample(df, key, fraction, seed)
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def distinct_authors(author: str = "author", ignore: Sequence[str] = ("[deleted]",)):
    """Count of distinct author texts, NULLs and ``ignore`` markers left out."""
    return F.count_distinct(F.when(~F.col(author).isin(*ignore), F.col(author)))
