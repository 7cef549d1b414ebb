"""Every fetched version of a row with the time span in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .comments import COMMENT_COLUMNS

_FETCHED = "retrieved_at"


def version_spans(fetched: DataFrame) -> DataFrame:
    """One row per comment and fetch time, with ``valid_from``, ``valid_to`` and ``body_changed``.

    Of rows fetched at the same time the one with the greatest score counts, then
    the greatest body, then the greatest other columns in their order, NULL
    lowest. A version holds until the comment's next one; the latest has no
    ``valid_to``. ``body_changed`` compares with the version before and is false
    for the first. Rows that are dealt out by comment are not shuffled again.
    """
    rest = [c for c in COMMENT_COLUMNS if c not in ("comment_id", _FETCHED, "score", "body")]
    best = F.max(F.struct("score", "body", *rest)).alias("__v")
    versions = fetched.groupBy("comment_id", _FETCHED).agg(best)
    versions = versions.select("comment_id", *[f"__v.{c}" for c in (*rest, "body", "score")], F.col(_FETCHED).alias("valid_from"))
    order = Window.partitionBy("comment_id").orderBy("valid_from")
    same = F.col("body").eqNullSafe(F.lag("body").over(order))
    return versions.select(
        "*",
        F.lead("valid_from").over(order).alias("valid_to"),
        ((F.row_number().over(order) > 1) & ~same).alias("body_changed"),
    )


def as_fetched(spans: DataFrame) -> DataFrame:
    """The rows of ``version_spans`` in the form in which they were fetched."""
    return spans.withColumnRenamed("valid_from", _FETCHED).select(*COMMENT_COLUMNS)


def as_of(spans: DataFrame, moment) -> DataFrame:
    """The comments as they were at ``moment``, a timestamp column or value."""
    at = F.lit(moment)
    return as_fetched(spans.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))))
