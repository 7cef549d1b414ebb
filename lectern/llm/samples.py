"""Bounded samples of labelled texts to fit a model on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(id_col: str, divisor: int) -> Column:
    """The id's fold: CRC-32 of its decimal text, modulo ``divisor``; -1 for a null id."""
    return F.coalesce(F.crc32(F.col(f"`{id_col}`").cast("string")) % divisor, F.lit(-1)).cast("int")


def labelled(docs: DataFrame, labels: DataFrame, label_col: str, most: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``label`` (0 or 1) and ``text`` of at most ``most`` labelled ids, those with the lowest hash.

    An id with both labels is left out; repeated equal labels count once. Of
    several texts with one id, only the least is taken.
    """
    label = F.col(f"`{label_col}`").cast("int")
    known = (
        labels.select(F.col(f"`{id_col}`").cast("long").alias("id"), label.alias("label"))
        .where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .where("label = other")
    )
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(most).select("id", "label")
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    one = texts.join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.min("text").alias("text"))
    return one.select("label", "text")
