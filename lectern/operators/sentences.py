"""Sentence fragments numbered in reading order.

Numbering needs, for every line, the number of fragments on all earlier lines
of its book: a prefix sum. A window over a whole book would put one book in
one task, so the sum is taken in two levels. Lines are grouped into blocks of
``block_lines`` consecutive line numbers; a small table of block totals gets
its running sum per book, and each block gets its own running sum over at
most ``block_lines`` rows. Line numbers are 32-bit integers, so with the
default of 2^12 lines per block one window holds at most 4,096 lines and the
other at most 2^19 small block totals, however large a book is; smaller books
still spread over several blocks, and so over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import sentence_pieces

# Lines per block. With 32-bit line numbers a book has at most 2^19 blocks of
# at most 2^12 lines, which bounds both windows of the prefix sum.
DEFAULT_BLOCK_LINES = 1 << 12


def numbered_sentences(
    lines: DataFrame,
    key: str = "book_id",
    order: str = "line_no",
    text: str = "value",
    block_lines: int = DEFAULT_BLOCK_LINES,
    keep_empty: bool = False,
) -> DataFrame:
    """``(key, sentence_no, order, text)``: lower-cased fragments numbered from 0 per ``key``.

    Fragments are cut at '.', '?', '!', CR and LF and are not trimmed. Empty
    fragments take a number and are then dropped unless ``keep_empty``.
    """
    pieces = lines.select(
        F.col(key),
        F.col(order),
        F.floor(F.col(order) / F.lit(block_lines)).alias("__block"),
        sentence_pieces(F.col(text)).alias("__pieces"),
    ).withColumn("__n", F.size("__pieces").cast("long"))

    earlier = Window.unboundedPreceding, -1
    block_totals = pieces.groupBy(key, "__block").agg(F.sum("__n").alias("__block_n"))
    block_starts = block_totals.select(
        key,
        "__block",
        F.coalesce(
            F.sum("__block_n").over(Window.partitionBy(key).orderBy("__block").rowsBetween(*earlier)), F.lit(0)
        ).alias("__block_start"),
    )
    line_starts = pieces.withColumn(
        "__line_start",
        F.coalesce(
            F.sum("__n").over(Window.partitionBy(key, "__block").orderBy(order).rowsBetween(*earlier)), F.lit(0)
        ),
    )
    numbered = line_starts.join(block_starts, [key, "__block"]).select(
        key,
        order,
        (F.col("__block_start") + F.col("__line_start")).alias("__start"),
        F.posexplode("__pieces").alias("__pos", "text"),
    )
    out = numbered.select(
        key, (F.col("__start") + F.col("__pos")).cast("long").alias("sentence_no"), order, "text"
    )
    return out if keep_empty else out.filter(F.col("text") != F.lit(""))


def with_chunk(df: DataFrame, number_col: str = "sentence_no", size: int = 500, out: str = "chunk") -> DataFrame:
    """Add ``out``: ``number_col`` divided by ``size``, rounded down."""
    return df.withColumn(out, F.floor(F.col(number_col) / F.lit(size)).cast("long"))


def mentioning(df: DataFrame, text_col: str, entity: str) -> DataFrame:
    """Rows whose ``text_col`` contains ``entity`` as a literal substring."""
    return df.filter(F.col(text_col).contains(F.lit(entity)))
