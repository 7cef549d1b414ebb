"""An inverted index: for every word, the books and lines it occurs on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import words

#: Line numbers that one piece of a word's list covers.
PIECE_LINES = 4096


def word_index(lines: DataFrame, book: str = "book_id", line: str = "line_no", text: str = "value", piece: int = PIECE_LINES) -> DataFrame:
    """``(word, book, count, lines)``: occurrences, and the ascending numbers of the lines that hold the word.

    Lists are built in pieces of ``piece`` line numbers. A word that is on
    nearly every line of a long book is so gathered and sorted by many tasks,
    and the last one only puts sorted pieces in a row.
    """
    tokens = lines.select(book, line, F.explode(words(F.col(text))).alias("word"))
    part = F.floor(F.col(line) / piece).alias("__part")
    pieces = tokens.groupBy("word", book, part).agg(F.count(F.lit(1)).alias("__n"), F.array_sort(F.collect_set(line)).alias("__lines"))
    whole = pieces.groupBy("word", book).agg(F.sum("__n").alias("count"), F.array_sort(F.collect_list(F.struct("__part", "__lines"))).alias("__pieces"))
    return whole.select("word", book, "count", F.flatten("__pieces.__lines").alias("lines"))
