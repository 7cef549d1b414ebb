"""Declared schemas of the tables the jobs read.

Reading with a declared schema skips inference passes and fails loudly when a
delivery changes shape.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


COMMENTS = _schema(
    ("comment_id", LongType()),
    ("post_id", LongType()),
    ("parent_id", LongType()),
    ("forum", StringType()),
    ("author", StringType()),
    ("created_utc", StringType()),
    ("retrieved_at", TimestampType()),
    ("body", StringType()),
    ("score", LongType()),
)

POSTS = _schema(
    ("post_id", LongType()),
    ("forum", StringType()),
    ("author", StringType()),
    ("created_utc", LongType()),
    ("title", StringType()),
    ("selftext", StringType()),
    ("url", StringType()),
    ("score", StringType()),
    ("nsfw", BooleanType()),
)

BOOK_LINES = _schema(("book_id", LongType()), ("line_no", IntegerType()), ("value", StringType()))

MESSAGES = _schema(
    ("message_id", LongType()),
    ("split", StringType()),
    ("message", StringType()),
    ("label", StringType()),
)

DELAY_PARTS = _schema(
    ("run_id", LongType()),
    ("part_file", StringType()),
    ("line_no", IntegerType()),
    ("month", StringType()),
    ("arrival", DoubleType()),
    ("departure", DoubleType()),
    ("combined", DoubleType()),
)

JSON_DOCS = _schema(("file_id", LongType()), ("path", StringType()), ("content", StringType()))

LEXICON = _schema(("term", StringType()), ("kind", StringType()), ("weight", IntegerType()))

WATCHLIST = _schema(("entity", StringType()), ("note", StringType()))

# One event object of a landed JSON file.
JSON_EVENT = _schema(
    ("event_id", LongType()),
    ("kind", StringType()),
    (
        "user",
        _schema(("id", LongType()), ("name", StringType()), ("home", _schema(("city", StringType())))),
    ),
    ("tags", ArrayType(StringType())),
    ("ts", StringType()),
    ("value", DoubleType()),
    ("note", StringType()),
)

# Headerless, tab-separated monthly delay report shard: columns by position.
DELAY_REPORT_LINE = _schema(
    ("month", StringType()),
    ("arrival", DoubleType()),
    ("departure", DoubleType()),
    ("combined", DoubleType()),
)

TABLES = {
    "comments": COMMENTS,
    "posts": POSTS,
    "book_lines": BOOK_LINES,
    "messages": MESSAGES,
    "delay_parts": DELAY_PARTS,
    "json_docs": JSON_DOCS,
    "lexicon": LEXICON,
    "watchlist": WATCHLIST,
}
