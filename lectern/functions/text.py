"""Column expressions for cutting text into words, sentences and tokens.

Every function here returns a Spark ``Column`` built from built-in SQL
functions, so the work stays in the JVM and inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of ASCII letters, ASCII digits or underscores, taken after
# lower-casing; every other character (punctuation, blanks, accented letters,
# emoji) separates words. "Ann's café_1" gives ann, s, caf, _1.
WORD_PATTERN = "[a-z0-9_]+"

# A sentence fragment ends at '.', '?', '!', a carriage return or a line feed.
SENTENCE_BREAK = "[.?!\r\n]"


def words(text: Column) -> Column:
    """Array of the words of ``text``, lower-cased, in text order.

    NULL text gives NULL; text without any word gives an empty array.
    """
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def sentence_pieces(text: Column) -> Column:
    """Array of the lower-cased fragments of ``text``.

    A text with k break characters gives k + 1 fragments, empty ones
    included and nothing trimmed, so fragment positions follow reading order.
    """
    return F.split(F.lower(text), SENTENCE_BREAK, -1)


def space_tokens(text: Column) -> Column:
    """Tokens of ``text`` split at single spaces, case and punctuation kept.

    Trailing spaces are removed first; leading and inner empty tokens stay,
    so ``" a  b "`` gives ``["", "a", "", "b"]``. An empty text gives one empty
    token and a text made only of spaces gives none.
    """
    stripped = F.rtrim(text)
    return (
        F.when((text != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def normalised_name(name: Column) -> Column:
    """A hand-typed name with its outer blanks removed and in lower case."""
    return F.lower(F.trim(name))


def non_empty(text: Column) -> Column:
    """True for strings other than the empty string; NULL stays unknown."""
    return text != F.lit("")
