"""Finding watched names in sentences, and pairs of names that share one.

A name is found in a sentence when it occurs as a substring ('bram' is in
'brambles'), or with ``match="word"`` only as a whole word.

Substring search tests every sentence against every name. For a watchlist of
up to ``MAX_INLINE_ENTITIES`` names the list is read once (its size checked
first) and inlined as an array literal, and a higher-order ``filter`` tests
all names inside the same projection: no join and no shuffle. Beyond that
bound an equi-join on each name's rarest piece of up to 3 characters proposes
sentences, which are then verified with ``contains``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalised_name, words

MAX_INLINE_ENTITIES = 64
GRAM = 3


def entity_list(watchlist: DataFrame, col: str = "entity") -> DataFrame:
    """One column ``entity``: names trimmed, lower-cased, distinct, blanks dropped."""
    names = watchlist.select(normalised_name(F.col(col)).alias("entity"))
    return names.filter(F.col("entity") != F.lit("")).distinct()


def _bounded_names(entities: DataFrame, limit: int) -> list[str] | None:
    """The names as a sorted list when there are at most ``limit`` of them, else None."""
    rows = entities.select("entity").limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return sorted(r["entity"] for r in rows)


def _found_inline(text: Column, names: Sequence[str]) -> Column:
    """Sorted array of ``names`` occurring as substrings of ``text``."""
    if not names:
        return F.array().cast("array<string>")
    return F.filter(F.array(*[F.lit(n) for n in names]), lambda e: text.contains(e))


def _pair_structs() -> Column:
    return F.expr(
        "CASE WHEN size(__found) < 2 THEN cast(array() AS array<struct<entity_a:string,entity_b:string>>) "
        "ELSE flatten(transform(sequence(0, size(__found) - 2), "
        "i -> transform(slice(__found, i + 2, size(__found) - i - 1), "
        "b -> named_struct('entity_a', __found[i], 'entity_b', b)))) END"
    )


def _pieces(text: Column) -> Column:
    """Distinct pieces of ``text`` with up to ``GRAM`` characters."""
    text = F.coalesce(text, F.lit(""))
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))

    def of_length(n: int) -> Column:
        return F.transform(places, lambda p: F.substring(text, p, F.lit(n)))

    return F.array_distinct(F.concat(*(of_length(n) for n in range(1, GRAM + 1))))


def _rarest_pieces(names: DataFrame, pieces: DataFrame) -> DataFrame:
    """``(entity, __gram)``: of each name's longest pieces, the one that the fewest sentences have."""
    longest = F.least(F.length("entity"), F.lit(GRAM))
    own = names.select("entity", F.explode(F.filter(_pieces(F.col("entity")), lambda p: F.length(p) == longest)).alias("__gram"))
    seen = pieces.join(own.select("__gram").distinct(), "__gram", "left_semi").groupBy("__gram").agg(F.count(F.lit(1)).alias("__n"))
    rated = own.join(seen, "__gram", "left").groupBy("entity").agg(F.min(F.struct(F.coalesce("__n", F.lit(0)).alias("n"), "__gram")).alias("__r"))
    # A name with a piece that no sentence has is in no sentence either.
    return rated.filter("__r.n > 0").select("entity", F.col("__r.__gram").alias("__gram"))


def _found_by_grams(sentences: DataFrame, keys: Sequence[str], text_col: str, entities: DataFrame) -> DataFrame:
    """``(keys, entity)`` for every name found as a substring, via a join on pieces of text.

    A name is looked up by its rarest piece, so that common letters propose few
    sentences. Pieces travel with the sentence's key alone; the text is joined
    once, to what they propose.
    """
    pieces = sentences.select(*keys, F.explode(_pieces(F.col(text_col))).alias("__gram"))
    proposed = pieces.join(_rarest_pieces(entities.select("entity"), pieces), "__gram").select(*keys, "entity")
    texts = sentences.select(*keys, F.col(text_col).alias("__text"))
    return proposed.join(texts, list(keys)).filter(F.col("__text").contains(F.col("entity"))).select(*keys, "entity")


def _found_by_words(sentences: DataFrame, keys: Sequence[str], text_col: str, entities: DataFrame) -> DataFrame:
    """``(keys, entity)`` for every name occurring as a whole word (an equi-join)."""
    tokens = sentences.select(*keys, F.explode(words(F.col(text_col))).alias("entity"))
    return tokens.join(entities.select("entity"), "entity", "left_semi").distinct()


def entity_mentions(
    sentences: DataFrame,
    entities: DataFrame,
    keys: Sequence[str] = ("book_id", "sentence_no"),
    text_col: str = "text",
    match: str = "substring",
    carry: Sequence[str] = (),
    max_inline: int = MAX_INLINE_ENTITIES,
) -> DataFrame:
    """``(keys, carry, entity)``: one row per sentence and name found in it, however often.

    ``keys`` must identify a sentence; ``carry`` columns of the sentence come along.
    Lists longer than ``max_inline`` are matched by a join instead of inline.
    """
    if match not in ("substring", "word"):
        raise ValueError(f"match must be 'substring' or 'word', not {match!r}")
    names = _bounded_names(entities, max_inline) if match == "substring" else None
    if names is not None:
        found = F.explode(_found_inline(F.col(text_col), names)).alias("entity")
        return sentences.select(*keys, *carry, found)
    search = _found_by_words if match == "word" else _found_by_grams
    mentions = search(sentences, keys, text_col, entities)
    if carry:
        mentions = mentions.join(sentences.select(*keys, *carry), list(keys))
    return mentions.select(*keys, *carry, "entity")


def entity_pairs(
    sentences: DataFrame,
    entities: DataFrame,
    keys: Sequence[str] = ("book_id", "sentence_no"),
    text_col: str = "text",
    match: str = "substring",
    max_inline: int = MAX_INLINE_ENTITIES,
) -> DataFrame:
    """``(keys, entity_a, entity_b)``: every unordered pair of names sharing a sentence.

    A sentence with k distinct names gives k(k-1)/2 rows; no name pairs with itself.
    """
    names = _bounded_names(entities, max_inline) if match == "substring" else None
    if names is not None:
        found = sentences.select(*keys, _found_inline(F.col(text_col), names).alias("__found"))
    else:
        mentions = entity_mentions(sentences, entities, keys, text_col, match, max_inline=max_inline)
        found = mentions.groupBy(*keys).agg(F.array_sort(F.collect_set("entity")).alias("__found"))
    return found.select(*keys, F.explode(_pair_structs()).alias("__pair")).select(
        *keys, "__pair.entity_a", "__pair.entity_b"
    )


def pair_label(a: Column, b: Column) -> Column:
    """The pair written as a list of two quoted names: ``['ann', 'bo']``."""
    return F.concat(F.lit("['"), a, F.lit("', '"), b, F.lit("']"))


def cooccurrence(pairs: DataFrame) -> DataFrame:
    """``(entity_a, entity_b, pair, count)``: sentences shared by each pair."""
    return (
        pairs.groupBy("entity_a", "entity_b")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("entity_a", "entity_b", pair_label(F.col("entity_a"), F.col("entity_b")).alias("pair"), "count")
    )
