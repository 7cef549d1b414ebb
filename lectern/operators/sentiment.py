"""Lexicon polarity of a text, with intensifiers and negators.

The lexicon is a table ``(term, kind, weight)``: ``kind`` is ``polar``,
``intensifier`` or ``negator`` and ``weight`` is in thousandths (polarity of
a polar term, multiplier of an intensifier, NULL for a negator). A text is
lower-cased, every "n't" becomes " not", and it is cut into words. A polar
word contributes ``weight / 1000``; times ``weight / 1000`` of an intensifier
directly before it; times -0.5 when a negator directly precedes that phrase
(the intensifier if there is one, else the polar word). Each contribution is
clamped to [-1, 1], and the score is their mean, 0.0 when there is none.

Contributions are summed as integers in units of 1/2,000,000 and divided
once at the end, so scores do not depend on summation order.

For a lexicon of up to ``MAX_INLINE_TERMS`` terms (size checked first) the
lexicon is inlined as literals and every text is scored inside one projection
with higher-order functions: no join, no shuffle. Each word is first tested
against the term list with ``IN``, which Spark evaluates as a hash-set probe,
so only lexicon words reach the (linear) map lookup for their weight. A
larger lexicon is joined to the polar words instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import words

MAX_INLINE_TERMS = 1024
UNIT = 2_000_000  # contribution units per 1.0 of polarity
THOUSAND = 1000


def scoring_words(text: Column) -> Column:
    """Words of ``text`` for scoring: lower-cased, "n't" read as " not"."""
    return words(F.regexp_replace(F.lower(text), "n't", " not"))


def _lexicon_rows(lexicon: DataFrame, limit: int) -> list | None:
    rows = lexicon.select("term", "kind", "weight").limit(limit + 1).collect()
    return None if len(rows) > limit else rows


def _string_map(entries: dict[str, int]) -> Column:
    if not entries:
        return F.create_map().cast("map<string,bigint>")
    flat = []
    for term, weight in sorted(entries.items()):
        flat += [F.lit(term), F.lit(int(weight)).cast("bigint")]
    return F.create_map(*flat)


def _contribution(polar: Column, amp: Column, negated: Column) -> Column:
    """One contribution in 1/UNIT, from polar and intensifier weights in thousandths."""
    scaled = polar * F.coalesce(amp, F.lit(THOUSAND).cast("bigint"))
    value = F.when(negated, -scaled).otherwise(scaled * 2)
    return F.greatest(F.lit(-UNIT).cast("bigint"), F.least(F.lit(UNIT).cast("bigint"), value))


def _mean(total: Column, count: Column) -> Column:
    return F.when(count > 0, total.cast("double") / (count.cast("double") * UNIT)).otherwise(F.lit(0.0))


def _score_inline(df: DataFrame, text_col: str, rows: list, out: str, matched: str) -> DataFrame:
    polar = {r["term"]: r["weight"] for r in rows if r["kind"] == "polar" and r["weight"] is not None}
    amps = {r["term"]: r["weight"] for r in rows if r["kind"] == "intensifier" and r["weight"] is not None}
    negators = sorted({r["term"] for r in rows if r["kind"] == "negator"})
    polar_map, amp_map = _string_map(polar), _string_map(amps)
    polar_terms, amp_terms = sorted(polar), sorted(amps)
    w = F.col("__w")

    def lookup(word: Column, terms: list[str], weights: Column) -> Column:
        if not terms:
            return F.lit(None).cast("bigint")
        return F.when(word.isin(*terms), F.try_element_at(weights, word))

    def contribution(word: Column, i: Column) -> Column:
        weight = lookup(word, polar_terms, polar_map)
        before = F.get(w, i - 1)
        amp = lookup(before, amp_terms, amp_map)
        negator_slot = F.when(amp.isNull(), before).otherwise(F.get(w, i - 2))
        negated = F.coalesce(negator_slot.isin(*negators), F.lit(False)) if negators else F.lit(False)
        return F.when(weight.isNotNull(), _contribution(weight, amp, negated))

    parts = F.filter(F.transform(w, contribution), lambda x: x.isNotNull())
    scored = df.withColumn("__w", scoring_words(F.col(text_col)))
    scored = scored.withColumn("__parts", F.coalesce(parts, F.array().cast("array<bigint>"))).drop("__w")
    total = F.aggregate("__parts", F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    count = F.size("__parts")
    return scored.withColumn(out, _mean(total, count)).withColumn(matched, count.cast("int")).drop("__parts")


def _score_joined(
    df: DataFrame, text_col: str, keys: Sequence[str], lexicon: DataFrame, out: str, matched: str
) -> DataFrame:
    w = scoring_words(F.col(text_col))
    before1 = F.concat(F.array(F.lit(None).cast("string")), F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))))
    before2 = F.concat(
        F.array(F.lit(None).cast("string"), F.lit(None).cast("string")),
        F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
    )
    slots = df.select(
        *keys, F.explode(F.arrays_zip(w.alias("word"), before1.alias("b1"), before2.alias("b2"))).alias("__s")
    ).select(*keys, "__s.word", "__s.b1", "__s.b2")
    lex = lexicon.select("term", "kind", F.col("weight").cast("bigint").alias("weight"))
    polar = lex.filter((F.col("kind") == "polar") & F.col("weight").isNotNull()).select(
        F.col("term").alias("word"), F.col("weight").alias("__p")
    )
    amps = lex.filter((F.col("kind") == "intensifier") & F.col("weight").isNotNull()).select(
        F.col("term").alias("b1"), F.col("weight").alias("__a")
    )
    negators = lex.filter(F.col("kind") == "negator").select(F.col("term").alias("__neg")).distinct()
    hits = slots.join(polar, "word").join(amps, "b1", "left")
    hits = hits.withColumn("__slot", F.when(F.col("__a").isNull(), F.col("b1")).otherwise(F.col("b2")))
    hits = hits.join(negators.withColumn("__is_neg", F.lit(True)), F.col("__slot") == F.col("__neg"), "left")
    parts = hits.select(
        *keys, _contribution(F.col("__p"), F.col("__a"), F.coalesce(F.col("__is_neg"), F.lit(False))).alias("__c")
    )
    sums = parts.groupBy(*keys).agg(F.sum("__c").alias("__total"), F.count(F.lit(1)).alias("__n"))
    joined = df.join(sums, list(keys), "left")
    n = F.coalesce(F.col("__n"), F.lit(0))
    return (
        joined.withColumn(out, _mean(F.coalesce(F.col("__total"), F.lit(0)), n))
        .withColumn(matched, n.cast("int"))
        .drop("__total", "__n")
    )


def score_sentiment(
    df: DataFrame,
    text_col: str,
    lexicon: DataFrame,
    keys: Sequence[str],
    out: str = "sentiment",
    matched: str = "n_matched",
    max_inline_terms: int = MAX_INLINE_TERMS,
) -> DataFrame:
    """Add ``out`` (polarity in [-1, 1]) and ``matched`` (contributing words) to ``df``.

    ``keys`` must identify rows uniquely: a lexicon too large to inline is joined
    by them. They are required at any size, so that a growing lexicon breaks no call.
    """
    if not keys:
        raise ValueError("pass the keys that identify rows")
    rows = _lexicon_rows(lexicon, max_inline_terms)
    if rows is not None:
        return _score_inline(df, text_col, rows, out, matched)
    return _score_joined(df, text_col, keys, lexicon, out, matched)
