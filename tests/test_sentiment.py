"""Lexicon polarity: the worked examples, both evaluation paths, and the range."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lectern.operators import sentiment

# A made-up lexicon for the tests: two polar words, one intensifier, one negator.
LEXICON = [("good", "polar", 700), ("bad", "polar", -700), ("very", "intensifier", 1300), ("not", "negator", None)]

CASES = [
    ("good", 0.7, 1),
    ("very good", 0.91, 1),
    ("isn't good", -0.35, 1),
    ("not very good", -0.455, 1),
    ("good bad", 0.0, 2),
    (None, 0.0, 0),
    ("", 0.0, 0),
    ("nothing here", 0.0, 0),
    ("Very GOOD!", 0.91, 1),
    ("very very good", 0.91, 1),
    ("not bad", 0.35, 1),
]


def lexicon(spark, rows=LEXICON):
    return spark.createDataFrame(rows, "term string, kind string, weight int")


def texts(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, text string")


@pytest.mark.parametrize("max_inline", [4096, 0])
def test_worked_examples(spark, max_inline):
    df = texts(spark, [c[0] for c in CASES])
    scored = sentiment.score_sentiment(df, "text", lexicon(spark), keys=("id",), max_inline_terms=max_inline)
    got = {r.id: (r.sentiment, r.n_matched) for r in scored.collect()}
    for i, (_, score, matched) in enumerate(CASES):
        assert got[i][0] == pytest.approx(score, abs=1e-12), CASES[i]
        assert got[i][1] == matched, CASES[i]


def test_contributions_are_clamped(spark):
    lex = lexicon(spark, [("great", "polar", 900), ("utterly", "intensifier", 1500), ("no", "negator", None)])
    df = texts(spark, ["utterly great", "no utterly great"])
    got = {r.id: r.sentiment for r in sentiment.score_sentiment(df, "text", lex, keys=("id",)).collect()}
    assert got == {0: 1.0, 1: pytest.approx(-0.675)}


@pytest.mark.parametrize("max_inline", [4096, 0])
def test_every_lexicon_needs_keys(spark, max_inline):
    with pytest.raises(TypeError):
        sentiment.score_sentiment(texts(spark, ["good"]), "text", lexicon(spark), max_inline_terms=max_inline)
    with pytest.raises(ValueError):
        sentiment.score_sentiment(texts(spark, ["good"]), "text", lexicon(spark), keys=(), max_inline_terms=max_inline)


WORDS = ["good", "bad", "very", "not", "x", "isn't", "so"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.sampled_from(WORDS), max_size=8).map(" ".join), min_size=1, max_size=8))
def test_paths_agree_and_stay_in_range(spark, values):
    df = texts(spark, values)
    inline = {r.id: (r.sentiment, r.n_matched) for r in sentiment.score_sentiment(df, "text", lexicon(spark), keys=("id",)).collect()}
    joined = {
        r.id: (r.sentiment, r.n_matched)
        for r in sentiment.score_sentiment(df, "text", lexicon(spark), keys=("id",), max_inline_terms=0).collect()
    }
    assert inline == joined
    assert all(-1.0 <= s <= 1.0 for s, _ in inline.values())
