"""Approximate aggregates against brute force, within their stated error bounds."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.ml.feature import StopWordsRemover

from lectern.operators import approx
from lectern.plans import books, forum, messages


def test_distinct_estimates_within_five_percent(spark):
    rnd = random.Random(7)
    rows = []
    for book, vocab in ((1, 50), (2, 3000), (3, 20000), (4, 1)):
        rows += [(book, f"w{rnd.randrange(vocab)}") for _ in range(vocab * 3)]
    rows += [(5, None)]
    df = spark.createDataFrame(rows, "book_id long, word string")
    got = {r.book_id: (r.approx_distinct, r.words) for r in approx.approx_distinct_per_group(df, ["book_id"], "word").collect()}
    exact = defaultdict(set)
    totals = Counter()
    for b, w in rows:
        totals[b] += 1
        if w is not None:
            exact[b].add(w)
    for b in totals:
        est, n = got[b]
        assert n == totals[b]
        assert abs(est - len(exact[b])) <= 0.05 * max(len(exact[b]), 1)


def test_book_vocabulary_estimate(spark, sf001):
    got = {r.book_id: r for r in books.approx_vocabulary_size(spark, sf001).collect()}
    tokens = books.book_word_tokens(spark, sf001).collect()
    exact = defaultdict(set)
    for t in tokens:
        exact[t.book_id].add(t.word)
    assert set(got) == set(exact)
    for b, words in exact.items():
        assert abs(got[b].approx_distinct - len(words)) <= 0.05 * len(words)
        assert got[b].words == sum(1 for t in tokens if t.book_id == b)


def _rank_ok(values, value, q, tolerance):
    ordered = sorted(values)
    n = len(ordered)
    lo = sum(1 for v in ordered if v < value)
    hi = sum(1 for v in ordered if v <= value)
    target = q * n
    return lo - tolerance * n <= target <= hi + tolerance * n


def test_quantiles_within_one_percent_of_rank(spark):
    rnd = random.Random(3)
    rows = [(2021, 1, rnd.randint(-50, 5000)) for _ in range(5000)]
    rows += [(2021, 2, 7)] + [(2021, 3, v) for v in (-3, -3, 1000000, 0)]
    df = spark.createDataFrame(rows, "year int, month int, score long")
    by_month = defaultdict(list)
    for y, m, v in rows:
        by_month[(y, m)].append(v)
    for r in approx.approx_quantiles_per_group(df, ["year", "month"], "score").collect():
        values = by_month[(r.year, r.month)]
        assert r.comments == len(values)
        assert _rank_ok(values, r.p50, 0.5, 0.01) and _rank_ok(values, r.p90, 0.9, 0.01)


def test_monthly_score_quantiles_on_comments(spark, sf001):
    result = forum.approx_monthly_score_quantiles(spark, sf001).collect()
    dated = forum.comments.with_calendar(forum.current_comments(spark, sf001)).collect()
    by_month = defaultdict(list)
    for r in dated:
        if r.year is not None and r.score is not None:
            by_month[(r.year, r.month)].append(r.score)
    assert {(r.year, r.month) for r in result} == set(by_month)
    for r in result:
        values = by_month[(r.year, r.month)]
        assert r.comments == len(values)
        assert _rank_ok(values, r.p50, 0.5, 0.01) and _rank_ok(values, r.p90, 0.9, 0.01)


def test_stop_words_removed_like_a_plain_list_filter(spark, sf001):
    stop = {w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")}
    tokens = {r.message_id: r.tokens for r in messages.message_tokens(spark, sf001).collect()}
    for r in messages.message_tokens_no_stop_words(spark, sf001).collect():
        assert r.tokens == [t for t in tokens[r.message_id] if t not in stop]


def test_coefficients_are_the_model_weights(spark, sf001, scratch):
    df = messages.spam_classifier_coefficients(spark, sf001, model_dir=scratch)
    model = messages.saved_classifier(spark, sf001, scratch)
    weights = model.model.stages[3].coefficients.toArray()
    got = {r.slot: r.coefficient for r in df.collect()}
    assert got == {i: w for i, w in enumerate(weights) if w != 0.0}
