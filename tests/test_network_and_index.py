"""Influence, cohorts, the word index, label reports and shards, against small exact solutions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.functions.sampling import keyed_fold
from lectern.operators import classify, cohorts, influence, json_events, word_index
from lectern.plans import books, forum, messages
from lectern.sources import files
from lectern.sources.tables import latest_version


def exact_influence(links, damping=0.85):
    """The linear system solved whole; members without links hand their part to everyone."""
    names = sorted({x for a, b, _ in links for x in (a, b)})
    at, n = {x: i for i, x in enumerate(names)}, len(names)
    weights = np.zeros((n, n))
    for a, b, w in links:
        weights[at[b], at[a]] += w
    out = weights.sum(axis=0)
    share = np.where(out > 0, weights / np.where(out > 0, out, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - damping * share, np.full(n, (1 - damping) / n))))


NETWORKS = {
    "chain": [("a", "b", 1), ("b", "c", 1), ("c", "d", 1)],
    "loop that keeps all it gets": [("a", "b", 3), ("b", "a", 1), ("c", "a", 1)],
    "hub": [(f"u{i}", "hub", 1 + i % 3) for i in range(400)] + [("hub", "u1", 1)],
    "random": [(f"u{random.Random(i).randrange(60)}", f"v{random.Random(-i - 1).randrange(40)}", 1) for i in range(300)] + [(f"v{i}", f"u{i * 7 % 60}", 2) for i in range(30)],
}


@pytest.mark.parametrize("name", NETWORKS)
def test_influence_matches_the_exact_solution(spark, name):
    links = NETWORKS[name]
    got = {r.member: r for r in influence.influence(spark.createDataFrame(links, "source string, target string, weight long")).collect()}
    expected = exact_influence(links)
    received = Counter()
    for _, b, w in links:
        received[b] += w
    assert got.keys() == expected.keys()
    assert sum(r.influence for r in got.values()) == pytest.approx(1)
    for member, r in got.items():
        assert r.influence == pytest.approx(expected[member], rel=1e-3) and r.received == received[member]


def test_author_influence_follows_the_replies(spark, sf0001):
    current = {r.comment_id: r for r in forum.current_comments(spark, sf0001).collect()}
    links = []
    for r in current.values():
        parent = current.get(r.parent_id)
        if parent and None not in (r.author, parent.author) and "[deleted]" not in (r.author, parent.author) and r.author != parent.author:
            links.append((r.author, parent.author, 1))
    expected = exact_influence(links)
    got = {r.author: r.influence for r in forum.author_influence(spark, sf0001).collect()}
    assert got == pytest.approx(expected, rel=1e-3)


def test_no_links_have_no_members(spark):
    assert influence.influence(spark.createDataFrame([], "source string, target string, weight long")).count() == 0


def test_cohorts_cross_the_new_year(spark):
    rows = [("a", 2020, 12), ("a", 2021, 1), ("a", 2021, 1), ("b", 2020, 12), ("c", 2021, 3)]
    got = sorted(tuple(r) for r in cohorts.retention(spark.createDataFrame(rows, "who string, year int, month int"), "who").collect())
    assert got == [(2020, 12, 0, 2, 1.0), (2020, 12, 1, 1, 0.5), (2021, 3, 0, 1, 1.0)]


def test_a_word_on_every_line_is_indexed_in_pieces(spark):
    lines = [(1, n, "the " * (1 + n % 2) + ("end" if n == 999 else "")) for n in range(1000)]
    table = spark.createDataFrame(lines, "book_id long, line_no int, value string").repartition(7)
    got = {r.word: r for r in word_index.word_index(table, piece=64).collect()}
    assert got["the"].lines == list(range(1000)) and got["the"]["count"] == 1500
    assert got["end"].lines == [999] and got["end"]["count"] == 1


def test_the_index_sums_to_the_word_counts(spark, sf001):
    index = books.book_word_index(spark, sf001)
    sums = {r.word: r.n for r in index.groupBy("word").agg(F.sum("count").alias("n")).collect()}
    assert sums == {r.word: r["count"] for r in books.book_word_counts(spark, sf001).collect()}


def test_shards_are_joined_in_any_order_and_number(spark):
    shards = [spark.createDataFrame([(k, f"{k}")], f"a{k} int, b{k} string") for k in range(150)]
    joined = files.union_all(shards)
    assert joined.columns == ["a0", "b0"]
    assert sorted(map(tuple, joined.collect())) == sorted((k, f"{k}") for k in range(150))
    assert sorted(map(tuple, files.union_all(shards[::-1]).collect())) == sorted(map(tuple, joined.collect()))
    with pytest.raises(ValueError, match="1, 2 columns"):
        files.union_all([shards[0], shards[1].select("a1")])


@pytest.mark.parametrize("ts,expected", [
    ("2021-02-28T23:59:59Z", (2021, 2)), ("2021-02-29T00:00:00Z", (None, None)), ("2021-02-28T24:00:00Z", (None, None)),
    ("2021-02-28T00:00:00Z\n", (None, None)), ("2021-2-28T00:00:00Z", (None, None)), ("2021-02-28", (None, None)), (None, (None, None)),
])
def test_only_real_times_have_a_month(spark, ts, expected):
    row = spark.createDataFrame([(ts,)], "ts string").select(*json_events.utc_month_of(F.col("ts"))).first()
    assert tuple(row) == expected


def test_label_report_counts_each_label_both_ways(spark):
    pairs = [("ham", "ham")] * 5 + [("ham", "spam")] + [("spam", "ham")] * 2 + [("odd", "ham")]
    got = {r.label: r for r in classify.label_report(spark.createDataFrame(pairs, "label string, predicted_label string")).collect()}
    assert tuple(got["ham"])[1:] == (6, 8, 5, 5 / 8, 5 / 6, 10 / 14)
    assert tuple(got["spam"])[1:] == (2, 1, 0, 0.0, 0.0, 0.0)
    assert tuple(got["odd"])[1:] == (1, 0, 0, None, 0.0, 0.0)


def test_label_report_agrees_with_the_accuracy(spark, sf001, scratch):
    report = messages.spam_label_report(spark, sf001, model_dir=scratch).collect()
    total = messages.spam_predictions(spark, sf001, model_dir=scratch).count()
    assert sum(r.actual for r in report) == sum(r.predicted for r in report) == total
    assert sum(r.correct for r in report) / total == pytest.approx(messages.spam_accuracy(spark, sf001, model_dir=scratch).first().accuracy)


def test_tuning_chooses_by_cross_validation(spark, sf001, scratch):
    from pyspark.ml.classification import LogisticRegression

    got = {r.penalty: r for r in messages.spam_classifier_tune(spark, sf001, model_dir=scratch).collect()}
    assert set(got) == {0.01, 0.1, 1.0} and latest_version(spark, scratch) is not None
    chosen = [p for p, r in got.items() if r.chosen]
    assert chosen == [max(got, key=lambda p: (got[p].cv_accuracy, p))]
    assert [p for p, r in got.items() if r.test_accuracy is not None] == chosen
    # One penalty again, with whole pipelines that run until they converge.
    train = messages.messages_validate(spark, sf001).filter("split = 'train'").withColumn("fold", keyed_fold(F.col("message_id"), 5, 42)).cache()
    right = 0
    for fold in range(5):
        model = classify.train_classifier(train.filter(F.col("fold") != fold), reg_param=0.1, max_iter=1000)
        right += model.predict(train.filter(F.col("fold") == fold)).filter("predicted_label = label").count()
    assert got[0.1].cv_accuracy == pytest.approx(right / train.count(), abs=0.02)
    assert LogisticRegression().getMaxIter() == 100


def test_predictions_follow_changed_training_rows(spark, scratch, sf0001):
    """With all training labels swapped, a model saved before must not answer."""
    table = spark.read.parquet(f"{sf0001}/messages.parquet")
    table.write.parquet(f"{scratch}/a/messages.parquet")
    swapped = F.when(F.col("split") == "test", F.col("label")).when(F.lower(F.trim("label")) == "spam", "ham").otherwise("spam")
    table.where("label IS NOT NULL").withColumn("label", swapped).write.parquet(f"{scratch}/b/messages.parquet")
    before = messages.spam_accuracy(spark, f"{scratch}/a", model_dir=f"{scratch}/model").first().accuracy
    after = messages.spam_accuracy(spark, f"{scratch}/b", model_dir=f"{scratch}/model").first().accuracy
    assert after < 0.5 < before
    new = messages.spam_score_new_messages(spark, f"{scratch}/a", model_dir=f"{scratch}/model")
    assert new.filter("predicted_label = 'spam'").count() > new.count() / 2


def test_frequent_words_are_estimated_within_a_hundredth(spark, sf001):
    exact = {r.word: r["count"] for r in forum.comment_word_counts(spark, sf001).collect()}
    total, last = sum(exact.values()), sorted(exact.values())[-20]
    got = {r.word: r.est_count for r in forum.approx_top_comment_words(spark, sf001).collect()}
    assert len(got) == 20 and all(abs(n - exact[w]) <= 0.01 * total for w, n in got.items())
    assert {w for w, n in exact.items() if n > last + 0.01 * total} <= set(got)


def test_frequent_items_of_a_large_vocabulary(spark):
    from lectern.operators import approx

    rng = random.Random(2)
    values = [f"w{int(rng.paretovariate(0.6))}" for _ in range(60_000)]
    exact = defaultdict(int, Counter(values))
    got = approx.frequent_items(spark.createDataFrame([(v,) for v in values], "item string").repartition(9), "item", 10, tracked=1000).collect()
    assert len(got) == 10 and all(abs(r.est_count - exact[r["item"]]) <= 0.01 * len(values) for r in got)
