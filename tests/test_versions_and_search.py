"""Bucketed upserts, version histories, passage search, busy days, links and topics on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from compare import rows
from pyspark.sql import functions as F

from lectern.operators import bursts, comments, history, links, passages, topics
from lectern.plans import forum
from lectern.sources.buckets import bucket_folders, buckets_for, upsert
from lectern.sources.schemas import COMMENTS

START = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)


def deliveries(spark, n=300, seed=1):
    """Made-up fetches of 40 comments, with repeats, edits and missing bodies."""
    rng = random.Random(seed)
    made = [
        (rng.randrange(40), 1, None, "f", rng.choice(["a", None]), "1600000000", START + dt.timedelta(hours=rng.randrange(30)), rng.choice(["x", "y", None]), rng.randrange(3))
        for _ in range(n)
    ]
    return spark.createDataFrame(made + made[:20], COMMENTS)


def current(rows_):
    return comments.current_versions(rows_, dealt=True)


def test_upsert_rewrites_only_the_buckets_of_a_delivery(spark, scratch):
    first = deliveries(spark)
    upsert(first, scratch, "comment_id", current, buckets=8)
    _, before = bucket_folders(spark, scratch)
    one = first.filter("comment_id = 7").limit(1).withColumn("retrieved_at", F.lit(START + dt.timedelta(days=9)))
    table = upsert(one, scratch, "comment_id", current, buckets=99)
    count, after = bucket_folders(spark, scratch)
    assert count == 8 and len(before) > 4
    assert sum(before[b] != after[b] for b in after) == 1
    assert rows(table.collect()) == rows(comments.current_versions(first.unionByName(one)).collect())


def test_large_tables_get_more_buckets(spark, scratch):
    with open(f"{scratch}/table", "wb") as file:
        file.truncate(400 << 20)
    assert buckets_for(spark, scratch) >= 20


def test_a_bucket_is_shared_out_when_a_delivery_outgrows_it(spark, scratch):
    first = deliveries(spark)
    upsert(first, scratch, "comment_id", history.version_spans, 2, history.as_fetched)
    table = upsert(first, scratch, "comment_id", history.version_spans, 8, history.as_fetched)
    count, folders = bucket_folders(spark, scratch)
    assert count == len(folders) == 2
    assert table.select(F.input_file_name()).distinct().count() == 8
    assert rows(table.collect()) == rows(history.version_spans(first).collect())


def test_an_empty_delivery_makes_an_empty_table(spark, scratch):
    none = deliveries(spark).limit(0)
    assert upsert(none, scratch, "comment_id", current, buckets=4).count() == 0
    assert upsert(deliveries(spark), scratch, "comment_id", current, buckets=4).count() == 40


def test_history_is_the_same_however_it_was_delivered(spark, scratch):
    whole = deliveries(spark)
    expected = rows(history.version_spans(whole).collect())
    late, early = whole.filter("score > 0"), whole.filter("score < 2")
    for part in (late, early, late):
        table = upsert(part, scratch, "comment_id", history.version_spans, 4, history.as_fetched)
    assert rows(table.collect()) == expected


def test_history_shows_any_past_moment(spark):
    whole = deliveries(spark)
    spans = history.version_spans(whole)
    for hours in (0, 7, 29):
        moment = START + dt.timedelta(hours=hours)
        seen = comments.current_versions(whole.filter(F.col("retrieved_at") <= F.lit(moment)))
        assert rows(history.as_of(spans, moment).collect()) == rows(seen.select(*comments.COMMENT_COLUMNS).collect())


def test_search_ranks_rare_words_first(spark):
    texts = ["the cat sat", "the dog sat", "the owl", "", "...", "the the the", "an owl and an owl"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = passages.search(df, ["the OWL", "the OWL", "zebra", ""], ["id"], k=3).collect()
    assert [(r.phrase, r["rank"], r.id) for r in got] == [("the OWL", 1, 2), ("the OWL", 2, 6), ("the OWL", 3, 5)]
    assert passages.search(df.limit(0), ["owl"], ["id"]).count() == 0
    assert passages.search(df, [], ["id"]).count() == 0


def test_busy_days_match_a_full_calendar(spark):
    rng, days = random.Random(3), defaultdict(int)
    for d in range(120):
        days[d] = rng.choice([0, 0, 1, 3, 4]) + (40 if d in (10, 60, 61, 100) else 0)
    events = [("f", START.date() + dt.timedelta(days=d)) for d, n in days.items() for _ in range(n)]
    first, expected = min(d for d, n in days.items() if n), {}
    for d, n in days.items():
        past = [days.get(x, 0) for x in range(d - 28, d)]
        mean = sum(past) / 28
        spread = (sum((x - mean) ** 2 for x in past) / 28) ** 0.5
        if d - first >= 28 and n >= 5 and n > mean + 3 * spread:
            expected[START.date() + dt.timedelta(days=d)] = (n, pytest.approx(mean), pytest.approx(spread))
    got = bursts.busy_days(spark.createDataFrame(events, "forum string, day date"), "forum").collect()
    assert expected and {r.day: (r.events, r.expected, r.spread) for r in got} == expected


@pytest.mark.parametrize("text,expected", [
    ("See HTTPS://www.News.example.", ["www.news.example"]),
    ("http://a.example:80/?u=http://b.example", ["a.example", "b.example"]),
    ("http://a.examplehttp://b.example http://...", ["a.examplehttp", "b.example"]),
    ("http://a.example http://A.example/x ftp://c.example", ["a.example"]),
    (None, []),
])
def test_sites_of_a_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(links.sites(F.col("t"))).first()[0] == expected


def test_topics_tell_planted_subjects_apart(spark):
    rng = random.Random(5)
    subjects = {1: "river boat sail anchor harbour captain".split(), 2: "oven flour butter sugar dough bake".split()}
    texts = [(month, " ".join(rng.choices(subjects[month], k=12)) + " the and") for month in subjects for _ in range(150)]
    df = spark.createDataFrame([*texts, (1, ""), (2, None)], "month int, text string")
    got = topics.topic_shares(df, "text", ["month"], topics=2, top_words=6).collect()
    for month, its in subjects.items():
        best = max((r for r in got if r.month == month), key=lambda r: r.share)
        assert best.share > 0.8 and set(best.words) == set(its)
        assert sum(r.share for r in got if r.month == month) == pytest.approx(1)


def test_topics_prepare_each_text_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def noted(text):
        seen.add(1)
        return text

    df = spark.createDataFrame([(1, f"river boat sail {w}") for w in ("rain", "wind") * 20], "month int, text string")
    got = topics.topic_shares(df.select("month", noted("text").alias("text")), "text", ["month"], topics=2, steps=2).collect()
    assert sum(r.share for r in got) == pytest.approx(1)
    assert seen.value == 40


def test_topics_of_a_text_are_those_of_plain_steps():
    rng = np.random.default_rng(4)
    likely, prior = rng.dirichlet(np.full(50, 0.3), 3).T, np.full(3, 1 / 3)
    sizes = [5, 0, 12, 1, topics.BLOCK + 9]
    first, ids = np.append(0, np.cumsum(sizes)), rng.integers(0, 50, sum(sizes))
    got = topics.text_topics(first, ids, likely, prior)
    for i, size in enumerate(sizes):
        weights = np.ones(3)
        for _ in range(3000 if size else 0):
            belief = np.exp(topics._digamma(weights))
            own = likely[ids[first[i] : first[i + 1]]] * belief
            weights = prior + (own / own.sum(axis=1, keepdims=True)).sum(axis=0)
        assert got[i] == pytest.approx(weights / weights.sum() if size else np.zeros(3), abs=0.01)


def test_comment_topics_share_out_every_month(spark, sf0001):
    sums = forum.comment_topics(spark, sf0001, k=3).groupBy("year", "month").agg(F.sum("share").alias("s")).collect()
    assert sums and all(r.s == pytest.approx(1) for r in sums)
