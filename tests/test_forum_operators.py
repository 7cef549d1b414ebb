"""Comments and posts: calendar parts, current versions, sampling, reductions, reply trees."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lectern.functions.calendar import epoch_from_text, integer_from_text
from lectern.operators import comments, posts, reductions
from lectern.operators.threads import thread_depth

SCHEMA = ("comment_id long, post_id long, parent_id long, forum string, author string, created_utc string, "
          "retrieved_at timestamp, body string, score long")


def ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def comments_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_calendar_parts_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [("1609459199",), ("1609459200",), ("abc",), (None,), ("  1609459200",), ("1.6e9",), ("1609459200.0",),
             ("",), ("-62135596800",), ("253402300800",), ("99999999999999999999999",)], "created_utc string")
        got = [(r.year, r.month) for r in comments.with_calendar(df).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [(2020, 12), (2021, 1), (None, None), (None, None), (2021, 1), (None, None), (None, None),
                   (None, None), (1, 1), (None, None), (None, None)]


def test_integer_text(spark):
    df = spark.createDataFrame([("007",), (" 12",), ("1.2k",), ("NaN",), ("",), (None,), ("-3",)], "s string")
    got = [r[0] for r in df.select(integer_from_text(F.col("s"))).collect()]
    assert got == [7, 12, None, None, None, None, -3]


def test_epoch_range_bounds(spark):
    df = spark.createDataFrame([("-62135596801",), ("253402300799",)], "s string")
    assert [r[0] for r in df.select(epoch_from_text(F.col("s"))).collect()] == [None, 253402300799]


def test_drop_deleted_is_exact(spark):
    df = spark.createDataFrame([("ok",), ("[deleted]",), ("[removed]",), (None,), ("[Deleted]",), (" [deleted]",)], "body string")
    assert sorted(r.body for r in comments.drop_deleted(df).collect()) == sorted(["ok", "[removed]", "[Deleted]", " [deleted]"])


def test_current_version_rules(spark):
    rows = [
        (1, 10, None, "f", "a", "1", ts(1), "old", 5),
        (1, 10, None, "f", "a", "1", ts(2), "new", 1),
        (2, 10, None, "f", "a", "1", ts(3), "b", None),
        (2, 10, None, "f", "a", "1", ts(3), "a", 4),
        (3, 10, None, "f", "a", "1", ts(3), None, 4),
        (3, 10, None, "f", "a", "1", ts(3), "x", 4),
        (4, 10, None, "f", "a", "1", ts(3), "same", 4),
        (4, 10, None, "f", "a", "1", ts(3), "same", 4),
    ]
    got = {r.comment_id: (r.body, r.score) for r in comments.current_versions(comments_df(spark, rows)).collect()}
    assert got == {1: ("new", 1), 2: ("a", 4), 3: ("x", 4), 4: ("same", 4)}


def test_current_versions_merge_incrementally(spark):
    rows = [(i % 7, 1, None, "f", "a", "1", ts(1 + i % 5, i % 3), f"b{i}", i % 4) for i in range(60)]
    df = comments_df(spark, rows)
    whole = sorted(tuple(r) for r in comments.current_versions(df).collect())
    first = comments.current_versions(df.filter("score < 2"))
    merged = comments.current_versions(first.unionByName(df.filter("score >= 2")))
    replayed = comments.current_versions(merged.unionByName(df.filter("score < 2")))
    assert sorted(tuple(r) for r in merged.collect()) == whole
    assert sorted(tuple(r) for r in replayed.collect()) == whole


def test_keyed_sample_is_repeatable_and_complete_at_one(spark):
    df = spark.range(2000).withColumnRenamed("id", "comment_id")
    a = {r.comment_id for r in comments.keyed_sample(df, fraction=0.05).collect()}
    b = {r.comment_id for r in comments.keyed_sample(df.repartition(5), fraction=0.05).collect()}
    assert a == b and 40 <= len(a) <= 170
    assert comments.keyed_sample(df, fraction=1.0).count() == 2000


def test_fold_summary_of_one_to_five(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([3, 1, 4, 5, 2, None])], "comment_id long, score long")
    row = reductions.fold_summary(df, "score", "comment_id").first()
    assert tuple(row) == (15, 1, 5, 3)


def test_fold_summary_of_nothing(spark):
    df = spark.createDataFrame([(1, None)], "comment_id long, score long")
    assert tuple(reductions.fold_summary(df, "score", "comment_id").first()) == (0, None, None, None)


def test_labelled_total_and_tuple_extremes(spark):
    pairs = spark.createDataFrame([("A", 20), ("B", 30), ("C", 40), ("Z", 1)], "forum string, total long")
    assert tuple(reductions.labelled_total(pairs, "total").first()) == ("Total", 91)
    assert tuple(reductions.tuple_extremes(pairs, "forum", "total").first()) == ("A", 20, "Z", 1)
    empty = pairs.filter("false")
    assert tuple(reductions.tuple_extremes(empty, "forum", "total").first()) == (None, None, None, None)
    assert tuple(reductions.labelled_total(empty, "total").first()) == ("Total", 0)


def test_sum_by_key_gives_zero_for_all_null(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 3)], "forum string, score long")
    assert {r.forum: r.total for r in reductions.sum_by_key(df, "forum", "score").collect()} == {"a": 0, "b": 3}


def test_top_posts_order_numeric_scores(spark):
    df = spark.createDataFrame(
        [(1, "t1", "9", "f"), (2, "t2", "100", "f"), (3, "t3", "25", "f"), (4, "t4", None, "f"), (5, "t5", "1.2k", "f")],
        "post_id long, title string, score string, forum string")
    got = [(r.rank, r.score) for r in posts.top_posts(df).collect()]
    assert got == [(1, 100), (2, 25), (3, 9), (4, None), (5, None)]


def test_thread_depth_chains_missing_parents_and_loops(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 4), (6, 5), (7, 6), (8, 7), (9, 8), (10, 99), (11, 10),
            (12, 13), (13, 12), (14, 13), (15, 15), (16, 1)]
    df = spark.createDataFrame([(c, p, 7) for c, p in rows], "comment_id long, parent_id long, post_id long")
    got = {r.comment_id: (r.depth, r.root_id) for r in thread_depth(df).collect()}
    for i in range(1, 10):
        assert got[i] == (i - 1, 1)
    assert got[16] == (1, 1)
    for broken in (10, 11, 12, 13, 14, 15):
        assert got[broken] == (None, None)


def test_sample_rows_with_and_without_key(spark):
    df = spark.range(4000).withColumnRenamed("id", "comment_id")
    assert comments.sample_rows(df, 1.0).count() == 4000
    keyed = comments.sample_rows(df, 0.1, key="comment_id")
    assert {r.comment_id for r in keyed.collect()} == {r.comment_id for r in comments.keyed_sample(df, fraction=0.1).collect()}
    n = comments.sample_rows(df, 0.1, seed=5).count()
    assert 250 <= n <= 550
