"""Streaming jobs end equal to the batch jobs, across restarts and late deliveries."""

from __future__ import annotations

import datetime as dt
from functools import partial

import pytest
from compare import rows
from pyspark.sql import functions as F

from lectern.operators import comments
from lectern.sources.schemas import COMMENTS
from lectern.sources.tables import complete_versions, read_published
from lectern.streaming import comments as streams

JAN_2021 = "1609459200"
FEB_2021 = "1612137600"


def delivery(spark, rows_):
    return spark.createDataFrame(rows_, COMMENTS)


def at(day):
    return dt.datetime(2024, 1, day)


# Made-up deliveries: (comment_id, post_id, parent_id, forum, author, created_utc, retrieved_at, body, score).
DELIVERIES = [
    [
        (1, 10, None, "f", "a", JAN_2021, at(1), "hello", 1),
        (2, 10, 1, "f", "b", JAN_2021, at(1), "reply", 2),
        (3, 10, None, "g", "c", FEB_2021, at(1), "feb", 0),
        (3, 10, None, "g", "c", FEB_2021, at(1), "feb", 0),
    ],
    [
        (2, 10, 1, "f", "b", JAN_2021, at(3), "[deleted]", 2),
        (4, 11, None, "g", None, "abc", at(3), "bad epoch", None),
        (5, 11, None, "g", "d", FEB_2021, at(3), None, 5),
    ],
    [
        (2, 10, 1, "f", "b", JAN_2021, at(2), "late older edit", 9),
        (1, 10, None, "f", "a", JAN_2021, at(4), "hello again", 1),
        (6, 12, None, "f", "e", FEB_2021, at(4), "[removed]", 1),
    ],
]


def run(spark, scratch, start, groups):
    feed, table, checkpoint = f"{scratch}/feed", f"{scratch}/table", f"{scratch}/checkpoint"
    for group in groups:
        for part in group:
            delivery(spark, part).coalesce(1).write.mode("append").parquet(feed)
        query = start(streams.comment_feed(spark, feed, max_files_per_trigger=1), table, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    return table


def everything(spark):
    return delivery(spark, [r for part in DELIVERIES for r in part])


def test_current_table_after_restart_equals_batch(spark, scratch):
    table = run(spark, scratch, streams.current_comments_stream, [DELIVERIES[:1], DELIVERIES[1:]])
    expected = comments.current_versions(everything(spark))
    got = streams.read_current(spark, table)
    assert rows(got.select(*expected.columns).collect()) == rows(expected.collect())
    written = [spark.read.parquet(f"{table}/changes/{v}").count() for v in complete_versions(spark, f"{table}/changes")]
    assert written == [3, 3, 3], "a batch writes its own comments only"


@pytest.mark.parametrize("start,read", [(streams.current_comments_stream, streams.read_current), (streams.monthly_activity_stream, read_published)])
def test_tables_written_whole_now_and_then_stay_the_same(spark, scratch, start, read):
    plain = run(spark, f"{scratch}/plain", start, [DELIVERIES])
    compacted = run(spark, f"{scratch}/compacted", partial(start, compact_every=2), [DELIVERIES])
    assert rows(read(spark, compacted).collect()) == rows(read(spark, plain).collect())


def test_monthly_counts_after_restart_equal_batch(spark, scratch):
    table = run(spark, scratch, streams.monthly_activity_stream, [DELIVERIES[:2], DELIVERIES[2:]])
    live = comments.with_calendar(comments.drop_deleted(comments.current_versions(everything(spark))))
    expected = comments.monthly_counts(live)
    got = read_published(spark, table)
    assert rows(got.collect()) == rows(expected.collect())
    assert {(r.year, r.month): r["count"] for r in got.collect()} == {(2021, 1): 1, (2021, 2): 2, (None, None): 1}


def test_restart_without_new_files_changes_nothing(spark, scratch):
    table = run(spark, scratch, streams.monthly_activity_stream, [DELIVERIES])
    before = rows(read_published(spark, table).collect())
    feed = f"{scratch}/feed"
    again = streams.monthly_activity_stream(streams.comment_feed(spark, feed), table, f"{scratch}/checkpoint")
    again.awaitTermination()
    assert rows(read_published(spark, table).collect()) == before
    assert read_published(spark, table).filter(F.col("count") <= 0).count() == 0
