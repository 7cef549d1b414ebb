"""What the jobs promise about bad input, long name lists and cheap plans."""

from __future__ import annotations

import pytest

from lectern.functions.calendar import integer_from_text
from lectern.operators import comments, entities, json_events
from lectern.plans import forum, messages
from lectern.sources import files
from pyspark.sql import functions as F


def test_short_names_are_found_however_many_there_are(spark):
    short = [chr(0x4E00 + i % 300) + chr(0x5000 + i // 300) for i in range(70_000)]
    names = spark.createDataFrame([(n,) for n in [*short, "bo", "x", "rabbit"]], "entity string")
    text = spark.createDataFrame([(1, 1, "the robot and a rabbit"), (1, 2, "x"), (1, 3, "")], "book_id int, sentence_no int, text string")
    found = entities.entity_mentions(text, names)
    assert sorted((r.sentence_no, r.entity) for r in found.collect()) == [(1, "bo"), (1, "rabbit"), (2, "x")]


def test_a_table_without_a_required_column_is_refused(spark, scratch, sf0001):
    spark.read.parquet(f"{sf0001}/messages.parquet").drop("label").write.parquet(f"{scratch}/messages.parquet")
    with pytest.raises(ValueError, match="label"):
        messages.messages_validate(spark, scratch)


def test_a_label_unseen_in_training_fails_the_predictions(spark, scratch, sf0001):
    table = spark.read.parquet(f"{sf0001}/messages.parquet")
    odd = F.when(F.col("split") == "test", F.lit("phish")).otherwise(F.col("label"))
    table.withColumn("label", odd).write.parquet(f"{scratch}/messages.parquet")
    with pytest.raises(Exception, match="(?i)unseen label"):
        messages.spam_predictions(spark, scratch).collect()


@pytest.mark.parametrize("content", ["[{\"event_id\": 1}] x", "[{\"event_id\": 1}][{\"event_id\": 2}]", "[{'event_id': 1}]", "[{\"value\": NaN}]", "[{\"event_id\": 1"])
def test_text_that_is_not_json_is_quarantined(spark, content):
    parsed = json_events.parse_documents(spark.createDataFrame([(1, "p", content), (2, "q", '[{"event_id": 5}]')], "file_id int, path string, content string"))
    assert [r.file_id for r in json_events.invalid_documents(parsed).collect()] == [1]
    assert [r.event_id for r in json_events.events(parsed).collect()] == [5]


def test_integer_text_ends_where_the_text_ends(spark):
    rows = spark.createDataFrame([("12",), ("12\n3",), ("x",)], "t string")
    assert [r[0] for r in rows.select(integer_from_text(F.col("t"))).collect()] == [12, None, None]


def test_ingest_of_invalid_rows_only_returns_none(spark, scratch, sf0001):
    spark.read.parquet(f"{sf0001}/comments.parquet").limit(5).withColumn("created_utc", F.lit("abc")).write.parquet(f"{scratch}/comments.parquet")
    assert forum.comments_ingest(spark, scratch).count() == 0


def test_shards_are_joined_by_position(spark):
    a, b = spark.createDataFrame([(1, 2)], "x int, y int"), spark.createDataFrame([(3, 4)], "y int, x int")
    assert [tuple(r) for r in files.union_all([a, b]).collect()] == [(1, 2), (3, 4)]


def test_scores_are_summed_without_reading_bodies(spark, sf0001):
    plan = forum.comment_score_fold_total(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "body" not in plan.split("Relation")[0]


def test_current_versions_of_some_columns_match_those_of_all(spark):
    rows = spark.createDataFrame([(1, 1, 5, "a", "f"), (1, 2, 3, "b", "g"), (2, 1, None, None, "h")], "comment_id int, retrieved_at int, score int, body string, forum string")
    whole = comments.current_versions(rows)
    for c in ("score", "forum"):
        assert sorted(comments.current_versions(rows, columns=(c,)).collect()) == sorted(whole.select("comment_id", c).collect())


def test_long_watchlists_find_what_short_ones_do(spark, sf0001):
    from lectern.plans import books

    sentences = books.sentence_table(spark, sf0001)
    names = spark.createDataFrame([(n,) for n in ["orla", "the", "e", "ing", "a b", "bram", "never in a book", "th", "."]], "entity string")
    short = entities.entity_mentions(sentences, names)
    long = entities.entity_mentions(sentences, names, max_inline=2)
    assert short.count() > 0 and sorted(long.collect()) == sorted(short.collect())
