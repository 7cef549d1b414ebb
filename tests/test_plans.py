"""Physical plans: pushdown, pruning, no Python in the hot path, no pair explosion."""

from __future__ import annotations

import pytest

from lectern.plans import books, forum, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


BATCH_JOBS = [
    (books, "book_word_counts"), (books, "book_top_words"), (books, "book_watch_term_counts"),
    (books, "book_entity_mentions"), (books, "book_entity_pairs"), (books, "entity_cooccurrence_top"),
    (books, "entity_sentiment_ranking"), (books, "entity_sentiment_timeline"), (books, "entity_sentiment_by_book"),
    (books, "sentence_chunks"), (books, "space_vocabulary_size"), (books, "approx_vocabulary_size"),
    (forum, "comments_monthly_activity"), (forum, "comments_monthly_sentiment"), (forum, "forum_monthly_sentiment"),
    (forum, "monthly_top_words"), (forum, "monthly_active_authors"), (forum, "post_engagement"),
    (forum, "forum_word_lift"), (forum, "post_thread_summary"), (books, "entity_cooccurrence_by_book"),
    (forum, "comment_score_fold_total"), (forum, "forum_score_tuple_extremes"), (forum, "approx_monthly_score_quantiles"),
    (reports, "delay_report_hours"), (reports, "json_events_load"),
]


@pytest.mark.parametrize("module,name", BATCH_JOBS)
def test_no_python_and_no_nested_loops(spark, sf0001, module, name):
    text = plan_text(getattr(module, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, f"{name} plans {node}"


def test_filters_reach_the_scan(spark, sf0001):
    text = plan_text(forum.comments_not_deleted(spark, sf0001))
    assert "PushedFilters: [IsNotNull(body), Not(EqualTo(body,[deleted]))]" in text


def test_projection_reads_only_used_columns(spark, sf0001):
    text = plan_text(forum.posts_projection(spark, sf0001))
    assert "ReadSchema: struct<post_id:bigint,forum:string,title:string,score:string>" in text


def test_top_words_per_month_limits_before_the_shuffle(spark, sf0001):
    text = plan_text(forum.monthly_top_words(spark, sf0001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_top_k_is_a_per_task_top_k(spark, sf0001):
    assert "TakeOrderedAndProject" in plan_text(books.book_top_words(spark, sf0001))


def test_sentence_numbering_has_no_global_window(spark, sf0001):
    text = plan_text(books.sentence_table(spark, sf0001))
    assert "SinglePartition" not in text
    assert "hashpartitioning(book_id" in text


def test_word_counts_combine_map_side(spark, sf0001):
    text = plan_text(books.book_word_counts(spark, sf0001))
    assert "partial_count" in text


def test_sampling_happens_before_scoring(spark, sf0001):
    text = optimized(forum.comments_monthly_sentiment(spark, sf0001))
    assert text.index("aggregate(") < text.index("md5(")


def test_lexicon_words_are_found_with_a_hash_set(spark, sf0001):
    text = plan_text(books.scored_sentence_table(spark, sf0001))
    assert "INSET" in text.upper()
