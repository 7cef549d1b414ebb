"""Jobs over the forum comment dump and the post table.

Most jobs start from the current version of each comment (repeats and older
versions merged away) and keep only live comments: body not NULL and not
exactly '[deleted]'. Calendar months are UTC, read from the exported epoch
text; unreadable epochs give a NULL month, which forms its own group.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import epoch_from_text, period_label, utc_day
from ..operators import approx, bursts, cohorts, comments, history, influence, links, posts, reductions, sentiment, threads, topics, words
from ..session import dataset_path
from ..sources.buckets import buckets_for, upsert
from ..sources.tables import publish, read_table, spark_read_version, staged, table_path

SAMPLE_FRACTION = 0.05
SAMPLE_SEED = 42


def raw_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comments")


def current_comments(spark: SparkSession, data_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One current row per comment_id, with all columns or only those named."""
    return comments.current_versions(raw_comments(spark, data_dir), columns=columns)


def live_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current comments that are not missing or deleted, with UTC ``year`` and ``month``."""
    return comments.with_calendar(comments.drop_deleted(current_comments(spark, data_dir)))


def scored_comments(spark: SparkSession, data_dir: str, fraction: float | None = None) -> DataFrame:
    """Live comments scored whole; with ``fraction``, only the keyed sample is scored."""
    live = live_comments(spark, data_dir)
    if fraction is not None:
        live = comments.keyed_sample(live, "comment_id", fraction, SAMPLE_SEED)
    lexicon = read_table(spark, data_dir, "lexicon")
    return sentiment.score_sentiment(live, "body", lexicon, keys=("comment_id",))


def comments_ingest(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the clean comment table partitioned by year and month; quarantine bad epochs.

    Every input row lands in exactly one of the two tables. Each run publishes
    a new version, so a rerun after a stop never duplicates rows.
    """
    root = out_root or dataset_path(spark, data_dir, "tables")
    parsed = comments.with_created_at(raw_comments(spark, data_dir))
    clean = parsed.filter(F.col("created_at").isNotNull()).drop("created_utc")
    quarantine = parsed.filter(F.col("created_at").isNull()).select(*comments.COMMENT_COLUMNS)
    publish(quarantine, f"{root}/comments_quarantine")
    path = publish(clean, f"{root}/comments_clean", partition_by=("year", "month"))
    return spark.read.schema(clean.schema).parquet(path).select(
        "comment_id", "post_id", "parent_id", "forum", "author", "created_at",
        F.col("year").cast("int"), F.col("month").cast("int"), "retrieved_at", "body", "score",
    )


def comments_current(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Upsert the deliveries into the current comment table and return the table.

    The table is cut into buckets by comment. Only those that the deliveries fall
    into are read, merged by the current-version rule and written again; a replay
    of the same rows changes nothing.
    """
    root = out_root or dataset_path(spark, data_dir, "tables", "comments_by_bucket")
    merge = partial(comments.current_versions, dealt=True)
    return upsert(raw_comments(spark, data_dir), root, "comment_id", merge, buckets_for(spark, table_path(data_dir, "comments")))


def comment_history(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Apply the deliveries to the table of every comment's versions, each with its time span, and return it.

    Read it as of a moment with ``operators.history.as_of``.
    """
    root = out_root or dataset_path(spark, data_dir, "tables", "comment_history")
    buckets = buckets_for(spark, table_path(data_dir, "comments"))
    return upsert(raw_comments(spark, data_dir), root, "comment_id", history.version_spans, buckets, history.as_fetched)


def comments_not_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows, repeats included, except those with a NULL or '[deleted]' body."""
    return comments.drop_deleted(raw_comments(spark, data_dir))


def comments_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(comment_id, retrieved_at, created_utc, year, month)`` for every row."""
    parts = comments.with_calendar(raw_comments(spark, data_dir))
    return parts.select("comment_id", "retrieved_at", "created_utc", "year", "month")


def comments_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(year, month, count)`` of live current comments."""
    return comments.monthly_counts(live_comments(spark, data_dir))


def comments_earliest_months(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` earliest months of activity in calendar order, the NULL month last."""
    monthly = comments_monthly_activity(spark, data_dir)
    order = [F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last()]
    return words.top_k(monthly, order, k, rank_col=None).select("year", "month", "count")


def comments_sample(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """``(comment_id, body)`` of the keyed sample of current comments."""
    sampled = comments.keyed_sample(current_comments(spark, data_dir), "comment_id", fraction, SAMPLE_SEED)
    return sampled.select("comment_id", "body")


def comment_sentiment_scores(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the scored comment table ``(comment_id, year, month, sentiment, n_matched)``."""
    scored = scored_comments(spark, data_dir).select("comment_id", "year", "month", "sentiment", "n_matched")
    root = out_root or dataset_path(spark, data_dir, "tables", "comment_sentiment")
    return spark_read_version(spark, publish(scored, root))


def comments_monthly_sentiment(
    spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """``(year, month, avg_sentiment, comment_count)`` over the keyed sample.

    The sample is drawn before scoring, so only sampled bodies are scored.
    """
    sampled = scored_comments(spark, data_dir, fraction=fraction)
    return sampled.groupBy("year", "month").agg(
        F.avg("sentiment").alias("avg_sentiment"), F.count(F.lit(1)).alias("comment_count")
    )


def monthly_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(period, avg_sentiment, comment_count, tone)`` for sampled months with a date."""
    monthly = comments_monthly_sentiment(spark, data_dir).filter(F.col("year").isNotNull() & F.col("month").isNotNull())
    tone = F.when(F.col("avg_sentiment") >= 0, F.lit("positive")).otherwise(F.lit("negative"))
    return monthly.select(
        period_label(F.col("year"), F.col("month")).alias("period"), "avg_sentiment", "comment_count", tone.alias("tone")
    )


def forum_monthly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(forum, year, month, avg_sentiment, comments)`` over all live comments."""
    return scored_comments(spark, data_dir).groupBy("forum", "year", "month").agg(
        F.avg("sentiment").alias("avg_sentiment"), F.count(F.lit(1)).alias("comments")
    )


def comment_score_fold_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``(total, min_score, max_score, first_score)`` of current scores."""
    return reductions.fold_summary(current_comments(spark, data_dir, ("score",)), "score", "comment_id")


def forum_score_sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(forum, total)``: sum of current scores per forum."""
    return reductions.sum_by_key(current_comments(spark, data_dir), "forum", "score")


def forum_score_labelled_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``('Total', total)`` folding the per-forum totals."""
    return reductions.labelled_total(forum_score_sum_by_key(spark, data_dir), "total")


def forum_score_tuple_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest ``(forum, total)`` pair, by forum name first."""
    return reductions.tuple_extremes(forum_score_sum_by_key(spark, data_dir), "forum", "total")


def comment_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, count)`` over live current comment bodies."""
    return words.word_counts(live_comments(spark, data_dir), "body")


def monthly_top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``(year, month, rank, word, count)``: the ``k`` most frequent words of each dated month."""
    dated = live_comments(spark, data_dir).filter(F.col("year").isNotNull())
    tokens = dated.select("year", "month", F.explode(words.words(F.col("body"))).alias("word"))
    counts = tokens.groupBy("year", "month", "word").agg(F.count(F.lit(1)).alias("count"))
    top = words.top_k_per_group(counts, ["year", "month"], [F.col("count").desc(), F.col("word").asc()], k)
    return top.select("year", "month", "rank", "word", "count")


def monthly_active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(forum, year, month, authors, comments)`` for live comments of dated months."""
    dated = live_comments(spark, data_dir).filter(F.col("year").isNotNull())
    return dated.groupBy("forum", "year", "month").agg(
        comments.distinct_authors().alias("authors"), F.count(F.lit(1)).alias("comments")
    )


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(cohort_year, cohort_month, months_since, authors, share)``: who still comments in later months."""
    dated = live_comments(spark, data_dir).filter(F.col("year").isNotNull())
    return cohorts.retention(comments.drop_deleted(dated, "author"), "author", count_col="authors")


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(author, replies_received, influence)`` in the network of who replies to whom."""
    current = comments.drop_deleted(current_comments(spark, data_dir, ("comment_id", "parent_id", "author")), "author")
    parents = current.select(F.col("comment_id").alias("parent_id"), F.col("author").alias("target"))
    replies = current.select("parent_id", F.col("author").alias("source")).join(parents, "parent_id").where("source <> target")
    spread = influence.influence(replies.select("source", "target", F.lit(1).alias("weight")))
    return spread.select(F.col("member").alias("author"), F.col("received").alias("replies_received"), "influence")


def _dated_comments(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``columns`` and ``epoch`` of live comments whose time can be read."""
    live = comments.drop_deleted(current_comments(spark, data_dir, (*columns, "created_utc", "body")))
    return live.select(*columns, epoch_from_text(F.col("created_utc")).alias("epoch")).filter(F.col("epoch").isNotNull())


def forum_busy_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(forum, day, comments, expected, spread)`` of days far busier than the four weeks before."""
    days = _dated_comments(spark, data_dir, "forum").select("forum", utc_day(F.col("epoch")).alias("day"))
    return bursts.busy_days(days, "forum", count_col="comments")


def post_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(forum, year, month, posts, answered, median_seconds)``: how soon posts get their first answer."""
    return posts.response_times(raw_posts(spark, data_dir), _dated_comments(spark, data_dir, "post_id", "author"))


def linked_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(site, posts, comments, forums)``: how widely posts and current comments link to each site."""
    return links.site_counts({
        "posts": (raw_posts(spark, data_dir), ["title", "selftext", "url"]),
        "comments": (current_comments(spark, data_dir, ("forum", "body")), ["body"]),
    })


def reply_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(forum, parent_tone, replies, negative_replies, avg_sentiment)``: do negative comments draw negative replies?"""
    scored = scored_comments(spark, data_dir).select("comment_id", "parent_id", "forum", "sentiment")
    return threads.reply_tone(staged(scored, "comment-tone"))


def comment_topics(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``(year, month, topic, words, share)``: ``k`` topics of live comments and their part of each dated month."""
    dated = live_comments(spark, data_dir).filter(F.col("year").isNotNull())
    return topics.topic_shares(dated, "body", ("year", "month"), k)


def thread_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(comment_id, post_id, depth, root_id)`` of every current comment."""
    return threads.thread_depth(current_comments(spark, data_dir))


def approx_top_comment_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """``(word, est_count)`` of the ``k`` most frequent words in live comments, from a sketch of bounded size."""
    tokens = live_comments(spark, data_dir).select(F.explode(words.words(F.col("body"))).alias("word"))
    return approx.frequent_items(tokens, "word", k)


def approx_monthly_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(year, month, p50, p90, comments)`` of current scores in dated months."""
    dated = comments.with_calendar(current_comments(spark, data_dir))
    dated = dated.filter(F.col("year").isNotNull() & F.col("score").isNotNull())
    return approx.approx_quantiles_per_group(dated, ["year", "month"], "score")


def raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def posts_ingest(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the post table with ``score_value`` and ``score_ok`` and return it."""
    table = posts.with_score_value(raw_posts(spark, data_dir))
    root = out_root or dataset_path(spark, data_dir, "tables", "posts")
    return spark_read_version(spark, publish(table, root))


def posts_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(post_id, title, score, forum)`` of every post, score as exported."""
    return raw_posts(spark, data_dir).select("post_id", "title", "score", "forum")


def top_posts_by_score(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """``(rank, post_id, title, score, forum)``: the ``k`` highest numeric scores."""
    return posts.top_posts(raw_posts(spark, data_dir), k)


def post_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: ``(post_id, title, score_value, comments, live_comments, authors)``."""
    return posts.engagement(raw_posts(spark, data_dir), current_comments(spark, data_dir))


def post_thread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post with comments: the shape of its reply trees.

    ``(post_id, comments, threads, max_depth, avg_depth, broken)``: current
    comments, top-level comments, deepest and mean depth of comments whose
    chain reaches a top-level comment, and comments whose chain is broken
    (missing parent or a loop).
    """
    depths = thread_depth(spark, data_dir)
    known = F.col("depth").isNotNull()
    return depths.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count(F.when(F.col("depth") == 0, F.lit(1))).alias("threads"),
        F.max("depth").alias("max_depth"),
        F.avg("depth").alias("avg_depth"),
        F.count(F.when(~known, F.lit(1))).alias("broken"),
    )


def forum_word_lift(spark: SparkSession, data_dir: str, k: int = 10, min_count: int = 5) -> DataFrame:
    """The ``k`` words most over-represented in each forum's live comments.

    ``(forum, rank, word, count, lift)``: ``lift`` is the word's share of the
    forum's words divided by its share of all words,
    ``(count * all_words) / (forum_words * word_total)``, over words used at
    least ``min_count`` times in the forum; ties go to the higher count, then
    the word in code-point order. Counts are combined map-side; the per-forum
    and per-word totals are joined as aggregates, and the per-forum ranking
    keeps only ``k`` rows per forum and task before its shuffle.
    """
    live = live_comments(spark, data_dir)
    tokens = live.select("forum", F.explode(words.words(F.col("body"))).alias("word"))
    per_pair = tokens.groupBy("forum", "word").agg(F.count(F.lit(1)).alias("count"))
    # One row per forum; the grand total is summed over this small table.
    per_forum = per_pair.groupBy("forum").agg(F.sum("count").alias("forum_words"))
    per_forum = per_forum.withColumn("all_words", F.sum("forum_words").over(Window.partitionBy()))
    per_word = per_pair.groupBy("word").agg(F.sum("count").alias("word_total"))
    scored = (
        per_pair.filter(F.col("count") >= min_count)
        .join(per_forum, "forum")
        .join(per_word, "word")
        .withColumn(
            "lift",
            (F.col("count").cast("double") * F.col("all_words"))
            / (F.col("forum_words").cast("double") * F.col("word_total")),
        )
    )
    order = [F.col("lift").desc(), F.col("count").desc(), F.col("word").asc()]
    top = words.top_k_per_group(scored, ["forum"], order, k)
    return top.select("forum", "rank", "word", "count", "lift")
