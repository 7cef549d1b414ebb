"""Forum posts: numeric scores from exported text, rankings, engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import EPOCH_MAX, EPOCH_MIN, integer_from_text, utc_month, utc_year
from .words import top_k


def with_score_value(df: DataFrame, score_col: str = "score") -> DataFrame:
    """Add ``score_value`` (the trimmed integer text, else NULL) and ``score_ok``."""
    value = integer_from_text(F.col(score_col))
    return df.withColumn("score_value", value).withColumn("score_ok", value.isNotNull())


def top_posts(posts: DataFrame, k: int = 20) -> DataFrame:
    """``(rank, post_id, title, score, forum)``: highest numeric score first, NULL last."""
    scored = with_score_value(posts).select(
        "post_id", "title", F.col("score_value").alias("score"), "forum"
    )
    return top_k(scored, [F.col("score").desc_nulls_last(), F.col("post_id").asc()], k)


def engagement(posts: DataFrame, current_comments: DataFrame) -> DataFrame:
    """Per post: title, numeric score, current and live comment counts, live distinct authors.

    Comments are aggregated per post first (map-side combined, so a
    megathread is pre-counted in every task), then joined to the posts.
    """
    live = F.col("body").isNotNull() & ~F.col("body").isin("[deleted]")
    per_post = current_comments.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count(F.when(live, F.lit(1))).alias("live_comments"),
        F.count_distinct(F.when(live & ~F.col("author").isin("[deleted]"), F.col("author"))).alias("authors"),
    )
    base = with_score_value(posts).select("post_id", "title", "score_value")
    joined = base.join(per_post, "post_id", "left")
    return joined.select(
        "post_id",
        "title",
        "score_value",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("comments", "live_comments", "authors")],
    )



def response_times(posts: DataFrame, answers: DataFrame) -> DataFrame:
    """``(forum, year, month, posts, answered, median_seconds)``: how long posts wait for their first answer.

    ``answers`` holds ``(post_id, author, epoch)`` of comments. One answers its
    post if it isn't older and isn't the post author's own; missing and deleted
    authors are nobody's own. Posts without a calendar date have a NULL month.
    """
    asked = posts.select("post_id", F.col("author").alias("__asker"), F.col("created_utc").alias("__asked"))
    own = F.coalesce((F.col("author") == F.col("__asker")) & ~F.col("author").isin("[deleted]"), F.lit(False))
    first = answers.join(asked, "post_id").filter((F.col("epoch") >= F.col("__asked")) & ~own).groupBy("post_id").agg(F.min("epoch").alias("__first"))
    # Decimals, as any 64-bit number may stand for a post's time.
    wait = (F.col("__first").cast("decimal(20,0)") - F.col("created_utc").cast("decimal(20,0)")).cast("double")
    dated = F.when(F.col("created_utc").between(F.lit(EPOCH_MIN), F.lit(EPOCH_MAX)), F.col("created_utc"))
    waits = posts.join(first, "post_id", "left").select("forum", utc_year(dated).alias("year"), utc_month(dated).alias("month"), wait.alias("wait"))
    return waits.groupBy("forum", "year", "month").agg(
        F.count(F.lit(1)).alias("posts"), F.count("wait").alias("answered"), F.median("wait").alias("median_seconds")
    )
