"""Depth and root of every comment in its reply tree.

Parents are followed by pointer jumping. Every unresolved comment keeps a
pointer to an ancestor and its distance to it; each round replaces the
pointer by that ancestor's own pointer, so the distance covered doubles and a
thread of depth d needs about log2(d) rounds, each one equi-join. A comment
resolves when its pointer reaches a resolved comment: a top-level comment
(depth 0) passes on its root and depth, a broken chain passes on NULL. A
comment whose parent is missing from the table is broken from the start.
Comments in or below a loop never resolve; rounds stop once a round resolves
nothing new, and what is left gets a NULL depth.

Each round's state is checkpointed, which cuts the lineage and lets a lost
executor recompute one round rather than all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_root


def thread_depth(comments: DataFrame, key: str = "comment_id", parent: str = "parent_id") -> DataFrame:
    """``(comment_id, post_id, depth, root_id)`` for a table with one row per ``key``."""
    work_root(comments.sparkSession)
    nodes = comments.select(F.col(key).alias("id"), F.col(parent).alias("parent"), "post_id").checkpoint()
    known = nodes.select(F.col("id").alias("parent"), F.lit(True).alias("__known"))
    # Top-level comments share a NULL parent, which a join would send to one task.
    replies = nodes.filter(F.col("parent").isNotNull()).join(known, "parent", "left")
    start = replies.unionByName(nodes.filter(F.col("parent").isNull()).withColumn("__known", F.lit(None).cast("boolean")))
    top = F.col("parent").isNull()
    broken = F.col("parent").isNotNull() & F.col("__known").isNull()
    state = start.select(
        "id",
        F.when(~top & ~broken, F.col("parent")).alias("anc"),
        F.lit(1).cast("long").alias("dist"),
        (top | broken).alias("done"),
        F.when(top, F.lit(0)).cast("long").alias("depth"),
        F.when(top, F.col("id")).alias("root_id"),
    ).checkpoint()

    def resolved_and_total(df: DataFrame) -> tuple[int, int]:
        row = df.agg(F.sum(F.col("done").cast("long")), F.count(F.lit(1))).first()
        return row[0] or 0, row[1]

    done_count, total = resolved_and_total(state)
    while done_count < total:
        pending = state.filter(~F.col("done"))
        target = state.select(
            F.col("id").alias("anc"),
            F.col("anc").alias("t_anc"),
            F.col("dist").alias("t_dist"),
            F.col("done").alias("t_done"),
            F.col("depth").alias("t_depth"),
            F.col("root_id").alias("t_root"),
        )
        stepped = pending.join(target, "anc").select(
            "id",
            F.when(~F.col("t_done"), F.col("t_anc")).alias("anc"),
            F.when(~F.col("t_done"), F.col("dist") + F.col("t_dist")).otherwise(F.col("dist")).alias("dist"),
            F.col("t_done").alias("done"),
            F.when(F.col("t_done"), F.col("t_depth") + F.col("dist")).alias("depth"),
            F.when(F.col("t_done"), F.col("t_root")).alias("root_id"),
        )
        state = state.filter("done").unionByName(stepped).checkpoint()
        now_done, _ = resolved_and_total(state)
        if now_done == done_count:
            break
        done_count = now_done

    resolved = state.select("id", F.when(F.col("done"), F.col("depth")).alias("depth"),
                            F.when(F.col("done"), F.col("root_id")).alias("root_id"))
    out = nodes.join(resolved, "id", "left")
    return out.select(
        F.col("id").alias("comment_id"), "post_id", F.col("depth").cast("int").alias("depth"), "root_id"
    )


def reply_tone(scored: DataFrame, group: str = "forum") -> DataFrame:
    """``(group, parent_tone, replies, negative_replies, avg_sentiment)``: how replies sound by the tone of what they answer.

    ``scored`` holds ``(comment_id, parent_id, group, sentiment)``. A sentiment
    of 0 or more is positive. Replies are added up per parent first, so a comment
    that draws a large part of all replies is one row when it meets its own tone.
    """
    replies = scored.groupBy(group, "parent_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("sentiment") < 0).alias("negative"), F.sum("sentiment").alias("total")
    )
    tone = F.when(F.col("sentiment") >= 0, "positive").otherwise("negative").alias("parent_tone")
    parents = scored.select(F.col("comment_id").alias("parent_id"), tone)
    return replies.join(parents, "parent_id").groupBy(group, "parent_tone").agg(
        F.sum("n").alias("replies"), F.sum("negative").alias("negative_replies"), (F.sum("total") / F.sum("n")).alias("avg_sentiment")
    )
