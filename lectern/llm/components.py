"""Connected components of a table of links, found by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.storage import Workspace


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _least(near: DataFrame, work: Workspace, name: str) -> DataFrame:
    """The smallest node near each node, written so that the join with a hub's many links is broadcast or split."""
    return work.save(near.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least")), name)


def _hang_larger(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Link each node's larger neighbours to the smallest node near it."""
    near = _both_ways(links)
    return near.where("b > a").join(_least(near, work, name), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _hang_smaller(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = _least(down, work, name)
    moved = down.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b")))


def connect(links: DataFrame, work: Workspace) -> DataFrame:
    """``node`` and ``label``, the smallest node it is linked to, directly or not.

    ``links`` holds pairs ``a``, ``b`` of 64-bit integers; nodes that stand in
    no link, or only in one to themselves, are not returned. Every round writes
    its links, one for each node at most after the first, and the last round is
    the one that changes nothing.
    """
    now = work.save(links.where("a <> b").select("a", "b").distinct(), "links-0")
    seen, step = None, 0
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("label"))
        seen, step = state, step + 1
        larger = work.save(_hang_larger(now, work, f"near-{step}"), f"larger-{step}")
        now = work.save(_hang_smaller(larger, work, f"below-{step}").distinct(), f"links-{step}")
        work.drop(f"links-{step - 1}", f"near-{step}", f"larger-{step}", f"below-{step}")
