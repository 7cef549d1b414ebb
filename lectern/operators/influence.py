"""Influence in a network: a link from an influential member weighs more.

Each member starts with the same small share and hands ``damping`` of what it
holds to the members it links to, in proportion to the links' weights. A member
without links hands its part to everyone alike. That only raises all values in
proportion, so it is left out while values spread, and they are scaled to a sum
of one at the end.

Values only grow while they spread, and what a round adds shrinks at least by
``damping`` in sum. Once no member gains more than ``tolerance`` of a start
value, every value is within that share of its limit, so rounds stop by what
was measured, not by a fixed number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import staged

#: Rounds between two written tables. Each round is one join and one aggregate.
ROUNDS = 4


def _spread(links: DataFrame, values: DataFrame | None, damping: float) -> DataFrame:
    """One round: what each linked member holds now, and what of it the round added.

    A member that nobody links to always holds its start value of 1.
    """
    if values is None:
        held, gain = F.lit(1.0), F.lit(1.0)
    else:
        links = links.join(values, links["source"] == values["member"], "left")
        held, gain = F.coalesce("held", F.lit(1.0)), F.coalesce("gain", F.lit(0.0))
    got = links.groupBy(F.col("target").alias("member")).agg(
        F.sum(F.col("share") * held).alias("got"), F.sum(F.col("share") * gain).alias("more")
    )
    return got.select("member", (1 + damping * F.col("got")).alias("held"), (damping * F.col("more")).alias("gain"))


def influence(links: DataFrame, damping: float = 0.85, tolerance: float = 3e-4) -> DataFrame:
    """``(member, received, influence)`` for every member of a network.

    ``links`` has a row per link: ``source``, ``target`` and its ``weight``, a
    whole number. Links of one pair are added up. ``received`` is the weight of
    the links that lead to a member. Influence sums to 1.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be from 0 to below 1, tolerance above 0")
    pairs = staged(links.groupBy("source", "target").agg(F.sum("weight").alias("weight")), "influence-links")
    names = pairs.select(F.col("source").alias("name")).union(pairs.select("target")).distinct()
    members = staged(names.withColumn("member", F.monotonically_increasing_id()), "influence-members")
    given = pairs.groupBy("source").agg(F.sum("weight").alias("given"))
    shares = (
        pairs.join(given, "source")
        .join(members.select(F.col("name").alias("source"), F.col("member").alias("from")), "source")
        .join(members.select(F.col("name").alias("target"), F.col("member").alias("to")), "target")
        .select(F.col("from").alias("source"), F.col("to").alias("target"), "weight", (F.col("weight") / F.col("given")).alias("share"))
    )
    shares = staged(shares, "influence-shares")
    values, most = None, 1.0
    while most > tolerance:
        for _ in range(ROUNDS):
            values = _spread(shares, values, damping)
        values = staged(values, "influence-values")
        most = values.agg(F.max("gain")).first()[0] or 0.0

    received = shares.groupBy(F.col("target").alias("member")).agg(F.sum("weight").alias("received"))
    whole = members.join(values, "member", "left").join(received, "member", "left").select(
        F.col("name").alias("member"), F.coalesce("received", F.lit(0)).cast("long").alias("received"), F.coalesce("held", F.lit(1.0)).alias("held")
    )
    total = whole.agg(F.sum("held")).first()[0] or 1.0
    return whole.select("member", "received", (F.col("held") / F.lit(total)).alias("influence"))
