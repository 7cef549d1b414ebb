"""Which sites texts link to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The start of a link. The site after it is looked at without being used up,
# so a link that begins inside another one is found too.
LINK = r"(?i)https?://(?=([a-z0-9.-]*))"


def sites(*texts: Column) -> Column:
    """Distinct sites linked to in any of ``texts``, lower-cased and without dots at their end; NULL texts have none."""
    found = F.concat(*(F.regexp_extract_all(F.coalesce(t, F.lit("")), F.lit(LINK), 1) for t in texts))
    return F.array_remove(F.array_distinct(F.transform(found, lambda s: F.regexp_replace(F.lower(s), r"\.+\z", ""))), "")


def site_counts(tables: dict[str, tuple[DataFrame, list[str]]], group: str = "forum", groups: str = "forums") -> DataFrame:
    """``(site, <name>..., groups)``: rows of each named table that link to a site, and the distinct groups they are in.

    ``tables`` gives each table with its text columns. Rows are counted per site
    and group first, so a site that most rows link to is added up in every task.
    """
    found = [
        df.select(F.explode(sites(*map(F.col, texts))).alias("site"), group, *[F.lit(int(name == n)).alias(n) for n in tables])
        for name, (df, texts) in tables.items()
    ]
    per_group = reduce(DataFrame.unionByName, found).groupBy("site", group).agg(*[F.sum(n).alias(n) for n in tables])
    return per_group.groupBy("site").agg(*[F.sum(n).alias(n) for n in tables], F.count(group).alias(groups))
