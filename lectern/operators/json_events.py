"""Multi-line JSON files holding an array of event objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ..sources.schemas import JSON_EVENT


def parse_documents(docs: DataFrame, content_col: str = "content", schema: StructType = JSON_EVENT) -> DataFrame:
    """Add ``__events``: the parsed array, NULL for a file that is not valid JSON.

    The content is parsed as the one element of an outer array, since the parser
    ignores what follows the first value of a text.
    """
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    wrapped = F.concat(F.lit("["), F.col(content_col), F.lit("]"))
    parsed = docs.withColumn("__all", F.from_json(wrapped, ArrayType(ArrayType(schema)), strict))
    return parsed.withColumn("__events", F.when(F.size("__all") == 1, F.col("__all")[0])).drop("__all")


def events(parsed: DataFrame, keys=("file_id",)) -> DataFrame:
    """One row per array element of every valid file, with nested columns."""
    exploded = parsed.filter(F.col("__events").isNotNull()).select(*keys, F.explode("__events").alias("__e"))
    return exploded.select(*keys, "__e.*")


def utc_month_of(ts: Column) -> tuple[Column, Column]:
    """Year and month of texts like ``2021-03-04T05:06:07Z``; NULL for any other form or an impossible time."""
    form = ts.rlike(r"\A\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z")
    day = F.when(form, F.substring(ts, 1, 10).try_cast("date"))
    return F.year(day), F.month(day)


def tag_activity(events: DataFrame) -> DataFrame:
    """``(tag, year, month, events, users, avg_value)`` of a table of events.

    An event counts once for each distinct tag, and under a NULL tag if it has
    none; events without a readable time form months of their own.
    """
    tags = F.array_distinct(F.filter("tags", lambda t: t.isNotNull()))
    year, month = utc_month_of(F.col("ts"))
    # explode_outer gives one NULL tag for a missing or an empty list.
    tagged = events.select(F.explode_outer(tags).alias("tag"), year.alias("year"), month.alias("month"), F.col("user.id").alias("__user"), "value")
    return tagged.groupBy("tag", "year", "month").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("__user").alias("users"), F.avg("value").alias("avg_value")
    )


def invalid_documents(parsed: DataFrame, keys=("file_id", "path")) -> DataFrame:
    """Files whose content did not parse, for the quarantine."""
    return parsed.filter(F.col("__events").isNull()).select(*keys)
