"""Keeping comment tables current from the comment feed read as a stream.

The feed is a folder that receives Parquet files of comment deliveries, in
rough fetch order, with repeats, late rows and later versions of comments.

A batch writes only its own rows: a change set, keyed by the batch id. A stored
table is all its change sets together, read by the current-version rule (latest
``retrieved_at``, then greater score, then greater body). The rule is idempotent
and order-free, so late, repeated and replayed rows are safe. Every
``compact_every`` batches the table is also written whole, and readers start
from there. Spark's checkpoint keeps the feed offsets.

* ``current_comments_stream`` stores the current comments.
* ``monthly_activity_stream`` stores every comment's current version with the
  month it counts in. A batch looks up the earlier versions of its own comments
  only, merges them with the new rows, and turns the difference into month
  changes: -1 where a replaced version was live, +1 where the new current
  version is. A deleting edit thus removes the comment from its month. The
  changes are added to the small month table. A batch starts from what the
  batches before it stored, so a replay applies nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.comments import COMMENT_COLUMNS, current_versions, with_calendar
from ..sources.schemas import COMMENTS
from ..sources.tables import latest_version, publish, version_key, versions_between

#: Change sets after which a stored table is written whole.
COMPACT_EVERY = 100


def comment_feed(spark: SparkSession, feed_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The comment feed folder as a streaming DataFrame with the declared schema."""
    reader = spark.readStream.schema(COMMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_dir)


def _batch_key(batch_id: int) -> str:
    return f"{batch_id:020d}"


def _start(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _stored(spark: SparkSession, root: str, before: str | None = None) -> tuple[list[str], int]:
    """Folders that hold the table at ``root``, and how many of them are change sets."""
    whole = latest_version(spark, f"{root}/whole", before)
    changes = versions_between(spark, f"{root}/changes", whole and version_key(whole), before)
    return [*([whole] if whole else []), *changes], len(changes)


def _store(rows: DataFrame, root: str, key: str, compact_every: int) -> None:
    """Add a change set to the table at ``root``; write the table whole once enough have gathered."""
    spark = rows.sparkSession
    publish(rows, f"{root}/changes", order_key=key)
    folders, changes = _stored(spark, root)
    if changes >= compact_every:
        publish(current_versions(spark.read.schema(rows.schema).parquet(*folders)), f"{root}/whole", order_key=key)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current comments that ``current_comments_stream`` keeps at ``root``."""
    folders, _ = _stored(spark, root)
    if not folders:
        raise FileNotFoundError(f"no comments stored under {root}")
    return current_versions(spark.read.parquet(*folders))


def current_comments_stream(
    feed: DataFrame, table_root: str, checkpoint_dir: str, available_now: bool = True, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Start the stream that upserts every batch into the table at ``table_root``; see ``read_current``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        _store(current_versions(batch.select(*COMMENT_COLUMNS)), table_root, _batch_key(batch_id), compact_every)

    return _start(feed.writeStream.foreachBatch(merge), checkpoint_dir, available_now)


def _placed(rows: DataFrame) -> DataFrame:
    """Comment rows with where their version counts: ``live`` flag, UTC ``year`` and ``month``."""
    live = F.col("body").isNotNull() & ~F.col("body").isin("[deleted]")
    return with_calendar(rows.select(*COMMENT_COLUMNS)).withColumn("live", live)


def _month_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per month: live current versions gained (+1) minus live versions replaced (-1)."""
    gone = old.filter("live").select("year", "month", F.lit(-1).cast("long").alias("delta"))
    came = new.filter("live").select("year", "month", F.lit(1).cast("long").alias("delta"))
    return gone.unionByName(came).groupBy("year", "month").agg(F.sum("delta").alias("delta"))


def _add_changes(spark: SparkSession, counts_path: str | None, change: DataFrame) -> DataFrame:
    if counts_path is None:
        return change.select("year", "month", F.col("delta").alias("count"))
    base = spark.read.parquet(counts_path)
    on = base["year"].eqNullSafe(change["year"]) & base["month"].eqNullSafe(change["month"])
    joined = base.join(change, on, "full_outer")
    return joined.select(
        F.coalesce(base["year"], change["year"]).alias("year"),
        F.coalesce(base["month"], change["month"]).alias("month"),
        (F.coalesce(base["count"], F.lit(0)) + F.coalesce(change["delta"], F.lit(0))).alias("count"),
    )


def monthly_activity_stream(
    feed: DataFrame,
    table_root: str,
    checkpoint_dir: str,
    available_now: bool = True,
    state_root: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start the stream that keeps live-comment counts per UTC month at ``table_root``.

    Besides the month table, the job keeps a state table (``state_root``,
    default ``<table_root>_state``): the current version of every comment
    with the month it counts in. Each batch looks up the previous versions of
    only its own comments (a semi-join), merges them with the new deliveries
    by the current-version rule, and turns the difference into per-month
    changes that are added to the month table.
    """
    spark = feed.sparkSession
    state_root = state_root or f"{table_root.rstrip('/')}_state"

    def apply(batch: DataFrame, batch_id: int) -> None:
        key = _batch_key(batch_id)
        incoming = _placed(batch).persist()
        touched = incoming.select("comment_id").distinct()
        folders, _ = _stored(spark, state_root, before=key)
        if folders:
            state = spark.read.schema(incoming.schema).parquet(*folders)
            old = current_versions(state.join(touched, "comment_id", "left_semi"))
        else:
            old = incoming.limit(0)
        merged = current_versions(old.unionByName(incoming))
        counts = _add_changes(spark, latest_version(spark, table_root, before=key), _month_changes(old, merged))
        _store(merged, state_root, key, compact_every)
        publish(counts.filter(F.col("count") != 0).select("year", "month", F.col("count").cast("long")),
                table_root, order_key=key)
        incoming.unpersist()

    return _start(feed.writeStream.foreachBatch(apply), checkpoint_dir, available_now)
