"""Tables cut into buckets by key, so that an upsert touches only what a delivery changes.

A bucket holds all rows whose key has the same hash remainder. An upsert reads
the stored rows of the buckets that the delivery falls into, merges them with
it, and writes these buckets anew. A small index, published last, names the
newest folder of every bucket; until then readers see the table as it was. A
table takes one upsert at a time.

Tasks merge rows of bounded size: buckets that have outgrown one task are shared
out between several, by key as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .tables import file_system, latest_version, new_version_name, publish

#: Bytes of files for each merging task, and so for each bucket of a new table, and the most buckets it may get.
#: A task sorts its rows, which take about seven times as much memory as in compressed files.
BUCKET_BYTES, MAX_BUCKETS = 16 << 20, 20_000
#: Folder column of the written rows; tables can't have a column of this name.
BUCKET = "key_bucket"


def buckets_for(spark: SparkSession, path: str) -> int:
    """How many buckets suit a table made from the files at ``path``."""
    fs, jpath = file_system(spark, path)
    return 1 + fs.getContentSummary(jpath).getLength() // BUCKET_BYTES


def _place(key: str, count: int) -> Column:
    """The bucket of a key. After ``repartition(n * count, key)`` each partition has rows of one bucket only."""
    return F.pmod(F.hash(key), F.lit(count))


def bucket_folders(spark: SparkSession, root: str) -> tuple[int | None, dict[int, str]]:
    """The number of buckets of the table at ``root``, None if there is no table, and the folder of each that has rows."""
    index = latest_version(spark, f"{root}/index")
    if index is None:
        return None, {}
    rows = spark.read.parquet(index).collect()
    return rows[0].buckets, {r.bucket: r.folder for r in rows if r.folder is not None}


def _read(spark: SparkSession, folders: list[str], schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _stored_bytes(stored: DataFrame) -> int:
    """The size of the files that ``stored`` is read from."""
    files = stored.select("_metadata.file_path", "_metadata.file_size").distinct()
    return files.agg(F.sum("file_size")).first()[0] or 0


def upsert(
    delivery: DataFrame,
    root: str,
    key: str,
    merge: Callable[[DataFrame], DataFrame],
    buckets: int,
    restore: Callable[[DataFrame], DataFrame] = lambda stored: stored,
) -> DataFrame:
    """Merge ``delivery`` into the table at ``root`` and return the whole table.

    ``merge`` gets delivered and stored rows together, dealt out by ``key``, and
    must give the same rows for the same input in any order; then replays change
    nothing. ``restore`` turns stored rows back into the form of delivered ones.
    ``buckets`` is the number that suits the delivery. A new table gets as many, up
    to ``MAX_BUCKETS``, and keeps that number.
    """
    spark = delivery.sparkSession
    known, folders = bucket_folders(spark, root)
    count = known or min(MAX_BUCKETS, buckets)
    tasks, reached = buckets, count
    if folders:
        touched = {r[0] for r in delivery.select(_place(key, count)).distinct().collect()}
        old = [folders[b] for b in sorted(touched & folders.keys())]
        reached = max(1, len(touched))
        if old:
            stored = spark.read.parquet(*old)
            tasks += _stored_bytes(stored) // BUCKET_BYTES
            delivery = restore(stored).select(*delivery.columns).unionByName(delivery)
    merged = merge(delivery.repartition(count * -(-tasks // reached), key))
    path = f"{root}/rows/{new_version_name()}"
    merged.withColumn(BUCKET, _place(key, count)).write.partitionBy(BUCKET).parquet(path)
    fs, jpath = file_system(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]
    folders |= {int(n.split("=")[1]): f"{path}/{n}" for n in names if n.startswith(f"{BUCKET}=")}
    index = [(count, b, f) for b, f in sorted(folders.items())] or [(count, None, None)]
    publish(spark.createDataFrame(index, "buckets int, bucket int, folder string").coalesce(1), f"{root}/index")
    return _read(spark, list(folders.values()), merged.schema)
