"""Reading the Parquet tables of a data folder, and publishing written tables.

A data folder holds one ``<name>.parquet`` per table. Written tables are
published as versions: every run writes a fresh version folder under the
table's root and readers take the newest complete one (Spark marks a finished
write with ``_SUCCESS``). A run stopped half-way therefore never shows, a rerun
never duplicates rows, and nothing already written has to be deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from . import schemas
from ..session import work_path

#: Paths whose columns were checked, by session.
_CHECKED: set[tuple[str, str]] = set()


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Fails naming the declared columns that the files lack; a declared schema
    alone would read them as NULL. A path is checked once per session.
    """
    path = table_path(data_dir, name)
    schema = schemas.TABLES.get(name)
    if schema is None:
        return spark.read.parquet(path)
    known = (spark.sparkContext.applicationId, path)
    if known not in _CHECKED:
        missing = sorted(set(schema.fieldNames()) - set(spark.read.parquet(path).columns))
        if missing:
            raise ValueError(f"table {name} lacks the columns {', '.join(missing)}")
        _CHECKED.add(known)
    return spark.read.schema(schema).parquet(path)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path in its form."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def new_version_name(order_key: str | None = None) -> str:
    """A version folder name that sorts after every earlier one with the same scheme."""
    key = order_key if order_key is not None else f"{time.time_ns():020d}"
    return f"v{key}-{uuid.uuid4().hex[:12]}"


def publish(
    df: DataFrame,
    root: str,
    partition_by: tuple[str, ...] = (),
    order_key: str | None = None,
    fmt: str = "parquet",
) -> str:
    """Write ``df`` as a new version of the table at ``root``; return its path.

    With ``partition_by``, rows are first rebalanced on the partition columns:
    adaptive execution then sizes the write tasks to the advisory partition
    size, so each partition value gets a few well-sized files (a very large
    value is split over several tasks) instead of one small file per task.
    """
    path = f"{root.rstrip('/')}/{new_version_name(order_key)}"
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the session's work folder and read back.

    This cuts the lineage, keeps generated ids the same for every reader, and
    lets Spark plan what follows by the table's measured size.
    """
    path = work_path(df.sparkSession, "staged", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the complete versions under ``root``, oldest first."""
    fs, jroot = file_system(spark, root)
    if not fs.exists(jroot):
        return []
    names = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v"):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return sorted(names)


def version_key(path: str) -> str:
    """The order key in a version's name or path."""
    return path.rsplit("/", 1)[-1][1:].split("-")[0]


def versions_between(spark: SparkSession, root: str, after: str | None, before: str | None) -> list[str]:
    """Paths of the complete versions with a key above ``after`` and below ``before``; None is no bound."""
    keys = [(version_key(n), n) for n in complete_versions(spark, root)]
    return [f"{root.rstrip('/')}/{n}" for k, n in keys if (after is None or k > after) and (before is None or k < before)]


def latest_version(spark: SparkSession, root: str, before: str | None = None) -> str | None:
    """Path of the newest complete version, optionally only among keys below ``before``."""
    names = complete_versions(spark, root)
    if before is not None:
        names = [n for n in names if version_key(n) < before]
    return f"{root.rstrip('/')}/{names[-1]}" if names else None


def read_published(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The newest complete version of the table at ``root``."""
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete version of a table under {root}")
    return spark.read.format(fmt).load(path)


def spark_read_version(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one published version by its path."""
    return spark.read.format(fmt).load(path)


def marked_version(spark: SparkSession, root: str, mark: str) -> str | None:
    """Path of the newest complete version under ``root`` that holds a file named ``mark``."""
    for name in reversed(complete_versions(spark, root)):
        fs, path = file_system(spark, f"{root.rstrip('/')}/{name}/{mark}")
        if fs.exists(path):
            return path.getParent().toString()
    return None


def mark_complete(spark: SparkSession, path: str, *marks: str) -> None:
    """Mark a version folder written by several writers as complete, after adding empty files named ``marks``."""
    for mark in (*marks, "_SUCCESS"):
        fs, jpath = file_system(spark, f"{path}/{mark}")
        fs.create(jpath, False).close()
