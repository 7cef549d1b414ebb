"""Tables an operator writes between two passes, in the session's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lectern.session import work_path


#: Lets Spark delete a query's exchange files as soon as the query ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _brief_exchanges(spark: SparkSession) -> Iterator[None]:
    """Queries begun here leave no exchange files; the session's own setting comes back afterwards."""
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)


class Workspace:
    """A fresh folder for the tables of one operator run.

    A written table cuts the lineage, so ids given to rows or blocks while
    writing stay the same for every later reader, also after a lost executor.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
        path = f"{self.root}/{name}"
        with _brief_exchanges(self.spark):
            df.write.option("compression", compression).parquet(path)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables this workspace has written and nobody will read again."""
        for name in self._made.intersection(names):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._made.discard(name)
