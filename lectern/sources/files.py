"""Readers for files as they land: plain text, CSV, multi-line JSON, report shards.

All readers take any Hadoop-compatible path or glob and an optional declared
schema; with a schema Spark skips the inference pass over the data. Missing
inputs raise an error that names the path.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .schemas import DELAY_REPORT_LINE

CORRUPT_COLUMN = "_corrupt_record"


def read_text(spark: SparkSession, path: str, with_source: bool = False) -> DataFrame:
    """One row per physical line, column ``value``; with ``with_source``, also ``source``.

    Line order inside a file is kept only as the order of the rows of one
    split; use ``read_numbered_text`` when line numbers matter.
    """
    df = spark.read.text(path)
    return df.withColumn("source", F.input_file_name()) if with_source else df


def read_numbered_text(spark: SparkSession, path: str) -> DataFrame:
    """``(source, line_no, value)``: every line of every file with its 1-based number.

    Files are read line by line in ordinary splits, cut at line feeds only (a
    carriage return before a line feed stays at the end of its line). Line
    numbers come from a two-level count: each row's split start
    (``_metadata.file_block_start``) and its order inside the split give its
    position there; the lines of earlier splits of the same file are added
    from a small table of per-split counts. No file is read whole and no task
    sees more than one split's rows.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    rows = raw.select(
        F.col("_metadata.file_path").alias("source"),
        F.col("_metadata.file_block_start").alias("__split"),
        F.monotonically_increasing_id().alias("__rid"),
        "value",
    )
    splits = rows.groupBy("source", "__split").agg(F.count(F.lit(1)).alias("__n"), F.min("__rid").alias("__first"))
    earlier = Window.partitionBy("source").orderBy("__split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(
        "source", "__split", "__first", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before")
    )
    numbered = rows.join(starts, ["source", "__split"])
    line_no = F.col("__before") + (F.col("__rid") - F.col("__first")) + 1
    return numbered.select("source", line_no.cast("int").alias("line_no"), "value")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    header: bool = True,
    multiline: bool = False,
    sep: str = ",",
    null_value: str | None = None,
) -> DataFrame:
    """CSV with a header; quoted fields may hold separators, doubled quotes and (with ``multiline``) line breaks.

    Without a schema, types are inferred in an extra pass. A multi-line file
    cannot be split between tasks, so keep such files moderately sized. Empty
    fields read as NULL unless the writer marked NULLs with ``null_value``.
    """
    reader = spark.read.option("header", header).option("sep", sep).option("quote", '"').option("escape", '"')
    reader = reader.option("multiLine", multiline)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_json(
    spark: SparkSession, path: str, schema: StructType | None = None, multiline: bool = True
) -> DataFrame:
    """JSON records, by default whole files each holding one document or an array of records.

    Rows of files that do not parse keep their text in ``_corrupt_record`` and
    their path in ``source``; ``split_corrupt`` separates them.
    """
    reader = spark.read.option("multiLine", multiline).option("mode", "PERMISSIVE")
    reader = reader.option("allowSingleQuotes", False).option("allowNonNumericNumbers", False)
    reader = reader.option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
    if schema is not None:
        reader = reader.schema(StructType([*schema.fields, *_corrupt_field()]))
    return reader.json(path).withColumn("source", F.input_file_name())


def _corrupt_field():
    from pyspark.sql.types import StringType, StructField

    return [StructField(CORRUPT_COLUMN, StringType(), True)]


def split_corrupt(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid rows, distinct paths of files that did not parse)``.

    Spark parses only the columns a query uses, and finds faults only there. So
    both parts ask for all columns, whatever is selected from them later.
    """
    if CORRUPT_COLUMN not in df.columns:
        return df, df.sparkSession.createDataFrame([], "source string")
    fields = [c for c in df.columns if c not in (CORRUPT_COLUMN, "source")]
    parsed = df.filter(F.to_json(F.struct(*fields)).isNotNull())
    valid = parsed.filter(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
    return valid, parsed.filter(F.col(CORRUPT_COLUMN).isNotNull()).select("source").distinct()


def read_parts(
    spark: SparkSession, directory: str, schema: StructType = DELAY_REPORT_LINE, pattern: str = "part*"
) -> DataFrame:
    """All headerless, tab-separated part files of ``directory`` as one table.

    Columns are assigned by position from ``schema``; ``part_file`` names the
    shard each row came from, unless folders named ``part_file=<name>`` already
    give it. Folders named ``<column>=<value>`` (such as ``run_id=7``) add that
    column. Fails when the directory holds no part file.
    """
    df = (
        spark.read.option("sep", "\t").option("header", False).option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", False).schema(schema).csv(directory)
    )
    if "part_file" not in df.columns:
        df = df.withColumn("part_file", F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1))
    if df.isEmpty():
        raise FileNotFoundError(f"no {pattern} files with data under {directory}")
    return df


def from_values(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """A small table from local values, such as a list of numbers or pairs."""
    data = [r if isinstance(r, (tuple, list)) else (r,) for r in rows]
    return spark.createDataFrame(data, schema)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate tables by column position, keeping duplicates; the first table names the columns.

    Tables are joined in pairs, then the results in pairs, and so on. The plan
    of thousands of shards is so only about ten levels deep; Spark then runs it
    as one flat union. Fails if the tables differ in their number of columns.
    """
    if not frames:
        raise ValueError("nothing to concatenate")
    widths = {len(df.columns) for df in frames}
    if len(widths) > 1:
        raise ValueError(f"tables to concatenate have {', '.join(map(str, sorted(widths)))} columns")
    level = list(frames)
    while len(level) > 1:
        pairs = [a.union(b) for a, b in zip(level[::2], level[1::2])]
        level = pairs + level[2 * len(pairs) :]
    return level[0]
