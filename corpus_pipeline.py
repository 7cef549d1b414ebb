"""From raw documents to token ids: filter, remove copies and leaks, encode and decode.

Every stage takes the documents that the one before it kept, and writes its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm import byte_bpe, decontaminate, exact_dedup, quality, simhash
from lectern.llm.queries import default_ranks
from lectern.llm.storage import Workspace

#: Fingerprints of four-word shingles that differ in up to four bits are near copies.
SHINGLE, MAX_BITS = 4, 4


def well_made(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, trained on the labelled ones, doesn't reject.

    If no document has a label, there is nothing to learn from and all are kept.
    """
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score(docs, model, score_col="quality score").where("`quality score` >= 0.5").drop("quality score")


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The numbered documents that ``found`` doesn't list, without their number.

    The list is written first. Its size is then known when Spark plans the join,
    so texts are shuffled only if the list is too large to send to every task.
    """
    listed = Workspace(docs.sparkSession, "pipeline").save(found.select(F.col("row").alias("row number")), "found")
    return docs.join(listed, "row number", "left_anti").drop("row number")


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents with a number each, written once so that it stays theirs."""
    return Workspace(spark, "pipeline").save(docs.withColumn("row number", F.monotonically_increasing_id()), "documents")


def first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    docs = _numbered(spark, docs)
    return _without(docs, exact_dedup.exact_duplicates(docs, row_col="row number").where("NOT kept"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    docs = _numbered(spark, docs)
    return _without(docs, simhash.near_duplicates(docs, SHINGLE, MAX_BITS, row_col="row number").where("NOT stays"))


def unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    docs = _numbered(spark, docs)
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, decontaminate.contamination(docs, items, row_col="row number").where("contaminated"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, packed as little-endian 32-bit numbers, and how many there are.

    ``decoded_sha256`` is the digest of the bytes that the ids decode to.
    """
    ranks = byte_bpe.read_ranks(default_ranks())
    coded = byte_bpe.decode(byte_bpe.encode(docs, ranks, keep=("doc_id", "lang", "source")), ranks)
    return coded.withColumns({"n_tokens": (F.octet_length("ids") / 4).cast("long"), "decoded_sha256": F.sha2("decoded", 256)}).drop("decoded")


STAGES = [
    ("quality classifier", well_made),
    ("exact dedup", first_copies),
    ("near dedup", distinct_texts),
    ("benchmark decontamination", unleaked),
    ("byte-level BPE", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each reads what the last has written."""
    work = Workspace(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
