"""The operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm import backoff_lm, byte_bpe, collocations, decontaminate, exact_dedup, language, quality, repeats, secrets, simhash, small_world, toxicity
from lectern.llm.samples import remainder
from lectern.llm.storage import Workspace


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the copy that stays of all equal texts."""
    found = exact_dedup.exact_duplicates(_documents(spark, data_dir))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the component of near copies it is in."""
    found = simhash.near_duplicates(_documents(spark, data_dir), shingle=4, max_bits=4)
    return found.select("doc_id", "fingerprint", "component_id")


def token_ids(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Per document: number and digest of its token ids, and the digest of what they decode to."""
    ranks = byte_bpe.read_ranks(ranks_path or default_ranks())
    coded = byte_bpe.decode(byte_bpe.encode(_documents(spark, data_dir), ranks), ranks)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_ranks() -> str:
    """The many-language rank file in the folder that TOKENIZER_DIR names."""
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the words that stand in benchmark passages, and the items these come from."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontaminate.contamination(_documents(spark, data_dir), items, window=10)
    listed = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", listed.alias("items_sha256"), "contaminated")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how likely its text is well made; a third of the ids is held out of training."""
    docs, held_out = _documents(spark, data_dir), remainder("doc_id", 3) == 1
    model = quality.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    scored = quality.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each kind stand in its text, and where."""
    found = secrets.find_secrets(_documents(spark, data_dir))
    strong = F.filter("finds", lambda f: f["strong"])
    count = lambda name: F.size(F.filter(strong, lambda f: f["name"] == name)).cast("long")
    spans = lambda finds: F.array_join(F.transform(finds, lambda f: F.concat_ws(":", f["name"], f["start"], f["end"])), ",")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(spans(strong), 256).alias("base_sha256"),
        spans(F.col("finds")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how likely its text is toxic; a quarter of the ids is held out of training."""
    docs, held_out = _documents(spark, data_dir), remainder("doc_id", 4) == 2
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    scored = toxicity.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its text's language; a quarter of the ids is held out of training."""
    docs, held_out = _documents(spark, data_dir), remainder("doc_id", 4) == 2
    network = language.train(docs.where(~held_out))
    named = language.identify(docs.select("doc_id", "text"), network)
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many words stand in passages that occur earlier, and the digest of the rest."""
    cleaned = repeats.without_repeats(_documents(spark, data_dir), window=20)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its text's log10 probability; a tenth of the ids is held out of the counts."""
    return backoff_lm.score(_documents(spark, data_dir), folds=10)


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: the phrases of two to five words that meet more often than chance explains."""
    return collocations.collocations(_documents(spark, data_dir), size=5, least=100, best=2000)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each twentieth embedding: the 20 others with the largest inner product."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    graphs = small_world.index(vectors, Workspace(spark, "nearest-vectors"), most=20)
    return small_world.nearest(graphs, vectors.where("vec_id % 20 = 0"), k=20)
