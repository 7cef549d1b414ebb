"""Stages of the pipeline from documents to token ids; all texts are made up for the tests."""

from __future__ import annotations

import hashlib

import corpus_pipeline

TEXTS = [(1, "It's 3 o'clock.  \n\n x"), (2, None), (3, ""), (4, "ñandú 東京 🙂"), (5, "|| 404 || >>> ##"), (6, "A calm river runs under the stone bridge.")]


def docs(spark):
    return spark.createDataFrame([(i, t, "en", "web") for i, t in TEXTS], "doc_id long, text string, lang string, source string")


def test_token_ids_decode_to_the_text(spark):
    got = {r.doc_id: r.decoded_sha256 for r in corpus_pipeline.encoded(spark, docs(spark), "").collect()}
    assert got == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in TEXTS}


def test_all_documents_stay_without_labels(spark, scratch):
    table = spark.createDataFrame([(i, f"{i} word{i} " * (i % 9)) for i in range(200)], "doc_id long, text string")
    for name, labels in {"none": [], "others": [(900, 0), (901, 1)]}.items():
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/{name}/labels.parquet")
        assert corpus_pipeline.well_made(spark, table, f"{scratch}/{name}").count() == 200
