"""The message classifier: labels, tokens, hashing, and accuracy that beats the majority."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from lectern.operators import classify
from lectern.plans import messages


def test_label_index_by_frequency_then_name(spark):
    df = spark.createDataFrame([("ham",), ("ham",), ("spam",)], "label string")
    got = {r.label: r.label_index for r in classify.label_table(classify.index_labels(df), df).collect()}
    assert got == {"ham": 0.0, "spam": 1.0}
    tie = spark.createDataFrame([("z",), ("a",)], "label string")
    got = {r.label: r.label_index for r in classify.label_table(classify.index_labels(tie), tie).collect()}
    assert got == {"a": 0.0, "z": 1.0}


def test_missing_columns_are_named(spark):
    df = spark.createDataFrame([(1, "x")], "message_id long, text string")
    with pytest.raises(ValueError, match="message, label"):
        classify.require_columns(df, ("message", "label"))


def test_tokens_match_the_word_rule(spark):
    df = spark.createDataFrame([("£500 Café WIN!!",), ("",)], "message string")
    got = [r.tokens for r in classify.tokenizer().transform(df).collect()]
    assert got == [["500", "caf", "win"], []]


def test_hashed_counts_sum_to_term_counts(spark, sf001):
    counts = messages.message_hashed_term_counts(spark, sf001)
    per_message = {r.message_id: r.n for r in counts.groupBy("message_id").agg(F.sum("count").alias("n")).collect()}
    terms = messages.message_tokens_no_stop_words(spark, sf001)
    expected = {r.message_id: len(r.tokens) for r in terms.collect() if r.tokens}
    assert per_message == expected
    sample = counts.limit(50).collect()
    tokens = {r.message_id: r.tokens for r in terms.collect()}
    slot = HashingTF(numFeatures=10000).indexOf
    for r in sample:
        assert sum(1 for t in tokens[r.message_id] if slot(t) == r.slot) == r["count"]


def test_model_beats_the_majority_class(spark, sf001, scratch):
    summary = messages.spam_classifier_train_evaluate(spark, sf001, model_dir=scratch).first()
    assert summary.accuracy >= summary.majority_rate + 0.03
    new = messages.spam_score_new_messages(spark, sf001, model_dir=scratch)
    assert set(r.predicted_label for r in new.collect()) <= {"ham", "spam"}


def test_accuracy_is_consistent_with_predictions(spark, sf001):
    predictions = messages.spam_predictions(spark, sf001).cache()
    acc = classify.accuracy(predictions).first()
    hits = predictions.filter(F.col("label") == F.col("predicted_label")).count()
    assert acc.accuracy == pytest.approx(hits / predictions.count())
    assert acc.accuracy_pct == round(acc.accuracy * 100, 2)
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    model = classify.train_classifier(messages.messages_validate(spark, sf001).filter("split = 'train'"))
    scored = model.predict(model.with_label_index(messages.messages_validate(spark, sf001).filter("split = 'test'")))
    evaluator = MulticlassClassificationEvaluator(labelCol="label_index", metricName="accuracy")
    assert evaluator.evaluate(scored) == pytest.approx(acc.accuracy)


def test_top_terms_match_a_brute_force_ranking(spark, sf001, scratch):
    from collections import Counter

    model_dir = f"{scratch}/model"
    got = messages.spam_top_terms(spark, sf001, k=5, model_dir=model_dir).collect()
    model = classify.Classifier.load(spark, model_dir)
    weights = model.model.stages[3].coefficients.toArray()
    labels = list(model.labels.labels)
    train_ids = {r.message_id for r in messages.messages_validate(spark, sf001).filter("split = 'train'").collect()}
    counts = Counter(
        t for r in messages.message_tokens_no_stop_words(spark, sf001).collect() if r.message_id in train_ids for t in r.tokens
    )
    slot, expected = HashingTF(numFeatures=10000).indexOf, []
    for label_index, label in enumerate(labels):
        cands = []
        for term, n in counts.items():
            w = weights[slot(term)]
            if w != 0.0 and (w > 0) == (label_index == 1):
                cands.append((-abs(w), -n, term, w))
        for rank, (_, n, term, w) in enumerate(sorted(cands)[:5], start=1):
            expected.append((label, rank, term, -n))
    assert sorted((r.label, r.rank, r.term, r.occurrences) for r in got) == sorted(expected)
