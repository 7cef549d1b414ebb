"""Jobs of the message classifier: validate, tokenise, hash, train, evaluate, score.

Training uses the rows with split 'train' only; held-out rows are those with
split 'test'. The fitted classifier is saved under ``model_dir`` (default: the
session's work folder, one folder per data folder). Jobs that judge it use a
saved one only if it was trained on the very rows that the table holds now;
``spam_score_new_messages`` always uses the newest and never retrains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from ..operators import classify
from ..session import dataset_path
from ..sources.tables import latest_version, marked_version, read_table

REQUIRED = ("message", "label")


def default_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder of the models trained on ``data_dir``; the newest one scores new messages too."""
    return dataset_path(spark, data_dir, "models", "spam_classifier")


def messages_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(message_id, split, message, label)``: rows with message and label, labels normalised."""
    valid = classify.require_columns(read_table(spark, data_dir, "messages"), REQUIRED)
    return classify.normalised_labels(valid).select("message_id", "split", "message", "label")


def _split(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return messages_validate(spark, data_dir).filter(F.col("split") == F.lit(name))


def message_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(label, label_index, rows)`` of the training labels, most frequent first."""
    train = _split(spark, data_dir, "train")
    return classify.label_table(classify.index_labels(train), train)


def message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(message_id, tokens)``: lower-cased word list of every valid message."""
    tokens = classify.tokenizer().transform(messages_validate(spark, data_dir))
    return tokens.select("message_id", "tokens")


def message_tokens_no_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(message_id, tokens)`` with Spark's English stop words removed."""
    terms = classify.stop_word_remover().transform(classify.tokenizer().transform(messages_validate(spark, data_dir)))
    return terms.select("message_id", F.col("terms").alias("tokens"))


def message_hashed_term_counts(
    spark: SparkSession, data_dir: str, num_features: int = classify.NUM_FEATURES
) -> DataFrame:
    """``(message_id, slot, count)``: term counts per message in the hashed slots.

    ``HashingTF`` builds the sparse vectors in the JVM, where their index and
    value arrays are read back too.
    """
    terms = message_tokens_no_stop_words(spark, data_dir).withColumnRenamed("tokens", "terms")
    hashed = classify.hasher(num_features=num_features).transform(terms)
    return classify.sparse_entries(hashed, "features", ["message_id"]).select(
        "message_id", F.col("index").alias("slot"), F.col("value").alias("count")
    )


def spam_classifier_coefficients(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """``(class_index, slot, coefficient, intercept)`` of the fitted regression's non-zero weights."""
    schema = StructType([
        StructField("class_index", IntegerType(), False),
        StructField("slot", IntegerType(), False),
        StructField("coefficient", DoubleType(), False),
        StructField("intercept", DoubleType(), False),
    ])
    return spark.createDataFrame(classify.coefficients(saved_classifier(spark, data_dir, model_dir)), schema)


def _predictions(model: classify.Classifier, test: DataFrame) -> DataFrame:
    # The index is read here so that a label unseen in training fails the job.
    scored = model.predict(model.with_label_index(test)).filter(F.col("label_index") >= 0)
    return scored.select("message_id", "message", "label", "prediction", "predicted_label")


def spam_classifier_train_evaluate(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on 'train', save the model, and report ``(train_rows, test_rows, accuracy, majority_rate)``."""
    train = _split(spark, data_dir, "train").persist()
    model = classify.train_classifier(train)
    model.save(spark, model_dir or default_model_dir(spark, data_dir), classify.training_mark(train))
    test = _split(spark, data_dir, "test")
    predictions = _predictions(model, test)
    hit = (F.col("predicted_label") == F.col("label")).cast("long")
    scores = predictions.agg(F.count(F.lit(1)).alias("n"), F.sum(hit).alias("hits")).first()
    top = test.groupBy("label").count().agg(F.max("count").alias("top")).first()["top"]
    train_rows = train.count()
    train.unpersist()
    n = scores["n"]
    row = (train_rows, n, scores["hits"] / n if n else None, top / n if n and top is not None else None)
    schema = "train_rows bigint, test_rows bigint, accuracy double, majority_rate double"
    return spark.createDataFrame([row], schema)


def spam_predictions(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """``(message_id, message, label, prediction, predicted_label)`` for every test message."""
    return _predictions(saved_classifier(spark, data_dir, model_dir), _split(spark, data_dir, "test"))


def spam_accuracy(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """One row ``(accuracy, accuracy_pct)`` over the test messages."""
    return classify.accuracy(spam_predictions(spark, data_dir, model_dir))


def spam_label_report(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """``(label, actual, predicted, correct, precision, recall, f1)`` over the test messages."""
    return classify.label_report(spam_predictions(spark, data_dir, model_dir))


def spam_classifier_tune(
    spark: SparkSession, data_dir: str, penalties: tuple[float, ...] = (0.01, 0.1, 1.0), model_dir: str | None = None
) -> DataFrame:
    """Choose the penalty by cross-validation, refit with it on all training rows, and save the model.

    ``(penalty, cv_accuracy, chosen, test_accuracy)``, one row per penalty; equal
    accuracies go to the larger penalty. Test rows are only scored by the final
    model, which is kept apart from that of ``spam_classifier_train_evaluate``.
    """
    train = _split(spark, data_dir, "train")
    judged = classify.cross_validate(train, penalties)
    best = max(penalties, key=lambda p: (judged[p], p))
    model = classify.train_classifier(train, reg_param=best, max_iter=100)
    model.save(spark, model_dir or dataset_path(spark, data_dir, "models", "spam_classifier_tuned"), classify.training_mark(train))
    tested = classify.accuracy(model.predict(_split(spark, data_dir, "test"))).first()["accuracy"]
    rows = [(p, judged[p], p == best, tested if p == best else None) for p in penalties]
    return spark.createDataFrame(rows, "penalty double, cv_accuracy double, chosen boolean, test_accuracy double")


def saved_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> classify.Classifier:
    """The classifier trained on the present training rows: a saved one, else a new one, which is saved."""
    path = model_dir or default_model_dir(spark, data_dir)
    train = _split(spark, data_dir, "train")
    mark = classify.training_mark(train)
    if marked_version(spark, path, mark) is None:
        classify.train_classifier(train).save(spark, path, mark)
    return classify.Classifier.load(spark, path, mark)


def spam_score_new_messages(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """``(message_id, predicted_label)`` for every message with text, by the newest saved model.

    Only if none was ever saved, one is trained first.
    """
    path = model_dir or default_model_dir(spark, data_dir)
    saved = latest_version(spark, path) is not None
    model = classify.Classifier.load(spark, path) if saved else saved_classifier(spark, data_dir, path)
    incoming = read_table(spark, data_dir, "messages").filter(F.col("message").isNotNull())
    return model.predict(incoming.select("message_id", "message")).select("message_id", "predicted_label")


def spam_top_terms(spark: SparkSession, data_dir: str, k: int = 20, model_dir: str | None = None) -> DataFrame:
    """The ``k`` training terms whose hashed slot pulls hardest towards each label.

    ``(label, rank, term, coefficient, occurrences)``. Each distinct training
    term is hashed by the model's own ``HashingTF``; the weight of its slot
    says how strongly it pulls towards the label with index 1 (positive) or
    index 0 (negative). Terms sharing a slot share its weight; ties go to
    the more frequent term, then the term in code-point order.
    """
    from pyspark.sql import Window

    model = saved_classifier(spark, data_dir, model_dir)
    hasher, lr_model = model.model.stages[2], model.model.stages[3]
    if lr_model.numClasses != 2:
        raise ValueError("top terms are defined for a two-label classifier")
    labels = list(model.labels.labels)
    terms = message_tokens_no_stop_words(spark, data_dir).join(
        _split(spark, data_dir, "train").select("message_id"), "message_id", "left_semi"
    )
    vocabulary = terms.select(F.explode("tokens").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    single = vocabulary.select("term", "occurrences", F.array("term").alias("terms"))
    slots = classify.sparse_entries(hasher.transform(single), "features", ["term", "occurrences"])
    weights = spark.createDataFrame(
        [(slot, float(w)) for slot, w in enumerate(lr_model.coefficients.toArray()) if w != 0.0],
        "index int, coefficient double",
    )
    scored = slots.join(weights, "index").withColumn(
        "label", F.when(F.col("coefficient") > 0, F.lit(labels[1])).otherwise(F.lit(labels[0]))
    )
    order = [F.abs("coefficient").desc(), F.col("occurrences").desc(), F.col("term").asc()]
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select("label", "rank", "term", "coefficient", "occurrences")
