"""A bag-of-words text classifier on MLlib.

Labels are indexed by frequency (most frequent first, ties alphabetically);
text is lower-cased and cut into ASCII word runs, English stop words are
removed, raw term counts are hashed into ``num_features`` slots, and an
L2-regularised logistic regression is fitted. Training is distributed by
MLlib: each optimiser step aggregates gradients across executors.

The fitted classifier is saved as two parts: the label indexer (needed only
to score against known labels) and a feature-to-prediction pipeline whose
last stage turns the predicted index back into a label. New messages need
only the second part, so they are scored without any label column.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StopWordsRemover, StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sampling import keyed_fold
from ..sources.tables import latest_version, mark_complete, marked_version, new_version_name

NUM_FEATURES = 10000
MAX_ITER = 20
REG_PARAM = 0.1
TOKEN_GAPS = r"\W"


def require_columns(df: DataFrame, cols: list[str] | tuple[str, ...]) -> DataFrame:
    """Fail naming the missing columns, else drop rows with a NULL in any of them."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df.dropna(subset=list(cols))


def normalised_labels(df: DataFrame, label_col: str = "label") -> DataFrame:
    """``label_col`` with outer blanks removed and lower-cased."""
    return df.withColumn(label_col, F.lower(F.trim(F.col(label_col))))


def tokenizer(text_col: str = "message", out: str = "tokens") -> RegexTokenizer:
    """Lower-cases, then splits at every non-ASCII-word character; drops empty pieces."""
    return RegexTokenizer(inputCol=text_col, outputCol=out, pattern=TOKEN_GAPS, gaps=True, toLowercase=True,
                          minTokenLength=1)


def stop_word_remover(tokens: str = "tokens", out: str = "terms") -> StopWordsRemover:
    """Spark's default English stop-word list, compared case-insensitively."""
    return StopWordsRemover(inputCol=tokens, outputCol=out)


def hasher(terms: str = "terms", out: str = "features", num_features: int = NUM_FEATURES) -> HashingTF:
    """Raw term counts hashed into ``num_features`` slots (no IDF weighting)."""
    return HashingTF(inputCol=terms, outputCol=out, numFeatures=num_features)


def index_labels(train: DataFrame, label_col: str = "label", out: str = "label_index") -> StringIndexerModel:
    """Fit the frequency-ordered label index; an unseen label later raises."""
    return StringIndexer(inputCol=label_col, outputCol=out, stringOrderType="frequencyDesc",
                         handleInvalid="error").fit(train)


def label_table(indexer: StringIndexerModel, train: DataFrame, label_col: str = "label") -> DataFrame:
    """``(label, label_index, rows)`` of the training labels."""
    counts = train.groupBy(label_col).agg(F.count(F.lit(1)).alias("rows"))
    indexed = indexer.transform(counts)
    return indexed.select(F.col(label_col).alias("label"), "label_index", "rows")


@dataclass
class Classifier:
    labels: StringIndexerModel
    model: PipelineModel

    def save(self, spark: SparkSession, root: str, *marks: str) -> str:
        """Save as a new version under ``root``, with ``marks`` to find it by; earlier versions stay untouched."""
        path = f"{root.rstrip('/')}/{new_version_name()}"
        self.labels.write().save(f"{path}/labels")
        self.model.write().save(f"{path}/model")
        mark_complete(spark, path, *marks)
        return path

    @classmethod
    def load(cls, spark: SparkSession, root: str, mark: str | None = None) -> "Classifier":
        """Load the newest complete version saved under ``root``, or the newest with ``mark``."""
        path = marked_version(spark, root, mark) if mark else latest_version(spark, root)
        if path is None:
            raise FileNotFoundError(f"no saved classifier under {root}")
        return cls(StringIndexerModel.load(f"{path}/labels"), PipelineModel.load(f"{path}/model"))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` (label index as a double) and ``predicted_label``."""
        return self.model.transform(df)

    def with_label_index(self, df: DataFrame) -> DataFrame:
        """Add ``label_index`` of the true label; fails on a label unseen in training."""
        return self.labels.transform(df)


def train_classifier(
    train: DataFrame,
    text_col: str = "message",
    label_col: str = "label",
    num_features: int = NUM_FEATURES,
    max_iter: int = MAX_ITER,
    reg_param: float = REG_PARAM,
) -> Classifier:
    """Fit the label index and the text pipeline on the training rows only."""
    labels = index_labels(train, label_col)
    indexed = labels.transform(train)
    lr = LogisticRegression(featuresCol="features", labelCol="label_index", maxIter=max_iter, regParam=reg_param)
    pipeline = Pipeline(stages=[
        tokenizer(text_col),
        stop_word_remover(),
        hasher(num_features=num_features),
        lr,
        IndexToString(inputCol="prediction", outputCol="predicted_label", labels=list(labels.labels)),
    ])
    return Classifier(labels, pipeline.fit(indexed))


def training_mark(train: DataFrame, columns: Sequence[str] = ("message", "label")) -> str:
    """A name that changes with the training rows, whatever their order: their number and the sum of their hashes."""
    rows = train.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first()
    return f"trained-on-{rows[0]}-{rows[1] or 0}"


def cross_validate(
    train: DataFrame,
    penalties: Sequence[float],
    folds: int = 5,
    seed: int = 42,
    key: str = "message_id",
    text_col: str = "message",
    label_col: str = "label",
    num_features: int = NUM_FEATURES,
    max_iter: int = 100,
    parallelism: int = 4,
) -> dict[float, float]:
    """For each L2 penalty: the share of training rows predicted correctly by a model that has not seen them.

    A row's fold follows from its key, so every penalty is judged on the same
    folds on every run. Text is tokenised and hashed once for all fits.
    """
    hashed = index_labels(train, label_col).transform(train)
    for step in (tokenizer(text_col), stop_word_remover(), hasher(num_features=num_features)):
        hashed = step.transform(hashed)
    rows = hashed.select(keyed_fold(F.col(key), folds, seed).alias("fold"), "label_index", "features").persist()

    def hits(task: tuple[float, int]) -> int:
        penalty, fold = task
        lr = LogisticRegression(featuresCol="features", labelCol="label_index", maxIter=max_iter, regParam=penalty)
        model = lr.fit(rows.filter(F.col("fold") != fold))
        right = F.col("prediction") == F.col("label_index")
        return model.transform(rows.filter(F.col("fold") == fold)).filter(right).count()

    try:
        total = rows.count()
        tasks = [(penalty, fold) for penalty in penalties for fold in range(folds)]
        with ThreadPoolExecutor(parallelism) as pool:
            found = list(pool.map(hits, tasks))
    finally:
        rows.unpersist()
    return {p: sum(n for (q, _), n in zip(tasks, found) if q == p) / total for p in penalties}


def label_report(predictions: DataFrame, label_col: str = "label", predicted_col: str = "predicted_label") -> DataFrame:
    """Per label: ``actual``, ``predicted`` and ``correct`` rows, and ``precision``, ``recall`` and ``f1``.

    Predictions are counted by pair of labels in one pass; each pair then adds
    to the row of its true and to that of its predicted label.
    """
    pairs = predictions.groupBy(F.col(label_col).alias("t"), F.col(predicted_col).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    zero = F.lit(0).cast("long")
    true = F.struct(F.col("t").alias("label"), F.col("n").alias("actual"), zero.alias("predicted"), F.when(F.col("t") == F.col("p"), F.col("n")).otherwise(zero).alias("correct"))
    guess = F.struct(F.col("p").alias("label"), zero.alias("actual"), F.col("n").alias("predicted"), zero.alias("correct"))
    sums = pairs.select(F.inline(F.array(true, guess))).groupBy("label").agg(*(F.sum(c).alias(c) for c in ("actual", "predicted", "correct")))
    share = lambda part, whole: F.when(whole > 0, part / whole)
    return sums.select(
        "*",
        share(F.col("correct"), F.col("predicted")).alias("precision"),
        share(F.col("correct"), F.col("actual")).alias("recall"),
        (2 * F.col("correct") / (F.col("actual") + F.col("predicted"))).alias("f1"),
    )


def accuracy(predictions: DataFrame, label_col: str = "label", predicted_col: str = "predicted_label") -> DataFrame:
    """One row: share of rows predicted correctly and that share as a percentage, two decimals."""
    hit = (F.col(predicted_col) == F.col(label_col)).cast("long")
    acc = predictions.agg((F.sum(hit) / F.count(F.lit(1))).alias("accuracy"))
    return acc.select("accuracy", F.round(F.col("accuracy") * 100, 2).alias("accuracy_pct"))


def coefficients(classifier: Classifier) -> list[tuple[int, int, float, float]]:
    """``(class_index, slot, coefficient, intercept)`` of every non-zero weight.

    The weights are model parameters, bounded by the feature width times the
    number of classes, and already live on the driver.
    """
    lr_model = classifier.model.stages[3]
    matrix = lr_model.coefficientMatrix
    intercepts = lr_model.interceptVector.toArray()
    rows = []
    for c in range(matrix.numRows):
        row = matrix.toArray()[c] if matrix.numRows > 1 else lr_model.coefficients.toArray()
        for slot, value in enumerate(row):
            if value != 0.0:
                rows.append((c, slot, float(value), float(intercepts[c])))
    return rows


def sparse_entries(df: DataFrame, vector_col: str, keys: list[str]) -> DataFrame:
    """``(keys, index, value)`` for every stored non-zero entry of a vector column.

    A stored sparse vector (type 0) has indices and values, a dense one values only.
    """
    vec = df.select(*keys, F.unwrap_udt(F.col(vector_col)).alias("__v"))
    dense_index = F.sequence(F.lit(0), F.size("__v.values") - 1)
    indices = F.when(F.col("__v.type") == 0, F.col("__v.indices")).otherwise(dense_index)
    pairs = vec.select(*keys, F.explode(F.arrays_zip(indices.alias("index"), F.col("__v.values").alias("value"))).alias("__e"))
    return pairs.select(*keys, "__e.index", "__e.value").filter(F.col("value") != 0.0)
