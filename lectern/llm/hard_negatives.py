"""Hard negatives: rows of another label that score almost as high as a row of the same one.

The best rows of each anchor come from Fagin's threshold algorithm. A stripe of
rows keeps one list for each dimension, sorted by that component. An anchor
reads each list from the end that its own component's sign makes the better
one, and scores each row that it meets for the first time. No row still unmet
can score higher than the sum over the components last read, so reading stops
once this threshold is strictly below the last score wanted.

Scores are products of integers, held in floating-point numbers wide enough to
be exact.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.storage import Workspace

#: Rows of a stripe, and anchors that read it in one task, about.
STRIPE, ANCHORS = 1 << 13, 1 << 13
#: Entries read from each list at first; then the depth doubles twice for each step.
FIRST = 64
#: What a component is multiplied by before it is rounded down.
SCALE = 256


class Lists:
    """Rows in the order of their ids, and their components sorted by dimension."""

    def __init__(self, rows: np.ndarray):
        rising = np.argsort(rows, axis=0, kind="stable").T
        self.rows = rows
        # The list to read for a negative component of the anchor, and for a positive one.
        self.order = np.stack([rising, rising[:, ::-1]])
        self.values = np.take_along_axis(np.stack([rows.T, rows.T]), self.order, 2)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and scores of the first ``k`` allowed rows in each window of scores, both ends included."""
        used = np.flatnonzero(anchor)
        side, weights, least = (anchor[used] > 0).astype(int), anchor[used], min(low for low, _ in windows)
        met, depth, end = ~allowed, 0, len(self.rows)
        at, score = np.empty(0, np.int64), np.empty(0, self.rows.dtype)
        while True:
            # Once most rows are met, the lists are read to their ends in one step.
            to = min(max(FIRST, 4 * depth), end) if len(used) and 2 * np.count_nonzero(met) < end + np.count_nonzero(~allowed) else end
            if to < end:
                reached = np.zeros(end, bool)
                reached[self.order[side, used, depth:to]] = True
                new = np.flatnonzero(reached & ~met)
            else:
                new = np.flatnonzero(~met)
            met[new] = True
            scored = self.rows[new] @ anchor
            high = scored >= least
            at, score = np.append(at, new[high]), np.append(score, scored[high])
            order = np.lexsort((at, -score))
            at, score = at[order], score[order]
            found, done = [], True
            threshold = self.values[side, used, to - 1] @ weights if to < end else -np.inf
            for low, high in windows:
                begin = np.searchsorted(-score, -high)
                stop = min(begin + k, np.searchsorted(-score, -low, "right"))
                found.append((at[begin:stop], score[begin:stop]))
                done &= bool(threshold < (score[stop - 1] if stop - begin == k else low))
            if done or to == end:
                return found
            depth = to


def _arrays(rows: pa.Table, *more: str) -> tuple[np.ndarray, ...]:
    """Ids, labels and vectors in the order of the ids, and other columns as lists."""
    rows = rows.sort_by([("id", "ascending"), ("label", "ascending")])
    vectors = rows.column("vector").combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
    return rows.column("id").to_numpy(), rows.column("label").to_numpy(), vectors, *(rows.column(c).to_pylist() for c in more)


def _exact(rows: np.ndarray, anchors: np.ndarray) -> np.dtype:
    """A floating-point type that holds every product of these integer vectors exactly."""
    most = rows.shape[1] * float(np.abs(rows).max(initial=0)) * float(np.abs(anchors).max(initial=0))
    if most >= 1 << 53:
        raise OverflowError("vector components are too large for exact scores")
    return np.dtype(np.float32 if most < 1 << 24 else np.float64)


def _found(rows: Iterable[tuple], names: list[str]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.table([np.concatenate([np.empty(0, np.int64), *c]).astype(np.int64) for c in columns], names=names)


def _same_label(k: int):
    names = ["anchor_id", "positive_id", "score"]

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not rows.num_rows or not anchors.num_rows:
            return _found([], names)
        ids, labels, vectors = _arrays(rows)
        anchor_ids, anchor_labels, asked = _arrays(anchors)
        kind, found = _exact(vectors, asked), []
        for label in np.unique(anchor_labels):
            mine = np.flatnonzero(labels == label)
            if not len(mine):
                continue
            lists = Lists(vectors[mine].astype(kind))
            for a in np.flatnonzero(anchor_labels == label):
                ((at, score),) = lists.best(asked[a].astype(kind), ids[mine] != anchor_ids[a], [(-np.inf, np.inf)], k)
                found.append((np.full(len(at), anchor_ids[a]), ids[mine[at]], score))
        return _found(found, names)

    return run


def _other_labels(k: int, low: int, high: int):
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not rows.num_rows or not anchors.num_rows:
            return _found([], names)
        ids, labels, vectors = _arrays(rows)
        anchor_ids, anchor_labels, asked, positives = _arrays(anchors, "positives")
        kind, found = _exact(vectors, asked), []
        lists = Lists(vectors.astype(kind))
        for a, positive in enumerate(positives):
            # Only scores from zero up have a range below them.
            positive = [p for p in positive if p["score"] >= 0]
            if not positive:
                continue
            windows = [(-(-low * p["score"] // 100), high * p["score"] // 100) for p in positive]
            for p, (at, score) in zip(positive, lists.best(asked[a].astype(kind), labels != anchor_labels[a], windows, k)):
                found.append((*(np.full(len(at), x) for x in (anchor_ids[a], p["id"], p["score"])), ids[at], score))
        return _found(found, names)

    return run


def hard_negatives(
    table: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its positives, the hardest rows of other labels.

    ``anchors`` says which rows are anchors. Components are multiplied by SCALE
    and rounded down; a row's score is the product of both integer vectors.
    Higher scores come first, equal ones by the smaller id. An anchor's
    positives are its first ``positives`` other rows of the same label. For each
    of them the first ``negatives`` rows of other labels are returned that score
    from ``low`` to ``high`` percent of it, both included.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null id, label or
    vector, or a null or non-finite component take no part; repeated rows count
    once; only vectors with as many components are compared. Other columns are
    ignored, and an empty table gives no rows.
    """
    if not 0 <= low <= high:
        raise ValueError("low must be from 0 to high")
    work = Workspace(table.sparkSession, "hard-negatives")
    vector = F.col(f"`{vector_col}`")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    known = table.where(finite & (F.size(vector) > 0)).select(
        F.col(f"`{id_col}`").cast("long").alias("id"),
        F.col(f"`{label_col}`").cast("long").alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
    )
    rows = work.save(known.where("id IS NOT NULL AND label IS NOT NULL").distinct(), "rows")
    parts = -(-rows.count() // STRIPE) or 1
    asked = rows.where("anchor").drop("anchor")
    groups = -(-asked.count() // ANCHORS) or 1

    keys = ["dims", "part", "group"]
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    dims = F.size("vector").alias("dims")
    stripes = rows.select("id", "label", "vector", dims, dealt(parts).alias("part"), every(groups).alias("group")).groupBy(*keys)
    readers = lambda df: df.select("*", dims, dealt(groups).alias("group"), every(parts).alias("part")).groupBy(*keys)

    near = stripes.cogroup(readers(asked)).applyInArrow(_same_label(positives), "anchor_id long, positive_id long, score long")
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    chosen = near.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives)
    listed = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), "score")).alias("positives"))
    paired = work.save(asked.join(listed, "id"), "anchors")

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    hard = stripes.cogroup(readers(paired)).applyInArrow(_other_labels(negatives, low, high), schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
