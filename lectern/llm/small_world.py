"""Nearest vectors by hierarchical small-world graphs, one for each shard of the table.

A shard's vectors are put in a random order. The lowest layer links all of
them, and each layer above only the first sixteenth of those below, so a layer
is one flat array: row i lists the neighbours of vector i. Vectors join a layer
in batches. Each finds its neighbours by a walk over those that are in already
and by comparison with its own batch.

Walks take many queries side by side, which turns their steps into a few numpy
calls on whole arrays.

For the largest inner product, longer vectors must count as nearer. So each
vector gets one more component that brings all of a shard to the same length.
Queries have a zero there, which leaves their products as they are.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.storage import Workspace

#: Vectors of a shard, and queries that walk a shard in one task, about.
SHARD, QUERIES = 1 << 14, 1 << 13
#: Links of a vector when it joins a layer, and at most; each layer holds one in LINKS of the one below.
LINKS, MOST = 16, 32
#: Vectors that join a layer together.
BATCH = 1 << 10
#: Nearest vectors a walk keeps in view while a layer grows, and the vectors it goes on from at once.
BUILD_WIDTH, AHEAD = 64, 4


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, b)


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest vectors each query meets from its ``start``, nearest first, and their products.

    A query goes on until it has seen the neighbours of all vectors in view.
    Missing ones are -1, with a product of minus infinity.
    """
    n = len(queries)
    near = np.full((n, width), -1, np.int32)
    near[:, 0] = start
    score = np.full((n, width), -np.inf, np.float32)
    score[:, 0] = _products(vectors[start], queries)
    left = score > -np.inf
    # 0 for a vector not met yet, else its place among those met in the same step.
    met = np.zeros((n, len(vectors)), np.uint8)
    met[np.arange(n), start] = 1
    place = np.arange(1, AHEAD * links.shape[1] + 1, dtype=np.uint8)
    busy = np.arange(n)
    ahead = min(AHEAD, width)
    while len(busy):
        mine, rows = left[busy], np.arange(len(busy))[:, None]
        pick = np.argpartition(np.where(mine, -score[busy], np.inf), ahead - 1, axis=1)[:, :ahead]
        from_ = np.where(mine[rows, pick], near[busy][rows, pick], -1)
        left[busy[:, None], pick] = False
        found = np.where(from_[:, :, None] >= 0, links[from_], -1).reshape(len(busy), -1)
        r, c = np.nonzero(found >= 0)
        new = met[busy[r], found[r, c]] == 0
        r, c = r[new], c[new]
        met[busy[r], found[r, c]] = place[c]
        new = met[busy[r], found[r, c]] == place[c]
        r, c = r[new], c[new]
        more = np.full(found.shape, -np.inf, np.float32)
        more[r, c] = _products(vectors[found[r, c]], queries[busy[r]])
        both = np.concatenate([score[busy], more], axis=1)
        best = np.argpartition(-both, width - 1, axis=1)[:, :width]
        score[busy] = both[rows, best]
        near[busy] = np.concatenate([near[busy], found], axis=1)[rows, best]
        left[busy] = np.concatenate([left[busy], more > -np.inf], axis=1)[rows, best]
        busy = busy[left[busy].any(axis=1)]
    order = np.argsort(-score, axis=1, kind="stable")
    score = np.take_along_axis(score, order, 1)
    return np.where(score > -np.inf, np.take_along_axis(near, order, 1), -1), score


def spread_out(vectors: np.ndarray, near: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of each row's candidates, which are ordered from the nearest.

    A candidate that is nearer to one already taken than to the row's own vector
    is taken only if places are left, so that links lead in all directions.
    """
    out = np.full((len(near), most), -1, np.int32)
    for low in range(0, len(near), BATCH):
        ids, own = near[low : low + BATCH], score[low : low + BATCH]
        given = vectors[ids]
        cross = given @ given.transpose(0, 2, 1)
        taken = np.zeros(ids.shape, bool)
        closest = np.full(ids.shape, -np.inf, np.float32)
        for c in range(ids.shape[1]):
            take = (ids[:, c] >= 0) & (closest[:, c] < own[:, c]) & (taken.sum(axis=1) < most)
            taken[:, c] = take
            np.maximum(closest, cross[:, c], out=closest, where=take[:, None])
        order = np.argsort(np.where(ids < 0, 2, ~taken), axis=1, kind="stable")[:, :most]
        out[low : low + BATCH, : order.shape[1]] = np.take_along_axis(ids, order, 1)
    return out


def _link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
    """Let the neighbours that ``new`` vectors chose list them in turn."""
    source, c = np.nonzero(chosen >= 0)
    source, target = new[source], chosen[source, c]
    known = (links[target] == source[:, None]).any(axis=1)
    source, target = source[~known], target[~known]
    score = _products(vectors[source], vectors[target])
    order = np.lexsort((-score, target))
    source, target = source[order], target[order]
    nodes, first, group = np.unique(target, return_index=True, return_inverse=True)
    rank = np.arange(len(target)) - first[group]
    kept = rank < MOST
    wide = np.full((len(nodes), 2 * MOST), -1, np.int32)
    wide[:, :MOST] = links[nodes]
    wide[group[kept], MOST + rank[kept]] = source[kept]
    score = np.where(wide >= 0, np.einsum("ikj,ij->ik", vectors[wide], vectors[nodes]), -np.inf).astype(np.float32)
    order = np.argsort(-score, axis=1, kind="stable")
    wide, score = np.take_along_axis(wide, order, 1), np.take_along_axis(score, order, 1)
    full = wide[:, MOST] >= 0
    links[nodes[~full]] = wide[~full, :MOST]
    links[nodes[full]] = spread_out(vectors, wide[full], score[full], MOST)


def _enter(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Where queries enter the layer below ``layers``, which are ordered from the top."""
    start = np.zeros(len(queries), np.int32)
    for links in layers:
        start = walk(vectors[: len(links)], links, queries, start, AHEAD)[0][:, 0]
    return start


def build(vectors: np.ndarray) -> list[np.ndarray]:
    """The layers of a graph over vectors of equal length in random order, from the top.

    Each is an array of MOST neighbours for each of its vectors, -1 for none.
    """
    sizes = [len(vectors)]
    while sizes[-1] > BATCH:
        sizes.append(-(-sizes[-1] // LINKS))
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, MOST), -1, np.int32)
        low = 0
        while low < size:
            # All vectors of the layer above join first, as walks enter here by them.
            high = min(max(low + BATCH, len(layers[-1]) if layers else 0), size)
            new, mine = np.arange(low, high), vectors[low:high]
            own = mine @ mine.T
            np.fill_diagonal(own, -np.inf)
            some = min(BUILD_WIDTH, high - low)
            near = np.argpartition(-own, some - 1, axis=1)[:, :some]
            score = np.take_along_axis(own, near, 1)
            near = np.where(score > -np.inf, near + low, -1).astype(np.int32)
            if low:
                there, its = walk(vectors[:low], links[:low], mine, _enter(vectors, layers, mine), BUILD_WIDTH)
                near, score = np.concatenate([there, near], axis=1), np.concatenate([its, score], axis=1)
            order = np.argsort(-score, axis=1, kind="stable")[:, :BUILD_WIDTH]
            near, score = np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1)
            chosen = spread_out(vectors, near, score, LINKS)
            links[low:high, :LINKS] = chosen
            _link_back(vectors, links, new, chosen)
            low = high
        layers.append(links)
    return layers


def level(vectors: np.ndarray) -> np.ndarray:
    """The vectors, scaled to at most 1, with a component that brings each to length 1."""
    squares = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
    longest = squares.max()
    rest = np.sqrt(np.maximum(1 - squares / longest, 0))
    return np.concatenate([vectors / np.sqrt(longest), rest[:, None]], axis=1).astype(np.float32)


def search(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int) -> np.ndarray:
    """Up to ``width`` nearest vectors of each query, nearest first; ``vectors`` are levelled."""
    queries = np.concatenate([queries, np.zeros((len(queries), 1), queries.dtype)], axis=1).astype(np.float32)
    found = [np.empty((0, width), np.int32)]
    for low in range(0, len(queries), BATCH):
        some = queries[low : low + BATCH]
        found.append(walk(vectors, layers[-1], some, _enter(vectors, layers[:-1], some), width)[0])
    return np.concatenate(found)


def usable(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows with an id and a vector that isn't zero, of finite components only."""
    # Adding zero turns a negative zero into a plain one, so that equal vectors have equal bytes.
    vector = F.transform(F.col(f"`{vector_col}`"), lambda x: x.cast("double") + F.lit(0.0))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    rows = table.select(F.col(f"`{id_col}`").cast("long").alias("id"), vector.alias("vector"))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _build_shard(key: tuple, rows: pa.Table) -> pa.Table:
    dims, part = (k.as_py() for k in key)
    ids, vectors = rows.column("id").to_numpy(), np.ascontiguousarray(_matrix(rows.column("vector")))
    _, first, group = np.unique(vectors.view(f"V{8 * dims}").ravel(), return_index=True, return_inverse=True)
    shuffled = np.random.default_rng(part).permutation(len(first))
    place = np.argsort(shuffled)[group]
    pairs = np.unique(np.stack([place, ids], axis=1), axis=0)
    vectors = vectors[first[shuffled]]
    layers = build(level(vectors))
    slim = vectors.astype(np.float32)
    kept = slim if (slim == vectors).all() else vectors
    return pa.table({
        "dims": pa.array([dims], pa.int32()),
        "part": pa.array([part], pa.int32()),
        "ids": pa.array([pairs[:, 1]], pa.list_(pa.int64())),
        "firsts": [np.searchsorted(pairs[:, 0], np.arange(len(first) + 1)).tobytes()],
        "vectors": [kept.tobytes()],
        "layers": [[links.tobytes() for links in layers]],
    })


def index(table: DataFrame, work: Workspace, id_col: str = "vec_id", vector_col: str = "embedding", most: int = 20) -> DataFrame:
    """A graph for every shard of the table's vectors, one row each.

    Equal vectors are one point of a graph, with the ``most`` + 1 smallest of
    their ids, which is all that a search for ``most`` rows can return of them.
    Vectors that are null, zero or hold null or non-finite components are left
    out, as are null ids. Repeated rows count once.
    """
    copies = Window.partitionBy("vector").orderBy("id")
    ranked = usable(table, id_col, vector_col).withColumn("copy", F.dense_rank().over(copies))
    listed = work.save(ranked.where(F.col("copy") <= most + 1).drop("copy"), "vectors")
    parts = -(-listed.count() // SHARD) or 1
    placed = listed.select(F.size("vector").alias("dims"), F.pmod(F.xxhash64("vector"), F.lit(parts)).cast("int").alias("part"), "id", "vector")
    schema = "dims int, part int, ids array<long>, firsts binary, vectors binary, layers array<binary>"
    return work.save(placed.groupBy("dims", "part").applyInArrow(_build_shard, schema), "graphs", "none")


def _search_shard(k: int, width: int):
    names = ["query_id", "vec_id", "score"]

    def run(shard: pa.Table, queries: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not shard.num_rows or not queries.num_rows:
            return schema.empty_table()
        ids, firsts, raw, layers = (shard.column(c)[0] for c in ("ids", "firsts", "vectors", "layers"))
        ids, firsts = ids.values.to_numpy(), np.frombuffer(firsts.as_py(), np.int64)
        raw, dims = raw.as_py(), shard.column("dims")[0].as_py()
        size = len(raw) // (len(firsts) - 1) // dims
        vectors = np.frombuffer(raw, f"f{size}").reshape(-1, dims).astype(np.float64)
        levelled = level(vectors)
        graph = [np.frombuffer(links, np.int32).reshape(-1, MOST) for links in layers.as_py()]
        query_ids, asked = queries.column("id").to_numpy(), _matrix(queries.column("vector"))
        out = []
        for low in range(0, len(asked), BATCH // 4):
            some, own = asked[low : low + BATCH // 4], query_ids[low : low + BATCH // 4]
            near = search(levelled, graph, some, min(width, len(vectors)))
            q, c = np.nonzero(near >= 0)
            at = near[q, c]
            score = np.einsum("ij,ij->i", vectors[at], some[q])
            times = firsts[at + 1] - firsts[at]
            q, score = np.repeat(q, times), np.repeat(score, times)
            copy = np.arange(len(q)) - np.repeat(np.cumsum(times) - times, times)
            found = ids[np.repeat(firsts[at], times) + copy]
            other = found != own[q]
            q, score, found = q[other], score[other], found[other]
            order = np.lexsort((found, -score, q))
            q, score, found = q[order], score[order], found[order]
            best = np.arange(len(q)) - np.searchsorted(q, q) < k
            out.append(pa.table([own[q[best]], found[best], score[best]], names=names))
        return pa.concat_tables(out).cast(schema)

    return run


def nearest(graphs: DataFrame, queries: DataFrame, k: int = 20, width: int = 160, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query the ``k`` rows with the largest inner product that its walks through all shards find.

    ``graphs`` comes from ``index`` with ``most`` at least ``k``. A walk keeps
    the ``width`` best vectors in view: more find more of the true neighbours
    and take longer. A query never finds its own id. Queries without an id or
    a usable vector have no rows, and of several with one id the least counts.
    Only vectors with as many components are compared.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the product in
    double precision; equal scores are ranked by the smaller id.
    """
    asked = usable(queries, id_col, vector_col).groupBy("id").agg(F.min("vector").alias("vector"))
    groups = -(-queries.count() // QUERIES) or 1
    parts = graphs.agg(F.max("part")).first()[0] or 0
    every = lambda last: F.explode(F.sequence(F.lit(0), F.lit(last)))
    asked = asked.select(F.size("vector").alias("dims"), F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group"), "id", "vector", every(parts).alias("part"))
    keys = ["dims", "part", "group"]
    pairs = graphs.withColumn("group", every(groups - 1)).groupBy(*keys).cogroup(asked.groupBy(*keys))
    found = pairs.applyInArrow(_search_shard(k, max(width, k + 1)), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
