"""Vector searches against brute force, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lectern.llm import hard_negatives, small_world
from lectern.llm.storage import Workspace

SCHEMA = "vec_id long, embedding array<float>, label int, score string, part string, id string"


def table(spark, rows):
    """Vectors with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, label, "s", "p", "x") for i, v, label in rows], SCHEMA)


def some_vectors(n: int, dims: int, seed: int = 3) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    return (rng.standard_normal((n, dims)) * rng.uniform(0.2, 2, (n, 1))).astype(np.float32).tolist()


ODD = [(None, [1.0] * 8), (9001, None), (9002, [0.0] * 8), (9003, [float("nan")] + [1.0] * 7), (9004, [float("inf")] + [1.0] * 7), (9005, [1.0, None] + [1.0] * 6), (9006, [1.0, 2.0]), (9007, [])]


def brute_force(rows, k):
    good = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for i, v in good.items():
        if i % 20 == 0:
            scores = sorted((-float(v @ w), j) for j, w in good.items() if j != i and len(w) == len(v))
            out[i] = [(j, -s) for s, j in scores[:k]]
    return out


def found(spark, rows, k):
    vectors = table(spark, [(i, v, 0) for i, v in rows]).repartition(3)
    graphs = small_world.index(vectors, Workspace(spark, "test-index"), most=k)
    got = small_world.nearest(graphs, vectors.where("vec_id % 20 = 0"), k)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    out = {}
    for r in sorted(got.collect()):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.mark.parametrize("k", [1, 20])
def test_small_tables_are_searched_exactly(spark, k):
    """With few vectors a walk sees them all; a third of them are equal, and some rows are odd or repeated."""
    vectors = some_vectors(120, 8)
    rows = [(i, v) for i, v in enumerate(vectors)] + [(200 + i, vectors[0]) for i in range(80)] + ODD + [(5, vectors[5]), (20, vectors[20])]
    got, expected = found(spark, rows, k), brute_force(rows, k)
    assert got.keys() == expected.keys()
    for query, near in expected.items():
        assert [j for j, _ in got[query]] == [j for j, _ in near]
        assert [s for _, s in got[query]] == pytest.approx([s for _, s in near])


def test_most_neighbours_are_found_in_many_shards(spark, monkeypatch):
    monkeypatch.setattr(small_world, "SHARD", 1500)
    rows = list(enumerate(some_vectors(6000, 24)))
    got, expected = found(spark, rows, 20), brute_force(rows, 20)
    hits = sum(len({j for j, _ in got[q]} & {j for j, _ in near}) for q, near in expected.items())
    assert got.keys() == expected.keys() and hits >= 0.9 * 20 * len(expected)


def test_no_vectors_find_nothing(spark):
    assert found(spark, [], 5) == {} and found(spark, ODD[:3], 5) == {}


def hard_by_brute_force(rows, k_positive, k_negative):
    good = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label in rows if None not in (i, v, label) and v and None not in v and np.isfinite(v).all()]
    out = set()
    for a, label, v in good:
        if a % 50 == 0:
            scored = sorted((-sum(x * y for x, y in zip(v, w)), j, other) for j, other, w in good if j != a and len(w) == len(v))
            for positive, p, _ in [s for s in scored if s[2] == label][:k_positive]:
                fits = [(s, n) for s, n, other in scored if other != label and -50 * positive <= -100 * s <= -95 * positive]
                out |= {(a, p, rank, n, -positive, -s) for rank, (s, n) in enumerate(fits[:k_negative], 1)}
    return out


@pytest.mark.parametrize("size,dims,lists", [(700, 16, 64), (900, 3, 4)])
def test_hard_negatives_match_a_brute_force_search(spark, monkeypatch, size, dims, lists):
    """With few dimensions and short first steps, reading stops before the lists end."""
    monkeypatch.setattr(hard_negatives, "STRIPE", 300)
    monkeypatch.setattr(hard_negatives, "FIRST", lists)
    rows = [(i, v, i * i % 4 if i % 3 else 1) for i, v in enumerate(some_vectors(size, dims))]
    rows += [(2000 + i, rows[50][1], i % 3) for i in range(200)] + [(2500, rows[100][1], None), (2550, [0.0] * dims, 1)]
    rows += [(i, v, 1) for i, v in ODD]
    vectors = table(spark, [*rows, rows[50], rows[51]]).repartition(3)
    got = hard_negatives.hard_negatives(vectors, vectors["vec_id"] % 50 == 0).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == hard_by_brute_force(rows, 5, 3)


def test_reading_stops_before_the_lists_end():
    """On rows that lie on a line, the best ones lead every list."""
    rows = np.outer(np.arange(5000), [1, 2]).astype(np.float64)
    lists = hard_negatives.Lists(rows)
    read = []
    lists.rows = type("Rows", (), {"__len__": lambda _: 5000, "dtype": rows.dtype, "__getitem__": lambda _, at: read.append(len(at)) or rows[at]})()
    ((at, score),) = lists.best(np.array([1.0, 1.0]), np.ones(5000, bool), [(-np.inf, np.inf)], 3)
    assert at.tolist() == [4999, 4998, 4997] and score.tolist() == [14997, 14994, 14991] and sum(read) == hard_negatives.FIRST


def test_no_rows_have_no_hard_negatives(spark):
    empty = table(spark, [])
    assert hard_negatives.hard_negatives(empty, empty["vec_id"] % 50 == 0).count() == 0
