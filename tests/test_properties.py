"""Properties that must hold for any input: partitioning and order never change results."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lectern.operators import comments, sentences, words

TEXT = st.text(alphabet=st.sampled_from(list("ab .?!\r\n'é_1Z")), max_size=12)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def lines(spark, values, parts):
    df = spark.createDataFrame(
        [(1 + i % 2, i // 2 + 1, v) for i, v in enumerate(values)], "book_id long, line_no int, value string"
    )
    return df.repartition(parts)


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=20), st.integers(1, 5), st.integers(1, 4))
def test_sentence_numbers_follow_reading_order(spark, values, parts, block):
    df = lines(spark, values, parts)
    got = sorted(tuple(r) for r in sentences.numbered_sentences(df, block_lines=block, keep_empty=True).collect())
    expected = []
    for book in (1, 2):
        n = 0
        for i, v in enumerate(values):
            if 1 + i % 2 != book:
                continue
            for piece in re.split(r"[.?!\r\n]", v.lower()):
                expected.append((book, n, i // 2 + 1, piece))
                n += 1
    assert got == sorted(expected)


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=20), st.integers(1, 5))
def test_word_counts_sum_to_the_number_of_words(spark, values, parts):
    df = lines(spark, values, parts)
    counts = {r.word: r["count"] for r in words.word_counts(df, "value").collect()}
    expected = {}
    for v in values:
        for w in re.findall(r"[a-z0-9_]+", v.lower()):
            expected[w] = expected.get(w, 0) + 1
    assert counts == expected


VERSION = st.tuples(
    st.integers(1, 4), st.integers(1, 3), st.one_of(st.none(), st.integers(-2, 2)), st.one_of(st.none(), st.sampled_from(["a", "b", "[deleted]"]))
)


@SETTINGS
@given(st.lists(VERSION, min_size=1, max_size=25), st.integers(1, 5), st.randoms())
def test_current_versions_ignore_order_and_partitioning(spark, rows, parts, rnd):
    import datetime as dt

    data = [(c, 1, None, "f", "u", "1", dt.datetime(2024, 1, t), b, s) for c, t, s, b in rows]
    schema = ("comment_id long, post_id long, parent_id long, forum string, author string, created_utc string, "
              "retrieved_at timestamp, body string, score long")
    shuffled = list(data)
    rnd.shuffle(shuffled)
    a = sorted(tuple(r) for r in comments.current_versions(spark.createDataFrame(data, schema)).collect())
    b = sorted(tuple(r) for r in comments.current_versions(spark.createDataFrame(shuffled, schema).repartition(parts)).collect())
    assert a == b

    def key(row):
        return tuple((0,) if v is None else (1, v) for v in (row[6], row[8], row[7]))

    best = {}
    for row in data:
        if row[0] not in best or key(row) > key(best[row[0]]):
            best[row[0]] = row
    assert {r[0]: (r[6], r[8], r[7]) for r in a} == {c: (r[6], r[8], r[7]) for c, r in best.items()}


def brute_depth(parents: dict[int, int | None]) -> dict[int, tuple[int | None, int | None]]:
    out = {}
    for node in parents:
        seen, cur, depth = set(), node, 0
        while True:
            if cur in seen or cur not in parents:
                out[node] = (None, None)
                break
            seen.add(cur)
            if parents[cur] is None:
                out[node] = (depth, cur)
                break
            cur, depth = parents[cur], depth + 1
    return out


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(0, 40)), min_size=1, max_size=40))
def test_thread_depth_matches_a_parent_walk(spark, parent_choices):
    from lectern.operators.threads import thread_depth

    parents = {i: p for i, p in enumerate(parent_choices)}
    df = spark.createDataFrame([(i, p, 1) for i, p in parents.items()], "comment_id long, parent_id long, post_id long")
    got = {r.comment_id: (r.depth, r.root_id) for r in thread_depth(df).collect()}
    assert got == brute_depth(parents)


def test_thread_depth_of_a_long_chain(spark):
    from lectern.operators.threads import thread_depth

    n = 700
    df = spark.createDataFrame([(i, i - 1 if i else None, 1) for i in range(n)], "comment_id long, parent_id long, post_id long")
    got = {r.comment_id: r.depth for r in thread_depth(df.repartition(3)).collect()}
    assert got == {i: i for i in range(n)}
