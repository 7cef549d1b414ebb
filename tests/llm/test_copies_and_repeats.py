"""Copies, near copies, repeats and leaks against brute force, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import xxhash

from lectern.llm import decontaminate, exact_dedup, repeats, simhash

SCHEMA = "doc_id long, text string, row string, id string, n_words int"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("ash birch cedar elm fir hazel larch maple oak pine rowan yew".split()) + str(rng.randrange(30)) for _ in range(n))


LONG = words(1, 9000)
TEXTS = [
    (1, words(2, 90)), (2, words(2, 90)), (3, words(2, 89) + " changed"), (4, None), (5, ""), (6, "  \n\t"), (7, LONG), (8, LONG),
    (9, LONG[:-1]), (10, "x" * 70_000), (11, words(3, 40) + "\n" + words(2, 60)), (12, "é " * 50), (12, "é " * 50), (None, words(2, 90)), (14, "One"), (15, "one"),
    (16, words(4, 30) + " " + words(4, 30)),
]


def docs(spark, rows=TEXTS):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "r", "i", 7) for i, t in rows], SCHEMA)


def test_equal_texts_keep_the_largest_id(spark):
    got = exact_dedup.exact_duplicates(docs(spark)).collect()
    assert len(got) == len(TEXTS)
    groups = {}
    for i, t in TEXTS:
        groups.setdefault(t or "", []).append(i)
    for text, ids in groups.items():
        sha = hashlib.sha256(text.encode()).hexdigest()
        mine = [r for r in got if r.text_sha256 == sha]
        assert len(mine) == len(ids) and sum(r.kept for r in mine) == 1
        assert {(r.keep_id, r.group_size) for r in mine} == {(max(i for i in ids if i is not None), len(ids))}


def fingerprint(text: str | None) -> int:
    w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", w)
    grams = [" ".join(w[k : k + 4]) for k in range(max(len(w) - 3, 1))] if w else []
    h = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


@pytest.mark.parametrize("bits", [0, 1, 4, 9])
def test_near_copies_are_the_components_of_all_close_pairs(spark, bits):
    rows = [*TEXTS, *((100 + k, words(50, 300 + k)) for k in range(30))]
    prints = [fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= bits and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    want = sorted(
        (i if i is not None else -1, f"{p:016x}", min(rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None))
        for (i, _), p, g in zip(rows, prints, group)
    )
    got = simhash.near_duplicates(docs(spark, rows), max_bits=bits).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.fingerprint, r.component_id) for r in got) == want
    assert sum(r.stays for r in got) == len(set(group))


def test_repeated_words_go_and_first_ones_stay(spark):
    rows = [r for r in TEXTS if r[0] is not None]
    seen, want = set(), []
    for i, t in sorted(rows, key=lambda r: r[0]):
        w, gone = re.findall(r"[^\x20\x09-\x0D]+", t or ""), set()
        for k in range(len(w) - 19):
            gram = tuple(w[k : k + 20])
            gone.update(range(k, k + 20) if gram in seen else ())
            seen.add(gram)
        want.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = repeats.without_repeats(docs(spark, rows)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got) == sorted(want)


def test_leaks_are_all_occurrences_of_item_windows(spark):
    items = [(1, words(2, 25)), (2, words(2, 25)), (3, "One"), (4, None), (5, "never seen here"), (None, words(3, 12)), (10, LONG[500:900])]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    found = {}
    for item, t in items:
        w = pattern.findall((t or "").lower())
        for k in range(max(len(w) - 9, 1) if w else 0):
            found.setdefault(tuple(w[k : k + 10]), set()).add(item)
    want = []
    for i, t in TEXTS:
        w, hit, named = pattern.findall((t or "").lower()), set(), set()
        for size in {len(g) for g in found}:
            for k in range(len(w) - size + 1):
                if tuple(w[k : k + size]) in found:
                    hit.update(range(k, k + size))
                    named |= found[tuple(w[k : k + size])]
        want.append((str(i), len(w), len(hit), sorted(str(n) for n in named if n is not None), bool(hit)))
    got = decontaminate.contamination(docs(spark), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"], r.contaminated) for r in got) == sorted(want)


def test_empty_tables_give_no_rows(spark):
    none = docs(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    for got in (exact_dedup.exact_duplicates(none), simhash.near_duplicates(none), repeats.without_repeats(none), decontaminate.contamination(none, items)):
        assert got.count() == 0
    assert decontaminate.contamination(docs(spark), items).where("contaminated").count() == 0
