"""Phrases against a brute-force count, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from lectern.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n long, phrase string, words string"


def brute_force(rows, size, least, best):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for m in range(1, size + 1):
                for k in range(len(words) - m + 1):
                    counts[lang, tuple(words[k : k + m])] += 1
    candidates = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    inside = set()
    for (lang, words), a in candidates.items():
        for m in range(2, len(words)):
            for k in range(len(words) - m + 1):
                if a >= candidates[lang, words[k : k + m]]:
                    inside.add((lang, words[k : k + m]))
    found = {}
    for (lang, words), a in candidates.items():
        if (lang, words) not in inside:
            cuts = []
            for k in range(1, len(words)):
                left, right = counts[lang, words[:k]], counts[lang, words[k:]]
                cuts.append((1000 * a * total[lang] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, phrases in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(phrases)[:best], 1)
    }


def texts():
    rng = random.Random(5)
    vocabulary = ["The", "old", "oak", "stands", "by", "étang", "夜", "a\0b", "x" * 300, "über"]
    rows = []
    for k in range(120):
        words = [vocabulary[min(int(rng.expovariate(0.5)), 9)] + rng.choice(["", "", "", " ", "\t", ".", ",\n", "\r"]) for _ in range(rng.randrange(60))]
        rows.append((" ".join(words), rng.choice(["en", "fr", "", None])))
    rows += [("the the the the the the the", "en")] * 7 + [(None, "en"), ("", None), (" . ,", "de"), ("ice cream van " * 3000, "nl")]
    return rows


@pytest.mark.parametrize("size,least,best", [(5, 6, 2000), (2, 3, 10), (3, 1, 40)])
def test_phrases_match_a_brute_force_count(spark, size, least, best):
    rows = texts()
    table = spark.createDataFrame([(k, t, lang, 5, "p", "w") for k, (t, lang) in enumerate(rows)], SCHEMA).repartition(5)
    got = collocations.collocations(table, size, least, best)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, size, least, best)


def test_no_documents_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
