"""Ranked search for the passages that best match a phrase."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import words
from .words import top_k_per_group

#: How soon repeats of a word stop counting, and how much long passages are marked down (the usual BM25 values).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def _phrase_words(df: DataFrame, phrases: Sequence[str]) -> dict[str, list[str]]:
    """The distinct words of each distinct phrase, cut by the rule that cuts the passages."""
    rows = df.sparkSession.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    return {r.phrase: r.words for r in rows.select("phrase", F.array_distinct(words(F.col("phrase"))).alias("words")).collect()}


def _weights(tokens: DataFrame, wanted: list[str]) -> tuple[dict[str, float], float]:
    """The weight of each wanted word that occurs, rare ones weighing most, and the mean length of a passage.

    One pass finds both: every passage counts once for each wanted word it holds, and once under NULL.
    """
    held = F.concat(F.array(F.lit(None).cast("string")), F.array_intersect("w", F.lit(wanted)))
    counts = tokens.select(F.size("w").alias("n"), F.explode(held).alias("word")).groupBy("word")
    found = {r.word: r for r in counts.agg(F.count(F.lit(1)).alias("passages"), F.sum("n").alias("n")).collect()}
    if None not in found:
        return {}, 1.0
    every = found.pop(None)
    return {w: math.log(1 + (every.passages - r.passages + 0.5) / (r.passages + 0.5)) for w, r in found.items()}, every.n / every.passages


def search(passages: DataFrame, phrases: Sequence[str], keys: Sequence[str], text: str = "text", k: int = 10) -> DataFrame:
    """``(phrase, rank, keys, text, score)``: the ``k`` best passages for each distinct phrase, by BM25.

    Ties go to the smaller keys. Passages without words don't count, and those
    without a word of the phrase never appear. The phrases are part of the
    plan, so passages are scored where they are read, and each task passes on
    its best ``k`` for each phrase.
    """
    asked = _phrase_words(passages, phrases)
    tokens = passages.select(*keys, text, words(F.col(text)).alias("w")).filter(F.size("w") > 0)
    weights, mean = _weights(tokens, sorted({w for ws in asked.values() for w in ws}) or [""])
    damp = SATURATION * (1 - LENGTH_WEIGHT) + SATURATION * LENGTH_WEIGHT * F.size("w") / F.lit(mean)

    def part(word: str):
        times = F.size(F.filter("w", lambda x: x == F.lit(word))).cast("double")
        return F.lit(weights[word]) * (SATURATION + 1) * times / (times + damp)

    scores = []
    for phrase, its in asked.items():
        known = [w for w in its if w in weights]
        if known:
            held = F.arrays_overlap("w", F.lit(known))
            scores.append(F.when(held, F.struct(F.lit(phrase).alias("phrase"), F.round(sum(map(part, known)), 6).alias("score"))))
    none = F.lit(None).cast("struct<phrase:string,score:double>")
    scored = tokens.filter(F.arrays_overlap("w", F.lit(sorted(weights) or [""]))).select(*keys, text, F.explode(F.array_compact(F.array(*scores, none))).alias("s"))
    scored = scored.select("s.phrase", *keys, text, "s.score")
    best = top_k_per_group(scored, ["phrase"], [F.col("score").desc(), *map(F.col, keys)], k)
    return best.select("phrase", "rank", *keys, text, "score")
