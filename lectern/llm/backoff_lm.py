"""A Katz backoff language model of runs of words, counted over all texts it may learn from.

Runs that were seen get their count, less a Good-Turing discount for low ones.
What the discounts free is shared among the words not seen after that context,
in proportion to their probability after a context shorter by a word, so that
each context's successors sum to one. Counts stay in tables cut by ranges of
hashes of whole runs, so that those that begin with a frequent word are spread
over all ranges. What is known of a context's successors are sums, which the units of documents add up in an exchange of their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.exchange import Arrays, Unit, ask, ranges, split, units, unpack, visit
from lectern.llm.storage import Workspace
from lectern.llm.words import SPACED_LOWER, mix, scan_words

#: Bytes of text in a unit. Larger ones share fewer runs with others, so less has to be exchanged.
UNIT_BYTES = 12 << 20
#: Counts up to this one are discounted.
LOW = 5
#: The token that ends every text, beside the hashes of words.
_END = np.uint64(0x9D5C3B1F77A24E61)
#: Marks of a run: of all units that have it this one tells of it, and no other has it.
TELLS, ONLY = 1, 2
#: Sums of probabilities travel as whole numbers of this part, which packs better than a fraction.
SHARE = 1 << 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Discounts(NamedTuple):
    """Total count, number of types, what is kept of a count of 0 to LOW or more, and what all discounts free."""

    total: int
    types: int
    kept: np.ndarray
    freed: float

    def keep(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.kept[np.minimum(counts, LOW + 1)]


def summary(counts: np.ndarray) -> np.ndarray:
    """Total, number of types, and number of types with each count from 1 to LOW + 1."""
    low = np.bincount(np.minimum(counts, LOW + 2), minlength=LOW + 3)[1 : LOW + 2]
    return np.concatenate([[counts.sum(), (counts > 0).sum()], low]).astype(np.int64)


def discounts(sums: np.ndarray) -> Discounts:
    """Good-Turing discounts from a summary of all counts.

    The numbers of types with each count are first put on a power law, as
    copied texts make even counts too frequent. If they don't fall faster than
    the counts rise, half a count is taken off each low one.
    """
    n, r = sums[2:].astype(float), np.arange(1, LOW + 1)
    some = np.flatnonzero(n)
    slope = np.polyfit(np.log(some + 1), np.log(n[some]), 1)[0] + 1 if len(some) > 1 else 0
    kept = ((1 + 1 / r) ** slope - (LOW + 1.0) ** slope) / (1 - (LOW + 1.0) ** slope) if slope < -1e-3 else 1 - 0.5 / r
    return Discounts(int(sums[0]), int(sums[1]), np.concatenate([[0.0], kept, [1.0]]), float(((1 - kept) * r * n[:-1]).sum()))


def shares(kept: np.ndarray, total: np.ndarray, freed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of what was seen, and of all the rest; if no count was low, the rest counts as one more."""
    base = total + (freed == 0)
    return kept / base, np.where(freed == 0, 1, freed) / base


def word_shares(counts: np.ndarray, words: Discounts) -> np.ndarray:
    """Probability of words by their counts; all words never seen are together one word."""
    seen, rest = shares(words.keep(counts), np.float64(words.total), np.float64(words.freed))
    return np.where(counts > 0, seen, rest)


def held_out(ids: pa.Array, folds: int) -> np.ndarray:
    """Whether the CRC-32 of an id's decimal text is divisible by ``folds``; null ids are learned from."""
    return np.array([i is not None and zlib.crc32(str(i).encode()) % folds == 0 for i in ids.to_pylist()], bool)


class Tokens(NamedTuple):
    """Hash of each token, the first token of each text, and which tokens are learned from."""

    hashes: np.ndarray
    first: np.ndarray
    learned: np.ndarray


def _tokens(unit: Unit, folds: int) -> Tokens:
    words = scan_words(unit.texts, SPACED_LOWER)
    first = words.first + np.arange(len(words.first))
    return Tokens(np.insert(words.hashes, words.first[1:], _END), first, np.repeat(~held_out(unit.ids, folds), np.diff(first)))


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, a place where each stands, and the number of each place's key.

    Like ``np.unique``, which sorts more slowly as it looks for the first place.
    """
    order = np.argsort(keys)
    ranked = keys[order]
    new = np.append(True, ranked[1:] != ranked[:-1])[: len(keys)]
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    return ranked[new], order[new], which


class Grams(NamedTuple):
    """Distinct runs of tokens of one length.

    These are their sorted keys, the last token of one occurrence of each, the
    run that ends at each token, and each run's context: 0 if it begins a text,
    else 1 + the number of the run that is shorter by its last token.
    """

    keys: np.ndarray
    at: np.ndarray
    which: np.ndarray
    context: np.ndarray


def _keys(tokens: Tokens, size: int) -> Iterator[np.ndarray]:
    """For each length up to ``size``: the key of the run that ends at each token, cut at its text's start."""
    keys = tokens.hashes
    yield keys
    for _ in range(size - 1):
        before = np.append(np.uint64(0), keys[:-1])
        before[tokens.first[:-1]] = 0
        keys = mix(before * _STEP + tokens.hashes)
        yield keys


def _grams(tokens: Tokens, size: int) -> list[Grams]:
    """The runs of each length up to ``size``."""
    levels: list[Grams] = []
    context = np.zeros(len(tokens.hashes), np.int64)
    for keys in _keys(tokens, size):
        known, at, which = grouped(keys)
        levels.append(Grams(known, at, which, context[at]))
        context = np.append(0, which[:-1] + 1)
        context[tokens.first[:-1]] = 0
    return levels


def _runs(folds: int, size: int):
    """Each distinct run of ``size`` tokens, and how often the unit has it to learn from."""

    def question(unit: Unit, _: list[Arrays]) -> Arrays:
        tokens = _tokens(unit, folds)
        *_, ends = _keys(tokens, size)
        keys, _, which = grouped(ends)
        return [keys, np.bincount(which, tokens.learned, len(keys)).astype(np.uint32)]

    return question


def _count(asked: list[Arrays]) -> list[Arrays]:
    """Each run's count over all units, whether this unit TELLS of it and is the ONLY one that has it, and the range's summary."""
    keys, counts = (np.concatenate(x) for x in zip(*asked))
    known, at, which = grouped(keys)
    total = np.bincount(which, counts, len(known)).astype(np.int64)
    marks = np.where(np.bincount(which)[which] == 1, ONLY, 0).astype(np.uint8)
    marks[at] |= TELLS
    # The summary is told to the first unit that asks, so that it is found once.
    sums = [summary(total), *[np.empty(0, np.int64)] * (len(asked) - 1)]
    return [list(x) for x in zip(split(total[which], asked), split(marks, asked), sums)]


def _asked(grams: Grams, marks: np.ndarray) -> np.ndarray:
    """Which contexts need other units: those with successors here that aren't this unit's own, by the ``marks`` of shorter runs."""
    return (np.bincount(grams.context, minlength=len(marks) + 1) > 0) & np.append(True, marks & ONLY == 0)


def _sums(grams: Grams, contexts: int, counts: np.ndarray, shorter: np.ndarray) -> Arrays:
    """What is known of each context's successors: their count, their probability one level down, and how many have each low count.

    The probability is in whole SHAREs. All sums are whole numbers, so the order in which they are added doesn't matter.
    """
    part = np.rint(np.where(counts > 0, shorter[grams.at], 0) * SHARE)
    sums = [np.bincount(grams.context, x, contexts).astype(np.int64) for x in (counts, part)]
    return [*sums, *(np.bincount(grams.context[counts == r], minlength=contexts).astype(np.uint32) for r in range(1, LOW + 1))]


def _weights(sums: Arrays, level: Discounts) -> tuple[np.ndarray, np.ndarray]:
    """For each context what kept counts are divided by, and the factor for successors never seen.

    Factors are in single precision. They are kept until the texts are scored, and would else take more room than all counts.
    """
    total, part, *low = sums
    freed = sum(n * (r * (1 - level.kept[r])) for r, n in enumerate(low, 1))
    base = total + (freed == 0)
    return base, np.where(total > 0, np.where(freed == 0, 1, freed) / base / np.maximum(1 - part / SHARE, 1e-12), 1).astype(np.float32)


def _chances(grams: list[Grams], told: list[Arrays], levels: list[Discounts]) -> np.ndarray:
    """Probability of each token after those before it, by runs as long as there are levels."""
    counts, marks, _ = told[0]
    chance = word_shares(counts, levels[0])[grams[0].which]
    for size, level in enumerate(levels[1:], 2):
        (counts, new_marks, _), answers = told[2 * size - 3 : 2 * size - 1]
        runs = grams[size - 1]
        base, rest = _weights(_sums(runs, len(marks) + 1, counts, chance), level)
        asked = _asked(runs, marks)
        base[asked], rest[asked] = answers
        seen = level.keep(counts) / base[runs.context]
        chance = np.where(counts[runs.which] > 0, seen[runs.which], rest[runs.context][runs.which] * chance)
        marks = new_marks
    return chance


def _successors(folds: int, levels: list[Discounts]):
    """What the unit knows of the successors of each context that others have too.

    Only one of the units that have a run tells of it, so that sums over all units
    have each run once. Runs that begin with a context of this unit alone are its
    own as well, so it needs no one to sum them.
    """
    size = len(levels)

    def question(unit: Unit, told: list[Arrays]) -> Arrays:
        grams = _grams(_tokens(unit, folds), size)
        (counts, mine, _), marks = told[-1], told[max(2 * size - 5, 0)][1]
        sums = _sums(grams[-1], len(marks) + 1, counts * (mine & TELLS > 0), _chances(grams, told[:-1], levels[:-1]))
        asked = _asked(grams[-1], marks)
        return [np.append(np.uint64(0), grams[-2].keys)[asked], *(x[asked] for x in sums)]

    return question


def _add_up(level: Discounts):
    """The weights of each context, from its sums over all units."""

    def judge(asked: list[Arrays]) -> list[Arrays]:
        keys, *facts = (np.concatenate(x) for x in zip(*asked))
        known, _, which = grouped(keys)
        base, rest = _weights([np.bincount(which, x, len(known)).astype(np.int64) for x in facts], level)
        return [list(x) for x in zip(split(base[which], asked), split(rest[which], asked))]

    return judge


def _score(folds: int, levels: list[Discounts]):
    def task(unit: Unit, told: list[Arrays]) -> pa.Table:
        tokens, words = _tokens(unit, folds), levels[0]
        grams = _grams(tokens, len(levels))
        counts = told[0][0][grams[0].which]
        base = np.log10((counts + 0.1) / (words.total + 0.1 * (words.types + 1)))
        owner = np.repeat(np.arange(len(unit.ids)), np.diff(tokens.first))
        by_text = lambda x: np.bincount(owner, x, len(unit.ids))
        return pa.table({
            "id": unit.ids,
            "held_out": held_out(unit.ids, folds),
            "n_tokens": np.diff(tokens.first),
            "n_known": by_text(counts > 0).astype(np.int64),
            "train_tokens": np.full(len(unit.ids), words.total),
            "base_score": by_text(base),
            "score": by_text(np.log10(_chances(grams, told, levels))),
        })

    return task


def _summaries(answers: DataFrame) -> np.ndarray:
    """The sum of the summaries of all ranges."""

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [s for s in map(unpack, batch.column("sums").to_pylist()) if len(s)]
            yield pa.record_batch([pa.array([s.tolist() for s in sums], pa.list_(pa.int64()))], names=["sums"])

    told = answers.select(F.element_at("data", -1).alias("sums")).mapInArrow(opened, "sums array<long>")
    total = told.agg(*(F.coalesce(F.sum(F.col("sums")[k]), F.lit(0)) for k in range(LOW + 3))).first()
    return np.array(total, np.int64)


def score(docs: DataFrame, folds: int = 10, order: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row the log10 probability of its text, by the model and by single words.

    The model counts runs of up to ``order`` tokens, so it looks at one less before each.
    Tokens are runs of anything but ASCII white space, A-Z lower-cased, and one
    end for each text. The model learns from the texts whose id has a CRC-32 not
    divisible by ``folds``. ``base_score`` adds 0.1 to the count of each word.
    ``n_known`` tokens were learned, and ``train_tokens`` is their number in all.
    Null texts are empty; null ids are learned from; repeated rows count each.
    Other columns are ignored; an empty table gives no rows.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    work = Workspace(docs.sparkSession, "backoff-lm")
    packed = units(docs, work, id_col, text_col, UNIT_BYTES)
    parts = ranges(packed)
    told, levels = [], []
    for size in range(1, order + 1):
        told.append(ask(packed, [], parts, _runs(folds, size), _count, work, f"runs-{size}"))
        levels.append(discounts(_summaries(told[-1])))
        if size > 1:
            told.append(ask(packed, told, parts, _successors(folds, list(levels)), _add_up(levels[-1]), work, f"contexts-{size}"))
    schema = "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return visit(packed, told, _score(folds, levels), schema).withColumnRenamed("id", id_col)
