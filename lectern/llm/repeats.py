"""Passages that stand in the corpus more than once, kept where they stand first.

A passage of ``window`` words always contains a whole block of half as many
that starts at a multiple of that length in its document. So these fixed,
non-overlapping blocks are the anchors, and every rolling window of the same
length in every document is looked up among them. Around a hit, full windows are
compared with each other; runs of repeated windows are the longest repeats.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lectern.llm.exchange import Arrays, Unit, ask, ranges, split, units, visit
from lectern.llm.storage import Workspace
from lectern.llm.words import SPACED, Words, scan_words, whole_windows, windows

#: Bits of a block's hash that are compared; a chance match only costs a closer look.
ANCHOR_BITS = 40
_LAST = np.iinfo(np.int64).max


def _blocks(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First words of all rolling blocks, their distinct keys, the key of each, and which start an anchor."""
    at = np.flatnonzero(whole_windows(words.first, size))
    low = np.uint64(64 - ANCHOR_BITS)
    keys, which = np.unique(windows(words.hashes, size)[at] >> low << low, return_inverse=True)
    begin = words.first[np.searchsorted(words.first, at, "right") - 1]
    return at, keys, which, (at - begin) % size == 0


def _anchors(size: int):
    """What each distinct block of a unit is: 1 for an anchor, plus 2 if it occurs there twice."""

    def question(unit: Unit, _: list[Arrays]) -> Arrays:
        _, keys, which, fixed = _blocks(scan_words(unit.texts, SPACED), size)
        anchor = np.bincount(which, fixed, len(keys)) > 0
        return [keys, (anchor + 2 * (np.bincount(which, minlength=len(keys)) > 1)).astype(np.uint8)]

    return question


def _is_hit(asked: list[Arrays]) -> list[Arrays]:
    """Blocks that occur twice or more, as an anchor at least once."""
    keys, kinds = (np.concatenate(x) for x in zip(*asked))
    known, which = np.unique(keys, return_inverse=True)
    anchor = np.bincount(which, kinds & 1, len(known)) > 0
    twice = np.bincount(which, 1 + (kinds >> 1), len(known)) > 1
    return [[a] for a in split((anchor & twice)[which].astype(np.uint8), asked)]


def _near_hits(unit: Unit, hit: np.ndarray, window: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Full windows that hold a hit: their first words, distinct hashes, first occurrence of each, and hash of each."""
    size = (window + 1) // 2
    words = scan_words(unit.texts, SPACED)
    at, _, which, _ = _blocks(words, size)
    hits = np.zeros(len(words.hashes) + 1, np.int64)
    hits[at + 1] = hit[which]
    hits = np.cumsum(hits)
    start = np.flatnonzero(whole_windows(words.first, window))
    start = start[hits[start + window - size + 1] > hits[start]]
    hashes = windows(words.hashes, window)[start] if len(start) else np.empty(0, np.uint64)
    keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    return words, start, keys, first, which


def _windows(window: int):
    """Each distinct window near a hit, with the first document of the unit that holds it."""

    def question(unit: Unit, told: list[Arrays]) -> Arrays:
        words, start, keys, first, _ = _near_hits(unit, told[0][0], window)
        ids = unit.ids.fill_null(_LAST).to_numpy()
        return [keys, ids[np.searchsorted(words.first, start[first], "right") - 1]]

    return question


def _is_first(asked: list[Arrays]) -> list[Arrays]:
    """Whether the unit holds the first of all occurrences."""
    keys, ids = (np.concatenate(x) for x in zip(*asked))
    order = np.lexsort((np.arange(len(keys)), ids, keys))
    first = np.zeros(len(keys), np.uint8)
    first[order[np.append(True, keys[order][1:] != keys[order][:-1])[: len(keys)]]] = 1
    return [[a] for a in split(first, asked)]


def _cleaned(window: int):
    def task(unit: Unit, told: list[Arrays]) -> pa.Table:
        words, start, _, first, which = _near_hits(unit, told[0][0], window)
        again = np.ones(len(start), bool)
        again[first[told[1][0] > 0]] = False
        edges = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(edges, start[again], 1)
        np.add.at(edges, start[again] + window, -1)
        kept = np.cumsum(edges)[:-1] == 0
        raw, texts = unit.texts.data, []
        for a, b, low, high in zip(unit.texts.bounds, unit.texts.bounds[1:], words.first, words.first[1:]):
            texts.append(b" ".join(compress(raw[a:b].tobytes().split(), kept[low:high])))
        counts = np.diff(words.first)
        left = np.diff(np.append(0, np.cumsum(kept))[words.first])
        return pa.table({"id": unit.ids, "n_words": counts, "n_removed": counts - left, "kept": pa.array(texts, pa.binary()).cast(pa.string())})

    return task


def without_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: its number of words, how many were repeats, and the text without these.

    Words are runs of anything but ASCII white space. A word goes if it stands
    in a run of ``window`` words that also starts earlier: in a document with a
    smaller id, or earlier in the same one. Repeats are judged on the input, not
    on what is left. ``kept`` joins the other words with one blank. Null texts
    have no words; a null id counts as the largest, and rows with equal ids as
    documents in the order they are read. Windows are compared by 64-bit hashes.
    Other columns are ignored; an empty table gives no rows.
    """
    work = Workspace(docs.sparkSession, "repeats")
    packed = units(docs, work, id_col, text_col)
    parts = ranges(packed)
    hits = ask(packed, [], parts, _anchors((window + 1) // 2), _is_hit, work, "hits")
    firsts = ask(packed, [hits], parts, _windows(window), _is_first, work, "firsts")
    return visit(packed, [hits, firsts], _cleaned(window), "id long, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col)
