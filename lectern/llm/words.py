"""Vectorised words: 64-bit hashes of every word of many texts at once.

A word's hash is a polynomial over its bytes, taken from running sums, so a
block of texts costs a few numpy passes instead of one Python object a word.
Memory follows the number of words; bytes are handled in pieces of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE = 1 << 17
BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MASK = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, PIECE + 1), _powers(_INVERSE, PIECE + 1)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def byte_map(delimiters: bytes, lower: bool) -> np.ndarray:
    """What each byte counts as within a word; 0 for bytes between words."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[np.frombuffer(delimiters, np.uint8)] = 0
    if 0 not in delimiters:
        # A NUL is part of a word, and takes the value that a delimiter leaves free.
        table[0] = delimiters[0]
    return table


BLANKS = bytes([0x20, *range(0x09, 0x0E)])
SPACED = byte_map(BLANKS, lower=False)
SPACED_LOWER = byte_map(BLANKS, lower=True)
#: Letters, digits and everything beyond ASCII; upper case counts as lower case.
ALNUM_LOWER = byte_map(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)


class Texts(NamedTuple):
    """UTF-8 bytes of consecutive texts; text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Hash, first byte and end byte of each word; words of text i are first[i]:first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def as_texts(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The bytes behind an Arrow text column, without a copy; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return Texts(np.empty(0, np.uint8), np.zeros(1, np.int64))
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return Texts(flat[bounds[0] : bounds[-1]], bounds - bounds[0])


def blocks(batches: Iterator[pa.RecordBatch], text: str, limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into runs of rows with about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        texts = as_texts(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(texts.bounds, texts.bounds[at] + limit, "right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            low, high = texts.bounds[at], texts.bounds[to]
            yield batch.slice(at, to - at), Texts(texts.data[low:high], texts.bounds[at : to + 1] - low)
            at = to


def scan_words(texts: Texts, table: np.ndarray) -> Words:
    """Every word of every text, in order."""
    data, bounds = texts
    values = np.where(table > 0, _BYTE_VALUES[table], np.uint64(0))
    begun, ended, at_start, at_end = [], [], [], []
    total, inside = 0, False
    for pos in range(0, len(data), PIECE):
        piece = data[pos : pos + PIECE]
        up, down = np.uint64(pow(_BASE, pos, 1 << 64)), np.uint64(pow(_INVERSE, pos, 1 << 64))
        word = table[piece] > 0
        before = np.empty_like(word)
        before[0], before[1:] = inside, word[:-1]
        cut = ~(word & before)
        cut[bounds[np.searchsorted(bounds, pos) : np.searchsorted(bounds, pos + len(piece))] - pos] = True
        s, e = np.flatnonzero(word & cut), np.flatnonzero(before & cut)
        terms = values[piece] * _UP[: len(piece)]
        sums = np.cumsum(terms)
        base = np.uint64(total)
        begun.append(s + pos)
        ended.append(e + pos)
        at_start.append(np.stack([base + up * (sums[s] - terms[s]), down * _DOWN[s]]))
        at_end.append(base + up * (sums[e] - terms[e]))
        total = (total + int(up) * int(sums[-1])) & _MASK
        inside = bool(word[-1])
    if inside:
        ended.append(np.array([len(data)]))
        at_end.append(np.array([total], np.uint64))
    if not begun:
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), none, none, np.zeros(len(bounds), np.int64))
    starts, ends = np.concatenate(begun), np.concatenate(ended)
    low, scale = np.concatenate(at_start, axis=1)
    hashes = mix((np.concatenate(at_end) - low) * scale)
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values; runs may cross texts."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= np.uint64(_BASE)
        out += hashes[k : k + n]
    return mix(out + np.uint64(size))


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """For each run that ``windows`` hashes: whether it lies within one text."""
    total = int(first[-1])
    n = max(total - size + 1, 0)
    inside = np.ones(n, bool)
    for k in range(1, size):
        edge = first[1:-1] - k
        inside[edge[(edge >= 0) & (edge < n)]] = False
    return inside
