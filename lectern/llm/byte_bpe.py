"""Byte-level BPE: texts to token ids and back.

A text is split by a pattern, and each piece is merged on its own. A segment
tree over the piece's byte positions holds, at its root, the leftmost pair of
the lowest rank. A merge changes three leaves at most: the pair it used up and
those of its live neighbours. So a piece of n bytes takes n log n steps, also
when it is a megabyte without a blank.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lectern.llm.words import blocks

#: Contractions, then letters, digits or signs with a blank before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces whose ids a worker remembers, and the length up to which it does.
REMEMBERED, SHORT = 400_000, 48
#: Pieces of a long text that are handled at a time.
RUN = 1 << 16


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a local rank file: a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    width = 1 << (n - 1).bit_length()
    none = len(ranks) * 2 * width
    end, before = list(range(1, n + 1)), list(range(-1, n))
    tree = [none] * (2 * width)

    def key(start: int, stop: int) -> int:
        rank = ranks.get(piece[start:stop])
        return none if rank is None else rank * width + start

    def put(at: int, value: int) -> None:
        at += width
        tree[at] = value
        while at > 1:
            value = min(value, tree[at ^ 1])
            at >>= 1
            if tree[at] == value:
                return
            tree[at] = value

    tree[width : width + n - 1] = [key(i, i + 2) for i in range(n - 1)]
    for i in range(width - 1, 0, -1):
        tree[i] = min(tree[2 * i], tree[2 * i + 1])
    while tree[1] < none:
        left = tree[1] % width
        right = end[left]
        stop = end[left] = end[right]
        put(right, none)
        if stop < n:
            before[stop] = left
            put(left, key(left, end[stop]))
        else:
            put(left, none)
        if left:
            put(before[left], key(before[left], stop))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


class Pieces(dict):
    """Packed ids by piece; forgets all when full, as most pieces recur soon or never."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(merge_piece(piece.encode(), self.ranks), "<u4").tobytes()
        if len(piece) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


#: What this worker remembers for later tasks of the same run.
_PIECES: dict[str, Pieces] = {}


def _encode(ranks, pattern: str, text_col: str):
    name = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _PIECES.get(name)
        if known is None:
            _PIECES.clear()
            known = _PIECES[name] = Pieces(ranks.value)
        split = regex.compile(pattern)

        def packed(text: str | None) -> bytes:
            if not text:
                return b""
            if len(text) < 8 * RUN:
                return b"".join([known[p] for p in split.findall(text)])
            found = (m.group() for m in split.finditer(text))
            return b"".join(iter(lambda: b"".join([known[p] for p in islice(found, RUN)]), b""))

        for rows, _ in blocks(batches, text_col):
            ids = pa.array([packed(text) for text in rows.column(text_col).to_pylist()], pa.large_binary())
            yield pa.record_batch([*rows.columns[:-1], ids.cast(pa.binary())], names=[*rows.schema.names[:-1], "ids"])

    return run


def _decode(tokens):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = tokens.value.__getitem__
        for rows, _ in blocks(batches, "ids"):
            texts = [b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist())) for ids in rows.column("ids").to_pylist()]
            yield pa.record_batch([*rows.columns, pa.array(texts, pa.binary())], names=[*rows.schema.names, "decoded"])

    return run


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", keep: tuple[str, ...] = ("doc_id",), pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The columns ``keep`` and ``ids``: the text's token ids, packed as little-endian 32-bit numbers.

    There are no special tokens: their strings are ordinary text. A null or
    empty text has no ids. ``ranks`` is the vocabulary of a tokenizer, whose
    size doesn't depend on the documents, and is sent to every executor.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)
    texts = docs.select(*(F.col(f"`{c}`") for c in keep), F.col(f"`{text_col}`").alias("text to encode"))
    schema = StructType(texts.schema.fields[:-1]).add("ids", "binary")
    return texts.mapInArrow(_encode(sent, pattern, "text to encode"), schema)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``decoded``, the bytes that the packed ``ids`` stand for; null counts as no ids."""
    tokens: list[bytes] = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    sent = encoded.sparkSession.sparkContext.broadcast(tokens)
    return encoded.mapInArrow(_decode(sent), StructType(list(encoded.schema.fields)).add("decoded", "binary"))
