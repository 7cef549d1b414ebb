"""Benchmark passages in documents, by a prefix-filtered containment join.

Every window of an item is a set of shingles that a leaked copy must hold in
full, so one of them is enough to find it: the rarest in the corpus. Documents
are probed for those shingles only. Where one occurs, its offset in the window
gives the one place where the window could stand; that place must fit into the
document, and its words must equal the window's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.storage import Workspace
from lectern.llm.words import ALNUM_LOWER, Words, blocks, scan_words, whole_windows, windows

#: Words of a shingle; windows with fewer words are one shingle.
SHINGLE = 3
#: Bits of the filter that tasks get to skip shingles of no item: half a megabyte at any size.
FILTER_BITS = 1 << 22
_PLAIN = bytes(b if b else 0x20 for b in ALNUM_LOWER.tolist())


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every shingle that lies within one text."""
    at = np.flatnonzero(whole_windows(words.first, size))
    return windows(words.hashes, size)[at], at


def _item_windows(window: int):
    """Rows (item, words, offset, size, shingle): each shingle of each window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches, "text", 1 << 16):
            words = scan_words(texts, ALNUM_LOWER)
            raw = texts.data.tobytes().translate(_PLAIN)
            tokens = [raw[a:b].decode() for a, b in zip(words.starts.tolist(), words.ends.tolist())]
            items, out = rows.column("item").to_pylist(), []
            hashes = {size: windows(words.hashes, size) for size in range(1, SHINGLE + 1)}
            for item, low, high in zip(items, words.first.tolist(), words.first[1:].tolist()):
                for at in range(low, max(high - window, low) + 1) if high > low else ():
                    to = min(at + window, high)
                    size = min(SHINGLE, to - at)
                    for k in range(at, to - size + 1):
                        out.append((item, tokens[at:to], k - at, size, int(hashes[size].view(np.int64)[k])))
            columns = list(zip(*out)) or [[]] * 5
            kinds = [pa.string(), pa.list_(pa.string()), pa.int32(), pa.int32(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names=["item", "words", "offset", "size", "shingle"])

    return run


def _filter(shingles: DataFrame) -> dict[int, np.ndarray]:
    """By shingle size, one bit for each slot that a shingle of the items falls into."""
    slot = F.col("shingle").bitwiseAND(F.lit(FILTER_BITS - 1)).cast("int")
    taken = shingles.select("size", slot.alias("slot")).distinct().toArrow()
    sizes, slots = (taken.column(c).to_numpy() for c in ("size", "slot"))
    out = {}
    for size in np.unique(sizes):
        bits = np.zeros(FILTER_BITS, bool)
        bits[slots[sizes == size]] = True
        out[int(size)] = np.packbits(bits, bitorder="little")
    return out


def _possible(words: Words, filters: dict[int, np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for size, bits in filters.items():
        hashes, at = _shingles(words, size)
        slots = _slots(hashes)
        hit = (bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 > 0
        yield size, hashes[hit], at[hit]


def _count(filters):
    """Occurrences of shingles that may be an item's, summed within each task's block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in blocks(batches, "text"):
            for size, hashes, _ in _possible(scan_words(texts, ALNUM_LOWER), filters.value):
                found, n = np.unique(hashes, return_counts=True)
                yield pa.record_batch([pa.array(np.full(len(found), size, np.int32)), pa.array(found.view(np.int64)), pa.array(n)], names=["size", "shingle", "n"])

    return run


def _probe(filters, window: int):
    """A row for each document: its number of words, and the hits with the words around them."""
    hit_type = pa.struct([("size", pa.int32()), ("shingle", pa.int64()), ("at", pa.int32()), ("low", pa.int32()), ("around", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches, "text"):
            words = scan_words(texts, ALNUM_LOWER)
            hits: list[list[dict]] = [[] for _ in range(rows.num_rows)]
            raw, first, starts, ends = texts.data, words.first, words.starts, words.ends
            for size, hashes, at in _possible(words, filters.value):
                docs = np.searchsorted(first, at, "right") - 1
                reach = window - size if size == SHINGLE else 0
                for h, k, doc in zip(hashes.view(np.int64).tolist(), at.tolist(), docs.tolist()):
                    begin = int(first[doc])
                    low, high = max(k - reach, begin), min(k + size + reach, int(first[doc + 1]))
                    around = [raw[a:b].tobytes().translate(_PLAIN).decode() for a, b in zip(starts[low:high], ends[low:high])]
                    hits[doc].append({"size": size, "shingle": h, "at": k - begin, "low": low - begin, "around": around})
            yield pa.record_batch(
                [rows.column("row"), rows.column("id"), pa.array(np.diff(first)), pa.array(hits, pa.list_(hit_type))],
                names=["row", "id", "n_words", "hits"],
            )

    return run


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", row_col: str | None = None) -> DataFrame:
    """For every row: how many of its words stand in passages of the items, and of which.

    Words are runs of letters, digits and characters beyond ASCII, A-Z
    lower-cased. A passage is ``window`` consecutive words of one item, or all
    words of a shorter one; a document word inside any occurrence is hit.
    Returns ``row``, the id column, ``n_words``, ``n_hit``, ``n_items``,
    ``items`` (their ids as sorted strings) and ``contaminated``. Null texts
    have no words; items with a null id count in hits but not among ``items``.
    Other columns are ignored; empty tables of documents or items are fine.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "contamination")
    row = F.col(f"`{row_col}`") if row_col else F.monotonically_increasing_id()
    texts = docs.select(F.col(f"`{text_col}`").alias("text"))
    rows = docs.select(row.alias("row"), F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    passages = items.select(F.col(f"`{item_col}`").cast("string").alias("item"), F.col(f"`{text_col}`").alias("text"))
    parts = work.save(passages.mapInArrow(_item_windows(window), "item string, words array<string>, offset int, size int, shingle long"), "items")

    seen = texts.mapInArrow(_count(spark.sparkContext.broadcast(_filter(parts))), "size int, shingle long, n long")
    often = seen.groupBy("size", "shingle").agg(F.sum("n").alias("n"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset", "size")).alias("key")
    index = parts.drop("item").distinct().join(often, ["size", "shingle"], "left").groupBy("words").agg(rarest)
    index = work.save(index.select("words", "key.shingle", "key.offset", "key.size"), "index")

    probed = work.save(rows.mapInArrow(_probe(spark.sparkContext.broadcast(_filter(index)), window), "row long, id long, n_words long, hits array<struct<size:int,shingle:long,at:int,low:int,around:array<string>>>"), "probed")
    start = F.col("at") - F.col("offset")
    fits = (start >= F.col("low")) & (start - F.col("low") + F.size("words") <= F.size("around"))
    same = F.slice("around", F.greatest(start - F.col("low") + 1, F.lit(1)), F.size("words")) == F.col("words")
    found = (
        probed.select("row", F.inline("hits"))
        .join(index, ["size", "shingle"])
        .where(fits & same)
        .select("row", start.alias("start"), (start + F.size("words")).alias("end"), "words")
    )
    found = work.save(found, "found")

    covered = F.expr("max(end) OVER (PARTITION BY row ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
    new = F.greatest(F.col("end") - F.greatest("start", F.coalesce("before", F.lit(0))), F.lit(0))
    hit = found.withColumn("before", covered).groupBy("row").agg(F.sum(new).alias("n_hit"))
    named = found.select("row", "words").distinct().join(parts.select("item", "words").distinct(), "words").groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return (
        probed.select("row", F.col("id").alias(id_col), "n_words")
        .join(hit, "row", "left")
        .join(named, "row", "left")
        .select("row", id_col, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.size(items_found).cast("long").alias("n_items"), items_found.alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))
    )
