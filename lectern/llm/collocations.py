"""Phrases whose words belong together, found from counts of the longest windows alone.

Every word begins one window: itself and the words after it, up to the longest
phrase, padded with nulls where its piece of text ends. Only these windows are
counted. A ROLLUP over their columns then sums them by ever shorter prefixes,
and as each occurrence of a phrase begins exactly one window, that gives the
counts of all phrases of all lengths.

Most windows of a large corpus are unique. So two passes first count hashes: of
pairs, then of longer runs whose pairs are all common. The last pass ends a
window where it gets too rare to hold a phrase asked for. The hashes
that are common enough travel as a bitmap of fixed size. Where two share a bit, a
window is only cut later than it could be, so no count changes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.storage import Workspace
from lectern.llm.words import Texts, blocks, byte_map, mix, scan_words

#: Bytes that end a piece of text, and those that only stand between words.
BREAKS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
_TABLE = byte_map(BREAKS + BLANKS, lower=True)
_ENDS = np.zeros(256, bool)
_ENDS[list(BREAKS)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: Bits of the map of common hashes (16 MB), in pages as Spark's bitmap functions make them.
MAP_BITS, PAGE_BYTES = 27, 4096
#: Bytes of text whose windows are counted together before they leave a task's Python side.
UNIT_BYTES = 1 << 22
#: Distinct windows a task adds up before it passes them on.
HELD = 1 << 19
#: Copies of the counts of single words, so that phrases with a very frequent word spread over tasks.
SPREAD = 16


def _language_keys(lang: pa.Array) -> np.ndarray:
    coded = lang.dictionary_encode()
    keys = [int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest()) for v in coded.dictionary.to_pylist()]
    return np.array(keys, np.uint64)[coded.indices.to_numpy()]


class _Words:
    """Words of a block of texts, and hashes of the runs that begin at each of them."""

    def __init__(self, lang: pa.Array, texts: Texts):
        words = scan_words(texts, _TABLE)
        self.texts, self.starts, self.ends, self.hashes = texts, words.starts, words.ends, words.hashes
        self.owner = np.repeat(np.arange(len(lang)), np.diff(words.first))
        self.languages = _language_keys(lang)
        piece = np.searchsorted(np.flatnonzero(_ENDS[texts.data]), words.starts)
        self.follows = (piece[1:] == piece[:-1]) & (self.owner[1:] == self.owner[:-1])

    def runs(self, size: int, bitmap: np.ndarray | None = None, extend: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """First words and hashes of all runs of 1, 2 and up to ``size`` words.

        With a bitmap only common runs are given of those with two words or more,
        and only they go on to longer ones; with ``extend`` these are runs whose
        pairs are common.
        """
        at, keys = np.arange(len(self.starts)), mix(self.hashes ^ self.languages[self.owner])
        follows = self.follows
        if extend:
            pairs = mix(keys[:-1] * _STEP + self.hashes[1:])
            follows = follows & _has(bitmap, pairs)
        for length in range(1, size + 1):
            if length > 1:
                on = at + length - 2 < len(follows)
                on[on] = follows[at[on] + length - 2]
                at = at[on]
                keys = mix(keys[on] * _STEP + self.hashes[at + length - 1])
                if bitmap is not None and not extend:
                    common = _has(bitmap, keys)
                    at, keys = at[common], keys[common]
            yield at, keys

    def strings(self) -> pa.Array:
        """The words as text, lower-cased."""
        inside = np.zeros(len(self.texts.data) + 1, np.int8)
        inside[self.starts] += 1
        inside[self.ends] -= 1
        letters = _LOWER[self.texts.data[np.cumsum(inside[:-1], dtype=np.int8) > 0]]
        bounds = np.append(0, np.cumsum(self.ends - self.starts))
        return pa.LargeStringArray.from_buffers(len(self.starts), pa.py_buffer(bounds), pa.py_buffer(letters))


def _hash_counts(lengths: range, common=None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches, "text", UNIT_BYTES):
            runs = _Words(rows.column("lang"), texts).runs(lengths[-1], common and common.value, extend=common is not None)
            keys = [keys for length, (_, keys) in enumerate(runs, 1) if length in lengths]
            keys, counts = np.unique(np.concatenate(keys), return_counts=True)
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])

    return run


def common_hashes(texts: DataFrame, lengths: range, least: int, common=None) -> np.ndarray:
    """A bitmap in which every run of these lengths that occurs ``least`` times has its bit set.

    Its size is fixed, whatever the corpus. Spark builds it page by page. With
    the bitmap of pairs, only runs made of common ones are counted.
    """
    counted = texts.mapInArrow(_hash_counts(lengths, common), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    slot = F.shiftrightunsigned("key", 64 - MAP_BITS) + 1
    pages = (
        counted.where(F.col("n") >= least)
        .groupBy((F.bitmap_bucket_number(slot) - 1).alias("page"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    )
    bitmap = np.zeros(((1 << MAP_BITS) // 8 // PAGE_BYTES, PAGE_BYTES), np.uint8)
    for row in pages.toLocalIterator():
        bitmap[row["page"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


def _has(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys >> np.uint64(64 - MAP_BITS)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _window_counts(size: int, common):
    names = ["lang", *(f"w{k}" for k in range(1, size + 1))]

    def added_up(tables: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(tables).group_by(names, use_threads=False).aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([*((c, pa.string()) for c in names), ("n", pa.int64())])
        held: list[pa.Table] = []
        for rows, texts in blocks(batches, "text", UNIT_BYTES):
            words = _Words(rows.column("lang"), texts)
            strings, total = words.strings(), len(words.starts)
            leads = []
            for k, (at, _) in enumerate(words.runs(size, common.value)):
                place = np.zeros(total, np.int64)
                place[at] = at + k
                missing = np.ones(total, bool)
                missing[at] = False
                leads.append(strings.take(pa.array(place, mask=missing)))
            columns = [rows.column("lang").take(pa.array(words.owner)), *leads, pa.array(np.ones(total, np.int64))]
            held.append(added_up([pa.table(columns, names=[*names, "n"]).cast(schema)]))
            if sum(t.num_rows for t in held) > HELD:
                held = [added_up(held)]
                if held[0].num_rows > HELD // 2:
                    yield from held.pop().select(schema.names).to_batches()
        if held:
            yield from added_up(held).select(schema.names).to_batches()

    return run


def prefix_counts(texts: DataFrame, size: int, least: int) -> DataFrame:
    """``lang``, ``words`` and ``n``: how often each phrase of up to ``size`` words occurs.

    Phrases that occur less than ``least`` times are left out; an empty list of
    words holds the number of all words.
    """
    send = texts.sparkSession.sparkContext.broadcast
    bitmap = common_hashes(texts, range(2, 3), least)
    if size > 2:
        bitmap |= common_hashes(texts, range(3, size + 1), least, send(bitmap))
    common = send(bitmap)
    names = [f"w{k}" for k in range(1, size + 1)]
    schema = ", ".join(f"{c} string" for c in ["lang", *names]) + ", n long"
    longest = texts.mapInArrow(_window_counts(size, common), schema).groupBy("lang", *names).agg(F.sum("n").alias("n"))
    # How many of the window's words a sum still tells apart; -1 for the sum over all languages.
    summed = (F.lit(size) - F.bit_count(F.grouping_id())).alias("length")
    sums = longest.rollup("lang", *names).agg(F.sum("n").alias("n"), summed)
    words = F.slice(F.array(*names), F.lit(1), F.greatest("length", F.lit(0)))
    whole = (F.col("length") >= 0) & ~F.exists(words, lambda w: w.isNull())
    return sums.where(whole & ((F.col("length") == 0) | (F.col("n") >= least))).select("lang", words.alias("words"), "n")


def _phrase(words: Column) -> Column:
    return F.array_join(words, " ")


def _with_counts(cuts: DataFrame, counts: DataFrame, part: str, out: str) -> DataFrame:
    """Add the count of the phrase in column ``part``."""
    single = F.size("words") == 1
    copies = F.when(single, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    dealt = counts.select("lang", _phrase(F.col("words")).alias(part), F.col("n").alias(out), F.explode(copies).alias("copy"))
    copy = F.when(F.instr(part, " ") == 0, F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))).otherwise(0).cast("int")
    return cuts.withColumn("copy", copy).join(dealt, ["lang", part, "copy"]).drop("copy")


def collocations(docs: DataFrame, size: int = 5, least: int = 100, best: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``best`` phrases of each language whose words meet more often than chance explains.

    Texts have A-Z lower-cased and are cut into pieces at ``. , ; : ! ?`` and
    line breaks, and pieces into words at blanks and tabs. A phrase has 2 to
    ``size`` words of one piece and occurs ``a >= least`` times, overlaps
    included. Cut in two, its parts occur ``l`` and ``r`` times, and with ``n``
    words in all the cut scores ``1000 * a * n / (l * r)``, rounded down; the
    lowest-scoring cut counts, the first of equal ones. A phrase is left out if
    a longer one that holds it occurs as often. Ranked by score, then ``a``,
    both from the highest, then by phrase.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.
    Null texts are empty, null languages count as ``und``, repeated rows count
    each, other columns are ignored, and an empty table gives no rows.
    """
    if size < 2 or least < 1:
        raise ValueError("size must be at least 2 and least at least 1")
    work = Workspace(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`"), F.lit("und")).alias("lang"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    counts = work.save(prefix_counts(texts, size, least), "counts")

    totals = counts.where(F.size("words") == 0).select("lang", F.col("n").alias("total"))
    phrases = counts.where(F.size("words") >= 2).select("lang", "words", _phrase(F.col("words")).alias("phrase"), F.col("n").alias("a"))
    length = F.size("words")
    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), length - 1),
        lambda m: F.transform(F.sequence(F.lit(1), length - m + 1), lambda k: _phrase(F.slice("words", k, m))),
    ))
    within = phrases.where(length > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = phrases.join(within, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")

    cuts = alone.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), length - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        _phrase(F.slice("words", F.lit(1), F.col("k"))).alias("head"),
        _phrase(F.slice("words", F.col("k") + 1, length - F.col("k"))).alias("tail"),
    )
    cuts = _with_counts(_with_counts(cuts, counts.where(length > 0), "head", "l"), counts.where(length > 0), "tail", "r")
    # Decimals of 38 digits hold these products exactly.
    score = F.expr("CAST(1000 * CAST(a AS DECIMAL(18, 0)) * CAST(total AS DECIMAL(15, 0)) AS DECIMAL(38, 0)) DIV (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))")
    scored = cuts.join(totals, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", F.col("total").alias("n"))).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")
