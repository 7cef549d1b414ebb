"""Exact duplicates by content-defined chunk recipes.

Each text is cut where a rolling hash of its last bytes says so, which puts
equal stretches of text into equal chunks. Only chunk keys travel: a text's
ordered key list is its recipe, and texts with equal recipes are copies. A key
that stands for two different chunks anywhere is found by comparing chunk
digests, and recipes that hold such a key are compared by digest instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.storage import Workspace
from lectern.llm.words import PIECE, blocks

#: Chunk sizes in bytes. No cut is made before LEAST, and one is forced at MOST.
LEAST, MOST = 1 << 10, 1 << 15
#: One position in 4,096 ends a chunk.
CUT_MASK = np.uint32(0xFFF << 20)
_GEAR = np.random.default_rng(10).integers(0, 1 << 32, 256, dtype=np.uint32)
_SPAN = 32


def cut_points(data: np.ndarray) -> np.ndarray:
    """Positions after which the hash of the last 32 bytes allows a cut."""
    found = []
    for pos in range(0, len(data), PIECE):
        low = max(pos - _SPAN + 1, 0)
        h = _GEAR[data[low : pos + PIECE]]
        for step in (1, 2, 4, 8, 16):
            shifted = h[:-step] << np.uint32(step)
            h[step:] += shifted
        at = np.flatnonzero((h & CUT_MASK) == 0) + low + 1
        found.append(at[at > pos])
    return np.concatenate(found) if found else np.empty(0, np.int64)


def chunk_ends(cuts: np.ndarray, start: int, end: int) -> list[int]:
    """End of each chunk of the text data[start:end], as offsets into data."""
    ends, at = [], start
    near = cuts[np.searchsorted(cuts, start + _SPAN) : np.searchsorted(cuts, end)]
    while end - at > LEAST:
        k = np.searchsorted(near, at + LEAST)
        to = min(int(near[k]) if k < len(near) else end, at + MOST, end)
        ends.append(to)
        at = to
    return ends if at == end and ends else [*ends, end]


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in blocks(batches, "text"):
        data, bounds = texts.data.tobytes(), texts.bounds.tolist()
        cuts = cut_points(texts.data)
        sha, counts, keys, checks = [], [0], [], []
        for start, end in zip(bounds, bounds[1:]):
            at = start
            sha.append(hashlib.sha256(data[start:end]).hexdigest())
            for to in chunk_ends(cuts, start, end):
                chunk = data[at:to]
                keys.append(xxhash.xxh3_64_intdigest(chunk))
                checks.append(hashlib.sha256(chunk).digest()[:16])
                at = to
            counts.append(len(keys))
        check = np.frombuffer(b"".join(checks), np.int64).reshape(-1, 2)
        items = [pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(check[:, 0].copy()), pa.array(check[:, 1].copy())]
        lists = [pa.ListArray.from_arrays(pa.array(counts, pa.int32()), x) for x in items]
        yield pa.record_batch([rows.column("row"), rows.column("id"), pa.array(sha), *lists], names=["row", "id", "text_sha256", "keys", "check_a", "check_b"])


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """For every row: the copy that stays, the size of its group and the text's digest.

    Returns ``row`` (``row_col``, or a number given to the row here), the id
    column, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Of equal
    texts the row with the largest id stays; of repeated rows with that id, one.
    A null text counts as empty, a null id as smaller than any other. Ids are
    64-bit integers; other columns are ignored. An empty table gives no rows.
    """
    work = Workspace(docs.sparkSession, "exact-dedup")
    row = F.col(f"`{row_col}`") if row_col else F.monotonically_increasing_id()
    rows = docs.select(row.alias("row"), F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    schema = "row long, id long, text_sha256 string, keys array<long>, check_a array<long>, check_b array<long>"
    recipes = work.save(rows.mapInArrow(_recipes, schema), "recipes")

    chunks = recipes.select("row", F.inline(F.arrays_zip("keys", "check_a", "check_b")))
    unclear = (
        chunks.groupBy("keys")
        .agg(*(f(c).alias(f"{f.__name__}_{c}") for c in ("check_a", "check_b") for f in (F.min, F.max)))
        .where("min_check_a <> max_check_a OR min_check_b <> max_check_b")
    )
    by_digest = chunks.join(unclear, "keys", "left_semi").select("row").distinct().withColumn("by_digest", F.lit(True))
    recipe = F.when(F.col("by_digest"), F.concat("check_a", "check_b")).otherwise(F.col("keys"))
    listed = recipes.join(by_digest, "row", "left").select("row", "id", "text_sha256", recipe.alias("recipe"))
    # A written table has a known size: Spark broadcasts a small one, and else splits the rows of very large groups.
    groups = work.save(listed.groupBy("recipe").agg(F.max(F.struct("id", "row")).alias("stays"), F.count("*").alias("group_size")), "groups")
    return listed.join(groups, "recipe").select(
        "row",
        F.col("id").alias(id_col),
        F.col("stays.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("stays.row")).alias("kept"),
        "text_sha256",
    )
