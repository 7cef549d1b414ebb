"""Near duplicates by SimHash fingerprints within a few bits of each other.

Pairs are found by a pigeonring filter. A fingerprint is a ring of 16 segments.
If two differ in at most ``max_bits`` bits, then from some segment on, every
run of l segments holds at most l * max_bits / 16 of them. The first segments
of such a chain are thus equal, and of those after them at most one bit
differs, so one half of these is equal as well. Both equal parts form the join
key; the chain's budgets are then checked before the full bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.components import connect
from lectern.llm.storage import Workspace
from lectern.llm.words import blocks

SEGMENTS, WIDTH = 16, 4
#: Fingerprints of one key that a task compares at once; larger groups are dealt out as pairs of parts.
PART = 1 << 14
_SPREAD = np.array([[(b >> (7 - k)) & 1 for k in range(8)] for b in range(256)], np.uint8)


def fingerprint(text: bytes, shingle: int) -> int:
    """Bit k is 1 if it is set in over half of the shingle hashes; 0 for no words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    joined, at, starts = b" ".join(words), 0, [0]
    for w in words:
        at += len(w) + 1
        starts.append(at)
    digest, n = xxhash.xxh64_digest, len(words) - shingle + 1
    sums = np.zeros(64, np.int64)
    for low in range(0, n, 1 << 14):
        high = min(low + (1 << 14), n)
        hashes = b"".join([digest(joined[a : b - 1], 42) for a, b in zip(starts[low:high], starts[low + shingle : high + shingle])])
        sums += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(sums * 2 > n).tobytes(), "big")


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, (data, bounds) in blocks(batches, "text"):
            raw, edges = data.tobytes(), bounds.tolist()
            prints = np.array([fingerprint(raw[a:b], shingle) for a, b in zip(edges, edges[1:])], np.uint64)
            yield pa.record_batch([rows.column("row"), rows.column("id"), pa.array(prints.view(np.int64))], names=["row", "id", "print"])

    return run


def chain_lengths(max_bits: int) -> tuple[int, int]:
    """Segments at a chain's start without a differing bit, and with one at most."""
    exact = -(-SEGMENTS // max_bits) - 1
    return exact, min(-(-2 * SEGMENTS // max_bits) - 1, SEGMENTS)


def _mask(low: int, high: int) -> int:
    """Bits of the segments low to high - 1, counted from the top, as a signed 64-bit value."""
    bits = ((1 << (high - low) * WIDTH) - 1) << (SEGMENTS - high) * WIDTH
    return bits - (1 << 64) if bits >> 63 else bits


def ring_keys(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint turned to start at every segment, with the two keys of that chain."""
    exact, near = chain_lengths(max_bits)
    half = (exact + near + 1) // 2
    turn = F.col("turn")
    turned = F.expr(f"shiftleft(print, turn * {WIDTH}) | shiftrightunsigned(print, 64 - turn * {WIDTH})")
    keyed = (
        prints.select("print", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("turn"))
        .withColumn("turned", F.when(turn == 0, F.col("print")).otherwise(turned))
    )
    first = F.col("turned").bitwiseAND(F.lit(_mask(0, half)))
    second = F.col("turned").bitwiseAND(F.lit(_mask(0, exact) | _mask(half, near)))
    return keyed.select("turn", "turned", F.explode(F.array(F.struct(F.lit(0).alias("half"), first.alias("key")), F.struct(F.lit(1).alias("half"), second.alias("key")))).alias("k")).select(
        (turn * 2 + F.col("k.half")).cast("int").alias("chain"), F.col("k.key").alias("key"), "turned"
    )


def budgets(max_bits: int) -> list[tuple[np.uint64, int]]:
    """Masks of growing runs from a chain's start, and the differing bits each may hold."""
    lengths = [(min(-(-(k + 1) * SEGMENTS // max_bits) - 1, SEGMENTS), k) for k in range(1, max_bits)]
    return [(np.uint64(_mask(0, length) & ((1 << 64) - 1)), k) for length, k in lengths]


def near(differ: np.ndarray, max_bits: int) -> np.ndarray:
    """Which differences keep every budget of the chain and the full bit distance."""
    at = np.arange(len(differ))
    for mask, most in budgets(max_bits):
        at = at[np.bitwise_count(differ[at] & mask) <= most]
    return at[np.bitwise_count(differ[at]) <= max_bits]


def forest(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the values of one key just as all their near pairs would.

    Values are taken in the order they are reached and compared with those not
    yet reached, so a tight group costs and returns about one link a value.
    """
    left, a, b = values, [], []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            hit = near(left ^ at, max_bits)
            if len(hit):
                a.append(np.full(len(hit), at))
                b.append(left[hit])
                queue.extend(left[hit])
                left = np.delete(left, hit)
    return (np.concatenate(a), np.concatenate(b)) if a else (values[:0], values[:0])


#: Up to this many values of a key are compared side by side with those of other keys.
FEW = 6


def _links(max_bits: int):
    columns = ["chain", "key", "part", "turned"]

    def linked(chain, key, part, turned) -> pa.RecordBatch:
        turned = turned.view(np.uint64)
        new = np.ones(len(turned), bool)
        new[1:] = (chain[1:] != chain[:-1]) | (key[1:] != key[:-1]) | (part[1:] != part[:-1])
        group, begin = np.cumsum(new) - 1, np.flatnonzero(new)
        sizes = np.diff(np.append(begin, len(turned)))
        few = np.flatnonzero((sizes[group] > 1) & (sizes[group] <= FEW))
        found = []
        for d in range(1, FEW):
            i = few[few + d < len(turned)]
            i = i[group[i] == group[i + d]]
            i = i[near(turned[i] ^ turned[i + d], max_bits)]
            found.append((chain[i], turned[i], turned[i + d]))
        for k in np.flatnonzero(sizes > FEW):
            a, b = forest(turned[begin[k] : begin[k] + sizes[k]], max_bits)
            found.append((np.full(len(a), chain[begin[k]]), a, b))
        chain, a, b = (np.concatenate(x) for x in zip(*found))
        right = (chain // 2 * WIDTH).astype(np.uint64)
        back = [((x >> right) | (x << ((np.uint64(64) - right) & np.uint64(63)))).view(np.int64) for x in (a, b)]
        return pa.record_batch([pa.array(np.minimum(*back)), pa.array(np.maximum(*back))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = [batch.column(c).to_numpy() for c in columns]
            rows = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
            if not len(rows[0]):
                continue
            last = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]) | (rows[2] != rows[2][-1]))
            done = last[-1] + 1 if len(last) else 0
            if done:
                yield linked(*(x[:done] for x in rows))
            held = [x[done:] for x in rows]
        if held is not None:
            yield linked(*held)

    return run


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that connect all those within ``max_bits``."""
    keyed = ring_keys(prints, max_bits)
    large = keyed.groupBy("chain", "key").count().where(F.col("count") > PART).select("chain", "key", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("turned"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (
        keyed.join(large, ["chain", "key"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .select("chain", "key", "turned", "parts", own.alias("own"), other.alias("other"))
        .select("chain", "key", (F.least("own", "other").cast("long") * F.col("parts") + F.greatest("own", "other")).alias("part"), "turned")
    )
    return dealt.repartition("chain", "key", "part").sortWithinPartitions("chain", "key", "part").mapInArrow(_links(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """For every row its fingerprint and the component of texts it belongs to.

    Words are runs of anything but ASCII white space, A-Z lower-cased; shingles
    of ``shingle`` words are hashed with XXH64, seed 42. Texts are linked if
    their fingerprints differ in at most ``max_bits`` (0 to 15) bits, and
    ``component_id`` is the smallest id reachable over links. Null or wordless
    texts have fingerprint zero and are linked like any other. Null ids never
    name a component that has another id. Returns ``row``, the id column,
    ``fingerprint`` (16 hex digits), ``component_id`` and ``stays``, true for
    one row of each component: the first with its smallest id. Other columns are
    ignored; an empty table gives no rows.
    """
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be from 0 to {SEGMENTS - 1}")
    work = Workspace(docs.sparkSession, "simhash")
    row = F.col(f"`{row_col}`") if row_col else F.monotonically_increasing_id()
    rows = docs.select(row.alias("row"), F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    marked = work.save(rows.mapInArrow(_fingerprints(shingle), "row long, id long, print long"), "prints")
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row"))
    prints = work.save(marked.groupBy("print").agg(first.alias("first")), "distinct")

    if max_bits:
        labels = connect(near_links(prints.select("print"), max_bits), work)
        placed = prints.join(labels, prints["print"] == labels["node"], "left").select("print", "first", F.coalesce("label", "print").alias("label"))
    else:
        placed = prints.withColumn("label", F.col("print"))
    # Written, so that the join with a very large component is broadcast or split.
    heads = work.save(placed.groupBy("label").agg(F.min("first").alias("head")), "heads")
    component = placed.select("print", "label").join(heads, "label").select("print", "head")
    return marked.join(component, "print").select(
        "row",
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("head.id").alias("component_id"),
        (F.col("row") == F.col("head.row")).alias("stays"),
    )
