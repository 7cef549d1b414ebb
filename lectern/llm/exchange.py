"""Questions that blocks of documents ask about all others, as packed arrays.

A row for each of a hundred million word sequences costs far more than the
sequences. So documents are packed into units of a few megabytes. A unit asks
about its distinct keys; each range of keys is answered by one task that sees
every unit's keys in it; and answers return in the order of the keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.storage import Workspace
from lectern.llm.words import Texts, blocks

#: Bytes of text in a unit, one document at least, and about how many each range of keys answers for.
UNIT_BYTES, RANGE_BYTES = 1 << 22, 12 << 20

Arrays = list[np.ndarray]


class Unit(NamedTuple):
    """Documents in the order of their ids, null last."""

    number: int
    ids: pa.Array
    texts: Texts


def pack(a: np.ndarray) -> bytes:
    """Compressed byte planes of an array; 64-bit keys, which are sorted, as differences."""
    if a.dtype == np.uint64:
        a = np.diff(a, prepend=np.uint64(0))
    planes = np.ascontiguousarray(a).view(np.uint8).reshape(len(a), a.itemsize).T
    return a.dtype.str.encode().ljust(4) + zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes) -> np.ndarray:
    kind = np.dtype(data[:4].decode().strip())
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data[4:]), np.uint8)
    a = np.ascontiguousarray(planes.reshape(kind.itemsize, -1).T).view(kind).ravel()
    return np.cumsum(a, dtype=np.uint64) if kind == np.uint64 else a


def _pack_units(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        # Texts are packed once and read many times; looking back over a whole unit finds its copies.
        packer = zstandard.ZstdCompressor(compression_params=zstandard.ZstdCompressionParameters.from_level(12, window_log=24, enable_ldm=True))
        number = TaskContext.get().partitionId() << 32
        for rows, _ in blocks(batches, "text", size):
            rows = rows.sort_by([("id", "ascending")])
            text = [(t or "").encode() for t in rows.column("text").to_pylist()]
            sizes = pack(np.array([len(t) for t in text], np.int64))
            packed = packer.compress(b"".join(text))
            yield pa.record_batch([pa.array([number]), pa.array([rows.column("id").to_pylist()], pa.list_(pa.int64())), pa.array([sizes]), pa.array([packed]), pa.array([sum(map(len, text))])], names=["unit", "ids", "sizes", "text", "bytes"])
            number += 1

    return run


def units(docs: DataFrame, work: Workspace, id_col: str, text_col: str, size: int = UNIT_BYTES) -> DataFrame:
    """The documents in units of about ``size`` bytes, written once; a null text counts as empty."""
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return work.save(rows.mapInArrow(_pack_units(size), "unit long, ids array<long>, sizes binary, text binary, bytes long"), "units", "none")


def ranges(packed: DataFrame) -> int:
    """Into how many ranges the keys of these units are cut; grows with the text."""
    return -(-(packed.agg(F.sum("bytes")).first()[0] or 1) // RANGE_BYTES)


def _open(rows: pa.Table | pa.RecordBatch, i: int = 0) -> Unit:
    number, ids, sizes, text = (rows.column(c)[i] for c in ("unit", "ids", "sizes", "text"))
    data = np.frombuffer(zstandard.ZstdDecompressor().decompress(text.as_py()), np.uint8)
    return Unit(number.as_py(), ids.values, Texts(data, np.append(0, np.cumsum(unpack(sizes.as_py())))))


def visit(packed: DataFrame, answers: list[DataFrame], task: Callable[[Unit, list[Arrays]], pa.Table], schema: str) -> DataFrame:
    """Run ``task`` on every unit with the answers it got in each exchange so far."""
    if not answers:

        def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    yield from task(_open(batch, i), []).to_batches()

        return packed.mapInArrow(alone, schema)
    told = answers[0].withColumn("step", F.lit(0))
    for step, more in enumerate(answers[1:], 1):
        told = told.union(more.withColumn("step", F.lit(step)))
    steps = len(answers)

    def together(left: pa.Table, right: pa.Table) -> pa.Table:
        got: list[list[list[bytes]]] = [[] for _ in range(steps)]
        for row in right.select(["step", "part", "data"]).sort_by([("step", "ascending"), ("part", "ascending")]).to_pylist():
            got[row["step"]].append(row["data"])
        joined = [[np.concatenate([unpack(x) for x in column]) for column in zip(*step)] for step in got]
        return task(_open(left), joined)

    return packed.groupBy("unit").cogroup(told.groupBy("unit")).applyInArrow(together, schema)


def ask(packed: DataFrame, answers: list[DataFrame], parts: int, question: Callable[[Unit, list[Arrays]], Arrays], judge: Callable[[list[Arrays]], list[Arrays]], work: Workspace, name: str) -> DataFrame:
    """Every unit's answers to its ``question``.

    A question is an array of distinct, sorted 64-bit keys and arrays of the
    same length about them. ``judge`` gets the questions of all units in one
    range of keys, in the order of the units, and returns arrays for each.
    """
    edges = np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)

    def send(unit: Unit, told: list[Arrays]) -> pa.Table:
        asked = question(unit, told)
        cuts = [0, *np.searchsorted(asked[0], edges).tolist(), len(asked[0])]
        data = [[pack(a[low:high]) for a in asked] for low, high in zip(cuts, cuts[1:])]
        return pa.table({"part": pa.array(range(parts), pa.int32()), "unit": pa.array([unit.number] * parts), "data": pa.array(data, pa.list_(pa.binary()))})

    def answer(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("unit")
        told = judge([[unpack(x) for x in data] for data in rows.column("data").to_pylist()])
        return pa.table({"unit": rows.column("unit"), "part": rows.column("part"), "data": pa.array([[pack(a) for a in arrays] for arrays in told], pa.list_(pa.binary()))})

    asked = visit(packed, answers, send, "part int, unit long, data array<binary>")
    return work.save(asked.groupBy("part").applyInArrow(answer, "unit long, part int, data array<binary>"), name, "none")


def split(flat: np.ndarray, like: list[Arrays]) -> list[np.ndarray]:
    """One long answer cut into the lengths of the questions."""
    return np.split(flat, np.cumsum([len(a[0]) for a in like])[:-1])
