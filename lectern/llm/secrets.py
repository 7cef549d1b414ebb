"""Secrets in texts, and the weaker parts of a credential that stand together.

A password assignment, an access key id or a long hexadecimal string is a find
by itself. A user name, a short password, a key without a name or an address
is not; it becomes one next to its complement. All candidates of a text are
laid out by position, and each is joined with the nearest part of every role
on either side, so a text costs a sort however many candidates it has.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.storage import Workspace


class Kind(NamedTuple):
    """What to look for, the part of a credential it can be, and whether it is a find by itself."""

    name: str
    role: str
    strong: bool
    pattern: str


_NAMED_SECRET = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: In the order in which finds with one start are listed.
KINDS = [
    Kind("assign", "secret", True, _NAMED_SECRET),
    Kind("access", "identifier", True, r"AKIA[A-Z0-9]{14,}"),
    Kind("hex", "secret", True, r"[0-9a-f]{16,}"),
    Kind("user", "identifier", False, r"""\b(?i:user(?:name)?|login|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}"""),
    Kind("key", "secret", False, r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"),
    Kind("endpoint", "endpoint", False, r"""\b(?:https?|jdbc|postgres|mysql|redis|amqp|s3)://[^\s"'<>]{4,}|\b\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?\b"""),
]
#: A named secret of this many characters is a find by itself, a shorter one a weak part.
LONG_SECRET = 12
#: Code points that may lie between the parts of one credential.
SCOPE = 200
ROLES = ("identifier", "secret", "endpoint")


def _matches(text: Column, pattern: str) -> Column:
    """Each match with the number of code points between it and the one before."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.arrays_zip(gaps, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).cast("array<struct<gap:int,match:string>>")
    return F.when(text.rlike(pattern), found)


def matches(text: Column) -> Column:
    """For each kind that occurs in a text, its number and matches."""
    listed = [F.struct(F.lit(k).alias("kind"), _matches(text, kind.pattern).alias("found")) for k, kind in enumerate(KINDS)]
    return F.filter(F.array(*listed), lambda k: k["found"].isNotNull())


def candidates(scanned: DataFrame) -> DataFrame:
    """``row``, ``kind``, ``role``, ``strong``, ``start`` and ``end`` of everything that may be a part."""
    by_kind = Window.partitionBy("row", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.length("match")).over(by_kind.rowsBetween(Window.unboundedPreceding, 0))
    role, strong = (F.element_at(F.array(*(F.lit(getattr(k, f)) for k in KINDS)), F.col("kind") + 1) for f in ("role", "strong"))
    long_enough = (F.col("kind") != 0) | (F.length(F.regexp_extract("match", _NAMED_SECRET, 2)) >= LONG_SECRET)
    return (
        scanned.select("row", F.explode("matches").alias("k"))
        .select("row", "k.kind", F.posexplode("k.found").alias("at", "m"))
        .where("m.match IS NOT NULL")
        .select("row", "kind", "at", "m.gap", "m.match")
        .select("row", "kind", role.alias("role"), (strong & long_enough).alias("strong"), (end - F.length("match")).alias("start"), end.alias("end"))
    )


def linked(parts: DataFrame) -> DataFrame:
    """The strong parts, and the weak ones whose complement lies within ``SCOPE``.

    An identifier needs a secret, a secret an identifier or an endpoint, and an
    endpoint both. A weak part that overlaps a strong one is not reported.
    """
    # Both windows grow from their first row, which costs one step a row. One that
    # reached to the last row would be summed anew for each.
    place = ["start", "end", "kind"]
    earlier, later = (
        Window.partitionBy("row").orderBy(*(way(c) for c in place)).rowsBetween(Window.unboundedPreceding, -1) for way in (F.asc, F.desc)
    )

    def near(which: Column, reach: int) -> Column:
        before = F.max(F.when(which, F.col("end"))).over(earlier)
        after = F.min(F.when(which, F.col("start"))).over(later)
        return F.coalesce(F.col("start") - before < reach, F.lit(False)) | F.coalesce(after - F.col("end") < reach, F.lit(False))

    sides = {role: near(F.col("role") == role, SCOPE + 1) for role in ROLES}
    complete = (
        F.when(F.col("role") == "identifier", sides["secret"])
        .when(F.col("role") == "secret", sides["identifier"] | sides["endpoint"])
        .otherwise(sides["identifier"] & sides["secret"])
    )
    return parts.withColumn("taken", near(F.col("strong"), 0)).withColumn("complete", complete).where("strong OR (complete AND NOT taken)")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row its ``finds``: name, start, end and strength, in the order of their starts.

    Positions count code points, the end is exclusive. The finds of one kind
    don't overlap; those of different kinds may. Null and empty texts have none.
    Repeated rows are scanned each. Other columns are ignored; an empty table
    gives no rows.
    """
    work = Workspace(docs.sparkSession, "secrets")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    scanned = work.save(texts.select("row", "id", matches(F.col("text")).alias("matches")), "matches")
    name = F.element_at(F.array(*(F.lit(k.name) for k in KINDS)), F.col("kind") + 1).alias("name")
    finds = (
        linked(candidates(scanned))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "strong", name))).alias("finds"))
    )
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,strong:boolean,name:string>>")
    return scanned.select("row", "id").join(finds, "row", "left").select("row", F.col("id").alias(id_col), F.coalesce("finds", none).alias("finds"))
