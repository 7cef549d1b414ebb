"""Repeatable keyed sampling.

A row is kept when a hash of the seed and its key falls below a threshold,
so the same rows are chosen on every run, at any partitioning, and in any
engine that has ``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 2**32


def sample_hash(key: Column, seed: int) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') read as an unsigned integer."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_fold(key: Column, folds: int, seed: int) -> Column:
    """Number of the fold, from 0, that a row with this key belongs to on every run."""
    return (sample_hash(key, seed) % folds).cast("int")


def in_sample(key: Column, fraction: float, seed: int) -> Column:
    """True when the keyed hash is below ``fraction * 2^32``; always true at 1 or more."""
    if fraction >= 1:
        return F.lit(True)
    return sample_hash(key, seed) < F.lit(float(fraction) * HASH_RANGE)
