"""Session settings the jobs rely on, and where they keep what they write.

Jobs write tables, models and stream progress under a shared work folder:
the session's ``spark.checkpoint.dir``, which a cluster points at storage
every executor can reach. Only a local-mode session without that setting gets
a fresh temporary folder of its own.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints of this session."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="lectern-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the session's work folder."""
    return "/".join([work_root(spark), *parts])


def dataset_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A path under the work folder that belongs to the tables of ``data_dir``.

    Outputs derived from different input folders never share a table, so an
    upsert only ever merges deliveries of its own source.
    """
    import hashlib

    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, f"data-{tag}", *parts)
