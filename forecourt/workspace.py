"""Where jobs keep their outputs when the caller names no folder.

On a cluster the only safe place is shared storage, so the base folder is the
session's ``spark.checkpoint.dir`` (or the checkpoint folder already set on its
SparkContext). Only a local-mode session with neither gets a fresh temporary
folder, which then also becomes its checkpoint folder.
"""

from __future__ import annotations

import posixpath
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

_LOCK = threading.Lock()


def _context(spark: SparkSession):
    """The SparkContext, or None in a Spark Connect session, which has none."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def parallelism(spark: SparkSession) -> int:
    """Task slots of the cluster (the default parallelism), from the session's settings
    when the session has no SparkContext."""
    context = _context(spark)
    if context is not None:
        return context.defaultParallelism
    return int(spark.conf.get("spark.default.parallelism", None) or spark.conf.get("spark.sql.shuffle.partitions"))


def application_id(spark: SparkSession) -> str:
    """The Spark application this session belongs to."""
    context = _context(spark)
    return context.applicationId if context is not None else spark.conf.get("spark.app.id", "")


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local-mode session may fall back to a temporary folder; on a cluster
    an unset checkpoint folder is an error, as executors cannot share local disk.
    """
    with _LOCK:
        base = spark.conf.get("spark.checkpoint.dir", None)
        context = _context(spark)
        if base:
            if context is not None and not context.getCheckpointDir():
                context.setCheckpointDir(base)
            return base
        current = context.getCheckpointDir() if context is not None else None
        if current:
            return posixpath.dirname(current.rstrip("/"))
        if context is None or not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        base = tempfile.mkdtemp(prefix="forecourt-")
        context.setCheckpointDir(base)
        return posixpath.dirname(context.getCheckpointDir().rstrip("/"))


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name``, under the checkpoint base."""
    return posixpath.join(checkpoint_base(spark), "forecourt", f"{name}-{uuid.uuid4().hex[:12]}")
