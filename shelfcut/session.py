"""Where jobs keep the tables they write.

Stage tables, report tables and streaming checkpoints live under the shared
folder the cluster names in ``spark.checkpoint.dir``.  Only a local session
without that setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def storage_root(spark: SparkSession) -> str:
    """Return the shared folder for stage tables and checkpoints."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        # The folder itself: Spark's own checkpoints go to a new subfolder in each session.
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcut-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for stage tables")


def stage_path(spark: SparkSession, *parts: str) -> str:
    """Fixed location of a named stage table under the storage root."""
    return "/".join([storage_root(spark), "stages", *parts])


def lasting_path(spark: SparkSession, name: str, source: str) -> str:
    """Location of a table that outlives a call: the same for every call over one source."""
    return stage_path(spark, name, hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16])


def run_path(spark: SparkSession, *parts: str) -> str:
    """A new location that no earlier run has used."""
    return "/".join([storage_root(spark), "runs", *parts, uuid.uuid4().hex])
