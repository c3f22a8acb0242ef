"""Spark session settings and the shared work folder.

Jobs that store intermediate tables put them under the checkpoint folder the
cluster names (``spark.checkpoint.dir``), a location every executor can reach.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that suit these jobs: adaptive execution re-plans joins and
# shuffle sizes at run time and splits skewed partitions; constraint
# propagation is off because conforming a heavily drifted file adds one alias
# per recast column, and Catalyst copies constraints once per alias.
RECOMMENDED_CONF = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str = "cabcarbon", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A SparkSession with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        # No SparkContext on this client (for example Spark Connect).
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for this session."""
    root = _context_checkpoint_dir(spark) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared folder for stored tables: set spark.checkpoint.dir "
            "or SparkContext.setCheckpointDir")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/cabcarbon/{purpose}/{uuid.uuid4().hex}"


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int = 100) -> Iterator[None]:
    """Write partitioned tables without sorting their rows first.

    A task keeps one file open for each of up to ``folders`` partition folders.
    Otherwise it sorts all its rows by partition, in memory and then on disk;
    with more folders, it still sorts the rows that are left.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, folders)
    try:
        yield
    finally:
        spark.conf.set(name, before)
