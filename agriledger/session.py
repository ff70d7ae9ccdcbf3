"""Session settings and the shared folder jobs write their tables and checkpoints to."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; a cluster's own settings take precedence where given.
# Constraint propagation costs seconds of planning on the ledger's wide unions and windows
# and prunes nothing that the jobs rely on.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.ui.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}

def build_session(app: str = "agriledger", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def size_shuffle_partitions(spark: SparkSession, source_root: str, target_bytes: int = 256 << 20,
                            expansion: float = 4.0, minimum: int | None = None) -> int:
    """Set ``spark.sql.shuffle.partitions`` from the size of the source tables.

    Parquet on disk is compressed; in a shuffle the same rows take roughly ``expansion``
    times the space. The largest shuffle of every job here carries at most the whole
    input once, so this many partitions keeps each near ``target_bytes`` before adaptive
    execution coalesces small ones. Never fewer than the cluster's default parallelism.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source_root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = fs.getContentSummary(path).getLength()
    floor = minimum if minimum is not None else spark.sparkContext.defaultParallelism
    partitions = max(floor, int(size * expansion / target_bytes) + 1)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return partitions


@contextmanager
def least_shuffle_partitions(spark: SparkSession, least: int) -> Iterator[None]:
    """Inside, shuffles have at least that many partitions; the session's own number holds if it is higher."""
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(max(int(previous), least)))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Only when the session names none and runs in local mode (a local run or a test) is
    a fresh local folder created and set as the checkpoint folder; on a cluster a
    machine-local folder would not be shared, so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
        configured = tempfile.mkdtemp(prefix="agriledger-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder for ``name`` under the shared folder; with ``fresh``, a new one per call."""
    base = f"{shared_dir(spark)}/agriledger/{name}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder a job created earlier in the same run (never an input or
    a target the caller named)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def source_key(source: object) -> str:
    """A short stable name for a source, so default output folders of different sources
    never mix (a day loaded from one set of tables is never read back for another)."""
    import hashlib

    return hashlib.sha1(repr(source).encode()).hexdigest()[:12]


def local_path(path: str) -> str | None:
    """The local file-system path of a ``file:`` URI or plain path; None for other schemes."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return path
    return None if "://" in path else os.path.abspath(path)
