"""Session settings and the shared working folder.

Jobs that persist intermediate state (streaming checkpoints, iterative
lineage cuts, published report partitions without an explicit target) keep it
under the cluster's ``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import hashlib
import math
import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from staylens.sources.files import total_bytes

# Settings the jobs rely on.  The session time zone matters: booking times are
# UTC instants and every date derived from them is taken in UTC.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "staylens",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    conf.setdefault("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Target size of one shuffle partition after adaptive coalescing.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
# Shuffled bytes per byte of Parquet input in the largest stage.  Shuffle files
# are compressed like Parquet, and the night expansion is partially aggregated
# per (hotel, night) before it is shuffled, so the largest shuffle is about the
# size of the bookings merge.
SHUFFLE_EXPANSION = 1.0


def size_shuffles(spark: SparkSession, source_dir: str) -> int:
    """Raise the initial shuffle partition count to match the source volume.

    Adaptive execution merges small shuffle partitions after each map stage
    but never splits a large one (outside skew joins), so the initial count
    must be enough for the largest shuffle.  It is estimated from the bytes
    under ``source_dir`` (a metadata listing, no data read) and only ever
    raised, never lowered below what the session already uses.  Returns the
    initial partition count in effect.
    """
    size = total_bytes(spark, source_dir)
    needed = math.ceil(size * SHUFFLE_EXPANSION / TARGET_PARTITION_BYTES)
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    configured = spark.conf.get(key, None)
    current = int(configured) if configured else int(spark.conf.get("spark.sql.shuffle.partitions"))
    if needed > current:
        spark.conf.set(key, str(needed))
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(TARGET_PARTITION_BYTES))
        return needed
    return current


# Bytes that a task reads at most, from files or from a shuffle, inside ``limited_tasks``.
TASK_BYTES = 16 * 1024 * 1024
# Rows take up to this many times their Parquet bytes in a shuffle.
SHUFFLED_PER_STORED = 2


def parse_bytes(setting: str) -> int:
    """Bytes named by a Spark size setting such as ``64m``, ``1gb`` or ``1024``."""
    number = setting.strip().lower().removesuffix("b")
    power = "kmgtp".find(number[-1]) + 1
    return int(number[:-1] if power else number) * 1024**power


@contextmanager
def limited_tasks(spark: SparkSession, size: int) -> Iterator[None]:
    """Jobs that run inside deal ``size`` stored bytes out to tasks of about ``TASK_BYTES``.

    A task that sums, sorts or shuffles holds many times what it reads.  By default
    its share grows with the data up to a whole file split or, with a fixed number of
    shuffle partitions, without end.  Settings that make tasks smaller still are kept,
    and all are put back afterwards.
    """
    split, advised = "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    fixed, initial = "spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = {key: spark.conf.get(key, None) for key in (split, advised, fixed, initial)}
    partitions = math.ceil(size * SHUFFLED_PER_STORED / TASK_BYTES)
    wanted = {key: min(TASK_BYTES, parse_bytes(spark.conf.get(key))) for key in (split, advised)}
    wanted |= {key: max(partitions, int(before[key] or spark.conf.get(fixed))) for key in (fixed, initial)}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def apply_job_settings(spark: SparkSession) -> None:
    """Set the runtime options every job depends on (idempotent)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).  A
    local-mode session without one gets a fresh temporary folder; a cluster
    session without one is an error, because a machine-local folder is not
    visible to the other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        existing = sc.getCheckpointDir()
        if existing:
            return existing
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="staylens-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def workspace_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint root for a job's own files."""
    return os.path.join(checkpoint_root(spark), "staylens", *parts)


def source_tag(path: str) -> str:
    """A short stable tag naming a source folder, used to key job folders.

    Local paths are made absolute first; URIs (``scheme://...``) are used as
    given.
    """
    name = path if "://" in path else os.path.abspath(path)
    return hashlib.sha1(name.encode()).hexdigest()[:12]
