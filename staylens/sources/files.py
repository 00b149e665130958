"""File-system checks through the session's Hadoop configuration.

Source folders, published reports and stream state may live on any file
system the cluster reads (HDFS, an object store or a local disk), so
existence checks and markers go through Spark's file-system layer rather than
the driver's local disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path`` (a metadata listing; 0 if absent)."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength() if fs.exists(p) else 0


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def touch(spark: SparkSession, path: str) -> None:
    """Create (or truncate) an empty marker file."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def remove_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder this job created during the current run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
