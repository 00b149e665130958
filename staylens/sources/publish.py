"""Publishing report tables under a partition per report date.

Each table lives in its own folder partitioned by ``as_of``.  Publishing a date
again replaces exactly that date's partition, also by an empty result, and
leaves every other date untouched.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.sources.files import path_exists

PARTITION = "as_of"


def publish(df: DataFrame, root: str, table: str, as_of: _dt.date | None = None) -> str:
    """Write ``df`` as the ``as_of`` partition(s) of ``root/table``.

    With ``as_of`` given, that date's partition gets all rows and may end up
    empty.  Otherwise ``df`` must carry an ``as_of`` column; each of its values
    replaces one partition.
    """
    path = os.path.join(root, table)
    if as_of is not None:
        df.drop(PARTITION).write.mode("overwrite").parquet(partition_path(root, table, as_of))
        return path
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(path)
    )
    return path


def partition_path(root: str, table: str, as_of: _dt.date) -> str:
    """The folder of one report date."""
    return os.path.join(root, table, f"{PARTITION}={as_of.isoformat()}")


def read_published(
    spark: SparkSession, root: str, table: str, as_of: _dt.date | None = None, keep_date: bool = False
) -> DataFrame:
    """Read a published table, optionally one report date only."""
    if as_of is None:
        return spark.read.parquet(os.path.join(root, table))
    df = spark.read.parquet(partition_path(root, table, as_of))
    return df.withColumn(PARTITION, F.lit(as_of)) if keep_date else df


def published_dates(spark: SparkSession, root: str, table: str) -> list[_dt.date]:
    """Report dates already published for a table (one value per partition).

    The list has at most one entry per report date, a size set by the date
    range rather than by the data.
    """
    path = os.path.join(root, table)
    if not path_exists(spark, path):
        return []
    rows = spark.read.parquet(path).select(PARTITION).distinct().collect()
    return sorted(r[0] for r in rows)
