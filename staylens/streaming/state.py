"""Keyed state tables updated batch by batch from a stream.

A state table is Parquet partitioned into ``buckets`` by a hash of its key.
Each micro-batch rewrites only the buckets its rows touch:

1. *stage*: for every table, the touched buckets are read, merged with the
   batch and written in full to ``staging/<batch_id>/<table>``; a marker file
   is written when every table is staged;
2. *apply*: each staged copy replaces its buckets in the live table by dynamic
   partition overwrite.

Staging reads only the live tables and writes only the staging folder, so a
batch replayed after a failure either restages from unchanged tables or, if
the marker exists, re-applies the same staged copies.  Both are idempotent.  The
first batch finds nothing to merge with, so it may be written straight into the table,
again as a whole if it was stopped.  An applied batch is recorded and never runs again, so a stop at any point followed by a
restart from the stream checkpoint gives the same tables as an uninterrupted run.
Rows are never deleted from a bucket; derived tables keep zero-count rows as
tombstones that readers skip.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.sources.files import child_names, path_exists, remove_tree, touch

BUCKET = "_bucket"
# A bucket's rows are written in so many parts at most, so that no task holds a whole bucket.
PART = "_part"
BUCKET_PARTS = 8
# written after a table's staged copy is complete
STAGED_MARKER = "_STAGED"
# beside a state table, followed by its bucket count
BUCKETS_MARKER = ".buckets-"


def bucket_of(keys: Sequence[str], buckets: int):
    """The bucket of a row: a stable hash of its key columns."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def recorded_buckets(spark: SparkSession, path: str) -> int | None:
    """The bucket count a state table was created with, or None if it is new."""
    parent, name = os.path.split(path.rstrip("/"))
    prefix = f"{name}{BUCKETS_MARKER}"
    for n in child_names(spark, parent):
        if n.startswith(prefix):
            return int(n[len(prefix):])
    return None


class StateTable:
    """A key-bucketed Parquet table; see the module notes for the protocol."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: StructType,
                 buckets: int):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.buckets = buckets
        self._check_buckets()

    def _check_buckets(self) -> None:
        """Record the bucket count beside a new table; refuse another count later.

        A key's rows live in the bucket its hash picks, so reopening a table
        with another count would leave old versions where no update reaches
        them.  The count is kept as an empty marker file next to the table.
        """
        recorded = recorded_buckets(self.spark, self.path)
        if recorded is not None and recorded != self.buckets:
            raise ValueError(
                f"state table {self.path} was created with {recorded} buckets, not {self.buckets}"
            )
        if recorded is None:
            parent, name = os.path.split(self.path.rstrip("/"))
            touch(self.spark, os.path.join(parent, f"{name}{BUCKETS_MARKER}{self.buckets}"))

    def with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, bucket_of(self.keys, self.buckets))

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Rows with their bucket and its part, shuffled so that each part is in one task.

        Grouping them by bucket, part and key needs no further shuffle, and neither
        does writing the groups.
        """
        part = F.pmod(F.hash(*[F.col(k) for k in self.keys]), F.lit(BUCKET_PARTS))
        return self.with_bucket(rows).withColumn(PART, part).repartition(BUCKET, PART)

    def read(self) -> DataFrame:
        """All rows (without the bucket column)."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self._stored_schema()).parquet(self.path).select(
            *self.schema.fieldNames()
        )

    def rows_in_buckets(self, touched: DataFrame) -> DataFrame:
        """Rows of the buckets listed in ``touched`` (a ``_bucket`` column).

        The list has one number per touched bucket at most.  As a filter on the
        partition column it keeps the other buckets' files from being read.
        """
        if not path_exists(self.spark, self.path):
            return self.with_bucket(self.spark.createDataFrame([], self.schema))
        stored = self.spark.read.schema(self._stored_schema()).parquet(self.path)
        numbers = sorted(row[0] for row in touched.select(BUCKET).distinct().collect())
        return stored.where(F.col(BUCKET).isin(numbers)).select(*self.schema.fieldNames(), BUCKET)

    def _stored_schema(self) -> StructType:
        return StructType(self.schema.fields + [StructType.fromDDL(f"{BUCKET} INT").fields[0]])

    def stage(self, rows: DataFrame, staging: str) -> None:
        """Write the full new content of the touched buckets, as ``dealt`` out, to ``staging``."""
        rows.select(*self.schema.fieldNames(), BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(staging)
        touch(self.spark, os.path.join(staging, STAGED_MARKER))

    def fill(self, rows: DataFrame) -> None:
        """Write the first content of the table, as ``dealt`` out, in place of what a stopped run left."""
        rows.select(*self.schema.fieldNames(), BUCKET).write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy(BUCKET).parquet(self.path)

    def apply(self, staging: str) -> None:
        """Replace the staged buckets in the live table."""
        staged = self.spark.read.schema(self._stored_schema()).parquet(staging)
        # staged files hold one bucket each, so they are copied without a shuffle
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            BUCKET
        ).parquet(self.path)


class BatchProtocol:
    """Stage-then-apply of a fixed set of named state tables, each batch once.

    Batches have rising numbers.  An empty marker file names each applied batch,
    so one that is delivered again is skipped.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, StateTable]):
        self.spark = spark
        self.root = root
        self.tables = tables

    def staging_dir(self, batch_id: int) -> str:
        return os.path.join(self.root, "staging", str(batch_id))

    def applied(self) -> int:
        """The last applied batch, -1 before the first."""
        return max(map(int, child_names(self.spark, os.path.join(self.root, "applied"))), default=-1)

    def staged(self) -> list[int]:
        """Batches that a stopped run left staged in full but didn't record as applied."""
        names = [int(name) for name in child_names(self.spark, os.path.join(self.root, "staging"))]
        done = self.applied()
        return sorted(
            n for n in names if n > done and path_exists(self.spark, os.path.join(self.staging_dir(n), STAGED_MARKER))
        )

    def run(
        self, batch_id: int, stage_all: Callable[[dict[str, str]], None], fill_all: Callable[[], None] | None = None
    ) -> None:
        """Stage (unless already staged), apply, and record the batch.

        ``stage_all`` receives the staging path of every table and writes the
        ones the batch touches.  ``fill_all``, if given, writes the first batch
        straight into the tables instead.
        """
        if batch_id <= self.applied():
            return
        folder = self.staging_dir(batch_id)
        paths = {name: os.path.join(folder, name) for name in self.tables}
        marker = os.path.join(folder, STAGED_MARKER)
        staged_now = not path_exists(self.spark, marker)
        if staged_now and fill_all and self.applied() < 0:
            fill_all()
            touch(self.spark, os.path.join(self.root, "applied", str(batch_id)))
            return
        if staged_now:
            stage_all(paths)
            touch(self.spark, marker)
        for name, table in self.tables.items():
            if path_exists(self.spark, os.path.join(paths[name], STAGED_MARKER)):
                table.apply(paths[name])
        touch(self.spark, os.path.join(self.root, "applied", str(batch_id)))
        if staged_now:
            # created by this call and now applied; a copy left by an earlier
            # run is kept as it was found
            remove_tree(self.spark, folder)
