"""One maintained table of current bookings, and streaming jobs that follow it.

Change rows may arrive in any order and any split into batches.  They are merged
into one table per source folder, which all jobs share: the latest version of every
booking id.  A batch that brings a newer version also leaves two rows in the change
feed: the version replaced, to be taken back, and the new one, to be added.  Tables
derived from bookings start from the current bookings and then read the feed from
where they stopped, so they always equal what a batch job over the current bookings
would compute, and none keeps bookings of its own.  An older version arriving late changes nothing.  Contributions are
exact decimals with row counts, so taking one back restores earlier sums exactly,
and a key whose count returns to zero disappears from the result.

A change log grows by new files; its files are never rewritten.  A log that is a
single file may be replaced as a whole, which starts a new table.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.config import DEFAULT_PARAMS, ReportParams
from staylens.functions.dates import local_date
from staylens.operators.changelog import latest_versions
from staylens.operators.intervals import expand_days
from staylens.plans import portfolio, revenue, take
from staylens.schemas import BOOKING_COLUMNS, schema_of
from staylens.session import apply_job_settings, limited_tasks, source_tag, workspace_dir
from staylens.sources.files import is_dir, total_bytes
from staylens.sources.tables import SourceTables, table_path
from staylens.streaming.state import BUCKET, PART, BatchProtocol, StateTable, recorded_buckets

NIGHTLY_STATE = "hotel_id BIGINT, date DATE, rev_sum DECIMAL(38,13), rows BIGINT, valued BIGINT"
ARRIVALS_STATE = "booked_on DATE, source INT, bookings BIGINT, cancelled BIGINT"
BOOKED_DAYS_STATE = "hotel_id BIGINT, booked_on DATE, bookings BIGINT"
# State bucket count: one bucket per this many bytes of change log when a
# state folder is created, and so many at least; later runs keep the count.
STATE_BUCKET_BYTES = 128 * 1024 * 1024
MIN_BUCKETS = 16


def state_buckets(spark: SparkSession, root: str, change_log: str, buckets: int | None) -> int:
    """The bucket count of a job's state tables.

    An explicit ``buckets`` wins; an existing state folder keeps the count it
    was created with; a new one gets one bucket per ``STATE_BUCKET_BYTES`` of
    the change log, so a micro-batch rewrites buckets of bounded size.
    """
    if buckets is not None:
        return buckets
    recorded = recorded_buckets(spark, os.path.join(root, "state", "bookings"))
    if recorded is not None:
        return recorded
    wanted = math.ceil(total_bytes(spark, change_log) / STATE_BUCKET_BYTES)
    return max(MIN_BUCKETS, wanted)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are; a single
    file as a glob that matches only that file."""
    if is_dir(spark, path):
        return path
    head, name = os.path.split(path)
    return os.path.join(head, f"{name[:-1]}[{name[-1]}]")


def read_change_stream(spark: SparkSession, path: str, table: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's change rows as a stream, with the declared schema."""
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


class BookingTables:
    """The current bookings, their change feed, and tables that follow it."""

    def __init__(self, spark: SparkSession, root: str, params: ReportParams = DEFAULT_PARAMS, buckets: int = MIN_BUCKETS):
        self.spark = spark
        self.root = root
        self.params = params
        self.buckets = buckets
        self.bookings = self._table("bookings", ["id"], schema_of("bookings"))
        self.protocol = BatchProtocol(spark, os.path.join(root, "bookings"), {"bookings": self.bookings})

    def _table(self, name: str, keys: list[str], schema: StructType) -> StateTable:
        return StateTable(self.spark, os.path.join(self.root, "state", name), keys, schema, self.buckets)

    def _feed(self, batch_id: int) -> str:
        return os.path.join(self.root, "changes", str(batch_id))

    # ------------------------------------------------------------ current bookings
    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Merge change rows into the table; a batch that was merged before is skipped."""
        self.protocol.run(
            batch_id,
            lambda paths: self.stage(batch, batch_id, paths["bookings"]),
            lambda: self.bookings.fill(self._latest(batch)),
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        """The latest version of every booking in ``rows``; one shuffle serves the merge and the write."""
        return latest_versions(self.bookings.dealt(rows), "id", "updated_at", BOOKING_COLUMNS, within=(BUCKET, PART))

    def stage(self, batch: DataFrame, batch_id: int, path: str) -> None:
        """Write the new content of every touched bucket (see ``state``) and the batch's part of the feed."""
        existing = self.bookings.rows_in_buckets(self.bookings.with_bucket(batch)).drop(BUCKET)
        self.bookings.stage(self._latest(existing.unionByName(batch.select(*BOOKING_COLUMNS))), path)
        before = existing.withColumnsRenamed({c: f"old_{c}" for c in BOOKING_COLUMNS})
        incoming = latest_versions(batch, "id", "updated_at", BOOKING_COLUMNS)
        newer = incoming.join(before, F.col("id") == F.col("old_id"), "left").where(
            "old_id IS NULL OR updated_at > old_updated_at"
        )
        version = lambda sign, prefix: F.struct(
            *[F.col(prefix + c).alias(c) for c in BOOKING_COLUMNS], F.lit(sign).alias("sign")
        )
        both = F.array(version(1, ""), F.when(F.col("old_id").isNotNull(), version(-1, "old_")))
        newer.select(F.explode(F.array_compact(both)).alias("row")).select("row.*").write.mode("overwrite").parquet(
            self._feed(batch_id)
        )

    def current_bookings(self) -> DataFrame:
        """The latest version of every booking."""
        return self.bookings.read().select(*BOOKING_COLUMNS)

    # ------------------------------------------------------------ tables that follow
    def follow(self, name: str, keys: list[str], schema: str, contribution: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """A table of sums over current bookings, brought up to date from the change feed.

        ``contribution`` turns feed rows into rows of ``keys`` and numbers that are
        summed up, each times the feed row's ``sign``.  A new table starts from the
        current bookings; later only buckets that hold a changed key are written.
        """
        table = self._table(name, keys, StructType.fromDDL(schema))
        protocol = BatchProtocol(self.spark, os.path.join(self.root, name), {name: table})
        sums = [c for c in table.schema.fieldNames() if c not in keys]

        def summed(rows: DataFrame, *by: str) -> DataFrame:
            return rows.groupBy(*by, *keys).agg(*[F.sum(c).cast(table.schema[c].dataType).alias(c) for c in sums])

        def stage(paths: dict[str, str]) -> None:
            feed = self.spark.read.parquet(*[self._feed(n) for n in range(protocol.applied() + 1, last + 1)])
            delta = summed(contribution(feed))
            known = table.rows_in_buckets(table.with_bucket(delta)).drop(BUCKET)
            table.stage(summed(table.dealt(known.unionByName(delta)), BUCKET, PART), paths[name])

        def fill() -> None:
            table.fill(table.dealt(summed(contribution(self.current_bookings().withColumn("sign", F.lit(1))))))

        with limited_tasks(self.spark, total_bytes(self.spark, self.bookings.path)):
            for last in [*protocol.staged(), self.protocol.applied()]:
                if last >= 0:
                    protocol.run(last, stage, fill)
        return table.read()

    def nightly_revenue(self, geo_hotels: DataFrame) -> DataFrame:
        """Revenue of the nights inside the report window.

        The table behind it keeps every night, so a later report date finds the nights it adds.
        """
        def nights(feed: DataFrame) -> DataFrame:
            counted = revenue.counted_bookings(feed, self.params)
            return expand_days(counted, F.col("checkin"), F.date_sub(F.col("checkout"), 1), "date").select(
                "hotel_id", "date",
                (F.col("share") * F.col("sign")).cast("decimal(38,13)").alias("rev_sum"),
                F.col("sign").cast("bigint").alias("rows"),
                F.when(F.col("share").isNotNull(), F.col("sign")).otherwise(0).cast("bigint").alias("valued"),
            )

        kept = self.follow("nightly", ["hotel_id", "date"], NIGHTLY_STATE, nights)
        inside = kept.where((F.col("rows") > 0) & F.col("date").between(F.lit(self.params.start), F.lit(self.params.as_of)))
        return inside.join(geo_hotels, "hotel_id", "left_semi").select(
            "hotel_id", "date", F.when(F.col("valued") > 0, F.col("rev_sum")).cast("double").alias("rev")
        )

    def arrivals(self) -> DataFrame:
        """Bookings per local booking date and channel, and how many are now cancelled."""
        def booked(feed: DataFrame) -> DataFrame:
            cancelled = F.when(F.col("status") == self.params.cancelled_status, F.col("sign")).otherwise(0)
            return feed.select(
                local_date(F.col("created_at"), self.params.local_offset_minutes).alias("booked_on"), "source",
                F.col("sign").cast("bigint").alias("bookings"), cancelled.cast("bigint").alias("cancelled"),
            )

        kept = self.follow("arrivals", ["booked_on", "source"], ARRIVALS_STATE, booked)
        return kept.where(F.col("bookings") > 0).select("booked_on", "source", "bookings", "cancelled")


    def booked_days(self) -> DataFrame:
        """Hotels and local days on which a counted booking was made through the programme's channels."""
        def made(feed: DataFrame) -> DataFrame:
            counted = F.col("status").isin(list(self.params.counted_booking_statuses))
            return feed.where(counted & F.col("source").isin(list(self.params.attributed_sources))).select(
                "hotel_id", local_date(F.col("created_at"), self.params.local_offset_minutes).alias("booked_on"),
                F.col("sign").cast("bigint").alias("bookings"),
            )

        kept = self.follow("booked_days", ["hotel_id", "booked_on"], BOOKED_DAYS_STATE, made)
        return kept.where("bookings > 0").select("hotel_id", "booked_on")


def _run_stream(stream: DataFrame, process, checkpoint: str, size: int) -> None:
    """Process what came since the last run; ``size`` is that of the whole change log in bytes."""
    with limited_tasks(stream.sparkSession, size):
        query = (
            stream.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def tables_root(spark: SparkSession, source_dir: str, log: str) -> str:
    """The folder of the tables that follow a source folder's change log."""
    size = 0 if is_dir(spark, log) else total_bytes(spark, log)
    return workspace_dir(spark, "tables", source_tag(source_dir), str(size))


def maintain_bookings(
    spark: SparkSession, source_dir: str, work_dir: str | None = None,
    bookings_path: str | None = None, max_files_per_trigger: int | None = None,
    buckets: int | None = None, params: ReportParams = DEFAULT_PARAMS,
) -> BookingTables:
    """Merge the change rows that came since the last run into the shared bookings table.

    Resumes from the checkpoint in ``work_dir``, by default one folder per source
    folder under the shared checkpoint root.
    """
    apply_job_settings(spark)
    path = bookings_path or table_path(spark, source_dir, "bookings")
    root = work_dir or tables_root(spark, source_dir, path)
    tables = BookingTables(spark, root, params, state_buckets(spark, root, path, buckets))
    _run_stream(
        read_change_stream(spark, path, "bookings", max_files_per_trigger),
        tables.upsert, os.path.join(root, "checkpoints", "bookings"), total_bytes(spark, path),
    )
    return tables


def bookings_change_stream(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Keep the current bookings table up to date from the change stream.

    Processes every change available now and returns the current table;
    ``options`` are those of ``maintain_bookings``.
    """
    return maintain_bookings(spark, source_dir, **options).current_bookings()


def nightly_revenue_stream(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Maintain hotel-night revenue of the report window from the change stream."""
    t = SourceTables(spark, source_dir)
    return maintain_bookings(spark, source_dir, **options).nightly_revenue(
        portfolio.hotels_with_city(t.hotels, t.clusters, t.cities)
    )


def booking_arrivals_stream(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """New bookings per local booking date and channel, each booking counted
    once under its current version, with how many are now cancelled."""
    return maintain_bookings(spark, source_dir, **options).arrivals()


def silent_enrolments_stream(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Enrolled hotels that went a week or longer without a new booking through the programme's channels.

    A run is reported from its seventh day on, and later rows and versions correct
    runs reported before.
    """
    tables = maintain_bookings(spark, source_dir, **options)
    t = SourceTables(spark, source_dir)
    return take.silent_enrolments(t.subscriptions, t.hotels, tables.booked_days(), tables.params)


def maintain_subscriptions(spark: SparkSession, root: str, path: str, buckets: int,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Add the subscription rows that came since the last run to their table; returns all."""
    table = StateTable(
        spark, os.path.join(root, "state", "subscriptions"), ["subscription_id"], schema_of("subscriptions"), buckets
    )
    protocol = BatchProtocol(spark, os.path.join(root, "subscriptions"), {"subscriptions": table})

    def process(batch: DataFrame, batch_id: int) -> None:
        def stage(paths: dict[str, str]) -> None:
            current = table.rows_in_buckets(table.with_bucket(batch)).drop(BUCKET)
            merged = latest_versions(
                table.dealt(current.unionByName(batch)), "subscription_id", "created_at", within=(BUCKET, PART)
            )
            table.stage(merged, paths["subscriptions"])

        protocol.run(batch_id, stage)

    _run_stream(
        read_change_stream(spark, path, "subscriptions", max_files_per_trigger),
        process, os.path.join(root, "checkpoints", "subscriptions"), total_bytes(spark, path),
    )
    return table.read()


def daily_take_stream(spark: SparkSession, source_dir: str, subscriptions_path: str | None = None,
                      **options) -> DataFrame:
    """Keep the daily enrolment and take series current from both streams.

    Every run merges what came on either stream, then publishes the series for
    the report window (one row per day), also if only the report date moved.
    """
    tables = maintain_bookings(spark, source_dir, **options)
    subscriptions = maintain_subscriptions(
        spark, tables.root, subscriptions_path or table_path(spark, source_dir, "subscriptions"), tables.buckets,
        options.get("max_files_per_trigger"),
    )
    t = SourceTables(spark, source_dir)
    nightly = tables.nightly_revenue(portfolio.hotels_with_city(t.hotels, t.clusters, t.cities))
    live = portfolio.live_hotels(t.hotels, t.clusters, t.cities, tables.params)
    output = os.path.join(tables.root, "output", "daily_take")
    days = revenue.subscription_days(subscriptions, live, nightly, tables.params)
    revenue.daily_take(spark, days, tables.params).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)
