"""Streaming jobs equal their batch counterparts, across stops and replays."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staylens import jobs, session
from staylens.config import DEFAULT_PARAMS
from staylens.plans.programme import Programme
from staylens.sources.tables import SourceTables
from staylens.streaming import bookings as streams
from staylens.streaming.state import STAGED_MARKER, touch
from tests.frames import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def change_files(spark, data_root, tmp_path_factory):
    """The odd change log cut into eight files, newest versions first."""
    src = os.path.join(data_root, "odd")
    folder = str(tmp_path_factory.mktemp("changes"))
    log = spark.read.parquet(f"{src}/bookings.parquet")
    ordered = log.withColumn("_part", F.pmod(F.xxhash64("id", "updated_at"), F.lit(8)))
    # later parts carry older versions: late arrivals must not overwrite newer ones
    newest_first = Window.partitionBy("id").orderBy(F.col("updated_at").desc())
    ranked = ordered.withColumn("_late", F.dense_rank().over(newest_first))
    for i in range(8):
        part = ranked.where(((F.col("_part") + F.col("_late")) % 8) == i).drop("_part", "_late")
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"p{i}"))
        for f in os.listdir(os.path.join(folder, f"p{i}")):
            if f.endswith(".parquet"):
                shutil.move(os.path.join(folder, f"p{i}", f), os.path.join(folder, f"changes-{i}.parquet"))
        shutil.rmtree(os.path.join(folder, f"p{i}"))
    return src, folder


def _stage_files(folder, target, names):
    os.makedirs(target, exist_ok=True)
    for n in names:
        shutil.copy(os.path.join(folder, n), os.path.join(target, n))


def test_change_stream_survives_a_stop(spark, change_files, scratch):
    src, folder = change_files
    names = sorted(os.listdir(folder))
    incoming = os.path.join(scratch, "incoming")
    work = os.path.join(scratch, "work")
    _stage_files(folder, incoming, names[:3])
    streams.bookings_change_stream(spark, src, work_dir=work, bookings_path=incoming, max_files_per_trigger=1)
    _stage_files(folder, incoming, names[3:])
    final = streams.bookings_change_stream(spark, src, work_dir=work, bookings_path=incoming, max_files_per_trigger=2)
    assert_same_rows(spark_rows(final), spark_rows(Programme(spark, SourceTables(spark, src)).bookings_current), "current")


def test_nightly_revenue_stream_equals_batch(spark, change_files, scratch):
    src, folder = change_files
    final = streams.nightly_revenue_stream(spark, src, work_dir=scratch, bookings_path=folder, max_files_per_trigger=3)
    assert_same_rows(spark_rows(final), spark_rows(jobs.nightly_revenue(spark, src)), "nightly")


def test_a_later_report_date_finds_its_nights(spark, change_files, scratch):
    src, folder = change_files
    for day in (dt.date(2018, 8, 31), dt.date(2018, 9, 30)):
        params = DEFAULT_PARAMS.with_as_of(day)
        final = streams.nightly_revenue_stream(spark, src, work_dir=scratch, bookings_path=folder, params=params)
        batch = Programme(spark, SourceTables(spark, src), params).nightly_revenue
        assert_same_rows(spark_rows(final), spark_rows(batch), f"nightly to {day}")


def test_arrivals_count_each_booking_once(spark, change_files, scratch):
    src, folder = change_files
    final = streams.booking_arrivals_stream(spark, src, work_dir=scratch, bookings_path=folder, max_files_per_trigger=4)
    current = jobs.bookings_enriched(spark, src)
    expected = current.groupBy("booked_on", "source").agg(
        F.count("id").alias("bookings"), F.count_if(F.col("status") == 3).alias("cancelled"))
    assert_same_rows(spark_rows(final), spark_rows(expected), "arrivals")


def test_daily_take_stream_equals_batch(spark, change_files, scratch):
    src, folder = change_files
    final = streams.daily_take_stream(spark, src, work_dir=scratch, bookings_path=folder, max_files_per_trigger=4)
    assert_same_rows(spark_rows(final), spark_rows(jobs.daily_take(spark, src)), "daily")


def test_a_later_report_date_is_published_without_new_rows(spark, change_files, scratch):
    src, folder = change_files
    for day in (dt.date(2018, 8, 31), dt.date(2018, 9, 30)):
        params = DEFAULT_PARAMS.with_as_of(day)
        final = streams.daily_take_stream(spark, src, work_dir=scratch, bookings_path=folder, params=params)
        batch = Programme(spark, SourceTables(spark, src), params).daily_take
        assert_same_rows(spark_rows(final), spark_rows(batch), f"daily to {day}")


def test_replayed_batches_and_late_old_versions_change_nothing(spark, change_files, scratch):
    src, folder = change_files
    names = sorted(os.listdir(folder))
    tables = streams.BookingTables(spark, scratch, buckets=4)
    batches = [spark.read.parquet(os.path.join(folder, n)) for n in names]
    hotel_ids = Programme(spark, SourceTables(spark, src)).geo_hotels
    for i, b in enumerate(batches[:-1]):
        tables.upsert(b, i)
        if i == 3:
            tables.nightly_revenue(hotel_ids).count()  # follows half-way, then catches up with several batches
    last = len(batches) - 1
    # a crash after staging the last batch: staged but not applied
    staging = tables.protocol.staging_dir(last)
    tables.stage(batches[last], last, os.path.join(staging, "bookings"))
    touch(spark, os.path.join(staging, STAGED_MARKER))
    assert tables.protocol.staged() == [last]
    tables.upsert(batches[last], last)
    once = spark_rows(tables.nightly_revenue(hotel_ids))
    assert_same_rows(once, spark_rows(jobs.nightly_revenue(spark, src)), "nightly")
    # the same batch again, under its old number and as a new one, and then an old version
    tables.upsert(batches[last], last)
    tables.upsert(batches[last], last + 1)
    tables.upsert(batches[0].withColumn("updated_at", F.expr("updated_at - interval 9 years")).withColumn("status", F.lit(3)), last + 2)
    assert spark.read.parquet(tables._feed(last + 2)).join(batches[last], "id").isEmpty()
    assert_same_rows(spark_rows(tables.nightly_revenue(hotel_ids)), once, "again")
    merged = Programme(spark, SourceTables(spark, src)).bookings_current
    assert_same_rows(spark_rows(tables.current_bookings()), spark_rows(merged), "current")


def test_a_late_booking_touches_its_own_nights_only(spark, change_files, scratch):
    src, _ = change_files
    log = spark.read.parquet(f"{src}/bookings.parquet")
    tables = streams.BookingTables(spark, scratch, buckets=64)
    tables.upsert(log, 0)
    hotel_ids = log.select("hotel_id").distinct()
    before = set(spark_rows(tables.nightly_revenue(hotel_ids)))
    # a made-up booking of two nights
    late = log.where("hotel_id IS NOT NULL").limit(1).selectExpr(
        "999999999L as id", "hotel_id", "date'2018-08-10' as checkin", "date'2018-08-12' as checkout", "selling_amount",
        "cast(100 as decimal(12,2)) as amount", "discount", "1 as status", "17 as source", "created_at", "updated_at",
    )
    tables.upsert(late, 1)
    changed = set(spark_rows(tables.nightly_revenue(hotel_ids))) ^ before
    assert {row[1] for row in changed} == {dt.date(2018, 8, 10), dt.date(2018, 8, 11)}
    assert len({row[0] for row in changed}) == 1


def test_state_reopened_with_another_bucket_count_is_refused(spark, scratch):
    streams.BookingTables(spark, scratch, buckets=4)
    streams.BookingTables(spark, scratch, buckets=4)  # same count: fine
    with pytest.raises(ValueError, match="created with 4 buckets"):
        streams.BookingTables(spark, scratch, buckets=8)


def test_state_bucket_count_is_sized_once_and_then_kept(spark, scratch):
    change_log = os.path.join(scratch, "log")
    os.makedirs(change_log)
    root = os.path.join(scratch, "job")
    assert streams.state_buckets(spark, root, change_log, None) == streams.MIN_BUCKETS
    # a made-up change log: a sparse file of 17 buckets' worth of zeros (no disk space used)
    with open(os.path.join(change_log, "part.bin"), "wb") as f:
        f.truncate(17 * streams.STATE_BUCKET_BYTES)
    assert streams.state_buckets(spark, root, change_log, None) == 17
    assert streams.state_buckets(spark, root, change_log, 5) == 5
    streams.BookingTables(spark, root, buckets=7)
    assert streams.state_buckets(spark, root, change_log, None) == 7


def _parquet_files(folder):
    return [os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]


def test_first_bookings_are_written_once(spark, change_files, scratch):
    src, _ = change_files
    tables = streams.BookingTables(spark, scratch, buckets=4)
    tables.upsert(spark.read.parquet(f"{src}/bookings.parquet"), 0)
    assert _parquet_files(scratch) == _parquet_files(tables.bookings.path) != []


def test_no_task_writes_a_whole_bucket(spark, change_files, scratch):
    src, _ = change_files
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        tables = streams.BookingTables(spark, scratch, buckets=1)
        tables.upsert(spark.read.parquet(f"{src}/bookings.parquet"), 0)
        tables.nightly_revenue(spark.read.parquet(f"{src}/hotels.parquet").selectExpr("id AS hotel_id"))
    finally:
        spark.conf.set(merging, before)
    for name in ("bookings", "nightly"):
        assert len(_parquet_files(os.path.join(scratch, "state", name))) > 1


def _most_tasks(spark, group):
    """Tasks of the widest stage that the job group ran."""
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    return max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)


def test_tasks_that_sum_nights_read_a_limited_share(spark, change_files, scratch, monkeypatch):
    src, _ = change_files
    tables = streams.BookingTables(spark, scratch, buckets=4)
    tables.upsert(spark.read.parquet(f"{src}/bookings.parquet").repartition(4), 0)
    stored = sum(map(os.path.getsize, _parquet_files(tables.bookings.path)))
    monkeypatch.setattr(session, "TASK_BYTES", stored // 40)
    settings = dict(spark.conf.getAll)
    spark.sparkContext.setJobGroup("nights", "sum nights")
    try:
        nightly = tables.nightly_revenue(spark.read.parquet(f"{src}/hotels.parquet").selectExpr("id AS hotel_id"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert _most_tasks(spark, "nights") >= 40
    assert dict(spark.conf.getAll) == settings
    assert not nightly.isEmpty()


def test_smaller_settings_of_the_session_are_kept(spark):
    split, partitions = "spark.sql.files.maxPartitionBytes", "spark.sql.shuffle.partitions"
    before = spark.conf.get(split)
    spark.conf.set(split, "64k")
    try:
        with session.limited_tasks(spark, 10 * session.TASK_BYTES):
            assert session.parse_bytes(spark.conf.get(split)) == 64 * 1024
            assert int(spark.conf.get(partitions)) == 20
        assert spark.conf.get(split) == "64k"
    finally:
        spark.conf.set(split, before)
    assert [session.parse_bytes(x) for x in ("7", "7b", "2k", "3MB", "1g")] == [7, 7, 2048, 3 * 1024**2, 1024**3]
