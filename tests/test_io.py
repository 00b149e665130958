"""Round trips through CSV, spreadsheet exports, JDBC and published partitions."""

import csv
import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from staylens import jobs
from staylens.config import ReportParams
from staylens.schemas import schema_of
from staylens.sources import publish
from staylens.sources.handover import read_handover_csv, write_handover_csv
from staylens.sources.jdbc import read_jdbc_query, read_jdbc_table
from staylens.sources.sheet import read_sheet_export
from staylens.sources.tables import parameterized_query, read_table
from staylens.sources.validate import SchemaMismatch, conform
from tests.golden import HOTELS


def test_handover_csv_round_trip_keeps_awkward_names(spark, scratch):
    rows = [
        (None, 3, 1), ("Tanekor ", 1, 1), (" Lead", 2, 2), ("Ålesund", 4, 0), ('Quote "q"', 1, 1),
        ("comma, city", 2, 1), ("two\nlines", 5, 5), ("", 1, 1),
    ]
    df = spark.createDataFrame(rows, jobs.ELIGIBILITY_SCHEMA)
    path = os.path.join(scratch, "eligibility")
    write_handover_csv(df, path)
    write_handover_csv(df, path)  # a rerun replaces the file
    back = read_handover_csv(spark, path, jobs.ELIGIBILITY_SCHEMA)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert text.startswith("city_name,total_eligible,total_c3_smart\n") and "\nNA,3,1" in text


def test_sheet_export_rows_are_numbered_per_file(spark, scratch):
    folder = os.path.join(scratch, "sheet")
    os.makedirs(folder)
    # made-up sheet exports
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write('property_code,note,flag\ncode,remarks,flag\nP1,"long\nnote",0\n P2 ,,1\n')
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write("property_code,note,flag\ncode,remarks,flag\nP9,x,0\n")
    expected = sorted([
        (1, "code", "remarks", "flag"), (2, "P1", "long\nnote", "0"), (3, " P2 ", None, "1"),
        (1, "code", "remarks", "flag"), (2, "P9", "x", "0"),
    ])
    # both files packed into one read task, then each file in its own task
    for max_bytes in ("128MB", "1"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", max_bytes)
        try:
            got = sorted(tuple(r) for r in read_sheet_export(spark, folder).collect())
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert got == expected


def test_sheet_records_span_lines_and_blocks(spark, scratch):
    # made-up notes with line breaks, quotes and commas, cut into blocks inside of records
    rows = [(f"P{i}", "\n".join(f'say "{i}",' for _ in range(i % 7)) or None, str(i % 2)) for i in range(300)]
    rows[5] = ("P5", '"', None)
    with open(os.path.join(scratch, "property_sheet.csv"), "w", newline="") as f:
        writer = csv.writer(f, lineterminator="\r\n")
        writer.writerows([("property_code", "note", "flag"), *rows])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        sheet = read_sheet_export(spark, scratch)
        assert spark.read.text(scratch).rdd.getNumPartitions() > 5
        assert sorted(map(tuple, sheet.collect())) == [(i, *row) for i, row in enumerate(rows, 1)]
        cleared = jobs.property_sheet_import(spark, scratch)
        assert sorted(map(tuple, cleared.collect())) == [(i, r[0]) for i, r in enumerate(rows, 1) if r[2] == "0" and i > 1]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


@pytest.fixture()
def database(spark, data_root):
    """An embedded database with some of the source tables."""
    url = "jdbc:derby:memory:staylens_io;create=true"
    hotels = spark.createDataFrame(HOTELS, schema_of("hotels"))
    hotels.write.mode("overwrite").option("createTableColumnTypes", "property_code VARCHAR(64), name VARCHAR(256)").jdbc(
        url, "HOTELS", properties=DERBY)
    # most ids lie close together, a few far off
    ids = [(i,) for i in [*range(1000, 1900), *range(10**9, 10**9 + 100)]]
    spark.createDataFrame([*ids, (None,)], "id long").selectExpr("id", "id % 7 as status").write.mode("overwrite").jdbc(
        url, "NUMBERS", properties=DERBY)
    for table in ("bookings", "subscriptions"):
        # this database takes no nulls in columns of text
        read_table(spark, os.path.join(data_root, "odd"), table).where("status IS NOT NULL").limit(500).write.mode("overwrite").option(
            "createTableColumnTypes", "status VARCHAR(64)" if table == "subscriptions" else "status INT"
        ).jdbc(url, table, properties=DERBY)
    return url


def test_database_tables_are_read_in_even_slices(spark, database):
    df = read_jdbc_table(spark, database, "HOTELS", DERBY, "id", 3, declared="hotels")
    assert df.schema == schema_of("hotels")
    assert sorted(tuple(r) for r in df.collect()) == sorted(HOTELS)
    numbers = read_jdbc_table(spark, database, "NUMBERS", DERBY, "id", 5)
    sizes = numbers.groupBy(F.spark_partition_id()).count().collect()
    assert numbers.count() == 1001 and len({r[0] for r in numbers.collect()}) == 1001
    # the close ids share one range of the histogram
    assert sorted(r[1] for r in sizes) == [100, 901]
    near = read_jdbc_table(spark, database, '(SELECT "id" FROM NUMBERS WHERE "id" < 5000)', DERBY, "id", 5)
    assert sorted(r[1] for r in near.groupBy(F.spark_partition_id()).count().collect()) == pytest.approx([180] * 5, abs=2)
    none = read_jdbc_table(spark, database, '(SELECT "id" FROM NUMBERS WHERE "id" < 5)', DERBY, "id", 5)
    assert none.count() == 0


def test_a_query_runs_at_the_database(spark, database):
    df = read_jdbc_query(spark, database, 'SELECT "status", COUNT(*) AS n FROM NUMBERS WHERE "id" < 1014 GROUP BY "status"', DERBY)
    assert sorted(tuple(r) for r in df.collect()) == [(i, 2) for i in range(7)]


def test_snapshot_takes_tables_from_databases_and_the_rest_from_the_folder(spark, database, data_root, scratch):
    source = os.path.join(data_root, "odd")
    counts = jobs.source_snapshot(spark, source, scratch, {database: ("bookings", "subscriptions")}, DERBY)
    counts = {r[0]: r[1] for r in counts.collect()}
    assert len(counts) == 12 and counts["bookings"] == 500 and counts["subscriptions"] > 0 and counts["hotels"] == read_table(spark, source, "hotels").count()
    copied = spark.read.parquet(f"{scratch}/bookings")
    assert copied.schema.simpleString() == schema_of("bookings").simpleString()
    assert copied.join(read_table(spark, source, "bookings"), ["id", "updated_at", "created_at", "amount"]).count() >= 400


def test_missing_or_mistyped_column_fails(spark):
    ok = spark.createDataFrame([(1, "a")], "id bigint, name string")
    assert conform(ok, schema_of("hubs"), "hubs").count() == 1
    with pytest.raises(SchemaMismatch):
        conform(spark.createDataFrame([(1,)], "id bigint"), schema_of("hubs"), "hubs")
    with pytest.raises(SchemaMismatch):
        conform(spark.createDataFrame([("1", "a")], "id string, name string"), schema_of("hubs"), "hubs")
    narrow = spark.createDataFrame([(1, "a")], "id int, name string")
    assert conform(narrow, schema_of("hubs"), "hubs", widened=True).schema == schema_of("hubs")
    with pytest.raises(SchemaMismatch):
        conform(narrow, schema_of("hubs"), "hubs")


def test_a_query_fails_on_a_table_without_a_declared_column(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    for name in ("clusters", "cities"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    spark.read.parquet(f"{src}/hotels.parquet").drop("status").write.parquet(f"{scratch}/hotels.parquet")
    with pytest.raises(SchemaMismatch, match="status is missing"):
        jobs.live_hotels(spark, scratch)


def test_snapshot_counts_every_row_and_reruns_identically(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    first = {r[0]: r[1] for r in jobs.source_snapshot(spark, src, out_dir=scratch).collect()}
    second = {r[0]: r[1] for r in jobs.source_snapshot(spark, src, out_dir=scratch).collect()}
    assert first == second and len(first) == 12
    assert first["bookings"] == spark.read.parquet(f"{src}/bookings.parquet").count()
    copied = spark.read.parquet(os.path.join(scratch, "offers"))
    assert sorted(copied.collect(), key=str) == sorted(read_table(spark, src, "offers").collect(), key=str)


def test_publishing_a_date_twice_replaces_only_that_date(spark, scratch):
    day1, day2 = dt.date(2018, 9, 29), dt.date(2018, 9, 30)
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(2, "y"), (3, "z")], "k int, v string")
    publish.publish(a, scratch, "t", day1)
    publish.publish(b, scratch, "t", day2)
    publish.publish(b, scratch, "t", day2)
    assert publish.published_dates(spark, scratch, "t") == [day1, day2]
    assert sorted(tuple(r) for r in publish.read_published(spark, scratch, "t", day1).collect()) == [(1, "x")]
    assert publish.read_published(spark, scratch, "t", day2).count() == 2


def test_report_publish_is_idempotent(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    one = jobs.boost_report_publish(spark, src, out_dir=scratch).collect()
    listing = sorted(os.listdir(scratch))
    two = jobs.boost_report_publish(spark, src, out_dir=scratch).collect()
    assert one == two and sorted(os.listdir(scratch)) == listing
    assert publish.read_published(spark, scratch, "city_scorecard").select("as_of").distinct().count() == 1


def test_history_restart_completes_missing_dates_only(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    first, last = dt.date(2018, 7, 1), dt.date(2018, 7, 20)
    full = sorted(tuple(r) for r in jobs.report_history(
        spark, src, first, last, out_dir=os.path.join(scratch, "full")).collect())
    # a run that stopped after publishing the first ten dates
    partial_root = os.path.join(scratch, "partial")
    jobs.report_history(spark, src, first, dt.date(2018, 7, 10), out_dir=partial_root)
    dates = glob.glob(os.path.join(partial_root, "report_history", "*", "as_of=*"))
    assert len(dates) == 10
    stamp = {d: os.path.getmtime(d) for d in dates}
    resumed = sorted(tuple(r) for r in jobs.report_history(spark, src, first, last, out_dir=partial_root).collect())
    assert resumed == full and len(full) == 20
    for d, t in stamp.items():
        assert os.path.getmtime(d) == t


def test_history_with_other_parameters_is_computed_afresh(spark, data_root, scratch):
    src, day = os.path.join(data_root, "sf0.001"), dt.date(2018, 8, 10)
    later = ReportParams(start=dt.date(2018, 8, 1))
    jobs.report_history(spark, src, day, day, out_dir=scratch)
    kept = jobs.report_history(spark, src, day, day, later, out_dir=scratch).collect()
    fresh = jobs.report_history(spark, src, day, day, later, out_dir=os.path.join(scratch, "fresh")).collect()
    assert kept == fresh


def test_an_empty_rerun_clears_its_date(spark, scratch):
    day = dt.date(2018, 9, 30)
    rows = spark.createDataFrame([(1, "x")], "k int, v string")
    publish.publish(rows, scratch, "t", day)
    publish.publish(rows.where("k > 1"), scratch, "t", day)
    assert publish.read_published(spark, scratch, "t", day).collect() == []


def test_delivery_report_before_any_attributed_revenue_is_empty(spark, data_root, scratch):
    early = ReportParams(start=dt.date(2016, 12, 1), as_of=dt.date(2017, 1, 1))
    assert jobs.delivery_report(spark, os.path.join(data_root, "sf0.001"), early, out_dir=scratch).collect() == []


def test_history_matches_single_day_headlines(spark, data_root, scratch):
    from staylens.plans.programme import Programme
    from staylens.sources.tables import SourceTables
    src = os.path.join(data_root, "sf0.001")
    hist = {r["as_of"]: r for r in jobs.report_history(
        spark, src, dt.date(2018, 8, 1), dt.date(2018, 8, 3), out_dir=scratch).collect()}
    for day, row in hist.items():
        (h,) = Programme(spark, SourceTables(spark, src), ReportParams(as_of=day)).report_headline.collect()
        assert h["live_count"] == row["live_count"] and h["subject"] == row["subject"]
        assert h["total_take"] == pytest.approx(row["total_take"])


def test_quarantine_splits_every_booking_once(spark, data_root, scratch):
    src = os.path.join(data_root, "odd")
    q = jobs.bookings_quarantine(spark, src, out_dir=scratch)
    clean = spark.read.parquet(os.path.join(scratch, "bookings_clean"))
    current = jobs.bookings_current(spark, src)
    assert q.count() + clean.count() == current.count()
    assert q.join(clean, "id").count() == 0
    assert clean.select("id").union(q.select("id")).distinct().count() == current.count()
    assert set(r[0] for r in q.select("reason").distinct().collect()) <= {
        "missing_hotel", "unknown_hotel", "missing_dates", "reversed_stay", "missing_amount"}
    # the split needs only the hotels that don't exist
    hotels = spark.read.parquet(f"{src}/hotels.parquet").selectExpr("id AS hotel_id")
    named = current.where("hotel_id IS NOT NULL").select("hotel_id")
    unknown = spark.read.parquet(os.path.join(scratch, "unknown_hotels"))
    assert sorted(unknown.collect()) == sorted(named.subtract(hotels).collect()) != []


def test_parameterized_query_binds_dates_and_lists(spark, data_root):
    source = os.path.join(data_root, "odd")
    day = dt.date(2018, 7, 15)
    sql = (
        "SELECT hotel_id, count(*) AS stays FROM bookings "
        "WHERE status IN (:confirmed, :checked_out) AND checkin <= :day AND checkout > :day "
        "GROUP BY hotel_id"
    )
    got = parameterized_query(spark, source, sql, {"confirmed": 1, "checked_out": 2, "day": day})
    from pyspark.sql import functions as F

    b = read_table(spark, source, "bookings")
    want = (
        b.where(F.col("status").isin(1, 2) & (F.col("checkin") <= F.lit(day)) & (F.col("checkout") > F.lit(day)))
        .groupBy("hotel_id").agg(F.count(F.lit(1)).alias("stays"))
    )
    def key(r):
        return (r.hotel_id is None, r.hotel_id or 0)

    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)
    assert got.count() > 0


def test_shuffle_sizing_only_raises_the_partition_count(spark, data_root, scratch):
    from staylens.session import size_shuffles

    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(key, None)
    current = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert size_shuffles(spark, os.path.join(data_root, "sf0.001")) == current
    assert size_shuffles(spark, os.path.join(scratch, "absent")) == current
    assert spark.conf.get(key, None) == before


def test_shuffle_sizing_raises_the_count_for_a_large_source(spark, data_root, monkeypatch):
    from staylens import session

    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    monkeypatch.setattr(session, "TARGET_PARTITION_BYTES", 1024)
    try:
        raised = session.size_shuffles(spark, os.path.join(data_root, "sf0.001"))
        assert raised > int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert spark.conf.get(key) == str(raised)
    finally:
        spark.conf.unset(key)
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
