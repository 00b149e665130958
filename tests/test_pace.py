"""What was known when: hand-computed booking pace, and statements that stay as issued."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from staylens import jobs
from staylens.config import DEFAULT_PARAMS
from staylens.sources.tables import read_table
from tests.frames import assert_same_rows, spark_rows

D = dt.date


def at(day, hour=6):
    return dt.datetime(2018, day // 100, day % 100, hour)


def test_the_latest_pace_is_the_revenue_history(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    pace = jobs.booking_pace(spark, source, out_dir=scratch)
    last = pace.groupBy("hotel_id", "date").agg(F.max_by(F.struct("bookings", "rev"), "known_on").alias("last"))
    history = jobs.hotel_daily_revenue_history(spark, source, out_dir=scratch)
    assert_same_rows(spark_rows(last.where("last.bookings > 0").select("hotel_id", "date", "last.rev")), spark_rows(history))


def test_issued_statements_stay_and_later_ones_correct_them(spark, data_root, scratch):
    source = os.path.join(data_root, "odd")
    early = DEFAULT_PARAMS.with_as_of(D(2018, 8, 31))
    issued = spark_rows(jobs.take_statements(spark, source, early, out_dir=f"{scratch}/out"))
    assert {row[0] for row in issued} == {D(2018, 7, 1), D(2018, 8, 1)}
    # the same tables, but every price doubled since: as if the changes had reached the log late
    for name in ("subscriptions", "hotels", "clusters", "cities"):
        read_table(spark, source, name).write.parquet(f"{scratch}/later/{name}.parquet")
    double = {c: (F.col(c) * 2).cast("decimal(12,2)") for c in ("selling_amount", "amount", "discount")}
    read_table(spark, source, "bookings").withColumns(double).write.parquet(f"{scratch}/later/bookings.parquet")
    later = jobs.take_statements(spark, f"{scratch}/later", out_dir=f"{scratch}/out").collect()
    assert_same_rows([tuple(r) for r in later if r["statement_month"] < D(2018, 9, 1)], issued)
    due, take = {}, {}
    for r in later:
        key = r["subscription_id"], r["service_month"]
        due[key] = due.get(key, 0) + (r["due"] or 0)
        if r["statement_month"] == D(2018, 9, 1):
            take[key] = r["take"] or 0
    assert take and all(abs(due[key] - take[key]) < 1e-6 for key in due)
