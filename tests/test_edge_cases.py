"""Edge cases of the report's NULL, interval, matching and labelling rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staylens.config import ReportParams
from staylens.plans import delivery
from staylens.plans.programme import Programme
from tests.golden import PARAMS, SHEET, SUBSCRIPTIONS, frames, ts

D = dt.date


def test_null_percentage_blanks_the_day_and_total(spark):
    subs = SUBSCRIPTIONS + [(6, 4, D(2018, 7, 3), D(2018, 7, 3), None, "active", ts("2018-06-01 00:00:00"))]
    p = Programme(spark, frames(spark, subscriptions=subs), PARAMS)
    takes = {r["day"]: r["take_incr"] for r in p.daily_take.collect()}
    assert takes[3] is None and takes[1] == pytest.approx(100.0)
    (h,) = p.report_headline.collect()
    assert h["total_take"] is None and h["subject"].endswith("[Rs. NA Lacs Take]")


def test_reversed_or_open_interval_yields_no_days(spark):
    subs = [
        (1, 1, D(2018, 7, 4), D(2018, 7, 1), Decimal("10.00"), "active", ts("2018-06-01 00:00:00")),
        (2, 1, None, D(2018, 7, 3), Decimal("10.00"), "active", ts("2018-06-01 00:00:00")),
        (3, 4, D(2018, 7, 2), None, Decimal("10.00"), "active", ts("2018-06-01 00:00:00")),
    ]
    p = Programme(spark, frames(spark, subscriptions=subs), PARAMS)
    assert p.subscription_days.count() == 0
    assert [r["n"] for r in p.daily_take.orderBy("day").collect()] == [0, 0, 0, 0]
    assert [r["take_incr"] for r in p.daily_take.collect()] == [0.0] * 4


def test_floating_rate_matches_its_percentage(spark):
    offers = [(4, 0.1 + 0.2, "3500", "100")]
    subs = [(3, 4, D(2018, 7, 2), D(2018, 7, 4), Decimal("30.00"), "active", ts("2018-06-01 00:00:00"))]
    p = Programme(spark, frames(spark, offers=offers, subscriptions=subs), PARAMS)
    assert [r["subscription_id"] for r in p.matched_offers.collect()] == [3]


def test_labels_at_the_thresholds(spark):
    pct = spark.createDataFrame([(85.0,), (85.0000001,), (100.0,), (100.0000001,), (None,),
                                 (float("inf"),), (float("-inf"),)], "p double")
    got = [r[0] for r in pct.select(delivery.delivery_status(F.col("p"))).collect()]
    assert got == ["under delivered", "atleast 85% delivered", "under delivered", "overdelivered", None,
                   "overdelivered", "under delivered"]


def test_zero_promise_and_zero_revenue_has_no_status(spark):
    matched = spark.createDataFrame(
        [(1, 1, "Alpha", D(2018, 7, 1), D(2018, 7, 4), 0.1, 0.0, 10.0)],
        "subscription_id bigint, hotel_id bigint, city_name string, start_date date, end_date date, "
        "take_rate_increase double, current_revenue double, revenue_delta double",
    )
    attributed = spark.createDataFrame([(1, 1, 0.0)], "subscription_id bigint, hotel_id bigint, rev double")
    analysis = delivery.delivery_analysis(matched, attributed, PARAMS)
    (r,) = analysis.collect()
    assert r["percent_delivered"] is None and r["delivery_status"] is None
    assert delivery.delivery_summary(analysis).count() == 0


def test_no_active_subscription_gives_empty_analysis(spark):
    subs = [(s[0], s[1], s[2], s[3], s[4], "expired", s[6]) for s in SUBSCRIPTIONS]
    p = Programme(spark, frames(spark, subscriptions=subs), PARAMS)
    assert p.delivery_analysis.count() == 0 and p.delivery_summary.count() == 0
    (h,) = p.report_headline.collect()
    # subscription days use subscriptions of every status, so the headline is unchanged
    assert h["live_count"] == 4


def test_single_status_gives_it_and_total(spark):
    matched = spark.createDataFrame(
        [(1, 1, "Alpha", D(2018, 7, 1), D(2018, 7, 4), 0.1, 700.0, 0.0)],
        "subscription_id bigint, hotel_id bigint, city_name string, start_date date, end_date date, "
        "take_rate_increase double, current_revenue double, revenue_delta double",
    )
    attributed = spark.createDataFrame([(1, 1, 3000.0)], "subscription_id bigint, hotel_id bigint, rev double")
    summary = delivery.delivery_summary(delivery.delivery_analysis(matched, attributed, PARAMS))
    assert sorted(tuple(r) for r in summary.collect()) == [("Total", 1), ("overdelivered", 1)]


def test_first_sheet_row_is_skipped_even_when_it_looks_like_data(spark):
    sheet = [(1, "P1", "", "0")] + SHEET[1:]
    sheet = [r for r in sheet if r[0] != 2]
    p = Programme(spark, frames(spark, property_sheet=sheet), PARAMS)
    assert "P1" not in {r["property_code"] for r in p.cleared_sheet.collect()}


def test_cleared_flag_is_exact_text(spark):
    sheet = [(1, "code", "note", "flag"), (2, "P1", "", " 0"), (3, "P4", "", "0.0"), (4, "P8", "", "O"),
             (5, "P3", "", "0")]
    p = Programme(spark, frames(spark, property_sheet=sheet), PARAMS)
    assert [r["property_code"] for r in p.cleared_sheet.collect()] == ["P3"]


def test_latest_version_wins_whatever_the_order(spark):
    from tests.golden import booking_rows
    base = booking_rows()
    older = [r[:7] + (3,) + r[8:10] + (ts("2018-07-01 00:00:00"),) for r in base]  # cancelled, older
    p1 = Programme(spark, frames(spark, bookings=older + base), PARAMS)
    p2 = Programme(spark, frames(spark, bookings=base + older + base), PARAMS)
    a = sorted(tuple(r) for r in p1.nightly_revenue.collect())
    b = sorted(tuple(r) for r in p2.nightly_revenue.collect())
    assert a == b and len(a) > 0


def test_day_without_subscriptions_is_a_zero_row(spark):
    subs = [(1, 1, D(2018, 7, 3), D(2018, 7, 4), Decimal("10.00"), "active", ts("2018-06-01 00:00:00"))]
    p = Programme(spark, frames(spark, subscriptions=subs), ReportParams(start=D(2018, 7, 1), as_of=D(2018, 7, 4)))
    got = {r["day"]: (r["n"], r["take_incr"]) for r in p.daily_take.collect()}
    assert got[1] == (0, 0.0) and got[2] == (0, 0.0) and got[3][0] == 1
