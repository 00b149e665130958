"""The take outlook over a few rows made up for the test."""

import datetime as dt

import pytest

from staylens.plans.outlook import outlook_accuracy, take_outlook
from staylens.schemas import BOOKING_COLUMNS, schema_of

UTC = dt.timezone.utc


def at(month, day):
    return dt.datetime(2018, month, day, 6, tzinfo=UTC)


def booking(spark, *rows):
    """Rows of (id, checkin, checkout, amount, status, created, updated) for hotel 1."""
    made = [(i, 1, a, b, None, amount, None, status, 17, c, u) for i, a, b, amount, status, c, u in rows]
    return spark.createDataFrame(made, schema_of("bookings")).select(*BOOKING_COLUMNS)


@pytest.fixture(scope="module")
def tables(spark):
    from decimal import Decimal

    d = lambda m, day: dt.date(2018, m, day)
    subs = spark.createDataFrame([
        (1, 1, d(9, 20), d(10, 3), Decimal(20), "ended", at(9, 1)),
        (2, 1, d(10, 1), d(10, 2), Decimal(10), "active", at(10, 2)),  # not known yet on the report date
        (3, 9, d(9, 1), d(10, 9), Decimal(10), "active", at(9, 1)),  # no live hotel
        (4, 1, d(9, 1), None, Decimal(10), "active", at(9, 1)),
    ], schema_of("subscriptions"))
    rows = booking(
        spark,
        (1, d(10, 1), d(10, 3), Decimal(200), 1, at(9, 25), at(9, 25)),
        (1, d(10, 1), d(10, 3), Decimal(200), 3, at(9, 25), at(10, 1)),  # cancelled after the report date
        (2, d(9, 20), d(9, 22), Decimal(560), 2, at(9, 20), at(9, 20)),
        (3, d(10, 2), d(10, 3), Decimal(999), 1, at(10, 1), at(10, 1)),
    )
    hotels = spark.createDataFrame([(1, "Testville")], "hotel_id long, city_name string")
    return subs, rows, hotels, hotels.select("hotel_id")


def test_outlook_counts_what_is_known_and_adds_late_bookings(tables):
    found = {r["date"].isoformat(): r for r in take_outlook(*tables).collect()}
    assert sorted(found) == ["2018-10-01", "2018-10-02", "2018-10-03"]
    assert [found[k]["booked_take"] for k in sorted(found)] == pytest.approx([20, 20, 0])
    assert {r["n"] for r in found.values()} == {1}
    # 560 over 56 days are 10 a night, of which half is booked on the day itself and half a day ahead
    assert [found[k]["forecast_take"] for k in sorted(found)] == pytest.approx([21, 22, 2])


def test_a_missing_percentage_leaves_the_day_unknown(tables):
    subs, *others = tables
    rows = take_outlook(subs.selectExpr(
        "subscription_id", "hotel_id", "start_date", "end_date", "CAST(NULL AS DECIMAL(5,2)) AS revenue_percentage",
        "status", "created_at"), *others).collect()
    assert rows and all(r["booked_take"] is None and r["forecast_take"] is None for r in rows)


def test_accuracy_has_a_row_per_report_date(tables):
    rows = outlook_accuracy(*tables, days_back=(7, 30)).collect()
    assert {r["report_date"].isoformat() for r in rows} == {"2018-09-23", "2018-08-31"}
