"""Sales leads over offers, enrolments and bookings made up for the test."""

import datetime as dt
import os
import random

import pytest

from staylens import jobs
from staylens.config import DEFAULT_PARAMS
from staylens.plans.leads import arrivals, enrolment_leads, lead_errors, lead_features

AS_OF = DEFAULT_PARAMS.as_of


def at(day, hour=6):
    return dt.datetime.combine(AS_OF + dt.timedelta(day), dt.time(hour), dt.timezone.utc)


def frames(spark, offers, subs, bookings):
    offers = spark.createDataFrame(offers, "hotel_id long, computed_at timestamp")
    subs = spark.createDataFrame(subs, "hotel_id long, end_date date, created_at timestamp")
    return offers, subs, arrivals(spark.createDataFrame(bookings, "id long, hotel_id long, updated_at timestamp"))


@pytest.fixture(scope="module")
def made():
    """Hotels that mostly enrol within days of an offer, over half a year."""
    rng = random.Random(8)
    offers, subs, bookings = [], [], []
    for hotel in range(300):
        day = rng.randrange(-170, 40)
        offers.append((hotel, at(day)))
        if rng.random() < 0.5:
            subs.append((hotel, (at(day) + dt.timedelta(rng.randrange(20, 40))).date(), at(day + rng.randrange(1, 9))))
        bookings += [(1000 * hotel + n, hotel, at(rng.randrange(-170, 40))) for n in range(5)]
    return offers, subs, bookings


def test_leads_have_an_offer_and_no_running_subscription(spark):
    day = lambda n: AS_OF + dt.timedelta(n)
    live = spark.range(1, 9).withColumnRenamed("id", "hotel_id")
    offers = [(h, at(-3)) for h in (1, 2, 3, 4, 5, 99)] + [(6, at(0, 18)), (6, at(0, 19)), (7, at(1)), (1, at(-40))]
    subs = [(2, day(1), at(-9)), (3, day(0), at(-9)), (4, None, at(-9)), (5, day(9), at(0, 19)), (5, day(60), at(30))]
    tables = frames(spark, offers, subs, [(1, 1, at(-2)), (1, 1, at(5)), (2, 1, at(3)), (3, None, at(-1))])
    found = {r["hotel_id"]: r for r in lead_features(live, *tables, [AS_OF]).collect()}
    # 18:30 UTC begins the next local day: hotel 6's offer of 18:00 is known, hotel 5's enrolment of 19:00 isn't
    assert set(found) == {1, 3, 4, 5, 6} and {h for h, r in found.items() if r["enrols"]} == {5}
    assert found[1]["f_bookings"] == found[3]["f_enrolments"] == found[1]["f_offers"] == pytest.approx(0.6931, abs=1e-4)
    assert found[5]["f_enrolments"] == found[5]["f_last_enrolment"] == 0


def test_later_rows_change_nothing_and_likely_hotels_come_first(spark, made):
    live = spark.range(300).withColumnRenamed("id", "hotel_id")
    known = [[row for row in rows if row[-1] <= at(0)] for rows in made]
    now = {r["hotel_id"]: r["probability"] for r in enrolment_leads(live, *frames(spark, *known)).collect()}
    later = {r["hotel_id"]: r["probability"] for r in enrolment_leads(live, *frames(spark, *made)).collect()}
    assert now == pytest.approx(later) and all(0 <= p <= 1 for p in now.values())
    soon = {hotel for hotel, _, created in made[1] if created > at(0)} & set(now)
    others = set(now) - soon
    assert soon and sum(now[a] > now[b] for a in soon for b in others) > 0.5 * len(soon) * len(others)
    for row in lead_errors(live, *frames(spark, *made)).collect():
        assert row["leads"] > row["enrolled"] > 0 and row["error"] < row["constant_error"]


def test_nothing_to_learn_gives_one_probability(spark):
    live = spark.range(5).withColumnRenamed("id", "hotel_id")
    offers, subs, arrived = frames(spark, [(1, at(-1)), (2, at(-80))], [(4, None, at(-1))], [(1, 1, at(-1))])
    assert {(r["hotel_id"], r["probability"]) for r in enrolment_leads(live, offers, subs, arrived).collect()} == {
        (1, 0.5 / 7), (2, 0.5 / 7)  # hotel 2 was a lead on all six dates learned from
    }
    assert enrolment_leads(live, offers.limit(0), subs.limit(0), arrived.limit(0)).collect() == []


def test_leads_over_tables_with_nulls_and_repeated_rows(spark, data_root):
    rows = jobs.enrolment_leads(spark, os.path.join(data_root, "odd")).collect()
    assert len({r["hotel_id"] for r in rows}) == len(rows) > 0
    assert all(r["probability"] is not None and 0 <= r["probability"] <= 1 for r in rows)
