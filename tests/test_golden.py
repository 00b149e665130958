"""The hand-computed portfolio gives the values worked out by hand."""

import pytest

from staylens.plans.programme import Programme
from tests.golden import PARAMS, frames


@pytest.fixture(scope="module")
def report(spark):
    return Programme(spark, frames(spark), PARAMS)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_categories(report):
    assert rows(report.hotel_categories, "hotel_id", "hotel_cat") == sorted(
        [(1, "Smart"), (2, "OTH"), (3, "Frontier"), (4, "Smart"), (5, "Flagship"), (6, "Marketplace"),
         (8, "Smart")], key=str)


def test_segments_remove_frontier_from_others(report):
    segs = rows(report.hotel_segments, "hotel_id", "segment")
    assert (3, "Frontier") in segs and not any(h == 3 and s != "Frontier" for h, s in segs)
    assert (2, "OTH") in segs and (2, "Flagship") in segs


def test_city_eligibility(report):
    assert rows(report.city_eligibility, "city_name", "total_eligible", "total_c3_smart") == sorted(
        [("Alpha", 3, 1), ("Beta", 1, 1), ("Gamma", 1, 1)], key=str)


def test_daily_take(report):
    got = rows(report.daily_take, "day", "n", "take_incr")
    assert got == [(1, 2, pytest.approx(100.0)), (2, 2, pytest.approx(270.0)),
                   (3, 2, pytest.approx(325.0)), (4, 3, pytest.approx(175.0))]


def test_city_participation(report):
    got = {r["city_name"]: (r["n"], r["rev"]) for r in report.city_participation.collect()}
    assert got == {"Alpha": (1, pytest.approx(6000.0)), "Beta": (1, pytest.approx(3100.0)),
                   "Gamma": (1, pytest.approx(600.0)), None: (1, pytest.approx(0.0))}


def test_city_scorecard(report):
    got = {r["city_name"]: (r["total_opted"], r["total_eligible"], r["total_c30_smart"], r["total_smart"],
                            round(r["opt_percent"], 2)) for r in report.city_scorecard.collect()}
    assert got == {"Alpha": (1, 3, 1, 2, 33.33), "Beta": (1, 1, 1, 1, 100.0), "Gamma": (1, 1, 1, 1, 100.0)}


def test_hub_scorecard(report):
    (r,) = report.hub_scorecard.collect()
    assert (r["hub"], r["total_opted"], r["total_eligible"], r["total_c30_smart"], r["total_smart"]) == (
        "North", 2, 4, 2, 3)
    assert r["opt_percent"] == pytest.approx(50.0)


def test_attributed_revenue(report):
    got = {r["subscription_id"]: (r["hotel_id"], r["rev"]) for r in report.attributed_revenue.collect()}
    assert got == {1: (1, pytest.approx(4000.0)), 2: (1, pytest.approx(1000.0)),
                   3: (4, pytest.approx(2000.0)), 5: (8, pytest.approx(600.0))}


def test_delivery_analysis(report):
    got = sorted(
        (r["subscription_id"], round(r["rev"], 2), r["boosted_days"], round(r["percent_delivered"], 2),
         r["delivery_status"])
        for r in report.delivery_analysis.collect()
    )
    assert got == [
        (1, 1000.0, 3, 22.22, "under delivered"),
        (1, 4000.0, 3, 88.89, "atleast 85% delivered"),
        (2, 1000.0, 1, 90.91, "atleast 85% delivered"),
        (2, 4000.0, 1, 363.64, "overdelivered"),
        (3, 2000.0, 2, 100.0, "under delivered"),
        (5, 600.0, 0, float("inf"), "overdelivered"),
    ]


def test_delivery_summary(report):
    assert rows(report.delivery_summary, "delivery_status", "number") == sorted(
        [("atleast 85% delivered", 2), ("overdelivered", 2), ("under delivered", 2), ("Total", 6)], key=str)


def test_headline(report):
    (r,) = report.report_headline.collect()
    assert r["live_count"] == 4 and r["total_take"] == pytest.approx(870.0)
    assert r["subject"] == "[Jul-04] Boost Visibility [4 live][Rs. 0.01 Lacs Take]"
