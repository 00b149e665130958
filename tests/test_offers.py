"""Learned uplifts on a few enrolments made up for the test."""

import pytest

from staylens.plans.offers import uplift_by_rate

RATE = "CAST(rate_key AS DECIMAL(18, 12)) AS rate_key"


def test_rates_lean_to_the_average_uplift(spark):
    rates = spark.createDataFrame([(0.1,), (0.2,), (0.3,)], "rate_key double").selectExpr(RATE)
    past = spark.createDataFrame(
        [(1, 0.1, 100.0, 150.0), (2, 0.2, 100.0, 50.0)], "subscription_id long, rate_key double, before double, during double"
    ).selectExpr("subscription_id", RATE, "before", "during")
    found = {float(r["rate_key"]): (r["uplift"], r["constant"]) for r in uplift_by_rate(rates, past).collect()}
    assert found[0.1] == pytest.approx((100 * 50 / 1100, 0)) and found[0.2] == pytest.approx((-100 * 50 / 1100, 0))
    assert found[0.3] == pytest.approx((0, 0))
    assert {r["uplift"] for r in uplift_by_rate(rates, past.limit(0)).collect()} == {0.0}
