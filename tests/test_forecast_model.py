"""Baseline forecasts on hand-built stays, and the delivery model's held-out accuracy."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staylens import jobs
from staylens.plans.forecast import baseline_revenue_forecast
from staylens.plans.model import FEATURES, fit_and_score, model_quality

D = dt.date


def _one_night(hotel, day, amount, booking_id):
    return (booking_id, hotel, day, day + dt.timedelta(days=1), amount, None, None, 1, 17,
            dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 1))


def test_forecast_of_a_linear_history(spark):
    start = D(2018, 8, 10)
    hist_start = start - dt.timedelta(days=35)
    rows = []
    # history night t earns 10 + 2t; the baseline nights earn 500 each
    for t in range(35):
        day = hist_start + dt.timedelta(days=t)
        amount = Decimal(10 + 2 * t) if t < 28 else Decimal(500)
        rows.append(_one_night(1, day, amount, 100 + t))
    # odd rows: a stay with no amounts adds nothing; a second hotel without geography is ignored
    rows.append(_one_night(1, hist_start, None, 999))
    rows.append(_one_night(2, hist_start, Decimal(1000), 998))
    current = spark.createDataFrame(
        rows,
        "id BIGINT, hotel_id BIGINT, checkin DATE, checkout DATE, selling_amount DECIMAL(12,2), "
        "amount DECIMAL(12,2), discount DECIMAL(12,2), status INT, source INT, "
        "created_at TIMESTAMP, updated_at TIMESTAMP",
    )
    subs = spark.createDataFrame(
        [(1, 1, start, D(2018, 9, 10), Decimal("5.00"), "active", dt.datetime(2018, 1, 1)),
         (2, 1, start, D(2018, 9, 10), Decimal("7.00"), "active", dt.datetime(2018, 1, 1)),
         (3, 1, None, D(2018, 9, 10), Decimal("5.00"), "active", dt.datetime(2018, 1, 1)),
         (4, 2, start, D(2018, 9, 10), Decimal("5.00"), "active", dt.datetime(2018, 1, 1))],
        "subscription_id BIGINT, hotel_id BIGINT, start_date DATE, end_date DATE, "
        "revenue_percentage DECIMAL(5,2), status STRING, created_at TIMESTAMP",
    )
    live = spark.createDataFrame([(1, "A"), (2, "B")], "hotel_id BIGINT, city_name STRING")
    geo = spark.createDataFrame([(1,)], "hotel_id BIGINT")
    offers = spark.createDataFrame(
        [(1, Decimal("0.050000000000"), 700.0), (1, Decimal("0.050000000000"), 900.0)],
        "hotel_id BIGINT, rate_key DECIMAL(18,12), current_revenue_num DOUBLE",
    )
    out = {r.subscription_id: r for r in baseline_revenue_forecast(subs, live, current, geo, offers).collect()}
    assert set(out) == {1, 2, 4}
    history = sum(10 + 2 * t for t in range(28))
    r = out[1]
    assert (r.baseline_start, r.baseline_end) == (start - dt.timedelta(days=7), start - dt.timedelta(days=1))
    assert r.history_rev == pytest.approx(history)
    assert r.history_nights == 28
    assert r.forecast_rev == pytest.approx(history * 7 / 28)
    assert r.trend_forecast_rev == pytest.approx(sum(10 + 2 * t for t in range(28, 35)))
    assert r.actual_rev == pytest.approx(3500)
    assert r.abs_error == pytest.approx(abs(history * 7 / 28 - 3500))
    assert (r.offer_baseline_rev, r.offers) == (pytest.approx(800.0), 2)
    assert (out[2].offer_baseline_rev, out[2].offers) == (None, 0)
    assert out[4].history_rev == 0 and out[4].trend_forecast_rev == 0


def test_model_separates_a_known_signal_on_held_out_rows(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        gap = rng.uniform(-2, 2)
        feats = [rng.random() for _ in FEATURES]
        feats[FEATURES.index("f_history_gap")] = gap
        delivered = int(gap > 0.3)
        sample = "holdout" if i % 5 == 0 else "train"
        rows.append((i, *feats, delivered, sample))
    # odd rows: unlabelled subscriptions are scored but never trained on
    for i in range(3000, 3050):
        rows.append((i, *[0.5] * len(FEATURES), None, "unlabelled"))
    schema = "subscription_id BIGINT, " + ", ".join(f"{f} DOUBLE" for f in FEATURES)
    schema += ", delivered INT, sample STRING"
    scored = fit_and_score(spark.createDataFrame(rows, schema))
    quality = {r["sample"]: r for r in model_quality(scored).collect()}
    assert quality["holdout"].rows == 600
    assert quality["holdout"].accuracy >= 0.95
    assert quality["holdout"].accuracy > quality["holdout"].majority_accuracy
    unlabelled = scored.where(F.col("sample") == "unlabelled")
    assert unlabelled.count() == 50
    assert unlabelled.where(F.col("probability").between(0, 1)).count() == 50


def test_model_labels_agree_with_the_delivery_analysis(spark, data_root):
    source = os.path.join(data_root, "odd")
    scored = jobs.delivery_status_model(spark, source)
    rows = scored.collect()
    ids = [r.subscription_id for r in rows]
    assert len(ids) == len(set(ids))
    for r in rows:
        assert (r.delivered is None) == (r.sample == "unlabelled")
        assert r.probability is None or 0.0 <= r.probability <= 1.0
        assert all(r[f] is not None for f in FEATURES)
    matched = jobs.matched_offers(spark, source)
    single = matched.groupBy("subscription_id").count().where("count = 1").select("subscription_id")
    own = (
        jobs.delivery_analysis(spark, source)
        .where(F.col("rev_subscription_id") == F.col("subscription_id"))
        .join(single, "subscription_id", "left_semi")
        .select("subscription_id", (F.col("delivery_status") == "overdelivered").cast("int").alias("expect"))
    )
    checked = scored.where(F.col("delivered").isNotNull()).join(own, "subscription_id")
    assert checked.count() > 0
    assert checked.where(F.col("delivered") != F.col("expect")).count() == 0
