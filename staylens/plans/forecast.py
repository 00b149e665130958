"""Baseline-week revenue forecasts for subscribed hotels.

An offer promises an uplift over the hotel's revenue in the week before the
boost starts (the *baseline*, ``baseline_days`` nights ending the night before
``start_date``).  This plan forecasts that week from the ``history_weeks``
weeks before it and sets the forecasts against the revenue the week actually
earned and against the offer's own baseline figure.  Sales can then see how
far an offer's baseline is from what the hotel's history predicts.

Two forecasts are given:

* ``forecast_rev`` is the seasonal mean: the history total scaled to the
  length of the baseline week.  With whole weeks of history it equals the
  sum of per-weekday means.
* ``trend_forecast_rev`` fits a least-squares line to the daily history
  (nights without revenue count as 0) and sums its extrapolation over the
  baseline nights, each night floored at 0.

The hotel-night revenue used here is the nightly revenue of counted bookings
of hotels with an existing cluster and city, without the report window.  Only
the nights some subscription needs are expanded: every hotel's bookings are
first joined with that hotel's one-row span of needed nights.  Each
subscription then looks up its fixed number of nights by an equi-join on
(hotel, night), so no booking is paired with every subscription of its hotel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.config import DEFAULT_PARAMS, ReportParams
from staylens.functions.expressions import rate_key
from staylens.operators.intervals import expand_days
from staylens.plans.revenue import counted_bookings, stay_sums

FORECAST_COLUMNS = (
    "subscription_id", "hotel_id", "city_name", "start_date", "baseline_start", "baseline_end",
    "history_rev", "history_nights", "forecast_rev", "trend_forecast_rev", "actual_rev",
    "abs_error", "offer_baseline_rev", "offers",
)


def needed_hotel_nights(
    current: DataFrame, geo_hotels: DataFrame, spans: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Revenue per hotel and night, limited to each hotel's span ``[lo, hi]``.

    ``spans`` has one row per hotel (hotel_id, lo, hi).  Output: hotel_id,
    date, rev (double; NULL when every share of the night was NULL).
    """
    stays = (
        stay_sums(counted_bookings(current, params))
        .join(geo_hotels, "hotel_id", "left_semi")
        .join(spans, "hotel_id")
        .where((F.col("checkin") <= F.col("hi")) & (F.col("checkout") > F.col("lo")))
    )
    nights = expand_days(
        stays,
        F.greatest(F.col("checkin"), F.col("lo")),
        F.least(F.date_sub(F.col("checkout"), 1), F.col("hi")),
        "date",
    )
    return nights.groupBy("hotel_id", "date").agg(F.sum("share").cast("double").alias("rev"))


def baseline_revenue_forecast(
    subscriptions: DataFrame,
    live: DataFrame,
    current: DataFrame,
    geo_hotels: DataFrame,
    parsed_offers: DataFrame,
    params: ReportParams = DEFAULT_PARAMS,
    history_weeks: int = 4,
) -> DataFrame:
    """One row per subscription of a live hotel with a start date.

    Columns: the subscription and its hotel and city; the baseline week
    ``[baseline_start, baseline_end]``; ``history_rev`` and ``history_nights``
    (nights with positive revenue) over the history weeks before it; the two
    forecasts; ``actual_rev`` of the baseline week as the bookings now stand;
    ``abs_error`` of the seasonal forecast; ``offer_baseline_rev``, the mean
    current revenue of the hotel's offers at the subscription's rate (NULL
    without one) and ``offers``, how many such offers there are.
    """
    week = params.baseline_days
    hist = 7 * history_weeks
    total = hist + week
    subs = (
        subscriptions.where(F.col("start_date").isNotNull())
        .join(live.select("hotel_id", "city_name"), "hotel_id")
        .select(
            "subscription_id", "hotel_id", "city_name", "start_date",
            rate_key(F.col("revenue_percentage") / F.lit(100), params.rate_scale).alias("rate_key"),
            F.date_sub(F.col("start_date"), total).alias("history_start"),
        )
    )
    spans = subs.groupBy("hotel_id").agg(
        F.min("history_start").alias("lo"),
        F.date_sub(F.max("start_date"), 1).alias("hi"),
    )
    nightly = needed_hotel_nights(current, geo_hotels, spans, params)

    days = subs.select(
        "subscription_id", "hotel_id", "history_start",
        F.explode(F.sequence(F.lit(0), F.lit(total - 1))).alias("t"),
    ).withColumn("date", F.date_add(F.col("history_start"), F.col("t")))
    y = F.coalesce(F.col("rev"), F.lit(0.0))
    in_hist = F.col("t") < F.lit(hist)
    sums = (
        days.join(nightly, ["hotel_id", "date"], "left")
        .groupBy("subscription_id")
        .agg(
            F.sum(F.when(in_hist, y)).alias("sum_y"),
            F.sum(F.when(in_hist, y * F.col("t"))).alias("sum_ty"),
            F.count(F.when(in_hist & (y > 0), F.lit(1))).alias("history_nights"),
            F.sum(F.when(~in_hist, y)).alias("actual_rev"),
        )
    )

    # Least squares over t = 0 .. hist-1 with every night present (zero-filled).
    n = float(hist)
    st = n * (n - 1) / 2
    stt = (n - 1) * n * (2 * n - 1) / 6
    slope = (F.lit(n) * F.col("sum_ty") - F.lit(st) * F.col("sum_y")) / F.lit(n * stt - st * st)
    intercept = (F.col("sum_y") - slope * F.lit(st)) / F.lit(n)
    trend = F.aggregate(
        F.sequence(F.lit(hist), F.lit(total - 1)),
        F.lit(0.0),
        lambda acc, t: acc + F.greatest(F.lit(0.0), F.col("_a") + F.col("_b") * t),
    )
    forecasts = (
        sums.withColumn("_b", slope)
        .withColumn("_a", intercept)
        .select(
            "subscription_id",
            F.col("sum_y").alias("history_rev"),
            F.col("history_nights").cast("int").alias("history_nights"),
            (F.col("sum_y") * F.lit(week / n)).alias("forecast_rev"),
            trend.alias("trend_forecast_rev"),
            "actual_rev",
        )
    )

    offer_baseline = parsed_offers.groupBy("hotel_id", "rate_key").agg(
        F.avg("current_revenue_num").alias("offer_baseline_rev"),
        F.count(F.lit(1)).alias("offers"),
    )
    out = (
        subs.join(forecasts, "subscription_id")
        .join(offer_baseline, ["hotel_id", "rate_key"], "left")
        .withColumn("baseline_start", F.date_sub(F.col("start_date"), week))
        .withColumn("baseline_end", F.date_sub(F.col("start_date"), 1))
        .withColumn("abs_error", F.abs(F.col("forecast_rev") - F.col("actual_rev")))
        .withColumn("offers", F.coalesce(F.col("offers"), F.lit(0)).cast("bigint"))
    )
    return out.select(*FORECAST_COLUMNS)


def forecast_accuracy_by_city(forecast: DataFrame) -> DataFrame:
    """How well each forecast and each offer baseline predicted the baseline week, per city.

    Per city (NULL city kept as its own group): subscriptions; total actual,
    forecast and offer-baseline revenue; mean absolute error of the seasonal
    and trend forecasts; and each one's total absolute error as a percentage of
    total actual revenue (NULL when the city earned nothing).  The offer
    columns cover only subscriptions with an offer at their rate.
    """
    actual = F.col("actual_rev")
    with_offer = F.col("offer_baseline_rev").isNotNull()
    per_city = forecast.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.sum(actual).alias("actual_rev"),
        F.sum("forecast_rev").alias("forecast_rev"),
        F.sum("trend_forecast_rev").alias("trend_forecast_rev"),
        F.avg("abs_error").alias("mean_abs_error"),
        F.avg(F.abs(F.col("trend_forecast_rev") - actual)).alias("mean_abs_error_trend"),
        F.sum("abs_error").alias("_err"),
        F.sum(F.abs(F.col("trend_forecast_rev") - actual)).alias("_err_trend"),
        F.count(F.when(with_offer, F.lit(1))).alias("with_offer"),
        F.sum("offer_baseline_rev").alias("offer_baseline_rev"),
        F.sum(F.when(with_offer, F.abs(F.col("offer_baseline_rev") - actual))).alias("_err_offer"),
        F.sum(F.when(with_offer, actual)).alias("_actual_offer"),
    )

    def pct(err, base):
        return F.when(F.col(base) > 0, F.col(err) * F.lit(100.0) / F.col(base))

    return per_city.select(
        "city_name", "subscriptions", "actual_rev", "forecast_rev", "trend_forecast_rev",
        "mean_abs_error", "mean_abs_error_trend",
        pct("_err", "actual_rev").alias("error_percent"),
        pct("_err_trend", "actual_rev").alias("error_percent_trend"),
        "with_offer", "offer_baseline_rev",
        pct("_err_offer", "_actual_offer").alias("error_percent_offer"),
    )
