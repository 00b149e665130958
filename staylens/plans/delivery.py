"""Promised versus delivered revenue of active subscriptions.

A subscription promises an uplift over the offer's baseline revenue.  Its
*attributed* revenue counts the nights of attributed-channel bookings, made on
or after the subscription start, that fall inside the elapsed subscription
period.  Instead of one query per subscription, attribution is one join of
bookings and subscriptions on the hotel, with the shared nights computed from
the two intervals (no expansion to days, no range join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.config import (
    NEARLY_DELIVERED,
    OVERDELIVERED,
    TOTAL_LABEL,
    UNDER_DELIVERED,
    DEFAULT_PARAMS,
    ReportParams,
)
from staylens.functions.dates import clamp_date, local_date
from staylens.functions.expressions import lenient_number, percent_ratio, rate_key, ratio
from staylens.operators.intervals import overlap_days
from staylens.operators.relational import with_total_row
from staylens.plans.revenue import counted_bookings


# Type of a summed nightly share: 13 fractional digits like the share itself,
# and room for 15 integer digits, so a share sum times a night count (at most
# nine digits) still fits Spark's 38 digits without rounding.
_SHARE_SUM = "decimal(28,13)"


def active_subscriptions(subscriptions: DataFrame, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Subscriptions whose status is exactly the active text (no trimming)."""
    return subscriptions.where(F.col("status") == params.active_status)


def offers_parsed(offers: DataFrame, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Offers with numeric revenue texts and a rounded rate key; repeats kept."""
    return offers.select(
        "hotel_id",
        "take_rate_increase",
        rate_key(F.col("take_rate_increase"), params.rate_scale).alias("rate_key"),
        lenient_number(F.col("current_revenue")).alias("current_revenue_num"),
        lenient_number(F.col("revenue_delta")).alias("revenue_delta_num"),
    )


def attributed_stays(current: DataFrame, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Counted bookings of attributed channels, summed per hotel, stay dates and local booking date.

    Bookings with the same dates attribute identically, so their shares are
    summed first (map-side, before any shuffle).  A hotel's rows entering a join
    are then bounded by the calendar, however many bookings it holds.  The sum
    stays decimal, and is NULL only when every share of the group is, so results
    are exactly those of joining every booking.
    """
    return (
        counted_bookings(current, params)
        .where(F.col("source").isin(list(params.attributed_sources)))
        .groupBy(
            "hotel_id", "checkin", F.date_sub(F.col("checkout"), 1).alias("last_night"),
            local_date(F.col("created_at"), params.local_offset_minutes).alias("booked_on"),
        )
        .agg(F.sum("share").cast(_SHARE_SUM).alias("share"))
    )


def attributed_revenue(
    subscriptions: DataFrame,
    current: DataFrame,
    geo_hotels: DataFrame,
    params: ReportParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Per active subscription, revenue of attributed nights in its elapsed period.

    The period is ``[start_date, min(end_date, as_of)]``, not clipped to the
    report start.  A booking counts when it is counted revenue, comes from an
    attributed channel, was booked (local date) on or after ``start_date``
    and its hotel has an existing cluster and city.  Revenue is the nightly
    share times the nights shared with the period.  Only subscriptions with at
    least one such night have a row.  The geography test is applied to the
    (smaller) subscription side, which is equivalent because both sides share
    the hotel id.
    """
    subs = (
        active_subscriptions(subscriptions, params)
        .where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
        .join(geo_hotels, "hotel_id", "left_semi")
        .select(
            "subscription_id", "hotel_id",
            F.col("start_date").alias("w_lo"),
            F.least(F.col("end_date"), F.lit(params.as_of)).alias("w_hi"),
        )
        .where(F.col("w_lo") <= F.col("w_hi"))
    )
    booked = attributed_stays(current, params)
    shared = overlap_days(F.col("checkin"), F.col("last_night"), F.col("w_lo"), F.col("w_hi"))
    pairs = (
        booked.join(subs, "hotel_id")
        .where(F.col("booked_on") >= F.col("w_lo"))
        .withColumn("_shared", shared)
        .where(F.col("_shared") > 0)
    )
    return pairs.groupBy("subscription_id", "hotel_id").agg(
        F.sum(F.col("share") * F.col("_shared").cast("decimal(9,0)")).cast("double").alias("rev")
    )


def matched_offers(
    subscriptions: DataFrame,
    live: DataFrame,
    parsed_offers: DataFrame,
    params: ReportParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Each active subscription of a live hotel with its offers at its rate.

    Rates are compared after rounding both sides to ``rate_scale`` places;
    repeated offers repeat the pair; a NULL percentage matches nothing.
    """
    rate = F.col("revenue_percentage") / F.lit(100)
    subs = (
        active_subscriptions(subscriptions, params)
        .join(live.select("hotel_id", "city_name"), "hotel_id")
        .select(
            "subscription_id", "hotel_id", "city_name", "start_date", "end_date",
            rate.cast("double").alias("take_rate_increase"),
            rate_key(rate, params.rate_scale).alias("rate_key"),
        )
    )
    offers = parsed_offers.select(
        "hotel_id", "rate_key",
        F.col("current_revenue_num").alias("current_revenue"),
        F.col("revenue_delta_num").alias("revenue_delta"),
    )
    return subs.join(offers, ["hotel_id", "rate_key"]).select(
        "subscription_id", "hotel_id", "city_name", "start_date", "end_date",
        "take_rate_increase", "current_revenue", "revenue_delta",
    )


def delivery_status(percent_delivered, params: ReportParams = DEFAULT_PARAMS):
    """Label a delivered percentage; exactly 85 and exactly 100 are under-delivered."""
    return (
        F.when(percent_delivered > params.delivered_high, F.lit(OVERDELIVERED))
        .when(
            (percent_delivered > params.delivered_low) & (percent_delivered < params.delivered_high),
            F.lit(NEARLY_DELIVERED),
        )
        .when(percent_delivered.isNotNull(), F.lit(UNDER_DELIVERED))
    )


def offer_baseline_window(offers: DataFrame, runs: DataFrame, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The baseline days behind each offer's current revenue.

    An offer stems from the latest run of its hotel and rate; its baseline is
    the ``baseline_days`` days before the run's local date.  An offer without a
    run keeps its row with NULL dates.
    """
    keys = ["hotel_id", rate_key(F.col("take_rate_increase"), params.rate_scale).alias("rate_key")]
    computed = runs.groupBy(*keys).agg(
        local_date(F.max("computed_at"), params.local_offset_minutes).alias("computed_on")
    )
    return offers.select(*keys).distinct().join(computed, ["hotel_id", "rate_key"], "left").select(
        "hotel_id", "rate_key", "computed_on",
        F.date_sub("computed_on", params.baseline_days).alias("baseline_start"),
        F.date_sub("computed_on", 1).alias("baseline_end"),
    )


def delivery_analysis(
    matched: DataFrame, attributed: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Actual revenue per day against baseline and promise, with a label.

    Revenue is joined back on the hotel only, as the report does: a hotel with
    k matched rows and k revenue rows gives k x k pairs, and a hotel without
    attributed revenue drops out.  ``rev_subscription_id`` shows which
    subscription each revenue belongs to.  The order of operations is fixed
    because labels are sensitive to the last bit:
    B = current_revenue / days, P = B * (1 + revenue_delta / 100),
    A = rev / (boosted_days if positive else 1), then the three percentages.
    """
    rev = attributed.select(
        "hotel_id", F.col("subscription_id").alias("rev_subscription_id"), "rev"
    )
    joined = matched.join(rev, "hotel_id")
    boosted = F.datediff(clamp_date(F.col("end_date"), params.as_of), F.col("start_date"))
    base = F.col("current_revenue") / F.lit(float(params.baseline_days))
    promised = F.col("revenue_before_boost_perday") * (F.lit(1.0) + F.col("revenue_delta") / F.lit(100.0))
    divisor = F.when(F.col("boosted_days") > 0, F.col("boosted_days")).when(
        F.col("boosted_days").isNotNull(), F.lit(1)
    )
    out = (
        joined.withColumn("boosted_days", boosted.cast("int"))
        .withColumn("revenue_before_boost_perday", base)
        .withColumn("revenue_promised_after_boost", promised)
        .withColumn("revenue_after_boost_perday", F.col("rev") / divisor.cast("double"))
        .withColumn(
            "delta_actual",
            percent_ratio(F.col("revenue_after_boost_perday") - F.col("revenue_before_boost_perday"),
                          F.col("revenue_before_boost_perday")),
        )
        .withColumn(
            "delta_from_promised",
            percent_ratio(F.col("revenue_after_boost_perday") - F.col("revenue_promised_after_boost"),
                          F.col("revenue_promised_after_boost")),
        )
        .withColumn(
            "percent_delivered",
            percent_ratio(F.col("revenue_after_boost_perday"), F.col("revenue_promised_after_boost")),
        )
    )
    out = out.withColumn("delivery_status", delivery_status(F.col("percent_delivered"), params))
    return out.select(
        "subscription_id", "hotel_id", "city_name", "start_date", "end_date",
        "take_rate_increase", "current_revenue", "revenue_delta", "rev_subscription_id", "rev",
        "boosted_days", "revenue_before_boost_perday", "revenue_promised_after_boost",
        "revenue_after_boost_perday", "delta_actual", "delta_from_promised",
        "percent_delivered", "delivery_status",
    )


def delivery_summary(analysis: DataFrame) -> DataFrame:
    """Rows per non-NULL delivery status plus a 'Total' row."""
    return with_total_row(analysis, "delivery_status", "number", TOTAL_LABEL)


__all__ = [
    "active_subscriptions", "offers_parsed", "attributed_revenue", "matched_offers",
    "delivery_status", "delivery_analysis", "delivery_summary", "ratio",
]


def attributed_revenue_summary(attributed: DataFrame) -> DataFrame:
    """Distribution of attributed revenue per subscription, with exact quartiles.

    Counts, extremes and mean are one aggregation; quartiles come from
    :func:`staylens.operators.quantiles.exact_quantiles`, which never gathers
    the column in one task.  Both are stacked as (name, value) rows and
    pivoted into one row.
    """
    from staylens.operators.quantiles import exact_quantiles, pivot_named

    stats = attributed.agg(
        F.count(F.lit(1)).cast("double").alias("n_rows"),
        F.count_if(F.col("rev").isNull()).cast("double").alias("n_missing"),
        F.min("rev").alias("min_rev"),
        F.avg("rev").alias("mean_rev"),
        F.max("rev").alias("max_rev"),
    )
    stacked = stats.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("q"))
                for c in ("n_rows", "n_missing", "min_rev", "mean_rev", "max_rev")
            ])
        ).alias("s")
    ).select("s.name", "s.q")
    quartiles = exact_quantiles(attributed, "rev", [0.25, 0.5, 0.75], ["q1_rev", "median_rev", "q3_rev"])
    names = ["n_rows", "n_missing", "min_rev", "q1_rev", "median_rev", "mean_rev", "q3_rev", "max_rev"]
    row = pivot_named(stacked.unionByName(quartiles), names)
    return row.select(
        F.col("n_rows").cast("bigint"), F.col("n_missing").cast("bigint"),
        *[F.col(c) for c in names[2:]],
    )


def delivery_by_city(analysis: DataFrame) -> DataFrame:
    """Delivery outcomes per city: pairs, subscriptions, mean finite percentage."""
    pd_ = F.col("percent_delivered")
    finite = pd_.isNotNull() & ~F.isnan(pd_) & (F.abs(pd_) != F.lit(float("inf")))
    return analysis.groupBy("city_name", "delivery_status").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("subscription_id").alias("subscriptions"),
        F.avg(F.when(finite, pd_)).alias("mean_percent_delivered"),
    )
