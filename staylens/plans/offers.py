"""Fresh offers: a hotel's last week of revenue, and the uplift that earlier enrolments achieved at each rate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.config import DEFAULT_PARAMS, ReportParams
from staylens.functions.expressions import rate_key
from staylens.operators.intervals import expand_days
from staylens.plans.delivery import attributed_revenue
from staylens.plans.revenue import revenue_history

# Average enrolments that are added to each rate's own, so that a rate with few of them stays near the average.
PRIOR_ENROLMENTS = 10


def week_before(days: DataFrame, history: DataFrame, day, keys: list[str], params: ReportParams) -> DataFrame:
    """Revenue of the ``baseline_days`` nights before ``day``, as ``before``, for every row of ``days``."""
    starts = days.select("hotel_id", *keys, day.alias("_day"))
    nights = expand_days(starts, F.date_sub("_day", params.baseline_days), F.date_sub("_day", 1), "date")
    return nights.join(history, ["hotel_id", "date"], "left").groupBy("hotel_id", *keys).agg(
        F.coalesce(F.sum("rev"), F.lit(0.0)).alias("before")
    )


def past_enrolments(subscriptions: DataFrame, live: DataFrame, current: DataFrame, geo_hotels: DataFrame,
                    history: DataFrame, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Revenue per day before and during each enrolment of a live hotel that began before the report date."""
    began = subscriptions.where((F.col("start_date") < F.lit(params.as_of)) & (F.col("start_date") <= F.col("end_date")))
    began = began.join(live.select("hotel_id"), "hotel_id").withColumn("status", F.lit(params.active_status))
    earned = attributed_revenue(began, current, geo_hotels, params.with_as_of(params.as_of - dt.timedelta(days=1)))
    before = week_before(began, history, F.col("start_date"), ["subscription_id"], params)
    days = F.greatest(F.datediff(F.least("end_date", F.lit(params.as_of)), "start_date"), F.lit(1))
    return began.join(before.drop("hotel_id"), "subscription_id").join(
        earned.select("subscription_id", "rev"), "subscription_id", "left"
    ).select(
        "subscription_id", rate_key(F.col("revenue_percentage") / F.lit(100), params.rate_scale).alias("rate_key"),
        (F.col("before") / params.baseline_days).alias("before"), (F.coalesce("rev", F.lit(0.0)) / days).alias("during"),
    )


def uplift_by_rate(rates: DataFrame, enrolments: DataFrame) -> DataFrame:
    """The uplift in percent to promise at each rate, and ``constant``, that of all enrolments together.

    Both are 0 where nothing was earned before.  Rates are few, so one partition holds their sums.
    """
    sums = enrolments.groupBy("rate_key").agg(F.count("*").alias("n"), F.sum("before").alias("b"), F.sum("during").alias("d"))
    total = lambda name: F.sum(name).over(Window.partitionBy())
    added = lambda name: F.coalesce(name, F.lit(0.0)) + F.lit(PRIOR_ENROLMENTS) * total(name) / total("n")
    percent = lambda a, b: F.coalesce((F.try_divide(a, b) - 1) * 100, F.lit(0.0))
    return rates.join(sums, "rate_key", "full_outer").select(
        "rate_key", percent(added("d"), added("b")).alias("uplift"), percent(total("d"), total("b")).alias("constant")
    )


def refreshed_offers(live: DataFrame, rates: DataFrame, enrolments: DataFrame, history: DataFrame,
                     params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """An offer for every live hotel at every rate in use.

    Rates are listed in the plan: they are percentages with two decimals, so their number is bounded.
    """
    listed = F.array(*[F.lit(r[0]).cast("decimal(18,12)") for r in rates.collect()]).cast("array<decimal(18,12)>")
    week = week_before(live, history, F.lit(params.as_of), [], params)
    return week.withColumn("rate_key", F.explode(listed)).join(F.broadcast(uplift_by_rate(rates, enrolments)), "rate_key").select(
        "hotel_id", "rate_key", F.col("before").alias("current_revenue"), F.col("uplift").alias("revenue_delta")
    )


def offer_errors(rates: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Mean error of promised revenue per day on held-out enrolments, beside that of one constant promise."""
    held = F.pmod(F.xxhash64("subscription_id"), F.lit(5)) == 0
    learned = uplift_by_rate(rates, enrolments.where(~held))
    error = lambda name: F.avg(F.abs(F.col("before") * (1 + F.col(name) / 100) - F.col("during")))
    return enrolments.where(held).join(F.broadcast(learned), "rate_key").agg(
        F.count("*").alias("enrolments"), error("uplift").alias("offer_error"), error("constant").alias("constant_error")
    )
