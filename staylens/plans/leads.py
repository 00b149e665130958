"""Sales leads: how likely each hotel with an offer is to enrol in the next month.

The model learns from earlier dates what hotels looked like that enrolled within a
month.  Whatever reached the tables after a date has no part in that date's rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.config import DEFAULT_PARAMS, ReportParams
from staylens.functions.dates import local_date
from staylens.plans.model import fit_and_score
from staylens.session import checkpoint_root

# A lead is expected to enrol within this many days.
LEAD_DAYS = 30
# New bookings count this long.
BOOKED_DAYS = 60
# Dates to learn from, and the days between them; the latest is LEAD_DAYS before the report date.
LESSONS, LESSON_STEP = 6, 10
FEATURES = ("f_enrolments", "f_last_enrolment", "f_last_offer", "f_offers", "f_bookings")


def arrivals(bookings: DataFrame, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """New bookings per hotel and local day on which the change log first held them."""
    first = bookings.groupBy("id").agg(F.min_by("hotel_id", "updated_at").alias("hotel_id"), F.min("updated_at").alias("seen"))
    return first.groupBy("hotel_id", local_date(F.col("seen"), params.local_offset_minutes).alias("on")).agg(
        F.count(F.lit(1)).alias("booked")
    )


def lead_features(
    live: DataFrame, offer_runs: DataFrame, subscriptions: DataFrame, arrived: DataFrame, days: list[dt.date],
    params: ReportParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Every lead on each of ``days``: ``hotel_id``, ``day``, the features, and whether it ``enrols``.

    A lead is a live hotel with an offer and no subscription that ends later.
    """

    def on_days(events: DataFrame, holds) -> DataFrame:
        return events.withColumn("day", F.explode(F.filter(F.array(*map(F.lit, days)), holds)))

    local = lambda name: local_date(F.col(name), params.local_offset_minutes).alias("on")
    known = lambda day: F.col("on") <= day
    recent = lambda age: F.col("on") > F.date_sub("day", age)
    # 1 on the day itself, falling to a third within a month
    fresh = lambda last: F.coalesce(F.exp(-F.datediff("day", last) / F.lit(30.0)), F.lit(0.0))
    level = lambda number: F.log1p(F.coalesce(number, F.lit(0)).cast("double"))

    offers = on_days(offer_runs.select("hotel_id", local("computed_at")), known).groupBy("hotel_id", "day").agg(
        F.max("on").alias("last_offer"), F.count_if(recent(LEAD_DAYS)).alias("offers")
    )
    created = subscriptions.select("hotel_id", "end_date", local("created_at"))
    past = on_days(created, known).groupBy("hotel_id", "day").agg(
        F.count(F.lit(1)).alias("enrolments"), F.max("on").alias("last_enrolment"), F.max("end_date").alias("last_end")
    )
    soon = on_days(created, lambda day: (F.col("on") > day) & (F.col("on") <= F.date_add(day, LEAD_DAYS)))
    booked = on_days(arrived, known).where(recent(BOOKED_DAYS)).groupBy("hotel_id", "day").agg(F.sum("booked").alias("booked"))
    keys = ["hotel_id", "day"]
    return (
        offers.join(live.select("hotel_id"), "hotel_id").join(past, keys, "left")
        .where(F.col("last_end").isNull() | (F.col("last_end") <= F.col("day")))
        .join(booked, keys, "left")
        .join(soon.select(*keys, F.lit(1).alias("enrols")).distinct(), keys, "left")
        .select(
            *keys, F.coalesce("enrols", F.lit(0)).alias("enrols"),
            level(F.col("enrolments")).alias("f_enrolments"), fresh("last_enrolment").alias("f_last_enrolment"),
            fresh("last_offer").alias("f_last_offer"), level(F.col("offers")).alias("f_offers"),
            level(F.col("booked")).alias("f_bookings"),
        )
    )


def enrolment_leads(
    live: DataFrame, offer_runs: DataFrame, subscriptions: DataFrame, arrived: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Every lead of the report date with its ``probability`` to enrol within ``LEAD_DAYS`` days.

    ``constant`` is the share that enrolled on the dates learned from.  It stands in
    where there is nothing to learn, because all hotels or none enrolled.
    """
    checkpoint_root(live.sparkSession)
    lessons = [params.as_of - dt.timedelta(LEAD_DAYS + LESSON_STEP * n) for n in range(LESSONS)]
    rows = lead_features(live, offer_runs, subscriptions, arrived, [params.as_of, *lessons], params).checkpoint()
    past = F.col("day") < F.lit(params.as_of)
    seen, enrolled = rows.where(past).agg(F.count(F.lit(1)), F.coalesce(F.sum("enrols"), F.lit(0))).first()
    sample = F.when(past & F.lit(0 < enrolled < seen), F.lit("train"))
    scored = fit_and_score(rows.select("*", sample.alias("sample"), F.col("enrols").alias("delivered")), columns=FEATURES)
    constant = F.lit((enrolled + 0.5) / (seen + 1))
    return scored.where(~past).select(
        "hotel_id", F.coalesce("probability", constant).alias("probability"), constant.alias("constant")
    )


def lead_errors(
    live: DataFrame, offer_runs: DataFrame, subscriptions: DataFrame, arrived: DataFrame,
    days_back: tuple[int, ...] = (30, 45, 60), params: ReportParams = DEFAULT_PARAMS,
) -> DataFrame:
    """How well leads of earlier dates foretold who enrolled: mean log loss, beside that of one constant probability.

    Each date's model learns only from what was known by then.
    """
    arrived = arrived.checkpoint()
    out = None
    for back in days_back:
        then = params.with_as_of(params.as_of - dt.timedelta(back))
        leads = enrolment_leads(live, offer_runs, subscriptions, arrived, then)
        on = local_date(F.col("created_at"), params.local_offset_minutes)
        later = subscriptions.where((on > F.lit(then.as_of)) & (on <= F.date_add(F.lit(then.as_of), LEAD_DAYS)))
        both = leads.join(later.select("hotel_id", F.lit(True).alias("enrols")).distinct(), "hotel_id", "left")
        rows = both.agg(
            F.count(F.lit(1)).alias("leads"), F.count("enrols").alias("enrolled"),
            F.avg(_log_loss("probability")).alias("error"), F.avg(_log_loss("constant")).alias("constant_error"),
        ).select(F.lit(then.as_of).alias("report_date"), "*")
        out = rows if out is None else out.unionByName(rows)
    return out


def _log_loss(probability: str) -> Column:
    sure = F.greatest(F.least(F.col(probability), F.lit(1 - 1e-9)), F.lit(1e-9))
    return -F.log(F.when(F.col("enrols"), sure).otherwise(1 - sure))
