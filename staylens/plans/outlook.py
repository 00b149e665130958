"""The extra take still to come from the enrolments known on a report date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.config import DEFAULT_PARAMS, ReportParams
from staylens.functions.dates import local_date
from staylens.functions.expressions import strict_sum
from staylens.operators.changelog import latest_versions
from staylens.operators.intervals import expand_days
from staylens.plans.revenue import STAY_COLUMNS, counted_bookings

# Days before the report date that show how much hotels usually earn and how early guests book.
HISTORY_DAYS = 56
# Revenue this many days ahead counts as not booked yet.
LONGEST_LEAD = 365


def take_outlook(
    subscriptions: DataFrame,
    bookings: DataFrame,
    live: DataFrame,
    geo_hotels: DataFrame,
    params: ReportParams = DEFAULT_PARAMS,
    bookings_until: dt.date | None = None,
) -> DataFrame:
    """Take per date after the report date: booked so far, and forecast.

    The forecast adds to a hotel's booked revenue the part of its usual nightly
    revenue that recent guests booked later than this long before their stay.
    ``naive_take`` is what usual revenue alone would give.  Only subscriptions
    created and booking versions written by the report date count;
    ``bookings_until`` lets later bookings in, to see what became of a forecast.
    """
    spark, as_of = subscriptions.sparkSession, F.lit(params.as_of)
    on = lambda name: local_date(F.col(name), params.local_offset_minutes)
    known = bookings.where(on("updated_at") <= F.lit(bookings_until or params.as_of))
    stays = counted_bookings(latest_versions(known, "id", "updated_at", (*STAY_COLUMNS, "created_at")), params)
    stays = stays.groupBy("hotel_id", "checkin", "checkout", on("created_at").alias("booked_on")).agg(
        F.sum("share").alias("share")
    ).join(geo_hotels, "hotel_id", "left_semi")
    first = F.greatest("checkin", F.date_sub(as_of, HISTORY_DAYS - 1))
    nights = expand_days(stays, first, F.date_sub("checkout", 1), "date")
    recent = nights.where(F.col("date") <= as_of)
    booked = nights.where(F.col("date") > as_of).groupBy("hotel_id", "date").agg(F.sum("share").cast("double").alias("rev"))
    usual = recent.groupBy("hotel_id").agg((F.sum("share").cast("double") / HISTORY_DAYS).alias("usual"))

    # One row per number of days ahead, so a single ordered partition holds them.
    ahead = F.greatest(F.datediff("date", "booked_on"), F.lit(0))
    earned = recent.groupBy(ahead.cast("long").alias("id")).agg(F.sum("share").cast("double").alias("earned"))
    leads = spark.range(LONGEST_LEAD).join(F.broadcast(earned), "id", "left")
    so_far = F.sum("earned").over(Window.orderBy("id"))
    whole = F.sum("earned").over(Window.orderBy("id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    open_part = F.least(F.greatest(F.try_divide(so_far, whole), F.lit(0.0)), F.lit(1.0))
    leads = leads.select((F.col("id") + 1).cast("int").alias("lead"), open_part.alias("open_part"))

    enrolled = subscriptions.where(
        (on("created_at") <= as_of) & (F.col("end_date") > as_of) & (F.col("start_date") <= F.col("end_date"))
    ).join(live.select("hotel_id"), "hotel_id").join(usual, "hotel_id", "left")
    days = expand_days(enrolled, F.greatest("start_date", F.date_add(as_of, 1)), F.col("end_date"), "date")
    days = days.withColumn("lead", F.datediff("date", as_of)).join(booked, ["hotel_id", "date"], "left").join(
        F.broadcast(leads), "lead", "left"
    )
    rev, norm = (F.coalesce(c, F.lit(0.0)) for c in ("rev", "usual"))
    take = lambda amount: strict_sum(amount * F.col("revenue_percentage").cast("double") / F.lit(100.0))
    return days.groupBy("date").agg(
        F.count_distinct("hotel_id").alias("n"),
        take(rev).alias("booked_take"),
        take(rev + norm * F.coalesce("open_part", F.lit(1.0))).alias("forecast_take"),
        take(norm).alias("naive_take"),
    )


def outlook_accuracy(
    subscriptions: DataFrame,
    bookings: DataFrame,
    live: DataFrame,
    geo_hotels: DataFrame,
    params: ReportParams = DEFAULT_PARAMS,
    days_back: tuple[int, ...] = (14, 28, 56),
) -> DataFrame:
    """How far earlier outlooks were from the take that came, in percent of it, beside a naive forecast."""
    tables, found = (subscriptions, bookings, live, geo_hotels), None
    for back in days_back:
        then = params.with_as_of(params.as_of - dt.timedelta(days=back))
        came = take_outlook(*tables, then, bookings_until=params.as_of).select("date", F.col("booked_take").alias("came"))
        both = take_outlook(*tables, then).join(came, "date").where((F.col("date") <= F.lit(params.as_of)) & F.col("came").isNotNull())
        error = lambda name: F.try_divide(F.sum(F.abs(F.col(name) - F.col("came"))), F.sum(F.abs("came"))) * F.lit(100.0)
        row = both.agg(
            F.count(F.lit(1)).alias("days"), error("forecast_take").alias("forecast_error"), error("naive_take").alias("naive_error")
        ).select(F.lit(then.as_of).alias("report_date"), "days", "forecast_error", "naive_error")
        found = row if found is None else found.unionByName(row)
    return found
