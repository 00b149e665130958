"""Breakdowns of enrolment and extra take over the report window.

All of them start from the subscription days (one row per subscription and
covered day) and aggregate; rows are never gathered per hotel or per day on
the driver.  Series over days have at most one row per window day, a bound
set by the parameters, so the few windows over them run on that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.config import DEFAULT_PARAMS, ReportParams
from staylens.functions.dates import date_spine
from staylens.functions.expressions import strict_sum
from staylens.operators.intervals import merge_runs, overlapping_pairs


def hub_daily_take(days: DataFrame, directory: DataFrame) -> DataFrame:
    """Enrolled hotels, take and revenue per hub (reached by ids) and day."""
    hub = directory.select("hotel_id", "hub_name")
    return (
        days.join(hub, "hotel_id", "left")
        .groupBy("hub_name", "date")
        .agg(
            F.count_distinct("hotel_id").alias("n"),
            strict_sum(F.col("take_incr")).cast("double").alias("take_incr"),
            F.sum("rev").alias("rev"),
        )
    )


def category_daily_take(days: DataFrame, categories: DataFrame) -> DataFrame:
    """Enrolled hotels, revenue and take per hotel category and day."""
    cat = categories.select("hotel_id", "hotel_cat")
    return (
        days.join(cat, "hotel_id")
        .groupBy("hotel_cat", "date")
        .agg(
            F.count_distinct("hotel_id").alias("n"),
            F.sum("rev").alias("rev"),
            strict_sum(F.col("take_incr")).cast("double").alias("take_incr"),
        )
    )


def take_rollup(days: DataFrame, directory: DataFrame, categories: DataFrame) -> DataFrame:
    """Hotels, take and revenue by hub and category, hub subtotals and a total.

    Days are summed per hotel first, so the joins and the rollup see a row per
    hotel.  One ``rollup`` computes the three levels; ``grouping`` tells a
    rolled-up NULL from a real NULL hub.  NULL takes are skipped (0 if all are
    NULL).
    """
    per_hotel = days.groupBy("hotel_id").agg(F.sum("take_incr").alias("take_incr"), F.sum("rev").alias("rev"))
    enriched = per_hotel.join(directory.select("hotel_id", "hub_name"), "hotel_id", "left").join(
        categories.select("hotel_id", "hotel_cat"), "hotel_id", "left"
    )
    rolled = enriched.rollup("hub_name", "hotel_cat").agg(
        F.grouping_id("hub_name", "hotel_cat").alias("_gid"),
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("take_incr"), F.lit(0.0)).alias("take_incr"),
        F.sum("rev").alias("rev"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("hub_cat"))
        .when(F.col("_gid") == 1, F.lit("hub"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(
        level.alias("level"), "hub_name", "hotel_cat", "n", "take_incr", "rev"
    )


def top_take_hotels(days: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hotels with the most extra take; ties go to the smaller id.

    A top-k report: ``orderBy().limit()`` keeps k rows per partition and
    merges them, so no partition is sorted in full.  A hotel has one city; as a
    key it lets the sums be hashed, where a greatest text would need a sort.
    """
    per_hotel = days.groupBy("hotel_id", "city_name").agg(
        F.coalesce(F.sum("take_incr"), F.lit(0.0)).alias("take"),
        F.sum("rev").alias("rev"),
    )
    top = per_hotel.orderBy(F.col("take").desc(), F.col("hotel_id").asc()).limit(k)
    ranked = Window.orderBy(F.col("take").desc(), F.col("hotel_id").asc())
    return top.select(
        F.row_number().over(ranked).cast("int").alias("rank"), "hotel_id", "city_name", "take", "rev"
    )


def cumulative_take(daily: DataFrame) -> DataFrame:
    """Running total of daily take; NULL from the first NULL day on."""
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    nulls = F.sum(F.when(F.col("take_incr").isNull(), 1).otherwise(0)).over(running)
    total = F.sum(F.coalesce(F.col("take_incr"), F.lit(0.0))).over(running)
    return daily.select(
        "day", "date", "take_incr", F.when(nulls == 0, total).alias("cumulative_take")
    )


def weekly_take(
    spark: SparkSession, days: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Enrolment and take per Monday-to-Sunday week touching the window."""
    week = F.trunc(F.col("date"), "week")
    weeks = (
        date_spine(spark, params.start, params.as_of)
        .groupBy(week.alias("week_start"))
        .agg(F.count(F.lit(1)).cast("int").alias("days"))
    )
    per_week = days.groupBy(week.alias("week_start")).agg(
        F.count_distinct("hotel_id").alias("hotels"),
        F.count_distinct("hotel_id", "date").alias("hotel_days"),
        strict_sum(F.col("take_incr")).alias("_take"),
        F.count(F.lit(1)).alias("_rows"),
    )
    out = weeks.join(F.broadcast(per_week), "week_start", "left")
    return out.select(
        "week_start",
        "days",
        F.coalesce(F.col("hotels"), F.lit(0)).cast("bigint").alias("hotels"),
        F.coalesce(F.col("hotel_days"), F.lit(0)).cast("bigint").alias("hotel_days"),
        F.when(F.col("_rows").isNull(), F.lit(0.0)).otherwise(F.col("_take")).cast("double").alias("take_incr"),
    )


def take_by_rate(days_detail: DataFrame) -> DataFrame:
    """Revenue and take per commission percentage and day."""
    return days_detail.groupBy("revenue_percentage", "date").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.sum("rev").alias("rev"),
        F.sum("take_incr").alias("take_incr"),
    )


def subscription_overlaps(subscriptions: DataFrame) -> DataFrame:
    """Pairs of subscriptions of one hotel whose closed periods intersect."""
    pairs = overlapping_pairs(
        subscriptions, "hotel_id", "subscription_id", "start_date", "end_date", carry=("status",)
    )
    return pairs.select(
        "hotel_id", "subscription_id_a", "subscription_id_b", "status_a", "status_b",
        "overlap_start", "overlap_end", "overlap_days",
    )


def enrolment_spans(subscriptions: DataFrame) -> DataFrame:
    """Each hotel's subscription periods merged into continuous runs of days."""
    runs = merge_runs(subscriptions, "hotel_id", "start_date", "end_date")
    return runs.select(
        "hotel_id", "span_start", "span_end", "days", F.col("members").cast("bigint").alias("subscriptions")
    )


def subscription_status_audit(subscriptions: DataFrame, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Subscriptions per raw status text, and which spellings count as active."""
    trimmed = F.regexp_replace(F.col("status"), r"(?U)^\s+|\s+$", "")
    return subscriptions.groupBy("status").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_distinct("hotel_id").alias("hotels"),
    ).select(
        "status", "subscriptions", "hotels",
        F.coalesce(F.col("status") == params.active_status, F.lit(False)).alias("counted_active"),
        F.lower(trimmed).alias("normalized"),
    )


# days without a new booking after which an enrolment counts as silent
SILENT_DAYS = 7


def silent_enrolments(
    subscriptions: DataFrame, hotels: DataFrame, booked: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Runs of days on which an active subscription's hotel got no new booking.

    ``booked`` has a row per hotel_id and day (``booked_on``) with a booking, so a
    hotel brings a calendar's worth of rows at most.  The days before the first and
    after the last watched day stand in for bookings at either end.
    """
    live = hotels.where(F.col("status") == params.live_status).select(F.col("id").alias("hotel_id"))
    watched = (
        subscriptions.where((F.col("status") == params.active_status) & F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
        .join(live, "hotel_id", "left_semi")
        .select("subscription_id", "hotel_id", "start_date", F.least("end_date", F.lit(params.as_of)).alias("last"))
        .where(F.col("start_date") <= F.col("last"))
    )
    ends = watched.select(
        "subscription_id", "hotel_id", F.explode(F.array(F.date_sub("start_date", 1), F.date_add("last", 1))).alias("day")
    )
    inside = watched.join(booked, "hotel_id").where(F.col("booked_on").between(F.col("start_date"), F.col("last")))
    days = ends.unionByName(inside.select("subscription_id", "hotel_id", F.col("booked_on").alias("day")))
    before = F.lag("day").over(Window.partitionBy("subscription_id").orderBy("day"))
    return (
        days.withColumn("before", before).withColumn("days", F.datediff("day", "before") - 1)
        .where(F.col("days") >= SILENT_DAYS)
        .select("subscription_id", "hotel_id", F.date_add("before", 1).alias("silent_from"), F.date_sub("day", 1).alias("silent_to"), "days")
    )
