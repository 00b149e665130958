"""Booking revenue: current bookings, nightly revenue and the daily take.

Bookings arrive as a change log (one row per version).  Every analysis reads
the *current* bookings, i.e. the latest version of each booking id; the merge
is one map-side-combined aggregation on the booking id.

Revenue of a booking is its net value spread evenly over all nights of the
stay (checkin .. checkout - 1), including nights outside the report window.
Shares stay decimal until the final cast, so sums are exact and do not depend
on partitioning.  Stays are clipped to the window *before* they are expanded
to nights, and nights are summed to hotel x night before any join, so the
largest hotel contributes one row per night rather than one per booking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.config import DEFAULT_PARAMS, ReportParams
from staylens.functions.dates import date_spine, local_date
from staylens.functions.expressions import net_value, nightly_share, strict_sum
from staylens.operators.changelog import latest_versions
from staylens.operators.intervals import clip, expand_days
from staylens.schemas import BOOKING_COLUMNS


# The booking columns that nightly revenue reads (merge key and version included).
STAY_COLUMNS = (
    "id", "hotel_id", "checkin", "checkout", "selling_amount", "amount", "discount", "status", "updated_at",
)


def bookings_current(bookings: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The latest version of every booking id (greatest ``updated_at``).

    ``columns`` prunes the payload carried through the merge; the default
    keeps all eleven booking columns unchanged.
    """
    return latest_versions(bookings, "id", "updated_at", columns or BOOKING_COLUMNS)


def with_stay_values(bookings: DataFrame) -> DataFrame:
    """Add ``nights``, ``net_value`` (decimal) and ``share`` (net per night)."""
    nights = F.datediff("checkout", "checkin")
    net = net_value(F.col("selling_amount"), F.col("amount"), F.col("discount"))
    return bookings.withColumn("nights", nights).withColumn("net_value", net).withColumn(
        "share", nightly_share(F.col("net_value"), F.col("nights"))
    )


def counted_bookings(current: DataFrame, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Current bookings whose revenue counts, with their stay values.

    Counted: status confirmed or checked out, both stay dates set and the
    checkout after the checkin.
    """
    counted = current.where(
        F.col("status").isin(list(params.counted_booking_statuses))
        & F.col("checkin").isNotNull()
        & F.col("checkout").isNotNull()
        & (F.col("checkout") > F.col("checkin"))
    )
    return with_stay_values(counted)


def window_nights(counted: DataFrame, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """One row per counted booking night inside ``[start, as_of]``.

    Stays that miss the window are left out on their dates first; the rest are
    clipped before expansion.
    """
    in_window = counted.where(
        (F.col("checkin") <= F.lit(params.as_of)) & (F.col("checkout") > F.lit(params.start))
    )
    lo, hi = clip(F.col("checkin"), F.date_sub(F.col("checkout"), 1), params.start, params.as_of)
    return expand_days(in_window, lo, hi, "date")


def stay_sums(counted: DataFrame) -> DataFrame:
    """Counted bookings summed per hotel, checkin and checkout.

    A hotel's rows are then bounded by the calendar, however many bookings it
    has, so a later join on the hotel alone never gathers a busy hotel's
    bookings in one task.  A sum is NULL if every share is.
    """
    return counted.groupBy("hotel_id", "checkin", "checkout").agg(F.sum("share").alias("share"))


def nightly_revenue_from(
    current: DataFrame,
    geo_hotels: DataFrame,
    params: ReportParams = DEFAULT_PARAMS,
    only_hotels: DataFrame | None = None,
) -> DataFrame:
    """Revenue per hotel and night of the window from current bookings.

    ``geo_hotels`` holds the ids of hotels with an existing cluster and city;
    the test is applied after summing to hotel x night, where it is a join of
    two compact tables.  ``only_hotels`` (optional ids) restricts the stays,
    summed by their dates, when only some hotels are needed.
    Output: hotel_id, date, rev (double; NULL if every share was NULL).
    """
    counted = counted_bookings(current, params)
    if only_hotels is not None:
        counted = stay_sums(counted).join(only_hotels.select("hotel_id").distinct(), "hotel_id", "left_semi")
    nights = window_nights(counted, params)
    per_night = nights.groupBy("hotel_id", "date").agg(F.sum("share").alias("_rev"))
    return per_night.join(geo_hotels, "hotel_id", "left_semi").select(
        "hotel_id", "date", F.col("_rev").cast("double").alias("rev")
    )


def revenue_history(current: DataFrame, geo_hotels: DataFrame, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Revenue per hotel and night over all recorded nights, past and to come.

    Counts what ``nightly_revenue_from`` counts, without a window.
    """
    stays = stay_sums(counted_bookings(current, params))
    nights = expand_days(stays, F.col("checkin"), F.date_sub(F.col("checkout"), 1), "date")
    per_night = nights.groupBy("hotel_id", "date").agg(F.sum("share").cast("double").alias("rev"))
    return per_night.join(geo_hotels, "hotel_id", "left_semi").select("hotel_id", "date", "rev")


def booking_nights(current: DataFrame, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The night-grain fact: one row per night of every counted booking.

    No window and no hotel test.  A booking's nightly_rev values sum to its net
    value (up to the double conversion of each share).
    """
    counted = counted_bookings(current, params)
    nights = expand_days(counted, F.col("checkin"), F.date_sub(F.col("checkout"), 1), "date")
    return nights.select(
        F.col("id").alias("booking_id"), "hotel_id", "date", F.col("nights").cast("int"),
        F.col("share").cast("double").alias("nightly_rev"),
    )


def revenue_by_source(
    current: DataFrame, geo_hotels: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Nightly revenue in the window split by booking channel."""
    nights = window_nights(counted_bookings(current, params), params)
    per = nights.groupBy("hotel_id", "date", "source").agg(
        F.count_distinct("id").alias("bookings"), F.sum("share").alias("_rev")
    )
    return per.join(geo_hotels, "hotel_id", "left_semi").select(
        "hotel_id", "date", "source", "bookings", F.col("_rev").cast("double").alias("rev")
    )


def bookings_enriched(current: DataFrame, hotels: DataFrame, geo: DataFrame,
                      params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Every current booking with stay length, net value, local date and geography."""
    b = with_stay_values(current).withColumn(
        "booked_on", local_date(F.col("created_at"), params.local_offset_minutes)
    )
    h = hotels.select(F.col("id").alias("_hid"), F.col("cluster_id").alias("_cluster_ref"))
    g = geo.select("cluster_id", "city_name", "hub_name")
    b = b.join(h, F.col("hotel_id") == F.col("_hid"), "left").join(
        F.broadcast(g), F.col("_cluster_ref") == F.col("cluster_id"), "left"
    )
    return b.select(
        "id", "hotel_id", "status", "source", "checkin", "checkout",
        F.col("nights").cast("int"), F.col("net_value").cast("decimal(13,2)"),
        "booked_on", "city_name", "hub_name",
    )


# --------------------------------------------------------------------------- enrolment

SUBSCRIPTION_DAY_COLUMNS = (
    "subscription_id", "hotel_id", "city_name", "date", "day", "rev", "take_incr",
)


def subscription_days(
    subscriptions: DataFrame,
    live: DataFrame,
    nightly: DataFrame,
    params: ReportParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Every subscription of a live hotel expanded to its covered report days.

    Subscriptions of every status count.  The covered days are
    ``[max(start_date, start), min(end_date, as_of)]``; a NULL date or an empty
    range gives no rows.  Each day carries the hotel's revenue of that night
    (0 when absent) and the extra take ``rev * revenue_percentage / 100``.
    Overlapping subscriptions of one hotel each carry the full revenue.
    Besides the published columns the result keeps ``revenue_percentage``
    and ``status`` for breakdowns; select :data:`SUBSCRIPTION_DAY_COLUMNS`
    for the published table.
    """
    subs = subscriptions.where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    ).join(live.select("hotel_id", "city_name"), "hotel_id")
    lo, hi = clip(F.col("start_date"), F.col("end_date"), params.start, params.as_of)
    days = expand_days(subs, lo, hi, "date")
    joined = days.join(nightly, ["hotel_id", "date"], "left")
    rev = F.coalesce(F.col("rev"), F.lit(0.0))
    return joined.select(
        "subscription_id",
        "hotel_id",
        "city_name",
        "date",
        (F.datediff(F.col("date"), F.lit(params.start)) + 1).cast("int").alias("day"),
        rev.alias("rev"),
        (rev * F.col("revenue_percentage").cast("double") / F.lit(100.0)).alias("take_incr"),
        "revenue_percentage",
        "status",
    )


def daily_take(
    spark: SparkSession, days: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Enrolled hotels and extra take for every day of the window.

    A day's take is NULL when any of its take values is NULL; a day without
    subscription rows has n = 0 and take 0.  The per-day aggregate has at most
    one row per window day, so broadcasting it is bounded by the window.
    """
    per_day = days.groupBy("date").agg(
        F.count_distinct("hotel_id").alias("_n"),
        strict_sum(F.col("take_incr")).alias("_take"),
        F.count(F.lit(1)).alias("_rows"),
    )
    spine = date_spine(spark, params.start, params.as_of)
    out = spine.join(F.broadcast(per_day), "date", "left")
    return out.select(
        "day",
        "date",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n"),
        F.when(F.col("_rows").isNull(), F.lit(0.0)).otherwise(F.col("_take")).cast("double").alias("take_incr"),
    )


def city_participation(days: DataFrame) -> DataFrame:
    """Per city: hotels enrolled at any time in the window, and their revenue."""
    return days.groupBy("city_name").agg(
        F.count_distinct("hotel_id").alias("n"), F.sum("rev").alias("rev")
    )


# --------------------------------------------------------------------------- breakdowns

def hotel_city_names(hotels: DataFrame, clusters: DataFrame, cities: DataFrame) -> DataFrame:
    """hotel_id with the city name reached through its cluster (existing chain only)."""
    chain = clusters.select(F.col("id").alias("cluster_id"), F.col("city_id").alias("_city_ref")).join(
        cities.select(F.col("id").alias("_city_ref"), F.col("name").alias("city_name")), "_city_ref"
    ).select("cluster_id", "city_name")
    return hotels.select(F.col("id").alias("hotel_id"), "cluster_id").join(
        F.broadcast(chain), "cluster_id"
    ).select("hotel_id", "city_name")


def hotel_monthly_revenue(nightly: DataFrame) -> DataFrame:
    """Each hotel's nights with revenue and revenue per calendar month."""
    return nightly.groupBy("hotel_id", F.trunc(F.col("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("nights"), F.sum("rev").alias("rev")
    )


def city_daily_revenue(nightly: DataFrame, city_of_hotel: DataFrame) -> DataFrame:
    """Revenue and earning hotels per city name and night."""
    return nightly.join(city_of_hotel, "hotel_id").groupBy("city_name", "date").agg(
        F.count_distinct("hotel_id").alias("hotels"), F.sum("rev").alias("rev")
    )


def late_revenue_restatement(
    bookings: DataFrame, geo_hotels: DataFrame, cutoff, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Nightly revenue as known before ``cutoff`` against revenue known now.

    One merge of the change log gives each booking's latest version and its
    latest one before the cutoff.  Rows are kept where the two revenues differ
    or exist on one side only.
    """
    version, older = F.struct(*STAY_COLUMNS), F.when(F.col("updated_at") < F.lit(cutoff), F.col("updated_at"))
    merged = bookings.groupBy(F.col("id").alias("_id")).agg(
        F.max_by(version, "updated_at").alias("now"), F.max_by(version, older).alias("then")
    )
    sides = F.array(*[F.struct(F.lit(side == "now").alias("is_now"), F.col(side).alias("v")) for side in ("now", "then")])
    stays = merged.select(F.explode(sides).alias("s")).where("s.v IS NOT NULL").select("s.is_now", "s.v.*")
    nights = window_nights(counted_bookings(stays, params), params)
    now, then = F.col("is_now"), ~F.col("is_now")
    both = nights.groupBy("hotel_id", "date").agg(
        F.sum(F.when(then, F.col("share"))).cast("double").alias("rev_then"),
        F.sum(F.when(now, F.col("share"))).cast("double").alias("rev_now"),
        (F.count_if(now) == 0).alias("_gone"), (F.count_if(then) == 0).alias("_new"),
    ).join(geo_hotels, "hotel_id", "left_semi")
    return both.where(F.col("_gone") | F.col("_new") | ~F.col("rev_then").eqNullSafe(F.col("rev_now"))).select(
        "hotel_id", "date", "rev_then", "rev_now",
        (F.coalesce(F.col("rev_now"), F.lit(0.0)) - F.coalesce(F.col("rev_then"), F.lit(0.0))).alias("change"),
    )


# Sketch sizes: theta sketches keep every hash below 2**12 distinct values, so
# small counts are exact; above that the relative error is about 1.6 %.
THETA_LG_NOMINAL = 12
# percentile_approx accuracy: rank error at most rows / 10000.
QUANTILE_ACCURACY = 10000


def approx_city_participation(days: DataFrame) -> DataFrame:
    """Per city: estimated distinct enrolled hotels (theta sketch), exact revenue."""
    return days.groupBy("city_name").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("hotel_id", THETA_LG_NOMINAL)).cast("bigint").alias("n_estimate"),
        F.sum("rev").alias("rev"),
    )


def approx_daily_booked_hotels(nightly: DataFrame) -> DataFrame:
    """Per night: estimated distinct hotels that sold a counted night."""
    return nightly.groupBy("date").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("hotel_id", THETA_LG_NOMINAL)).cast("bigint").alias("hotels_estimate")
    )


def approx_revenue_quantiles(nightly: DataFrame, city_of_hotel: DataFrame) -> DataFrame:
    """Per city: approximate 10th, 50th and 90th percentile of hotel-night revenue."""
    vals = nightly.where(F.col("rev").isNotNull()).join(city_of_hotel, "hotel_id")
    q = F.percentile_approx("rev", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    per = vals.groupBy("city_name").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return per.select(
        "city_name", "rows",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )
