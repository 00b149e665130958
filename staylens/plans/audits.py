"""Data-quality checks and reconciliations of the report's inputs and joins.

They make visible what the report silently drops: bookings and contracts that
cannot be used, subscriptions that find no offer or no revenue, revenue of
hotels outside the geography, and spreadsheet codes with conflicting flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.config import DEFAULT_PARAMS, ReportParams
from staylens.operators.intervals import overlap_days
from staylens.operators.relational import membership_flag, stage_row_counts
from staylens.plans.delivery import active_subscriptions
from staylens.plans.revenue import counted_bookings


def unknown_hotels(current: DataFrame, hotels: DataFrame) -> DataFrame:
    """Ids that current bookings name but no hotel has."""
    named = current.select("hotel_id").where("hotel_id IS NOT NULL").distinct()
    return named.join(hotels.select(F.col("id").alias("hotel_id")), "hotel_id", "left_anti")


def bookings_quarantine_reasons(current: DataFrame, unknown: DataFrame) -> DataFrame:
    """Current bookings with the first reason they cannot contribute, or NULL.

    ``unknown`` holds the ``unknown_hotels``.  They are few beside all hotels, so
    bookings need no shuffle to be told apart by them.

    Reasons, in order: missing_hotel, unknown_hotel, missing_dates,
    reversed_stay, missing_amount.  Zero-night stays, negative values,
    cancellations and unknown channels are not reasons.
    """
    flagged = membership_flag(current, unknown, "hotel_id", "_unknown_hotel")
    reason = (
        F.when(F.col("hotel_id").isNull(), F.lit("missing_hotel"))
        .when(F.col("_unknown_hotel"), F.lit("unknown_hotel"))
        .when(F.col("checkin").isNull() | F.col("checkout").isNull(), F.lit("missing_dates"))
        .when(F.col("checkout") < F.col("checkin"), F.lit("reversed_stay"))
        .when(F.col("selling_amount").isNull() & F.col("amount").isNull(), F.lit("missing_amount"))
    )
    return flagged.withColumn("reason", reason).drop("_unknown_hotel")


def contract_quarantine(details: DataFrame, agreements: DataFrame, hotels: DataFrame) -> DataFrame:
    """Distinct contract-validity rows with a problem, their copies and reason.

    Grouping treats NULL as equal to NULL, as the check requires.  Reasons,
    in order: unknown_hotel, unknown_agreement, missing_bound, reversed,
    repeated.
    """
    keys = ["hotel_id", "agreement_id", "valid_from", "valid_till"]
    grouped = details.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    grouped = membership_flag(grouped, hotels.select(F.col("id").alias("hotel_id")), "hotel_id", "_hotel")
    grouped = membership_flag(
        grouped, agreements.select(F.col("id").alias("agreement_id")), "agreement_id", "_agreement"
    )
    reason = (
        F.when(~F.col("_hotel"), F.lit("unknown_hotel"))
        .when(~F.col("_agreement"), F.lit("unknown_agreement"))
        .when(F.col("valid_from").isNull() | F.col("valid_till").isNull(), F.lit("missing_bound"))
        .when(F.col("valid_till") < F.col("valid_from"), F.lit("reversed"))
        .when(F.col("copies") > 1, F.lit("repeated"))
    )
    return grouped.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        *keys, "copies", "reason"
    )


def sheet_flag_conflicts(sheet: DataFrame) -> DataFrame:
    """Property codes listed more than once with different flags.

    The header row (smallest row_no) is ignored; a missing flag counts as a
    value of its own.  ``flags`` lists the distinct non-NULL flags in code
    point order.
    """
    first_row = sheet.select(F.min("row_no")).scalar()
    rows = sheet.where((F.col("row_no") > first_row) & F.col("property_code").isNotNull())
    per_code = rows.groupBy("property_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("flag")).alias("flags"),
        F.max(F.col("flag").isNull()).alias("has_missing"),
        F.coalesce(F.max(F.col("flag") == "0"), F.lit(False)).alias("cleared"),
    )
    distinct_values = F.size("flags") + F.when(F.col("has_missing"), 1).otherwise(0)
    return per_code.where(distinct_values >= 2).select(
        "property_code", "rows", "flags", "has_missing", "cleared"
    )


def revenue_outside_geography(
    current: DataFrame,
    hotels: DataFrame,
    clusters: DataFrame,
    cities: DataFrame,
    params: ReportParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Counted booking revenue whose hotel's geography chain is broken.

    Bookings are first summed per hotel (booking count, window nights and
    their revenue, computed from the stay and window bounds without
    expansion), so the hotel lookup joins one row per hotel rather than one
    per booking.
    """
    counted = counted_bookings(current, params)
    nights_in = F.greatest(
        overlap_days(F.col("checkin"), F.date_sub(F.col("checkout"), 1),
                     F.lit(params.start), F.lit(params.as_of)),
        F.lit(0),
    )
    per_hotel = counted.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(nights_in).alias("nights"),
        F.sum(F.col("share") * nights_in).alias("rev"),
    )
    h = hotels.select(F.col("id").alias("_hid"), F.col("cluster_id"))
    c = clusters.select(F.col("id").alias("_cid"), F.col("city_id"))
    ci = cities.select(F.col("id").alias("_city_found"))
    chained = (
        per_hotel.join(h, F.col("hotel_id") == F.col("_hid"), "left")
        .join(F.broadcast(c), F.col("cluster_id") == F.col("_cid"), "left")
        .join(F.broadcast(ci), F.col("city_id") == F.col("_city_found"), "left")
    )
    reason = (
        F.when(F.col("_hid").isNull(), F.lit("unknown_hotel"))
        .when(F.col("cluster_id").isNull(), F.lit("no_cluster"))
        .when(F.col("_cid").isNull(), F.lit("unknown_cluster"))
        .when(F.col("city_id").isNull(), F.lit("no_city"))
        .when(F.col("_city_found").isNull(), F.lit("unknown_city"))
    )
    return (
        chained.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(
            F.sum("bookings").cast("bigint").alias("bookings"),
            F.sum("nights").cast("bigint").alias("nights"),
            F.coalesce(F.sum("rev"), F.lit(0)).cast("double").alias("rev"),
        )
    )


def unmatched_active_subscriptions(
    subscriptions: DataFrame, live: DataFrame, offers: DataFrame, matched: DataFrame,
    params: ReportParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Active subscriptions of live hotels without an offer at their rate."""
    subs = active_subscriptions(subscriptions, params).join(live.select("hotel_id"), "hotel_id")
    missing = subs.join(matched.select("subscription_id").distinct(), "subscription_id", "left_anti")
    with_offer = membership_flag(missing, offers.select("hotel_id"), "hotel_id", "_has_offer")
    reason = (
        F.when(~F.col("_has_offer"), F.lit("no_offer"))
        .when(F.col("revenue_percentage").isNull(), F.lit("null_percentage"))
        .otherwise(F.lit("rate_mismatch"))
    )
    return with_offer.select("subscription_id", "hotel_id", "revenue_percentage", reason.alias("reason"))


def subscriptions_without_revenue(matched: DataFrame, attributed: DataFrame) -> DataFrame:
    """Matched subscriptions whose hotel has no attributed revenue at all."""
    return (
        matched.join(attributed.select("hotel_id").distinct(), "hotel_id", "left_anti")
        .select("subscription_id", "hotel_id", "start_date", "end_date")
        .dropDuplicates(["subscription_id"])
    )


def delivery_join_counts(
    subscriptions: DataFrame,
    live: DataFrame,
    matched: DataFrame,
    attributed: DataFrame,
    analysis: DataFrame,
    params: ReportParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Row counts at each stage of the delivery flow."""
    active = active_subscriptions(subscriptions, params)
    return stage_row_counts([
        ("active_subscriptions", active),
        ("active_live", active.join(live.select("hotel_id"), "hotel_id", "left_semi")),
        ("matched_offers", matched),
        ("attributed_revenue", attributed),
        ("delivery_analysis", analysis),
        ("delivery_status_non_null", analysis.where(F.col("delivery_status").isNotNull())),
    ])


def attribution_reconciliation(
    days_detail: DataFrame, attributed: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Active subscriptions' window revenue set against attributed revenue."""
    window = (
        days_detail.where(F.col("status") == params.active_status)
        .groupBy("subscription_id", "hotel_id")
        .agg(F.sum("rev").alias("window_rev"))
    )
    out = window.join(
        attributed.select("subscription_id", F.col("rev").alias("attributed_rev")), "subscription_id", "left"
    )
    return out.select(
        "subscription_id", "hotel_id", "window_rev", "attributed_rev",
        (F.col("window_rev") - F.coalesce(F.col("attributed_rev"), F.lit(0.0))).alias("gap"),
    )


def eligible_not_enrolled(
    live: DataFrame, categories: DataFrame, offers: DataFrame, days: DataFrame
) -> DataFrame:
    """Live hotels with offers that never enrolled in the window."""
    per_hotel = offers.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("offers"), F.max("take_rate_increase").alias("best_rate")
    )
    enrolled = days.select("hotel_id").distinct()
    return (
        live.join(per_hotel, "hotel_id")
        .join(enrolled, "hotel_id", "left_anti")
        .join(categories.select("hotel_id", "hotel_cat"), "hotel_id", "left")
        .select("hotel_id", "property_code", "city_name", "hotel_cat", "offers", "best_rate")
    )


def sheet_code_slips(cleared: DataFrame, hotels: DataFrame) -> DataFrame:
    """Cleared sheet codes that no hotel has, with the hotels they probably mean.

    Codes are compared in lower case without white space at their ends; a hotel is
    meant if one character more, less or other makes the codes equal, and only the
    nearest count.  Two such codes have a form in common: the code itself, or the
    code without one of its characters.  So codes are joined on hashes of these forms,
    and no code meets all hotels.
    """
    codes = cleared.where("property_code IS NOT NULL").select("property_code").distinct()
    named = hotels.where("property_code IS NOT NULL").select(F.col("id").alias("hotel_id"), "property_code")
    plain = lambda code: F.regexp_replace(F.lower(code), r"^\s+|\s+$", "")

    def with_forms(rows: DataFrame, code: str) -> DataFrame:
        text = F.col("text")
        shorter = F.transform(
            F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>")),
            lambda i: F.xxhash64(F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.length(text)))),
        )
        forms = F.array_distinct(F.concat(F.array(F.xxhash64(text)), shorter))
        return rows.withColumn("text", plain(code)).withColumn("form", F.explode(forms)).drop("text")

    lost = codes.join(named, "property_code", "left_anti").select(F.col("property_code").alias("sheet_code"))
    # hotels have several times more forms than rows, too many for a broadcast that their file size would suggest
    near = (
        with_forms(lost, "sheet_code").join(with_forms(named, "property_code").hint("merge"), "form")
        .withColumn("distance", F.levenshtein(plain("sheet_code"), plain("property_code"), 1)).where("distance >= 0")
        .select("sheet_code", "hotel_id", "property_code", "distance").distinct()
    )
    least = near.groupBy("sheet_code").agg(F.min("distance").alias("distance"))
    meant = near.join(least, ["sheet_code", "distance"]).join(
        codes.withColumn("already_cleared", F.lit(True)), "property_code", "left"
    ).withColumn("already_cleared", F.coalesce("already_cleared", F.lit(False)))
    return lost.join(meant, "sheet_code", "left").select(
        "sheet_code", "hotel_id", "property_code", "distance", "already_cleared"
    )
