"""What became of enrolments: delivery over time, renewals, uplift against peers, and spillover to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.config import DEFAULT_PARAMS, ReportParams
from staylens.functions.dates import local_date
from staylens.functions.expressions import percent_ratio
from staylens.operators.intervals import clip, expand_days
from staylens.plans.delivery import attributed_stays, delivery_status, matched_offers


def active_days(subscriptions: DataFrame, changes: DataFrame, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The days of the window on which each subscription ran with the active status.

    A day's status is that of the latest change up to the end of that local day.
    """
    changed_on = local_date(F.col("changed_at"), params.local_offset_minutes).alias("since")
    daily = changes.groupBy("subscription_id", changed_on).agg(F.max_by("status", "changed_at").alias("now"))
    until = F.date_sub(F.lead("since").over(Window.partitionBy("subscription_id").orderBy("since")), 1)
    active = daily.withColumn("until", until).where(F.col("now") == params.active_status)
    lo, hi = clip(F.col("start_date"), F.col("end_date"), params.start, params.as_of)
    periods = subscriptions.where("start_date IS NOT NULL AND end_date IS NOT NULL").join(active, "subscription_id")
    days = expand_days(periods, F.greatest(lo, "since"), F.least(hi, F.coalesce("until", hi)), "date")
    return days.select("subscription_id", "date")


def delivery_timeline(
    subscriptions: DataFrame,
    changes: DataFrame,
    live: DataFrame,
    parsed_offers: DataFrame,
    current: DataFrame,
    geo_hotels: DataFrame,
    params: ReportParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Revenue to date against the promise, for every day a subscription was active.

    Attributed nights are summed per subscription and date before they are
    added up over time, so a subscription's ordered rows are bounded by its days.
    """
    promises = matched_offers(
        subscriptions.withColumn("status", F.lit(params.active_status)), live, parsed_offers, params
    ).select("subscription_id", "hotel_id", "start_date", "current_revenue", "revenue_delta").distinct()
    active = active_days(subscriptions, changes, params).join(promises, "subscription_id", "left_semi")
    periods = subscriptions.join(geo_hotels, "hotel_id", "left_semi").join(
        active.select("subscription_id").distinct(), "subscription_id", "left_semi"
    ).select("subscription_id", "hotel_id", "start_date", F.least("end_date", F.lit(params.as_of)).alias("hi"))
    stays = attributed_stays(current, params).join(periods, "hotel_id").where("booked_on >= start_date")
    nights = expand_days(stays, F.greatest("checkin", "start_date"), F.least("last_night", "hi"), "date")
    earned = nights.groupBy("subscription_id", "date").agg(F.sum("share").cast("decimal(28,13)").alias("share"))
    both = active.withColumn("active", F.lit(True)).join(earned, ["subscription_id", "date"], "full_outer")
    to_date = F.sum("share").over(Window.partitionBy("subscription_id").orderBy("date"))
    rows = both.withColumn("rev_to_date", F.coalesce(to_date.cast("double"), F.lit(0.0))).where("active").join(
        promises, "subscription_id"
    )
    promised = F.col("current_revenue") / F.lit(float(params.baseline_days)) * (
        F.lit(1.0) + F.col("revenue_delta") / F.lit(100.0)
    )
    elapsed = F.greatest(F.datediff("date", "start_date"), F.lit(1))
    rows = rows.withColumn("promised_perday", promised).withColumn(
        "actual_perday", F.col("rev_to_date") / elapsed.cast("double")
    ).withColumn("percent_delivered", percent_ratio(F.col("actual_perday"), F.col("promised_perday")))
    return rows.select(
        "subscription_id", "hotel_id", "date", "rev_to_date", "promised_perday", "actual_perday", "percent_delivered",
        delivery_status(F.col("percent_delivered"), params).alias("delivery_status"),
    )


def renewals_by_delivery(
    timeline: DataFrame, subscriptions: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """How many ended subscriptions of each final delivery status the hotel followed up with another.

    A follow-up starts later, by the report date, and ends later.  Ends are
    reduced to one per hotel and start date before they are ordered.
    """
    last = timeline.groupBy("subscription_id").agg(F.max("date").alias("date"))
    final = timeline.join(last, ["subscription_id", "date"]).select("subscription_id", "delivery_status").distinct()
    known = subscriptions.where(F.col("start_date") <= F.lit(params.as_of))
    later = Window.partitionBy("hotel_id").orderBy(F.desc("start_date")).rowsBetween(Window.unboundedPreceding, -1)
    ends = known.groupBy("hotel_id", "start_date").agg(F.max("end_date").alias("last_end")).select(
        "hotel_id", "start_date", F.max("last_end").over(later).alias("later_end")
    )
    ended = known.where(F.col("end_date") < F.lit(params.as_of)).join(ends, ["hotel_id", "start_date"])
    return final.join(ended.select("subscription_id", "end_date", "later_end"), "subscription_id").groupBy(
        "delivery_status"
    ).agg(
        F.count(F.lit(1)).alias("ended"), F.count_if(F.col("later_end") > F.col("end_date")).alias("renewed")
    ).withColumn("renewal_percent", F.col("renewed") / F.col("ended") * F.lit(100.0))


def uplift_against_peers(
    spans: DataFrame, live: DataFrame, subscriptions: DataFrame, history: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Each enrolment run's revenue change beside that of the city's hotels that never enrolled.

    The week before a run is compared with the run up to the report date.  Runs
    whose week before holds days of an earlier run are left out.  Peers' revenue
    is summed per city and date first, so no pairs of hotels arise.
    """
    week = params.baseline_days
    homes = live.where("city_name IS NOT NULL").select("hotel_id", "city_name")
    peers = homes.join(subscriptions, "hotel_id", "left_anti")
    previous = F.lag("span_end").over(Window.partitionBy("hotel_id").orderBy("span_start"))
    runs = spans.select("hotel_id", "span_start", "span_end", previous.alias("previous")).where(
        (F.col("span_start") <= F.lit(params.as_of))
        & (F.col("previous").isNull() | (F.col("previous") < F.date_sub("span_start", week)))
    ).join(homes, "hotel_id").withColumn("last", F.least("span_end", F.lit(params.as_of)))
    own = history.select("hotel_id", "date", F.col("rev").alias("own"))
    others = history.join(peers, "hotel_id").groupBy("city_name", "date").agg(F.sum("rev").alias("others"))
    days = expand_days(runs, F.date_sub("span_start", week), F.col("last"), "date").join(
        own, ["hotel_id", "date"], "left"
    ).join(others, ["city_name", "date"], "left")
    before = F.col("date") < F.col("span_start")
    length = (F.datediff("last", "span_start") + 1).cast("int")
    total = lambda name, when: F.coalesce(F.sum(F.when(when, F.col(name))), F.lit(0.0))
    sums = days.groupBy("hotel_id", "city_name", "span_start", length.alias("days")).agg(
        (total("own", before) / week).alias("before_perday"), total("own", ~before).alias("during"),
        (total("others", before) / week).alias("peer_before_perday"), total("others", ~before).alias("peer_during"),
    )
    counted = peers.groupBy("city_name").agg(F.count(F.lit(1)).alias("peers"))
    expected = F.try_divide(F.col("before_perday") * F.col("peer_during_perday"), F.col("peer_before_perday"))
    return (
        sums.join(counted, "city_name", "left")
        .withColumn("peers", F.coalesce("peers", F.lit(0)).cast("bigint"))
        .withColumn("during_perday", F.col("during") / F.col("days"))
        .withColumn("peer_during_perday", F.col("peer_during") / F.col("days"))
        .withColumn("expected_perday", expected)
        .withColumn("uplift_perday", F.col("during_perday") - F.col("expected_perday"))
        .withColumn("uplift_percent", F.try_divide("uplift_perday", "expected_perday") * F.lit(100.0))
        .select(
            "hotel_id", "span_start", "days", "peers", "before_perday", "during_perday", "peer_before_perday",
            "peer_during_perday", "expected_perday", "uplift_perday", "uplift_percent",
        )
    )


def enrolment_spillover(
    live: DataFrame, directory: DataFrame, subscriptions: DataFrame, nightly: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Per hub, what never-enrolled hotels' nightly revenue gains or loses as their neighbours enrol.

    Least squares with an effect for each hotel and each date: revenue against
    the share of the cluster's live hotels that are enrolled that night.  A
    negative ``spillover`` means that neighbours lose.  ``std_error`` lets the
    nights and hotels of one cluster depend on each other; it needs three
    clusters.  Both are null where shares move alike in all clusters.

    Hotels of a cluster share its enrolment, and each has every date, so sums
    per cluster and date give the same fit as the hotels' own nights.
    """
    homes = live.select("hotel_id").join(
        directory.where("hub_id IS NOT NULL").select("hotel_id", "cluster_id", "hub_id"), "hotel_id"
    )
    observed = homes.join(subscriptions, "hotel_id", "left_anti")
    lo, hi = clip(F.col("start_date"), F.col("end_date"), params.start, params.as_of)
    periods = subscriptions.where("start_date IS NOT NULL AND end_date IS NOT NULL").join(homes, "hotel_id")
    enrolled = expand_days(periods, lo, hi, "date").groupBy("cluster_id", "date").agg(
        F.count_distinct("hotel_id").alias("enrolled")
    )
    earned = nightly.join(observed, "hotel_id").groupBy("cluster_id", "date").agg(F.sum("rev").alias("rev"))
    sizes = homes.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("members"))
    cells = (
        observed.groupBy("hub_id", "cluster_id").agg(F.count(F.lit(1)).alias("hotels"))
        .join(sizes, "cluster_id")
        .withColumn("date", F.explode(F.sequence(F.lit(params.start), F.lit(params.as_of))))
        .join(enrolled, ["cluster_id", "date"], "left").join(earned, ["cluster_id", "date"], "left")
        .fillna(0, ["enrolled", "rev"])
    )
    cluster, night, hub = Window.partitionBy("cluster_id"), Window.partitionBy("hub_id", "date"), Window.partitionBy("hub_id")
    # from the first date's share on: a cluster's level is part of its hotels' effects, and equal moves give equal numbers
    moved = (F.col("enrolled") - F.min_by("enrolled", "date").over(cluster)) / F.col("members")
    mean = lambda total, over: F.sum(total).over(over) / F.sum("hotels").over(over)
    fitted = (
        cells.withColumn("share", moved).withColumn("shares", F.col("share") * F.col("hotels"))
        .withColumn("apart", F.max("share").over(night) > F.min("share").over(night))
        .withColumn("r", F.col("share") - F.avg("share").over(cluster) - mean("shares", night) + mean("shares", hub))
        .withColumn("y", F.col("rev") - F.avg("rev").over(cluster) - F.col("hotels") * (mean("rev", night) - mean("rev", hub)))
    )
    spillover = F.sum("ry").over(hub) / F.sum("rr").over(hub)
    return (
        fitted.groupBy("hub_id", "cluster_id", "hotels").agg(
            F.sum(F.col("r") * F.col("y")).alias("ry"), F.sum(F.col("r") * F.col("r") * F.col("hotels")).alias("rr"),
            F.max("apart").alias("apart"),
        )
        .withColumn("apart", F.max("apart").over(hub))
        .withColumn("spillover", F.when(F.col("apart"), spillover))
        .withColumn("s", F.col("ry") - F.col("spillover") * F.col("rr"))
        .groupBy("hub_id", "spillover").agg(
            F.sum("hotels").alias("hotels"),
            F.when(F.count(F.lit(1)) >= 3, F.sqrt(F.sum(F.col("s") * F.col("s"))) / F.sum("rr")).alias("std_error"),
        )
        .select("hub_id", "hotels", "spillover", "std_error")
    )
