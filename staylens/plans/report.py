"""The programme report: scorecards, trend series and headline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.config import DEFAULT_PARAMS, ReportParams
from staylens.functions.dates import date_spine
from staylens.functions.expressions import lakhs, percent_ratio, plain_number_text, strict_sum
from staylens.operators.relational import join_null_safe


def city_scorecard(participation: DataFrame, eligibility: DataFrame, contracted: DataFrame) -> DataFrame:
    """Per-city opt-in funnel: opted, eligible, cleared Smart, all Smart, rate.

    Cities must be present in all three inputs; the NULL city matches itself.
    ``total_opted`` counts hotels enrolled at any time since the start,
    eligible or not, so the rate may exceed 100 and is not capped.
    """
    opted = participation.select("city_name", F.col("n").alias("total_opted"))
    smart = contracted.select("city_name", F.col("n").alias("total_smart")).distinct()
    out = join_null_safe(join_null_safe(opted, eligibility, ["city_name"]), smart, ["city_name"])
    return out.select(
        "city_name",
        F.col("total_opted").cast("bigint"),
        F.col("total_eligible").cast("bigint"),
        F.col("total_c3_smart").cast("bigint").alias("total_c30_smart"),
        F.col("total_smart").cast("bigint"),
        percent_ratio(F.col("total_opted"), F.col("total_eligible")).alias("opt_percent"),
    )


def hub_scorecard(cities: DataFrame, contracted: DataFrame) -> DataFrame:
    """The city funnel summed to hubs, with the rate recomputed from the sums.

    A city is attached to every hub its name appears under (and counts fully
    in each); cities without a hub are dropped.
    """
    hubs = contracted.select("city_name", "hub").distinct()
    joined = join_null_safe(cities, hubs, ["city_name"]).where(F.col("hub").isNotNull())
    sums = joined.groupBy("hub").agg(
        F.sum("total_opted").alias("total_opted"),
        F.sum("total_eligible").alias("total_eligible"),
        F.sum("total_c30_smart").alias("total_c30_smart"),
        F.sum("total_smart").alias("total_smart"),
    )
    return sums.select(
        "hub", "total_opted", "total_eligible", "total_c30_smart", "total_smart",
        percent_ratio(F.col("total_opted"), F.col("total_eligible")).alias("opt_percent"),
    )


def trend_series(daily: DataFrame, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Points of the enrolment and take charts; take in lakhs, half-even."""
    return daily.select(
        "day", "date", "n",
        lakhs(F.col("take_incr"), params.display_unit, params.display_digits).alias("take_lakhs"),
    )


def _subject(as_of, live_count, take_lakhs):
    return F.concat(
        F.lit("["), F.date_format(as_of, "MMM-dd"), F.lit("] Boost Visibility ["),
        live_count.cast("string"), F.lit(" live][Rs. "), plain_number_text(take_lakhs),
        F.lit(" Lacs Take]"),
    )


def report_headline(days: DataFrame, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """One row: subscription rows live on ``as_of``, total take and subject line.

    ``live_count`` counts subscription rows, not hotels.  ``total_take`` is
    NULL if any take is NULL and 0 when there are no rows.
    """
    agg = days.agg(
        F.count_if(F.col("date") == F.lit(params.as_of)).alias("live_count"),
        strict_sum(F.col("take_incr")).cast("double").alias("total_take"),
    )
    out = agg.select(
        F.lit(params.as_of).alias("as_of"),
        F.col("live_count").cast("bigint"),
        "total_take",
        lakhs(F.col("total_take"), params.display_unit, params.display_digits).alias("take_lakhs"),
    )
    return out.withColumn("subject", _subject(F.col("as_of"), F.col("live_count"), F.col("take_lakhs")))


def headline_history(
    spark: SparkSession,
    days: DataFrame,
    first,
    last,
    params: ReportParams = DEFAULT_PARAMS,
) -> DataFrame:
    """The headline for every report date in ``[first, last]``.

    ``days`` must be the subscription days computed for ``as_of = last``.  A
    report on an earlier date X sees exactly the rows dated up to X (revenue
    of a night does not depend on the report date, and every table is read in
    its final state), so its live count is the rows dated X and its total is
    the running sum of daily take up to X, NULL from the first NULL on.  The
    whole history is therefore one aggregation over at most one row per day
    and one running window over that small series, not one job per date.
    """
    per_day = days.groupBy("date").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("take_incr").alias("_take"),
        F.count_if(F.col("take_incr").isNull()).alias("_nulls"),
    )
    spine = date_spine(spark, min(params.start, first), last).select(F.col("date").alias("as_of"))
    series = spine.join(F.broadcast(per_day), spine["as_of"] == per_day["date"], "left")
    running = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    hist = series.select(
        "as_of",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("live_count"),
        F.sum(F.coalesce(F.col("_take"), F.lit(0.0))).over(running).alias("_cum"),
        F.sum(F.coalesce(F.col("_nulls"), F.lit(0))).over(running).alias("_cum_nulls"),
    ).where((F.col("as_of") >= F.lit(first)) & (F.col("as_of") <= F.lit(last)))
    total = F.when(F.col("_cum_nulls") == 0, F.col("_cum")).cast("double")
    out = hist.select(
        "as_of", "live_count", total.alias("total_take"),
    ).withColumn("take_lakhs", lakhs(F.col("total_take"), params.display_unit, params.display_digits))
    return out.withColumn("subject", _subject(F.col("as_of"), F.col("live_count"), F.col("take_lakhs")))
