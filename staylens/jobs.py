"""Entry points: one function per result table, taking ``(spark, source_dir)``.

``source_dir`` is a folder holding the source tables as Parquet
(``<source_dir>/<table>.parquet``).  Each function returns a lazy DataFrame;
functions documented as *jobs* also write their side outputs before
returning.  Report parameters default to :data:`staylens.config.DEFAULT_PARAMS`.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.config import DEFAULT_PARAMS, ReportParams
from staylens.plans import audits as _audits
from staylens.plans import delivery as _delivery
from staylens.plans import offers as _offers
from staylens.plans import outcomes as _outcomes
from staylens.plans import pace as _pace
from staylens.plans import report as _report
from staylens.plans import revenue as _revenue
from staylens.plans.programme import Programme
from staylens.schemas import BOOKING_COLUMNS, SOURCE_SCHEMAS
from staylens.session import apply_job_settings, checkpoint_root, size_shuffles, source_tag, workspace_dir
from staylens.sources import publish as _pub
from staylens.sources.files import child_names, touch
from staylens.sources.handover import read_handover_csv, write_handover_csv
from staylens.sources.jdbc import database_sources
from staylens.sources.snapshot import parquet_sources, snapshot_tables
from staylens.sources.tables import SourceTables
from staylens.streaming.bookings import maintain_bookings


def programme(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT_PARAMS) -> Programme:
    """The lazily wired report run over the tables in ``source_dir``."""
    apply_job_settings(spark)
    size_shuffles(spark, source_dir)
    return Programme(spark, SourceTables(spark, source_dir), params)


def maintained_programme(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT_PARAMS) -> Programme:
    """The same run over the maintained bookings table, for jobs that run again and again.

    Only change rows that came since the last job are merged; see
    :mod:`staylens.streaming.bookings`.
    """
    size_shuffles(spark, source_dir)
    current = maintain_bookings(spark, source_dir, params=params).current_bookings()
    return Programme(spark, SourceTables(spark, source_dir), params, current=current)


# ---------------------------------------------------------------- portfolio
def live_hotels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live hotels with property code and city name."""
    return programme(spark, source_dir).live_hotels


def hotel_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every hotel with decoded status, cluster, city and hub."""
    return programme(spark, source_dir).hotel_directory


def current_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Smart contracts valid on the report date, with labels and geography."""
    return programme(spark, source_dir).current_contracts


def hotel_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment memberships of live hotels."""
    return programme(spark, source_dir).hotel_segments


def hotel_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """One category per live hotel."""
    return programme(spark, source_dir).hotel_categories


def flagged_smart_hotels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Smart hotels cleared by the account team's sheet."""
    return programme(spark, source_dir).flagged_smart_hotels


def city_eligibility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-city eligible and cleared-Smart counts."""
    return programme(spark, source_dir).city_eligibility


def contracted_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracted Smart hotels per city, per hub of the city name."""
    return programme(spark, source_dir).contracted_by_city


# ---------------------------------------------------------------- revenue
def bookings_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: bring the table of current bookings up to date and return it: the latest version of every booking."""
    return maintain_bookings(spark, source_dir).current_bookings()


def nightly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per hotel and night of the report window."""
    return programme(spark, source_dir).nightly_revenue


def subscription_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions of live hotels expanded to report days."""
    return programme(spark, source_dir).subscription_days


def daily_take(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolled hotels and extra take per day."""
    return programme(spark, source_dir).daily_take


def city_participation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolled hotels and their revenue per city."""
    return programme(spark, source_dir).city_participation


# ---------------------------------------------------------------- report
def city_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-city opt-in funnel."""
    return programme(spark, source_dir).city_scorecard


def hub_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-hub opt-in funnel."""
    return programme(spark, source_dir).hub_scorecard


def trend_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart points: enrolled hotels and take in lakhs per day."""
    return programme(spark, source_dir).trend_series


def report_headline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures and subject line of the report."""
    return programme(spark, source_dir).report_headline


# ---------------------------------------------------------------- delivery
def offers_parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offers with numeric revenue and a rate key."""
    return programme(spark, source_dir).offers_parsed


def attributed_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attributed revenue per active subscription."""
    return programme(spark, source_dir).attributed_revenue


def matched_offers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active subscriptions paired with offers at their rate."""
    return programme(spark, source_dir).matched_offers


def delivery_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promised versus delivered revenue per matched subscription."""
    return programme(spark, source_dir).delivery_analysis


def delivery_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per delivery status plus a total."""
    return programme(spark, source_dir).delivery_summary


def baseline_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seasonal and trend forecasts of each subscription's baseline week."""
    return programme(spark, source_dir).baseline_revenue_forecast


def delivery_status_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted chance that each active subscription delivers its promise.

    Trains a logistic regression when called; the returned frame scores every
    matched active subscription.  Attribution and both forecasts read the
    maintained bookings table.
    """
    return maintained_programme(spark, source_dir).delivery_status_model


def forecast_accuracy_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error of the baseline-week forecasts and offer baselines per city."""
    return programme(spark, source_dir).forecast_accuracy_by_city


def delivery_model_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy of the delivery model on its training and held-out rows."""
    return maintained_programme(spark, source_dir).delivery_model_quality


# ---------------------------------------------------------------- breakdowns and audits
def booking_nights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Night-grain fact of every counted booking."""
    return programme(spark, source_dir).booking_nights


def bookings_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current bookings with stay length, net value, local date and geography."""
    return programme(spark, source_dir).bookings_enriched


def revenue_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nightly revenue split by booking channel."""
    return programme(spark, source_dir).revenue_by_source


def hotel_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hotel revenue per calendar month."""
    return programme(spark, source_dir).hotel_monthly_revenue


def city_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and earning hotels per city and night."""
    return programme(spark, source_dir).city_daily_revenue


def approx_city_participation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated enrolled hotels per city, exact revenue."""
    return programme(spark, source_dir).approx_city_participation


def approx_daily_booked_hotels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated hotels selling per night."""
    return programme(spark, source_dir).approx_daily_booked_hotels


def approx_revenue_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate revenue percentiles per city."""
    return programme(spark, source_dir).approx_revenue_quantiles


def hub_daily_take(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolment and take per hub and day."""
    return programme(spark, source_dir).hub_daily_take


def category_daily_take(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolment and take per category and day."""
    return programme(spark, source_dir).category_daily_take


def take_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take by hub and category with subtotals."""
    return programme(spark, source_dir).take_rollup


def top_take_hotels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten hotels with the most extra take."""
    return programme(spark, source_dir).top_take_hotels


def cumulative_take(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running total of extra take."""
    return programme(spark, source_dir).cumulative_take


def weekly_take(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolment and take per calendar week."""
    return programme(spark, source_dir).weekly_take


def take_by_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and take per commission percentage and day."""
    return programme(spark, source_dir).take_by_rate


def subscription_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlapping subscription pairs of one hotel."""
    return programme(spark, source_dir).subscription_overlaps


def enrolment_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Continuous enrolment runs per hotel."""
    return programme(spark, source_dir).enrolment_spans


def subscription_status_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions per raw status spelling."""
    return programme(spark, source_dir).subscription_status_audit


def contract_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracts, hotels and rooms per hub and contract type."""
    return programme(spark, source_dir).contract_type_mix


def frontier_hotels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live frontier-tagged hotels."""
    return programme(spark, source_dir).frontier_hotels


def city_category_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live hotels per city and category."""
    return programme(spark, source_dir).city_category_mix


def category_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hotels whose category changed over the window."""
    return programme(spark, source_dir).category_transitions


def city_name_hub_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hubs grouped by shared city names."""
    return programme(spark, source_dir).city_name_hub_groups


def sheet_flag_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sheet codes with conflicting flags."""
    return programme(spark, source_dir).sheet_flag_conflicts


def revenue_outside_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue dropped for broken geography."""
    return programme(spark, source_dir).revenue_outside_geography


def unmatched_active_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active subscriptions without an offer at their rate."""
    return programme(spark, source_dir).unmatched_active_subscriptions


def subscriptions_without_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched subscriptions without attributed revenue."""
    return programme(spark, source_dir).subscriptions_without_revenue


def delivery_join_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts at each delivery stage."""
    return programme(spark, source_dir).delivery_join_counts


def attribution_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Window revenue against attributed revenue."""
    return programme(spark, source_dir).attribution_reconciliation


def eligible_not_enrolled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offered live hotels that never enrolled."""
    return programme(spark, source_dir).eligible_not_enrolled


def attributed_revenue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of attributed revenue."""
    return programme(spark, source_dir).attributed_revenue_summary


def delivery_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery outcomes per city."""
    return programme(spark, source_dir).delivery_by_city


def late_revenue_restatement(spark: SparkSession, source_dir: str, cutoff=None) -> DataFrame:
    """Nightly revenue known at a cutoff against revenue known now.

    ``cutoff`` defaults to 2018-08-01 00:00 UTC.
    """
    import datetime as dt

    if cutoff is None:
        cutoff = dt.datetime(2018, 8, 1, tzinfo=dt.timezone.utc)
    return programme(spark, source_dir).late_revenue_restatement(cutoff)


def property_sheet_import(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sheet rows that clear a property code for the programme."""
    return programme(spark, source_dir).cleared_sheet


def sheet_code_slips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleared sheet codes that no hotel has, with the hotels they probably mean."""
    p = programme(spark, source_dir)
    return _audits.sheet_code_slips(p.cleared_sheet, p.t.hotels)


def offer_baseline_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """The days whose revenue each offer took as its baseline."""
    p = programme(spark, source_dir)
    return _delivery.offer_baseline_window(p.t.offers, p.t.offer_runs, p.params)


def delivery_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each active subscription's delivery day by day."""
    return programme(spark, source_dir).delivery_timeline


def take_outlook(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extra take after the report date: booked so far, and forecast."""
    return programme(spark, source_dir).take_outlook


def take_outlook_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far earlier take outlooks were from what came."""
    return programme(spark, source_dir).take_outlook_accuracy


def uplift_against_peers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolled hotels' revenue change beside that of hotels that never enrolled."""
    return programme(spark, source_dir).uplift_against_peers


def enrolment_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hotels with an offer and no running subscription, with their chance to enrol in the next 30 days."""
    return programme(spark, source_dir).enrolment_leads


def enrolment_leads_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well leads of earlier report dates foretold who enrolled, beside one constant probability."""
    return programme(spark, source_dir).enrolment_leads_quality


def enrolment_spillover(spark: SparkSession, source_dir: str) -> DataFrame:
    """What never-enrolled hotels' revenue gains or loses, per hub, as their neighbours enrol."""
    return programme(spark, source_dir).enrolment_spillover


# ---------------------------------------------------------------- jobs that write
def _out(spark: SparkSession, kind: str, source_dir: str, out_dir: str | None) -> str:
    return out_dir or workspace_dir(spark, kind, source_tag(source_dir))


def source_snapshot(
    spark: SparkSession, source_dir: str, out_dir: str | None = None,
    databases: Mapping[str, tuple[str, ...]] | None = None, properties: dict[str, str] | None = None,
) -> DataFrame:
    """Job: copy the twelve source tables to Parquet folders; rows per table.

    ``databases`` maps JDBC addresses to the tables they hold; tables in none of
    them are read from ``source_dir``, among them the sheet export.  Each table is
    checked against its declared schema before copying.
    """
    apply_job_settings(spark)
    frames = {}
    for url, tables in (databases or {}).items():
        frames |= database_sources(spark, url, properties, tables=tables)
    frames |= parquet_sources(spark, source_dir, tuple(name for name in SOURCE_SCHEMAS if name not in frames))
    return snapshot_tables(spark, frames, _out(spark, "snapshot", source_dir, out_dir))


ELIGIBILITY_SCHEMA = "city_name STRING, total_eligible BIGINT, total_c3_smart BIGINT"


def eligibility_export(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: write the per-city eligibility counts as the CSV hand-over file and
    read them back with the declared schema.  The counts have one row per city
    name (a fixed-size table), so the file is written as one part."""
    path = f"{_out(spark, 'handover', source_dir, out_dir)}/city_eligibility_csv"
    write_handover_csv(programme(spark, source_dir).city_eligibility, path)
    return read_handover_csv(spark, path, ELIGIBILITY_SCHEMA)


def daily_take_report(
    spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT_PARAMS, out_dir: str | None = None
) -> DataFrame:
    """Job: the enrolment-and-take flow for one report date.

    Publishes daily_take, trend_series and city_participation under the
    report date and returns the published daily_take.  Subscription days are
    computed once (bookings are read once) and reused by all three tables.
    """
    root = _out(spark, "published", source_dir, out_dir)
    p = maintained_programme(spark, source_dir, params)
    days = p.subscription_days_detail.persist()
    try:
        _pub.publish(p.daily_take, root, "daily_take", params.as_of)
        _pub.publish(p.trend_series, root, "trend_series", params.as_of)
        _pub.publish(p.city_participation, root, "city_participation", params.as_of)
    finally:
        days.unpersist()
    return _pub.read_published(spark, root, "daily_take", params.as_of)


def delivery_report(
    spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT_PARAMS, out_dir: str | None = None
) -> DataFrame:
    """Job: attribute revenue, match offers, score delivery and count statuses.

    Publishes attributed_revenue, delivery_analysis, delivery_join_counts and
    delivery_summary under the report date; returns the published summary.
    Attribution is one join of bookings and subscriptions, so bookings are
    read once however many subscriptions are active.
    """
    root = _out(spark, "published", source_dir, out_dir)
    p = maintained_programme(spark, source_dir, params)
    _pub.publish(p.attributed_revenue, root, "attributed_revenue", params.as_of)
    # later stages read the published copies, which also cuts their lineage
    attributed = _pub.read_published(spark, root, "attributed_revenue", params.as_of)
    analysis = _delivery.delivery_analysis(p.matched_offers, attributed, params)
    _pub.publish(analysis, root, "delivery_analysis", params.as_of)
    analysis = _pub.read_published(spark, root, "delivery_analysis", params.as_of)
    counts = _audits.delivery_join_counts(
        p.t.subscriptions, p.live_hotels, p.matched_offers, attributed, analysis, params
    )
    _pub.publish(counts, root, "delivery_join_counts", params.as_of)
    _pub.publish(_delivery.delivery_summary(analysis), root, "delivery_summary", params.as_of)
    return _pub.read_published(spark, root, "delivery_summary", params.as_of)


def boost_report_publish(
    spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT_PARAMS, out_dir: str | None = None
) -> DataFrame:
    """Job: publish the whole report for one date and return its headline.

    Publishes city_scorecard, hub_scorecard, delivery_summary, trend_series
    and report_headline, each under the report date; rerunning a date
    replaces only that date's partitions.
    """
    root = _out(spark, "published", source_dir, out_dir)
    p = maintained_programme(spark, source_dir, params)
    days = p.subscription_days_detail.persist()
    contracts = p.current_contracts.persist()
    try:
        _pub.publish(p.city_scorecard, root, "city_scorecard", params.as_of)
        _pub.publish(p.hub_scorecard, root, "hub_scorecard", params.as_of)
        _pub.publish(p.delivery_summary, root, "delivery_summary", params.as_of)
        _pub.publish(p.trend_series, root, "trend_series", params.as_of)
        _pub.publish(p.report_headline, root, "report_headline", params.as_of)
    finally:
        days.unpersist()
        contracts.unpersist()
    return _pub.read_published(spark, root, "report_headline", params.as_of, keep_date=True).select(
        "as_of", "live_count", "total_take", "take_lakhs", "subject"
    )


def report_history(
    spark: SparkSession,
    source_dir: str,
    first: _dt.date = _dt.date(2018, 7, 1),
    last: _dt.date = _dt.date(2018, 9, 30),
    params: ReportParams = DEFAULT_PARAMS,
    out_dir: str | None = None,
) -> DataFrame:
    """Job: backfill the headline for every report date in ``[first, last]``.

    The whole history comes from one pass over the subscription days of the
    last date.  Dates already published with the same parameters are left as
    they are; the missing ones are written in one job, each as its own
    partition, so a run that stopped part-way is completed by running it again.
    """
    root = os.path.join(_out(spark, "published", source_dir, out_dir), "report_history")
    # other parameters (a later report start, say) give another history
    table = hashlib.sha1(repr(params.with_as_of(_dt.date.min)).encode()).hexdigest()[:12]
    done = set(_pub.published_dates(spark, root, table))
    wanted = [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]
    missing = [d for d in wanted if d not in done]
    if missing:
        p = programme(spark, source_dir, params.with_as_of(last))
        hist = _report.headline_history(spark, p.subscription_days, first, last, p.params)
        _pub.publish(hist.where(hist["as_of"].isin(missing)), root, table)
    out = _pub.read_published(spark, root, table, keep_date=True)
    return out.where((out["as_of"] >= first) & (out["as_of"] <= last)).select(
        "as_of", "live_count", "total_take", "take_lakhs", "subject"
    )


def hotel_daily_revenue_history(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: write nightly revenue per hotel over all recorded nights, for forecasts and models to read."""
    path = os.path.join(_out(spark, "history", source_dir, out_dir), "hotel_daily_revenue")
    p = maintained_programme(spark, source_dir)
    _revenue.revenue_history(p.stay_bookings_current, p.geo_hotels, p.params).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def booking_pace(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: write how each hotel night's revenue built up day by day, for forecasts to learn what was known when."""
    path = os.path.join(_out(spark, "history", source_dir, out_dir), "booking_pace")
    p = programme(spark, source_dir)
    _pace.booking_pace(p.t.bookings, p.geo_hotels, p.params).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def take_statements(
    spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT_PARAMS, out_dir: str | None = None
) -> DataFrame:
    """Job: bill each subscription's extra take by month, and correct months billed before.

    Every calendar month that has ended gets one statement, a partition of the
    statements table.  Issued ones are never written again; a new one corrects what
    they billed, also for changes that reached the log late.
    """
    root = _out(spark, "statements", source_dir, out_dir)
    path, record = os.path.join(root, f"from-{params.start}"), os.path.join(root, f"issued-from-{params.start}")
    issued = child_names(spark, record)
    months = [first for first, _ in _pace.statement_months(params)]
    missing = [month for month in months if str(month) not in issued]
    if missing:
        checkpoint_root(spark)
        p = programme(spark, source_dir, params)
        new = F.col("statement_month").isin(missing)
        takes = _pace.statement_takes(p.t.subscriptions, p.t.bookings, p.live_hotels, p.geo_hotels, params).where(new)
        if len(missing) < len(months):
            takes = takes.unionByName(spark.read.parquet(path).where(~new).select(takes.columns))
        # what a stopped run left of a month is replaced
        _pace.with_corrections(takes).where(new).checkpoint().write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("statement_month").parquet(path)
        for month in missing:
            touch(spark, os.path.join(record, str(month)))
    return spark.read.parquet(path).where(F.col("statement_month") <= F.lit(params.as_of)).select(
        "statement_month", "subscription_id", "service_month", "hotel_id", "take", "billed", "due"
    )


def renewals_by_delivery(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: store the delivery timeline, and count renewals by the status that subscriptions ended with."""
    path = os.path.join(_out(spark, "history", source_dir, out_dir), "delivery_timeline")
    p = maintained_programme(spark, source_dir)
    p.delivery_timeline.write.mode("overwrite").parquet(path)
    return _outcomes.renewals_by_delivery(spark.read.parquet(path), p.t.subscriptions, p.params)


def _offer_inputs(p: Programme) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rates in use, past enrolments and revenue history; stays from the report date on are left out."""
    past = p.bookings_current.where(F.col("checkin") < F.lit(p.params.as_of))
    history = _revenue.revenue_history(past, p.geo_hotels, p.params)
    rates = p.offers_parsed.where("rate_key IS NOT NULL").select("rate_key").distinct()
    return rates, _offers.past_enrolments(p.t.subscriptions, p.live_hotels, past, p.geo_hotels, history, p.params), history


def offers_refresh(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: write fresh offers for every live hotel and rate in use."""
    path = os.path.join(_out(spark, "history", source_dir, out_dir), "offers")
    p = maintained_programme(spark, source_dir)
    _offers.refreshed_offers(p.live_hotels, *_offer_inputs(p), p.params).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def offers_refresh_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far promised revenue is from what held-out enrolments earned."""
    return _offers.offer_errors(*_offer_inputs(maintained_programme(spark, source_dir))[:2])


def bookings_quarantine(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: split current bookings into a clean table and a quarantine table.

    Returns the quarantine (id, hotel_id, reason).  Every current booking
    lands in exactly one of the two tables.  The hotel ids that no hotel has are
    stored first, so both tables are written without shuffling the bookings.
    """
    root = _out(spark, "quality", source_dir, out_dir)
    p = maintained_programme(spark, source_dir)
    _audits.unknown_hotels(p.bookings_current, p.t.hotels).write.mode("overwrite").parquet(f"{root}/unknown_hotels")
    reasons = _audits.bookings_quarantine_reasons(p.bookings_current, spark.read.parquet(f"{root}/unknown_hotels"))
    reasons.where(reasons["reason"].isNull()).select(*BOOKING_COLUMNS).write.mode("overwrite").parquet(
        f"{root}/bookings_clean"
    )
    reasons.where(reasons["reason"].isNotNull()).select("id", "hotel_id", "reason").write.mode("overwrite").parquet(
        f"{root}/bookings_quarantine"
    )
    return spark.read.parquet(f"{root}/bookings_quarantine")


def contract_quarantine(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: write contract-validity rows with a problem to a quarantine table."""
    root = _out(spark, "quality", source_dir, out_dir)
    programme(spark, source_dir).contract_quarantine.write.mode("overwrite").parquet(
        f"{root}/contract_quarantine"
    )
    return spark.read.parquet(f"{root}/contract_quarantine")

