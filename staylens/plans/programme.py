"""All analyses of one report run, wired together over one set of tables.

:class:`Programme` builds each intermediate result once (as a lazy plan) and
hands it to the analyses that need it, so a job that publishes several tables
reuses the same current bookings, nightly revenue and subscription days.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.config import DEFAULT_PARAMS, ReportParams
from staylens.plans import audits, delivery, forecast, leads, model, outcomes, outlook, portfolio, report, revenue, take
from staylens.session import checkpoint_root


class Programme:
    """Lazy results of one report run over ``tables`` with ``params``.

    ``tables`` is any object with the source tables as attributes
    (:class:`staylens.sources.tables.SourceTables` or ``FrameTables``).
    ``current`` optionally gives the merged bookings (latest version of every
    booking, all columns), such as the maintained table, instead of merging the
    change log again.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables,
        params: ReportParams = DEFAULT_PARAMS,
        current: DataFrame | None = None,
    ):
        self.spark = spark
        self.t = tables
        self.params = params
        self._current = current

    # ----------------------------------------------------------------- portfolio
    @cached_property
    def geography(self) -> DataFrame:
        return portfolio.cluster_geography(self.t.clusters, self.t.cities, self.t.hubs)

    @cached_property
    def geo_hotels(self) -> DataFrame:
        return portfolio.hotels_with_city(self.t.hotels, self.t.clusters, self.t.cities)

    @cached_property
    def hotel_directory(self) -> DataFrame:
        t = self.t
        return portfolio.hotel_directory(t.hotels, t.clusters, t.cities, t.hubs, t.enums)

    @cached_property
    def live_hotels(self) -> DataFrame:
        return portfolio.live_hotels(self.t.hotels, self.t.clusters, self.t.cities, self.params)

    @cached_property
    def current_contracts(self) -> DataFrame:
        t = self.t
        return portfolio.current_contracts(
            t.hotels, t.hotel_agreement_details, t.agreements, t.clusters, t.cities, t.hubs,
            t.enums, self.params,
        )

    @cached_property
    def segment_flags(self) -> DataFrame:
        return portfolio.segment_flags(
            self.live_hotels, self.t.hotels, self.current_contracts, self.t.taggings, self.params
        )

    @cached_property
    def hotel_segments(self) -> DataFrame:
        return portfolio.hotel_segments(self.segment_flags)

    @cached_property
    def categorised(self) -> DataFrame:
        return portfolio.hotel_category(self.segment_flags)

    @cached_property
    def hotel_categories(self) -> DataFrame:
        return portfolio.hotel_categories(self.segment_flags)

    @cached_property
    def cleared_sheet(self) -> DataFrame:
        return portfolio.cleared_sheet_codes(self.t.property_sheet, self.params)

    @cached_property
    def flagged_smart_hotels(self) -> DataFrame:
        return portfolio.flagged_smart_hotels(self.categorised, self.cleared_sheet)

    @cached_property
    def city_eligibility(self) -> DataFrame:
        return portfolio.city_eligibility(self.t.offers, self.live_hotels, self.flagged_smart_hotels)

    @cached_property
    def contracted_by_city(self) -> DataFrame:
        return portfolio.contracted_by_city(self.current_contracts)

    # ----------------------------------------------------------------- revenue
    @cached_property
    def bookings_current(self) -> DataFrame:
        if self._current is not None:
            return self._current
        return revenue.bookings_current(self.t.bookings)

    @cached_property
    def stay_bookings_current(self) -> DataFrame:
        """Current bookings with only the columns nightly revenue reads.

        The latest-version merge shuffles every booking; carrying only these
        columns keeps that shuffle smaller for the many plans that need no
        channel or creation time.
        """
        if self._current is not None:
            return self._current.select(*revenue.STAY_COLUMNS)
        return revenue.bookings_current(self.t.bookings, revenue.STAY_COLUMNS)

    @cached_property
    def nightly_revenue(self) -> DataFrame:
        return revenue.nightly_revenue_from(self.stay_bookings_current, self.geo_hotels, self.params)

    @cached_property
    def subscribed_nightly_revenue(self) -> DataFrame:
        """Nightly revenue of hotels that hold a subscription of a live hotel."""
        subscribed = self.t.subscriptions.select("hotel_id").join(
            self.live_hotels.select("hotel_id"), "hotel_id", "left_semi"
        )
        return revenue.nightly_revenue_from(
            self.stay_bookings_current, self.geo_hotels, self.params, only_hotels=subscribed
        )

    @cached_property
    def subscription_days_detail(self) -> DataFrame:
        """Subscription days with the percentage and status kept."""
        return revenue.subscription_days(
            self.t.subscriptions, self.live_hotels, self.subscribed_nightly_revenue, self.params
        )

    @cached_property
    def subscription_days(self) -> DataFrame:
        return self.subscription_days_detail.select(*revenue.SUBSCRIPTION_DAY_COLUMNS)

    @cached_property
    def daily_take(self) -> DataFrame:
        return revenue.daily_take(self.spark, self.subscription_days, self.params)

    @cached_property
    def city_participation(self) -> DataFrame:
        return revenue.city_participation(self.subscription_days)

    # ----------------------------------------------------------------- report
    @cached_property
    def city_scorecard(self) -> DataFrame:
        return report.city_scorecard(
            self.city_participation, self.city_eligibility, self.contracted_by_city
        )

    @cached_property
    def hub_scorecard(self) -> DataFrame:
        return report.hub_scorecard(self.city_scorecard, self.contracted_by_city)

    @cached_property
    def trend_series(self) -> DataFrame:
        return report.trend_series(self.daily_take, self.params)

    @cached_property
    def report_headline(self) -> DataFrame:
        return report.report_headline(self.subscription_days, self.params)

    # ----------------------------------------------------------------- delivery
    @cached_property
    def offers_parsed(self) -> DataFrame:
        return delivery.offers_parsed(self.t.offers, self.params)

    @cached_property
    def attributed_revenue(self) -> DataFrame:
        return delivery.attributed_revenue(
            self.t.subscriptions, self.bookings_current, self.geo_hotels, self.params
        )

    @cached_property
    def stored_attribution(self) -> DataFrame:
        """Attributed revenue, computed once for plans that read it several times."""
        checkpoint_root(self.spark)
        return self.attributed_revenue.checkpoint()

    @cached_property
    def matched_offers(self) -> DataFrame:
        return delivery.matched_offers(
            self.t.subscriptions, self.live_hotels, self.offers_parsed, self.params
        )

    @cached_property
    def delivery_analysis(self) -> DataFrame:
        return delivery.delivery_analysis(self.matched_offers, self.attributed_revenue, self.params)

    @cached_property
    def delivery_summary(self) -> DataFrame:
        return delivery.delivery_summary(self.delivery_analysis)

    # ----------------------------------------------------------------- breakdowns
    @cached_property
    def city_of_hotel(self) -> DataFrame:
        return revenue.hotel_city_names(self.t.hotels, self.t.clusters, self.t.cities)

    @cached_property
    def booking_nights(self) -> DataFrame:
        return revenue.booking_nights(self.bookings_current, self.params)

    @cached_property
    def bookings_enriched(self) -> DataFrame:
        return revenue.bookings_enriched(self.bookings_current, self.t.hotels, self.geography, self.params)

    @cached_property
    def revenue_by_source(self) -> DataFrame:
        return revenue.revenue_by_source(self.bookings_current, self.geo_hotels, self.params)

    @cached_property
    def hotel_monthly_revenue(self) -> DataFrame:
        return revenue.hotel_monthly_revenue(self.nightly_revenue)

    @cached_property
    def city_daily_revenue(self) -> DataFrame:
        return revenue.city_daily_revenue(self.nightly_revenue, self.city_of_hotel)

    def late_revenue_restatement(self, cutoff) -> DataFrame:
        return revenue.late_revenue_restatement(
            self.t.bookings, self.geo_hotels, cutoff, self.params
        )

    @cached_property
    def approx_city_participation(self) -> DataFrame:
        return revenue.approx_city_participation(self.subscription_days)

    @cached_property
    def approx_daily_booked_hotels(self) -> DataFrame:
        return revenue.approx_daily_booked_hotels(self.nightly_revenue)

    @cached_property
    def approx_revenue_quantiles(self) -> DataFrame:
        return revenue.approx_revenue_quantiles(self.nightly_revenue, self.city_of_hotel)

    @cached_property
    def hub_daily_take(self) -> DataFrame:
        return take.hub_daily_take(self.subscription_days, self.hotel_directory)

    @cached_property
    def category_daily_take(self) -> DataFrame:
        return take.category_daily_take(self.subscription_days, self.hotel_categories)

    @cached_property
    def take_rollup(self) -> DataFrame:
        return take.take_rollup(self.subscription_days, self.hotel_directory, self.hotel_categories)

    @cached_property
    def top_take_hotels(self) -> DataFrame:
        return take.top_take_hotels(self.subscription_days)

    @cached_property
    def cumulative_take(self) -> DataFrame:
        return take.cumulative_take(self.daily_take)

    @cached_property
    def weekly_take(self) -> DataFrame:
        return take.weekly_take(self.spark, self.subscription_days, self.params)

    @cached_property
    def take_by_rate(self) -> DataFrame:
        return take.take_by_rate(self.subscription_days_detail)

    @cached_property
    def subscription_overlaps(self) -> DataFrame:
        return take.subscription_overlaps(self.t.subscriptions)

    @cached_property
    def enrolment_spans(self) -> DataFrame:
        return take.enrolment_spans(self.t.subscriptions)

    @cached_property
    def subscription_status_audit(self) -> DataFrame:
        return take.subscription_status_audit(self.t.subscriptions, self.params)

    @cached_property
    def contract_type_mix(self) -> DataFrame:
        return portfolio.contract_type_mix(self.current_contracts)

    @cached_property
    def frontier_hotels(self) -> DataFrame:
        return portfolio.frontier_hotels(self.live_hotels, self.t.taggings, self.params)

    @cached_property
    def city_category_mix(self) -> DataFrame:
        return portfolio.city_category_mix(self.categorised)

    @cached_property
    def category_transitions(self) -> DataFrame:
        before = Programme(self.spark, self.t, self.params.with_as_of(self.params.start))
        return portfolio.category_transitions(before.categorised, self.categorised)

    @cached_property
    def city_name_hub_groups(self) -> DataFrame:
        return portfolio.city_name_hub_groups(self.t.cities, self.t.hubs)

    # ----------------------------------------------------------------- audits
    @cached_property
    def contract_quarantine(self) -> DataFrame:
        return audits.contract_quarantine(
            self.t.hotel_agreement_details, self.t.agreements, self.t.hotels
        )

    @cached_property
    def sheet_flag_conflicts(self) -> DataFrame:
        return audits.sheet_flag_conflicts(self.t.property_sheet)

    @cached_property
    def revenue_outside_geography(self) -> DataFrame:
        t = self.t
        return audits.revenue_outside_geography(
            self.bookings_current, t.hotels, t.clusters, t.cities, self.params
        )

    @cached_property
    def unmatched_active_subscriptions(self) -> DataFrame:
        return audits.unmatched_active_subscriptions(
            self.t.subscriptions, self.live_hotels, self.t.offers, self.matched_offers, self.params
        )

    @cached_property
    def subscriptions_without_revenue(self) -> DataFrame:
        return audits.subscriptions_without_revenue(self.matched_offers, self.attributed_revenue)

    @cached_property
    def delivery_join_counts(self) -> DataFrame:
        return audits.delivery_join_counts(
            self.t.subscriptions, self.live_hotels, self.matched_offers, self.stored_attribution,
            delivery.delivery_analysis(self.matched_offers, self.stored_attribution, self.params), self.params,
        )

    @cached_property
    def attribution_reconciliation(self) -> DataFrame:
        return audits.attribution_reconciliation(
            self.subscription_days_detail, self.attributed_revenue, self.params
        )

    @cached_property
    def eligible_not_enrolled(self) -> DataFrame:
        return audits.eligible_not_enrolled(
            self.live_hotels, self.hotel_categories, self.t.offers, self.subscription_days
        )

    @cached_property
    def attributed_revenue_summary(self) -> DataFrame:
        return delivery.attributed_revenue_summary(self.stored_attribution)

    @cached_property
    def delivery_by_city(self) -> DataFrame:
        return delivery.delivery_by_city(self.delivery_analysis)

    # ----------------------------------------------------------------- outcomes
    @cached_property
    def delivery_timeline(self) -> DataFrame:
        return outcomes.delivery_timeline(
            self.t.subscriptions, self.t.subscription_changes, self.live_hotels, self.offers_parsed,
            self.bookings_current, self.geo_hotels, self.params,
        )

    @cached_property
    def uplift_against_peers(self) -> DataFrame:
        history = revenue.revenue_history(self.stay_bookings_current, self.geo_hotels, self.params)
        return outcomes.uplift_against_peers(
            self.enrolment_spans, self.live_hotels, self.t.subscriptions, history, self.params
        )

    @cached_property
    def enrolment_spillover(self) -> DataFrame:
        return outcomes.enrolment_spillover(
            self.live_hotels, self.hotel_directory, self.t.subscriptions, self.nightly_revenue, self.params
        )

    # ----------------------------------------------------------------- forecasts and models
    @cached_property
    def take_outlook(self) -> DataFrame:
        return outlook.take_outlook(
            self.t.subscriptions, self.t.bookings, self.live_hotels, self.geo_hotels, self.params
        ).drop("naive_take")

    @cached_property
    def take_outlook_accuracy(self) -> DataFrame:
        return outlook.outlook_accuracy(
            self.t.subscriptions, self.t.bookings, self.live_hotels, self.geo_hotels, self.params
        )

    @cached_property
    def enrolment_leads(self) -> DataFrame:
        t = self.t
        arrived = leads.arrivals(t.bookings, self.params)
        return leads.enrolment_leads(
            self.live_hotels, t.offer_runs, t.subscriptions, arrived, self.params
        ).drop("constant")

    @cached_property
    def enrolment_leads_quality(self) -> DataFrame:
        t = self.t
        arrived = leads.arrivals(t.bookings, self.params)
        return leads.lead_errors(self.live_hotels, t.offer_runs, t.subscriptions, arrived, params=self.params)

    @cached_property
    def baseline_revenue_forecast(self) -> DataFrame:
        return forecast.baseline_revenue_forecast(
            self.t.subscriptions, self.live_hotels, self.stay_bookings_current, self.geo_hotels,
            self.offers_parsed, self.params,
        )

    @cached_property
    def delivery_status_model(self) -> DataFrame:
        return model.delivery_status_model(
            self.matched_offers, self.attributed_revenue, self.baseline_revenue_forecast,
            self.attributed_baseline_forecast, self.params,
        )

    @cached_property
    def attributed_baseline_forecast(self) -> DataFrame:
        """The baseline-week forecast over bookings from the attributed channels only."""
        attributed_only = self.bookings_current.where(
            F.col("source").isin(list(self.params.attributed_sources))
        )
        return forecast.baseline_revenue_forecast(
            self.t.subscriptions, self.live_hotels, attributed_only, self.geo_hotels,
            self.offers_parsed, self.params,
        )

    @cached_property
    def forecast_accuracy_by_city(self) -> DataFrame:
        return forecast.forecast_accuracy_by_city(self.baseline_revenue_forecast)

    @cached_property
    def delivery_model_quality(self) -> DataFrame:
        return model.model_quality(self.delivery_status_model)
