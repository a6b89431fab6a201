"""Registry of the jobs that can be run by name, grouped by topic."""

from starmart.analytics import (
    airlines,
    estimates,
    passengers,
    promotions,
    revenue,
    spend,
    trips,
)
from starmart.analytics import memberships as membership_analytics
from starmart.incremental import (
    erasure,
    inferred_members,
    ledger,
    ticket_facts,
    ticket_versions,
    tier_history,
)
from starmart.models import destinations, fares, forecast, premium, renewal, segments
from starmart.network import connections, markets, parties, reach
from starmart.plans import builds, rebuild
from starmart.quality import (
    audit,
    distances,
    duplicates,
    fare_classes,
    integrity,
    losses,
    outliers,
    profile,
    sampling,
)
from starmart.reports import ages, catalog, memberships, profit, routes
from starmart.sources import extracts
from starmart.streaming import new_members, sales, sessions, tickets

TOPICS = {
    "Building the warehouse": [
        rebuild.rebuild_warehouse,
        extracts.load_flights,
        builds.clean_sources,
        builds.clean_transactions,
        builds.build_dimensions,
        builds.stored_dimension_rows,
        builds.airline_dimension,
        builds.membership_history_dimension,
        builds.source_airport_dimension,
        builds.dest_airport_dimension,
        builds.any_airport_dimension,
        builds.flight_date_dimension,
        builds.route_country_lookup,
        builds.aggregated_route_star,
        builds.detailed_route_star,
        builds.aggregated_membership_star,
        builds.detailed_membership_star,
        builds.aggregated_ticket_star,
        builds.detailed_ticket_star,
        builds.build_corrected_ticket_fact,
    ],
    "Reports": [
        catalog.stored_report,
        catalog.reports_from_stored_facts,
        ages.aggregated_oldest_business,
        ages.detailed_oldest_business,
        ages.oldest_business_by_country,
        memberships.aggregated_new_members,
        memberships.detailed_new_members,
        profit.aggregated_transaction_cube,
        profit.detailed_transaction_cube,
        profit.corrected_transaction_cube,
        profit.aggregated_airport_profit,
        profit.detailed_airport_profit,
        memberships.aggregated_membership_trend,
        memberships.detailed_membership_trend,
        routes.aggregated_city_rank,
        routes.detailed_city_rank,
        routes.aggregated_route_cube,
        routes.detailed_route_cube,
        routes.corrected_route_cube,
        ages.aggregated_age_rollup,
        ages.detailed_age_rollup,
        ages.corrected_age_rollup,
    ],
    "Data quality": [
        audit.audit_sources,
        audit.orphan_transactions,
        audit.orphan_flights,
        audit.duplicate_airports,
        integrity.referential_integrity,
        profile.profile_source_columns,
        losses.ticket_loss_waterfall,
        losses.membership_loss_waterfall,
        fare_classes.reconcile_fare_classes,
        distances.check_route_distances,
        duplicates.duplicate_passengers,
        duplicates.resolve_duplicate_airports,
        outliers.payment_outliers,
        sampling.sample_tickets_by_airline,
    ],
    "Analytics": [
        airlines.allocate_profit_to_services,
        airlines.route_profit_drill_across,
        airlines.airline_monthly_trend,
        airlines.top_routes_per_airline,
        passengers.passenger_value_ranking,
        passengers.distinct_traveller_cube,
        spend.passenger_running_spend,
        trips.passenger_trips,
        membership_analytics.membership_spells,
        membership_analytics.active_members_by_month,
        membership_analytics.membership_cohort_retention,
        membership_analytics.tier_at_flight_date,
        promotions.promotion_cost_rollup,
        revenue.recognise_membership_revenue,
        estimates.approx_distinct_travellers,
        estimates.approx_payment_percentiles,
        estimates.approx_heavy_keys,
    ],
    "Networks": [
        connections.one_stop_connections,
        reach.airport_fewest_legs,
        reach.hub_shortest_distances,
        reach.airline_network_components,
        markets.airport_hub_scores,
        markets.airport_market_regions,
        parties.travel_party_groups,
    ],
    "Incremental loads": [
        ticket_versions.upsert_ticket_versions,
        ticket_facts.merge_transaction_fact,
        ticket_facts.reload_fact_year,
        tier_history.merge_membership_tier_history,
        inferred_members.infer_missing_passengers,
        ledger.close_sales_ledger,
        erasure.erase_inactive_passengers,
    ],
    "Streams": [
        tickets.stream_ticket_cleaning,
        tickets.stream_ticket_dedup,
        sales.stream_daily_airline_sales,
        sales.stream_membership_sales,
        sessions.stream_booking_sessions,
        new_members.stream_new_member_bookings,
    ],
    "Models": [
        fares.estimate_missing_fares,
        premium.predict_premium_class,
        renewal.predict_membership_renewal,
        segments.segment_passengers,
        destinations.recommend_destinations,
        forecast.forecast_airline_tickets,
    ],
}

JOBS = {job.__name__: job for jobs in TOPICS.values() for job in jobs}
