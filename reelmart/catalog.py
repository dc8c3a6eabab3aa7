"""Registry of the jobs and queries exposed by the CLI."""

from reelmart.plans.analytics import cinemas, cube, customers, movies, sales
from reelmart.plans.estimates import sketches
from reelmart.plans.extracts import enrichment, tickets
from reelmart.plans.incremental import (
    customer_history,
    customer_updates,
    erasure,
    fact_updates,
    file_loads,
    weekly_sales,
)
from reelmart.plans.loading import bulk, checkouts, dimensions, publishing, refresh
from reelmart.plans.models import (
    effects,
    forecasts,
    predictions,
    recommendations,
    segments,
)
from reelmart.plans.quality import audits, duplicates, screening
from reelmart.plans.reports import custom_sql, exports, standard
from reelmart.plans.synthetic import warehouses
from reelmart.streaming import boards, feeds

JOBS = (
    standard.cinema_sales_rank,
    standard.director_movie_rank,
    standard.browser_rank,
    standard.top_movies_by_gender,
    standard.top_cinemas_by_city,
    standard.weekly_sales_trend,
    standard.peak_weeks,
    standard.city_peak_average,
    standard.cinema_ranking_head,
    exports.run_reports,
    exports.export_movie_sales,
    custom_sql.run_sql_reports,
    refresh.build_warehouse,
    refresh.store_warehouse,
    refresh.load_and_rank_cinemas,
    publishing.publish_and_rank_cinemas,
    bulk.load_fact_files,
    checkouts.build_facts_from_baskets,
    checkouts.price_baskets,
    checkouts.allot_ticket_numbers,
    dimensions.load_dim_customer,
    dimensions.build_dim_showing,
    dimensions.build_dim_date,
    dimensions.build_dim_time,
    dimensions.build_dim_channel,
    warehouses.generate_warehouse,
    warehouses.warehouse_like,
    warehouses.generate_and_report,
    warehouses.customers_like,
    warehouses.showings_like,
    warehouses.sales_like,
    screening.quarantine_fact_lines,
    screening.conform_fact_lines,
    audits.count_missing_values,
    audits.find_repeated_keys,
    audits.find_unknown_keys,
    audits.find_irregular_transactions,
    audits.find_impossible_sales,
    audits.find_hierarchy_conflicts,
    audits.reconcile_feed_with_facts,
    audits.feed_delivery_report,
    duplicates.link_duplicate_customers,
    file_loads.load_new_files,
    file_loads.load_with_pilot_run,
    file_loads.audit_loaded_files,
    fact_updates.merge_fact_feed,
    fact_updates.reload_year_without_repeats,
    customer_updates.upsert_dim_customer,
    customer_history.track_customer_history,
    erasure.erase_inactive_customers,
    weekly_sales.update_weekly_sales,
    tickets.wide_tickets,
    tickets.slice_tickets,
    tickets.buyer_ages,
    tickets.booking_dates,
    tickets.keys_in_purchase_order,
    tickets.sample_transactions,
    tickets.export_ticket_ledger,
    tickets.export_fact_files,
    enrichment.checkout_calendar,
    enrichment.showing_labels,
    customers.customer_totals,
    customers.rank_customers_by_city,
    customers.top_movies_per_customer,
    customers.customer_spend_trend,
    customers.cohort_retention,
    cinemas.weekly_cinema_sales,
    cinemas.weekly_city_sales,
    cinemas.smooth_weekly_sales,
    cinemas.yearly_cinema_rank,
    cinemas.cinema_rank_changes,
    cinemas.rank_showings,
    cinemas.occupancy_by_slot_and_hall,
    movies.movie_peak_weeks,
    movies.movie_cost_recovery,
    movies.featured_actor_sales,
    movies.rank_actors,
    movies.genre_rank_by_age_group,
    movies.movies_with_shared_audience,
    sales.sales_by_calendar_level,
    sales.sales_by_place_level,
    sales.sales_by_purchase_time,
    sales.promotion_uptake,
    sales.channel_mix_by_year,
    sales.top_transactions,
    cube.build_sales_cube,
    cube.slice_sales_cube,
    sketches.estimate_browser_transactions,
    sketches.estimate_audiences,
    sketches.audiences_from_sketches,
    sketches.estimate_price_quantiles,
    sketches.estimate_heavy_buyers,
    effects.cinema_and_movie_effects,
    predictions.predict_ticket_prices,
    predictions.predict_showing_demand,
    forecasts.forecast_weekly_city_sales,
    segments.segment_customers,
    recommendations.recommend_movies,
    feeds.stream_ticket_lines,
    feeds.stream_hourly_checkouts,
    feeds.stream_customer_records,
    boards.stream_weekly_sales_trend,
    boards.stream_top_cinemas,
    boards.stream_browser_ranks,
)
