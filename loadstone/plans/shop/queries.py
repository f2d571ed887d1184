"""End-to-end shop analytics queries that read a data directory and write to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from loadstone.plans.documents.collections import (
    EVENTS,
    RECOMMENDATIONS,
    REVIEWS,
    SESSIONS,
    TICKETS,
)
from loadstone.plans.documents.queries import (
    documents,
    read_deduplicated_documents,
    replicated,
)
from loadstone.plans.documents.replication import EVENT_LOGS
from loadstone.plans.shop import (
    audience,
    events,
    navigation,
    overviews,
    products,
    traffic,
)
from loadstone.sources.warehouse import Warehouse


def page_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, visitors, entries, exits and bounces per page."""
    return traffic.aggregate_page_traffic(_sessions(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutively viewed pages."""
    return traffic.count_page_transitions(_sessions(spark, data_dir))


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel from product view to confirmed order, per day and device."""
    return traffic.build_checkout_funnel(_sessions(spark, data_dir))


def mart_user_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data mart of each user's top three pages and top three actions by frequency."""
    mart = traffic.rank_user_favourites(_sessions(spark, data_dir))
    return Warehouse.scratch(spark).rebuild("dm_user_favourites", mart).read()


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, new and trailing seven-day active users."""
    return audience.count_active_users(_sessions(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weekly cohort's retention rate in subsequent weeks."""
    return audience.compute_weekly_retention(_sessions(spark, data_dir))


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions per day."""
    return audience.compute_peak_concurrency(_sessions(spark, data_dir))


def merge_sessions_into_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each user's sessions into visits separated by over 30 minutes of inactivity."""
    return audience.visits(_sessions(spark, data_dir))


def approx_page_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per page over one and four weeks from stored weekly sketches."""
    sketches = audience.build_weekly_visitor_sketches(_sessions(spark, data_dir))
    sketch_table = Warehouse.scratch(spark).rebuild("page_visitor_sketches", sketches)
    return audience.estimate_four_week_visitors(sketch_table.read())


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the page transition graph."""
    return navigation.compute_page_rank(_sessions(spark, data_dir))


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of clicks from the home page to each page."""
    return navigation.compute_click_depth(_sessions(spark, data_dir))


def order_chance_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching a confirmed order from each page."""
    return navigation.compute_conversion_probability(_sessions(spark, data_dir))


def co_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product page, find the ten others most often viewed in the same session."""
    return products.find_co_viewed_products(_sessions(spark, data_dir))


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster product pages that are frequently viewed together."""
    return products.cluster_products(_sessions(spark, data_dir))


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of recommended products each user viewed within two weeks."""
    recommendations = read_deduplicated_documents(spark, data_dir, RECOMMENDATIONS)
    return products.compute_recommendation_hit_rate(
        recommendations, _sessions(spark, data_dir)
    )


def mart_daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily data mart from the replicated event log, per event type and in total."""
    warehouse = replicated(spark, data_dir, EVENT_LOGS)
    mart = events.aggregate_daily_events(warehouse.read(EVENT_LOGS.table.name))
    return warehouse.rebuild("dm_daily_events", mart).read()


def top_products_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each week."""
    return events.rank_products_by_week(_events(spark, data_dir))


def trim_purchase_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases with amounts between the exact 5th and 95th percentiles."""
    return events.trim_purchase_amounts(_events(spark, data_dir))


def approx_amount_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trim bounds and median of purchase amounts per week."""
    return events.estimate_amount_percentiles(_events(spark, data_dir))


def approx_top_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that account for at least 0.5% of all searches, using bounded memory."""
    return events.find_frequent_searches(_events(spark, data_dir))


def error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose error count spikes relative to the preceding 24 hours."""
    return events.detect_error_spikes(_events(spark, data_dir))


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of event lateness in days."""
    return events.compute_lateness_distribution(documents(spark, data_dir, EVENTS))


def mart_user_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data mart of sessions, tickets, reviews and recommendations per user."""
    sources = (SESSIONS, TICKETS, REVIEWS, RECOMMENDATIONS)
    mart = overviews.build_user_overview(
        *(read_deduplicated_documents(spark, data_dir, source) for source in sources)
    )
    return Warehouse.scratch(spark).rebuild("dm_user_overview", mart).read()


def mart_product_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data mart of views, purchases, approved reviews and recommendations per product."""
    mart = overviews.build_product_overview(
        _sessions(spark, data_dir),
        _events(spark, data_dir),
        read_deduplicated_documents(spark, data_dir, REVIEWS),
        read_deduplicated_documents(spark, data_dir, RECOMMENDATIONS),
    )
    return Warehouse.scratch(spark).rebuild("dm_product_overview", mart).read()


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deduplicated_documents(spark, data_dir, SESSIONS)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return EVENT_LOGS.first_rows(documents(spark, data_dir, EVENTS))
