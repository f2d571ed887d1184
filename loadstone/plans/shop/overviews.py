"""Data marts that join several collections into one row per user or per product.

Each collection is aggregated to one row per join key first, which prevents join fan-out from
inflating counts and avoids skew from hot keys.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, explode, transform

from loadstone.functions.lists import distinct_entries
from loadstone.operators.ranking import most_frequent
from loadstone.plans.shop.events import is_event_type, total_revenue
from loadstone.plans.shop.pages import product_of, product_pages
from loadstone.plans.support.moderation import mean_rating, valid_rating


def build_user_overview(
    sessions_df: DataFrame,
    tickets_df: DataFrame,
    reviews_df: DataFrame,
    recommendations_df: DataFrame,
) -> DataFrame:
    """Summarize sessions, tickets, reviews and recommendations in one row per user."""
    session_stats_df = sessions_df.groupBy("user_id").agg(
        count("*").alias("sessions"), F.max("start_time").alias("last_session")
    )
    ticket_stats_df = (
        tickets_df.groupBy("user_id", "issue_type")
        .agg(
            count("*").alias("tickets"), count_if(col("status") == "open").alias("open")
        )
        .groupBy("user_id")
        .agg(
            F.sum("tickets").alias("tickets"),
            F.sum("open").alias("open_tickets"),
            most_frequent("issue_type", "tickets").alias("main_issue"),
        )
    )
    review_stats_df = reviews_df.groupBy("user_id").agg(
        count("*").alias("reviews"), mean_rating()
    )
    recommendation_stats_df = recommendations_df.select(
        "user_id", array_size("recommended_products").alias("recommended_count")
    )
    overview_df = _full_outer_join(
        "user_id",
        session_stats_df,
        ticket_stats_df,
        review_stats_df,
        recommendation_stats_df,
    )
    return overview_df.fillna(0, ["sessions", "tickets", "open_tickets", "reviews"])


def build_product_overview(
    sessions_df: DataFrame,
    events_df: DataFrame,
    reviews_df: DataFrame,
    recommendations_df: DataFrame,
) -> DataFrame:
    """Summarize views, sales, approved reviews and recommendations in one row per product."""
    view_stats_df = (
        sessions_df.select(
            explode(transform(product_pages(), product_of)).alias("product_id")
        )
        .groupBy("product_id")
        .agg(count("*").alias("views"))
    )
    sales_stats_df = (
        events_df.where(is_event_type("purchase"))
        .groupBy("product_id")
        .agg(count("*").alias("purchases"), total_revenue())
    )
    review_stats_df = (
        reviews_df.where(
            (col("moderation_status") == "approved") & valid_rating().isNotNull()
        )
        .groupBy("product_id")
        .agg(count("*").alias("reviews"), mean_rating())
    )
    recommendation_stats_df = (
        recommendations_df.select(explode(distinct_entries("recommended_products")))
        .groupBy(col("col").alias("product_id"))
        .agg(count("*").alias("recommended_to"))
    )
    overview_df = _full_outer_join(
        "product_id",
        view_stats_df,
        sales_stats_df,
        review_stats_df,
        recommendation_stats_df,
    )
    return overview_df.fillna(
        0, ["views", "purchases", "revenue", "reviews", "recommended_to"]
    )


def _full_outer_join(join_key: str, *dfs: DataFrame) -> DataFrame:
    filtered_dfs = (df.where(col(join_key).isNotNull()) for df in dfs)
    return reduce(lambda left, right: left.join(right, join_key, "full"), filtered_dfs)
