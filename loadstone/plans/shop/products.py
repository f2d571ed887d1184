"""Product co-view analysis and recommendation hit rates."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    transform,
    try_divide,
    when,
)

from loadstone.functions.lists import distinct_entries
from loadstone.functions.times import interval
from loadstone.operators.baskets import Baskets
from loadstone.operators.graphs import connected_components
from loadstone.operators.joins import salted_join
from loadstone.operators.reshape import union_by_name
from loadstone.plans.shop.pages import product_of, product_pages
from loadstone.session import materialize

ATTRIBUTION_WINDOW = timedelta(days=14)


def find_co_viewed_products(sessions_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each product page's ``top_n`` co-viewed pages by shared sessions (``together``)."""
    co_viewed_df = Baskets(sessions_df, product_pages()).top_partners(top_n)
    return co_viewed_df.withColumnsRenamed({"item": "page", "other": "other_page"})


def cluster_products(
    sessions_df: DataFrame, min_sessions: int = 3, min_percent: int = 15
) -> DataFrame:
    """Cluster product pages into the connected components of the co-view graph.

    Two pages are linked if they co-occur in at least ``min_sessions`` sessions and their Jaccard
    similarity is at least ``min_percent`` percent. Each cluster is labeled with its
    lexicographically smallest page.
    """
    baskets = Baskets(sessions_df, product_pages())
    edges_df = baskets.spanning_links(min_sessions, min_percent).toDF(
        "source", "target"
    )
    components_df = connected_components(
        baskets.items().withColumnRenamed("item", "node"), edges_df
    )
    return components_df.toDF("page", "group_page", "group_size")


def compute_recommendation_hit_rate(
    recommendations_df: DataFrame,
    sessions_df: DataFrame,
    attribution_window: timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Compute the number and share of recommended products that each user viewed.

    Only sessions that start within ``attribution_window`` after ``last_updated`` are counted.
    """
    user_recs_df = materialize(
        recommendations_df.select("user_id", "last_updated", "recommended_products")
    )
    session_pages_df = materialize(
        sessions_df.select("user_id", "start_time", product_pages().alias("pages"))
    )
    since_update = col("start_time") - col("last_updated")
    attributed_df = salted_join(
        session_pages_df, user_recs_df.drop("recommended_products"), ["user_id"]
    ).where(
        (since_update > interval(timedelta()))
        & (since_update <= interval(attribution_window))
    )
    # A null product is a sentinel: it gives every user a row that counts each attributed session once.
    products = array_append(distinct_entries(transform("pages", product_of)), lit(None))
    viewed_df = attributed_df.select(
        "user_id", "start_time", explode_outer(products).alias("product")
    )
    recommended_df = user_recs_df.select(
        "user_id", explode("recommended_products").alias("product")
    )
    is_recommended = col("start_time").isNull() & col("product").isNotNull()
    hit_at = when(col("is_listed"), col("first_shown"))
    return (
        union_by_name([viewed_df, recommended_df, user_recs_df.select("user_id")])
        .groupBy("user_id", "product")
        .agg(
            bool_or(is_recommended).alias("is_listed"),
            count("start_time").alias("sessions"),
            F.min("start_time").alias("first_shown"),
        )
        .groupBy("user_id")
        .agg(
            count_if("is_listed").alias("recommended"),
            F.sum(when(col("product").isNull(), col("sessions"))).alias(
                "later_sessions"
            ),
            count(hit_at).alias("hits"),
            try_divide(count(hit_at), count_if("is_listed")).alias("hit_rate"),
            F.min(hit_at).alias("first_hit_at"),
        )
    )
