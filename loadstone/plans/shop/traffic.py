"""Clickstream reports: page traffic, page transitions, user favourites and the checkout funnel.

Sessions are partitioned by session or user ID, so per-session aggregation needs no extra shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    flatten,
    get,
    lit,
    try_divide,
    when,
)

from loadstone.functions.times import elapsed_time
from loadstone.operators.joins import salted_join
from loadstone.operators.ranking import top_k
from loadstone.plans.shop.pages import (
    CART,
    CHECKOUT,
    ORDER_CONFIRMED,
    PRODUCT_PREFIX,
    explode_page_views,
    repartition_by_user_skew,
)
from loadstone.session import materialize

FUNNEL_STAGES = ["viewed", "carted", "checked_out", "confirmed"]


def aggregate_page_traffic(sessions: DataFrame) -> DataFrame:
    """Count views, sessions, distinct visitors, entries, exits and bounces per page."""
    is_entry = col("place") == 0
    is_exit = col("next_page").isNull()
    session_page_counts = (
        explode_page_views(sessions.select("session_id", "user_id", "pages_visited"))
        .groupBy("session_id", "user_id", "page")
        .agg(
            count("*").alias("views"),
            count_if(is_entry).alias("entries"),
            count_if(is_exit).alias("exits"),
            count_if(is_entry & is_exit).alias("bounces"),
        )
    )
    return session_page_counts.groupBy("page").agg(
        F.sum("views").alias("views"),
        count("*").alias("sessions"),
        count_distinct("user_id").alias("visitors"),
        *(F.sum(name).alias(name) for name in ("entries", "exits", "bounces")),
    )


def count_page_transitions(sessions: DataFrame) -> DataFrame:
    """Count page-to-page transitions and compute their ``share`` of the source page's total."""
    transitions = materialize(
        explode_page_views(sessions.select("session_id", "pages_visited"))
        .where(col("next_page").isNotNull())
        .groupBy("session_id", "page", "next_page")
        .count()
        .groupBy(col("page").alias("from_page"), col("next_page").alias("to_page"))
        .agg(F.sum("count").alias("moves"), count("*").alias("sessions"))
    )
    totals = transitions.groupBy("from_page").agg(F.sum("moves").alias("total"))
    share = col("moves") / col("total")
    return (
        salted_join(transitions, totals, ["from_page"])
        .withColumn("share", share)
        .drop("total")
    )


def rank_user_favourites(sessions: DataFrame, k: int = 3) -> DataFrame:
    """Return each user's top ``k`` pages and top ``k`` actions by frequency.

    Each non-skewed user is aggregated and ranked in one task. Only skewed users' counts are
    shuffled.
    """
    activity = sessions.select("session_id", "user_id", "pages_visited", "actions")
    non_skewed, skewed = repartition_by_user_skew(activity, "pages_visited", "actions")
    return _rank_favourites(non_skewed, k).unionByName(_rank_favourites(skewed, k))


def build_checkout_funnel(sessions: DataFrame) -> DataFrame:
    """Count the sessions that reach each funnel stage, per day and device.

    Stages must occur in order: product view, cart, checkout, order confirmation.
    """
    later_stage_pages = lit([CART, CHECKOUT, ORDER_CONFIRMED])

    def advance_stage(stages_reached: Column, page: Column) -> Column:
        is_next_stage = when(
            stages_reached == 0, page.startswith(PRODUCT_PREFIX)
        ).otherwise(page == get(later_stage_pages, stages_reached - 1))
        return when(is_next_stage, stages_reached + 1).otherwise(stages_reached)

    stage_counts = (
        count_if(col("reached") > stage_index).alias(stage)
        for stage_index, stage in enumerate(FUNNEL_STAGES)
    )
    return (
        sessions.withColumn(
            "reached", aggregate("pages_visited", lit(0), advance_stage)
        )
        .groupBy(elapsed_time("start_time").alias("date"), "device")
        .agg(count("*").alias("sessions"), *stage_counts)
        .withColumn("conversion", try_divide("confirmed", "viewed"))
    )


def _rank_favourites(sessions: DataFrame, k: int) -> DataFrame:
    """Rank each user's top ``k`` pages and actions, with occurrence and session counts.

    Each array is exploded in full to count ``occurrences`` and deduplicated to count ``sessions``.
    This uses less memory than grouping by session and item. Rows with the same ID count as one
    session.
    """
    pages, actions = (
        flatten(collect_list(name)) for name in ("pages_visited", "actions")
    )
    items_by_kind = create_map(lit("page"), pages, lit("action"), actions)
    full_and_distinct = create_map(
        lit(True), "items", lit(False), array_distinct("items")
    )
    is_full = col("in_full")
    counts = (
        sessions.groupBy("session_id", "user_id")
        .agg(items_by_kind.alias("lists"))
        .select("user_id", explode("lists").alias("kind", "items"))
        .select("user_id", "kind", explode(full_and_distinct).alias("in_full", "items"))
        .select("user_id", "kind", "in_full", explode("items").alias("item"))
        .where(col("item").isNotNull())
        .groupBy("user_id", "kind", "item")
        .agg(
            count_if(is_full).alias("occurrences"), count_if(~is_full).alias("sessions")
        )
    )
    ranked = top_k(counts, [desc("occurrences"), "item"], k, per=["user_id", "kind"])
    return ranked.select("user_id", "kind", "rank", "item", "occurrences", "sessions")
