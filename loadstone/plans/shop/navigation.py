"""Graph analysis of shop navigation, with pages as nodes and page transitions as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from loadstone.operators import graphs
from loadstone.operators.joins import salted_join
from loadstone.plans.shop.pages import HOME, ORDER_CONFIRMED, explode_page_views
from loadstone.session import materialize


def compute_page_rank(sessions_df: DataFrame) -> DataFrame:
    """Compute each page's PageRank ``score``, with edges weighted by transition count."""
    transitions_df = _count_transitions(sessions_df)
    ranks_df = graphs.page_rank(
        _build_nodes(transitions_df).select("node"),
        _with_transition_probability(_build_edges(transitions_df)),
    )
    return ranks_df.withColumnRenamed("node", "page")


def compute_click_depth(sessions_df: DataFrame, start_page: str = HOME) -> DataFrame:
    """Compute each page's depth and predecessor on the shortest path from ``start_page``.

    Paths follow observed transitions only.
    """
    transitions_df = _count_transitions(sessions_df)
    depths_df = graphs.shortest_paths(
        _build_nodes(transitions_df).select("node"),
        _build_edges(transitions_df),
        start_page,
    )
    return depths_df.withColumnRenamed("node", "page")


def compute_conversion_probability(sessions_df: DataFrame) -> DataFrame:
    """Compute each page's probability (``chance``) of leading to a confirmed order.

    Assumes that visitors follow the observed transition probabilities.
    """
    transitions_df = _count_transitions(sessions_df, until=ORDER_CONFIRMED)
    probabilities_df = graphs.hitting_probability(
        _build_nodes(transitions_df),
        _build_edges(_with_transition_probability(transitions_df)),
        ORDER_CONFIRMED,
    )
    return probabilities_df.withColumnRenamed("node", "page")


def _count_transitions(sessions_df: DataFrame, until: str | None = None) -> DataFrame:
    """Count ``views`` per source and target page. A null target marks the end of a session."""
    return materialize(
        explode_page_views(sessions_df.select("session_id", "pages_visited"), until)
        .groupBy(col("page").alias("source"), col("next_page").alias("target"))
        .agg(count("*").alias("views"))
    )


def _build_nodes(transitions_df: DataFrame) -> DataFrame:
    return transitions_df.groupBy(col("source").alias("node")).agg(
        F.sum("views").alias("views")
    )


def _build_edges(transitions_df: DataFrame) -> DataFrame:
    return transitions_df.where(col("target").isNotNull())


def _with_transition_probability(transitions_df: DataFrame) -> DataFrame:
    totals_df = _build_nodes(transitions_df).toDF("source", "total")
    probability = (col("views") / col("total")).alias("share")
    return salted_join(transitions_df, totals_df, ["source"]).select(
        "source", "target", probability
    )
