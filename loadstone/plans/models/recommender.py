"""Recommend products from browsing history using community detection.

Label propagation on the bipartite user-product graph groups users with similar interests. A
product's score for a user is the fraction of the user's community who viewed it, plus a small
global popularity term. All views are used, and the cost is linear in the number of views.

For a user who viewed n products, the top ten unviewed products are among the community's top n + 10
and the global top n + 10, which avoids a cross join of users with the whole catalogue.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from loadstone.functions.times import elapsed_time
from loadstone.operators.joins import lookup_join
from loadstone.operators.ranking import top_k
from loadstone.operators.reshape import union_by_name
from loadstone.operators.running import max_before, sum_before, with_running_aggregates
from loadstone.plans.documents.collections import RECOMMENDATIONS
from loadstone.plans.models.training import report_metrics
from loadstone.plans.shop.audience import filter_valid_sessions
from loadstone.plans.shop.pages import product_of, product_pages
from loadstone.session import (
    materialize,
    materialize_as_table,
    run_concurrently,
    get_shuffle_partitions,
)
from loadstone.sources.documents import DocumentStore
from loadstone.sources.warehouse import Warehouse

MODEL_NAME = "learned_recommendations"

RECOMMENDATIONS_PER_USER = 10
LABEL_PROPAGATION_ITERATIONS = 3
POPULARITY_WEIGHT = 0.1
PLACES_PER_BLOCK = 50_000


def train_and_recommend(
    sessions: DataFrame, warehouse: Warehouse, store: DocumentStore, split_date: date
) -> DataFrame:
    """Train on sessions before the split date and recommend unviewed products to each user.

    Also overwrites the recommendations collection in ``store``.
    """
    session_pages = materialize(
        filter_valid_sessions(sessions).select(
            "user_id",
            (elapsed_time("start_time") < split_date).alias("is_train"),
            array_distinct(product_pages()).alias("pages"),
        )
    )
    train_views, _ = materialize_as_table(
        _count_product_views(session_pages.where("is_train"))
    )
    users, popularity = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.rebuild(
                f"{MODEL_NAME}_communities", detect_communities(train_views)
            ).read(),
            lambda: materialize(_rank_by_popularity(train_views)),
        ],
    )
    popular_candidates, community_candidates = run_concurrently(
        warehouse.spark,
        [
            lambda: _get_top_unviewed(users, train_views, popularity, []),
            lambda: _get_top_unviewed(
                users,
                train_views,
                _rank_by_community(users, train_views, popularity),
                ["community"],
            ),
        ],
    )
    recommendations = warehouse.rebuild(
        MODEL_NAME,
        _select_top_candidates(community_candidates.union(popular_candidates)),
    ).read()
    test_views = _count_product_views(session_pages.where(~col("is_train")))
    run_concurrently(
        warehouse.spark,
        [
            lambda: store.replace(
                RECOMMENDATIONS.name, _to_documents(recommendations, split_date)
            ),
            lambda: report_metrics(
                warehouse,
                MODEL_NAME,
                _count_hits(recommendations, popular_candidates, test_views),
            ),
        ],
    )
    return recommendations


def detect_communities(views: DataFrame) -> DataFrame:
    """Assign each ``user_id`` a ``community`` by label propagation, with its ``products`` count.

    Each product starts with its own label. Users adopt the label with the most views, and products
    adopt the label with the most viewer votes. Each user's vote weights are normalized to sum to
    one, so a crawler has no more total weight than any other user.
    """
    user_totals = views.groupBy("user_id").agg(
        count("*").alias("products"), F.sum("sessions").alias("views")
    )
    # Decimal sums are order-independent, so ties do not depend on the partitioning.
    share = (col("sessions") / col("views")).cast("decimal(16,15)")
    edges = materialize(
        lookup_join(views, user_totals, ["user_id"]).withColumn("share", share)
    )

    def select_top_label(
        labelled_edges: DataFrame, node_keys: list[str], weight_column: str
    ) -> DataFrame:
        votes = labelled_edges.groupBy(*node_keys, "community").agg(
            F.sum(weight_column).alias("votes")
        )
        top_label = F.max(struct("votes", "community"))["community"]
        return votes.groupBy(*node_keys).agg(top_label.alias("community"))

    # Ties resolve to the greater label, so single-viewer products get a negative, lower-priority one.
    initial_label = shiftrightunsigned(xxhash64("page"), 1) * when(
        count("*") > 1, 1
    ).otherwise(-1)
    page_labels = edges.groupBy("page").agg(initial_label.alias("community"))
    user_keys = ["user_id", "products"]
    for _ in range(LABEL_PROPAGATION_ITERATIONS):
        user_labels = select_top_label(
            lookup_join(edges, page_labels, ["page"]), user_keys, "sessions"
        )
        page_labels = select_top_label(
            lookup_join(edges, user_labels, user_keys), ["page"], "share"
        )
    return select_top_label(
        lookup_join(edges, page_labels, ["page"]), user_keys, "sessions"
    )


def _count_product_views(session_pages: DataFrame) -> DataFrame:
    views = session_pages.select("user_id", explode("pages").alias("page"))
    return views.groupBy("user_id", "page").agg(count("*").alias("sessions"))


def _rank_by_popularity(views: DataFrame) -> DataFrame:
    """Return each product's global rank (``place``) and popularity-only ``score``."""
    counts = views.groupBy("page").count().withColumn("rarity", -col("count"))
    ranked = with_running_aggregates(
        counts,
        [],
        ["rarity", "page"],
        place=sum_before(lit(1)),
        most=max_before("count"),
    )
    score = POPULARITY_WEIGHT * col("count") / greatest("most", "count")
    return ranked.select("page", "place", score.alias("score"))


def _rank_by_community(
    users: DataFrame, views: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Return the rank (``place``) and ``score`` of the products viewed in each ``community``."""
    community_sizes = users.groupBy("community").agg(count("*").alias("members"))
    counts = lookup_join(views, users, ["user_id"]).groupBy("community", "page").count()
    enriched = lookup_join(
        lookup_join(counts, community_sizes, ["community"]),
        popularity.drop("place"),
        ["page"],
    )
    score = col("count") / col("members") + col("score")
    scored = enriched.select(
        "community", "page", score.alias("score"), (-score).alias("lack")
    )
    return with_running_aggregates(
        scored, ["community"], ["lack", "page"], place=sum_before(lit(1))
    )


def _get_top_unviewed(
    users: DataFrame, views: DataFrame, ranking: DataFrame, per: list[str]
) -> DataFrame:
    """Return each user's top unviewed products, fetching one extra candidate per viewed product."""
    block_end = least(col("block") + PLACES_PER_BLOCK - 1, "last")
    candidate_ranks = (
        users.withColumn("last", col("products") + RECOMMENDATIONS_PER_USER - 1)
        .withColumn("block", explode(sequence(lit(0), "last", lit(PLACES_PER_BLOCK))))
        .repartition(get_shuffle_partitions(views.sparkSession), "user_id", "block")
        .select("user_id", *per, explode(sequence("block", block_end)).alias("place"))
    )
    candidates = lookup_join(candidate_ranks, ranking, [*per, "place"])
    unviewed = candidates.join(views, ["user_id", "page"], "left_anti")
    top_unviewed = top_k(unviewed, ["place"], RECOMMENDATIONS_PER_USER, per=["user_id"])
    return materialize(top_unviewed.select("user_id", "page", "score"))


def _select_top_candidates(candidates: DataFrame) -> DataFrame:
    deduplicated = candidates.groupBy("user_id", "page").agg(
        F.max("score").alias("score")
    )
    top_candidates = top_k(
        deduplicated, [desc("score"), "page"], RECOMMENDATIONS_PER_USER, per=["user_id"]
    )
    return top_candidates.select("user_id", "rank", "page", "score")


def _to_documents(recommendations: DataFrame, as_of: date) -> DataFrame:
    pages = sort_array(collect_list(struct("rank", "page")))["page"]
    products = transform(pages, lambda page: coalesce(product_of(page), page))
    return (
        recommendations.groupBy("user_id")
        .agg(products.alias("recommended_products"))
        .withColumn("last_updated", lit(f"{as_of.isoformat()}T00:00:00Z"))
        .select(monotonically_increasing_id().alias("doc_seq"), "*")
    )


def _count_hits(
    recommendations: DataFrame, baseline: DataFrame, test_views: DataFrame
) -> DataFrame:
    """Count recommendations viewed in the test period, for the model and the popularity baseline."""
    hits = union_by_name([recommendations, baseline]).join(
        test_views, ["user_id", "page"], "left_semi"
    )
    return hits.agg(
        count("rank").alias("hits"), count_if(isnull("rank")).alias("popularity_hits")
    )
