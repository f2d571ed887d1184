"""Shop page definitions and helpers for partitioning sessions and extracting page views."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_position,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    lpad,
    nullifzero,
    posexplode,
    substr,
    when,
    zeroifnull,
)

from loadstone.functions.columns import evaluate_once
from loadstone.functions.lists import with_successors
from loadstone.functions.numbers import sum_or_zero
from loadstone.session import materialize_with_metrics

HOME = "/home"
CART = "/cart"
CHECKOUT = "/checkout"
ORDER_CONFIRMED = "/order_confirm"
PRODUCT_PREFIX = "/products/"

ENTRIES_PER_TASK = 500_000
# Hash partitioning by user is only balanced if each task gets many users.
MIN_USERS_PER_TASK = 100
MAX_BUSY_USERS = 250_000


def product_pages() -> Column:
    """Return the product pages visited in a session, including duplicates."""
    return F.filter("pages_visited", lambda page: page.startswith(PRODUCT_PREFIX))


def product_of(page: Column) -> Column:
    """Return a page's product ID, such as ``prod_007`` for ``/products/7``, or null if none."""
    digits = substr(page, lit(len(PRODUCT_PREFIX) + 1))
    padded = lpad(digits, greatest(F.length(digits), lit(3)), "0")
    return when(page.rlike(rf"\A{PRODUCT_PREFIX}\d+\z"), concat(lit("prod_"), padded))


def has_checkout_page() -> Column:
    """Return whether a session contains the checkout page; never null."""
    return array_contains("pages_visited", CHECKOUT).eqNullSafe(True)


def spread_sessions(
    sessions: DataFrame, *lists: str, by: str = "session_id", entries: int | None = None
) -> DataFrame:
    """Repartition sessions on ``by``, with about ``ENTRIES_PER_TASK`` array elements per partition.

    ``lists`` names the array columns to count. Spark sizes tasks by compressed bytes, and these
    repetitive arrays compress well: grouping their elements takes about 25 times as much memory.
    Select only the required columns beforehand.

    The sessions are materialized and measured first, unless ``entries`` gives the element count.
    """
    if entries is None:
        sessions, metrics = materialize_with_metrics(
            sessions, entries=sum_or_zero(_total_array_size(lists))
        )
        entries = metrics["entries"]
    parallelism = sessions.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(entries / ENTRIES_PER_TASK))
    return sessions.repartition(num_partitions, by)


def repartition_by_user_skew(
    sessions: DataFrame, *lists: str
) -> tuple[DataFrame, DataFrame]:
    """Return regular users' sessions partitioned by user, and skewed users' by session ID.

    Skewed users have enough elements in the ``lists`` columns to unbalance a task. The threshold
    scales with data volume, so at most ``MAX_BUSY_USERS`` IDs are broadcast. Sessions with a null
    user or no array elements are dropped.
    """
    entries = sum_or_zero(_total_array_size(lists))
    valid_df = sessions.where(
        col("user_id").isNotNull() & (_total_array_size(lists) > 0)
    )
    materialized_df, metrics = materialize_with_metrics(valid_df, entries=entries)
    skew_threshold = max(
        ENTRIES_PER_TASK / MIN_USERS_PER_TASK, metrics["entries"] / MAX_BUSY_USERS
    )
    user_totals_df = materialized_df.groupBy("user_id").agg(entries.alias("entries"))
    skewed_users_df, skew_metrics = materialize_with_metrics(
        user_totals_df.where(col("entries") > skew_threshold),
        entries=sum_or_zero("entries"),
    )
    regular_df = materialized_df.join(
        broadcast(skewed_users_df), "user_id", "left_anti"
    )
    skewed_df = materialized_df.join(broadcast(skewed_users_df), "user_id", "left_semi")
    return (
        spread_sessions(
            regular_df,
            by="user_id",
            entries=metrics["entries"] - skew_metrics["entries"],
        ),
        spread_sessions(skewed_df, entries=skew_metrics["entries"]),
    )


def explode_page_views(sessions: DataFrame, until: str | None = None) -> DataFrame:
    """Return one row per view with its ``page``, zero-based index ``place`` and ``next_page``.

    Null elements are dropped first, and ``next_page`` is null for the last view. If ``until`` is
    set, each session is truncated after its first view of that page. Sessions are repartitioned
    by :func:`spread_sessions`, so pass only the required columns.
    """
    sessions = spread_sessions(sessions, "pages_visited")
    paths_df = sessions.withColumn(
        "path", evaluate_once(array_compact("pages_visited"))
    )
    if until is not None:
        length = coalesce(nullifzero(array_position("path", until)), array_size("path"))
        paths_df = paths_df.withColumn("path", F.slice("path", 1, length.cast("int")))
    transitions = posexplode(with_successors("path", "page", "next_page")).alias(
        "place", "step"
    )
    return paths_df.select("*", transitions).select(
        *sessions.columns, "place", "step.*"
    )


def _total_array_size(lists: Sequence[str]) -> Column:
    return sum(zeroifnull(array_size(column)) for column in lists)
