"""Extract the highest-scoring conversations from reply trees using only Spark SQL.

A *message* has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Its
ids are scoped to its ``conv_id``, and messages with a null ``conv_id`` form a tree of their own.
"""

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    desc,
    isnotnull,
    lag,
    lit,
    md5,
    nullifzero,
    struct,
)

from loadstone.functions.numbers import nan_to_null
from loadstone.operators.dedup import keep_first
from loadstone.operators.joins import with_join_hint, salted_join
from loadstone.session import materialize_as_table


def as_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert linear conversations to messages, each replying to the previous one by ``turn``.

    All rows are kept, including duplicates. Null turns sort last. Ties are broken by role and then
    by a hash of the text, so the tree structure can be computed without shuffling the texts.
    """
    order = map(asc_nulls_last, ("turn", "role", md5("text")))
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    return turns.select(
        "conv_id",
        row_number.alias("message_id"),
        nullifzero(row_number - 1).alias("parent_id"),
        "role",
        "text",
        lit(None).cast("double").alias("score"),
    )


def best_branches(messages: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """Select the turns of each tree's top ``per_tree`` root-to-leaf paths, or all paths if None.

    Returns ``conv_id``, ``branch`` (the rank, from 1), ``branch_score``, ``position`` (from 0 at
    the root), ``message_id``, ``role`` and ``text``. A path's score is the mean of its message
    scores, ignoring null and NaN. Unscored paths rank last, and ties go to the longer path and then
    to the smaller leaf id.

    A message whose parent is null or missing is a root. Messages with a null id are dropped, as are
    messages in a cycle and their descendants. Duplicate ids resolve to the highest-scoring row.
    Other columns are ignored.
    """
    # Wrap the join keys in structs: unlike bare columns, their null fields compare equal.
    message_key = struct(
        struct("conv_id").alias("tree"),
        col("message_id").alias("node"),
        col("parent_id").alias("parent"),
        nan_to_null(col("score").cast("double")).alias("score"),
    )
    keyed = messages.where(isnotnull("message_id")).select(
        message_key.alias("message"), "conv_id", "message_id", "role", "text"
    )
    unique_nodes = keep_first(
        keyed.select("message.*"), ["tree", "node"], [desc("score"), "parent"]
    )
    turns = keyed.join(
        with_join_hint(_select_branch_turns(unique_nodes, per_tree)), "message"
    )
    turn_window = Window.partitionBy("conv_id", "branch").orderBy(
        "position", "role", "text"
    )
    is_duplicate = lag("position").over(turn_window).eqNullSafe(col("position"))
    return (
        turns.withColumn("is_repeat", is_duplicate)
        .where(~col("is_repeat"))
        .select(
            "conv_id",
            "branch",
            "branch_score",
            "position",
            "message_id",
            "role",
            "text",
        )
    )


def _select_branch_turns(nodes: DataFrame, per_tree: int | None) -> DataFrame:
    """Return each ``message`` key on a top path with its branch and position, without the text."""
    nodes, num_rows = materialize_as_table(nodes)
    path_nodes, num_rows = materialize_as_table(
        salted_join(
            _leaf_to_root_paths(nodes.drop("score"), num_rows), nodes, ["tree", "node"]
        )
    )
    # Decimal sums are order-independent, so ties do not depend on the partitioning.
    mean_score = avg(col("score").try_cast("decimal(28,9)")).cast("double")
    paths = path_nodes.groupBy("tree", "leaf").agg(
        mean_score.alias("branch_score"), F.max("height").alias("root_height")
    )
    rank_window = Window.partitionBy("tree").orderBy(
        desc("branch_score"), desc("root_height"), "leaf"
    )
    ranked = paths.withColumn("branch", F.row_number().over(rank_window))
    top_paths = ranked if per_tree is None else ranked.where(col("branch") <= per_tree)
    return salted_join(
        path_nodes, top_paths, ["tree", "leaf"], at_most=num_rows
    ).select(
        struct(*nodes.columns).alias("message"),
        "branch",
        "branch_score",
        (col("root_height") - col("height")).alias("position"),
    )


def _leaf_to_root_paths(nodes: DataFrame, num_rows: int) -> DataFrame:
    """Return every ``node`` on each leaf-to-root path, with its ``height`` above the ``leaf``.

    Uses pointer jumping: ``jumps`` maps a node to its ancestor a fixed distance up. Each self-join
    doubles that distance, and so the resolved part of each path: depth d takes log d joins.
    """
    parent_keys = nodes.select("tree", col("node").alias("parent"))
    jumps, num_rows = materialize_as_table(
        salted_join(
            nodes, parent_keys, ["tree", "parent"], "left_semi", num_rows
        ).select("tree", "node", col("parent").alias("above"))
    )
    internal_nodes = jumps.select("tree", col("above").alias("node")).distinct()
    leaves = nodes.join(internal_nodes, ["tree", "node"], "left_anti")
    path_starts, num_path_nodes = materialize_as_table(
        leaves.select("tree", "node", col("node").alias("leaf"), lit(0).alias("height"))
    )
    segments, distance = [path_starts], 1
    while num_rows:
        path_nodes = functools.reduce(DataFrame.union, segments)
        ancestors, num_added = materialize_as_table(
            salted_join(
                path_nodes, jumps, ["tree", "node"], at_most=num_path_nodes
            ).select(
                "tree",
                col("above").alias("node"),
                "leaf",
                (col("height") + distance).alias("height"),
            )
        )
        next_jumps = jumps.toDF("tree", "above", "further")
        jumps, num_remaining = materialize_as_table(
            salted_join(jumps, next_jumps, ["tree", "above"], at_most=num_rows).select(
                "tree", "node", col("further").alias("above")
            )
        )
        segments.append(ancestors)
        # Rooted paths lose a jump in every iteration, so an unchanged count means the remaining
        # nodes are in or below a cycle.
        if num_remaining == num_rows:
            rootless = jumps.select("tree", col("node").alias("leaf"))
            return path_nodes.join(rootless, ["tree", "leaf"], "left_anti")
        num_rows = num_remaining
        num_path_nodes = num_path_nodes + num_added
        distance = 2 * distance
    return functools.reduce(DataFrame.union, segments)
