"""Iterative graph algorithms implemented with joins and aggregations.

``nodes`` has a ``node`` column, and ``edges`` has ``source`` and ``target``. Every algorithm runs
until it provably converges, with no iteration limit, and truncates lineage by writing to the shared
checkpoint directory. Edges of high-degree nodes are salted across tasks to avoid skew.
"""

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, nullcontext
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from loadstone.functions.numbers import sum_or_zero
from loadstone.operators.joins import SpreadRows, lookup_join, salted_join
from loadstone.operators.reshape import union_by_name
from loadstone.session import (
    materialize,
    materialize_as_table,
    materialize_with_metrics,
    get_shuffle_partitions,
)
from loadstone.sources.counting import Metrics

STEPS_PER_CHECKPOINT = 4
MIN_PINNED_PER_TASK = 20_000
EDGES_PER_TASK = 200_000

# Relative gains below this threshold are treated as floating-point noise.
_EPSILON = 1e-11
# Fraction of each value that skips one propagation step per checkpoint. Without it, gains could
# oscillate around a cycle in the graph and never converge to a stable rate.
_RETAINED_FRACTION = 0.25


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each node's PageRank ``score``, using edge ``share`` as the transition probability.

    The walk teleports to a random node with probability ``1 - damping``, and always from a
    dangling node. Every score is within the relative ``tolerance`` of its exact value.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    # Scores are proportional to the expected visits between teleports. Normalizing by their sum
    # can double the error, so tighten the tolerance.
    visits, total = _propagate_until_converged(
        nodes.select("node", lit(1.0).alias("value")),
        edges.withColumn("share", col("share") * damping),
        tolerance / (2 + tolerance),
    )
    return visits.select("node", (col("value") / total).alias("score"))


def hitting_probability(
    nodes: DataFrame, edges: DataFrame, goal: str, tolerance: float = 1e-2
) -> DataFrame:
    """Add ``chance``, the probability that a random walk from each node reaches ``goal``.

    Edge ``share`` is the transition probability. If a node's shares sum to less than 1, the walk
    terminates there with the remaining probability. Every result is within the relative
    ``tolerance``, and exactly 0 if the goal is unreachable.
    """
    reversed_edges = edges.where(col("source") != goal).select(
        col("target").alias("source"), col("source").alias("target"), "share"
    )
    initial_values = nodes.where(col("node") == goal).select(
        "node", lit(1.0).alias("value")
    )
    estimates, _ = _propagate_until_converged(initial_values, reversed_edges, tolerance)
    probabilities = estimates.select("node", least("value", lit(1.0)).alias("chance"))
    return nodes.join(probabilities, "node", "left").fillna({"chance": 0.0})


def shortest_paths(nodes: DataFrame, edges: DataFrame, start: str) -> DataFrame:
    """Add each node's ``depth`` and ``parent`` using breadth-first search from ``start``.

    Ties go to the smallest parent, and both columns are null for unreachable nodes. Each iteration
    expands and materializes only the frontier. Visited nodes are read to avoid revisiting them,
    but are not rewritten.
    """
    start_cols = lit(0).alias("depth"), lit(None).cast("string").alias("parent")
    start_node = nodes.where(col("node") == start).select("node", *start_cols)
    frontier, frontier_size = materialize_as_table(start_node)
    visited = frontier
    with _materialize_edges(edges.select("source", "target")) as salted_edges:
        while frontier_size:
            candidates = (
                salted_edges.join(frontier.select(col("node").alias("source"), "depth"))
                .groupBy(col("target").alias("node"))
                .agg(
                    (F.min("depth") + 1).alias("depth"), F.min("source").alias("parent")
                )
            )
            revisited = visited.select("node").join(candidates, "node", "left_semi")
            frontier, frontier_size = materialize_as_table(
                candidates.join(revisited, "node", "left_anti")
            )
            visited = _read_as_single_scan(visited, frontier)
    return nodes.join(visited, "node", "left").select(*nodes.columns, "depth", "parent")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` id (smallest member) and component ``size``."""
    labels = component_labels(edges)
    components = labels.groupBy("label").agg(
        F.min("node").alias("least"), count("*").alias("size")
    )
    return nodes.join(
        lookup_join(labels, components, ["label"]), "node", "left"
    ).select(
        "node",
        coalesce("least", "node").alias("component"),
        coalesce("size", lit(1)).alias("size"),
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with a representative of its component as ``label``.

    Edges are undirected. Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every
    node merges into the neighbour with the smallest hash, which shrinks the graph by a constant
    factor per iteration even if it is one long path. The last ``EDGES_PER_TASK`` edges would need
    many more iterations that do little work, so they are merged by union-find in a single task.
    """
    contractions = []
    edges, edge_count = materialize_as_table(_to_undirected(edges))
    while edge_count > EDGES_PER_TASK:
        priorities = (
            struct(
                xxhash64(lit(len(contractions)), endpoint).alias("lot"),
                col(endpoint).alias("node"),
            )
            for endpoint in ("source", "target")
        )
        incident_edges = edges.withColumn("node", explode(array("source", "target")))
        mapping = materialize(
            incident_edges.groupBy("node").agg(
                F.min(least(*priorities))["node"].alias("label")
            )
        )
        contractions.append((mapping, 2 * edge_count))
        for endpoint in ("source", "target"):
            edges = _relabel(edges, edge_count, endpoint, mapping)
        edges, edge_count = materialize_as_table(_to_undirected(edges))

    # Apply the mappings in reverse order so that all but the final joins stay small.
    labels = materialize(_union_find(edges))
    for mapping, max_rows in reversed(contractions):
        labels = materialize(_relabel(mapping, max_rows, "label", labels))
    return labels.select("node", "label")


def _union_find(edges: DataFrame) -> DataFrame:
    """Compute :func:`component_labels` in a single task, for a bounded number of edges."""

    # Nested so that it is pickled by value and executors do not need to import this module.
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node: object) -> object:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node], node = parents[parent], parent
            return node

        for batch in batches:
            for source, target in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                parents[find_root(source)] = find_root(target)
        if parents:
            labels = {"source": list(parents), "target": list(map(find_root, parents))}
            yield pa.RecordBatch.from_pydict(labels, batch.schema)

    return (
        edges.coalesce(1)
        .mapInArrow(label_partition, edges.schema)
        .toDF("node", "label")
    )


def _read_as_single_scan(*tables: DataFrame) -> DataFrame:
    """Read materialized tables with the same schema in one scan; unions would grow the plan."""
    files = [file for table in tables for file in table.inputFiles()]
    return (
        tables[0]
        .sparkSession.read.schema(tables[0].schema)
        .parquet(*map(unquote, files))
    )


def _materialize_edges(edges: DataFrame) -> AbstractContextManager[SpreadRows]:
    """Materialize edges for repeated joins on ``source``, and cache them if there are enough."""
    materialized, edge_count = materialize_as_table(edges)
    salted_edges = SpreadRows(materialized, ["source"], edge_count)
    should_cache = edge_count >= MIN_PINNED_PER_TASK * get_shuffle_partitions(
        edges.sparkSession
    )
    return salted_edges.pinned() if should_cache else nullcontext(salted_edges)


def _propagate_until_converged(
    start: DataFrame, edges: DataFrame, tolerance: float
) -> tuple[DataFrame, float]:
    """Solve ``value = start + inflow``, where each edge adds ``share`` times its source's value.

    Returns the values, each within the relative ``tolerance``, and their sum.

    The fixed-point iteration never decreases a value. If every node's gain since the last
    checkpoint is between ``a`` and ``b`` times its previous gain, all later gains decay at rates
    in that range too (the Collatz-Wielandt bounds). The remaining gain is then bounded by two
    geometric series, which agree long before the gains themselves become negligible.
    """
    start = materialize(start)
    values = start.withColumn("gain", lit(0.0))
    tail_factor = None
    rate = when(col("last_gain") > 0, col("gain") / col("last_gain")).when(
        col("gain") > 0, math.inf
    )
    metric_exprs = {
        "least_rate": F.min(rate),
        "most_rate": F.max(rate),
        "growth": F.max(try_divide("gain", "value")),
        "value": sum_or_zero("value"),
        "gain": sum_or_zero("gain"),
    }
    with _materialize_edges(edges) as salted_edges:
        while tail_factor is None:
            values, metrics = materialize_with_metrics(
                _run_propagation_steps(values, start, salted_edges), **metric_exprs
            )
            tail_factor = _estimate_remaining_gain(metrics, tolerance)
    extrapolated = (col("value") + col("gain") * tail_factor).alias("value")
    return (
        values.select("node", extrapolated),
        metrics["value"] + metrics["gain"] * tail_factor,
    )


def _estimate_remaining_gain(metrics: Metrics, tolerance: float) -> float | None:
    """Return the remaining gain as a multiple of the latest, or None if not within tolerance."""
    growth = metrics["growth"]
    if not growth:
        return 0.0
    if metrics["most_rate"] >= 1:
        return None
    lower, upper = (
        rate / (1 - rate) for rate in (metrics["least_rate"], metrics["most_rate"])
    )
    error = (upper - lower) / 2 * growth / (1 + lower * growth)
    return (lower + upper) / 2 if error <= tolerance else None


def _run_propagation_steps(
    values: DataFrame, start: DataFrame, salted_edges: SpreadRows
) -> DataFrame:
    """Advance the values to the next checkpoint, with their ``gain`` and previous ``last_gain``."""
    previous = values.select(
        "node", col("value").alias("before"), col("gain").alias("last_gain")
    )

    def propagate(current: DataFrame) -> DataFrame:
        messages = salted_edges.join(
            current.select(col("node").alias("source"), "value")
        )
        return start.union(messages.select("target", col("value") * col("share")))

    def scale(rows: DataFrame, factor: float) -> DataFrame:
        return rows.select("node", (col("value") * factor).alias("value"))

    contributions = scale(values, _RETAINED_FRACTION).union(
        scale(propagate(values), 1 - _RETAINED_FRACTION)
    )
    for _ in range(STEPS_PER_CHECKPOINT - 1):
        contributions = propagate(
            contributions.groupBy("node").agg(F.sum("value").alias("value"))
        )
    sums = (sum_or_zero(name).alias(name) for name in ("value", "before", "last_gain"))
    gain = col("value") - col("before")
    return (
        union_by_name([contributions, previous])
        .groupBy("node")
        .agg(*sums)
        .withColumn("gain", when(gain > col("value") * _EPSILON, gain).otherwise(0.0))
    )


def _relabel(
    rows: DataFrame, at_most: int, column: str, mapping: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its label from ``mapping``, if it has one."""
    lookup = mapping.select(col("node").alias(column), col("label").alias("_merged"))
    relabelled = salted_join(rows, lookup, [column], "left", at_most)
    return relabelled.withColumn(column, coalesce("_merged", column)).drop("_merged")


def _to_undirected(edges: DataFrame) -> DataFrame:
    """Deduplicate edges regardless of direction and drop self-loops."""
    endpoints = (
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    )
    return edges.where(col("source") != col("target")).select(*endpoints).distinct()
