"""Candidate generation for a set similarity join using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join", 2018. A bucket
of sets is split on a few sampled MinHash signature positions: for each position, sets with the same
token form a child bucket. Similar sets are likely to share a path from the root, while dissimilar
sets separate quickly. Buckets are split recursively until they are either

- small, in which case the signatures are compared by brute force, or
- dense, meaning the mean similarity is so high that splitting would increase the cost. The whole
  bucket then becomes one candidate group.

Enough independent runs to reach the target recall are processed together, level by level. Bucket
sizes are not capped, and only enough edges to connect the candidates are emitted.
"""

import functools
import itertools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from loadstone.llm.arrays import concat_bytes, min_component_labels
from loadstone.llm.shingles import SKETCH_BITS, TOKEN_TYPE, NUM_MINHASHES
from loadstone.operators.joins import lookup_join, with_join_hint
from loadstone.session import materialize_as_table, materialize_with_metrics

SMALL_BUCKET = 256
SIGNATURES_PER_SHARD = 8192


class Search(NamedTuple):
    """Search parameters: minimum matching tokens, positions sampled per split, and run count."""

    min_agreement: int
    branches: int
    runs: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float) -> "Search":
        """Return the cheapest search that achieves ``recall`` for pairs at ``threshold``.

        The false negative budget is split evenly between signatures that match on too few tokens
        by chance and pairs whose shared paths all go extinct, at any depth.
        """
        if not (0.2 <= threshold <= 1 and 0 < recall <= 1 - 1e-9):
            raise ValueError(
                f"need a threshold from 0.2 to 1 and a recall below 1: {threshold=}"
            )
        match_pmf = np.array(
            [
                math.comb(NUM_MINHASHES, k)
                * threshold**k
                * (1 - threshold) ** (NUM_MINHASHES - k)
                for k in range(NUM_MINHASHES + 1)
            ]
        )
        miss_budget = (1 - recall) / 2
        min_agreement = int(np.searchsorted(np.cumsum(match_pmf), miss_budget))
        branches = NUM_MINHASHES // min_agreement + 1
        match_rate = np.arange(min_agreement, NUM_MINHASHES + 1) / NUM_MINHASHES
        p_extinct = np.zeros(len(match_rate))
        for _ in range(1000):
            p_extinct = (1 - match_rate + match_rate * p_extinct) ** branches
        runs = (
            n
            for n in itertools.count(1)
            if match_pmf[min_agreement:] @ p_extinct**n <= miss_budget
        )
        return cls(min_agreement, branches, next(runs))


def find_candidate_edges(signatures: DataFrame, search: Search) -> DataFrame:
    """Return ``source``/``target`` edges that connect every candidate pair by some path.

    ``signatures`` is a materialized table with a non-negative ``node`` and its ``tokens`` and
    ``sketch``. A negative endpoint represents a dense bucket.
    """
    small_dfs, dense_dfs, small_row_count = [], [], 0
    to_split = signatures.withColumn(
        "path", explode(sequence(lit(1), lit(search.runs)))
    )
    while True:
        members, _ = materialize_as_table(
            _assign_child_buckets(to_split, search.branches)
        )
        classified, metrics = materialize_with_metrics(
            _classify_buckets(members, search.branches),
            small=count_if(col("kind") == "small"),
            split=count_if(col("kind") == "split"),
        )
        small_dfs.append(classified.where(col("kind") == "small"))
        dense_dfs.append(classified.where(col("kind") == "dense"))
        small_row_count += metrics["small"]
        if not metrics["split"]:
            break
        to_split = _with_signatures(
            classified.where(col("kind") == "split"), signatures
        )

    num_shards = max(math.ceil(small_row_count / SIGNATURES_PER_SHARD), 1)
    small_edges = (
        _with_signatures(functools.reduce(DataFrame.union, small_dfs), signatures)
        .groupBy(pmod("path", lit(num_shards)))
        .applyInArrow(
            lambda rows: _compare_small_buckets(rows, search),
            "source bigint, target bigint",
        )
    )
    hub_id = col("path").bitwiseOR(-(2**63))
    return small_edges.union(
        functools.reduce(DataFrame.union, dense_dfs).select("node", hub_id)
    )


def _assign_child_buckets(rows: DataFrame, branches: int) -> DataFrame:
    """Assign each set to child buckets. The parent's ``path`` seeds the sampled positions."""

    def child_path(branch: int) -> Column:
        seed = xxhash64("path", lit(branch))
        first_byte = (
            pmod(seed, lit(NUM_MINHASHES)).cast("int") * TOKEN_TYPE.itemsize + 1
        )
        return xxhash64(seed, substring("tokens", first_byte, TOKEN_TYPE.itemsize))

    paths = explode(array(*map(child_path, range(branches))))
    return rows.select(paths.alias("path"), "node", "sketch")


def _classify_buckets(members: DataFrame, branches: int) -> DataFrame:
    """Drop singleton buckets and label members with their bucket ``kind``: small, dense or split."""
    buckets, _ = materialize_as_table(
        members.groupBy("path").count().where(col("count") > 1)
    )
    non_singletons = lookup_join(members, buckets, ["path"], counts=buckets)
    is_small = col("count") <= SMALL_BUCKET
    # Each child keeps the pairs matching on its token, so this is the ratio of child to parent pairs.
    kind = when(branches * _mean_similarity() >= 1, "dense").otherwise("split")
    kinds = non_singletons.where(~is_small).groupBy("path").agg(kind.alias("kind"))
    return lookup_join(non_singletons, kinds, ["path"], "left", buckets).select(
        "path", "node", coalesce("kind", lit("small")).alias("kind")
    )


def _mean_similarity() -> Column:
    """Build an aggregate that estimates mean pairwise similarity from each sketch bit's mean."""
    bit_means = (avg(getbit("sketch", lit(bit))) for bit in range(SKETCH_BITS))
    squares = transform(array(*bit_means), lambda mean: (2 * mean - 1) ** 2)
    return aggregate(squares, lit(0.0), lambda acc, x: acc + x) / SKETCH_BITS


def _with_signatures(members: DataFrame, signatures: DataFrame) -> DataFrame:
    paths = members.groupBy("node").agg(collect_list("path").alias("paths"))
    joined = signatures.join(with_join_hint(paths), "node")
    return joined.select(explode("paths").alias("path"), "node", "tokens", "sketch")


def _compare_small_buckets(rows: pa.Table, search: Search) -> pa.Table:
    """Brute-force a batch of small buckets, linking each set to its component's minimum node."""
    rows = rows.sort_by("path")
    paths = rows["path"].to_numpy()
    nodes, node_idx = np.unique(rows["node"].to_numpy(), return_inverse=True)
    tokens = concat_bytes(rows["tokens"]).view(TOKEN_TYPE).reshape(-1, NUM_MINHASHES)
    pairs = [np.zeros((2, 0), int)]
    for offset in itertools.count(1):
        same_bucket = np.flatnonzero(paths[offset:] == paths[:-offset])
        if not len(same_bucket):
            break
        match_counts = np.count_nonzero(
            tokens[same_bucket] == tokens[same_bucket + offset], axis=1
        )
        similar = same_bucket[match_counts >= search.min_agreement]
        pairs.append(node_idx[np.stack([similar, similar + offset])])
    labels = nodes[min_component_labels(len(nodes), *np.hstack(pairs))]
    return pa.table(
        {"source": nodes[labels != nodes], "target": labels[labels != nodes]}
    )
