"""Exact similarity verification for candidate groups of any size, without listing their pairs.

Each group is hash-partitioned into chunks of bounded size. Each pair of chunks forms a *tile*,
which emits link counts and a spanning forest. On its own, this is quadratic in the group size.
Jaccard distance is a metric, however, so all texts within half the maximum distance of a *centre*
are linked to each other. These form a large group's *core* and are counted without pairwise
comparison. Only the remaining texts, the *rim*, are compared against other chunks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from loadstone.llm.arrays import concat_bytes, min_component_labels
from loadstone.llm.shingles import jaccard_matrix, jaccard_with, majority_shingles
from loadstone.operators.joins import lookup_join
from loadstone.session import (
    materialize_as_table,
    materialize_with_metrics,
    get_shuffle_partitions,
)

CHUNK_BYTES = 2 * 2**20
CHUNK_TEXTS = 512

_LINKS_SCHEMA = "node bigint, least bigint, n_links bigint"
_TILE_KEYS = ("group", "low", "high")


def verify_candidates(candidates: DataFrame, threshold: float, width: int) -> DataFrame:
    """Verify each ``group`` of distinct texts, given as ``node``, ``copies`` and ``text``.

    A node's ``n_links`` values sum to the total copies of the texts it links to. The edges from
    ``node`` to ``least`` preserve the connected components of the full similarity graph. Unlinked
    texts produce no rows.
    """
    chunk_fraction = least(octet_length("text") / CHUNK_BYTES + 1 / CHUNK_TEXTS, lit(1))
    texts, _ = materialize_as_table(candidates.withColumn("share", chunk_fraction))
    texts = _with_core_flag(texts, threshold, width)
    in_core = col("in_core")
    group_stats = texts.groupBy("group").agg(
        _chunk_count(~in_core).alias("rim_chunks"),
        _chunk_count(in_core).alias("core_chunks"),
        F.sum(when(in_core, col("copies"))).alias("core_copies"),
        F.min(when(in_core, col("node"))).alias("core_node"),
    )
    joined = lookup_join(texts, group_stats, ["group"])
    links = (
        _assign_tiles(joined)
        .repartition(get_shuffle_partitions(candidates.sparkSession), *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(lambda tile: _verify_tile(tile, threshold, width), _LINKS_SCHEMA)
    )
    n_links = col("core_copies") - col("copies")
    return links.union(
        joined.where(in_core & (n_links > 0)).select("node", "core_node", n_links)
    )


def _with_core_flag(texts: DataFrame, threshold: float, width: int) -> DataFrame:
    """Add ``in_core``. Results are exact for any centre, so use one chunk's majority shingles."""
    sizes = texts.groupBy("group").agg(_chunk_count(lit(True)).alias("chunks"))
    sizes, metrics = materialize_with_metrics(sizes.where(col("chunks") > 1))
    if not metrics["rows"]:
        return texts.withColumn("in_core", lit(False))

    def compute_centre(chunk: pa.Table) -> pa.Table:
        centre = majority_shingles(chunk["text"].combine_chunks(), width)
        return chunk.select(["group", "chunks"])[:1].append_column(
            "centre", [[centre.tobytes()]]
        )

    def select_core_nodes(chunk: pa.Table, centre: pa.Table) -> pa.Table:
        shingles = concat_bytes(centre["centre"]).view(np.uint64)
        similarity = jaccard_with(shingles, chunk["text"].combine_chunks(), width)
        return chunk.select(["node"]).filter(similarity > (1 + threshold) / 2)

    chunked = lookup_join(texts, sizes, ["group"]).withColumn(
        "chunk", _assign_chunk("chunks")
    )
    centres = (
        chunked.where(col("chunk") == 0)
        .groupBy("group")
        .applyInArrow(compute_centre, "group bigint, chunks bigint, centre binary")
        .withColumn("chunk", _explode_range(col("chunks")))
    )
    core = (
        chunked.groupBy("group", "chunk")
        .cogroup(centres.groupBy("group", "chunk"))
        .applyInArrow(select_core_nodes, "node bigint")
    )
    flagged = lookup_join(
        texts, core.withColumn("in_core", lit(True)), ["node"], "left"
    )
    return flagged.fillna({"in_core": False})


def _assign_tiles(texts: DataFrame) -> DataFrame:
    """Replicate each text to every tile of its chunk. Rim chunks are numbered first."""
    n_rim = col("rim_chunks")
    in_core = col("in_core")
    chunk = when(in_core, n_rim + _assign_chunk("core_chunks")).otherwise(
        _assign_chunk("rim_chunks")
    )
    n_tiles = when(in_core, n_rim).otherwise(n_rim + col("core_chunks"))
    return texts.withColumn("other", _explode_range(n_tiles)).select(
        "group",
        least(chunk, "other").alias("low"),
        greatest(chunk, "other").alias("high"),
        chunk.alias("chunk"),
        "node",
        "copies",
        "text",
    )


def _verify_tile(tile: pa.Table, threshold: float, width: int) -> pa.Table:
    """Return the linked row count and minimum reachable node for each linked text in a tile."""
    nodes = tile["node"].to_numpy()
    chunks = tile["chunk"].to_numpy()
    adjacency = jaccard_matrix(tile["text"].combine_chunks(), width) >= threshold
    # Count pairs within a chunk only in that chunk's diagonal tile, to avoid double counting.
    sides = nodes if tile["low"][0] == tile["high"][0] else chunks
    adjacency &= sides[:, None] != sides
    labels = nodes[min_component_labels(len(nodes), *np.nonzero(np.triu(adjacency)))]
    n_links = adjacency @ tile["copies"].to_numpy()
    return pa.table({"node": nodes, "least": labels, "n_links": n_links}).filter(
        n_links > 0
    )


def _chunk_count(condition: Column) -> Column:
    return ceil(F.sum(when(condition, col("share")).otherwise(0)))


def _assign_chunk(chunk_count_col: str) -> Column:
    return pmod(xxhash64("node"), greatest(chunk_count_col, lit(1)))


def _explode_range(count: Column) -> Column:
    return explode(when(count > 0, sequence(lit(0), count - 1)))
