"""Pack document pieces into training sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit
decreasing. Nearly full bins are final. Underfull bins become the items of the next level, which
merges several groups, forming a tree whose root is a single group. Only lengths are shuffled
between levels; the remaining columns are joined back once at the end.
"""

import functools
import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from loadstone.functions.columns import quoted
from loadstone.llm.tasks import prepare_workers
from loadstone.operators.joins import with_join_hint
from loadstone.session import materialize_as_table, materialize_with_metrics

ITEMS_PER_GROUP = 16_384
FAN_IN = 8
FULL_BIN_THRESHOLD = 0.998

_PLACEMENT_SCHEMA = (
    "item bigint, lot bigint, bin bigint, offset bigint, fill bigint, loose boolean"
)


def pack(
    pieces: DataFrame, capacity: int, keys: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, laid out contiguously from 0.

    The total ``length`` of a sequence never exceeds ``capacity`` tokens. A length that is negative
    or above ``capacity`` raises an error, and a null length is treated as 0. A hash of ``keys``
    assigns pieces to groups and breaks ties, so the sequences do not depend on input partitioning.
    Keys may be null or duplicated: every row is placed exactly once. Existing ``sequence_id`` and
    ``offset`` columns are replaced, and all other columns are preserved.
    """
    prepare_workers(pieces.sparkSession)
    length = zeroifnull("length").cast("long")
    length_error = raise_error(lit(f"a piece's length must be from 0 to {capacity}"))
    items, item_count = materialize_as_table(
        pieces.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("item"),
            xxhash64(*map(quoted, keys), length).alias("lot"),
            when(length.between(0, capacity), length)
            .otherwise(length_error)
            .alias("size"),
            struct("*").alias("row"),
        )
    )
    placements = _resolve_placements(
        _pack_levels(_with_unique_shuffle_keys(items.drop("row")), item_count, capacity)
    )
    return items.join(with_join_hint(placements), "item").select(
        "row.*", col("bin").alias("sequence_id"), "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token ``ids`` and ``pieces`` metadata.

    Each piece has an ``offset``, ``length`` and ``doc_id``, which a trainer can use to mask
    cross-document attention.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def pack_best_fit(sizes: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin with enough free space.

    Returns each item's bin ID (the index of the bin's first item) and its offset within the bin.
    """
    bin_ids, offsets = [], []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = 0  # Bit r is set while some bin has exactly r units free.
    for index, size in enumerate(sizes):
        bin_id, free_space = index, capacity
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return bin_ids, offsets


def _with_unique_shuffle_keys(items: DataFrame) -> DataFrame:
    """Rehash pieces with identical keys and length, which would otherwise skew a single group."""
    duplicate_keys = items.groupBy("lot").count().where(col("count") > 1)
    with_counts = items.join(with_join_hint(duplicate_keys), "lot", "left")
    shuffle_key = when(isnull("count"), col("lot")).otherwise(xxhash64("item"))
    return with_counts.select("item", shuffle_key.alias("lot"), "size")


def _pack_levels(items: DataFrame, item_count: int, capacity: int) -> list[DataFrame]:
    """Return the item placements for each level. A bin's ID is the ID of its first item."""
    levels, num_groups = [], 1
    is_underfull = (col("item") == col("bin")) & (
        col("fill") < FULL_BIN_THRESHOLD * capacity
    )
    while True:
        # Powers of two make each group a union of whole groups from the previous level.
        min_groups = 2 ** math.ceil(math.log2(max(item_count / ITEMS_PER_GROUP, 1)))
        num_groups = max(min_groups, num_groups // FAN_IN)
        grouped = items.groupBy(pmod("lot", lit(num_groups)))
        unpack_emptiest = num_groups > 1 and not levels
        placements, metrics = materialize_with_metrics(
            grouped.applyInArrow(
                lambda group: _pack_group(group, capacity, unpack_emptiest),
                _PLACEMENT_SCHEMA,
            ),
            underfull=count_if(is_underfull),
            loose=count_if("loose"),
        )
        levels.append(placements)
        item_count = metrics["underfull"]
        # If the underfull bins do not fit in fewer groups, another level would retry the same merges.
        if not (
            metrics["loose"] or 1 < item_count <= num_groups // 2 * ITEMS_PER_GROUP
        ):
            return levels
        items = placements.where(is_underfull).select(
            "item", "lot", col("fill").alias("size")
        )


def _pack_group(items: pa.Table, capacity: int, unpack_emptiest: bool) -> pa.Table:
    """Pack one group with best-fit decreasing.

    With ``unpack_emptiest``, the emptiest bin's items move to the next level individually, where
    they can fill small gaps.
    """
    items = items.sort_by(
        [("size", "descending"), ("lot", "ascending"), ("item", "ascending")]
    )
    sizes = items["size"].to_numpy()
    bin_ids, offsets = map(np.array, pack_best_fit(sizes.tolist(), capacity))
    bin_totals = np.bincount(bin_ids, sizes).astype(np.int64)[bin_ids]
    is_unpacked = bin_ids == bin_ids[bin_totals.argmin()]
    is_unpacked &= unpack_emptiest and is_unpacked.sum() > 1
    return pa.table(
        {
            "item": items["item"],
            "lot": items["lot"],
            "bin": items["item"].take(
                np.where(is_unpacked, np.arange(len(items)), bin_ids)
            ),
            "offset": np.where(is_unpacked, 0, offsets),
            "fill": np.where(is_unpacked, sizes, bin_totals),
            "loose": is_unpacked,
        }
    )


def _resolve_placements(levels: list[DataFrame]) -> DataFrame:
    """Resolve each original item's final ``bin`` and ``offset`` by applying merges top-down."""

    def apply_merges(parent_level: DataFrame, child_level: DataFrame) -> DataFrame:
        joined = child_level.join(
            parent_level.toDF("bin", "merged", "shift"), "bin", "left"
        )
        offset = (col("offset") + zeroifnull("shift")).alias("offset")
        return joined.select("item", coalesce("merged", "bin").alias("bin"), offset)

    return functools.reduce(
        apply_merges, (x.select("item", "bin", "offset") for x in reversed(levels))
    )
