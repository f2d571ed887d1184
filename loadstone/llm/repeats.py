"""Exact substring deduplication across documents, using suffix arrays over a prefix-free parse.

The documents are shuffled once, into blocks of a few megabytes. Then:

1. Each block is parsed into phrases and emits a hash of each of its triggers. A trigger that
   occurs in only one text cannot be part of a duplicate, so its phrases need no sorting.
2. Each block sends the remaining phrases to their trigger's shard, deduplicated by context. To
   avoid skew, the suffixes of very frequent triggers are sharded by their own hash instead.
3. Each shard combines the suffix arrays of its dictionary and its parse into corpus order, where
   equal strings are adjacent, and reports to the blocks which suffixes an earlier document has.
4. Each block removes those bytes.

Hashes are only used for routing: matching compares bytes, so the result is exact. Only the corpus
size is collected to the driver. See :mod:`~loadstone.llm.prefix_free` for terminology.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from loadstone.functions.numbers import sum_or_zero
from loadstone.functions.text import text_or_empty
from loadstone.llm.arrays import (
    group_minimum,
    concat_bytes,
    sizes_to_offsets,
    run_starts,
)
from loadstone.llm.packets import PacketType, combine_packets, packet_schema
from loadstone.llm.prefix_free import (
    PrefixFreeParser,
    Phrases,
    fingerprints,
    first_equal_row,
)
from loadstone.llm.tasks import prepare_workers
from loadstone.operators.joins import with_join_hint
from loadstone.session import materialize_with_metrics, get_shuffle_partitions

MIN_REPEAT_BYTES = 50
BLOCK_BYTES = 4 * 2**20
SHARDS_PER_BLOCK = 4
FREQUENT_TRIGGER = 4096
PHRASES_AT_ONCE = 250_000

_ROW_OVERHEAD = 64
_MAX_DUPLICATE_FRACTION = 0.125
_MAX_RANK = 2**63 - 1
_RESULT_SCHEMA = "spans array<struct<start: bigint, length: bigint>>, kept binary"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()}))


def find_repeats(docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Return ``doc_id``, the removed ``spans`` and the ``kept`` bytes for each input row.

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` that also occurs in any
    document with a smaller id. ``spans`` are the maximal runs of such bytes, each with a zero-based
    ``start`` and a ``length``. Null text is treated as empty. Rows with the same id are not
    deduplicated against each other, and null ids sort last. Other columns are ignored.
    """
    rows = docs.select("doc_id", "text", struct("doc_id").alias("row"))
    return _search_repeats(rows, min_bytes, whole_characters=False).select(
        "row.doc_id", "spans", "kept"
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``.

    Partially covered characters are removed entirely, so the text stays valid UTF-8. Every row is
    returned, even if its text becomes empty. Null texts and all other columns are unchanged.
    """
    blanked_row = struct("*").withField("text", substring("text", 1, 0))
    repeats = _search_repeats(
        docs.select("doc_id", "text", blanked_row.alias("row")), min_bytes, True
    )
    text = concat("row.text", col("kept").cast("string"))
    return repeats.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _search_repeats(
    rows: DataFrame, min_bytes: int, whole_characters: bool
) -> DataFrame:
    prepare_workers(rows.sparkSession)
    parser = PrefixFreeParser(min_bytes)
    partitioned, num_blocks = _partition_into_blocks(rows)
    steps = _SearchSteps(parser, num_blocks, whole_characters)
    blocks = partitioned.groupBy("block")

    triggers = _run_step(blocks, steps.announce, steps.triggers)
    shared_triggers = _run_step(triggers, steps.screen, steps.shared)
    contexts = blocks.cogroup(shared_triggers).applyInArrow(
        lambda key, block, packets: steps.send_contexts(key[0].as_py(), block, packets),
        packet_schema(steps.contexts, steps.copies),
    )
    matches = _run_step(
        contexts.groupBy("receiver"), steps.sort_shard, steps.verdicts, steps.copies
    )
    output_schema = StructType(
        [partitioned.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    return blocks.cogroup(matches).applyInArrow(
        lambda block, packets: steps.cut(block, packets), output_schema
    )


def _run_step(
    groups: GroupedData,
    step: Callable[[int, pa.Table], pa.Table],
    *packet_types: PacketType,
) -> GroupedData:
    """Apply ``step`` to each group's id and rows, and group the output packets by receiver."""
    packets = groups.applyInArrow(
        lambda key, rows: step(key[0].as_py(), rows), packet_schema(*packet_types)
    )
    return packets.groupBy("receiver")


def _partition_into_blocks(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows partitioned by ``block``, and the number of blocks.

    Identical texts share a block so they are parsed once, but oversized groups are salted to avoid
    skew. A row's block depends only on its content, so retried tasks produce the same blocks.
    """
    spark = rows.sparkSession
    rows = rows.select(
        coalesce(col("doc_id").cast("long"), lit(_MAX_RANK)).alias("rank"),
        text_or_empty("text").cast("binary").alias("text"),
        "row",
    ).withColumn("lot", xxhash64("text"))
    group_bytes = F.sum(octet_length("text") + _ROW_OVERHEAD).alias("bytes")
    group_sizes, metrics = materialize_with_metrics(
        rows.groupBy("lot").agg(group_bytes), bytes=sum_or_zero("bytes")
    )
    num_blocks = max(
        math.ceil(metrics["bytes"] / BLOCK_BYTES), spark.sparkContext.defaultParallelism
    )
    num_salts = ceil(col("bytes") / (_MAX_DUPLICATE_FRACTION * BLOCK_BYTES)).alias(
        "ways"
    )
    skewed_keys = with_join_hint(
        group_sizes.select("lot", num_salts).where(col("ways") > 1)
    )
    salt = pmod(xxhash64("rank"), "ways")
    block = pmod(xxhash64("lot", salt), lit(num_blocks)).cast("int").alias("block")
    assigned = rows.join(skewed_keys, "lot", "left").select(
        block, "rank", "text", "row"
    )
    return assigned.repartition(get_shuffle_partitions(spark), "block"), num_blocks


class _Block:
    """A block's distinct texts, concatenated in a deterministic order shared by all steps."""

    def __init__(self, rows: pa.Table) -> None:
        self.text_no = (
            pc.rank(rows["text"], tiebreaker="dense").to_numpy().astype(np.int64) - 1
        )
        row_ranks = rows["rank"].to_numpy()
        min_ranks = group_minimum(self.text_no, row_ranks)
        self.is_later_copy = row_ranks > min_ranks
        _, first_indices = np.unique(self.text_no, return_index=True)
        texts = rows["text"].take(first_indices)
        self.data = concat_bytes(texts)
        self.offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
        self._ranks = min_ranks[first_indices]

    def rank_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the smallest document id of the text at each byte position."""
        return self._ranks[np.searchsorted(self.offsets, positions, "right") - 1]


class _SearchSteps:
    """The executor-side steps of the search and the packet types they exchange."""

    def __init__(
        self, parser: PrefixFreeParser, num_blocks: int, whole_characters: bool
    ) -> None:
        self._parser = parser
        self._whole_characters = whole_characters
        self._screens = num_blocks
        self._shards = num_blocks * SHARDS_PER_BLOCK
        self._frequent = FREQUENT_TRIGGER
        self._at_once = PHRASES_AT_ONCE
        self.triggers = PacketType(tag="u4", uses="u4", contested="?")
        self.shared = PacketType(tag="u4", frequent="?")
        self.contexts = PacketType(
            at="u4", rank="i8", context=("u1", (parser.context_bytes,))
        )
        self.verdicts = PacketType(at="u4", leads=("u1", (parser.reach // 8 + 1,)))
        # References to the duplicate contexts a block did not send, routed to its own final step.
        self.copies = PacketType(
            copy="u4", distance="i4", near="u1", far="u1", is_later="?"
        )

    def announce(self, number: int, rows: pa.Table) -> pa.Table:
        """Emit each distinct trigger with its count and whether it occurs in multiple documents."""
        block = _Block(rows)
        phrases, keys = self._parse(block)
        order = np.argsort(keys)
        starts = run_starts(keys[order])
        ranks = block.rank_at(phrases.at)[order]
        in_multiple_docs = np.minimum.reduceat(ranks, starts) < np.maximum.reduceat(
            ranks, starts
        )
        keys = keys[order[starts]]
        counts = np.diff(starts, append=len(order))
        return self.triggers.send(
            number, keys >> 32, tag=keys, uses=counts, contested=in_multiple_docs
        )

    def screen(self, number: int, packets: pa.Table) -> pa.Table:
        """Report to each block which of its triggers are shared, flagging the frequent ones."""
        triggers = self.triggers.receive(packets)
        codes = pa.array(triggers["tag"]).dictionary_encode().indices.to_numpy()
        is_shared = (np.bincount(codes)[codes] > 1) | triggers["contested"]
        is_frequent = (
            np.bincount(codes, triggers["uses"])[codes[is_shared]] > self._frequent
        )
        tags = triggers["tag"][is_shared]
        return self.shared.send(
            number, triggers["sender"][is_shared], tag=tags, frequent=is_frequent
        )

    def send_contexts(self, number: int, rows: pa.Table, packets: pa.Table) -> pa.Table:
        """Send the phrases that end in a shared trigger to the shards that sort them."""
        block = _Block(rows)
        shared = self.shared.receive(packets)
        phrases, keys = self._parse(block)
        shared_keys = shared["sender"].astype(np.uint64) << 32 | shared["tag"]
        infrequent, frequent = (
            phrases.take(_is_in(keys, shared_keys[shared["frequent"] == is_frequent]))
            for is_frequent in (False, True)
        )
        outgoing = []
        for batch in _batch_phrases(infrequent, self._at_once):
            shard_keys = fingerprints(block.data, batch.at, self._parser.trigger)
            outgoing += self._send_distinct(number, block, batch, shard_keys)
        for batch in _batch_phrases(
            frequent, math.ceil(self._at_once / self._parser.reach)
        ):
            suffixes = batch.one_per_lead()
            shard_keys = fingerprints(
                block.data, suffixes.at - suffixes.near, self._parser.depth
            )
            outgoing += self._send_distinct(number, block, suffixes, shard_keys)
        return combine_packets(outgoing)

    def sort_shard(self, number: int, packets: pa.Table) -> pa.Table:
        """Send each block the leads at which a duplicate starts, along with its copy references."""
        contexts = self.contexts.receive(packets)
        repeated = self._parser.repeated_leads(contexts["context"], contexts["rank"])
        has_match = repeated.any(axis=1)
        leads = np.packbits(repeated[has_match], axis=1)
        matches = self.verdicts.send(
            number,
            contexts["sender"][has_match],
            at=contexts["at"][has_match],
            leads=leads,
        )
        copies = self.copies.receive(packets)
        return combine_packets(
            [matches, self.copies.send(number, copies.pop("sender"), **copies)]
        )

    def cut(self, rows: pa.Table, packets: pa.Table) -> pa.Table:
        """Return each row of a block with its removed spans and remaining bytes."""
        block = _Block(rows)
        removed = self._removed_bytes(block, packets)
        spans, kept_bytes = [], []
        for text_idx, is_later_copy in zip(block.text_no, block.is_later_copy):
            bounds = slice(*block.offsets[text_idx : text_idx + 2])
            drop_mask = removed[bounds] | (
                is_later_copy and bounds.stop - bounds.start >= self._parser.depth
            )
            edges = np.flatnonzero(
                np.diff(drop_mask, prepend=False, append=False)
            ).tolist()
            spans.append(
                [(start, end - start) for start, end in zip(edges[::2], edges[1::2])]
            )
            kept_bytes.append(block.data[bounds][~drop_mask].tobytes())
        return pa.table(
            {
                "row": rows["row"],
                "spans": pa.array(spans, _SPANS_TYPE),
                "kept": pa.array(kept_bytes, "binary"),
            }
        )

    def _parse(self, block: _Block) -> tuple[Phrases, np.ndarray]:
        """Return a block's phrases and trigger keys: a ``screen`` group id, then a 32-bit tag."""
        phrases = self._parser.parse(block.data, block.offsets)
        hashes = fingerprints(block.data, phrases.at, self._parser.trigger)
        return phrases, hashes % np.uint64(self._screens << 32)

    def _send_distinct(
        self, number: int, block: _Block, phrases: Phrases, shard_keys: np.ndarray
    ) -> list[pa.Table]:
        """Send each context once, from its earliest document, and copy references for the rest."""
        order = np.argsort(block.rank_at(phrases.at), kind="stable")
        phrases = phrases.take(order)
        shard_keys = shard_keys[order]
        ranks = block.rank_at(phrases.at)
        contexts = self._parser.contexts(block.data, phrases)
        first_indices = first_equal_row(contexts)
        is_first = first_indices == np.arange(len(first_indices))
        copies = phrases.take(~is_first)
        first_indices = first_indices[~is_first]
        return [
            self.contexts.send(
                number,
                shard_keys[is_first] % self._shards,
                at=phrases.at[is_first],
                rank=ranks[is_first],
                context=contexts[is_first],
            ),
            self.copies.send(
                number,
                np.full(len(first_indices), number),
                copy=copies.at,
                distance=phrases.at[first_indices] - copies.at,
                near=copies.near,
                far=copies.far,
                is_later=ranks[~is_first] > ranks[first_indices],
            ),
        ]

    def _removed_bytes(self, block: _Block, packets: pa.Table) -> np.ndarray:
        matches = self.verdicts.receive(packets)
        copies = self.copies.receive(packets)
        is_match_start = np.zeros(len(block.data), bool)
        match_idx, leads = np.nonzero(np.unpackbits(matches["leads"], axis=1))
        is_match_start[matches["at"][match_idx] - leads] = True
        for lead in range(self._parser.reach + 1):
            has_lead = (copies["near"] <= lead) & (lead <= copies["far"])
            copy_start = copies["copy"][has_lead].astype(np.int64) - lead
            original_start = copy_start + copies["distance"][has_lead]
            is_match_start[copy_start] = (
                copies["is_later"][has_lead] | is_match_start[original_start]
            )
        coverage = np.cumsum(is_match_start, dtype=np.int32)
        coverage[self._parser.depth :] -= coverage[: -self._parser.depth].copy()
        removed = coverage > 0
        if self._whole_characters:
            is_continuation = (block.data[1:] & 0xC0) == 0x80
            for _ in range(3):
                removed[1:] |= is_continuation & removed[:-1]
                removed[:-1] |= is_continuation & removed[1:]
        return removed


def _batch_phrases(phrases: Phrases, size: int) -> Iterator[Phrases]:
    """Split phrases into at least one batch, so that empty input still produces a typed table."""
    return (
        phrases.take(slice(i, i + size))
        for i in range(0, max(len(phrases.at), 1), size)
    )


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(keys, pa.array(value_set)).to_numpy(zero_copy_only=False)
