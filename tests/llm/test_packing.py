"""Tests for token pieces against the reference tokenizer, and for packing invariants and efficiency."""

import itertools
import math
import random
import struct
import zlib
from collections import Counter
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from loadstone.llm import packing, queries
from loadstone.llm.token_ids import token_pieces, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, frame, sample_dir, read_stored_rows


def expected_pieces(docs, tokenizer_name, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, chunk in enumerate(itertools.batched(ids, max_length)):
            yield doc_id, piece_index, piece_index * max_length, len(
                chunk
            ), struct.pack(f"<{len(chunk)}I", *chunk)


def collect_validated_sequences(packed_df, capacity):
    """Return rows grouped by sequence, asserting that each sequence is contiguous and within capacity."""
    rows = sorted(
        packed_df.collect(),
        key=lambda row: (row.sequence_id, row.offset, row.length or 0),
    )
    sequences = [
        list(group) for _, group in itertools.groupby(rows, lambda row: row.sequence_id)
    ]
    for sequence in sequences:
        *offsets, end = itertools.accumulate(
            (row.length or 0 for row in sequence), initial=0
        )
        assert [row.offset for row in sequence] == offsets and end <= capacity
    return sequences


def make_pieces_df(spark, lengths):
    rows = ((doc_id, 0, length) for doc_id, length in enumerate(lengths))
    return frame(spark, "doc_id bigint, piece int, length bigint", rows)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    rng = random.Random(1)
    docs = [
        (1, random_text(rng, 30_000)),
        (2, "a " * 63),
        (3, "a " * 64),
        (4, "x" * 5000),
        *EDGE_CASE_DOCS,
    ]
    pieces_df = token_pieces(
        make_documents_df(spark, docs), tokenizer_file(name), 64, 0
    )
    assert_rows(pieces_df, expected_pieces(docs, name, 64))


def test_best_fit_selects_tightest_bin():
    assert packing.pack_best_fit([7, 6, 3, 4, 1], 10) == (
        [0, 1, 0, 1, 4],
        [0, 0, 7, 6, 0],
    )


def test_merging_partial_bins_across_groups_is_near_optimal(spark, as_if_large):
    rng = random.Random(2)
    lengths = [min(int(rng.lognormvariate(5.5, 1)) + 1, 2048) for _ in range(2000)]
    with mock.patch.object(packing, "ITEMS_PER_GROUP", 64):
        sequences = collect_validated_sequences(
            packing.pack(make_pieces_df(spark, lengths), 2048), 2048
        )
    assert sorted(row.doc_id for sequence in sequences for row in sequence) == list(
        range(2000)
    )
    assert len(sequences) <= 1.01 * math.ceil(sum(lengths) / 2048)


def test_unmergeable_bins_are_not_shuffled_into_one_group(spark):
    items_df = spark.range(500).selectExpr("id AS item", "id AS lot", "6L AS size")
    with mock.patch.object(packing, "ITEMS_PER_GROUP", 50):
        assert (
            len(
                collect_validated_sequences(
                    packing.pack(make_pieces_df(spark, [6] * 500), 10), 10
                )
            )
            == 500
        )
        assert len(packing._pack_levels(items_df, 500, 10)) == 1


def test_sequences_are_independent_of_partitioning(spark):
    pieces_df = make_pieces_df(spark, random.Random(3).choices(range(1, 9), k=300))

    def pack_with_partitions(num_partitions):
        sequences = collect_validated_sequences(
            packing.pack(pieces_df.repartition(num_partitions), 10), 10
        )
        return sorted([row.doc_id for row in sequence] for sequence in sequences)

    assert pack_with_partitions(1) == pack_with_partitions(7)


def test_packs_edge_case_rows_once_and_preserves_extra_columns(spark):
    rows = [(None, None, 4, "old")] * 5 + [
        (1, 0, None, "old"),
        (1, 0, 0, None),
        (2, 0, 10, "old"),
    ]
    input_df = frame(
        spark, "doc_id bigint, piece int, length bigint, offset string", rows
    )
    sequences = collect_validated_sequences(
        packing.pack(with_conflicting_columns(input_df), 10), 10
    )
    packed_rows = [row for sequence in sequences for row in sequence]
    assert Counter(row[:3] for row in packed_rows) == Counter(row[:3] for row in rows)
    assert len(sequences) == 4 and {(row.bin, row["a.b"]) for row in packed_rows} == {
        ("bin", "a.b")
    }


def test_empty_input_returns_no_rows_and_oversized_piece_raises(spark):
    assert packing.pack(make_pieces_df(spark, []), 10).collect() == []
    with pytest.raises(PySparkException, match="from 0 to 10"):
        packing.pack(make_pieces_df(spark, [11]), 10)


def test_pieces_round_trip_through_assembled_sequences(spark):
    docs = [
        (doc_id, random_text(random.Random(doc_id), 7 * doc_id)) for doc_id in range(12)
    ]
    pieces_df = token_pieces(
        make_documents_df(spark, docs), tokenizer_file("word_bpe_49k.json"), 64, 0
    )
    actual = [
        (
            piece.doc_id,
            bytes(row.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]),
        )
        for row in packing.assemble_sequences(packing.pack(pieces_df, 64)).collect()
        for piece in row.pieces
    ]
    expected = [
        (row[0], row[-1]) for row in expected_pieces(docs, "word_bpe_49k.json", 64)
    ]
    assert sorted(actual) == sorted(expected)


def test_query_packs_all_pieces_near_optimally(spark):
    data_dir = sample_dir("sf0.01")
    docs = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(data_dir, "documents")
    ]
    pieces = expected_pieces(docs, "word_bpe_49k.json", 2048)
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in pieces]
    result_df = queries.packing_plan(spark, data_dir)
    assert_rows(result_df.drop("sequence_id", "offset"), expected)
    assert len(collect_validated_sequences(result_df, 2048)) <= 1.005 * math.ceil(
        sum(row[3] for row in expected) / 2048
    )
