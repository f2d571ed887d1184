"""Removal of repeated passages, against a dictionary of every window."""

import hashlib
import itertools
import math
import random
import re
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadstone.llm import queries, repeats
from loadstone.llm.arrays import sizes_to_offsets
from loadstone.llm.prefix_free import PrefixFreeParser
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    make_documents_df,
    replace_random_words,
    get_executed_plan,
    random_text,
)
from tests.support import assert_rows, sample_dir, read_stored_rows


def brute_force_repeats(docs, depth=50):
    """Per row: its id, its spans and its remaining bytes."""
    ranked = [(math.inf if i is None else i, (text or "").encode()) for i, text in docs]
    first = {}
    for rank, data in sorted(ranked):
        for start in range(len(data) - depth + 1):
            first.setdefault(data[start : start + depth], rank)
    for (doc_id, _), (rank, data) in zip(docs, ranked):
        gone = bytearray(len(data))
        for start in range(len(data) - depth + 1):
            if first[data[start : start + depth]] < rank:
                gone[start : start + depth] = b"\x01" * depth
        spans = [(run.start(), len(run[0])) for run in re.finditer(b"\x01+", gone)]
        yield doc_id, spans, bytes(byte for byte, hit in zip(data, gone) if not hit)


def assert_matches_brute_force(spark, docs, depth=50):
    found = repeats.find_repeats(make_documents_df(spark, docs), depth).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept)) for row in found
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_repeats(docs, depth), key=repr
    )


def make_repetitive_docs():
    rng = random.Random(1)
    passage = random_text(rng, 60)
    original = random_text(rng, 300)
    texts = [original] * 40 + [
        replace_random_words(rng, original, 6) for _ in range(10)
    ]
    for _ in range(99):
        texts.append(
            f"{random_text(rng, 9)}#{passage[: rng.randint(20, 90)]}#{random_text(rng, 9)}"
        )
    texts += [
        "a" * 49,
        "a" * 49,
        "a" * 50,
        "a" * 3000,
        "ab" * 900,
        "\0" * 70,
        "x" + "\0" * 60,
    ]
    texts += ["".join(rng.choices("aaaaaaaaab", k=400)) for _ in range(20)]
    texts += [random_text(rng, 20) * 5, f"{random_text(rng, 40_000)} {passage}"]
    rng.shuffle(texts)
    twice = random_text(rng, 30)
    odd = [
        (None, passage),
        (-5, twice),
        (-5, twice),
        (-5, f"{twice}!"),
        (None, f"?{twice}"),
    ]
    return [*enumerate(texts), *odd, *EDGE_CASE_DOCS]


def test_matches_brute_force_on_repetitive_and_odd_rows(spark):
    assert_matches_brute_force(spark, make_repetitive_docs())


@pytest.mark.parametrize("depth", [16, 50, 101])
def test_frequent_triggers_and_crowding_copies_change_nothing(
    spark, as_if_large, depth
):
    with mock.patch.multiple(
        repeats, FREQUENT_TRIGGER=5, BLOCK_BYTES=30_000, PHRASES_AT_ONCE=900
    ):
        assert_matches_brute_force(spark, make_repetitive_docs(), depth)


def test_matches_never_cross_documents(spark):
    text = random_text(random.Random(2), 30).encode("ascii", "ignore").decode()[:80]
    assert_matches_brute_force(spark, [(1, text[:40]), (2, text[40:]), (3, text)])


def test_no_documents_give_no_rows(spark):
    assert_matches_brute_force(spark, [])


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0", max_size=120), max_size=6), st.integers(16, 40))
def test_the_two_suffix_arrays_combine_into_corpus_order(texts, depth):
    parser = PrefixFreeParser(depth)
    data = "".join(texts).encode()
    array = np.frombuffer(data, np.uint8)
    phrases = parser.parse(
        array, sizes_to_offsets(np.array([len(text) for text in texts], int))
    )
    context, lead, equals_previous = parser.suffix_order(
        parser.contexts(array, phrases)
    )
    ordered = [data[start : start + depth] for start in phrases.at[context] - lead]
    every = [
        x[at : at + depth].encode() for x in texts for at in range(len(x) - depth + 1)
    ]
    assert ordered == sorted(every)
    assert equals_previous[1:].tolist() == [
        a == b for a, b in itertools.pairwise(ordered)
    ]


def test_removal_takes_whole_characters_and_keeps_other_columns(spark):
    shared = "0123456789" * 6
    # The letters before and after share one of their two bytes with those of the first document.
    docs = [(1, f"Ĥ{shared}é"), (2, f"one ä{shared}è two"), (3, shared), (4, None)]
    result = repeats.remove_repeats(make_documents_df(spark, docs))
    assert_rows(
        result.select("doc_id", "text"), [docs[0], (2, "one  two"), (3, ""), (4, None)]
    )
    assert_extra_columns_preserved(result)


def test_query_matches_brute_force_and_shuffles_the_texts_once(spark):
    folder = sample_dir("sf0.001")
    docs = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(folder, "documents")
    ]
    expected = [
        (
            i,
            len(kept) + (gone := sum(n for _, n in spans)),
            gone,
            len(spans),
            hexdigest(kept),
        )
        for i, spans, kept in brute_force_repeats(docs)
    ]
    result = queries.repeated_passages(spark, folder)
    assert_rows(result, expected)
    assert get_executed_plan(result).count("FileScan parquet") == 1


def hexdigest(data):
    return hashlib.sha256(data).hexdigest()
