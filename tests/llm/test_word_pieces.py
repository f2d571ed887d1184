"""Tests for the token-counting automaton against greedy longest-match with backtracking."""

import base64
import random
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st

from loadstone.llm import queries
from loadstone.llm.token_ids import tokenizer_file
from loadstone.llm.word_pieces import UNKNOWN, WordPieces, token_counts, token_totals
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_documents_df,
    random_text,
    write_corpus_dir,
)
from tests.support import assert_rows, sample_dir, read_stored_rows


def count_longest_match_pieces(word, pieces, max_piece_length=64):
    remaining, count = b" " + word, 0
    while remaining:
        match_ends = [
            end
            for end in range(1, min(len(remaining), max_piece_length) + 1)
            if remaining[:end] in pieces
        ]
        if not match_ends:
            return UNKNOWN
        remaining, count = remaining[match_ends[-1] :], count + 1
    return count


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.sets(st.from_regex(r" ?[abc]{1,5}| ", fullmatch=True), max_size=30),
    st.text("abc"),
)
def test_counts_equal_longest_match(vocabulary, word):
    pieces = {piece.encode() for piece in vocabulary}
    for vocab_pieces in (pieces, pieces | {b" a", b" b", b"a", b"b", b"c"}):
        assert WordPieces(vocab_pieces).count(
            word.encode()
        ) == count_longest_match_pieces(word.encode(), vocab_pieces)


def test_untokenizable_word_counts_as_one_unknown_token(spark):
    vocabulary = WordPieces.from_marked(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    counts_df = token_counts(
        make_documents_df(spark, [(1, "abcdz abcz b"), (1, None)]), vocabulary
    )
    assert_rows(counts_df, [(1, 3, 6, 2), (1, 0, 0, 0)])
    assert_rows(token_totals(counts_df, ["doc_id"]), [(1, 2, 3, 6, 2, 2.0)])
    assert token_counts(make_documents_df(spark, []), vocabulary).collect() == []


def test_query_equals_longest_match_on_sample_and_edge_cases(spark, tmp_path):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir("sf0.001"), "documents")
    ]
    docs += [
        *EDGE_CASE_DOCS,
        (-1, "ab" * 20_000),
        (-2, random_text(random.Random(1), 30_000)),
    ]
    lines = Path(tokenizer_file(queries.COUNTING_VOCABULARY)).read_bytes().splitlines()
    pieces = {base64.b64decode(line.split()[0]) for line in lines}
    expected = [
        (
            doc_id,
            None,
            None,
            len(words),
            sum(count_longest_match_pieces(word, pieces) for word in words),
            0,
        )
        for doc_id, words in ((i, (text or "").encode().split()) for i, text in docs)
    ]
    data_dir = write_corpus_dir(tmp_path, documents=docs)
    assert_rows(queries.document_token_counts(spark, data_dir), expected)
