"""Exact word, line and character counts per text, used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from loadstone.functions.columns import ColumnOrName
from loadstone.llm.arrays import (
    EncodedWords,
    concat_bytes,
    factorize_pairs,
    split_words,
)
from loadstone.llm.tasks import map_texts

_SPACE = b" \t\n\v\f\r"
_CONTINUATION = bytes(range(0x80, 0xC0))

# Maps each character statistic to the UTF-8 leading bytes of the characters it counts.
_COUNTED_BYTES = {
    "word_chars": bytes(set(range(256)) - set(_SPACE + _CONTINUATION)),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_stops": b".,",
    "n_exclamations": b"!?",
}
STATISTICS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_COUNTED_BYTES,
)


def text_statistics(text: ColumnOrName) -> Column:
    """Return a struct of a text's ``STATISTICS``. All are 0 for a null or empty text.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points.
    ``n_repeat_words`` counts the words covered by a repeated word trigram, including its first
    occurrence. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate
    an earlier line.
    """
    return map_texts(
        text, _compute_statistics, ", ".join(f"{name} bigint" for name in STATISTICS)
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    text_indices = (
        _word_counts(split_words(texts))
        | _line_counts(texts)
        | _character_counts(texts)
    )
    totals = [
        np.bincount(text_indices[name], minlength=len(texts)) for name in STATISTICS
    ]
    return pa.StructArray.from_arrays(totals, STATISTICS)


def _word_counts(words: EncodedWords) -> dict[str, np.ndarray]:
    """Map each word statistic to an array holding the text index of every word it counts."""
    unigrams = factorize_pairs(words.text_no, words.codes)
    trigrams = factorize_pairs(
        factorize_pairs(unigrams[:-2], unigrams[1:-1]), unigrams[2:]
    )
    # Codes are scoped to a text, so a trigram that crosses a text boundary occurs only once.
    repeat_starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    is_covered = np.zeros(len(unigrams), bool)
    for offset in range(3):
        is_covered[repeat_starts + offset] = True
    return {
        "n_words": words.text_no,
        "n_distinct_words": words.text_no[_is_first_occurrence(unigrams)],
        "n_repeat_words": words.text_no[is_covered],
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines), "")
    text_idx = pc.list_parent_indices(lines_by_text).filter(has_word).to_numpy()
    codes = factorize_pairs(
        text_idx, lines.filter(has_word).dictionary_encode().indices.to_numpy()
    )
    return {"n_lines": text_idx, "n_dup_lines": text_idx[~_is_first_occurrence(codes)]}


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data = concat_bytes(texts).tobytes()
    text_idx = np.repeat(
        np.arange(len(texts), dtype=np.int32), pc.binary_length(texts).to_numpy()
    )

    def build_mask(byte_set: bytes) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(byte in byte_set for byte in range(256))), bool
        )

    return {
        name: text_idx[build_mask(byte_set)]
        for name, byte_set in _COUNTED_BYTES.items()
    }


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Flag the first occurrence of each code. Codes must be numbered in order of appearance."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
