"""MinHash signatures and exact Jaccard similarity over word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from loadstone.functions.columns import ColumnOrName
from loadstone.llm.arrays import (
    to_binary_array,
    combine_hashes,
    sizes_to_offsets,
    run_starts,
    split_words,
)
from loadstone.llm.tasks import map_texts

NUM_MINHASHES = 128
TOKEN_TYPE = np.dtype("<u4")
SKETCH_BITS = 64

_MULTIPLIERS = combine_hashes(np.arange(NUM_MINHASHES, dtype=np.uint64), 2**32) | 1
# Shingles in at most this many texts are counted pairwise, the rest by matrix multiplication.
_FEW_TEXTS_THRESHOLD = 16
_MATRIX_CELLS = 2**22


def minhash_signature(text: ColumnOrName, width: int) -> Column:
    """Return a struct of a text's binary MinHash ``tokens`` and a 1-bit MinHash ``sketch``.

    Two texts match on a token with probability equal to the Jaccard similarity of their shingles.
    """
    return map_texts(
        text,
        lambda texts: _compute_signatures(texts, width),
        "tokens binary, sketch bigint",
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all lowercased ``width``-word shingles, and the count per text.

    A text with fewer than ``width`` words, including an empty one, produces a single shingle.
    """
    words = split_words(pc.utf8_lower(texts))
    word_counts = np.bincount(words.text_no, minlength=len(texts))
    padded_sizes = np.maximum(word_counts, width)
    padding_before = sizes_to_offsets(padded_sizes - word_counts)[words.text_no]
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.spellings()), np.uint64
    )
    padded = np.zeros(padded_sizes.sum() + width, np.uint64)
    padded[np.arange(len(words.codes)) + padding_before] = word_hashes[words.codes]

    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes = combine_hashes(hashes, padded[offset : offset + len(hashes)])
    counts = padded_sizes - width + 1
    text_idx = np.repeat(np.arange(len(texts)), counts)
    return hashes[np.arange(len(text_idx)) + text_idx * (width - 1)], counts


def jaccard_matrix(texts: pa.Array, width: int) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities. The number of texts must be bounded."""
    num_texts = len(texts)
    _, shingle_idx, text_idx = _shingle_sets(texts, width)
    doc_freq = np.bincount(shingle_idx)[shingle_idx]
    is_rare = (1 < doc_freq) & (doc_freq <= _FEW_TEXTS_THRESHOLD)
    is_common = doc_freq > _FEW_TEXTS_THRESHOLD
    intersections = _count_pairs(shingle_idx[is_rare], text_idx[is_rare], num_texts)
    intersections += _count_pairs_matmul(
        shingle_idx[is_common], text_idx[is_common], num_texts
    )
    sizes = np.bincount(text_idx, minlength=num_texts)
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)


def jaccard_with(shingles: np.ndarray, texts: pa.Array, width: int) -> np.ndarray:
    """Compute the exact Jaccard similarity of each text to the given set of shingles."""
    hashes, shingle_idx, text_idx = _shingle_sets(texts, width)
    intersections = np.bincount(
        text_idx, np.isin(hashes, shingles)[shingle_idx], len(texts)
    )
    return intersections / (np.bincount(text_idx) + len(shingles) - intersections)


def majority_shingles(texts: pa.Array, width: int) -> np.ndarray:
    """Return the hashes of the shingles that occur in more than half of the texts."""
    hashes, shingle_idx, _ = _shingle_sets(texts, width)
    return hashes[2 * np.bincount(shingle_idx) > len(texts)]


def _shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashes, and the sorted distinct (hash, text) index pairs as two arrays."""
    hashes, counts = shingle_hashes(texts, width)
    encoded = pa.array(hashes).dictionary_encode()
    shingle_idx = encoded.indices.to_numpy().astype(np.int64)
    pairs = np.sort(shingle_idx << 32 | np.repeat(np.arange(len(texts)), counts))
    pairs = pairs[run_starts(pairs)]
    return encoded.dictionary.to_numpy(), *np.divmod(pairs, 2**32)


def _compute_signatures(texts: pa.Array, width: int) -> pa.StructArray:
    hashes, counts = shingle_hashes(texts, width)
    starts = sizes_to_offsets(counts)[:-1]
    permuted = np.empty_like(hashes)
    minhashes = [
        np.minimum.reduceat(np.multiply(hashes, multiplier, out=permuted), starts)
        for multiplier in _MULTIPLIERS
    ]
    tokens = np.column_stack(minhashes).astype(TOKEN_TYPE)
    sketches = np.packbits(tokens[:, :SKETCH_BITS] >> 31, axis=1).view(np.int64).ravel()
    token_bytes = to_binary_array(tokens, np.arange(len(texts) + 1))
    return pa.StructArray.from_arrays([token_bytes, sketches], ["tokens", "sketch"])


def _count_pairs(
    shingle_idx: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count the shingles shared by each pair of texts. The input must be sorted by shingle."""
    intersections = np.zeros((num_texts, num_texts), np.int64)
    for offset in range(1, min(num_texts, _FEW_TEXTS_THRESHOLD)):
        matches = np.flatnonzero(shingle_idx[offset:] == shingle_idx[:-offset])
        np.add.at(
            intersections.reshape(-1),
            text_idx[matches] * num_texts + text_idx[matches + offset],
            1,
        )
    return intersections + intersections.T


def _count_pairs_matmul(
    shingle_idx: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count shared shingles like :func:`_count_pairs`, using chunked incidence matrix products."""
    intersections = np.zeros((num_texts, num_texts), np.int64)
    distinct, column_idx = np.unique(shingle_idx, return_inverse=True)
    chunk_size = max(_MATRIX_CELLS // num_texts, 1)
    for start in range(0, len(distinct), chunk_size):
        entries = slice(*np.searchsorted(column_idx, [start, start + chunk_size]))
        incidence = np.zeros(
            (num_texts, min(chunk_size, len(distinct) - start)), np.float32
        )
        incidence[text_idx[entries], column_idx[entries] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
