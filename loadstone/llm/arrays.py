"""NumPy and Arrow helpers shared by executor-side code."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio: the standard odd multiplier for hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words, flattened across texts. Word ``i`` is ``distinct[codes[i]]``."""

    distinct: pa.Array
    codes: np.ndarray
    text_no: np.ndarray

    def spellings(self) -> list[bytes]:
        """Return the distinct words as UTF-8 bytes."""
        return self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace (space and code points 9 to 13)."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_word)
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices.to_numpy()
    )


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Mix additional values into 64-bit hashes."""
    product = (hashes ^ values) * GOLDEN_RATIO_64
    product = (product ^ (product >> 32)) * GOLDEN_RATIO_64
    return product ^ (product >> 29)


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode pairs of non-negative 32-bit values as integer codes, in order of first appearance."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def group_minimum(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the group minimum for each value. Group ids must be dense and zero-based."""
    minimums = np.full(len(group_ids), np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(minimums, group_ids, values)
    return minimums[group_ids]


def min_component_labels(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node id in its connected component."""
    labels = np.arange(num_nodes)
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes of each slice ``values[offsets[i]:offsets[i + 1]]``."""
    values = np.ascontiguousarray(values)
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    byte_offsets = np.asarray(offsets, np.int64) * row_bytes
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(values.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def concat_bytes(binaries: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Concatenate all non-null string or binary values into one byte array."""
    values = binaries.drop_null().cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.frombuffer(b"".join(values), np.uint8)
