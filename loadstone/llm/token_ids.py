"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    octet_length,
    posexplode,
    sequence,
    substring,
    transform,
)
from tokenizers import Tokenizer

from loadstone.functions.columns import ColumnOrName
from loadstone.llm.arrays import to_binary_array, sizes_to_offsets, split_words
from loadstone.llm.tasks import map_texts

ID_TYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 1_000_000

_WORDS_PER_CALL = 256
_SEPARATOR = "\x01"
_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_ids(text: ColumnOrName, tokenizer_path: str) -> Column:
    """Encode text as little-endian 32-bit token ids, without special tokens. Null yields no ids.

    ``tokenizer_path`` must be a ``tokenizers`` file that every executor can read.
    """
    return map_texts(
        text, lambda texts: _get_encoder(tokenizer_path).encode(texts), "binary"
    )


def token_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into chunks of ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` from 0, ``start`` within the document, ``length`` and ``ids``.
    The last chunk may be shorter, and a null or empty text yields only ``eos_id``. Each row is
    chunked independently, even if its id is null or duplicated. Other columns are ignored.
    """
    eos_bytes = lit(np.array(eos_id, ID_TYPE).tobytes())
    ids = concat(token_ids("text", tokenizer_path), eos_bytes)
    encoded = docs.select("doc_id", ids.alias("ids"))
    chunk_bytes = max_length * ID_TYPE.itemsize
    chunks = transform(
        sequence(lit(1), octet_length("ids"), lit(chunk_bytes)),
        lambda start: substring("ids", start, chunk_bytes),
    )
    return encoded.select("doc_id", posexplode(chunks).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * max_length).alias("start"),
        (octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


class _Encoder:
    """A tokenizer wrapper that caches token ids per word when tokens cannot span whitespace."""

    def __init__(self, path: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = bool(getattr(self._tokenizer.model, "end_of_word_suffix", None))
        self._separator = self._ids(_SEPARATOR)
        self._known = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._by_word:
            return pa.array(
                [self._ids(text).tobytes() for text in texts.to_pylist()], pa.binary()
            )
        words = split_words(texts)
        ids_per_word = self._look_up(words.distinct.cast(pa.string())).take(words.codes)
        offsets = sizes_to_offsets(np.bincount(words.text_no, minlength=len(texts)))
        return pc.binary_join(pa.ListArray.from_arrays(offsets, ids_per_word), b"")

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, cached in Arrow at a fifth of a dict's size."""
        hits = self._known.filter(pc.is_in(self._known["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        starts = range(0, len(misses), _WORDS_PER_CALL)
        ids = [
            self._encode_words(misses.slice(start, _WORDS_PER_CALL)) for start in starts
        ]
        new_entries = pa.table(
            [misses, pa.chunked_array(ids, pa.binary())], _CACHE_SCHEMA
        )
        # Frequent words appear early, so a full cache stops growing instead of evicting entries.
        if len(self._known) < WORD_CACHE_SIZE:
            self._known = pa.concat_tables([self._known, new_entries]).combine_chunks()
        lookup = pa.concat_tables([hits, new_entries])
        return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode many words in one call, which halves the cost, and split the ids on a separator."""
        word_strings = words.to_numpy(zero_copy_only=False)
        ids = self._ids(f" {_SEPARATOR} ".join(word_strings))
        separator_idx = np.flatnonzero(np.isin(ids, self._separator))
        if len(self._separator) != 1 or len(separator_idx) != len(words) - 1:
            return pa.array(
                [self._ids(word).tobytes() for word in word_strings], pa.binary()
            )
        ids = np.delete(ids, separator_idx)
        return to_binary_array(
            ids, np.hstack([0, separator_idx - np.arange(len(separator_idx)), len(ids)])
        )

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


@functools.lru_cache(maxsize=1)
def _get_encoder(path: str) -> _Encoder:
    """Return the cached encoder shared by all tasks in a worker process."""
    return _Encoder(path)
