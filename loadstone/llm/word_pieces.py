"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

This is the LinMaxMatch automaton (Song et al., "Fast WordPiece Tokenization", 2021). Each node of
the vocabulary trie stores a failure link, where matching resumes after a mismatch, and the number
of tokens emitted by following it. Each word is therefore scanned once, with no backtracking.
"""

import base64
from collections import deque
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, try_divide

from loadstone.functions.columns import quoted
from loadstone.llm.arrays import split_words
from loadstone.llm.tasks import map_texts

WORD_CACHE_SIZE = 500_000
UNKNOWN = 0
COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

_ROOT_NODE = 0
_NO_NODE = -1


class WordPieces:
    """LinMaxMatch automaton over byte-string tokens, where a leading space marks a word start."""

    def __init__(self, tokens: Iterable[bytes]) -> None:
        self._edges: list[dict[int, int]] = [{}]
        terminal_nodes = {self._insert(token) for token in tokens}
        self._failure = [_NO_NODE] * len(self._edges)
        self._popped = [0] * len(self._edges)
        self._link(terminal_nodes)
        self._known: dict[bytes, int] = {}

    @classmethod
    def from_rank_file(cls, path: str) -> "WordPieces":
        """Load a ``.tiktoken`` file, which has a base64-encoded token and its rank on each line."""
        return cls(map(base64.b64decode, Path(path).read_bytes().split()[::2]))

    @classmethod
    def from_marked(
        cls, tokens: Iterable[str], subword_prefix: str = "##"
    ) -> "WordPieces":
        """Build from a BERT-style vocabulary, where ``subword_prefix`` marks continuation tokens."""
        normalized = (
            x[len(subword_prefix) :] if x.startswith(subword_prefix) else f" {x}"
            for x in tokens
        )
        return cls(token.encode() for token in normalized)

    def count(self, word: bytes) -> int:
        """Return a word's longest-match token count, or ``UNKNOWN`` if it cannot be tokenized."""
        edges = self._edges
        failure_links = self._failure
        pop_counts = self._popped
        node, n_tokens = _ROOT_NODE, 0
        for byte in b" " + word:
            while byte not in edges[node]:
                n_tokens += pop_counts[node]
                if (node := failure_links[node]) == _NO_NODE:
                    return UNKNOWN
            node = edges[node][byte]
        while node != _ROOT_NODE:
            n_tokens += pop_counts[node]
            if (node := failure_links[node]) == _NO_NODE:
                return UNKNOWN
        return n_tokens

    def count_texts(self, texts: pa.Array) -> pa.StructArray:
        """Compute ``COUNT_COLUMNS`` for each text, tokenizing each distinct word only once."""
        words = split_words(texts)
        n_tokens = np.array([self._recall(word) for word in words.spellings()], int)[
            words.codes
        ]
        word_weights = (None, np.maximum(n_tokens, 1), n_tokens == UNKNOWN)
        totals = [
            np.bincount(words.text_no, weights, len(texts)) for weights in word_weights
        ]
        return pa.StructArray.from_arrays(totals, COUNT_COLUMNS)

    def _recall(self, word: bytes) -> int:
        if (n_tokens := self._known.get(word)) is None:
            n_tokens = self.count(word)
            if len(self._known) < WORD_CACHE_SIZE:
                self._known[word] = n_tokens
        return n_tokens

    def _insert(self, token: bytes) -> int:
        node = _ROOT_NODE
        for byte in token:
            node = self._edges[node].setdefault(byte, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        """Compute each node's failure link and failure pop count in breadth-first order."""
        queue = deque([_ROOT_NODE])
        while queue:
            parent = queue.popleft()
            for byte, node in self._edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _ROOT_NODE, 1
                    continue
                fallback = self._failure[parent]
                pop_count = self._popped[parent]
                while fallback != _NO_NODE and byte not in self._edges[fallback]:
                    fallback, pop_count = (
                        self._failure[fallback],
                        pop_count + self._popped[fallback],
                    )
                if fallback != _NO_NODE:
                    self._failure[node], self._popped[node] = (
                        self._edges[fallback][byte],
                        pop_count,
                    )


def token_counts(
    docs: DataFrame,
    vocabulary: WordPieces,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_cols``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each input row.

    Words are split on ASCII whitespace and may have any length. A word that cannot be tokenized
    counts as a single unknown token. Null or empty text gives counts of 0, and IDs may be null or
    duplicated. Other columns are ignored.
    """
    counts = map_texts(
        "text", vocabulary.count_texts, ", ".join(f"{c} bigint" for c in COUNT_COLUMNS)
    )
    counts_df = docs.select(
        struct(*map(quoted, passthrough_cols)).alias("row"), counts.alias("counts")
    )
    return counts_df.select("row.*", "counts.*")


def token_totals(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum :func:`token_counts` per group, such as source and language, to plan a training mix."""
    totals = counts_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_docs"),
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
    )
    return totals.withColumn("tokens_per_word", try_divide("n_tokens", "n_words"))
