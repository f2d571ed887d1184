"""Prefix-free parsing and depth-limited suffix sorting.

A short text window is a *trigger* if its minimum rolling hash occurs at either end. A *phrase*
spans from one trigger to the end of the next. Every text suffix is then a phrase suffix followed by
a suffix of the *parse*, the sequence of phrases. No phrase suffix is a proper prefix of another, so
text suffixes sort first by the rank of the phrase suffix among the suffixes of the *dictionary* of
distinct phrases, and then by the rank of the parse suffix (Boucher et al., "Prefix-Free Parsing for
Building Big BWTs", 2019).

Finding repeats of ``depth`` bytes only requires sorting to that depth. The gap between triggers is
bounded by the depth, so the suffixes of a phrase occurrence are determined by a small *context*:
the phrase plus the following parse suffix, expanded to bytes up to the depth. Equal strings share
the same first trigger, so contexts can be partitioned by trigger and sorted independently.

A suffix is identified by its context and its *lead*, the number of its bytes before the trigger.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from loadstone.llm.arrays import GOLDEN_RATIO_64, group_minimum, combine_hashes

MIN_DEPTH = 16
MAX_DEPTH = 500

_HASHED_BYTES = 4


class Phrases(NamedTuple):
    """Phrase occurrences: the start offset of each closing trigger, and the min and max lead."""

    at: np.ndarray
    near: np.ndarray
    far: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Phrases":
        """Select occurrences by boolean mask, index array or slice."""
        return Phrases(*(values[indexer] for values in self))

    def one_per_lead(self) -> "Phrases":
        """Explode each lead range into one occurrence per suffix."""
        counts = self.far - self.near + 1
        leads = np.arange(counts.sum()) - np.repeat(
            np.cumsum(counts) - counts - self.near, counts
        )
        return Phrases(np.repeat(self.at, counts), leads, leads)


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parser and suffix sorter for finding repeats of ``depth`` bytes."""

    depth: int

    def __post_init__(self) -> None:
        if not MIN_DEPTH <= self.depth <= MAX_DEPTH:
            raise ValueError(
                f"repeats have {MIN_DEPTH} to {MAX_DEPTH} bytes, got {self.depth}"
            )

    @property
    def trigger(self) -> int:
        """The largest trigger width that guarantees a full trigger in every ``depth`` bytes."""
        return (self.depth + 1 + _HASHED_BYTES) // 2

    @property
    def reach(self) -> int:
        """How far a string of ``depth`` bytes can extend on either side of its first trigger."""
        return self.depth - self.trigger

    @property
    def context_bytes(self) -> int:
        """Context size in bytes: the trigger, the reach on each side, and the min and max lead."""
        return self.depth + self.reach + 2

    def parse(self, data: np.ndarray, offsets: np.ndarray) -> Phrases:
        """Parse concatenated texts into phrases, covering each full-depth suffix exactly once."""
        trigger_starts = self._triggers(data)
        text_idx = np.searchsorted(offsets, trigger_starts, "right") - 1
        previous_starts = np.concatenate([[-1], trigger_starts])[:-1]
        max_lead = trigger_starts - np.maximum(previous_starts + 1, offsets[text_idx])
        min_lead = np.maximum(trigger_starts + self.depth - offsets[text_idx + 1], 0)
        return Phrases(trigger_starts, min_lead, max_lead).take(min_lead <= max_lead)

    def contexts(self, data: np.ndarray, phrases: Phrases) -> np.ndarray:
        """Build one context row per occurrence, zeroing bytes that none of its suffixes cover."""
        width = self.depth + self.reach
        windows = sliding_window_view(np.pad(data, (self.reach, width)), width)[
            phrases.at
        ]
        column = np.arange(width)
        windows *= column >= self.reach - phrases.far[:, None]
        windows *= column < width - phrases.near[:, None]
        return np.column_stack(
            [windows, phrases.near.astype(np.uint8), phrases.far.astype(np.uint8)]
        )

    def leads(self, contexts: np.ndarray) -> np.ndarray:
        """Return a mask of the leads, from 0 to ``reach``, at which each context has a suffix."""
        lead = np.arange(self.reach + 1)
        return (contexts[:, -2:-1] <= lead) & (lead <= contexts[:, -1:])

    def suffix_order(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the suffix array as context indices, leads and an equals-previous-suffix mask."""
        context_idx, lead = np.nonzero(self.leads(contexts))
        phrases = contexts[:, : self.depth]
        parse_suffixes = contexts[:, self.depth : -2]
        dictionary_rank = self._dictionary_ranks(phrases, context_idx, lead)
        parse_rank = _dense_ranks(parse_suffixes)[context_idx]
        order = np.argsort(dictionary_rank * len(contexts) + parse_rank)
        context_idx = context_idx[order]
        lead = lead[order]
        dictionary_rank = dictionary_rank[order]

        tied = np.flatnonzero(np.diff(dictionary_rank) == 0) + 1
        mismatches = (
            parse_suffixes[context_idx[tied]] != parse_suffixes[context_idx[tied - 1]]
        )
        within_depth = np.arange(self.reach) < self.reach - lead[tied, None]
        equals_previous = np.zeros(len(order), bool)
        equals_previous[tied] = ~(mismatches & within_depth).any(axis=1)
        return context_idx, lead, equals_previous

    def repeated_leads(self, contexts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the :meth:`leads` mask for suffixes that also occur in a lower-ranked context."""
        context_idx, lead, equals_previous = self.suffix_order(contexts)
        run_id = np.cumsum(~equals_previous) - 1
        repeated = np.zeros((len(contexts), self.reach + 1), bool)
        repeated[context_idx, lead] = ranks[context_idx] > group_minimum(
            run_id, ranks[context_idx]
        )
        return repeated

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        if len(data) < self.depth:
            return np.zeros(0, np.int64)
        hashes = _integers_at_each_byte(data, _HASHED_BYTES) * np.uint32(
            GOLDEN_RATIO_64 >> 32
        )
        span = self.trigger - _HASHED_BYTES + 1
        minima, covered = hashes, 1
        while covered < span:
            step = min(covered, span - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return np.flatnonzero(
            (hashes[: len(minima)] == minima) | (hashes[span - 1 :] == minima)
        )

    def _dictionary_ranks(
        self, phrases: np.ndarray, context_idx: np.ndarray, lead: np.ndarray
    ) -> np.ndarray:
        """Rank each phrase suffix. Phrases are deduplicated so that each is sorted only once."""
        entry = first_equal_row(phrases)[context_idx]
        is_used = np.zeros((len(phrases), self.reach + 1), bool)
        is_used[entry, lead] = True
        used_entry, used_lead = np.nonzero(is_used)
        suffixes = sliding_window_view(
            np.pad(phrases, ((0, 0), (0, self.reach))), self.depth, axis=1
        )
        ranks = np.zeros(is_used.shape, np.int64)
        ranks[is_used] = _dense_ranks(suffixes[used_entry, self.reach - used_lead])
        return ranks[entry, lead]


def fingerprints(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of the ``width`` bytes at each start offset.

    The hashes are only used to route work, so collisions do not affect results.
    """
    hashes = np.zeros(len(starts), np.uint64)
    if len(starts):
        uint64_view = _integers_at_each_byte(data, 8)
        for offset in (*range(0, width - 8, 8), width - 8):
            hashes = combine_hashes(hashes, uint64_view[starts + offset])
    return hashes


def first_equal_row(rows: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each row of bytes."""
    codes = _as_arrow(rows).dictionary_encode().indices.to_numpy()
    return group_minimum(codes, np.arange(len(rows)))


def _dense_ranks(rows: np.ndarray) -> np.ndarray:
    """Return each row's zero-based dense rank in lexicographic order."""
    return pc.rank(_as_arrow(rows), tiebreaker="dense").to_numpy().astype(np.int64) - 1


def _as_arrow(rows: np.ndarray) -> pa.Array:
    buffer = pa.py_buffer(np.ascontiguousarray(rows).reshape(-1))
    return pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), [None, buffer])


def _integers_at_each_byte(data: np.ndarray, size: int) -> np.ndarray:
    return np.ndarray(len(data) - size + 1, f"<u{size}", data, strides=1)
