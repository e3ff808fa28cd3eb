"""Word shingle sets sorted under several global orderings, for prefix filtering.

Under any common ordering, two sufficiently similar sets share a token in their prefixes. Shingles
are represented as 64-bit hashes. The first ordering puts rare shingles first to minimize candidate
pairs; the others are pseudo-random and independent of it.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from callmetrics.llm.texts import (
    WHITE_SPACE,
    Columns,
    iter_chunks,
    to_list_array,
    map_batches,
    mix64,
    split_words,
)

PARITY_WORDS = 8

# Shingles are counted in a fixed number of hash slots to bound the data collected and broadcast.
_NUM_SLOTS = 1 << 21
_NUM_SLICES = 1 << 9
_LEVEL_BITS = np.uint64(8)


class JaccardBounds(NamedTuple):
    """Overlap and prefix-length bounds implied by a Jaccard ``threshold`` for a given set size."""

    threshold: Fraction

    def least(self, size: int) -> int:
        """Return the minimum overlap with any matching set, which is also its minimum size."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def prefix(self, size: int) -> int:
        """Return the prefix length that guarantees overlap with the prefix of any matching set."""
        return size - self.least(size) + 1

    def head(self, size: int) -> int:
        """Return the length of the head, an extended prefix that must share multiple tokens."""
        return size - self.least(size) + self._margin(size)

    def shared_in_head(self, size: int) -> int:
        """Return the minimum overlap between this set's head and the head of any matching set.

        The head that ends earlier in the ordering shares at least its margin with the other.
        """
        return self._margin(self.least(size))

    def _margin(self, size: int) -> int:
        return -(-self.least(size) // 16)


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order, and each text's offsets into them.

    A text with fewer than ``width`` words forms a single shingle.
    """
    words = split_words(texts, WHITE_SPACE)
    shingle_widths = np.repeat(np.minimum(words.counts(), width), words.counts())
    starts = np.flatnonzero(words.room() >= shingle_widths)
    return words.run_hashes(width)[starts], np.searchsorted(starts, words.bounds)


def compute_frequency_levels(docs: DataFrame, width: int) -> np.ndarray:
    """Return the log-scaled corpus frequency of each hash slot's shingles, quantized to a byte.

    Slot collisions distort the counts, which weakens filtering but never drops a matching pair.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(_NUM_SLOTS, np.int64)
        for chunk in iter_chunks(batches):
            np.add.at(
                counts, _hash_to_slots(shingle_hashes(chunk["text"], width)[0]), 1
            )
        yield from _slices_to_rows(dict(enumerate(counts.reshape(_NUM_SLICES, -1))))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for slice_id, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
                totals[slice_id] = totals.get(slice_id, 0) + counts.values.to_numpy()
        yield from _slices_to_rows(totals)

    schema = "slice int, counts array<float>"
    partial_counts_df = map_batches(
        docs.select("text"), count_shingles, schema
    ).repartition("slice")
    merged_counts = map_batches(partial_counts_df, merge_counts, schema).toArrow()
    counts = np.zeros((_NUM_SLICES, _NUM_SLOTS // _NUM_SLICES), np.float32)
    for slice_id, slice_counts in zip(
        merged_counts["slice"].to_pylist(), merged_counts["counts"]
    ):
        counts[slice_id] = slice_counts.values.to_numpy()
    log_counts = np.log1p(counts.ravel() - counts.min())
    return (255 * log_counts / max(log_counts.max(), 1)).astype(np.uint8)


def shingle_sets_by_rarity(
    texts: pa.Array, width: int, levels: np.ndarray
) -> list[np.ndarray]:
    """Return each text's distinct shingles, rarest first.

    Each token stores the frequency level in its high bits and the hash in the remaining bits.
    """
    hashes, bounds = shingle_hashes(texts, width)
    tokens = (
        levels[_hash_to_slots(hashes)].astype(np.uint64) << (64 - _LEVEL_BITS)
        | hashes >> _LEVEL_BITS
    )
    return _build_sorted_sets(tokens, bounds)


def shingle_sets_by_hash(texts: pa.Array, width: int) -> list[np.ndarray]:
    return _build_sorted_sets(*shingle_hashes(texts, width))


def random_prefix(tokens: np.ndarray, seed: int, length: int) -> np.ndarray:
    """Return the prefix under the pseudo-random ordering for ``seed``, truncated to 32-bit values."""
    return np.sort(mix64(tokens + np.uint64(seed)))[:length].astype(np.int32)


def parity_bits(tokens: np.ndarray) -> np.ndarray:
    """Return a bitmap signature in which each token flips one bit.

    The Hamming distance of two signatures is a lower bound on the sets' symmetric difference size.
    """
    flip_counts = np.bincount(
        (tokens % (64 * PARITY_WORDS)).view(np.int64), minlength=64 * PARITY_WORDS
    )
    return np.packbits(flip_counts & 1).view(np.int64)


def exact_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the unhashed shingles, for exact verification."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_NUM_SLOTS - 1)


def _slices_to_rows(slices: dict[int, np.ndarray]) -> Iterator[Columns]:
    if nonzero_slices := {
        slice_id: counts for slice_id, counts in slices.items() if counts.any()
    }:
        values = np.concatenate(list(nonzero_slices.values()), dtype=np.float32)
        yield list(nonzero_slices), to_list_array(
            np.arange(len(nonzero_slices) + 1) * (_NUM_SLOTS // _NUM_SLICES), values
        )


def _build_sorted_sets(tokens: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    for start, end in pairwise(bounds.tolist()):
        tokens[start:end].sort()
    is_first_occurrence = np.ones(len(tokens) + 1, bool)
    is_first_occurrence[1:-1] = tokens[1:] != tokens[:-1]
    is_first_occurrence[bounds] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return np.split(
        tokens[unique_indices], np.searchsorted(unique_indices, bounds[1:-1])
    )
