"""Suffix array construction with the DC3 (skew) algorithm, using difference cover {1, 2} modulo 3.

See Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (2006).
"""

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start indices of the sorted suffixes of ``symbols``, an array of positive integers."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, [0, 0, 0]], dtype=np.int64)

    # The first half must end in a padded triple, which separates it from the second half.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    order, ranks = _rank_keys(
        _encode_sort_keys(text[sample], text[sample + 1], text[sample + 2])
    )
    if ranks[order[-1]] < len(sample):
        order = suffix_array(ranks)
    sample = sample[order]
    return _merge_suffixes(text, sample[sample < size], size)


def _merge_suffixes(text: np.ndarray, sample: np.ndarray, size: int) -> np.ndarray:
    """Merge the non-sample suffixes into the sorted ``sample``.

    Shifting a non-sample suffix and a sample suffix by one or two symbols puts both in the sample,
    so they can be compared by those leading symbols and a rank.
    """
    ranks = np.zeros(len(text), np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)
    non_sample = np.arange(0, size, 3)
    non_sample = non_sample[
        np.argsort(_encode_sort_keys(text[non_sample], ranks[non_sample + 1]))
    ]

    positions = np.arange(len(non_sample))
    residues = sample % 3
    for shift in (1, 2):
        starts = np.concatenate([non_sample, sample[residues == shift]])
        keys = _encode_sort_keys(
            *(text[starts + offset] for offset in range(shift)), ranks[starts + shift]
        )
        positions += np.searchsorted(keys[len(non_sample) :], keys[: len(non_sample)])

    merged = np.full(size, -1)
    merged[positions] = non_sample
    merged[merged < 0] = sample
    return merged


def _encode_sort_keys(
    first_column: np.ndarray, *other_columns: np.ndarray
) -> np.ndarray:
    """Encode the columns as one integer key per row, preserving lexicographic order."""
    keys = first_column
    for column in other_columns:
        base = int(column.max()) + 1
        if (int(keys.max()) + 1) * base >= 1 << 63:
            keys = _rank_keys(keys)[1]
        keys = keys * base + column
    return keys


def _rank_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys``, and the 1-based dense rank of each key."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
    return order, ranks
