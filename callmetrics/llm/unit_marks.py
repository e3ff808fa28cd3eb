"""Rank/select over the units of UTF-8 text, eight bytes at a time and without decoding.

The text is viewed as little-endian 64-bit words. Word-level (SWAR) arithmetic sets the high bit of
every byte that ends a unit, so a word's popcount is its unit count. See Warren, "Hacker's
Delight" (2012), and Vigna, "Broadword Implementation of Rank/Select Queries" (2008).
"""

from collections.abc import Callable

import numpy as np

from callmetrics.llm.texts import sizes_to_bounds

# Masks for the lowest and the highest bit of every byte.
_LOW_BITS_MASK = np.uint64(0x0101010101010101)
_HIGH_BITS_MASK = np.uint64(0x8080808080808080)


def to_uint64_words(data: bytes) -> np.ndarray:
    """Return ``data`` as 64-bit words, padded with at least one zero byte."""
    return np.frombuffer(data + bytes(8 - len(data) % 8), "<u8")


def _mark_ascii_range(words: np.ndarray, first: str, last: str) -> np.ndarray:
    """Mark the bytes in an inclusive ASCII range. Seven-bit sums never carry into the next byte."""
    seven_bits = words & ~_HIGH_BITS_MASK
    ge_first = seven_bits + (0x80 - ord(first)) * _LOW_BITS_MASK
    gt_last = seven_bits + (0x7F - ord(last)) * _LOW_BITS_MASK
    return ge_first & ~gt_last & ~words & _HIGH_BITS_MASK


def _shift_from_next_byte(marks: np.ndarray) -> np.ndarray:
    shifted = marks >> 8
    shifted[:-1] |= marks[1:] << 56
    return shifted


def _mark_character_ends(words: np.ndarray) -> np.ndarray:
    continuations = words & ~(words << 1) & _HIGH_BITS_MASK
    return _shift_from_next_byte(continuations) ^ _HIGH_BITS_MASK


def _mark_token_ends(words: np.ndarray) -> np.ndarray:
    letters = _mark_ascii_range(words | 0x20 * _LOW_BITS_MASK, "a", "z")
    return _mark_character_ends(words) & ~(letters & _shift_from_next_byte(letters))


def _mark_line_ends(words: np.ndarray) -> np.ndarray:
    return _mark_ascii_range(words, "\n", "\n")


# A token is a run of A-Z and a-z, or any other single code point. A line includes its line feed.
UNITS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "character": _mark_character_ends,
    "token": _mark_token_ends,
    "line": _mark_line_ends,
}


class UnitMarks:
    """Bitmap of each unit's last byte in concatenated texts. A text boundary always ends a unit."""

    def __init__(self, words: np.ndarray, text_offsets: np.ndarray, unit: str) -> None:
        self._marks = UNITS[unit](words).astype("<u8", copy=False)
        self._marks.view(np.uint8)[text_offsets[text_offsets > 0] - 1] = 0x80
        self._earlier = sizes_to_bounds(np.bitwise_count(self._marks))

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of complete units before each byte offset."""
        word_idx = offsets >> 3
        bits = (8 * (offsets & 7)).astype(np.uint64)
        return self._earlier[word_idx] + np.bitwise_count(
            self._marks[word_idx] & ((1 << bits) - 1)
        )

    def select(self, counts: np.ndarray) -> np.ndarray:
        """Return the byte offset just past the first n units, for each n in ``counts``."""
        word_idx = np.maximum(np.searchsorted(self._earlier, counts) - 1, 0)
        remaining = (counts - self._earlier[word_idx]).astype(np.uint64)
        # Each byte of the product holds the number of marks up to and including that byte.
        prefix_sums = (self._marks[word_idx] >> 7) * _LOW_BITS_MASK
        below_target = (
            ~((prefix_sums | _HIGH_BITS_MASK) - remaining * _LOW_BITS_MASK)
            & _HIGH_BITS_MASK
        )
        return 8 * word_idx + np.bitwise_count(below_target) + (counts > 0)
