"""Detect credentials in text using known secret formats and Shannon entropy.

The scan is a single projection of built-in Spark functions, so it needs no Python UDFs and no
shuffle.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    char,
    col,
    concat,
    element_at,
    exists,
    flatten,
    least,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    repeat,
    sequence,
    signum,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from callmetrics.llm.texts import select_id_and_text


class SecretFormat(NamedTuple):
    """A match of ``pattern`` is a secret if its ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


class CharacterClass(NamedTuple):
    """The entropy threshold, in ``bits``, for ``window`` consecutive ASCII ``characters``."""

    characters: str
    window: int
    bits: float


SECRET_FORMATS = (
    SecretFormat(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        shortest=6,
    ),
    SecretFormat("access", r"AKIA[A-Z0-9]{16,}"),
    SecretFormat("hex", r"[0-9a-f]{24,}"),
)

ENTROPY_KIND = "entropy"
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}={0,2}"

# Hex, base32 and base64. About 99% of random windows reach the threshold for their class.
CHARACTER_CLASSES = (
    CharacterClass("0-9A-Fa-f", window=24, bits=3.0),
    CharacterClass("0-9A-Z", window=20, bits=3.4),
    CharacterClass("0-9A-Za-z+/_-", window=20, bits=3.7),
)

# High-entropy candidates that are not secrets. Matches of known formats are reported regardless.
ALLOW_LIST = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"^sha(256|384|512)-",  # integrity checksums
    r"(?i)example|placeholder|changeme|abcdefgh|01234567",  # placeholders and alphabets
    r"^([0-9/_-]+|[A-Z/_-]+|[a-z/_-]+)=*$",  # numbers and all-upper or all-lower words
    r"^([A-Z]?[a-z]{2,}+|[/_-]|[0-9]{1,4}+(?![A-Za-z0-9]))++=*$",  # identifiers and paths
)

# Sums of count * log2(count) use fixed point so the sliding window accumulates no rounding error.
_FIXED_POINT_SCALE = 1 << 30
_PREFIX_SUM_BLOCK_SIZE = 64

# Long candidates are scanned this many windows at a time, stopping at the first high-entropy hit.
_SEGMENT_LENGTH = 256


def find_secrets(
    docs: DataFrame,
    formats: Sequence[SecretFormat] = SECRET_FORMATS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, with ``kind``, ``start`` and ``end``.

    Each format yields its leftmost non-overlapping matches, and a span covers the full match. A
    candidate string is reported with kind ``entropy`` if it contains a high-entropy window of one
    character class and matches no allow-list pattern. Spans of different kinds may overlap. Offsets
    are in code points and end-exclusive. Spans are sorted by start, then by kind in listed order.

    Null or empty text has no spans. Rows are scanned independently, so null and duplicate ids are
    preserved, and empty input gives empty output. A candidate of any length is scanned up to its
    first high-entropy window and reported in full. Other columns are ignored.
    """
    text = col("text")

    def make_length_check(fmt: SecretFormat) -> Callable[[Column], Column]:
        return (
            lambda s: length(regexp_extract(s, fmt.pattern, fmt.group)) >= fmt.shortest
        )

    def is_high_entropy_secret(candidate: Column) -> Column:
        is_allowed = candidate.rlike(
            "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
        )
        entropy_checks = (
            _has_high_entropy_window(candidate, char_class) for char_class in classes
        )
        return when(is_allowed, False).otherwise(
            reduce(or_, entropy_checks, lit(False))
        )

    detectors = [(fmt.kind, fmt.pattern, make_length_check(fmt)) for fmt in formats]
    detectors.append((ENTROPY_KIND, CANDIDATE_PATTERN, is_high_entropy_secret))
    unsorted_spans = concat(
        *(
            _extract_spans(text, rank, *detector)
            for rank, detector in enumerate(detectors)
        )
    )
    spans = transform(
        sort_array(unsorted_spans),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return select_id_and_text(docs).select("doc_id", spans.alias("spans"))


def max_window_entropy(segment: Column, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits, over sliding windows of an ASCII string.

    ``segment`` must have at least ``window`` characters. Entropy is
    log2(n) - sum(count * log2(count)) / n, so a character entering or leaving the window changes
    only its own count and one term of the sum. Counts are stored as the characters of a string,
    which can be updated without iterating over an array.
    """
    if not 0 < window < 128:
        raise ValueError("a window holds 1 to 127 characters")
    terms = [
        round(_FIXED_POINT_SCALE * count * math.log2(max(count, 1)))
        for count in range(window + 1)
    ]
    term_lookup = lit(terms).cast("array<long>")

    def to_window_events(codes: Column) -> Column:
        """Emit each character's code when it enters the window, and its negation when it leaves."""
        return flatten(
            transform(
                codes,
                lambda code, i: when(i < window, array(code)).otherwise(
                    array(-codes[i - window], code)
                ),
            )
        )

    def build_state(
        counts: Column, num_chars: Column, total: Column, min_total: Column
    ) -> Column:
        min_total = when(num_chars == window, least(min_total, total)).otherwise(
            min_total
        )
        fields = {
            "counts": counts,
            "filled": num_chars,
            "total": total,
            "least": min_total,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def update_state(state: Column, event: Column) -> Column:
        code = F.abs(event)
        delta = signum(event).cast("int")
        count = F.ascii(substring(state["counts"], code, 1))
        return build_state(
            overlay(state["counts"], char(count + delta), code),
            state["filled"] + delta,
            state["total"] + term_lookup[count + delta] - term_lookup[count],
            state["least"],
        )

    initial_state = build_state(
        repeat(char(lit(0)), 127), lit(0), term_lookup[0], term_lookup[window]
    )
    events = _bind(transform(split(segment, ""), F.ascii), to_window_events)
    return math.log2(window) - aggregate(events, initial_state, update_state)[
        "least"
    ] / (_FIXED_POINT_SCALE * window)


def _has_high_entropy_window(candidate: Column, char_class: CharacterClass) -> Column:
    """Check whether any window of ``candidate`` reaches the class's entropy threshold.

    Segments overlap by ``window - 1`` characters, so each window falls in exactly one segment.
    """
    char_pattern = f"[{char_class.characters}]"
    window = char_class.window
    pattern = f"(?=({char_pattern}{{{window},{_SEGMENT_LENGTH + window - 1}}})){char_pattern}{{1,{_SEGMENT_LENGTH}}}"
    segments = regexp_extract_all(candidate, lit(pattern), 1)
    return exists(
        segments, lambda segment: max_window_entropy(segment, window) >= char_class.bits
    )


def _extract_spans(
    text: Column,
    rank: int,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return the spans of the ``pattern`` matches that satisfy ``predicate``.

    End offsets are the prefix sums of the lengths of each match and the gap before it.
    """

    def build_span(match: Column, end: Column) -> Column:
        sort_fields = (
            (end - length(match)).alias("start"),
            lit(rank).alias("rank"),
            end.alias("end"),
        )
        return when(predicate(match), struct(*sort_fields, lit(kind).alias("kind")))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = array_compact(
            zip_with(matches, _bind(strides, _prefix_sums), build_span)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return _bind(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums, in blocks because appending to an array copies it."""

    def scan(terms: Column, initial: Column) -> Column:
        return aggregate(
            terms,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_sums = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(scan(block_sums, lit(0)), 1, size(blocks))
        return flatten(
            zip_with(
                blocks,
                offsets,
                lambda block, offset: F.slice(
                    scan(block, offset), 2, _PREFIX_SUM_BLOCK_SIZE
                ),
            )
        )

    block_starts = sequence(lit(1), size(values), lit(_PREFIX_SUM_BLOCK_SIZE))
    return _bind(
        transform(
            block_starts, lambda start: F.slice(values, start, _PREFIX_SUM_BLOCK_SIZE)
        ),
        scan_blocks,
    )


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions across lambdas.
    """
    return transform(array(value), lambda bound: func(bound))[0]
