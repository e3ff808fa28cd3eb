"""Tests for fill-in-the-middle, checked against a reference using regexes and string slicing."""

import hashlib
import random
import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callmetrics.llm.infilling import Sentinels, fill_in_middle, restore_text
from callmetrics.llm.texts import flatten_bytes
from callmetrics.llm.unit_marks import UnitMarks, to_uint64_words
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_random_words
from tests.support.compare import assert_same_rows

UNIT_PATTERNS = {
    "character": r"(?s).",
    "token": r"[A-Za-z]+|[^A-Za-z]",
    "line": r"[^\n]*\n|[^\n]+",
}

# Covers the boundaries of A-Z and a-z, and characters whose bytes share their low bits with a letter.
EDGY = st.text("azAZ@[`{\n\x0b\t\x00\x7f ÁáŊ\u1041日🙂") | st.text()


def build_expected_infill_row(
    doc_id, text, seed, fim_percent, spm_percent, unit, sentinels
) -> tuple:
    text = text or ""
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if (
        doc_id is None
        or not text
        or any(s in text for s in sentinels)
        or draws[2] % 100 >= fim_percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    fim_format = "psm"
    context_parts = [sentinels.prefix + prefix, sentinels.suffix + suffix]
    if draws[3] % 100 < spm_percent:
        fim_format = "spm"
        context_parts = context_parts[::-1]
    output = "".join(context_parts) + sentinels.middle + middle
    return doc_id, len(units), fim_format, len(prefix), len(middle), output, text


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
@given(st.lists(EDGY, min_size=1))
@settings(deadline=None, max_examples=200)
def test_rank_and_select_match_regex_unit_boundaries(unit, texts):
    data, bounds = flatten_bytes(pa.array(texts))
    unit_marks = UnitMarks(to_uint64_words(data), bounds, unit)
    units = [match for text in texts for match in re.findall(UNIT_PATTERNS[unit], text)]
    end_offsets = list(accumulate(len(match.encode()) for match in units))
    assert unit_marks.select(np.arange(len(units) + 1)).tolist() == [0, *end_offsets]
    byte_offsets = np.arange(len(data) + 1)
    assert (
        unit_marks.rank(byte_offsets).tolist()
        == np.searchsorted(end_offsets, byte_offsets, "right").tolist()
    )


@pytest.mark.parametrize(
    "options",
    [
        (1, 90, 20, "token", Sentinels()),
        (2, 100, 50, "character", Sentinels()),
        (3, 50, 100, "line", Sentinels("<|pre|>", "<|suf|>", "<|mid|>")),
    ],
)
def test_edge_case_and_long_texts_round_trip(spark, options):
    long_text = " é\n".join(generate_random_words(random.Random(1), 700_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "a <S> b",
        "<M>",
        "<<P<S<M>"[:-1],
        "P>S>M>",
        "<|mid|>",
    ] * 12
    rows = [
        (i - 50, text) for i, text in enumerate([*texts, long_text, "x" * 5_000_000])
    ]
    rows += [
        *rows[:9],
        (None, "no id at all"),
        (2**62, "a large id"),
        (2**62, "the same id"),
    ]
    fim_df = fill_in_middle(make_documents(spark, rows), *options)
    round_trip_df = fim_df.withColumn("restored", restore_text(options[-1]))
    assert_same_rows(
        round_trip_df, [build_expected_infill_row(*row, *options) for row in rows]
    )


@pytest.mark.parametrize(
    "marks", [("<P>", "<P>", "<M>"), ("|p|", "<S>", "<M>"), ("", "b", "c")]
)
def test_rejects_ambiguous_sentinels(spark, marks):
    with pytest.raises(ValueError, match="sentinels"):
        fill_in_middle(make_documents(spark, []), sentinels=Sentinels(*marks))
