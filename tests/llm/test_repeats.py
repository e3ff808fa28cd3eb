"""Tests for suffix arrays and substring deduplication against brute-force references."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callmetrics.llm import repeats
from callmetrics.llm.jobs import repeated_passages
from callmetrics.llm.repeats import find_anchored_segments, remove_repeated_substrings
from callmetrics.llm.suffix_array import suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_random_words,
    get_sample_dir,
    read_sample_rows,
)
from tests.support.compare import assert_same_rows


def find_repeats_brute_force(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, data in sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ):
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if data[i : i + window] in seen:
                repeat_mask[i : i + window] = b"x" * window
            seen.add(data[i : i + window])
        runs = list(re.finditer(b"x+", repeat_mask))
        kept_bytes = bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )
        bounds = [run.start() for run in runs], [run.end() for run in runs]
        results.append((doc_id, len(data), *bounds, kept_bytes))
    return results


@given(
    st.lists(st.integers(1, 2), max_size=60) | st.lists(st.sampled_from([1, 7, 2**40]))
)
@settings(deadline=None, max_examples=500)
def test_suffix_array_matches_naive_sort(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


@given(st.lists(st.text("ab", max_size=30), max_size=5), st.integers(1, 6))
@settings(deadline=None)
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    texts, anchor_length
):
    positions, anchor_by_window = [], {}
    segments = find_anchored_segments(pa.array(texts, pa.string()), 6, anchor_length)
    for text_idx, start, size, anchor in zip(*segments):
        windows = [texts[text_idx][i : i + 6] for i in range(start, start + size - 5)]
        positions += [(text_idx, start + i) for i in range(len(set(windows)))]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
    assert positions == [
        (text_idx, i)
        for text_idx, text in enumerate(texts)
        for i in range(len(text) - 5)
    ]


def test_repeats_report_matches_brute_force_on_sample_data(spark):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(starts),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, starts, _, kept_bytes in find_repeats_brute_force(
            read_sample_rows("doc_id", "text"), 100
        )
    ]
    assert_same_rows(repeated_passages(spark, get_sample_dir()), expected)


@pytest.mark.parametrize("window, shard_bytes", [(100, 1 << 20), (25, 300)])
def test_handles_duplicates_boilerplate_periodic_text_and_edge_cases(
    spread, window, shard_bytes
):
    rng = random.Random(13)
    original, boilerplate, long_doc = (
        generate_random_words(rng, size, "abcdé") for size in (90, 22, 40_000)
    )
    texts = [apply_random_edits(rng, original, i % 4) for i in range(40)] + [
        long_doc + long_doc[5:60]
    ]
    texts += [
        generate_random_words(rng, 4) + boilerplate + generate_random_words(rng, 4)
        for _ in range(150)
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "".join(rng.choices("ab", k=20_000)),
    ]
    texts += [
        "z" * (window - 1),
        "z" * window,
        "y" * (window + 1),
        "x" * 3000,
        "abc" * 500,
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    docs_df = make_documents(
        spread, rows + rows[:5] + [(None, texts[0]), (rows[0][0], " lesser")]
    )
    result_df = remove_repeated_substrings(docs_df, window, shard_bytes)
    flattened_df = result_df.select(
        "doc_id", "n_bytes", "removed.start", "removed.end", "kept"
    )
    assert_same_rows(flattened_df, find_repeats_brute_force(rows, window))


def test_bytes_per_anchor_do_not_exceed_shard_size(spark, monkeypatch):
    original_search = repeats._repeats_by_shard
    anchor_sizes = []

    def record_anchor_sizes(segments, window):
        sizes_df = (
            segments.selectExpr("anchor", "length(text) AS size")
            .groupBy("anchor")
            .sum("size")
        )
        anchor_sizes.extend(size for _, size in sizes_df.collect())
        return original_search(segments, window)

    monkeypatch.setattr(repeats, "_repeats_by_shard", record_anchor_sizes)
    rng = random.Random(14)
    boilerplate = generate_random_words(rng, 15)
    texts = [
        " ".join(
            generate_random_words(rng, 9) + boilerplate + generate_random_words(rng, 9)
        )
        for _ in range(400)
    ]
    rows = list(enumerate(texts + texts[:3]))
    result_df = remove_repeated_substrings(
        make_documents(spark, rows), shard_bytes=4000
    )
    flattened_df = result_df.select(
        "doc_id", "n_bytes", "removed.start", "removed.end", "kept"
    )
    assert_same_rows(flattened_df, find_repeats_brute_force(rows, 100))
    assert 0 < max(anchor_sizes) <= 4000


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents(spark, [])).isEmpty()
