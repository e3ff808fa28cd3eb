"""Tests for the array helpers against pure-Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from callmetrics.llm.fitting import minimize
from callmetrics.llm.texts import (
    WHITE_SPACE,
    BoundedCache,
    iter_chunks,
    merge_spans,
    split_words,
)

TEXTS = st.lists(st.text("aAbé \n ", max_size=12), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_splits_words_on_whitespace_and_text_boundaries(texts):
    words = split_words(pa.array(["skipped", *texts])[1:], WHITE_SPACE)
    decoded_words = words.distinct.take(words.codes).to_pylist()
    assert decoded_words == [
        word for text in texts for word in text.encode().lower().split()
    ]
    assert words.counts().tolist() == [len(text.encode().split()) for text in texts]


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, width):
    tokenized = [text.encode().lower().split() for text in texts]
    ngrams = [
        tuple(words[i : i + width]) for words in tokenized for i in range(len(words))
    ]
    hashes = (
        split_words(pa.array(texts, pa.string()), WHITE_SPACE)
        .run_hashes(width)
        .tolist()
    )
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    starts, sizes = np.array(spans, int).reshape(-1, 2).T
    merged_starts, merged_ends = merge_spans(starts, starts + sizes)
    covered = {pos for start, size in spans for pos in range(start, start + size)}
    assert [
        pos for span in map(range, merged_starts, merged_ends) for pos in span
    ] == sorted(covered)
    assert all(merged_starts[1:] > merged_ends[:-1])


def test_chunking_does_not_split_rows():
    texts = ["a" * size for size in (0, 3, 50, 1, 1, 9, 0)]
    chunks = list(iter_chunks([pa.record_batch({"text": texts})], 10))
    assert (
        len(chunks) > 1
        and [t for chunk in chunks for t in chunk["text"].to_pylist()] == texts
    )


def test_bounded_cache_stays_within_capacity():
    cache = BoundedCache(len, capacity=3)
    assert [cache["x" * size] for size in range(100)] == list(range(100))
    assert len(cache) <= 3


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 100.0, 1e4])
    target = np.array([3.0, -2.0, 0.5])

    def loss_and_gradient(point):
        return 1 + scales @ (point - target) ** 2, 2 * scales * (point - target)

    assert np.allclose(minimize(loss_and_gradient, np.zeros(3)), target, atol=1e-3)
