"""Tests for near-duplicate clustering, checked against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from callmetrics.llm import jaccard_join
from callmetrics.llm.jaccard_join import find_similarity_clusters
from callmetrics.llm.jobs import near_duplicates
from callmetrics.llm.shingle_orders import JaccardBounds, parity_bits, random_prefix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_random_words,
    get_sample_dir,
    read_sample_rows,
)
from tests.support.compare import assert_same_rows


def cluster_brute_force(
    rows: list[tuple], shingle_size: int, threshold: Fraction
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets[doc_id] = {
            b" ".join(words[start : start + shingle_size]) for start in starts
        }
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(shingle_sets.items(), 2):
        sizes = sorted([len(shingles_a), len(shingles_b)])
        if (
            sizes[0]
            and 2 * sizes[0] >= sizes[1]
            and (overlap := len(shingles_a & shingles_b))
        ):
            if overlap >= threshold * (sum(sizes) - overlap):
                clusters.update(
                    dict.fromkeys(merged := clusters[id_a] | clusters[id_b], merged)
                )
    return [
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id]))
        for doc_id in shingle_sets
    ]


@given(
    st.lists(st.sampled_from("abccccccccc"), min_size=1).filter(
        lambda memberships: "c" in memberships
    )
)
@settings(deadline=None, max_examples=300)
def test_filters_keep_pairs_exactly_at_threshold(memberships):
    a, b = (
        np.flatnonzero([membership in side for membership in memberships])
        for side in ("ac", "bc")
    )
    bounds = JaccardBounds(Fraction(memberships.count("c"), len(memberships)))
    assert np.intersect1d(a[: bounds.prefix(len(a))], b[: bounds.prefix(len(b))]).size
    head_overlap = np.intersect1d(
        a[: bounds.head(len(a))], b[: bounds.head(len(b))]
    ).size
    assert head_overlap >= max(
        bounds.shared_in_head(len(a)), bounds.shared_in_head(len(b))
    )
    a, b = a.astype(np.uint64), b.astype(np.uint64)
    assert np.intersect1d(
        *(random_prefix(s, 2, bounds.prefix(len(s))) for s in (a, b))
    ).size
    hamming_distance = np.unpackbits(
        (parity_bits(a) ^ parity_bits(b)).view(np.uint8)
    ).sum()
    assert hamming_distance <= len(memberships) - memberships.count("c")


def test_sample_clusters_match_brute_force(spark):
    expected = cluster_brute_force(
        read_sample_rows("doc_id", "text"), 4, Fraction(85, 100)
    )
    assert_same_rows(near_duplicates(spark, get_sample_dir()), expected)


def test_handles_sparse_clusters_chains_and_edge_cases(spread, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_BLOCK_SETS", 16)
    monkeypatch.setattr(jaccard_join, "_TRIES", 3)
    rng = random.Random(7)
    original, boilerplate, long_doc = (
        generate_random_words(rng, size) for size in (70, 60, 50_000)
    )
    texts = [apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(250)]
    texts += [
        boilerplate + generate_random_words(rng, rng.randint(1, 30)) for _ in range(60)
    ]
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 100),
        *(long_doc[i : i + 54] for i in range(0, 60, 5)),
    ]
    texts += [
        long_doc[900:944],
        long_doc[900:954],
        long_doc[2000:2043],
        long_doc[2000:2054],
    ]
    texts = [*map(" ".join, texts + texts[:20]), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    docs = make_documents(spread, rows + rows[:5] + [(None, texts[0])])
    assert_same_rows(
        find_similarity_clusters(docs), cluster_brute_force(rows, 5, Fraction(4, 5))
    )


def test_avoids_pairwise_comparison_of_clusters_just_below_threshold(
    spark, monkeypatch
):
    original_next_candidates = jaccard_join._next_candidates
    comparison_counts = []

    def spy_next_candidates(members_df, *args):
        pair_count = expr("count(*) * count_if(component != main)")
        comparison_counts.extend(
            count for _, count in members_df.groupBy("token").agg(pair_count).collect()
        )
        return original_next_candidates(members_df, *args)

    monkeypatch.setattr(jaccard_join, "_next_candidates", spy_next_candidates)
    rng = random.Random(3)
    template = generate_random_words(rng, 300)
    originals = [template + generate_random_words(rng, 40) for _ in range(2)]
    rows = [
        (n, " ".join(apply_random_edits(rng, originals[n % 2], 1))) for n in range(600)
    ]
    expected = cluster_brute_force(rows, 5, Fraction(4, 5))
    assert {component for _, _, component in expected} == {0, 1}
    assert_same_rows(find_similarity_clusters(make_documents(spark, rows)), expected)
    assert sum(comparison_counts) < len(rows)


def test_id_with_multiple_texts_returns_one_row_per_text(spark):
    words_a, words_b = (
        generate_random_words(random.Random(seed), 100) for seed in (1, 2)
    )
    texts = [(1, words_a), (5, words_a[:-1]), (5, words_b[:50]), (7, words_b)]
    clusters_df = find_similarity_clusters(
        make_documents(spark, [(n, " ".join(words)) for n, words in texts])
    )
    assert_same_rows(clusters_df, [(1, 96, 1), (5, 95, 1), (5, 46, 1), (7, 96, 7)])


def test_empty_input_returns_no_clusters(spark):
    assert find_similarity_clusters(make_documents(spark, [])).isEmpty()


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_similarity_clusters(make_documents(spark, []), threshold=0)
