"""Tests for benchmark contamination detection, checked against a brute-force n-gram search."""

import random
import re
from collections import defaultdict
from itertools import groupby

import pytest

from callmetrics.llm import decontamination
from callmetrics.llm.decontamination import find_benchmark_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_random_words,
)
from tests.support.compare import assert_same_rows, frame

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def find_contamination_brute_force(
    rows: list[tuple], items: list[tuple]
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    results = []
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        hit_positions, matched_ids = set(), set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        runs = [
            list(run)
            for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
            if is_hit
        ]
        passage_bounds = [run[0] for run in runs], [run[-1] + 1 for run in runs]
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                *passage_bounds,
                sorted(matched_ids),
            )
        )
    return results


def find_contaminated_passages(spark, rows: list[tuple], items: list[tuple]):
    matches_df = find_benchmark_passages(
        make_documents(spark, rows), frame(spark, ITEMS_SCHEMA, items)
    )
    return matches_df.select(
        "doc_id", "n_words", "n_hit", "passages.start", "passages.end", "item_ids"
    )


@pytest.mark.parametrize("filter_cells", [1, 1 << 20])
def test_finds_all_matches_regardless_of_filter_saturation(
    spread, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "_FILTER_CELLS", filter_cells)
    rng = random.Random(10)
    item_words = [
        generate_random_words(rng, size) for size in (1, 2, 3, 4, 7, 9, 10, 11, 25, 40)
    ]
    item_words += [rng.choices("ab", k=14) for _ in range(8)] + [["la"] * 12]
    items = list(enumerate([*map(" ".join, item_words), *EDGE_CASE_TEXTS]))
    items += [items[8], (100, items[9][1]), (None, "nameless item")]
    texts = [
        generate_random_words(rng, rng.randint(0, 3))
        + apply_random_edits(rng, words * 2, 2)[rng.randint(0, 3) :]
        for words in item_words * 5
        if len(words) > 1
    ]
    texts += [
        rng.choices("ab", k=200),
        ["la"] * 9,
        generate_random_words(rng, 30_000) + item_words[9],
    ]
    texts = [rng.choice([" ", ", ", "_\n"]).join(words).title() for words in texts]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS]),
        (3, texts[3]),
        (None, "A nameless item."),
    ]
    assert_same_rows(
        find_contaminated_passages(spread, rows, items),
        find_contamination_brute_force(rows, items),
    )


@pytest.mark.parametrize("rows, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_documents_or_benchmark(spark, rows, items):
    assert_same_rows(
        find_contaminated_passages(spark, rows, items),
        find_contamination_brute_force(rows, items),
    )
