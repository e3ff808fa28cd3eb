"""Compare fuzzy string matching and rule discovery with brute-force results."""

import random
from itertools import combinations

import pytest

from callmetrics.operators import edit_distance
from callmetrics.operators.edit_distance import find_pairs_within_distance
from callmetrics.plans.integrity import mistyped_unique_values
from tests.support import row_by_row
from tests.support.compare import assert_same_rows, frame

VALUES_SCHEMA = "node bigint, scope string, value string"


@pytest.mark.parametrize("edits", [1, 2])
def test_finds_all_pairs_when_buckets_are_split_repeatedly(spread, monkeypatch, edits):
    monkeypatch.setattr(edit_distance, "_COMPARISONS", "1")
    rng = random.Random(edits)
    base_strings = {
        "".join(rng.choices("aé😀", k=rng.randint(1, 7))) for _ in range(200)
    }
    texts = sorted(
        {
            *base_strings,
            *(f"{base}@x.test" for base in base_strings),
            *(f"aaa{base}" for base in base_strings),
        }
    )
    expected = [
        (a, b, distance)
        for (a, first), (b, second) in combinations(enumerate(texts), 2)
        if (distance := row_by_row.edit_distance(first, second, edits)) <= edits
    ]
    rows = [(n, "one", text) for n, text in enumerate(texts)] + [
        (-1, "other", texts[0])
    ]
    assert_same_rows(
        find_pairs_within_distance(frame(spread, VALUES_SCHEMA, rows), edits), expected
    )


def test_same_domain_emails_avoid_all_pairs_comparison(spark, monkeypatch):
    comparison_counts = []
    original_compared = edit_distance.compared

    def spy_compared(entries_df):
        comparison_counts.append(original_compared(entries_df).count())
        return original_compared(entries_df)

    monkeypatch.setattr(edit_distance, "compared", spy_compared)
    rng = random.Random(3)
    names = ["abcdefgh", "abdefghi", *(rng.randbytes(5).hex() for _ in range(10_000))]
    rows = [(n, "users", f"{name}@postbox.example") for n, name in enumerate(names)]
    assert (0, 1, 2) in find_pairs_within_distance(
        frame(spark, VALUES_SCHEMA, rows), 2
    ).collect()
    assert sum(comparison_counts) < 0.02 * len(rows) ** 2


def test_typo_detection_handles_transitive_matches_ties_duplicates_and_long_values(
    spark, export
):
    long_value = "é" * 3000
    emails = [
        "abcdef",
        "abcdXY",
        "abWZXY",
        "ABCDXY ",
        "bacdef",
        " ",
        None,
        long_value,
        f"x{long_value}y",
        "zz",
    ]
    users = [{"id": n, "email": email} for n, email in enumerate(emails, start=1)]
    input_dir = export(
        users=users, tag_catalog=[{"id": 1, "tag_kind": "room", "name": "zz"}]
    )
    expected = [
        (1, 1, 5, 2, 2),
        (2, 1, 5, 4, 0),
        (3, 1, 5, 2, 2),
        (4, 1, 5, 2, 0),
        (5, 1, 5, 1, 2),
    ]
    expected += [(8, 8, 2, 9, 2), (9, 8, 2, 8, 2)]
    assert_same_rows(
        mistyped_unique_values(spark, input_dir), [("users", *row) for row in expected]
    )
