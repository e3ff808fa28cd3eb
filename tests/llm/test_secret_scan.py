"""Tests for secret scanning. All keys and passwords here are synthetic."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from callmetrics.llm.jobs import leaked_secrets
from callmetrics.llm.secret_scan import (
    ALLOW_LIST,
    CANDIDATE_PATTERN,
    CHARACTER_CLASSES,
    CharacterClass,
    find_secrets,
    max_window_entropy,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_sample_dir,
    read_sample_rows,
)
from tests.support.compare import assert_same_rows, frame, to_tuples

SECRET_KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""(?ai)({SECRET_KEYWORD_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *"=: \"'\n🙂é",
    "token",
    "API_KEY",
    "paſſwd",
    "AKIA",
    "ABCD1234",
    "0123456789ab",
    "abc",
]


def known_formats(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def shannon_entropy(window: str) -> float:
    probabilities = [count / len(window) for count in Counter(window).values()]
    return -sum(p * math.log2(p) for p in probabilities)


def random_candidates(text: str) -> list[tuple]:
    """Return high-entropy spans, computing the entropy of each window from scratch."""
    return [
        ("entropy", *match.span())
        for match in re.finditer(CANDIDATE_PATTERN, text)
        if not any(re.search(allow_pattern, match[0]) for allow_pattern in ALLOW_LIST)
        and any(
            shannon_entropy(window) >= min_entropy
            for characters, width, min_entropy in CHARACTER_CLASSES
            for window in re.findall(f"(?=([{characters}]{{{width}}}))", match[0])
        )
    ]


def find_secret_spans(spark, texts: list, **options) -> list[list[tuple]]:
    results = find_secrets(make_documents(spark, enumerate(texts)), **options).collect()
    return [list(map(tuple, spans)) for _, spans in sorted(results)]


def test_secrets_report_matches_reference_on_sample_data(spark):
    expected = []
    for doc_id, text in read_sample_rows("doc_id", "text"):
        spans = known_formats(text)
        digest = hashlib.sha256(
            ",".join("%s:%d:%d" % span for span in spans).encode()
        ).hexdigest()
        expected.append(
            (doc_id, *(sum(s[0] == r[0] for s in spans) for r in SECRET_RULES), digest)
        )
    report_df = leaked_secrets(spark, get_sample_dir())
    assert_same_rows(report_df.drop("spans"), expected)
    assert report_df.filter("spans != '' AND n_assign + n_access + n_hex = 0").isEmpty()
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)


def test_known_format_spans_use_code_point_offsets(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(FRAGMENTS, k=300)) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, "token=token: abcdefgh", "é token: 'abcdef' " * 5000]
    texts += ["x " * 10**6 + "f" * 24]
    actual = [
        [span for span in spans if span[0] != "entropy"]
        for spans in find_secret_spans(spark, texts)
    ]
    assert actual == list(map(known_formats, texts))


def test_incremental_entropy_matches_full_recomputation(spark):
    rng = random.Random(6)
    runs = [
        "".join(rng.choices(string.printable[:size], k=12 + size))
        for size in range(1, 60)
    ]
    expected = {
        run: max(shannon_entropy(run[i : i + 12]) for i in range(len(run) - 11))
        for run in runs
    }
    result_df = frame(spark, "run string", zip(runs)).select(
        "run", max_window_entropy(col("run"), 12)
    )
    assert dict(to_tuples(result_df)) == pytest.approx(expected, abs=1e-6)


def test_detects_high_entropy_strings_unless_allowlisted(spark):
    key = "q8Zr2LmX0vTb7KpW4yNc9HsD"
    secrets = [key, "z" * 300 + key + "z" * 300]
    secrets += ["9F3A61C07BE4D8257A0C4E19B6D3", "JBSWY3DPEHPK6XQZ7MNA"]
    non_secrets = [
        "3f2b8c1e-9d47-4a60-b5e3-7c81d0a94f26",
        "Donaudampfschifffahrtsgesellschaft",
        "usr/local/lib/python3/quickBrownFoxJumps",
        "sha256-" + key,
        key + "EXAMPLE",
        "xY12" * 20,
    ]
    expected = [[("entropy", 2, 2 + len(secret))] for secret in secrets] + [[]] * len(
        non_secrets
    )
    assert (
        find_secret_spans(spark, [f"🙂 {text}." for text in secrets + non_secrets])
        == expected
    )
    assert find_secret_spans(spark, [key], allow_list=["^q8Zr"]) == [[]]


def test_entropy_spans_match_brute_force(spark):
    rng = random.Random(7)
    alphabets = [
        "0123456789abcdef",
        "ABCDEFGHJKLMN234",
        string.ascii_letters + "09+/",
        "aB3",
        " é",
    ]
    texts = [
        "".join(
            "".join(rng.choices(alphabet, k=rng.randint(1, 30)))
            for alphabet in sampled_alphabets
        )
        for sampled_alphabets in (rng.choices(alphabets, k=12) for _ in range(200))
    ]
    expected = list(map(random_candidates, texts))
    assert (
        100
        < sum(map(len, expected))
        < sum(len(re.findall(CANDIDATE_PATTERN, text)) for text in texts)
    )
    assert find_secret_spans(spark, texts, formats=()) == expected


def test_detects_single_high_entropy_window_at_any_offset(spark):
    distinct_char_classes = [CharacterClass("a-z", window=8, bits=2.99)]
    texts = [
        "a" * offset + "abcdefgh" + "h" * padding
        for offset in range(12, 530)
        for padding in (0, 3)
    ]
    actual = find_secret_spans(
        spark, texts, formats=(), classes=distinct_char_classes, allow_list=()
    )
    assert actual == [[("entropy", 0, len(text))] for text in texts]


def test_long_encoded_blob_yields_single_span(spark):
    blob = "".join(
        random.Random(8).choices(string.ascii_letters + "0189+/", k=3_000_000)
    )
    assert find_secret_spans(spark, [blob], formats=(), allow_list=()) == [
        [("entropy", 0, len(blob))]
    ]


def test_returns_one_row_per_input_row(spark):
    rows = [(None, None), (1, ""), (1, "")]
    assert_same_rows(
        find_secrets(make_documents(spark, rows)), [(doc_id, []) for doc_id, _ in rows]
    )
    assert find_secrets(make_documents(spark, [])).isEmpty()
