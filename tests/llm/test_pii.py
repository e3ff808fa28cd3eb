"""Tests for PII detection. All names, addresses and numbers here are synthetic."""

import hashlib
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from callmetrics.llm.jobs import personal_data
from callmetrics.llm.pii import find_pii_spans, fit_label_model
from callmetrics.llm.pii_labelers import LABELERS, Gazetteer, candidates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_random_words,
    get_sample_dir,
    read_sample_rows,
)
from tests.support.compare import assert_same_rows

FRAGMENTS = [*"@@..+- ()_é01a", "255", "256", "b.c", "1.2.3"]
FRAGMENTS += ["4111 1111 ", "1111-1111", "+1 (555) "]


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def is_card(text: str) -> bool:
    terms = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        13 <= len(terms) <= 19
        and sum(term - 9 * (term > 9) for term in terms) % 10 == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_expected_pii_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@given(st.lists(st.sampled_from(FRAGMENTS), min_size=20).map("".join))
@settings(deadline=None, max_examples=500)
def test_linear_time_patterns_match_reference_patterns(text):
    text += " a@b.c_d@e.f"
    actual = [
        (c.finder.kind, c.start, c.end) for c in candidates(text) if c.finder.certain
    ]
    assert actual == find_expected_pii_spans(text)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(11)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    is_correct = rng.random((50_000, 5)) < accuracies
    has_vote = rng.random((50_000, 5)) < 0.7
    votes, counts = np.unique(
        np.where(is_correct, true_labels, -true_labels) * has_vote,
        axis=0,
        return_counts=True,
    )
    model = fit_label_model(np.zeros(len(votes), int), votes, counts)
    assert np.allclose(
        [*model.accuracies, model.priors[0]], [*accuracies, 0.3], atol=0.02
    )


def test_pii_report_matches_reference_on_sample_data(spark):
    expected = []
    for doc_id, text in read_sample_rows("doc_id", "text"):
        spans = find_expected_pii_spans(text)
        serialized = ",".join("%s:%d:%d" % span for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PII_RULES)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_same_rows(personal_data(spark, get_sample_dir()), expected)


def test_classifier_detects_pii_missed_by_fixed_rules(spread):
    pii_by_template = {
        "we met {} today": ("name", "Maria Lopez"),
        "ask dr. {} first": ("name", "Zorblat Quenn"),
        "she lives at {}.": ("address", "12 Larch Hollow Road"),
        "please call {} soon": ("local_phone", "(212) 555-0142"),
        "my SSN is {}": ("national_id", "219-09-9999"),
        "he was born {} here": ("birth_date", "1984-03-07"),
        "to account {} please": ("iban", "GB82 WEST 1234 5698 7654 32"),
        "write to {} now": ("spelled_email", "pat [at] example [dot] org"),
        "🙂 {}": ("email", "pat@example.org"),
    }
    rng = random.Random(12)
    non_pii_texts = [
        "released on 2020-01-05",
        "the Apache License applies",
        "part 000-12-3456",
    ]
    non_pii_texts += [
        " ".join(generate_random_words(rng, 300)).title(),
        "a" * 10**6 + "@",
        "1" * 10**6,
    ]
    rows = [
        (i, text.format(span))
        for i, (text, (_, span)) in enumerate(pii_by_template.items())
    ]
    non_pii_rows = [(None, text) for text in non_pii_texts + EDGE_CASE_TEXTS]
    results = find_pii_spans(make_documents(spread, rows * 2 + non_pii_rows)).collect()
    spans = [
        (s.kind, dict(rows).get(doc_id, "")[s.start : s.end])
        for doc_id, doc_spans in results
        for s in doc_spans
    ]
    assert len(results) == len(rows * 2 + non_pii_rows)
    assert_same_rows(spans, [*pii_by_template.values()] * 2)


GIVEN_NAMES = "Hiroshi Amara Siobhan Tariq Ingrid Kwame Mei Dmitri Noor Jean-Luc Oluwaseun Zoë".split()
FAMILY_NAMES = (
    "Tanaka,McDonald,O'Brien,Okafor,van der Meer,Haddad,Q. Lindqvist,Ruiz-Vega".split(
        ","
    )
)
CUED_NAME_TEMPLATES = [
    "My name is {}.",
    "Dear {}, welcome.",
    "Yesterday {} said no.",
    "I spoke with {} twice.",
]
UNCUED_NAME_TEMPLATES = [
    "The parcel went to {} last week.",
    "We had lunch with {} on Monday.",
]
ADDRESS_TEMPLATES = [
    "She lives at {}.",
    "Please deliver it to {} today.",
    "The keys are at {} until noon.",
]
NON_PII_TEMPLATES = [
    "They flew to {} in May.",
    "We read the {} again.",
    "Install {} before use.",
]
NON_PII_TEMPLATES += ["{} Ltd grew."]


def generate_labeled_corpus(rng: random.Random) -> tuple[list[tuple], set[tuple]]:
    """Return document rows and their true PII spans. Only negative IDs use gazetteer names."""

    def random_word() -> str:
        return (
            "".join(rng.choices("bdgklmnprt", k=2)).title()
            + generate_random_words(rng, 1)[0]
        )

    def random_address() -> str:
        formats = [
            "{} {} Road",
            "{} {} St",
            "{} {} Crescent",
            "{1}straße {0}",
            "{} rue des {}",
        ]
        return rng.choice(formats).format(rng.randint(1, 300), random_word())

    gazetteer_names = [sorted(names) for names in Gazetteer()[:2]]
    rows, spans = [], set()
    for doc_id in range(-100, 300):
        name = f"{rng.choice([*GIVEN_NAMES, random_word()])} {rng.choice([*FAMILY_NAMES, random_word(), random_word()])}"
        if doc_id % 2:
            name = f"{random_word()} {random_word()}"
        if doc_id < 0:
            name = " ".join(rng.choice(names).title() for names in gazetteer_names)
        text = ""
        distractor = rng.choice(
            ["New York", "Thomas Tank", *[f"{random_word()} {random_word()}"] * 18]
        )
        parts = [
            ("name", CUED_NAME_TEMPLATES + UNCUED_NAME_TEMPLATES, name),
            ("address", ADDRESS_TEMPLATES, random_address()),
            ("", NON_PII_TEMPLATES, distractor),
        ]
        for kind, templates, value in rng.sample(parts, 3):
            prefix, suffix = rng.choice(templates).split("{}")
            text += f"{' '.join(generate_random_words(rng, 6))}. {prefix}"
            spans |= (
                {(doc_id, kind, len(text), len(text) + len(value))} if kind else set()
            )
            text += f"{value}{suffix} "
        rows.append((doc_id, text))
    return rows, spans


def test_recall_and_precision_on_out_of_gazetteer_names_and_addresses(spark):
    rows, true_spans = generate_labeled_corpus(random.Random(15))
    report = find_pii_spans(make_documents(spark, rows)).filter("doc_id >= 0").collect()
    predicted_spans = {
        (doc_id, s.kind, s.start, s.end) for doc_id, spans in report for s in spans
    }
    abstained_spans = {
        (doc_id, span.finder.kind, span.start, span.end)
        for doc_id, text in rows
        for span in candidates(text)
        if not any(labeler(span, Gazetteer()) for labeler in LABELERS)
    }
    for kind in ("name", "address"):
        expected, predicted = (
            {s for s in spans if s[0] >= 0 and s[1] == kind}
            for spans in (true_spans, predicted_spans)
        )
        true_positives = expected & predicted
        abstained = expected & abstained_spans
        assert len(true_positives) >= 0.9 * len(expected) and len(
            true_positives
        ) >= 0.9 * len(predicted)
        assert len(abstained & predicted) >= 0.8 * len(abstained) > 0


def test_handles_input_without_candidates(spark):
    assert find_pii_spans(make_documents(spark, [])).isEmpty()
    assert_same_rows(find_pii_spans(make_documents(spark, [(1, None)])), [(1, [])])
