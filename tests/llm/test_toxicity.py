"""Tests for toxicity scoring by ordinal regression on words. The insults here are synthetic."""

import math
import random
from itertools import pairwise

import numpy as np
import pytest
import xxhash

from callmetrics.llm import toxicity
from callmetrics.llm.fitting import SparseRows
from callmetrics.llm.jobs import read_table, toxicity_grades
from callmetrics.llm.toxicity import (
    fit_cumulative_link,
    fit_severity_model,
    score_severity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_random_words,
    get_sample_dir,
    read_sample_rows,
)
from tests.support.compare import frame, to_tuples

GRADES_SCHEMA = "doc_id bigint, grade int"


def compute_grade_probabilities(score: float, thresholds) -> list[float]:
    cdf = [0, *(1 / (1 + math.exp(score - threshold)) for threshold in thresholds), 1]
    return [upper - lower for lower, upper in pairwise(cdf)]


def test_fitted_parameters_locally_maximize_likelihood():
    rng = np.random.default_rng(7)
    features = rng.random((200, 3)) < 0.5
    levels = rng.integers(0, 3, 200)

    def log_likelihood(params: np.ndarray) -> float:
        scores = features @ params[:3]
        return sum(
            math.log(compute_grade_probabilities(s, params[3:])[level])
            for s, level in zip(scores, levels)
        )

    rows = SparseRows(*np.nonzero(features), features.shape)
    fitted_params = np.concatenate(
        fit_cumulative_link(rows, levels, np.ones(200), penalty=0)
    )
    steps = np.vstack([np.eye(5), -np.eye(5)]) * 0.01
    assert log_likelihood(fitted_params) > max(
        log_likelihood(fitted_params + step) for step in steps
    )


def test_severity_is_expected_grade_under_cumulative_link_model(spark):
    weights = {"oaf": 1.5, "lout": 3.0}
    thresholds = [1.0, 4.0]
    grades = [0, 2, 5]
    hashes = np.array(
        list(map(xxhash.xxh3_64_intdigest, map(str.encode, weights))), np.uint64
    )
    params = map(np.array, (list(weights.values()), thresholds, grades))
    model = toxicity.SeverityModel(hashes.view(np.int64), *params)
    texts = ["", "oaf oaf", "lout oaf"]
    for doc_id, severity, _, p_toxic in to_tuples(
        score_severity(make_documents(spark, enumerate(texts)), model)
    ):
        probabilities = compute_grade_probabilities(
            sum(weights[word] for word in set(texts[doc_id].split())), thresholds
        )
        assert (severity, p_toxic) == pytest.approx(
            (np.dot(probabilities, grades), 1 - probabilities[0])
        )


def test_fit_uses_all_sampled_texts_regardless_of_feature_count(spark, monkeypatch):
    insults = " ".join(f"oaf{i}" for i in range(5100))
    grades = [(doc_id, doc_id % 2) for doc_id in range(2000)]
    docs_df = make_documents(
        spark, [(doc_id, f"text{doc_id} {insults * grade}") for doc_id, grade in grades]
    )
    monkeypatch.setattr(toxicity, "_fit", lambda features, rows, *args: rows)
    feature_matrix = fit_severity_model(
        docs_df, frame(spark, GRADES_SCHEMA, grades), max_features=None
    )
    assert (
        feature_matrix.shape == (2000, 5100) and len(feature_matrix.rows) == 5_100_000
    )


def test_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(8)
    features = rng.random((20_000, 4)) < 0.4
    weights = np.array([2.0, -1.0, 0.0, 3.0])
    thresholds = np.array([0.5, 2.0, 4.0])
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    rows = SparseRows(*np.nonzero(features), features.shape)
    fitted_params = fit_cumulative_link(rows, levels, np.ones(len(levels)), penalty=0.1)
    assert np.allclose(
        np.concatenate(fitted_params), [*weights, *thresholds], atol=0.12
    )


def test_flags_held_out_toxic_documents(spark):
    # Smaller samples have too few toxic documents to cover the vocabulary of all four languages.
    docs_df, labels_df = (
        read_table(spark, get_sample_dir("sf0.1"), t) for t in ("documents", "labels")
    )
    train_labels_df = labels_df.filter("doc_id % 4 != 0").selectExpr(
        "doc_id", "toxic AS grade"
    )
    model = fit_severity_model(docs_df, train_labels_df, marker_steps=(4, 8))
    assert len(model.grades) > 2 and all(np.diff(model.thresholds) > 0)
    scored_df = score_severity(docs_df.filter("doc_id % 4 = 0"), model).join(
        labels_df, "doc_id"
    )
    outcomes = to_tuples(scored_df.selectExpr("toxic = 1", "grade > 0"))
    assert outcomes.count((False, True)) <= 0.01 * len(outcomes)
    assert (
        outcomes.count((True, True))
        >= 0.8 * sum(is_toxic for is_toxic, _ in outcomes)
        > 0
    )


def test_grades_every_document_in_sample_data(spark):
    results = to_tuples(toxicity_grades(spark, get_sample_dir("sf0.001")))
    assert sorted(row[:1] for row in results) == sorted(
        read_sample_rows("doc_id", scale="sf0.001")
    )
    assert all(
        0 <= severity <= 3 and is_toxic == (p > 0.5)
        for _, severity, _, p, is_toxic in results
    )


def test_predicted_severity_matches_training_grades(spread):
    rng = random.Random(9)
    insults = {0: "", 2: "dunderpate", 5: "dunderpate GRÄSSLICH"}
    grades = list(enumerate([0, 0, 2, 5] * 60))
    train_rows = [
        (doc_id, " ".join([*generate_random_words(rng, 20), insults[grade]]))
        for doc_id, grade in grades
    ]
    labels_df = frame(
        spread,
        GRADES_SCHEMA,
        grades + grades[:9] + [(None, 5), (3, None), (999, 2), (998, 0)],
    )
    model = fit_severity_model(
        make_documents(spread, train_rows * 2 + [(998, None)]),
        labels_df,
        texts_per_grade=50,
    )

    test_rows = [(None, text) for text in EDGE_CASE_TEXTS]
    test_rows += [
        (grade, "filler " * 200_000 + words.lower()) for grade, words in insults.items()
    ]
    predictions = to_tuples(score_severity(make_documents(spread, test_rows), model))
    assert len(predictions) == len(test_rows)
    for doc_id, severity, grade, _ in predictions:
        assert grade == (doc_id or 0) and severity == pytest.approx(grade, abs=0.3)


@pytest.mark.parametrize("labels, grade", [([], 0), ([(1, 3)], 3)])
def test_prediction_is_constant_with_at_most_one_grade(spark, labels, grade):
    docs_df = make_documents(spark, [(1, "some words")])
    model = fit_severity_model(
        docs_df, frame(spark, GRADES_SCHEMA, labels), marker_steps=(4,)
    )
    assert to_tuples(score_severity(docs_df, model)) == [(1, grade, grade, bool(grade))]
    assert score_severity(make_documents(spark, []), model).isEmpty()
