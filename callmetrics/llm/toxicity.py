"""Toxicity severity scoring with cumulative-link ordinal regression.

A text's score is the sum of its word weights, and ordered thresholds split the score into grades:
P(grade > k) = sigmoid(score - threshold[k]). Weights are shared across thresholds, so rare severe
grades also benefit from mild examples. See McCullagh, "Regression Models for Ordinal Data" (1980).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, desc, sqrt, stddev_pop, xxhash64

from callmetrics.llm.fitting import SparseRows, minimize, sample_per_group, sigmoid
from callmetrics.llm.texts import (
    ASCII_NON_ALPHANUMERICS,
    Columns,
    Words,
    select_id_and_text,
    to_list_array,
    map_chunks,
    split_words,
)
from callmetrics.sources.scratch import workspace

# Minimum z-score, relative to the mean grade, of a word's texts for it to be selected as a feature.
_MIN_EVIDENCE = 3.0

# A word is a toxicity marker if its weight exceeds this value, i.e. its odds ratio is above e.
_MARKER_WEIGHT = 1.0


class SeverityModel(NamedTuple):
    features: np.ndarray  # hashes of the feature words
    weights: np.ndarray
    thresholds: np.ndarray  # ascending; one between each pair of adjacent grades
    grades: np.ndarray  # ascending

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text's grade exceeds each threshold."""
        scores = _build_presence_matrix(texts, self.features).times(self.weights)
        return sigmoid(scores[:, None] - self.thresholds)


def fit_severity_model(
    docs: DataFrame,
    grades: DataFrame,
    texts_per_grade: int = 20_000,
    max_features: int | None = 4096,
    penalty: float = 0.3,
    marker_steps: Sequence[int] = (),
) -> SeverityModel:
    """Fit the model to the ``docs`` labeled in ``grades`` with a ``grade`` of 0 (harmless) to 100.

    Training uses a hash-based sample of at most ``texts_per_grade`` documents per grade, weighted
    to represent the whole grade. Every sampled document is used, without truncation. Features are
    binary word indicators for the ``max_features`` words most strongly associated with higher
    grades, or for all such words if None. Together, the two limits bound the data collected to the
    driver. The L1 ``penalty`` shrinks the weights of words that only co-occur with predictive ones.

    For binary labels, ``marker_steps`` derives finer grades. An initial fit identifies the toxicity
    marker words, each toxic text gains one grade per step reached by its distinct marker count,
    and the model is refitted.

    Labels with a null id, no grade in range or no matching document are ignored. Null text is
    treated as empty, and texts are deduplicated within each grade. With a single grade the model
    always predicts that grade; with none it predicts 0.
    """
    labels = grades.selectExpr("doc_id", "int(grade) AS grade").where(
        "grade BETWEEN 0 AND 100"
    )
    grade_counts = dict(labels.groupBy("grade").count().collect())
    sampled = broadcast(sample_per_group(labels, "grade", texts_per_grade))
    with workspace(docs.sparkSession) as scratch:
        texts = scratch.store(
            select_id_and_text(docs).join(sampled, "doc_id").drop("doc_id").distinct()
        )
        features = _select_feature_words(texts, max_features)
        examples = _build_training_examples(texts, features).toArrow()

    examples = examples.sort_by([("draw", "ascending"), ("grade", "ascending")])
    rows = SparseRows.of(examples["features"], len(features))
    targets = examples["grade"].to_numpy()
    sample_weights = [grade_counts[grade] for grade in targets.tolist()] / np.bincount(
        targets
    )[targets]
    model = _fit(features, rows, targets, sample_weights, penalty)
    if not marker_steps:
        return model
    marker_counts = rows.times(model.weights > _MARKER_WEIGHT)
    refined_targets = targets + (targets > 0) * np.searchsorted(
        marker_steps, marker_counts, "right"
    )
    return _fit(features, rows, refined_targets, sample_weights, penalty)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return ``doc_id``, ``severity`` (expected grade), ``grade`` (median) and ``p_toxic`` per row.

    ``p_toxic`` is the probability of a grade above 0. Null text is scored as empty. Rows are scored
    independently, so null and duplicate ids are preserved and empty input yields empty output. If
    the median falls exactly between two grades, the lower one is used.
    """

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        exceedance = model.exceedance(chunk["text"])
        grade_probs = -np.diff(exceedance, prepend=1.0, append=0.0)
        median = model.grades[(exceedance > 0.5).sum(1)]
        return (
            chunk["doc_id"],
            grade_probs @ model.grades,
            median,
            grade_probs @ (model.grades > 0),
        )

    schema = "doc_id long, severity double, grade int, p_toxic double"
    return map_chunks(select_id_and_text(docs), score_chunk, schema)


def fit_cumulative_link(
    rows: SparseRows, levels: np.ndarray, sample_weights: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds for ordinal ``levels`` 0, 1, ..., all of which must be present.

    Each threshold is the previous one plus the exponential of a parameter, so they stay ordered.
    """
    n_features = rows.shape[1]
    cum_probs = (
        np.cumsum(np.bincount(levels, sample_weights))[:-1] / sample_weights.sum()
    )
    logits = np.log(cum_probs / (1 - cum_probs))

    def to_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(
            [params[n_features], *np.exp(params[n_features + 1 :].clip(max=50))]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        cutpoints = np.array([-np.inf, *to_thresholds(params), np.inf])
        scores = rows.times(weights)
        lower_margin = scores - cutpoints[levels]
        upper_margin = cutpoints[levels + 1] - scores
        # P(level) = sigmoid(lower_margin) * sigmoid(upper_margin) * gap_factor. The product form
        # avoids catastrophic cancellation.
        gap_factor = -np.expm1(-np.diff(cutpoints))[levels]
        losses = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(gap_factor)
        )
        lower_grad = sample_weights * (sigmoid(-lower_margin) + 1 / gap_factor - 1)
        upper_grad = sample_weights * (sigmoid(-upper_margin) + 1 / gap_factor - 1)
        cutpoint_grad = (
            np.bincount(levels, lower_grad)[1:] - np.bincount(levels, upper_grad)[:-1]
        )
        param_grad = np.cumsum(cutpoint_grad[::-1])[::-1] * [
            1,
            *np.diff(cutpoints[1:-1]),
        ]
        smooth_abs = np.hypot(weights, 0.05)
        weight_grad = (
            rows.transposed_times(upper_grad - lower_grad)
            + penalty * weights / smooth_abs
        )
        return sample_weights @ losses + penalty * smooth_abs.sum(), np.append(
            weight_grad, param_grad
        )

    solution = minimize(
        objective,
        np.concatenate([np.zeros(n_features), logits[:1], np.log(np.diff(logits))]),
    )
    return solution[:n_features], to_thresholds(solution)


def _words(texts: pa.Array) -> Words:
    return split_words(texts, ASCII_NON_ALPHANUMERICS).lower_cased()


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(first << 32 | second)
    packed = packed[np.diff(packed, prepend=-1) > 0]
    return packed >> 32, packed & 0xFFFFFFFF


def _build_presence_matrix(texts: pa.Array, features: np.ndarray) -> SparseRows:
    words = _words(texts)
    columns = pd.Index(features).get_indexer(words.hashes().view(np.int64))[words.codes]
    coords = _distinct_pairs(words.owners()[columns >= 0], columns[columns >= 0])
    return SparseRows(*coords, (len(texts), len(features)))


def _select_feature_words(texts: DataFrame, limit: int | None) -> np.ndarray:
    def compute_word_stats(chunk: pa.RecordBatch) -> Columns:
        words = _words(chunk["text"])
        text_indices, codes = _distinct_pairs(words.owners(), words.codes)
        grades = chunk["grade"].to_numpy()[text_indices]
        return (
            words.hashes().view(np.int64),
            np.bincount(codes),
            np.bincount(codes, grades),
        )

    mean, stddev = texts.agg(avg("grade"), stddev_pop("grade")).first()
    if not stddev:
        return np.zeros(0, np.int64)
    z_score = (F.sum("grades") - mean * F.sum("texts")) / (
        stddev * sqrt(F.sum("texts"))
    )
    top_words = (
        map_chunks(texts, compute_word_stats, "word long, texts long, grades double")
        .groupBy("word")
        .agg(z_score.alias("evidence"))
        .where(col("evidence") >= _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "word")
    )
    top_words = top_words if limit is None else top_words.limit(limit)
    return np.array([row.word for row in top_words.collect()], np.int64)


def _build_training_examples(texts: DataFrame, features: np.ndarray) -> DataFrame:
    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        presence = _build_presence_matrix(chunk["text"], features)
        offsets = np.searchsorted(presence.rows, np.arange(len(chunk) + 1))
        return chunk["draw"], chunk["grade"], to_list_array(offsets, presence.columns)

    hashed_texts = texts.withColumn("draw", xxhash64("text"))
    return map_chunks(
        hashed_texts, encode_chunk, "draw long, grade int, features array<int>"
    )


def _fit(
    features: np.ndarray,
    rows: SparseRows,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> SeverityModel:
    grades, levels = np.unique(targets if len(targets) else [0], return_inverse=True)
    if len(grades) == 1:
        return SeverityModel(features, np.zeros(len(features)), np.zeros(0), grades)
    return SeverityModel(
        features, *fit_cumulative_link(rows, levels, sample_weights, penalty), grades
    )
