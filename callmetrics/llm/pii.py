"""PII detection by weak supervision, without labelled examples.

Regex, gazetteer and context labelers vote on every candidate span in the corpus. Expectation-
maximisation estimates each labeler's accuracy from the vote pattern counts, which gives every
candidate a probabilistic label. A classifier trained on those labels makes the final prediction,
also using the span's words and context as features. It is trained on every span both with and
without the votes, so it also detects names on which all labelers abstain. See Ratner et al.,
"Data Programming" (2016).
"""

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from callmetrics.llm.fitting import SparseRows, minimize, sample_per_group, sigmoid
from callmetrics.llm.pii_labelers import (
    FINDERS,
    LABELERS,
    Candidate,
    Gazetteer,
    candidates,
)
from callmetrics.llm.texts import (
    Columns,
    sizes_to_bounds,
    select_id_and_text,
    to_list_array,
    map_batches,
    map_chunks,
)
from callmetrics.sources.scratch import materialize

KINDS = [finder.kind for finder in FINDERS]

_NUM_FEATURES = 1 << 18
_L2_PENALTY = 0.3

# Prior on labeler accuracy, equivalent to 8 correct votes out of 10.
_PRIOR_VOTES, _PRIOR_ACCURACY = 10, 0.8

# Log odds of a span with no learned features. Negative because most candidates are not PII.
_PRIOR_LOGIT = -2.0


class LabelModel(NamedTuple):
    """Label model that assumes labelers are conditionally independent given the true label."""

    accuracies: np.ndarray  # per labeler, excluding abstentions
    priors: np.ndarray  # per kind, the fraction of candidates that are PII

    def probabilities(self, kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
        return sigmoid(_logit(self.priors)[kinds] + votes @ _logit(self.accuracies))


def fit_label_model(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit by expectation-maximisation on the distinct rows of ``votes``, weighted by ``counts``.

    The estimates are clipped. Otherwise a labeler that mostly votes alone would reinforce its own
    accuracy until no other labeler could outvote it.
    """
    model = LabelModel(
        np.full(votes.shape[1], _PRIOR_ACCURACY), np.full(len(KINDS), 0.5)
    )
    vote_counts = counts @ (votes != 0)
    kind_counts = np.bincount(kinds, counts, len(KINDS))
    for _ in range(200):
        expected_pii = counts * model.probabilities(kinds, votes)
        expected_correct = expected_pii @ (votes > 0) + (counts - expected_pii) @ (
            votes < 0
        )
        accuracies = (expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            vote_counts + _PRIOR_VOTES
        )
        priors = (np.bincount(kinds, expected_pii, len(KINDS)) + 1) / (kind_counts + 2)
        model = LabelModel(accuracies.clip(0.55, 0.98), priors.clip(0.15, 0.85))
    return model


def find_pii_spans(
    docs: DataFrame,
    gazetteer: Gazetteer = Gazetteer(),
    max_training_spans: int = 50_000,
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``probability``).

    Valid email and IP addresses, card numbers and international phone numbers are always reported.
    Other candidates are reported if their predicted probability exceeds 0.5. Offsets are in code
    points and ``end`` is exclusive. Spans are ordered by kind, as in ``KINDS``, and then by start.

    The texts are scanned once. Labeler accuracies are estimated from all candidates; the classifier
    is trained on at most ``max_training_spans`` of them, stratified evenly by vote pattern.

    Null or empty texts have no spans, long texts are not truncated, and other columns are ignored.
    There is one output row per input row, so null and duplicate ids are preserved, and empty input
    gives empty output.
    """

    def label_chunk(chunk: pa.RecordBatch) -> Columns:
        texts = chunk["text"].to_pylist()
        return chunk["doc_id"], [
            [_apply_labelers(c, gazetteer) for c in candidates(text)] for text in texts
        ]

    span_fields = "kind string, start int, end int"
    labeled_fields = f"{span_fields}, certain boolean, pattern array<tinyint>, traits array<int>, votes array<int>"
    labeled = map_chunks(
        select_id_and_text(docs),
        label_chunk,
        f"doc_id long, spans array<struct<{labeled_fields}>>",
    )
    labeled = materialize(labeled)
    weights = _train_classifier(labeled.select(inline("spans")), max_training_spans)

    def classify_batch(batch: pa.RecordBatch) -> Columns:
        spans = batch["spans"].flatten()
        text_features, vote_features = (
            SparseRows.of(spans.field(n), _NUM_FEATURES) for n in ("traits", "votes")
        )
        probabilities = sigmoid(
            _PRIOR_LOGIT + text_features.times(weights) + vote_features.times(weights)
        )
        is_pii = (probabilities > 0.5) | spans.field("certain").to_numpy(
            zero_copy_only=False
        )
        field_names = ["kind", "start", "end", "probability"]
        scored = pa.StructArray.from_arrays(
            [*map(spans.field, field_names[:-1]), probabilities], field_names
        )
        bounds = sizes_to_bounds(is_pii)[
            sizes_to_bounds(batch["spans"].value_lengths().to_numpy())
        ]
        return batch["doc_id"], to_list_array(bounds, scored.filter(is_pii))

    schema = f"doc_id long, spans array<struct<{span_fields}, probability double>>"
    return map_batches(labeled, lambda batches: map(classify_batch, batches), schema)


def _apply_labelers(span: Candidate, gazetteer: Gazetteer) -> tuple:
    """Return the span with its ``pattern`` (kind index, then votes) and its hashed features."""
    kind = span.finder.kind
    votes = [labeler(span, gazetteer) for labeler in LABELERS]
    text_features = [
        *(f"word {word}" for word in span.words[:4] if word.isalpha()),
        f"whole {span.words}",
        f"before {span.before[-2:]}",
        f"between {span.before[-1:]} {span.after[:1]}",
        f"after {span.after[:2]}",
    ]
    vote_features = [f"vote {index} {vote}" for index, vote in enumerate(votes) if vote]
    hashed_features = (
        [
            zlib.crc32(f"{kind} {feature}".encode()) % _NUM_FEATURES
            for feature in features
        ]
        for features in (text_features, vote_features)
    )
    return (
        kind,
        span.start,
        span.end,
        span.finder.certain,
        [KINDS.index(kind), *votes],
        *hashed_features,
    )


def _train_classifier(spans: DataFrame, max_training_spans: int) -> np.ndarray:
    """Fit a logistic regression to the label model's probabilities, using spans that have votes."""
    spans = spans.filter("size(votes) > 0")
    # Safe to collect: there are at most 3 ** len(LABELERS) patterns per kind.
    pattern_counts = spans.groupBy("pattern").count().toArrow()
    if not len(pattern_counts):
        return np.zeros(_NUM_FEATURES)
    label_model = fit_label_model(
        *_extract_kinds_and_votes(pattern_counts), pattern_counts["count"].to_numpy()
    )

    distinct_spans = spans.select("pattern", "traits", "votes").distinct()
    sample = sample_per_group(
        distinct_spans, "pattern", max(1, max_training_spans // len(pattern_counts))
    ).toArrow()
    targets = label_model.probabilities(*_extract_kinds_and_votes(sample))
    text_features, vote_features = (
        SparseRows.of(sample[name], _NUM_FEATURES) for name in ("traits", "votes")
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        text_logits = _PRIOR_LOGIT + text_features.times(weights)
        logits = np.stack([text_logits, text_logits + vote_features.times(weights)])
        loss = (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + _L2_PENALTY * weights @ weights / 2
        )
        errors = sigmoid(logits) - targets
        gradient = text_features.transposed_times(
            errors.sum(0)
        ) + vote_features.transposed_times(errors[1])
        return loss, gradient + _L2_PENALTY * weights

    return minimize(objective, np.zeros(_NUM_FEATURES), steps=100)


def _extract_kinds_and_votes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    patterns = (
        table["pattern"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    return patterns[:, 0], patterns[:, 1:]


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
