"""Language identification with unigram models that marginalise over all segmentations.

Each language is a probability distribution over the pieces of one fixed vocabulary. A word can be
segmented in many ways, and its probability is the sum over all segmentations, computed with the
forward algorithm. Pieces never cross word boundaries, so a text's probability is the product over
its words. Piece probabilities are learned by expectation-maximisation; see Kudo, "Subword
Regularization" (2018). An additional uniform background model represents unknown languages.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col

from callmetrics.llm.fitting import sample_per_group
from callmetrics.llm.texts import (
    ASCII_NON_LETTERS,
    Columns,
    BroadcastValue,
    Words,
    sizes_to_bounds,
    iter_chunks,
    select_id_and_text,
    map_batches,
    map_chunks,
    split_words,
    text_or_empty,
)
from callmetrics.sources.scratch import workspace

UNDETERMINED = "und"

# Limits the size of the broadcasts: the sampled ids and the model (about 100 MB).
MAX_LANGUAGES = 1000

# Fraction of each language's probability mass that is spread uniformly over all pieces.
_SMOOTHING = 1e-3

# Prior odds that a text is in an unknown language rather than in a given learned one.
_UNKNOWN_ODDS = 1e-3

# Maximum number of forward sums (one per byte and language) that a task holds in memory at once.
_MAX_LATTICE_CELLS = 1 << 19

# Each distinct word is scored once per chunk of this size.
_CHUNK_BYTES = 8 << 20

# The lattice takes one step per byte of its longest word, so longer words are scored in segments.
_LONG_WORD_BYTES = 1024
_SEGMENT_BYTES = 4096

_LETTER_PATTERN = r"\pL"


class PieceTrie:
    """Trie of byte-level vocabulary pieces that can occur in a word, allowing a leading space."""

    def __init__(self, vocabulary: Sequence[bytes]) -> None:
        excluded_bytes = set(ASCII_NON_LETTERS) | set(range(ord("A"), ord("Z") + 1))
        all_pieces = {*vocabulary, *(bytes([code]) for code in range(256))}
        self.pieces = sorted(
            p for p in all_pieces if excluded_bytes.isdisjoint(p.removeprefix(b" "))
        )
        self.longest = max(map(len, self.pieces))
        nodes, edges = {b"": 0}, []
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    nodes[piece[:end]] = len(nodes)
                    edges.append(256 * nodes[piece[: end - 1]] + piece[end - 1])
        self._edges = pd.Index(edges)
        self._piece_at = np.full(len(nodes), -1, np.int32)
        self._piece_at[[nodes[piece] for piece in self.pieces]] = range(
            len(self.pieces)
        )

    def occurrences(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and piece id of every match in ``data``.

        The last byte of ``data`` must be a sentinel that occurs in no piece.
        """
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        matches = []
        while len(starts):
            nodes = (
                self._edges.get_indexer(256 * nodes + data[starts + len(matches)]) + 1
            )
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            pieces = self._piece_at[nodes]
            terminal = np.flatnonzero(pieces >= 0)
            matches.append(
                (
                    starts[terminal],
                    starts[terminal] + len(matches) + 1,
                    pieces[terminal],
                )
            )
        return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """Segmentation lattice for a batch of words, with a node per byte boundary and an arc per piece.

    ``weights`` are log probabilities, with one row per piece and one column per language.
    """

    def __init__(self, trie: PieceTrie, words: Sequence[bytes]) -> None:
        data = np.frombuffer(b" " + b"\n ".join(words) + b"\n", np.uint8)
        sizes = np.fromiter(map(len, words), np.int64) + 2
        offsets = sizes_to_bounds(sizes)
        self._last = offsets[1:] - 1
        self._word = np.repeat(np.arange(len(words)), sizes)
        self._depth = np.arange(len(data)) - offsets[self._word]
        self._starts, self._ends, self._pieces = trie.occurrences(data)

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per word and language, marginalised over all segmentations."""
        return self._sum_paths(self._starts, self._ends, self._depth, weights)[
            self._last
        ]

    def expected_counts(
        self, weights: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count in one language, using forward-backward."""
        forward = self._sum_paths(self._starts, self._ends, self._depth, weights)
        backward = self._sum_paths(self._ends, self._starts, -self._depth, weights)
        word_ids = self._word[self._starts]
        arc_log_probs = (
            forward[self._starts] + weights[self._pieces] + backward[self._ends]
        )
        posteriors = np.exp(arc_log_probs - forward[self._last][word_ids])
        return np.bincount(
            self._pieces, posteriors * frequencies[word_ids], len(weights)
        )

    def _sum_paths(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        depth: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Return the log-sum over paths into each node, advancing all words one byte per step."""
        order = np.argsort(depth[targets] * len(depth) + targets)
        sources = sources[order]
        targets = targets[order]
        pieces = self._pieces[order]
        offsets = np.append(np.flatnonzero(np.diff(targets, prepend=-1)), len(targets))
        nodes = targets[offsets[:-1]]
        log_sums = np.zeros((len(depth), *weights.shape[1:]))
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(depth[nodes])) + 1, len(nodes)]
        ):
            arcs = slice(offsets[start], offsets[end])
            incoming = log_sums.take(sources[arcs], 0) + weights.take(pieces[arcs], 0)
            log_sums[nodes[start:end]] = np.logaddexp.reduceat(
                incoming, offsets[start:end] - arcs.start
            )
        return log_sums


def long_word_log_likelihoods(
    trie: PieceTrie, word: bytes, weights: np.ndarray
) -> np.ndarray:
    """Compute the same log-likelihoods as ``Lattice`` for one word, in bounded memory.

    The forward sums of the last few nodes are carried over between segments. Each byte applies a
    linear map to them, so a segment is a product of small matrices, multiplied pairwise.
    """
    padded_word = b" " + word
    log_probs = np.zeros(weights.shape[1])
    forward = np.zeros((len(log_probs), trie.longest))
    forward[:, 0] = 1
    for offset in range(0, len(padded_word), _SEGMENT_BYTES):
        lookback = min(offset, trie.longest)
        window = (
            padded_word[offset - lookback : offset + _SEGMENT_BYTES + trie.longest]
            + b"\n"
        )
        starts, ends, pieces = trie.occurrences(np.frombuffer(window, np.uint8))
        width = (ends - starts).max()
        in_segment = (ends > lookback) & (ends <= lookback + _SEGMENT_BYTES)
        transitions = np.tile(np.eye(width, k=-1), (_SEGMENT_BYTES, 1, 1))
        transitions[len(padded_word) - offset :] = np.eye(width)
        for lang_idx, probs in enumerate(
            np.exp(weights[pieces[in_segment]].T, dtype=np.float64)
        ):
            transitions[
                ends[in_segment] - lookback - 1, 0, (ends - starts)[in_segment] - 1
            ] = probs
            product = transitions
            while len(product) > 1:
                product = product[1::2] @ product[::2]
                scales = product.max((1, 2), keepdims=True)
                product /= scales
                log_probs[lang_idx] += np.log(scales).sum()
            next_forward = product[0] @ forward[lang_idx, :width]
            forward[lang_idx, :width] = next_forward / next_forward[0]
            log_probs[lang_idx] += np.log(next_forward[0])
    return log_probs


class LanguageModel(NamedTuple):
    languages: list[str]
    trie: PieceTrie
    weights: (
        np.ndarray
    )  # log probabilities: one row per piece and one column per language

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods per text and language, with the uniform model as the last column."""
        words = _split_letter_words(texts)
        distinct_words = words.distinct.to_pylist()
        text_indices = words.owners()
        weights = np.pad(
            self.weights, [(0, 0), (0, 1)], constant_values=-np.log(len(self.weights))
        )
        word_scores = np.zeros((weights.shape[1], len(distinct_words)), np.float32)
        short_words = [
            word if len(word) <= _LONG_WORD_BYTES else b"" for word in distinct_words
        ]
        for block in _split_into_blocks(short_words, len(word_scores)):
            word_scores[:, block] = (
                Lattice(self.trie, short_words[block]).log_likelihoods(weights).T
            )
        for code in np.flatnonzero(
            pc.binary_length(words.distinct).to_numpy() > _LONG_WORD_BYTES
        ):
            word_scores[:, code] = long_word_log_likelihoods(
                self.trie, distinct_words[code], weights
            )
        return np.array(
            [
                np.bincount(text_indices, row[words.codes], len(texts))
                for row in word_scores
            ]
        ).T

    def identify(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's most likely language and its posterior probability."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), pa.repeat(0.0, len(texts))
        scores = self.log_likelihoods(texts).astype(np.float64)
        scores[:, -1] += np.log(_UNKNOWN_ODDS)
        known_scores = scores[:, :-1]
        predicted = pa.array(self.languages).take(known_scores.argmax(1))
        confidence = np.exp(
            -np.logaddexp.reduce(scores - known_scores.max(1, keepdims=True), axis=1)
        )
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
        return pc.if_else(has_letter, predicted, UNDETERMINED), pc.if_else(
            has_letter, confidence, 0.0
        )


def fit_language_model(
    labelled_docs: DataFrame,
    vocabulary: Sequence[bytes],
    documents_per_language: int = 1000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit piece probabilities to the ``text`` and ``lang`` of a bounded sample of documents.

    At most ``documents_per_language`` ids per language are sampled by hash. Their texts are
    aggregated into word counts, and each iteration is one pass over those counts. Rows with a null
    id or language are ignored, and a language whose texts contain no words is not learned. Words
    longer than 1,024 bytes are split into segments of that length and trained on as separate words.

    The model is broadcast and takes about 100 KB per language. Labels are never dropped to limit
    its size, so more than ``MAX_LANGUAGES`` distinct labels raise ``ValueError``.
    """
    spark = labelled_docs.sparkSession
    trie = PieceTrie(vocabulary)
    valid_docs = labelled_docs.select("doc_id", "lang", text_or_empty()).dropna()
    with workspace(spark) as work:
        sampled_ids = work.store(
            sample_per_group(valid_docs.drop("text"), "lang", documents_per_language)
        )
        if sampled_ids.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        sample = valid_docs.join(
            broadcast(sampled_ids), ["doc_id", "lang"], "left_semi"
        ).drop("doc_id")
        word_counts = work.store(
            map_chunks(sample, _count_words, "lang string, word binary, frequency long")
            .groupBy("lang", "word")
            .agg(F.sum("frequency").alias("frequency"))
        )

        languages = sorted(
            name for (name,) in word_counts.select("lang").distinct().collect()
        )
        uniform_weights = np.full(
            (len(trie.pieces), len(languages)), -np.log(len(trie.pieces)), np.float32
        )
        model = LanguageModel(languages, trie, uniform_weights)
        for _ in range(iterations if languages else 0):
            counts = _compute_expected_counts(word_counts, BroadcastValue(spark, model))
            probs = (1 - _SMOOTHING) * counts / counts.sum(0) + _SMOOTHING / len(counts)
            model = model._replace(weights=np.log(probs, dtype=np.float32))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, most likely language ``lang_pred`` and probability ``score``.

    The prior over languages is uniform, and ties are broken alphabetically. A text that no language
    fits better than the uniform background model, such as one in an unseen script, gets the closest
    language and a score near 0.

    Text that is null or has no letters is labelled ``und`` with score 0, as is all text if the model
    has no languages. Rows are scored independently, so null and duplicate ids pass through unchanged
    and empty input produces empty output. Texts and words are never truncated.
    """
    broadcast_model = BroadcastValue(docs.sparkSession, model)

    def identify_chunk(chunk: pa.RecordBatch) -> Columns:
        return chunk["doc_id"], *broadcast_model.value.identify(chunk["text"])

    schema = "doc_id long, lang_pred string, score double"
    return map_chunks(select_id_and_text(docs), identify_chunk, schema, _CHUNK_BYTES)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose ``identify_languages`` score is at least ``min_score``, with all columns.

    Rows are scored within their partition, so there is no shuffle however many are dropped. A model
    with no languages cannot score text, so it drops only texts that are null or have no letters.
    """
    if not model.languages:
        return docs.where(col("text").rlike(_LETTER_PATTERN))
    broadcast_model = BroadcastValue(docs.sparkSession, model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})], _CHUNK_BYTES)
        return pa.concat_arrays(
            [broadcast_model.value.identify(chunk["text"])[1] for chunk in chunks]
        )

    return docs.where(score(text_or_empty()) >= min_score)


def _split_letter_words(texts: pa.Array) -> Words:
    return split_words(texts, ASCII_NON_LETTERS).lower_cased()


def _split_into_blocks(words: Sequence[bytes], n_languages: int) -> list[slice]:
    cumulative_cells = np.cumsum(np.fromiter(map(len, words), np.int64) + 2) * max(
        n_languages, 4
    )
    boundaries = np.flatnonzero(np.diff(cumulative_cells // _MAX_LATTICE_CELLS)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries, len(words)])
        if end > start
    ]


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for language in batch["lang"].unique():
        yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _count_words(chunk: pa.RecordBatch) -> Columns:
    languages = []
    distinct_words = []
    frequencies = []
    for language, rows in _group_by_language(chunk):
        words = _split_letter_words(rows["text"])
        languages += [language] * len(words.distinct)
        distinct_words.append(words.distinct)
        frequencies.append(np.bincount(words.codes))
    return languages, pa.concat_arrays(distinct_words), np.concatenate(frequencies)


def _compute_expected_counts(
    word_counts: DataFrame, broadcast_model: BroadcastValue
) -> np.ndarray:
    """Run the E-step. The counts collected to the driver are no larger than the model."""

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        languages, trie, weights = broadcast_model.value
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for language, rows in _group_by_language(batch):
                lang_idx, words = languages.index(language), rows["word"].to_pylist()
                offsets = [range(0, len(word), _LONG_WORD_BYTES) for word in words]
                segments = [
                    w[i : i + _LONG_WORD_BYTES]
                    for w, starts in zip(words, offsets)
                    for i in starts
                ]
                frequencies = np.repeat(
                    rows["frequency"].to_numpy(), list(map(len, offsets))
                )
                lang_weights = weights[:, lang_idx].copy()
                for block in _split_into_blocks(segments, 1):
                    counts = Lattice(trie, segments[block]).expected_counts(
                        lang_weights, frequencies[block]
                    )
                    totals[lang_idx] = totals.get(lang_idx, 0) + counts
        for lang_idx, counts in totals.items():
            used_pieces = np.flatnonzero(counts)
            yield used_pieces, np.full(len(used_pieces), lang_idx), counts[used_pieces]

    partial_counts = map_batches(
        word_counts, count_pieces, "piece int, language int, uses double"
    )
    pieces, lang_indices, sums = (
        partial_counts.groupBy("piece", "language").sum("uses").toArrow().columns
    )
    counts = np.zeros(broadcast_model.value.weights.shape)
    counts[pieces.to_numpy(), lang_indices.to_numpy()] = sums.to_numpy()
    return counts
