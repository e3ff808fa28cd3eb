"""Tests for language identification."""

import base64
import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from callmetrics.llm.jobs import document_languages, read_table
from callmetrics.llm.language import (
    LanguageModel,
    Lattice,
    PieceTrie,
    identify_languages,
    filter_by_language_score,
    fit_language_model,
    long_word_log_likelihoods,
)
from callmetrics.llm.vocabularies import (
    MULTILINGUAL_PIECES,
    read_pieces,
    tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_random_words,
    get_sample_dir,
    read_sample_rows,
)
from tests.support.compare import to_tuples

VOCABULARY = [b" a", b" ab", b"ab", b"ba", b"aba", b"bb", b"Ab", b"a b", "é".encode()]
WORDS = [b"a", b"abab", b"babbaba", "béa".encode()]


def enumerate_segmentations(word: bytes, pieces: list[bytes]) -> list[list[int]]:
    if not word:
        return [[]]
    prefix_matches = [
        (i, len(piece)) for i, piece in enumerate(pieces) if word.startswith(piece)
    ]
    return [
        [i, *rest]
        for i, size in prefix_matches
        for rest in enumerate_segmentations(word[size:], pieces)
    ]


def test_lattice_sums_over_all_segmentations():
    trie = PieceTrie(VOCABULARY)
    probs = np.random.default_rng(1).dirichlet(np.ones(len(trie.pieces)), size=2).T
    paths_per_word = [
        enumerate_segmentations(b" " + word, trie.pieces) for word in WORDS
    ]
    likelihoods = np.array(
        [sum(probs[path].prod(0) for path in paths) for paths in paths_per_word]
    )
    lattice = Lattice(trie, WORDS)
    assert np.allclose(lattice.log_likelihoods(np.log(probs)), np.log(likelihoods))

    frequencies = np.array([1, 2, 3, 4])
    expected_counts = np.zeros(len(probs))
    for paths, likelihood, frequency in zip(
        paths_per_word, likelihoods[:, 0], frequencies
    ):
        for path in paths:
            np.add.at(
                expected_counts,
                path,
                frequency * math.prod(probs[path, 0]) / likelihood,
            )
    assert np.allclose(
        lattice.expected_counts(np.log(probs[:, 0]), frequencies), expected_counts
    )


def test_text_score_uses_product_of_word_likelihoods():
    trie = PieceTrie(VOCABULARY)
    probs = np.random.default_rng(2).dirichlet(np.ones(len(trie.pieces)), size=2).T
    probs_with_uniform = np.column_stack([probs, np.full(len(probs), 1 / len(probs))])
    odds = np.array([1, 1, 1e-3])
    for word in [b"ab", b"ab", "béa".encode()]:
        odds *= sum(
            probs_with_uniform[path].prod(0)
            for path in enumerate_segmentations(b" " + word, trie.pieces)
        )
    model = LanguageModel(["one", "two"], trie, np.log(probs))
    (language,), (score,) = (
        column.to_pylist() for column in model.identify(pa.array(["Ab, ab BÉA!"]))
    )
    assert language == model.languages[odds[:2].argmax()]
    assert score == pytest.approx(odds[:2].max() / odds.sum(), rel=1e-4)


@pytest.mark.parametrize("size", [1, 4094, 4095, 4096, 9000])
def test_chunked_word_score_matches_full_lattice(size):
    trie = PieceTrie(read_pieces(tokenizer_path(MULTILINGUAL_PIECES)))
    log_probs = np.log(
        np.random.default_rng(3).dirichlet(np.ones(len(trie.pieces)), size=2).T
    )
    inner_pieces = [piece for piece in trie.pieces if b" " not in piece]
    word = b"".join(random.Random(size).choices(inner_pieces, k=size))[:size]
    (expected,) = Lattice(trie, [word]).log_likelihoods(log_probs)
    np.testing.assert_allclose(
        long_word_log_likelihoods(trie, word, log_probs), expected, rtol=1e-12
    )


def test_long_word_uses_bounded_memory():
    trie = PieceTrie(VOCABULARY)
    model = LanguageModel(["ab"], trie, np.full((len(trie.pieces), 1), -1.0))
    text = pa.array(["ab" * 1_000_000])
    tracemalloc.start()
    assert model.identify(text)[0].to_pylist() == ["ab"]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 8 * text.nbytes


def test_rejects_too_many_languages_to_broadcast(spark):
    docs = make_documents(
        spark, [(n, "ab", str(n)) for n in range(1001)], ", lang string"
    )
    with pytest.raises(ValueError, match="more than 1000"):
        fit_language_model(docs, VOCABULARY)


def test_identifies_held_out_documents(spark):
    labels = dict(read_sample_rows("doc_id", "lang"))
    predictions = to_tuples(document_languages(spark, get_sample_dir()))
    assert sorted(row[0] for row in predictions) == sorted(labels)
    is_correct = [
        labels[doc_id] == predicted
        for doc_id, held_out, predicted, _ in predictions
        if held_out
    ]
    assert (
        0.2 < len(is_correct) / len(predictions) < 0.3
        and sum(is_correct) / len(is_correct) > 0.98
    )
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_filter_drops_only_texts_in_unknown_languages(spark):
    docs = read_table(spark, get_sample_dir("sf0.1"))
    vocabulary = read_pieces(tokenizer_path(MULTILINGUAL_PIECES))
    model = fit_language_model(docs.filter("doc_id % 4 != 0"), vocabulary)
    # These sentences and the base64-encoded noise are synthetic test data.
    unknown_texts = [
        "Вечером мы долго гуляли по берегу реки и говорили о книгах.",
        "今天早上我们在河边散步，然后一起去图书馆看书。",
        "Το πρωί περπατήσαμε δίπλα στο ποτάμι.",
        "Wieczorem długo spacerowaliśmy brzegiem rzeki i rozmawialiśmy o książkach.",
        base64.b64encode(random.Random(3).randbytes(600)).decode(),
    ]
    unknown_df = make_documents(spark, [(-1, text) for text in unknown_texts]).select(
        "doc_id", "text"
    )
    assert all(
        lang in model.languages
        for _, lang, _ in to_tuples(identify_languages(unknown_df, model))
    )
    filtered_df = filter_by_language_score(
        unknown_df.union(docs.select("doc_id", "text")), model
    ).select("doc_id")
    assert sorted(to_tuples(filtered_df)) == sorted(
        read_sample_rows("doc_id", scale="sf0.1")
    )


def test_handles_edge_case_rows(spread):
    rng = random.Random(2)
    alphabets = {"ab": "ab", "xy": "xyé"}
    train_rows = [
        (doc_id, " ".join(generate_random_words(rng, 30, alphabets[lang])), lang)
        for doc_id, lang in enumerate(["ab", "xy"] * 5)
    ]
    train_rows += [
        (50, "abab", None),
        (None, "abab", "xy"),
        (51, None, "ab"),
        (52, "42", "wordless"),
    ]
    model = fit_language_model(
        make_documents(spread, train_rows * 2, ", lang string"),
        VOCABULARY,
        iterations=2,
    )
    assert model.languages == ["ab", "xy"]

    mixed_text = "ab " * 1000 + "xy " * 300_000
    test_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, mixed_text),
        (21, "ab" * 5000),
        (None, "ÉÉÉ"),
        (None, "ÉÉÉ"),
    ]
    counts = Counter(
        row[:2]
        for row in to_tuples(
            identify_languages(make_documents(spread, test_rows), model)
        )
    )
    assert {doc_id for doc_id, lang in counts if lang == "und"} == {0, 1, 2, 8}
    assert (counts[20, "xy"], counts[21, "ab"], counts[None, "xy"]) == (1, 1, 2)


def test_tie_resolves_to_first_language(spark):
    docs = make_documents(
        spark, [(1, "abab", "second"), (2, "abab", "first")], ", lang string"
    )
    predictions_df = identify_languages(
        docs, fit_language_model(docs, VOCABULARY, iterations=1)
    )
    assert [row[1:] for row in to_tuples(predictions_df)] == [
        ("first", pytest.approx(0.5))
    ] * 2


def test_model_without_labels_predicts_undetermined(spark):
    empty_df = make_documents(spark, [], ", lang string")
    model = fit_language_model(empty_df, VOCABULARY)
    assert identify_languages(empty_df, model).isEmpty()
    assert to_tuples(
        identify_languages(make_documents(spark, [(1, "abab")]), model)
    ) == [(1, "und", 0.0)]
