"""Tests for tokenizing documents into pieces and bin-packing the pieces into sequences."""

import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from callmetrics.llm.jobs import packed_sequences
from callmetrics.llm.packing import (
    GeneticSearchConfig,
    Island,
    _make_epoch_runner,
    assemble_sequences,
    pack_pieces,
)
from callmetrics.llm.tokenizing import Encoder, tokenize_into_pieces
from callmetrics.llm.vocabularies import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_sample_dir,
    read_sample_rows,
)
from tests.support.compare import assert_same_rows, frame, to_tuples

TOKENIZER_PATH = tokenizer_path(WORD_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = Encoder(Path(TOKENIZER_PATH).read_text(encoding="utf-8"))
FRAGMENTS = [*"aZJÉßÿ×İΣ.,!' \n\x1c\x85 ̌́¼7🙂", "'s", "<|endoftext|>", "<|ENDOFTEXT|>"]


def encode_to_bytes(
    text: str | None, tokenizer: Tokenizer = REFERENCE_TOKENIZER
) -> bytes:
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity, and return the sequence count."""
    spans_by_sequence = defaultdict(list)
    for sequence_id, *span in to_tuples(
        packed_df.select("sequence_id", "offset", "length")
    ):
        spans_by_sequence[sequence_id].append(span)
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= capacity
    return len(spans_by_sequence)


@given(st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join))
@settings(deadline=None, max_examples=500)
def test_per_word_encoding_matches_reference_tokenizer(text):
    assert ENCODER.by_word and ENCODER.encode(text.encode()) == encode_to_bytes(text)


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    tokenizer_json = Path(tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    expected = encode_to_bytes("Two  words", Tokenizer.from_str(tokenizer_json))
    assert Encoder(tokenizer_json).encode(b"Two  words") == expected


def test_sample_packing_is_close_to_lower_bound(spark):
    expected = []
    for doc_id, text in read_sample_rows("doc_id", "text", scale="sf0.001"):
        token_bytes = encode_to_bytes(text) + bytes(4)
        for piece_index, piece_bytes in enumerate(
            token_bytes[i : i + 8192] for i in range(0, len(token_bytes), 8192)
        ):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    2048 * piece_index,
                    len(piece_bytes) // 4,
                    zlib.crc32(piece_bytes),
                )
            )
    packed_df = packed_sequences(spark, get_sample_dir("sf0.001"))
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        validate_and_count_sequences(packed_df, 2048)
        <= sum(row[3] for row in expected) / 2048 + 3
    )


def min_bins_brute_force(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    """Return the minimum bin count by trying each piece in every bin with room and in a new bin."""
    if not lengths:
        return len(loads)
    first, *rest = lengths
    feasible_bins = (i for i, load in enumerate(loads) if load + first <= capacity)
    candidates = [
        (*loads, first),
        *((*loads[:i], loads[i] + first, *loads[i + 1 :]) for i in feasible_bins),
    ]
    return min(
        min_bins_brute_force(rest, capacity, candidate) for candidate in candidates
    )


@pytest.mark.parametrize(
    "lengths",
    [
        [44, 44, 34, 34, 33, 33, 32, 26, 24],
        [34] * 7,
        [50, 40, 40, 30, 20, 20],
    ],
)
def test_small_input_is_packed_optimally(spark, lengths):
    packed_df = pack_pieces(
        frame(spark, "piece int, length int", enumerate(lengths)), 100
    )
    assert validate_and_count_sequences(packed_df, 100) == min_bins_brute_force(
        lengths, 100
    )


def test_edge_case_documents_round_trip_through_sequences(spread):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, "long text, " * 20_000])
    )
    pieces_df = tokenize_into_pieces(
        make_documents(spread, rows + rows[:3] + [(None, "x")]), TOKENIZER_PATH, 64
    )
    packed_df = pack_pieces(pieces_df, 64)
    sequences = dict(to_tuples(assemble_sequences(packed_df).drop("offsets")))
    restored = defaultdict(bytes)
    for row in packed_df.orderBy("piece").drop("ids").collect():
        restored[row.doc_id] += sequences[row.sequence_id][4 * row.offset :][
            : 4 * row.length
        ]
    assert restored == {
        doc_id: encode_to_bytes(text) + bytes(4) for doc_id, text in rows
    }


def test_sharded_packing_is_close_to_lower_bound(spread):
    rows = [(n, 1 + n % 9, "clash", "clash") for n in range(1500)]
    pieces_df = frame(
        spread, "item bigint, length bigint, offset string, given string", rows
    )
    packed_df = pack_pieces(
        pieces_df,
        200,
        GeneticSearchConfig(shard_pieces=100, epochs=2, children_per_epoch=2),
    )
    assert sorted(to_tuples(packed_df.select("item", "given"))) == [
        (n, "clash") for n in range(1500)
    ]
    assert (
        validate_and_count_sequences(packed_df, 200)
        <= sum(row[1] for row in rows) // 200 + 2
    )


def test_genetic_search_beats_best_fit_decreasing():
    rng = np.random.default_rng(4)
    large_lengths = rng.integers(380, 490, 100)
    small_lengths = rng.integers(250, 300, 100)
    island = Island(
        np.concatenate(
            [large_lengths, small_lengths, 1000 - large_lengths - small_lengths]
        ),
        1000,
        rng,
    )
    initial_population = island.founders(4)
    best = island.evolve(list(initial_population), 4, 400)[0]
    assert len(best.loads) < min(
        len(individual.loads) for individual in initial_population
    )
    assert best.loads.max() <= 1000 and best.loads.sum() == 100 * 1000


def test_best_individual_migrates_to_next_island():
    initial_state = {"shard": [0], "island": [2], "lengths": [list(range(1, 40))]}
    input_table = pa.table(initial_state | {"bins": pa.nulls(1, pa.list_(pa.int32()))})
    *population, migrant = _make_epoch_runner(0, 50, GeneticSearchConfig(islands=3))(
        input_table
    ).to_pylist()
    assert {row["island"] for row in population} == {2} and migrant["island"] == 0
    assert migrant["cost"] == min(row["cost"] for row in population)


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="no length of 1 to 10"):
        pack_pieces(frame(spark, "length bigint", [(11,)]), 10)


def test_empty_input_returns_no_sequences(spark):
    assert pack_pieces(
        tokenize_into_pieces(make_documents(spark, []), TOKENIZER_PATH)
    ).isEmpty()
