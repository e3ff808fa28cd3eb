"""Tests for token counting against the reference tokenizer's output."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from callmetrics.llm.jobs import token_counts
from callmetrics.llm.token_counting import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from callmetrics.llm.vocabularies import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_sample_dir,
    read_sample_rows,
)
from tests.support.compare import assert_same_rows

TOKENIZER_PATH = tokenizer_path(BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
TOKEN_COUNTER = TokenCounter(
    REFERENCE_TOKENIZER, find_single_token_strings(REFERENCE_TOKENIZER)
)
FRAGMENTS = [*"aZéàÅß×.,!'7    \n\t\x1c\x85 ᠎ 　日🙂", "'ll", "the", "<|endoftext|>"]


def count_bytes_and_tokens(text: str | None) -> tuple[int, int]:
    return len((text or "").encode()), len(
        REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False)
    )


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)
    )
)
@settings(deadline=None, max_examples=400)
def test_counts_match_reference_tokenizer(texts):
    assert TOKEN_COUNTER.count(pa.array(texts, pa.string())).tolist() == [
        count_bytes_and_tokens(t)[1] for t in texts
    ]


def test_fast_path_excludes_vocabulary_entries_unreachable_by_merges():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    assert find_single_token_strings(tokenizer) == set(vocabulary) - {"abc"}
    counter = TokenCounter(tokenizer, find_single_token_strings(tokenizer))
    assert counter.count(pa.array(["abc", "bc"])).tolist() == [2, 1]


def test_token_counts_match_reference_on_sample_data(spark):
    rows = [
        (doc_id, *count_bytes_and_tokens(text))
        for doc_id, text in read_sample_rows("doc_id", "text", scale="sf0.001")
    ]
    expected = [(*row, row[2] > 512) for row in rows]
    assert_same_rows(token_counts(spark, get_sample_dir("sf0.001")), expected)


def test_counts_edge_case_rows_independently(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "many words " * 50_000, "z" * 20_000]),
        (3, "x"),
        (None, "y"),
    ]
    expected = [(doc_id, *count_bytes_and_tokens(text)) for doc_id, text in rows]
    assert_same_rows(
        count_tokens(make_documents(spark, rows), TOKENIZER_PATH), expected
    )
    assert count_tokens(make_documents(spark, []), TOKENIZER_PATH).isEmpty()


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_documents(spark, []), tokenizer_path(WORD_TOKENIZER))
