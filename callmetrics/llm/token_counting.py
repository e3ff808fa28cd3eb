"""Compute exact token counts for a byte-level BPE tokenizer while skipping most merges.

Most pre-tokens are already vocabulary entries. That alone does not guarantee a single token, since
the merges may segment the string differently, so each vocabulary string is encoded once up front.
Those that encode to one token are counted by lookup, and BPE runs only on the other pre-tokens.
"""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from callmetrics.llm.texts import (
    WHITE_SPACE,
    Columns,
    BoundedCache,
    Words,
    sizes_to_bounds,
    iter_chunks,
    unflatten_bytes,
    flatten_bytes,
    select_id_and_text,
    map_batches,
)
from callmetrics.llm.vocabularies import LATIN_LETTERS, to_byte_level

# Fast path for the most common segment: a word and optional punctuation, one pre-token each.
_PLAIN_WORD = re.compile(f"( ?[{LATIN_LETTERS}]+)([.,;:!?]+)?")

# Possible final UTF-8 bytes of a whitespace character. U+180E is whitespace in older Unicode.
_SPACE_FINAL_BYTES = {
    c.encode()[-1] for c in map(chr, range(0x3001)) if c.isspace() or c == "\u180e"
}
_MAY_END_SPACE = bytes(code in _SPACE_FINAL_BYTES for code in range(256))
_IS_SPACE = bytes(code in WHITE_SPACE for code in range(256))
_ACCENTED_LATIN_LEAD_BYTE = 0xC3


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that BPE encodes as exactly one token."""
    tokenize = tokenizer.model.tokenize
    return frozenset(
        s for s in tokenizer.get_vocab(with_added_tokens=False) if len(tokenize(s)) == 1
    )


class TokenCounter:
    """Counts the tokens that the tokenizer's ``encode`` returns without adding special tokens."""

    def __init__(
        self, tokenizer: Tokenizer, single_token_strings: frozenset[str]
    ) -> None:
        self._whole = single_token_strings
        self._merge = tokenizer.model.tokenize
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        added_token_patterns = map(
            re.escape, sorted(added_tokens, key=len, reverse=True)
        )
        self._added = re.compile("|".join(added_token_patterns) or "(?!)")
        self._known = BoundedCache(self._count_stretch)

    def count(self, texts: pa.Array) -> np.ndarray:
        segments = _split_at_whitespace(texts)
        token_counts = np.fromiter(
            map(self._known.__getitem__, segments.distinct.to_pylist()), np.int64
        )
        return np.diff(sizes_to_bounds(token_counts[segments.codes])[segments.bounds])

    def _count_stretch(self, segment: bytes) -> int:
        text = segment.decode()
        if word_match := _PLAIN_WORD.fullmatch(text):
            total = 0
            pre_tokens = [to_byte_level(part) for part in word_match.groups() if part]
        else:
            parts = self._added.split(text)
            total = len(parts) - 1
            pre_tokens = [
                pre_token for part in parts for pre_token, _ in self._pre_tokenize(part)
            ]
        for pre_token in pre_tokens:
            total += 1 if pre_token in self._whole else len(self._merge(pre_token))
        return total


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, without a shuffle.

    No special tokens, truncation or padding are applied; a special token that appears literally in
    the text counts as one token. Null or empty text has zero bytes and zero tokens. Rows are counted
    independently, so null and duplicate ids are preserved, and empty input gives empty output.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _validate_byte_level_tokenizer(json.loads(definition))
    tokenizer_data = definition, find_single_token_strings(
        Tokenizer.from_str(definition)
    )
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer_data)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counter = TokenCounter(
            Tokenizer.from_str(tokenizer_bc.value[0]), tokenizer_bc.value[1]
        )
        for chunk in iter_chunks(batches):
            yield chunk["doc_id"], pc.binary_length(chunk["text"]), counter.count(
                chunk["text"]
            )

    return map_batches(
        select_id_and_text(docs),
        count_partition,
        "doc_id long, n_bytes long, n_tokens long",
    )


def _split_at_whitespace(texts: pa.Array) -> Words:
    """Split texts where whitespace follows non-whitespace, a boundary no pre-token crosses."""
    data, bounds = flatten_bytes(texts)
    is_non_space = ~np.frombuffer(data.translate(_MAY_END_SPACE), bool)
    is_non_space[1:] |= np.frombuffer(data, np.uint8)[:-1] == _ACCENTED_LATIN_LEAD_BYTE
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = (
        is_non_space[:-1] & np.frombuffer(data.translate(_IS_SPACE), bool)[1:]
    )
    is_split_point[bounds] = True
    split_points = np.flatnonzero(is_split_point)
    return Words.of(
        unflatten_bytes(data, split_points), np.searchsorted(split_points, bounds)
    )


def _validate_byte_level_tokenizer(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = ("lstrip", "rstrip", "single_word")
    if (
        definition["normalizer"]
        or (pre_tokenizer.get("type"), model["type"]) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or model.get("dropout")
        or any(
            token[option]
            for token in definition["added_tokens"]
            for option in unsupported_options
        )
    ):
        raise ValueError(
            "the tokenizer must be a byte-level BPE that leaves the text as it is"
        )
