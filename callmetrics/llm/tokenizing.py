"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

import struct
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from callmetrics.llm.texts import Columns, iter_chunks, select_id_and_text, map_batches
from callmetrics.llm.vocabularies import LATIN_LETTERS, to_byte_level

ID_BYTES = 4

# Each distinct word is encoded once per chunk of this size.
_CHUNK_BYTES = 8 << 20

_PLAIN_WORD = f"^(?P<letters>[{LATIN_LETTERS}]+)(?P<marks>[.,;:!?]*)$"
_NO_SEPARATOR = pa.scalar(b"", pa.large_binary())

# Used to detect tokenizers that preserve case or whitespace, or split words differently.
_PROBE_TEXT = "The  GRÖSSTE café,\nisn't\tit?! McCoy's 1984 e-mail; unquestionably. "


class Encoder:
    """Encodes UTF-8 text as token ids, packed as little-endian unsigned 32-bit integers.

    A byte-level tokenizer that lowercases and drops whitespace encodes words independently, so each
    distinct word is encoded only once. Other tokenizers fall back to encoding the full text.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self.by_word = self._word_by_word(pa.array([_PROBE_TEXT])) == [
            self._whole(_PROBE_TEXT)
        ]

    def encode(self, text: bytes) -> bytes:
        return self.encode_all(pa.array([text], pa.string()))[0]

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        if self.by_word:
            return self._word_by_word(texts)
        return list(map(self._whole, texts.to_pylist()))

    def _whole(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _letters(self, text: str) -> bytes:
        byte_level_text = text if text.isascii() else to_byte_level(text)
        return _pack_ids([token.id for token in self._merge(byte_level_text)])

    def _word_by_word(self, texts: pa.Array) -> list[bytes]:
        words = pc.ascii_split_whitespace(texts)
        bounds = words.offsets
        words = words.flatten().dictionary_encode()
        ids = self._words(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(bounds, ids), _NO_SEPARATOR
        ).to_pylist()

    def _words(self, words: pa.Array) -> pa.Array:
        """Encode the letters of plain words with BPE alone, and the rest with the full tokenizer."""
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD).flatten()
        letter_ids = _encode_distinct(
            self._letters, pc.utf8_lower(letters.fill_null(""))
        )
        remaining_ids = _encode_distinct(self._whole, pc.coalesce(punctuation, words))
        return pc.binary_join_element_wise(letter_ids, remaining_ids, _NO_SEPARATOR)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the ids into pieces of ``max_length``.

    A document's last piece may be shorter. Returns ``doc_id``, ``piece`` (0-based), ``start`` (token
    offset in the document), ``length`` and ``ids``, packed as little-endian unsigned 32-bit
    integers. Null or empty text yields one piece containing only ``eos_id``. Rows with a null id
    are dropped; all other rows are processed independently.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(definition)

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = None
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            encoder = encoder or Encoder(tokenizer_bc.value)
            pieces = []
            for doc_id, ids in zip(
                chunk["doc_id"].to_pylist(), encoder.encode_all(chunk["text"])
            ):
                ids += _pack_ids([eos_id])
                for piece_index, start in enumerate(
                    range(0, len(ids) // ID_BYTES, max_length)
                ):
                    piece_ids = ids[start * ID_BYTES : (start + max_length) * ID_BYTES]
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            len(piece_ids) // ID_BYTES,
                            piece_ids,
                        )
                    )
            yield list(zip(*pieces))

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        select_id_and_text(docs).dropna(subset="doc_id"), tokenize_partition, schema
    )


def _encode_distinct(encode: Callable[[str], bytes], texts: pa.Array) -> pa.Array:
    dict_array = texts.dictionary_encode()
    distinct_texts = dict_array.dictionary.to_numpy(zero_copy_only=False)
    return pa.array(map(encode, distinct_texts), pa.large_binary()).take(
        dict_array.indices
    )


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
