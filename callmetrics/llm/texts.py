"""Utilities for vectorized text processing in Spark tasks, in chunks of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callmetrics.llm.memory import limit_arrow_batch_size, release_worker_memory

CHUNK_BYTES = 4 << 20

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
ASCII_NON_ALPHANUMERICS = bytes(code for code in range(128) if not chr(code).isalnum())

# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# The column values of an output batch, in schema order.
Columns = Sequence[pa.Array | np.ndarray | list]


def text_or_empty() -> Column:
    return coalesce("text", lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long, and ``text`` with nulls replaced by empty strings."""
    return docs.select(col("doc_id").cast("long"), text_or_empty())


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, casting the columns it yields to ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                list(map(to_arrow_array, columns, arrow_schema.types)), arrow_schema
            )
        release_worker_memory()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk from ``iter_chunks``. The ``text`` column must not be null."""
    return map_batches(
        df, lambda batches: map(func, iter_chunks(batches, chunk_bytes)), schema
    )


class BroadcastValue:
    """A broadcast ``value`` serialized with cloudpickle, so it can include this package's classes."""

    def __init__(self, spark: SparkSession, value: object) -> None:
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._value = None

    @property
    def value(self):
        if self._value is None:
            self._value = cloudpickle.loads(self._pickled.value)
        return self._value


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``chunk_bytes`` of text, not counting each one's first row."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        split_points = np.flatnonzero(np.diff(cumulative_bytes // chunk_bytes)) + 1
        for start, end in pairwise([0, *split_points, len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)


def sizes_to_bounds(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=bounds[1:])
    return bounds


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def to_list_array(bounds: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``texts``, and each text's offsets into them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    start, end = int(bounds[0]), int(bounds[-1])
    return data[start:end].to_pybytes() if end > start else b"", bounds - start


def unflatten_bytes(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


class Words(NamedTuple):
    """The words of a batch of texts, dictionary-encoded so each distinct word is processed once."""

    distinct: pa.Array
    codes: np.ndarray  # each word's index into ``distinct``, in text order
    bounds: np.ndarray  # each text's offsets into ``codes``

    @classmethod
    def of(cls, words: pa.Array, bounds: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def lower_cased(self) -> "Words":
        """Return the words converted to Unicode lowercase."""
        lowercase = pc.utf8_lower(self.distinct.cast(pa.large_string())).cast(
            pa.large_binary()
        )
        reencoded = self.of(lowercase, self.bounds)
        return reencoded._replace(codes=reencoded.codes[self.codes])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.distinct.to_pylist()), np.uint64
        )

    def room(self) -> np.ndarray:
        """Return the number of words remaining in the text at each word, including that word."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.codes))

    def run_hashes(self, width: int) -> np.ndarray:
        """Hash the n-gram of ``width`` words starting at each word, truncated at its text's end."""
        hashes = self.hashes()[self.codes]
        remaining = self.room()
        ngram_hashes = hashes.copy()
        for offset in range(1, width):
            ngram_hashes *= GOLDEN_RATIO_64
            ngram_hashes[:-offset] += hashes[offset:] * (remaining[:-offset] > offset)
        return mix64(ngram_hashes)


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts into words on the ASCII ``separators``, lowercasing A-Z."""
    data, bounds = flatten_bytes(texts)
    is_word_byte = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    word_bytes = data.translate(bytes(range(256)).lower(), separators)
    return Words.of(
        unflatten_bytes(word_bytes, sizes_to_bounds(ends - starts)),
        np.searchsorted(starts, bounds),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a fixed pseudo-random permutation to unsigned 64-bit integers."""
    mixed = (values ^ (values >> np.uint64(31))) * GOLDEN_RATIO_64
    return mixed ^ (mixed >> np.uint64(29))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


class BoundedCache(dict):
    """A memoization cache that evicts all entries when full. Overlong keys are not cached."""

    def __init__(
        self, compute: Callable, capacity: int = 400_000, max_key_length: int = 48
    ) -> None:
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._longest_key = max_key_length

    def __missing__(self, key: bytes | str):
        value = self._compute(key)
        if len(key) <= self._longest_key:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = value
        return value
