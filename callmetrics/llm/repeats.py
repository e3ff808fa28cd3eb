"""Exact substring deduplication across a corpus, using suffix arrays.

Suffixes that start with the same window of bytes are contiguous in the suffix array; see Lee et
al., "Deduplicating Training Data Makes Language Models Better" (2022). A single array would be many
times the size of the corpus, so the suffixes are sharded:

* A window's anchor (minimizer) is its fixed-length substring with the lowest hash. Equal windows
  have equal anchors, so partitioning by anchor co-locates the suffixes that need comparing.
* Consecutive windows with the same anchor form a segment. Segments whose anchor is unique in the
  corpus are not shuffled, and most others go directly to their shard. Identical segments are
  deduplicated to the earliest within the shard, or before that shuffle if their anchor is hot.
* Each shard is suffix-sorted by the difference-cover algorithm, and adjacent prefixes are compared.
* An anchor with more text than fits in a shard is split using longer anchors, up to the whole
  window, so even boilerplate in a third of the documents causes no task skew.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, posexplode, struct, when

from callmetrics.llm.memory import reuse_worker_memory
from callmetrics.llm.suffix_array import suffix_array
from callmetrics.llm.texts import (
    GOLDEN_RATIO_64,
    Columns,
    sizes_to_bounds,
    unflatten_bytes,
    flatten_bytes,
    select_id_and_text,
    to_list_array,
    map_batches,
    map_chunks,
    merge_spans,
    ranges,
    mix64,
)
from callmetrics.operators.frames import union_by_name
from callmetrics.operators.joins import skew_safe_join
from callmetrics.sources.scratch import Workspace, materialize, workspace

# Anchor lengths as fractions of the window. The last must be the whole window.
_ANCHOR_LENGTH_RATIOS = (0.32, 0.64, 0.88, 1.0)

# Arrays eight times this size still fit in the CPU cache.
_CACHE_BLOCK_BYTES = 1 << 17

# An anchor with more segments than this is hot, and worth an extra shuffle to deduplicate them.
_HOT_ANCHOR_THRESHOLD = 32

_HASH_MULTIPLIERS = mix64(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class Segments(NamedTuple):
    """Runs of consecutive windows with the same anchor. Each window is in exactly one segment."""

    owners: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray


def remove_repeated_substrings(
    docs: DataFrame, window: int = 100, shard_bytes: int = 1 << 17
) -> DataFrame:
    """Remove every substring of ``window`` bytes that also occurs earlier in the corpus.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (maximal spans, with ``start`` and exclusive
    ``end``) and the ``kept`` bytes. Texts are UTF-8, and a removal may split a character. Earlier
    means at a lower ``doc_id``, or at a lower offset in the same document. Occurrences may overlap,
    never cross documents and are all matched against the original input. Matching compares bytes,
    so hash collisions cannot cause a removal.

    Null texts are treated as empty and rows with a null id are dropped. For duplicate ids, the row
    with the greatest text is kept. Long texts are not truncated, other columns are ignored, and
    empty input gives empty output.
    """
    rows = (
        select_id_and_text(docs)
        .dropna(subset="doc_id")
        .selectExpr("doc_id", "binary(text) AS text")
    )
    texts = _deduplicate_by_id(rows)
    anchor_lengths = sorted(
        {max(1, round(ratio * window)) for ratio in _ANCHOR_LENGTH_RATIOS}
    )
    with workspace(docs.sparkSession) as scratch:
        # A segment is shorter than two windows, so all segments of a non-hot anchor fit in a shard.
        hot_threshold = min(_HOT_ANCHOR_THRESHOLD, shard_bytes // (2 * window))
        shared_segments = _find_shared_anchor_segments(
            scratch, texts, window, anchor_lengths[0], hot_threshold
        )
        pieces, span_dfs = (
            texts.join(shared_segments, "doc_id").withColumn("start", lit(0)),
            [],
        )
        for anchor_length in anchor_lengths:
            segments = scratch.store(_extract_segments(pieces, window, anchor_length))
            hot_segments = segments.filter("busy")
            first_occurrences = scratch.store(
                hot_segments.groupBy("anchor", "text")
                .agg(F.min(struct("doc_id", "start", "end")).alias("first"))
                .select("anchor", "text", "first.*")
            )
            duplicates = hot_segments.join(
                first_occurrences, ["doc_id", "start"], "left_anti"
            )
            span_dfs.append(scratch.store(duplicates.select("doc_id", "start", "end")))

            anchor_sizes = first_occurrences.groupBy("anchor").agg(
                expr("sum(end - start) AS size")
            )
            oversized_anchors = scratch.store(
                anchor_sizes.filter(
                    f"size > {shard_bytes} AND {anchor_length < window}"
                )
            )
            sortable = skew_safe_join(
                first_occurrences, oversized_anchors, "anchor", "left_anti"
            )
            sortable = sortable.unionByName(segments.filter("NOT busy").drop("busy"))
            span_dfs.append(
                scratch.store(_repeats_by_shard(sortable, window), replacing=segments)
            )
            if oversized_anchors.isEmpty():
                break
            pieces = skew_safe_join(
                first_occurrences, oversized_anchors, "anchor", "left_semi"
            )
        offset_aggs = (
            collect_list(name).alias(f"{name}s") for name in ("start", "end")
        )
        spans = materialize(
            union_by_name(*span_dfs).groupBy("doc_id").agg(*offset_aggs)
        )

    schema = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"
    return map_chunks(texts.join(spans, "doc_id", "left"), _remove_spans, schema)


def find_anchored_segments(
    texts: pa.Array, window: int, anchor_length: int
) -> Segments:
    """Split texts into segments. Hash ties pick the leftmost anchor, so no segment repeats a window."""
    raw, bounds = flatten_bytes(texts)
    if len(raw) < window:
        return Segments(*np.zeros((4, 0), np.int64))
    multipliers = iter(_HASH_MULTIPLIERS)
    data = np.frombuffer(raw, np.uint8).astype(np.uint64)
    hashes = GOLDEN_RATIO_64 * _sliding_reduce(
        data, anchor_length, lambda a, b: a * next(multipliers) + b
    )
    indexed_hashes = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_reduce(indexed_hashes, window - anchor_length + 1, np.minimum)

    limits = bounds[1:] - window + 1
    has_window = limits > bounds[:-1]
    is_boundary = np.zeros(len(minimizers) + 1, bool)
    is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
    is_boundary[bounds[:-1][has_window]] = is_boundary[limits[has_window]] = True
    boundaries = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(bounds, boundaries[:-1], "right") - 1
    in_text = boundaries[:-1] < limits[text_indices]
    text_indices = text_indices[in_text]
    starts = boundaries[:-1][in_text]
    window_counts = np.diff(boundaries)[in_text]
    anchors = hashes[(minimizers[starts] & _LOW_32_MASK).view(np.int64)].view(np.int64)
    return Segments(
        text_indices, starts - bounds[text_indices], window_counts + window - 1, anchors
    )


def find_repeated_windows(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Return the text index, start and end of each run of windows seen earlier in ``texts``."""
    raw, bounds = flatten_bytes(texts)
    data = np.frombuffer(raw, np.uint8)
    # A unique separator after each text stops matches crossing texts and keeps recursion shallow.
    separated = np.insert(
        data.astype(np.int64) + 1, bounds[1:], 257 + np.arange(len(texts))
    )
    positions = np.arange(len(data))
    positions[np.repeat(bounds[1:], np.diff(bounds)) - positions < window] = -1
    suffixes = np.insert(positions, bounds[1:], -1)[suffix_array(separated)]
    suffixes = suffixes[suffixes >= 0]

    prefixes = sliding_window_view(data, window)[suffixes]
    group_starts = np.flatnonzero(
        np.append(True, (prefixes[1:] != prefixes[:-1]).any(1))
    )
    earliest = np.repeat(
        np.minimum.reduceat(suffixes, group_starts),
        np.diff(group_starts, append=len(suffixes)),
    )
    duplicates = np.sort(suffixes[suffixes != earliest])

    text_indices = np.searchsorted(bounds, duplicates, "right") - 1
    is_start = np.diff(duplicates + text_indices, prepend=-2) > 1
    text_indices = text_indices[is_start]
    first_pos = duplicates[is_start]
    last_pos = duplicates[np.roll(is_start, -1)]
    return (
        text_indices,
        first_pos - bounds[text_indices],
        last_pos + window - bounds[text_indices],
    )


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Keep the greatest text per id.

    Duplicates are detected from the id column alone, so only their texts are compared.
    """
    duplicate_ids = materialize(
        rows.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return rows
    duplicate_rows = skew_safe_join(rows, duplicate_ids, "doc_id", "left_semi")
    deduplicated = duplicate_rows.groupBy("doc_id").agg(F.max("text").alias("text"))
    return skew_safe_join(rows, duplicate_ids, "doc_id", "left_anti").unionByName(
        deduplicated
    )


def _find_shared_anchor_segments(
    scratch: Workspace,
    docs: DataFrame,
    window: int,
    anchor_length: int,
    hot_threshold: int,
) -> DataFrame:
    """Return, per ``doc_id``, the indices of segments with a non-unique anchor as ``wanted``.

    Segments whose anchor occurs more than ``hot_threshold`` times are also listed in ``busy``.
    """

    def extract_anchors(chunk: pa.RecordBatch) -> Columns:
        reuse_worker_memory()
        segments = find_anchored_segments(chunk["text"], window, anchor_length)
        bounds = np.searchsorted(segments.owners, np.arange(len(chunk) + 1))
        return chunk["doc_id"], to_list_array(bounds, segments.anchors)

    schema = "doc_id long, anchors array<long>"
    doc_anchors = scratch.store(
        map_chunks(docs, extract_anchors, schema, _CACHE_BLOCK_BYTES)
    )
    exploded = doc_anchors.select(
        "doc_id", posexplode("anchors").alias("number", "anchor")
    )
    shared_anchors = exploded.groupBy("anchor").count().filter("count > 1")
    index_aggs = (
        collect_list("number").alias("wanted"),
        collect_list(when(col("count") > hot_threshold, col("number"))).alias("busy"),
    )
    shared_segments = (
        skew_safe_join(exploded, shared_anchors, "anchor", "inner")
        .groupBy("doc_id")
        .agg(*index_aggs)
    )
    return scratch.store(shared_segments, replacing=doc_anchors)


def _extract_segments(pieces: DataFrame, window: int, anchor_length: int) -> DataFrame:
    """Extract the segments of each piece, a text located at offset ``start`` in its document.

    If there is a ``wanted`` column, only the segments it lists are returned. Otherwise the pieces
    come from an oversized anchor, so all their segments are returned and flagged ``busy``.
    """

    def indices_to_mask(segments: Segments, index_lists: pa.Array) -> np.ndarray:
        row_indices = np.repeat(
            np.arange(len(index_lists)), index_lists.value_lengths().to_numpy()
        )
        mask = np.zeros(len(segments.owners), bool)
        mask[
            np.searchsorted(segments.owners, row_indices)
            + index_lists.flatten().to_numpy()
        ] = True
        return mask

    def segment_chunk(chunk: pa.RecordBatch) -> Columns:
        reuse_worker_memory()
        segments = find_anchored_segments(chunk["text"], window, anchor_length)
        is_hot = np.ones(len(segments.owners), bool)
        if "wanted" in chunk.column_names:
            is_selected = indices_to_mask(segments, chunk["wanted"])
            is_hot = indices_to_mask(segments, chunk["busy"])[is_selected]
            segments = Segments(*(column[is_selected] for column in segments))
        raw, bounds = flatten_bytes(chunk["text"])
        positions = ranges(bounds[segments.owners] + segments.starts, segments.sizes)
        data = np.frombuffer(raw, np.uint8)[positions]
        starts = chunk["start"].to_numpy()[segments.owners] + segments.starts
        doc_ids = chunk["doc_id"].take(segments.owners)
        texts = unflatten_bytes(data, sizes_to_bounds(segments.sizes))
        return doc_ids, starts, starts + segments.sizes, segments.anchors, texts, is_hot

    schema = "doc_id long, start int, end int, anchor long, text binary, busy boolean"
    return map_chunks(pieces, segment_chunk, schema, _CACHE_BLOCK_BYTES)


def _repeats_by_shard(segments: DataFrame, window: int) -> DataFrame:
    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        reuse_worker_memory()
        for rows in filter(len, _align_batches_to_anchors(batches)):
            is_first = _mark_first_occurrences(rows["text"])
            yield rows.select(["doc_id", "start", "end"]).filter(~is_first).columns
            for shard in _regroup_into_shards(rows.filter(is_first)):
                shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
                row_indices, starts, ends = find_repeated_windows(shard["text"], window)
                offsets = shard["start"].to_numpy()[row_indices]
                yield shard["doc_id"].take(
                    row_indices
                ), offsets + starts, offsets + ends

    by_anchor = segments.repartition("anchor").sortWithinPartitions(
        "anchor", "doc_id", "start"
    )
    return map_batches(by_anchor, find_repeats, "doc_id long, start int, end int")


def _mark_first_occurrences(texts: pa.Array) -> np.ndarray:
    mask = np.zeros(len(texts), bool)
    mask[
        np.unique(texts.dictionary_encode().indices.to_numpy(), return_index=True)[1]
    ] = True
    return mask


def _regroup_into_shards(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split segments sorted by anchor into shards, dropping anchors that have only one segment."""
    _, counts = np.unique(rows["anchor"].to_numpy(), return_counts=True)
    rows = rows.filter(np.repeat(counts > 1, counts))
    group_bounds = sizes_to_bounds(counts[counts > 1])
    cumulative_bytes = sizes_to_bounds(
        rows["end"].to_numpy() - rows["start"].to_numpy()
    )[group_bounds]
    split_points = group_bounds[
        np.flatnonzero(np.diff(cumulative_bytes // _CACHE_BLOCK_BYTES)) + 1
    ]
    for start, end in pairwise(sorted({0, *split_points, len(rows)})):
        yield rows[start:end]


def _align_batches_to_anchors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        anchors = rows["anchor"].to_numpy()
        last_group_start = np.searchsorted(anchors, anchors[-1])
        buffered = [rows[last_group_start:]]
        yield rows[:last_group_start]
    yield from buffered


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    texts = chunk["text"].to_pylist()
    removed_spans = []
    cleaned_texts = []
    for text, starts, ends in zip(texts, chunk["starts"], chunk["ends"]):
        if not starts.is_valid:
            removed_spans.append([])
            cleaned_texts.append(text)
            continue
        starts, ends = merge_spans(starts.values.to_numpy(), ends.values.to_numpy())
        removed_spans.append(list(zip(starts.tolist(), ends.tolist())))
        cleaned_texts.append(
            b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
        )
    return chunk["doc_id"], list(map(len, texts)), removed_spans, cleaned_texts
