"""Benchmark decontamination: find document passages that also occur in benchmark items.

This is a containment join with a prefix filter; see Chaudhuri, Ganti and Kaushik, "A Primitive
Operator for Similarity Joins in Data Cleaning" (2006). Each window of an item is a set of word
shingles, ordered by corpus frequency. A document containing the window contains all of its
shingles, so only the rarest is needed as the join key. That shingle's position in the document
gives a candidate span, which is verified word by word if it lies within the document.

The benchmark can be any size. Only a fixed-size Bloom filter is broadcast, to prune non-matching
shingles before the join. A saturated filter shuffles more rows but does not change the result.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from callmetrics.llm.texts import (
    ASCII_NON_ALPHANUMERICS,
    Columns,
    Words,
    sizes_to_bounds,
    select_id_and_text,
    to_list_array,
    map_chunks,
    ranges,
    split_words,
    text_or_empty,
)
from callmetrics.operators.joins import skew_safe_join
from callmetrics.sources.scratch import materialize, workspace

_SHINGLE_WORDS = 4

# An 8 MB blocked Bloom filter: each shingle sets three bits within a single 64-bit cell.
_FILTER_CELLS = 1 << 20
_FILTER_SHIFTS = (40, 46, 52)


def find_benchmark_passages(
    docs: DataFrame, items: DataFrame, window: int = 10
) -> DataFrame:
    """Find the passages in each row of ``docs`` that match a window of a benchmark item.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``passages`` (maximal spans of matched words, as
    ``start`` and exclusive ``end``) and the sorted distinct ``item_ids`` of the matching items.
    ``items`` has ``item_id`` and ``text``. A word is a run of digits, letters and non-ASCII
    characters, with A-Z lowercased. A window is ``window`` consecutive words, or the whole item if
    it is shorter.

    Null text has no words, and an item without words has no windows. Duplicate items count once.
    An item with a null id still matches but is omitted from ``item_ids``. Document rows are
    processed independently, so null and duplicate ids are preserved. If ``items`` is empty,
    nothing matches.
    """
    docs = select_id_and_text(docs)
    width = min(_SHINGLE_WORDS, window)
    with workspace(docs.sparkSession) as scratch:
        items = scratch.store(
            items.select(
                "item_id", text_or_empty(), monotonically_increasing_id().alias("item")
            )
        )
        schema = "item long, words array<binary>, shingles array<long>"
        item_windows = scratch.store(
            map_chunks(
                items.drop("item_id"), _make_window_extractor(window, width), schema
            )
        )
        width_rows = (
            item_windows.select(least(F.size("words"), lit(width))).distinct().collect()
        )
        widths = [size for (size,) in width_rows]

        windows = scratch.store(_with_rarest_shingle(item_windows, docs, widths))
        scanned = scratch.store(
            _scan_prefix_shingles(
                docs, _broadcast_shingle_filter(windows), widths, window
            )
        )
        hits = scratch.store(_verify_matches(scanned, windows))

        window_to_item = skew_safe_join(
            item_windows, windows.select("words", "window_id"), "words", "inner"
        )
        window_to_item = skew_safe_join(
            window_to_item, items.select("item", "item_id"), "item", "inner"
        )
        matched_item_ids = (
            skew_safe_join(
                hits.select("row", "window_id").distinct(),
                window_to_item,
                "window_id",
                "inner",
            )
            .groupBy("row")
            .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        )
        return materialize(
            scanned.join(_merge_hits_into_passages(hits), "row", "left")
            .join(matched_item_ids, "row", "left")
            .selectExpr(
                "doc_id",
                "n_words",
                "coalesce(n_hit, 0) AS n_hit",
                "coalesce(passages, array()) AS passages",
                "coalesce(item_ids, array()) AS item_ids",
            )
        )


def _words(chunk: pa.RecordBatch) -> Words:
    return split_words(chunk["text"], ASCII_NON_ALPHANUMERICS)


def _gather_word_lists(words: Words, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return to_list_array(
        sizes_to_bounds(sizes), words.distinct.take(words.codes[ranges(starts, sizes)])
    )


def _make_window_extractor(
    window: int, width: int
) -> Callable[[pa.RecordBatch], Columns]:
    def extract_windows(chunk: pa.RecordBatch) -> Columns:
        words = _words(chunk)
        row_indices = words.owners()
        sizes = np.minimum(words.counts(), window)[row_indices]
        widths = np.minimum(sizes, width)
        shingles = np.zeros(len(row_indices), np.uint64)
        for shingle_width in np.unique(widths):
            shingles[widths == shingle_width] = words.run_hashes(shingle_width)[
                widths == shingle_width
            ]
        starts = np.flatnonzero(words.room() >= sizes)
        counts = (sizes - widths + 1)[starts]
        window_shingles = to_list_array(
            sizes_to_bounds(counts), shingles[ranges(starts, counts)].view(np.int64)
        )
        return (
            chunk["item"].take(row_indices[starts]),
            _gather_word_lists(words, starts, sizes[starts]),
            window_shingles,
        )

    return extract_windows


def _broadcast_shingle_filter(shingles: DataFrame) -> Broadcast:
    mask_sql = " | ".join(
        f"shiftleft(1L, int((shingle >> {shift}) & 63))" for shift in _FILTER_SHIFTS
    )
    cell_index = expr(f"shingle & {_FILTER_CELLS - 1}")
    indices, masks = (
        shingles.groupBy(cell_index).agg(bit_or(expr(mask_sql))).toArrow().columns
    )
    cells = np.zeros(_FILTER_CELLS, np.int64)
    cells[indices.to_numpy()] = masks.to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(cells)


def _filter_shingles(
    words: Words, cells: np.ndarray, widths: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word indices and hashes of shingles that pass the Bloom filter, sorted by index."""
    word_indices = [np.zeros(0, np.int64)]
    hashes = [np.zeros(0, np.int64)]
    for width in widths:
        shingles = words.run_hashes(width).view(np.int64)
        masks = cells[shingles & (_FILTER_CELLS - 1)]
        candidates = np.flatnonzero((masks != 0) & (words.room() >= width))
        for shift in _FILTER_SHIFTS:
            candidates = candidates[
                (masks[candidates] >> ((shingles[candidates] >> shift) & 63)) & 1 == 1
            ]
        word_indices.append(candidates)
        hashes.append(shingles[candidates])
    order = np.argsort(np.concatenate(word_indices), kind="stable")
    return np.concatenate(word_indices)[order], np.concatenate(hashes)[order]


def _with_rarest_shingle(
    item_windows: DataFrame, docs: DataFrame, widths: list[int]
) -> DataFrame:
    """Return each distinct window with its rarest ``shingle`` and that shingle's ``offset`` in it.

    Windows containing a shingle that occurs in no document are dropped.
    """
    shingles = item_windows.select(
        "words", posexplode("shingles").alias("offset", "shingle")
    )
    bloom_filter = _broadcast_shingle_filter(shingles)

    def count_shingles(chunk: pa.RecordBatch) -> Columns:
        return np.unique(
            _filter_shingles(_words(chunk), bloom_filter.value, widths)[1],
            return_counts=True,
        )

    partial_counts = map_chunks(
        docs.select("text"), count_shingles, "shingle long, uses long"
    )
    shingle_counts = partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))
    return (
        skew_safe_join(shingles, shingle_counts, "shingle")
        .fillna(0, "uses")
        .groupBy("words")
        .agg(F.min(struct("uses", "shingle", "offset")).alias("rarest"))
        .filter("rarest.uses > 0")
        .select(monotonically_increasing_id().alias("window_id"), "words", "rarest.*")
    )


def _scan_prefix_shingles(
    docs: DataFrame, bloom_filter: Broadcast, widths: list[int], window: int
) -> DataFrame:
    """Return each document's candidate prefix shingles, with the context words to verify them."""

    def scan_chunk(chunk: pa.RecordBatch) -> Columns:
        words = _words(chunk)
        word_indices, shingles = _filter_shingles(words, bloom_filter.value, widths)
        bounds = np.searchsorted(word_indices, words.bounds)
        positions = word_indices - np.repeat(words.bounds[:-1], np.diff(bounds))
        n_before = np.minimum(positions, window - 1)
        n_after = np.minimum(
            np.repeat(words.bounds[1:], np.diff(bounds)) - word_indices, window
        )
        context = _gather_word_lists(words, word_indices - n_before, n_before + n_after)
        field_names = ["shingle", "position", "before", "around"]
        probes = pa.StructArray.from_arrays(
            [shingles, positions, n_before, context], field_names
        )
        return chunk["doc_id"], words.counts(), to_list_array(bounds, probes)

    probe_type = "struct<shingle long, position int, before int, around array<binary>>"
    scanned = map_chunks(
        docs, scan_chunk, f"doc_id long, n_words long, probes array<{probe_type}>"
    )
    return scanned.withColumn("row", monotonically_increasing_id())


def _verify_matches(scanned: DataFrame, windows: DataFrame) -> DataFrame:
    """Return ``row``, ``window_id``, ``start`` and ``end`` for every exact match of a window."""
    return (
        skew_safe_join(
            scanned.select("row", "n_words", inline("probes")),
            windows,
            "shingle",
            "inner",
        )
        .withColumn("start", expr("position - offset"))
        .withColumn("end", expr("start + size(words)"))
        .filter("n_words >= size(words) AND start >= 0 AND end <= n_words")
        .filter("slice(around, greatest(before - offset, 0) + 1, size(words)) = words")
        .select("row", "window_id", "start", "end")
    )


def _merge_hits_into_passages(hits: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent hits. There are at most ten hits per word."""
    doc_window = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hits.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("passage", count_if("opens").over(doc_window))
        .groupBy("row", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row")
        .agg(
            expr("sum(end - start) AS n_hit"),
            expr("sort_array(collect_list(struct(start, end))) AS passages"),
        )
    )
