"""Fill-in-the-middle (FIM) transformation for training left-to-right models to infill text.

Each text is split into prefix, middle and suffix, and the middle is moved to the end; see Bavarian
et al., "Efficient Training of Language Models to Fill in the Middle" (2022). All random choices
derive from a hash of the seed and the document id, so task retries are deterministic.
"""

from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    lit,
    sha2,
    substring,
    substring_index,
    when,
)

from callmetrics.llm.texts import (
    Columns,
    unflatten_bytes,
    flatten_bytes,
    select_id_and_text,
    map_chunks,
)
from callmetrics.llm.unit_marks import UNITS, UnitMarks, to_uint64_words

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"


class Sentinels(NamedTuple):
    """Sentinel tokens that mark the start of the prefix, suffix and middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def are_unmistakable(self) -> bool:
        """Check that no sentinel contains another or can form accidentally at a text boundary."""
        is_nested = any(a in b for a, b in permutations(self, 2))
        tail_pairs = (
            (a[i:], b) for a, b in product(self, repeat=2) for i in range(1, len(a))
        )
        return not is_nested and not any(b.startswith(tail) for tail, b in tail_pairs)


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    percent: int = 90,
    suffix_first_percent: int = 20,
    unit: str = "token",
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply FIM to about ``percent`` percent of the texts, splitting only at unit boundaries.

    Returns ``doc_id``, ``n_units``, ``form``, ``prefix_chars`` and ``middle_chars`` (in code
    points; null if plain) and ``output``. The form is ``psm`` (prefix, suffix, middle, each
    preceded by its sentinel), ``spm`` (suffix first) or ``plain`` (unchanged). Any part may be
    empty, and equal split points give an empty middle. ``unit`` is ``character``, ``token`` or
    ``line``.

    Null text is treated as empty. A text stays plain if it is empty, contains a sentinel or has a
    null id. Rows are processed independently without a shuffle, so duplicate rows give identical
    results and empty input gives empty output. Texts of any length are processed whole, and other
    columns are ignored.
    """
    if unit not in UNITS:
        raise ValueError(f"the unit must be one of {', '.join(UNITS)}")
    if not sentinels.are_unmistakable():
        raise ValueError("sentinels must not overlap themselves or each other")

    def extract_hash_int(index: int) -> Column:
        return conv(substring("dice", 8 * index + 1, 8), 16, 10).cast("long")

    is_selected = (col("text") != "") & (extract_hash_int(2) % 100 < percent)
    for sentinel in sentinels:
        is_selected &= ~col("text").contains(sentinel)
    fim_form = when(
        extract_hash_int(3) % 100 < suffix_first_percent, SUFFIX_FIRST
    ).otherwise(PREFIX_FIRST)
    docs_with_splits = (
        select_id_and_text(docs)
        .withColumn("dice", sha2(concat(lit(f"{seed}:"), "doc_id"), 256))
        .select(
            "doc_id",
            "text",
            when(is_selected, fim_form).otherwise(PLAIN).alias("form"),
            *(
                coalesce(extract_hash_int(index), lit(0)).alias(f"cut{index}")
                for index in (0, 1)
            ),
        )
    )

    schema = (
        "doc_id long, form string, n_units long, prefix_chars long, middle_chars long,"
        " prefix binary, middle binary, suffix binary"
    )
    is_fim = col("form") != PLAIN
    return map_chunks(
        docs_with_splits, lambda chunk: _split_chunk(chunk, unit), schema
    ).select(
        "doc_id",
        "n_units",
        "form",
        *(
            when(is_fim, col(name)).alias(name)
            for name in ("prefix_chars", "middle_chars")
        ),
        _format_fim_output(sentinels).alias("output"),
    )


def restore_text(sentinels: Sentinels = Sentinels()) -> Column:
    """Reconstruct the original text using only the ``output`` and ``form`` columns."""

    def extract_between(start_sentinel: str, end_sentinel: str) -> Column:
        return substring_index(
            substring_index(prefix_and_suffix, start_sentinel, -1), end_sentinel, 1
        )

    prefix_and_suffix = substring_index("output", sentinels.middle, 1)
    restored = concat(
        extract_between(sentinels.prefix, sentinels.suffix),
        substring_index("output", sentinels.middle, -1),
        extract_between(sentinels.suffix, sentinels.prefix),
    )
    return when(col("form") == PLAIN, col("output")).otherwise(restored)


def _split_chunk(chunk: pa.RecordBatch, unit: str) -> Columns:
    data, bounds = flatten_bytes(chunk["text"])
    words = to_uint64_words(data)
    unit_marks = UnitMarks(words, bounds, unit)
    char_marks = UnitMarks(words, bounds, "character")
    unit_offsets = unit_marks.rank(bounds)
    unit_counts = np.diff(unit_offsets)
    split_points = np.sort(
        [chunk[name].to_numpy() % (unit_counts + 1) for name in ("cut0", "cut1")],
        axis=0,
    )
    starts = np.vstack(
        [bounds[:-1], unit_marks.select(unit_offsets[:-1] + split_points)]
    )
    parts = unflatten_bytes(data, np.append(starts.T, len(data)))
    return (
        chunk["doc_id"],
        chunk["form"],
        unit_counts,
        *np.diff(char_marks.rank(starts), axis=0),
        *(parts.take(np.arange(part_index, len(parts), 3)) for part_index in range(3)),
    )


def _format_fim_output(sentinels: Sentinels) -> Column:
    parts = {name: col(name).cast("string") for name in ("prefix", "middle", "suffix")}

    def concat_with_sentinels(*names: str) -> Column:
        return concat(
            *(concat(lit(getattr(sentinels, name)), parts[name]) for name in names)
        )

    return (
        when(
            col("form") == PREFIX_FIRST,
            concat_with_sentinels("prefix", "suffix", "middle"),
        )
        .when(
            col("form") == SUFFIX_FIRST,
            concat_with_sentinels("suffix", "prefix", "middle"),
        )
        .otherwise(concat(*parts.values()))
    )
