"""Set similarity self-join that uses prefix filtering to avoid an all-pairs comparison.

Each set's elements are ordered from least to most frequent. Two sets that meet the threshold must
share an element in their prefixes, so only prefixes are joined and very frequent elements rarely
generate candidates. See Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection" (2008). The filter has no false negatives, and no set is collected into a single row.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, negative

from callmetrics.operators.joins import skew_safe_join
from callmetrics.operators.running import with_row_number
from callmetrics.sources.scratch import materialize


def find_similar_sets(
    memberships: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets whose Jaccard similarity is at least ``threshold``.

    ``memberships`` has non-null ``set_id`` and ``element`` columns and may contain duplicates. The
    result has ``set_a`` < ``set_b``, the intersection size ``shared`` and the ``similarity``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    ranked_elements = materialize(
        _order_elements_by_frequency(materialize(memberships.distinct()), min_size)
    )
    candidates = _candidates(ranked_elements, threshold)

    # Verify each candidate pair by looking up the smaller set's elements in the larger set.
    elements = ranked_elements.select("set_id", "element")
    probes = skew_safe_join(
        candidates, elements.toDF("small", "element"), "small", "inner"
    )
    return (
        skew_safe_join(
            probes, elements.toDF("large", "element"), ["large", "element"], "left_semi"
        )
        .groupBy("small", "large", "sizes")
        .agg(count("*").alias("shared"))
        .filter(_jaccard_threshold_sql("shared", "sizes", threshold))
        .selectExpr(
            "least(small, large) AS set_a",
            "greatest(small, large) AS set_b",
            "shared",
            "shared / (sizes - shared) AS similarity",
        )
    )


def _jaccard_threshold_sql(overlap: str, size_sum: str, threshold: Fraction) -> str:
    """Build SQL for ``overlap / (size_sum - overlap) >= threshold`` using integer arithmetic."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"({overlap}) * {numerator + denominator} >= ({size_sum}) * {numerator}"


def _order_elements_by_frequency(memberships: DataFrame, min_size: int) -> DataFrame:
    """Rank each set's elements by frequency, dropping elements that occur in only one set.

    Adds the set's ``size`` and ``left``, the suffix length from this element in rarest-first order.
    """
    set_sizes = (
        memberships.groupBy("set_id")
        .agg(count("*").alias("size"))
        .filter(f"size >= {min_size}")
    )
    element_rarity = memberships.groupBy("element").agg(
        negative(count("*")).alias("rarity")
    )
    shared_elements = skew_safe_join(
        memberships, element_rarity.filter("rarity < -1"), "element", "inner"
    )
    elements_with_size = skew_safe_join(shared_elements, set_sizes, "set_id", "inner")
    return with_row_number(
        elements_with_size, ["set_id"], ["rarity", "element"], "left"
    )


def _candidates(ranked_elements: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the candidate pairs that pass the prefix and positional filters."""
    numerator, denominator = threshold.as_integer_ratio()
    small_prefixes = ranked_elements.filter(
        _jaccard_threshold_sql("left", "2 * size", threshold)
    ).selectExpr(
        "element", "set_id AS small", "size AS small_size", "left AS small_left"
    )
    large_prefixes = ranked_elements.filter(
        f"left * {denominator} >= size * {numerator}"
    ).selectExpr(
        "element", "set_id AS large", "size AS large_size", "left AS large_left"
    )
    return (
        small_prefixes.join(large_prefixes, "element")
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(
            _jaccard_threshold_sql(
                "least(small_left, large_left)", "small_size + large_size", threshold
            )
        )
        .selectExpr("small", "large", "small_size + large_size AS sizes")
        .distinct()
    )
