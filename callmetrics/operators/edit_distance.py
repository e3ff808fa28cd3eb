"""Edit-distance similarity self-join that avoids comparing all pairs of strings.

If the shorter string of a pair within k edits is split into k + 1 segments, at least one segment
appears unchanged in the other string at nearly the same position; see Li, Deng, Wang and Feng,
"Pass-Join" (2011). Strings therefore only need to be compared within buckets that share a segment.

A very common segment, such as an email domain, would still produce a quadratic number of pairs.
Removing an unchanged segment from both strings preserves their distance, so oversized buckets are
split recursively on the remaining characters until all buckets are small.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, levenshtein

from callmetrics.operators.frames import union_by_name
from callmetrics.operators.joins import skew_safe_join
from callmetrics.sources.scratch import materialize, workspace

# Maximum comparisons per string for a bucket to be compared directly. The limit is higher for long
# strings, since they would need more rounds of splitting.
_COMPARISONS = "16 + size * size div 8"


def find_pairs_within_distance(values_df: DataFrame, max_edits: int) -> DataFrame:
    """Return ``src``, ``dst`` and ``distance`` once per same-``scope`` pair within ``max_edits``.

    ``values_df`` must be materialized and have a unique ``node`` for each distinct ``scope`` and
    ``value``. An edit inserts, deletes or replaces one code point.
    """
    with workspace(values_df.sparkSession) as scratch:
        entries, pair_dfs = _expand_by_length_gap(values_df, max_edits), []
        while True:
            entries = scratch.store(
                _filter_shared_buckets(entries, max_edits), replacing=entries
            )
            matches = compared(entries.filter("NOT crowded")).filter(
                _within_distance_sql(max_edits, "rest", "other")
            )
            ordered_pairs = matches.selectExpr(
                "least(node, partner) AS src", "greatest(node, partner) AS dst"
            )
            pair_dfs.append(scratch.store(ordered_pairs))
            if entries.filter("crowded").isEmpty():
                break
            entries = scratch.store(
                _split_into_segments(entries.filter("crowded"), max_edits),
                replacing=entries,
            )

        pairs = union_by_name(*pair_dfs).distinct()
        for endpoint in ("src", "dst"):
            full_values = values_df.selectExpr(
                f"node AS {endpoint}", f"value AS {endpoint}_value"
            )
            pairs = skew_safe_join(pairs, full_values, endpoint, "inner")
        distance = levenshtein("src_value", "dst_value", max_edits).alias("distance")
        return materialize(pairs.select("src", "dst", distance)).filter("distance >= 0")


def compared(entries: DataFrame) -> DataFrame:
    """Join each bucket's shorter strings to its longer ones. One side of each bucket is small."""
    longer = entries.filter("longer").selectExpr(
        "bucket", "node AS partner", "rest AS other"
    )
    return entries.filter("NOT longer").join(longer, "bucket").filter("node != partner")


def _within_distance_sql(max_edits: int, left_col: str, right_col: str) -> str:
    return f"levenshtein({left_col}, {right_col}, {max_edits}) >= 0"


def _expand_by_length_gap(values_df: DataFrame, max_edits: int) -> DataFrame:
    """Emit each string once as the shorter side, and once as ``longer`` per length ``gap``."""
    stack_args = ", ".join(
        ["false, 0", *(f"true, {gap}" for gap in range(max_edits + 1))]
    )
    return values_df.selectExpr(
        "*", f"stack({max_edits + 2}, {stack_args}) AS (longer, gap)"
    ).selectExpr(
        "xxhash64(scope, length(value) - gap) AS bucket",
        "node",
        "value AS rest",
        "longer",
        "gap",
    )


def _filter_shared_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Keep buckets with candidate pairs, adding ``size`` (the shorter length) and ``crowded``."""
    buckets = (
        entries.groupBy("bucket")
        .agg(
            expr("double(count_if(longer)) * count_if(NOT longer) / count(*) AS load"),
            expr("min(node) != max(node) AS mixed"),
        )
        .filter("mixed AND load > 0")
    )
    return (
        skew_safe_join(entries, buckets, "bucket", "inner")
        .withColumn("size", expr("bigint(length(rest) - gap)"))
        .withColumn("crowded", expr(f"load > {_COMPARISONS} AND size > {max_edits}"))
        .drop("load", "mixed")
    )


def _split_into_segments(entries: DataFrame, max_edits: int) -> DataFrame:
    """Remove each candidate segment from a string's ``rest`` and hash it into the bucket key.

    At least one unchanged segment has no more edits than segments before it, and likewise after
    it. This bounds how far it can have shifted in the longer string.
    """
    segments_after = f"({max_edits} - segment)"
    shifts_sql = f"sequence(greatest(-segment, gap - {segments_after}), least(segment, gap + {segments_after}))"
    return (
        entries.selectExpr("*", f"explode(sequence(0, {max_edits})) AS segment")
        .selectExpr("*", f"explode(IF(longer, {shifts_sql}, array(0))) AS shift")
        .selectExpr(
            "*",
            f"int(segment * size div {max_edits + 1}) + shift AS start",
            f"int((segment + 1) * size div {max_edits + 1}) + shift AS stop",
        )
        .selectExpr(
            "xxhash64(bucket, segment, substr(rest, start + 1, stop - start)) AS bucket",
            "node",
            "left(rest, start) || substr(rest, stop + 1) AS rest",
            "longer",
            "gap",
        )
    )
