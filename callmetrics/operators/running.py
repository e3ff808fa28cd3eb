"""Running sums and maxima over groups of any size.

A window function processes a whole group in one task. Here the rows are range-partitioned into
slices of similar size, regardless of group boundaries, and each slice is aggregated independently.
Only a slice's first group can have started earlier, so one carry-over per slice completes the result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit, spark_partition_id, struct

from callmetrics.operators.frames import union_by_name
from callmetrics.sources.scratch import materialize

_SLICE = "_slice"
_CARRIED = "_carried"


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates per group, over all rows up to and including the current row.

    ``sums`` and ``maxima`` map output column names to input columns. ``group_cols`` may be empty.
    Rows are sorted ascending by ``order_cols``; tied rows get the same result and stay in one
    partition, so the ordering should be mostly unique. Nulls count as zero in sums.
    """
    if not group_cols:
        # Spark warns about any unpartitioned window, even one over a single row per slice.
        single_group = df.withColumn("_all", lit(0))
        return with_running_aggregates(
            single_group, ["_all"], order_cols, sums=sums, maxima=maxima
        ).drop("_all")

    sums, maxima = sums or {}, maxima or {}
    input_cols = {**sums, **maxima}
    agg_fns = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}

    # Range boundaries are sampled, so materialize the slices to give both readers the same ones.
    slice_window = Window.partitionBy(_SLICE, *group_cols).orderBy(*order_cols)
    sliced = materialize(
        df.repartitionByRange(*group_cols, *order_cols)
        .withColumn(_SLICE, spark_partition_id())
        .withColumns(
            {
                name: agg_fn(input_cols[name]).over(slice_window)
                for name, agg_fn in agg_fns.items()
            }
        )
    )

    prior_slices = (
        Window.partitionBy(*group_cols)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        agg_fn(name).over(prior_slices).alias(name) for name, agg_fn in agg_fns.items()
    )
    carry_over = (
        sliced.groupBy(_SLICE, *group_cols)
        .agg(
            *(agg_fn(input_cols[name]).alias(name) for name, agg_fn in agg_fns.items())
        )
        .withColumns(
            {
                _CARRIED: struct(*group_cols, *prefix_aggs),
                "_earlier": count("*").over(prior_slices),
            }
        )
        .filter("_earlier > 0")
        .select(_SLICE, _CARRIED)
    )

    def build_carry_sql(name: str) -> str:
        same_group = " AND ".join(f"{key} <=> {_CARRIED}.{key}" for key in group_cols)
        return f"IF({same_group}, {_CARRIED}.{name}, NULL)"

    # At most one row per slice, so the broadcast is bounded by the number of shuffle partitions.
    return sliced.join(broadcast(carry_over), _SLICE, "left").selectExpr(
        *df.columns,
        *(
            f"coalesce({name}, 0) + coalesce({build_carry_sql(name)}, 0) AS {name}"
            for name in sums
        ),
        *(f"greatest({name}, {build_carry_sql(name)}) AS {name}" for name in maxima),
    )


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number per group as ``name``. ``order_cols`` must be unique per group."""
    return with_running_aggregates(
        df.withColumn("_one", lit(1)), group_cols, order_cols, sums={name: "_one"}
    ).drop("_one")


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    join_keys: Sequence[str],
    *,
    probe_order: tuple[str, str],
    event_order: tuple[str, str],
    name: str,
) -> DataFrame:
    """Attach to each probe the latest matching event at or before its time, as the struct ``name``.

    Each order is a time column and an id column that is unique on its side; ties between events go
    to the highest id. Nulls never match. Both sides are unioned and sorted, avoiding a range join.
    """
    payload_cols = [
        column for column in events.columns if column not in (*join_keys, *event_order)
    ]
    sort_cols = ["_at", "_is_probe", "_id"]

    def build_sort_exprs(order_cols: tuple[str, str], is_probe: bool) -> list[str]:
        time_col, id_col = order_cols
        return [
            f"{value} AS {key}"
            for value, key in zip((time_col, is_probe, id_col), sort_cols)
        ]

    timeline = union_by_name(
        probes.selectExpr("*", *build_sort_exprs(probe_order, True)),
        events.dropna(subset=[*join_keys, event_order[0]])
        .withColumn("_event", struct(*event_order, *payload_cols))
        .selectExpr(*join_keys, *build_sort_exprs(event_order, False), "_event"),
    )
    matched = with_running_aggregates(
        timeline, join_keys, sort_cols, maxima={name: "_event"}
    )
    return matched.filter("_is_probe").select(*probes.columns, name)
