"""Bin packing of document pieces into as few training sequences as possible.

Uses a grouping genetic algorithm, whose genes are whole bins; see Falkenauer, "A Hybrid Grouping
Genetic Algorithm for Bin Packing" (1996). Pieces are hash-partitioned into fixed-size shards, so
every shard has the corpus's length distribution and the work per task does not grow with the
corpus. Several islands, each a separate Spark group, evolve packings of the same shard. After every
epoch, a shuffle migrates each island's best packing to the next island.
"""

from bisect import bisect_left, insort
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from callmetrics.operators.frames import union_by_name
from callmetrics.sources.scratch import Workspace, materialize, workspace


class GeneticSearchConfig(NamedTuple):
    """Search parameters. Time per piece scales with every count except ``shard_pieces``."""

    shard_pieces: int = 5000
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children_per_epoch: int = 16
    seed: int = 0


class Packing(NamedTuple):
    bins: np.ndarray  # bin index of each piece
    loads: np.ndarray  # total length in each bin

    def cost(self) -> tuple[int, int]:
        """Rank by fewest bins, then by most uneven loads, as a near-empty bin may be eliminated."""
        return len(self.loads), -int(self.loads @ self.loads)


# An individual passed to the next epoch. One row per island also holds the shard's piece lengths.
_INDIVIDUAL_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "island": pa.int32(),
        "lengths": pa.list_(pa.int32()),
        "bins": pa.list_(pa.int32()),
        "cost": pa.list_(pa.int64()),
        "emptiest": pa.int32(),
    }
)

_CROSSOVER_BINS = 6
_MUTATION_BINS = 3

# Displaced pieces are reinserted longest first, roughly longest first, or in near-random order.
# Only the last can separate two long pieces that fit together but belong in different bins.
_ORDER_NOISE_LEVELS = (0.0, 0.1, 1.0)


class Island:
    """Genetic operators for the pieces of one shard."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._dice = rng

    def founders(self, count: int) -> list[Packing]:
        """Build the initial population by best-fit decreasing with increasing sort-order noise."""
        return [
            self._best_fit(np.full(len(self._lengths), -1), 0.02 * i)
            for i in range(count)
        ]

    def evolve(
        self, population: list[Packing], size: int, num_children: int
    ) -> list[Packing]:
        """Breed ``num_children`` and return the best ``size`` distinct packings, best first."""
        for _ in range(num_children):
            population = _select_fittest(population, size)
            first, second = np.sort(
                self._dice.choice(len(population), 2, len(population) < 2)
            )
            population.append(self.child(population[first], population[second]))
        return _select_fittest(population, size)

    def child(self, receiver: Packing, donor: Packing) -> Packing:
        """Inject some of the donor's well-filled bins, mutate, and reinsert the displaced pieces.

        Crossover favours donor bins whose pieces are in underfilled bins of the receiver.
        """
        slack = self._capacity - receiver.loads
        well_filled = donor.loads >= np.median(donor.loads)
        weights = np.bincount(donor.bins, slack[receiver.bins] + 1) * well_filled
        is_injected = self._draw(weights, _CROSSOVER_BINS)[donor.bins]

        is_emptied = self._draw(slack, _MUTATION_BINS)
        is_emptied[receiver.bins[is_injected]] = True
        bins = np.where(is_emptied[receiver.bins], -1, receiver.bins)
        bins[is_injected] = len(receiver.loads) + donor.bins[is_injected]
        return self._best_fit(bins, noise=self._dice.choice(_ORDER_NOISE_LEVELS))

    def packing(self, bins: np.ndarray) -> Packing:
        return Packing(bins, np.bincount(bins, self._lengths).astype(np.int64))

    def _draw(self, weights: np.ndarray, max_count: int) -> np.ndarray:
        """Return a mask of 1 to ``max_count`` indices sampled by weight, excluding zero weights."""
        keys = weights / self._dice.exponential(size=len(weights))
        mask = np.zeros(len(weights), bool)
        mask[np.argsort(-keys)[: self._dice.integers(max_count) + 1]] = True
        return mask & (weights > 0)

    def _best_fit(self, bins: np.ndarray, noise: float) -> Packing:
        """Assign each piece whose bin is -1, roughly longest first, to the fullest bin it fits."""
        is_assigned = bins >= 0
        pending = np.flatnonzero(bins < 0)
        jitter = self._dice.lognormal(0, noise, len(pending))
        pending = pending[np.argsort(-self._lengths[pending] * jitter, kind="stable")]
        loads = np.bincount(bins[is_assigned], self._lengths[is_assigned]).astype(
            np.int64
        )
        bins[is_assigned] = (np.cumsum(loads > 0) - 1)[bins[is_assigned]]

        # Encode each non-full bin as the integer slack * base + index, so plain bisection works.
        slack = self._capacity - loads[loads > 0]
        base = len(bins)
        num_bins, assignments = len(slack), []
        slots = np.sort((slack * base + np.arange(num_bins))[slack > 0]).tolist()
        for required in (self._lengths[pending] * base).tolist():
            index = bisect_left(slots, required)
            if index < len(slots):
                slot = slots.pop(index) - required
            else:
                slot = self._capacity * base + num_bins - required
                num_bins += 1
            assignments.append(slot % base)
            if slot >= base:
                insort(slots, slot)
        bins[pending] = assignments
        return self.packing(bins)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    config: GeneticSearchConfig = GeneticSearchConfig(),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    ``pieces`` must have a ``length`` from 1 to ``capacity``; a null or out-of-range length raises
    an error. Other columns pass through, but existing ``sequence_id`` and ``offset`` columns are
    replaced. Rows are deduplicated, and empty input gives empty output. Ties between equal-cost
    packings are broken by bin index, so the result is deterministic for a given seed and
    partitioning.

    A full-length piece forms its own sequence. The emptiest bin of every shard is unpacked and
    their pieces are repacked together in another pass, so sharding wastes almost no space.
    """
    columns = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    fits = col("length").between(1, capacity)
    length = when(fits, col("length")).otherwise(
        raise_error(f"no length of 1 to {capacity}")
    )
    with workspace(pieces.sparkSession) as scratch:
        items = scratch.store(
            pieces.select(*columns)
            .distinct()
            .sortWithinPartitions(xxhash64(*columns))
            .select(
                monotonically_increasing_id().alias("item"),
                length.cast("int").alias("length"),
                struct(*columns).alias("given"),
            )
        )
        full_items = items.where(f"length = {capacity}")
        assignments = [
            full_items.selectExpr("item", "item AS sequence_id", "0L AS offset")
        ]
        pending, num_shards = items.where(f"length < {capacity}").drop("given"), float(
            "inf"
        )
        while num_shards > 1 and (count := pending.count()):
            prev_num_shards, num_shards = num_shards, -(-count // config.shard_pieces)
            packed = scratch.store(
                _pack_shards(scratch, pending, num_shards, capacity, config)
            )
            needs_repack = col("in_emptiest") & lit(1 < num_shards < prev_num_shards)
            assignments.append(
                packed.where(~needs_repack).select("item", "sequence_id", "offset")
            )
            pending = packed.where(needs_repack).select("item", "length")
        result = items.join(union_by_name(*assignments), "item").select(
            "given.*", "sequence_id", "offset"
        )
        return materialize(result)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` and the piece ``offsets`` for each ``sequence_id``."""
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets"))
    )


def _pack_shards(
    scratch: Workspace,
    items: DataFrame,
    num_shards: int,
    capacity: int,
    config: GeneticSearchConfig,
) -> DataFrame:
    """Place each item using its shard's best packing. A sequence's id is its lowest item id."""
    sharded = scratch.store(
        items.groupBy(pmod(xxhash64("item"), lit(num_shards)).alias("shard")).agg(
            sort_array(collect_list(struct("item", "length"))).alias("items")
        )
    )
    individuals = sharded.selectExpr(
        "shard",
        f"explode(sequence(0, {config.islands - 1})) AS island",
        "items.length AS lengths",
        "CAST(NULL AS array<int>) AS bins",
    )
    # The rows are few and small but expensive to process, so Spark must not coalesce partitions.
    num_partitions = min(
        num_shards * config.islands,
        4 * items.sparkSession.sparkContext.defaultParallelism,
    )
    for epoch in range(config.epochs):
        islands = individuals.repartition(num_partitions, "shard", "island").groupBy(
            "shard", "island"
        )
        run_epoch = _make_epoch_runner(epoch, capacity, config)
        individuals = islands.applyInArrow(
            run_epoch, from_arrow_schema(_INDIVIDUAL_SCHEMA)
        )

    best = individuals.groupBy("shard").agg(
        expr("min(struct(cost, bins, emptiest)) AS best")
    )
    bin_window = Window.partitionBy("shard", "bins").orderBy("item")
    return (
        sharded.join(best, "shard")
        .selectExpr("shard", "best.emptiest", "inline(arrays_zip(items, best.bins))")
        .selectExpr("shard", "bins", "items.*", "bins = emptiest AS in_emptiest")
        .withColumn("sequence_id", F.min("item").over(bin_window))
        .withColumn("offset", F.sum("length").over(bin_window) - col("length"))
    )


def _make_epoch_runner(
    epoch: int, capacity: int, config: GeneticSearchConfig
) -> Callable[[pa.Table], pa.Table]:
    """Build the UDF for one island's epoch. It is deterministic, so task retries are safe."""

    def run_epoch(rows: pa.Table) -> pa.Table:
        shard = rows["shard"][0].as_py()
        island_id = rows["island"][0].as_py()
        lengths = rows["lengths"].drop_null()[0].values.to_numpy()
        rng = np.random.default_rng([config.seed, shard, island_id, epoch])
        island = Island(lengths, capacity, rng)
        existing = [
            island.packing(bins.values.to_numpy()) for bins in rows["bins"].drop_null()
        ]
        population = island.evolve(
            existing or island.founders(config.population),
            config.population,
            config.children_per_epoch,
        )

        def to_row(
            packing: Packing,
            target_island: int,
            shard_lengths: np.ndarray | None = None,
        ) -> dict:
            values = (
                shard,
                target_island,
                shard_lengths,
                packing.bins,
                packing.cost(),
                packing.loads.argmin(),
            )
            return dict(zip(_INDIVIDUAL_SCHEMA.names, values))

        elite, *others = population
        local_rows = [
            to_row(elite, island_id, lengths),
            *(to_row(other, island_id) for other in others),
        ]
        migrant_row = to_row(elite, (island_id + 1) % config.islands)
        return pa.Table.from_pylist([*local_rows, migrant_row], _INDIVIDUAL_SCHEMA)

    return run_epoch


def _select_fittest(population: list[Packing], size: int) -> list[Packing]:
    by_cost = {p.cost(): p for p in sorted(population, key=lambda p: p.bins.tobytes())}
    return [by_cost[cost] for cost in sorted(by_cost)[:size]]
