"""Compare the generic operators with brute-force results on skewed, multi-partition data."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from math import ceil

import pytest

from callmetrics.operators.claims import find_losing_claimants
from callmetrics.operators.frames import repeat_rows
from callmetrics.operators.intervals import count_points_in_intervals, compute_occupancy
from callmetrics.operators.joins import with_existence_flags, bloom_prefilter
from callmetrics.operators.kmeans import fit_kmeans
from callmetrics.operators.outliers import with_tail_scores
from callmetrics.operators.ranking import (
    quantile,
    with_cumulative_counts,
    with_global_ranks,
)
from callmetrics.operators.running import (
    as_of_join,
    with_row_number,
    with_running_aggregates,
)
from callmetrics.operators.sessions import sessionize
from callmetrics.operators.similarity import find_similar_sets
from tests.support.compare import assert_same_rows, frame, to_tuples
from tests.support.exports import offset_timestamp


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


def generate_skewed_key(rng: random.Random) -> int | None:
    return rng.choice([5, 5, 5, 5, 5, 5, None, 1, 9, rng.randrange(30)])


@pytest.mark.parametrize("partitions", [1, 16])
def test_running_aggregates_carry_across_partitions(spread, dice, partitions):
    spread.conf.set("spark.sql.shuffle.partitions", partitions)
    rows = [
        (
            generate_skewed_key(dice),
            dice.randrange(150),
            dice.choice([None, dice.randint(-99, 99)]),
        )
        for _ in range(500)
    ]
    df = frame(spread, "k int, t int, v int", rows)

    def compute_running_sum_and_max(key, time):
        values = [v for k, t, v in rows if k == key and t <= time and v is not None]
        return sum(values), max(values, default=None)

    result_df = with_running_aggregates(
        df, ["k"], ["t"], sums={"total": "v"}, maxima={"peak": "v"}
    )
    assert_same_rows(
        result_df, [(k, t, v, *compute_running_sum_and_max(k, t)) for k, t, v in rows]
    )


@pytest.mark.parametrize("pieces", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(spread, dice, pieces):
    values = dice.sample(range(-(2**40), 2**40), 300)
    df = frame(spread, "v bigint", [(v,) for v in values]).repartition(pieces)
    assert_same_rows(
        with_row_number(df, [], ["v"], "n"), zip(sorted(values), range(1, 301))
    )


def test_as_of_join_matches_latest_event_at_or_before_probe(spread, dice):
    def generate_rows():
        return [
            (generate_skewed_key(dice), dice.choice([None, *range(40)]), n)
            for n in range(150)
        ]

    probes, events = generate_rows(), generate_rows()

    def find_latest_event(key, time):
        key_events = [
            (t, n) for k, t, n in events if None not in (k, t, time) and k == key
        ]
        return max(((t, n) for t, n in key_events if t <= time), default=(None, None))[
            1
        ]

    joined_df = as_of_join(
        frame(spread, "k int, asked int, probe int", probes),
        frame(spread, "k int, happened int, event int", events),
        ["k"],
        probe_order=("asked", "probe"),
        event_order=("happened", "event"),
        name="found",
    )
    expected = [(n, find_latest_event(k, t)) for k, t, n in probes]
    assert_same_rows(joined_df.select("probe", "found.event"), expected)


def test_ties_share_a_rank(spread, dice):
    rows = [(generate_skewed_key(dice) or 0, dice.randrange(50)) for _ in range(200)]
    ranked_df = with_global_ranks(
        frame(spread, "a int, b int", rows), {"by_a": "a", "by_b": "b"}
    )
    expected = [
        (a, b, 1 + sum(x > a for x, _ in rows), 1 + sum(y > b for _, y in rows))
        for a, b in rows
    ]
    assert_same_rows(ranked_df, expected)


def test_quantiles_are_exact(spread, dice):
    rows = [(generate_skewed_key(dice), dice.randrange(60)) for _ in range(300)]
    histogram_df = frame(
        spread, "k int, v int, n bigint", [(*r, n) for r, n in Counter(rows).items()]
    )
    probabilities = [Fraction(1, 2), Fraction(9, 10), Fraction(1)]
    cumulative_df = with_cumulative_counts(histogram_df, "k", "v", "n")
    quantiles_df = cumulative_df.groupBy("k").agg(
        *(quantile("v", q) for q in probabilities)
    )
    groups = {key: sorted(v for k, v in rows if k == key) for key, _ in rows}
    expected = [
        (k, *(vs[ceil(q * len(vs)) - 1] for q in probabilities))
        for k, vs in groups.items()
    ]
    assert_same_rows(quantiles_df, expected)


def test_occupancy_counts_distinct_occupants(spread, dice):
    starts = [dice.randrange(80) for _ in range(200)]
    intervals = [
        (
            generate_skewed_key(dice) or 0,
            dice.randrange(40),
            s,
            dice.choice([None, *range(s - 1, s + 20)]),
        )
        for s in starts
    ]
    df = frame(spread, "k int, who int, came int, went int", intervals)
    occupancy = to_tuples(
        compute_occupancy(df, ["k"], "who", "came", "went").select("k", "at", "load")
    )
    for key in {interval[0] for interval in intervals}:
        for now in range(101):
            started = [
                (occupant, end)
                for k, occupant, start, end in intervals
                if k == key and start <= now
            ]
            active_occupants = {
                occupant for occupant, end in started if end is None or now < end
            }
            change_points = [
                (t, count) for k, t, count in occupancy if k == key and t <= now
            ]
            assert max(change_points, default=(0, 0))[1] == len(active_occupants)


def test_interval_bounds_are_inclusive(spread, dice):
    intervals = [
        (generate_skewed_key(dice), n, dice.randrange(30), dice.randrange(30))
        for n in range(80)
    ]
    points = [(generate_skewed_key(dice), n, dice.randrange(30)) for n in range(300)]
    counts_df = count_points_in_intervals(
        frame(spread, "k int, id int, start int, end int", intervals),
        frame(spread, "k int, id int, at int", points),
        ["k"],
    )
    expected = [
        (key, n, sum(k == key and start <= t <= end for k, _, t in points))
        for key, n, start, end in intervals
    ]
    assert_same_rows(counts_df, expected)


def test_gap_equal_to_timeout_continues_session(spread):
    expected_sessions = {
        offset_timestamp(1): 1,
        offset_timestamp(31): 1,
        offset_timestamp(61): 1,
        offset_timestamp(91, seconds=0.000001): 2,
        offset_timestamp(days=3): 3,
    }
    events_df = frame(
        spread, "k int, t timestamp_ntz", [(1, time) for time in expected_sessions]
    )
    assert (
        dict(to_tuples(sessionize(events_df, "k", "t", 1800).select("t", "session_no")))
        == expected_sessions
    )


def test_rows_are_repeated_across_block_boundaries(spread):
    counts = [(1,), (3,), (4,), (5,), (13,)]
    repeated_df = repeat_rows(frame(spread, "n bigint", counts), "n", block=4)
    assert_same_rows(repeated_df, [(n,) for (n,) in counts for _ in range(n)])


def test_existence_flags_do_not_fan_out_rows(spread):
    df = frame(spread, "k int", [(1,), (1,), (2,), (None,)])
    lookup_df = frame(spread, "k int", [(1,), (1,), (3,), (None,)])
    expected = [(1, True), (1, True), (2, False), (None, False)]
    assert_same_rows(with_existence_flags(df, held=lookup_df), expected)


def test_losing_claimant_does_not_block_later_claimants(spread, dice):
    conflict_chain = {n: {n, n + 1} for n in range(15)}
    keys_by_claimant = conflict_chain | {
        n: set(dice.sample(range(100, 160), 2)) for n in range(15, 60)
    }
    claimed_keys, losers = set(), []
    for claimant, keys in keys_by_claimant.items():
        if keys & claimed_keys:
            losers.append(("a", claimant))
        else:
            claimed_keys |= keys
    claims = [
        ("a", claimant, key)
        for claimant, keys in keys_by_claimant.items()
        for key in keys
    ]
    df = frame(spread, "queue string, claimant int, key int", [*claims, ("b", 1, 1)])
    assert losers[:3] == [("a", 1), ("a", 3), ("a", 5)]
    assert_same_rows(find_losing_claimants(df), losers)


def test_bloom_prefilter_has_no_false_negatives_few_false_positives_and_no_shuffle(
    spread,
):
    df = spread.range(300_000).selectExpr("nullif(id, 30) AS k")
    keys_df = df.filter("k % 3 = 0 OR k IS NULL")
    filtered_df = bloom_prefilter(df, keys_df)
    assert keys_df.exceptAll(filtered_df).isEmpty() and filtered_df.count() < 101_000
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.partition("BroadcastExchange")[0]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 10), Fraction(1)])
def test_similar_sets_match_brute_force_jaccard(spread, dice, threshold):
    element_pools = [range(start, start + 8) for start in range(0, 30, 6)]
    sets = {
        n: {0, *dice.sample(element_pools[n % 5], dice.randint(1, 7))}
        for n in range(90)
    }
    sets |= {n + 100: sets[n] | {1000 + n} for n in range(20)}
    memberships = [(n, element) for n, elements in sets.items() for element in elements]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if min(len(x), len(y)) >= 3 and Fraction(len(x & y), len(x | y)) >= threshold
    ]
    df = frame(spread, "set_id bigint, element bigint", memberships + memberships[:50])
    assert expected
    assert_same_rows(find_similar_sets(df, threshold, min_size=3), expected)


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_kmeans_cluster_count_is_min_of_k_and_distinct_points(spark, distinct):
    values = [0.0] * 50 + [1e-6, 2e-6, 3e-6, 4e-6, 1e6][: distinct - 1]
    points_df = frame(spark, "x double", [(value,) for value in values])
    clusters_by_value = defaultdict(set)
    for value, cluster in to_tuples(
        points_df.select("x", fit_kmeans(points_df, ["x"], 5))
    ):
        clusters_by_value[value].add(cluster)
    assert all(len(cluster_ids) == 1 for cluster_ids in clusters_by_value.values())
    assert set().union(*clusters_by_value.values()) == set(range(min(distinct, 5)))


def test_tail_scores_identify_most_anomalous_feature(spark):
    df = frame(spark, "a bigint, b bigint", [(0, 0)] * 5 + [(0, 9)] * 4 + [(2**62, 9)])
    scores = {row[:2]: row[2:] for row in to_tuples(with_tail_scores(df, ["a", "b"]))}
    assert scores[0, 0] == (0, None)
    assert scores[0, 9] == (pytest.approx(0.693147), "b")
    assert scores[2**62, 9] == (pytest.approx(2.995732), "a")
