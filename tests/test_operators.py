"""Compare operators against brute-force references on random data with ties and a hot key."""

import random
import statistics
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tallyhouse.operators import ordered, temporal
from tallyhouse.operators.constraints import ForeignKey, delete_cascading
from tallyhouse.operators.dominance import count_dominating
from tallyhouse.operators.graphs import (
    compute_hitting_probabilities,
    connected_components,
)
from tallyhouse.operators.joins import salted_lookup_join
from tests.support import to_multiset, create_df

KEYS = [1] * 6 + [2, 3, None]
EPOCH = datetime(1970, 1, 1)


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


def random_boundary_time(rng: random.Random) -> datetime:
    """Return a timestamp before or after the epoch, often at or near a power-of-two boundary."""
    seconds = sum(
        rng.randint(-2, 2) << bits for bits in rng.sample([0, 0, 7, 14, 21], 3)
    )
    return EPOCH + timedelta(seconds=seconds)


def test_running_aggregates_span_partitions_and_skip_nulls(spark, chance):
    rows = [
        (chance.choice(KEYS), position, chance.choice([None, -3, 1, 8]))
        for position in range(500)
    ]
    result_df = ordered.with_running_aggregates(
        create_df(spark, "key int, place int, value int", rows),
        ["key"],
        [desc("place")],
        total=(F.sum, col("value")),
        lowest=(F.min, col("value")),
    )

    def build_expected_row(key, position, value):
        preceding = [
            v for k, p, v in rows if k == key and p > position and v is not None
        ]
        return (
            key,
            position,
            value,
            sum(preceding) if preceding else None,
            min(preceding, default=None),
        )

    assert to_multiset(result_df) == to_multiset(
        [build_expected_row(*row) for row in rows]
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    spark, chance, partitions
):
    names = [f"{chance.random()}" for _ in range(600)]
    df = create_df(spark, "name string", [(name,) for name in names]).repartition(
        partitions
    )
    numbered_df, next_number = ordered.number_rows(df, ["name"], "number", start=41)
    assert dict(numbered_df.collect()) == {
        name: n for n, name in enumerate(sorted(names), 41)
    }
    assert next_number == 641


def test_medians_are_exact_for_odd_and_even_counts(spark, chance):
    groups = {
        size: [chance.randrange(size) for _ in range(size)]
        for size in (1, 2, 3, 4, 9, 400)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = ordered.exact_medians(
        create_df(spark, "key int, v int", rows), ["key"], "v", "median"
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(v) for key, v in groups.items()
    }


def test_dominating_points_are_counted_exactly(spark, chance):
    steps = [-70_000, -1, 0, 15, 16, 255, 256, *chance.sample(range(5000), 20)]
    points = {
        (chance.choice(KEYS), chance.choice(steps), chance.randrange(9))
        for _ in range(400)
    }
    weighted_points = [(*point, chance.randint(1, 3)) for point in points]
    points_df = create_df(
        spark, "key int, step int, value int, weight int", weighted_points
    )
    counts_df = count_dominating(points_df, ["key"], "step", "value", "weight", "n")

    def sum_dominating_weights(key, step, value):
        return sum(
            weight
            for k, s, v, weight in weighted_points
            if k == key and s > step and v > value
        )

    assert to_multiset(counts_df) == to_multiset(
        [(*point, sum_dominating_weights(*point)) for point in points]
    )


def test_effective_period_lookup_handles_any_period_length(spark, chance):
    periods = [
        (
            chance.randrange(12),
            random_boundary_time(chance),
            random_boundary_time(chance),
        )
        for _ in range(300)
    ]
    # Assign higher values to shorter periods so that longer periods do not mask them.
    periods.sort(key=lambda period: period[1] - period[2])
    periods = [(*period, value) for value, period in enumerate(periods)]
    left_rows = [
        (chance.randrange(13), random_boundary_time(chance)) for _ in range(1500)
    ]
    result_df = temporal.with_effective_period(
        create_df(spark, "key int, at timestamp_ntz", left_rows),
        create_df(
            spark, "key int, start timestamp_ntz, end timestamp_ntz, value int", periods
        ),
        ["key"],
        "at",
        "value",
    )

    def get_max_effective_value(key, as_of):
        effective_values = [
            value
            for k, start, end, value in periods
            if k == key and start <= as_of < end
        ]
        return max(effective_values, default=None)

    assert to_multiset(result_df) == to_multiset(
        [(*row, get_max_effective_value(*row)) for row in left_rows]
    )


def test_as_of_join_matches_latest_strictly_earlier_event_within_tolerance(
    spark, chance
):
    events = [
        (chance.randrange(9), random_boundary_time(chance), n) for n in range(600)
    ]
    left_rows = [
        (chance.randrange(9), random_boundary_time(chance)) for _ in range(600)
    ]
    result_df = temporal.as_of_join(
        create_df(spark, "key int, at timestamp_ntz", left_rows),
        create_df(spark, "key int, at timestamp_ntz, event int", events),
        ["key"],
        "at",
        "event",
        within_seconds=128,
    )

    def get_latest_event(key, as_of):
        candidates = [
            (t, n)
            for k, t, n in events
            if k == key and 0 < (as_of - t).total_seconds() <= 128
        ]
        return max(candidates, default=(None, None))

    assert to_multiset(result_df) == to_multiset(
        [(*row, *get_latest_event(*row)) for row in left_rows]
    )


def test_as_of_join_handles_nulls_duplicates_and_dst_gap(spark):
    # The 02:00 hour on this date does not exist in the session time zone (DST gap).
    first, second, third = (
        datetime(2024, 3, 10, 2) + timedelta(seconds=n) for n in (-1, 0, 1)
    )
    events = [
        (1, first, "a"),
        (1, first, "b"),
        (1, first, "b"),
        (1, second, None),
        (1, None, "c"),
    ]
    events += [(None, second, "d"), (None, second, None)]
    expected = [
        (1, first, None, None),
        *[(1, second, first, "b")] * 2,
        (1, third, second, None),
        (1, None, None, None),
        (None, third, second, "d"),
        (2, third, None, None),
    ]
    left_df = create_df(
        spark, "key int, at timestamp_ntz", [row[:2] for row in expected]
    )
    events_df = create_df(spark, "key int, at timestamp_ntz, event string", events)
    result_df = temporal.as_of_join(left_df, events_df, ["key"], "at", "event", 60)
    assert to_multiset(result_df) == to_multiset(expected)


def test_gap_equal_to_timeout_continues_session(spark):
    seconds = [-11, -1, 0, 10, 20, 31, 31, 39, 50]
    events = [(1, EPOCH + timedelta(seconds=second)) for second in seconds]
    sessions_df = temporal.sessionize(
        create_df(spark, "key int, at timestamp_ntz", events),
        ["key"],
        "at",
        10,
        n=(F.sum, lit(1)),
    )
    assert [session.n for session in sorted(sessions_df.collect())] == [5, 3, 1]


def test_connected_components_of_long_chain_star_and_self_loop(spark, chance):
    chain = chance.sample(range(1000), 150)
    star = [(-1, leaf) for leaf in range(2000, 2200)]
    edges = [*pairwise(chain), *star, *star[:5], (5000, 5000)]
    components = {}
    for node, label in connected_components(
        create_df(spark, "a bigint, b bigint", edges)
    ).collect():
        components.setdefault(label, []).append(node)
    assert sorted(map(sorted, components.values())) == [
        [-1, *range(2000, 2200)],
        sorted(chain),
    ]


def test_hitting_probabilities_with_self_loop_cycle_and_dead_end(spark):
    transitions = [
        ("a", "b", 0.1),
        ("a", "goal", 0.5),
        ("b", "a", 0.005),
        ("a", "dead end", 0.2),
    ]
    transitions += [("b", "b", 0.9), ("goal", "a", 1), ("dead end", "further", 1)]
    transitions_df = create_df(
        spark, "source string, target string, chance double", transitions
    )
    probability_from_a = 0.5 / (1 - 0.1 * 0.05)
    assert dict(
        compute_hitting_probabilities(transitions_df, "goal").collect()
    ) == pytest.approx(
        {"goal": 1, "a": probability_from_a, "b": 0.05 * probability_from_a}, abs=1e-11
    )


def test_large_slowly_converging_markov_chain_matches_exact_solution(spark):
    weights = np.random.default_rng(1).random((60, 60))
    transition_matrix = 0.999 * weights / weights.sum(axis=1, keepdims=True)
    transitions = [
        (str(source), str(target), p)
        for (source, target), p in np.ndenumerate(transition_matrix)
    ]
    transitions_df = create_df(
        spark, "source string, target string, chance double", transitions
    )
    transition_matrix[0] = 0
    expected = np.linalg.solve(np.eye(60) - transition_matrix, np.eye(60)[0])
    assert dict(
        compute_hitting_probabilities(transitions_df, "0").collect()
    ) == pytest.approx(
        {str(state): probability for state, probability in enumerate(expected)},
        abs=1e-10,
    )


@pytest.mark.parametrize("row_id", ["place", None])
def test_salted_join_does_not_drop_or_duplicate_rows(spark, chance, row_id):
    rows = [
        (chance.choice([*KEYS, 100 + position]), position) for position in range(500)
    ]
    labels = {
        1: "hot",
        3: "warm",
        999: "unused",
        **dict.fromkeys(range(100, 400), "rare"),
    }
    joined_df = salted_lookup_join(
        create_df(spark, "key int, place int", rows).repartition(5),
        create_df(spark, "key bigint, label string", list(labels.items())),
        ["key"],
        "left",
        row_id=row_id,
    )
    assert to_multiset(joined_df) == to_multiset(
        [(key, position, labels.get(key)) for key, position in rows]
    )


def test_cascading_delete_follows_all_foreign_keys_and_is_idempotent(spark):
    tables = {
        "sites": create_df(
            spark, "id int, shut boolean", [(1, True), (2, False), (3, None)]
        ),
        "trips": create_df(
            spark, "id int, a int, b int", [(1, 1, 2), (2, 2, 1), (3, None, 9)]
        ),
        "bills": create_df(spark, "trip int", [(1,), (2,), (3,), (3,), (None,)]),
    }
    foreign_keys = [ForeignKey("trips", column, "sites") for column in "ab"]
    foreign_keys.append(ForeignKey("bills", "trip", "trips"))
    for _ in range(2):
        tables = delete_cascading(tables, foreign_keys, "sites", col("shut"))
        assert to_multiset(tables["sites"]) == to_multiset([(2, False), (3, None)])
        assert to_multiset(tables["trips"]) == to_multiset([(3, None, 9)])
        assert to_multiset(tables["bills"]) == to_multiset([(3,), (3,), (None,)])
