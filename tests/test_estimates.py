"""Compare sketch-based and iterative estimates against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import pytest

from tallyhouse.definitions import load_definition
from tallyhouse.plans.shop import activity
from tallyhouse.plans.shop.memberships import approx_tier_overlap
from tallyhouse.plans.shop.payments import approx_amount_percentiles
from tallyhouse.plans.workforce.pay import approx_salary_bands
from tests.support import run_sql, write_data_dir


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a dataset with more distinct users than any of the sketches can represent exactly."""
    arrived_at = datetime(2024, 2, 1)
    users = range(90_000)
    skewed_users = [*users, *[1] * 250, *[2] * 60]
    return write_data_dir(
        tmp_path_factory.mktemp("crowded"),
        user_activity=[
            (n, "A", str(user), "login", f"2024-01-0{1 + n % 3}", arrived_at)
            for n, user in enumerate(skewed_users)
        ],
        membership_purchases=[
            (
                n,
                "M",
                str(n % 60_000),
                "ab"[n // 45_000],
                "2024-01-01",
                "2024-02-01",
                arrived_at,
            )
            for n in users
        ],
        shop_transactions=[
            (n, "T", "1", str(n * 7919 % 90_001), "2024-01-01", arrived_at)
            for n in users
        ],
    )


@pytest.fixture(params=["sample_dir", "crowded_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def fetch_exact_rows(data_dir: str, columns: str, definition_name: str) -> list[tuple]:
    return run_sql(
        f"SELECT {columns} FROM ({load_definition(definition_name)})", data_dir
    ).fetchall()


def group_by_key(pairs: list[tuple]) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in sorted(pairs):
        groups[key].append(value)
    return dict(groups)


def assert_percentiles(
    rows, groups: dict, percentiles: list[int], tolerance: float
) -> None:
    assert {row[0]: row[1] for row in rows} == {
        key: len(values) for key, values in groups.items()
    }
    for key, size, *estimates in rows:
        assert estimates == sorted(estimates)
        for percentile, estimate in zip(percentiles, estimates, strict=True):
            assert (
                100 * bisect_left(groups[key], estimate) / size
                <= percentile + tolerance
            )
            assert (
                100 * bisect_right(groups[key], estimate) / size
                >= percentile - tolerance
            )


def test_approx_salary_bands(spark, data_dir):
    salaries = group_by_key(
        fetch_exact_rows(data_dir, "department_id, salary", "paid_employees")
    )
    bands = approx_salary_bands(spark, data_dir).collect()
    assert_percentiles(bands, salaries, [10, 25, 50, 75, 90], tolerance=1)


def test_approx_amount_percentiles(spark, data_dir):
    amounts = fetch_exact_rows(
        data_dir, "strftime(transaction_time, '%Y-%m'), amount", "clean_transactions"
    )
    payments = [
        (key, amount)
        for month, amount in amounts
        if amount > 0
        for key in (month, "all")
    ]
    estimates = approx_amount_percentiles(spark, data_dir).collect()
    assert_percentiles(estimates, group_by_key(payments), [50, 90, 99], tolerance=0.2)


def test_approx_active_users(spark, data_dir):
    users_by_day = group_by_key(
        fetch_exact_rows(data_dir, "activity_date::DATE, user_id", "clean_activity")
    )
    rows = activity.approx_active_users(spark, data_dir).collect()
    assert sorted(row.calendar_date for row in rows) == list(users_by_day)
    for day, *estimates in rows:
        for window_days, estimate in zip((1, 7, 30), estimates, strict=True):
            active_users = {
                user
                for lag in range(window_days)
                for user in users_by_day.get(day - timedelta(lag), [])
            }
            assert estimate == pytest.approx(len(active_users), rel=0.05, abs=2)


def test_approx_heavy_hitter_users(spark, data_dir):
    events = fetch_exact_rows(
        data_dir, "date_trunc('month', activity_date)::DATE, user_id", "clean_activity"
    )
    totals = Counter(month for month, _ in events)
    counts = Counter(events)
    heavy_hitters = {
        row[:2]: row
        for row in activity.approx_heavy_hitter_users(spark, data_dir).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.002 * totals[key[0]]
    } <= set(heavy_hitters)
    for (month, user), row in heavy_hitters.items():
        assert row.month_events == totals[month]
        assert counts[month, user] >= 0.001 * totals[month]
        assert abs(row.estimated_events - counts[month, user]) <= 0.001 * totals[month]


def test_approx_tier_overlap(spark, data_dir):
    buyers_by_tier = group_by_key(
        fetch_exact_rows(data_dir, "membership_type, user_id", "clean_memberships")
    )
    rows = sorted(approx_tier_overlap(spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(combinations(buyers_by_tier, 2))
    for tier_a, tier_b, union_size, intersection_size in rows:
        a = set(buyers_by_tier[tier_a])
        b = set(buyers_by_tier[tier_b])
        assert 0 <= intersection_size <= union_size
        tolerance = max(0.05 * len(a | b), 2)
        assert (union_size, intersection_size) == pytest.approx(
            (len(a | b), len(a & b)), abs=tolerance
        )


def test_activity_conversion_probability(spark, data_dir):
    events = fetch_exact_rows(
        data_dir, "user_id, activity_date, row_pos, activity_type", "clean_activity"
    )
    counts = Counter(event[3] for event in events)
    transitions = Counter(
        (previous[3], current[3])
        for previous, current in pairwise(sorted(events))
        if previous[0] == current[0]
        and current[1] - previous[1] <= timedelta(seconds=1800)
    )
    probabilities = dict.fromkeys(counts, 0.0)
    for _ in range(1000):
        next_probabilities = Counter()
        for (source, target), transition_count in transitions.items():
            next_probabilities[source] += (
                transition_count / counts[source] * probabilities[target]
            )
        probabilities = {
            state: 1.0 if state == "purchase" else next_probabilities[state]
            for state in counts
        }
    rows = activity.activity_conversion_probability(spark, data_dir).collect()
    assert {row[0]: row[1] for row in rows} == counts
    assert {row[0]: row[2] for row in rows} == pytest.approx(probabilities, abs=1e-10)
