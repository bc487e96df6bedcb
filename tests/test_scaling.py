"""Tests for query plan scalability, including skew handling, shuffle volume and pushdown."""

import re
from datetime import datetime
from itertools import cycle, product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.definitions import load_definition
from tallyhouse.operators import temporal
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import salted_lookup_join, with_group_totals
from tallyhouse.operators.ordered import with_previous_row, with_running_aggregates
from tallyhouse.plans.shop.activity import last_activity_before_payment
from tallyhouse.plans.shop.payments import monthly_revenue_by_tier
from tallyhouse.plans.workforce import questions
from tallyhouse.session import checkpoint_folder
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_shuffle_stats,
    spark_settings,
    write_data_dir,
)

ROWS = 60_000
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with half its rows on one hot key, with auto-broadcast disabled."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    with spark_settings(spark, NO_BROADCAST):
        yield spark.range(ROWS, numPartitions=16).withColumn("key", key)


def largest_task_share(df) -> float:
    # Hash every column so the optimizer cannot prune the computation under test.
    tagged_df = df.withColumns(
        {"task": spark_partition_id(), "all": xxhash64(*df.columns)}
    )
    partition_sizes = tagged_df.groupBy("task").agg(count("*"), F.max("all")).collect()
    return max(size for _, size, _ in partition_sizes) / ROWS


def test_ordered_operators_distribute_hot_key(skewed):
    assert largest_task_share(with_previous_row(skewed, ["key"], ["id"], ["id"])) < 0.35
    assert (
        largest_task_share(
            with_running_aggregates(skewed, ["key"], ["id"], n=(F.sum, lit(1)))
        )
        < 0.35
    )


def test_salted_join_distributes_hot_key(skewed):
    counts_df = skewed.groupBy("key").count()
    for row_id in ("id", None):
        assert (
            largest_task_share(
                salted_lookup_join(skewed, counts_df, ["key"], row_id=row_id)
            )
            < 0.35
        )


def test_aqe_splits_skewed_group_totals_join(spark, skewed):
    small_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with spark_settings(spark, small_thresholds):
        assert (
            largest_task_share(with_group_totals(skewed, ["key"], size=count("*")))
            < 0.2
        )


def test_temporal_joins_avoid_per_key_cartesian_product(spark):
    # A Cartesian product of these 100,000 rows with one join key would yield ten billion rows.
    start = expr("TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id)")
    left_df = spark.range(100_000).select(
        lit(1).alias("key"), start.alias("start"), "id"
    )
    right_df = left_df.withColumnRenamed("id", "found")
    periods_df = right_df.withColumn("end", expr("start + INTERVAL 30 DAYS"))
    effective_df = temporal.with_effective_period(
        left_df, periods_df, ["key"], "start", "found"
    )
    assert effective_df.where("found = id").count() == 100_000
    latest_df = temporal.as_of_join(
        left_df, right_df, ["key"], "start", "found", 86_400
    )
    assert latest_df.where("found = id - 1").count() == 99_999


def test_activity_is_shuffled_as_one_narrow_row_per_second(spark, tmp_path):
    # The events and the payment are synthetic.
    arrived_at, num_days = datetime(2024, 2, 1), 20
    events = [
        (n, f"A{n}", "1", "login", f"2024-01-{n % num_days + 1:02}", arrived_at)
        for n in range(200)
    ]
    payments = [(1, "T", "1", "5", "2024-01-05", arrived_at)]
    data_dir = write_data_dir(
        tmp_path, user_activity=events, shop_transactions=payments
    )
    result_df = last_activity_before_payment(spark, data_dir)
    shuffles = [
        shuffle
        for shuffle in collect_shuffle_stats(result_df)
        if "activity_id" in shuffle.schema
    ]
    assert [row[3:] for row in result_df.collect()] == [("A3", "login", 86_400)]
    assert [shuffle.rows for shuffle in shuffles if "tie_break" in shuffle.schema] == [
        num_days
    ]
    assert not [shuffle for shuffle in shuffles if "timestamp" in shuffle.schema]


def test_payers_are_not_reshuffled_per_aggregation_level(spark, tmp_path):
    # The payments and memberships are synthetic and include duplicates and nulls.
    arrived_at = datetime(2024, 4, 1)
    users = [None, *map(str, range(50))]
    days = ["2024-01-05", "2024-01-20", "2024-02-05"]
    data_dir = write_data_dir(
        tmp_path,
        shop_transactions=[
            (row_pos, "T", user, "5", day, arrived_at)
            for row_pos, (user, day) in enumerate(product(users, days * 2))
        ],
        membership_purchases=[
            (row_pos, "M", user, tier, "2024-01-10", "2024-03-01", arrived_at)
            for row_pos, (user, tier) in enumerate(
                zip(users, cycle(["Basic", "Trial", None]))
            )
        ],
        mdr_data=[(1, "Basic", "2.4"), (2, "Trial", None)],
    )
    result_df = monthly_revenue_by_tier(spark, data_dir)
    shuffle_row_counts = [
        shuffle.rows
        for shuffle in collect_shuffle_stats(result_df)
        if "month" in shuffle.schema
    ]
    assert max(shuffle_row_counts) <= len(users) * len(days)
    assert (
        assert_matches_sql(
            result_df, load_definition("monthly_revenue_by_tier"), data_dir
        )
        == 9
    )


def test_connected_components_handles_long_chain_without_stalling_planner(spark):
    edges_df = spark.range(50_000).select(
        col("id").alias("a"), (col("id") + 1).alias("b")
    )
    (component,) = connected_components(edges_df).groupBy("component").count().collect()
    assert component["count"] == 50_001


def test_tenure_query_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(questions.long_tenure_employees(spark, sample_dir))
    assert "LessThanOrEqual(hire_date,2019-04-06)" in plan
    assert "ReadSchema: struct<name:string,hire_date:date>" in plan
    assert "Exchange" not in plan


def test_top_paid_employees_avoids_sorting_salary_history(spark, sample_dir):
    plan = get_physical_plan(questions.top_paid_employees(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan
    assert not re.search("SortAggregate|Window", plan)


def test_salaries_are_limited_to_two_per_employee_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(questions.salary_increase_pct(spark, sample_dir))
    assert "row_number(), 2, Partial" in plan


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
