"""Reports on user activity in the shop. Events are ordered by time, then by row position."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.functions.sketches import SKETCH_PRECISION_BITS, frequent_items
from tallyhouse.functions.times import (
    SECONDS_PER_DAY,
    day_of,
    month_start,
    seconds_between,
)
from tallyhouse.operators.graphs import compute_hitting_probabilities
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import with_previous_row
from tallyhouse.operators.ranking import invert_order
from tallyhouse.operators.temporal import sessionize, as_of_join
from tallyhouse.session import materialize
from tallyhouse.sources.tables import ACTIVITY, TRANSACTIONS

SESSION_GAP_SECONDS = 1_800
CHECKOUT, PURCHASE = "checkout", "purchase"
# Maps each activity type, in funnel order, to its output column.
FUNNEL_STEPS = {
    "view_item": "viewed",
    "add_to_cart": "added_to_cart",
    CHECKOUT: "checked_out",
    PURCHASE: "purchased",
}
ACTIVE_USER_SPANS = {"users_1_day": 1, "users_7_days": 7, "users_30_days": 30}


def sessionize_activity(
    spark: SparkSession, data_dir: str, *, pause_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Split each user's activity into sessions at inactivity gaps (over 30 minutes by default)."""
    event = struct("activity_date", "row_pos", "activity_type")
    sessions = sessionize(
        ACTIVITY.read_clean(spark, data_dir),
        ["user_id"],
        "activity_date",
        pause_seconds,
        event_count=(F.sum, lit(1)),
        first_activity=(F.min, event),
        last_activity=(F.max, event),
        purchased=(F.max, col("activity_type") == PURCHASE),
    )
    boundary_cols = ("first_activity", "last_activity")
    return sessions.withColumns(
        {name: col(name)["activity_type"] for name in boundary_cols}
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per day who reach each funnel step in order: view, cart, checkout, purchase."""

    def collect_step_times(step: str) -> Column:
        # A day has at most 86,400 distinct timestamps, so the set is bounded for any user.
        return collect_set(when(col("activity_type") == step, col("activity_date")))

    def first_at_or_after(times_col: str, start_col: str) -> Column:
        return array_min(F.filter(times_col, lambda time: time >= col(start_col)))

    first_col, *later_cols = step_cols = list(FUNNEL_STEPS.values())
    funnel = (
        ACTIVITY.read_clean(spark, data_dir)
        .where(col("activity_type").isin(*FUNNEL_STEPS))
        .groupBy("user_id", day_of("activity_date").alias("calendar_date"))
        .agg(
            *(
                collect_step_times(step).alias(column)
                for step, column in FUNNEL_STEPS.items()
            )
        )
        .withColumn(first_col, array_min(first_col))
        .where(col(first_col).isNotNull())
    )
    for previous_col, column in zip(step_cols, later_cols):
        funnel = funnel.withColumn(column, first_at_or_after(column, previous_col))
    return funnel.groupBy("calendar_date").agg(
        *(count(name).alias(name) for name in step_cols)
    )


def last_activity_before_payment(
    spark: SparkSession, data_dir: str, *, within_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Join each transaction to the user's latest preceding activity, within 24 hours by default."""
    payments = TRANSACTIONS.read_clean(spark, data_dir).select(
        "row_pos", "user_id", "transaction_time"
    )
    details = struct(
        invert_order("row_pos").alias("tie_break"), "activity_id", "activity_type"
    )
    events = ACTIVITY.read_clean(spark, data_dir).select(
        "user_id",
        col("activity_date").alias("transaction_time"),
        details.alias("activity"),
    )
    matched = as_of_join(
        payments,
        events,
        ["user_id"],
        "transaction_time",
        "activity",
        within_seconds,
        "tie_break",
    )
    return matched.select(
        *payments.columns,
        "activity.activity_id",
        "activity.activity_type",
        seconds_between(col("event_time"), col("transaction_time")).alias(
            "seconds_before"
        ),
    )


def activity_conversion_probability(
    spark: SparkSession, data_dir: str, *, pause_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Estimate the probability that each activity type leads to a purchase in the same session.

    Transitions between consecutive events in a session are modelled as a first-order Markov chain.
    """
    events = ACTIVITY.read_clean(spark, data_dir).drop("activity_id", "arrived_at")
    with_previous = with_previous_row(
        events,
        ["user_id"],
        ["activity_date", "row_pos"],
        ["activity_date", "activity_type"],
    )
    gap = seconds_between(col("previous.activity_date"), col("activity_date"))
    source = when(gap <= pause_seconds, col("previous.activity_type"))
    transition_counts = materialize(
        with_previous.groupBy(
            source.alias("source"), col("activity_type").alias("target")
        ).count()
    )
    event_counts = (
        transition_counts.groupBy("target")
        .agg(F.sum("count"))
        .toDF("source", "event_count")
    )
    transition_probs = lookup_join(
        transition_counts, event_counts, ["source"]
    ).withColumn("chance", col("count") / col("event_count"))
    purchase_probs = compute_hitting_probabilities(transition_probs, PURCHASE)
    return event_counts.join(
        purchase_probs, col("source") == col("state"), "left"
    ).select(
        col("source").alias("activity_type"),
        "event_count",
        null_to_zero("probability").alias("purchase_probability"),
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users by merging daily HyperLogLog sketches."""
    day_offsets = sequence(lit(0), lit(max(ACTIVE_USER_SPANS.values()) - 1))
    age = col("age")
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(age < days, col("users")))).alias(name)
        for name, days in ACTIVE_USER_SPANS.items()
    ]
    return (
        ACTIVITY.read_clean(spark, data_dir)
        .groupBy(day_of("activity_date").alias("day"))
        .agg(hll_sketch_agg("user_id", SKETCH_PRECISION_BITS).alias("users"))
        .withColumn("age", explode(day_offsets))
        .groupBy(date_add("day", age).alias("calendar_date"))
        .agg(*estimates, F.min(age).alias("idle_days"))
        .where(col("idle_days") == 0)
        .drop("idle_days")
    )


def approx_heavy_hitter_users(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find shared or automated accounts that generate an outsized share of a month's activity.

    Includes every user with at least ``share`` of the month's events, and none below half of that.
    A frequent-items sketch per month avoids shuffling per-user counts.
    """
    top_users = frequent_items(col("user_id"), round(2 / share))
    return (
        ACTIVITY.read_clean(spark, data_dir)
        .groupBy(month_start("activity_date").alias("month_start"))
        .agg(top_users.alias("top"), count("*").alias("month_events"))
        .select(
            "month_start",
            inline("top").alias("user_id", "estimated_events"),
            "month_events",
        )
        .where(col("estimated_events") >= col("month_events") * (0.75 * share))
    )
