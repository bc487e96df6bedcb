"""Membership reports. A membership is active from purchase (inclusive) to expiry (exclusive)."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    map_from_arrays,
    sequence,
    shiftright,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    transform,
    try_divide,
    when,
)

from tallyhouse.defaults import BUSINESS_DATE
from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.functions.sketches import SKETCH_PRECISION_BITS
from tallyhouse.functions.times import (
    duration_days,
    ceil_to_day,
    ceil_to_month,
    month_start,
    calendar_months_between,
)
from tallyhouse.operators.ordered import number_rows, with_previous_row
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.operators.temporal import with_island_start
from tallyhouse.sources.tables import MEMBERSHIPS

SOLD_TIERS = ("Basic", "Premium", "Trial", "Partner")
# Tier projection states, in priority order. A user with several tiers is assigned the first.
PROJECTED_TIERS = ("Premium", "Basic")
NO_TIER = "none"
MAX_OBSERVED_MONTHS = 62


def membership_days_by_tier(
    spark: SparkSession, data_dir: str, *, tiers: tuple[str, ...] = SOLD_TIERS
) -> DataFrame:
    """Sum purchased days per user, pivoted by tier. Overlapping days count once per membership."""
    return (
        MEMBERSHIPS.read_clean(spark, data_dir)
        .groupBy("user_id")
        .pivot("membership_type", list(tiers))
        .agg(F.sum(duration_days(col("purchase_date"), col("expiry_date"))))
        .fillna(0)
    )


def membership_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each user's overlapping and adjacent memberships to avoid double-counting days."""
    periods = (
        MEMBERSHIPS.read_clean(spark, data_dir)
        .where(col("expiry_date") > col("purchase_date"))
        .drop("membership_type", "arrived_at")
    )
    islands = with_island_start(
        periods, ["user_id"], "purchase_date", "expiry_date", "row_pos", "covered_from"
    )
    return islands.groupBy("user_id", "covered_from").agg(
        F.max("expiry_date").alias("covered_to"),
        duration_days(col("covered_from"), F.max("expiry_date")).alias("covered_days"),
        count_distinct("membership_id").alias("memberships"),
    )


def membership_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly transitions between consecutive memberships, and how many follow a lapse."""
    memberships = MEMBERSHIPS.read_clean(spark, data_dir).drop("arrived_at")
    transitions = with_previous_row(
        latest_per_key(memberships, ["membership_id"], ["row_pos"]).drop(
            "membership_id"
        ),
        ["user_id"],
        ["purchase_date", "row_pos"],
        ["membership_type", "expiry_date"],
    )
    return (
        transitions.where(col("previous").isNotNull())
        .groupBy(
            month_start("purchase_date").alias("month_start"),
            col("previous.membership_type").alias("from_type"),
            col("membership_type").alias("to_type"),
        )
        .agg(
            count("*").alias("moves"),
            count_if(col("purchase_date") > col("previous.expiry_date")).alias(
                "after_lapse"
            ),
            count_distinct("user_id").alias("members"),
        )
    )


def daily_members_by_tier(
    spark: SparkSession, data_dir: str, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Count the active members of each tier at the start of every day.

    Each period emits +1 on the first day not covered by the user's earlier periods in that tier
    and -1 when it ends. A running sum of these deltas avoids generating a row per member per day.
    """
    end_exclusive = lit(as_of + timedelta(days=1))
    user_window = Window.partitionBy("user_id", "membership_type").orderBy("joins")
    covered_until = F.max("leaves").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    periods = (
        MEMBERSHIPS.read_clean(spark, data_dir)
        .withColumn("joins", ceil_to_day(col("purchase_date")))
        .groupBy("user_id", "membership_type", "joins")
        .agg(least(ceil_to_day(F.max("expiry_date")), end_exclusive).alias("leaves"))
        .withColumn("joins", greatest("joins", covered_until))
        .where(col("joins") < col("leaves"))
    )
    deltas = create_map("joins", lit(1), "leaves", lit(-1))
    by_tier = Window.partitionBy("membership_type").orderBy("day")
    member_counts = (
        periods.select("membership_type", explode(deltas).alias("day", "step"))
        .groupBy("membership_type", "day")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {"members": F.sum("step").over(by_tier), "until": lead("day").over(by_tier)}
        )
        .where(col("members") > 0)
    )
    days = explode(sequence("day", date_sub("until", 1)))
    return member_counts.select(
        days.alias("calendar_date"), "membership_type", "members"
    )


def tier_mix_projection(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = BUSINESS_DATE,
    observed_months: int = 15,
    months_ahead: int = 12,
) -> DataFrame:
    """Project the tier distribution of current members from their monthly transitions.

    Users are observed on the first of each month, starting from their first purchase. Transition
    frequencies define a Markov chain; a state with no observations is treated as absorbing.
    """
    if not 1 <= observed_months <= MAX_OBSERVED_MONTHS:
        raise ValueError(f"observed_months must be from 1 to {MAX_OBSERVED_MONTHS}")
    states = (*PROJECTED_TIERS, NO_TIER)
    bitmasks = _monthly_tier_bitmasks(
        MEMBERSHIPS.read_clean(spark, data_dir), as_of, observed_months
    )

    def estimate_probability(source: str, target: str) -> Column:
        transitions = F.sum(bit_count(col(source).bitwiseAND(shiftright(target, 1))))
        observations = F.sum(bit_count(col(source) % 2 ** (observed_months - 1)))
        return coalesce(
            try_divide(transitions, observations), lit(float(source == target))
        )

    initial_counts = [
        null_to_zero(F.sum(shiftright(state, observed_months - 1))) for state in states
    ]
    transition_matrix = [
        array(*(estimate_probability(source, target) for source in states))
        for target in states
    ]
    markov_chain = bitmasks.agg(
        array(*initial_counts).cast("array<double>").alias("today"),
        array(*transition_matrix).alias("inflows"),
    )

    def advance_one_month(counts: Column, _: Column) -> Column:
        indices = range(len(states))
        return transform(
            "inflows", lambda probs: sum(probs[i] * counts[i] for i in indices)
        )

    expected = aggregate(
        array_repeat(lit(0), "months_ahead"), "today", advance_one_month
    )
    expected_by_tier = map_from_arrays(lit(list(states)), expected)
    return markov_chain.withColumn(
        "months_ahead", explode(sequence(lit(0), lit(months_ahead)))
    ).select("months_ahead", explode(expected_by_tier).alias("tier", "expected_users"))


def _monthly_tier_bitmasks(
    memberships: DataFrame, as_of: date, observed_months: int
) -> DataFrame:
    """Build a bitmask per user and state, where bit n marks that state in observed month n."""

    def build_mask_from(time_col: str) -> Column:
        month = ceil_to_month(ceil_to_day(col(time_col)))
        index = observed_months - 1 - calendar_months_between(month, lit(as_of))
        start_bit = least(greatest(index, lit(0)), lit(observed_months))
        return 2**observed_months - call_function(
            "shiftleft", lit(1).cast("bigint"), start_bit
        )

    def clear_bits(mask: Column, bits: Column) -> Column:
        return mask.bitwiseAND(bitwise_not(bits))

    active_mask = clear_bits(
        build_mask_from("purchase_date"), build_mask_from("expiry_date")
    )
    masks, assigned_mask = [], lit(0)
    for tier in PROJECTED_TIERS:
        tier_mask = bit_or(
            when(col("membership_type") == tier, col("in_force")).otherwise(0)
        )
        masks.append(clear_bits(tier_mask, assigned_mask).alias(tier))
        assigned_mask = assigned_mask.bitwiseOR(tier_mask)
    return (
        memberships.withColumns(
            {"in_force": active_mask, "observed": build_mask_from("purchase_date")}
        )
        .groupBy("user_id")
        .agg(*masks, clear_bits(bit_or("observed"), assigned_mask).alias(NO_TIER))
    )


def approx_tier_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the buyer overlap of each tier pair, i.e. users the summary counts in both tiers.

    Users are aggregated into one theta sketch per tier. Only the sketches are joined, producing
    one pair per output row.
    """
    sketches = (
        MEMBERSHIPS.read_clean(spark, data_dir)
        .groupBy("membership_type")
        .agg(theta_sketch_agg("user_id", SKETCH_PRECISION_BITS))
        .toDF("tier", "buyers")
    )
    tiers, _ = number_rows(sketches, ["tier"], "place")
    preceding_ranks = explode(sequence(lit(1), col("place") - 1))
    right = tiers.where(col("place") > 1).select("tier", "buyers", preceding_ranks)
    pairs = tiers.toDF("type_a", "a", "place").join(
        right.toDF("type_b", "b", "place"), "place"
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", SKETCH_PRECISION_BITS))
    overlap = least(theta_sketch_estimate(theta_intersection("a", "b")), union_size)
    return pairs.select(
        "type_a",
        "type_b",
        union_size.alias("users_either"),
        overlap.alias("users_both"),
    )
