"""Anomaly scores for fraud checks, measuring how far payments deviate from user baselines."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expm1,
    greatest,
    hour,
    lit,
    log10,
    log1p,
    struct,
    when,
)

from tallyhouse.functions.numbers import null_to_zero, round_to_thousandths
from tallyhouse.functions.times import SECONDS_PER_DAY, seconds_between
from tallyhouse.operators.joins import salted_lookup_join, union_all
from tallyhouse.operators.learning import DECIMALS
from tallyhouse.operators.ordered import with_previous_row
from tallyhouse.session import materialize
from tallyhouse.sources.tables import ACTIVITY, TRANSACTIONS

# Pseudo-observations that shrink users with little history toward the shop-wide baseline.
PRIOR_PAYMENTS = 5
PRIOR_EVENTS = 30
PRIOR_GAP_SECONDS = 30 * SECONDS_PER_DAY
HOURS_PER_BUCKET = 3
_HOUR_BUCKETS = range(24 // HOURS_PER_BUCKET)


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction by how unusual its amount, hour and velocity are for its user.

    Each component is on a negative log10 scale: 0 is typical, and 3 is 1,000 times less likely.
    ``anomaly_score`` is their sum, and ``main_reason`` names the largest. Each transaction is
    excluded from its own amount and hour baselines (leave-one-out).
    """
    payments = TRANSACTIONS.read_clean(spark, data_dir).select(
        "row_pos",
        "transaction_id",
        "user_id",
        "transaction_time",
        col("transaction_amount").alias("amount"),
    )
    baselines = materialize(
        _build_user_baselines(payments, ACTIVITY.read_clean(spark, data_dir))
    )
    id_cols = ["transaction_time", "transaction_id"]
    with_previous = with_previous_row(
        payments, ["user_id"], [*id_cols, "row_pos"], id_cols
    )
    raw_scores = {
        "amount": _amount_anomaly_score(baselines),
        "hour": _hour_anomaly_score(baselines),
        "pace": _velocity_anomaly_score(),
    }
    scores = {reason: col(f"{reason}_score") for reason in raw_scores}
    top_component = greatest(
        *(
            struct(score.alias("score"), lit(reason).alias("why"))
            for reason, score in scores.items()
        )
    )
    return (
        salted_lookup_join(with_previous, baselines, ["user_id"], row_id="row_pos")
        .select(
            *payments.columns,
            *(
                round_to_thousandths(value).alias(f"{reason}_score")
                for reason, value in raw_scores.items()
            ),
        )
        .withColumn("anomaly_score", round_to_thousandths(sum(scores.values())))
        .withColumn("main_reason", top_component.why)
    )


def _size() -> Column:
    return log1p(F.abs(col("amount").cast("double")))


def _shift(time_col: str) -> Column:
    return (hour(time_col) / HOURS_PER_BUCKET).cast("int")


def _build_user_baselines(payments: DataFrame, activity: DataFrame) -> DataFrame:
    """Aggregate each payer's log-amount moments, payment time span and events per hour bucket."""
    events = union_all(
        [
            payments.withColumn("shift", _shift("transaction_time")),
            activity.select("user_id", _shift("activity_date").alias("shift")),
        ]
    )
    baselines = events.groupBy("user_id").agg(
        F.count("amount").alias("payments"),
        F.sum(_size()).alias("sizes"),
        F.sum(_size() * _size()).alias("squares"),
        seconds_between(F.min("transaction_time"), F.max("transaction_time")).alias(
            "span"
        ),
        F.count("*").alias("events"),
        array(*(count_if(col("shift") == bucket) for bucket in _HOUR_BUCKETS)).alias(
            "shifts"
        ),
    )
    return baselines.where(col("payments") > 0)


def _amount_anomaly_score(baselines: DataFrame) -> Column:
    """Score how unlikely the amount is against the user's typical one, under a log-normal model."""
    moments = [
        null_to_zero(F.sum(name) / F.sum("payments")) for name in ("sizes", "squares")
    ]
    prior_mean, prior_mean_square = (
        round(value, DECIMALS) for value in baselines.agg(*moments).first()
    )
    effective_count = col("payments") - 1 + PRIOR_PAYMENTS
    mean = (col("sizes") - _size() + PRIOR_PAYMENTS * prior_mean) / effective_count
    mean_square = (
        col("squares") - _size() * _size() + PRIOR_PAYMENTS * prior_mean_square
    ) / effective_count
    variance = greatest(mean_square - mean**2, lit(0.01))
    return (_size() - mean) ** 2 / variance / (2 * math.log(10))


def _hour_anomaly_score(baselines: DataFrame) -> Column:
    """Score how rare the hour bucket is for the user, relative to a uniform distribution."""
    counts = baselines.agg(
        *(null_to_zero(F.sum(col("shifts")[bucket])) + 1 for bucket in _HOUR_BUCKETS)
    ).first()
    bucket = _shift("transaction_time")
    prior = lit([PRIOR_EVENTS * count / sum(counts) for count in counts])[bucket]
    share = (col("shifts")[bucket] - 1 + prior) / (col("events") - 1 + PRIOR_EVENTS)
    return greatest(-log10(share * len(_HOUR_BUCKETS)), lit(0.0))


def _velocity_anomaly_score() -> Column:
    """Score how unlikely a gap this short is at the user's payment rate. Duplicate rows score 0."""
    mean_gap = (col("span") + PRIOR_GAP_SECONDS) / col("payments")
    gap = seconds_between(col("previous.transaction_time"), col("transaction_time")) + 1
    is_new = col("previous.transaction_id") != col("transaction_id")
    return when(is_new, F.abs(log10(-expm1(-gap / mean_gap)))).otherwise(0.0)
