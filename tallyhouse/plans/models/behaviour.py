"""Predict customer churn, renewal and spend in the 90 days after a cutoff.

To avoid data leakage, each model trains on earlier cutoffs whose 90-day label windows end by the
scoring cutoff. Actual outcomes are returned alongside the scores for evaluation.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    log,
    log1p,
    rint,
    try_divide,
    when,
)

from tallyhouse.defaults import BUSINESS_DATE
from tallyhouse.functions.numbers import money_sum, null_to_zero
from tallyhouse.functions.times import day_of
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.learning import DECIMALS, fit_linear_model
from tallyhouse.plans.shop.extract import Shop
from tallyhouse.session import materialize

HORIZON_DAYS = 90
CUTOFF = BUSINESS_DATE - timedelta(days=HORIZON_DAYS)
RECENTLY_ACTIVE_DAYS = 180
EXPIRING_DAYS = 60
# Pseudo-count that shrinks a user's typical payment toward the shop-wide one.
PRIOR_PAYMENTS = 2


def build_features_and_labels(shop: Shop, cutoffs: Sequence[date]) -> DataFrame:
    """Build pre-cutoff features and 90-day ``next_*`` labels for each user and ``cutoff``."""
    amount = when(col("transaction_amount") > 0, col("transaction_amount"))
    facts = [
        shop.activity.select("user_id", day_of("activity_date").alias("day")),
        shop.transactions.select(
            "user_id", day_of("transaction_time").alias("day"), amount.alias("amount")
        ),
        shop.memberships.select(
            "user_id",
            day_of("purchase_date").alias("day"),
            "expiry_date",
            "membership_type",
        ),
    ]
    # Round to multiples of 1/1024 so floating-point sums are exact regardless of row order.
    log_amount = rint(log("amount") * 1024) / 1024
    daily_totals = (
        union_all(facts)
        .groupBy("user_id", "day")
        .agg(
            count_if(col("expiry_date").isNull()).alias("events"),
            count("amount").alias("payments"),
            F.sum("amount").alias("spend"),
            F.sum(log_amount).alias("log_amounts"),
            count("expiry_date").alias("memberships"),
            count_if(col("membership_type") == "Premium").alias("premiums"),
            F.max("expiry_date").alias("expiry_date"),
        )
        .withColumn("cutoff", explode(lit(list(cutoffs))))
        .withColumn("age", datediff("cutoff", "day"))
    )
    age = col("age")

    def before_cutoff(name: str, within_days: int | None = None) -> Column:
        return when(age.between(1, within_days) if within_days else age > 0, col(name))

    def days_before_cutoff(name: str) -> Column:
        return when(before_cutoff(name) > 0, age)

    def in_label_window(name: str) -> Column:
        return when(age.between(1 - HORIZON_DAYS, 0), col(name))

    sum_cols = ("events", "payments", "log_amounts", "memberships", "premiums")
    return daily_totals.groupBy("user_id", "cutoff").agg(
        *(null_to_zero(F.sum(before_cutoff(name))).alias(name) for name in sum_cols),
        null_to_zero(F.sum(before_cutoff("events", 90))).alias("recent_events"),
        null_to_zero(F.sum(before_cutoff("payments", 90))).alias("recent_payments"),
        count(days_before_cutoff("events")).alias("active_days"),
        count_if(days_before_cutoff("events") <= 30).alias("active_days_last_month"),
        count_if(days_before_cutoff("events") <= 90).alias("recent_active_days"),
        F.min(days_before_cutoff("events")).alias("idle_days"),
        F.min(days_before_cutoff("payments")).alias("days_since_payment"),
        F.min(days_before_cutoff("memberships")).alias("days_since_membership"),
        F.max(before_cutoff("age")).alias("days_known"),
        F.max(before_cutoff("expiry_date")).alias("expiry_date"),
        *(
            null_to_zero(F.sum(in_label_window(name))).alias(f"next_{name}")
            for name in ("events", "payments", "memberships")
        ),
        money_sum(in_label_window("spend")).alias("next_spend"),
    )


def _build_training_and_scoring_sets(
    shop: Shop, cutoff: date, is_eligible: Column, earlier_cutoffs: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Return eligible users at the earlier cutoffs for training, and at ``cutoff`` for scoring."""
    steps = range(earlier_cutoffs)
    training_cutoffs = [
        cutoff - timedelta(days=HORIZON_DAYS + step * EXPIRING_DAYS) for step in steps
    ]
    dataset = materialize(
        build_features_and_labels(shop, [*training_cutoffs, cutoff]).where(is_eligible)
    )
    return dataset.where(col("cutoff") < cutoff), dataset.where(col("cutoff") == cutoff)


def _engagement_features() -> dict[str, Column]:
    """Build log-scaled count and recency features. Missing recency defaults to ``days_known``."""
    count_cols = (
        "active_days",
        "recent_active_days",
        "active_days_last_month",
        "recent_events",
    )
    count_cols += ("payments", "recent_payments", "memberships", "days_known")
    features = {name: log1p(name) for name in count_cols}
    for name in ("idle_days", "days_since_payment"):
        features[name] = log1p(coalesce(name, "days_known"))
    mean_gap = col("days_known") / (col("active_days") + 1)
    features["missed_visits"] = log1p(coalesce("idle_days", "days_known") / mean_gap)
    return features


def churn_scores(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that each recently active user has no events in the next 90 days."""
    training_set, users = _build_training_and_scoring_sets(
        Shop.read(spark, data_dir), cutoff, col("idle_days") <= RECENTLY_ACTIVE_DAYS
    )
    churned = col("next_events") == 0
    model = fit_linear_model(training_set, _engagement_features(), churned, "binomial")
    return users.select(
        "user_id", model.prediction.alias("churn_probability"), churned.alias("churned")
    )


def renewal_scores(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the renewal probability of each member whose membership expires within 60 days."""
    days_left = datediff(day_of("expiry_date"), "cutoff")
    is_expiring = days_left.between(0, EXPIRING_DAYS - 1)
    training_set, members = _build_training_and_scoring_sets(
        Shop.read(spark, data_dir), cutoff, is_expiring, earlier_cutoffs=3
    )
    features = {
        **_engagement_features(),
        "days_left": days_left,
        "term": log1p(days_left + col("days_since_membership")),
        "premium_share": col("premiums") / col("memberships"),
    }
    renewed = col("next_memberships") > 0
    model = fit_linear_model(training_set, features, renewed, "binomial")
    return members.select(
        "user_id",
        "expiry_date",
        model.prediction.alias("renewal_probability"),
        renewed.alias("renewed"),
    )


def future_spend_scores(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each paying user's spend in the next 90 days, as a measure of customer value.

    The prediction is the expected number of payments times the user's typical payment. The latter
    is a geometric mean, which is robust to outliers, calibrated to the training set's total spend.
    """
    training_set, payers = _build_training_and_scoring_sets(
        Shop.read(spark, data_dir), cutoff, col("payments") > 0
    )
    frequency_model = fit_linear_model(
        training_set, _engagement_features(), col("next_payments"), "poisson"
    )
    (prior_mean,) = payers.agg(
        null_to_zero(F.sum("log_amounts") / F.sum("payments"))
    ).first()
    log_amounts = col("log_amounts") + PRIOR_PAYMENTS * prior_mean
    typical_amount = exp(log_amounts / (col("payments") + PRIOR_PAYMENTS))
    ratio = try_divide(
        F.sum("next_spend"), F.sum(typical_amount * col("next_payments"))
    )
    (scale,) = training_set.agg(coalesce(F.round(ratio, DECIMALS), lit(1.0))).first()
    return payers.select(
        "user_id",
        (frequency_model.prediction * typical_amount * scale).alias("predicted_spend"),
        col("next_spend").alias("actual_spend"),
    )
