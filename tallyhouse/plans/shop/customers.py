"""Reports on customer value. Refunds count as negative spend."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    unix_date,
    when,
)

from tallyhouse.defaults import BUSINESS_DATE
from tallyhouse.functions.numbers import to_money, money_sum, null_to_zero
from tallyhouse.functions.times import (
    day_of,
    days_since,
    moment,
    month_start,
    calendar_months_between,
)
from tallyhouse.operators.joins import with_group_totals
from tallyhouse.operators.ordered import (
    rank_distinct_values,
    with_preceding_aggregates,
    materialize_with_positions,
)
from tallyhouse.plans.shop.extract import Shop
from tallyhouse.plans.shop.profiles import build_account_profiles
from tallyhouse.plans.shop.tier_summary import spend_per_user
from tallyhouse.session import materialize
from tallyhouse.sources.tables import TRANSACTIONS, USERS

SCORE_LEVELS = 5


def rolling_user_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's daily, rolling 30-day and lifetime spend for every day they paid."""
    user_window = Window.partitionBy("user_id").orderBy(unix_date("sales_date"))
    spend = F.sum("day_spend")
    return (
        TRANSACTIONS.read_clean(spark, data_dir)
        .groupBy("user_id", day_of("transaction_time").alias("sales_date"))
        .agg(money_sum("transaction_amount").alias("day_spend"))
        .withColumns(
            {
                "spend_30_days": to_money(spend.over(user_window.rangeBetween(-29, 0))),
                "lifetime_spend": to_money(spend.over(user_window)),
            }
        )
    )


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all paying users by spend and compute their cumulative share of revenue."""
    spend = col("amount")
    payers = spend_per_user(TRANSACTIONS.read_clean(spark, data_dir)).where(spend > 0)
    payers = materialize_with_positions(
        payers.select("user_id", spend), [spend.desc(), "user_id"]
    )
    ranked = with_preceding_aggregates(
        payers, [], ahead=(F.sum, lit(1)), spent_ahead=(F.sum, spend)
    )
    cumulative_spend = to_money(null_to_zero("spent_ahead") + spend)
    revenue = payers.agg(F.sum(spend).cast("double")).scalar()
    return ranked.select(
        "user_id",
        (null_to_zero("ahead") + 1).alias("spend_rank"),
        spend.alias("total_spent"),
        cumulative_spend.alias("cumulative_spent"),
        (cumulative_spend.cast("double") / revenue).alias("cumulative_share"),
    )


def rfm_scores(
    spark: SparkSession, data_dir: str, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Score every paying account from 1 to 5 on recency, frequency and spend.

    Scores are exact quintiles across accounts; tied values get the same score.
    """
    payers = materialize(
        TRANSACTIONS.read_clean(spark, data_dir)
        .groupBy("user_id")
        .agg(
            days_since(F.max("transaction_time"), as_of).alias("recency_days"),
            count("*").alias("total_transactions"),
            money_sum("transaction_amount").alias("total_spent"),
        )
        .join(USERS.read_clean(spark, data_dir).select("user_id").distinct(), "user_id")
    )
    metrics = {
        "recency_score": to_money(-col("recency_days")),
        "frequency_score": to_money(col("total_transactions")),
        "spend_score": col("total_spent"),
    }
    metric_values = payers.withColumns(metrics).unpivot(
        [], list(metrics), "measure", "merit"
    )
    quintile = expr(f"1 + {SCORE_LEVELS} * rows_before div group_rows").alias("level")
    # Collect one row per measure and quintile, holding the minimum value in that quintile.
    thresholds = (
        rank_distinct_values(metric_values, ["measure"], "merit")
        .groupBy("measure", quintile)
        .agg(F.min("merit").alias("merit"))
        .collect()
    )

    def build_score(measure: str) -> Column:
        bins = sorted(
            (row for row in thresholds if row.measure == measure), reverse=True
        )
        return coalesce(
            *(when(metrics[measure] >= b.merit, b.level) for b in bins), lit(1)
        )

    return payers.withColumns({measure: build_score(measure) for measure in metrics})


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month of first payment."""
    first_month = F.min("month").over(Window.partitionBy("user_id"))
    cohort_size = first("payers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return (
        TRANSACTIONS.read_clean(spark, data_dir)
        .groupBy("user_id", month_start("transaction_time").alias("month"))
        .agg(F.sum("transaction_amount").alias("amount"))
        .withColumn("cohort_month", first_month)
        .withColumn(
            "months_since", calendar_months_between(col("cohort_month"), col("month"))
        )
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("payers"), money_sum("amount").alias("total_amount"))
        .withColumn("cohort_size", cohort_size)
        .select("cohort_month", "months_since", "cohort_size", "payers", "total_amount")
        .withColumn("retention", col("payers") / col("cohort_size"))
    )


def expiring_members(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = BUSINESS_DATE,
    within_days: int = 30,
) -> DataFrame:
    """List members whose latest membership expires soon, with their spend, for a campaign."""
    expiry = col("last_membership_expiry_date")
    profiles = materialize(
        build_account_profiles(Shop.read(spark, data_dir)).select(
            "user_id",
            "email",
            "last_membership",
            expiry,
            "total_spent",
            days_since(col("last_activity_date"), as_of).alias("idle_days"),
        )
    )
    # Cross-multiply instead of dividing to keep the comparison with the mean exact.
    above_average = col("total_spent") * col("accounts") > col("revenue")
    return (
        with_group_totals(
            profiles, [], accounts=count("*"), revenue=F.sum("total_spent")
        )
        .where(
            (expiry >= moment(as_of))
            & (expiry < moment(as_of + timedelta(within_days)))
        )
        .select(*profiles.columns, above_average.alias("above_average"))
    )
