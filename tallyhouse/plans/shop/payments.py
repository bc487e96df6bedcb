"""Payment reports: fees, late arrivals, amount percentiles and duplicate charges."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    grouping,
    lag,
    lit,
    min_by,
    struct,
    when,
)

from tallyhouse.functions.numbers import money_sum, null_to_zero, percent_of
from tallyhouse.functions.sketches import percentile_columns
from tallyhouse.functions.times import day_of, month_label, month_start, seconds_between
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import with_previous_row
from tallyhouse.operators.ranking import latest_per_key, invert_order
from tallyhouse.operators.temporal import with_effective_period
from tallyhouse.plans.shop.extract import Shop
from tallyhouse.sources.tables import TRANSACTIONS

AMOUNT_PERCENTILES = (50, 90, 99)
PERCENTILE_ACCURACY = 5_000


def attach_tier_and_fee(shop: Shop) -> DataFrame:
    """Enrich each transaction with the membership active at the time and the fee for that tier.

    If memberships overlap, the latest purchase is used. If a tier has several rates, the first
    inserted is used.
    """
    membership = struct(
        "purchase_date",
        invert_order("row_pos").alias("tie_break"),
        "membership_id",
        "membership_type",
    )
    periods = shop.memberships.select(
        "user_id",
        col("purchase_date").alias("start"),
        col("expiry_date").alias("end"),
        membership.alias("membership"),
    )
    payments = shop.transactions.select(
        "row_pos",
        "user_id",
        "transaction_time",
        col("transaction_amount").alias("amount"),
    )
    enriched = with_effective_period(
        payments, periods, ["user_id"], "transaction_time", "membership"
    )
    enriched = enriched.select(*payments.columns, "membership.*").drop(
        "purchase_date", "tie_break"
    )
    rates = shop.rates.groupBy("membership_type").agg(
        min_by("mdr_percentage", "row_pos").alias("rate")
    )
    return lookup_join(enriched, rates, ["membership_type"], "left").select(
        *enriched.columns, percent_of(col("amount"), col("rate")).alias("mdr_fee")
    )


def transaction_tier_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per transaction with its point-in-time membership and fee."""
    return attach_tier_and_fee(Shop.read(spark, data_dir))


def monthly_revenue_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, payers and fees by month and active tier, with monthly and grand totals."""

    def select_by_grain(
        total: Column | str, month: Column | str, tier: Column | str
    ) -> Column:
        return (
            when(grouping("month") == 1, total)
            .when(grouping("membership_type") == 1, month)
            .otherwise(tier)
        )

    payer = col("payer")
    measures = {"transactions": lit(1), "amount": col("amount"), "fees": col("mdr_fee")}
    previous_month = lag("month").over(Window.partitionBy(payer).orderBy("month"))
    per_payer = (
        attach_tier_and_fee(Shop.read(spark, data_dir))
        # Emit each sale under both its user and a null payer, and sum only the latter. The sums
        # then reduce to a few rows per map task instead of being shuffled with every user.
        .withColumn("payer", explode(array("user_id", lit(None))))
        .groupBy(
            month_start("transaction_time").alias("month"), "membership_type", payer
        )
        .agg(
            *(
                F.sum(when(payer.isNull(), expr)).alias(name)
                for name, expr in measures.items()
            )
        )
        # A payer has one row per month and tier. Mark the first so totals count each payer once.
        .withColumn("first_overall", when(previous_month.isNull(), payer))
        .withColumn(
            "first_in_month", when(~previous_month.eqNullSafe(col("month")), payer)
        )
    )
    metrics = {
        "total_transactions": F.sum("transactions"),
        "payers": select_by_grain(
            count("first_overall"), count("first_in_month"), count(payer)
        ),
        "total_amount": money_sum("amount"),
        "mdr_revenue": money_sum("fees"),
    }
    grain = select_by_grain("total", "month", "tier")
    return (
        per_payer.rollup("month", "membership_type")
        .agg(
            grain.alias("grain"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select(
            "grain",
            coalesce(month_label(col("month")), lit("all")).alias("sales_month"),
            coalesce("membership_type", lit("")).alias("membership_type"),
            *metrics,
        )
    )


def late_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving transactions (received after midnight) restate daily sales."""
    days_late = datediff(day_of("arrived_at"), day_of("transaction_time"))
    is_late = col("days_late") > 0
    amount = col("transaction_amount")
    return (
        TRANSACTIONS.read_clean(spark, data_dir)
        .withColumn("days_late", days_late)
        .groupBy(day_of("transaction_time").alias("sales_date"))
        .agg(
            count("*").alias("final_transactions"),
            count_if(is_late).alias("late_transactions"),
            money_sum(when(~is_late, amount)).alias("first_amount"),
            money_sum(when(is_late, amount)).alias("late_amount"),
            money_sum(amount).alias("final_amount"),
            null_to_zero(F.max(when(is_late, col("days_late"))))
            .cast("bigint")
            .alias("max_days_late"),
        )
    )


def duplicate_charges(
    spark: SparkSession, data_dir: str, *, within_seconds: int = 60
) -> DataFrame:
    """Find distinct transactions with the same user and amount at most ``within_seconds`` apart."""
    transactions = TRANSACTIONS.read_clean(spark, data_dir).drop("arrived_at")
    payments = (
        latest_per_key(transactions, ["transaction_id"], ["row_pos"])
        .withColumnRenamed("transaction_amount", "amount")
        .where(col("amount") > 0)
    )
    with_previous = with_previous_row(
        payments,
        keys=["user_id", "amount"],
        order=["transaction_time", "row_pos"],
        values=["transaction_id", "transaction_time"],
    )
    gap_seconds = seconds_between(
        col("previous.transaction_time"), col("transaction_time")
    )
    return with_previous.where(gap_seconds <= within_seconds).select(
        "transaction_id",
        col("previous.transaction_id").alias("previous_transaction_id"),
        "user_id",
        "amount",
        "transaction_time",
        gap_seconds.alias("seconds_apart"),
    )


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment amount percentiles per month and overall using a mergeable sketch."""
    percentiles = percentile_columns(
        col("transaction_amount"), AMOUNT_PERCENTILES, PERCENTILE_ACCURACY
    )
    return (
        TRANSACTIONS.read_clean(spark, data_dir)
        .where(col("transaction_amount") > 0)
        .withColumn("sales_month", month_start("transaction_time"))
        .rollup("sales_month")
        .agg(count("*").alias("payments"), *percentiles)
        .withColumn(
            "sales_month", coalesce(month_label(col("sales_month")), lit("all"))
        )
    )
