"""User profiles: contact details with payment, membership and activity metrics.

Every metric is a sum, minimum or maximum, so partial aggregates over separate sets of facts can
be merged. The full, incremental and streaming jobs all rely on this property.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tallyhouse.functions.numbers import MONEY, to_money, null_to_zero
from tallyhouse.functions.times import duration_days
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.ranking import invert_order
from tallyhouse.plans.shop.extract import Shop, deduplicate_users
from tallyhouse.sources.tables import ACTIVITY, FACT_TABLES, MEMBERSHIPS, TextTable

CONTACT_COLUMNS = ("name", "email", "phone")
# Maps each tier whose duration is summed to its profile column.
TIER_DURATION_COLUMNS = {
    "Basic": "basic_membership_duration_days",
    "Premium": "premium_membership_duration_days",
}
PROFILE_TYPES = {
    "user_id": "bigint",
    **dict.fromkeys(CONTACT_COLUMNS, "string"),
    "first_transaction_date": "timestamp_ntz",
    "last_transaction_date": "timestamp_ntz",
    "total_transactions": "bigint",
    "total_spent": MONEY,
    "last_membership": "string",
    "last_membership_expiry_date": "timestamp_ntz",
    **dict.fromkeys(TIER_DURATION_COLUMNS.values(), "bigint"),
    "last_activity": "string",
    "last_activity_date": "timestamp_ntz",
}
_METRIC_AGGREGATORS = {
    "first_transaction_date": F.min,
    "last_transaction_date": F.max,
    "total_transactions": F.sum,
    # Cast to maximum decimal precision so the type stays stable across repeated merges.
    "total_spent": lambda name: F.sum(name).cast("decimal(38,3)"),
    "latest_membership": F.max,
    **dict.fromkeys(TIER_DURATION_COLUMNS.values(), F.sum),
    "latest_activity": F.max,
}


def fact_metric_columns(table: TextTable) -> list[Column]:
    """Return the metric expressions for a single clean row of a fact table."""

    def build_ranking_struct(time_col: str, type_col: str) -> Column:
        tie_break = invert_order("row_pos").alias("tie_break")
        return struct(
            col(time_col).alias("time"), tie_break, col(type_col).alias("kind")
        )

    if table is ACTIVITY:
        return [
            build_ranking_struct("activity_date", "activity_type").alias(
                "latest_activity"
            )
        ]
    if table is MEMBERSHIPS:
        days = duration_days(col("purchase_date"), col("expiry_date"))
        tier = col("membership_type")
        return [
            build_ranking_struct("expiry_date", "membership_type").alias(
                "latest_membership"
            ),
            *(
                when(tier == name, days).alias(column)
                for name, column in TIER_DURATION_COLUMNS.items()
            ),
        ]
    return [
        col("transaction_time").alias("first_transaction_date"),
        col("transaction_time").alias("last_transaction_date"),
        lit(1).alias("total_transactions"),
        col("transaction_amount").alias("total_spent"),
    ]


def facts_to_metrics(
    transactions: DataFrame, memberships: DataFrame, activity: DataFrame
) -> list[DataFrame]:
    """Project each clean fact table to unaggregated user metrics, one row per fact."""
    facts = zip(FACT_TABLES, (transactions, memberships, activity))
    return [df.select("user_id", *fact_metric_columns(table)) for table, df in facts]


def metric_merge_exprs(metrics: DataFrame) -> list[Column]:
    """Return the aggregate expressions that merge the metric columns present in ``metrics``."""
    columns = set(metrics.columns)
    return [
        agg_fn(name).alias(name)
        for name, agg_fn in _METRIC_AGGREGATORS.items()
        if name in columns
    ]


def merge_metrics(metrics: DataFrame) -> DataFrame:
    """Merge partial metrics into one row per user."""
    return metrics.groupBy("user_id").agg(*metric_merge_exprs(metrics))


def aggregate_metrics_per_table(shop: Shop) -> list[DataFrame]:
    """Aggregate user metrics for each fact table. Only partial aggregates are shuffled."""
    fact_metrics = facts_to_metrics(shop.transactions, shop.memberships, shop.activity)
    return [merge_metrics(metrics) for metrics in fact_metrics]


def user_figures(shop: Shop) -> DataFrame:
    """Compute the metrics for every user id that appears in a fact table."""
    return merge_metrics(union_all(aggregate_metrics_per_table(shop)))


def select_profile_columns(df: DataFrame) -> DataFrame:
    """Convert merged metrics to profile columns. Missing numbers become 0; other nulls remain."""
    profiles = df.withColumns(
        {
            "total_spent": to_money(null_to_zero("total_spent")),
            **{
                name: null_to_zero(name)
                for name in ("total_transactions", *TIER_DURATION_COLUMNS.values())
            },
            "last_membership": col("latest_membership.kind"),
            "last_membership_expiry_date": col("latest_membership.time"),
            "last_activity": col("latest_activity.kind"),
            "last_activity_date": col("latest_activity.time"),
        }
    )
    columns = set(profiles.columns)
    return profiles.select(*(name for name in PROFILE_TYPES if name in columns))


def build_profiles(users: DataFrame, metrics: DataFrame) -> DataFrame:
    """Build one profile per row of ``users``, preserving duplicate user ids."""
    return select_profile_columns(lookup_join(users, metrics, ["user_id"], "left"))


def build_account_profiles(shop: Shop) -> DataFrame:
    """Build one profile per deduplicated account, as stored in the warehouse.

    All inputs are unique on ``user_id`` and already partitioned by it, so the joins add no shuffle.
    """
    accounts = deduplicate_users(shop.users)
    for metrics in aggregate_metrics_per_table(shop):
        accounts = accounts.join(metrics, "user_id", "left")
    return select_profile_columns(accounts)


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile for every user row: contact details, spend, memberships and last activity.

    The last membership is the one with the latest expiry. Ties go to the first inserted row.
    Membership durations are summed without removing overlaps.
    """
    shop = Shop.read(spark, data_dir)
    return build_profiles(shop.users, user_figures(shop))
