"""Customer segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, log1p

from tallyhouse.operators.learning import fit_clusters, standardised
from tallyhouse.plans.shop.extract import Shop
from tallyhouse.plans.shop.quality import count_rows_per_user
from tallyhouse.session import materialize

FEATURE_COLUMNS = (
    "total_transactions",
    "total_spent",
    "activity_rows",
    "membership_rows",
)


def user_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5
) -> DataFrame:
    """Cluster all accounts by spend, activity and memberships, from least to most engaged.

    Features are log-scaled so that a few very large accounts do not dominate the clustering.
    """
    accounts = materialize(
        count_rows_per_user(Shop.read(spark, data_dir))
        .where(col("user_rows") > 0)
        .withColumnRenamed("transaction_rows", "total_transactions")
        .withColumnRenamed("total_amount", "total_spent")
        .select("user_id", *FEATURE_COLUMNS)
    )
    log_features = {name: log1p(greatest(name, lit(0))) for name in FEATURE_COLUMNS}
    scaled_features = list(standardised(accounts, log_features).values())
    return accounts.withColumn(
        "segment", fit_clusters(accounts, scaled_features, segments)
    )
