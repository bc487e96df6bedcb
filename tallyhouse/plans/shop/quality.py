"""Data quality reports on the operational tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, when

from tallyhouse.functions.numbers import money_sum, null_to_zero
from tallyhouse.operators.joins import any_of, union_all
from tallyhouse.operators.literals import literal_table
from tallyhouse.plans.shop.extract import Shop
from tallyhouse.sources.tables import OPERATIONAL_TABLES

FACT_COUNT_COLUMNS = ("transaction_rows", "membership_rows", "activity_rows")


def count_rows_per_user(shop: Shop) -> DataFrame:
    """Return per-table row counts and the transaction total for every user id in any table."""
    sources = {
        "user_rows": shop.users.select("user_id"),
        "transaction_rows": shop.transactions.select("user_id", "transaction_amount"),
        "membership_rows": shop.memberships.select("user_id"),
        "activity_rows": shop.activity.select("user_id"),
    }
    return (
        union_all(df.withColumn(name, lit(True)) for name, df in sources.items())
        .groupBy("user_id")
        .agg(
            *(count(name).alias(name) for name in sources),
            money_sum("transaction_amount").alias("total_amount"),
        )
    )


def unmatched_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user ids with orphaned facts, which no profile includes, and accounts without facts."""
    has_account = col("user_rows") > 0
    has_facts = any_of(col(name) > 0 for name in FACT_COUNT_COLUMNS)
    finding = when(has_account, "no_facts").otherwise("no_user")
    return (
        count_rows_per_user(Shop.read(spark, data_dir))
        .where(has_account != has_facts)
        .select(
            "user_id", finding.alias("finding"), *FACT_COUNT_COLUMNS, "total_amount"
        )
    )


def source_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, empty, malformed and distinct values of every raw text column.

    Values are grouped first, so each distinct value is validated against its format only once.
    """
    value_counts = union_all(
        table.read(spark, data_dir)
        .unpivot([], list(table.texts), "column_name", "text")
        .groupBy("column_name", "text")
        .agg(lit(table.name).alias("table_name"), count("*").alias("rows"))
        for table in OPERATIONAL_TABLES
    )
    # Add a placeholder with no row count per column so empty tables still appear in the result.
    columns = [
        {"table_name": table.name, "column_name": name}
        for table in OPERATIONAL_TABLES
        for name in table.texts
    ]
    placeholders = literal_table(
        spark, columns, "table_name string, column_name string"
    )
    text = col("text")
    formats = {
        name: fmt for table in OPERATIONAL_TABLES for name, fmt in table.texts.items()
    }
    is_malformed = (text != "") & any_of(
        (col("column_name") == name) & ~fmt.accepts(text)
        for name, fmt in formats.items()
        if fmt
    )

    def count_rows_where(condition: Column) -> Column:
        return null_to_zero(F.sum(when(condition, col("rows"))))

    return (
        union_all([value_counts, placeholders])
        .groupBy("table_name", "column_name")
        .agg(
            null_to_zero(F.sum("rows")).alias("row_count"),
            count_rows_where(text.isNull()).alias("null_values"),
            count_rows_where(text == "").alias("empty_values"),
            count_rows_where(is_malformed).alias("malformed_values"),
            count_if(text != "").alias("distinct_values"),
            null_to_zero(F.max(length(text))).cast("bigint").alias("max_length"),
        )
    )
