"""Streaming aggregations per user, hour, membership tier and employee."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, stack

from tallyhouse.functions.numbers import money_sum, percent_change
from tallyhouse.functions.times import hour_start
from tallyhouse.operators.joins import build_range_filter, semi_join, union_all
from tallyhouse.plans.shop.profiles import (
    select_profile_columns,
    facts_to_metrics,
    merge_metrics,
)
from tallyhouse.plans.shop.tier_summary import price_sales, sales_per_tier
from tallyhouse.plans.workforce.records import get_current_and_previous_salaries
from tallyhouse.session import materialize
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.store import Files, TableStore
from tallyhouse.sources.tables import (
    ACTIVITY,
    FACT_TABLES,
    MEMBERSHIPS,
    RATES,
    SALARIES,
    TRANSACTIONS,
)
from tallyhouse.streaming.job import StreamJob

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"


class UpsertJob(StreamJob):
    """Base class for jobs that upsert each micro-batch into the table ``name`` on ``keys``."""

    output_mode = "update"
    name: str
    keys: tuple[str, ...]

    def apply(self, batch: DataFrame, store: TableStore) -> Mapping[str, Files]:
        return {self.name: self.table(store).write(batch)}

    def result(self) -> DataFrame:
        return self.table(self.store()).read()

    def table(self, store: TableStore) -> KeyedTable:
        """Return the job's target table in ``store``."""
        return KeyedTable(store, self.name, self.keys)


class UserFigures(UpsertJob):
    """Maintain transaction, membership and activity metrics for each user."""

    name, keys = "user_figures", ("user_id",)

    def stream(self) -> DataFrame:
        metric_dfs = facts_to_metrics(*map(self.arriving_clean, FACT_TABLES))
        return select_profile_columns(merge_metrics(union_all(metric_dfs)))


class HourlyActivity(UpsertJob):
    """Count total events and events that arrived over an hour late, per hour and activity type."""

    name, keys = "hourly_activity", ("hour_start", "activity_type")

    def stream(self) -> DataFrame:
        event_time = col("activity_date")
        is_late = col("arrived_at") > event_time + expr(LATENESS_THRESHOLD)
        return (
            self.arriving_clean(ACTIVITY)
            .groupBy(hour_start(event_time).alias("hour_start"), "activity_type")
            .agg(
                count("*").alias("event_count"),
                count_if(is_late).alias("late_events"),
            )
        )


class SalaryChanges(UpsertJob):
    """Maintain each employee's current and previous salary, allowing out-of-order changes."""

    name, keys = "salaries", ("employee_id",)

    def stream(self) -> DataFrame:
        return self.arriving(SALARIES)

    def apply(self, batch: DataFrame, store: TableStore) -> Mapping[str, Files]:
        # The latest two records overall are among the latest two stored and latest two incoming.
        candidates = self.table(store).with_stored(
            get_current_and_previous_salaries(batch)
        )
        unpivoted = stack(
            lit(2),
            "current_salary",
            "effective_date",
            "previous_salary",
            "previous_date",
        )
        history = candidates.select(
            "employee_id", unpivoted.alias("salary", "effective_date")
        ).dropna()
        return super().apply(get_current_and_previous_salaries(history), store)

    def result(self) -> DataFrame:
        increase_pct = percent_change(col("current_salary"), col("previous_salary"))
        return (
            super()
            .result()
            .drop("previous_date")
            .withColumn("increase_pct", increase_pct)
        )


class TierSummary(StreamJob):
    """Incrementally update the tier summary from the transaction and membership streams.

    Each batch joins new transactions to all memberships so far, and new memberships to earlier
    transactions. Both joins use the stored totals of only the users in the batch.
    """

    def stream(self) -> DataFrame:
        transactions = self.arriving_clean(TRANSACTIONS).select(
            "user_id", col("transaction_amount").alias("amount")
        )
        memberships = self.arriving_clean(MEMBERSHIPS).select(
            "user_id", "membership_type"
        )
        return union_all([transactions, memberships]).withColumn("rows", lit(1))

    def apply(self, batch: DataFrame, store: TableStore) -> Mapping[str, Files]:
        new_files = store.write(
            _aggregate_user_totals(batch).sortWithinPartitions("user_id")
        )
        new = store.scan(new_files)
        old = store.read("user_totals", new_files.schema)
        if "user_totals" in store.tables:
            pruned = old.where(build_range_filter(new, "user_id"))
            old = materialize(semi_join(pruned, new, ["user_id"]))
        delta = _aggregate_tier_sales(new, old.union(new)).union(
            _aggregate_tier_sales(old, new)
        )
        sales_files = store.write(
            delta.union(store.read("sales", delta.schema))
            .groupBy("membership_type")
            .agg(
                F.sum("transactions").alias("transactions"),
                money_sum("amount").alias("amount"),
            )
        )
        rates = RATES.read_clean(self.spark, self.data_dir or self.inbox)
        return {
            "user_totals": store.extended(
                "user_totals",
                new_files,
                lambda totals, _: _aggregate_user_totals(totals).orderBy("user_id"),
            ),
            "sales": sales_files,
            "summary": store.write(price_sales(store.scan(sales_files), rates)),
        }

    def result(self) -> DataFrame:
        return self.store().read("summary")


def _aggregate_user_totals(facts: DataFrame) -> DataFrame:
    """Sum row counts and amounts per user and tier. Transactions fall under a null tier."""
    return facts.groupBy("user_id", "membership_type").agg(
        F.sum("rows").alias("rows"), money_sum("amount").alias("amount")
    )


def _aggregate_tier_sales(
    transaction_totals: DataFrame, membership_totals: DataFrame
) -> DataFrame:
    tier = col("membership_type")
    row_count = col("rows")
    return sales_per_tier(
        transaction_totals.where(tier.isNull()).select(
            "user_id", row_count.alias("transactions"), "amount"
        ),
        membership_totals.where(tier.isNotNull()).select(
            "user_id", tier, row_count.alias("purchases")
        ),
    )
