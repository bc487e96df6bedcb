"""Incremental loads that read only newly arrived facts and write only the changed rows."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, when

from tallyhouse.defaults import ARRIVAL_CUTOFFS, BUSINESS_DATE, LAST_FULL_RUN
from tallyhouse.functions.times import moment
from tallyhouse.operators.diff import DELETE, INSERT, UNCHANGED, diff_snapshots
from tallyhouse.operators.joins import all_of, union_all
from tallyhouse.plans.shop.extract import Shop, deduplicate_users
from tallyhouse.plans.shop.profiles import (
    PROFILE_TYPES,
    build_profiles,
    merge_metrics,
    user_figures,
)
from tallyhouse.session import scratch_folder
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import FACT_TABLES, TRANSACTIONS

# A fact's arrival timestamp, as a string, and its row position in the source table.
Watermark = tuple[str, int]


class ProfileStore:
    """Persisted user profiles and the aggregate metrics used to refresh them incrementally.

    Metrics are also stored for user ids with no account, since one may be created later.
    Watermarks are published together with the metrics, so no fact is ever counted twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._store = TableStore(spark, root)
        self._profiles = KeyedTable(self._store, "profiles", ["user_id"])
        self._figures = KeyedTable(self._store, "figures", ["user_id"])

    def refresh(self, shop: Shop, run_date: date) -> None:
        """Update the profiles from all of the shop's accounts and its unprocessed facts.

        Facts must become visible in ``arrived_at``, ``row_pos`` order. Accounts arrive as a full
        snapshot, so all are compared. This is a no-op unless ``run_date`` is after the last run.
        """
        store, run_id = self._store, run_date.isoformat()
        if run_id <= store.properties.get("last_run", ""):
            return
        delta, watermarks = _get_new_facts(
            shop, store.properties.get("last_arrivals", {})
        )
        metric_files = self._figures.write(
            merge_metrics(self._figures.with_stored(user_figures(delta)))
        )
        profiles = build_profiles(
            deduplicate_users(shop.users), self._figures.read(metric_files)
        )
        if self._profiles.exists:
            changes = diff_snapshots(profiles, self._profiles.read(), ["user_id"])
        else:
            changes = profiles.withColumn("change_type", lit(INSERT))
        change_type = col("change_type")
        changes = changes.where(change_type != UNCHANGED).select(
            *PROFILE_TYPES,
            change_type,
            lit(run_id).alias("changed_in"),
            (change_type == DELETE).alias("gone"),
        )
        profile_files = self._profiles.write(changes, deleted="gone")
        tables = {self._figures.name: metric_files, self._profiles.name: profile_files}
        store.publish(tables, last_run=run_id, last_arrivals=watermarks)

    def profiles(self) -> DataFrame:
        """Return the current profiles with their ``change_type`` from the last run."""
        changed_in_last_run = col("changed_in") == self._store.properties.get(
            "last_run"
        )
        change_type = when(changed_in_last_run, col("change_type")).otherwise(UNCHANGED)
        return self._profiles.read().select(
            *PROFILE_TYPES, change_type.alias("change_type")
        )


def _get_new_facts(
    shop: Shop, watermarks: dict[str, Watermark]
) -> tuple[Shop, dict[str, Watermark]]:
    """Return the shop filtered to facts after ``watermarks``, and each table's updated watermark.

    Facts that arrive during the run are deferred to the next run.
    """
    new_facts = {
        table.name: shop.raw[table.name].where(
            _arrived_after(watermarks.get(table.name))
        )
        for table in FACT_TABLES
    }
    latest_arrivals = union_all(
        df.orderBy(desc("arrived_at"), desc("row_pos"))
        .limit(1)
        .select(lit(name).alias("name"), col("arrived_at").cast("string"), "row_pos")
        for name, df in new_facts.items()
    )
    new_watermarks = watermarks | {
        name: (ts, pos) for name, ts, pos in latest_arrivals.collect()
    }
    facts = {
        name: df.where(~_arrived_after(new_watermarks.get(name)))
        for name, df in new_facts.items()
    }
    return Shop({**shop.raw, **facts}), new_watermarks


def _arrived_after(watermark: Watermark | None) -> Column:
    if watermark is None:
        return lit(True)
    arrived_at = col("arrived_at")
    cutoff = moment(datetime.fromisoformat(watermark[0]))
    return (arrived_at > cutoff) | (
        (arrived_at == cutoff) & (col("row_pos") > watermark[1])
    )


def open_transaction_ledger(store: TableStore) -> KeyedTable:
    """Return the transactions table, keyed by transaction id."""
    return KeyedTable(store, "transactions", ["transaction_id"])


def merge_transactions(ledger: KeyedTable, transactions: DataFrame) -> None:
    """Upsert cleaned transactions, keeping each id's latest record and earliest arrival time.

    The merge is idempotent and independent of batch order.
    """
    record = struct("arrived_at", "row_pos", "user_id", "amount", "transaction_time")
    batch = transactions.withColumnRenamed("transaction_amount", "amount").withColumn(
        "first_arrived_at", col("arrived_at")
    )
    ledger.upsert(
        ledger.with_stored(batch)
        .groupBy("transaction_id")
        .agg(
            F.max(record).alias("latest"),
            F.min("first_arrived_at").alias("first_arrived_at"),
        )
        .select("transaction_id", "latest.*", "first_arrived_at")
    )


def incremental_profile_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = LAST_FULL_RUN,
    as_of: date = BUSINESS_DATE,
    target: str | None = None,
) -> DataFrame:
    """Build baseline profiles for an earlier date if needed, then refresh them incrementally."""
    store = ProfileStore(spark, target or scratch_folder(spark, "profiles"))
    store.refresh(Shop.read_as_of(spark, data_dir, since), since)
    arrived_since = col("arrived_at") >= moment(since)
    store.refresh(Shop.read(spark, data_dir).facts_where(arrived_since), as_of)
    return store.profiles()


def transactions_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    cuts: tuple[date, ...] = ARRIVAL_CUTOFFS,
    target: str | None = None,
) -> DataFrame:
    """Upsert transactions, batched by arrival time, into a table with one row per id."""
    ledger = open_transaction_ledger(
        TableStore(spark, target or scratch_folder(spark, "ledger"))
    )
    transactions = TRANSACTIONS.read_clean(spark, data_dir)
    arrived_at = col("arrived_at")
    cutoffs = [moment(cutoff_date) for cutoff_date in sorted(cuts)]
    for batch_index in range(len(cutoffs) + 1):
        after_start = all_of(arrived_at >= cutoff for cutoff in cutoffs[:batch_index])
        before_end = all_of(arrived_at < cutoff for cutoff in cutoffs[batch_index:])
        merge_transactions(ledger, transactions.where(after_start & before_end))
    return ledger.read().select(
        "transaction_id",
        "user_id",
        "amount",
        "transaction_time",
        "arrived_at",
        "first_arrived_at",
    )
