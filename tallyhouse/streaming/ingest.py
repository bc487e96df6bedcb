"""Streaming ingestion jobs for validation, deduplication and history tracking."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.operators.joins import union_all
from tallyhouse.plans.shop.extract import (
    quarantine_table_name,
    write_clean_and_quarantine,
)
from tallyhouse.plans.warehouse.contacts import CONTACT_HISTORY_LAYOUT, load_extracts
from tallyhouse.session import materialize
from tallyhouse.sources.history_table import HistoryTable
from tallyhouse.sources.monthly_table import MonthlyTable
from tallyhouse.sources.store import Files, TableStore
from tallyhouse.sources.tables import ACTIVITY, CLEAN, TRANSACTIONS, USER_EXTRACTS
from tallyhouse.streaming.job import StreamJob


class TransactionIngest(StreamJob):
    """Append clean transactions to a typed table and quarantine the rest."""

    def stream(self) -> DataFrame:
        return self.arriving(TRANSACTIONS)

    def apply(self, batch: DataFrame, store: TableStore) -> Mapping[str, Files]:
        files_by_table = write_clean_and_quarantine(TRANSACTIONS, batch, store)
        return {
            name: store.extended(name, files) for name, files in files_by_table.items()
        }

    def result(self) -> DataFrame:
        """Return every ingested row with its validation result, plus typed values if clean."""
        store = self.store()
        clean = store.read(TRANSACTIONS.name).withColumn("verdict", lit(CLEAN))
        return union_all(
            [clean, store.read(quarantine_table_name(TRANSACTIONS))]
        ).select(
            "row_pos",
            "verdict",
            "transaction_id",
            "user_id",
            col("transaction_amount").alias("amount"),
            "transaction_time",
        )


class ActivityDedup(StreamJob):
    """Deduplicate activity events, no matter how late a duplicate arrives.

    The stored events serve as the deduplication state. A duplicate has the same event time as the
    original, so each batch is compared only with the time ranges it overlaps.
    """

    def stream(self) -> DataFrame:
        return self.arriving_clean(ACTIVITY).select(*ACTIVITY.texts)

    def apply(self, batch: DataFrame, store: TableStore) -> Mapping[str, Files]:
        events_table = _open_events_table(store)
        if not events_table.exists:
            return events_table.write(batch.distinct())
        events = materialize(batch.distinct())
        # Spark can broadcast a small batch for a semi-join, but not for the anti-join directly.
        duplicates = events_table.around(events).join(
            events, events.columns, "left_semi"
        )
        return events_table.write(events.join(duplicates, events.columns, "left_anti"))

    def result(self) -> DataFrame:
        return _open_events_table(self.store()).read()


class ContactHistory(StreamJob):
    """Merge account extracts into the contact history as they arrive.

    A user missing from an extract is treated as deleted, so extracts must be delivered atomically:
    write each one to a staging location, then move its directory into the inbox.
    """

    def stream(self) -> DataFrame:
        if self.max_files:
            raise ValueError("A limit on files could split an extract over two batches")
        return self.arriving(USER_EXTRACTS)

    def apply(self, batch: DataFrame, store: TableStore) -> Mapping[str, Files]:
        # The history table commits its own writes and skips extracts it has already loaded.
        load_extracts(self._history(), batch)
        return {}

    def result(self) -> DataFrame:
        return self._history().versions()

    def _history(self) -> HistoryTable:
        return HistoryTable(
            self.spark, f"{self.target}/contacts", CONTACT_HISTORY_LAYOUT
        )


def _open_events_table(store: TableStore) -> MonthlyTable:
    return MonthlyTable(store, "events", "activity_date")
