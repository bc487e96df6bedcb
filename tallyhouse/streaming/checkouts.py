"""Detect abandoned checkouts from the activity and transaction streams."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_dt_interval, pmod

from tallyhouse.functions.times import epoch_seconds
from tallyhouse.operators.joins import lookup_join, semi_join, union_all
from tallyhouse.plans.shop.activity import CHECKOUT
from tallyhouse.session import materialize
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.monthly_table import MonthlyTable
from tallyhouse.sources.store import Files, TableStore
from tallyhouse.sources.tables import ACTIVITY, TRANSACTIONS
from tallyhouse.streaming.job import StreamJob

PAYMENT_WINDOW_SECONDS = 1_800
CHECKOUT_COLUMNS = ("row_pos", "activity_id", "user_id", "checkout_time")

_SLOT_KEYS = ["user_id", "slot"]


class AbandonedCheckouts(StreamJob):
    """Track checkouts with no payment by the same user in the following 30 minutes.

    Checkouts and payments may arrive in any order and arbitrarily late. Events are bucketed into
    slots the length of the payment window, so two timestamps determine which of a user's checkouts
    in a slot are paid: the last payment in that slot and the first payment in the next. Checkouts
    are joined to these aggregates rather than to individual payments.
    """

    def stream(self) -> DataFrame:
        checkouts = (
            self.arriving_clean(ACTIVITY)
            .where(col("activity_type") == CHECKOUT)
            .withColumnRenamed("activity_date", "checkout_time")
            .select(*CHECKOUT_COLUMNS)
        )
        payments = (
            self.arriving_clean(TRANSACTIONS)
            .where(col("transaction_amount") > 0)
            .select("user_id", col("transaction_time").alias("paid_at"))
        )
        event_time = coalesce("checkout_time", "paid_at")
        slot = event_time - _seconds_interval(
            pmod(epoch_seconds(event_time), lit(PAYMENT_WINDOW_SECONDS))
        )
        return union_all([checkouts, payments]).withColumn("slot", slot)

    def apply(self, batch: DataFrame, store: TableStore) -> Mapping[str, Files]:
        batch = materialize(batch)
        unpaid = _open_unpaid_table(store)
        slots = MonthlyTable(store, "payment_slots", "slot")
        new_checkouts = batch.where(col("paid_at").isNull()).drop("paid_at")
        payments = batch.where(col("paid_at").isNotNull())
        new_slots = materialize(_aggregate_slots(_payments_to_slot_rows(payments)))

        checkouts = new_checkouts.withColumn("listed", lit(False))
        payment_bounds = new_slots
        if unpaid.exists:
            affected = unpaid.lookup(_with_slot_start(new_slots), unpaid.keys[:2]).drop(
                "slot_start"
            )
            stored_slots = semi_join(
                slots.around(new_checkouts), new_checkouts, _SLOT_KEYS
            )
            checkouts = checkouts.unionByName(affected.withColumn("listed", lit(True)))
            payment_bounds = _aggregate_slots(new_slots.unionByName(stored_slots))

        deadline = col("checkout_time") + _seconds_interval(lit(PAYMENT_WINDOW_SECONDS))
        is_paid = (col("last_here") >= col("checkout_time")) | (
            col("first_next") <= deadline
        )
        # Insert new unpaid checkouts and delete stored checkouts that are now paid.
        changes = lookup_join(checkouts, payment_bounds, _SLOT_KEYS, "left").where(
            coalesce(is_paid, lit(False)) == col("listed")
        )
        changes = _with_slot_start(changes.select(*checkouts.columns))
        return {
            unpaid.name: unpaid.write(changes, deleted="listed"),
            **slots.write(new_slots),
        }

    def result(self) -> DataFrame:
        return _open_unpaid_table(self.store()).read().select(*CHECKOUT_COLUMNS)


def _open_unpaid_table(store: TableStore) -> KeyedTable:
    return KeyedTable(store, "unpaid_checkouts", ["slot_start", "user_id", "row_pos"])


def _with_slot_start(df: DataFrame) -> DataFrame:
    """Add the slot start in epoch seconds, the sort and lookup key for unpaid checkouts."""
    return df.withColumn("slot_start", epoch_seconds(col("slot")))


def _seconds_interval(seconds: Column) -> Column:
    return make_dt_interval(secs=seconds)


def _payments_to_slot_rows(payments: DataFrame) -> DataFrame:
    """Emit two rows per payment: one for its own slot and one for the previous slot."""
    previous_slot = (
        col("slot") - _seconds_interval(lit(PAYMENT_WINDOW_SECONDS))
    ).alias("slot")
    current_rows = payments.select(*_SLOT_KEYS, col("paid_at").alias("last_here"))
    previous_rows = payments.select(
        "user_id", previous_slot, col("paid_at").alias("first_next")
    )
    return union_all([current_rows, previous_rows])


def _aggregate_slots(slot_rows: DataFrame) -> DataFrame:
    return slot_rows.groupBy(*_SLOT_KEYS).agg(
        F.max("last_here").alias("last_here"), F.min("first_next").alias("first_next")
    )
