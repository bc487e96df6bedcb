"""Test that streaming results match their SQL definitions regardless of input batching or order."""

import random
from datetime import datetime
from pathlib import Path

import pytest
from tallyhouse.definitions import load_definition
from tallyhouse.streaming.checkouts import AbandonedCheckouts
from tallyhouse.streaming.ingest import ContactHistory, TransactionIngest
from tests.support import write_table

SALES = "shop_transactions"
TERMS = "membership_purchases"
EVENTS = "user_activity"


def write_inbox_batch(
    inbox: Path, table: str, batch_id: int, rows: list[tuple]
) -> None:
    write_table(inbox / f"{table}.parquet" / f"{batch_id}.parquet", table, rows)


def split_into_batches(table: str, rows: list[tuple]) -> list[list[tuple]]:
    """Split rows into three batches followed by an empty batch.

    User extracts are kept whole and in date order; rows of other tables are shuffled.
    """
    if table == "user_extracts":
        extract_dates = sorted({row[1] for row in rows})
        date_groups = (extract_dates[:3], extract_dates[3:4], extract_dates[4:], [])
        return [[row for row in rows if row[1] in dates] for dates in date_groups]
    shuffled = random.Random(table).sample(rows, len(rows))
    return [shuffled[0::3], shuffled[1::3], shuffled[2::3], []]


def test_late_arriving_payment_clears_abandoned_checkout_across_month_boundary(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    arrived_at = datetime(2024, 6, 1)
    job = AbandonedCheckouts(spark, str(inbox), str(tmp_path / "target"))

    def make_checkout(user_id: int) -> tuple:
        return user_id, "A", str(user_id), "checkout", "2024-01-31 23:50:00", arrived_at

    def make_payment(user_id: int, time: str) -> tuple:
        return user_id, "T", str(user_id), "1", f"2024-02-01 {time}", arrived_at

    write_inbox_batch(inbox, EVENTS, 0, [make_checkout(1), make_checkout(2)])
    write_inbox_batch(inbox, SALES, 0, [make_payment(3, "00:20:00")])
    job.catch_up()
    assert sorted(row.user_id for row in job.result().collect()) == [1, 2]
    write_inbox_batch(inbox, EVENTS, 1, [make_checkout(3)])
    write_inbox_batch(
        inbox, SALES, 1, [make_payment(1, "00:20:00"), make_payment(2, "00:20:01")]
    )
    job.catch_up()
    assert [row.user_id for row in job.result().collect()] == [2]


def test_max_files_batches_backlog_but_is_rejected_for_extracts(
    spark, tmp_path, awkward_rows
):
    for batch_id, row in enumerate(awkward_rows[SALES][:3]):
        write_inbox_batch(tmp_path, SALES, batch_id, [row])
    job = TransactionIngest(spark, str(tmp_path), str(tmp_path / "target"), max_files=1)
    job.catch_up()
    assert (job.store().properties["last_batch"], job.result().count()) == (2, 3)
    with pytest.raises(ValueError, match="split an extract"):
        ContactHistory(
            spark, str(tmp_path), str(tmp_path / "other"), max_files=1
        ).start()
