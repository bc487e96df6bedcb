"""Tests for job reruns, restarts and the CLI."""

import logging
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tallyhouse import cli
from tallyhouse.catalog import STREAMS, discover_queries
from tallyhouse.plans.shop.extract import Shop
from tallyhouse.plans.shop.profiles import build_account_profiles
from tallyhouse.plans.warehouse import incremental
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import TRANSACTIONS
from tests.support import (
    to_multiset,
    write_data_dir,
    write_table,
)

YESTERDAY = date(2025, 4, 3)
TODAY = date(2025, 4, 4)


def test_daily_incremental_runs_match_full_recompute(spark, tmp_path, sample_dir):
    profile_store = incremental.ProfileStore(spark, str(tmp_path))
    for run_date in YESTERDAY - timedelta(days=1), YESTERDAY:
        profile_store.refresh(Shop.read_as_of(spark, sample_dir, run_date), run_date)
    for run_date in TODAY, TODAY + timedelta(days=1):
        profile_store.refresh(Shop.read(spark, sample_dir), run_date)
    expected_df = build_account_profiles(Shop.read(spark, sample_dir))
    assert to_multiset(profile_store.profiles().drop("change_type")) == to_multiset(
        expected_df
    )
    folders = TableStore(spark, str(tmp_path)).files("figures").folders
    initial_count, *daily_counts, final_count = (
        spark.read.parquet(f"{tmp_path}/{name}").count() for name in folders
    )
    assert (
        all(0 < user_count < initial_count / 2 for user_count in daily_counts)
        and final_count == 0
    )


def test_upserts_are_idempotent_and_order_independent(spark, tmp_path, awkward_dir):
    ledger = incremental.open_transaction_ledger(TableStore(spark, str(tmp_path)))
    transactions_df = TRANSACTIONS.read_clean(spark, awkward_dir)
    for batch_id in (2, 0, 1, 0):
        incremental.merge_transactions(
            ledger, transactions_df.where(f"pmod(row_pos, 3) = {batch_id}")
        )
    expected_df = incremental.transactions_upsert(spark, awkward_dir, cuts=())
    assert to_multiset(ledger.read().select(expected_df.columns)) == to_multiset(
        expected_df
    )


def test_refresh_command_requires_source_and_reports_failure(spark, tmp_path):
    command = ["refresh", "--warehouse", str(tmp_path), "--pause", "0"]
    with pytest.raises(SystemExit, match="2"):
        cli.main(command)
    assert cli.main([*command, "--data-dir", str(tmp_path)]) == 1


def test_query_command_defaults_as_of_to_today(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "now", lambda: datetime(2040, 6, 1, 12))
    data_dir = write_data_dir(tmp_path, employees=[(1, "E1", 1, 1, date(2030, 1, 1))])
    command = ["query", "long_tenure_employees", "--data-dir", data_dir]
    assert cli.main([*command, "--output", f"{tmp_path}/out"]) == 0
    assert spark.read.parquet(f"{tmp_path}/out").collect() == [("E1", 10)]


def test_query_command_passes_typed_parameters(spark, tmp_path, awkward_dir):
    command = [
        "query",
        "history_as_of",
        "--data-dir",
        awkward_dir,
        "--output",
        f"{tmp_path}/out",
    ]
    assert cli.main([*command, "--set", "colour=red"]) == 1
    assert cli.main([*command, "--set", "moments=2024-05-01,2024-06-01"]) == 0
    dates_df = (
        spark.read.parquet(f"{tmp_path}/out")
        .select(col("as_of").cast("date"))
        .distinct()
    )
    assert to_multiset(dates_df) == to_multiset(
        [(date(2024, 5, 1),), (date(2024, 6, 1),)]
    )


def test_stream_command_processes_backlog_and_stops(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    target = str(tmp_path / "target")
    write_table(
        tmp_path / "inbox/salaries.parquet/0.parquet", "salaries", [(1, 5, TODAY)]
    )
    assert (
        cli.main(["stream", "salary_changes", "--inbox", inbox, "--target", target])
        == 0
    )
    result_df = STREAMS["salary_changes"](spark, inbox, target).result()
    assert result_df.collect() == [(1, 5, TODAY, None, None)]


def test_list_command_describes_all_queries_and_streams(capsys):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 2 * (
        len(discover_queries()) + len(STREAMS)
    )
