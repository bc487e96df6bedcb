"""Tests for table publishing, upserts and lookups."""

import csv
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, when

from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.monthly_table import MonthlyTable
from tallyhouse.sources.store import ConcurrentWriteError, TableStore
from tests.support import to_multiset, create_df, get_physical_plan


@pytest.fixture
def open_store(spark, tmp_path):
    return lambda: TableStore(spark, str(tmp_path / "a store"))


def test_failed_write_publishes_no_tables(spark, open_store):
    open_store().replace({"a": spark.range(1), "b": spark.range(1)}, run=1)
    failing_df = spark.range(3).where(assert_true(col("id") < 2).isNull())
    with pytest.raises(PySparkException):
        open_store().replace({"a": spark.range(5), "b": failing_df}, run=2)
    store = open_store()
    assert (
        store.read("a").count()
        == store.read("b").count()
        == store.properties["run"]
        == 1
    )


def test_reader_keeps_snapshot_and_stale_writer_fails(spark, open_store):
    open_store().replace({"a": spark.range(1)})
    stale_store = open_store()
    open_store().replace({"a": spark.range(2)})
    assert stale_store.read("a").count() == 1
    with pytest.raises(ConcurrentWriteError):
        stale_store.replace({"a": spark.range(3)})
    assert open_store().read("a").count() == 2


def test_store_opens_latest_version(open_store):
    for version in range(1, 12):
        open_store().publish({}, last=version)
        assert open_store().properties == {"last": version}


def test_reading_missing_table_raises_unless_schema_is_given(open_store):
    assert open_store().read("a", "id int").collect() == []
    with pytest.raises(LookupError):
        open_store().read("a")


def test_unused_folders_are_not_referenced_by_published_tables(spark, open_store):
    store = open_store()
    store.replace({"a": spark.range(1)})
    superseded_files = store.files("a")
    splits = store.write_split(
        spark.range(4), when(col("id") < 2, "a: 1").otherwise("b")
    )
    store.publish({"a": splits["a: 1"]})
    unused = (superseded_files + splits["b"]).folders
    assert sorted(store.unused_folders()) == sorted(
        f"{store.root}/{name}" for name in unused
    )
    assert to_multiset(store.read("a")) == to_multiset([(0,), (1,)])


def test_compaction_preserves_upserts_and_deletes(spark, open_store):
    expected = {}
    for step in range(6):
        rows = [(key, step, key == step) for key in {0, step, step + 1, step + 2}]
        table = KeyedTable(open_store(), "t", ["key"], max_folders=3)
        table.upsert(create_df(spark, "key int, step int, gone boolean", rows), "gone")
        expected |= {
            key: None if is_deleted else step for key, step, is_deleted in rows
        }
        assert to_multiset(table.read()) == to_multiset(
            [item for item in expected.items() if item[1] is not None]
        )
        assert len(table.store.files("t").folders) <= 3


def test_small_upserts_are_compacted_without_rewriting_large_table(spark, open_store):
    table = KeyedTable(open_store(), "t", ["id"], max_folders=3)
    table.upsert(spark.range(100_000))
    (base_folder,) = table.store.files("t").folders
    for key in range(5):
        table.upsert(create_df(spark, "id bigint, gone boolean", [(key, True)]), "gone")
        assert table.store.files("t").folders[0] == base_folder
        assert len(table.store.files("t").folders) <= 3
    assert table.read().agg(F.min("id"), count("*")).first() == (5, 99_995)
    keys_df = create_df(spark, "id bigint", [(4,), (5,), (99_999,), (100_000,)])
    assert to_multiset(table.lookup(keys_df, ["id"])) == to_multiset([(5,), (99_999,)])
    assert "GreaterThanOrEqual(id,99999)" in get_physical_plan(
        table.lookup(keys_df, ["id"])
    )


def test_time_lookup_reads_only_requested_ranges(spark, open_store):
    def create_timestamps_df(*date_hours: str):
        return create_df(
            spark,
            "time timestamp_ntz",
            [(f"{date_hour}:00:00",) for date_hour in date_hours],
        )

    table = MonthlyTable(open_store(), "t", "time")
    for batch in (
        ["2024-01-31T10", "2024-02-01T09", "2024-02-01T11"],
        [],
        ["2024-02-29T10"],
    ):
        table.store.publish(table.write(create_timestamps_df(*batch)))
    result_df = table.around(
        create_timestamps_df("2024-02-01T10", "2024-02-01T12", "1970-01-01T00")
    )
    assert result_df.collect() == [(datetime(2024, 2, 1, 11),)]
    assert "GreaterThanOrEqual(_second," in get_physical_plan(result_df)
    assert (len(result_df.inputFiles()), table.read().count()) == (2, 4)
