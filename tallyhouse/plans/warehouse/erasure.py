"""Erase the data of deleted accounts from the archived extracts and fact tables.

Rows are matched on user id alone, because rows that fail other checks still hold personal data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.functions.parsing import USER_ID
from tallyhouse.operators.joins import salted_lookup_join, union_all
from tallyhouse.session import materialize_as_parquet, run_concurrently, scratch_folder
from tallyhouse.sources.store import Files, TableStore
from tallyhouse.sources.tables import FACT_TABLES, USER_EXTRACTS, USERS

_OWNER_ID_COLUMN = "_owner"


def find_deleted_accounts(raw_extracts: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Return each ``user_id`` that appears in an extract but not in the current users table."""
    archived_ids = _with_owner_id(raw_extracts).select(_OWNER_ID_COLUMN).distinct()
    current_ids = _with_owner_id(raw_users).select(_OWNER_ID_COLUMN).distinct()
    return (
        archived_ids.dropna()
        .join(current_ids, _OWNER_ID_COLUMN, "left_anti")
        .toDF("user_id")
    )


def erase_users(
    tables: dict[str, DataFrame], user_ids: DataFrame, store: TableStore
) -> DataFrame:
    """Publish the raw tables without the given users and return per-table reconciliation counts."""
    ids_to_erase = materialize_as_parquet(
        user_ids.toDF(_OWNER_ID_COLUMN).dropna().distinct()
    )

    def write_retained_rows(name: str) -> Files:
        retained = salted_lookup_join(
            _with_owner_id(tables[name]), ids_to_erase, [_OWNER_ID_COLUMN], "left_anti"
        )
        return store.write(retained.drop(_OWNER_ID_COLUMN))

    store.publish(run_concurrently(store.spark, write_retained_rows, tables))
    return union_all(
        _with_owner_id(raw)
        .groupBy(_OWNER_ID_COLUMN)
        .agg(count("*").alias("rows"))
        .join(ids_to_erase.withColumn("erased", lit(True)), _OWNER_ID_COLUMN, "left")
        .agg(
            lit(name).alias("table_name"),
            null_to_zero(F.sum("rows")).alias("rows_before"),
            null_to_zero(F.sum(when(col("erased"), col("rows")))).alias("rows_erased"),
            count("erased").alias("users_erased"),
        )
        .withColumn("rows_after", store.read(name).agg(count("*")).scalar())
        for name, raw in tables.items()
    )


def _with_owner_id(raw: DataFrame) -> DataFrame:
    return raw.withColumn(_OWNER_ID_COLUMN, USER_ID.parse(col("user_id")))


def user_erasure(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write the extracts and fact tables without deleted accounts and return erasure counts."""
    tables = {
        table.name: table.read(spark, data_dir)
        for table in (USER_EXTRACTS, *FACT_TABLES)
    }
    user_ids = find_deleted_accounts(
        tables[USER_EXTRACTS.name], USERS.read(spark, data_dir)
    )
    store = TableStore(spark, target or scratch_folder(spark, "erased"))
    return erase_users(tables, user_ids, store)
