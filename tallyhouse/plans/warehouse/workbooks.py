"""Ingest a shop's workbook exports into the warehouse."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import BUSINESS_DATE
from tallyhouse.plans.shop.extract import Shop, conform_to_raw_schema
from tallyhouse.plans.warehouse.daily import PROFILES, Warehouse
from tallyhouse.session import scratch_folder
from tallyhouse.sources.packed_sheets import (
    CELL_ID,
    StagingArea,
    validate_sheets,
    report_rejected_sheets,
)
from tallyhouse.sources.tables import SHEET_CELLS, TRANSACTIONS, USERS, TextTable

logger = logging.getLogger(__name__)

# Maps operational database table names to workbook sheet names, where they differ.
SHEET_NAMES = {USERS.name: "users", TRANSACTIONS.name: "transactions"}


def stage_workbooks(cells: DataFrame, staging_dir: str) -> StagingArea:
    """Stage the sheets under ``staging_dir`` and log a warning if any are rejected."""
    staging = StagingArea(cells.sparkSession, staging_dir)
    staging.stage(cells)
    if rejected_count := staging.refused_sheets().count():
        logger.warning(
            "Refused %d sheets; the staging area in %s lists them",
            rejected_count,
            staging_dir,
        )
    return staging


def read_staged_shop(staging: StagingArea) -> Shop:
    """Read and clean the staged sheets. Missing sheets are empty and missing fields are null."""

    def read_raw(table: TextTable) -> DataFrame:
        staged = staging.table(SHEET_NAMES.get(table.name, table.name))
        return conform_to_raw_schema(table, staged, CELL_ID)

    return Shop.from_raw(read_raw)


def stage_packed_sheets(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Parse comma-delimited sheets into string-typed staging tables and list every staged field."""
    staging_dir = target or scratch_folder(spark, "staging")
    return stage_workbooks(SHEET_CELLS.read(spark, data_dir), staging_dir).fields()


def refused_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sheet that staging would reject, with the reason and the first invalid row."""
    return report_rejected_sheets(validate_sheets(SHEET_CELLS.read(spark, data_dir)))


def workbook_to_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = BUSINESS_DATE,
    target: str | None = None,
) -> DataFrame:
    """Stage workbook exports, load them into the warehouse and return the report's profiles."""
    root = target or scratch_folder(spark, "warehouse")
    staging = stage_workbooks(SHEET_CELLS.read(spark, data_dir), f"{root}/staging")
    warehouse = Warehouse(spark, root)
    warehouse.refresh(read_staged_shop(staging), as_of)
    return warehouse.report(as_of).read(PROFILES)
