"""Validate, load and report on the CSV files delivered by subsidiaries.

A delivery consists of one subsidiary's three files, and its ids are scoped to that delivery.
Each delivery loads atomically: either all of its records are loaded or none are.
"""

import logging
from collections.abc import Iterable
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, when

from tallyhouse.functions.parsing import BIGINT, DATE, INT
from tallyhouse.operators.constraints import (
    find_null_violations,
    find_orphans,
    find_duplicate_values,
)
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.plans.workforce.questions import build_report_sections
from tallyhouse.plans.workforce.records import (
    FOREIGN_KEYS,
    Workforce,
    coalesce_listing_columns,
)
from tallyhouse.session import materialize_as_parquet, run_concurrently
from tallyhouse.sources.csv_files import (
    CsvLayout,
    StoredLines,
    parse_lines,
    select_valid_records,
    scan_lines,
)
from tallyhouse.sources.reports import Report
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import CSV_LINES

logger = logging.getLogger(__name__)

LAYOUTS = {
    "departments": CsvLayout("departments.csv", {"id": BIGINT, "name": None}),
    "employees": CsvLayout(
        "employees.csv",
        {
            "id": BIGINT,
            "name": None,
            "department_id": BIGINT,
            "first_salary": INT,
            "hire_date": DATE,
        },
    ),
    "salaries": CsvLayout(
        "salaries.csv", {"employee_id": BIGINT, "salary": INT, "effective_date": DATE}
    ),
}
NULLABLE_COLUMNS = ("employee_id",)
# Maps each column that must be unique within a delivery to the tables the constraint applies to.
UNIQUE_CONSTRAINTS = {"id": ("departments", "employees"), "name": ("departments",)}
SCOPE_COLUMNS = ("delivery",)
VIOLATIONS_TABLE = "faults"

_LINE_COLUMNS = ("file_name", "line_id", "line_no")


def missing_values(parsed: DataFrame) -> DataFrame:
    """Return one row for each null in a record's required columns."""
    required_when = {
        column: _is_record_of(
            table for table in LAYOUTS if column in LAYOUTS[table].columns
        )
        for layout in LAYOUTS.values()
        for column in layout.columns
        if column not in NULLABLE_COLUMNS
    }
    return find_null_violations(parsed, required_when)


def find_unique_violations(parsed: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return one row per value that violates a unique constraint within its delivery."""
    keys = {
        column: when(_is_record_of(tables), col(column).cast("string"))
        for column, tables in UNIQUE_CONSTRAINTS.items()
    }
    key_values = (
        parsed.where(_is_record_of(chain(*UNIQUE_CONSTRAINTS.values())))
        .withColumns(keys)
        .unpivot(
            [*SCOPE_COLUMNS, *_LINE_COLUMNS], list(keys), "column_name", "key_value"
        )
    )
    group_cols = [*SCOPE_COLUMNS, "file_name", "column_name"]
    return find_duplicate_values(
        key_values,
        "key_value",
        group_cols,
        first_line_no=F.min("line_no"),
        **extra_aggs,
    )


def find_foreign_key_violations(parsed: DataFrame) -> DataFrame:
    """Return the records that reference a department or employee missing from their delivery."""
    records = {
        table: select_valid_records(parsed, layout) for table, layout in LAYOUTS.items()
    }
    return union_all(
        find_orphans(
            records[key.child], records[key.parent], key, SCOPE_COLUMNS
        ).withColumns({"column_name": lit(key.column), "missing_id": col(key.column)})
        for key in FOREIGN_KEYS
    )


def find_violations(parsed: DataFrame) -> DataFrame:
    """Return every violation that rejects a delivery, with its file, line and column."""
    duplicates = find_unique_violations(parsed, line_id=min_by("line_id", "line_no"))
    violations_by_type = {
        "malformed_line": parsed.where("malformed").withColumn(
            "column_name", lit(None)
        ),
        "missing_value": missing_values(parsed),
        "repeated_key": duplicates.withColumnRenamed("first_line_no", "line_no"),
        "missing_parent": find_foreign_key_violations(parsed),
    }
    return union_all(
        df.select(
            *SCOPE_COLUMNS,
            *_LINE_COLUMNS,
            "column_name",
            lit(violation_type).alias("fault"),
        )
        for violation_type, df in violations_by_type.items()
    )


def load_deliveries(spark: SparkSession, input_dir: str, target_dir: str) -> Workforce:
    """Load every valid delivery under ``input_dir`` into three typed tables.

    The tables overwrite any previous load. They are published together with the ``faults``
    table, which records why each invalid delivery was rejected.
    """
    stored_lines = StoredLines(
        parse_lines(scan_lines(spark, input_dir), list(LAYOUTS.values()))
    )
    parsed = stored_lines.without_headers()
    store = TableStore(spark, target_dir)
    violation_files = store.write(
        stored_lines.numbered(find_violations(parsed)).drop("line_id")
    )
    rejected = store.scan(violation_files).select(*SCOPE_COLUMNS).distinct()
    accepted = lookup_join(parsed, rejected, SCOPE_COLUMNS, "left_anti")
    tables = {
        table: select_valid_records(accepted, layout).select(
            *SCOPE_COLUMNS, *layout.columns
        )
        for table, layout in LAYOUTS.items()
    }
    actions = [lambda: store.write_all(tables), lambda: rejected.count()]
    table_files, rejected_count = run_concurrently(
        spark, lambda action: action(), actions
    ).values()
    store.publish({**table_files, VIOLATIONS_TABLE: violation_files})
    if rejected_count:
        logger.warning(
            "Refused %d deliveries; see table %s in %s",
            rejected_count,
            VIOLATIONS_TABLE,
            target_dir,
        )
    return Workforce.published(store, SCOPE_COLUMNS)


def report_on_deliveries(
    spark: SparkSession, input_dir: str, report_dir: str, as_of: date
) -> Report:
    """Load the deliveries and write the four report sections for each, dated ``as_of``.

    The loaded tables and their violations are stored under ``<report_dir>/tables``.
    """
    workforce = load_deliveries(spark, input_dir, f"{report_dir}/tables")
    report = Report(spark, report_dir, as_of)
    report.write(build_report_sections(workforce, as_of))
    return report


def flatten_report(report: Report) -> DataFrame:
    """Union a delivery report's four sections into one table with a subject and metric per row."""
    combined = union_all(
        section.withColumn("section_name", lit(name))
        for name, section in report.sections().items()
    )

    def cast_to_double(name: str) -> Column:
        return col(name).cast("double")

    metrics = map(
        cast_to_double, ("working_years", "avg_salary", "salary", "increase_pct")
    )
    return combined.select(
        *SCOPE_COLUMNS,
        "section_name",
        coalesce("department_id", "employee_id").alias("subject_id"),
        coalesce("name", "employee_name").alias("name"),
        "department_name",
        coalesce(*metrics).alias("figure"),
    )


def _is_record_of(tables: Iterable[str]) -> Column:
    file_names = [LAYOUTS[table].file_name for table in tables]
    return col("file_name").isin(file_names) & ~col("malformed")


def _parse_archived_lines(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    return parse_lines(CSV_LINES.read(spark, data_dir), list(LAYOUTS.values()), strict)


def csv_typed_read(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse the delivered CSV lines into typed columns and flag malformed lines."""
    parsed = _parse_archived_lines(spark, data_dir, strict)
    return coalesce_listing_columns(
        parsed, ["line_id", *SCOPE_COLUMNS, "file_name", "malformed"]
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the required columns of the delivered files."""
    violations = missing_values(_parse_archived_lines(spark, data_dir))
    return violations.select("line_id", *SCOPE_COLUMNS, "file_name", "column_name")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids and department names within each delivery."""
    return find_unique_violations(_parse_archived_lines(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered employees with no matching department and salaries with no matching employee."""
    violations = find_foreign_key_violations(_parse_archived_lines(spark, data_dir))
    return violations.select(
        "line_id", *SCOPE_COLUMNS, "file_name", "column_name", "missing_id"
    )


def delivery_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations by delivery, file and type, with the first affected line number."""
    return (
        find_violations(materialize_as_parquet(_parse_archived_lines(spark, data_dir)))
        .groupBy(*SCOPE_COLUMNS, "file_name", "fault")
        .agg(count("*").alias("faults"), F.min("line_no").alias("first_line_no"))
    )
