"""Helpers for building small tables and comparing results."""

import math
from collections import Counter
from collections.abc import Iterator
from contextlib import closing, contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.definitions import build_standalone_sql
from tallyhouse.operators.literals import literal_table

_ACCOUNT_SCHEMA = "user_id string, name string, email string, phone string"
SCHEMAS = {
    "departments": "id int64, name string",
    "employees": "id int64, name string, department_id int64, first_salary int32, hire_date date32",
    "salaries": "employee_id int64, salary int32, effective_date date32",
    "hr_csv_lines": "line_id int64, delivery string, file_name string, line_no int64, line string",
    "sheet_cells": "cell_id int64, workbook string, sheet_name string, row_no int64, cell string",
    "shop_users": f"row_pos int64, {_ACCOUNT_SCHEMA}",
    "app_users": f"row_pos int64, {_ACCOUNT_SCHEMA}",
    "account_reviews": "review_id int64, user_id int64, other_user_id int64, same_person bool, "
    "reviewed_at timestamp[us]",
    "fraud_reports": "report_id int64, transaction_id string, reported_at timestamp[us]",
    "user_extracts": f"row_pos int64, extract_date date32, {_ACCOUNT_SCHEMA}",
    "shop_transactions": "row_pos int64, transaction_id string, user_id string, "
    "transaction_amount string, transaction_time string, arrived_at timestamp[us]",
    "membership_purchases": "row_pos int64, membership_id string, user_id string, "
    "membership_type string, purchase_date string, expiry_date string, arrived_at timestamp[us]",
    "user_activity": "row_pos int64, activity_id string, user_id string, activity_type string, "
    "activity_date string, arrived_at timestamp[us]",
    "mdr_data": "row_pos int64, membership_type string, mdr_percentage string",
}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows of a source table as one Parquet file."""
    schema = pa.schema(tuple(field.split()) for field in SCHEMAS[name].split(", "))
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_data_dir(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every source table to a data directory, leaving unspecified tables empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_files(base_dir: Path, files: dict[str, str]) -> str:
    """Write text files from a mapping of relative paths to contents."""
    for relative_path, content in files.items():
        (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / relative_path).write_bytes(content.encode())
    return str(base_dir)


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a small DataFrame from a DDL schema and row tuples."""
    column_names = [field.split()[0] for field in schema.split(", ")]
    return literal_table(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def insert_rows(
    spark: SparkSession, url: str, table: str, columns: str, rows: list[tuple]
) -> None:
    """Insert rows over JDBC, creating the table if needed. Untyped columns default to VARCHAR."""
    typed_columns = (
        f"{column} VARCHAR(9999)".split()[:2] for column in columns.split(", ")
    )
    columns_ddl = ", ".join(f'"{name}" {sql_type}' for name, sql_type in typed_columns)
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        if (
            not connection.getMetaData()
            .getTables(None, None, table.upper(), None)
            .next()
        ):
            connection.createStatement().execute(
                f"CREATE TABLE {table} ({columns_ddl})"
            )
        for row in rows:
            placeholders = ", ".join("?" * len(row))
            statement = connection.prepareStatement(
                f"INSERT INTO {table} VALUES ({placeholders})"
            )
            for index, value in enumerate(row, 1):
                statement.setString(index, None if value is None else str(value))
            statement.execute()


def to_multiset(rows: DataFrame | list[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in DuckDB over the tables in ``data_dir``. It may use the library's definitions."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "**" / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection.execute(build_standalone_sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert schema and rows match the SQL result within float tolerance; return the row count."""
    cursor = run_sql(sql, data_dir)
    sql_types = [(name, str(dtype).lower()) for name, dtype, *_ in cursor.description]
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in sql_types
    ]
    actual = to_multiset(df)
    expected = to_multiset(cursor.fetchall())
    extra = _sort_rows(actual - expected)
    missing = _sort_rows(expected - actual)
    assert len(extra) == len(
        missing
    ), f"unexpected: {extra[:3]}, missing: {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    return actual.total()


def _sort_rows(rows: Counter) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(rows.elements(), key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After ``collect``, this is the final executed plan."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


class ShuffleStats(NamedTuple):
    """Row schema and number of records written for one shuffle."""

    schema: str
    rows: int


def collect_shuffle_stats(df: DataFrame) -> list[ShuffleStats]:
    """Run the query and return statistics for each shuffle in the executed plan."""

    def walk_plan(node) -> Iterator[ShuffleStats]:
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            yield ShuffleStats(node.schema().catalogString(), records_written)
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan()))
