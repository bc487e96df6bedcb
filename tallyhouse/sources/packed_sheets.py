"""Stage workbook exports whose sheets pack each row into a single comma-delimited cell.

The input has one row per cell: ``cell_id``, ``workbook``, ``sheet_name``, ``row_no`` and ``cell``.
Row 1 of a sheet is its header. Cells are split on every comma; quotes are treated as literal text.
"""

import json
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_min,
    array_position,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    explode,
    from_json,
    get,
    inline,
    length,
    lit,
    lower,
    md5,
    mode,
    nullif,
    octet_length,
    posexplode_outer,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tallyhouse.functions.parsing import exact_column
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.literals import empty_table
from tallyhouse.operators.ordered import number_rows
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import read_lines
from tallyhouse.sources.store import Files, TableStore

CELL_ID, WORKBOOK = "_cell_id", "_workbook"

_SHEET_KEYS = ["workbook", "sheet_name"]
_FIELD_SCHEMA = "cell_id bigint, workbook string, sheet_name string, column_name string, field_value string"


def read_exported_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Read sheets exported to ``<workbook>/<sheet_name>.txt`` with one cell per line."""
    cells_df = read_lines(spark, folder).select(
        col("delivery").alias("workbook"),
        regexp_replace("file_name", r"\.[^.]*$", "").alias("sheet_name"),
        col("line_no").alias("row_no"),
        nullif("line", lit("")).alias("cell"),
    )
    return number_rows(cells_df, [*_SHEET_KEYS, "row_no", "cell"], "cell_id")[0]


class StagingArea:
    """One string-typed staging table per sheet name, plus validation results for every sheet."""

    def __init__(self, spark: SparkSession, root: str):
        self._store = TableStore(spark, root)

    def stage(self, cells_df: DataFrame) -> None:
        """Unpack the sheets and atomically replace any staged tables with the same names.

        Column names come from each sheet's own header, are lowercased, and may appear in any
        order. Short rows are padded with nulls. An entire sheet is rejected if its header is
        missing, null or has duplicate names, or if a row has more fields than the header. The
        input is scanned twice regardless of the number of sheet names: once to validate it and
        once to partition it.
        """
        store = self._store
        validation_files = store.write(validate_sheets(cells_df))
        sheets_df = store.scan(validation_files)
        valid_sheets_df = sheets_df.where(col("reason").isNull()).select(
            *_SHEET_KEYS, "header"
        )
        data_df = lookup_join(
            cells_df.where(col("row_no") != 1), valid_sheets_df, _SHEET_KEYS
        )
        # Hash the sheet name, since it may be empty or too long for a folder name.
        partition_col = md5("sheet_name")
        jobs = [
            lambda: store.write_split(data_df, partition_col),
            lambda: _collect_header_names(sheets_df, partition_col),
        ]
        partitions, columns_by_sheet = run_concurrently(
            store.spark, lambda job: job(), jobs
        ).values()
        empty_files = Files(schema=data_df.schema)
        staged_files = store.write_all(
            {
                _table_name(sheet_name): _unpack(
                    store.scan(partitions.get(partition, empty_files)), columns
                )
                for (sheet_name, partition), columns in columns_by_sheet.items()
            }
        )
        store.publish(
            {
                "sheets": validation_files + self._earlier_verdicts(staged_files),
                **staged_files,
            }
        )

    def sheet_names(self) -> list[str]:
        """Return the sheet names of the staged tables."""
        prefix = _table_name("")
        return [
            name.removeprefix(prefix)
            for name in self._store.tables
            if name.startswith(prefix)
        ]

    def table(self, sheet_name: str) -> DataFrame:
        """Read a staged table, including ``CELL_ID`` and ``WORKBOOK``; empty if it is missing."""
        return self._store.read(
            _table_name(sheet_name), f"{CELL_ID} bigint, {WORKBOOK} string"
        )

    def refused_sheets(self) -> DataFrame:
        """Run ``report_rejected_sheets`` on the validation results for the staged tables."""
        return report_rejected_sheets(self._store.read("sheets"))

    def fields(self) -> DataFrame:
        """Unpivot all staged tables to one row per staged row and field in its sheet's header."""
        headers_df = self._store.read("sheets").select(*_SHEET_KEYS, "header")
        unpivoted_dfs = [empty_table(self._store.spark, _FIELD_SCHEMA)]
        for sheet_name in self.sheet_names():
            staged_df = self.table(sheet_name)
            if data_columns := [
                name for name in staged_df.columns if name not in (CELL_ID, WORKBOOK)
            ]:
                names = lit([name.removesuffix(",") for name in data_columns])
                pairs = inline(
                    arrays_zip(names, array(*map(exact_column, data_columns)))
                )
                unpivoted_df = staged_df.select(
                    CELL_ID, WORKBOOK, lit(sheet_name), pairs
                )
                unpivoted_dfs.append(unpivoted_df.toDF(*unpivoted_dfs[0].columns))
        values_df = lookup_join(union_all(unpivoted_dfs), headers_df, _SHEET_KEYS)
        return values_df.where(array_contains("header", col("column_name"))).drop(
            "header"
        )

    def _earlier_verdicts(self, replaced: dict[str, Files]) -> Files:
        """Carry forward the validation results for tables that this run does not replace."""
        retained = [
            name for name in self.sheet_names() if _table_name(name) not in replaced
        ]
        if not retained:
            return Files()
        return self._store.write(
            self._store.read("sheets").where(col("sheet_name").isin(retained))
        )


def validate_sheets(cells_df: DataFrame) -> DataFrame:
    """Return one row per sheet with its ``header`` names and rejection ``reason``, if any.

    ``data_rows`` counts the rows below the header. ``long_rows`` counts those with more fields than
    the header, if that is the rejection reason. ``first_row_no`` is the first row to fix. Rows are
    pre-aggregated by field count, so a single pass suffices without knowing the header up front.
    """
    is_header = col("row_no") == 1
    field_count = size(_split(col("cell")))
    # This grouping key is null for data rows, so they are aggregated together.
    header = when(is_header, struct("cell_id", "cell"))
    widths_df = cells_df.groupBy(
        *_SHEET_KEYS, header.alias("header"), field_count.alias("fields")
    ).agg(count_if(~is_header).alias("rows"), F.min("row_no").alias("first_row_no"))
    data_row_stats = when(
        col("header").isNull(), struct("fields", "rows", "first_row_no")
    )
    sheets_df = widths_df.groupBy(*_SHEET_KEYS).agg(
        count("header").alias("headers"),
        _split(_lower(F.min("header")["cell"])).alias("header"),
        F.sum("rows").alias("data_rows"),
        collect_list(data_row_stats).alias("widths"),
    )
    long_row_stats = F.filter("widths", lambda stats: stats["fields"] > size("header"))
    reason = (
        when(col("headers") == 0, "no_header")
        .when(col("header").isNull(), "null_header")
        .when(size(array_distinct("header")) < size("header"), "repeated_name")
        .when(size(long_row_stats) > 0, "long_row")
    )
    has_long_row = col("reason") == "long_row"
    long_row_count = aggregate(
        long_row_stats["rows"], lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    first_row_no = when(
        has_long_row, array_min(long_row_stats["first_row_no"])
    ).otherwise(1)
    return sheets_df.withColumn("reason", reason).select(
        *_SHEET_KEYS,
        "header",
        "reason",
        "data_rows",
        when(has_long_row, long_row_count).alias("long_rows"),
        first_row_no.alias("first_row_no"),
    )


def report_rejected_sheets(validation_df: DataFrame) -> DataFrame:
    """Return a report of the sheets rejected by ``validate_sheets``."""
    return validation_df.where(col("reason").isNotNull()).drop("header")


def _collect_header_names(
    sheets_df: DataFrame, partition_col: Column
) -> dict[tuple[str, str], list[str]]:
    """Map each (sheet name, partition value) to all column names in its valid sheets' headers.

    Columns are ordered by their most frequent position.
    """
    header_names = posexplode_outer(when(col("reason").isNull(), col("header")))
    schemas_df = (
        sheets_df.select("sheet_name", header_names.alias("position", "name"))
        .groupBy("sheet_name", "name")
        .agg(mode("position", deterministic=True).alias("position"))
        .groupBy("sheet_name", partition_col)
        .agg(sort_array(collect_list(struct("position", "name")))["name"])
    )
    return {
        (sheet_name, partition): [name for name in columns if name is not None]
        for sheet_name, partition, columns in sorted(schemas_df.toLocalIterator())
    }


def _unpack(df: DataFrame, columns: list[str]) -> DataFrame:
    def get_field(name: Column) -> Column:
        return get("fields", array_position("header", name).cast("int") - 1)

    names = from_json(lit(json.dumps(columns)), "array<string>")
    # Header names never contain commas, so a comma suffix avoids collisions with metadata columns.
    escaped_names = (
        f"{name}," if name in (CELL_ID, WORKBOOK, "") else name for name in columns
    )
    return (
        # The single-row generator prevents Spark from re-splitting the cell for every column.
        df.withColumn("fields", explode(array(_split(col("cell")))))
        .withColumn("values", transform(names, get_field))
        .selectExpr(
            "cell_id",
            "workbook",
            *(f"`values`[{index}]" for index in range(len(columns))),
        )
        .toDF(CELL_ID, WORKBOOK, *escaped_names)
    )


def _lower(text: Column) -> Column:
    """Lowercase with an ASCII fast path, as Spark takes seconds to load its Unicode case tables."""
    ascii_lower = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), ascii_lower).otherwise(lower(text))


def _split(cell: Column) -> Column:
    return split(cell, ",", -1)


def _table_name(sheet_name: str) -> str:
    return f"sheet:{sheet_name}"
