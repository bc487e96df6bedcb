"""Strict parsing of CSV files with headers, following database bulk load rules.

Spark's CSV reader skips blank lines, repairs invalid quoting, trims numbers and cannot distinguish
a quoted empty field from a null. Loads that must reject such lines and report their location read
the files as text and parse them with this module. Multiline values are not supported.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    count,
    format_string,
    get,
    inline_outer,
    least,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    url_decode,
    when,
)

from tallyhouse.functions.parsing import TextFormat
from tallyhouse.operators.joins import all_of, lookup_join
from tallyhouse.session import materialize_as_parquet
from tallyhouse.sources.filesystem import Folder

# Matches a fully quoted or quote-free field and its trailing comma, anchored to the previous match.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'
# monotonically_increasing_id() starts partition n at n times this value.
_IDS_PER_TASK = 2**33


@dataclass(frozen=True)
class CsvLayout:
    """A file's columns in order, each mapped to its format or ``None`` for plain text."""

    file_name: str
    columns: Mapping[str, TextFormat | None]


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``line`` under a folder, with its ``delivery``, ``file_name`` and ``path``.

    Files are located at ``<delivery>/<file_name>``, or directly in a single-delivery folder.
    A large file may instead be a folder of part files, each with a header, and folders may use
    Hive-style partition names (``delivery=north``). As usual in Spark, names that start with a dot
    or an underscore are ignored.

    Large files are read by multiple tasks, and no task knows how many lines precede its split.
    ``line_no`` is therefore only guaranteed to increase within a file, and is never 1. Use
    ``StoredLines`` for exact line numbers.
    """
    path = col("_metadata.file_path")
    line_id = col("line_id")
    lines_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        path.alias("path"),
        split(regexp_replace(path, "^[^/]*:(//[^/]*)?/", ""), "/").alias("_names"),
        col("_metadata.file_block_start").alias("_offset"),
        monotonically_increasing_id().alias("line_id"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
    delivery_index = least(lit(Folder(spark, folder).depth()), size("_names") - 2)
    return lines_df.withColumns(
        {
            "delivery": _decode_path_component(
                get("_names", delivery_index), "delivery"
            ),
            "file_name": _decode_path_component(
                get("_names", delivery_index + 1), "file_name"
            ),
            "line_no": col("_offset") + line_id % _IDS_PER_TASK + 2,
        }
    ).drop("_names")


class StoredLines:
    """Materialized ``scan_lines`` output, raw or parsed, with line counts for each file split.

    IDs are consecutive within a split. Split boundaries depend on the cluster size at read time,
    so the IDs are only stable once materialized.
    """

    def __init__(self, lines_df: DataFrame):
        self.lines = materialize_as_parquet(lines_df)
        cumulative_lines = F.sum("_lines").over(
            Window.partitionBy("path").orderBy("_offset")
        )
        self._pieces = materialize_as_parquet(
            self.lines.groupBy("path", "_offset")
            .agg(count("*").alias("_lines"), F.max("line_id").alias("_last_id"))
            .select(
                (col("_last_id") - col("_lines") + 1).alias("_first_id"),
                "_last_id",
                (cumulative_lines - col("_last_id")).alias("_shift"),
            )
        )

    def without_headers(self) -> DataFrame:
        """Return all lines except the first of each file."""
        headers_df = self._pieces.where("_first_id + _shift = 1").selectExpr(
            "_first_id AS line_id"
        )
        return self.lines.join(headers_df, "line_id", "left_anti")

    def numbered(self, df: DataFrame) -> DataFrame:
        """Set each row's exact ``line_no`` based on its ``line_id``."""
        line_id = col("line_id")
        first_id = col("_first_id")
        joined_df = lookup_join(
            df.withColumn("_task", line_id - line_id % _IDS_PER_TASK),
            self._pieces.withColumn("_task", first_id - first_id % _IDS_PER_TASK),
            ["_task"],
            where=line_id.between(first_id, col("_last_id")),
        )
        return joined_df.withColumn("line_no", line_id + col("_shift")).select(
            df.columns
        )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of ``scan_lines`` with exact ``line_no`` values."""
    stored = StoredLines(scan_lines(spark, folder))
    return stored.numbered(stored.lines).select(
        "delivery", "file_name", "path", "line_no", "line"
    )


def parse_lines(
    lines_df: DataFrame, layouts: Sequence[CsvLayout], strict: bool = False
) -> DataFrame:
    """Parse non-header lines into typed columns by position, in a single pass.

    Replaces ``line`` with ``malformed`` and the columns of all layouts. A line is malformed if its
    file has no layout, its quoting is invalid, or its fields do not match the layout; its values
    are then null. With ``strict``, a malformed line fails the job with an error naming its file.
    """
    df = _with_pushdown_barrier(
        lines_df.where(col("line_no") != 1), _fields=_extract_raw_fields(col("line"))
    )
    max_fields = max(len(layout.columns) for layout in layouts)
    text_columns = {
        f"_text{index}": _unquote(get("_fields", index)) for index in range(max_fields)
    }
    has_valid_quoting = array_join("_fields", ",") == col("line")
    df = _with_pushdown_barrier(
        df, _width=when(has_valid_quoting, size("_fields")), **text_columns
    )

    typed_columns: dict[str, Column] = {}
    is_valid = lit(False)
    for layout in layouts:
        matches_file = col("file_name") == layout.file_name
        checks = [col("_width").eqNullSafe(len(layout.columns))]
        for text, (name, text_format) in zip(
            map(col, text_columns), layout.columns.items()
        ):
            value = text_format.parse(text) if text_format else text
            typed_columns[name] = when(matches_file, value).otherwise(
                typed_columns.get(name)
            )
            checks.append(text.isNull() | col(name).isNotNull())
        is_valid |= matches_file & all_of(checks)
    is_malformed = ~is_valid
    if strict:
        message = format_string(
            "Malformed line %d in %s/%s", "line_no", "delivery", "file_name"
        )
        is_malformed = when(is_valid, False).otherwise(raise_error(message))
    return (
        _with_pushdown_barrier(
            _with_pushdown_barrier(df, **typed_columns), malformed=is_malformed
        )
        .withColumns(
            {name: when(~col("malformed"), col(name)) for name in typed_columns}
        )
        .drop("line", "_fields", "_width", *text_columns)
    )


def select_valid_records(parsed_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Filter ``parse_lines`` output to the well-formed records of one layout."""
    return parsed_df.where((col("file_name") == layout.file_name) & ~col("malformed"))


def _with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a single-row generator to block predicate pushdown.

    With a plain projection, Spark inlines a column's expression at every reference in a filter.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline_outer(array(values)))


def _extract_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping at the first quoting error."""
    return regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)


def _decode_path_component(component: Column, partition_key: str) -> Column:
    """URL-decode a path component. For a partition folder, also extract and unescape its value."""

    def unescape(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    value = regexp_replace(
        component, f"^{partition_key}=(__HIVE_DEFAULT_PARTITION__$)?", ""
    )
    return (
        when(~component.contains("%"), value)
        .when(component.startswith(f"{partition_key}="), unescape(unescape(value)))
        .otherwise(unescape(value))
    )
