"""Clean loosely typed string columns and cast them to warehouse types."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, lit, nullif, raise_error, when

from tallyhouse.functions.numbers import to_money
from tallyhouse.functions.parsing import (
    AMOUNT,
    TIMESTAMP,
    exact_column,
    is_blank,
    lenient_integer,
)
from tallyhouse.operators.joins import all_of


def blank_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column. Whitespace is not trimmed."""
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns(
        {name: nullif(exact_column(name), lit("")) for name in string_cols}
    )


def drop_missing_required(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column. Keep all rows if ``required_cols`` is empty."""
    return df.where(all_of(exact_column(name).isNotNull() for name in required_cols))


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names."""
    return df.toDF(*(name.lower() for name in df.columns))


def conform_types(
    df: DataFrame,
    *,
    strings: Sequence[str] = (),
    integers: Sequence[str] = (),
    amounts: Sequence[str] = (),
    timestamps: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Cast the listed columns and lowercase all column names, without dropping any rows.

    Missing strings and timestamps become null, and missing numbers become 0. Integer parsing is
    lenient: invalid values become 0 and fractions are truncated. A malformed amount or timestamp
    becomes null and sets the added ``strict_ok`` column to false; with ``strict``, it fails the
    job instead with an error that names the column.
    """
    raw_cols = {
        name.lower(): exact_column(name.lower()).cast("string")
        for name in (*strings, *integers, *amounts, *timestamps)
    }
    typed_cols = {
        name: nullif(raw_cols[name], lit("")) for name in map(str.lower, strings)
    }
    typed_cols |= {
        name: lenient_integer(raw_cols[name]) for name in map(str.lower, integers)
    }
    validity_checks = []
    for names, text_format, default in (
        (amounts, AMOUNT, to_money(lit(0))),
        (timestamps, TIMESTAMP, lit(None)),
    ):
        for name in map(str.lower, names):
            parsed = text_format.parse(raw_cols[name])
            validity_checks.append(is_blank(raw_cols[name]) | parsed.isNotNull())
            if strict:
                message = concat(
                    lit(f"Malformed value in column {name}: "), raw_cols[name]
                )
                parsed = coalesce(parsed, raise_error(message))
            typed_cols[name] = when(is_blank(raw_cols[name]), default).otherwise(parsed)
    return lowercase_columns(df).withColumns(
        {**typed_cols, "strict_ok": all_of(validity_checks)}
    )
