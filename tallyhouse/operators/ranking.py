"""Top-N and latest-row selection per group, reduced map-side so that large groups stay cheap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, max_by, struct


def invert_order(column: Column | str) -> Column:
    """Reverse an integer's sort order for tie-breaking in a max. Unlike negation, never overflows."""
    return bitwise_not(column)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order`` values."""
    non_key_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*non_key_cols), struct(*order)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def first_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Keep the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark pushes the limit into the map tasks, so each task shuffles at most ``n`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def top_n_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, or of the whole table if ``keys`` is empty."""
    if not keys:
        return df.orderBy(*order).limit(n)
    return first_n_per_key(df, keys, order, n, "_rank").drop("_rank")
