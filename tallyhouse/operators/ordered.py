"""Row numbers, running aggregates and medians over groups of any size.

A plain window sorts each group in a single task. These operators run a distributed sort, split
the result into small slices, and seed each slice with one summary of the preceding rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    avg,
    col,
    count,
    desc,
    explode,
    from_json,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
)

from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.session import materialize

POSITION = "_position"
# A slice holds at most 2^16 rows.
SLICE_BITS = 16

SortOrder = Sequence[Column | str]
# An aggregate function that can merge its own partial results (sum, min or max), and its input.
RunningAggregate = tuple[Callable[[Column | str], Column], Column]


def sort_with_positions(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort by ``order`` and add an increasing ``POSITION``, with gaps between partitions.

    Tied rows go to the same task, so the sort key should be mostly unique. Spark resamples range
    bounds each time it plans the shuffle, so positions are stable only once materialized.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_df.withColumn(POSITION, monotonically_increasing_id())


def materialize_with_positions(df: DataFrame, order: SortOrder) -> DataFrame:
    """Materialize the result of ``sort_with_positions``."""
    return materialize(sort_with_positions(df, order))


def number_rows(
    df: DataFrame, order: SortOrder, output_col: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers by ``order``. Return the DataFrame and the next unused number."""
    return number_sorted_rows(materialize_with_positions(df, order), output_col, start)


def number_sorted_rows(
    sorted_df: DataFrame, output_col: str, start: int
) -> tuple[DataFrame, int]:
    """Like ``number_rows``, for materialized ``sort_with_positions`` output or a prefix of it."""
    # A position has the partition ID in its upper bits and the row offset in its lower 33 bits.
    partition_id = shiftright(POSITION, 33).cast("int")
    offset = col(POSITION) % 2**33
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_starts = [start]
    for i in range(max(partition_sizes, default=-1) + 1):
        partition_starts.append(partition_starts[-1] + partition_sizes.get(i, 0))
    first_number = from_json(lit(str(partition_starts)), "array<bigint>")[partition_id]
    other_cols = [
        column for column in sorted_df.columns if column not in (output_col, POSITION)
    ]
    return (
        sorted_df.select(*other_cols, (first_number + offset).alias(output_col)),
        partition_starts[-1],
    )


def with_preceding_aggregates(
    sorted_df: DataFrame, keys: Sequence[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add aggregates over the key's rows with a lower ``POSITION``; null for a key's first row.

    The only window that spans an entire key (or the entire table, if there are no keys) processes
    one row per slice.
    """
    values = {name: value for name, (_, value) in aggregates.items()}
    sliced_df = sorted_df.withColumns({**values, "_slice": _slice_id(col(POSITION))})

    def aggregate_preceding(
        partition_cols: Sequence[str], order: str
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(asc_nulls_first(order))
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(frame) for name, (agg_fn, _) in aggregates.items()
        }

    # Carry-over rows have a null position, so each sorts first in its slice.
    carry_over_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()))
        .withColumns(aggregate_preceding(keys, "_slice"))
        .dropna(how="all", subset=list(aggregates))
    )
    return (
        union_all([sliced_df, carry_over_df])
        .withColumns(aggregate_preceding([*keys, "_slice"], POSITION))
        .where(col(POSITION).isNotNull())
        .drop("_slice")
    )


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order: SortOrder, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates per key, sorted by ``order`` and excluding the current row."""
    return with_preceding_aggregates(
        materialize_with_positions(df, [*keys, *order]), keys, **aggregates
    ).drop(POSITION)


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: SortOrder, values: Sequence[str]
) -> DataFrame:
    """Add the struct ``previous`` with the ``values`` of the key's preceding row, or null."""
    numbered_df, _ = number_rows(df, [*keys, *order], POSITION)
    source_slice = _slice_id(col(POSITION))
    # Copy the last row of each slice into the next one, so lag works across slice boundaries.
    slices = explode(sequence(source_slice, _slice_id(col(POSITION) + 1)))
    window = Window.partitionBy(*keys, "_slice").orderBy(POSITION)
    return (
        numbered_df.withColumn("_slice", slices)
        .withColumn("previous", lag(struct(*values)).over(window))
        .where(col("_slice") == source_slice)
        .drop("_slice", POSITION)
    )


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str, descending: bool = False
) -> DataFrame:
    """Return one row per key and distinct value, with its ``frequency`` and rank within the key.

    ``rows_before`` counts the key's rows that sort strictly earlier, and ``group_rows`` is the key's
    total row count. Values are aggregated before sorting, so ties add no sort cost.
    """
    histogram_df = materialize_with_positions(
        df.groupBy(*keys, value_col).agg(count("*").alias("frequency")),
        [*keys, desc(value_col) if descending else asc(value_col)],
    )
    ranks_df = with_preceding_aggregates(
        histogram_df, keys, rows_before=(F.sum, col("frequency"))
    )
    ranks_df = ranks_df.withColumn("rows_before", null_to_zero("rows_before")).drop(
        POSITION
    )
    group_sizes_df = histogram_df.groupBy(*keys).agg(
        F.sum("frequency").alias("group_rows")
    )
    return lookup_join(ranks_df, group_sizes_df, keys)


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median of each key's non-null values, averaging the middle two for an even count.

    Spark's built-in ``median`` holds all of a group's distinct values in the memory of one task.
    """
    ranks_df = rank_distinct_values(
        df.where(col(value_col).isNotNull()), keys, value_col
    )
    rows_before = col("rows_before")
    size = col("group_rows")
    middle_df = ranks_df.where(
        (2 * rows_before <= size) & (2 * (rows_before + col("frequency")) >= size)
    )
    return middle_df.groupBy(*keys).agg(avg(value_col).alias(output_col))


def _slice_id(position: Column) -> Column:
    return shiftright(position, SLICE_BITS)
