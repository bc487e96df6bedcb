"""Many-to-one joins that are robust to key skew."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.functions.sketches import frequent_items

# A key is salted if it has at least 1 / MAX_HOT_KEYS of the rows, which caps the number of hot keys.
MAX_HOT_KEYS = 50
SALTS_PER_PARTITION = 4
LOOKUP_RANGES = 32


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, allowing skew join optimization.

    Adaptive query execution broadcasts the lookup if it is small at runtime, and otherwise splits
    skewed partitions of ``df`` across tasks. Splitting requires both sides to come directly from
    a shuffle, which is not the case for a lookup just aggregated on the join keys. Null-safe
    equality forces a separate shuffle on each side.

    As a result, a null key matches a null key in the lookup. ``where`` is an extra join condition
    for lookups that have a few rows per key.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    if where is not None:
        condition &= where
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other_df``. Either side may have duplicate keys."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_semi")


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate covering every value of a numeric or string column in a materialized ``df``.

    The predicate has at most ``LOOKUP_RANGES`` disjoint ranges. These can be pushed down and checked
    against Parquet statistics, skipping most of a table that is sorted by the column.
    """
    ranges_df = (
        df.select(column)
        .dropna()
        .repartitionByRange(LOOKUP_RANGES, column)
        .groupBy(spark_partition_id())
        .agg(F.min(column), F.max(column))
    )
    return any_of(
        col(column).between(lower, upper) for _, lower, upper in ranges_df.collect()
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    row_id: str | None = None,
) -> DataFrame:
    """Run ``lookup_join`` with hot keys salted up front, for input that is known to be skewed.

    One extra pass over ``df`` detects the hot keys. Their rows are salted by ``row_id`` if given,
    otherwise by partition ID, and their lookup rows are replicated per salt. Other keys join as usual.
    """
    key_hash = xxhash64(
        *(col(name).try_cast(df.schema[name].dataType) for name in keys)
    )
    key_counts, total_rows = df.agg(
        frequent_items(key_hash, MAX_HOT_KEYS), F.count("*")
    ).first()
    hot_keys = [
        item for item, count in key_counts or [] if count * MAX_HOT_KEYS >= total_rows
    ]
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = (
        when(key_hash.isin(hot_keys), SALTS_PER_PARTITION * num_partitions)
        .otherwise(1)
        .cast("bigint")
    )
    salt_source = xxhash64(row_id) if row_id else spark_partition_id()
    return lookup_join(
        df.withColumn("_salt", pmod(salt_source, num_salts)),
        lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))),
        [*keys, "_salt"],
        how,
        where,
    ).drop("_salt")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Add group-level aggregates to each row, or global aggregates if ``keys`` is empty.

    Aggregates first and joins the totals back, since a window would send each group to one task.
    """
    if not keys:
        return df.withColumns(
            {name: df.agg(total).scalar() for name, total in totals.items()}
        )
    totals_df = df.groupBy(*keys).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return lookup_join(df, totals_df, keys)
