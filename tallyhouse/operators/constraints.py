"""Integrity constraints for file-based tables, where no database enforces them.

Each check returns the violating rows. ``scope`` lists the columns within which keys are compared,
such as the delivery that a row arrived in.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
)

from tallyhouse.operators.joins import any_of, lookup_join, salted_lookup_join


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that ``child.column`` is null or references an existing ``parent.parent_key``."""

    child: str
    column: str
    parent: str
    parent_key: str = "id"


def find_null_violations(
    df: DataFrame, required: Mapping[str, Column | bool]
) -> DataFrame:
    """Return one row per NOT NULL violation, with the violating column in ``column_name``.

    ``required`` maps each column to the condition under which it must be non-null; ``True`` means
    always.
    """
    violations = {
        name: col(name).isNull() & is_required for name, is_required in required.items()
    }
    names = array_compact(
        array(*(when(violated, name) for name, violated in violations.items()))
    )
    return df.where(any_of(violations.values())).withColumn(
        "column_name", explode(names)
    )


def find_duplicate_values(
    df: DataFrame, column: str, scope: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Return one row per duplicated non-null value, with ``occurrences`` and ``extra_aggs``."""
    return (
        df.where(col(column).isNotNull())
        .groupBy(*scope, column)
        .agg(
            count("*").alias("occurrences"),
            *(agg.alias(name) for name, agg in extra_aggs.items())
        )
        .where(col("occurrences") > 1)
    )


def find_orphans(
    child_df: DataFrame, parent_df: DataFrame, fk: ForeignKey, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the child rows whose non-null foreign key has no matching parent."""
    non_null_df = child_df.where(col(fk.column).isNotNull())
    return lookup_join(
        non_null_df,
        _distinct_parent_keys(parent_df, fk, scope),
        [*scope, fk.column],
        "left_anti",
    )


def delete_cascading(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    table: str,
    condition: Column,
    scope: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Return the tables after a cascading delete of the ``table`` rows that match ``condition``.

    ``foreign_keys`` must not form a cycle. Rows with a null foreign key and pre-existing orphans
    are retained.
    """
    remaining = {**tables, table: tables[table].where(~coalesce(condition, lit(False)))}
    pending = [(table, tables[table].where(condition))]
    while pending:
        parent, deleted_df = pending.pop()
        for fk in (fk for fk in foreign_keys if fk.parent == parent):
            deleted_keys_df = _distinct_parent_keys(deleted_df, fk, scope).withColumn(
                "_gone", lit(True)
            )
            flagged_df = salted_lookup_join(
                remaining[fk.child], deleted_keys_df, [*scope, fk.column], "left"
            )
            remaining[fk.child] = flagged_df.where(col("_gone").isNull()).drop("_gone")
            pending.append((fk.child, flagged_df.where("_gone")))
    return remaining


def _distinct_parent_keys(
    parent_df: DataFrame, fk: ForeignKey, scope: Sequence[str]
) -> DataFrame:
    non_null_df = parent_df.where(col(fk.parent_key).isNotNull())
    return non_null_df.select(*scope, col(fk.parent_key).alias(fk.column)).distinct()
