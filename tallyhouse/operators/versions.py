"""SCD Type 2 operators on plain DataFrames: build versions, query as of a time, check integrity.

A version is valid from ``effective_start_date`` (inclusive) to ``effective_end_date`` (exclusive).
A key has at most one version per load, so window partitions by key stay small.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    from_json,
    get,
    inline,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from tallyhouse.functions.times import moment
from tallyhouse.operators.constraints import find_duplicate_values
from tallyhouse.operators.diff import INSERT, UNCHANGED, UPDATE, old_name
from tallyhouse.operators.joins import (
    any_of,
    lookup_join,
    salted_lookup_join,
    union_all,
)
from tallyhouse.operators.temporal import find_overlapping_periods

START = "effective_start_date"
END = "effective_end_date"
ACTIVE = "is_active"


@dataclass(frozen=True)
class HistorySchema:
    """The keys and business column types of a history table, including the natural key's type."""

    surrogate_key: str
    natural_key: str
    columns: dict[str, str]

    @property
    def tracked(self) -> list[str]:
        """The columns whose changes create a new version."""
        return [name for name in self.columns if name != self.natural_key]

    @property
    def types(self) -> dict[str, str]:
        """The data types of all history table columns, in schema order."""
        validity_types = {
            START: "timestamp_ntz",
            END: "timestamp_ntz",
            ACTIVE: "boolean",
        }
        return {self.surrogate_key: "bigint", **self.columns, **validity_types}


def validity_end(end_time: date | None) -> Column:
    """Return an end timestamp literal, or null for an open-ended period if given ``None``."""
    return lit(None).cast("timestamp_ntz") if end_time is None else moment(end_time)


def is_valid_at(timestamp: Column) -> Column:
    """Return a predicate that matches versions valid at ``timestamp``."""
    return (col(START) <= timestamp) & (col(END).isNull() | (timestamp < col(END)))


def apply_diff(diff: DataFrame, schema: HistorySchema, run_time: datetime) -> DataFrame:
    """Build version rows from the diff between a snapshot and the active versions.

    A key's existing version is closed unless it is unchanged. An inserted or updated key gets a new
    version with no surrogate key yet. Other columns of the diff are passed through.
    """
    change_type = col("change_type")
    carried_cols = (schema.surrogate_key, *schema.tracked, START)
    old_values = {name: col(old_name(name)) for name in carried_cols}
    old_values[END] = when(change_type != UNCHANGED, moment(run_time))
    new_values = {
        **{name: col(name) for name in schema.tracked},
        START: moment(run_time),
    }
    is_new_flags = when(change_type == UPDATE, lit([False, True])).otherwise(
        array(change_type == INSERT)
    )
    columns = {
        name: when(col("_is_new"), new_values.get(name)).otherwise(value)
        for name, value in old_values.items()
    }
    return (
        diff.withColumn("_is_new", explode(is_new_flags))
        .withColumns(columns)
        .drop("_is_new")
    )


def snapshots_to_periods(
    snapshots: DataFrame,
    snapshot_times: Sequence[datetime],
    until: datetime | None = None,
) -> DataFrame:
    """Convert snapshot rows to validity periods from ``START`` to the next snapshot time.

    ``snapshot_times`` must be sorted. Rows of the last snapshot end at ``until``.
    """
    times_array = from_json(
        lit(json.dumps([time.isoformat() for time in snapshot_times])),
        "array<timestamp_ntz>",
    )
    next_time = get(times_array, array_position(times_array, col(START)).cast("int"))
    return snapshots.withColumn(END, coalesce(next_time, validity_end(until)))


def merge_adjacent_periods(
    periods: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's contiguous periods with equal ``tracked_cols`` values into versions.

    Any other column keeps its minimum non-null value within a version.
    """
    other_cols = [
        name
        for name in periods.columns
        if name not in (key, *tracked_cols, START, END, ACTIVE)
    ]
    key_window = Window.partitionBy(key).orderBy(START)
    previous = lag(struct(col(END).alias("at"), *tracked_cols)).over(key_window)
    is_continuation = previous.eqNullSafe(struct(col(START).alias("at"), *tracked_cols))
    return (
        periods.withColumn("_opens", ~is_continuation)
        .withColumn("_version", count_if("_opens").over(key_window))
        .groupBy(key, "_version", *tracked_cols)
        .agg(
            *(F.min(name).alias(name) for name in (*other_cols, START)),
            max_by(END, START).alias(END),
        )
        .drop("_version")
        .withColumn(ACTIVE, col(END).isNull())
    )


def overwrite_history_range(
    versions: DataFrame,
    periods: DataFrame,
    schema: HistorySchema,
    start: datetime,
    end: datetime | None,
) -> DataFrame:
    """Replace the history in the range ``[start, end)`` with the given periods.

    When a version is split, only the segment containing its start keeps the surrogate key.
    """
    surrogate_key = schema.surrogate_key
    valid_from = col(START)
    valid_to = coalesce(END, moment(datetime.max))
    range_start = moment(start)
    range_end = moment(end or datetime.max)
    touches_range = (
        (valid_from < valid_to) & (valid_from <= range_end) & (valid_to >= range_start)
    )
    affected = versions.where(touches_range)
    before = affected.where(valid_from < range_start).withColumn(END, range_start)
    after = affected.where(valid_to > range_end).withColumns(
        {
            surrogate_key: when(valid_from == range_end, col(surrogate_key)),
            START: range_end,
        }
    )
    segments = union_all([before, periods, after] if end else [before, periods])
    merged = merge_adjacent_periods(segments, schema.natural_key, schema.tracked)
    return union_all([merged, versions.where(~touches_range)])


def as_of(versions: DataFrame, as_of_times: Sequence[date]) -> DataFrame:
    """Return the versions valid at each time, tagged with ``as_of``, in one scan of the history."""
    timestamps = [moment(value) for value in as_of_times]
    return (
        versions.where(any_of(is_valid_at(timestamp) for timestamp in timestamps))
        .withColumn("as_of", explode(array(*timestamps).cast("array<timestamp_ntz>")))
        .where(is_valid_at(col("as_of")))
    )


def point_in_time_join(
    facts: DataFrame, versions: DataFrame, join_key: str, time_col: str, row_id: str
) -> DataFrame:
    """Left join each fact to the version valid at ``time_col``, with nulls if there is none."""
    return salted_lookup_join(
        facts, versions, [join_key], "left", is_valid_at(col(time_col)), row_id
    )


def build_change_log(
    versions: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Convert the history to events: created, restored, deleted, or a changed column's name."""
    key_window = Window.partitionBy(key).orderBy(START, asc_nulls_last(END))
    with_neighbours = versions.withColumns(
        {
            "_before": lag(struct(END, *tracked_cols)).over(key_window),
            "_next_start": lead(START).over(key_window),
        }
    )
    previous = col("_before")
    null_value = lit(None)

    def build_event(
        condition: Column,
        time_col: str,
        change_type: str,
        old=null_value,
        new=null_value,
    ) -> Column:
        details = struct(
            col(time_col).alias("changed_at"),
            lit(change_type).alias("change_type"),
            old.cast("string").alias("old_value"),
            new.cast("string").alias("new_value"),
        )
        return when(condition, details)

    def build_update_event(name: str) -> Column:
        changed = (previous[END] == col(START)) & ~previous[name].eqNullSafe(col(name))
        return build_event(changed, START, name, previous[name], col(name))

    is_deleted = col(END).isNotNull() & ~col(END).eqNullSafe(col("_next_start"))
    events = array(
        build_event(previous.isNull(), START, "created"),
        build_event(previous[END] < col(START), START, "restored"),
        *map(build_update_event, tracked_cols),
        build_event(is_deleted, END, "deleted"),
    )
    return with_neighbours.select(key, inline(array_compact(events)))


def find_integrity_violations(
    versions: DataFrame, surrogate_key: str, natural_key: str, row_id: str
) -> DataFrame:
    """Return one row per invalid version (identified by ``row_id``) and violation (``fault``).

    The history may be arbitrarily corrupt, so no bound on the versions per key is assumed.
    """
    active = versions.where(ACTIVE)

    def find_duplicate_rows(df: DataFrame, column: str) -> DataFrame:
        return lookup_join(df, find_duplicate_values(df, column), [column], "left_semi")

    bounded_versions = versions.withColumn(END, coalesce(END, moment(date.max)))
    violations = {
        "repeated_key": find_duplicate_rows(versions, surrogate_key),
        "backwards": versions.where(col(END) < col(START)),
        "overlap": find_overlapping_periods(
            bounded_versions, [natural_key], START, END, row_id
        ),
        "several_active": find_duplicate_rows(active, natural_key),
    }
    id_cols = list(dict.fromkeys([row_id, surrogate_key, natural_key]))
    return union_all(
        df.select(*id_cols, lit(violation).alias("fault"))
        for violation, df in violations.items()
    )
