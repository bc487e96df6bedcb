"""Temporal joins and groupings that avoid per-key Cartesian products.

Timestamps have second precision. Joins and sessionization first aggregate each key map-side to one
row per second or slot, so window sizes are bounded by the time range rather than the data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lag,
    last,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tallyhouse.functions.times import (
    epoch_seconds,
    from_epoch_seconds,
    seconds_between,
)
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.ordered import (
    POSITION,
    RunningAggregate,
    with_preceding_aggregates,
    materialize_with_positions,
)

# The block length for as-of joins, as a multiple of the maximum lookback.
SESSION_GAPS_PER_BLOCK = 8
# Block lengths for period lookups, as powers of two in seconds: 24 days, 4.5 hours, 2 minutes, 1 s.
BLOCK_BITS = (21, 14, 7, 0)


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_col: str,
    within_seconds: int,
    tie_breaker: str | None = None,
) -> DataFrame:
    """Add the key's latest event strictly before ``time_col`` and at most ``within_seconds`` old.

    ``events_df`` has the keys, ``time_col`` and ``event_col``; ties within a second resolve to the
    greatest event. Adds ``event_col`` and ``event_time``, both null for unmatched rows.
    ``tie_breaker`` names a field of ``event_col`` that is only used to break ties and then dropped.
    """
    block_length = SESSION_GAPS_PER_BLOCK * within_seconds
    second = col("_second")
    is_probe = col("_asked")
    left_df = df.withColumn("_second", epoch_seconds(col(time_col)))
    probes_df = left_df.select(*keys, second).distinct().withColumn("_asked", lit(True))

    # Events dominate the shuffle, so their time is kept only as the epoch second. Grouping by the
    # second first also makes each task emit them in time order, where log data compresses best.
    max_event = (
        F.max(event_col).dropFields(tie_breaker) if tie_breaker else F.max(event_col)
    )
    candidates_df = (
        events_df.groupBy(epoch_seconds(col(time_col)).alias("_second"), *keys)
        .agg(max_event.alias(event_col))
        .withColumn("_asked", lit(False))
    )
    # Replicate events near the end of a block into the next block.
    valid_until = when(is_probe, second).otherwise(second + within_seconds)
    blocks = sequence(floor(second / block_length), floor(valid_until / block_length))
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(second, is_probe.desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest = last(
        when(~is_probe, struct(second.alias("event_time"), event_col)), ignorenulls=True
    )
    matches_df = (
        union_all([candidates_df, probes_df])
        .withColumn("_block", explode(blocks))
        .withColumn("_found", latest.over(window))
        .where(is_probe)
        .select(*keys, second, "_found.*")
        .where(second - col("event_time") <= within_seconds)
    )
    joined_df = lookup_join(left_df, matches_df, [*keys, "_second"], "left").drop(
        "_second"
    )
    return joined_df.withColumn("event_time", from_epoch_seconds(col("event_time")))


def with_effective_period(
    df: DataFrame,
    periods_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add the maximum ``value_col`` of the key's periods with ``start <= time_col < end``, or null.

    ``periods_df`` has the keys, ``start``, ``end`` and ``value_col``. Periods may overlap arbitrarily.

    Each period is split into segments along time blocks no longer than the period itself. Every
    segment then touches the end or the start of its block, so the segments active at a given time
    are those opened before it and those closed after it. They are resolved with one forward and
    one backward running maximum.
    """
    sized_periods_df = _with_block_size(periods_df)
    block_bits, last_start = sized_periods_df.agg(
        collect_set("_bits"), F.max("start")
    ).first()
    block_bits = sorted(block_bits) or [BLOCK_BITS[0]]
    # No period opens after the last start, so all later times can share one block. An open-ended
    # period then produces no more segments than one that ends today.
    last_block = expr(f"({last_start or 0}L >> _bits) + 1")

    left_df = df.withColumn("_second", epoch_seconds(col(time_col)))
    probes_df = (
        left_df.select(*keys, "_second")
        .distinct()
        .select("*", explode(lit(block_bits)).alias("_bits"), lit(True).alias("_asked"))
        .withColumn("_block", least(expr("_second >> _bits"), last_block))
    )
    # Segments sort before probes within a second, making starts inclusive and ends exclusive.
    window = Window.partitionBy(*keys, "_bits", "_block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    forward_max = F.max("_opens").over(window.orderBy("_second", "_asked"))
    backward_max = F.max("_closes").over(
        window.orderBy(desc("_second"), desc("_asked"))
    )
    effective_df = (
        union_all(
            [
                _split_periods_by_block(sized_periods_df, keys, value_col, last_block),
                probes_df,
            ]
        )
        .select(
            *keys,
            "_second",
            "_asked",
            greatest(forward_max, backward_max).alias(value_col),
        )
        .dropna(subset=["_asked", value_col])
        .drop("_asked")
    )
    if len(block_bits) > 1:
        effective_df = effective_df.groupBy(*keys, "_second").agg(
            F.max(value_col).alias(value_col)
        )
    return lookup_join(left_df, effective_df, [*keys, "_second"], "left").drop(
        "_second"
    )


def _with_block_size(periods_df: DataFrame) -> DataFrame:
    """Return non-empty periods in epoch seconds, each with the largest block size that fits in it."""
    seconds_df = periods_df.withColumns(
        {bound: epoch_seconds(col(bound)) for bound in ("start", "end")}
    )
    duration = col("end") - col("start")
    bits = coalesce(*(when(duration >= 1 << bits, bits) for bits in BLOCK_BITS))
    return seconds_df.where(duration > 0).withColumn("_bits", bits)


def _split_periods_by_block(
    sized_periods_df: DataFrame, keys: Sequence[str], value_col: str, last_block: Column
) -> DataFrame:
    """Split periods by block, keeping the maximum opening and closing value per block and second."""
    blocks = sequence(
        expr("start >> _bits"), least(expr("(end - 1) >> _bits"), last_block)
    )
    is_opening = expr("end >= (_block + 1) << _bits") & (col("_block") < last_block)
    second = when(is_opening, expr("greatest(start, _block << _bits)")).otherwise(
        col("end")
    )
    return (
        sized_periods_df.withColumn("_block", explode(blocks))
        .groupBy(*keys, "_bits", "_block", second.alias("_second"))
        .agg(
            F.max(when(is_opening, col(value_col))).alias("_opens"),
            F.max(when(~is_opening, col(value_col))).alias("_closes"),
        )
    )


def with_island_start(
    periods_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    tie_breaker: str,
    output_col: str,
) -> DataFrame:
    """Add the start of each period's island of overlapping or adjacent periods (gaps and islands)."""
    sorted_df = materialize_with_positions(periods_df, [*keys, start_col, tie_breaker])
    max_end_df = with_preceding_aggregates(
        sorted_df, keys, _reach=(F.max, col(end_col))
    )
    new_island_start = when(
        col("_reach").isNull() | (col("_reach") < col(start_col)), col(start_col)
    )
    islands_df = with_preceding_aggregates(
        max_end_df, keys, _opened=(F.max, new_island_start)
    )
    return islands_df.select(
        *periods_df.columns, coalesce(new_island_start, "_opened").alias(output_col)
    )


def find_overlapping_periods(
    periods_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    tie_breaker: str,
) -> DataFrame:
    """Return the periods that overlap another period with the same key. Ends are exclusive."""
    sorted_df = materialize_with_positions(
        periods_df.where(col(start_col) < col(end_col)), [*keys, start_col, tie_breaker]
    )
    max_end_df = with_preceding_aggregates(
        sorted_df, keys, _reach=(F.max, col(end_col))
    )
    reversed_df = max_end_df.withColumn(POSITION, -col(POSITION))
    next_start_df = with_preceding_aggregates(
        reversed_df, keys, _next=(F.min, col(start_col))
    )
    has_overlap = (col("_reach") > col(start_col)) | (col("_next") < col(end_col))
    return next_start_df.where(has_overlap).select(*periods_df.columns)


def sessionize(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Aggregate each key's events into sessions, splitting on gaps longer than ``gap_seconds``.

    Returns the keys, ``session_start``, ``session_end`` and the aggregates. Events within one
    slot of ``gap_seconds`` always share a session, so only slot totals are shuffled and sorted.
    """
    session_aggs = {
        "session_start": (F.min, col(time_col)),
        "session_end": (F.max, col(time_col)),
    }
    session_aggs.update(aggregates)
    slot = floor(epoch_seconds(col(time_col)) / gap_seconds).alias("_slot")
    slots_df = events_df.groupBy(*keys, slot).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in session_aggs.items())
    )
    window = Window.partitionBy(*keys).orderBy("_slot")
    gap = seconds_between(lag("session_end").over(window), col("session_start"))
    return (
        slots_df.withColumn("_breaks", gap > gap_seconds)
        .withColumn("_session", count_if("_breaks").over(window))
        .groupBy(*keys, "_session")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in session_aggs.items()))
        .drop("_session")
    )
