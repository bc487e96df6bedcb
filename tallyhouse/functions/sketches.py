"""Fixed-size, mergeable sketches that avoid shuffling the raw values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, percentile_approx

# Distinct-count sketches with 2^14 entries have a standard error below 1%.
SKETCH_PRECISION_BITS = 14


def frequent_items(value: Column, k: int) -> Column:
    """Estimate the ``k`` most frequent values, returned as structs of ``item`` and ``count``.

    The error in each count is less than 0.35 / k of the total row count.
    """
    return call_function("approx_top_k", value, lit(k), lit(10 * k))


def percentile_columns(
    value: Column, percentiles: Sequence[int], accuracy: int
) -> list[Column]:
    """Build aggregates such as ``p50`` from one sketch. Rank error is at most 1 / accuracy."""
    estimates = percentile_approx(value, [pct / 100 for pct in percentiles], accuracy)
    return [estimates[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)]
