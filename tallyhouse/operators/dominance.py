"""Two-dimensional dominance counting without pairwise comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    get,
    inline,
    lit,
    shiftright,
    struct,
    when,
)

from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.operators.ordered import with_running_aggregates

DIGIT_BITS = 4
RADIX = 1 << DIGIT_BITS


def count_dominating(
    points_df: DataFrame,
    keys: Sequence[str],
    x_col: str,
    y_col: str,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """For each point, sum the weights of points with the same key and strictly greater x and y.

    ``points_df`` must be unique on the keys, x and y, and is scanned twice. x must be an integer.

    x is decomposed into base-16 digits. A greater x shares a prefix with a smaller one and then
    has a greater digit, at exactly one position. So for each position, points that share a prefix
    are sorted by descending y, and running sums give the weight of the preceding points with a
    greater digit. The cost is one sort of (points * digits) rows.
    """
    min_x, max_x = points_df.agg(
        null_to_zero(F.min(x_col)), null_to_zero(F.max(x_col))
    ).first()
    offset = col(x_col).cast("bigint") - min_x
    digit_structs = [
        struct(
            lit(shift).alias("_place"),
            shiftright(offset, shift + DIGIT_BITS).alias("_leading"),
            (shiftright(offset, shift) % RADIX).cast("int").alias("_digit"),
        )
        for shift in range(0, max((max_x - min_x).bit_length(), 1), DIGIT_BITS)
    ]
    greater_digit_sums = {
        f"_above_{digit}": (F.sum, when(col("_digit") > digit, col(weight_col)))
        for digit in range(RADIX - 1)
    }
    # Ties on y are sorted by ascending x, so points with an equal y are never counted.
    running_sums_df = with_running_aggregates(
        points_df.select(
            *keys, x_col, y_col, weight_col, inline(array(*digit_structs))
        ),
        [*keys, "_place", "_leading"],
        [desc(y_col), asc(x_col)],
        **greater_digit_sums,
    )
    dominating_weight = get(array(*greater_digit_sums), col("_digit"))
    return running_sums_df.groupBy(*keys, x_col, y_col).agg(
        null_to_zero(F.sum(dominating_weight)).alias(output_col)
    )
