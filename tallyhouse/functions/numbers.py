"""Money and percentage helpers. Money uses decimals, so sums do not depend on row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide

MONEY = "decimal(18,3)"


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def to_money(value: Column) -> Column:
    """Cast to ``MONEY``, rounding half away from zero to three decimal places."""
    return value.cast(MONEY)


def money_sum(value: Column | str) -> Column:
    """Return the sum as ``MONEY``, or 0 if there are no non-null values."""
    return to_money(null_to_zero(F.sum(value)))


def percent_of(amount: Column, percentage: Column) -> Column:
    """Compute ``percentage`` percent of ``amount``, rounding the product once to three decimals."""
    # These precisions keep the product within 38 digits, beyond which Spark reduces the scale.
    return to_money(
        to_money(amount) * percentage.cast("decimal(15,3)") * lit(Decimal("0.01"))
    )


def percent_change(new: Column, old: Column) -> Column:
    """Return the percent change between two integers, relative to ``old``; null if ``old`` is 0."""
    return try_divide(new.cast("bigint") - old, old) * 100


def round_to_thousandths(value: Column) -> Column:
    """Round a float to three decimals, avoiding the string conversion in Spark's own rounding."""
    return rint(value * 1000) / 1000
