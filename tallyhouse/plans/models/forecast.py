"""A forecast of the shop's daily transaction volume."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, least, lit, weekday

from tallyhouse.defaults import BUSINESS_DATE
from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.functions.times import day_of
from tallyhouse.operators.learning import fit_linear_model
from tallyhouse.session import materialize
from tallyhouse.sources.tables import TRANSACTIONS

FORECAST_DAYS = 28
HALF_LIFE_DAYS = 120
# Ridge penalty on the trend: daily noise is about 10%, and growth rarely exceeds 0.2% a day.
TREND_RIDGE = (0.1 / 0.002) ** 2


def daily_transactions_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = BUSINESS_DATE - timedelta(days=FORECAST_DAYS),
    days: int = FORECAST_DAYS,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast daily transaction counts (28 days by default) and return them with the actuals.

    A Poisson regression fits weekday seasonality and trend on all days before ``start``, with
    sample weights that halve for every ``half_life_days`` of age. The shorter the history, the more
    the trend is shrunk toward zero, to avoid extrapolating from only a few days.
    """
    offset = col("offset")
    daily_counts = materialize(
        TRANSACTIONS.read_clean(spark, data_dir)
        .groupBy(datediff(day_of("transaction_time"), lit(start)).alias("offset"))
        .count()
    )
    (min_offset,) = daily_counts.agg(least(F.min(offset), lit(0))).first()
    date_spine = spark.range(min_offset, days, numPartitions=1).selectExpr(
        "int(id) AS offset"
    )
    series = materialize(
        date_spine.join(daily_counts, "offset", "left").withColumns(
            {
                "sales_date": date_add(lit(start), offset),
                "actual": null_to_zero("count"),
            }
        )
    )
    weekday_features = {
        f"weekday_{day}": (weekday("sales_date") == day).cast("int") for day in range(6)
    }
    training_set = series.where(offset < 0)
    weight = F.pow(2, offset / half_life_days)
    base_forecast, trend_forecast = (
        fit_linear_model(
            training_set, features, col("actual"), "poisson", weight
        ).prediction
        for features in (weekday_features, {**weekday_features, "trend": offset})
    )
    trend_weight = _trend_shrinkage_factor(-min_offset, half_life_days)
    return series.where(offset >= 0).select(
        "sales_date",
        (base_forecast ** (1 - trend_weight) * trend_forecast**trend_weight).alias(
            "forecast_transactions"
        ),
        col("actual").alias("actual_transactions"),
    )


def _trend_shrinkage_factor(history_days: int, half_life_days: float) -> float:
    """Return the fraction of the fitted trend retained after ridge shrinkage."""
    ages = np.arange(max(history_days, 1))
    weights = 0.5 ** (ages / half_life_days)
    sum_of_squares = float(weights @ (ages - np.average(ages, weights=weights)) ** 2)
    return sum_of_squares / (sum_of_squares + TREND_RIDGE)
