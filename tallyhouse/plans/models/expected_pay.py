"""Expected salary model based on department and tenure."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
)

from tallyhouse.defaults import BUSINESS_DATE
from tallyhouse.functions.times import DAYS_PER_YEAR, days_since
from tallyhouse.operators.joins import lookup_join, with_group_totals
from tallyhouse.operators.learning import DECIMALS, fit_linear_model
from tallyhouse.plans.workforce.records import Workforce
from tallyhouse.session import materialize

# Salaries above or below the department median by more than this factor are treated as typos.
OUTLIER_FACTOR = 5


def expected_salary_model(
    spark: SparkSession, data_dir: str, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Predict salary from department and tenure, and return each employee's gap to the prediction.

    Each department has its own intercept, and all share one tenure curve. The curve is fitted to
    values centred on the department means, so model size is independent of the department count.
    """
    salaries = Workforce.read(spark, data_dir).current_pay()
    salaries = materialize(
        salaries.select("employee_id", "department_id", "hire_date", "salary")
    )
    # Clamp tenure to zero for future hire dates.
    tenure_years = greatest(
        days_since(col("hire_date"), as_of) / DAYS_PER_YEAR, lit(0.0)
    )
    log_pay = log("salary")
    variables = {
        "log_pay": log_pay,
        "years": tenure_years,
        "early_years": log1p(tenure_years),
    }

    inliers = with_group_totals(
        salaries.where(col("salary") > 0),
        ["department_id"],
        median=percentile_approx(log_pay, 0.5),
    ).where(F.abs(log_pay - col("median")) <= math.log(OUTLIER_FACTOR))
    department_means = materialize(
        inliers.groupBy("department_id").agg(
            *(
                F.round(avg(value), DECIMALS).alias(name)
                for name, value in variables.items()
            )
        )
    )
    centred = {name: value - col(name) for name, value in variables.items()}
    training_set = materialize(
        lookup_join(inliers, department_means, ["department_id"])
    )
    label = centred.pop("log_pay")
    tenure_model = fit_linear_model(training_set, centred, label, "gaussian")

    # Departments with no valid salaries fall back to the average of the department means.
    overall_means = department_means.agg(
        *(F.round(avg(name), DECIMALS).alias(name) for name in variables)
    ).first()
    return (
        lookup_join(salaries, department_means, ["department_id"], "left")
        .fillna({name: overall_means[name] or 0.0 for name in variables})
        .select(
            *salaries.columns,
            exp(col("log_pay") + tenure_model.prediction).alias("expected_salary")
        )
        .withColumn("pay_gap", col("salary") - col("expected_salary"))
    )
