"""The four standard workforce reports, computed for one or more companies at once."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from tallyhouse.defaults import BUSINESS_DATE
from tallyhouse.functions.numbers import percent_change
from tallyhouse.functions.times import DAYS_PER_YEAR, whole_years_since
from tallyhouse.operators.joins import with_group_totals
from tallyhouse.operators.ranking import top_n_rows
from tallyhouse.plans.workforce.records import (
    Workforce,
    get_current_salaries,
    get_current_and_previous_salaries,
)
from tallyhouse.session import materialize

LONG_TENURE_YEARS = 5
TOP_EARNERS = 5


def filter_long_tenure(
    employees: DataFrame, as_of: date, years: int = LONG_TENURE_YEARS
) -> DataFrame:
    """Keep employees with more than ``years`` full years of tenure and add ``working_years``."""
    max_hire_date = as_of - timedelta(days=(years + 1) * DAYS_PER_YEAR)
    return employees.where(col("hire_date") <= max_hire_date).withColumn(
        "working_years", whole_years_since(col("hire_date"), as_of)
    )


def long_tenure_report(
    workforce: Workforce, as_of: date, years: int = LONG_TENURE_YEARS
) -> DataFrame:
    """Return the name and years of service of each long-tenure employee."""
    return filter_long_tenure(workforce.employees, as_of, years).select(
        *workforce.scope, "name", "working_years"
    )


def above_average_departments_report(workforce: Workforce) -> DataFrame:
    """Return the departments whose mean current salary is strictly above the overall mean.

    The overall mean includes salaries with no matching employee.
    """
    employees = workforce.with_employees(
        get_current_salaries(workforce.salaries, workforce.scope), "right"
    )
    totals = materialize(
        employees.groupBy(*workforce.scope, "department_id").agg(
            F.sum("salary").alias("bill"), F.count("*").alias("paid")
        )
    )
    above_average = (
        with_group_totals(
            totals, workforce.scope, overall=F.sum("bill") / F.sum("paid")
        )
        .withColumn("avg_salary", col("bill") / col("paid"))
        .where(col("avg_salary") > col("overall"))
    )
    return workforce.with_department_name(above_average).select(
        *workforce.scope,
        "department_id",
        col("department_name").alias("name"),
        "avg_salary",
    )


def top_earners_report(workforce: Workforce, count: int = TOP_EARNERS) -> DataFrame:
    """Return the employees with the highest current salaries, breaking ties by lowest id."""
    salaries = workforce.with_department_name(workforce.current_pay()).select(
        *workforce.scope,
        "employee_id",
        col("name").alias("employee_name"),
        "department_name",
        "salary",
    )
    return top_n_rows(
        salaries, workforce.scope, [desc("salary"), asc("employee_id")], count
    )


def salary_increase_report(workforce: Workforce) -> DataFrame:
    """Return the latest percent change in salary for employees with at least two salary rows."""
    salary_pairs = get_current_and_previous_salaries(
        workforce.salaries, workforce.scope
    )
    increase_pct = percent_change(col("current_salary"), col("previous_salary"))
    return workforce.with_employees(
        salary_pairs.where(col("previous_salary").isNotNull())
    ).select(
        *workforce.scope, "name", "employee_id", increase_pct.alias("increase_pct")
    )


def build_report_sections(workforce: Workforce, as_of: date) -> dict[str, DataFrame]:
    """Return the four standard reports, keyed by section name."""
    return {
        "long_tenure_employees": long_tenure_report(workforce, as_of),
        "departments_above_average": above_average_departments_report(workforce),
        "top_paid_employees": top_earners_report(workforce),
        "salary_increase_pct": salary_increase_report(workforce),
    }


def long_tenure_employees(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = BUSINESS_DATE,
    years: int = LONG_TENURE_YEARS,
) -> DataFrame:
    """List long-tenure employees: by default, over five full years (at least 2,190 days)."""
    return long_tenure_report(Workforce.read(spark, data_dir), as_of, years)


def departments_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the departments whose average salary exceeds the company average."""
    return above_average_departments_report(Workforce.read(spark, data_dir))


def top_paid_employees(
    spark: SparkSession, data_dir: str, *, count: int = TOP_EARNERS
) -> DataFrame:
    """List the highest-paid employees with their departments."""
    return top_earners_report(Workforce.read(spark, data_dir), count)


def salary_increase_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's latest percent change in salary; null if the previous salary was 0."""
    return salary_increase_report(Workforce.read(spark, data_dir))
