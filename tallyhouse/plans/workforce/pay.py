"""Reports on current salaries: distribution, ranking, growth and pay equity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lit,
    nullifzero,
    try_divide,
    unix_date,
    when,
)

from tallyhouse.defaults import BUSINESS_DATE
from tallyhouse.functions.numbers import percent_change
from tallyhouse.functions.sketches import percentile_columns
from tallyhouse.functions.times import DAYS_PER_YEAR, days_since
from tallyhouse.operators.dominance import count_dominating
from tallyhouse.operators.joins import lookup_join, with_group_totals
from tallyhouse.operators.ordered import exact_medians, rank_distinct_values
from tallyhouse.plans.workforce.questions import filter_long_tenure
from tallyhouse.plans.workforce.records import Workforce
from tallyhouse.session import materialize

BAND_PERCENTILES = (10, 25, 50, 75, 90)
BAND_ACCURACY = 1_000


def department_pay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise headcount and current pay for every department, including empty ones."""
    workforce = Workforce.read(spark, data_dir)
    salaries = materialize(
        workforce.current_pay("left").select("department_id", "salary")
    )
    metrics = salaries.groupBy("department_id").agg(
        count("*").alias("headcount"),
        count("salary").alias("paid_employees"),
        F.sum("salary").alias("salary_total"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        (F.sum("salary") / nullifzero(count("salary"))).alias("avg_salary"),
    )
    medians = exact_medians(salaries, ["department_id"], "salary", "median_salary")
    return (
        workforce.departments.withColumnRenamed("id", "department_id")
        .join(metrics, "department_id", "left")
        .join(medians, "department_id", "left")
        .fillna(0, ["headcount", "paid_employees", "salary_total"])
    )


def approx_salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary percentiles per department with a mergeable sketch, avoiding a sort."""
    salaries = Workforce.read(spark, data_dir).current_pay()
    percentiles = percentile_columns(
        col("salary").cast("double"), BAND_PERCENTILES, BAND_ACCURACY
    )
    return salaries.groupBy("department_id").agg(
        count("*").alias("paid_employees"), *percentiles
    )


def pay_rank_in_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each employee's current pay in their department and the company; ties share a rank."""
    salaries = Workforce.read(spark, data_dir).current_pay()
    salaries = materialize(salaries.select("employee_id", "department_id", "salary"))
    # Duplicate each row with a null department_id (company-wide) to get both ranks in one sort.
    exploded = salaries.withColumn(
        "department_id", explode(array("department_id", lit(None)))
    )
    ranks = materialize(
        rank_distinct_values(exploded, ["department_id"], "salary", descending=True)
    )
    rank = col("rows_before") + 1
    is_company_wide = col("department_id").isNull()
    company_ranks = ranks.where(is_company_wide).select(
        "salary", rank.alias("company_rank")
    )
    dept_ranks = ranks.where(~is_company_wide).select(
        "department_id", "salary", rank.alias("department_rank")
    )
    dept_means = salaries.groupBy("department_id").agg(
        (F.sum("salary") / count("*")).alias("mean")
    )
    dept_ranks = lookup_join(
        lookup_join(dept_ranks, company_ranks, ["salary"]),
        dept_means,
        ["department_id"],
    )
    return lookup_join(salaries, dept_ranks, ["department_id", "salary"]).select(
        *salaries.columns,
        "department_rank",
        "company_rank",
        try_divide("salary", "mean").alias("ratio_to_mean"),
    )


def salary_growth_since_hire(
    spark: SparkSession, data_dir: str, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Compute each employee's total and compound annual growth from their starting salary."""
    first_salary = col("first_salary")
    current_salary = col("salary")
    tenure_days = days_since(col("hire_date"), as_of)
    has_cagr = (
        (first_salary > 0) & (current_salary > 0) & (tenure_days >= DAYS_PER_YEAR)
    )
    cagr_pct = when(
        has_cagr,
        (F.pow(current_salary / first_salary, DAYS_PER_YEAR / tenure_days) - 1) * 100,
    )
    return (
        Workforce.read(spark, data_dir)
        .current_pay("left")
        .select(
            "employee_id",
            "first_salary",
            current_salary.alias("current_salary"),
            tenure_days.alias("tenure_days"),
            percent_change(current_salary, first_salary).alias("growth_pct"),
            cagr_pct.alias("yearly_growth_pct"),
        )
    )


def overdue_raises(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = BUSINESS_DATE,
    unchanged_days: int = 2 * DAYS_PER_YEAR,
) -> DataFrame:
    """Find long-tenure employees paid below their department's mean with no recent pay change."""
    workforce = Workforce.read(spark, data_dir)
    salaries = with_group_totals(
        workforce.current_pay(),
        ["department_id"],
        department_avg=F.sum("salary") / count("*"),
    )
    overdue = filter_long_tenure(salaries, as_of).where(
        (days_since(col("effective_date"), as_of) >= unchanged_days)
        & (col("salary") < col("department_avg"))
    )
    return workforce.with_department_name(overdue).select(
        "employee_id",
        col("name").alias("employee_name"),
        "department_name",
        "working_years",
        "salary",
        "effective_date",
        "department_avg",
    )


def pay_inversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pay compression: count later hires in each employee's department who earn more."""
    salaries = Workforce.read(spark, data_dir).current_pay()
    salaries = materialize(
        salaries.select(
            "employee_id",
            "department_id",
            "salary",
            unix_date("hire_date").alias("day"),
        )
    )
    group_cols = ["department_id", "day", "salary"]
    hire_counts = salaries.groupBy(*group_cols).agg(count("*").alias("hires"))
    higher_paid_counts = count_dominating(
        hire_counts,
        ["department_id"],
        "day",
        "salary",
        "hires",
        "later_hires_paid_more",
    )
    hires_on_or_after = F.sum("hires").over(
        Window.partitionBy("department_id").orderBy(desc("day"))
    )
    later_hire_counts = (
        salaries.groupBy("department_id", "day")
        .agg(count("*").alias("hires"))
        .select(
            "department_id",
            "day",
            (hires_on_or_after - col("hires")).alias("later_hires"),
        )
    )
    counts = lookup_join(
        higher_paid_counts, later_hire_counts, ["department_id", "day"]
    )
    return lookup_join(salaries, counts, group_cols).select(
        "employee_id", "department_id", "salary", "later_hires", "later_hires_paid_more"
    )
