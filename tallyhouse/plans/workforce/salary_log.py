"""Reports on the full salary log: ranking, validity periods, totals over time and data quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    date_sub,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    when,
    year,
)

from tallyhouse.defaults import BUSINESS_DATE
from tallyhouse.functions.numbers import null_to_zero, percent_change
from tallyhouse.functions.times import ceil_to_month
from tallyhouse.operators.ordered import (
    POSITION,
    exact_medians,
    number_rows,
    with_preceding_aggregates,
)
from tallyhouse.plans.workforce.records import (
    Workforce,
    get_current_salaries,
    get_latest_salaries,
)
from tallyhouse.session import materialize
from tallyhouse.sources.tables import SALARIES


def daily_salaries_with_previous(salaries: DataFrame) -> DataFrame:
    """Return the highest salary per employee and date, with the prior one as ``previous_salary``.

    Aggregating to one row per date first bounds each window partition by the number of dates.
    """
    employee_window = Window.partitionBy("employee_id").orderBy("effective_date")
    return (
        salaries.where(col("employee_id").isNotNull())
        .groupBy("employee_id", "effective_date")
        .agg(F.max("salary").alias("salary"))
        .withColumn("previous_salary", lag("salary").over(employee_window))
    )


def salary_history_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort and rank the salary log by employee, newest first, for n-th latest salary lookups."""
    # Break ties by file row index so that many duplicate rows can be spread across tasks.
    salaries = SALARIES.read(spark, data_dir).withColumn(
        "copy", col("_metadata.row_index")
    )
    order_by = [
        asc_nulls_last("employee_id"),
        desc("effective_date"),
        desc("salary"),
        "copy",
    ]
    numbered, _ = number_rows(salaries, order_by, POSITION)
    return with_preceding_aggregates(
        numbered, ["employee_id"], newer=(F.sum, lit(1))
    ).select(
        col(POSITION).alias("sort_position"),
        "employee_id",
        "salary",
        "effective_date",
        (null_to_zero("newer") + 1).alias("recency"),
    )


def nth_latest_salary(spark: SparkSession, data_dir: str, *, n: int = 2) -> DataFrame:
    """Return each employee's n-th latest salary row, by default the previous one."""
    latest_salaries = get_latest_salaries(SALARIES.read(spark, data_dir), n)
    return latest_salaries.where(col("recency") == n).drop("recency")


def salary_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the salary log into contiguous SCD Type 2 periods for point-in-time lookups."""
    daily_salaries = daily_salaries_with_previous(SALARIES.read(spark, data_dir))
    employee_window = Window.partitionBy("employee_id").orderBy("effective_date")
    return (
        daily_salaries.where(~col("salary").eqNullSafe(col("previous_salary")))
        .select(
            "employee_id",
            "salary",
            col("effective_date").alias("valid_from"),
            lead("effective_date").over(employee_window).alias("valid_to"),
        )
        .withColumn("is_current", col("valid_to").isNull())
    )


def monthly_payroll(
    spark: SparkSession, data_dir: str, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Reconstruct each department's headcount and annual payroll at the start of every month.

    Computing a running total of salary deltas per department avoids generating a row for every
    employee and month.
    """
    workforce = Workforce.read(spark, data_dir)
    salaries = workforce.salaries.withColumn(
        "month", ceil_to_month(col("effective_date"))
    )
    previous_salary = lag("salary").over(
        Window.partitionBy("employee_id").orderBy("month")
    )
    monthly_salaries = get_current_salaries(salaries, ["month"]).withColumn(
        "before", previous_salary
    )
    effective_month = greatest("month", ceil_to_month(col("hire_date")))
    deltas = (
        workforce.with_employees(monthly_salaries)
        .groupBy("department_id", effective_month.alias("since"))
        .agg(
            count_if(col("before").isNull()).alias("joiners"),
            F.sum(col("salary").cast("bigint") - null_to_zero("before")).alias("rise"),
        )
        .where(col("since") <= as_of)
    )
    dept_window = Window.partitionBy("department_id").orderBy("since")
    running_totals = deltas.withColumns(
        {
            "headcount": F.sum("joiners").over(dept_window),
            "salary_total": F.sum("rise").over(dept_window),
            "until": coalesce(date_sub(lead("since").over(dept_window), 1), lit(as_of)),
        }
    )
    months = explode(sequence("since", "until", expr("INTERVAL 1 MONTH")))
    return running_totals.select(
        "department_id", months.alias("month_start"), "headcount", "salary_total"
    )


def yearly_raise_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pay reviews, raises and cuts by department and year, with the exact median change."""
    workforce = Workforce.read(spark, data_dir)
    new_salary = col("salary")
    old_salary = col("previous_salary")
    group_cols = ["department_id", "review_year"]
    reviews = materialize(
        workforce.with_employees(
            daily_salaries_with_previous(workforce.salaries).where(
                old_salary.isNotNull()
            )
        ).select(
            "department_id",
            year("effective_date").alias("review_year"),
            (new_salary > old_salary).alias("raised"),
            (new_salary < old_salary).alias("cut"),
            percent_change(new_salary, old_salary).alias("change_pct"),
        )
    )
    counts = reviews.groupBy(*group_cols).agg(
        F.count("*").alias("reviews"),
        count_if("raised").alias("raises"),
        count_if("cut").alias("cuts"),
    )
    medians = exact_medians(reviews, group_cols, "change_pct", "median_change_pct")
    return counts.join(medians, group_cols, "left")


def salary_record_audit(
    spark: SparkSession, data_dir: str, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Find salary rows that pass all constraints but conflict with employee data or each other."""
    workforce = Workforce.read(spark, data_dir)
    row_count = col("copies")
    effective_date = col("effective_date")
    daily_counts = (
        workforce.salaries.groupBy("employee_id", "effective_date", "salary")
        .agg(F.count("*").alias("copies"))
        .groupBy("employee_id", "effective_date")
        .agg(
            F.sum(row_count).alias("copies"),
            F.count("*").alias("salaries"),
            F.sum(when(col("salary") <= 0, row_count)).alias("not_positive"),
        )
    )
    issue_counts = {
        "before_hire": F.sum(when(effective_date < col("hire_date"), row_count)),
        "future_dated": F.sum(when(effective_date > as_of, row_count)),
        "not_positive": F.sum("not_positive"),
        "same_day_conflict": count_if(col("salaries") > 1),
        "repeated_row": F.sum(row_count - col("salaries")),
    }
    issue_flags = {
        "no_salary": col("first_day").isNull().cast("bigint"),
        "first_salary_differs": (~col("first_day").eqNullSafe(col("paid_from"))).cast(
            "bigint"
        ),
    }
    salary_start_dates = workforce.salaries.groupBy(
        "employee_id", col("salary").alias("first_salary")
    ).agg(F.min(effective_date).alias("paid_from"))
    return (
        workforce.with_employees(daily_counts, "left")
        .groupBy("employee_id", "first_salary")
        .agg(
            F.min(effective_date).alias("first_day"),
            *(count.alias(name) for name, count in issue_counts.items())
        )
        .join(salary_start_dates, ["employee_id", "first_salary"], "left")
        .withColumns(issue_flags)
        .unpivot("employee_id", [*issue_flags, *issue_counts], "finding", "occurrences")
        .where(col("occurrences") > 0)
    )
