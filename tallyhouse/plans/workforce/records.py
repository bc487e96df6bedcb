"""The three workforce tables and the definition of "current salary".

The salaries table is a change log with one row per change and no end date. An employee's rows are
ranked by effective date descending, including future dates, then by salary descending.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    desc,
    lit,
    pmod,
    shiftleft,
    shiftright,
    unix_date,
    when,
)

from tallyhouse.operators.constraints import ForeignKey
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.ranking import first_n_per_key
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import DEPARTMENTS, EMPLOYEES, SALARIES

TABLE_NAMES = ("departments", "employees", "salaries")
FOREIGN_KEYS = (
    ForeignKey("employees", "department_id", "departments"),
    ForeignKey("salaries", "employee_id", "employees"),
)
# Maps each column in the combined listing of the three tables to its source columns.
LISTING_COLUMNS = {
    "id": ("id", "employee_id"),
    "name": ("name",),
    "department_id": ("department_id",),
    "salary": ("salary", "first_salary"),
    "record_date": ("effective_date", "hire_date"),
}


@dataclass(frozen=True)
class Workforce:
    """Departments, employees and salaries for one or more companies.

    ``scope`` lists the columns that identify a company. Ids, means and rankings are scoped to
    each company, so a single job can process any number of companies.
    """

    departments: DataFrame
    employees: DataFrame
    salaries: DataFrame
    scope: tuple[str, ...] = ()

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Workforce":
        """Read the workforce tables from a data directory."""
        return cls(
            *(
                table.read(spark, data_dir)
                for table in (DEPARTMENTS, EMPLOYEES, SALARIES)
            )
        )

    @classmethod
    def published(cls, store: TableStore, scope: tuple[str, ...] = ()) -> "Workforce":
        """Read the published workforce tables from a store."""
        return cls(*map(store.read, TABLE_NAMES), scope)

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables keyed by name."""
        return {name: getattr(self, name) for name in TABLE_NAMES}

    def with_employees(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the employees to per-employee data on the scope columns and ``employee_id``."""
        employees = self.employees.withColumnRenamed("id", "employee_id")
        return employees.join(df, [*self.scope, "employee_id"], how)

    def current_pay(self, how: str = "inner") -> DataFrame:
        """Join employees to their current salary; ``how="left"`` keeps those without one."""
        return self.with_employees(get_current_salaries(self.salaries, self.scope), how)

    def with_department_name(self, df: DataFrame) -> DataFrame:
        """Add ``department_name``, dropping rows with no matching department."""
        renames = {"id": "department_id", "name": "department_name"}
        departments = self.departments.withColumnsRenamed(renames)
        return lookup_join(df, departments, [*self.scope, "department_id"])

    def listing(self) -> DataFrame:
        """Union all three tables into a common schema."""
        combined = union_all(
            table.withColumn("table_name", lit(name))
            for name, table in self.tables().items()
        )
        return coalesce_listing_columns(combined, [*self.scope, "table_name"])


def coalesce_listing_columns(df: DataFrame, leading_cols: Sequence[str]) -> DataFrame:
    """Coalesce the three tables' columns into five; each row populates only one table's columns."""
    coalesced = [
        coalesce(*sources).alias(name) for name, sources in LISTING_COLUMNS.items()
    ]
    return df.select(*leading_cols, *coalesced)


def get_current_salaries(salaries: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the latest salary row per ``employee_id``; null ids form a single group."""
    # Pack the date into the high 32 bits of a bigint and the salary into the low 32, so that max
    # runs as a hash aggregate. A max over structs or a window would sort the whole log.
    epoch_day = unix_date("effective_date").cast("bigint")
    sort_key = shiftleft(epoch_day, 32) + (col("salary").cast("bigint") + 2**31)
    latest = salaries.groupBy(*scope, "employee_id").agg(F.max(sort_key).alias("rank"))
    return latest.select(
        *scope,
        "employee_id",
        (pmod("rank", lit(2**32)) - 2**31).cast("int").alias("salary"),
        date_from_unix_date(shiftright("rank", 32).cast("int")).alias("effective_date"),
    )


def get_latest_salaries(
    salaries: DataFrame, n: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each employee's ``n`` latest salary rows, numbered from 1 in ``recency``."""
    non_null = salaries.where(col("employee_id").isNotNull())
    order_by = [desc("effective_date"), desc("salary")]
    return first_n_per_key(non_null, [*scope, "employee_id"], order_by, n, "recency")


def get_current_and_previous_salaries(
    salaries: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each employee's ``current_salary`` and ``previous_salary`` (if any), with dates."""
    is_current = col("recency") == 1
    return (
        get_latest_salaries(salaries, 2, scope)
        .groupBy(*scope, "employee_id")
        .agg(
            F.max(when(is_current, col("salary"))).alias("current_salary"),
            F.max("effective_date").alias("effective_date"),
            F.max(when(~is_current, col("salary"))).alias("previous_salary"),
            F.max(when(~is_current, col("effective_date"))).alias("previous_date"),
        )
    )
