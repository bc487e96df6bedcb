"""Source table definitions: names, schemas and row validation rules.

Each table is stored in the data folder as ``<name>.parquet``, either a file or a folder of files.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, nullif, struct, when

from tallyhouse.functions.parsing import (
    AMOUNT,
    TIMESTAMP,
    USER_ID,
    TextFormat,
    is_blank,
)
from tallyhouse.operators.joins import all_of, any_of

CLEAN = "clean"
MISSING = "missing"
MALFORMED = "malformed"


@dataclass(frozen=True)
class Table:
    """A Parquet table with an explicit schema, so reads skip schema inference."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all rows as stored."""
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")


@dataclass(frozen=True)
class TextTable:
    """An operational table that stores all business values as strings, with no constraints.

    ``texts`` maps each text column to its format, or ``None`` for free text. Columns are required
    unless listed in ``optional``. ``bookkeeping`` maps database-generated metadata columns to their
    types.
    """

    name: str
    bookkeeping: Mapping[str, str]
    texts: Mapping[str, TextFormat | None]
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The schema of the raw rows."""
        types = {**self.bookkeeping, **dict.fromkeys(self.texts, "string")}
        return ", ".join(f"{name} {data_type}" for name, data_type in types.items())

    @property
    def required(self) -> list[str]:
        """The text columns that must be neither null nor empty."""
        return [name for name in self.texts if name not in self.optional]

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all rows without parsing the text columns."""
        return Table(self.name, self.schema).read(spark, data_dir)

    def read_clean(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the valid rows with typed columns."""
        return self.clean(self.read(spark, data_dir))

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Filter to complete, well-formed rows and cast their values to the target types."""
        # Check for missing values with a comparison so the filter is pushed down to Parquet.
        is_complete = all_of(col(name) != "" for name in self.required)
        return raw_df.where(is_complete & self._well_formed()).withColumns(
            self.typed_values()
        )

    def typed_values(self) -> dict[str, Column]:
        """Return a typed expression for each text column. Assumes the rows are valid."""
        values = {name: col(name) for name in self.texts}
        values |= {name: nullif(name, lit("")) for name in self.optional}
        values |= {
            name: fmt.convert(col(name)) for name, fmt in self.texts.items() if fmt
        }
        return values

    def verdict(self) -> Column:
        """Classify a raw row as missing a required value, malformed or clean."""
        has_missing = any_of(is_blank(col(name)) for name in self.required)
        return (
            when(has_missing, MISSING)
            .when(self._well_formed(), CLEAN)
            .otherwise(MALFORMED)
        )

    def judged(self, raw_df: DataFrame) -> DataFrame:
        """Add each row's validation status as ``verdict`` and cast the values of valid rows.

        Invalid rows are preserved in the ``raw`` struct, and their text columns are set to null.
        """
        is_clean = col("verdict") == CLEAN
        typed_columns = {
            name: when(is_clean, value) for name, value in self.typed_values().items()
        }
        raw_record = when(~is_clean, struct(*raw_df.columns))
        return raw_df.withColumn("verdict", self.verdict()).withColumns(
            {**typed_columns, "raw": raw_record}
        )

    def faults(self, raw_df: DataFrame) -> DataFrame:
        """Return one row per invalid value, with ``column_name``, ``problem`` and ``raw_value``."""

        def validate_column(name: str) -> Column:
            text, fmt = col(name), self.texts[name]
            problem = when(is_blank(text), MISSING)
            if fmt:
                problem = problem.when(~fmt.accepts(text), MALFORMED)
            return struct(
                lit(name).alias("column_name"),
                problem.alias("problem"),
                nullif(text, lit("")).alias("raw_value"),
            )

        validation_df = raw_df.select(
            "row_pos", inline(array(*map(validate_column, self.required)))
        )
        return validation_df.where(col("problem").isNotNull())

    def _well_formed(self) -> Column:
        return all_of(fmt.accepts(col(name)) for name, fmt in self.texts.items() if fmt)


DEPARTMENTS = Table("departments", "id bigint, name string")
EMPLOYEES = Table(
    "employees",
    "id bigint, name string, department_id bigint, first_salary int, hire_date date",
)
SALARIES = Table("salaries", "employee_id bigint, salary int, effective_date date")
CSV_LINES = Table(
    "hr_csv_lines",
    "line_id bigint, delivery string, file_name string, line_no bigint, line string",
)
SHEET_CELLS = Table(
    "sheet_cells",
    "cell_id bigint, workbook string, sheet_name string, row_no bigint, cell string",
)
ACCOUNT_REVIEWS = Table(
    "account_reviews",
    "review_id bigint, user_id bigint, other_user_id bigint, same_person boolean, "
    "reviewed_at timestamp_ntz",
)

_POSITION_COLUMNS = {"row_pos": "bigint"}
_ARRIVAL_COLUMNS = {**_POSITION_COLUMNS, "arrived_at": "timestamp_ntz"}
_ACCOUNT_COLUMNS = {"user_id": USER_ID, "name": None, "email": None, "phone": None}

USERS = TextTable(
    "shop_users", _POSITION_COLUMNS, _ACCOUNT_COLUMNS, optional=("phone",)
)
APP_USERS = TextTable(
    "app_users", _POSITION_COLUMNS, _ACCOUNT_COLUMNS, optional=("phone",)
)
USER_EXTRACTS = TextTable(
    "user_extracts",
    {**_POSITION_COLUMNS, "extract_date": "date"},
    _ACCOUNT_COLUMNS,
    optional=("phone",),
)
TRANSACTIONS = TextTable(
    "shop_transactions",
    _ARRIVAL_COLUMNS,
    {
        "transaction_id": None,
        "user_id": USER_ID,
        "transaction_amount": AMOUNT,
        "transaction_time": TIMESTAMP,
    },
)
MEMBERSHIPS = TextTable(
    "membership_purchases",
    _ARRIVAL_COLUMNS,
    {
        "membership_id": None,
        "user_id": USER_ID,
        "membership_type": None,
        "purchase_date": TIMESTAMP,
        "expiry_date": TIMESTAMP,
    },
)
ACTIVITY = TextTable(
    "user_activity",
    _ARRIVAL_COLUMNS,
    {
        "activity_id": None,
        "user_id": USER_ID,
        "activity_type": None,
        "activity_date": TIMESTAMP,
    },
)
RATES = TextTable(
    "mdr_data", _POSITION_COLUMNS, {"membership_type": None, "mdr_percentage": AMOUNT}
)

FACT_TABLES = (TRANSACTIONS, MEMBERSHIPS, ACTIVITY)
OPERATIONAL_TABLES = (USERS, *FACT_TABLES, RATES)
