"""Extract the shop's raw string tables into the clean, typed rows used by all other jobs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, xxhash64

from tallyhouse.functions.times import moment
from tallyhouse.operators.cleaning import conform_types, lowercase_columns
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.session import materialize, run_concurrently, scratch_folder
from tallyhouse.sources.database import Database, JdbcPartitioning
from tallyhouse.sources.store import Files, TableStore
from tallyhouse.sources.tables import (
    ACTIVITY,
    CLEAN,
    FACT_TABLES,
    MALFORMED,
    MEMBERSHIPS,
    MISSING,
    OPERATIONAL_TABLES,
    RATES,
    TRANSACTIONS,
    USER_EXTRACTS,
    USERS,
    TextTable,
)

QUARANTINE = "quarantine"
# Alternative source column names, in priority order. The first non-null value is used.
COLUMN_ALIASES = {"transaction_time": ["timestamp", "transaction_time"]}
ROW_POS_PARTITIONING = JdbcPartitioning("row_pos")


@dataclass(frozen=True)
class Shop:
    """The five operational tables, as ``raw`` DataFrames keyed by name and as cleaned views."""

    raw: Mapping[str, DataFrame]

    @cached_property
    def users(self) -> DataFrame:
        """The clean account rows."""
        return USERS.clean(self.raw[USERS.name])

    @cached_property
    def transactions(self) -> DataFrame:
        """The clean transactions."""
        return TRANSACTIONS.clean(self.raw[TRANSACTIONS.name])

    @cached_property
    def memberships(self) -> DataFrame:
        """The clean membership purchases."""
        return MEMBERSHIPS.clean(self.raw[MEMBERSHIPS.name])

    @cached_property
    def activity(self) -> DataFrame:
        """The clean activity events."""
        return ACTIVITY.clean(self.raw[ACTIVITY.name])

    @cached_property
    def rates(self) -> DataFrame:
        """The clean discount rates."""
        return RATES.clean(self.raw[RATES.name])

    @classmethod
    def from_raw(cls, read_raw: Callable[[TextTable], DataFrame]) -> "Shop":
        """Build a ``Shop`` from any source by calling ``read_raw`` for each operational table."""
        return cls({table.name: read_raw(table) for table in OPERATIONAL_TABLES})

    @classmethod
    def from_database(
        cls,
        spark: SparkSession,
        database: Database,
        source_names: Mapping[str, str] | None = None,
        partitioning: Mapping[str, JdbcPartitioning] | None = None,
    ) -> "Shop":
        """Read the live database, materializing each table once so all jobs see the same data.

        ``source_names`` maps tables to their database names where these differ. ``partitioning``
        configures the JDBC reads of tables without a ``row_pos`` column. Those tables use a row
        hash as the position, so tie-breaking is deterministic across runs.
        """
        source_names, partitioning = source_names or {}, partitioning or {}
        if unknown := {*source_names, *partitioning} - {
            table.name for table in OPERATIONAL_TABLES
        }:
            raise ValueError(f"The shop has no tables {sorted(unknown)}")

        def read_raw(table: TextTable) -> DataFrame:
            source_name = source_names.get(table.name, table.name)
            table_partitioning = partitioning.get(table.name, ROW_POS_PARTITIONING)
            df = lowercase_columns(
                database.read(spark, source_name, table_partitioning)
            )
            text_columns = resolve_text_columns(table, df.columns)
            if missing := [
                column for column in table.required if column not in text_columns
            ]:
                raise ValueError(f"The table {source_name} lacks the columns {missing}")
            position = (
                "row_pos"
                if "row_pos" in df.columns
                else xxhash64(*text_columns.values())
            )
            return materialize(conform_to_raw_schema(table, df, position))

        return cls.from_raw(read_raw)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Shop":
        """Read the current operational tables from ``data_dir``."""
        return cls.from_raw(lambda table: table.read(spark, data_dir))

    @classmethod
    def read_as_of(cls, spark: SparkSession, data_dir: str, day: date) -> "Shop":
        """Read the shop as of the start of ``day``: its user extract and facts received earlier."""
        extract = USER_EXTRACTS.read(spark, data_dir).where(col("extract_date") == day)
        shop = cls.read(spark, data_dir).facts_where(col("arrived_at") < moment(day))
        return cls({**shop.raw, USERS.name: extract.drop("extract_date")})

    def facts_where(self, condition: Column) -> "Shop":
        """Return a new ``Shop`` with the raw fact tables filtered by ``condition``."""
        facts = {
            table.name: self.raw[table.name].where(condition) for table in FACT_TABLES
        }
        return Shop({**self.raw, **facts})


def resolve_text_columns(table: TextTable, columns: Sequence[str]) -> dict[str, Column]:
    """Resolve a table's text columns by name or alias against the lowercase source ``columns``."""
    matches = {
        name: [alias for alias in COLUMN_ALIASES.get(name, [name]) if alias in columns]
        for name in table.texts
    }
    return {
        name: coalesce(*cols).cast("string") for name, cols in matches.items() if cols
    }


def conform_to_raw_schema(
    table: TextTable, df: DataFrame, position: Column | str
) -> DataFrame:
    """Map source columns to the table's raw schema, filling missing columns with nulls."""
    text_columns = resolve_text_columns(table, df.columns)
    exprs = (text_columns.get(name, lit(None).cast("string")) for name in table.texts)
    return df.select(position, *exprs).toDF("row_pos", *table.texts)


def deduplicate_users(users: DataFrame) -> DataFrame:
    """Keep the most recently inserted row for each user id."""
    return latest_per_key(users, ["user_id"], ["row_pos"])


def quarantine_table_name(table: TextTable) -> str:
    """Return the name of the table that stores a source's rejected rows."""
    return f"{table.name}_{QUARANTINE}"


def write_clean_and_quarantine(
    table: TextTable, raw: DataFrame, store: TableStore
) -> dict[str, Files]:
    """Write a table's typed clean rows and its quarantined rows in one pass over the raw data.

    Quarantined rows keep their ``verdict`` and their original strings in the ``raw`` struct.
    """
    is_clean = col("verdict") == CLEAN
    validated = table.judged(raw)
    files_by_split = store.write_split(
        validated, when(is_clean, CLEAN).otherwise(QUARANTINE)
    )

    def get_split_files(split: str, projection: DataFrame) -> Files:
        return Files(files_by_split.get(split, Files()).folders, projection.schema)

    return {
        table.name: get_split_files(CLEAN, validated.drop("verdict", "raw")),
        quarantine_table_name(table): get_split_files(
            QUARANTINE, validated.drop(*table.texts)
        ),
    }


def land_sources(read_raw: Callable[[TextTable], DataFrame], store: TableStore) -> None:
    """Publish a clean table and a quarantine table for each operational source."""
    sources = {table.name: (table, read_raw(table)) for table in OPERATIONAL_TABLES}
    landed = run_concurrently(
        store.spark,
        lambda name: write_clean_and_quarantine(*sources[name], store),
        sources,
    )
    store.publish(
        {name: files for tables in landed.values() for name, files in tables.items()}
    )


def extract_sources(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Land the operational tables as clean and quarantined rows and return counts per verdict."""
    store = TableStore(spark, target or scratch_folder(spark, "extract"))
    land_sources(lambda table: table.read(spark, data_dir), store)

    def count_by_verdict(table: TextTable) -> DataFrame:
        clean = store.read(table.name).select(lit(CLEAN).alias("verdict"))
        return clean.union(
            store.read(quarantine_table_name(table)).select("verdict")
        ).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("rows_read"),
            *(
                count_if(col("verdict") == verdict).alias(f"rows_{verdict}")
                for verdict in (MISSING, MALFORMED, CLEAN)
            ),
        )

    return union_all(map(count_by_verdict, OPERATIONAL_TABLES))


def conform_source_types(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Cast raw transactions to warehouse types, applying defaults instead of dropping rows."""
    conformed = conform_types(
        TRANSACTIONS.read(spark, data_dir),
        strings=["transaction_id"],
        integers=["user_id"],
        amounts=["transaction_amount"],
        timestamps=["transaction_time"],
        strict=strict,
    )
    return conformed.drop("arrived_at")
