"""Extract full tables from a relational database over JDBC."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.cleaning import blank_to_null, drop_missing_required


@dataclass(frozen=True)
class JdbcPartitioning:
    """Partitioning settings for a JDBC read.

    An integer ``column`` is split into equal ranges. Other types need explicit boundaries in
    ``cuts``. Without a column, a single task reads everything, which only suits small tables.
    """

    column: str | None
    cuts: tuple[str, ...] = ()


SINGLE_PARTITION = JdbcPartitioning(None)


@dataclass(frozen=True)
class Database:
    """JDBC connection settings for a database reachable from every executor.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``. ``connections`` is the
    maximum number of concurrent connections, and ``quote`` is the identifier quote character.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    quote: str = '"'

    def read(
        self, spark: SparkSession, table: str, partitioning: JdbcPartitioning
    ) -> DataFrame:
        """Read a full table in parallel using range partitions.

        The outer ranges are unbounded and one includes nulls, so each row is read exactly once.
        """
        # Disable predicate pushdown: many databases ignore trailing spaces in string comparisons.
        options = {"fetchsize": "10000", **self.options, "pushDownPredicate": "false"}

        def load(**read_options: object) -> DataFrame:
            return (
                spark.read.format("jdbc")
                .options(url=self.url, **options, **read_options)
                .load()
            )

        if partitioning.column is None:
            return load(dbtable=table)
        quoted_column = (
            self.quote
            + partitioning.column.replace(self.quote, self.quote * 2)
            + self.quote
        )
        if partitioning.cuts:
            predicates = _build_range_predicates(quoted_column, partitioning.cuts)
            df = spark.read.jdbc(
                self.url, table, predicates=predicates, properties=options
            )
            return df.coalesce(self.connections)
        bounds_query = f"SELECT MIN({quoted_column}) AS lowest, MAX({quoted_column}) AS highest FROM {table}"
        lower_bound, upper_bound = load(query=bounds_query).first()
        if isinstance(lower_bound, str):
            raise ValueError(
                f"{table}.{partitioning.column} is text; name the values at which to cut it"
            )
        return load(
            dbtable=table,
            partitionColumn=partitioning.column,
            lowerBound=int(lower_bound or 0),
            upperBound=int(upper_bound or 0),
            numPartitions=self.connections,
        )


def extract_table(
    spark: SparkSession,
    database: Database,
    table: str,
    required: Sequence[str],
    partitioning: JdbcPartitioning,
) -> DataFrame:
    """Read a table, convert blanks to nulls and drop rows that are missing a required value."""
    return drop_missing_required(
        blank_to_null(database.read(spark, table, partitioning)), required
    )


def _build_range_predicates(column: str, boundaries: Sequence[str]) -> list[str]:
    """Build range predicates so each row matches exactly one, regardless of database collation."""
    predicates, lower_bounds = [], []
    for boundary in boundaries:
        literal = "'" + boundary.replace("'", "''") + "'"
        predicates.append(" AND ".join([*lower_bounds, f"{column} < {literal}"]))
        lower_bounds.append(f"{column} >= {literal}")
    return [*predicates, f"({' AND '.join(lower_bounds)}) OR {column} IS NULL"]
