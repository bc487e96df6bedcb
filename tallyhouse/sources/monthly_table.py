"""An append-only table partitioned by month, so lookups read only the time ranges they need."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.times import day_of, epoch_seconds, month_label
from tallyhouse.operators.joins import any_of, union_all
from tallyhouse.sources.store import Files, TableStore

# Spark does not push timestamp_ntz filters down to Parquet, so epoch seconds are stored as well.
_SECOND_COLUMN = "_second"


@dataclass(frozen=True)
class MonthlyTable:
    """A stored table partitioned by month on the timestamp column named by ``time``."""

    store: TableStore
    name: str
    time: str

    @property
    def exists(self) -> bool:
        """Whether the table has been published."""
        return self.name in self.store.tables

    def read(self) -> DataFrame:
        """Read all partitions."""
        partitions = [
            name for name in self.store.tables if name.startswith(self._prefix)
        ]
        return self._scan(partitions).drop(_SECOND_COLUMN)

    def around(self, df: DataFrame) -> DataFrame:
        """Return the stored rows between each day's earliest and latest timestamp in ``df``.

        Files are sorted by time, so the Parquet reader skips the rest of each month.
        """
        seconds = epoch_seconds(col(self.time))
        range_filters = defaultdict(list)
        bounds_df = df.groupBy(self._month(), day_of(self.time)).agg(
            F.min(seconds), F.max(seconds)
        )
        for month, _, start, end in bounds_df.collect():
            if self._prefix + month in self.store.tables:
                range_filters[self._prefix + month].append(
                    col(_SECOND_COLUMN).between(start, end)
                )
        month_dfs = [
            self._scan([name]).where(any_of(filters))
            for name, filters in range_filters.items()
        ]
        return union_all([self._scan([]), *month_dfs]).drop(_SECOND_COLUMN)

    def write(self, df: DataFrame) -> dict[str, Files]:
        """Write ``df`` as an append and return the changes to publish."""
        df = df.withColumn(_SECOND_COLUMN, epoch_seconds(col(self.time)))
        changes = {self.name: Files(schema=df.schema)}
        for month, files in self.store.write_split(
            df, self._month(), order=[_SECOND_COLUMN]
        ).items():
            name = self._prefix + month
            changes[name] = self.store.extended(
                name, files, lambda month_df, _: month_df.orderBy(_SECOND_COLUMN)
            )
        return changes

    @property
    def _prefix(self) -> str:
        return f"{self.name}/"

    def _scan(self, partitions: Iterable[str]) -> DataFrame:
        empty_files = Files(schema=self.store.read(self.name).schema)
        return self.store.scan(sum(map(self.store.files, partitions), empty_files))

    def _month(self) -> Column:
        return month_label(day_of(self.time))
