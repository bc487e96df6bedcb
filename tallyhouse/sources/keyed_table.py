"""A merge-on-read table with one row per key, where upserts write only the changed rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.operators.joins import build_range_filter, semi_join
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.session import materialize
from tallyhouse.sources.store import MAX_FOLDERS, Files, TableStore

_VERSION, _DELETED = "_version", "_deleted"


@dataclass(frozen=True)
class KeyedTable:
    """A table where each upsert appends a delta folder and reads return the latest row per key.

    Small folders are compacted once the count exceeds ``max_folders``. Files are sorted by the
    first key (numeric or string), so lookups can skip data outside their key ranges. Keys must not
    be null.
    """

    store: TableStore
    name: str
    keys: Sequence[str]
    max_folders: int = MAX_FOLDERS

    @property
    def exists(self) -> bool:
        """Whether the table has been published."""
        return self.name in self.store.tables

    def read(self, files: Files | None = None) -> DataFrame:
        """Read the current snapshot, or the one in ``files`` from an unpublished ``write``.

        The base folder is not shuffled as long as the delta folders are small.
        """
        if files is None and not self.exists:
            raise LookupError(
                f"No table {self.name} has been published under {self.store.root}"
            )
        files = files or self.store.files(self.name)
        if len(files.folders) <= 1:
            return _drop_tombstones(self.store.scan(files))
        base_df = self.store.scan(Files(files.folders[:1], files.schema))
        delta_df = self.store.scan(Files(files.folders[1:], files.schema))
        unchanged_df = base_df.join(delta_df, list(self.keys), "left_anti")
        return _drop_tombstones(self._newest(delta_df).unionByName(unchanged_df))

    def lookup(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the current rows that match ``df`` on ``keys``, a prefix of the table's keys.

        ``df`` should already be materialized.
        """
        candidates_df = self.store.read(self.name).where(
            build_range_filter(df, self.keys[0])
        )
        return _drop_tombstones(self._newest(semi_join(candidates_df, df, keys)))

    def with_stored(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the stored rows that have the same keys."""
        if not self.exists:
            return df
        df = materialize(df)
        return df.unionByName(self.lookup(df, self.keys))

    def write(self, df: DataFrame, deleted: str | None = None) -> Files:
        """Write an upsert of ``df`` (one row per key) and return the table's files to publish.

        ``deleted`` names an extra boolean column that flags the keys to delete.
        """
        version = lit(self.store.version + 1)
        changes_df = df.withColumns({_VERSION: version, _DELETED: lit(False)})
        if deleted:
            changes_df = changes_df.withColumn(_DELETED, col(deleted)).drop(deleted)
        new_files = self.store.write(changes_df.sortWithinPartitions(*self.keys))
        return self.store.extended(self.name, new_files, self._folded, self.max_folders)

    def upsert(self, df: DataFrame, deleted: str | None = None) -> None:
        """Write and publish an upsert."""
        self.store.publish({self.name: self.write(df, deleted)})

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, [_VERSION])

    def _folded(self, df: DataFrame, is_full_compaction: bool) -> DataFrame:
        """Compact to the latest row per key.

        A partial compaction must retain tombstones, since older folders may still hold their keys.
        """
        latest_df = self._newest(df).where(~(col(_DELETED) & is_full_compaction))
        return latest_df.orderBy(*self.keys)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where(~col(_DELETED)).drop(_VERSION, _DELETED)
