"""Publish Parquet tables atomically, so readers never see a partial change.

Spark writes rows to a new folder under ``data``. They become visible when a small versioned
manifest listing every table's folders is created under ``manifests``. Nothing is overwritten or
deleted, so a job that fails midway leaves the published tables unchanged, and active readers can
still access their files.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.literals import empty_table
from tallyhouse.session import run_concurrently
from tallyhouse.sources.filesystem import Folder

MAX_FOLDERS = 16

_SPLIT_COLUMN = "_split"


class ConcurrentWriteError(RuntimeError):
    """Another job published to the same store after this one opened it."""


@dataclass(frozen=True)
class Files:
    """Data folders and their schema. ``a + b`` concatenates the folders; ``Files()`` is empty."""

    folders: tuple[str, ...] = ()
    schema: StructType | None = None

    def __add__(self, other: "Files") -> "Files":
        return Files(self.folders + other.folders, other.schema or self.schema)


class TableStore:
    """A snapshot of the named tables under a root folder, taken when the store is opened.

    ``properties`` holds small JSON metadata published with the tables, such as the last batch
    applied. Only one writer is supported at a time; a concurrent writer fails when it publishes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._folder = Folder(spark, root)
        self.version = self._latest_version()
        self.tables: dict[str, Files] = {}
        self.properties: dict[str, Any] = {}
        if self.version:
            manifest = json.loads(self._folder.read_text(_manifest_name(self.version)))
            self.properties = manifest["properties"]
            self.tables = {
                name: Files(
                    tuple(table["folders"]), StructType.fromJson(table["schema"])
                )
                for name, table in manifest["tables"].items()
            }

    def files(self, name: str) -> Files:
        """Return a table's published files, or an empty ``Files`` if it does not exist."""
        return self.tables.get(name, Files())

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a published table. If ``schema`` is given, a missing table is read as empty."""
        if name in self.tables:
            return self.scan(self.tables[name])
        if schema is None:
            raise LookupError(f"No table {name} has been published under {self.root}")
        return empty_table(self.spark, schema)

    def scan(self, files: Files) -> DataFrame:
        """Read the given files, whether or not they are published."""
        if not files.folders:
            return empty_table(self.spark, files.schema)
        paths = [f"{self.root}/{folder}" for folder in files.folders]
        return self.spark.read.schema(files.schema).parquet(*paths)

    def write(self, df: DataFrame) -> Files:
        """Write a DataFrame without publishing it."""
        folder = f"data/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        return Files((folder,), df.schema)

    def write_split(
        self,
        df: DataFrame,
        partition_col: Column,
        columns: Iterable[str] = ("*",),
        order: Sequence[str] = (),
    ) -> dict[str, Files]:
        """Write ``columns`` in a single pass, partitioned by ``partition_col``.

        Partition values must be non-empty, low-cardinality strings. Each file is sorted by
        ``order``, if given.
        """
        folder = f"data/{uuid.uuid4().hex}"
        output_df = df.select(*columns, partition_col.alias(_SPLIT_COLUMN))
        if order:
            output_df = output_df.sortWithinPartitions(_SPLIT_COLUMN, *order)
        output_df.write.partitionBy(_SPLIT_COLUMN).parquet(f"{self.root}/{folder}")
        schema = output_df.schema[:-1]
        return {
            unquote(name.removeprefix(f"{_SPLIT_COLUMN}=")): Files(
                (f"{folder}/{name}",), schema
            )
            for name in self._folder.names_in(folder)
            if name.startswith(f"{_SPLIT_COLUMN}=")
        }

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, Files]:
        """Write multiple tables concurrently without publishing them."""
        return run_concurrently(
            self.spark, lambda name: self.write(tables[name]), tables
        )

    def extended(
        self,
        name: str,
        new_files: Files,
        compact: Callable[
            [DataFrame, bool], DataFrame
        ] = lambda df, is_full_compaction: df,
        max_folders: int = MAX_FOLDERS,
    ) -> Files:
        """Return a table's files with ``new_files`` appended, in at most ``max_folders`` folders.

        Above the limit, the newest folders are rewritten as one using ``compact``, whose second
        argument indicates whether they cover the entire table. A folder is included only once the
        newer folders add up to its size, so small batches do not rewrite a large table's files.
        """
        files = self.files(name) + new_files
        if len(files.folders) <= max_folders:
            return files
        sizes = [self._folder.size(folder) for folder in files.folders]
        candidates = [
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        ]
        num_retained = min([*candidates, max_folders - 1])
        compaction_df = self.scan(Files(files.folders[num_retained:], files.schema))
        return Files(files.folders[:num_retained]) + self.write(
            compact(compaction_df, num_retained == 0)
        )

    def publish(self, changes: Mapping[str, Files], **properties: Any) -> None:
        """Atomically point tables at new files and set properties, leaving all others unchanged."""
        tables = {**self.tables, **changes}
        properties = {**self.properties, **properties}
        table_entries = {
            name: {"folders": files.folders, "schema": files.schema.jsonValue()}
            for name, files in tables.items()
        }
        manifest = json.dumps({"tables": table_entries, "properties": properties})
        try:
            self._folder.create_text(_manifest_name(self.version + 1), manifest)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} changed while this job ran"
            ) from error
        self.version, self.tables, self.properties = (
            self.version + 1,
            tables,
            properties,
        )

    def replace(self, tables: Mapping[str, DataFrame], **properties: Any) -> None:
        """Write and publish tables, replacing any existing tables with the same names."""
        self.publish(self.write_all(tables), **properties)

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded or unpublished data, for a retention job to remove.

        They are safe to remove once no writer is running and no reader uses an older version.
        """
        referenced = {
            folder for files in self.tables.values() for folder in files.folders
        }
        partition_roots = {
            folder.rpartition(f"/{_SPLIT_COLUMN}=")[0] for folder in referenced
        }
        data_folders = []
        for folder in (f"data/{name}" for name in self._folder.names_in("data")):
            if folder in partition_roots:
                names = self._folder.names_in(folder)
                data_folders += [
                    f"{folder}/{name}"
                    for name in names
                    if name.startswith(f"{_SPLIT_COLUMN}=")
                ]
            else:
                data_folders.append(folder)
        return [
            f"{self.root}/{folder}"
            for folder in data_folders
            if folder not in referenced
        ]

    def _latest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so binary search avoids a listing."""
        low, high = 0, 1
        while self._folder.exists(_manifest_name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._folder.exists(_manifest_name(mid)):
                low = mid
            else:
                high = mid
        return low


def _manifest_name(version: int) -> str:
    return f"manifests/{version:010d}.json"
