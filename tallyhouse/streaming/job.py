"""Base class for streaming jobs that read an inbox and apply each micro-batch exactly once.

Source rows can arrive weeks late and must still be processed, so no job sets a watermark. Spark's
state store holds only state bounded by the number of users or hours. State that grows with event
volume is persisted in tables, sorted so that a batch reads only the relevant key or time ranges.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.store import Files, TableStore
from tallyhouse.sources.tables import Table, TextTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamJob(ABC):
    """A job that streams new files from ``<inbox>/<table>.parquet`` to tables under ``target``.

    The checkpoint is also stored under ``target``, so it always stays with the tables.
    ``max_files`` limits the number of files per table in each batch. Static tables are
    read from ``data_dir``, which defaults to the inbox.
    """

    output_mode = "append"

    spark: SparkSession
    inbox: str
    target: str
    max_files: int | None = None
    data_dir: str | None = None

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame that produces the micro-batches."""

    @abstractmethod
    def apply(self, batch: DataFrame, store: TableStore) -> Mapping[str, Files]:
        """Write a batch's changes and return the files to commit for each changed table."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""

    def store(self) -> TableStore:
        """Open the job's table store as of the last committed batch."""
        return TableStore(self.spark, self.target)

    def arriving(self, table: Table | TextTable) -> DataFrame:
        """Read a table's raw rows as a stream."""
        reader = self.spark.readStream.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.parquet(f"{self.inbox}/{table.name}.parquet")

    def arriving_clean(self, table: TextTable) -> DataFrame:
        """Read a table's clean rows as a stream."""
        return table.clean(self.arriving(table))

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Trigger every ``interval``, or if unset, stop when caught up.

        State is kept off-heap in RocksDB unless the session configures another provider.
        """
        if self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
            self.spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.target}/checkpoint")
            .foreachBatch(self.process_batch)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return writer.trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all available input, blocking until done."""
        self.start().awaitTermination()

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Commit a batch's changes together with its batch ID, making replays idempotent."""
        store = self.store()
        if batch_id > store.properties.get("last_batch", -1):
            store.publish(self.apply(batch, store), last_batch=batch_id)
        else:
            # A replayed batch must still be evaluated for Spark's state store to advance.
            batch.write.format("noop").mode("append").save()
