"""Apply vectorised functions to a text column in small slices to bound per-task memory."""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.ragged import sizes_to_offsets, run_start_mask

# Sized so that a slice's intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18
BATCH_BYTES = 4 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_HASH_BUFFER_SIZE = 1 << 22
_ARROW_POOL = pa.default_memory_pool()
_SYSTEM_POOL = pa.system_memory_pool()

BatchFunction = Callable[[pa.StringArray], pa.Array]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``BATCH_BYTES``, unless a size is already configured.

    Several copies of each batch are held off-heap, in buffers that never shrink. A row larger
    than the limit gets its own batch.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole rows, each with at most ``slice_bytes`` of text before its last row."""
    # Sharing an allocator lets NumPy and Arrow reuse each other's freed memory.
    pa.set_memory_pool(_SYSTEM_POOL)
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    slice_starts = np.flatnonzero(run_start_mask(byte_offsets // slice_bytes)).tolist()
    yield from map(slice, slice_starts, [*slice_starts[1:], len(texts)])
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS, so reused Python workers do not stay at peak usage."""
    for pool in _ARROW_POOL, _SYSTEM_POOL:
        pool.release_unused()


def make_text_udf(
    batch_fn: BatchFunction, return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``batch_fn`` as an Arrow UDF with one result per text. Nulls become empty strings."""

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[row_slice]) for row_slice in iter_slices(texts)]
        )

    # Prevent Spark from evaluating the UDF twice when its result is both filtered on and selected.
    text_udf = text_udf.asNondeterministic()
    return lambda text: text_udf(text_or_empty(text))


def make_iterator_udf(
    batch_fn: BatchFunction, return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """Like ``make_text_udf``, but stream large results back to Spark one slice at a time.

    The input column may be string or binary, and must not contain nulls.
    """

    @arrow_udf(return_type)
    def iterator_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, slice_bytes):
                yield batch_fn(batch[row_slice])

    return iterator_udf


def iter_sliced_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices based on the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], slice_bytes):
            yield batch[row_slice]


def partial_counts(hashes: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a few million hashes at a time into ``(hash, count)`` rows for Spark to sum."""
    buffer, num_buffered = [], 0
    for chunk in chain(hashes, [None]):
        if chunk is not None:
            buffer.append(chunk.view(np.int64))
            num_buffered += len(chunk)
        if num_buffered >= _HASH_BUFFER_SIZE or num_buffered and chunk is None:
            yield _flush_counts(buffer)
            num_buffered = 0


def _flush_counts(buffer: list[np.ndarray]) -> pa.RecordBatch:
    """Drain the buffer and return the count of each hash, sorting in place to avoid a copy."""
    hashes = np.concatenate(buffer)
    buffer.clear()
    hashes.sort()
    starts = np.flatnonzero(run_start_mask(hashes))
    return pa.record_batch(
        [hashes[starts], np.diff(starts, append=len(hashes))], ["hash", "count"]
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
