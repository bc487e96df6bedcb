"""Pack tokenized documents into fixed-length sequences using shortest-pack-first histogram packing.

Documents are split into chunks no longer than the sequence length. The packing is computed from
the histogram of chunk lengths alone (Krell et al., 2021), whose size is independent of the corpus.
This yields packing patterns, each with the number of sequences that use it. Each chunk is then
assigned a slot based on its rank among chunks of the same length.
"""

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    from_json,
    lit,
    pmod,
    row_number,
    rpad,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import iter_sliced_batches
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.ragged import RaggedArray, sizes_to_offsets, spans
from tallyhouse.llm.tokens import TOKEN_ID, TOKEN_SLICE_BYTES, TextEncoder
from tallyhouse.session import materialize_as_parquet

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)


class Pattern(NamedTuple):
    """A packing layout: tokens ``used``, ``runs`` of (length, repeats) and number of ``sequences``."""

    used: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, num_sequences: int) -> "Pattern":
        """Return the pattern for ``num_sequences`` sequences after appending a chunk of ``length``."""
        last_length, repeats = self.runs[-1]
        tail = (
            [(length, repeats + 1)]
            if last_length == length
            else [self.runs[-1], (length, 1)]
        )
        return Pattern(self.used + length, (*self.runs[:-1], *tail), num_sequences)


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack chunks in descending length order, adding each to the emptiest sequence if it fits.

    Remaining chunks go into new sequences, each holding as many as fit. Each length adds at most
    three patterns, for a maximum of ``3 * capacity``. Patterns are returned fullest first.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have 1 to {capacity} tokens")
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            assigned = min(remaining, shortest.sequences)
            heapq.heappush(patterns, shortest.extended(length, assigned))
            if assigned < shortest.sequences:
                heapq.heappush(
                    patterns, shortest._replace(sequences=shortest.sequences - assigned)
                )
            remaining -= assigned
        max_repeats = capacity // length
        for repeats, num_sequences in (max_repeats, remaining // max_repeats), (
            remaining % max_repeats,
            1,
        ):
            if repeats and num_sequences:
                heapq.heappush(
                    patterns,
                    Pattern(length * repeats, ((length, repeats),), num_sequences),
                )
    return sorted(patterns, reverse=True)


def chunk_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split into chunks of up to ``capacity`` tokens.

    Each chunk has its ``doc_id``, its token offset in the document (``start``), its ``length``,
    the document's token count (``doc_tokens``) and its token ``ids`` as little-endian 32-bit
    integers. Null or empty text yields only ``end_id``. Every row is treated as a document, even
    if its ID is null or duplicated. Other columns are ignored.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_sliced_batches(batches, TOKEN_SLICE_BYTES):
            token_ids = broadcast_encoder.value.encode(batch["text"])
            chunk_counts = token_ids.sizes // capacity + 1
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            start = capacity * spans(np.zeros_like(chunk_counts), chunk_counts)
            doc_tokens = token_ids.sizes[doc_indices] + 1
            length = np.minimum(doc_tokens - start, capacity)
            terminated_ids = np.insert(token_ids.values, token_ids.bounds[1:], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens,
                    "ids": RaggedArray(
                        terminated_ids, sizes_to_offsets(length)
                    ).to_bytes(),
                }
            )

    texts = docs.select(col(doc_id).cast("bigint"), text_or_empty(text)).toDF(
        "doc_id", "text"
    )
    return texts.mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both zero-based with no gaps.

    ``chunks`` must have ``doc_id``, ``start`` and ``length``. The assignment depends only on these
    columns, not on partitioning; chunks with the same values in all three each get their own slot.
    Other columns are materialized and shuffled once, and are overwritten if they share a name with
    an output column. Empty input returns an empty DataFrame.
    """
    chunks = materialize_as_parquet(chunks.drop("sequence_id", "offset"))
    # Invalid lengths are grouped under null, so at most capacity + 1 rows are collected.
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(shortest_pack_first(histogram, capacity))
    )
    rank = col("rank")
    # A pattern has fewer than sqrt(2 * capacity) distinct lengths, so the size of the broadcast
    # slot table is bounded by the capacity alone.
    return (
        _rank_within_length(chunks, histogram, capacity)
        .join(broadcast(slots), "length")
        .where((col("first_rank") <= rank) & (rank < col("end_rank")))
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) div repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * length AS offset",
        )
    )


def _build_slot_table(patterns: list[Pattern]) -> pa.Table:
    """Build a lookup table of the range of chunk ranks assigned to each run of each pattern."""
    slots, next_rank, sequence_id = [], {}, 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            rank = next_rank.get(length, 0)
            next_rank[length] = rank + repeats * pattern.sequences
            slots.append(
                (length, rank, next_rank[length], repeats, sequence_id, offset)
            )
            offset += length * repeats
        sequence_id += pattern.sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        list(_SLOT_COLUMNS),
    )


def _rank_within_length(
    chunks: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Rank the n chunks of each length from 0, using about sqrt(n) hash buckets of sqrt(n) chunks."""
    counts = [histogram.get(length, 0) for length in range(capacity + 1)]
    chunk_count = from_json(lit(str(counts)), "array<bigint>")[
        col("length").cast("int")
    ]
    bucket = pmod(xxhash64("doc_id", "start"), ceil(sqrt(chunk_count)))
    bucketed = chunks.select(struct("*").alias("piece"), "length", bucket.alias("lot"))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lot"))
    bucket_offsets = (
        bucketed.groupBy("length", "lot")
        .count()
        .withColumn("before", running_total - col("count"))
    )
    bucket_window = Window.partitionBy("length", "lot").orderBy(
        "piece.doc_id", "piece.start"
    )
    return (
        bucketed.withColumn("place", row_number().over(bucket_window) - 1)
        .join(bucket_offsets, ["length", "lot"])
        .select("piece", "length", (col("before") + col("place")).alias("rank"))
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``doc_ids``, chunk ``lengths`` and padded ``ids``."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, TOKEN_ID).tobytes())
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            rpad(concatenated_ids, capacity * TOKEN_ID.itemsize, padding).alias("ids"),
        )
    )
