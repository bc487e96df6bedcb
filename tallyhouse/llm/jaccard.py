"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Sets are compared in tiles grouped by size band. Within a tile, the Hamming distance between two
hashed bitmaps gives an upper bound on the overlap (Sandes, Teodoro and Melo, 2020). Exact
intersections are computed only for candidate pairs that can still reach the threshold.

Three lossless pruning steps avoid comparing all pairs in a band:

1. Identical sets are deduplicated into one node, so any number of duplicates costs one comparison.
2. Shingles are counted across the corpus. Those unique to one set cannot be in an intersection and
   are dropped, along with any set that has too few shared shingles left.
3. Similar sets share one of their rarest shingles (prefix filtering). Each shingle uses one of the
   sets containing it as its blocking key, and a set is compared only in the blocks of its prefix.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tallyhouse.llm.batches import (
    release_memory,
    get_shuffle_partitions,
    iter_sliced_batches,
    iter_slices,
)
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.ragged import RaggedArray, sizes_to_offsets, run_start_mask
from tallyhouse.llm.tiles import Pairs, Tile, connect_in_tiles, link_in_tiles
from tallyhouse.llm.words import SHINGLE_WORDS, mix64, build_shingle_sets
from tallyhouse.operators.joins import salted_lookup_join
from tallyhouse.session import materialize_as_parquet, releasing_shuffles

MIN_SIMILARITY_PERCENT = 75
# Approximate limits on sets and shingles for one side of a tile; the first one reached applies.
PART_SETS, PART_SHINGLES = 1024, 1 << 19
# Approximate maximum number of shingles per counting task, regardless of session configuration.
BUCKET_SHINGLES = 1 << 22
# Number of most frequent shingles to spread across all tasks to avoid skew.
HOT_SHINGLES = 1 << 17
_SLICE_HOT_THRESHOLD = 4
_SLICE_BYTES = 4 << 20
_ELEMENTS_PER_BATCH = 1 << 20

# A set is identified by its size and a 64-bit digest of its shingles.
_SET_KEYS = ["digest", "n_shingles"]
_POSTINGS_SCHEMA = (
    "bucket int, shingle array<bigint>, digest array<bigint>, n_shingles array<int>"
)
_SHARED_SHINGLES_SCHEMA = (
    "digest bigint, n_shingles int, sets bigint, block bigint, shingle bigint"
)


def jaccard_join(
    docs: DataFrame,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Returns one row per input row: ``doc_id``, its shingle set size (``n_shingles``), the smallest
    id in its connected component (``component_id``), and the number of other rows directly linked
    to it (``n_links``). Other columns are ignored.

    Counting links compares all distinct near-duplicates of a text pairwise. With
    ``count_links=False``, the components are the same, ``n_links`` is omitted, and the cost of
    such a group is linear in its size.

    Texts are never truncated. A null text or one without words has an empty set and no links.
    Repeated rows count as duplicates of each other. Rows with a null id are linked normally, but
    never supply the component id.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    texts = docs.select(col(doc_id).cast("bigint"), text_or_empty(text)).toDF(
        "doc_id", "text"
    )
    members = materialize_as_parquet(
        texts.mapInArrow(
            partial(_summarize_sets, width=shingle_words),
            "doc_id bigint, digest bigint, n_shingles int, frequent map<bigint, bigint>",
        )
    )
    with releasing_shuffles(docs.sparkSession):
        shared_shingles = _find_shared_shingles(texts, members, shingle_words)
        nodes = materialize_as_parquet(
            _filter_candidate_sets(shared_shingles, members, min_percent)
        )
    assignments = _assign_size_bands(nodes, min_percent)
    find_links = partial(_find_similar_pairs, min_percent=min_percent)
    find_components = link_in_tiles if count_links else connect_in_tiles
    components = find_components(nodes, assignments, ["block", "band"], find_links)

    distinct_sets = _deduplicate_sets(members).join(
        components.join(nodes.select("node", *_SET_KEYS), "node"), _SET_KEYS, "left"
    )
    n_links = expr("coalesce(copies - 1, 0) + coalesce(n_links, 0)").alias("n_links")
    return salted_lookup_join(
        members.drop("frequent"), distinct_sets, _SET_KEYS, "left", row_id="doc_id"
    ).select(
        "doc_id",
        col("n_shingles").cast("bigint"),
        coalesce("component_id", "first_id", "doc_id").alias("component_id"),
        *([n_links] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, with all its columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id
    cannot be distinguished and are all kept.

    The ids with rows to drop are materialized first so that Spark has size statistics for them.
    The texts are shuffled only if there are too many such ids to broadcast.
    """
    components = jaccard_join(
        docs, min_percent, shingle_words, doc_id, text, count_links=False
    )
    duplicate_ids = materialize_as_parquet(
        components.where(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(
            expr("bool_or(doc_id = component_id) AS one_stays"),
            count("*").alias("copies"),
        )
        .where("copies > 1 OR NOT one_stays")
    )
    keyed_docs = docs.select(col(doc_id).alias("doc_id"), struct("*").alias("document"))
    deduplicated = keyed_docs.join(duplicate_ids, "doc_id", "left_anti")
    repeated_canonical_ids = duplicate_ids.where("one_stays")
    if not repeated_canonical_ids.isEmpty():
        first_doc = min_by("document", text_or_empty(col("document")[text]))
        deduplicated = deduplicated.union(
            keyed_docs.join(repeated_canonical_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(first_doc)
        )
    return deduplicated.select("document.*")


def _deduplicate_sets(members: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with its smallest document id and row count."""
    return (
        members.where(col("n_shingles") > 0)
        .groupBy(*_SET_KEYS)
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
    )


def _build_sets_with_digests(
    texts: pa.StringArray, width: int
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return the shingle sets, their digests, and the first row index of each distinct set."""
    chunks = [
        build_shingle_sets(texts[rows], width).to_lists() for rows in iter_slices(texts)
    ]
    sets = RaggedArray.from_lists(pa.chunked_array(chunks))
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, sets.lists()), np.uint64).view(
        np.int64
    )
    return sets, digests, np.unique([digests, sets.sizes], axis=1, return_index=True)[1]


def _summarize_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each row's set key. Each frequent shingle's count is attached to one row per slice."""
    for batch in iter_sliced_batches(batches, _SLICE_BYTES):
        sets, digests, distinct_rows = _build_sets_with_digests(batch["text"], width)
        shingles, counts = np.unique(
            sets.take(distinct_rows).values, return_counts=True
        )
        shingles = shingles[counts >= _SLICE_HOT_THRESHOLD]
        counts = counts[counts >= _SLICE_HOT_THRESHOLD]
        hot_indices = pd.Index(shingles).get_indexer(sets.values)
        positions = np.flatnonzero(hot_indices >= 0)
        first_positions = np.sort(
            positions[np.unique(hot_indices[positions], return_index=True)[1]]
        )
        offsets = pa.array(np.searchsorted(first_positions, sets.bounds), pa.int32())
        hot_counts = pa.MapArray.from_arrays(
            offsets, sets.values[first_positions], counts[hot_indices[first_positions]]
        )
        columns = [batch["doc_id"], digests, sets.sizes.astype(np.int32), hot_counts]
        yield pa.record_batch(columns, ["doc_id", *_SET_KEYS, "frequent"])


def _broadcast_hot_shingles(members: DataFrame) -> Broadcast:
    """Broadcast the top ``HOT_SHINGLES`` shingles, each with an approximate count and a set digest.

    The choice of hot shingles affects only how work is partitioned, never which links are found.
    """
    hot_shingles = (
        members.select("digest", explode("frequent").alias("shingle", "sets"))
        .groupBy("shingle")
        .agg(F.sum("sets").alias("sets"), F.min("digest").alias("digest"))
        .orderBy(desc("sets"), "shingle")
        .limit(HOT_SHINGLES)
        .toArrow()
    )
    return members.sparkSession.sparkContext.broadcast(
        hot_shingles.to_pandas().set_index("shingle")
    )


def _find_shared_shingles(
    texts: DataFrame, members: DataFrame, width: int
) -> DataFrame:
    """Return the shingles each distinct set shares with other sets, with their count and block.

    Shingles are shuffled in arrays, since one row per shingle would double the shuffle size.
    """
    hot_broadcast, (total_shingles,) = (
        _broadcast_hot_shingles(members),
        members.agg(F.sum("n_shingles")).first(),
    )
    n_buckets = max(
        get_shuffle_partitions(texts), (total_shingles or 0) // BUCKET_SHINGLES + 1
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_sliced_batches(batches, _SLICE_BYTES):
            sets, digests, distinct_rows = _build_sets_with_digests(
                batch["text"], width
            )
            sets = sets.take(distinct_rows)
            digest = np.repeat(digests[distinct_rows], sets.sizes)
            size = np.repeat(sets.sizes.astype(np.int32), sets.sizes)
            is_hot = hot_broadcast.value.index.get_indexer(sets.values) >= 0
            bucket = np.where(is_hot, digest, sets.values) % n_buckets
            order = np.argsort(
                bucket.astype(np.min_scalar_type(n_buckets)), kind="stable"
            )
            nonempty_buckets, counts = np.unique(bucket, return_counts=True)
            offsets = sizes_to_offsets(counts)
            list_columns = [
                RaggedArray(column[order], offsets).to_lists()
                for column in (sets.values, digest, size)
            ]
            yield pa.record_batch(
                [nonempty_buckets.astype(np.int32), *list_columns],
                ["bucket", "shingle", *_SET_KEYS],
            )

    def filter_shared_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        posting_batches = [
            [column.flatten().to_numpy() for column in batch] for batch in batches
        ]
        if posting_batches:
            shared_shingles = _count_shared_shingles(
                posting_batches, hot_broadcast.value
            )
            posting_batches.clear()
            release_memory()
            yield from shared_shingles.to_batches(1 << 16)

    return (
        texts.select("text")
        .mapInArrow(emit_postings, _POSTINGS_SCHEMA)
        .repartitionById(n_buckets, "bucket")
        .drop("bucket")
        .mapInArrow(filter_shared_shingles, _SHARED_SHINGLES_SCHEMA)
    )


def _count_shared_shingles(
    posting_batches: list[list[np.ndarray]], hot_shingles: pd.DataFrame
) -> pa.Table:
    """Deduplicate a bucket's (shingle, digest, size) postings; keep and count the shared shingles.

    Hot shingles are spread across all buckets, so their count and block come from ``hot_shingles``.
    """
    sorted_shingles = np.concatenate([shingle for shingle, _, _ in posting_batches])
    sorted_shingles.sort()
    repeated_shingles = pd.Index(
        np.union1d(
            sorted_shingles[~run_start_mask(sorted_shingles)], hot_shingles.index
        )
    )
    filtered_batches = []
    for columns in posting_batches:
        is_repeated = repeated_shingles.get_indexer(columns[0]) >= 0
        filtered_batches.append([column[is_repeated] for column in columns])
    postings = [np.concatenate(column) for column in zip(*filtered_batches)]
    order = np.lexsort(postings[::-1])
    order = order[run_start_mask(*(column[order] for column in postings))]
    shingle, digest, size = (column[order] for column in postings)

    run_starts = np.flatnonzero(run_start_mask(shingle))
    counts = np.diff(run_starts, append=len(shingle))
    set_count = np.repeat(counts, counts)
    block = np.repeat(digest[run_starts], counts)
    hot_indices = hot_shingles.index.get_indexer(shingle)
    is_hot = hot_indices >= 0
    set_count[is_hot], block[is_hot] = (
        hot_shingles[["sets", "digest"]].to_numpy()[hot_indices[is_hot]].T
    )
    columns = [digest, size, set_count, block, shingle]
    return pa.table(columns, [*_SET_KEYS, "sets", "block", "shingle"]).filter(
        set_count > 1
    )


def _filter_candidate_sets(
    shared_shingles: DataFrame, members: DataFrame, min_percent: int
) -> DataFrame:
    """Return sets sharing enough shingles to match, with those ``shingles`` and their ``blocks``."""
    min_overlap = expr(f"({min_percent}L * n_shingles + 99) div 100")
    # Unshared shingles are the rarest, so they already occupy the rest of the prefix.
    prefix_length = (F.size("rarest_first") - min_overlap + 1).cast("int")
    blocks = array_distinct(F.slice("rarest_first.block", 1, prefix_length))
    return (
        shared_shingles.groupBy(*_SET_KEYS)
        .agg(collect_list(struct("sets", "block", "shingle")).alias("rarest_first"))
        .where(prefix_length > 0)
        .withColumn("rarest_first", sort_array("rarest_first"))
        .join(_deduplicate_sets(members), _SET_KEYS)
        .select(
            monotonically_increasing_id().alias("node"),
            *_SET_KEYS,
            "first_id",
            "copies",
            sort_array("rarest_first.shingle").alias("shingles"),
            sort_array(blocks).alias("blocks"),
        )
    )


def _assign_size_bands(nodes: DataFrame, min_percent: int) -> DataFrame:
    """Assign each set to its size band in each of its blocks, with a ``guest`` replica one band up."""
    load = greatest(lit(1 / PART_SETS), col("n_shingles") / PART_SHINGLES)
    return (
        nodes.select(
            "node", "blocks", load.alias("load"), _size_band(min_percent).alias("band")
        )
        .withColumn("block", explode("blocks"))
        .withColumn("guest", explode(lit([False, True])))
        .withColumn("band", col("band") + col("guest").cast("int"))
        .drop("blocks")
    )


def _size_band(min_percent: int) -> Column:
    """Bin set sizes into the narrowest geometric bands that keep matches at most one band apart."""
    return floor(log(100 / min_percent + 1e-6, "n_shingles"))


def _find_similar_pairs(tile: Tile, min_percent: int) -> Iterator[Pairs]:
    """Yield a tile's matching pairs, deriving overlap and union from the symmetric difference."""
    members = tile.members
    sizes = members["n_shingles"].to_numpy().astype(np.int64)
    shared_shingles = RaggedArray.from_lists(members["shingles"])
    unshared_counts = sizes - shared_shingles.sizes
    diff_sets = SortedSets(_diff_from_majority(shared_shingles))
    bitmaps = _build_bitmaps(diff_sets.lists)
    blocks = RaggedArray.from_lists(members["blocks"])
    earlier_blocks = SortedSets(
        blocks.where(blocks.values < members["block"][0].as_py())
    )

    def meets_threshold(
        left: np.ndarray, right: np.ndarray, diff_size: np.ndarray
    ) -> np.ndarray:
        total_size = sizes[left] + sizes[right]
        diff_size = diff_size + unshared_counts[left] + unshared_counts[right]
        return 100 * (total_size - diff_size) >= min_percent * (total_size + diff_size)

    elements_per_pair = 1 + (len(diff_sets.lists.values) + len(blocks.values)) // len(
        sizes
    )
    for rows, columns, pair_mask in tile.panels(
        _ELEMENTS_PER_BATCH // elements_per_pair
    ):
        left, right = np.nonzero(pair_mask)
        left, right = left + rows.start, right + columns.start
        differing_bits = np.bitwise_count(bitmaps[left] ^ bitmaps[right])
        is_candidate = meets_threshold(
            left, right, differing_bits.sum(axis=1, dtype=np.int64)
        )
        left, right = left[is_candidate], right[is_candidate]
        # A pair that shares several blocks is emitted only from the first.
        is_first_block = earlier_blocks.overlaps(left, right) == 0
        left, right = left[is_first_block], right[is_first_block]
        diff_size = (
            diff_sets.sizes[left]
            + diff_sets.sizes[right]
            - 2 * diff_sets.overlaps(left, right)
        )
        is_match = meets_threshold(left, right, diff_size)
        yield left[is_match], right[is_match]


def _diff_from_majority(sets: RaggedArray) -> RaggedArray:
    """Encode each set as its symmetric difference from the majority set, using dense shingle ids.

    This preserves pairwise symmetric differences and gives near-duplicates short lists.
    """
    n_sets = len(sets.sizes)
    _, shingle_ids, set_counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    majority_ids = np.flatnonzero(2 * set_counts > n_sets)
    key_offsets = np.arange(n_sets + 1) * len(set_counts)
    actual_keys = key_offsets[sets.owners] + shingle_ids
    majority_keys = (key_offsets[:-1, None] + majority_ids).ravel()
    diff_keys = np.setxor1d(actual_keys, majority_keys, assume_unique=True)
    return RaggedArray(
        diff_keys % len(set_counts), np.searchsorted(diff_keys, key_offsets)
    )


def _build_bitmaps(sets: RaggedArray) -> np.ndarray:
    """Hash each set into a bitmap of 64-bit words, allocating about four bits per element.

    The Hamming distance between two bitmaps is a lower bound on the symmetric difference size.
    """
    n_words = 1 + len(sets.values) // len(sets.sizes) // 16
    hashes = mix64(sets.values.astype(np.uint64))
    bitmaps = np.zeros(len(sets.sizes) * n_words, np.uint64)
    word_indices = sets.owners * n_words + (hashes >> 6).view(np.int64) % n_words
    np.bitwise_or.at(bitmaps, word_indices, 1 << (hashes & 63))
    return bitmaps.reshape(-1, n_words)


class SortedSets:
    """Sorted lists of distinct integers, indexed for vectorized intersection."""

    def __init__(self, lists: RaggedArray):
        self.lists = lists._replace(
            values=np.unique(lists.values, return_inverse=True)[1]
        )
        self.sizes = lists.sizes
        self._keys = (lists.owners << 32) + self.lists.values

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's intersection size by probing the left set with the right's elements."""
        probes = self.lists.take(right)
        probe_keys = np.repeat(left << 32, probes.sizes) + probes.values
        return probes.sums(
            self._keys.take(self._keys.searchsorted(probe_keys), mode="clip")
            == probe_keys
        )
