"""Exact near-duplicate detection for embeddings, using cosine similarity with early pruning.

Vectors are L2-normalized and rotated onto their principal axes, so that the leading dimensions
contribute the most. Within a tile, one matrix multiplication computes the partial dot products over
those dimensions. The remaining dimensions add at most the product of the two suffix norms, so a
pair is pruned as soon as this upper bound falls below the threshold.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    exists,
    expr,
    forall,
    greatest,
    lit,
    mode,
    monotonically_increasing_id,
    size,
    when,
)

from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.tiles import Pairs, Tile, link_in_tiles
from tallyhouse.operators.joins import salted_lookup_join
from tallyhouse.session import materialize_as_parquet

MIN_COSINE = 0.98
# Approximate limits on vectors and total elements per tile side; the first one reached applies.
PART_VECTORS, PART_NUMBERS = 8192, 1 << 20
_PAIRS_PER_BATCH = 1 << 18
_ELEMENTS_PER_CHUNK = 1 << 21
# Well above the floating-point error in an upper bound, so that no true match is pruned.
_COSINE_TOLERANCE = 1e-9


def find_near_duplicate_vectors(
    df: DataFrame,
    min_cosine: float = MIN_COSINE,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Match vectors with the same ``label`` and a float64 cosine of at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, the number of other rows it matches (``n_links``),
    the smallest id in its connected component (``component_id``), and whether that id is its own
    (``kept``). Other columns are ignored. With ``label=None`` all vectors are compared.

    A row has no matches if its label is null, or its vector is null, empty, all zeros, or contains
    a null, NaN or infinity. Vectors of different dimensions never match. Identical vectors, such as
    those of duplicate rows, always match and are compared only once. A null id is never kept.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    group_key = F.col(label) if label else lit(0)
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = group_key.isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    vectors_df = df.select(
        F.col(vec_id).cast("bigint"), group_key, when(is_valid, F.col(vector))
    )
    vectors_df = vectors_df.toDF("vec_id", "label", "vector")
    nodes_df = materialize_as_parquet(
        vectors_df.where(F.col("vector").isNotNull())
        .groupBy("label", "vector")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumns(
            {"dimensions": size("vector"), "node": monotonically_increasing_id()}
        )
    )
    axes_bc = df.sparkSession.sparkContext.broadcast(compute_principal_axes(nodes_df))
    load = greatest(lit(1 / PART_VECTORS), F.col("dimensions") / PART_NUMBERS)
    blocking_keys = ["label", "dimensions"]
    components_df = link_in_tiles(
        nodes_df.drop(*blocking_keys),
        nodes_df.select(
            *blocking_keys, "node", load.alias("load"), lit(False).alias("guest")
        ),
        blocking_keys,
        lambda tile: _find_similar_pairs(tile, axes_bc.value, min_cosine),
    )

    lookup_df = nodes_df.join(components_df, "node", "left")
    component_id = coalesce("component_id", "first_id", "vec_id")
    joined_df = salted_lookup_join(
        vectors_df, lookup_df, ["label", "vector"], "left", row_id="vec_id"
    )
    return joined_df.select(
        "vec_id",
        expr("coalesce(copies - 1, 0) + coalesce(n_links, 0)").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == F.col("vec_id"), lit(False)).alias("kept"),
    )


def compute_principal_axes(nodes_df: DataFrame) -> np.ndarray:
    """Return the principal axes, as columns, of normalized vectors with the most common dimension.

    The data is not centred, since only a pure rotation preserves cosine similarity.
    """
    dim = nodes_df.agg(mode("dimensions", deterministic=True)).first()[0] or 0

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = _l2_normalize(_to_scaled_matrix(batch["vector"]))
            moments += unit_vectors.T @ unit_vectors
        flat_indices = np.flatnonzero(np.tril(moments))
        yield pa.record_batch(
            [flat_indices, moments.ravel()[flat_indices]], ["cell", "moment"]
        )

    totals = (
        nodes_df.where(F.col("dimensions") == dim)
        .select("vector")
        .mapInArrow(compute_second_moments, "cell bigint, moment double")
        .groupBy("cell")
        .sum("moment")
        .toArrow()
    )
    moments = np.zeros((dim, dim))
    moments.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
    return np.linalg.eigh(moments).eigenvectors[:, ::-1].copy()


def _to_scaled_matrix(vectors: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as rows, scaled by powers of two so squares do not overflow or underflow."""
    matrix = (
        RaggedArray.from_lists(vectors)
        .values.astype(np.float64)
        .reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_similar_pairs(
    tile: Tile, axes: np.ndarray, min_cosine: float
) -> Iterator[Pairs]:
    vectors = _to_scaled_matrix(tile.members["vector"])
    dim = vectors.shape[1]
    sq_norms = np.vecdot(vectors, vectors)
    rotated = (
        _l2_normalize(vectors) @ axes if len(axes) == dim else _l2_normalize(vectors)
    )
    quarter = math.ceil(dim / 4)
    half = math.ceil(dim / 2)
    norm_after_quarter, norm_after_half = (
        np.linalg.norm(rotated[:, i:], axis=1) for i in (quarter, half)
    )
    prune_threshold = min_cosine - _COSINE_TOLERANCE
    chunk_size = max(1, _ELEMENTS_PER_CHUNK // dim)

    def verify_candidates(
        left: np.ndarray, right: np.ndarray, dot: np.ndarray
    ) -> Pairs:
        dot = dot + np.vecdot(rotated[left, quarter:half], rotated[right, quarter:half])
        is_candidate = (
            dot + norm_after_half[left] * norm_after_half[right] >= prune_threshold
        )
        left = left[is_candidate]
        right = right[is_candidate]
        cosine = np.vecdot(vectors[left], vectors[right]) / np.sqrt(
            sq_norms[left] * sq_norms[right]
        )
        return left[cosine >= min_cosine], right[cosine >= min_cosine]

    for rows, cols, pair_mask in tile.panels(_PAIRS_PER_BATCH):
        prefix_dots = rotated[rows, :quarter] @ rotated[cols, :quarter].T
        upper_bound = prefix_dots + np.outer(
            norm_after_quarter[rows], norm_after_quarter[cols]
        )
        candidates = np.argwhere(pair_mask & (upper_bound >= prune_threshold))
        for start in range(0, len(candidates), chunk_size):
            row, col = candidates[start : start + chunk_size].T
            yield verify_candidates(
                row + rows.start, col + cols.start, prefix_dots[row, col]
            )
