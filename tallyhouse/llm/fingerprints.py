"""Bottom-k MinHash sketches: the k smallest hashes of a text's word shingles (Broder, 1997).

A sketch, or fingerprint, is a sorted ``array<bigint>`` of 48-bit hashes. Sketches are mergeable,
so chunks of a document, or documents of a source, can be combined without the original sets.
Estimates are exact for sets of fewer than k shingles; otherwise the error is about ``1 / sqrt(k)``.
Functions that take sketches require the ``k`` used to build them, and treat null as empty.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    lit,
    lpad,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from tallyhouse.llm.batches import make_text_udf
from tallyhouse.llm.ragged import RaggedArray, sizes_to_offsets, spans
from tallyhouse.llm.words import SHINGLE_WORDS, build_shingle_sets

SKETCH_SIZE = 128
HASH_BITS = 48


def fingerprint(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of each full text, independently of other rows.

    Ignores ASCII case and whitespace differences. A text shorter than one shingle yields one hash,
    and a null text or one without words yields an empty sketch. This is a plain column expression,
    so other columns, duplicate rows and empty DataFrames are unaffected.
    """

    def compute_sketches(texts: pa.StringArray) -> pa.ListArray:
        shingle_sets = build_shingle_sets(texts, shingle_words)
        sizes = np.minimum(shingle_sets.sizes, k)
        high_bits = shingle_sets.values[spans(shingle_sets.bounds[:-1], sizes)] >> (
            64 - HASH_BITS
        )
        return RaggedArray(
            high_bits + 2 ** (HASH_BITS - 1), sizes_to_offsets(sizes)
        ).to_lists()

    return make_text_udf(compute_sketches, "array<bigint>")(text)


def merge_sketches(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Return the sketch of the union of two sets.

    Merging chunks that overlap by ``shingle_words - 1`` words gives the sketch of the full text.
    """
    return F.slice(
        sort_array(array_union(_sketch_or_empty(left), _sketch_or_empty(right))), 1, k
    )


def merge_sketches_by_key(
    df: DataFrame,
    keys: Sequence[str],
    column: str = "fingerprint",
    k: int = SKETCH_SIZE,
) -> DataFrame:
    """Merge sketches into one row per key, including null keys.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default), each task
    emits only the k smallest hashes per key, so a key can have any number of rows.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(asc_nulls_last(column))
    )
    return (
        df.select(*keys, explode_outer(column).alias(column))
        .distinct()
        .withColumn(f"{column}_place", row_number)
        .where(col(f"{column}_place") <= k)
        .groupBy(*keys)
        .agg(sort_array(collect_list(column)).alias(column))
    )


def estimate_jaccard(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two sets, returning 1 if both are empty."""
    union_sketch = merge_sketches(left, right, k)
    intersection = array_intersect(
        array_intersect(_sketch_or_empty(left), _sketch_or_empty(right)), union_sketch
    )
    return coalesce(try_divide(size(intersection), size(union_sketch)), lit(1.0))


def estimate_containment(
    query: Column | str, reference: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query`` shingles found in ``reference``; 1 for an empty query.

    If ``reference`` has k hashes, only hashes up to its maximum are comparable, so the estimate for
    a much smaller query relies on few samples. Returns null if no hashes are comparable.
    """
    query = _sketch_or_empty(query)
    reference = _sketch_or_empty(reference)
    hash_threshold = coalesce(get(reference, k - 1), lit(2**HASH_BITS))
    sample_size = size(F.filter(query, lambda value: value <= hash_threshold))
    containment = try_divide(size(array_intersect(query, reference)), sample_size)
    return when(size(query) == 0, 1.0).otherwise(containment)


def estimate_cardinality(sketch: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the cardinality of a set from its k-th smallest hash."""
    estimate = (
        (k - 1) * float(2**HASH_BITS) / (get(_sketch_or_empty(sketch), k - 1) + 1)
    )
    return coalesce(estimate, size(_sketch_or_empty(sketch)).cast("double"))


def to_hex(sketch: Column | str) -> Column:
    """Encode a sketch as a string with 12 hexadecimal digits per hash."""
    hex_hashes = transform(
        _sketch_or_empty(sketch), lambda value: lpad(F.hex(value), HASH_BITS // 4, "0")
    )
    return array_join(hex_hashes, "")


def from_hex(text: Column | str) -> Column:
    """Decode a sketch encoded by ``to_hex``."""
    hex_hashes = regexp_extract_all(text, lit(f".{{{HASH_BITS // 4}}}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, 10).cast("bigint"))


def _sketch_or_empty(sketch: Column | str) -> Column:
    return coalesce(sketch, array().cast("array<bigint>"))
