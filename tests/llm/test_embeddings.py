import math

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from tallyhouse.llm import embeddings
from tallyhouse.llm.embeddings import (
    find_near_duplicate_vectors,
    compute_principal_axes,
)
from tallyhouse.llm.queries import near_duplicate_embeddings
from tallyhouse.llm.tables import EMBEDDINGS
from tests.llm import brute_force
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import to_multiset


def vector_table(spark, rows):
    ids, vectors, labels = zip(*rows) if rows else ([], [], [])
    return table(
        spark,
        vec_id=pa.array(ids, pa.int64()),
        embedding=pa.array(vectors, pa.list_(pa.float64())),
        label=pa.array(labels, pa.int32()),
    )


def unit_vector(radians: float) -> list[float]:
    return [math.cos(radians), math.sin(radians)]


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "PART_VECTORS", 16)
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(6, 24)) * np.linspace(3, 0.3, 24)
    samples = centroids[rng.integers(6, size=200)] + rng.normal(0, 0.3, (200, 24))
    max_angle = math.acos(0.98)
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    labelled_vectors = [
        *((vector, i % 3 or None) for i, vector in enumerate(samples.tolist())),
        *[(centroids[0].tolist(), 1)] * 120,
        *((vector, 1) for vector in invalid_vectors * 2),
        *((unit_vector(step * max_angle * 0.99), 7) for step in range(12)),
        *(
            (unit_vector(angle), 8)
            for angle in (0, max_angle - 1e-12, -max_angle - 1e-12)
        ),
        *(([3 * scale, 4 * scale], 9) for scale in (1e-150, 1, 1e150, -1)),
        *(([value], 9) for value in (2.0, 5.0, -1.0)),
    ]
    rows = [(1000 - i, *row) for i, row in enumerate(labelled_vectors)]
    input_df = with_conflicting_columns(
        vector_table(spark, rows), "kept", "node", "vector", "n_links"
    )
    expected = brute_force.cosine_groups(rows)
    assert len({component for _, degree, component, _ in expected if degree}) > 10
    assert to_multiset(find_near_duplicate_vectors(input_df)) == to_multiset(expected)


def test_handles_duplicate_rows_and_null_ids_without_labels(spark):
    rows = [
        (4, [1.0, 0.0], 1),
        (4, [1.0, 0.0], 1),
        (None, [1.0, 0.01], None),
        (None, [0, 1.0], 2),
    ]
    result = find_near_duplicate_vectors(vector_table(spark, rows), label=None)
    expected = [
        (4, 2, 4, True),
        (4, 2, 4, True),
        (None, 2, 4, False),
        (None, 0, None, False),
    ]
    assert to_multiset(result) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(vector_table(spark, [])).isEmpty()


def test_principal_axes_are_orthonormal_and_sorted_by_variance(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 3)) * [1, 10, 0.1]
    axes = compute_principal_axes(
        table(spark, vector=vectors.tolist()).withColumn("dimensions", lit(3))
    )
    assert np.allclose(axes.T @ axes, np.eye(3))
    assert np.abs(axes).argmax(axis=0).tolist() == [1, 0, 2]


def test_sample_near_duplicates_match_brute_force(spark, sample_dir):
    expected = brute_force.cosine_groups(EMBEDDINGS.read(spark, sample_dir).collect())
    assert to_multiset(near_duplicate_embeddings(spark, sample_dir)) == to_multiset(
        expected
    )
