import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import jaccard
from tallyhouse.llm.jaccard import SortedSets, drop_near_duplicates, jaccard_join
from tallyhouse.llm.queries import near_duplicate_documents
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.tables import DOCUMENTS
from tallyhouse.llm.words import build_shingle_sets
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan


def numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, end))


@settings(max_examples=200)
@given(st.lists(st.text("aAb é\n\x00\x0b\x1c", max_size=40), min_size=2, max_size=5))
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed_sets = [
        set(hashes.tolist())
        for hashes in build_shingle_sets(pa.array(texts), 3).lists()
    ]
    reference_sets = [brute_force.shingles(text, 3) for text in texts]
    assert [len(left & right) for left in hashed_sets for right in hashed_sets] == [
        len(left & right) for left in reference_sets for right in reference_sets
    ]


def test_long_word_hash_depends_on_every_byte_and_block_order():
    word = "abcdefgh" + "ijklmnop" + "qrs"
    variants = [word[:index] + "_" + word[index + 1 :] for index in range(len(word))]
    texts = [word, "ijklmnop" + "abcdefgh" + "qrs", word + "\x00", *variants]
    assert len(set(build_shingle_sets(pa.array(texts)).values.tolist())) == len(texts)


@settings(max_examples=100)
@given(st.lists(st.sets(st.integers(-60, 60), min_size=1), min_size=2, max_size=6))
def test_bitmap_distance_is_lower_bound_and_intersections_are_exact(sets):
    diff_sets = jaccard._diff_from_majority(
        RaggedArray.of(list(map(sorted, sets)), np.int64)
    )
    left, right = np.triu_indices(len(sets), 1)
    distances = [len(sets[i] ^ sets[j]) for i, j in zip(left, right)]
    overlaps = SortedSets(diff_sets).overlaps(left, right)
    bitmaps = jaccard._build_bitmaps(diff_sets)
    assert (
        diff_sets.sizes[left] + diff_sets.sizes[right] - 2 * overlaps
    ).tolist() == distances
    assert (
        np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(axis=1) <= distances
    ).all()


@pytest.mark.parametrize("count_links", [True, False])
@pytest.mark.parametrize(
    ("percent", "width", "hot_shingles"), [(75, 5, 40), (40, 2, 10_000)]
)
def test_jaccard_join_matches_brute_force(
    spark, monkeypatch, percent, width, hot_shingles, count_links
):
    monkeypatch.setattr(jaccard, "PART_SETS", 8)
    monkeypatch.setattr(jaccard, "BUCKET_SHINGLES", 15_000)
    monkeypatch.setattr(jaccard, "HOT_SHINGLES", hot_shingles)
    original = generate_text(1, 150)
    boilerplate = generate_text(2, 60)
    long_text = generate_text(3, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[original] * 90,
        *(mutate_text(original, seed, 1 + seed % 5) for seed in range(50)),
        *(
            f"{boilerplate} {generate_text(seed, seed % 25)}"
            for seed in range(100, 150)
        ),
        *(numbered_words("chain", 9 * step, 9 * step + 100) for step in range(12)),
        *(numbered_words("nested", 0, end) for end in range(1, 45)),
        *(numbered_words("edge", 0, n_shingles + 4) for n_shingles in (100, 75, 56)),
        long_text,
        mutate_text(long_text, 4, 500),
    ]
    expected = brute_force.jaccard_groups(dict(enumerate(texts)), percent, width)
    result = jaccard_join(
        documents(spark, texts), percent, width, count_links=count_links
    )
    assert to_multiset(result) == to_multiset(
        [row if count_links else row[:-1] for row in expected]
    )


def test_threshold_is_inclusive_and_edge_case_ids_are_handled(spark):
    text_100, text_75, text_56 = (numbered_words("w", 0, n + 4) for n in (100, 75, 56))
    texts = [text_100, text_75, text_56, text_56, text_100, "alone", None]
    docs = documents(spark, texts, ids=[7, -(2**62), 5, 5, None, None, 9])
    result = jaccard_join(
        with_conflicting_columns(docs, "component_id", "n_shingles", "node", "digest")
    )
    assert result.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_shingles", "component_id", "n_links")
    ]
    linked_rows = [
        (7, 100, -(2**62), 2),
        (-(2**62), 75, -(2**62), 2),
        (None, 100, -(2**62), 2),
    ]
    other_rows = [(5, 56, 5, 1), (5, 56, 5, 1), (None, 1, None, 0), (9, 0, 9, 0)]
    assert to_multiset(result) == to_multiset(linked_rows + other_rows)


def test_deduplication_keeps_one_document_per_component_with_all_columns(spark):
    text = generate_text(5, 200)
    texts = [text, text, mutate_text(text, 1, 2), None, None, "other"]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[2, 2, 3, 4, 5, 6]), "component_id", "document"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(2, text), (4, None), (5, None), (6, "other")]
    assert to_multiset(deduplicated) == to_multiset(
        [(*row, "mine", "mine") for row in expected]
    )


def test_deduplication_keeps_null_ids_and_first_sorted_text_per_id(spark):
    docs = documents(
        spark, ["same", "same", "same", "b", "a"], ids=[None, None, 1, 2, 2]
    )
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        [(None, "same")] * 2 + [(1, "same"), (2, "a")]
    )


def test_deduplication_avoids_shuffling_text_when_duplicates_are_few(spark):
    docs = spark.range(6).selectExpr("id AS doc_id", "string(id % 4) AS text")
    deduplicated = drop_near_duplicates(docs)
    assert to_multiset(deduplicated) == to_multiset(
        [(doc_id, str(doc_id)) for doc_id in range(4)]
    )
    assert "hashpartitioning" not in get_physical_plan(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = dict(DOCUMENTS.read(spark, sample_dir).select("doc_id", "text").collect())
    expected = brute_force.jaccard_groups(texts)
    assert to_multiset(near_duplicate_documents(spark, sample_dir)) == to_multiset(
        expected
    )
