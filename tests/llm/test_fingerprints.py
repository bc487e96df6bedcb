import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.fingerprints import (
    estimate_containment,
    estimate_cardinality,
    fingerprint,
    from_hex,
    merge_sketches,
    merge_sketches_by_key,
    estimate_jaccard,
    to_hex,
)
from tests.llm.brute_force import shingles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def estimate_similarity(spark, pairs: list[tuple], k: int) -> list:
    texts, others = map(list, zip(*pairs))
    sketches = documents(spark, texts, other=others).select(
        "doc_id", fingerprint("text", k).alias("a"), fingerprint("other", k).alias("b")
    )
    metrics = (
        estimate_jaccard("a", "b", k),
        estimate_containment("a", "b", k),
        estimate_cardinality("a", k),
    )
    return [
        row[1:] for row in collect_sorted_by_id(sketches.select("doc_id", *metrics))
    ]


def exact_similarity(text: str | None, other: str | None) -> tuple:
    a, b = shingles(text), shingles(other)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def test_estimates_are_exact_for_short_and_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 40),
        mutate_text(generate_text(1, 40), 1, 2),
        generate_text(1, 20),
    ]
    pairs = [(text, other) for text in texts for other in texts]
    assert estimate_similarity(spark, pairs, 128) == [
        exact_similarity(*pair) for pair in pairs
    ]


def test_estimates_for_long_texts_reflect_full_text(spark):
    text = generate_text(2, 60_000)
    first_half = " ".join(text.split()[:30_000])
    variants = [
        text.upper(),
        mutate_text(text, 1, 3_000),
        f"{first_half} {generate_text(3, 30_000)}",
        first_half,
    ]
    pairs = [(variant, text) for variant in variants]
    for pair, (jaccard, containment, cardinality) in zip(
        pairs, estimate_similarity(spark, pairs, 512)
    ):
        assert (jaccard, containment) == pytest.approx(
            exact_similarity(*pair)[:2], abs=0.07
        )
        assert cardinality == pytest.approx(exact_similarity(*pair)[2], rel=0.15)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_text(4, 3_000).split()
    chunks = [" ".join(words[start : start + 104]) for start in range(0, 2_996, 100)]
    halves = lit(" ".join(words[:1_504])), lit(" ".join(words[1_500:]))
    full_sketch, merged_halves = (
        documents(spark, [" ".join(words)])
        .select(fingerprint("text"), merge_sketches(*map(fingerprint, halves)))
        .first()
    )
    docs = documents(spark, [*chunks, *chunks, None], [*[1] * 2 * len(chunks), None])
    docs = with_conflicting_columns(docs, "fingerprint_place").withColumn(
        "fingerprint", fingerprint("text")
    )
    merged = merge_sketches_by_key(docs, ["doc_id"])
    assert len(full_sketch) == 128 and merged_halves == full_sketch
    assert collect_sorted_by_id(merged) == [(1, full_sketch), (None, [])]
    assert "WindowGroupLimit" in get_physical_plan(merged)


def test_hex_round_trip_and_empty_input(spark):
    sketches = documents(spark, [*EDGE_CASE_TEXTS, generate_text(5, 999)]).select(
        fingerprint("text").alias("a")
    )
    assert all(
        row[0] == row[1]
        for row in sketches.select("a", from_hex(to_hex("a"))).collect()
    )
    assert documents(spark, []).select(fingerprint("text")).isEmpty()
