import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.packing import (
    Pattern,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    shortest_pack_first,
)
from tallyhouse.llm.queries import PACKING_TOKENIZER, packed_sequences
from tallyhouse.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_bpe import encoder, reference_token_ids, pack_token_ids
from tests.support import to_multiset


def expected_pieces(docs: list[tuple], capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text in docs:
        token_ids = [*reference_token_ids(text, PACKING_TOKENIZER), 1]
        for start in range(0, len(token_ids), capacity):
            chunk_tokens = token_ids[start : start + capacity]
            chunks.append(
                (
                    doc_id,
                    start,
                    len(chunk_tokens),
                    len(token_ids),
                    pack_token_ids(chunk_tokens),
                )
            )
    return chunks


def check_gapless_sequences(chunks: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence in sequences.values():
        *offsets, total_length = accumulate(
            (chunk.length for chunk in sequence), initial=0
        )
        assert [
            chunk.offset for chunk in sequence
        ] == offsets and total_length <= capacity
    return sequences


def test_assigns_each_length_to_shortest_pack_that_fits():
    assert shortest_pack_first({10: 1, 7: 2, 6: 1, 3: 2, 2: 7}, 10) == [
        Pattern(10, ((10, 1),), 1),
        Pattern(10, ((7, 1), (3, 1)), 1),
        Pattern(10, ((2, 5),), 1),
        Pattern(9, ((7, 1), (2, 1)), 1),
        Pattern(9, ((6, 1), (3, 1)), 1),
        Pattern(2, ((2, 1),), 1),
    ]


@settings(max_examples=200)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 20) | st.integers(1, 10**12)))
def test_patterns_cover_all_chunks_and_pattern_count_is_bounded(histogram):
    patterns = shortest_pack_first(histogram, 40)
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.used
            == sum(length * repeats for length, repeats in pattern.runs)
            <= 40
        )
        packed_counts += {
            length: repeats * pattern.sequences for length, repeats in pattern.runs
        }
    assert packed_counts == histogram and len(patterns) <= 3 * len(histogram)


def test_edge_case_documents_are_packed_losslessly_into_padded_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 31,
        "a " * 32,
        generate_text(1, 5_000),
        *["the same row"] * 60,
    ]
    doc_ids = [None, *range(len(texts) - 61), *[99] * 60]
    docs = with_conflicting_columns(documents(spark, texts, doc_ids), "length", "ids")
    chunks = chunk_documents(docs, encoder(PACKING_TOKENIZER), capacity=32)
    packed = pack_chunks(
        with_conflicting_columns(chunks, "offset", "rank", "lot", "piece"), capacity=32
    )
    rows = packed.collect()
    assert to_multiset([row[:5] for row in rows]) == to_multiset(
        expected_pieces(list(zip(doc_ids, texts)), 32)
    )
    assert {(row.rank, row.lot, row.piece) for row in rows} == {("mine",) * 3}
    sequences = check_gapless_sequences(rows, 32)
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed, 32, 7).collect()
    } == {
        sequence_id: (
            b"".join(chunk.ids for chunk in sequence) + pack_token_ids([7] * 32)
        )[: 4 * 32]
        for sequence_id, sequence in sequences.items()
    }


def test_packing_is_independent_of_partitioning(spark):
    columns = {"doc_id": range(300), "start": [0] * 300, "length": [3, 5, 9] * 100}
    single_partition, multi_partition = (
        to_multiset(pack_chunks(table(spark, n_partitions, **columns), 16))
        for n_partitions in (1, 7)
    )
    assert single_partition == multi_partition


def test_empty_input_returns_no_chunks_and_oversized_chunks_are_rejected(spark):
    assert pack_chunks(
        chunk_documents(documents(spark, []), encoder(PACKING_TOKENIZER))
    ).isEmpty()
    with pytest.raises(ValueError, match="1 to 16 tokens"):
        pack_chunks(table(spark, doc_id=[1], start=[0], length=[17]), 16)


def test_sample_corpus_is_packed_with_little_padding(spark, sample_dir):
    docs = DOCUMENTS.read(spark, sample_dir).select("doc_id", "text").collect()
    rows = packed_sequences(spark, sample_dir).collect()
    assert to_multiset([row[:5] for row in rows]) == to_multiset(
        [
            (*span, zlib.crc32(token_ids), n_tokens)
            for *span, n_tokens, token_ids in expected_pieces(docs, 2048)
        ]
    )
    assert sum(row.length for row in rows) > 0.98 * 2048 * len(
        check_gapless_sequences(rows, 2048)
    )
