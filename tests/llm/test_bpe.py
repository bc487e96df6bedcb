import hashlib
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.bpe import (
    BacktrackingEncoder,
    BytePairCodec,
    decode_ids,
    encode_texts,
)
from tallyhouse.llm.queries import BYTE_TOKENIZER, PACKING_TOKENIZER, token_round_trip
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.tables import DOCUMENTS
from tallyhouse.llm.tokens import (
    TOKEN_ID,
    WordCache,
    WordTokenizer,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset

FRAGMENTS = [*" \n\t\x00\x1c\x85  　́aZé1.,Σ", "'s", "'ll", "<|endoftext|>", "ing"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
    "".join
)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder(name: str) -> BytePairCodec | WordTokenizer:
    return (BytePairCodec if name == BYTE_TOKENIZER else WordTokenizer)(
        resolve_tokenizer_path(name)
    )


def reference_token_ids(text: str | None, name: str = BYTE_TOKENIZER) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, TOKEN_ID).tobytes()


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, PACKING_TOKENIZER])
@settings(max_examples=400)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_encode_matches_reference_tokenizer(name, texts):
    encoded = encoder(name).encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded.lists()] == [
        reference_token_ids(text, name) for text in texts
    ]


@settings(max_examples=200)
@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=12))
def test_decode_matches_reference_tokenizer(ids):
    decoded = encoder(BYTE_TOKENIZER).decode(RaggedArray.of([ids], TOKEN_ID))
    assert decoded.to_pylist() == [
        library(BYTE_TOKENIZER).decode(ids, skip_special_tokens=False)
    ]


def test_long_word_encoding_matches_reference_tokenizer():
    letters = "".join(random.Random(1).choices("abcdeht", k=50_000))
    for text in (
        letters,
        "a" * 100_001,
        "=-" * 9_000 + "=" * 9_001,
        " " * 5_000 + "9" * 5_000,
    ):
        assert encoder(BYTE_TOKENIZER).encode(
            pa.array([text])
        ).values.tolist() == reference_token_ids(text)


def test_encoder_backtracks_when_longest_match_is_unreachable_by_merges():
    vocabulary = {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4, "abc": 5}
    encode = BacktrackingEncoder(
        vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]
    ).encode
    assert (encode("abc"), encode("abab"), encode("")) == ([0, 3], [4, 4], [])


def test_cache_eviction_does_not_change_results():
    word_cache = WordCache(
        lambda words: RaggedArray.of([[int(w)] * 2 for w in words], TOKEN_ID),
        max_bytes=200,
    )
    for start in range(0, 100, 7):
        numbers = [*range(start, start + 30), 0, 1]
        ids = word_cache.encode(
            pa.array(list(map(str, numbers))), np.array([0, len(numbers)])
        )
        assert ids.values.tolist() == np.repeat(numbers, 2).tolist()


def test_cache_insert_does_not_copy_existing_entries():
    word_cache = WordCache(
        lambda words: RaggedArray.of([[int(w)] * 2 for w in words], TOKEN_ID)
    )
    cached_words = pa.array([f"{number:0200}" for number in range(20_000)])
    word_cache.encode(cached_words, np.array([0, len(cached_words)]))
    bytes_before = pa.default_memory_pool().total_bytes_allocated()
    ids = word_cache.encode(pa.array(["5", cached_words[7].as_py()]), np.array([0, 2]))
    assert (
        pa.default_memory_pool().total_bytes_allocated() - bytes_before
        < cached_words.nbytes / 10
    )
    assert ids.values.tolist() == [5, 5, 7, 7]


def test_encoders_reject_incompatible_tokenizer_files():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(resolve_tokenizer_path(PACKING_TOKENIZER))
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(resolve_tokenizer_path(BYTE_TOKENIZER))


def test_edge_case_rows_round_trip(spark):
    codec = encoder(BYTE_TOKENIZER)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 80_000)]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "ids", "decoded", "note"
    )
    result = decode_ids(encode_texts(docs, codec), codec).select(
        "text", "ids", "decoded", "note"
    )
    assert to_multiset(result) == to_multiset(
        [
            (text, pack_token_ids(reference_token_ids(text)), text or "", "mine")
            for text in texts
        ]
    )
    assert encode_texts(documents(spark, []), codec).isEmpty()
    assert (
        decode_ids(table(spark, ids=pa.array([None], pa.binary())), codec)
        .first()
        .decoded
        == ""
    )


def test_sample_corpus_digests_match_reference_tokenizer(spark, sample_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = reference_token_ids(text)
        payloads = (
            pack_token_ids(ids),
            library(BYTE_TOKENIZER).decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    docs = DOCUMENTS.read(spark, sample_dir).select("doc_id", "text").collect()
    assert to_multiset(token_round_trip(spark, sample_dir)) == to_multiset(
        [build_expected_row(*doc) for doc in docs]
    )
