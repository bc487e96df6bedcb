"""Encode batches of texts as token IDs, tokenizing each distinct word only once."""

import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.words import to_python_strings

# Binary columns of token IDs hold little-endian unsigned 32-bit integers.
TOKEN_ID = np.dtype("<u4")
# Each slice of text requires a full scan of the word cache, so use large slices.
TOKEN_SLICE_BYTES = 6 << 20
WORD_CACHE_BYTES = 64 << 20
# Punctuation split from a preceding ASCII letter, so a clause-final word has the same cache key.
CLAUSE_DELIMITERS = ".,"
_WORDS_PER_CALL, _WORDS_PER_TEXT = 4096, 64
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(128, 0x3001)
    if chr(code).isspace()
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder, name))


class WordCache:
    """A size-bounded cache of token IDs per word, backed by Arrow arrays.

    When full, it evicts the newer half, since frequent words tend to appear early. New words are
    appended as a chunk to avoid copying the entire cache.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], RaggedArray],
        max_bytes: int = WORD_CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.chunked_array([], pa.binary())
        self._ids = pa.chunked_array([], pa.binary())

    def encode(self, words: pa.Array, text_bounds: np.ndarray) -> RaggedArray:
        """Return each text's token IDs, given the flattened words and each text's word offset."""
        encoded = words.cast(pa.binary()).dictionary_encode()
        data, word_bounds = RaggedArray.from_bytes(
            self._learn(encoded.dictionary).take(encoded.indices)
        )
        while self._words.nbytes + self._ids.nbytes > self._max_bytes:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return RaggedArray(
            data.view(TOKEN_ID), word_bounds[text_bounds] // TOKEN_ID.itemsize
        )

    def _learn(self, distinct_words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode and cache any uncached words, and return the token IDs of every input word."""
        matches = pc.index_in(self._words, distinct_words)
        hits = matches.drop_null().to_numpy()
        cached_ids = self._ids.filter(matches.is_valid())
        indices = np.full(len(distinct_words), -1)
        indices[hits] = np.arange(len(hits))
        new_words = distinct_words.filter(indices < 0)
        indices[indices < 0] = len(hits) + np.arange(len(new_words))
        id_chunks = [pa.array([], pa.binary())]
        for start in range(0, len(new_words), _WORDS_PER_CALL):
            words = to_python_strings(new_words[start : start + _WORDS_PER_CALL])
            id_chunks.append(self._encode_words(words).to_bytes())
        new_ids = pa.concat_arrays(id_chunks)
        if len(new_words):
            self._words, self._ids = _append_chunk(
                self._words, new_words
            ), _append_chunk(self._ids, new_ids)
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(indices)


def _append_chunk(values: pa.ChunkedArray, new_chunk: pa.Array) -> pa.ChunkedArray:
    """Append a chunk, merging only a short last chunk to limit both copying and chunk count."""
    chunks = values.chunks
    if chunks and len(chunks[-1]) < _WORDS_PER_CALL:
        new_chunk = pa.concat_arrays([chunks.pop(), new_chunk])
    return pa.chunked_array([*chunks, new_chunk])


class TextEncoder(ABC):
    """A tokenizer loaded from a file. Executors receive its contents and need no file access.

    Tokens must not span a boundary marked by ``word_start_mask``.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        added_tokens = [
            token["content"] for token in json.loads(self._definition)["added_tokens"]
        ]
        if any(
            re.search(rf"[\s{CLAUSE_DELIMITERS}]", content) for content in added_tokens
        ):
            raise ValueError(f"{path} has added tokens that span words")

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    def encode(self, texts: pa.StringArray) -> RaggedArray:
        """Return each text's token IDs, with dtype ``TOKEN_ID``."""
        data, text_bounds = RaggedArray.from_bytes(texts)
        is_boundary = word_start_mask(data)
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        return self._memo.encode(
            RaggedArray(data, word_bounds).to_bytes(),
            np.searchsorted(word_bounds, text_bounds),
        )

    @abstractmethod
    def _word_encoder(self) -> Callable[[list[str]], RaggedArray]:
        """Build a function that maps words, including their leading whitespace, to token IDs."""

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._word_encoder())


def word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of word starts, with one entry per byte plus one for the end.

    Marks ASCII whitespace after non-whitespace, and ``CLAUSE_DELIMITERS`` after an ASCII letter.
    """
    is_start = np.zeros(len(data) + 1, bool)
    is_letter = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
    is_start[1:-1] = is_letter & np.any(
        [data[1:] == ord(char) for char in CLAUSE_DELIMITERS], axis=0
    )
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    starts = np.flatnonzero(is_space[2:] & ~is_space[1:-1]) + 2
    preceding_bytes = data[starts - 2].astype(np.int32) << 8 | data[starts - 1]
    is_start[starts[~np.isin(preceding_bytes, _UNICODE_SPACE_SUFFIXES)]] = True
    return is_start


class WordTokenizer(TextEncoder):
    """An encoder for ``tokenizers`` files that drop whitespace and split punctuation from letters.

    Token IDs match the library's output without added special tokens, truncation or padding.
    """

    def __init__(self, path: str):
        super().__init__(path)
        library = self._load()
        joined, split = (
            _encode_batch(library, texts) for texts in ([" a,\tb.c \n"], [*"a,b.c"])
        )
        if not np.array_equal(joined.values, split.values):
            raise ValueError(f"{path} does not split at white space and punctuation")

    def _word_encoder(self) -> Callable[[list[str]], RaggedArray]:
        # Spark allocates one core per task, so disable the library's multithreading.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return partial(_encode_words, self._load())

    def _load(self) -> Tokenizer:
        library = Tokenizer.from_str(self._definition)
        library.no_truncation()
        library.no_padding()
        return library


def _encode_words(library: Tokenizer, words: list[str]) -> RaggedArray:
    """Encode words by packing them into sentinel-delimited texts, which halves the runtime."""
    starts = range(0, len(words), _WORDS_PER_TEXT)
    texts = [
        " \0 ".join([*words[start : start + _WORDS_PER_TEXT], ""]) for start in starts
    ]
    sentinel = _encode_batch(library, ["\0"]).values
    ids = _encode_batch(library, texts).values
    is_sentinel = np.isin(ids, sentinel)
    if len(sentinel) != 1 or is_sentinel.sum() != len(words):
        return _encode_batch(library, words)
    return RaggedArray(ids, np.r_[0, np.flatnonzero(is_sentinel) + 1]).where(
        ~is_sentinel
    )


def _encode_batch(library: Tokenizer, texts: list[str]) -> RaggedArray:
    encodings = library.encode_batch_fast(texts, add_special_tokens=False)
    return RaggedArray.of([encoding.ids for encoding in encodings], TOKEN_ID)
