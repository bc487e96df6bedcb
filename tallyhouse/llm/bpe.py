"""Backtracking byte-pair encoding (BPE), with decoding through an offset table.

The BPE encoding of a word is its only tokenization in which every adjacent pair is compatible,
meaning that encoding the pair's text on its own yields the same two tokens (van Antwerpen and
Neubeck, 2024). The encoder therefore never applies merges. It takes the longest match from an
Aho-Corasick automaton, tries shorter tokens until one is compatible with the previous token, and
backtracks if none is. Each position is ruled out at most once, so runtime is linear in word length.

All three operators are row-wise and need no shuffle. Duplicate rows are preserved, empty input
produces empty output, and other columns pass through unless an output column has the same name.
"""

import json
import math
import re
from collections.abc import Callable
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.batches import make_iterator_udf, to_struct_array
from tallyhouse.llm.columns import text_or_empty, with_struct_fields
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.tokens import TOKEN_ID, TOKEN_SLICE_BYTES, TextEncoder
from tallyhouse.llm.words import to_python_strings

PAIR_CACHE_SIZE = 1 << 19
_NO_TOKEN = -1
# Bytes that map to themselves in vocabulary files. The rest map to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CODE_POINT_TO_BYTE = {0x100 + i: byte for i, byte in enumerate(_NON_PRINTABLE_BYTES)}


class BacktrackingEncoder:
    """BPE encoder for individual words already mapped to the vocabulary's alphabet."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self._size = max(vocabulary.values()) + 1
        self._rank_of_pair: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            self._rank_of_pair[vocabulary[left], vocabulary[right]] = rank
        self._rank = [-1] * self._size
        self._halves: list[tuple[int, int] | None] = [None] * self._size
        self._compatible: dict[int, bool] = {}

        # A token is unreachable if encoding its own text does not produce that token.
        reachable = {
            text: token for text, token in vocabulary.items() if len(text) == 1
        }
        for rank, (left, right) in enumerate(merges):
            pair = reachable.get(left), reachable.get(right)
            if None not in pair and self._stay_apart(*pair, until=rank):
                token = reachable[left + right] = vocabulary[left + right]
                self._rank[token], self._halves[token] = rank, pair

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._length = [0] * self._size
        self._shorter = [_NO_TOKEN] * self._size
        for text, token in reachable.items():
            self._automaton.add_word(text, token)
            self._length[token] = len(text)
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._shorter[token] = next(
                (reachable[p] for p in prefixes if p in reachable), _NO_TOKEN
            )
        self._automaton.make_automaton()
        self._longest = max(self._length)

    def encode(self, word: str) -> list[int]:
        """Return the token ids that applying the merges in rank order would produce."""
        lengths = self._length
        next_prefix = self._shorter
        pair_cache = self._compatible
        longest_matches = self._automaton.iter_long
        max_length = self._longest
        vocab_size = self._size
        tokens: list[int] = []
        dead_ends: set[int] = set()
        position = 0
        while position < len(word):
            _, token = next(longest_matches(word[position : position + max_length]))
            while True:
                if position + lengths[token] not in dead_ends:
                    compatible = not tokens or pair_cache.get(
                        tokens[-1] * vocab_size + token
                    )
                    if (
                        compatible
                        or compatible is None
                        and self._check_pair(tokens[-1], token)
                    ):
                        break
                token = next_prefix[token]
                if token == _NO_TOKEN:
                    dead_ends.add(position)
                    token = tokens.pop()
                    position -= lengths[token]
            tokens.append(token)
            position += lengths[token]
        return tokens

    def _check_pair(self, left: int, right: int) -> bool:
        """Compute and cache a pair's compatibility. The full table is too large to store."""
        if len(self._compatible) >= PAIR_CACHE_SIZE:
            self._compatible.clear()
        compatible = self._compatible[left * self._size + right] = self._stay_apart(
            left, right, math.inf
        )
        return compatible

    def _stay_apart(self, left: int, right: int, until: float) -> bool:
        """Return whether no merge ranked before ``until`` crosses the boundary between two tokens.

        The tokens' merges are undone in reverse order. Each step exposes a new boundary pair,
        which must not take priority over the merge just undone. Ties are resolved left to right.
        """
        while self._rank_of_pair.get((left, right), math.inf) >= until:
            if self._rank[left] > self._rank[right]:
                until = self._rank[left]
                left = self._halves[left][1]
            elif self._halves[right]:
                until = self._rank[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False


class BytePairCodec(TextEncoder):
    """Byte-level BPE codec that loads a ``tokenizers`` file and matches that library's output.

    Only pre-tokenization is delegated to the library, so that both classify letters the same way.
    A special token's literal text in the input is encoded as that token.
    """

    def __init__(self, path: str):
        super().__init__(path)
        if not _is_plain_byte_level(json.loads(self._definition)):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    def decode(self, ids: RaggedArray) -> pa.StringArray:
        """Decode each id sequence, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        unknown_id = len(self._spellings) - 1
        data, offsets = RaggedArray.from_bytes(
            self._spellings.take(np.minimum(ids.values, unknown_id))
        )
        return pa.array(
            to_python_strings(RaggedArray(data, offsets[ids.bounds]).to_bytes()),
            pa.string(),
        )

    @cached_property
    def _spellings(self) -> pa.BinaryArray:
        """Offset table of token bytes indexed by id, with a final empty entry for unknown ids."""
        config = json.loads(self._definition)
        token_bytes = {
            token: text.translate(_CODE_POINT_TO_BYTE).encode("latin-1", "replace")
            for text, token in config["model"]["vocab"].items()
        }
        token_bytes |= {
            entry["id"]: entry["content"].encode() for entry in config["added_tokens"]
        }
        return pa.array(
            [token_bytes.get(token, b"") for token in range(max(token_bytes) + 2)]
        )

    def _word_encoder(self) -> Callable[[list[str]], RaggedArray]:
        config = json.loads(self._definition)
        model = config["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        encode_word = BacktrackingEncoder(model["vocab"], merges).encode
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        special_tokens = {
            entry["content"]: entry["id"] for entry in config["added_tokens"]
        }
        special_pattern = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        split_special = re.compile(f"({special_pattern or '(?!)'})").split

        def encode_chunk(chunk: str) -> list[int]:
            ids = []
            for part in split_special(chunk):
                if part in special_tokens:
                    ids.append(special_tokens[part])
                else:
                    for word, _ in pre_tokenize(part):
                        ids += encode_word(word)
            return ids

        return lambda chunks: RaggedArray.of(list(map(encode_chunk, chunks)), TOKEN_ID)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported))
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            entry["single_word"] or entry["lstrip"] or entry["rstrip"]
            for entry in config["added_tokens"]
        )
    )


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Add ``ids``: the untruncated token ids as little-endian 32-bit integers, empty for null."""
    codec_bc = docs.sparkSession.sparkContext.broadcast(codec)
    encode_udf = make_iterator_udf(
        lambda texts: codec_bc.value.encode(texts).to_bytes(),
        "binary",
        TOKEN_SLICE_BYTES,
    )
    return docs.withColumn("ids", encode_udf(text_or_empty(text_col)))


def decode_ids(df: DataFrame, codec: BytePairCodec, ids_col: str = "ids") -> DataFrame:
    """Decode ids from ``encode_texts`` into a ``decoded`` column. Null gives an empty string."""
    codec_bc = df.sparkSession.sparkContext.broadcast(codec)

    def decode(packed_ids: pa.BinaryArray) -> pa.StringArray:
        data, offsets = RaggedArray.from_bytes(packed_ids)
        if (offsets % TOKEN_ID.itemsize).any():
            raise ValueError(f"The column {ids_col} does not hold whole 32-bit ids")
        return codec_bc.value.decode(
            RaggedArray(data.view(TOKEN_ID), offsets // TOKEN_ID.itemsize)
        )

    packed_ids = coalesce(ids_col, lit(b""))
    return df.withColumn("decoded", make_iterator_udf(decode, "string")(packed_ids))


def round_trip(
    docs: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one pass, to show encoding is lossless."""
    codec_bc = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_and_decode(texts: pa.StringArray) -> pa.StructArray:
        ids = codec_bc.value.encode(texts)
        return to_struct_array(ids=ids.to_bytes(), decoded=codec_bc.value.decode(ids))

    round_trip_udf = make_iterator_udf(
        encode_and_decode, "ids binary, decoded string", TOKEN_SLICE_BYTES
    )
    return with_struct_fields(docs, round_trip_udf(text_or_empty(text_col)))
