"""Vectorized word hashing, shingling and letter encoding for batches of texts.

Words and shingles are represented by deterministic 64-bit hashes of their bytes.
"""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.ragged import RaggedArray, sizes_to_offsets, spans

SHINGLE_WORDS = 5
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BLOCK_BYTES = 8
_PREFIX_BYTE_MASKS = np.array(
    [256**count - 1 for count in range(_BLOCK_BYTES + 1)], np.uint64
)
_UNSEEN = np.iinfo(np.uint32).max


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix with full avalanche, to uint64 values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_words(texts: pa.StringArray) -> RaggedArray:
    """Lowercase A-Z, split each text on ASCII whitespace and hash each word."""
    # Padding separates the texts and makes it safe to read a full block at the end of any word.
    padding = pa.scalar(" " * _BLOCK_BYTES, texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(pc.ascii_lower(texts), padding, separator)
    data, text_offsets = RaggedArray.from_bytes(padded)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    return RaggedArray(
        _hash_spans(data, starts, lengths), np.searchsorted(starts, text_offsets)
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    block_view = np.ndarray(len(data) - _BLOCK_BYTES + 1, "<u8", data, strides=(1,))

    def hash_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        blocks = (
            block_view[positions]
            & _PREFIX_BYTE_MASKS[np.minimum(bytes_left, _BLOCK_BYTES)]
        )
        return mix64(mix64(blocks) + bytes_left.view(np.uint64))

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > _BLOCK_BYTES)
    counts = (lengths[long_words] - 1) // _BLOCK_BYTES
    word_idx = np.repeat(long_words, counts)
    offsets = _BLOCK_BYTES * spans(np.ones_like(counts), counts)
    np.add.at(
        hashes,
        word_idx,
        hash_blocks(starts[word_idx] + offsets, lengths[word_idx] - offsets),
    )
    return hashes


def build_shingle_sets(
    texts: pa.StringArray, width: int = SHINGLE_WORDS
) -> RaggedArray:
    """Return each text's distinct ``width``-word shingles as sorted signed hashes.

    A text with fewer words yields one shingle of all its words. A text with no words yields none.
    """
    word_hashes = hash_words(texts)
    word_counts = word_hashes.sizes
    padded_offsets = sizes_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[spans(padded_offsets[:-1], word_counts)] = word_hashes.values
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for i in range(width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded[i : i + len(window_hashes)]

    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    shingles = mix64(window_hashes[spans(padded_offsets[:-1], shingle_counts)]).view(
        np.int64
    )
    return RaggedArray(shingles, sizes_to_offsets(shingle_counts)).distinct()


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode the texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def to_letter_codes(texts: pa.StringArray) -> RaggedArray:
    """Encode each text as lowercase code points, mapping all but letters and marks to 0.

    Each list is padded with a leading and a trailing 0.
    """
    strings = [f" {text} " for text in to_python_strings(texts)]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    table = _get_case_fold_table()
    codes = table.take(code_points)
    if codes.max() == _UNSEEN:
        for code_point in np.unique(code_points[codes == _UNSEEN]).tolist():
            is_letter = unicodedata.category(chr(code_point))[0] in "LM"
            table[code_point] = ord(chr(code_point).lower()[0]) if is_letter else 0
        codes = table.take(code_points)
    return RaggedArray(
        codes, sizes_to_offsets(np.array([len(text) for text in strings]))
    )


@cache
def _get_case_fold_table() -> np.ndarray:
    """Return the shared lookup table from code point to letter code, populated lazily."""
    return np.full(sys.maxunicode + 1, _UNSEEN, np.uint32)
