"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are
interleaved, with one bit per language in every cell, so a few lookups give the bitmask of all
languages that contain an n-gram. The predicted language is the one with the most hits after
correcting for its filter's false positive rate.

Languages with the same script share most bigrams. To detect unsupported languages, a text's 4-gram
hit rate is therefore also compared with the rate expected for held-out text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.llm.batches import (
    partial_counts,
    iter_slices,
    to_struct_array,
    make_text_udf,
)
from tallyhouse.llm.columns import text_or_empty, with_struct_fields
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.words import GOLDEN_RATIO_64, to_letter_codes, to_python_strings
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize_as_parquet

UNDETERMINED = "und"
# Bigrams cover scripts with thousands of characters; 4-grams distinguish related languages.
NGRAM_ORDERS = (2, 4)
MIN_NGRAM_FREQUENCY = 2e-6
MAX_RATIO = 20
BLOOM_FILTER_BITS = 1 << 20
MIN_SCORE = 0.25
# Reject a text if its 4-gram hit rate is clearly below this fraction of the expected rate.
MIN_FAMILIARITY = 0.45
# Matches non-linguistic tokens that contain digits, such as keys and email addresses.
_TOKEN_WITH_DIGIT_PATTERN = r"[!-~]*[0-9][!-~]*"


def hash_ngrams(texts: pa.StringArray) -> Iterator[RaggedArray]:
    """Yield the hashed character n-grams of each text, one array per n-gram order.

    Each run of non-letter characters is collapsed into a single space.
    """
    letters = to_letter_codes(texts)
    keep_mask = letters.values > 0
    keep_mask[1:] |= letters.values[:-1] > 0
    keep_mask[letters.bounds[:-1]] = True
    codes, offsets = letters.where(keep_mask)
    hashes = np.zeros(len(codes), np.uint64)
    within_text = np.ones(len(codes), bool)
    for order in range(1, max(NGRAM_ORDERS) + 1):
        last_codes = codes[order - 1 :]
        hashes[: len(last_codes)] += last_codes
        hashes *= GOLDEN_RATIO_64
        if order in NGRAM_ORDERS:
            yield RaggedArray(hashes, offsets).where(within_text)
        within_text[np.maximum(offsets[1:] - order, 0)] = False


def _bloom_indices(hashes: np.ndarray, size: int) -> list[np.ndarray]:
    """Derive two Bloom filter indices per n-gram from the high (best-mixed) bits of its hash."""
    index_bits = size.bit_length() - 1
    return [
        (hashes >> (64 - index_bits * probe)).view(np.int64) & (size - 1)
        for probe in (1, 2)
    ]


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Per-language Bloom filters; ``languages[i]`` is stored in bit ``i % 8`` of ``bits[i // 8]``.

    ``coverage`` is the expected fraction of held-out n-grams found in each language's filter.
    """

    languages: tuple[str, ...]
    bits: np.ndarray
    false_positive_rates: np.ndarray
    coverage: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        lang: str = "lang",
        min_frequency: float = MIN_NGRAM_FREQUENCY,
        cells: int = BLOOM_FILTER_BITS,
        max_languages: int = 512,
    ) -> Self:
        """Fit the filters on the full text of every labelled row, including duplicates.

        Each filter holds the n-grams with a relative frequency of at least ``min_frequency``, which
        bounds their number. N-grams over ``MAX_RATIO`` times as frequent in another language are
        excluded, to filter out quotations and mislabelled texts. ``cells`` is the number of bits
        per language and must be a power of two. More than ``max_languages`` distinct values in
        ``lang`` is treated as a mistake and raises ``ValueError``.
        """
        labelled_docs = docs.select(text_or_empty(text), col(lang).cast("string")).toDF(
            "text", "lang"
        )
        counts = materialize_as_parquet(
            labelled_docs.where(col("lang").isNotNull())
            .mapInArrow(_count_ngrams, "lang string, hash bigint, count bigint")
            .groupBy("lang", "hash")
            .agg(F.sum("count").alias("count"))
        )
        totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
        frequency = col("count") / col("total")

        def build_filter(ngrams: pa.Table) -> pa.Table:
            bitmap = np.zeros(cells, bool)
            bitmap[
                np.concatenate(
                    _bloom_indices(ngrams["hash"].to_numpy().view(np.uint64), cells)
                )
            ] = True
            packed = np.packbits(bitmap).tobytes()
            ngram_counts = ngrams["count"].to_numpy()
            # Leave-one-out estimate: an n-gram seen once would be unknown if its text were held out.
            coverage = ngram_counts[ngram_counts > 1].sum() / ngrams["total"][0].as_py()
            return pa.table(
                {"lang": ngrams["lang"][:1], "bits": [packed], "coverage": [coverage]}
            )

        filters = (
            lookup_join(counts, totals, ["lang"])
            .where(frequency >= min_frequency)
            .withColumn("top_share", F.max(frequency).over(Window.partitionBy("hash")))
            .where(frequency * MAX_RATIO >= col("top_share"))
            .select("lang", "hash", "count", "total")
            .groupBy("lang")
            .applyInArrow(build_filter, "lang string, bits binary, coverage double")
            .orderBy("lang")
            .take(max_languages + 1)
        )
        if len(filters) > max_languages:
            raise ValueError(f"The column {lang} has more than {max_languages} values")
        bits = np.zeros((math.ceil(len(filters) / 8), cells), np.uint8)
        false_positive_rates = []
        for lang_index, (_, packed, _) in enumerate(filters):
            bitmap = np.unpackbits(np.frombuffer(packed, np.uint8))
            bits[lang_index // 8] |= bitmap << lang_index % 8
            false_positive_rates.append(bitmap.mean() ** 2)
        coverage = np.array([row.coverage for row in filters])
        return cls(
            tuple(row.lang for row in filters),
            bits,
            np.array(false_positive_rates),
            coverage,
        )

    def known_shares(self, texts: pa.StringArray) -> np.ndarray:
        """Return the n-gram hit rate per language and text, corrected for false positives."""
        hits = np.zeros((len(self.languages), len(texts)))
        ngram_counts = np.zeros(len(texts))
        for hashes in hash_ngrams(texts):
            ngram_counts += hashes.sizes
            hits += self._hits(hashes)[0]
        return _correct_for_false_positives(
            hits / np.maximum(ngram_counts, 1), self.false_positive_rates[:, None]
        )

    def _hits(self, hashes: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return hit counts per language and text, and a mask of n-grams found in any language."""
        hits = np.zeros((len(self.languages), len(hashes.sizes)))
        combined_masks = np.zeros(len(hashes.values), np.uint8)
        first_indices, second_indices = _bloom_indices(
            hashes.values, self.bits.shape[1]
        )
        for group, bits in enumerate(self.bits):
            masks = bits.take(first_indices) & bits.take(second_indices)
            combined_masks |= masks
            for bit, language_hits in enumerate(hits[8 * group : 8 * group + 8]):
                language_hits += hashes.sums(masks >> bit & 1, np.uint32)
        return hits, combined_masks > 0

    def _is_familiar(self, texts: pa.StringArray) -> np.ndarray:
        """Check that each text has enough known 4-grams, with a wider tolerance for short texts.

        Texts can mix languages, so 4-grams found only outside the best match get half weight.
        """
        *_, fourgrams = hash_ngrams(texts)
        (hits, in_any_language), sizes = self._hits(fourgrams), np.maximum(
            fourgrams.sizes, 1
        )
        hit_rates = _correct_for_false_positives(
            hits / sizes, self.false_positive_rates[:, None]
        )
        any_false_positive_rate = 1 - np.prod(1 - self.false_positive_rates)
        best_hit_rate = hit_rates.max(axis=0)
        any_hit_rate = np.maximum(
            best_hit_rate,
            _correct_for_false_positives(
                fourgrams.sums(in_any_language) / sizes, any_false_positive_rate
            ),
        )
        # Half of all n-grams are 4-grams, and in the worst case they account for every miss.
        expected_hit_rate = np.maximum(2 * self.coverage - 1, 0)[
            hit_rates.argmax(axis=0)
        ]
        return (best_hit_rate + any_hit_rate) / 2 + 1 / np.sqrt(
            sizes
        ) >= MIN_FAMILIARITY * expected_hit_rate

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add the predicted language (``lang_pred``) and its hit rate on the full text (``score``).

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        has no languages. Ties are broken by language name. Existing columns with these names are
        replaced and all others are preserved; rows are neither dropped nor merged.
        """
        model_broadcast = docs.sparkSession.sparkContext.broadcast(self)

        def predict_batch(texts: pa.StringArray) -> pa.StructArray:
            has_letter = [
                any(map(str.isalpha, value)) for value in to_python_strings(texts)
            ]
            undetermined_scores = np.where(has_letter, -np.inf, np.inf)
            scores = np.vstack(
                [model_broadcast.value.known_shares(texts), undetermined_scores]
            )
            labels = pa.array([*model_broadcast.value.languages, UNDETERMINED])
            best_score = np.nan_to_num(scores.max(axis=0), posinf=0).clip(0, 1)
            return to_struct_array(
                lang_pred=labels.take(scores.argmax(axis=0)), score=best_score
            )

        return with_struct_fields(
            docs, make_text_udf(predict_batch, "lang_pred string, score double")(text)
        )

    def keep_recognised(
        self, docs: DataFrame, text: str = "text", min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Filter to rows in a language the model was trained on, leaving the schema unchanged.

        A model with no languages cannot rule any out, so it drops only texts without letters.
        """
        if not self.languages:
            return docs.where(col(text).rlike(r"\p{L}"))
        model_broadcast = docs.sparkSession.sparkContext.broadcast(self)

        def is_recognised(texts: pa.StringArray) -> pa.BooleanArray:
            filters = model_broadcast.value
            has_letter = np.array(
                [any(map(str.isalpha, value)) for value in to_python_strings(texts)]
            )
            best_score = filters.known_shares(texts).max(axis=0).clip(0, 1)
            has_coverage = filters._is_familiar(texts)
            if not has_coverage.all():
                cleaned_texts = pc.replace_substring_regex(
                    texts.filter(~has_coverage), _TOKEN_WITH_DIGIT_PATTERN, " "
                )
                has_coverage[~has_coverage] = filters._is_familiar(cleaned_texts)
            return pa.array(has_letter & (best_score >= min_score) & has_coverage)

        return docs.where(make_text_udf(is_recognised, "boolean")(text))


def _correct_for_false_positives(
    hit_rates: np.ndarray, false_positive_rates: np.ndarray
) -> np.ndarray:
    """Estimate the true hit rates from the observed hit rates and false positive rates."""
    return (hit_rates - false_positive_rates) / np.maximum(
        1 - false_positive_rates, 1e-9
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["lang"].dictionary_encode()
        for lang_index, language in enumerate(labels.dictionary):
            texts = batch["text"].filter(labels.indices.to_numpy() == lang_index)
            hashes = (
                ngrams.values
                for rows in iter_slices(texts)
                for ngrams in hash_ngrams(texts[rows])
            )
            for counts in partial_counts(hashes):
                yield counts.add_column(0, "lang", pa.repeat(language, len(counts)))
