"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a latent vector, and each pair of terms in a text contributes the
dot product of their vectors. This captures interactions that a linear model cannot, such as an
insult that is harmless alone but toxic alongside the name of a group.

Terms are words and their prefix stems, so the model generalizes across inflected forms. Each term
yields two features: presence and density. Spark selects the terms most informative about the label;
the model is then fitted on a bounded sample of labelled rows and applied to any number of documents
without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    xxhash64,
)

from tallyhouse.llm.batches import partial_counts, iter_slices, make_text_udf
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.words import GOLDEN_RATIO_64, to_letter_codes, mix64
from tallyhouse.session import materialize_as_parquet

THRESHOLD = 0.3
MAX_EXAMPLES = 40_000
MAX_TERMS = 1024
NUM_FACTORS = 8
STEM_LENGTHS = range(3, 8)
# Term density saturates at word_count / DENSE_TERM_INTERVAL + 1 occurrences.
DENSE_TERM_INTERVAL = 100
_STEPS, _BATCH = 800, 256
_WEIGHT_RATE, _FACTOR_RATE = 1.0, 0.2
# L1 penalty on weights and group lasso penalty on latent vectors, in log-likelihood units.
_WEIGHT_PENALTY, _FACTOR_PENALTY = 0.3, 4.0


def hash_terms(texts: pa.StringArray) -> Iterator[RaggedArray]:
    """Yield each text's word hashes, followed by the stem hashes for each stem length.

    A word is a case-insensitive run of letters. Only words longer than the stem length get a stem.
    """
    codes, text_bounds = to_letter_codes(texts)
    word_bounds = np.flatnonzero(np.diff(codes > 0)) + 1
    starts = word_bounds[::2]
    lengths = word_bounds[1::2] - word_bounds[::2]
    words = RaggedArray(starts, np.searchsorted(starts, text_bounds))
    word_start = np.zeros(len(codes), np.int64)
    word_start[starts] = starts
    offset_in_word = np.arange(len(codes)) - np.maximum.accumulate(word_start)
    cum_hash = np.cumsum(
        mix64(offset_in_word.view(np.uint64) * GOLDEN_RATIO_64 + codes)
    )
    yield words._replace(values=cum_hash[starts + lengths - 1] - cum_hash[starts - 1])
    for stem_len in STEM_LENGTHS:
        stem_starts, bounds = words.where(lengths > stem_len)
        yield RaggedArray(
            cum_hash[stem_starts + stem_len - 1] - cum_hash[stem_starts - 1] + 1, bounds
        )


def _compute_term_densities(terms: pd.Index, texts: pa.StringArray) -> np.ndarray:
    """Return a uint8 document-term matrix of densities, from 0 (absent) to 255 (saturated)."""
    counts = np.zeros((len(texts), len(terms)), np.float32)
    term_hashes = list(hash_terms(texts))
    for hashes in term_hashes:
        term_ids = terms.get_indexer(hashes.values)
        hits = np.flatnonzero(term_ids >= 0)
        flat_idx = (np.searchsorted(hashes.bounds, hits, "right") - 1) * len(
            terms
        ) + term_ids[hits]
        np.add.at(counts.ravel(), flat_idx, np.float32(1))
    counts *= 255 / (term_hashes[0].sizes[:, None] / DENSE_TERM_INTERVAL + 1)
    return np.ceil(counts).clip(max=255).astype(np.uint8)


def _build_features(densities: np.ndarray) -> np.ndarray:
    return np.hstack([densities > 0, densities / np.float32(255)])


@dataclass(frozen=True)
class FactorizationMachine:
    """A logistic model with pairwise feature interactions, stored as low-rank ``factors``."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(cls, densities: np.ndarray, labels: np.ndarray, factors: int) -> Self:
        """Fit with proximal AdaGrad, which shrinks uninformative parameters to zero."""
        rng = np.random.default_rng(0)
        n_features = 2 * densities.shape[1]
        prior_odds = (labels.sum() + 0.1) / ((1 - labels).sum() + 0.9)
        model = cls(
            np.log([[prior_odds]], dtype=np.float32),
            np.zeros((n_features, 1), np.float32),
            rng.normal(0, 0.02, (n_features, factors)).astype(np.float32),
        )
        parameters = model.bias, model.weights, model.factors
        learning_rates = _WEIGHT_RATE, _WEIGHT_RATE, _FACTOR_RATE
        penalties = 0, _WEIGHT_PENALTY, _FACTOR_PENALTY
        grad_sq_sums = [
            np.full((len(param), 1), 1e-3, np.float32) for param in parameters
        ]
        batches = np.resize(
            rng.permutation(len(labels)), (_STEPS, min(_BATCH, len(labels)))
        )
        for rows in batches if len(labels) else ():
            gradients = model._gradients(_build_features(densities[rows]), labels[rows])
            for param, gradient, grad_sq_sum, learning_rate, penalty in zip(
                parameters, gradients, grad_sq_sums, learning_rates, penalties
            ):
                grad_sq_sum += np.square(gradient).sum(axis=1, keepdims=True)
                step_size = learning_rate / np.sqrt(grad_sq_sum)
                param -= step_size * gradient
                norm = np.linalg.norm(param, axis=1, keepdims=True) + 1e-12
                param *= np.maximum(0, 1 - step_size * penalty / len(labels) / norm)
        return model

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        # Half the squared vector sum counts each pair once, plus half of each self-interaction.
        linear = self.weights[:, 0] - np.square(self.factors).sum(axis=1) / 2
        interactions = np.square(features @ self.factors).sum(axis=1) / 2
        return (1 + np.tanh((self.bias[0] + features @ linear + interactions) / 2)) / 2

    def _gradients(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        errors = (self.probabilities(features) - labels)[:, None] / len(labels)
        weight_grad = features.T @ errors
        factor_grad = (
            features.T @ (errors * (features @ self.factors))
            - weight_grad * self.factors
        )
        return errors.sum(keepdims=True), weight_grad, factor_grad


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of hashed ``terms`` and the factorization ``machine`` fitted on them."""

    terms: pd.Index
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        doc_id: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
        max_examples: int = MAX_EXAMPLES,
        max_terms: int = MAX_TERMS,
        factors: int = NUM_FACTORS,
    ) -> Self:
        """Fit on the full texts of at most ``max_examples`` labelled IDs, sampled by hash.

        Fitting holds ``max_examples * max_terms`` bytes in memory and is independent of the
        partitioning. Null IDs, labels other than 0 and 1, and labels without a document are
        ignored. An ID with both labels is treated as toxic, and examples are deduplicated by text
        and label. With no training examples, every text scores 0.1.
        """
        texts = docs.select(doc_id, text_or_empty(text)).toDF("doc_id", "text")
        sampled_labels = (
            labels.select(doc_id, col(label).cast("int"))
            .toDF("doc_id", "label")
            .where(col("label").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.max("label").alias("label"))
            .join(texts.select("doc_id"), "doc_id", "left_semi")
            .orderBy(xxhash64("doc_id"))
            .limit(max_examples)
        )
        examples = materialize_as_parquet(
            texts.join(broadcast(sampled_labels), "doc_id")
            .select("label", "text")
            .distinct()
        )
        terms = _select_informative_terms(examples, max_terms)

        def pack_densities(batch: pa.StringArray) -> pa.BinaryArray:
            bounds = len(terms) * np.arange(len(batch) + 1)
            return RaggedArray(
                _compute_term_densities(terms, batch).ravel(), bounds
            ).to_bytes()

        density_col = make_text_udf(pack_densities, "binary")("text")
        rows = (
            examples.select(
                "label", density_col.alias("inputs"), xxhash64("text").alias("turn")
            )
            .orderBy("turn", "label")
            .limit(max_examples)
            .toArrow()
        )
        packed = np.frombuffer(b"".join(rows["inputs"].to_pylist()), np.uint8)
        targets = rows["label"].to_numpy().astype(np.float32)
        densities = packed.reshape(len(targets), len(terms))
        return cls(terms, FactorizationMachine.fit(densities, targets, factors))

    def score(self, text: Column | str = "text") -> Column:
        """Return each full text's toxicity probability; null or empty texts use the bias alone."""

        def score_batch(texts: pa.StringArray) -> pa.DoubleArray:
            chunks = (
                texts[start : start + _BATCH] for start in range(0, len(texts), _BATCH)
            )
            features = (
                _build_features(_compute_term_densities(self.terms, chunk)).astype(
                    float
                )
                for chunk in chunks
            )
            return pa.array(
                np.hstack(list(map(self.machine.probabilities, features))).round(12)
            )

        return make_text_udf(score_batch, "double")(text)

    def predict(
        self, docs: DataFrame, text: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0).

        Existing columns with these names are overwritten; other columns and all rows are preserved.
        """
        predicted = (col("score") >= threshold).cast("int")
        return docs.withColumn("score", self.score(text)).withColumn(
            "predicted", predicted
        )


def _select_informative_terms(examples: DataFrame, max_terms: int) -> pd.Index:
    """Select the terms whose presence has the highest mutual information with the label."""
    n_toxic, n_total = examples.agg(count_if(col("label") == 1), count("*")).first()

    def weighted_entropy(n_pos: Column, size: Column) -> Column:
        parts = (n * log(greatest(n, lit(1))) for n in (size, n_pos, size - n_pos))
        return next(parts) - sum(parts)

    doc_freq = F.sum("count")
    toxic_doc_freq = F.sum(col("count") * col("label"))
    conditional_entropy = weighted_entropy(toxic_doc_freq, doc_freq)
    conditional_entropy += weighted_entropy(
        n_toxic - toxic_doc_freq, n_total - doc_freq
    )
    top_terms = (
        examples.mapInArrow(
            _count_document_frequencies, "label int, hash bigint, count bigint"
        )
        .groupBy("hash")
        .agg(conditional_entropy.alias("doubt_left"))
        .orderBy("doubt_left", "hash")
        .limit(max_terms)
        .toArrow()
    )
    return pd.Index(top_terms["hash"].to_numpy().view(np.uint64))


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in np.int32([0, 1]):
            texts = batch["text"].filter(batch["label"].to_numpy() == label)
            terms = (
                hashes
                for rows in iter_slices(texts)
                for hashes in hash_terms(texts[rows])
            )
            for counts in partial_counts(hashes.distinct().values for hashes in terms):
                yield counts.add_column(0, "label", pa.repeat(label, len(counts)))
