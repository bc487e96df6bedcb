"""A hashed maximum-entropy language model with a class-factored softmax (Mikolov et al., 2011).

Tokens are a text's ASCII-lowercased words plus an end-of-text token. A token's probability is that
of its frequency class times its probability within the class. Both softmaxes start from the add-one
unigram model and add the weights of three hashed features: the previous word, the previous two
words, and the word two positions back. Words in a class share ``VOCABULARY_SIZE`` output weights,
so a token costs two softmaxes of that width regardless of the number of distinct words. All
out-of-vocabulary words map to a single outcome.

The full word counts stay in a DataFrame. Counts of the most frequent words are broadcast, and the
rest are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from tallyhouse.llm.batches import (
    partial_counts,
    iter_sliced_batches,
    to_struct_array,
    make_text_udf,
)
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.words import GOLDEN_RATIO_64, hash_words, mix64
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize_as_parquet

# Softmax width: both the number of classes and the number of output weights per class.
VOCABULARY_SIZE = 16
FREQUENT_WORDS = 1 << 18
WEIGHT_ROWS = 1 << 17
TRAINING_PHASES = 3
LEARNING_RATE = 0.35
BATCH_TOKENS = 2048

# Sentinel hashes; a real word collides with one with probability 2^-63.
_START, _END = np.uint64(0), np.uint64(1)
_RARE_CLASS = VOCABULARY_SIZE - 1
_ROWS_PER_MESSAGE = 256
_ONES = np.ones(VOCABULARY_SIZE, np.float32)


class TokenBatch(NamedTuple):
    """Tokenized texts: token ``hashes``, frequency ``rank`` (-1 if rare), and context ``features``."""

    hashes: RaggedArray
    rank: np.ndarray
    features: np.ndarray


def _hash_tokens(texts: pa.StringArray) -> RaggedArray:
    word_hashes, offsets = hash_words(texts)
    return RaggedArray(
        np.insert(word_hashes, offsets[1:], _END), offsets + np.arange(len(offsets))
    )


class Vocabulary:
    """Frequent words indexed by rank, with their classes, output indices and unigram priors."""

    def __init__(
        self, hashes: np.ndarray, counts: np.ndarray, n_tokens: int, n_distinct: int
    ):
        self.index = pd.Index(hashes.view(np.uint64))
        self.tokens = n_tokens
        self.total_mass = n_tokens + n_distinct + 1
        # The first classes have one output per word; later classes grow geometrically.
        steps = np.arange(1, VOCABULARY_SIZE)
        class_ends = np.maximum(
            VOCABULARY_SIZE * steps, (len(hashes) + 1) ** (steps / _RARE_CLASS)
        )
        ranks = np.arange(len(hashes))
        # The last entry of each array (rank -1) represents all rare and unseen words.
        self.word_class = np.r_[
            np.searchsorted(class_ends, ranks, "right"), _RARE_CLASS
        ]
        self.output = np.r_[ranks % VOCABULARY_SIZE, 0]
        self.log_count = np.r_[np.log10(counts + 1), 0]
        mass = np.zeros((VOCABULARY_SIZE, VOCABULARY_SIZE))
        rare_mass = self.total_mass - (counts + 1).sum()
        np.add.at(mass, (self.word_class, self.output), np.r_[counts + 1, rare_mass])
        self.log_output_mass = np.log10(mass[self.word_class, self.output])
        # Row c holds the output priors within class c; the last row holds the class priors.
        priors = np.vstack([mass, mass.sum(axis=1)])
        self.odds = (priors / np.maximum(priors.sum(axis=1, keepdims=True), 1)).astype(
            np.float32
        )

    def read(self, texts: pa.StringArray) -> TokenBatch:
        """Tokenize texts and hash their context features. Context never crosses text boundaries."""
        hashes = _hash_tokens(texts)
        lag1 = np.roll(hashes.values, 1)
        lag1[hashes.bounds[:-1]] = _START
        lag2 = np.roll(lag1, 1)
        lag2[hashes.bounds[:-1]] = _START
        features = mix64(
            np.stack([lag1 + 2, lag1 * GOLDEN_RATIO_64 + lag2 + 4, lag2 + 6])
        )
        return TokenBatch(hashes, self.index.get_indexer(hashes.values), features)

    def decisions(
        self, weights: np.ndarray, tokens: TokenBatch
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, tuple]]:
        """Compute the class softmax and then the within-class softmax for each mini-batch.

        Yields the batch slice, the weight rows used, the probabilities, and the target indices.
        """
        for start in range(0, len(tokens.rank), BATCH_TOKENS):
            batch = slice(start, start + BATCH_TOKENS)
            classes = self.word_class[tokens.rank[batch]]
            outputs = self.output[tokens.rank[batch]]
            for softmax_ids, targets in (
                np.full_like(classes, VOCABULARY_SIZE),
                classes,
            ), (classes, outputs):
                rows = (tokens.features[:, batch].view(np.int64) + softmax_ids) & (
                    len(weights) - 1
                )
                logits = weights.take(rows, axis=0).sum(axis=0).clip(-30, 30)
                probabilities = np.exp(logits, out=logits) * self.odds.take(
                    softmax_ids, axis=0
                )
                probabilities /= (probabilities @ _ONES)[:, None]
                yield batch, rows, probabilities, (np.arange(len(targets)), targets)

    def log_chance_per_count(
        self, weights: np.ndarray, tokens: TokenBatch
    ) -> np.ndarray:
        """Return ``log10(probability / (count + 1))`` for each token."""
        result = -self.log_output_mass[tokens.rank]
        for batch, _, probabilities, target_indices in self.decisions(weights, tokens):
            result[batch] += np.log10(probabilities[target_indices], dtype=np.float64)
        return result


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: word ``counts`` by hash, the frequent-word ``vocabulary``, and ``weights``."""

    counts: DataFrame
    vocabulary: Vocabulary
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        frequent_words: int = FREQUENT_WORDS,
        weight_rows: int = WEIGHT_ROWS,
        n_phases: int = TRAINING_PHASES,
    ) -> Self:
        """Train for one epoch over all tokens, treating null texts as empty.

        Rows are hash-partitioned into ``n_phases`` phases. In each phase, all tasks run gradient
        descent from the same weights, and Spark averages their updates. The weights therefore vary
        slightly with partitioning, while the counts do not. ``weight_rows`` must be a power of two.
        With empty input, every token is out of vocabulary and has probability 1.
        """
        texts = docs.select(text_or_empty(text).alias("text"))
        counts = materialize_as_parquet(
            texts.mapInArrow(_count_tokens, "hash bigint, count bigint")
            .groupBy("hash")
            .agg(F.sum("count").alias("count"))
        )
        n_tokens, n_distinct = counts.agg(F.sum("count"), count("*")).first()
        top_counts = (
            counts.orderBy(desc("count"), "hash").limit(frequent_words).toArrow()
        )
        vocabulary = Vocabulary(
            *(column.to_numpy() for column in top_counts), n_tokens or 0, n_distinct
        )
        weights = np.zeros((weight_rows, VOCABULARY_SIZE), np.float32)
        for phase in range(n_phases):
            phase_texts = texts.where(pmod(xxhash64("text"), lit(n_phases)) == phase)
            weights = weights + _average_weight_updates(
                phase_texts, vocabulary, weights, phase
            )
        return cls(counts, vocabulary, weights)

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Replace ``text`` with ``score``, the log10 probability of the full text.

        ``base_score`` is the score under the add-one unigram model. ``n_tokens`` includes the
        end-of-text token, so it is 1 for a null or empty text. ``n_known`` counts the tokens seen
        in training, and ``train_tokens`` is the total number of training tokens. Every row is
        scored, including duplicates. Other columns are preserved unless they have one of these names.
        """
        model_broadcast = docs.sparkSession.sparkContext.broadcast(
            (self.vocabulary, self.weights)
        )
        partial_score_udf = make_text_udf(
            lambda texts: _score_texts(*model_broadcast.value, texts),
            "n_tokens bigint, counted double, context double, rare array<bigint>",
        )
        n_rare_known, rare_log_counts = (
            coalesce(name, lit(0)) for name in ("known", "log_counts")
        )
        total_log_counts = col("own.counted") + rare_log_counts
        output_columns = {
            "n_tokens": col("own.n_tokens"),
            "n_known": col("own.n_tokens") - size("own.rare") + n_rare_known,
            "train_tokens": lit(self.vocabulary.tokens).cast("bigint"),
            "base_score": total_log_counts
            - col("own.n_tokens") * math.log10(self.vocabulary.total_mass),
            "score": total_log_counts + col("own.context"),
        }
        passthrough_names = docs.drop(text, *output_columns).columns
        passthrough_columns = [
            docs[f"`{name}`"].alias(f"other_{i}")
            for i, name in enumerate(passthrough_names)
        ]
        partial_scores = materialize_as_parquet(
            docs.select(
                *passthrough_columns, partial_score_udf(text).alias("own")
            ).withColumn("row", monotonically_increasing_id())
        )
        rare_tokens = partial_scores.select("row", explode("own.rare").alias("hash"))
        rare_stats = (
            lookup_join(rare_tokens, self.counts, ["hash"])
            .groupBy("row")
            .agg(
                count("*").alias("known"),
                expr("sum(log10(count + 1))").alias("log_counts"),
            )
        )
        return partial_scores.join(rare_stats, "row", "left").select(
            *(
                col(f"other_{i}").alias(name)
                for i, name in enumerate(passthrough_names)
            ),
            *(column.alias(name) for name, column in output_columns.items()),
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return partial_counts(
        _hash_tokens(batch["text"]).values for batch in iter_sliced_batches(batches)
    )


def _score_texts(
    vocabulary: Vocabulary, weights: np.ndarray, texts: pa.Array
) -> pa.StructArray:
    """Compute each text's partial score, excluding the count terms of its ``rare`` words."""
    tokens = vocabulary.read(texts)
    hashes = tokens.hashes._replace(values=tokens.hashes.values.view(np.int64))
    return to_struct_array(
        n_tokens=hashes.sizes,
        counted=hashes.sums(vocabulary.log_count[tokens.rank], np.float64),
        context=hashes.sums(
            vocabulary.log_chance_per_count(weights, tokens), np.float64
        ),
        rare=hashes.where(tokens.rank < 0).to_lists(),
    )


def train_adagrad(
    vocabulary: Vocabulary,
    weights: np.ndarray,
    text_batches: Iterator[pa.StringArray],
    learning_rate: float,
) -> np.ndarray:
    """Train ``weights`` in place with AdaGrad and return each row's sum of squared gradients."""
    squared_grad_sums = np.zeros(len(weights))
    # View the weights as complex numbers to update two columns per addition.
    columns = weights.view(np.complex64).T
    for texts in text_batches:
        for _, rows, gradient, target_indices in vocabulary.decisions(
            weights, vocabulary.read(texts)
        ):
            gradient[target_indices] -= 1
            old_sums = squared_grad_sums[rows]
            np.add.at(
                squared_grad_sums,
                rows.ravel(),
                np.tile(gradient**2 @ _ONES, len(rows)).astype(float),
            )
            new_sums = squared_grad_sums[rows]
            # The second term damps the step for rows updated by many tokens in the same batch.
            steps = (
                -1 / (np.sqrt(1 + new_sums) / learning_rate + new_sums - old_sums)
            ).astype(np.complex64)
            for column, column_gradient in zip(
                columns, gradient.view(np.complex64).T.copy()
            ):
                np.add.at(column, rows.ravel(), (column_gradient * steps).ravel())
    return squared_grad_sums


def _average_weight_updates(
    texts: DataFrame, vocabulary: Vocabulary, weights: np.ndarray, phase: int
) -> np.ndarray:
    """Train per partition and average the updates, weighting each row by its squared gradients."""
    model_broadcast = texts.sparkSession.sparkContext.broadcast((vocabulary, weights))
    block_rows = min(_ROWS_PER_MESSAGE, len(weights))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_vocabulary, initial_weights = model_broadcast.value
        local_weights = initial_weights.copy()
        text_batches = (batch["text"] for batch in iter_sliced_batches(batches))
        squared_grad_sums = train_adagrad(
            local_vocabulary,
            local_weights,
            text_batches,
            LEARNING_RATE / math.sqrt(1 + phase),
        )
        if squared_grad_sums.any():
            offsets = np.arange(0, len(local_weights) + 1, block_rows)
            update = RaggedArray(
                (local_weights - initial_weights).astype(np.float16).ravel(),
                offsets * VOCABULARY_SIZE,
            ).to_bytes()
            update_weight = RaggedArray(
                squared_grad_sums.astype(np.float32), offsets
            ).to_bytes()
            yield pa.record_batch(
                [offsets[:-1], update, update_weight], ["top", "change", "evidence"]
            )

    def average_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_sum = np.zeros((block_rows, VOCABULARY_SIZE))
        total_weight = np.zeros((block_rows, 1))
        for batch in batches:
            for start_row, update, update_weight in zip(*batch.to_pydict().values()):
                update_weight = np.frombuffer(update_weight, np.float32)[:, None]
                weighted_sum += update_weight * np.frombuffer(
                    update, np.float16
                ).reshape(block_rows, VOCABULARY_SIZE)
                total_weight += update_weight
        mean = (weighted_sum / np.maximum(total_weight, 1e-30)).astype(np.float32)
        yield pa.record_batch({"top": [start_row], "change": [mean.tobytes()]})

    block_means = (
        texts.mapInArrow(train_partition, "top bigint, change binary, evidence binary")
        .groupBy("top")
        .applyInArrow(average_block, "top bigint, change binary")
        .collect()
    )
    model_broadcast.destroy()
    updates = np.zeros_like(weights)
    for start_row, update in block_means:
        updates[start_row : start_row + block_rows] = np.frombuffer(
            update, np.float32
        ).reshape(block_rows, VOCABULARY_SIZE)
    return updates
