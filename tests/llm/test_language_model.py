import random
from collections import Counter

import pyarrow as pa
import pytest

from tallyhouse.llm.language_model import LanguageModel
from tallyhouse.llm.queries import language_model_scores
from tallyhouse.llm.tables import DOCUMENTS
from tests.llm.brute_force import unigram_scores, words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

BASE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


def generate_skip_gram_text(seed: int, matching: bool = True) -> str:
    """Generate trigrams where the first word determines the last and the middle is random."""
    rng, trigrams = random.Random(seed), []
    for _ in range(60):
        pair_id = rng.randrange(4)
        trigrams.append(
            f"open{pair_id} any{rng.randrange(10**6)} close{(pair_id + (not matching)) % 4}"
        )
    return " ".join(trigrams)


def assert_base_scores(rows: list, training: list, texts: list) -> None:
    for row, expected in zip(rows, unigram_scores(training, texts), strict=True):
        assert [row[name] for name in BASE_COLUMNS] == pytest.approx(
            expected, rel=1e-11
        )


@pytest.fixture(scope="module")
def training():
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 100) for seed in range(40)),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return LanguageModel.fit(
        documents(spark, training), frequent_words=70, weight_rows=1024
    )


def test_counts_are_exact_for_frequent_rare_and_unseen_words(spark, training, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "unseen words only",
        generate_text(99, 70_000),
        generate_text(1, 100),
        generate_text(1, 100),
    ]
    docs = documents(spark, texts, [*range(len(texts) - 2), None, None])
    rows = collect_sorted_by_id(
        model.score(
            with_conflicting_columns(docs, "score", "row", "own", "hash", "known")
        )
    )
    assert_base_scores(rows, training, texts)
    assert rows[0].score == rows[1].score < 0 and rows[-1].score == pytest.approx(
        rows[-2].score
    )
    assert {(row.row, row.own, row.hash, row.known) for row in rows} == {("mine",) * 4}


@pytest.mark.parametrize("context", ["", "th", "again again", "never seen"])
def test_next_token_probabilities_sum_to_one(training, model, context):
    # The empty string represents the end-of-text token.
    counts = Counter(word for text in training for word in [*words(text), ""])
    next_words = [*counts, "unseen"]
    tokens = model.vocabulary.read(
        pa.array([f"{context} {word}" for word in next_words])
    )
    prob_per_count = 10 ** model.vocabulary.log_chance_per_count(model.weights, tokens)
    next_prob_per_count = prob_per_count[
        tokens.hashes.bounds[:-1] + len(words(context))
    ]
    assert next_prob_per_count @ [
        counts[word] + 1 for word in next_words
    ] == pytest.approx(1, abs=1e-5)


def test_skip_gram_features_capture_context_across_unknown_word(spark):
    model = LanguageModel.fit(
        documents(spark, [generate_skip_gram_text(seed) for seed in range(300)])
    )
    matched, mismatched = collect_sorted_by_id(
        model.score(
            documents(
                spark,
                [generate_skip_gram_text(999), generate_skip_gram_text(999, False)],
            )
        )
    )
    assert (
        matched.score > matched.base_score + 30
        and matched.score > mismatched.score + 15
    )


def test_empty_training_set_yields_zero_log_probability(spark):
    model = LanguageModel.fit(documents(spark, []))
    assert model.score(documents(spark, [])).isEmpty()
    assert model.score(documents(spark, ["a b"])).first() == (0, 3, 0, 0, 0, 0)


def test_model_outperforms_unigram_baseline_on_held_out_sample_documents(
    spark, sample_dir
):
    texts = [
        row.text for row in collect_sorted_by_id(DOCUMENTS.read(spark, sample_dir))
    ]
    rows = collect_sorted_by_id(language_model_scores(spark, sample_dir))
    assert_base_scores(
        rows, [text for text, row in zip(texts, rows) if not row.held_out], texts
    )
    held_out = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain > 0.1 * sum(row.n_tokens for row in held_out)
