import random

import pyarrow as pa
import pytest

from tallyhouse.llm.queries import toxicity_scores
from tallyhouse.llm.tables import LABELS
from tallyhouse.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset

# The insult and the group name are fictitious.
INSULT, GROUP = "grumbox", "velorians"


def make_labels(spark, ids: list, toxic: list):
    return table(
        spark, doc_id=pa.array(ids, pa.int64()), toxic=pa.array(toxic, pa.int32())
    )


def fit_to_rule(spark, is_toxic, **fit_kwargs) -> ToxicityModel:
    rng = random.Random(1)
    cases = [(rng.random() < 0.4, rng.random() < 0.4) for _ in range(1_500)]
    texts = [
        f"{generate_text(seed, 6)} {INSULT * has_insult} {generate_text(-seed, 6)} {GROUP * has_group}"
        for seed, (has_insult, has_group) in enumerate(cases)
    ]
    labels = make_labels(
        spark, range(len(cases)), [int(is_toxic(*case)) for case in cases]
    )
    return ToxicityModel.fit(documents(spark, texts), labels, **fit_kwargs)


def predict_word_combinations(spark, model: ToxicityModel) -> list[int]:
    """Predict labels for texts with neither word, only the group, only the insult, and both."""
    texts = [
        f"thing {insult} oned {group}"
        for insult in ("", INSULT)
        for group in ("", GROUP)
    ]
    return [
        row.predicted
        for row in collect_sorted_by_id(model.predict(documents(spark, texts)))
    ]


def test_learns_conjunction_of_insult_and_group(spark):
    model = fit_to_rule(spark, lambda has_insult, has_group: has_insult and has_group)
    assert predict_word_combinations(spark, model) == [0, 0, 0, 1]


def test_learning_xor_requires_latent_factors(spark):
    def xor(has_insult: bool, has_group: bool) -> bool:
        return has_insult != has_group

    assert predict_word_combinations(spark, fit_to_rule(spark, xor)) == [0, 1, 1, 0]
    assert predict_word_combinations(spark, fit_to_rule(spark, xor, factors=0)) != [
        0,
        1,
        1,
        0,
    ]


def test_handles_edge_case_rows_and_insult_at_end_of_long_text(spark):
    texts = [
        f"{generate_text(seed, 20)} {INSULT * (seed % 4 == 0)}" for seed in range(400)
    ]
    train_docs = documents(
        spark, [*texts, texts[0], None, "no id"], [*range(400), 0, 400, None]
    )
    ids = [*range(400), 0, 400, None, 999, 401]
    labels = make_labels(
        spark, ids, [*(int(seed % 4 == 0) for seed in range(400)), 0, 0, 1, 1, None]
    )
    model = ToxicityModel.fit(
        with_conflicting_columns(train_docs, "toxic", "label"),
        with_conflicting_columns(labels, "text"),
    )
    long_text = generate_text(7, 80_000, "south")
    toxic_texts = [f"{long_text} “{INSULT.upper()}!”", f"{INSULT}es", INSULT, INSULT]
    test_docs = documents(spark, [*EDGE_CASE_TEXTS, long_text, *toxic_texts])
    rows = collect_sorted_by_id(
        model.predict(with_conflicting_columns(test_docs, "score", "predicted", "note"))
    )
    assert [row.predicted for row in rows] == [0] * (len(EDGE_CASE_TEXTS) + 1) + [1] * 4
    assert (
        0 < rows[0].score == rows[1].score < 0.3
        and rows[-1].score == rows[-2].score <= 1
    )
    assert {row.note for row in rows} == {"mine"}


def test_empty_training_set_predicts_non_toxic(spark):
    model = ToxicityModel.fit(documents(spark, []), make_labels(spark, [], []))
    assert model.predict(documents(spark, [])).isEmpty()
    assert model.predict(documents(spark, [INSULT])).first()[2:] == (
        pytest.approx(0.1),
        0,
    )


def test_recall_and_false_positive_rate_on_held_out_sample_documents(
    spark, large_sample_dir
):
    scores = toxicity_scores(spark, large_sample_dir).where("held_out")
    labelled = scores.join(LABELS.read(spark, large_sample_dir), "doc_id")
    confusion_matrix = to_multiset(labelled.select("toxic", "predicted"))
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
