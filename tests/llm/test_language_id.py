import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tallyhouse.llm.language_id import MIN_SCORE, LanguageBloomFilters, hash_ngrams
from tallyhouse.llm.queries import predicted_languages
from tallyhouse.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset

GREEK = " ".join(
    "".join(chr(0x3B1 + n % cycle) for cycle in (23, 19, 17)) for n in range(999)
)


@pytest.fixture(scope="module")
def training(spark):
    languages = [*SYLLABLES] * 40
    texts = [
        generate_text(seed, 300, language) for seed, language in enumerate(languages)
    ]
    # Add a mislabelled row, a row with a null label and a row with null text.
    texts += [generate_text(999, 100, "east"), GREEK, None]
    return documents(spark, texts, lang=[*languages, "north", None, "south"])


@pytest.fixture(scope="module")
def filters(training):
    return LanguageBloomFilters.fit(with_conflicting_columns(training, "hash", "count"))


def test_ngrams_ignore_case_punctuation_and_adjacent_rows():
    for hashes in hash_ngrams(pa.array(["", "Éa, 12 b!", "x", "éa b", "..."])):
        hash_lists = [row_hashes.tolist() for row_hashes in hashes.lists()]
        assert (
            hash_lists[1] == hash_lists[3] != []
            and hash_lists[0] == hash_lists[4] == []
        )


def test_predict_handles_edge_case_texts(spark, filters):
    mostly_east = (
        f"{generate_text(1, 20_000, 'north')} {generate_text(2, 50_000, 'east')}"
    )
    texts = [
        *EDGE_CASE_TEXTS[:3],
        "12345 !!! ́",
        "ciónos",
        "ciónos",
        "СТОВ",
        mostly_east,
        GREEK,
    ]
    rows = collect_sorted_by_id(
        filters.predict(
            with_conflicting_columns(documents(spark, texts), "score", "lang", "note")
        )
    )
    assert [row.lang_pred for row in rows[:-1]] == ["und"] * 4 + ["south"] * 2 + [
        "east"
    ] * 2
    assert [row.score for row in rows[:7]] == pytest.approx([0] * 4 + [1] * 3)
    assert rows[-1].lang_pred in SYLLABLES and 0 <= rows[-1].score < 0.05
    assert {(row.lang, row.note) for row in rows} == {("mine", "mine")}


def test_fit_is_robust_to_label_noise(filters):
    hit_rates = filters.known_shares(pa.array([generate_text(999, 100, "east")]))[:, 0]
    assert dict(zip(filters.languages, hit_rates)) == pytest.approx(
        {"east": 1, "north": 0, "south": 0}, abs=0.05
    )


def test_hit_rates_are_corrected_for_bloom_filter_false_positives(training):
    undersized_filters = LanguageBloomFilters.fit(training, cells=4096)
    assert undersized_filters.false_positive_rates.min() > 0.15
    assert abs(undersized_filters.known_shares(pa.array([GREEK]))).max() < 0.1
    texts = pa.array(
        [generate_text(500, 50, language) for language in undersized_filters.languages]
    )
    assert undersized_filters.known_shares(texts).argmax(axis=0).tolist() == [0, 1, 2]


def test_handles_many_languages_and_ties_and_enforces_max_languages(spark):
    texts = [letter * 6 for letter in "abcdefghijk"]
    docs = documents(spark, [*texts, texts[0]], lang=[*texts, "same as the first"])
    predictions = collect_sorted_by_id(LanguageBloomFilters.fit(docs).predict(docs))
    assert [row.lang_pred for row in predictions] == [*texts, texts[0]]
    with pytest.raises(ValueError, match="more than 5 values"):
        LanguageBloomFilters.fit(docs, max_languages=5)


def test_only_recognised_texts_are_kept(spark, filters):
    docs = with_conflicting_columns(
        documents(spark, [None, "42", GREEK, "thing oned"]), "score", "lang_pred"
    )
    assert to_multiset(filters.keep_recognised(docs)) == to_multiset(
        [(3, "thing oned", "mine", "mine")]
    )


def test_unseen_languages_in_known_script_are_dropped(spark, large_sample_dir):
    # The sentences and the token are synthetic test data.
    unseen_texts = [
        "Il treno per Roma parte ogni mattina alle sette e arriva poco prima di mezzogiorno.",
        "Juna Helsinkiin lähtee joka aamu seitsemältä ja saapuu perille vähän ennen puoltapäivää.",
        "Kereta ke Jakarta berangkat setiap pagi pukul tujuh dan tiba sebelum tengah hari.",
        "Ankara treni her sabah saat yedide kalkar ve öğleden biraz önce varır.",
        "Treni ya kwenda Mombasa huondoka kila asubuhi saa moja na hufika kabla ya adhuhuri.",
        "De trein naar Amsterdam vertrekt elke ochtend om zeven uur en komt voor de middag aan.",
    ]
    known_texts = [
        "the",
        "Und der ist.",
        "de la que",
        'It was the token "9fd3c8b04c7adc9e5f8fee5ab2cb"',
    ]
    corpus = DOCUMENTS.read(spark, large_sample_dir)
    filters = LanguageBloomFilters.fit(corpus)
    docs = documents(spark, [*unseen_texts, *known_texts])
    assert filters.known_shares(pa.array(unseen_texts)).max(axis=0).min() > MIN_SCORE
    assert [
        row.text for row in collect_sorted_by_id(filters.keep_recognised(docs))
    ] == known_texts
    assert filters.keep_recognised(corpus).count() == corpus.count()


def test_language_with_sparse_four_grams_is_kept(spark):
    rng = random.Random(1)
    characters = [chr(0x4E00 + n) for n in range(60)]
    held_out_text, *texts = ("".join(rng.choices(characters, k=500)) for _ in range(50))
    filters = LanguageBloomFilters.fit(
        documents(spark, texts, lang=["signs"] * len(texts))
    )
    assert filters.keep_recognised(
        documents(spark, [held_out_text, GREEK])
    ).collect() == [(0, held_out_text)]


def test_empty_training_set_predicts_undetermined(spark):
    empty_docs = documents(spark, [], lang=pa.array([], pa.string()))
    filters = LanguageBloomFilters.fit(empty_docs)
    assert filters.predict(empty_docs).isEmpty()
    assert filters.predict(documents(spark, ["words"])).first()[2:] == ("und", 0)
    assert filters.keep_recognised(documents(spark, ["42", "words"])).collect() == [
        (1, "words")
    ]


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    predictions = predicted_languages(spark, sample_dir).join(
        DOCUMENTS.read(spark, sample_dir), "doc_id"
    )
    is_correct = (col("lang_pred") == col("lang")).cast("int")
    assert predictions.where("held_out").agg(avg(is_correct)).first()[0] > 0.99
