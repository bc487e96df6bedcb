import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tallyhouse.llm.tables import DOCUMENTS
from tallyhouse.session import materialize_as_parquet
from tests.llm.corpus import (
    SYLLABLES,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import expected_pieces, check_gapless_sequences
from tests.support import to_multiset

DOCUMENT_TYPES = {
    "doc_id": pa.int64(),
    **dict.fromkeys(["text", "lang", "source"], pa.string()),
    "n_chars": pa.int64(),
}


def write_corpus(data_dir, docs: list[tuple], labels: list[tuple]) -> str:
    tables = {
        "documents": (DOCUMENT_TYPES, docs),
        "labels": ({"doc_id": pa.int64(), "toxic": pa.int32()}, labels),
    }
    for name, (column_types, rows) in tables.items():
        records = [dict(zip(column_types, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(column_types)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    languages = [*SYLLABLES] * 80
    texts = {
        doc_id: generate_text(doc_id, 60, lang) for doc_id, lang in enumerate(languages)
    }
    # The insult and the password are synthetic test data.
    toxic_ids = set(range(0, 240, 5))
    texts |= {doc_id: f"{texts[doc_id]} grumbox" for doc_id in toxic_ids}
    unrecognised = {300: None, 301: "", 302: "12345 !!!", 303: "αβγ δεζ ηθι κλμ"}
    duplicates = {310: texts[1].upper().lower(), 311: mutate_text(texts[3], 1, 1)}
    text_with_secret = f"{generate_text(320, 60)} password=hunter2"
    texts |= {
        **unrecognised,
        **duplicates,
        320: text_with_secret,
        321: f"{generate_text(321, 30)} " * 2_000,
    }
    texts[None] = generate_text(999, 60)
    language_by_id = dict(enumerate(languages))
    rows = [
        (doc_id, text, language_by_id.get(doc_id)) for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(200)] + [
        (None, 1),
        (201, None),
    ]
    data_dir = write_corpus(tmp_path, [*rows, rows[2]], labels)

    docs = with_conflicting_columns(
        DOCUMENTS.read(spark, data_dir), "score", "component_id", "secrets", "label"
    )
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    remaining_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        cleaning_stages, [unrecognised, toxic_ids, duplicates, []], strict=True
    ):
        result = materialize_as_parquet(stage(spark, docs, data_dir))
        remaining_ids -= set(dropped_ids)
        assert result.dtypes == docs.dtypes
        assert {row.doc_id for row in result.collect()} == remaining_ids
        docs = result

    texts[320] = text_with_secret.replace("hunter2", "[SECRET]")
    remaining_docs = [(doc_id, texts[doc_id]) for doc_id in remaining_ids]
    expected = [(doc_id, text, len(text), "mine") for doc_id, text in remaining_docs]
    assert to_multiset(
        docs.select("doc_id", "text", "n_chars", "score")
    ) == to_multiset(expected)
    chunks = packing_stage(spark, docs, data_dir).collect()
    assert to_multiset([chunk[:5] for chunk in chunks]) == to_multiset(
        expected_pieces(remaining_docs, 2048)
    )
    assert check_gapless_sequences(chunks, 2048)


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()
